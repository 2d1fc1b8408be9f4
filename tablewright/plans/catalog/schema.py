"""Schemas for the flat catalog and its ten normalized tables."""

from dataclasses import dataclass, replace

from tablewright.schema import Field, Table, declare, define_serial_table
from tablewright.sources.flat import FlatFormat
from tablewright.sources.tables import get_data_columns

CATALOG_FORMAT = FlatFormat(
    "catalog",
    get_data_columns("raw_titles"),
    headers={"show_type": "type", "cast_names": "cast"},
)

FLAT_VIEW = "v_titulos_planos"
DEFAULT_TITLE = "Sin título"

# Descriptions of content types and audience ratings, with defaults for unmapped codes.
TYPE_LABELS = {"Movie": "Película"}
DEFAULT_TYPE_LABEL = "Serie de TV"
RATING_LABELS = {
    "G": "General Audiences",
    "PG": "Parental Guidance",
    "PG-13": "Parents Cautioned",
    "R": "Restricted",
    "NC-17": "Adults Only",
    "TV-Y": "All Children",
    "TV-Y7": "Older Children",
    "TV-G": "General Audience",
    "TV-PG": "Parental Guidance",
    "TV-14": "Parents Strongly Cautioned",
    "TV-MA": "Mature Audience",
    "NR": "Not Rated",
    "UR": "Unrated",
}
DEFAULT_RATING_LABEL = "Sin descripción"


def _natural_key_field(column: str, length: int, comment: str) -> Field:
    return Field(
        column, fits=f"varchar({length})", required=True, unique=True, comment=comment
    )


TYPES = define_serial_table(
    "cat_tipos_contenido",
    "Kinds of content.",
    "id_tipo",
    _natural_key_field("nombre_tipo", 20, "The type as the source writes it."),
    Field("descripcion"),
)
RATINGS = define_serial_table(
    "cat_clasificaciones",
    "Audience ratings.",
    "id_clasificacion",
    _natural_key_field("codigo", 10, "The rating as the source writes it."),
    Field("descripcion", fits="varchar(120)"),
)
COUNTRIES = define_serial_table(
    "cat_paises",
    "Countries of production.",
    "id_pais",
    _natural_key_field("nombre", 100, "The country's name."),
)
GENRES = define_serial_table(
    "cat_generos",
    "Genres.",
    "id_genero",
    _natural_key_field("nombre", 100, "The genre's name."),
)
PEOPLE = define_serial_table(
    "personas",
    "Directors and actors; a name has one id in every role.",
    "id_persona",
    _natural_key_field(
        "nombre_completo", 200, "The credited name, with white space collapsed."
    ),
)
TITLES = define_serial_table(
    "titulos",
    "Films and series, with their single-valued attributes.",
    "id_titulo",
    _natural_key_field("show_id", 20, "The source's own key."),
    Field("id_tipo", "bigint", required=True, parent=TYPES.name, follows_key=True),
    Field("id_clasificacion", "bigint", parent=RATINGS.name, follows_key=True),
    Field("titulo", fits="varchar(300)", required=True),
    Field("fecha_agregado", "date", comment="The day the title joined the catalog."),
    Field(
        "anio_estreno",
        "int",
        fits="smallint",
        required=True,
        check="anio_estreno BETWEEN 1888 AND 2100",
    ),
    Field(
        "duracion_valor",
        "int",
        fits="smallint",
        check="duracion_valor > 0",
        comment="The 90 of 90 min.",
    ),
    Field(
        "duracion_unidad",
        fits="varchar(15)",
        check="duracion_unidad IN ('min', 'Season', 'Seasons')",
    ),
    Field("descripcion"),
)


def natural_key(table: Table) -> Field:
    """Return the table's natural key, the unique field that requests and source rows use to identify a row."""
    return next(field for field in table.fields if field.unique)


@dataclass(frozen=True)
class Role:
    """A comma-separated list column in the source and the bridge table that replaces it.

    Attributes:
        kind: the role's name in link requests.
        column: the name of the list column in the source.
        members: the dimension table that holds the list's tokens.
        details: SQL expressions that derive the bridge table's non-key columns from ``token_no``.
    """

    kind: str
    column: str
    members: Table
    bridge: Table
    details: tuple[str, ...] = ()


def _bridge_table(
    name: str, comment: str, dimension: Table, *extra_fields: Field
) -> Table:
    foreign_keys = [
        Field(table.id, "bigint", parent=table.name, cascade=True, follows_key=True)
        for table in (TITLES, dimension)
    ]
    return Table(
        name, comment, (TITLES.id, dimension.id), (*foreign_keys, *extra_fields)
    )


TITLE_DIRECTORS = _bridge_table(
    "titulo_directores", "Who directed which title.", PEOPLE
)
TITLE_CAST = _bridge_table(
    "titulo_actores",
    "Who acted in which title.",
    PEOPLE,
    Field(
        "orden_credito",
        "int",
        fits="smallint",
        comment="The place in the credits, from 1.",
    ),
)
TITLE_COUNTRIES = _bridge_table(
    "titulo_paises",
    "Where each title was produced.",
    COUNTRIES,
    Field(
        "es_primario",
        "boolean",
        required=True,
        default="FALSE",
        comment="Whether it was listed first.",
    ),
)
TITLE_GENRES = _bridge_table(
    "titulo_generos", "Which genres each title is listed in.", GENRES
)

ROLES = (
    Role("director", "director", PEOPLE, TITLE_DIRECTORS),
    Role("cast", "cast_names", PEOPLE, TITLE_CAST, ("token_no AS orden_credito",)),
    Role(
        "country",
        "country",
        COUNTRIES,
        TITLE_COUNTRIES,
        ("token_no = 1 AS es_primario",),
    ),
    Role("genre", "listed_in", GENRES, TITLE_GENRES),
)

# Dimension tables keyed by the entity names used in edit requests.
LIST_ENTITIES = {"person": PEOPLE, "country": COUNTRIES, "genre": GENRES}
CODE_ENTITIES = {"type": TYPES, "rating": RATINGS}

CATALOG = declare(
    TYPES, RATINGS, COUNTRIES, GENRES, PEOPLE, TITLES, *(role.bridge for role in ROLES)
)

_CREATED_AT = Field(
    "created_at",
    "timestamp",
    required=True,
    default="CURRENT_TIMESTAMP",
    comment="Load time.",
)
LOADED_CATALOG = {
    **CATALOG,
    TITLES.name: replace(TITLES, fields=(*TITLES.fields, _CREATED_AT)),
}


def list_columns(dimension: Table) -> list[str]:
    """Return the source list columns that populate a dimension."""
    return [role.column for role in ROLES if role.members == dimension]
