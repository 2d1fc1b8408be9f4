"""Denormalize the catalog tables into a view for analysts, with one row per title."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from tablewright.functions.formatting import format_quantity
from tablewright.functions.text import identifier
from tablewright.operators.cleaning import drop_null_keys
from tablewright.operators.frames import union_with_label
from tablewright.operators.joins import fits_broadcast, lookup_join
from tablewright.plans.catalog.normalize import normalize_catalog, number_records
from tablewright.plans.catalog.schema import (
    CATALOG_FORMAT,
    FLAT_VIEW,
    PEOPLE,
    RATINGS,
    ROLES,
    TITLES,
    TYPES,
    Role,
    natural_key,
)
from tablewright.schema import Tables
from tablewright.sources.tables import read_table
from tablewright.workspace import materialize_all

# Maps source column names to view column names.
VIEW_COLUMNS = {**CATALOG_FORMAT.all_headers, "date_added": "fecha_agregado"}

# Aggregate a title's names into one list per role, then pivot the lists into the view's four list columns.
_NAMES_AGG_EXPR = "array_join(sort_array(collect_list(member_name)), ', ') AS names"
_LIST_PIVOT_EXPRS = [
    f"max(IF(kind = '{role.kind}', names, NULL)) AS {identifier(VIEW_COLUMNS[role.column])}"
    for role in ROLES
]


def join_member_names(tables: Tables, role: Role) -> DataFrame:
    """Join a role's bridge table to its dimension and return ``(id_titulo, member_name)``."""
    members = tables[role.members.name].toDF(role.members.id, "member_name")
    bridge_rows = tables[role.bridge.name].select(*role.bridge.key)
    return lookup_join(bridge_rows, members, role.members.id, "inner").select(
        TITLES.id, "member_name"
    )


def flatten_catalog(tables: Tables) -> DataFrame:
    """Return ``id_titulo`` and the twelve flat columns for every title that has a type.

    Lists are sorted and deduplicated. The four bridge tables are unioned and aggregated to one row per title
    before the join with titles; joining them one after another would cause row fan-out.
    """
    entries = union_with_label(
        {role.kind: join_member_names(tables, role) for role in ROLES}, "kind"
    )
    lists = (
        entries.groupBy(TITLES.id, "kind")
        .agg(expr(_NAMES_AGG_EXPR))
        .groupBy(TITLES.id)
        .agg(*map(expr, _LIST_PIVOT_EXPRS))
    )
    titles = tables[TITLES.name].withColumn(
        "duration", format_quantity("duracion_valor", "duracion_unidad")
    )
    titles = lookup_join(
        titles,
        tables[TYPES.name].selectExpr(TYPES.id, "nombre_tipo AS type"),
        TYPES.id,
        "inner",
    )
    titles = lookup_join(
        titles,
        tables[RATINGS.name].selectExpr(RATINGS.id, "codigo AS rating"),
        RATINGS.id,
    )
    return (
        titles.withColumnsRenamed(
            {
                "titulo": "title",
                "anio_estreno": "release_year",
                "descripcion": "description",
            }
        )
        .join(lists, TITLES.id, "left")
        .select(TITLES.id, *VIEW_COLUMNS.values())
    )


def register_flat_view(tables: Tables) -> DataFrame:
    """Register the flattened catalog as the temporary view ``v_titulos_planos`` and return it."""
    view = flatten_catalog(tables).drop(TITLES.id)
    view.createOrReplaceTempView(FLAT_VIEW)
    return view


def flat_view_query(database: str) -> str:
    """Return the Spark SQL query for ``v_titulos_planos`` over the catalog tables in ``database``."""
    prefix = identifier(database)
    entries_sql = " UNION ALL ".join(
        f"""SELECT id_titulo, '{role.kind}' AS kind, {natural_key(role.members).name} AS member_name
            FROM {prefix}.{role.bridge.name} JOIN {prefix}.{role.members.name} USING ({role.members.id})"""
        for role in ROLES
    )
    return f"""
        WITH per_kind AS (SELECT id_titulo, kind, {_NAMES_AGG_EXPR} FROM ({entries_sql}) GROUP BY id_titulo, kind),
             lists AS (SELECT id_titulo, {", ".join(_LIST_PIVOT_EXPRS)} FROM per_kind GROUP BY id_titulo)
        SELECT show_id, nombre_tipo AS type, titulo AS title, director, `cast`, country, fecha_agregado,
               anio_estreno AS release_year, codigo AS rating, duracion_valor || ' ' || duracion_unidad AS duration,
               listed_in, titulos.descripcion AS description
        FROM {prefix}.titulos
        JOIN {prefix}.cat_tipos_contenido USING (id_tipo)
        LEFT JOIN {prefix}.cat_clasificaciones USING (id_clasificacion)
        LEFT JOIN lists USING (id_titulo)"""


def flat_view_postgres_query() -> str:
    """Return the PostgreSQL query for ``v_titulos_planos``.

    Each list is a correlated subquery that uses the bridge table's primary key.
    """

    def build_list_subquery(role: Role) -> str:
        name_column = natural_key(role.members).name
        return f"""(SELECT string_agg({name_column}, ', ' ORDER BY {name_column} COLLATE "C")
        FROM {role.bridge.name} AS bridge JOIN {role.members.name} USING ({role.members.id})
        WHERE bridge.id_titulo = titulos.id_titulo)"""

    director, cast, country, genres = map(build_list_subquery, ROLES)
    return f"""SELECT show_id, nombre_tipo AS type, titulo AS title,
    {director} AS director,
    {cast} AS "cast",
    {country} AS country,
    fecha_agregado, anio_estreno AS release_year, codigo AS rating,
    duracion_valor || ' ' || duracion_unidad AS duration,
    {genres} AS listed_in,
    titulos.descripcion AS description
FROM titulos
JOIN cat_tipos_contenido USING (id_tipo)
LEFT JOIN cat_clasificaciones USING (id_clasificacion)"""


def _prepare_tables_for_flattening(raw: DataFrame) -> Tables:
    """Normalize the catalog into its ten tables.

    If the people table is too large to broadcast, the join samples its bridge tables, so they are materialized first.
    """
    tables = normalize_catalog(raw)
    if fits_broadcast(tables[PEOPLE.name]):
        return tables
    people_bridges = {
        role.bridge.name: tables[role.bridge.name]
        for role in ROLES
        if role.members == PEOPLE
    }
    return tables | materialize_all(raw.sparkSession, people_bridges)


def count_round_trip_losses(raw: DataFrame) -> DataFrame:
    """For each source column, count the rows that are unchanged, changed, nulled or dropped in the flat view."""
    view = flatten_catalog(_prepare_tables_for_flattening(raw)).withColumn(
        "fecha_agregado", expr("string(fecha_agregado)")
    )
    joined = (
        number_records(drop_null_keys(raw, "show_id"))
        .alias("source")
        .join(view.alias("view"), TITLES.id)
    )
    counts_sql = ", ".join(
        f"""struct(
            '{source_column}' AS column_name,
            count_if(source.`{source_column}` <=> view.`{view_column}`) AS same_rows,
            count_if(source.`{source_column}` IS NOT NULL AND view.`{view_column}` IS NULL) AS lost_rows)"""
        for source_column, view_column in VIEW_COLUMNS.items()
    )
    return (
        joined.agg(
            count("*").alias("view_rows"), expr(f"array({counts_sql}) AS tallies")
        )
        .selectExpr("view_rows", "inline(tallies)")
        .selectExpr(
            "column_name",
            "same_rows",
            "view_rows - same_rows - lost_rows AS changed_rows",
            "lost_rows",
            f"{raw.count()} - view_rows AS dropped_rows",
        )
    )


def catalog_flat_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the catalog, then rebuild one flat row per title using only the ten normalized tables."""
    return register_flat_view(
        _prepare_tables_for_flattening(read_table(spark, data_dir, "raw_titles"))
    )


def catalog_round_trip_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per column, how many values are changed or lost by normalizing and flattening the catalog."""
    return count_round_trip_losses(read_table(spark, data_dir, "raw_titles"))
