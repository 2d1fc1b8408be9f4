"""Normalize the flat catalog into ten tables in third normal form.

The source is not validated here; that is left to the audits and the load. This has two consequences:

* Types and ratings are stored untrimmed but looked up trimmed, so a padded code that never occurs without
  its padding resolves to null.
* Records with a duplicate ``show_id`` each become a title, and all their list entries are linked to the last one.
"""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tablewright.functions import parsing
from tablewright.functions.labels import decode_label
from tablewright.functions.text import tokens, trim_whitespace
from tablewright.operators.cleaning import drop_null_keys, trim_strings
from tablewright.operators.counting import table_sizes
from tablewright.operators.dimensions import build_first_seen_dimension
from tablewright.operators.frames import union_with_label
from tablewright.operators.joins import lookup_join
from tablewright.operators.lists import build_bridge, build_list_dimension
from tablewright.operators.numbering import with_row_number
from tablewright.plans.catalog import schema
from tablewright.plans.catalog.schema import (
    CATALOG,
    CATALOG_FORMAT,
    RATINGS,
    ROLES,
    TITLES,
    TYPES,
    Role,
)
from tablewright.schema import Table, Tables
from tablewright.sources.csv_tables import export_tables
from tablewright.sources.flat import Source
from tablewright.sources.store import Snapshot, create_scratch_store
from tablewright.sources.tables import read_table
from tablewright.workspace import run_concurrently, materialize, new_scratch_path

CODE_COLUMNS = {TYPES: "show_type", RATINGS: "rating"}
_CODE_LABELS = {
    TYPES: (schema.TYPE_LABELS, schema.DEFAULT_TYPE_LABEL),
    RATINGS: (schema.RATING_LABELS, schema.DEFAULT_RATING_LABEL),
}


def filter_keyed_records(raw: DataFrame) -> DataFrame:
    """Drop records with a null ``show_id`` and trim that column. A blank ``show_id`` still counts as a key."""
    return trim_strings(drop_null_keys(raw, "show_id"), ["show_id"])


def read_keyed_records(
    spark: SparkSession, data_dir: str, table_name: str = "raw_titles"
) -> DataFrame:
    """Read a standard input table and return the records that have a ``show_id``."""
    return filter_keyed_records(read_table(spark, data_dir, table_name))


def number_records(records: DataFrame) -> DataFrame:
    """Assign the surrogate key ``id_titulo`` to keyed records, in source order."""
    return with_row_number(records, "row_no", TITLES.id)


def title_attributes() -> dict[str, Column]:
    """Return expressions for the ``titulos`` columns that need no dimension lookup."""
    return {
        "titulo": coalesce(trim_whitespace("title"), lit(schema.DEFAULT_TITLE)),
        "fecha_agregado": parsing.date("date_added"),
        "anio_estreno": col("release_year"),
        "duracion_valor": parsing.parse_quantity_amount("duration"),
        "duracion_unidad": parsing.parse_quantity_unit("duration"),
        "descripcion": trim_whitespace("description"),
    }


def add_code_descriptions(table: Table, codes: DataFrame) -> DataFrame:
    """Add descriptions to (id, code) rows and rename the columns to match the type or rating table."""
    with_descriptions = codes.select(
        "*", decode_label(codes.columns[1], *_CODE_LABELS[table])
    )
    return with_descriptions.toDF(*table.columns)


def build_dimension(records: DataFrame, table: Table) -> DataFrame:
    """Build a dimension table.

    Types and ratings get ids in order of first appearance; people, countries and genres get ids in sorted order.
    """
    if table in CODE_COLUMNS:
        return add_code_descriptions(
            table,
            build_first_seen_dimension(
                records, CODE_COLUMNS[table], "row_no", table.id
            ),
        )
    return build_list_dimension(
        records, schema.list_columns(table), schema.natural_key(table).name, table.id
    )


def build_titles(records: DataFrame, dimensions: Tables) -> DataFrame:
    """Build the ``titulos`` rows from records that already have an ``id_titulo``."""
    code_columns = list(CODE_COLUMNS.values())
    attributes = (expr.alias(name) for name, expr in title_attributes().items())
    titles = base_titles = trim_strings(records, code_columns).select(
        TITLES.id, "show_id", *code_columns, *attributes
    )
    for table, column in CODE_COLUMNS.items():
        id_lookup = dimensions[table.name].drop("descripcion").toDF(table.id, column)
        titles = lookup_join(titles, id_lookup, column, sample_from=base_titles)
    return TITLES.conform(titles)


def build_role_bridge(
    role: Role,
    records: DataFrame,
    order_column: str,
    dimensions: Tables,
    shared: Column,
) -> DataFrame:
    """Build a role's bridge rows, linking each record's list entries to the title in its ``id_titulo``.

    ``shared`` indicates whether another record has the same ``id_titulo``.
    """
    bridge_rows = build_bridge(
        records,
        TITLES.id,
        role.column,
        order_column,
        dimensions[role.members.name],
        shared,
    )
    return bridge_rows.selectExpr(*role.bridge.key, *role.details)


def _source_columns(table: Table) -> list[str]:
    if table == TITLES:
        return ["title", "date_added", "release_year", "duration", "description"]
    return (
        [CODE_COLUMNS[table]] if table in CODE_COLUMNS else schema.list_columns(table)
    )


def _stage_records(records: DataFrame, tables: Iterable[Table]) -> DataFrame:
    """Materialize the source columns that ``tables`` require, with title ids assigned and lists tokenized."""
    required_columns = sorted(
        {column for table in tables for column in _source_columns(table)}
    )
    token_exprs = {
        role.column: tokens(role.column)
        for role in ROLES
        if role.column in required_columns
    }
    return materialize(
        number_records(
            records.select("row_no", "show_id", *required_columns)
        ).withColumns(token_exprs)
    )


def _stage_title_lists(staged: DataFrame, roles: Sequence[Role]) -> DataFrame:
    """Materialize each record's lists under the highest title id of its ``show_id``, flagging duplicates as ``shared``."""
    key_stats = staged.groupBy("show_id").agg(
        F.max(TITLES.id).alias("owner"), count("*").alias("records")
    )
    with_owner = lookup_join(
        staged, materialize(key_stats.filter("records > 1")), "show_id"
    )
    role_columns = (role.column for role in roles)
    return materialize(
        with_owner.selectExpr(
            "coalesce(owner, id_titulo) AS id_titulo",
            "owner IS NOT NULL AS shared",
            "row_no",
            *role_columns
        )
    )


def normalize_catalog(
    raw: DataFrame, wanted: Sequence[Table] | None = None
) -> dict[str, DataFrame]:
    """Build all ten catalog tables in load order, or only those in ``wanted``, with consistent ids.

    If any bridge table is requested, the source is read once to count its rows and once to stage them; all tables
    are then derived from the staged rows.
    """
    wanted = wanted or list(CATALOG.values())
    roles = [role for role in ROLES if role.bridge in wanted]
    parents = {CATALOG[parent] for table in wanted for parent in table.parents}
    dimensions = [table for table in parents.union(wanted) if not table.parents]
    records = (
        _stage_records(filter_keyed_records(raw), [*dimensions, *wanted])
        if roles
        else filter_keyed_records(raw)
    )

    tasks = {
        table.name: partial(build_dimension, records, table) for table in dimensions
    }
    if roles:
        tasks["lists"] = partial(_stage_title_lists, records, roles)
    elif TITLES in wanted:
        tasks["numbered"] = partial(number_records, records)
    results = run_concurrently(raw.sparkSession, tasks)

    if TITLES in wanted:
        results[TITLES.name] = build_titles(results.get("numbered", records), results)
    for role in roles:
        results[role.bridge.name] = build_role_bridge(
            role, results["lists"], "row_no", results, col("shared")
        )
    return {table.name: results[table.name] for table in wanted}


def export_catalog(
    spark: SparkSession, source: Source, output: str, limit: int | None = None
) -> DataFrame:
    """Normalize a catalog table, or a UTF-8 CSV with a header row, into ten CSV tables under ``output``.

    If ``limit`` is set, only the first ``limit`` source rows are read. A rerun overwrites the previous output.
    Returns each table's ``load_order`` and its ``row_count`` in the written files.
    """
    tables = normalize_catalog(CATALOG_FORMAT.read(spark, source, limit))
    return table_sizes(spark, export_tables(spark, tables, output)).select(
        "table_name", "load_order", "row_count"
    )


def normalized_tables(
    spark: SparkSession, data_dir: str, *wanted: Table
) -> dict[str, DataFrame]:
    """Normalize the catalog in ``data_dir`` and return the ``wanted`` tables (all ten by default)."""
    return normalize_catalog(read_table(spark, data_dir, "raw_titles"), wanted)


def create_scratch_catalog(
    spark: SparkSession, data_dir: str, *wanted: Table
) -> Snapshot:
    """Create a scratch store with the ``wanted`` tables (all ten by default) of the catalog in ``data_dir``."""
    return create_scratch_store(spark, "catalog").commit(
        replace=normalized_tables(spark, data_dir, *wanted)
    )


def _build_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return normalized_tables(spark, data_dir, table)[table.name]


def catalog_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten catalog tables as CSV and count their rows."""
    return export_catalog(
        spark,
        read_table(spark, data_dir, "raw_titles"),
        new_scratch_path(spark, "catalog"),
    )


def catalog_code_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the content type and audience rating dimensions, with descriptions and ids in order of first appearance."""
    tables = normalized_tables(spark, data_dir, TYPES, RATINGS)
    aligned = {
        name: df.toDF("id", "code", "descripcion") for name, df in tables.items()
    }
    return union_with_label(aligned, "table_name")


def catalog_list_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the genre and production country dimensions, each with ids in sorted order."""
    tables = normalized_tables(spark, data_dir, schema.GENRES, schema.COUNTRIES)
    return union_with_label(
        {name: df.toDF("id", "nombre") for name, df in tables.items()}, "table_name"
    )


def catalog_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the content type dimension."""
    return _build_table(spark, data_dir, TYPES)


def catalog_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the audience rating dimension, including values that belong in other columns."""
    return _build_table(spark, data_dir, RATINGS)


def catalog_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the genre dimension."""
    return _build_table(spark, data_dir, schema.GENRES)


def catalog_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the production country dimension."""
    return _build_table(spark, data_dir, schema.COUNTRIES)


def catalog_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single dimension for directors and actors, so that a name has the same id in both roles."""
    return _build_table(spark, data_dir, schema.PEOPLE)


def catalog_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the titles table: one typed row per keyed record, with foreign keys to its type and rating."""
    return _build_table(spark, data_dir, TITLES)


def catalog_title_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table between titles and directors."""
    return _build_table(spark, data_dir, schema.TITLE_DIRECTORS)


def catalog_title_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table between titles and actors, with each actor's first position in the credits."""
    return _build_table(spark, data_dir, schema.TITLE_CAST)


def catalog_title_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table between titles and production countries, flagging those listed first as primary."""
    return _build_table(spark, data_dir, schema.TITLE_COUNTRIES)


def catalog_title_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table between titles and genres."""
    return _build_table(spark, data_dir, schema.TITLE_GENRES)
