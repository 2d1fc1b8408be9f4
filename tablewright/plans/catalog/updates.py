"""Upsert incremental catalog exports into the normalized tables, preserving existing ids."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, max_by, struct

from tablewright.operators.dimensions import find_new_members
from tablewright.operators.frames import union_with_label
from tablewright.operators.grouping import last_per_key
from tablewright.operators.joins import max_id_per_key, lookup_join
from tablewright.operators.lists import explode_all_tokens, explode_list
from tablewright.operators.numbering import get_max_id, number_sorted
from tablewright.plans.catalog import normalize
from tablewright.plans.catalog.normalize import (
    CODE_COLUMNS,
    filter_keyed_records,
    read_keyed_records,
)
from tablewright.plans.catalog.schema import (
    CATALOG,
    PEOPLE,
    ROLES,
    TITLES,
    list_columns,
    natural_key,
)
from tablewright.schema import Table, Tables
from tablewright.sources.store import Snapshot, create_scratch_store
from tablewright.sources.tables import read_table
from tablewright.workspace import run_concurrently, materialize

EXPORT_ORDER = ("exported_at", "update_no")

# Tracks the last export applied to each title, and whether exports inserted or updated the title.
TITLE_VERSIONS = "title_versions"
_VERSION_SCHEMA = (
    "id_titulo bigint, exported_at timestamp_ntz, update_no bigint, outcome string"
)


def build_current_catalog(raw: DataFrame) -> dict[str, DataFrame]:
    """Build the ten tables, deduplicating titles by ``show_id`` to keep the last, which the bridge rows reference."""
    tables = normalize.normalize_catalog(raw)
    return {
        **tables,
        TITLES.name: TITLES.conform(
            last_per_key(tables[TITLES.name], "show_id", TITLES.id)
        ),
    }


def unseen_members(tables: Tables, updates: DataFrame, table: Table) -> DataFrame:
    """Return the new dimension rows found in keyed updates, with ids starting after the current maximum."""
    key_column = natural_key(table).name
    if table not in CODE_COLUMNS:
        return find_new_members(
            tables[table.name],
            explode_all_tokens(updates, list_columns(table), key_column),
            key_column,
            table.id,
        )
    codes = updates.select(col(CODE_COLUMNS[table]).alias(key_column), "update_no")
    return normalize.add_code_descriptions(
        table,
        find_new_members(tables[table.name], codes, key_column, table.id, "update_no"),
    )


def _get_latest_updates(
    titles: DataFrame, versions: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return each title's latest export, with its id and outcome, if it is newer than the last one applied."""
    latest = updates.groupBy("show_id").agg(
        max_by(struct(*updates.columns), struct(*EXPORT_ORDER)).alias("record"),
        F.min("update_no").alias("first_update_no"),
    )
    applied = versions.select(
        TITLES.id, struct(*EXPORT_ORDER).alias("applied"), "outcome"
    )
    existing = max_id_per_key(titles, "show_id", TITLES.id).join(
        applied, TITLES.id, "left"
    )
    pending = materialize(
        latest.join(existing, "show_id", "left")
        .select("record.*", "first_update_no", TITLES.id, "applied", "outcome")
        .filter(isnull("applied") | (struct(*EXPORT_ORDER) > col("applied")))
    )
    updated = pending.filter("id_titulo IS NOT NULL").fillna("updated", ["outcome"])
    inserted = (
        pending.filter("id_titulo IS NULL")
        .drop(TITLES.id)
        .fillna("inserted", ["outcome"])
    )
    return updated.unionByName(
        number_sorted(
            inserted, "first_update_no", TITLES.id, get_max_id(titles, TITLES.id)
        )
    )


def upsert_titles(store: Snapshot, updates: DataFrame) -> Snapshot:
    """Upsert full-record exports into a stored catalog in a single commit.

    Each title takes all its values and bridge rows from its latest export. Existing titles keep their ids;
    new titles and dimension members get ids after the current maximum. An export that is not newer than the
    last one applied to its title is ignored, so the upsert is idempotent.
    """
    store.require(*CATALOG)
    updates = filter_keyed_records(updates)
    versions = store.or_empty(TITLE_VERSIONS, _VERSION_SCHEMA)
    tasks = {
        table.name: partial(unseen_members, store, updates, table)
        for table in CATALOG.values()
        if not table.foreign_keys
    }
    tasks["winners"] = partial(
        _get_latest_updates, store[TITLES.name], versions, updates
    )
    additions = run_concurrently(store.spark, tasks)
    latest_updates = additions.pop("winners")
    staged = store.stage(append=additions)

    def replace_updated_rows(existing: DataFrame, replacements: DataFrame) -> DataFrame:
        return lookup_join(
            existing, latest_updates.select(TITLES.id), TITLES.id, "left_anti"
        ).unionByName(replacements)

    updated_tables = {
        TITLES.name: replace_updated_rows(
            staged[TITLES.name], normalize.build_titles(latest_updates, staged)
        ),
        TITLE_VERSIONS: replace_updated_rows(
            versions, latest_updates.select(*versions.columns)
        ),
    }
    for role in ROLES:
        bridge_rows = normalize.build_role_bridge(
            role, latest_updates, "update_no", staged, shared=lit(False)
        )
        updated_tables[role.bridge.name] = replace_updated_rows(
            staged[role.bridge.name], bridge_rows
        )
    return staged.commit(replace=updated_tables)


def append_new_people(store: Snapshot, updates: DataFrame) -> Snapshot:
    """Append the names in ``updates`` that are missing from the stored people table. Idempotent."""
    additions = unseen_members(
        store.require(PEOPLE.name), filter_keyed_records(updates), PEOPLE
    )
    return store.commit(append={PEOPLE.name: additions})


def diff_cast(records: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the cast credits ``added``, ``removed`` or ``moved`` by each title's latest export.

    Both inputs must be keyed records. A title's old cast is taken from its last source record.
    """
    latest_updates = last_per_key(
        updates.select("show_id", "cast_names", *EXPORT_ORDER), "show_id", EXPORT_ORDER
    )
    affected = lookup_join(
        records.select("show_id", "cast_names", "row_no"),
        latest_updates.select("show_id"),
        "show_id",
        "left_semi",
    )
    casts = {"old": last_per_key(affected, "show_id", "row_no"), "new": latest_updates}
    exploded = {
        side: explode_list(cast, "cast_names", ["show_id"], "nombre_completo")
        for side, cast in casts.items()
    }
    return (
        union_with_label(exploded, "side")
        .groupBy("show_id", "nombre_completo")
        .agg(
            *(
                expr(f"min(IF(side = '{side}', token_no, NULL)) AS {side}_order")
                for side in casts
            )
        )
        .filter("NOT old_order <=> new_order")
        .selectExpr(
            "show_id",
            "nombre_completo",
            """CASE WHEN old_order IS NULL THEN 'added' WHEN new_order IS NULL THEN 'removed'
                    ELSE 'moved' END AS change_kind""",
            "old_order",
            "new_order",
        )
    )


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incremental exports into the catalog and mark each title ``kept``, ``updated`` or ``inserted``."""
    catalog = create_scratch_store(spark, "catalog").commit(
        replace=build_current_catalog(read_table(spark, data_dir, "raw_titles"))
    )
    merged = upsert_titles(catalog, read_table(spark, data_dir, "title_updates"))
    titles = (
        merged[TITLES.name]
        .join(merged[TITLE_VERSIONS], TITLES.id, "left")
        .fillna("kept", ["outcome"])
    )
    return titles.select(
        "id_titulo",
        "show_id",
        "outcome",
        "update_no",
        "titulo",
        "fecha_agregado",
        "anio_estreno",
    )


def people_dimension_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new names from the incremental exports to the people dimension, flagging them with ``is_new``."""
    before = normalize.create_scratch_catalog(spark, data_dir, PEOPLE)
    after = append_new_people(before, read_table(spark, data_dir, "title_updates"))
    return after[PEOPLE.name].withColumn(
        "is_new", col(PEOPLE.id) > get_max_id(before[PEOPLE.name], PEOPLE.id)
    )


def cast_bridge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cast bridge rows changed by the incremental exports, so that only the delta needs to be written."""
    return diff_cast(
        read_keyed_records(spark, data_dir),
        read_keyed_records(spark, data_dir, "title_updates"),
    )
