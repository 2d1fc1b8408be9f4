"""Apply delete, rekey and rename requests to catalog members. Names are always matched exactly."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tablewright.operators.cascades import (
    blocking_rows,
    change_ids,
    delete_rows,
    replace_ids,
)
from tablewright.operators.cleaning import drop_null_keys
from tablewright.operators.frames import union_with_label
from tablewright.operators.graphs import resolve_chains
from tablewright.operators.grouping import last_per_key
from tablewright.operators.integrity import verify_references
from tablewright.operators.joins import max_id_per_key, lookup_join
from tablewright.plans.catalog.flat_view import join_member_names
from tablewright.plans.catalog.normalize import create_scratch_catalog
from tablewright.plans.catalog.schema import (
    CATALOG,
    CODE_ENTITIES,
    LIST_ENTITIES,
    PEOPLE,
    ROLES,
    TITLE_CAST,
    TITLE_DIRECTORS,
    TITLES,
    natural_key,
)
from tablewright.schema import Table, Tables, get_referencing_fields
from tablewright.sources.store import Snapshot
from tablewright.sources.tables import read_table
from tablewright.workspace import materialize, materialize_all

CODE_DELETIONS = "code_deletions"
REKEYS = "renumberings"
REJECTED_REKEYS = "renumberings_refused"

_DELETABLE_ENTITIES = {"title": TITLES, **LIST_ENTITIES}
_REKEYABLE_ENTITIES = {"title": TITLES, "person": PEOPLE}


def filter_edits(edits: DataFrame, kind: str, entity: str) -> DataFrame:
    """Return the edits of the given kind and entity that have a non-null ``old_name``."""
    return drop_null_keys(edits, "old_name").filter(
        (col("edit_kind") == kind) & (col("entity") == entity)
    )


def _member_keys(tables: Tables, table: Table) -> DataFrame:
    return (
        tables[table.name]
        .select(table.id, natural_key(table).name)
        .toDF("old_id", "old_name")
    )


def _split_by_table(
    df: DataFrame, entities: Mapping[str, Table]
) -> dict[str, DataFrame]:
    return {
        table.name: df.filter(col("entity") == entity).drop("entity")
        for entity, table in entities.items()
    }


def _validate_and_publish(store: Snapshot, updated_tables: Tables) -> Snapshot:
    staged = store.stage(replace=updated_tables)
    parent_tables = [
        CATALOG[name]
        for name in updated_tables
        if get_referencing_fields(CATALOG, name)
    ]
    verify_references(store.spark, staged, CATALOG, parent_tables)
    return staged.publish()


def delete_members(store: Snapshot, edits: DataFrame) -> Snapshot:
    """Delete the requested titles, people, countries and genres, cascading to their bridge rows.

    All other ids are unchanged, and members left without any title are retained.
    """
    store.require(*CATALOG)
    ids_to_delete = {}
    for entity, table in _DELETABLE_ENTITIES.items():
        names = filter_edits(edits, "delete", entity).select("old_name").distinct()
        ids_to_delete[table.name] = lookup_join(
            _member_keys(store, table), names, "old_name", "left_semi"
        ).select("old_id")
    return _validate_and_publish(
        store, delete_rows(store, CATALOG, materialize_all(store.spark, ids_to_delete))
    )


def _validate_code_deletions(
    tables: Tables, edits: DataFrame, entity: str
) -> DataFrame:
    table = CODE_ENTITIES[entity]
    requests = (
        filter_edits(edits, "delete", entity)
        .groupBy("old_name")
        .agg(count("*").alias("requests"))
    )
    reference_counts = blocking_rows(tables, CATALOG, table.name).toDF(
        "old_id", "blocking_titles"
    )
    members = _member_keys(tables, table).join(reference_counts, "old_id", "left")
    return requests.join(members, "old_name", "left").selectExpr(
        "old_id",
        "old_name",
        "requests",
        """CASE WHEN old_id IS NULL THEN 'unknown' WHEN blocking_titles > 0 THEN 'blocked'
                ELSE 'deleted' END AS outcome""",
        "coalesce(blocking_titles, 0) AS blocking_titles",
    )


def delete_unused_codes(store: Snapshot, edits: DataFrame) -> Snapshot:
    """Delete the requested types and ratings that no title references, recording outcomes in ``code_deletions``."""
    store.require(TITLES.name, *(table.name for table in CODE_ENTITIES.values()))
    outcomes_by_entity = {
        entity: _validate_code_deletions(store, edits, entity)
        for entity in CODE_ENTITIES
    }
    outcomes = materialize(union_with_label(outcomes_by_entity, "entity"))
    ids_to_delete = _split_by_table(
        outcomes.filter("outcome = 'deleted'").select("entity", "old_id"), CODE_ENTITIES
    )
    return store.commit(
        replace={**delete_rows(store, CATALOG, ids_to_delete), CODE_DELETIONS: outcomes}
    )


def _validate_rekeys(tables: Tables, edits: DataFrame, entity: str) -> DataFrame:
    members = _member_keys(tables, _REKEYABLE_ENTITIES[entity])
    requests = drop_null_keys(filter_edits(edits, "renumber", entity), "new_id")
    latest = last_per_key(
        requests.select("old_name", "edit_no", "new_id"), "old_name", "edit_no"
    )
    matched_requests = latest.join(
        max_id_per_key(members, "old_name", "old_id"), "old_name"
    )
    # Include existing ids in the count so that requesting an id already in use is a conflict.
    id_counts = (
        matched_requests.select("new_id")
        .union(members.select("old_id"))
        .groupBy("new_id")
        .count()
    )
    conflicts = id_counts.filter("count > 1").selectExpr("new_id", "true AS refused")
    return lookup_join(matched_requests, conflicts, "new_id").fillna(False, ["refused"])


def rekey_members(store: Snapshot, edits: DataFrame) -> Snapshot:
    """Update title and person ids in their own tables and all bridge tables in a single commit.

    Only the latest request per member is considered. It is rejected if the new id is in use before the update
    or is also requested by another member. Both applied and rejected requests are saved to the store.
    """
    store.require(*CATALOG)
    outcomes_by_entity = {
        entity: _validate_rekeys(store, edits, entity) for entity in _REKEYABLE_ENTITIES
    }
    outcomes = materialize(union_with_label(outcomes_by_entity, "entity"))
    applied, rejected = (
        outcomes.filter(condition).drop("refused")
        for condition in ("NOT refused", "refused")
    )
    updated_tables = change_ids(
        store, CATALOG, _split_by_table(applied, _REKEYABLE_ENTITIES)
    )
    return _validate_and_publish(
        store, {**updated_tables, REKEYS: applied, REJECTED_REKEYS: rejected}
    )


def resolve_renames(edits: DataFrame, entity: str = "person") -> DataFrame:
    """Resolve each name's latest rename transitively to its ``final_name``, flagging cycles with ``is_circular``."""
    requests = drop_null_keys(filter_edits(edits, "rename", entity), "new_name")
    latest = last_per_key(
        requests.select("old_name", "new_name", "edit_no"), "old_name", "edit_no"
    )
    edges = latest.filter("new_name <> old_name").selectExpr(
        "old_name AS source", "new_name AS target"
    )
    return resolve_chains(edges).selectExpr(
        "source AS old_name",
        "target AS final_name",
        "hops",
        "target IS NULL AS is_circular",
    )


def rename_people(store: Snapshot, renames: DataFrame) -> Snapshot:
    """Rename people and merge those who end up with the same name, in a single commit.

    The surviving record is the one that already had the name, or otherwise the one with the lowest id.
    Credits are reassigned to it; an actor credited twice on a title keeps the lowest credit order.

    Args:
        renames: two columns, the unique current name and its final name or null, as from ``resolve_renames``.
    """
    people = store.require(*CATALOG)[PEOPLE.name]
    final_names = materialize(
        people.join(
            renames.toDF("nombre_completo", "final_name"), "nombre_completo", "left"
        ).selectExpr(
            "id_persona AS old_id",
            "coalesce(final_name, nombre_completo) AS name",
            "(final_name <> nombre_completo) IS TRUE AS renamed",
        )
    )
    survivors = materialize(
        final_names.groupBy("name").agg(
            expr("min_by(old_id, struct(renamed, old_id)) AS new_id")
        )
    )
    id_mapping = materialize(
        lookup_join(final_names.filter("renamed"), survivors, "name").filter(
            "old_id <> new_id"
        )
    )
    directors, cast = (
        replace_ids(store[table.name], PEOPLE.id, id_mapping)
        for table in (TITLE_DIRECTORS, TITLE_CAST)
    )
    updated_tables = {
        PEOPLE.name: survivors.select("new_id", "name").toDF(*PEOPLE.columns),
        TITLE_DIRECTORS.name: directors.distinct(),
        TITLE_CAST.name: cast.groupBy(*TITLE_CAST.key).agg(
            F.min("orden_credito").alias("orden_credito")
        ),
    }
    return _validate_and_publish(store, updated_tables)


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delete requests and return the remaining bridge rows with their natural keys."""
    store = delete_members(
        create_scratch_catalog(spark, data_dir),
        read_table(spark, data_dir, "catalog_edits"),
    )
    bridge_df = union_with_label(
        {role.bridge.name: join_member_names(store, role) for role in ROLES},
        "table_name",
    )
    joined_df = lookup_join(
        bridge_df, store[TITLES.name].select(TITLES.id, "show_id"), TITLES.id, "inner"
    )
    return joined_df.select("table_name", "show_id", "member_name")


def restricted_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcomes of type and rating delete requests, blocking codes that titles still reference."""
    catalog = create_scratch_catalog(spark, data_dir, *CODE_ENTITIES.values(), TITLES)
    return delete_unused_codes(catalog, read_table(spark, data_dir, "catalog_edits"))[
        CODE_DELETIONS
    ].drop("old_id")


def cascade_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rekey requests and return the director and cast bridge tables, flagging changed rows."""
    store = rekey_members(
        create_scratch_catalog(spark, data_dir),
        read_table(spark, data_dir, "catalog_edits"),
    )
    bridges = {
        table.name: store[table.name].select(*table.key)
        for table in (TITLE_DIRECTORS, TITLE_CAST)
    }
    bridge_df = union_with_label(bridges, "table_name")
    # New ids were unused before the update, so any row that contains one was rekeyed.
    for name, applied in _split_by_table(store[REKEYS], _REKEYABLE_ENTITIES).items():
        key = CATALOG[name].id
        bridge_df = lookup_join(
            bridge_df, applied.selectExpr(f"new_id AS {key}", f"true AS new_{key}"), key
        )
    return bridge_df.selectExpr(
        "table_name",
        "id_titulo",
        "id_persona",
        "coalesce(new_id_titulo, new_id_persona, false) AS rekeyed",
    )


def rename_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve chains of person renames to their final names so that people can be merged in a single commit."""
    return resolve_renames(read_table(spark, data_dir, "catalog_edits"))


def people_rename_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the person renames, skipping circular ones, and return the people with their credit counts."""
    renames = resolve_renames(read_table(spark, data_dir, "catalog_edits")).select(
        "old_name", "final_name"
    )
    store = rename_people(create_scratch_catalog(spark, data_dir), renames)
    people = store[PEOPLE.name]
    for table, count_column in ((TITLE_DIRECTORS, "directed"), (TITLE_CAST, "acted")):
        counts = (
            store[table.name].groupBy(PEOPLE.id).agg(count("*").alias(count_column))
        )
        people = people.join(counts, PEOPLE.id, "left")
    return people.fillna(0)
