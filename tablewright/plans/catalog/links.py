"""Link people, countries and genres to titles by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablewright.functions.labels import decode_label
from tablewright.operators.cleaning import drop_null_keys
from tablewright.operators.frames import union_with_label
from tablewright.operators.joins import max_id_per_key, lookup_join
from tablewright.plans.catalog.normalize import create_scratch_catalog
from tablewright.plans.catalog.schema import CATALOG, LIST_ENTITIES, ROLES, TITLES
from tablewright.plans.requests import IS_INSERTED, RequestLog
from tablewright.schema import Tables
from tablewright.sources.store import Snapshot
from tablewright.sources.tables import read_table
from tablewright.workspace import materialize

LINK_LOG = RequestLog("links", "link_no")

_LINK_KEY = ["link_kind", TITLES.id, "member_id"]


def _resolve_names(tables: Tables, links: DataFrame) -> DataFrame:
    members = union_with_label(
        {
            table.name: tables[table.name].toDF("member_id", "link_name")
            for table in LIST_ENTITIES.values()
        },
        "member_table",
    )
    member_table = decode_label(
        "link_kind", {role.kind: role.members.name for role in ROLES}, ""
    )
    with_title_id = lookup_join(
        links, max_id_per_key(tables[TITLES.name], "show_id", TITLES.id), "show_id"
    )
    return lookup_join(
        with_title_id.withColumn("member_table", member_table),
        members,
        ["member_table", "link_name"],
    )


def classify_links(tables: Tables, links: DataFrame) -> DataFrame:
    """Resolve each request's title and member ids and set its ``outcome``: ``unresolved``, ``exists`` or ``inserted``.

    Names are matched exactly. If several requests add the same new pair, the lowest ``link_no`` is inserted.
    """
    resolved = materialize(_resolve_names(tables, links))
    existing = union_with_label(
        {
            role.kind: tables[role.bridge.name]
            .select(*role.bridge.key)
            .toDF(*_LINK_KEY[1:])
            for role in ROLES
        },
        "link_kind",
    )
    requested = (
        drop_null_keys(resolved, _LINK_KEY)
        .groupBy(*_LINK_KEY)
        .agg(F.min("link_no").alias("link_no"))
    )
    # The bridge tables are the large side, so filter them to the requested pairs before the anti-join.
    new_links = requested.join(
        existing.join(requested, _LINK_KEY, "left_semi"), _LINK_KEY, "left_anti"
    )
    return resolved.join(
        new_links.selectExpr("link_no", "true AS is_new"), "link_no", "left"
    ).selectExpr(
        "link_no",
        "link_kind",
        "id_titulo",
        "member_id",
        """CASE WHEN id_titulo IS NULL OR member_id IS NULL THEN 'unresolved'
                WHEN is_new THEN 'inserted' ELSE 'exists' END AS outcome""",
        "IF(is_new AND link_kind = 'cast', credit_order, NULL) AS orden_credito",
        "IF(is_new AND link_kind = 'country', coalesce(is_primary, false), NULL) AS es_primario",
    )


def insert_links(store: Snapshot, links: DataFrame) -> Snapshot:
    """Append new links to a stored catalog's bridge tables and log every request. Safe to retry."""
    classified = materialize(
        classify_links(store.require(*CATALOG), LINK_LOG.unseen(store, links))
    )
    inserted = classified.filter(IS_INSERTED)
    bridge_rows = {
        role.bridge.name: role.bridge.conform(
            inserted.filter(col("link_kind") == role.kind).withColumnRenamed(
                "member_id", role.members.id
            )
        )
        for role in ROLES
    }
    return LINK_LOG.commit(store, classified, bridge_rows)


def catalog_links_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the requested links into the catalog's bridge tables and return the outcome of each request."""
    store = insert_links(
        create_scratch_catalog(spark, data_dir),
        read_table(spark, data_dir, "title_links"),
    )
    return store[LINK_LOG.name].drop("link_kind")
