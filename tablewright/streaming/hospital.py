"""Constraint checks on the medication order and ward stay streams.

Duplicates and late rows must be handled after any delay, so these streams have no watermark and keep
every row ID in state indefinitely.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from tablewright.operators.joins import lookup_join
from tablewright.sources.store import Snapshot, open_store
from tablewright.sources.tables import read_table, read_table_stream
from tablewright.streaming.sinks import run_available_now, create_store_writer
from tablewright.workspace import new_scratch_path

DAILY_SUMMARY = "daily_violations"
STAYS = "stays"
CHECKED_ORDERS = "checked_orders"
RECEIVED_ORDERS = "received_orders"
ORPHAN_ORDERS = "orphan_orders"

# Maps each daily metric to the SQL predicate for the orders it counts.
_DAILY_COUNTS = {
    "order_count": "true",
    "missing_stay": "stay_id IS NULL",
    "unknown_brand": "brand_name IS NOT NULL AND in_formulary IS NULL",
    "bad_duration": "duration_days <= 0",
}
_ORDER_COLUMNS = ("order_no", "stay_id", "ordered_at")
_STAY_COLUMNS = ("stay_id", "patient_id", "admitted_at", "discharged_at")


def current_summary(store: Snapshot) -> dict[str, DataFrame]:
    """Return daily totals by summing the per-batch counts appended by ``create_violations_writer``."""
    grouped_by_date = store.require(DAILY_SUMMARY)[DAILY_SUMMARY].groupBy("order_date")
    return {
        DAILY_SUMMARY: grouped_by_date.agg(
            *(F.sum(name).alias(name) for name in _DAILY_COUNTS)
        )
    }


def create_violations_writer(
    orders: DataFrame, formulary: DataFrame, root: str
) -> DataStreamWriter:
    """Create a writer that counts orders and constraint violations by order date, including late-arriving orders."""
    brands = formulary.selectExpr("brand_name", "true AS in_formulary").distinct()

    def stage_counts(store: Snapshot, batch_df: DataFrame) -> Snapshot:
        grouped_by_date = lookup_join(batch_df, brands, "brand_name").groupBy(
            expr("date(ordered_at) AS order_date")
        )
        counts = grouped_by_date.agg(
            *(
                expr(f"count_if({predicate}) AS {name}")
                for name, predicate in _DAILY_COUNTS.items()
            )
        )
        return store.stage(append={DAILY_SUMMARY: counts})

    deduplicated_orders = orders.select(
        *_ORDER_COLUMNS, "brand_name", "duration_days"
    ).dropDuplicates(["order_no"])
    return create_store_writer(deduplicated_orders, root, stage_counts, current_summary)


def _stage_order_check(store: Snapshot, events: DataFrame) -> Snapshot:
    orders = events.filter("order_no IS NOT NULL").select(
        "order_no", "stay_id", "patient_id", "outcome"
    )
    return store.stage(
        append={
            STAYS: events.filter("order_no IS NULL").select(*_STAY_COLUMNS),
            RECEIVED_ORDERS: orders.filter("outcome IS NULL").select(
                "order_no", "stay_id"
            ),
            CHECKED_ORDERS: orders.filter("outcome IS NOT NULL"),
        }
    )


def order_check_writer(
    orders: DataFrame, stays: DataFrame, root: str, salts: int = 4
) -> DataStreamWriter:
    """Create a writer that publishes each order to ``checked_orders`` no earlier than its parent stay.

    The stream-stream join holds both inputs in keyed state, so each micro-batch accesses only the stays it references
    and reads no stored table.

    Args:
        salts: Number of salt buckets used to spread a stay's orders across state partitions. The stay is replicated
            to every bucket. Must not change during the lifetime of a stream.
    """
    orders = orders.select(*_ORDER_COLUMNS)
    stays = stays.select(*_STAY_COLUMNS)
    salted_orders = orders.withColumn("salt", expr(f"pmod(hash(order_no), {salts})"))
    salted_stays = stays.withColumn("salt", expr(f"explode(sequence(0, {salts - 1}))"))
    outcome_expr = "IF(ordered_at < admitted_at OR ordered_at > discharged_at, 'outside_stay', 'linked')"
    matched_orders = salted_orders.join(salted_stays, ["stay_id", "salt"]).withColumn(
        "outcome", expr(outcome_expr)
    )
    received_orders = orders.withColumn(
        "outcome", expr("IF(stay_id IS NULL, 'no_reference', NULL)")
    )
    events = matched_orders.unionByName(
        received_orders, allowMissingColumns=True
    ).unionByName(stays, allowMissingColumns=True)
    deduplicated_events = events.drop("salt", "ordered_at").dropDuplicates(
        ["order_no", "stay_id", "outcome"]
    )
    return create_store_writer(
        deduplicated_events, root, _stage_order_check, output_mode="append"
    )


def get_pending_orders(store: Snapshot) -> DataFrame:
    """Return the orders whose parent stay has not arrived yet."""
    return store.require(RECEIVED_ORDERS)[RECEIVED_ORDERS].join(
        store[CHECKED_ORDERS], "order_no", "left_anti"
    )


def report_orphans(store: Snapshot) -> DataFrame:
    """Write pending orders to ``orphan_orders`` and return the outcomes of all orders.

    Call this after both streams have stopped. Orphans remain pending, so a later run can still match them.
    """
    pending_orders = get_pending_orders(store)
    orphans = pending_orders.selectExpr(
        "order_no", "stay_id", "bigint(NULL) AS patient_id", "'orphan' AS outcome"
    )
    store = store.commit(replace={ORPHAN_ORDERS: orphans})
    return store[CHECKED_ORDERS].unionByName(store[ORPHAN_ORDERS])


def stream_daily_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the medication orders into the daily summary and return it."""
    root = new_scratch_path(spark, "violations")
    orders = read_table_stream(spark, data_dir, "medication_orders")
    run_available_now(
        create_violations_writer(orders, read_table(spark, data_dir, "formulary"), root)
    )
    return current_summary(open_store(spark, root))[DAILY_SUMMARY]


def stream_order_parent_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available orders and stays, and return each order's referential integrity outcome."""
    root = new_scratch_path(spark, "order-check")
    orders, stays = (
        read_table_stream(spark, data_dir, name)
        for name in ("medication_orders", "ward_stays")
    )
    run_available_now(order_check_writer(orders, stays, root))
    return report_orphans(open_store(spark, root))
