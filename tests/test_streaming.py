"""Tests for streaming jobs with out-of-order data, multiple micro-batches, restarts and batch replay."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tablewright.sources.store import Snapshot, open_store
from tablewright.sources.tables import read_table, read_table_stream
from tablewright.streaming import catalog, expected_sql, hospital, sales
from tablewright.streaming.sinks import BATCH_COLUMN, run_available_now
from tests.support import create_arrow_table, to_multiset, read_rows, run_sql


class FileStreamSimulator:
    """Simulate a file source by randomly splitting tables into Parquet files and writing them incrementally."""

    def __init__(self, spark, source_dir, folder, names, files=3):
        self.spark = spark
        self.source_dir = source_dir
        self.folder = folder
        self.root = str(folder / "output")
        self.pending = {}
        for name in names:
            rows = read_rows(source_dir, name)
            random.Random(11).shuffle(rows)
            self.pending[name] = [
                create_arrow_table(name, rows[start::files]) for start in range(files)
            ]
            (folder / f"{name}.parquet").mkdir()

    def arrive(self, files=1):
        for name, pending in self.pending.items():
            for _ in range(min(files, len(pending))):
                pq.write_table(
                    pending.pop(),
                    self.folder / f"{name}.parquet" / f"{len(pending)}.parquet",
                )

    def run(self, writer_factory):
        streams = [
            read_table_stream(self.spark, str(self.folder), name, files_per_batch=1)
            for name in self.pending
        ]
        run_available_now(writer_factory(*streams, self.root))
        return open_store(self.spark, self.root)

    def expected(self, sql):
        return to_multiset(run_sql(self.source_dir, sql)[1])


@pytest.fixture
def deliveries(spark, dirty_dir, tmp_path):
    return lambda *names, **options: FileStreamSimulator(
        spark, dirty_dir, tmp_path, names, **options
    )


def run_with_restart(simulator, writer_factory):
    """Fail after the first batch is published but before Spark commits it, then restart and run to completion."""
    original_publish = Snapshot.publish

    def publish_and_fail(snapshot):
        original_publish(snapshot)
        raise RuntimeError("stopped")

    simulator.arrive()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Snapshot, "publish", publish_and_fail)
        simulator.run(writer_factory)
    first_snapshot = open_store(simulator.spark, simulator.root)
    simulator.arrive(files=99)
    return first_snapshot, simulator.run(writer_factory)


def test_staging_appends_each_line_once_partitioned_by_route(spark, deliveries):
    simulator = deliveries("raw_invoice_lines")
    for files in (1, 2):
        simulator.arrive(files)
        simulator.run(sales.staging_writer)

    lines_df = spark.read.parquet(f"{simulator.root}/lines")
    assert to_multiset(
        lines_df.selectExpr("row_no", "route", "* EXCEPT (row_no, route)")
    ) == simulator.expected(expected_sql.STREAM_SALES_STAGING)
    assert len(list(Path(simulator.root, "lines").glob("route=*"))) == 3


def test_late_arriving_lines_update_invoices(deliveries):
    simulator = deliveries("raw_invoice_lines")
    _, store = run_with_restart(simulator, sales.invoices_writer)

    assert to_multiset(
        sales.current_invoices(store)["invoices"].drop(BATCH_COLUMN)
    ) == simulator.expected(expected_sql.STREAM_INVOICES)


def run_with_store_reads_blocked(simulator, writer_factory):
    """Like ``run_with_restart``, but fail if a batch reads any table from the store."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Snapshot, "__getitem__", None)
        return run_with_restart(simulator, writer_factory)


def test_products_do_not_double_count_replayed_lines(deliveries):
    simulator = deliveries("raw_invoice_lines")
    _, store = run_with_store_reads_blocked(simulator, sales.products_writer)

    assert to_multiset(
        sales.current_products(store)["products"].drop(BATCH_COLUMN)
    ) == simulator.expected(expected_sql.STREAM_PRODUCTS)


def test_upsert_ignores_stale_exports_and_compaction_preserves_result(deliveries):
    simulator = deliveries("title_updates", files=9)
    _, store = run_with_restart(simulator, catalog.titles_writer)

    assert to_multiset(catalog.read_titles_with_genres(store)) == simulator.expected(
        expected_sql.STREAM_CATALOG_UPSERT
    )
    assert [len(store.folders(name)) for name in store] == [2, 2]


def test_person_ids_are_stable_and_consecutive(deliveries):
    simulator = deliveries("title_updates")
    first_snapshot, store = run_with_restart(simulator, catalog.people_writer)

    people = sorted(map(tuple, store["personas"].collect()))
    first_batch_people = sorted(map(tuple, first_snapshot["personas"].collect()))
    assert [person_id for person_id, _ in people] == list(range(1, len(people) + 1))
    assert people[: len(first_batch_people)] == first_batch_people
    assert to_multiset(
        catalog.read_people_with_mentions(store).drop("id_persona")
    ) == simulator.expected(expected_sql.PERSON_MENTIONS)


def test_people_dimension_streams_from_single_file_table(spark, dirty_dir):
    people_df = catalog.stream_people_dimension(spark, dirty_dir)

    assert to_multiset(people_df.drop("id_persona")) == to_multiset(
        run_sql(dirty_dir, expected_sql.PERSON_MENTIONS)[1]
    )


def test_daily_counts_deduplicate_orders_across_batches(spark, dirty_dir, deliveries):
    simulator = deliveries("medication_orders", files=2)
    formulary_df = read_table(spark, dirty_dir, "formulary")
    pending = simulator.pending["medication_orders"]
    pending.append(pending[0])
    _, store = run_with_restart(
        simulator,
        lambda orders_df, root: hospital.create_violations_writer(
            orders_df, formulary_df, root
        ),
    )

    summary_df = hospital.current_summary(store)[hospital.DAILY_SUMMARY]
    assert to_multiset(summary_df) == simulator.expected(
        expected_sql.STREAM_DAILY_VIOLATIONS
    )


def test_orders_are_buffered_until_parent_stays_arrive_across_restart(deliveries):
    simulator = deliveries("medication_orders", "ward_stays")
    first_snapshot, store = run_with_store_reads_blocked(
        simulator, hospital.order_check_writer
    )

    published_df = first_snapshot[hospital.CHECKED_ORDERS].filter("stay_id IS NOT NULL")
    assert published_df.join(
        first_snapshot[hospital.STAYS], "stay_id", "left_anti"
    ).isEmpty()
    assert (
        hospital.get_pending_orders(first_snapshot).count()
        > hospital.get_pending_orders(store).count()
    )
    assert to_multiset(hospital.report_orphans(store)) == simulator.expected(
        expected_sql.STREAM_ORDER_PARENT_CHECK
    )
