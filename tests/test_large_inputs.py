"""Tests for the main jobs' large-table code paths and how many times they scan their sources."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import udf

import tablewright
from tablewright.plans.catalog.flat_view import catalog_flat_view
from tablewright.plans.hospital import expected_sql as hospital_sql
from tablewright.plans.hospital.load import hospital_load
from tablewright.plans.hospital.scheduling import appointment_pairs
from tablewright.sources.tables import read_table
from tests.support import to_multiset, get_physical_plan, run_sql

pytestmark = pytest.mark.usefixtures("as_if_large")


def with_read_counter(df):
    """Return an instrumented DataFrame and a function that reports how many times it has been scanned."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    count_row = udf(lambda _: rows_read.add(1) or True, "boolean").asNondeterministic()
    return df.where(count_row("row_no")), lambda: rows_read.value / df.count()


def format_column_types(df):
    return " ".join(data_type for _, data_type in df.dtypes)


def test_appointment_candidates_are_not_shuffled_after_join(spark, dirty_dir):
    result_df = appointment_pairs(spark, dirty_dir)

    assert len(re.findall(r"\w+Join", get_physical_plan(result_df))) == 1
    assert to_multiset(result_df) == to_multiset(
        run_sql(dirty_dir, hospital_sql.APPOINTMENT_PAIRS)[1]
    )


def test_relational_jobs_avoid_python_udfs_and_cross_joins():
    root = Path(tablewright.__file__).parent
    packages = ("functions", "operators", "plans", "sources", "streaming")
    banned_pattern = re.compile(
        r"udf\(|(map|apply)In(Pandas|Arrow)|\.rdd\b|crossJoin|CROSS JOIN|localCheckpoint"
    )
    modules = [
        path
        for name in packages
        for path in (root / name).rglob("*.py")
        if path.stem != "expected_sql"
    ]

    assert len(modules) > 50
    assert [
        path.name
        for path in modules
        if banned_pattern.search(path.read_text(encoding="utf-8"))
    ] == []
