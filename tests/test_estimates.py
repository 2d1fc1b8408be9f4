"""Tests that approximate queries stay within their documented error bounds."""

import math

import pytest

from tablewright.operators.profiling import estimate_cardinalities, find_frequent_values
from tablewright.plans.catalog.expected_sql import CATALOG_NORMALIZE
from tablewright.plans.hospital.expected_sql import HOSPITAL_NORMALIZE
from tablewright.plans.quality import expected_sql, profiles
from tablewright.plans.sales.expected_sql import SALES_NORMALIZE
from tests.support import to_multiset, read_rows, run_sql


@pytest.fixture(params=["dirty_dir", "larger_sample_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_cardinalities(spark, folder):
    exact_counts = {
        row[:2]: row[2:] for row in run_sql(folder, expected_sql.EXACT_CARDINALITIES)[1]
    }
    estimates = profiles.approx_column_cardinality(spark, folder).collect()

    assert len(estimates) == 27
    for table, column, non_null_count, estimate in estimates:
        exact_non_null_count, exact_distinct_count = exact_counts.get(
            (table, column), (0, 0)
        )
        assert non_null_count == exact_non_null_count
        assert close(estimate, exact_distinct_count)
        assert min(1, non_null_count) <= estimate <= non_null_count


def test_table_size_forecast(spark, folder):
    exact_counts = {}
    for row_counts_sql in (CATALOG_NORMALIZE, SALES_NORMALIZE, HOSPITAL_NORMALIZE):
        exact_counts.update(
            run_sql(folder, f"SELECT table_name, row_count FROM ({row_counts_sql})")[1]
        )
    forecast = profiles.approx_table_size_forecast(spark, folder).collect()

    assert len(forecast) == 9
    assert all(close(estimate, exact_counts[table]) for table, estimate in forecast)


def test_length_quantiles(spark, folder):
    lengths = {
        row[:2]: row[2] for row in run_sql(folder, expected_sql.EXACT_SORTED_LENGTHS)[1]
    }
    quantiles = profiles.approx_length_quantiles(spark, folder).collect()

    assert len(quantiles) == 66
    for table, column, pct, estimate in quantiles:
        sorted_lengths = lengths.get((table, column))
        assert estimate == (
            sorted_lengths
            and sorted_lengths[math.ceil(len(sorted_lengths) * pct / 100) - 1]
        )


def test_frequent_values(spark, folder):
    line_count = len(read_rows(folder, "raw_invoice_lines"))
    value_counts = run_sql(folder, expected_sql.EXACT_LINE_VALUE_COUNTS)[1]

    assert to_multiset(profiles.approx_frequent_values(spark, folder)) == to_multiset(
        row for row in value_counts if 100 * row[2] >= line_count
    )


def test_sketches_stay_accurate_when_cardinality_far_exceeds_capacity(spark):
    df = spark.range(0, 300_000, 1, 6).selectExpr(
        "IF(id % 100 = 0, '', string(id)) AS value"
    )

    assert close(estimate_cardinalities({"t": df}).first().distinct_estimate, 297_001)
    assert to_multiset(find_frequent_values(df, ["value"], 0.01)) == to_multiset(
        [("value", "", 3000)]
    )
