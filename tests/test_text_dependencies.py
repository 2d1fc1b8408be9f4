"""Tests for functional dependencies between pairs of text columns in a table large enough to be partitioned."""

from itertools import permutations

import duckdb

from tablewright.plans.quality.discovery import find_text_dependencies
from tests.support import to_multiset


def test_column_pair_counts_are_exact_without_per_pair_shuffle(spark, shuffled_rows):
    df = spark.range(60_000).selectExpr(
        *(f"string(pmod(hash(id, {i}), 20000)) AS wide{i}" for i in range(4)),
        "IF(id % 10 = 0, NULL, IF(id % 10 = 1, 'hot', wide0)) AS skewed",
        "nullif(string(id % 7), '0') AS narrow",
    )
    connection, expected = duckdb.connect(), []
    connection.register("t", df.toArrow())
    for determinant, dependent in permutations(df.columns, 2):
        pair_counts_sql = f"SELECT {determinant}, {dependent}, count(*) AS n FROM t WHERE {determinant} IS NOT NULL GROUP BY ALL"
        key_counts_sql = f"SELECT sum(n) AS total, max(n) AS most FROM ({pair_counts_sql}) GROUP BY {determinant}"
        totals = connection.execute(
            f"SELECT sum(total), count(*), sum(total - most) FROM ({key_counts_sql})"
        ).fetchall()[0]
        expected.append((determinant, dependent, *totals))

    assert to_multiset(
        find_text_dependencies(df).drop("nearly_holds").collect()
    ) == to_multiset(expected)
    assert 0 < shuffled_rows() < 10 * 60_000
