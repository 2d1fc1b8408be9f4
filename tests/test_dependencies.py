"""Tests for declaring, auditing and discovering multi-column functional dependencies."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import duckdb
import pytest

from tablewright.errors import InputError
from tablewright.operators.declared_split import design_tables
from tablewright.operators.dependencies import find_dependency_violations
from tablewright.operators.dependency_search import find_minimal_dependencies
from tablewright.operators.frames import inline_table
from tablewright.plans.quality.declared import rejects_table_name, split_by_dependencies
from tablewright.sources.store import open_store
from tests.support import to_multiset

ORDERS_SCHEMA = "row_no bigint, order_no int, shop string, product string, price double, remark string"
ORDER_ROWS = [
    (5, 1, "a", "x", 0.0, "ignored"),
    (6, 2, "a", "x", -0.0, None),
    (7, 3, "a", "x", 9.0, None),
    (8, 4, "a", None, 1.0, None),
    (9, 5, "b", "x", float("nan"), None),
    (10, 6, "b", "x", None, None),
]


def test_split_by_dependencies_writes_tables_foreign_keys_and_rejects(spark, tmp_path):
    dependencies = [
        ("order_no", ["shop", "product", "price"]),
        (["product", "shop"], "price"),
    ]

    summary_df = split_by_dependencies(
        open_store(spark, tmp_path),
        inline_table(spark, ORDER_ROWS, ORDERS_SCHEMA),
        dependencies,
        "t",
    )

    store = open_store(spark, tmp_path)
    assert to_multiset(summary_df) == to_multiset(
        [
            ("shop,product", "price", 2, 1, 1, 1),
            ("order_no", "shop,product", 6, 0, 0, 0),
        ]
    )
    assert to_multiset(store["t_shop_product"]) == to_multiset(
        [("a", "x", 0.0), ("b", "x", None)]
    )
    assert to_multiset(
        store[rejects_table_name("t_shop_product")].select("row_no", "problem")
    ) == to_multiset([(7, "overruled"), (8, "keyless")])
    ddl = (tmp_path / "schema.sql").read_text()
    assert 'FOREIGN KEY ("shop", "product") REFERENCES t_shop_product' in ddl
    duckdb.connect().execute(ddl)


def test_shared_dependent_of_equivalent_keys_is_assigned_to_one_table():
    tables = design_tables(
        dict.fromkeys("abc", "int"), [("a", ["b", "c"]), ("b", ["a", "c"])], "t"
    )

    assert {name: table.columns for name, table in tables.items()} == {
        "t_a": ["a", "b", "c"],
        "t_b": ["b", "a"],
    }


def test_unknown_column_raises_input_error():
    with pytest.raises(InputError, match="unknown columns cost"):
        design_tables({"shop": "string"}, [("shop", "cost")], "t")


def test_finds_violations_of_composite_determinant(spark):
    violations_df = find_dependency_violations(
        inline_table(spark, ORDER_ROWS[:4], ORDERS_SCHEMA),
        ["shop", "product"],
        ["price"],
    )

    assert to_multiset(violations_df) == to_multiset([("a", "x", 2, 3, 1)])


def test_dependency_search_matches_brute_force(spark):
    rng = random.Random(1)
    columns = "abcdef"
    rows = []
    for _ in range(600):
        a, b, c = (rng.randrange(4) for _ in range(3))
        rows.append(
            (
                a or None,
                b,
                c,
                (a + b + (rng.random() < 0.03)) % 4,
                (a * b + c) % 3,
                rng.randrange(40),
            )
        )

    def compute_stats(key, dependent):
        groups = defaultdict(Counter)
        for row in (dict(zip(columns, row)) for row in rows):
            groups[tuple(row[name] for name in key)][row[dependent]] += 1
        return (
            600,
            len(groups),
            600 - sum(max(counts.values()) for counts in groups.values()),
        )

    keys = (
        frozenset(key) for size in range(1, 6) for key in combinations(columns, size)
    )
    candidate_stats = {
        (key, name): compute_stats(key, name)
        for key in keys
        for name in columns
        if name not in key
    }
    satisfied = {
        candidate: stats
        for candidate, stats in candidate_stats.items()
        if stats[2] <= 30
    }
    non_minimal = {
        (key, name)
        for key, name in satisfied
        for other_key, other_name in satisfied
        if name == other_name and other_key < key
    }

    actual = find_minimal_dependencies(
        inline_table(spark, rows, ", ".join(f"{name} int" for name in columns)),
        Fraction(1, 20),
    )

    assert {len(key) for key, _ in actual} >= {2, 3}
    assert actual == {
        candidate: satisfied[candidate] for candidate in satisfied.keys() - non_minimal
    }


def test_dependency_search_on_large_table_is_exact_without_per_candidate_shuffle(
    spark, shuffled_rows
):
    df = spark.range(60_000).selectExpr(
        "IF(id % 20 = 0, NULL, string(pmod(hash(id, 1), 150))) AS a",
        "IF(id % 19 = 0, 0, pmod(hash(id, 2), 150)) AS b",
        "string(pmod(hash(a, b, id % 25 = 0), 3000)) AS part",
        "pmod(hash(id, 3), 400) / 4 AS high",
        "pmod(hash(id, 4), 3) AS value",
    )
    connection, candidate_stats = duckdb.connect(), {}
    connection.register("t", df.toArrow())
    for key in (
        frozenset(key) for size in range(1, 5) for key in combinations(df.columns, size)
    ):
        for name in set(df.columns) - key:
            value_counts_sql = (
                f"SELECT {', '.join(key)}, {name}, count(*) AS n FROM t GROUP BY ALL"
            )
            key_counts_sql = f"SELECT sum(n) AS total, max(n) AS most FROM ({value_counts_sql}) GROUP BY {', '.join(key)}"
            totals_sql = f"SELECT sum(total), count(*), sum(total - most) FROM ({key_counts_sql})"
            candidate_stats[key, name] = connection.execute(totals_sql).fetchall()[0]
    satisfied = {
        candidate: stats
        for candidate, stats in candidate_stats.items()
        if stats[2] <= 3_000
    }
    non_minimal = {
        (key, name)
        for key, name in satisfied
        for other_key, other_name in satisfied
        if name == other_name and other_key < key
    }

    actual = find_minimal_dependencies(df, Fraction(1, 20))

    assert (frozenset("ab"), "part") in actual
    assert actual == {
        candidate: satisfied[candidate] for candidate in satisfied.keys() - non_minimal
    }
    assert 0 < shuffled_rows() < 20 * 60_000
