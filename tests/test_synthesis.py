"""Tests that automatic normalization discovers known dependencies and is lossless, even on dirty data."""

import math
import random

import duckdb
import pytest

from tablewright.operators.frames import inline_table
from tablewright.operators.synthesis import decompose, discover_decomposition, recompose
from tablewright.plans.quality.discovery import (
    SCHEMA_SCRIPT,
    normalize_automatically,
    rebuild_flat_table,
    third_normal_form_synthesis,
)
from tablewright.sources.store import open_store
from tablewright.sources.tables import FLAT_SOURCES, read_table
from tests.support import to_multiset, read_rows


@pytest.fixture(scope="module")
def visits(spark):
    """Return visits where guest determines badge and town, and town determines region. One row violates guest -> town."""
    rng = random.Random(2)
    rows = []
    for row_no in range(600):
        guest = rng.randrange(60)
        town = 11 if row_no == 7 else guest % 12
        tags = ", ".join(rng.sample(["red", "green", "blue"], rng.randint(1, 3)))
        rows.append(
            (
                row_no,
                guest,
                f"B{guest}",
                town,
                "NS"[town % 2],
                tags,
                row_no == 9,
                rng.randrange(5),
            )
        )
    return inline_table(
        spark,
        rows,
        "row_no bigint, guest int, badge string, town int, region string, tags string, late boolean, n int",
    )


def test_decomposition_extracts_entities_without_transitive_dependencies(visits):
    decomposition = discover_decomposition(visits, "visits", "row_no")

    assert decomposition.lists == ["tags"]
    assert decomposition.entities == {"guest": ["badge", "town"], "town": ["region"]}
    assert decomposition.fact_columns == ["row_no", "guest", "late", "n"]
    assert to_multiset(
        decompose(visits, decomposition)["visits_guest_exceptions"].select(
            "row_no", "town"
        )
    ) == to_multiset([(7, 11)])


def test_normalized_tables_are_published_with_valid_ddl(spark, visits, tmp_path):
    summary_df = normalize_automatically(open_store(spark, tmp_path), visits, "visits")

    row_counts = {name: df.count() for name, df in open_store(spark, tmp_path).items()}
    assert dict(summary_df.select("table_name", "row_count").collect()) == row_counts
    assert to_multiset(rebuild_flat_table(open_store(spark, tmp_path))) == to_multiset(
        visits
    )
    with duckdb.connect() as connection:
        # DuckDB does not support cascading deletes.
        connection.execute(
            (tmp_path / SCHEMA_SCRIPT).read_text().replace(" ON DELETE CASCADE", "")
        )
        assert {
            name for (name,) in connection.execute("SHOW TABLES").fetchall()
        } == row_counts.keys()


def test_composite_key_dependency_is_extracted_to_separate_table(spark, tmp_path):
    rng = random.Random(3)
    prices = {
        (shop, product): rng.randrange(1000) / 4
        for shop in range(12)
        for product in range(30)
    }
    sampled_keys = rng.choices(list(prices), k=9000)
    rows = [
        (row_no, *key, prices[key], rng.randrange(9))
        for row_no, key in enumerate(sampled_keys)
    ]
    sales_df = inline_table(
        spark,
        [*rows, (-1, 0, None, 1.0, 1)],
        "row_no bigint, shop int, product int, price double, n int",
    )

    summary_df = normalize_automatically(open_store(spark, tmp_path), sales_df, "sales")

    summary_by_table = {
        row.table_name: (row["columns"], row.parent_tables, row.row_count)
        for row in summary_df.collect()
    }
    assert summary_by_table["sales_shop_product"] == ("shop,product,price", "", 360)
    assert summary_by_table["sales"] == (
        "row_no,shop,product,n",
        "sales_shop_product",
        9001,
    )
    assert to_multiset(rebuild_flat_table(open_store(spark, tmp_path))) == to_multiset(
        sales_df
    )


@pytest.mark.parametrize("source", FLAT_SOURCES)
def test_decompose_and_recompose_round_trip(spark, dirty_dir, source):
    flat_df = read_table(spark, dirty_dir, source)
    decomposition = discover_decomposition(flat_df, "flat", "row_no")

    def clean_value(column, value):
        if column in decomposition.lists:
            return (
                ", ".join(
                    " ".join(item.split())
                    for item in (value or "").split(",")
                    if item.strip()
                )
                or None
            )
        if isinstance(value, float) and math.isnan(value):
            return None
        return value.strip() if isinstance(value, str) else value

    assert decomposition.entities or decomposition.lists
    assert to_multiset(
        recompose(decompose(flat_df, decomposition), decomposition)
    ) == to_multiset(
        [clean_value(*cell) for cell in row.items()]
        for row in read_rows(dirty_dir, source)
    )


def test_synthesis_recovers_manual_sales_schema_and_catalog_list_columns(
    spark, larger_sample_dir
):
    columns_by_table = {
        row.table_name: row["columns"]
        for row in third_normal_form_synthesis(spark, larger_sample_dir).collect()
    }

    assert (
        columns_by_table["invoice_lines_invoice_no"]
        == "invoice_no,invoice_date,customer_id"
    )
    assert columns_by_table["invoice_lines_customer_id"] == "customer_id,country"
    assert columns_by_table["invoice_lines_stock_code"].startswith(
        "stock_code,description"
    )
    assert {
        "titles_director",
        "titles_cast_names",
        "titles_country",
        "titles_listed_in",
    } <= columns_by_table.keys()


def test_empty_sources_are_not_decomposed(spark, empty_dir):
    summary_df = third_normal_form_synthesis(spark, empty_dir).select(
        "table_name", "row_count"
    )

    assert to_multiset(summary_df) == to_multiset(
        [("titles", 0), ("invoice_lines", 0), ("encounters", 0)]
    )


def test_dependent_columns_share_one_shuffle_per_key(spark, shuffled_rows):
    flat_df = spark.range(60_000).selectExpr(
        "id AS row_no",
        *(f"pmod(hash(id, {i}), 5000) AS key{i}" for i in range(4)),
        *(f"double(pmod(hash({i}, id), 100)) AS reading{i}" for i in range(12)),
        "string(key0 % 50) AS kind",
    )

    assert discover_decomposition(flat_df, "t", "row_no").entities == {"key0": ["kind"]}
    assert 0 < shuffled_rows() < 12 * 60_000
