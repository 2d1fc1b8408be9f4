"""Tests for the stores, scripts and database tables written by the sales jobs."""

import duckdb
import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tablewright.errors import PublishError
from tablewright.plans.duckdb_terms import SALES_CTES
from tablewright.plans.sales.normalize import (
    normalize_sales,
    read_customer_lines,
    sales_products,
)
from tablewright.sources import jdbc
from tablewright.workspace import materialize_all
from tests.support import get_physical_plan, run_sql, write_inputs


def expected_rows(folder, query):
    return run_sql(folder, f"WITH {SALES_CTES} {query}")[1]


@pytest.fixture(scope="module")
def tables(spark, dirty_dir):
    return materialize_all(
        spark, normalize_sales(read_customer_lines(spark, dirty_dir))
    )


def test_products_scan_prunes_columns_and_pushes_down_filters(spark, sample_dir):
    plan = get_physical_plan(sales_products(spark, sample_dir))

    assert (
        "ReadSchema: struct<stock_code:string,description:string,customer_id:string>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(customer_id)" in plan


@pytest.fixture
def database(spark):
    embedded_db = jdbc.create_embedded_database(spark)
    jdbc.replace_tables(
        spark, embedded_db, {"parents": spark.range(1), "kids": spark.range(2)}
    )
    return embedded_db


def sizes(spark, database):
    return [
        jdbc.count_rows_and_nulls(spark, database, name, ["id"]).first().row_count
        for name in ("parents", "kids")
    ]


def test_database_tables_are_replaced_atomically(spark, database):
    failing_df = spark.range(1).selectExpr("int(raise_error('lost')) AS id")
    with pytest.raises(PySparkException):
        jdbc.replace_tables(
            spark, database, {"parents": spark.range(5), "kids": failing_df}
        )
    assert sizes(spark, database) == [1, 2]

    jdbc.replace_tables(
        spark, database, {"parents": spark.range(3), "kids": spark.range(4)}
    )
    assert sizes(spark, database) == [3, 4]


def test_failed_table_swap_is_rolled_back(spark, database):
    with jdbc.transaction(spark, database) as connection:
        connection.createStatement().executeUpdate(
            "CREATE VIEW blocker AS SELECT * FROM parents"
        )

    with pytest.raises(Py4JJavaError):
        jdbc.replace_tables(
            spark, database, {"parents": spark.range(5), "kids": spark.range(5)}
        )
    assert sizes(spark, database) == [1, 2]


def test_unreachable_database_raises_without_leaking_password(spark):
    # The password is a dummy value.
    unreachable_db = jdbc.Database("jdbc:nowhere://host/sales?password=made-up")

    with pytest.raises(
        PublishError, match="cannot reach the database at jdbc:nowhere://host/sales"
    ) as exc_info:
        jdbc.replace_tables(spark, unreachable_db, {"parents": spark.range(1)})
    assert "made-up" not in f"{exc_info.value} {unreachable_db}"
