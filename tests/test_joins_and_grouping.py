import re
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, count, count_if, desc, spark_partition_id

from tablewright.operators.frames import inline_table
from tablewright.operators.grouping import (
    first_per_key,
    last_per_key,
    mode_per_key,
    top_n_per_key,
)
from tablewright.operators.joins import (
    combinations,
    lookup_join,
    lookup_scalar,
    tiled_join,
)
from tests.support import to_multiset, create_single_column_df, get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")

NUM_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 1 and another third have a null key."""
    return spark.range(NUM_ROWS).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def labels(spark):
    return spark.range(-1, NUM_ROWS // 2).selectExpr(
        "nullif(id, -1) AS key", "string(id) AS label"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(skewed, labels, how):
    result_df = lookup_join(skewed, labels, "key", how)

    assert "_salt" in get_physical_plan(result_df)
    assert to_multiset(result_df) == to_multiset(
        skewed.join(labels, "key", how).select(*result_df.columns)
    )


def test_null_safe_lookup_join_matches_nulls_and_distributes_hot_keys(skewed, labels):
    result_df = lookup_join(skewed, labels, "key", null_safe=True)
    partition_counts = (
        result_df.groupBy(spark_partition_id())
        .agg(count("*"), count_if(col("label") == "-1"))
        .collect()
    )

    assert (
        sum(null_match_count for *_, null_match_count in partition_counts)
        == NUM_ROWS // 3
    )
    assert max(row_count for _, row_count, _ in partition_counts) < NUM_ROWS / 3


def test_lookup_join_broadcasts_small_table_without_salting(spark, configure, skewed):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    plan = get_physical_plan(
        lookup_join(
            skewed, inline_table(spark, [(1, "a")], "key bigint, label string"), "key"
        )
    )

    assert "BroadcastHashJoin" in plan
    assert "_salt" not in plan


def test_small_input_prefilters_large_lookup_table_with_broadcast_semi_join(
    spark, configure, labels
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    result_df = lookup_join(
        inline_table(spark, [(7,), (7,), (-9,), (None,)], "key bigint"),
        labels,
        "key",
        null_safe=True,
    )

    assert re.search("BroadcastHashJoin .* LeftSemi", get_physical_plan(result_df))
    assert to_multiset(result_df) == to_multiset(
        [(7, "7"), (7, "7"), (-9, None), (None, "-1")]
    )


def test_lookup_scalar_raises_only_when_duplicate_key_is_referenced(spark):
    lookup_df = inline_table(
        spark, [(1, "once"), (2, "twice"), (3, "twice")], "id bigint, value string"
    )

    result_df = lookup_scalar(
        create_single_column_df(spark, ["once", "never", None]),
        lookup_df,
        "value",
        "id",
    )
    assert to_multiset(result_df.drop("value")) == to_multiset(
        enumerate([1, None, None])
    )
    with pytest.raises(PySparkException, match="several rows have value twice"):
        lookup_scalar(
            create_single_column_df(spark, ["twice"]), lookup_df, "value", "id"
        ).collect()


def test_tiled_join_matches_plain_join(spark):
    left_df = spark.range(90).selectExpr(
        "id AS a", "CASE WHEN id < 40 THEN 0 WHEN id < 60 THEN -1 ELSE id END AS key"
    )
    right_df = spark.range(90).selectExpr(
        "id AS b", "CASE WHEN id < 25 THEN 0 WHEN id > 50 THEN id END AS key"
    )

    assert to_multiset(
        tiled_join(left_df, right_df, "key", tile_rows=8)
    ) == to_multiset(left_df.join(right_df, "key"))


def test_combinations_match_cartesian_product(spark):
    pairs_df = combinations(
        spark.range(23).toDF("a"), spark.range(11).toDF("b"), tile_rows=4
    )

    assert to_multiset(pairs_df) == to_multiset(product(range(23), range(11)))


def test_first_and_last_per_key_return_entire_rows_including_nulls(spark):
    df = inline_table(
        spark,
        [("k", 2, "x", None), ("k", 1, None, 5), (None, 3, "y", 6)],
        "key string, n int, a string, b int",
    )

    assert to_multiset(first_per_key(df, "key", "n")) == to_multiset(
        [("k", 1, None, 5), (None, 3, "y", 6)]
    )
    assert to_multiset(last_per_key(df, "key", ["n", "b"])) == to_multiset(
        [("k", 2, "x", None), (None, 3, "y", 6)]
    )


def test_mode_ignores_null_and_breaks_ties_by_code_point(spark):
    values_by_key = {
        "tie": ["b", "a", "b", "a"],
        "rare": [None, None, "z"],
        "none": [None],
        "empty": ["", "", "a"],
    }
    df = inline_table(
        spark,
        [(key, v) for key, values in values_by_key.items() for v in values],
        "key string, value string",
    )

    assert dict(mode_per_key(df, "key", "value").collect()) == {
        "tie": "a",
        "rare": "z",
        "none": None,
        "empty": "",
    }


def test_top_n_per_key_applies_partial_limit_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_n_per_key(skewed, "key", [desc("id")], 3, "rank")
    )
