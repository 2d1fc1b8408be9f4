import random

import pytest

from tablewright.operators.dimensions import (
    build_first_seen_dimension,
    find_new_members,
    build_sorted_dimension,
    with_value_ids,
)
from tablewright.operators.frames import inline_table
from tablewright.operators.numbering import (
    limit_by_position,
    with_file_row_number,
    with_row_number,
    number_sorted,
)
from tests.odd_rows import ASTRAL, LIGATURE
from tests.support import to_multiset, create_single_column_df, get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


def _random_sorted_keys(bits):
    rng = random.Random(bits)
    return sorted({rng.getrandbits(bits) - 2 ** (bits - 1) for _ in range(2000)})


@pytest.mark.parametrize(
    "bits",
    [12, 22, 30, 64],
    ids=["two blocks", "some blocks", "two levels", "all levels"],
)
def test_ids_are_consecutive_for_sparse_positions(spark, bits):
    positions = _random_sorted_keys(bits)
    numbered_df = with_row_number(
        create_single_column_df(spark, positions, "bigint").repartition(5),
        "value",
        "id",
        after=10,
    )

    assert to_multiset(numbered_df.select("id", "value")) == to_multiset(
        enumerate(positions, start=11)
    )
    assert "SinglePartition" not in get_physical_plan(numbered_df)


@pytest.mark.parametrize("limit", [0, 777, 5000])
def test_limit_by_position_returns_first_rows(spark, limit):
    positions = _random_sorted_keys(30)
    limited_df = limit_by_position(
        create_single_column_df(spark, positions, "bigint").repartition(5),
        "value",
        limit,
    )

    assert to_multiset(limited_df) == to_multiset(enumerate(positions[:limit]))


def test_sorted_ids_span_partitions_with_skewed_leading_column(spark):
    rows = [("hot" if index % 2 else f"k{index % 97}", index) for index in range(3000)]
    numbered_df = number_sorted(
        inline_table(spark, rows, "name string, n int").repartition(3),
        ["name", "n"],
        "id",
    )

    assert len(numbered_df.inputFiles()) > 3
    assert to_multiset(numbered_df) == to_multiset(
        (*row, number) for number, row in enumerate(sorted(rows), start=1)
    )


def test_file_row_numbers_follow_natural_sort_order_across_splits(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    lines_by_part = {
        part: [f"{part}-{line}" for line in range(60)] for part in (2, 99999, 100000)
    }
    for part, content in lines_by_part.items():
        (tmp_path / f"part-{part}.txt").write_text("\n".join(content))

    numbered_df = with_file_row_number(spark.read.text(str(tmp_path)), "id")

    expected_lines = [line for content in lines_by_part.values() for line in content]
    assert to_multiset(numbered_df.select("id", "value")) == to_multiset(
        enumerate(expected_lines, start=1)
    )


def test_sorted_dimension_orders_by_code_point(spark):
    names = ["USA", "United Kingdom", "a", LIGATURE, ASTRAL]
    df = create_single_column_df(spark, [None, *reversed(names), "a"])

    assert to_multiset(build_sorted_dimension(df, "value", "id")) == to_multiset(
        enumerate(names, start=1)
    )


def test_null_is_excluded_from_first_seen_dimension_but_gets_value_id(spark):
    df = create_single_column_df(spark, ["b", None, "a", "b"])

    assert to_multiset(
        build_first_seen_dimension(df, "value", "position", "id")
    ) == to_multiset([(1, "b"), (2, "a")])
    assert to_multiset(
        with_value_ids(df, "value", "position", "id").drop("value")
    ) == to_multiset(enumerate([1, 2, 3, 1]))


def test_new_member_ids_start_after_max_id(spark):
    dimension_df = inline_table(spark, [(1, "a"), (7, "c")], "id bigint, value string")
    df = create_single_column_df(spark, ["z", "a", None, "b", "z"])

    assert to_multiset(
        find_new_members(dimension_df, df, "value", "id")
    ) == to_multiset([(8, "b"), (9, "z")])
    assert to_multiset(
        find_new_members(dimension_df, df, "value", "id", "position")
    ) == to_multiset([(8, "z"), (9, "b")])
