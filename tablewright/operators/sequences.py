"""Skew-resistant operators that process each key's rows in order.

A window partitioned by the key would send all rows of the largest key to one task. Instead, the rows are
range-partitioned by (key, order) into evenly sized slices. Windows run within a slice, and state is carried
across slice boundaries through a summary with one row per key and slice.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from tablewright.operators.cleaning import drop_null_keys
from tablewright.operators.frames import as_list
from tablewright.operators.joins import lookup_join
from tablewright.operators.numbering import SLICE_COLUMN, sort_into_slices
from tablewright.workspace import materialize


def asof_join(
    events_df: DataFrame,
    history_df: DataFrame,
    key: str | Sequence[str],
    time_column: str,
    position: str,
    match_column: str,
) -> DataFrame:
    """Join each event to the latest history row with the same key at or before its time, as struct ``match_column``.

    Ties in time are broken by the highest ``position``, a column of both tables that is unique within each. An
    event with a null key or time, or without a preceding history row, gets a null match.
    """
    key = as_list(key)
    events_df = materialize(events_df)
    # Only the history of keys that have an event needs sorting.
    filtered_history_df = lookup_join(
        history_df, events_df.select(*key).distinct(), key, "left_semi"
    )
    candidates_df = materialize(
        drop_null_keys(filtered_history_df, time_column)
    ).select(
        *key,
        time_column,
        position,
        lit(False).alias("_is_event"),
        struct("*").alias(match_column)
    )
    combined_df = events_df.withColumn("_is_event", lit(True)).unionByName(
        candidates_df, allowMissingColumns=True
    )
    # Nulls sort first, so no history row precedes an event with a null time.
    timeline_df = sort_into_slices(
        combined_df, [*key, time_column, "_is_event", position]
    )

    prior_slices_window = (
        Window.partitionBy(*key)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        timeline_df.groupBy(*key, SLICE_COLUMN)
        .agg(
            max_by(match_column, when(~col("_is_event"), col("_place"))).alias(
                "_latest"
            )
        )
        .select(
            *key,
            SLICE_COLUMN,
            last("_latest", ignorenulls=True)
            .over(prior_slices_window)
            .alias("_carried")
        )
        .filter("_carried IS NOT NULL")
    )
    forward_fill_window = (
        Window.partitionBy(*key, SLICE_COLUMN)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline_df.withColumn(
            match_column, last(match_column, ignorenulls=True).over(forward_fill_window)
        )
        .filter("_is_event")
        .join(carryover_df, [*key, SLICE_COLUMN], "left")
        .select(
            *events_df.columns, coalesce(match_column, "_carried").alias(match_column)
        )
    )


def build_scd2_history(
    df: DataFrame, key: str, value_column: str, time_column: str, position: str
) -> DataFrame:
    """Build SCD Type 2 history: one row per run of consecutive equal values per key, ordered by time and position.

    Adds a 1-based ``version_no``, ``valid_from``, ``valid_to`` (the next version's start, or null) and
    ``row_count``. None of the four input columns may be null.
    """
    sliced_df = sort_into_slices(
        df.select(key, value_column, time_column, position),
        [key, time_column, position],
    )

    cross_slice_window = Window.partitionBy(key).orderBy(SLICE_COLUMN)
    slice_window = Window.partitionBy(key, SLICE_COLUMN).orderBy("_place")
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    segments_df = (
        sliced_df.withColumns(
            {
                "_previous": lag(value_column).over(slice_window),
                "_last": F.max("_place").over(full_slice_window),
            }
        )
        .filter(~col("_previous").eqNullSafe(col(value_column)))
        .select(
            key,
            SLICE_COLUMN,
            value_column,
            row_number().over(slice_window).alias("_piece"),
            col(time_column).alias("valid_from"),
            lead(time_column).over(slice_window).alias("valid_to"),
            (
                coalesce(lead("_place").over(slice_window), col("_last") + 1)
                - col("_place")
            ).alias("_rows"),
        )
    )

    # A run that spans a slice boundary is the last segment of one slice and the first segment of the next.
    continues_run = (
        col("_first_value")
        .eqNullSafe(lag("_last_value").over(cross_slice_window))
        .cast("int")
    )
    slice_summary_df = (
        segments_df.groupBy(key, SLICE_COLUMN)
        .agg(
            count("*").alias("_pieces"),
            F.min("valid_from").alias("_start"),
            min_by(value_column, "_piece").alias("_first_value"),
            max_by(value_column, "_piece").alias("_last_value"),
        )
        .withColumns(
            {
                "_new_runs": col("_pieces") - continues_run,
                "_next_start": lead("_start").over(cross_slice_window),
            }
        )
        .select(
            key,
            SLICE_COLUMN,
            "_next_start",
            (F.sum("_new_runs").over(cross_slice_window) - col("_pieces")).alias(
                "_shift"
            ),
        )
    )
    return (
        segments_df.join(slice_summary_df, [key, SLICE_COLUMN])
        .groupBy(key, expr("_shift + _piece AS version_no"), value_column)
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by(coalesce("valid_to", "_next_start"), SLICE_COLUMN).alias("valid_to"),
            F.sum("_rows").alias("row_count"),
        )
    )
