"""An exactly-once streaming sink for the table store.

Each batch ID is committed atomically with the batch's rows, so a batch that Spark replays after a restart
is detected and skipped.

Upserts are merge-on-read: changed rows are appended with their batch ID, and readers select the latest row
per key. A table is compacted only when its appended parts reach the size of its base part, or become too
numerous to list cheaply.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from tablewright.errors import PublishError
from tablewright.operators.grouping import last_per_key
from tablewright.schema import Tables
from tablewright.sources.filesystem import Location
from tablewright.sources.store import Snapshot, open_store
from tablewright.workspace import materialize, temporary_scratch

BATCH_COLUMN = "batch_no"

_MIN_PARTS_TO_COMPACT = 8
_MAX_PARTS = 128


def get_latest_rows(store: Snapshot, name: str, key: str | Sequence[str]) -> DataFrame:
    """Return the latest row for each key of an upserted table."""
    return last_per_key(store.require(name)[name], key, BATCH_COLUMN)


def _needs_compaction(store: Snapshot, name: str) -> bool:
    part_paths = store.folders(name)
    if len(part_paths) < _MIN_PARTS_TO_COMPACT:
        return False
    base_size, *appended_sizes = (
        Location(store.spark, path).size() for path in part_paths
    )
    return len(part_paths) >= _MAX_PARTS or sum(appended_sizes) >= base_size


def create_store_writer(
    changes: DataFrame,
    root: str,
    stage_batch: Callable[[Snapshot, DataFrame], Snapshot],
    get_current_tables: Callable[[Snapshot], Tables] | None = None,
    output_mode: str = "update",
) -> DataStreamWriter:
    """Create an unstarted writer that applies each micro-batch of ``changes`` to the store at ``root``.

    Args:
        stage_batch: Stages a micro-batch, which includes a ``batch_no`` column, and returns the draft snapshot.
        get_current_tables: Returns the current state of tables that contain superseded rows. Used for compaction.
        output_mode: Output mode for ``changes``. Stream-stream joins require ``append``.
    """
    checkpoint_path = f"{root}/_checkpoint"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        # Even a replayed batch must be computed so that Spark commits its streaming state.
        materialized_df = materialize(
            batch_df.withColumn(BATCH_COLUMN, lit(batch_id).cast("bigint"))
        )
        store = open_store(spark, root)
        stream_id = Location(spark, f"{checkpoint_path}/metadata").read_json()["id"]
        if store.marks.get("stream_id", stream_id) != stream_id:
            raise PublishError(
                f"the store at {root} was written under another checkpoint"
            )
        if batch_id <= store.marks.get(BATCH_COLUMN, -1):
            return
        draft = stage_batch(store, materialized_df)
        tables_to_compact = [name for name in draft if _needs_compaction(draft, name)]
        current_tables = (
            get_current_tables(draft)
            if tables_to_compact and get_current_tables
            else {}
        )
        draft.commit(
            replace={
                name: current_tables.get(name, draft[name])
                for name in tables_to_compact
            },
            marks={BATCH_COLUMN: batch_id, "stream_id": stream_id},
        )

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = changes.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path
    )
    return writer.foreachBatch(process_batch_with_cleanup)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. The next run resumes from the checkpoint."""
    writer.trigger(availableNow=True).start().awaitTermination()
