"""Shared scratch storage, and helpers for materializing DataFrames and running Spark actions concurrently."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tablewright.errors import ConfigurationError
from tablewright.sources.filesystem import Location

Result = TypeVar("Result")

_RUN_FOLDER = f"tablewright-{uuid.uuid4().hex}"
_MIN_REPARTITION_BYTES = 100 << 10
_ROW_GROUP_BYTES = 128 << 20
_MAX_CONCURRENT_ACTIONS = 12
_root_lock = threading.Lock()
_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


@cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that exists for the lifetime of this process."""
    return tempfile.TemporaryDirectory(
        prefix="tablewright-", ignore_cleanup_errors=True
    )


def _get_shared_root(spark: SparkSession) -> str:
    if (
        root := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    with _root_lock:
        return Path(_get_local_root().name).as_uri()


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory within the ``with`` block and delete it on exit.

    DataFrames created in the block may read from that directory, so write or collect them before it exits.
    """
    with Location(spark, _get_shared_root(spark)).temporary_folder() as scratch_dir:
        token = _temporary_folder.set(scratch_dir.path)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A path under ``spark.checkpoint.dir`` that nothing uses yet."""
    scratch_dir = _temporary_folder.get() or f"{_get_shared_root(spark)}/{_RUN_FOLDER}"
    return f"{scratch_dir}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch space as Parquet and return a DataFrame that reads it back.

    This truncates lineage in a way that survives executor loss. Parquet also enables column pruning and
    gives the optimizer accurate size statistics.
    """
    return _read_materialized(rows, new_scratch_path(rows.sparkSession, "step"))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it wrote to scratch space."""
    path = new_scratch_path(spark, "step")
    with temporary_scratch(spark):
        return _read_materialized(build_df(), path)


def _read_materialized(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}


def materialize_all(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Materialize multiple tables concurrently."""
    return run_concurrently(
        spark, {name: partial(materialize, df) for name, df in tables.items()}
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``, without running a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_needed(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a Parquet scan by ``key`` if it would leave most cores idle. Use before expensive per-row work.

    Large inputs already have enough row groups and tiny ones are not worth a shuffle, so both are returned unchanged.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if (
        not _MIN_REPARTITION_BYTES
        < estimate_size_bytes(rows)
        < num_cores * _ROW_GROUP_BYTES
    ):
        return rows
    non_empty_partitions = (
        rows.groupBy(spark_partition_id()).count().take(num_cores)
    )  # Reads only Parquet footers
    return (
        rows.repartition(num_cores, key)
        if 2 * len(non_empty_partitions) < num_cores
        else rows
    )
