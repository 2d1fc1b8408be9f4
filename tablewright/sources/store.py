"""A versioned store of Parquet tables with atomic multi-table commits.

Every change is written to new directories. A JSON manifest lists the directories of each table, and
creating that manifest commits the change. Readers therefore never see a partial commit, an interrupted job
leaves the existing tables intact, and no data is ever overwritten or deleted::

    <root>/<table>/<part>/*.parquet
    <root>/_versions/00000001.json
"""

import uuid
from collections.abc import Iterator, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.errors import InputError, PublishError
from tablewright.operators.frames import inline_table
from tablewright.schema import Schema, Tables, group_by_dependency_level
from tablewright.sources.filesystem import Location
from tablewright.workspace import run_concurrently, new_scratch_path


class Snapshot(Mapping[str, DataFrame]):
    """An immutable version of a store, exposed as a mapping from table name to DataFrame."""

    def __init__(
        self, spark: SparkSession, root: str, version: int, manifest: dict[str, Any]
    ):
        self.spark = spark
        self.root = root
        self.version = version
        self._manifest = manifest
        self._frames: dict[str, DataFrame] = {}

    def __iter__(self) -> Iterator[str]:
        return iter(self._manifest["tables"])

    def __len__(self) -> int:
        return len(self._manifest["tables"])

    def __contains__(self, name: object) -> bool:
        return name in self._manifest["tables"]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.schema(self._schema(name)).parquet(
                *self.folders(name)
            )
        return self._frames[name]

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._manifest["tables"][name]["schema"])

    def folders(self, name: str) -> list[str]:
        """Return a table's data directories, oldest first."""
        return [
            f"{self.root}/{part}" for part in self._manifest["tables"][name]["parts"]
        ]

    def unused_folders(self) -> list[str]:
        """Return unreferenced data directories, left over from older versions or unpublished drafts.

        They are safe to delete only while no job is using the store.
        """
        referenced_paths = {path for name in self for path in self.folders(name)}
        table_dirs = [Location(self.spark, f"{self.root}/{name}") for name in self]
        return sorted(
            {
                f"{table_dir.path}/{part}"
                for table_dir in table_dirs
                for part in table_dir.names("*")
            }
            - referenced_paths
        )

    def or_empty(self, name: str, schema: str | StructType) -> DataFrame:
        """Return the named table, or an empty DataFrame with ``schema`` if it does not exist yet."""
        return self[name] if name in self else inline_table(self.spark, [], schema)

    def require(self, *names: str) -> "Snapshot":
        """Return this snapshot if it contains all named tables; otherwise raise ``InputError``."""
        missing = [name for name in names if name not in self]
        if missing:
            raise InputError(f"the store at {self.root} lacks {', '.join(missing)}")
        return self

    @property
    def marks(self) -> Mapping[str, Any]:
        """Metadata committed atomically with the tables, such as the last applied batch ID."""
        return self._manifest["marks"]

    def stage(
        self,
        replace: Tables | None = None,
        append: Tables | None = None,
        marks: Mapping | None = None,
    ) -> "Snapshot":
        """Write changes and return a draft snapshot, which is invisible to other readers until published.

        Columns of appended rows are resolved by name.
        """
        replace, append = replace or {}, append or {}
        if conflicting_names := replace.keys() & append.keys():
            raise ValueError(
                f"cannot both replace and append to {', '.join(sorted(conflicting_names))}"
            )
        changes = {**replace, **append}
        writes = {
            name: partial(self._write, name, df, name in append)
            for name, df in changes.items()
        }
        manifest = {
            "tables": {
                **self._manifest["tables"],
                **run_concurrently(self.spark, writes),
            },
            "marks": {**self.marks, **(marks or {})},
        }
        return Snapshot(self.spark, self.root, self.version, manifest)

    def _write(self, name: str, df: DataFrame, append: bool) -> dict[str, Any]:
        existing_parts = []
        if append and name in self:
            existing_parts = self._manifest["tables"][name]["parts"]
            df = df.to(self._schema(name))
        part = f"{name}/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/{part}")
        return {
            "schema": df.schema.toNullable().jsonValue(),
            "parts": [*existing_parts, part],
        }

    def stage_schema(
        self, tables: Tables, schema: Schema, append: bool = False
    ) -> "Snapshot":
        """Conform tables to their declared types and stage them in dependency order, parents first."""
        draft = self
        for level in group_by_dependency_level(schema):
            conformed_tables = {
                table.name: table.conform(tables[table.name]) for table in level
            }
            draft = (
                draft.stage(append=conformed_tables)
                if append
                else draft.stage(replace=conformed_tables)
            )
        return draft

    def publish(self) -> "Snapshot":
        """Publish this draft as the store's latest version.

        Raises:
            PublishError: If another job has published a version since this job opened the store.
        """
        if not _get_version_file(self.spark, self.root, self.version + 1).create_json(
            self._manifest
        ):
            raise PublishError(
                f"the store at {self.root} has changed since version {self.version} was read"
            )
        return Snapshot(self.spark, self.root, self.version + 1, self._manifest)

    def commit(
        self,
        replace: Tables | None = None,
        append: Tables | None = None,
        marks: Mapping | None = None,
    ) -> "Snapshot":
        """Stage changes and publish them."""
        return self.stage(replace, append, marks).publish()


def _get_version_file(spark: SparkSession, root: str, version: int) -> Location:
    return Location(spark, f"{root}/_versions/{version:08d}.json")


def open_store(spark: SparkSession, root: str) -> Snapshot:
    """Return the latest snapshot of the store at ``root``, or an empty one if nothing has been published."""
    root = str(root).rstrip("/")
    latest_filename = Location(spark, f"{root}/_versions").last_name("[0-9]*.json")
    version = int(latest_filename.removesuffix(".json")) if latest_filename else 0
    manifest = (
        _get_version_file(spark, root, version).read_json()
        if version
        else {"tables": {}, "marks": {}}
    )
    return Snapshot(spark, root, version, manifest)


def create_scratch_store(spark: SparkSession, label: str) -> Snapshot:
    """Create an empty store in scratch space."""
    return open_store(spark, new_scratch_path(spark, label))
