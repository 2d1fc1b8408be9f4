"""Find exact connected components from hash buckets without enumerating every pair in a bucket.

Locality-sensitive hashing assigns similar items to the same buckets, but bucket sizes can be heavily skewed: one may
hold a third of all items. This module computes the connected components of all confirmed links between items that
share a bucket:

1. Items with the same fingerprint are deduplicated into one node.
2. Buckets with the same minimum node ID (the hub) are grouped into a pool, so a node's text is shuffled once or twice
   rather than once per bucket.
3. Each pool is split into cells of bounded size; most pools fit in one cell. A task compares the nodes in a cell,
   skips pairs that are already connected, and returns fewer links than the cell has nodes.
4. The cells of a large pool overlap, which connects a large cluster of similar nodes at linear cost. Any node still
   outside the pool's largest component is then compared with the whole pool in a grid of cells, so no link is missed.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import attrgetter
from typing import Any, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.llm.batches import python_values
from tablewright.operators.graphs import connected_components
from tablewright.operators.joins import lookup_join
from tablewright.workspace import materialize

_STEP_SETTINGS = {
    # Delete a step's shuffle files as soon as its output is materialized instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Use a shuffled hash join when every build-side partition is small at runtime, to avoid sorting the large side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}
_ROWS_PER_STEP = 64
_BATCH_GROWTH = 16
_LINKS_PER_BATCH = 10_000


@dataclass(frozen=True)
class CellSize:
    """Approximate size limits for one cell. They affect how work is partitioned, never which buckets are compared."""

    nodes: int = 512
    text_bytes: int = 4 << 20


class Matcher(Protocol):
    """Finds links between the nodes of one cell, which are indexed from 0."""

    def candidates(self, node: int, others: np.ndarray) -> np.ndarray:
        """Return the nodes in ``others`` that pass a cheap prefilter, most likely matches first."""

    def confirm(self, node: int, others: np.ndarray) -> np.ndarray:
        """Return the candidates in ``others`` that are confirmed to match ``node``."""


MatcherFactory = Callable[[Sequence[str], Sequence[Sequence[int]]], Matcher]


class CellMember(NamedTuple):
    """A node in a cell. ``group`` is the ``place`` key that identifies the node's current component."""

    hub: int
    cell: int
    group: Any
    buckets: list[int]
    text: str


# Takes cells whose members are sorted by group and returns lists of links (``a`` to ``b``) between those groups.
LinkFinder = Callable[[Iterable[list[CellMember]]], Iterable[list[dict]]]


def document_key(id_column: str, text_column: str) -> Column:
    """Build a key that identifies a document even with null or duplicate IDs. It sorts by ID, nulls last."""
    doc_id = col(id_column)
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        xxhash64(text_column).alias("version"),
    )


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure the session for steps that each materialize their output."""
    with ExitStack() as stack:
        for name, value in _STEP_SETTINGS.items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        yield


def _find_cell_links(
    members: Sequence[CellMember], new_matcher: MatcherFactory
) -> list[dict]:
    """Link each newly connected group to the first group in its component. Members must be sorted by group."""
    groups = [member.group for member in members]
    matcher = new_matcher(
        [member.text for member in members], [member.buckets for member in members]
    )
    if len(members) == 2:  # Fast path: most cells have exactly two members.
        return [
            {"a": groups[1], "b": groups[0]}
            for _ in matcher.confirm(0, matcher.candidates(0, np.array([1])))
        ]
    is_group_start = [
        previous != group for previous, group in pairwise([None, *groups])
    ]
    group_starts = np.flatnonzero(is_group_start)
    labels = group_starts[np.cumsum(is_group_start) - 1]
    for node in range(len(members) - 1):
        others = node + np.flatnonzero(labels[node:] != labels[node])
        pending = matcher.candidates(node, others) if others.size else others
        batch_size = 1
        # Start with a small batch: the first candidate often connects the node to the group containing all the rest.
        while pending.size:
            linked_labels = labels[[node, *matcher.confirm(node, pending[:batch_size])]]
            labels[(labels == linked_labels[:, None]).any(axis=0)] = linked_labels.min()
            pending = pending[batch_size:][labels[pending[batch_size:]] != labels[node]]
            batch_size = batch_size * _BATCH_GROWTH
    return [
        {"a": groups[start], "b": groups[labels[start]]}
        for start in group_starts
        if labels[start] < start
    ]


def links_by_cell(
    new_matcher: MatcherFactory, cells: Iterable[list[CellMember]]
) -> Iterator[list[dict]]:
    """Yield the links for each cell, using a matcher built from its nodes' texts and buckets."""
    return (_find_cell_links(members, new_matcher) for members in cells)


def _iter_members(batches: Iterable[pa.RecordBatch]) -> Iterator[CellMember]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_STEP):
            yield from map(
                CellMember,
                *map(python_values, batch.slice(start, _ROWS_PER_STEP).columns),
            )


def _iter_unresolved_cells(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list[CellMember]]:
    """Yield the cells that contain more than one group."""
    cells = (
        list(members)
        for _, members in groupby(_iter_members(batches), attrgetter("hub", "cell"))
    )
    return (members for members in cells if members[0].group != members[-1].group)


def _compare_cells(members: DataFrame, cells: str, find_links: LinkFinder) -> DataFrame:
    """Return the links between groups. ``cells`` is a SQL expression for the array of cell IDs of each pool member."""
    key_type = members.schema["group"].dataType
    schema = StructType().add("a", key_type).add("b", key_type)
    arrow_schema = to_arrow_schema(schema)

    def iter_link_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[dict] = []
        for links in find_links(_iter_unresolved_cells(batches)):
            buffer += links
            if len(buffer) >= _LINKS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer = []
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    exploded = members.selectExpr(
        "hub", f"explode({cells}) AS cell", "group", "buckets", "text"
    )
    return (
        exploded.repartition("hub", "cell")
        .sortWithinPartitions("hub", "cell", "group")
        .mapInArrow(iter_link_batches, schema)
    )


def _pooled(nodes: DataFrame, by_pool: bool) -> DataFrame:
    """Return the nodes that share a bucket, with their pools' ``hubs`` and their count of ``shared`` buckets.

    If ``by_pool`` is true, a node's ``buckets`` column holds one list per hub.
    """
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_stats = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("hub"), count("*").alias("size")
    )
    hubs = materialize(bucket_stats.where("size > 1").drop("size"))
    pooled = lookup_join(node_buckets, hubs, "bucket", "inner")
    if by_pool:
        pools = (
            pooled.repartition("node")
            .groupBy("node", "hub")
            .agg(collect_list("bucket").alias("buckets"))
        )
        node_stats = pools.groupBy("node").agg(
            collect_list(struct("hub", "buckets")).alias("pools"),
            F.sum(size("buckets")).alias("shared"),
        )
        nodes = nodes.drop("buckets")
        node_stats = node_stats.selectExpr(
            "node", "pools.hub AS hubs", "pools.buckets", "shared"
        )
    else:
        node_stats = pooled.groupBy("node").agg(
            collect_set("hub").alias("hubs"), count("*").alias("shared")
        )
    return nodes.join(node_stats, "node").select("place", "buckets", "hubs", "shared")


def _find_remaining_links(
    members: DataFrame, texts: DataFrame, roots: DataFrame, find_links: LinkFinder
) -> DataFrame | None:
    """Compare each member outside its pool's largest group with the whole pool. Return None if there are none."""
    grouped = (
        members.join(roots, "place", "left")
        .withColumn("group", coalesce("root", "place"))
        .drop("root")
    )
    group_loads = grouped.groupBy("hub", "group").agg(F.sum("load").alias("load"))
    pool_stats = group_loads.groupBy("hub").agg(
        expr("max(struct(load, group)) AS main"), F.sum("load").alias("load")
    )
    unresolved_pools = materialize(
        pool_stats.where("load > main.load").selectExpr(
            "hub",
            "main.group AS main",
            "int(ceil(load - main.load)) AS outer",
            "int(ceil(main.load)) AS inner",
        )
    )
    if unresolved_pools.isEmpty():
        return None
    strip_sql = (
        "IF(group = main, outer + pmod(hash(place), inner), pmod(hash(place), outer))"
    )
    paired_strips_sql = "sequence(0, IF(group = main, outer, outer + inner) - 1)"
    cells_sql = f"transform({paired_strips_sql}, other -> shiftleft(bigint(least(strip, other)), 32) + greatest(strip, other))"
    # Most large pools are a single group by now, so join the texts only for members of the unresolved pools.
    unresolved_members = lookup_join(grouped, unresolved_pools, "hub", "inner").join(
        texts, "place"
    )
    return _compare_cells(
        unresolved_members.withColumn("strip", expr(strip_sql)), cells_sql, find_links
    )


def _find_component_roots(
    pooled: DataFrame, find_links: LinkFinder, cell: CellSize, by_pool: bool
) -> DataFrame:
    """Return ``(place, root)`` for each node linked, directly or transitively, to a node with a lower ``place``."""
    load_sql = f"CAST(least(greatest(octet_length(text) / {cell.text_bytes}, 1 / {cell.nodes}), 1) AS decimal(8, 7))"
    nodes = materialize(pooled.withColumn("load", expr(load_sql)))
    member_buckets = expr("buckets[pool]" if by_pool else "buckets")
    members = nodes.selectExpr("*", "posexplode(hubs) AS (pool, hub)")
    members = members.withColumn("buckets", member_buckets).drop("hubs", "pool")
    pool_stats = members.groupBy("hub").agg(
        F.sum("load").alias("load"), expr("max(struct(shared, place)) AS centre")
    )
    large_pools = pool_stats.where("load > 1").selectExpr(
        "hub", "int(ceil(2 * load)) AS cells", "centre.place AS centre"
    )
    large_pools = materialize(large_pools)

    # The node with the most shared buckets is likely the original of the others, so replicate it to every cell.
    two_cells_sql = "array_distinct(array(pmod(hash(place, hub, 1), cells), pmod(hash(place, hub, 2), cells)))"
    cells_sql = f"IF(cells IS NULL, array(0), IF(place = centre, sequence(0, cells - 1), {two_cells_sql}))"
    links = _compare_cells(
        lookup_join(members, large_pools, "hub").withColumn("group", col("place")),
        cells_sql,
        find_links,
    )
    roots = connected_components(links).toDF("place", "root")
    if large_pools.isEmpty():
        return roots
    large_pool_members = lookup_join(
        members.drop("text"), large_pools, "hub", "left_semi"
    )
    remaining_links = _find_remaining_links(
        large_pool_members, nodes.select("place", "text"), roots, find_links
    )
    if remaining_links is None:
        return roots
    merged_roots = connected_components(remaining_links).toDF("root", "merged")
    updated_roots = lookup_join(roots, merged_roots, "root").select(
        "place", coalesce("merged", "root").alias("root")
    )
    return updated_roots.union(merged_roots)


def find_duplicate_members(
    items: DataFrame,
    with_text: Callable[[DataFrame], DataFrame],
    find_links: LinkFinder,
    cell: CellSize = CellSize(),
    with_buckets: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return a materialized DataFrame of ``(place, first)`` for every item except the first in its component.

    ``first`` is the minimum ``place`` in the item's connected component.

    Args:
        items: a materialized DataFrame with ``place``, the sort key; ``fingerprint``, which is equal for exact
            duplicates; and ``buckets``, an integer array that depends only on the fingerprint.
        with_text: adds the ``text`` column for each ``place`` in a DataFrame.
        find_links: compares the nodes in each cell.
        with_buckets: adds ``buckets`` to a DataFrame of distinct fingerprints, for use when ``items`` lacks that
            column. These arrays may be long, so each cell then receives only the buckets of its own pool.
    """
    by_pool = with_buckets is not None
    with step_settings(items.sparkSession):
        by_fingerprint = items.groupBy("fingerprint")
        aggs = [F.min("place").alias("place"), count("*").alias("copies")]
        if by_pool:
            distinct_items = with_buckets(by_fingerprint.agg(*aggs))
        else:
            distinct_items = by_fingerprint.agg(
                *aggs, any_value("buckets").alias("buckets")
            )
        nodes = materialize(
            distinct_items.withColumn("node", monotonically_increasing_id())
        )
        roots = _find_component_roots(
            with_text(materialize(_pooled(nodes, by_pool))), find_links, cell, by_pool
        )
        duplicated_nodes = nodes.where("copies > 1").join(roots, "place", "left")
        originals = materialize(
            duplicated_nodes.selectExpr(
                "fingerprint", "place AS original", "coalesce(root, place) AS first"
            )
        )
        exact_duplicates = lookup_join(
            items.select("fingerprint", "place"), originals, "fingerprint", "inner"
        )
        return materialize(
            exact_duplicates.where("place <> original")
            .select("place", "first")
            .union(roots)
        )
