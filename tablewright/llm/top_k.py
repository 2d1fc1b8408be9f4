"""Exact top-k inner product search using MaxScore (Turtle and Flood, 1995).

Vectors are lists of terms with signed integer weights. Rows are hash-partitioned into shards and queries into blocks.
Each task builds an inverted index for one shard and searches it with one block. Query terms are sorted by the upper
bound of their score contribution. The lowest terms, whose bounds together cannot reach the k-th best score, are
non-essential: only the essential posting lists are traversed, and the rest are probed for rows that can still enter the
top k. The per-shard results are then merged.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import col, desc, row_number
from pyspark.sql.types import LongType, StructType

from tablewright.workspace import materialize

_THRESHOLD_AFTER_TERMS = (1, 4, 32, 256)
_MAX_SCORE = 2**62


def quantize(
    df: DataFrame, id_column: str, vector_column: str, scale: int = 1024
) -> DataFrame:
    """Quantize dense vectors to sparse ``(id, terms)`` rows, where term ``i`` has weight ``floor(scale * vector[i])``.

    Zero weights are omitted. Vectors that are null or contain a null, NaN or infinite component are dropped. Vectors
    may differ in length.
    """
    vectors = df.select(
        col(id_column).alias("id"),
        col(vector_column).cast("array<double>").alias("vector"),
    )
    finite_df = vectors.filter("forall(vector, x -> (abs(x) < double('inf')) IS TRUE)")
    terms = f"transform(vector, (x, i) -> struct(bigint(i) AS term, floor({scale} * x) AS weight))"
    return finite_df.selectExpr(
        "id", f"filter({terms}, entry -> entry.weight <> 0) AS terms"
    )


def _flatten_vectors(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row, term and weight arrays sorted by row and term, summing the weights of duplicate terms in a row."""
    term_lists = vectors["terms"].combine_chunks()
    rows = term_lists.value_parent_indices().to_numpy()
    terms, weights = (field.to_numpy() for field in term_lists.flatten().flatten())
    order = np.lexsort((terms, rows))
    rows, terms = rows[order], terms[order]
    group_starts = np.flatnonzero(
        (np.diff(rows, prepend=-1) != 0) | (np.diff(terms, prepend=0) != 0)
    )
    return (
        rows[group_starts],
        terms[group_starts],
        np.add.reduceat(weights[order], group_starts),
    )


class _IndexShard:
    """An inverted index over one shard, whose rows are numbered from 0 in id order."""

    def __init__(self, vectors: pa.Table, k: int):
        self._size, self._k = len(vectors), k
        rows, terms, weights = _flatten_vectors(vectors)
        order = np.argsort(terms, kind="stable")
        self._terms, starts, list_ids = np.unique(
            terms[order], return_index=True, return_inverse=True
        )
        self._rows = rows[order]
        self._weights = weights[order]
        self._postings = [
            slice(start, end) for start, end in pairwise([*starts, len(rows)])
        ]
        self._sorted_entries = list_ids * self._size + self._rows
        self._extremes = np.stack(
            [
                ufunc.reduceat(self._weights, starts)
                for ufunc in (np.maximum, np.minimum)
            ]
        )

    def _probe(
        self, list_ids: np.ndarray, weights: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return each row's partial score from the given posting lists, using binary search."""
        search_keys = list_ids[:, None] * self._size + rows
        positions = np.minimum(
            np.searchsorted(self._sorted_entries, search_keys), len(self._rows) - 1
        )
        return weights @ np.where(
            self._sorted_entries[positions] == search_keys, self._weights[positions], 0
        )

    def _ordered(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """Return a query's posting list ids and weights by descending upper bound, and the bounds' suffix sums."""
        _, list_ids, query_indices = np.intersect1d(
            self._terms, terms, assume_unique=True, return_indices=True
        )
        weights = weights[query_indices]
        extremes = self._extremes[:, list_ids]
        if (
            np.abs(extremes.astype(float)).max(axis=0) @ np.abs(weights.astype(float))
            >= _MAX_SCORE
        ):
            raise OverflowError("scores could exceed 64 bits; scale the weights down")
        upper_bounds = (extremes * weights).max(axis=0, initial=0)
        order = np.argsort(-upper_bounds, kind="stable")
        return (
            list_ids[order],
            weights[order],
            [*np.cumsum(upper_bounds[order][::-1])[::-1].tolist(), 0],
        )

    def search(
        self, terms: np.ndarray, weights: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` of the given rows and their scores."""
        list_ids, weights, remaining_bounds = self._ordered(terms, weights)
        scores = np.zeros(self._size, np.int64)
        threshold = -_MAX_SCORE
        num_essential = 0

        while (
            num_essential < len(list_ids)
            and remaining_bounds[num_essential] >= threshold
        ):
            postings = self._postings[list_ids[num_essential]]
            np.add.at(
                scores,
                self._rows[postings],
                weights[num_essential] * self._weights[postings],
            )
            num_essential += 1
            if num_essential in _THRESHOLD_AFTER_TERMS and len(rows) > self._k:
                # The minimum of any k full scores is a lower bound on the k-th best; the current top k tighten it.
                top_rows = rows[np.argpartition(scores[rows], -self._k)[-self._k :]]
                remaining_scores = self._probe(
                    list_ids[num_essential:], weights[num_essential:], top_rows
                )
                threshold = max(
                    threshold, int((scores[top_rows] + remaining_scores).min())
                )

        scores = scores[rows]
        for index in range(num_essential, len(list_ids)):
            is_competitive = scores + remaining_bounds[index] >= threshold
            rows = rows[is_competitive]
            scores = scores[is_competitive]
            scores += self._probe(list_ids[[index]], weights[[index]], rows)
        rows = rows[scores >= threshold]
        scores = scores[scores >= threshold]
        top_indices = np.argsort(-scores, kind="stable")[: self._k]
        return rows[top_indices], scores[top_indices]


def _search_shard(
    queries: pa.Table, vectors: pa.Table, k: int, skip_own: bool
) -> pa.Table:
    vectors = vectors.sort_by("id")
    shard = _IndexShard(vectors, k)
    ids = vectors["id"].to_numpy()
    query_rows, terms, weights = _flatten_vectors(queries)
    offsets = np.searchsorted(query_rows, np.arange(len(queries) + 1))
    query_indices, result_rows, scores = ([np.empty(0, np.int64)] for _ in range(3))
    for query_index, query_id in enumerate(queries["id"].to_numpy()):
        entries = slice(offsets[query_index], offsets[query_index + 1])
        candidates = (
            np.flatnonzero(ids != query_id) if skip_own else np.arange(len(ids))
        )
        rows, row_scores = shard.search(terms[entries], weights[entries], candidates)
        query_indices.append(np.full(len(rows), query_index))
        result_rows.append(rows)
        scores.append(row_scores)
    return pa.table(
        {
            "query_id": queries["id"].take(np.concatenate(query_indices)),
            "id": vectors["id"].take(np.concatenate(result_rows)),
            "score": np.concatenate(scores),
        }
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    terms = "transform(terms, entry -> struct(bigint(entry.term) AS term, bigint(entry.weight) AS weight)) AS terms"
    typed_df = vectors.selectExpr("id", terms)
    return typed_df.filter(
        "id IS NOT NULL AND forall(terms, entry -> entry.term IS NOT NULL AND entry.weight IS NOT NULL)"
    )


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    skip_own: bool = False,
    shard_rows: int = 8_192,
    block_queries: int = 8_192,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id``, ``rank`` (1-based), ``id`` and ``score``.

    Both inputs need an ``id`` and ``terms``, a variable-length array of integer ``term`` and ``weight`` structs. Other
    columns are ignored.

    Ties are broken by ascending id. A row that shares no term with the query, including an empty vector, scores 0. If
    there are fewer than ``k`` rows, all are returned; if either input is empty, so is the result. Rows with a null id,
    a null array or a null in the array are dropped, and identical rows are deduplicated. Distinct rows with the same id
    are separate candidates, while distinct queries with the same id are ranked together. Weights large enough to
    overflow a score raise an error.

    Args:
        skip_own: whether to exclude rows with the same id as the query.
        shard_rows: the approximate number of rows indexed per task.
        block_queries: the approximate number of queries per task. The rows are shuffled once per block.
    """
    if min(k, shard_rows, block_queries) < 1:
        raise ValueError("k, shard_rows and block_queries must be at least 1")
    queries, vectors = (
        materialize(_filter_valid_vectors(df).distinct()) for df in (queries, vectors)
    )
    n_blocks = math.ceil(queries.count() / block_queries) or 1
    n_shards = math.ceil(vectors.count() / shard_rows) or 1

    def bucket_and_replicate(
        df: DataFrame, bucket: str, n_buckets: int, replica: str, n_replicas: int
    ) -> GroupedData:
        replicated_df = df.selectExpr(
            "*",
            f"pmod(hash(id, terms), {n_buckets}) AS {bucket}",
            f"explode(sequence(0, {n_replicas - 1})) AS {replica}",
        )
        # An explicit partition count stops Spark from coalescing partitions that are small but compute-heavy.
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return replicated_df.repartition(n_partitions, "block", "shard").groupBy(
            "block", "shard"
        )

    schema = (
        StructType()
        .add("query_id", queries.schema["id"].dataType)
        .add("id", vectors.schema["id"].dataType)
    )
    cogrouped = bucket_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).cogroup(bucket_and_replicate(vectors, "shard", n_shards, "block", n_blocks))
    shard_results = cogrouped.applyInArrow(
        lambda block, shard: _search_shard(block, shard, k, skip_own),
        schema.add("score", LongType()),
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return shard_results.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )
