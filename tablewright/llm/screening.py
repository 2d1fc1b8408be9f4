"""Filter out chance bucket collisions by comparing line prefixes before the full texts are shuffled.

Removing the same number of characters from the ends of two lines never increases their edit distance. So if their
prefixes already exceed the edit limit for the full lines, the lines are not similar. A line is removed from a bucket
only if this holds against every other line in the bucket, so no link is missed.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit, pmod, xxhash64

from tablewright.llm.batches import lengths_to_offsets
from tablewright.llm.edit_distance import character_classes, columns_within_distance
from tablewright.operators.frames import union_all
from tablewright.workspace import materialize

# Unrelated texts differ in over half of their characters, so a prefix of twice the edit limit rejects most of them.
_CHARS_PER_EDIT = 2
_SPARE_CHARS = 16
_LONGEST_HEAD = 640
_PAIRS_PER_STEP = 2048
_BYTES_PER_STEP = 8 << 20
_SMALL_PASS = 1 << 20


class LinePrefixes:
    """Line prefixes and the lengths of the full lines, used to rule out dissimilar pairs."""

    def __init__(self, prefixes: Sequence[str], lengths: np.ndarray):
        prefix_lengths = np.fromiter(map(len, prefixes), np.int64)
        self._lengths = lengths
        self._unseen = lengths - prefix_lengths
        self._starts = lengths_to_offsets(prefix_lengths)
        self._classes = character_classes(
            "".join(prefixes) + " " * prefix_lengths.max()
        )

    def _columns(
        self, lines: np.ndarray, prefix_lengths: np.ndarray, padded_length: int
    ) -> np.ndarray:
        rows = sliding_window_view(self._classes, padded_length)[self._starts[lines]]
        return np.ascontiguousarray(
            (rows * (np.arange(padded_length) < prefix_lengths[:, None])).T
        )

    def may_be_similar(
        self, left: np.ndarray, right: np.ndarray, slack: float
    ) -> np.ndarray:
        """Return a mask that is false where a pair's edit distance provably exceeds ``slack`` times the longer length."""
        longer, shorter = np.where(
            self._lengths[left] < self._lengths[right], [right, left], [left, right]
        )
        max_edits = np.ceil(self._lengths[longer] * slack)
        length_diffs = self._lengths[longer] - self._lengths[shorter]
        prefix_lengths = self._lengths[longer] - np.maximum(
            self._unseen[longer], self._unseen[shorter]
        )
        is_candidate = length_diffs <= max_edits
        pending = np.flatnonzero(is_candidate & (prefix_lengths > max_edits))
        pending = pending[prefix_lengths[pending].argsort()]
        for start in range(0, len(pending), _PAIRS_PER_STEP):
            batch = pending[start : start + _PAIRS_PER_STEP]
            # Both prefixes in a pair are padded with the same number of zeros, which preserves their edit distance.
            padded_length = prefix_lengths[batch[-1]]
            longer_prefixes = self._columns(
                longer[batch], prefix_lengths[batch], padded_length
            )
            shorter_prefixes = self._columns(
                shorter[batch],
                prefix_lengths[batch] - length_diffs[batch],
                padded_length,
            )
            is_candidate[batch] = columns_within_distance(
                longer_prefixes, shorter_prefixes, length_diffs[batch], max_edits[batch]
            )
        return is_candidate


def _iter_complete_pools(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by hub into tables of bounded size, never splitting a hub's rows across tables."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if (table := pa.Table.from_batches(buffer)).nbytes >= _BYTES_PER_STEP:
            hubs = table["hub"].to_numpy()
            last_hub_start = hubs.searchsorted(hubs[-1])
            yield table[:last_hub_start]
            buffer = table[last_hub_start:].to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)


def _filter_candidate_entries(pools: pa.Table, slack: float) -> pa.Table:
    """Return the ``(name, bucket)`` entries of lines that may be similar to another line in the same bucket."""
    prefixes = LinePrefixes(pools["head"].to_numpy(), pools["length"].to_numpy())
    buckets = pc.list_flatten(pools["buckets"]).to_numpy()
    order = buckets.argsort(kind="stable")
    row_indices = np.repeat(
        np.arange(len(pools)), pc.list_value_length(pools["buckets"]).to_numpy()
    )
    _, starts, sizes = np.unique(buckets[order], return_index=True, return_counts=True)
    starts = np.repeat(starts, sizes)
    sizes = np.repeat(sizes, sizes)
    keep_mask = np.zeros(len(buckets), bool)
    # Treat each bucket as a circular list. Only lines that match neither neighbor are compared with the rest.
    for min_offset, num_comparisons in ((1, 1), (2, np.maximum(sizes - 3, 0))):
        counts = np.where(keep_mask[order], 0, num_comparisons)
        positions = np.repeat(np.arange(len(buckets)), counts)
        offsets = (
            min_offset
            + np.arange(len(positions))
            - lengths_to_offsets(counts)[positions]
        )
        entry_pairs = order[
            [
                positions,
                starts[positions]
                + (positions - starts[positions] + offsets) % sizes[positions],
            ]
        ]
        low, high = np.sort(row_indices[entry_pairs], axis=0)
        pair_keys, inverse = np.unique(low * len(pools) + high, return_inverse=True)
        keep_mask[
            entry_pairs[
                :,
                prefixes.may_be_similar(*np.divmod(pair_keys, len(pools)), slack)[
                    inverse
                ],
            ]
        ] = True
    return pa.table(
        {
            "name": pools["name"].take(row_indices[keep_mask]),
            "bucket": buckets[keep_mask],
        }
    )


def _prefilter_batches(
    slack: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pools in filter(len, _iter_complete_pools(batches)):
        yield from _filter_candidate_entries(pools, slack).to_batches()


def prefilter_buckets(members: DataFrame, lines: DataFrame, slack: float) -> DataFrame:
    """Return ``(name, bucket)`` for the members that may be similar to another line in the same bucket.

    Chance collisions grow superlinearly with corpus size. To keep disk usage linear, they are filtered in passes that
    each shuffle at most about one prefix per line.

    Args:
        members: a materialized DataFrame with ``line``, ``hub`` and ``buckets``, the line's small buckets whose lowest
            line ID is that hub.
        lines: a materialized DataFrame with ``line``, ``name`` and ``form``, the normalized text.
        slack: the maximum edit distance between similar lines, as a fraction of the longer line's length.
    """
    length = F.length("form")
    prefix_length = least(
        (length * (_CHARS_PER_EDIT * slack)).cast("bigint") + _SPARE_CHARS,
        lit(_LONGEST_HEAD),
    )
    prefixes = lines.select(
        "line",
        "name",
        length.alias("length"),
        F.left("form", prefix_length.cast("int")).alias("head"),
    )
    num_passes = members.count() // max(lines.count(), _SMALL_PASS) + 1

    def run_pass(pass_index: int) -> DataFrame:
        pass_members = (
            members.filter(pmod(xxhash64("hub"), lit(num_passes)) == pass_index)
            .join(prefixes, "line")
            .drop("line")
        )
        pools = pass_members.repartition("hub").sortWithinPartitions("hub")
        return materialize(
            pools.mapInArrow(
                partial(_prefilter_batches, slack), "name binary, bucket bigint"
            )
        )

    return union_all(map(run_pass, range(num_passes)))
