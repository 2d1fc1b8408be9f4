"""Prune buckets whose line pairs are all covered by other buckets.

A group of near duplicates shares hundreds of bucket keys, each covering a different subset of the group, but a few of
those buckets are enough to cover every pair. Buckets far outnumber lines, so they are stored and shuffled in binary
bundles, sharded by their lowest line ID. Only the buckets that contribute a new pair are expanded into rows.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import combinations_with_replacement, groupby, starmap
from operator import and_, itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.batches import lengths_to_offsets

_BYTES_PER_STEP = 16 << 20
# Terminates each bucket in a bundle. Line IDs are never negative, so this byte sequence cannot occur elsewhere.
_BUCKET_TERMINATOR = np.int64(-1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_first_line_key = itemgetter(slice(_BUCKET_TERMINATOR.itemsize))


def shard_buckets(
    buckets: pa.ListArray, num_shards: int
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(shard ID, bundle of serialized buckets)``. Buckets with the same first line go to the same shard."""
    first_lines = pc.list_element(buckets, 0).to_numpy().view(np.uint64)
    shard_ids = (first_lines * _HASH_MULTIPLIER >> np.uint64(32)) * np.uint64(
        num_shards
    ) >> np.uint64(32)
    order = shard_ids.argsort()
    sorted_buckets = buckets.take(order)
    offsets = lengths_to_offsets(sorted_buckets.value_lengths().to_numpy())
    lines = np.insert(
        sorted_buckets.flatten().to_numpy(), offsets[1:], _BUCKET_TERMINATOR
    )
    offsets = offsets + np.arange(len(offsets))
    for shard_id, start, count in zip(
        *np.unique(shard_ids[order], return_index=True, return_counts=True)
    ):
        yield int(shard_id), lines[offsets[start] : offsets[start + count]].tobytes()


def _buckets_with_new_pairs(buckets: Iterable[bytes]) -> Iterator[list[int]]:
    """Yield the buckets that contain a pair of lines not covered by any earlier bucket."""
    # Each line has a bitmask with one bit set for every retained bucket that contains it.
    line_masks, bucket_bit = defaultdict(int), 1
    for bucket in buckets:
        lines = memoryview(bucket).cast("q").tolist()
        if not all(
            starmap(
                and_,
                combinations_with_replacement({line_masks[line] for line in lines}, 2),
            )
        ):
            for line in lines:
                line_masks[line] |= bucket_bit
            bucket_bit <<= 1
            yield lines


def _prune_buckets(buckets: set[bytes]) -> pa.RecordBatch:
    largest_first = sorted(filter(None, buckets), key=len, reverse=True)
    retained = [
        lines
        for _, pool in groupby(
            sorted(largest_first, key=_first_line_key), _first_line_key
        )
        for lines in _buckets_with_new_pairs(pool)
    ]
    return pa.record_batch({"lines": pa.array(retained, pa.list_(pa.int64()))})


def prune_redundant_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Unpack each ``bundle`` and yield the ``lines`` of a subset of the buckets that still covers every pair."""
    buckets, buffered_bytes = set(), 0
    for batch in batches:
        for bundle in map(pa.BinaryScalar.as_py, batch["bundle"]):
            buckets.update(bundle.split(_BUCKET_TERMINATOR.tobytes()))
            if (buffered_bytes := buffered_bytes + len(bundle)) >= _BYTES_PER_STEP:
                yield _prune_buckets(buckets)
                buckets, buffered_bytes = set(), 0
    yield _prune_buckets(buckets)
