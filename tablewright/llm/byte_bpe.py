"""Byte-level BPE encoding and decoding that matches the output of tiktoken.

Each batch of texts is split into pre-tokens, which are deduplicated and bucketed by length into padded matrices. On
each iteration, every row merges its leftmost lowest-rank pair, the matrix shrinks by one column, and finished rows
are removed. Pair ranks are looked up in an open-addressing hash table. No step requires a shuffle.
"""

import base64
import heapq
import os
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablewright.errors import ConfigurationError, InputError
from tablewright.llm.batches import (
    with_batch_columns,
    lengths_to_offsets,
    null_to_empty,
)

# Pre-tokenization regex used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

_BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256)
_NO_MERGE_RANK = np.iinfo(
    np.int32
).max  # Sentinel rank for unmergeable pairs, also used as row padding
_EMPTY_SLOT = -1
_FIBONACCI_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _MergeTable:
    """Hash table mapping a pair of adjacent token IDs to the merged ID, which is also the merge rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._bits = max(3 * len(merges), 1).bit_length()
        self._keys = np.full(1 << self._bits, _EMPTY_SLOT, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_MERGE_RANK, np.int32)
        keys, slots = self._locate(left, right)
        while keys.size:
            is_empty = self._keys[slots] == _EMPTY_SLOT
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = self._next(slots[~inserted])

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        return keys, (
            keys.view(np.uint64) * _FIBONACCI_HASH_MULTIPLIER
            >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each (left, right) pair. Both arrays must have the same shape."""
        keys, slots = self._locate(left, right)
        probing = np.arange(keys.size)
        while probing.size:
            stored_keys = self._keys[slots[probing]]
            probing = probing[
                (stored_keys != keys[probing]) & (stored_keys != _EMPTY_SLOT)
            ]
            slots[probing] = self._next(slots[probing])
        return self._ranks[slots].reshape(left.shape)


def _merge_rows(
    ids: np.ndarray, merge_table: _MergeTable
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Apply BPE merges and yield row indices with their final IDs. Each row must start and end with padding."""
    row_indices = np.arange(len(ids))
    ranks = merge_table.ranks(ids[:, :-1], ids[:, 1:])
    while row_indices.size:
        column = ranks.argmin(axis=1)
        merged = ranks[np.arange(len(ranks)), column]
        active = merged != _NO_MERGE_RANK
        yield row_indices[~active], ids[~active]

        row_indices = row_indices[active]
        column = column[active]
        merged = merged[active]
        height, width = len(row_indices), ids.shape[1] - 1
        keep_mask = np.arange(width + 1) != column[:, None]
        ids = ids[active][keep_mask].reshape(height, width)
        ranks = ranks[active][keep_mask[:, :-1]].reshape(height, width - 1)
        row = np.arange(height)
        ids[row, column] = merged
        ranks[row, column - 1] = merge_table.ranks(ids[row, column - 1], merged)
        ranks[row, column] = merge_table.ranks(merged, ids[row, column + 1])


def _merge_long_row(row: np.ndarray, merge_table: _MergeTable) -> list[int]:
    """Merge one very long row in the same order as ``_merge_rows``, using a heap to avoid a rescan per merge."""
    ids = [_NO_MERGE_RANK, *row.tolist(), _NO_MERGE_RANK]
    prev_pos = list(range(-1, len(ids) - 1))
    next_pos = list(range(1, len(ids) + 1))
    cache: dict[tuple[int, int], int] = dict(
        zip(pairwise(ids[1:-1]), merge_table.ranks(row[:-1], row[1:]).tolist())
    )

    def rank_at(pos: int) -> int:
        pair = ids[pos], ids[next_pos[pos]]
        if pair not in cache:
            cache[pair] = merge_table.ranks(
                np.array([pair[0]]), np.array([pair[1]])
            ).item()
        return cache[pair]

    heap = sorted((rank_at(pos), pos) for pos in range(len(ids) - 1))
    while heap[0][0] != _NO_MERGE_RANK:
        rank, pos = heapq.heappop(heap)
        if rank == rank_at(pos):
            right_pos = next_pos[pos]
            ids[pos], ids[right_pos] = rank, _NO_MERGE_RANK
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], pos):
                heapq.heappush(heap, (rank_at(changed_pos), changed_pos))
    return [token for token in ids if token != _NO_MERGE_RANK]


class Tokenizer:
    """Byte-level BPE tokenizer in which a token's rank is also its ID. There are no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)],
            pa.binary(),
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = _MergeTable(ranks)
        self._pattern = regex.compile(SPLIT_PATTERN)

    def _encode_distinct(self, pretokens: pa.BinaryArray) -> pa.ListArray:
        lengths = pc.binary_length(pretokens).to_numpy()
        offsets = lengths_to_offsets(lengths)
        # One element per byte. Each pre-token's span is overwritten in place with its final IDs, then padding.
        flat_ids = self._byte_ids[
            np.frombuffer(b"".join(pretokens.to_pylist()), np.uint8)
        ]
        vocab_ids = (
            pc.index_in(pretokens, self._tokens).fill_null(_NO_MERGE_RANK).to_numpy()
        )
        in_vocab = vocab_ids != _NO_MERGE_RANK
        flat_ids[np.repeat(in_vocab, lengths)] = _NO_MERGE_RANK
        flat_ids[offsets[:-1][in_vocab]] = vocab_ids[in_vocab]

        for prev_width, width in pairwise((0, *_BUCKET_WIDTHS)):
            bucket = np.flatnonzero(
                ~in_vocab & (prev_width < lengths) & (lengths <= width)
            )
            valid_mask = np.arange(width) < lengths[bucket, None]
            positions = (offsets[bucket, None] + np.arange(width))[valid_mask]
            matrix = np.full((len(bucket), width + 2), _NO_MERGE_RANK, np.int32)
            merged = matrix.copy()
            matrix[:, 1:-1][valid_mask] = flat_ids[positions]
            for row_indices, ids in _merge_rows(matrix, self._pairs):
                merged[row_indices, : ids.shape[1]] = ids
            flat_ids[positions] = merged[:, 1:-1][valid_mask]
        for index in np.flatnonzero(~in_vocab & (lengths > _BUCKET_WIDTHS[-1])):
            row = flat_ids[offsets[index] : offsets[index + 1]]
            ids = _merge_long_row(row, self._pairs)
            row[: len(ids)], row[len(ids) :] = ids, _NO_MERGE_RANK

        non_padding = flat_ids != _NO_MERGE_RANK
        return pa.ListArray.from_arrays(
            lengths_to_offsets(non_padding)[offsets], flat_ids[non_padding]
        )

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        split_texts = [self._pattern.findall(text) for text in texts]
        pretokens = pa.array(
            list(chain.from_iterable(split_texts)), pa.string()
        ).dictionary_encode()
        pretoken_ids = self._encode_distinct(
            pretokens.dictionary.cast(pa.binary())
        ).take(pretokens.indices)
        text_offsets = lengths_to_offsets([len(parts) for parts in split_texts])
        return pa.ListArray.from_arrays(
            pretoken_ids.offsets.take(text_offsets), pretoken_ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token IDs to bytes. A null list, or one with a null or unknown ID, yields null."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, defaulting to the 50k vocabulary in ``$TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ConfigurationError(
                "give the path of a rank file, or set TOKENIZER_DIR"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    try:
        entries = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return {base64.b64decode(token): int(rank) for token, rank in entries}
    except (OSError, ValueError) as error:
        raise InputError(f"cannot read the rank file {path}: {error}") from error


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer from a rank file. Only the driver reads the file; tasks receive the prebuilt lookup tables."""
    return Tokenizer(read_ranks(path))


def encode_texts(
    df: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Tokenize each text without truncation, adding ``token_ids`` and ``n_tokens`` columns.

    Null and empty texts yield no tokens. Rows are encoded independently, so duplicates are preserved and an empty
    DataFrame stays empty. Existing columns with the same names are replaced.
    """

    def encode_batch(texts: pa.Array) -> tuple:
        ids = tokenizer.encode(texts.to_pylist())
        return ids, ids.value_lengths()

    return with_batch_columns(
        df,
        encode_batch,
        "token_ids array<int>, n_tokens bigint",
        null_to_empty(text_column),
    )


def decode_ids(
    df: DataFrame, tokenizer: Tokenizer, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each list of token IDs to bytes, adding or replacing the ``decoded`` column.

    The column is binary rather than string because a list may end partway through a multi-byte character. An empty
    list yields empty bytes. A null list, or one with a null or unknown ID, yields null.
    """
    return with_batch_columns(
        df, lambda ids: [tokenizer.decode(ids)], "decoded binary", col(ids_column)
    )


def encode_and_decode(
    df: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Apply ``encode_texts`` followed by ``decode_ids`` in one Python UDF pass instead of two."""

    def round_trip(texts: pa.Array) -> tuple:
        ids = tokenizer.encode(texts.to_pylist())
        return ids, ids.value_lengths(), tokenizer.decode(ids)

    schema = "token_ids array<int>, n_tokens bigint, decoded binary"
    return with_batch_columns(df, round_trip, schema, null_to_empty(text_column))
