"""Near-duplicate document detection with min-max hashing (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).

Each permutation of the shingle hashes contributes two signature values, its minimum and its maximum, so a signature
needs half as many permutations as standard MinHash and estimates similarity with slightly lower variance. Documents
whose signatures match in an entire band are compared on their full shingle sets; see ``tablewright.llm.linking``.

Text is split into words on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than the shingle
size is treated as a single shingle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tablewright.llm.batches import (
    with_rowwise_columns,
    lengths_to_offsets,
    text_bytes,
    unique_column_name,
)
from tablewright.llm.linking import (
    CellSize,
    document_key,
    find_duplicate_members,
    links_by_cell,
)
from tablewright.operators.joins import lookup_join
from tablewright.workspace import materialize

_SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        min_similarity: the minimum Jaccard similarity of shingle sets required to link two documents.
        shingle_words: the number of consecutive words per shingle.
        bands: the number of LSH bands. Must be even: half use minima and half use maxima, so the values within a band
            are independent.
        band_values: the number of signature values per band.
    """

    min_similarity: float = 0.8
    shingle_words: int = 5
    bands: int = 48
    band_values: int = 7

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_similarity <= 1
            or min(self.shingle_words, self.bands, self.band_values) < 1
        ):
            raise ValueError(
                "min_similarity must be above 0 and at most 1, and all sizes at least 1"
            )
        if self.bands % 2:
            raise ValueError(
                "bands must be even, as each permutation gives a minimum and a maximum"
            )

    @property
    def miss_probability(self) -> float:
        """The probability that a pair at exactly ``min_similarity`` shares no band. Drops fast as similarity rises."""
        return (1 - self.min_similarity**self.band_values) ** self.bands


def _odd_constants(namespace: str, count: int) -> np.ndarray:
    return np.array(
        [xxh3_64_intdigest(namespace.encode(), seed) | 1 for seed in range(count)],
        np.uint64,
    )


class MinMaxHasher:
    """Computes shingle hashes, signatures and band keys for texts."""

    def __init__(self, settings: NearDuplicateSettings):
        num_permutations = settings.bands * settings.band_values // 2
        self._word_weights = _odd_constants("word", settings.shingle_words)
        # With an odd factor, x -> factor * x + shift permutes the 32-bit integers.
        self._factors = _odd_constants("factor", num_permutations).astype(np.uint32)
        self._shifts = _odd_constants("shift", num_permutations).astype(np.uint32)
        self._band_weights = _odd_constants("band", 2 * num_permutations).reshape(
            settings.bands, -1
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's shingles."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not word_hashes.size:
            return word_hashes
        hashes = np.sort(
            np.correlate(word_hashes, self._word_weights[: word_hashes.size])
        )
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum hash under each permutation, followed by the maximum under each."""
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        minima, maxima = [], []
        for start in range(0, len(values), _SHINGLES_PER_BATCH):
            permuted = values[start : start + _SHINGLES_PER_BATCH, None] * self._factors
            permuted += self._shifts
            minima.append(permuted.min(axis=0))
            maxima.append(permuted.max(axis=0))
        return np.concatenate([np.min(minima, axis=0), np.max(maxima, axis=0)])

    def sketch(self, text: bytes) -> tuple:
        """Return a text's distinct shingle count, a fingerprint of its shingle set, and its band keys."""
        shingles = self.shingles(text)
        if not shingles.size:
            return 0, None, None
        band_keys = (
            self.signature(shingles).reshape(self._band_weights.shape)
            * self._band_weights
        ).sum(axis=1)
        return len(shingles), xxh3_128_digest(shingles), band_keys.view(np.int64)


class _ShingleSets:
    """Matches a cell's texts by exact Jaccard similarity, computed from their words rather than from hashes."""

    def __init__(
        self, settings: NearDuplicateSettings, texts: Sequence[str], _buckets: Sequence
    ):
        self._threshold = Fraction(str(settings.min_similarity)).limit_denominator(
            10**6
        )
        shingle_size = settings.shingle_words
        tokenized = [
            pa.array(text.encode().lower().split(), pa.binary()) for text in texts
        ]
        word_ids = pa.concat_arrays(tokenized).dictionary_encode().indices.to_numpy()
        windows = [
            sliding_window_view(
                np.append(ids, np.full(max(shingle_size - len(ids), 0), -1, ids.dtype)),
                shingle_size,
            )
            for ids in np.split(
                word_ids, lengths_to_offsets([len(words) for words in tokenized])[1:-1]
            )
        ]
        rows = np.ascontiguousarray(np.concatenate(windows))
        shingles = pa.Array.from_buffers(
            pa.binary(shingle_size * rows.itemsize),
            len(rows),
            [None, pa.py_buffer(rows)],
        )
        shingle_ids = shingles.dictionary_encode().indices.to_numpy()
        shingle_sets = [
            np.unique(ids)
            for ids in np.split(
                shingle_ids, lengths_to_offsets([len(view) for view in windows])[1:-1]
            )
        ]
        self._sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])

        # Build one bitset per text, covering only the shingles that occur in at least two texts.
        is_shared = np.bincount(np.concatenate(shingle_sets)) > 1
        bit_positions = np.cumsum(is_shared)
        self._bits = np.empty(
            (len(shingle_sets), bit_positions[-1] // 64 + 1), np.uint64
        )
        for bitset, shingle_set in zip(self._bits, shingle_sets):
            is_present = np.zeros(64 * len(bitset), bool)
            is_present[bit_positions[shingle_set[is_shared[shingle_set]]]] = True
            bitset[:] = np.packbits(is_present).view(np.uint64)

    def candidates(self, node: int, others: np.ndarray) -> np.ndarray:
        nonzero = np.flatnonzero(self._bits[node])
        intersection = np.bitwise_count(
            self._bits[np.ix_(others, nonzero)] & self._bits[node, nonzero]
        ).sum(axis=1, dtype=np.int64)
        union = self._sizes[node] + self._sizes[others] - intersection
        return others[
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        ]

    def confirm(self, node: int, others: np.ndarray) -> np.ndarray:
        return others


def _find_shingle_sets_and_duplicates(
    documents: DataFrame,
    settings: NearDuplicateSettings,
    id_column: str,
    text_column: str,
    cell: CellSize,
) -> tuple[DataFrame, DataFrame]:
    texts = documents.select(
        document_key(id_column, text_column).alias("place"),
        col(text_column).alias("text"),
    )
    schema = "n_shingles bigint, fingerprint binary, buckets array<bigint>"
    sketches = materialize(
        with_rowwise_columns(
            texts, MinMaxHasher(settings).sketch, schema, text_bytes("text")
        ).drop("text")
    )

    def with_text(df: DataFrame) -> DataFrame:
        return texts.join(df.hint("shuffle_hash"), "place").dropDuplicates(["place"])

    find_links = partial(links_by_cell, partial(_ShingleSets, settings))
    return sketches, find_duplicate_members(
        sketches.filter("n_shingles > 0"), with_text, find_links, cell
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    settings: NearDuplicateSettings = NearDuplicateSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    cell: CellSize = CellSize(),
) -> DataFrame:
    """Return one row per input row with the ID, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the lowest ID in the document's connected component, which may be its own, and ``kept`` is true
    for that document. Texts are never truncated. Every link is verified on the full shingle sets, and the probability
    of missing a link is at most ``settings.miss_probability``.

    A null text or one with no words has no shingles, is never linked, and is kept. Rows with the same ID and text count
    as one document and get the same result. Different texts with the same ID are separate documents, ordered by a hash
    of the text. Null IDs sort last. Other columns are ignored, and an empty input returns no rows.
    """
    sketches, duplicates = _find_shingle_sets_and_duplicates(
        documents, settings, id_column, text_column, cell
    )
    return lookup_join(
        sketches.select("place", "n_shingles"), duplicates.distinct(), "place"
    ).select(
        col("place.id").alias(id_column),
        "n_shingles",
        coalesce("first", "place")["id"].alias("component_id"),
        col("first").isNull().alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    settings: NearDuplicateSettings = NearDuplicateSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    cell: CellSize = CellSize(),
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as kept, with all their original columns."""
    _, duplicates = _find_shingle_sets_and_duplicates(
        documents, settings, id_column, text_column, cell
    )
    key_column = unique_column_name(documents, "_place")
    duplicate_keys = duplicates.select(col("place").alias(key_column)).hint(
        "shuffle_hash"
    )
    keyed_documents = documents.withColumn(
        key_column, document_key(id_column, text_column)
    )
    return keyed_documents.join(duplicate_keys, key_column, "left_anti").drop(
        key_column
    )
