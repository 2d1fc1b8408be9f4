"""Exact and near-duplicate line removal across a corpus, using SimHash (Charikar, 2002).

Lines are split on line feeds. A line's normalized form is its lowercase words joined by single spaces. Each bit of its
128-bit SimHash is a majority vote over its distinct words. The hash is split into blocks, so by the pigeonhole
principle two hashes whose Hamming distance is less than the number of blocks match in at least one block.

Blocks wide enough to avoid collisions among billions of unrelated lines tolerate only small edits, because each changed
word can affect every bit. To improve recall, the hash is extended with extra blocks, each computed from a different
small sample of the line's word bigrams, called a panel. An edit changes only the blocks of the panels it touches.

In a short line, an edit touches almost every panel. Short lines therefore also get one key over all their words, plus
a leave-one-out key for each word that is at most a third of the line. Two short lines that differ in one such word
always share a key.

Word-based keys miss lines with small edits in many words, so every line also gets character-based keys. Their number
depends on the edit similarity threshold; see ``tablewright.llm.character_keys``.

Two lines are linked if they share a block or key and their normalized forms meet the edit similarity threshold. Only
the first occurrence in each connected component is kept; see ``tablewright.llm.linking``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    lit,
    nullif,
    split,
    struct,
    substring,
    transform,
    when,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tablewright.llm.batches import (
    with_batch_columns,
    lengths_to_offsets,
    null_to_empty,
    unique_column_name,
)
from tablewright.llm.character_keys import sketches_needed
from tablewright.llm.line_links import similar_line_links
from tablewright.llm.linking import CellSize, document_key, find_duplicate_members
from tablewright.llm.shared_keys import NAME_BYTES, shared_buckets
from tablewright.llm.words import normalize_lines
from tablewright.operators.frames import with_optimizer_barrier
from tablewright.workspace import materialize, materialize_with_cleanup

SIMHASH_BITS = 128

_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"0" * 9)
_MAX_MASKED_DIGIT_RATIO = 0.15
_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_MAX_BYTE_COUNT = 255
_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)
# A line's index within its batch and a feature hash are packed into one integer, as are a block and its index.
_LINES_PER_STEP, _FEATURE_BITS = 1 << 12, 51
_BLOCK_NUMBER_BITS = 7
# SplitMix64 generator constants.
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


@dataclass(frozen=True)
class LineDedupSettings:
    """Settings that control which lines are linked as duplicates.

    Attributes:
        min_similarity: threshold on ``1 - edit distance / longer length``, computed on the normalized lines.
        blocks: number of SimHash blocks, from 3 to 64. Keep ``128 / blocks`` above log2 of the number of distinct
            lines to avoid chance collisions; 4 blocks suit billions of lines, and 3 suit trillions.
        panels: number of extra blocks computed from sampled bigrams, up to 64. More panels improve recall, but each
            adds one shuffled row per line.
        panel_size: bigrams per panel. Smaller panels improve recall, especially for short lines, but cause more chance
            collisions.
        short_words: maximum word count for a line to be treated as short. Short lines add one shuffled row per word.
        miss_probability: approximate probability that two lines at exactly ``min_similarity``, with single edits at
            random positions, share no character key. Lowering either setting requires more passes over the texts;
            1 disables character keys.
    """

    min_similarity: float = 0.85
    blocks: int = 4
    panels: int = 5
    panel_size: int = 4
    short_words: int = 12
    miss_probability: float = 0.01

    def __post_init__(self) -> None:
        if not (
            0 < self.min_similarity <= 1
            and 3 <= self.blocks <= 64
            and 0 <= self.panels <= 64
        ):
            raise ValueError(
                "min_similarity must be above 0 and at most 1, blocks from 3 to 64, and panels at most 64"
            )
        if self.panel_size < 1 or self.short_words < 0:
            raise ValueError(
                "panel_size must be at least 1, and short_words at least 0"
            )
        if not 0 < self.miss_probability <= 1:
            raise ValueError("miss_probability must be above 0 and at most 1")


def feature_hash_bits(features: np.ndarray, chunk_index: int) -> np.ndarray:
    """Return the given 64-bit chunk of each feature's bit vector, derived from its hash with SplitMix64."""
    mixed = features.astype(np.uint64) + np.uint64(
        (chunk_index + 1) * _INCREMENT % 2**64
    )
    for shift, factor in ((30, _FIRST_FACTOR), (27, _SECOND_FACTOR)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ mixed >> np.uint64(31)


def _mask_digits(form: bytes) -> bytes:
    """Replace digits with zeros if they are a small share of the line, as with a date or counter.

    Digit-heavy lines are left unchanged so that rows of numbers do not all hash to the same value.
    """
    n_digits = len(form) - len(form.translate(None, b"0123456789"))
    return (
        form.translate(_DIGITS_TO_ZERO)
        if 0 < n_digits <= _MAX_MASKED_DIGIT_RATIO * len(form)
        else form
    )


class LineFeatures:
    """The distinct features of up to 4,096 lines, built from the line index and hash of each feature occurrence.

    Attributes:
        hashes: feature hashes, sorted by line and then by hash.
        sizes: the number of distinct features in each line.
    """

    def __init__(self, lines: np.ndarray, hashes: np.ndarray):
        keys = np.sort(
            lines << _FEATURE_BITS
            | (hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)
        )
        self._keys = keys[np.diff(keys, prepend=-1) != 0]
        self._lines = np.arange(lines[-1] + 1) << _FEATURE_BITS
        self._starts = np.searchsorted(self._keys, self._lines)
        self.hashes = self._keys & ((1 << _FEATURE_BITS) - 1)
        self.sizes = np.diff(self._starts, append=len(self._keys))

    def simhashes(self) -> np.ndarray:
        """Return each line's SimHash as a row of bits. Ties resolve to 0."""
        # Count eight bit positions at once, one per byte of a uint64, over segments too short to overflow a byte.
        segment_starts = np.union1d(
            self._starts, np.arange(0, len(self.hashes), _MAX_BYTE_COUNT)
        )
        packed_counts = np.empty((len(segment_starts), SIMHASH_BITS // 8), np.uint64)
        for chunk_index in range(SIMHASH_BITS // 64):
            bits = feature_hash_bits(self.hashes, chunk_index)
            for shift in range(8):
                packed_counts[:, 8 * chunk_index + shift] = np.add.reduceat(
                    bits & _LOW_BIT_OF_EACH_BYTE, segment_starts
                )
                bits >>= np.uint64(1)
        line_indices = np.searchsorted(self._starts, segment_starts, "right") - 1
        is_first_segment = segment_starts == self._starts[line_indices]
        bit_counts = packed_counts[is_first_segment].view(np.uint8).astype(np.int32)
        for line_index, counts in zip(
            line_indices[~is_first_segment],
            packed_counts[~is_first_segment].view(np.uint8),
        ):
            bit_counts[line_index] += counts
        return bit_counts > (self.sizes // 2)[:, None]

    def panel_votes(self, panel_index: int, settings: LineDedupSettings) -> np.ndarray:
        """Return each line's bitwise majority over the features that follow the panel's position on the hash ring."""
        ring_position = (panel_index << _FEATURE_BITS) // settings.panels
        offsets = (
            np.searchsorted(self._keys, self._lines | ring_position) - self._starts
        )
        # Row ``n`` holds the bits that are set in more than ``n`` of the features seen so far.
        count_masks = np.zeros((settings.panel_size // 2 + 1, len(offsets)), np.uint64)
        for i in range(settings.panel_size):
            bits = feature_hash_bits(
                self.hashes[self._starts + (offsets + i) % self.sizes],
                SIMHASH_BITS // 64 + panel_index,
            )
            count_masks[1:] |= count_masks[:-1] & bits
            count_masks[0] |= bits
        return count_masks[-1].view(np.int64)


def _hash_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and hash of each word in a text whose words are separated by single spaces."""
    padded = text + b" " + bytes(16)
    ends = np.flatnonzero(np.frombuffer(padded, np.uint8) == ord(" "))
    starts = np.append(0, ends[:-1] + 1)
    lengths = ends - starts
    # Most words fit in two 64-bit integers, which are read directly from the buffer.
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    word_values = uint64_view[starts] & _BYTE_MASKS.take(lengths, mode="clip")
    over_8_bytes = np.flatnonzero(lengths > 8)
    word_values[over_8_bytes] += feature_hash_bits(
        uint64_view[starts[over_8_bytes] + 8]
        & _BYTE_MASKS.take(lengths[over_8_bytes] - 8, mode="clip"),
        0,
    )
    over_16_bytes = np.flatnonzero(lengths > 16)
    word_values[over_16_bytes] = [
        xxh3_64_intdigest(text[start:end])
        for start, end in zip(starts[over_16_bytes], ends[over_16_bytes])
    ]
    return starts, feature_hash_bits(word_values, 0)


def _tokenize_lines(
    forms: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize non-empty normalized lines.

    Returns the hash, length and line index of each word, and the index of each line's first word.
    """
    word_offsets, word_hashes = _hash_words(b" ".join(map(_mask_digits, forms)))
    line_offsets = lengths_to_offsets([len(form) + 1 for form in forms])
    line_starts = np.searchsorted(word_offsets, line_offsets[:-1])
    line_indices = np.repeat(
        np.arange(len(forms)), np.diff(line_starts, append=len(word_hashes))
    )
    return (
        word_hashes,
        np.diff(word_offsets, append=line_offsets[-1]) - 1,
        line_indices,
        line_starts,
    )


def extract_unigrams_and_bigrams(
    forms: Sequence[bytes],
) -> tuple[LineFeatures, LineFeatures]:
    """Return the word unigrams and bigrams of non-empty normalized lines. Bigrams include line boundary markers."""
    word_hashes, _, line_indices, line_starts = _tokenize_lines(forms)
    padded_hashes = np.insert(word_hashes, line_starts, 0)
    bigram_hashes = padded_hashes * np.uint64(_INCREMENT) + np.roll(padded_hashes, -1)
    return LineFeatures(line_indices, word_hashes), LineFeatures(
        np.insert(line_indices, line_starts, line_indices[line_starts]), bigram_hashes
    )


def split_into_blocks(bits: np.ndarray, n_blocks: int) -> list[np.ndarray]:
    """Split each row of bits into blocks and pack each block into an integer."""
    return [
        block @ (1 << np.arange(block.shape[1]))
        for block in np.array_split(bits, n_blocks, axis=1)
    ]


def block_keys(forms: Sequence[bytes], settings: LineDedupSettings) -> np.ndarray:
    """Return one row of block keys per non-empty normalized line, with the block index in each key's lowest bits."""
    keys = np.empty((len(forms), settings.blocks + settings.panels), np.int64)
    for start in range(0, len(forms), _LINES_PER_STEP):
        unigrams, bigrams = extract_unigrams_and_bigrams(
            forms[start : start + _LINES_PER_STEP]
        )
        blocks = split_into_blocks(unigrams.simhashes(), settings.blocks)
        blocks += [
            bigrams.panel_votes(panel_index, settings)
            for panel_index in range(settings.panels)
        ]
        keys[start : start + _LINES_PER_STEP] = np.stack(blocks, axis=1)
    return keys << _BLOCK_NUMBER_BITS | np.arange(keys.shape[1])


def _short_line_keys(forms: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of line indices and keys for short lines.

    Each line gets the sum of its word hashes, plus a leave-one-out sum for each word of at most a third of its length.
    """
    word_hashes, word_lengths, line_indices, line_starts = _tokenize_lines(forms)
    hash_sums = np.add.reduceat(word_hashes, line_starts)
    # Lines that differ in a longer word are rarely similar and can be very numerous, e.g. URLs ending in an ID.
    is_omittable = (
        3 * word_lengths <= np.array([len(form) for form in forms])[line_indices]
    )
    return np.append(line_indices[line_starts], line_indices[is_omittable]), np.append(
        hash_sums, (hash_sums[line_indices] - word_hashes)[is_omittable]
    ).view(np.int64)


def line_bucket_keys(
    forms: Sequence[bytes], settings: LineDedupSettings
) -> pa.ListArray:
    """Return the bucket keys of each non-empty normalized line: its block keys, plus extra keys if it is short."""
    blocks = block_keys(forms, settings)
    keys = blocks.ravel()
    key_counts = np.full(len(forms), blocks.shape[1])
    short_indices = np.flatnonzero(
        [form.count(b" ") < settings.short_words for form in forms]
    )
    if short_indices.size:
        line_indices, extra_keys = _short_line_keys([forms[i] for i in short_indices])
        keys = np.insert(
            keys, (short_indices[line_indices] + 1) * blocks.shape[1], extra_keys
        )
        key_counts[short_indices] += np.bincount(line_indices)
    return pa.ListArray.from_arrays(lengths_to_offsets(key_counts), keys)


def _mixed_bucket_keys(settings: LineDedupSettings, forms: pa.Array) -> pa.ListArray:
    """Return the bucket keys of normalized lines, mixed bijectively so that their leading bits are well distributed."""
    buckets = line_bucket_keys(
        forms.cast(pa.binary()).to_numpy(zero_copy_only=False), settings
    )
    return pa.ListArray.from_arrays(
        buckets.offsets, feature_hash_bits(buckets.values.to_numpy(), 0)
    )


def _fingerprint_lines(texts: pa.Array) -> list[pa.Array]:
    lines_per_text = [normalize_lines(text) for text in texts.to_pylist()]
    line_numbers = pa.array(
        [
            line_no
            for lines in lines_per_text
            for line_no, form in enumerate(lines)
            if form
        ],
        pa.int32(),
    )
    fingerprints = pa.array(
        [xxh3_128_digest(form) for lines in lines_per_text for form in lines if form],
        pa.binary(),
    )
    line_counts = [len(lines) - lines.count(b"") for lines in lines_per_text]
    line_structs = pa.StructArray.from_arrays(
        [line_numbers, fingerprints], ["line_no", "fingerprint"]
    )
    return [pa.ListArray.from_arrays(lengths_to_offsets(line_counts), line_structs)]


def _with_shared_buckets(shared: DataFrame, lines: DataFrame) -> DataFrame:
    buckets_df = shared.groupBy("name").agg(collect_set("bucket").alias("buckets"))
    keyed_df = lines.withColumn("name", substring("fingerprint", 1, NAME_BYTES))
    return keyed_df.join(buckets_df, "name", "left").drop("name")


def _compute_duplicate_lines(
    documents: DataFrame,
    settings: LineDedupSettings,
    id_column: str,
    text_column: str,
    cell: CellSize,
) -> DataFrame:
    texts_df = documents.select(
        document_key(id_column, text_column).alias("document"),
        col(text_column).alias("text"),
    )
    sketches = sketches_needed(settings.min_similarity, settings.miss_probability)
    max_edit_ratio = 1 - Fraction(str(settings.min_similarity))
    shared_buckets_df = shared_buckets(
        texts_df,
        sketches,
        float(max_edit_ratio),
        [partial(_mixed_bucket_keys, settings)],
    )
    schema = "lines array<struct<line_no: int, fingerprint: binary>>"
    lines_df = with_batch_columns(
        texts_df, _fingerprint_lines, schema, null_to_empty("text")
    ).selectExpr("document", "inline(lines)")
    fingerprints_df = materialize(
        lines_df.selectExpr("struct(document, line_no) AS place", "fingerprint")
    )

    def with_line_text(requested_df: DataFrame) -> DataFrame:
        by_document_df = requested_df.groupBy("place.document").agg(
            collect_list(struct("*")).alias("wanted")
        )
        joined_df = texts_df.join(by_document_df.hint("shuffle_hash"), "document")
        split_df = with_optimizer_barrier(
            joined_df.select("wanted", split("text", "\n").alias("lines")), "lines"
        )
        return split_df.select(
            inline(
                transform(
                    "wanted",
                    lambda line: line.withField(
                        "text", col("lines")[line.place.line_no]
                    ),
                )
            )
        )

    find_links = partial(similar_line_links, max_edit_ratio)
    return find_duplicate_members(
        fingerprints_df,
        with_line_text,
        find_links,
        cell,
        partial(_with_shared_buckets, shared_buckets_df),
    )


def _find_duplicates_with_cleanup(
    documents: DataFrame,
    settings: LineDedupSettings,
    id_column: str,
    text_column: str,
    cell: CellSize,
) -> DataFrame:
    """Materialize the duplicate lines and delete the intermediate tables.

    The intermediate tables are larger than the corpus, so they are removed before any later job needs the space.
    """
    compute_duplicates = partial(
        _compute_duplicate_lines, documents, settings, id_column, text_column, cell
    )
    return materialize_with_cleanup(documents.sparkSession, compute_duplicates)


def find_duplicate_lines(
    documents: DataFrame,
    settings: LineDedupSettings = LineDedupSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    cell: CellSize = CellSize(),
) -> DataFrame:
    """Return the lines that ``drop_duplicate_lines`` removes, each with the first occurrence that is kept.

    The output has the ID column, ``line_no`` (zero-based), ``first_id`` and ``first_line_no``.
    """
    return _find_duplicates_with_cleanup(
        documents, settings, id_column, text_column, cell
    ).select(
        col("place.document.id").alias(id_column),
        "place.line_no",
        col("first.document.id").alias("first_id"),
        col("first.line_no").alias("first_line_no"),
    )


def drop_duplicate_lines(
    documents: DataFrame,
    settings: LineDedupSettings = LineDedupSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    cell: CellSize = CellSize(),
) -> DataFrame:
    """Remove duplicate lines from each text, keeping the first occurrence by document ID and then line number.

    All rows are preserved. Adds ``n_lines`` and ``n_removed``, replacing any columns with those names. A text whose
    lines are all removed becomes empty. Lines with no words, such as blank lines, are always kept. Lines are compared
    in full regardless of length. Null and empty texts have no lines and are returned unchanged.

    Rows with the same ID and text are treated as one document and get the same result. Different texts with the same
    ID are separate documents, ordered by a hash of the text. Null IDs sort last. Empty input produces empty output.
    """
    document_col, removed_col, lines_col = (
        unique_column_name(documents, prefix)
        for prefix in ("_document", "_removed", "_lines")
    )
    duplicates_df = _find_duplicates_with_cleanup(
        documents, settings, id_column, text_column, cell
    )
    removals_df = duplicates_df.groupBy(col("place.document").alias(document_col)).agg(
        collect_set("place.line_no").alias(removed_col)
    )
    keyed_df = documents.withColumn(document_col, document_key(id_column, text_column))
    joined_df = keyed_df.join(removals_df.hint("shuffle_hash"), document_col, "left")
    split_df = with_optimizer_barrier(
        joined_df.withColumn(lines_col, split(nullif(col(text_column), lit("")), "\n")),
        lines_col,
    )

    retained_lines_sql = f"transform(array_except(sequence(0, size({lines_col}) - 1), {removed_col}), number -> {lines_col}[number])"
    deduplicated_text = when(
        col(removed_col).isNotNull(), array_join(expr(retained_lines_sql), "\n")
    ).otherwise(col(text_column))
    count_sources = {"n_lines": lines_col, "n_removed": removed_col}
    count_columns = {
        name: coalesce(array_size(source), lit(0)).cast("bigint")
        for name, source in count_sources.items()
    }
    return split_df.withColumns({text_column: deduplicated_text, **count_columns}).drop(
        document_col, removed_col, lines_col
    )
