"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language is modelled by a suffix automaton built from a sample of its labelled text. A document is greedily split
into the longest phrases that occur in that sample. Phrases per byte, times the logarithm of the sample size, estimate
the document's cross entropy with the language, and the language with the lowest is predicted. Texts are compared as
the UTF-8 bytes of their lowercased words, with digits removed. Prediction requires no shuffle.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    create_map,
    lit,
    row_number,
    xxhash64,
)

from tablewright.errors import InputError
from tablewright.llm.batches import (
    with_batch_columns,
    lengths_to_offsets,
    null_to_empty,
)
from tablewright.llm.suffix_automaton import ROOT, SuffixAutomaton
from tablewright.llm.words import split_words

UNDETERMINED = "und"
# Texts are split into lanes of this many bytes for vectorized parsing. Each lane starts a new phrase.
LANE_BYTES = 256

_PADDING = 0
_OVERSAMPLING = 4
_DIGITS_TO_SPACES = bytes.maketrans(b"0123456789", b" " * 10)


def parsed_form(text: str) -> bytes:
    """Normalize a text to lowercase words with a space around each, or to empty bytes if it has no letters."""
    if not any(map(str.isalpha, text)):
        return b""
    return b" %b " % b" ".join(
        split_words(text.lower().encode().translate(_DIGITS_TO_SPACES))
    )


class _LanguageAutomaton:
    """The transitions of one language's suffix automaton, stored as arrays."""

    def __init__(self, passages: Sequence[bytes]):
        transitions = SuffixAutomaton(passages).moves
        self.bits_per_phrase = math.log2(sum(map(len, passages)))
        self._fan_out = np.array([len(state) for state in transitions], np.uint8)
        self._bytes = np.fromiter(chain.from_iterable(transitions), np.uint8)
        self._targets = np.fromiter(
            chain.from_iterable(state.values() for state in transitions), np.int32
        )

    def _parser(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Return a dense transition table, the byte-to-column mapping, and the start state.

        Each entry is twice the offset of the next state's row, plus one if the byte starts a new phrase. The table is
        rebuilt for each batch, so that only one language's table is in memory at a time.
        """
        alphabet = np.unique(self._bytes)
        width = len(alphabet) + 2
        start_state = len(self._fan_out)
        columns = np.ones(
            256, np.int32
        )  # column 1 is for bytes that do not occur in the sample
        columns[_PADDING], columns[alphabet] = 0, np.arange(2, width)
        sources = np.repeat(np.arange(start_state), self._fan_out)
        entries = self._targets * (2 * width)

        restart_row = np.full(width, start_state * 2 * width, np.int32)
        restart_row[columns[self._bytes[sources == ROOT]]] = entries[sources == ROOT]
        restart_row[1:] += 1
        table = np.tile(restart_row, start_state + 1)
        table[sources * width + columns[self._bytes]] = entries
        return table, columns, start_state * width

    def phrases(self, lane_matrix: np.ndarray) -> np.ndarray:
        """Count the phrases in each lane, given one column of bytes per lane."""
        table, columns, start = self._parser()
        states = np.full(lane_matrix.shape[1], start, np.int32)
        counts = np.zeros(lane_matrix.shape[1], np.int32)
        for current_bytes in lane_matrix:
            entries = table.take(states + columns.take(current_bytes))
            counts += entries & 1
            states = entries >> 1
        return counts


class LanguageModel:
    """One automaton per language, built from its training passages. Passages without letters are ignored."""

    def __init__(self, passages: Mapping[str, Sequence[str]]):
        normalized = {
            name: sorted(set(map(parsed_form, texts)) - {b""})
            for name, texts in passages.items()
        }
        self._languages = {
            name: _LanguageAutomaton(normalized[name])
            for name in sorted(normalized)
            if normalized[name]
        }

    @property
    def languages(self) -> list[str]:
        return list(self._languages)

    def phrase_counts(self, normalized_texts: Sequence[bytes]) -> np.ndarray:
        """Return phrase counts with one row per language and one column per normalized text."""
        lane_counts = [math.ceil(len(text) / LANE_BYTES) for text in normalized_texts]
        padded = b"".join(
            text.ljust(count * LANE_BYTES, bytes([_PADDING]))
            for text, count in zip(normalized_texts, lane_counts)
        )
        lane_matrix = np.ascontiguousarray(
            np.frombuffer(padded, np.uint8).reshape(-1, LANE_BYTES).T
        )
        offsets = lengths_to_offsets(lane_counts)
        return np.array(
            [
                np.diff(lengths_to_offsets(automaton.phrases(lane_matrix))[offsets])
                for automaton in self._languages.values()
            ]
        )

    def predict(self, texts: pa.Array) -> tuple:
        """Return the ``lang_pred``, ``score`` and ``fit`` columns that ``identify_languages`` adds."""
        if not self._languages:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.zeros(len(texts)),
            )
        normalized_texts = [parsed_form(text) for text in texts.to_pylist()]
        sizes = np.array([len(text) for text in normalized_texts])
        counts = self.phrase_counts(normalized_texts)
        weights = np.array(
            [automaton.bits_per_phrase for automaton in self._languages.values()]
        )
        bits = counts * weights[:, None]
        best = bits.argmin(axis=0)
        # Add a worst-case baseline of one phrase per byte, so that there is always a runner-up.
        lowest, runner_up = np.sort(np.vstack([bits, sizes * weights[best]]), axis=0)[
            :2
        ]
        score = np.where(sizes > 0, 1 - lowest / np.maximum(runner_up, 1), 0.0)
        fit = (sizes - counts[best, np.arange(len(normalized_texts))]) / np.maximum(
            sizes - 1, 1
        )
        names = self.languages
        return (
            [
                names[index] if size else UNDETERMINED
                for index, size in zip(best, sizes)
            ],
            score,
            fit,
        )


def fit_language_model(
    labelled_df: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    sample_passages: int = 400,
    passage_chars: int = 200,
    max_languages: int = 500,
) -> LanguageModel:
    """Fit a model on a bounded sample of each language in ``labelled_df``.

    Sampling uses only the text hashes, so it does not depend on row order or partitioning, and duplicate texts count
    once. Rows with a null label or no letters are ignored; if no rows remain, the model has no languages.

    Args:
        sample_passages: the maximum number of passages per language, each from a different text.
        passage_chars: the length of a passage, which may come from anywhere in its text.
        max_languages: the maximum number of distinct labels. Exceeding it raises an ``InputError``, since the column
            is then unlikely to hold languages.
    """
    texts = labelled_df.select(
        col(language_column).cast("string").alias("lang"),
        col(text_column).alias("text"),
    )
    texts = texts.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    texts = texts.withColumn("hash", xxhash64("text"))
    text_counts = (
        texts.groupBy("lang").agg(approx_count_distinct("hash")).take(max_languages + 1)
    )
    if len(text_counts) > max_languages:
        raise InputError(
            f"{language_column} has more than {max_languages} values; raise max_languages to learn all"
        )
    if not text_counts:
        return LanguageModel({})

    # Sample the texts with the lowest hashes. Prefiltering by hash keeps most rows out of the shuffle.
    sample_fractions = create_map(
        *(
            lit(value)
            for lang, count in text_counts
            for value in (lang, _OVERSAMPLING * sample_passages / max(count, 1))
        )
    )
    prefiltered_df = texts.filter(
        col("hash") / 2.0**64 + 0.5 <= sample_fractions[col("lang")]
    )
    start_expr = f"1 + pmod(hash, greatest(length(text) - {passage_chars} + 1, 1))"
    passages = prefiltered_df.selectExpr(
        "lang",
        "hash",
        f"substring(text, int({start_expr}), {passage_chars}) AS passage",
    )
    ranked_df = passages.distinct().withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy("hash"))
    )
    sample_df = (
        ranked_df.filter(col("rank") <= sample_passages)
        .groupBy("lang")
        .agg(collect_list("passage"))
    )
    return LanguageModel(dict(sample_df.collect()))


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language of each document, based on its full text and no other column.

    The new columns overwrite existing columns of the same name:

    * ``lang_pred``: the language with the lowest cross entropy; ties are broken by name.
    * ``score``: from 0 to 1, the relative margin by which that entropy is lower than the runner-up's.
    * ``fit``: from 0 to 1, the fraction of bytes that continue a phrase. It is low for gibberish and unknown languages.

    A text that is null or has no letters is labelled ``und`` with ``score`` and ``fit`` of 0, as is every text if the
    model has no languages. Duplicate rows are preserved, and empty input produces no rows.
    """
    return with_batch_columns(
        documents,
        model.predict,
        "lang_pred string, score double, fit double",
        null_to_empty(text_column),
    )
