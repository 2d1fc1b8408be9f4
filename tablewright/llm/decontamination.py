"""Detect and remove benchmark contamination in training documents.

Benchmark items are indexed in a word-level generalised suffix automaton. A single scan of a document gives, at every
word, the length of the longest word sequence ending there that occurs in some item. Documents are never shuffled.
Text is tokenized by ``tablewright.llm.words``, with ASCII letters lowercased.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, struct, xxhash64

from tablewright.llm.batches import (
    with_rowwise_columns,
    text_bytes,
    unique_column_name,
    with_struct_fields,
)
from tablewright.llm.suffix_automaton import ROOT, SuffixAutomaton
from tablewright.llm.words import WORD, split_words
from tablewright.workspace import materialize

Span = tuple[int, int]

_SPANS_TYPE = "array<array<int>>"
_MATCH_SCHEMA = f"n_words bigint, n_hit bigint, longest_match bigint, hit_spans {_SPANS_TYPE}, item_ids array<string>"


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds at which a word sequence shared with an item counts as contamination. Reaching either is enough.

    Attributes:
        words: the minimum match length, in words.
        item_share: the minimum fraction of the item's words matched. At 1, an item shorter than ``words`` must match
            in full.
    """

    words: int = 10
    item_share: float = 1.0

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.item_share <= 1:
            raise ValueError(
                "words must be at least 1, and item_share above 0 and at most 1"
            )

    def window(self, item_words: int) -> int:
        """Return the minimum match length for an item with ``item_words`` words."""
        return min(self.words, math.ceil(Fraction(str(self.item_share)) * item_words))


class _BenchmarkIndex:
    """A suffix automaton over benchmark items, with the match windows (word n-grams) that end in each state."""

    def __init__(
        self, items: Iterable[tuple[str | None, bytes]], thresholds: MatchThresholds
    ):
        tokenized_items = [
            (item_id, words) for item_id, text in items if (words := split_words(text))
        ]
        self._automaton = automaton = SuffixAutomaton(
            words for _, words in tokenized_items
        )
        windows_by_state: dict[int, dict[int, set]] = defaultdict(
            lambda: defaultdict(set)
        )
        for item_id, words in tokenized_items:
            size, state = thresholds.window(len(words)), ROOT
            for count, word in enumerate(words, 1):
                state = automaton.moves[state][word]
                while automaton.length[automaton.link[state]] >= size:
                    state = automaton.link[state]
                if count >= size:
                    windows_by_state[state][size].add(item_id)

        # Each state inherits the windows along its suffix links, which hold at most one window per size.
        self._windows: list[tuple[tuple[int, frozenset], ...]] = [()] * len(
            automaton.moves
        )
        for state in sorted(
            range(1, len(automaton.moves)), key=automaton.length.__getitem__
        ):
            state_windows = tuple(
                (size, frozenset(ids))
                for size, ids in windows_by_state.get(state, {}).items()
            )
            self._windows[state] = self._windows[automaton.link[state]] + state_windows

    def scan(self, words: Sequence[bytes]) -> tuple[list[Span], set, int]:
        """Return the matching spans in ``words``, their item IDs, and the length of the longest match with any item."""
        transitions = self._automaton.moves
        link = self._automaton.link
        length = self._automaton.length
        windows = self._windows
        spans, item_id_sets = [], set()
        state, match_length, longest_match = ROOT, 0, 0
        for end, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = link[state]
                match_length = length[state]
            state = transitions[state].get(word, ROOT)
            if state:
                match_length += 1
                if match_length > longest_match:
                    longest_match = match_length
                for size, ids in windows[state]:
                    if size <= match_length:
                        spans.append((end - size, end))
                        item_id_sets.add(ids)
        return spans, set().union(*item_id_sets), longest_match

    def findings(
        self, text: bytes, prev_longest: int, prev_spans: list, prev_ids: list[str]
    ) -> tuple:
        """Return one document's match results, merged with those from previous benchmark shards."""
        words = split_words(text)
        spans, ids, longest_match = self.scan(words)
        spans = _merge_spans([*spans, *map(tuple, prev_spans)])
        n_hit = sum(end - start for start, end in spans)
        return (
            len(words),
            n_hit,
            max(longest_match, prev_longest),
            spans,
            sorted(ids.union(prev_ids) - {None}),
        )

    def cleaned(self, text: bytes, *prev_results) -> tuple:
        """Return the match results followed by the cleaned text, or None in its place if nothing matched.

        Removing a span can join words into a new match, so removal repeats until no matches remain.
        """
        results = self.findings(text, *prev_results)
        spans, cleaned_text = results[3], None
        while spans:
            cleaned_text = _remove_spans(text.decode(), spans)
            text = cleaned_text.encode()
            spans = _merge_spans(self.scan(split_words(text))[0])
        return *results, cleaned_text


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: str, spans: Sequence[Span]) -> str:
    """Remove each span, from its first word up to the start of the next retained word."""
    starts = [word.start() for word in WORD.finditer(text)] + [len(text)]
    bounds = [
        0,
        *(starts[word_index] for span in spans for word_index in span),
        len(text),
    ]
    return "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def _build_shard_indexes(
    benchmark: DataFrame, thresholds: MatchThresholds, shard_bytes: int
) -> Iterator[_BenchmarkIndex]:
    """Yield an index per benchmark shard of about ``shard_bytes``, loading one shard at a time to bound memory."""
    items = benchmark.select(
        col("item_id").cast("string"), text_bytes("text").alias("text")
    ).distinct()
    total_bytes = (
        items.agg(expr("sum(length(text) + coalesce(length(item_id), 0))")).first()[0]
        or 1
    )
    n_shards = math.ceil(total_bytes / shard_bytes)
    for shard in range(n_shards):
        rows = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        ).collect()
        yield _BenchmarkIndex(
            ((item_id, bytes(text)) for item_id, text in rows), thresholds
        )


def _scan_shards(
    df: DataFrame, indexes: Iterator[_BenchmarkIndex], text_column: str, cut: bool
) -> tuple[DataFrame, int]:
    """Scan ``df`` once per shard, and return the result and the number of passes."""
    empty_results = expr(
        f"struct(0L AS longest_match, CAST(array() AS {_SPANS_TYPE}) AS hit_spans, "
        "CAST(array() AS array<string>) AS item_ids)"
    )
    inputs = (
        text_bytes(text_column),
        col("longest_match"),
        col("hit_spans"),
        col("item_ids"),
    )
    df = with_struct_fields(df, empty_results)
    index = next(indexes)
    n_passes = 1
    for next_index in indexes:
        df = materialize(
            with_rowwise_columns(df, index.findings, _MATCH_SCHEMA, *inputs)
        )
        index, n_passes = next_index, n_passes + 1
    if cut:
        return (
            with_rowwise_columns(
                df, index.cleaned, f"{_MATCH_SCHEMA}, remaining string", *inputs
            ),
            n_passes,
        )
    return with_rowwise_columns(df, index.findings, _MATCH_SCHEMA, *inputs), n_passes


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    text_column: str = "text",
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Add columns describing the overlap of each document's full text with a ``benchmark`` of ``item_id`` and ``text``.

    The new columns overwrite existing columns of the same name:

    * ``n_words`` and ``n_hit``: the total word count and the number of words in contaminated spans;
    * ``hit_spans``: those spans as zero-based ``[start, end)`` word offsets, merged where they overlap or are adjacent;
    * ``item_ids``: the IDs of the matched items, as sorted strings;
    * ``longest_match``: the most consecutive words shared with any one item, regardless of the thresholds.

    Null and empty texts have no words, and such items match nothing. An item with a null ID is matched but not listed.
    Duplicate items count once, duplicate documents are preserved, and either table may be empty.

    Args:
        shard_bytes: the approximate maximum size of the benchmark text in one automaton, which needs about 80 times as
            much memory. A larger benchmark takes several passes over the documents, with the same result.
    """
    return _scan_shards(
        documents,
        _build_shard_indexes(benchmark, thresholds, shard_bytes),
        text_column,
        cut=False,
    )[0]


def remove_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    max_hit_share: float = 0.5,
    text_column: str = "text",
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Remove the spans that ``find_contamination`` detects, and return the documents with their original columns.

    A document is dropped if more than ``max_hit_share`` of its words are contaminated. Uncontaminated documents,
    including null and empty ones, are returned unchanged. The result has no contaminated spans, including any formed
    by joining the text on either side of a removed span.
    """
    packed_df = documents.select(
        struct("*").alias("row"), col(text_column).alias("text")
    )
    scanned_df, n_passes = _scan_shards(
        packed_df,
        _build_shard_indexes(benchmark, thresholds, shard_bytes),
        "text",
        cut=True,
    )
    retained_df = scanned_df.filter(col("n_hit") <= max_hit_share * col("n_words"))
    cleaned_column = unique_column_name(documents, "_edited")

    def unpack_rows(df: DataFrame) -> DataFrame:
        flattened_df = df.select(
            "row.*", coalesce("remaining", "text").alias(cleaned_column)
        )
        return flattened_df.withColumn(text_column, col(cleaned_column)).drop(
            cleaned_column
        )

    if n_passes == 1:
        return unpack_rows(retained_df)
    # The cleaned text was only checked against the last shard, so rescan the few modified documents.
    materialized_df = materialize(retained_df)
    unchanged_df, modified_df = (
        unpack_rows(materialized_df.filter(condition))
        for condition in ("n_hit = 0", "n_hit > 0")
    )
    if modified_df.isEmpty():
        return unchanged_df
    return unchanged_df.union(
        remove_contamination(
            modified_df, benchmark, thresholds, 1.0, text_column, shard_bytes
        )
    )
