"""Incremental token counts that avoid re-encoding a whole document after an edit.

Each document has a segment tree of character and token counts, whose leaves are runs of whole pre-tokens. Leaf
boundaries fall only where whitespace follows a non-whitespace character. No pre-token spans or looks across such a
boundary, so a leaf's token count is independent of its neighbours. An edit marks the leaves it overlaps as dirty,
including one character of context on each side. Only dirty leaves are re-encoded, and only their ancestors are updated.
"""

from collections.abc import Sequence
from itertools import islice

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, lit, sort_array, struct

from tablewright.llm.batches import (
    with_batch_columns,
    null_to_empty,
    unique_column_name,
)
from tablewright.llm.byte_bpe import Tokenizer
from tablewright.llm.segments import with_segments
from tablewright.workspace import materialize

LEAF_CHARS = 128

_TREE_SCHEMA = (
    "n_tokens bigint, token_tree struct<chars: array<int>, tokens: array<int>>"
)
_LEAF_END = regex.compile(r"\S(?=\s)")
_MAX_LEAF_GROWTH = 4


def _leaf_sizes(text: str, min_chars: int) -> list[int]:
    sizes, start = [], 0
    while start < len(text):
        boundary = _LEAF_END.search(text, start + min_chars - 1)
        end = boundary.end() if boundary else len(text)
        sizes.append(end - start)
        start = end
    return sizes


def _build_segment_tree(leaves: list[int]) -> list[int]:
    """Build an array-backed sum tree, where node 1 is the root and node ``n`` has children ``2n`` and ``2n + 1``."""
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    tree = [0] * width + leaves + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        tree[node] = tree[2 * node] + tree[2 * node + 1]
    return tree


def _update_leaf(tree: list[int], node: int, value: int) -> None:
    delta = value - tree[node]
    while node:
        tree[node] += delta
        node //= 2


class _CountedText:
    """A text and its segment trees of counts. A leaf with characters but no tokens is pending encoding."""

    def __init__(self, text: str, chars: list[int], tokens: list[int]):
        self.text = text
        self.chars = chars
        self.tokens = tokens
        self._touched: set[int] = set()

    @classmethod
    def uncounted(cls, text: str, leaf_chars: int) -> "_CountedText":
        sizes = _leaf_sizes(text, leaf_chars)
        document = cls(text, [], [])
        document._lay_out(sizes, [0] * len(sizes))
        return document

    def _lay_out(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = _build_segment_tree(chars), _build_segment_tree(
            tokens
        )
        self._touched = {
            len(self.chars) // 2 + index
            for index, count in enumerate(tokens)
            if not count
        }

    def _leaf_at(self, position: int) -> int:
        node = 1
        while 2 * node < len(self.chars):
            node *= 2
            if position >= self.chars[node]:
                position -= self.chars[node]
                node += 1
        return node

    def _start_of(self, node: int) -> int:
        start = 0
        while node > 1:
            start += self.chars[node - 1] if node % 2 else 0
            node //= 2
        return start

    def replace(
        self, start: int, length: int, replacement: str, leaf_chars: int
    ) -> None:
        """Replace a span of the text and re-split the affected region into leaves."""
        start = min(max(start, 0), len(self.text))
        end = min(start + max(length, 0), len(self.text))
        first_leaf = self._leaf_at(max(start - 1, 0))
        last_leaf = self._leaf_at(max(min(end, len(self.text) - 1), 0))
        region_end = self._start_of(last_leaf) + self.chars[last_leaf]
        region = (
            self.text[self._start_of(first_leaf) : start]
            + replacement
            + self.text[end:region_end]
        )
        self.text = self.text[:start] + replacement + self.text[end:]

        dirty_nodes = range(first_leaf, last_leaf + 1)
        if len(region) <= len(dirty_nodes) * leaf_chars * _MAX_LEAF_GROWTH:
            sizes = _leaf_sizes(
                region, max(leaf_chars, len(region) // len(dirty_nodes) + 1)
            )
            for index, node in enumerate(dirty_nodes):
                _update_leaf(
                    self.chars, node, sizes[index] if index < len(sizes) else 0
                )
                _update_leaf(self.tokens, node, 0)
            self._touched.update(dirty_nodes)
        else:
            width = len(self.chars) // 2
            leaves = list(zip(self.chars[width:], self.tokens[width:]))
            leaves[first_leaf - width : last_leaf - width + 1] = [
                (size, 0) for size in _leaf_sizes(region, leaf_chars)
            ]
            self._lay_out(*map(list, zip(*(leaf for leaf in leaves if leaf[0]))))

    def waiting_leaves(self) -> dict[int, str]:
        starts = {
            node: self._start_of(node) for node in self._touched if self.chars[node]
        }
        return {
            node: self.text[start : start + self.chars[node]]
            for node, start in starts.items()
        }


def _encode_pending_leaves(
    documents: Sequence[_CountedText], tokenizer: Tokenizer
) -> list[int]:
    """Encode all pending leaves in one batch and return the number of characters encoded per document."""
    pending = [document.waiting_leaves() for document in documents]
    counts = iter(
        tokenizer.encode([text for leaves in pending for text in leaves.values()])
        .value_lengths()
        .to_numpy()
    )
    for document, leaves in zip(documents, pending):
        for node, count in zip(leaves, islice(counts, len(leaves))):
            _update_leaf(document.tokens, node, int(count))
    return [sum(map(len, leaves.values())) for leaves in pending]


def _tree_columns(documents: Sequence[_CountedText]) -> tuple[list, list]:
    return [doc.tokens[1] for doc in documents], [
        (doc.chars, doc.tokens) for doc in documents
    ]


def count_tokens(
    documents: DataFrame,
    tokenizer: Tokenizer,
    text_column: str = "text",
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Add ``n_tokens`` and the ``token_tree`` that ``apply_edits`` maintains. Does not shuffle.

    Null and empty texts have zero tokens, and long texts are not truncated. Duplicate rows are preserved, empty input
    gives empty output, and existing columns with the same names as the output columns are overwritten.

    Args:
        leaf_chars: the target leaf size; a leaf ends at the next whitespace once it reaches this size. Smaller leaves
            reduce re-encoding after an edit at the cost of a larger tree.
    """

    def count_batch(texts: pa.Array) -> tuple:
        batch = [_CountedText.uncounted(text, leaf_chars) for text in texts.to_pylist()]
        _encode_pending_leaves(batch, tokenizer)
        return _tree_columns(batch)

    return with_batch_columns(
        documents, count_batch, _TREE_SCHEMA, null_to_empty(text_column)
    )


def _batch_edit_scripts(
    edits: DataFrame, id_column: str, edits_per_pass: int
) -> list[DataFrame]:
    """Split edits into sequential ``(id, script)`` DataFrames with at most ``edits_per_pass`` edits per script."""
    edit = struct(
        "edit_no",
        col("start").cast("bigint").alias("start"),
        coalesce(col("length").cast("bigint"), lit(0)).alias("length"),
        null_to_empty("replacement").alias("replacement"),
    )
    valid_edits = edits.dropna(subset=[id_column, "start"]).select(
        col(id_column).alias("id"), edit.alias("edit")
    )
    segmented_df = with_segments(
        materialize(valid_edits.distinct()), "id", "edit", edits_per_pass
    )
    max_segment = segmented_df.agg(F.max("segment")).first()[0] or 0
    passes = [
        segmented_df.filter(col("segment") == segment)
        for segment in range(max_segment + 1)
    ]
    return [df.groupBy("id").agg(sort_array(collect_list("edit"))) for df in passes]


def apply_edits(
    counted_df: DataFrame,
    edits: DataFrame,
    tokenizer: Tokenizer,
    id_column: str = "doc_id",
    text_column: str = "text",
    leaf_chars: int = LEAF_CHARS,
    edits_per_pass: int = 100_000,
) -> DataFrame:
    """Apply text edits to a ``count_tokens`` result and incrementally update ``n_tokens`` and ``token_tree``.

    Also adds or overwrites ``reencoded_chars``, the number of characters re-encoded. The result can be persisted and
    edited again. Documents without edits, including those with a null id, are unchanged. Edits apply to every row
    with a matching id. A null text is edited as an empty string, and a text with a null tree is counted from scratch.

    Args:
        edits: the id column, ``edit_no``, ``start``, ``length`` and ``replacement``. An edit replaces ``length`` code
            points from the zero-based offset ``start`` in the text produced by earlier edits; both are clamped to
            that text. Edits are ordered by ``edit_no``, nulls first, with ties broken by the other columns. Duplicate
            rows apply once. A null length or replacement is treated as empty, and edits with a null start or an
            unknown id are ignored.
        edits_per_pass: the maximum number of edits a task holds per document. Further edits take additional passes.
    """

    def edit_batch(
        texts: pa.Array, trees: pa.Array, scripts: pa.Array, prev_reencoded: pa.Array
    ) -> tuple:
        batch, new_texts = [], []
        for text, tree, script in zip(
            texts.to_pylist(), trees.to_pylist(), scripts.to_pylist()
        ):
            document = (
                _CountedText(text or "", **tree)
                if tree
                else _CountedText.uncounted(text or "", leaf_chars)
            )
            for edit in script or ():
                document.replace(
                    edit["start"], edit["length"], edit["replacement"], leaf_chars
                )
            batch.append(document)
            new_texts.append(document.text if script else text)
        reencoded = prev_reencoded.to_numpy() + _encode_pending_leaves(batch, tokenizer)
        return new_texts, *_tree_columns(batch), reencoded

    script_column = unique_column_name(counted_df, "_script")
    schema = f"`{text_column}` string, {_TREE_SCHEMA}, reencoded_chars bigint"
    inputs = [
        col(name)
        for name in (text_column, "token_tree", script_column, "reencoded_chars")
    ]
    df = counted_df.withColumn("reencoded_chars", lit(0).cast("bigint"))
    for index, scripts in enumerate(
        _batch_edit_scripts(edits, id_column, edits_per_pass)
    ):
        joined_df = (materialize(df) if index else df).join(
            scripts.toDF(id_column, script_column), id_column, "left"
        )
        df = with_batch_columns(joined_df, edit_batch, schema, *inputs).drop(
            script_column
        )
    return df
