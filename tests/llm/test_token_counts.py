import random

import pytest
from pyspark.sql.functions import lit

from tablewright.llm.token_counts import apply_edits, count_tokens
from tablewright.operators.frames import inline_table
from tablewright.workspace import materialize
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_random_text

EDITS_SCHEMA = "doc_id bigint, edit_no int, start int, length int, replacement string"
FRAGMENTS = [
    "",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\u00a0",
    "\x1c",
    "'",
    "'s",
    "'ll",
    "l",
    "the",
    " cat",
    "42",
    "...",
    "é",
    "🙂",
]


def apply_text_edit(text, start, length, replacement):
    start = min(max(start, 0), len(text))
    return text[:start] + replacement + text[start + length :]


@pytest.mark.parametrize(("leaf_chars", "edits_per_pass"), [(1, 100), (12, 4)])
def test_incremental_counts_match_full_encoding(
    spark, tokenizer, library_encode, leaf_chars, edits_per_pass
):
    rng = random.Random(leaf_chars)

    def generate_text(max_fragments):
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))

    texts = {doc_id: generate_text(80) for doc_id in range(300)}
    counts_df = count_tokens(
        documents(spark, texts.items()), tokenizer, leaf_chars=leaf_chars
    )
    for max_edits in (6, 2):
        edits = []
        for doc_id in texts:
            for edit_no in range(rng.randint(0, max_edits)):
                start = rng.randint(-1, len(texts[doc_id]) + 1)
                length = rng.choice([0, 0, 1, 2, 9, 300])
                edits.append(
                    (
                        doc_id,
                        edit_no,
                        start,
                        length,
                        generate_text(rng.choice([1, 3, 60])),
                    )
                )
                texts[doc_id] = apply_text_edit(texts[doc_id], *edits[-1][2:])
        edits_df = inline_table(spark, edits, EDITS_SCHEMA)
        counts_df = materialize(
            apply_edits(
                counts_df,
                edits_df,
                tokenizer,
                leaf_chars=leaf_chars,
                edits_per_pass=edits_per_pass,
            )
        )

        actual = {row.doc_id: (row.text, row.n_tokens) for row in counts_df.collect()}
        assert actual == {
            doc_id: (text, len(library_encode(text))) for doc_id, text in texts.items()
        }


def test_small_edit_to_long_text_reencodes_few_characters(
    spark, tokenizer, library_encode
):
    text = generate_random_text(1, 200_000)
    counts_df = count_tokens(
        documents(spark, [(1, text), (2, "left alone")]), tokenizer
    )
    edits_df = inline_table(spark, [(1, 1, 500_000, 3, "x y")], EDITS_SCHEMA)

    edited_row, unedited_row = (
        apply_edits(counts_df, edits_df, tokenizer).sort("doc_id").collect()
    )

    assert edited_row.n_tokens == len(
        library_encode(apply_text_edit(text, 500_000, 3, "x y"))
    )
    assert 0 < edited_row.reencoded_chars < 300
    assert unedited_row.reencoded_chars == 0


def test_handles_edge_case_texts_and_column_name_collisions(
    spark, tokenizer, library_encode
):
    df = documents(spark, enumerate(EDGE_CASE_TEXTS)).withColumns(
        {"n_tokens": lit("old"), "token_tree": lit(1)}
    )

    counts = [row.n_tokens for row in count_tokens(df, tokenizer).collect()]

    assert counts == [len(library_encode(text or "")) for text in EDGE_CASE_TEXTS]


def test_handles_null_duplicate_and_unmatched_edits(spark, tokenizer):
    rows = [
        (1, "ab"),
        (1, "ab"),
        (2, None),
        (3, None),
        (None, "no id"),
        (4, "abc"),
        (5, ""),
    ]
    edits = [
        *[(1, 1, 0, 0, "x")] * 2,
        (2, None, 7, None, "new"),
        (None, 1, 0, 2, ""),
        (4, 1, None, 1, "never"),
        (4, 2, 1, 1, None),
        (5, 1, 0, 0, "b"),
        (5, 1, 0, 0, "a"),
        (9, 1, 0, 0, "unknown"),
    ]
    counts_df = count_tokens(
        documents(spark, rows).withColumn("_script", lit("mine")), tokenizer
    )
    actual = (
        apply_edits(counts_df, inline_table(spark, edits, EDITS_SCHEMA), tokenizer)
        .sort("doc_id")
        .collect()
    )

    assert [row.text for row in actual] == [
        "no id",
        "xab",
        "xab",
        "new",
        None,
        "ac",
        "ba",
    ]
    assert {row["_script"] for row in actual} == {"mine"}


def test_empty_tables(spark, tokenizer):
    counts_df = count_tokens(documents(spark, []), tokenizer)

    assert (
        apply_edits(
            counts_df, inline_table(spark, [], EDITS_SCHEMA), tokenizer
        ).collect()
        == []
    )
