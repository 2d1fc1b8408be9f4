import random
import zlib

import pytest
from pyspark.sql.functions import lit

from tablewright.errors import InputError
from tablewright.llm.language_id import (
    LANE_BYTES,
    LanguageModel,
    fit_language_model,
    identify_languages,
    parsed_form,
)
from tablewright.llm.queries import predicted_languages
from tablewright.operators.frames import inline_table
from tests.llm.texts import documents
from tests.support import to_multiset, read_rows

# Synthetic test sentences.
ENGLISH_TEXT = "The weather was fine and the children were playing in the garden with their friends."
RUSSIAN_TEXT = "Погода была хорошая, и дети играли в саду со своими друзьями."


def make_labelled_df(spark, rows):
    return inline_table(spark, rows, "text string, lang string")


def count_greedy_phrases(normalized_text, passages):
    count = 0
    for chunk in (
        normalized_text[start : start + LANE_BYTES]
        for start in range(0, len(normalized_text), LANE_BYTES)
    ):
        while chunk:
            phrase_length = 1
            while phrase_length < len(chunk) and any(
                chunk[: phrase_length + 1] in passage for passage in passages
            ):
                phrase_length += 1
            chunk, count = chunk[phrase_length:], count + 1
    return count


def test_phrase_counts_match_naive_substring_search():
    rng = random.Random(1)

    def generate_string(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    passages = {
        "one": [generate_string("ab é", 200) for _ in range(5)],
        "two": [generate_string("bcd ", 200) for _ in range(5)],
    }
    normalized_texts = [
        parsed_form(generate_string("abcdez é1", 700)) for _ in range(40)
    ] + [b""]

    assert LanguageModel(passages).phrase_counts(normalized_texts).tolist() == [
        [
            count_greedy_phrases(normalized, [parsed_form(text) for text in texts])
            for normalized in normalized_texts
        ]
        for texts in passages.values()
    ]


def test_held_out_accuracy(spark, larger_sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_rows(larger_sample_dir, "documents")
    }
    predictions = predicted_languages(spark, larger_sample_dir).collect()
    held_out = [row for row in predictions if row.held_out]

    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )
    assert all(0 <= row.score <= 1 and 0 <= row.fit <= 1 for row in predictions)


def test_edge_case_rows(spark):
    training_rows = [
        (ENGLISH_TEXT, "en"),
        (ENGLISH_TEXT, "en"),
        (RUSSIAN_TEXT, "ru"),
        (None, "xx"),
        ("123", "yy"),
        ("unlabelled", None),
    ]
    model = fit_language_model(make_labelled_df(spark, training_rows))
    mostly_russian = ENGLISH_TEXT * 2_000 + RUSSIAN_TEXT * 30_000
    texts = [
        None,
        "",
        "42 ... \N{EM DASH}",
        "THE GARDEN",
        "THE GARDEN",
        "ДЕТИ",
        mostly_russian,
        "qqq zzz",
    ]
    conflicting_columns_df = documents(
        spark, ((None, text) for text in texts)
    ).withColumn("score", lit("old"))

    predictions = identify_languages(conflicting_columns_df, model).collect()

    assert model.languages == ["en", "ru"]
    assert [row.lang_pred for row in predictions[:-1]] == [
        "und",
        "und",
        "und",
        "en",
        "en",
        "ru",
        "ru",
    ]
    assert [(row.score, row.fit) for row in predictions[:3]] == [(0, 0)] * 3
    assert (predictions[3].fit, predictions[-1].fit) == (1, 0)


def test_breaks_ties_alphabetically_by_language(spark):
    model = LanguageModel({"b": [ENGLISH_TEXT], "a": [ENGLISH_TEXT]})

    assert to_multiset(
        identify_languages(documents(spark, [(1, "the")]), model).select(
            "lang_pred", "score"
        )
    ) == to_multiset([("a", 0.0)])


def test_model_is_independent_of_partitioning(spark, sample_dir):
    corpus_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    models = [
        fit_language_model(df, sample_passages=5)
        for df in (corpus_df, corpus_df.union(corpus_df).repartition(5))
    ]

    baseline_scores, repartitioned_scores = (
        to_multiset(identify_languages(corpus_df, model).select("doc_id", "score"))
        for model in models
    )

    assert baseline_scores == repartitioned_scores


def test_empty_tables(spark):
    model = fit_language_model(make_labelled_df(spark, []))

    assert (
        identify_languages(documents(spark, [(1, ENGLISH_TEXT)]), model)
        .first()
        .lang_pred
        == "und"
    )
    assert (
        identify_languages(
            documents(spark, []), LanguageModel({"en": [ENGLISH_TEXT]})
        ).collect()
        == []
    )


def test_raises_when_label_count_exceeds_max_languages(spark):
    with pytest.raises(InputError, match="more than 2 values"):
        fit_language_model(
            make_labelled_df(spark, [(ENGLISH_TEXT, label) for label in "abc"]),
            max_languages=2,
        )
