import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tablewright.llm.decontamination import (
    MatchThresholds,
    find_contamination,
    remove_contamination,
)
from tablewright.llm.suffix_automaton import ROOT, SuffixAutomaton
from tablewright.operators.frames import inline_table
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_random_text
from tests.support import to_multiset, get_physical_plan


def benchmark(spark, rows):
    return inline_table(spark, rows, "item_id bigint, text string")


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=9), max_size=4))
def test_suffix_automaton_accepts_exactly_the_substrings(sequences):
    transitions = SuffixAutomaton(sequences).moves

    def get_accepted_strings(state):
        return {""} | {
            symbol + suffix
            for symbol, target in transitions[state].items()
            for suffix in get_accepted_strings(target)
        }

    assert get_accepted_strings(ROOT) == {""} | {
        sequence[i:j] for sequence in sequences for j in range(10) for i in range(j)
    }


@pytest.mark.parametrize(
    ("limits", "shard_bytes"),
    [(MatchThresholds(6), 10_000), (MatchThresholds(7, 0.6), 150)],
)
def test_contamination_matches_brute_force_search(spark, limits, shard_bytes):
    rng = random.Random(limits.words)
    items = ["".join(rng.choices("abc", k=rng.randint(4, 16))) for _ in range(16)]
    texts = ["".join(rng.choices("abc", k=rng.randint(0, 30))) for _ in range(200)]

    def build_expected_row(text):
        spans = [(start, end) for end in range(len(text) + 1) for start in range(end)]
        matches = [
            (start, end, item_id)
            for start, end in spans
            for item_id, item in enumerate(items)
            if text[start:end] in item
        ]
        leaks = [
            (start, end, item_id)
            for start, end, item_id in matches
            if end - start >= limits.window(len(items[item_id]))
        ]
        hit_positions = {
            position for start, end, _ in leaks for position in range(start, end)
        }
        return (
            len(hit_positions),
            hit_positions,
            sorted({str(leak[2]) for leak in leaks}),
            max((end - start for start, end, _ in matches), default=0),
        )

    corpus_df = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = benchmark(spark, enumerate(map("-".join, items)))
    actual = [
        (
            row.n_hit,
            {position for span in row.hit_spans for position in range(*span)},
            row.item_ids,
            row.longest_match,
        )
        for row in find_contamination(
            corpus_df, benchmark_df, limits, shard_bytes=shard_bytes
        )
        .sort("doc_id")
        .collect()
    ]

    assert actual == [build_expected_row(text) for text in texts]


def test_removes_contaminated_spans_and_drops_mostly_contaminated_documents(spark):
    item = generate_random_text(1, 12)
    prefix = generate_random_text(2, 300_000)
    suffix = generate_random_text(3, 20)
    clean_rows = [(-1, text) for text in EDGE_CASE_TEXTS] + [
        (None, " ".join(item.split()[:9]))
    ]
    contaminated_rows = [(1, f"Été {prefix}.\n{item.upper()}!\n{suffix}")] * 2 + [
        (2, f"{item} and more")
    ]
    input_df = documents(spark, clean_rows + contaminated_rows).withColumns(
        {"n_hit": lit("mine"), "row": lit("too")}
    )

    result_df = remove_contamination(input_df, benchmark(spark, [(7, item)]))

    assert "Exchange" not in get_physical_plan(result_df)
    assert to_multiset(result_df) == to_multiset(
        (*row, "mine", "too")
        for row in clean_rows + [(1, f"Été {prefix}.\n{suffix}")] * 2
    )


@pytest.mark.parametrize("shard_bytes", [10_000, 7])
def test_span_removal_does_not_introduce_new_contamination(spark, shard_bytes):
    benchmark_df = benchmark(spark, [(1, "a b c"), (2, "x y z")])
    input_df = documents(
        spark, [(1, "one a x y z b c two"), (2, "one x a b c y z two")]
    )

    result_df = remove_contamination(
        input_df, benchmark_df, max_hit_share=1, shard_bytes=shard_bytes
    )

    assert to_multiset(result_df) == to_multiset([(1, "one two"), (2, "one two")])


def test_edge_case_benchmark_items_and_conflicting_columns(spark):
    benchmark_df = benchmark(
        spark,
        [
            (None, "no id"),
            (10, "twice"),
            (10, "twice"),
            (9, "Twice!"),
            (3, None),
            (4, "..."),
        ],
    )
    input_df = documents(spark, [(1, "No id, twice")]).withColumn("item_ids", lit(0))

    (actual,) = find_contamination(input_df, benchmark_df).collect()

    assert (actual.n_words, actual.n_hit, actual.hit_spans, actual.item_ids) == (
        3,
        3,
        [[0, 3]],
        ["10", "9"],
    )


def test_empty_tables(spark):
    assert to_multiset(
        remove_contamination(documents(spark, [(1, "text")]), benchmark(spark, []))
    ) == to_multiset([(1, "text")])
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, "text")])
        ).collect()
        == []
    )
