from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tablewright.llm.linking import CellSize
from tablewright.llm.near_dedup import (
    MinMaxHasher,
    NearDuplicateSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.texts import (
    documents,
    brute_force_connected_components,
    generate_random_text,
    generate_random_words,
    replace_random_words,
)
from tests.support import to_multiset


def shingles(text):
    words = text.lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def jaccard_similarity(left, right):
    return Fraction(len(left & right), len(left | right))


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    hasher = MinMaxHasher(NearDuplicateSettings())
    signature_matches = []
    for seed in range(200):
        words = generate_random_words(seed, 104)
        left_signature, right_signature = (
            hasher.signature(hasher.shingles(" ".join(window).encode()))
            for window in (words[:-10], words[10:])
        )
        signature_matches.append(left_signature == right_signature)

    assert [
        half.mean() for half in np.hsplit(np.array(signature_matches), 2)
    ] == pytest.approx([0.8, 0.8], abs=0.01)
    assert NearDuplicateSettings().miss_probability < 2e-5


def test_large_buckets_split_across_cells_match_brute_force(spark, as_if_large):
    original = generate_random_text(1, 120)
    passage = generate_random_text(2, 100)
    edited_copies = [
        replace_random_words(original, seed % 6, seed) for seed in range(150)
    ]
    shared_prefix_texts = [
        f"{passage} {generate_random_text(seed, 8 + seed % 15)}"
        for seed in range(100, 160)
    ]
    sliding_windows = [
        " ".join(generate_random_words(3, 400)[start : start + 100])
        for start in range(0, 120, 10)
    ]
    texts = dict(
        enumerate(
            sorted(
                [*edited_copies, *shared_prefix_texts, *sliding_windows],
                key=lambda text: text[::-1],
            )
        )
    )
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    component_roots = brute_force_connected_components(
        shingle_sets,
        lambda a, b: jaccard_similarity(shingle_sets[a], shingle_sets[b])
        >= Fraction(4, 5),
    )

    groups_df = find_near_duplicate_groups(
        documents(spark, texts.items()), cell=CellSize(nodes=8)
    )

    assert 10 < len(set(component_roots.values())) < 150
    assert to_multiset(groups_df) == to_multiset(
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in component_roots.items()
    )


def test_edge_case_rows(spark):
    long_text = generate_random_text(1, 200_000)
    words = generate_random_words(2, 24)
    rows = [
        *[(1, None), (2, None), (3, ""), (4, " \n")],
        *[
            (5, "Two  words"),
            (5, "Two  words"),
            (6, "two\tWORDS"),
            (None, "two words"),
            (7, "two words more"),
        ],
        *[(8, "É"), (9, "é")],
        *[(10, long_text), (11, f"{long_text} end")],
        *[(12, " ".join(words)), (13, " ".join(words[:20])), (14, " ".join(words[5:]))],
    ]
    input_df = documents(spark, rows).withColumns(
        {name: lit(name) for name in ("kept", "place", "_place")}
    )
    duplicate_to_root = {6: 5, None: 5, 11: 10, 13: 12}

    groups_df = find_near_duplicate_groups(input_df).select(
        "doc_id", "component_id", "kept"
    )

    assert to_multiset(groups_df) == to_multiset(
        (doc_id, duplicate_to_root.get(doc_id, doc_id), doc_id not in duplicate_to_root)
        for doc_id, _ in rows
    )
    assert to_multiset(drop_near_duplicates(input_df)) == to_multiset(
        (*row, "kept", "place", "_place")
        for row in rows
        if row[0] not in duplicate_to_root
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
