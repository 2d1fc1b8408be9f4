import random
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode, lit

from tablewright.llm import edit_distance, linking, screening
from tablewright.llm.edit_distance import edit_distances, within_edit_distance
from tablewright.llm.line_dedup import (
    LineDedupSettings,
    feature_hash_bits,
    block_keys,
    drop_duplicate_lines,
    line_bucket_keys,
    split_into_blocks,
    find_duplicate_lines,
    extract_unigrams_and_bigrams,
)
from tablewright.llm.line_links import similar_line_links
from tablewright.llm.linking import CellSize
from tablewright.llm.queries import deduplicated_lines
from tablewright.llm.words import WORD, normalize_lines
from tablewright.operators.frames import inline_table
from tests.llm.texts import (
    documents,
    brute_force_connected_components,
    generate_random_text,
    add_typos,
    replace_random_words,
)
from tests.support import to_multiset, read_rows


def reference_edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    previous_row[j] + (source_char != target_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.text("ab 🙂", max_size=80),
    st.lists(st.text("abc ", max_size=80), min_size=1, max_size=4),
)
def test_edit_distances_match_reference_implementation(text, candidates):
    distances = np.array(
        [reference_edit_distance(text, candidate) for candidate in candidates]
    )

    assert (edit_distances(text, candidates) == distances).all()
    assert (
        within_edit_distance(text, candidates, distances).all()
        and not within_edit_distance(text, candidates, distances - 1).any()
    )


def test_threshold_check_is_exact_for_long_lines():
    text = generate_random_text(1, 300)
    candidates = [replace_random_words(text, 1 + 3 * seed, seed) for seed in range(30)]
    distances = edit_distances(text, candidates)

    assert (
        within_edit_distance(text, candidates, distances).all()
        and not within_edit_distance(text, candidates, distances - 1).any()
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("aÉ1 ,-\r\n"))
def test_normalize_lines_returns_lowercase_words_per_line(text):
    assert normalize_lines(text) == [
        " ".join(WORD.findall(line.lower())).encode() for line in text.split("\n")
    ]


def test_words_differing_in_one_character_are_distinct_features():
    words = [
        b"a" * position + b"b" + b"a" * (size - position)
        for size in range(40)
        for position in range(size + 1)
    ]

    assert extract_unigrams_and_bigrams([b" ".join(words * 2)])[0].sizes.tolist() == [
        len(words)
    ]


def test_hash_bits_are_majority_votes_of_all_or_sampled_features():
    lines = [
        generate_random_text(size, size).encode()
        for size in (1, 2, 7, 253, 254, 255, 3_000)
    ]
    all_unigrams, all_bigrams = extract_unigrams_and_bigrams(lines)

    def compute_majority_bit(features, part, bit):
        return 2 * sum(
            feature_hash >> bit & 1
            for feature_hash in feature_hash_bits(features, part).tolist()
        ) > len(features)

    for line, bits, block in zip(
        lines,
        all_unigrams.simhashes(),
        all_bigrams.panel_votes(0, LineDedupSettings()).tolist(),
    ):
        unigrams, bigrams = (
            features.hashes for features in extract_unigrams_and_bigrams([line])
        )
        bit_positions = [
            (part, 8 * byte + shift)
            for part in range(2)
            for shift in range(8)
            for byte in range(8)
        ]

        assert (len(unigrams), len(bigrams)) == (
            len(set(line.split())),
            len(set(pairwise([None, *line.split(), None]))),
        )
        assert bits.tolist() == [
            compute_majority_bit(unigrams, *position) for position in bit_positions
        ]
        assert block % 2**64 == sum(
            compute_majority_bit(np.resize(bigrams, 4), 2, bit) << bit
            for bit in range(64)
        )


def test_hashes_share_a_block_when_hamming_distance_is_below_block_count():
    rng = np.random.default_rng(1)
    for n_blocks in (3, 8, 13):
        bits = rng.random((500, 128)) < 0.5
        flip_mask = rng.random((500, 128)).argsort(axis=1) < n_blocks - 1

        assert (
            np.equal(
                split_into_blocks(bits, n_blocks),
                split_into_blocks(bits ^ flip_mask, n_blocks),
            )
            .any(axis=0)
            .all()
        )


def test_block_keys_collide_for_near_duplicates_but_not_random_numeric_lines():
    lines = [generate_random_text(seed, 20 * (1 + seed % 4)) for seed in range(1_000)]
    edited_lines = [
        replace_random_words(line, 1 + seed % 4, seed)
        for seed, line in enumerate(lines)
    ]
    numeric_lines = [
        " ".join(map(str, row))
        for row in np.random.default_rng(1).integers(100, 999, (5_000, 6))
    ]

    keys = [
        block_keys([line.encode() for line in batch], LineDedupSettings())
        for batch in (lines, edited_lines, numeric_lines)
    ]

    assert (keys[0] == keys[1]).any(axis=1).mean() > 0.95
    assert len(np.unique(keys[2])) == keys[2].size


def compute_bucket_sets(lines, line_settings=LineDedupSettings()):
    return [
        set(keys)
        for keys in line_bucket_keys(
            [line.encode() for line in lines], line_settings
        ).to_pylist()
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("abc", min_size=3, max_size=6), min_size=5, max_size=13),
    st.integers(0, 11),
)
def test_short_lines_differing_in_one_word_always_share_a_bucket(words, position):
    word, replacement, *shared_words = words
    lines = [
        " ".join([*shared_words[:position], *inserted, *shared_words[position:]])
        for inserted in ([word], [replacement], [])
    ]

    original, unrelated, replaced, shortened = compute_bucket_sets(
        [lines[0], generate_random_text(1, 40), *lines[1:]]
    )

    assert original & replaced and original & shortened and not original & unrelated


def test_short_lines_dominated_by_an_id_do_not_share_word_keys():
    lines = [
        f"https example org {generate_random_text(seed, 5).replace(' ', '')}"
        for seed in range(2_000)
    ]
    baseline_buckets = compute_bucket_sets(lines, LineDedupSettings(short_words=0))

    word_keys = [
        key
        for keys, baseline_keys in zip(compute_bucket_sets(lines), baseline_buckets)
        for key in keys - baseline_keys
    ]

    assert (
        len(set(word_keys)) == len(word_keys) == 4 * len(lines)
    )  # one key for the full line, plus one per omitted non-ID word


def test_drops_short_lines_with_typos_and_keeps_distinct_lines(spark):
    # These lines are synthetic test data.
    first_text = (
        "Subscribe to our weekly newsletter\nShare this page\nThe shop opens on Monday"
    )
    second_text = "Subscribe to our weekly newsleter\nShare tihs page\nThe shop closes on Monday\nThe shop opens Monday"

    result_df = drop_duplicate_lines(
        documents(spark, [(1, first_text), (2, second_text)])
    )

    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(
        [(1, first_text), (2, "The shop closes on Monday")]
    )


def test_duplicate_groups_match_brute_force(spark, as_if_large):
    originals = [
        generate_random_text(seed, n_words) for seed, n_words in enumerate((25, 40, 90))
    ]
    lines = {
        divmod(seed, 4): replace_random_words(originals[seed % 3], seed % 5, seed)
        for seed in range(240)
    }

    def is_similar(a, b):
        max_length = max(len(lines[a]), len(lines[b]))
        return 20 * edit_distances(lines[a], [lines[b]])[0] <= max_length

    component_roots = brute_force_connected_components(lines, is_similar)
    corpus_df = documents(
        spark,
        [
            (doc_id, "\n".join(lines[doc_id, n] for n in range(4)))
            for doc_id in range(60)
        ],
    )

    duplicates_df = find_duplicate_lines(
        corpus_df, LineDedupSettings(0.95), cell=CellSize(nodes=6)
    )

    assert 3 < len(set(component_roots.values())) < len(set(lines.values())) - 50
    assert to_multiset(duplicates_df) == to_multiset(
        (*position, *root)
        for position, root in component_roots.items()
        if position != root
    )


def assert_groups_match_brute_force(spark, lines, **options):
    normalized_lines = [line.decode() for line in normalize_lines("\n".join(lines))]
    distances = [edit_distances(line, normalized_lines) for line in normalized_lines]

    def is_similar(a, b):
        return 100 * distances[a][b] <= 15 * max(
            len(normalized_lines[a]), len(normalized_lines[b])
        )

    expected = [
        (line_id, root)
        for line_id, root in brute_force_connected_components(
            range(len(lines)), is_similar
        ).items()
        if line_id != root
    ]
    duplicates_df = find_duplicate_lines(documents(spark, enumerate(lines)), **options)

    assert len(expected) > len(lines) // 3
    assert to_multiset(duplicates_df.select("doc_id", "first_id")) == to_multiset(
        expected
    )


def test_groups_match_brute_force_for_scattered_edits(spark):
    # The lines and their typos are synthetic test data.
    lines = []
    for seed, (n_words, n_changes) in enumerate(
        [(13, 1), (30, 3), (40, 6), (40, 12)] * 10
    ):
        lines += [
            line := generate_random_text(seed, n_words),
            replace_random_words(line, n_changes, seed),
        ]
    for seed, typo_rate in enumerate([0.04, 0.08, 0.12, 0.2] * 10, 100):
        lines += [
            line := generate_random_text(seed, 30),
            add_typos(line, int(typo_rate * len(line)), seed),
        ]

    assert_groups_match_brute_force(spark, lines)


def test_groups_match_brute_force_for_digits_and_long_words(spark):
    # These timestamps, URLs and CJK strings are synthetic test data.
    rng = random.Random(1)
    lines = ["Last updated 2024-03-07 12:45", "Last updated 2024-03-08 12:46"]
    lines += [
        f"Job started 2023-11-{day:02} 08:{2 * day:02}:00" for day in range(1, 29)
    ]
    for seed in range(10):
        numbers = " ".join(str(rng.randrange(1_000, 10_000)) for _ in range(8))
        url = f"https://example.org/{generate_random_text(seed, 8).replace(' ', '')}"
        cjk_text = "".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(30))
        for line in (numbers, url, cjk_text):
            lines += line, f"{line[:-12]}0{line[-11:-1]}0"

    assert_groups_match_brute_force(spark, lines, cell=CellSize(nodes=8))


def generate_lines_with_common_words(count):
    """Generate unrelated synthetic lines with a Zipf-like word distribution: a few frequent words and many rare ones."""
    vocabulary = generate_random_text(1, 2_000).split()
    weights = np.cumsum(np.arange(3, 2_003) ** -1.4).tolist()
    return [
        " ".join(random.Random(seed).choices(vocabulary, cum_weights=weights, k=16))
        for seed in range(count)
    ]


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 200), st.integers(1, 200)), min_size=2, max_size=6
    ),
    st.floats(0, 0.6),
)
def test_prefix_filter_rejects_exactly_the_pairs_whose_lower_bound_exceeds_threshold(
    sizes, max_edit_ratio
):
    lines = [
        "".join(random.Random(seed).choices("ab é", k=length))
        for seed, (length, _) in enumerate(sizes)
    ]
    prefixes = [line[:prefix_length] for line, (_, prefix_length) in zip(lines, sizes)]
    pairs = list(combinations(range(len(lines)), 2))

    candidate_mask = screening.LinePrefixes(
        prefixes, np.array(sizes)[:, 0]
    ).may_be_similar(*np.array(pairs).T, max_edit_ratio)

    for pair, is_candidate in zip(pairs, candidate_mask):
        max_distance = np.ceil(
            max_edit_ratio * max(len(lines[line_id]) for line_id in pair)
        )
        trim_length = max(
            len(lines[line_id]) - len(prefixes[line_id]) for line_id in pair
        )
        left, right = (lines[line_id] for line_id in pair)
        left_trimmed, right_trimmed = (
            line[: max(len(line) - trim_length, 0)] for line in (left, right)
        )
        assert is_candidate == (
            max(
                edit_distances(left_trimmed, [right_trimmed])[0],
                abs(len(left) - len(right)),
            )
            <= max_distance
        )
        assert is_candidate or edit_distances(left, [right])[0] > max_distance


def test_prefilter_keeps_only_lines_with_a_match_across_passes_and_batches(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(screening, "_SMALL_PASS", 200)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    texts = [
        add_typos(generate_random_text(line_id // 2, 20 + line_id // 2), 9, line_id)
        for line_id in range(60)
    ]
    buckets = [
        sorted(random.Random(seed).sample(range(60), 2 + seed % 14))
        for seed in range(80)
    ]
    pools = defaultdict(list)
    for bucket_id, members in enumerate(buckets):
        for line_id in members:
            pools[line_id, members[0]].append(bucket_id)
    line_rows = [
        (line_id, bytes([line_id]), text) for line_id, text in enumerate(texts)
    ]

    result_df = screening.prefilter_buckets(
        inline_table(
            spark,
            [(*key, bucket_ids) for key, bucket_ids in pools.items()],
            "line long, hub long, buckets array<long>",
        ),
        inline_table(spark, line_rows, "line long, name binary, form string"),
        0.15,
    )

    expected = [
        (line_id, bucket_id)
        for bucket_id, members in enumerate(buckets)
        for line_id in members
        if line_id ^ 1 in members
    ]
    assert sorted(
        (name[0], bucket_id) for name, bucket_id in result_df.collect()
    ) == sorted(expected)


def test_prefilter_does_not_split_pools_across_chunks(monkeypatch):
    monkeypatch.setattr(screening, "_BYTES_PER_STEP", 80)
    hubs = np.repeat(np.arange(6), [30, 2, 9, 1, 14, 3])

    chunks = [
        chunk["hub"].to_pylist()
        for chunk in screening._iter_complete_pools(
            pa.table({"hub": hubs}).to_batches(4)
        )
    ]

    assert sum(chunks, []) == hubs.tolist() and sum(map(bool, chunks)) > 2
    assert sum(len(set(chunk)) for chunk in chunks) == 6


def test_singleton_word_keys_are_pruned_before_explode(spark, monkeypatch):
    lines = [generate_random_text(seed, 10) for seed in range(200)]
    lines.append(lines[0] + "s")
    bucket_rows, original_pooled = [], linking._pooled

    def spy_pooled(nodes_df, *args):
        bucket_rows.extend(
            nodes_df.select("place.document.id", explode("buckets")).collect()
        )
        return original_pooled(nodes_df, *args)

    monkeypatch.setattr(linking, "_pooled", spy_pooled)

    duplicates_df = find_duplicate_lines(
        documents(spark, enumerate(lines)), LineDedupSettings(miss_probability=1)
    )

    assert to_multiset(duplicates_df.select("doc_id", "first_id")) == to_multiset(
        [(200, 0)]
    )
    assert sorted(row.id for row in bucket_rows) == [0, 200]


def test_avoids_all_pairs_edit_distance_for_lines_sharing_a_passage(monkeypatch):
    # The lines and their typos are synthetic test data. Only the last line is a near duplicate of another.
    passage = generate_random_text("passage", 30)
    compared_texts = []
    lines = [
        f"{generate_random_text(seed, 8)} {passage} {generate_random_text(100 + seed, 8)}"
        for seed in range(99)
    ]
    lines.append(add_typos(lines[40], 30, 1))
    cell = [
        linking.CellMember(0, 0, line_id, [7], line)
        for line_id, line in enumerate(lines)
    ]

    def spy_edit_distances(text, candidates):
        compared_texts.extend(candidates)
        return edit_distances(text, candidates)

    monkeypatch.setattr(edit_distance, "edit_distances", spy_edit_distances)

    assert sum(similar_line_links(Fraction(15, 100), [cell]), []) == [
        {"a": 99, "b": 40}
    ]
    assert len(compared_texts) < 3 * len(lines)


def test_edge_case_rows(spark):
    long_line = generate_random_text(1, 100_000)
    # Synthetic cases: (doc_id, input text, expected text, expected n_lines, expected n_removed).
    cases = [
        (1, None, None, 0, 0),
        (2, "", "", 0, 0),
        *[
            (
                3,
                "Été again\n\n---\nété, AGAIN!\n\n---\n",
                "Été again\n\n---\n\n---\n",
                7,
                1,
            )
        ]
        * 2,
        (
            4,
            "Page 17 of the annual report\n12 34",
            "Page 17 of the annual report\n12 34",
            2,
            0,
        ),
        (
            5,
            "Page 18 of the annual report\r\n56 78\nagain été",
            "56 78\nagain été",
            3,
            1,
        ),
        (6, long_line, long_line, 1, 0),
        (7, replace_random_words(long_line, 20, 1), "", 1, 1),
        (None, "été again\nnew", "new", 2, 1),
    ]
    conflicting_columns = {
        "n_removed": lit("old"),
        "_lines": lit("mine"),
        "document": lit("too"),
    }

    result_df = drop_duplicate_lines(
        documents(spark, [case[:2] for case in cases]).withColumns(conflicting_columns)
    )

    assert to_multiset(
        result_df.select("doc_id", "text", "n_lines", "n_removed", "_lines", "document")
    ) == to_multiset(
        (doc_id, *expected, "mine", "too") for doc_id, _, *expected in cases
    )


def test_empty_table_and_null_text(spark):
    assert drop_duplicate_lines(documents(spark, [])).collect() == []
    assert to_multiset(
        drop_duplicate_lines(documents(spark, [(1, None)]))
    ) == to_multiset([(1, None, 0, 0)])


def test_removes_duplicate_lines_from_sample_documents(spark, sample_dir):
    def extract_lines(rows):
        return [
            line
            for row in rows
            for line in row["text"].split("\n")
            if re.search(r"[^\W_]", line)
        ]

    before = extract_lines(read_rows(sample_dir, "documents"))
    after = extract_lines(deduplicated_lines(spark, sample_dir).collect())

    assert len(after) == len(set(after)) < len(before)
    assert set(after) <= set(before) and len(after) > 0.97 * len(set(before))
