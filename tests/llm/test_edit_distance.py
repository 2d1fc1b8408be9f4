import random

import numpy as np
import pytest

from tablewright.llm import edit_distance
from tablewright.llm.edit_distance import edit_distances, within_edit_distance
from tests.llm.texts import generate_random_text, add_typos


def test_skips_full_distance_computation_for_lines_sharing_only_a_passage(monkeypatch):
    passage = generate_random_text("passage", 60)
    text, *candidates = (
        f"{generate_random_text(seed, 10)} {passage} {generate_random_text(100 + seed, 25)}"
        for seed in range(40)
    )
    candidates.append(add_typos(text, 10, 1))
    dp_cell_counts = []

    def spy_edit_distances(source, targets):
        dp_cell_counts.append(len(source) * sum(map(len, targets)))
        return edit_distances(source, targets)

    monkeypatch.setattr(edit_distance, "edit_distances", spy_edit_distances)

    actual = within_edit_distance(
        text, candidates, [len(text) * 15 // 100] * len(candidates)
    )

    assert actual.tolist() == [False] * 39 + [True]
    assert sum(dp_cell_counts) < len(text) * sum(map(len, candidates)) / 3


@pytest.mark.parametrize("edits", [1, 20, 60])
def test_threshold_check_is_exact_for_prefix_and_suffix_edits(edits):
    text = generate_random_text(1, 100)
    inserted = "é" * edits
    candidates = [
        text[edits:],
        text[:-edits],
        inserted + text,
        text + inserted,
        inserted + text[edits:],
        text[edits:] + inserted,
        text,
    ]
    distances = edit_distances(text, candidates)

    for margin in (0, -1):
        actual = within_edit_distance(
            text,
            [generate_random_text(2, 100), "", *candidates],
            np.append([edits, edits], distances + margin),
        )

        assert actual.tolist() == [False, False] + [margin == 0] * len(candidates)


@pytest.mark.parametrize("alphabet", ["ab", "a\xe1\u4061\U00010061"])
@pytest.mark.parametrize("length", [1, 63, 64, 65, 200, 1_100])
def test_threshold_check_is_exact_for_batched_pairs(alphabet, length):
    # The code points in the second alphabet share the same low seven bits.
    rng, texts = random.Random(length), []
    for _ in range(300):
        text, (n_trimmed, n_appended) = "".join(
            rng.choices(alphabet, k=length)
        ), rng.choices(range(length // 8 + 2), k=2)
        shifted = [*text[n_trimmed:], *rng.choices(alphabet, k=n_appended)]
        texts += text, "".join(
            rng.choice(alphabet) if rng.random() < 0.1 else char for char in shifted
        )
    pairs = np.arange(len(texts)).reshape(-1, 2).T
    distances = np.array(
        [edit_distances(texts[left], [texts[right]])[0] for left, right in pairs.T]
    )

    assert edit_distance.pairs_within_edit_distance(texts, pairs, distances).all()
    assert not edit_distance.pairs_within_edit_distance(
        texts, pairs, distances - 1
    ).any()
