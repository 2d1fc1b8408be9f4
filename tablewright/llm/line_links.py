"""Link near-duplicate lines within cells, processing many cells per batch.

Edit distance is much cheaper per pair when computed for thousands of pairs at once, so cells are batched and their
candidate pairs are verified in rounds. The first round checks one pair per line, which links most near-duplicates.
Later rounds check increasing numbers of the pairs that are not yet connected.
"""

from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import chain, pairwise

import numpy as np

from tablewright.llm.batches import lengths_to_offsets
from tablewright.llm.edit_distance import (
    character_histogram,
    pairs_within_edit_distance,
)
from tablewright.llm.linking import CellMember
from tablewright.llm.words import normalize_lines

# Memory budget for a batch of cells. Usage is estimated from the approximate per-item sizes below.
_BYTES_PER_STEP = 32 << 20
_CHAR_BYTES = 4
_BUCKET_BYTES = 40
_PAIR_BYTES = 64
_MEMBER_BYTES = 800
_HISTOGRAMS_PER_BATCH = 1 << 11
_ROUND_GROWTH_FACTOR = 8
_SINGLE_PAIR = np.array([[1], [0]])


def _batch_cells(cells: Iterable[list[CellMember]]) -> Iterator[list[list[CellMember]]]:
    batch, batch_bytes = [], 0
    for cell in cells:
        batch.append(cell)
        batch_bytes += sum(
            _CHAR_BYTES * len(member.text) + _BUCKET_BYTES * len(member.buckets)
            for member in cell
        )
        batch_bytes += _MEMBER_BYTES * len(cell) + _PAIR_BYTES * len(cell) ** 2 // 2
        if batch_bytes >= _BYTES_PER_STEP:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _candidate_pairs(cell: list[CellMember]) -> np.ndarray:
    """Return index pairs of members that share a bucket. Row 0 holds the higher indices, sorted; row 1 the lower."""
    if len(cell) == 2:  # Fast path for the most common cell size
        return (
            _SINGLE_PAIR[:, :0]
            if set(cell[0].buckets).isdisjoint(cell[1].buckets)
            else _SINGLE_PAIR
        )
    bucket_to_column: dict[int, int] = {}
    columns = [
        bucket_to_column.setdefault(bucket, len(bucket_to_column))
        for member in cell
        for bucket in member.buckets
    ]
    rows = np.arange(len(cell))
    membership = np.zeros((len(cell), len(bucket_to_column)), np.float32)
    membership[rows.repeat([len(member.buckets) for member in cell]), columns] = 1
    return np.array(
        np.nonzero((membership @ membership.T > 0) & (rows[:, None] > rows))
    )


def _rank_candidate_pairs(
    forms: Sequence[str], pairs: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Prune and sort pairs using a character histogram lower bound on their edit distance.

    Pairs whose bound exceeds the edit limit are dropped. The rest are sorted by higher line index, then by bound.
    """
    line_indices, rows = np.unique(pairs, return_inverse=True)
    histograms = np.array(
        [character_histogram(forms[i]) for i in line_indices], np.int32
    )
    lower_bounds = np.empty_like(pairs[0])
    for start in range(0, len(lower_bounds), _HISTOGRAMS_PER_BATCH):
        batch = slice(start, start + _HISTOGRAMS_PER_BATCH)
        count_diffs = histograms[rows[0, batch]] - histograms[rows[1, batch]]
        lower_bounds[batch] = (
            np.abs(count_diffs).sum(axis=1) + np.abs(count_diffs.sum(axis=1))
        ) // 2
    within_limit = np.flatnonzero(lower_bounds <= max_edits[pairs].max(axis=0))
    return pairs[
        :,
        within_limit[np.lexsort([lower_bounds[within_limit], pairs[0, within_limit]])],
    ]


def _union_components(labels: np.ndarray, pairs: np.ndarray) -> None:
    """Merge the components of each pair in place. A line's label is the lowest line index in its component."""
    while ((roots := labels[pairs])[0] != roots[1]).any():
        np.minimum.at(labels, roots.max(axis=0), roots.min(axis=0))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def _find_line_links(cells: list[list[CellMember]], slack: Fraction) -> list[dict]:
    members = list(chain.from_iterable(cells))
    forms = [
        form.decode()
        for cell in cells
        for form in normalize_lines("\n".join(member.text for member in cell))
    ]
    lengths = np.array([len(form) for form in forms])
    max_edits = np.array(
        [len(form) * slack.numerator // slack.denominator for form in forms]
    )
    group_keys = [(member.hub, member.cell, member.group) for member in members]
    is_group_start = [
        prev_key != key for prev_key, key in pairwise([None, *group_keys])
    ]
    group_starts = np.flatnonzero(is_group_start)
    labels = group_starts[np.cumsum(is_group_start) - 1]

    def drop_connected_pairs(pairs: np.ndarray) -> np.ndarray:
        return pairs.compress(labels[pairs[0]] != labels[pairs[1]], axis=1)

    cell_offsets = lengths_to_offsets([len(cell) for cell in cells])
    pairs = drop_connected_pairs(
        np.concatenate(
            [
                _candidate_pairs(cell) + offset
                for cell, offset in zip(cells, cell_offsets)
            ],
            axis=1,
        )
    )
    pairs, round_index = (
        pairs[:, np.ptp(lengths[pairs], axis=0) <= max_edits[pairs].max(axis=0)],
        0,
    )
    while pairs.size:
        rank_in_line = np.arange(pairs.shape[1]) - pairs[0].searchsorted(pairs[0])
        in_round = rank_in_line < _ROUND_GROWTH_FACTOR ** max(round_index - 1, 0)
        round_pairs, pairs = pairs[:, in_round], pairs[:, ~in_round]
        _union_components(
            labels,
            round_pairs[
                :,
                pairs_within_edit_distance(
                    forms, round_pairs, max_edits[round_pairs].max(axis=0)
                ),
            ],
        )
        pairs = drop_connected_pairs(pairs)
        if round_index == 0:
            pairs = _rank_candidate_pairs(forms, pairs, max_edits)
        round_index += 1
    merged_starts = group_starts[labels[group_starts] < group_starts]
    return [
        {"a": members[i].group, "b": members[labels[i]].group} for i in merged_starts
    ]


def similar_line_links(
    slack: Fraction, cells: Iterable[list[CellMember]]
) -> Iterator[list[dict]]:
    """Yield batches of links that connect the similar lines within each cell.

    Two lines match if they share a bucket and their edit distance is at most ``slack`` times the longer line's length.
    """
    return (_find_line_links(batch, slack) for batch in _batch_cells(cells))
