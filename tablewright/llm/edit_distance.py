"""Levenshtein distance over code points, optimized for long texts with few differences."""

from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np

from tablewright.llm.batches import lengths_to_offsets

_ANCHOR_CHARS = 8
_ANCHOR_TRIES = 8
_LONG_TEXT_CHARS = 256
_MANY_TEXTS = 4
_END_CHARS_PER_EDIT = 2
_CHARACTER_CLASSES = 64
# The number of code point bits used in each table lookup.
_PLANE_BITS = 7
_PLANE_MASK = (1 << _PLANE_BITS) - 1
# Pairs of similar length are vectorized if there are enough of them. Longer texts need more pairs to break even.
_MANY_PAIRS, _CHARS_PER_PAIR_MORE = 32, 5
_CHARS_PER_STEP, _LENGTH_SPREAD = 1 << 20, 1.5
# At this length and above, an upper bound confirms a near-duplicate faster than the exact distance, even vectorized.
_BOUNDED_CHARS, _PROBES = 1024, 8
_RUN_WEIGHTS = np.array([1 << 48, 1 << 32, 1 << 16, 1], np.uint64)


def _common_prefix_length(first: str, second: str) -> int:
    """Return the length of the common prefix, derived from the highest bit in which the encoded texts differ."""
    size = min(len(first), len(second))
    first_bits = int.from_bytes(first[:size].encode("utf-32"), "big")
    second_bits = int.from_bytes(second[:size].encode("utf-32"), "big")
    return size - ((first_bits ^ second_bits).bit_length() + 31) // 32


def _strip_common_affixes(first: str, second: str) -> tuple[str, str]:
    prefix_length = _common_prefix_length(first, second)
    suffix_length = _common_prefix_length(
        first[prefix_length:][::-1], second[prefix_length:][::-1]
    )
    return (
        first[prefix_length : len(first) - suffix_length],
        second[prefix_length : len(second) - suffix_length],
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _pack_bits(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little"), "little")


def character_classes(text: str) -> np.ndarray:
    """Map each character to a one-byte class. Collisions can only lower a distance."""
    return _code_points(text).astype(np.uint8) & (_CHARACTER_CLASSES - 1)


def character_histogram(text: str) -> np.ndarray:
    """Count characters by class. The sum of positive differences between two histograms is a distance lower bound."""
    return np.bincount(character_classes(text), minlength=_CHARACTER_CLASSES)


def edit_distances(text: str, candidates: Sequence[str]) -> np.ndarray:
    """Return the minimum number of insertions, deletions and substitutions from ``text`` to each candidate.

    Uses the bit-vector algorithm of Myers (1999), with all candidates packed into one integer. A guard bit after each
    candidate absorbs its carries.
    """
    offsets = lengths_to_offsets([len(candidate) + 1 for candidate in candidates])
    codes = _code_points(" ".join(candidates) + " ")
    is_char = np.ones(len(codes), bool)
    is_char[offsets[1:] - 1] = False
    valid_bits = _pack_bits(is_char)
    start_bits = _pack_bits(np.roll(~is_char, 1))
    masks = {
        character: _pack_bits(codes == ord(character)) & valid_bits
        for character in set(text)
    }

    # Bit vectors of the +1 and -1 vertical deltas in the current column of the distance matrix.
    v_pos, v_neg = valid_bits, 0
    for character in text:
        eq = masks[character]
        diag_zero = (((eq & v_pos) + v_pos) ^ v_pos) | eq | v_neg
        h_pos = (v_neg | (diag_zero | v_pos) ^ valid_bits) << 1 | start_bits
        h_neg = (diag_zero & v_pos) << 1
        v_pos = (h_neg | (diag_zero | h_pos) ^ valid_bits) & valid_bits
        v_neg = diag_zero & h_pos & valid_bits

    def count_bits_per_candidate(bits: int) -> np.ndarray:
        packed = np.frombuffer(bits.to_bytes(len(codes) // 8 + 1, "little"), np.uint8)
        return np.add.reduceat(
            np.unpackbits(packed, bitorder="little"), offsets[:-1], dtype=np.int64
        )

    return len(text) + count_bits_per_candidate(v_pos) - count_bits_per_candidate(v_neg)


def _matches(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return, for each character in ``columns``, a bitmask of its matches among the same pair's up to 64 ``rows``."""
    pair_offsets = np.arange(rows.shape[1])
    matches = None
    max_codes = np.maximum(rows.max(axis=0), columns.max(axis=0, initial=1))
    for shift in range(0, int(max_codes.max()).bit_length(), _PLANE_BITS):
        # Compare higher bit planes only for the pairs whose code points use them.
        pairs = np.flatnonzero(max_codes >> shift) if shift else slice(None)
        row_keys, column_keys = (
            (codes[:, pairs] >> shift & _PLANE_MASK).astype(np.intp)
            for codes in (rows, columns)
        )
        for keys in (row_keys, column_keys):
            keys *= row_keys.shape[1]
            keys += pair_offsets[: row_keys.shape[1]]
        masks = np.zeros(row_keys.shape[1] << _PLANE_BITS, np.uint64)
        for bit, keys in enumerate(row_keys):
            np.add.at(masks, keys, np.uint64(1 << bit))
        if shift:
            matches[:, pairs] &= masks.take(column_keys)
        else:
            matches = masks.take(column_keys)
    return matches


def columns_within_distance(
    first_codes: np.ndarray,
    second_codes: np.ndarray,
    length_diffs: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Check whether each pair of columns of ``first_codes`` and ``second_codes`` is within its edit distance limit.

    The last ``length_diffs`` characters of each column of ``second_codes`` are ignored.

    Vectorizes the algorithm of ``edit_distances`` across pairs, processing their distance matrices in blocks of 64
    rows. The corners of the matrices are skipped, since no path within the limits crosses them (Ukkonen, 1985).
    """
    left_margin = int((limits + length_diffs).max()) // 2
    right_margin = int((limits - length_diffs).max()) // 2
    # The +1 and -1 horizontal deltas along the last processed row.
    carry_pos = np.ones(second_codes.shape, np.uint64)
    carry_neg = np.zeros(second_codes.shape, np.uint64)
    one = np.uint64(1)
    for top in range(0, len(first_codes), 64):
        block = first_codes[top : top + 64]
        columns = slice(max(top - left_margin, 0), max(top + 64 + right_margin, 0))
        v_neg = np.zeros(len(limits), np.uint64)
        last_bit = np.uint64(len(block) - 1)
        v_pos = ~v_neg
        for eq, pos_carry_bit, neg_carry_bit in zip(
            _matches(block, second_codes[columns]),
            carry_pos[columns],
            carry_neg[columns],
        ):
            eq |= neg_carry_bit
            diag_zero = (((eq & v_pos) + v_pos) ^ v_pos) | eq | v_neg
            h_pos = v_neg | ~(diag_zero | v_pos)
            h_neg = diag_zero & v_pos
            h_pos_shifted = h_pos << one | pos_carry_bit
            h_neg_shifted = h_neg << one | neg_carry_bit
            np.right_shift(h_pos, last_bit, out=pos_carry_bit)
            np.right_shift(h_neg, last_bit, out=neg_carry_bit)
            v_pos = h_neg_shifted | ~(diag_zero | h_pos_shifted)
            v_neg = diag_zero & h_pos_shifted
    is_char = np.arange(len(second_codes))[:, None] < len(second_codes) - length_diffs
    deltas = (carry_pos.astype(np.int8) & 1) - (carry_neg.astype(np.int8) & 1)
    return (length_diffs <= limits) & (
        len(first_codes) + (deltas * is_char).sum(axis=0) <= limits
    )


def _find_common_substring(first: str, second: str) -> tuple[int, int] | None:
    """Return the offsets of a short common substring near the middle of both texts, or None if none is found."""
    for first_pos in range(len(first) // 2, len(first) - _ANCHOR_CHARS, _ANCHOR_CHARS)[
        :_ANCHOR_TRIES
    ]:
        anchor, expected_pos = first[
            first_pos : first_pos + _ANCHOR_CHARS
        ], first_pos * len(second) // len(first)
        positions = {
            second.find(anchor, expected_pos),
            second.rfind(anchor, 0, expected_pos + _ANCHOR_CHARS),
        } - {-1}
        if positions:
            return (
                first_pos,
                min((abs(pos - expected_pos), pos) for pos in positions)[1],
            )
    return None


def _upper_bound(first: str, second: str, good_enough: int) -> int:
    """Return a distance upper bound by aligning common substrings, stopping once it is at most ``good_enough``."""
    cost = max(len(first), len(second))
    gaps = deque([(first, second)])
    while gaps and cost > good_enough:
        first, second = gaps.popleft()
        if match := _find_common_substring(first, second):
            first_pos, second_pos = match
            chars_before = _common_prefix_length(
                first[:first_pos][::-1], second[:second_pos][::-1]
            )
            chars_after = _common_prefix_length(first[first_pos:], second[second_pos:])
            left = (
                first[: first_pos - chars_before],
                second[: second_pos - chars_before],
            )
            right = first[first_pos + chars_after :], second[second_pos + chars_after :]
            cost += (
                max(map(len, left))
                + max(map(len, right))
                - max(len(first), len(second))
            )
            gaps += left, right
    return cost


def _lower_bound(first: str, second: str) -> float:
    """Return a distance lower bound from the 4-grams missing in ``second``, as one edit changes at most four."""
    if min(len(first), len(second)) < len(_RUN_WEIGHTS):
        return (len(first) - 3) / 4
    # The 4-grams are compared by hash. Collisions can only lower the bound.
    first_hashes, second_hashes = (
        np.sort(np.correlate(_code_points(text), _RUN_WEIGHTS))
        for text in (first, second)
    )
    return (
        np.count_nonzero(
            second_hashes.take(second_hashes.searchsorted(first_hashes), mode="clip")
            != first_hashes
        )
        / 4
    )


def _filter_by_affix_distance(
    text: str, candidates: Sequence[str], limits: np.ndarray
) -> np.ndarray:
    """Return the indices of the candidates that are not ruled out by comparing only prefixes or only suffixes.

    Trimming the same number of characters from the same end of two texts never increases their distance.
    """
    trim_length, remaining = len(text) - _END_CHARS_PER_EDIT * max(
        limits.max(), 0
    ), np.arange(len(candidates))
    for direction in (1, -1):
        if trim_length > len(text) // 2 and remaining.size:
            affixes = [
                candidates[index][::direction][:-trim_length] for index in remaining
            ]
            remaining = remaining[
                edit_distances(text[::direction][:-trim_length], affixes)
                <= limits[remaining]
            ]
    return remaining


def within_edit_distance(
    text: str, candidates: Sequence[str], limits: Sequence[int]
) -> np.ndarray:
    """Check whether the distance from ``text`` to each candidate is at most its limit. The results are exact.

    For many short texts, computing all distances in one batch is cheapest. Otherwise upper and lower bounds are tried
    first. If the first of many long candidates is not a near-duplicate, they likely share only a passage with the
    text, so they are prefiltered by prefix and suffix distance before the bounds are tried.
    """
    if len(candidates) >= _MANY_TEXTS and len(text) < _LONG_TEXT_CHARS:
        return edit_distances(text, candidates) <= limits
    if len(candidates) == 1:
        text, *candidates = _strip_common_affixes(text, candidates[0])
    within = np.zeros(len(candidates), bool)
    undecided = []
    use_affix_filter = (
        len(candidates) >= _MANY_TEXTS
        and _upper_bound(text, candidates[0], limits[0]) > limits[0]
    )
    for index in (
        _filter_by_affix_distance(text, candidates, np.asarray(limits))
        if use_affix_filter
        else range(len(candidates))
    ):
        candidate = candidates[index]
        limit = limits[index]
        if abs(len(text) - len(candidate)) <= limit:
            within[index] = _upper_bound(text, candidate, limit) <= limit
            if not within[index] and _lower_bound(text, candidate) <= limit:
                undecided.append(index)
    if undecided:
        within[undecided] = edit_distances(
            text, [candidates[index] for index in undecided]
        ) <= np.take(limits, undecided)
    return within


def _batch_by_size(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of indices into ``sizes``, each with similar sizes and a bounded total."""
    order, start = sizes.argsort(kind="stable"), 0
    sorted_sizes = np.maximum(sizes[order], 1)
    while start < len(order):
        max_size = int(sorted_sizes[start] * _LENGTH_SPREAD)
        end = min(
            sorted_sizes.searchsorted(max_size, "right"),
            start + max(_CHARS_PER_STEP // max_size, _MANY_PAIRS),
        )
        yield order[start:end]
        start = end


def _columns(texts: Sequence[str], height: int) -> np.ndarray:
    """Return a matrix with one zero-padded column of code points per text."""
    return np.ascontiguousarray(
        np.array(texts, f"U{height}").view(np.uint32).reshape(-1, height).T
    )


def _vectorized_within_distance(
    longer: Sequence[str], shorter: Sequence[str], limits: np.ndarray
) -> np.ndarray:
    longer_lengths, shorter_lengths = (
        np.fromiter(map(len, side), np.int64) for side in (longer, shorter)
    )
    # Both texts of a pair are compared with the same amount of zero padding, which preserves their distance.
    height = longer_lengths.max(initial=1)
    return columns_within_distance(
        _columns(longer, height),
        _columns(shorter, height),
        longer_lengths - shorter_lengths,
        limits,
    )


def _batch_within_distance(
    texts: np.ndarray, longer: np.ndarray, shorter: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Check pairs of similar length against their limits, sampling a few to choose which bounds to try first."""
    longer_texts = texts[longer]
    shorter_texts = texts[shorter]
    lengths = np.fromiter(map(len, longer_texts), np.int64)
    within = np.zeros(len(limits), bool)
    max_length = lengths.max()
    affix_length = _END_CHARS_PER_EDIT * max(limits.max(), 0)
    min_pairs = _MANY_PAIRS + max_length // _CHARS_PER_PAIR_MORE

    def check_upper_bounds(subset: slice) -> np.ndarray:
        return (
            np.fromiter(
                map(
                    _upper_bound,
                    longer_texts[subset],
                    shorter_texts[subset],
                    limits[subset].tolist(),
                ),
                np.int64,
            )
            <= limits[subset]
        )

    remaining = np.arange(len(limits))
    if max_length >= _LONG_TEXT_CHARS and len(remaining) >= min_pairs:
        sample_within = check_upper_bounds(slice(0, None, len(limits) // _PROBES))
        if max_length >= _BOUNDED_CHARS and sample_within.mean() > 0.5:
            within = check_upper_bounds(slice(None))
            remaining = remaining[~within]
        for trim in (
            lambda text, n_chars: text[n_chars:],
            lambda text, n_chars: text[: max(len(text) - n_chars, 0)],
        ):
            if (
                not sample_within.any()
                and 2 * affix_length < max_length
                and len(remaining) >= min_pairs
            ):
                trim_lengths = np.maximum(lengths[remaining] - affix_length, 0).tolist()
                affixes = (
                    list(map(trim, side[remaining], trim_lengths))
                    for side in (longer_texts, shorter_texts)
                )
                remaining = remaining[
                    _vectorized_within_distance(*affixes, limits[remaining])
                ]
    if len(remaining) >= min_pairs:
        within[remaining] = _vectorized_within_distance(
            longer_texts[remaining], shorter_texts[remaining], limits[remaining]
        )
    else:
        for text_index in np.unique(longer[remaining]):
            pair_indices = remaining[longer[remaining] == text_index]
            within[pair_indices] = within_edit_distance(
                texts[text_index],
                shorter_texts[pair_indices].tolist(),
                limits[pair_indices],
            )
    return within


def pairs_within_edit_distance(
    texts: Sequence[str], pairs: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Like ``within_edit_distance``, for arbitrary ``pairs`` given as two rows of indices into ``texts``."""
    lengths = np.fromiter(map(len, texts), np.int64)
    texts = np.array(texts, object)
    longer, shorter = np.where(
        lengths[pairs[0]] < lengths[pairs[1]], pairs[::-1], pairs
    )
    within = np.zeros(len(limits), bool)
    for batch in _batch_by_size(lengths[longer]):
        within[batch] = _batch_within_distance(
            texts, longer[batch], shorter[batch], limits[batch]
        )
    return within
