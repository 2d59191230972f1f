"""Exact edit distance between an item and the closest passage of a text, using Myers' (1999) bit-vector algorithm."""

from collections import defaultdict
from collections.abc import Sequence


def _find_best_match_end(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the minimum edit distance and the earliest end offset that achieves it.

    The bit vectors `v_pos` and `v_neg` encode the +1 and -1 vertical deltas in a column of the distance matrix.
    """
    match_masks = defaultdict(int)
    for index, word in enumerate(pattern):
        match_masks[word] |= 1 << index
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = (len(pattern), 0)
    for end, word in enumerate(text, 1):
        match_mask = match_masks.get(word, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        best = min(best, (distance, end))
    return best


def find_closest_passage(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the closest passage. Ties prefer the earliest end, then the shortest."""
    distance, end = _find_best_match_end(pattern, text)
    return distance, end - _find_best_match_end(pattern[::-1], text[:end][::-1])[1], end
