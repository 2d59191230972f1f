"""Left-to-right BPE encoding by backtracking, without applying merges to the full text.

BPE always merges the highest-scoring adjacent pair, choosing the leftmost on ties. A sequence of pieces is the BPE
encoding of a text if and only if each adjacent pair is the BPE encoding of its own characters. The encoder therefore
picks the longest piece that is compatible with the previous one, and backtracks when there is none.
"""

from itertools import pairwise

import ahocorasick

_NEG_INF = float("-inf")


class BacktrackingEncoder:
    """Tokenizes text into the pieces in `scores`. Out-of-vocabulary characters are emitted individually."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._histories: dict[str, list[tuple[float, str, str]]] = {}
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for piece in scores:
            self._automaton.add_word(piece)
        self._automaton.make_automaton()

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return a piece's BPE merge history as (next merge score, first part, last part) states."""
        if piece not in self._histories:
            parts, states = list(piece), []
            while True:
                pair_scores = [
                    self._scores.get(left + right, _NEG_INF)
                    for left, right in pairwise(parts)
                ]
                best_score = max(pair_scores, default=_NEG_INF)
                states.append((best_score, parts[0], parts[-1]))
                if best_score == _NEG_INF:
                    break
                index = pair_scores.index(best_score)
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            self._histories[piece] = states
        return self._histories[piece]

    def _compatible(self, left: str, right: str) -> bool:
        """Replay the merge histories of two adjacent pieces and check that no merge crosses their boundary."""
        left_states = iter(self._history(left))
        right_states = iter(self._history(right))
        (left_score, _, left_edge), (right_score, right_edge, _) = next(
            left_states
        ), next(right_states)
        while True:
            boundary_score = self._scores.get(left_edge + right_edge, _NEG_INF)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                right_score, right_edge, _ = next(right_states)
            elif left_score > _NEG_INF:
                left_score, _, left_edge = next(left_states)
            else:
                return True

    def _can_form(self, piece: str) -> bool:
        return (
            len(piece) == 1
            or piece in self._scores
            and self._history(piece)[-1][1] == piece
        )

    def encode(self, text: str) -> list[str]:
        """Tokenize text into pieces in linear time.

        Every path to a position has the same preceding pieces, so failed positions are recorded in a bitfield
        and never retried.
        """
        max_lengths = [1] * (len(text) + 1)
        for last_index, length in self._automaton.iter(text):
            max_lengths[last_index + 1 - length] = length
        failed_positions = bytearray(len(text) // 8 + 1)
        pieces, start, end = [], 0, max_lengths[0]
        while start < len(text):
            if end == start:
                failed_positions[start >> 3] |= 1 << (start & 7)
                start, end = start - len(pieces.pop()), start - 1
                continue
            piece = text[start:end]
            is_viable = not failed_positions[end >> 3] >> (end & 7) & 1
            if (
                is_viable
                and self._can_form(piece)
                and (not pieces or self._compatible(pieces[-1], piece))
            ):
                pieces.append(piece)
                start, end = end, end + max_lengths[end]
            else:
                end -= 1
        return pieces
