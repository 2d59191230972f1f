"""The random-walk embedding of edit distance into Hamming distance (Chakraborty, Goldenberg and Koucký, 2016).

At each step, a walk emits the symbol at its pointer and advances by a random bit that depends on the step and the
symbol. Walks over two similar sequences stay aligned while their input matches, and diverge after an edit until they
resynchronize. Their embeddings therefore agree at many positions, so sampling a few gives a locality-sensitive hash.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np

# The out-of-vocabulary id, for words that appear in no benchmark item. Regular word ids start at 1.
OTHER = 0

SAMPLED_POSITIONS = 3
SAMPLINGS_PER_WALK = 8
CALIBRATION_TRIALS = 500

_WALKS_PER_ATTEMPT = 4


@dataclass(frozen=True)
class WalkHash:
    """A locality-sensitive hash of fixed-length windows, using several walks and several position samples per walk."""

    coins: np.ndarray
    """Odd multipliers, shaped (step, walk). The top bit of symbol * multiplier decides whether the walk advances."""
    places: np.ndarray
    """The sampled step indices, shaped (walk, sampling, position)."""
    factors: np.ndarray
    """The multipliers that combine the sampled symbols into a hash key."""

    @classmethod
    def draw(cls, length: int, walks: int, seed: int = 0) -> "WalkHash":
        """Generate a random hash function for windows of `length` words.

        A walk needs two steps per symbol on average; it stops slightly earlier to avoid emitting only padding.
        """
        rng = np.random.default_rng([seed, length])
        steps = 7 * length // 4
        shape = (walks, SAMPLINGS_PER_WALK, SAMPLED_POSITIONS)
        multipliers = rng.integers(2**32, size=(steps, walks), dtype=np.uint32) | 1
        return cls(
            multipliers,
            rng.integers(steps, size=shape),
            rng.integers(2**64, size=shape, dtype=np.uint64),
        )

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Embed rows of word ids and return the emitted symbols, shaped (step, walk, window). Padding is 0."""
        symbols = np.pad(
            (2 * windows.astype(np.uint32) + 1) * np.uint32(0x9E3779B1),
            ((0, 0), (0, 1)),
        )
        pointers = np.tile(
            np.arange(len(windows)) * symbols.shape[1], (self.coins.shape[1], 1)
        )
        embedding = np.empty((*self.coins.shape, len(windows)), np.uint32)
        for emitted, multipliers in zip(embedding, self.coins):
            symbols.take(pointers, out=emitted, mode="clip")
            pointers += emitted * multipliers[:, None] >> 31
        return embedding

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return a row of hash keys for each window, with one key per walk and sampling."""
        sampled = self.embed(windows)[
            self.places, np.arange(len(self.places))[:, None, None]
        ]
        return (
            (sampled * self.factors[..., None]).sum(axis=2).reshape(-1, len(windows)).T
        )


def _edited_window(length: int, edits: int, rng: np.random.Generator) -> np.ndarray:
    """Apply `edits` random deletions, substitutions or insertions to ids 1 to `length` and return the first window."""
    parts = [[word] for word in range(1, length + 1)]
    for position, edit_type in zip(
        rng.choice(length, edits, replace=False), rng.integers(3, size=edits)
    ):
        parts[position] = [OTHER, *parts[position]][:edit_type]
    return np.array([word for part in parts for word in part] + [OTHER] * edits)[
        :length
    ]


def walks_for_recall(length: int, max_edits: int, recall: float) -> int:
    """Estimate by simulation how many walks are needed to reach `recall` on copies with `max_edits` edits.

    Only the window at the start of each copy is tested. A search also tries adjacent windows, so its recall is higher.
    """
    rng = np.random.default_rng(length)
    unmatched = np.array(
        [_edited_window(length, max_edits, rng) for _ in range(CALIBRATION_TRIALS)]
    )
    # Use different word ids in each trial, so that each gets its own random bits.
    word_ids = rng.integers(1, 2**30, (CALIBRATION_TRIALS, length + 1))
    unmatched = np.take_along_axis(word_ids, unmatched, axis=1)
    originals = word_ids[:, 1:]
    for attempt in count(1):
        walk_hash = WalkHash.draw(length, _WALKS_PER_ATTEMPT, seed=attempt)
        no_collision = (walk_hash.keys(originals) != walk_hash.keys(unmatched)).all(
            axis=1
        )
        originals = originals[no_collision]
        unmatched = unmatched[no_collision]
        if len(unmatched) <= (1 - recall) * CALIBRATION_TRIALS:
            return attempt * _WALKS_PER_ATTEMPT
