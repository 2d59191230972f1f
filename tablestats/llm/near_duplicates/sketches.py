"""Shingle sets and their HyperMinHash sketches (Yu and Weber, 2017)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

BUCKET_BITS = 8
REGISTERS = 2**BUCKET_BITS
ZERO_COUNT_BITS = 6
MANTISSA_BITS = 10
REGISTER_BYTES = 2

_BUCKETS = np.arange(REGISTERS, dtype=np.uint64)
_BUCKET_STARTS = _BUCKETS << (64 - BUCKET_BITS)
_HASH_MULTIPLIERS = np.array(
    [xxhash.xxh3_64_intdigest(b"", seed) | 1 for seed in range(2 * REGISTERS)],
    np.uint64,
)
_BUCKET_FACTORS, _WORD_FACTORS = np.split(_HASH_MULTIPLIERS, 2)

# Probability of a register collision between two unrelated sets of equal size, scaled by 2^MANTISSA_BITS.
_COLLISION_RATE = 0.17


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, similarity threshold and false-negative tolerance for near-duplicate detection."""

    shingle_words: int = 5
    percent: int = 75
    """Minimum Jaccard similarity, in percent, between the shingle sets of two linked texts."""
    miss_rate: float = 2e-6
    """Maximum probability that a pair exactly at the threshold shares no band."""

    @property
    def band_registers(self) -> int:
        """The largest band size that satisfies `miss_rate`. The defaults give 51 bands of 5 registers."""
        threshold = self.percent / 100
        band_sizes = range(1, REGISTERS + 1)
        return max(
            (
                n
                for n in band_sizes
                if (1 - threshold**n) ** (REGISTERS // n) <= self.miss_rate
            ),
            default=1,
        )

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to be verified: six standard errors below the threshold."""
        threshold = self.percent / 100
        return threshold - 6 * (threshold * (1 - threshold) / REGISTERS) ** 0.5


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. A non-blank text with fewer than `shingle_words` words
    yields a single shingle.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    if not len(word_hashes):
        return word_hashes
    hashes = np.correlate(
        word_hashes, _WORD_FACTORS[: min(shingle_words, len(word_hashes))]
    )
    hashes = (hashes ^ hashes >> 32) * _WORD_FACTORS[-1]
    hashes = np.sort(hashes ^ hashes >> 29)
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def _bucket_min_hashes(shingles: np.ndarray) -> np.ndarray:
    """Return the minimum hash per bucket, filling empty buckets by rehashing the whole set to support short texts."""
    first_hashes = shingles.take(np.searchsorted(shingles, _BUCKET_STARTS), mode="clip")
    is_empty = first_hashes >> (64 - BUCKET_BITS) != _BUCKETS
    min_hashes = first_hashes << BUCKET_BITS
    min_hashes[is_empty] = (_BUCKET_FACTORS[is_empty, None] * shingles).min(axis=1)
    return min_hashes


def compress_min_hashes(min_hashes: np.ndarray) -> np.ndarray:
    """Encode each hash as a 16-bit register: its leading-zero count and the bits after its first set bit."""
    fraction, exponent = np.frexp(min_hashes.astype(np.float64))
    leading_zeros = np.clip(64 - exponent, 0, 2**ZERO_COUNT_BITS - 1)
    mantissa = (fraction * 2 ** (MANTISSA_BITS + 1)).astype(np.int32) % 2**MANTISSA_BITS
    return (leading_zeros << MANTISSA_BITS | mantissa).astype("<u2")


def sketch_texts(texts: pa.Array, shingle_words: int) -> list[tuple]:
    """Sketch each text and return three columns: shingle count, 128-bit fingerprint and registers.

    The fingerprint and registers are null for texts with no shingles.
    """

    def sketch_text(text: bytes) -> tuple:
        shingles = shingle_set(text, shingle_words)
        if not len(shingles):
            return 0, None, None
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            compress_min_hashes(_bucket_min_hashes(shingles)).tobytes(),
        )

    return list(zip(*map(sketch_text, texts.to_pylist())))


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate the Jaccard similarity between one sketch and each of several others.

    The estimate is the fraction of matching registers, corrected for random collisions.
    """
    collision_prob = (
        _COLLISION_RATE
        / 2**MANTISSA_BITS
        * 4
        * size
        * other_sizes
        / (size + other_sizes) ** 2
    )
    return (
        np.count_nonzero(other_registers == registers, axis=1) / REGISTERS
        - collision_prob
    ) / (1 - collision_prob)
