"""A locality-sensitive hash index for finding benchmark items in batches of texts."""

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablestats.llm.batches import sizes_to_offsets, concat_ranges
from tablestats.llm.decontamination.distance import find_closest_passage
from tablestats.llm.decontamination.embedding import OTHER, WalkHash, walks_for_recall

# The maximum number of symbols in the embedding of one batch of windows.
_BATCH_SYMBOLS = 2**21

# Embedding all windows around a match is quadratic in the window length, so longer items are hashed in parts.
PART_WORDS = 255

_SEPARATORS = bytes(range(32)) + string.punctuation.encode() + b"\x7f"
_BLANK_SEPARATORS = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for fuzzy matching of benchmark items."""

    edit_share: float = 0.25
    """The maximum word-level edit distance, as a fraction of the item's word count."""
    recall: float = 0.99
    """The target recall at the maximum edit distance. Exact matches are always found."""
    min_words: int = 4
    """The minimum item length. Shorter items match by chance, so they are skipped."""

    def __post_init__(self):
        if not (
            0 <= self.edit_share <= 1 / 3
            and 0 < self.recall <= 1
            and self.min_words >= 4
        ):
            raise ValueError(
                "expected an edit share from 0 to 1/3, a recall up to 1 and at least 4 words"
            )

    def edits(self, length: int) -> int:
        return int(self.edit_share * length)


def split_words(texts: pa.Array) -> list[list[bytes]]:
    """Tokenize texts into lowercase runs of letters, marks and digits. Each Chinese or Japanese character is a word."""
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    texts = pc.replace_substring_regex(
        texts, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    return [
        text.translate(_BLANK_SEPARATORS).split()
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def _parts(length: int) -> Iterator[tuple[int, int]]:
    """Return the (start, end) offsets that split an item into nearly equal parts. Most items have a single part.

    Splitting loses no matches, since at least one part has an edit rate no higher than that of the whole item.
    """
    num_parts = -(-length // PART_WORDS)
    return pairwise(part * length // num_parts for part in range(num_parts + 1))


def _merge_intervals(intervals: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for low, high in sorted(intervals):
        if merged and low <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], high)
        else:
            merged.append((low, high))
    return merged


class _FixedLengthIndex:
    """Sorted hash keys for item parts of the same length. `origins` holds each part's (item index, word offset)."""

    def __init__(
        self,
        origins: list[tuple[int, int]],
        words: np.ndarray,
        max_edits: int,
        walks: int,
    ):
        self.origins = origins
        self.words = words
        self.edits = max_edits
        self.length = words.shape[1]
        self.walk_hash = WalkHash.draw(self.length, walks)
        self.batch_size = max(1, _BATCH_SYMBOLS // self.walk_hash.coins.size)
        batches = np.split(words, range(self.batch_size, len(words), self.batch_size))
        keys = np.vstack([self.walk_hash.keys(batch) for batch in batches])
        order = np.argsort(keys, axis=None)
        self.keys = keys.ravel()[order]
        self.owners = (order // keys.shape[1]).astype(np.int32)

    def colliding(self, keys: np.ndarray) -> set[int]:
        """Return the indices of the rows in `self.words` that hash to any of `keys`."""
        keys = np.sort(keys, axis=None)
        hits = np.unique(
            keys[self.keys.take(np.searchsorted(self.keys, keys), mode="clip") == keys]
        )
        starts = np.searchsorted(self.keys, hits)
        return set(
            self.owners[
                concat_ranges(
                    starts, np.searchsorted(self.keys, hits, "right") - starts
                )
            ].tolist()
        )

    def regions(
        self, positions: np.ndarray, text_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ranges of candidate windows as (text, first start, last start), given the positions of bigram hits.

        An edit breaks at most two of an item's word bigrams, which gives a lower bound on the hits in a window that
        starts a match. Skipping windows below that bound causes no false negatives.
        """
        min_hits = self.length - 1 - 2 * self.edits
        runs = max(0, len(positions) - min_hits + 1)
        first = positions[min_hits - 1 :] - (self.length - 2)
        last = positions[:runs]
        run_texts = text_ids[:runs]
        dense = np.flatnonzero(
            (first <= last) & (run_texts == text_ids[min_hits - 1 :])
        )
        first = first[dense]
        last = last[dense]
        run_texts = run_texts[dense]
        is_region_start = np.ones(len(dense), bool)
        is_region_start[1:] = (first[1:] > last[:-1] + 1) | (
            run_texts[1:] != run_texts[:-1]
        )
        return (
            run_texts[is_region_start],
            first[is_region_start],
            last[np.roll(is_region_start, -1)],
        )

    def candidates(
        self, words: np.ndarray, bounds: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> list[set[int]]:
        """Return the parts that collide with each region's windows, padded with `OTHER` outside the text's `bounds`."""
        starts = concat_ranges(first, last - first + 1)
        regions = np.repeat(np.arange(len(first)), last - first + 1)
        candidates = [set() for _ in first]
        for offset in range(0, len(starts), self.batch_size):
            batch_regions = regions[offset : offset + self.batch_size]
            positions = starts[offset : offset + self.batch_size, None] + np.arange(
                self.length
            )
            in_bounds = (positions >= bounds[batch_regions, :1]) & (
                positions < bounds[batch_regions, 1:]
            )
            keys = self.walk_hash.keys(
                np.where(in_bounds, words.take(positions, mode="clip"), OTHER)
            )
            for region in range(batch_regions[0], batch_regions[-1] + 1):
                candidates[region] |= self.colliding(keys[batch_regions == region])
        return candidates


class ItemIndex:
    """An index of benchmark items grouped by length. Texts are searched with a sliding window of each length.

    A long item becomes a candidate if any of its parts collides, and is then verified as a whole. `too_short` counts
    the skipped items.
    """

    def __init__(self, items: Sequence[str], tolerance: MatchTolerance):
        self._tolerance = tolerance
        self._vocabulary: dict[bytes, int] = {}
        self._items: dict[int, np.ndarray] = {}
        vocab = self._vocabulary
        parts_by_length = defaultdict(dict)
        for item_idx, words in enumerate(split_words(pa.array(items, pa.string()))):
            if len(words) >= tolerance.min_words:
                self._items[item_idx] = np.array(
                    [vocab.setdefault(word, len(vocab) + 1) for word in words], np.int32
                )
                for start, end in _parts(len(words)):
                    parts_by_length[end - start][item_idx, start] = self._items[
                        item_idx
                    ][start:end]
        self.too_short = len(items) - len(self._items)

        # A hash table of word bigrams. Each entry is a bitmask of the lengths, modulo 64, of parts with that bigram.
        max_bigrams = sum(
            length * len(parts) for length, parts in parts_by_length.items()
        )
        self._pair_bits = min(22, max_bigrams.bit_length() + 5)
        self._pair_lengths = np.zeros(2**self._pair_bits, np.uint64)
        self._groups, walks = [], {}
        for length, parts in sorted(parts_by_length.items(), reverse=True):
            max_edits, words = tolerance.edits(length), np.array(
                list(parts.values()), np.int32
            )
            # Calibrate the number of walks once per power-of-two length bucket, using its longest parts.
            if length.bit_length() not in walks:
                walks[length.bit_length()] = walks_for_recall(
                    length, max_edits, tolerance.recall
                )
            self._groups.append(
                _FixedLengthIndex(
                    list(parts), words, max_edits, walks[length.bit_length()]
                )
            )
            self._pair_lengths[self._pair_slots(words)] |= np.uint64(1 << length % 64)

    def _pair_slots(self, words: np.ndarray) -> np.ndarray:
        bigrams = words[..., :-1].astype(np.uint64) << 32 | words[..., 1:].astype(
            np.uint64
        )
        return (bigrams * np.uint64(0x9E3779B97F4A7C15) >> 64 - self._pair_bits).view(
            np.int64
        )

    def _suspects(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], list[tuple[int, int]]]:
        """Map each candidate (text, item) pair to the intervals of `words` that could contain the whole item."""
        candidates = defaultdict(list)
        length_masks = self._pair_lengths[self._pair_slots(words)]
        hit_positions = np.flatnonzero(length_masks)
        length_masks = length_masks[hit_positions]
        hit_text_ids = np.searchsorted(offsets, hit_positions, "right") - 1
        for group in self._groups:
            group_hits = np.flatnonzero(
                length_masks & np.uint64(1 << group.length % 64) != 0
            )
            text_ids, first, last = group.regions(
                hit_positions[group_hits], hit_text_ids[group_hits]
            )
            bounds = np.column_stack([offsets[text_ids], offsets[text_ids + 1]])
            for region, rows in enumerate(group.candidates(words, bounds, first, last)):
                for row in rows:
                    item_idx, offset = group.origins[row]
                    length = len(self._items[item_idx])
                    max_edits = self._tolerance.edits(length)
                    interval = [
                        first[region] - offset - max_edits,
                        last[region] - offset + length + max_edits,
                    ]
                    candidates[text_ids[region], item_idx].append(
                        tuple(np.clip(interval, *bounds[region]))
                    )
        return candidates

    def search(self, texts: pa.Array) -> list[dict[int, tuple[int, int, int]]]:
        """For each text, map the index of each item found to the (edits, start word, end word) of its closest match."""
        tokens = split_words(texts)
        offsets = sizes_to_offsets([len(words) for words in tokens])
        words = np.fromiter(
            map(self._vocabulary.get, chain.from_iterable(tokens), repeat(OTHER)),
            np.int32,
            offsets[-1],
        )
        matches = [{} for _ in tokens]
        for (text_id, item_idx), intervals in self._suspects(words, offsets).items():
            item_words = self._items[item_idx].tolist()
            max_edits = self._tolerance.edits(len(item_words))
            for low, high in _merge_intervals(intervals):
                edits, start, end = find_closest_passage(
                    item_words, words[low:high].tolist()
                )
                if edits <= max_edits:
                    shift = int(low - offsets[text_id])
                    matches[text_id][item_idx], max_edits = (
                        edits,
                        start + shift,
                        end + shift,
                    ), edits - 1
        return matches
