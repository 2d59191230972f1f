"""Detect credentials using regex patterns and sliding-window Shannon entropy, in a single pass with no shuffle."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from tablestats.llm.batches import map_column, sizes_to_offsets
from tablestats.llm.expressions import null_to_empty

SPANS_SCHEMA = (
    "array<struct<start: int, kind: string, end: int, base: boolean, entropy: double>>"
)

# Sums of c log c use fixed-point arithmetic so that rounding error does not accumulate over long texts.
_FIXED_POINT_UNIT = 2.0**-28


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule that flags leftmost non-overlapping matches whose `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule that flags a run of `alphabet` characters if any sliding `window` reaches `min_bits`."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


PATTERNS = (
    SecretPattern(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)
BASE_KINDS = [pattern.kind for pattern in PATTERNS]

# Each threshold is about two standard deviations below the mean entropy of a random window.
CLASSES = (
    CharacterClass("entropy_hex", "0-9a-fA-F", 20, 2.95),
    CharacterClass("entropy_base32", "A-Z2-7", 20, 3.4),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", 20, 3.75),
)

# High-entropy false positives: numbers, words and word-based identifiers, UUIDs, integrity checksums,
# placeholders and sequential characters. A candidate is suppressed if any pattern matches anywhere in it.
ALLOW_LIST = (
    r"^[0-9+/_-]++$",
    r"^[A-Z+/_-]++$",
    r"^(?:(?:[A-Z]{0,5}[a-z]{2,}+|[A-Z]{2,}+(?![a-z0-9]))++[0-9]{0,4}(?:[+/_-]++|$)|v?[0-9]*+(?:[+/_-]++|$))++$",
    r"^[A-Z]?[a-z+/_-]++$",
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"^sha(?:1|256|384|512)-",
    r"(?i)example|placeholder|changeme|redacted|xxxxxx",
    r"(?i)abcdefgh|01234567|12345678",
)


def window_entropies(codes: np.ndarray, window: int) -> np.ndarray:
    """Compute the entropy in bits of each sliding window over `codes`, updating counts incrementally.

    The entropy is log w - sum(c log c) / w over the counts c. When a code enters or leaves the window, the change in
    the sum depends only on that code's count within the window.
    """
    entry_counts, exit_counts = np.zeros((2, len(codes)), np.int16)
    for distance in range(1, window):
        is_equal = codes[distance:] == codes[:-distance]
        entry_counts[distance:] += is_equal
        exit_counts[:-distance] += is_equal
    counts = np.arange(window + 1)
    increments = np.diff(
        np.rint(counts * np.log2(np.maximum(counts, 1)) / _FIXED_POINT_UNIT).astype(
            np.int64
        )
    )
    deltas = increments[entry_counts]
    deltas[window:] -= increments[exit_counts[:-window]]
    return np.log2(window) - np.cumsum(deltas)[window - 1 :] * (
        _FIXED_POINT_UNIT / window
    )


def _max_window_entropies(strings: list[str], window: int) -> np.ndarray:
    """Return the maximum window entropy of each string. Every string must have at least `window` characters."""
    sizes = np.array([len(string) for string in strings])
    entropies = window_entropies(
        np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32), window
    )
    string_indices = np.repeat(np.arange(len(strings)), sizes)
    in_same_string = string_indices[: len(entropies)] == string_indices[window - 1 :]
    return np.maximum.reduceat(
        np.where(in_same_string, entropies, 0), sizes_to_offsets(sizes)[:-1]
    )


def _find_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs, prefiltering in Arrow so only matching texts are converted to Python strings."""
    compiled = re.compile(pattern, re.ASCII)
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in compiled.finditer(texts[row].as_py()):
            yield row, match


def _sort_and_prune_spans(spans: list[tuple]) -> list[tuple]:
    """Sort spans by start, keeping rule order on ties, and drop entropy spans contained in an earlier span."""
    max_end, result = 0, []
    for span in sorted(spans, key=lambda span: span[0]):
        _, _, end, is_base, _ = span
        if is_base or end > max_end:
            result.append(span)
        max_end = max(max_end, end)
    return result


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets using regex and entropy rules. The allow-list applies only to entropy findings."""

    patterns: Sequence[SecretPattern] = PATTERNS
    classes: Sequence[CharacterClass] = CLASSES
    allow_list: Sequence[str] = ALLOW_LIST

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the spans detected in each text, as tuples matching `SPANS_SCHEMA`."""
        spans = [[] for _ in range(len(texts))]
        for rule in self.patterns:
            for row, match in _find_matches(texts, rule.pattern):
                if len(match[rule.group]) >= rule.min_length:
                    spans[row].append(
                        (match.start(), rule.kind, match.end(), True, None)
                    )
        for char_class in self.classes:
            runs = list(
                _find_matches(texts, f"[{char_class.alphabet}]{{{char_class.window},}}")
            )
            max_entropies = (
                _max_window_entropies(
                    [run[0] for _, run in runs], char_class.window
                ).tolist()
                if runs
                else []
            )
            for (row, run), entropy in zip(runs, max_entropies):
                if entropy >= char_class.min_bits and not any(
                    re.search(regex, run[0]) for regex in self.allow_list
                ):
                    spans[row].append(
                        (run.start(), char_class.kind, run.end(), False, entropy)
                    )
        return [_sort_and_prune_spans(row_spans) for row_spans in spans]


def find_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the `keep` columns plus `secrets`, an array of spans sorted by start and then by scanner rule order.

    Regex matches are flagged as `base` and cover the full match. Entropy spans cover the full run and record its
    maximum window `entropy`. Null or empty text produces no spans.
    """
    valid_text = make_valid_utf8(null_to_empty(text))
    return map_column(
        docs,
        valid_text,
        lambda texts: [scanner.scan(texts)],
        f"secrets {SPANS_SCHEMA}",
        keep,
    )
