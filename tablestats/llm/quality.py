"""Threshold-based text quality rules, compiled into a single native projection with no shuffle."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tablestats.functions import ColumnOrName
from tablestats.llm.expressions import (
    all_matches,
    count_where,
    let,
    null_to_empty,
    total,
)

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 3

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it was for on are as with be by at this from or have
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que est pour qui dans par
    el y los del se las por con no una su para al lo
""".split()


@dataclass(frozen=True)
class QualityRule:
    """A document passes if the `count` metric, or its ratio to the `per` metric, is within the inclusive bounds.

    A ratio with a zero denominator is treated as 0.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float = float("-inf")
    at_most: float = float("inf")

    def holds(self, counts: Column) -> Column:
        value = counts[self.count]
        if self.per:
            value = coalesce(try_divide(value, counts[self.per]), lit(0.0))
        return value.between(self.at_least, self.at_most)


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repeated_words", "n_repeat_words", per="n_words", at_most=0.5),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", at_least=2.5, at_most=12),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("few_letters", "n_non_letters", per="word_chars", at_most=0.4),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", at_least=0.02),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.5),
)


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items with equal keys must be adjacent once sorted."""

    def keep_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
            ),
        )

    return let(sort_array(items), keep_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs at least twice.

    A first pass finds the few candidates by sorting integers that pack each n-gram's hash into the high bits and its
    position into the low bits. Only those candidates are sorted again by their text, which makes the count exact.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts,
                lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
            )
        )

    ngram_starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    packed_ngrams = transform(
        ngram_starts,
        lambda start: shiftleft(xxhash64(*get_ngram(start)), 32).bitwiseOR(start),
    )
    candidates = transform(
        _find_duplicates(packed_ngrams, lambda packed: shiftright(packed, 32)),
        unpack_ngram,
    )
    duplicates = _find_duplicates(candidates, lambda candidate: candidate["words"])
    return when(
        size(words) > REPEAT_WINDOW,
        let(sort_array(duplicates["start"]), count_covered_words),
    ).otherwise(0)


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return (line.contains("...") | line.contains("…")) & (
        trimmed.endswith("...") | trimmed.endswith("…")
    )


def text_counts(text: ColumnOrName, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of the counts that quality rules can reference.

    Words are split on ASCII whitespace. Lines are split on line feeds, and blank lines are ignored.
    Stop words match either as listed or capitalized.
    """
    text = null_to_empty(text)
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def compute_counts(words: Column, lines: Column) -> Column:
        counts_by_name = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_non_letters": regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
            "n_stop_words": count_where(words, lambda word: word.isin(stop_word_forms)),
            "n_lines": size(lines),
            "n_bullet_lines": count_where(
                lines, lambda line: line.rlike(r"^\s*+[-*•‣◦▪]\s")
            ),
            "n_ellipsis_lines": count_where(lines, _ends_with_ellipsis),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts_by_name.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        all_matches(text, WORD),
        lambda words: let(non_blank_lines, lambda lines: compute_counts(words, lines)),
    )


def evaluate_quality(
    text: ColumnOrName,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """Return a struct of a text's `counts` and the names of its `failed_rules`, in the order of `rules`.

    All counts are zero for null or blank text. The default rules expect one of the four languages in `STOP_WORDS`.
    """

    def apply_rules(counts: Column) -> Column:
        failed_rules = array(
            *(when(~rule.holds(counts), rule.name) for rule in rules)
        ).cast("array<string>")
        return struct(
            counts.alias("counts"), array_compact(failed_rules).alias("failed_rules")
        )

    return let(text_counts(text, stop_words), apply_rules)


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
    text: str = "text",
) -> DataFrame:
    """Return the rows that pass every rule, unchanged.

    Rows are evaluated independently, so duplicate rows are either all kept or all dropped.
    """
    return docs.where(
        size(evaluate_quality(text, rules, stop_words)["failed_rules"]) == 0
    )
