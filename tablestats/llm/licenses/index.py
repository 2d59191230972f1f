"""A positional index of license templates, and the scan that matches documents against it.

Detection takes two passes and never shuffles document text. The first computes the document frequency of each template
word, and the second is a projection that embeds the index as a literal.
"""

import json
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    concat_ws,
    explode,
    flatten,
    floor,
    forall,
    format_string,
    from_json,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tablestats.functions import ColumnOrName
from tablestats.llm.expressions import (
    all_matches,
    ascii_lower,
    let,
    null_to_empty,
    positions_where,
    total,
)
from tablestats.llm.licenses.templates import TEMPLATES, LicenseTemplate, tokenize_words
from tablestats.sources.tables import literal_rows

_ENTRY_SCHEMA = """label string, base boolean, drift int, phrases array<string>,
    postings array<struct<word: string, weight: double>>"""


def _tokenize_column(text: ColumnOrName) -> Column:
    """Tokenize a column in the same way as `tokenize_words`.

    Java matches these two named character classes much faster than a negated list of ranges.
    """
    return all_matches(ascii_lower(null_to_empty(text)), r"[\p{Alnum}\P{ASCII}]+")


@dataclass(frozen=True)
class LicenseIndex:
    """An index of license templates, with words weighted by their inverse document frequency (IDF) in a corpus."""

    templates: Sequence[LicenseTemplate]
    idf: dict[str, float]
    min_score: float = 0.7
    """The minimum fraction of a template's total weight that must match at the expected positions."""
    drift: int = 3
    """The maximum distance of a word from its expected position, for templates that allow fuzzy matching."""

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        text: str = "text",
    ) -> "LicenseIndex":
        """Compute IDF weights over all documents. Only one count per template word is collected to the driver."""
        vocabulary = sorted(
            {
                word
                for template in templates
                for word in tokenize_words(template.wording)
            }
        )
        # Append an empty-string sentinel for every document, so that its frequency is the total document count.
        doc_terms = array_append(
            array_intersect(_tokenize_column(text), lit(vocabulary)), ""
        )
        doc_freq = dict(
            docs.select(explode(doc_terms).alias("word"))
            .groupBy("word")
            .count()
            .collect()
        )
        num_docs = doc_freq.get("", 0)
        return cls(
            templates,
            {
                w: 1 + math.log((1 + num_docs) / (1 + doc_freq.get(w, 0)))
                for w in vocabulary
            },
        )

    def _weighted(self, template: LicenseTemplate) -> list[tuple[str, float]]:
        words = tokenize_words(template.wording)
        total_idf = sum(self.idf[word] for word in words)
        return [(word, self.idf[word] / total_idf) for word in words]

    def _rare_postings(self, template: LicenseTemplate) -> Iterator[tuple[str, int]]:
        """Yield a template's (word, offset) pairs by descending IDF, until any match must contain at least one."""
        miss_budget = 1 - self.min_score if template.key_phrases else 0
        for offset, (word, weight) in sorted(
            enumerate(self._weighted(template)), key=lambda entry: -entry[1][1]
        ):
            yield word, offset
            miss_budget -= weight
            if miss_budget < 0:
                return

    def _alignments(self, words: Column) -> Column:
        """Return the distinct candidate alignments implied by the text's rare words.

        Each is encoded as start position * number of templates + template index.
        """
        shifts = defaultdict(list)
        for template_idx, template in enumerate(self.templates):
            for word, offset in self._rare_postings(template):
                shifts[word].append(template_idx - offset * len(self.templates))
        lookup = from_json(lit(json.dumps(shifts)), "map<string, array<bigint>>")

        def get_candidates(position: Column) -> Column:
            encoded_position = position.cast("long") * len(self.templates)
            return transform(
                lookup[words[position]], lambda shift: encoded_position + shift
            )

        rare_positions = positions_where(words, lambda word: word.isin(list(shifts)))
        return array_distinct(flatten(transform(rare_positions, get_candidates)))

    def _entries(self) -> Column:
        def build_entry(template: LicenseTemplate) -> tuple:
            phrases = [
                f" {' '.join(tokenize_words(phrase))} "
                for phrase in template.key_phrases or [template.wording]
            ]
            postings = [
                {"word": word, "weight": weight}
                for word, weight in self._weighted(template)
            ]
            return (
                template.label,
                template.base,
                self.drift if template.key_phrases else 0,
                phrases,
                postings,
            )

        return literal_rows(map(build_entry, self.templates), _ENTRY_SCHEMA)

    def _match(self, words: Column, entry: Column, start: Column) -> Column:
        """Score a template's postings against the words beginning at `start`. Return null if a key phrase is absent."""

        def get_window(first: Column, last: Column) -> Column:
            return transform(
                sequence(first - entry["drift"], last + entry["drift"]),
                lambda i: get(words, i),
            )

        def score_posting(posting: Column, offset: Column) -> Column:
            is_match = array_contains(
                get_window(start + offset, start + offset), posting["word"]
            )
            return when(is_match, posting["weight"]).otherwise(0.0)

        passage = format_string(
            " %s ",
            concat_ws(" ", get_window(start, start + size(entry["postings"]) - 1)),
        )
        match = struct(
            greatest(start, lit(0)).cast("long").alias("start"),
            entry["label"].alias("label"),
            entry["base"].alias("base"),
            F.round(
                total(transform(entry["postings"], score_posting), "double"), 9
            ).alias("score"),
        )
        return when(
            forall(entry["phrases"], lambda phrase: passage.contains(phrase)), match
        )

    def scan(self, text: ColumnOrName) -> Column:
        """Return a struct of `n_words` and `matches`, each with `start` (a word offset), `label`, `base` and `score`.

        Matches are sorted by start and label. A notice with inserted or deleted words can match at adjacent offsets.
        """

        def scan_words(words: Column) -> Column:
            def verify(alignment: Column) -> Column:
                template_idx = pmod(alignment, len(self.templates)).cast("int")
                start = floor(alignment / len(self.templates)).cast("int")
                return let(
                    self._entries()[template_idx],
                    lambda entry: self._match(words, entry, start),
                )

            matches = F.filter(
                transform(self._alignments(words), verify),
                lambda m: m["score"] >= self.min_score,
            )
            return struct(
                size(words).cast("long").alias("n_words"),
                sort_array(matches).alias("matches"),
            )

        return let(_tokenize_column(text), scan_words)


def find_licenses(
    docs: DataFrame, index: LicenseIndex | None = None, text: str = "text"
) -> DataFrame:
    """Add a `licenses` column with the result of `LicenseIndex.scan`. By default, the index is fitted to `docs`.

    A null or empty text has no words and no matches. Duplicate rows each count towards the document frequencies.
    """
    return docs.withColumn(
        "licenses", (index or LicenseIndex.fit(docs, text=text)).scan(text)
    )
