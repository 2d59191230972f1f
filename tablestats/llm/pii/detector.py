"""Fit the PII span classifier to a corpus and apply it as a single projection."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    exp,
    explode,
    get,
    greatest,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)

from tablestats.functions import ColumnOrName, as_column
from tablestats.llm.expressions import let, null_to_empty, prefix_scan, total
from tablestats.llm.pii.labelers import KINDS, LABELERS, TRAITS, candidates
from tablestats.llm.pii.model import estimate_reliabilities, fit_classifier, log_odds
from tablestats.llm.spans import mask_spans

BASE_KINDS = [kind.name for kind in KINDS if kind.base]

# Fraction of a span's training weight given to augmented copies with one labeler's vote masked out.
VOTE_DROPOUT = 0.2

# Maximum soft label for a span with no positive votes.
UNSUPPORTED = 0.05


def _count_vote_patterns(docs: DataFrame, text: Column) -> np.ndarray:
    """Return one row of kind, votes, traits and count per distinct pattern.

    There are at most kinds x 3^labelers x 2^traits rows, regardless of corpus size.
    """

    def extract_patterns(kind_idx: int) -> Column:
        spans = candidates(text, KINDS[kind_idx])
        return transform(
            spans,
            lambda span: concat(array(lit(kind_idx)), span["votes"], span["traits"]),
        )

    patterns = docs.select(
        explode(concat(*map(extract_patterns, range(len(KINDS))))).alias("pattern")
    )
    rows = sorted(
        [*pattern, count]
        for pattern, count in patterns.groupBy("pattern").count().collect()
    )
    return np.array(rows, dtype=np.int64).reshape(-1, len(LABELERS) + len(TRAITS) + 2)


def _drop_nested_spans(spans: Column) -> Column:
    def filter_spans(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: span["base"]
            | (span["end"] > coalesce(get(max_ends, i - 1), lit(0))),
        )

    return let(prefix_scan(spans["end"], greatest), filter_spans)


@dataclass(frozen=True)
class PiiDetector:
    """A logistic regression span classifier, trained on labeler votes across a corpus without ground-truth labels."""

    accuracies: dict[str, float]
    """Estimated accuracy of each labeler when it does not abstain."""
    intercepts: list[float]
    """One intercept per entry in `KINDS`."""
    weights: list[float]
    """One weight per entry in `LABELERS`, followed by one per entry in `TRAITS`."""

    @classmethod
    def fit(cls, docs: DataFrame, text: str = "text") -> "PiiDetector":
        """Fit on all candidate spans in one pass. With no candidates, the result is the prior: a majority vote.

        The training data is augmented with copies of the spans that each have one vote masked out. This teaches the
        classifier to use the traits when labelers abstain; otherwise it could only reproduce the label model.
        """
        patterns = _count_vote_patterns(docs, null_to_empty(text))
        kinds = np.eye(len(KINDS))[patterns[:, 0]]
        counts = patterns[:, -1].astype(float)
        votes, traits = np.hsplit(patterns[:, 1:-1], [len(LABELERS)])
        prevalence, accuracy, soft_labels = estimate_reliabilities(kinds, votes, counts)
        soft_labels = np.where(
            (votes > 0).any(axis=1), soft_labels, np.minimum(soft_labels, UNSUPPORTED)
        )

        vote_masks = [np.ones(len(LABELERS)), *(1 - np.eye(len(LABELERS)))]
        mask_weights = [
            1 - VOTE_DROPOUT,
            *[VOTE_DROPOUT / len(LABELERS)] * len(LABELERS),
        ]
        features = np.vstack(
            [np.hstack([kinds, votes * mask, traits]) for mask in vote_masks]
        )
        prior = np.concatenate(
            [log_odds(prevalence), log_odds(accuracy), np.zeros(len(TRAITS))]
        )
        coefficients = fit_classifier(
            features,
            np.tile(soft_labels, len(vote_masks)),
            np.kron(mask_weights, counts),
            prior,
        ).tolist()
        return cls(
            dict(zip(LABELERS, accuracy.tolist())),
            coefficients[: len(KINDS)],
            coefficients[len(KINDS) :],
        )

    def spans(self, text: ColumnOrName, threshold: float = 0.5) -> Column:
        """Return PII spans as structs of `start`, `kind`, `end`, `base` and `probability`.

        Spans are sorted by start offset, then in the order of `KINDS`. Valid email addresses, IP addresses, card
        numbers and international phone numbers are `base` spans and are always reported. Any other candidate needs a
        probability above `threshold` and must not be nested in an earlier span. Spans of different kinds may overlap.
        """

        def detect_spans(kind_idx: int) -> Column:
            def score_span(span: Column) -> Column:
                terms = zip_with(
                    concat(span["votes"], span["traits"]),
                    lit(self.weights),
                    lambda x, w: x * w,
                )
                logit = self.intercepts[kind_idx] + total(terms, "double")
                return struct(
                    span["start"].alias("start"),
                    lit(kind_idx).alias("rank"),
                    lit(KINDS[kind_idx].name).alias("kind"),
                    span["end"].alias("end"),
                    span["base"].alias("base"),
                    (1 / (1 + exp(-logit))).alias("probability"),
                )

            scored_spans = transform(
                candidates(null_to_empty(text), KINDS[kind_idx]), score_span
            )
            return F.filter(
                scored_spans,
                lambda span: span["base"] | (span["probability"] > threshold),
            )

        sorted_spans = sort_array(concat(*map(detect_spans, range(len(KINDS)))))
        return transform(
            let(sorted_spans, _drop_nested_spans), lambda span: span.dropFields("rank")
        )


def find_pii(
    docs: DataFrame, detector: PiiDetector | None = None, text: str = "text"
) -> DataFrame:
    """Add a `pii` column of detected spans, empty for null text. By default the detector is fitted to `docs`."""
    return docs.withColumn("pii", (detector or PiiDetector.fit(docs, text)).spans(text))


def mask_pii(
    docs: DataFrame, detector: PiiDetector | None = None, text: str = "text"
) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`. Null texts and texts without PII are unchanged."""
    return docs.withColumn(
        text,
        mask_spans(
            as_column(text), (detector or PiiDetector.fit(docs, text)).spans(text)
        ),
    )
