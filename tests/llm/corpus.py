"""Helpers for building small test corpora. All text is synthetic."""

import hashlib
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.helpers import create_df

_SYLLABLES = "ba ke li mo nu ra se ti vo zu fra gle".split()


def words(seed: int, count: int) -> list[str]:
    """Generate synthetic words, with an English stop word in every fifth position."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(["the", "of", "and", "with"])
            if i % 5 == 2
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for i in range(count)
    ]


def prose(seed: int, count: int = 80) -> str:
    return " ".join(words(seed, count))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, enumerate(texts), "doc_id bigint, text string")


def write_corpus(
    output_dir: Path, texts: Sequence, ids: Sequence | None = None, items: Sequence = ()
) -> str:
    """Write the `documents` and `benchmark` Parquet tables. Document IDs default to a sequence starting at 0."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(["en", None][i % 2] for i in range(len(texts))).cast(
            pa.string()
        ),
        "source": pa.nulls(len(texts), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    pq.write_table(pa.table(columns), output_dir / "documents.parquet")
    benchmark = {
        "item_id": pa.array(range(len(items)), pa.int64()),
        "text": pa.array(items, pa.string()),
    }
    pq.write_table(pa.table(benchmark), output_dir / "benchmark.parquet")
    return str(output_dir)


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def generate_fuzz_strings(
    fragments: Sequence[str], count: int, max_fragments: int = 30
) -> list[str]:
    """Concatenate random fragments to produce strings with adjacent matches, overlapping matches and near misses."""
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))
        for _ in range(count)
    ]


def assert_base_spans(
    row, spans: list[tuple[str, int, int]], kinds: Sequence[str]
) -> None:
    """Assert that a span report row has the counts, checksum and entries for `spans`, given grouped by kind."""
    serialized_spans = [
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    ]
    assert [row[f"n_{kind}"] for kind in kinds] == [
        sum(span[0] == kind for span in spans) for kind in kinds
    ]
    assert (
        row.base_sha256
        == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
    )
    expected = set(serialized_spans)
    assert [
        span for span in row.spans.split(",") if span in expected
    ] == serialized_spans


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
