"""Pipeline from raw documents to token ids: filter, deduplicate, decontaminate, mask PII and tokenize.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve their input columns, including any extra ones. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tablestats.llm.decontamination.leaks import drop_contaminated
from tablestats.llm.jobs import token_digests
from tablestats.llm.near_duplicates.classes import drop_near_duplicates
from tablestats.llm.pii.detector import mask_pii
from tablestats.llm.quality import drop_low_quality
from tablestats.llm.tables import read_corpus_table
from tablestats.llm.tokenization.codec import encode_texts
from tablestats.llm.tokenization.vocabulary import read_vocabulary
from tablestats.session import unique_name
from tablestats.sources.store import Store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows get the same outcome."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words never match."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains an exact or fuzzy match of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update `n_chars`. No rows are dropped, and null texts stay null."""
    original_length_col = unique_name("length")
    masked_df = mask_pii(docs.withColumn(original_length_col, length("text")))
    if "n_chars" in docs.columns:
        length_changed = length("text") != col(original_length_col)
        masked_df = masked_df.withColumn(
            "n_chars", when(length_changed, length("text")).otherwise(col("n_chars"))
        )
    return masked_df.drop(original_length_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece `ids`, with checksums of the ids and decoded text. Null text counts as empty."""
    encoded_df = encode_texts(docs, read_vocabulary(), round_trip=True, keep=["doc_id"])
    return encoded_df.select("doc_id", *token_digests(), "ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each result to Parquet under the stage name and reading it back.

    `output` is the `Store` directory. It defaults to a new directory under the session's shared directory.
    """
    store = Store(spark, output)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store.replace(name, stage(spark, docs, sf_dir))
    return docs
