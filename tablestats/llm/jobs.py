"""Jobs that run each corpus operator on its full input table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    crc32,
    lit,
    md5,
    octet_length,
    sha2,
    size,
    sort_array,
)

from tablestats.llm import secrets
from tablestats.llm.chat.formatting import format_chats
from tablestats.llm.decontamination.leaks import find_leaks
from tablestats.llm.expressions import null_to_empty
from tablestats.llm.language import fit_language_model, identify_languages
from tablestats.llm.licenses.index import find_licenses
from tablestats.llm.near_duplicates.classes import near_duplicate_classes
from tablestats.llm.pii import detector
from tablestats.llm.quality import BASE_RULES, evaluate_quality
from tablestats.llm.sharding.shards import assign_shards
from tablestats.llm.spans import span_report
from tablestats.llm.tables import read_corpus_table
from tablestats.llm.tokenization.codec import encode_texts
from tablestats.llm.tokenization.vocabulary import read_vocabulary


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document, with counts and a checksum of the matches from the fixed rules."""
    with_pii = detector.find_pii(_read_documents(spark, data_dir))
    return with_pii.select("doc_id", *span_report(col("pii"), detector.BASE_KINDS))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality metrics and failed rules per document. `base_failed` flags overly short or repetitive texts."""
    evaluated = _read_documents(spark, data_dir).select(
        "doc_id", evaluate_quality("text").alias("verdict")
    )
    counts = col("verdict.counts")
    failed_rules = col("verdict.failed_rules")
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id",
        *(counts[name].alias(name) for name in metric_names),
        arrays_overlap(failed_rules, lit([rule.name for rule in BASE_RULES])).alias(
            "base_failed"
        ),
        (size(failed_rules) == 0).alias("kept"),
        array_join(failed_rules, ",").alias("failed_rules"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents. The smallest id in each cluster is its `component_id` and is marked `kept`."""
    clusters = near_duplicate_classes(_read_documents(spark, data_dir))
    return clusters.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the ids are `held_out` from training to measure accuracy.

    Documents with a null id are excluded from both the training set and the holdout set.
    """
    docs = _read_documents(spark, data_dir)
    fold = crc32(col("doc_id").cast("string")) % 4
    model = fit_language_model(docs.where(fold != 2))
    return identify_languages(
        docs.withColumn("held_out", fold.eqNullSafe(2)),
        model,
        keep=["doc_id", "held_out"],
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the roles in each conversation and render it as ChatML, along with the assistant spans."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, allowing edits to at most a quarter of an item's words."""
    return find_leaks(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels, the positions of license family names, and the best match `score`."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    license_matches = col("licenses.matches")
    base_matches = F.filter(license_matches, lambda match: match["base"])
    return find_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "licenses.n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(license_matches).alias("labels"),
        coalesce(array_max(license_matches["score"]), lit(0.0)).alias("score"),
    )


def shard_manifest(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and a slot, balancing shards by byte size and co-locating identical texts.

    A document's size is its text length in bytes plus one terminator byte. `law` names the balancing metric. Adding
    a shard would require repacking, so `grown_shard` is always null.
    """
    text = null_to_empty("text")
    doc_sizes = _read_documents(spark, data_dir).select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("bytes").alias("law"),
        md5(text).alias("digest"),
    )
    assignments = assign_shards(doc_sizes, "size", "digest", "doc_id", shards)
    return assignments.drop("digest").withColumn("grown_shard", lit(None).cast("int"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document, with counts and a checksum of the matches from the fixed patterns."""
    with_secrets = secrets.find_secrets(
        _read_documents(spark, data_dir), keep=["doc_id"]
    )
    return with_secrets.select(
        "doc_id", *span_report(col("secrets"), secrets.BASE_KINDS)
    )


def token_digests() -> list[Column]:
    """Return columns summarizing an `encode_texts` round trip: token count and checksums of ids and decoded text."""
    token_count = size("ids").cast("long").alias("n_tokens")
    return [
        token_count,
        col("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def token_report(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document with a SentencePiece model, decode it again, and report the token count and checksums."""
    encoded = encode_texts(
        _read_documents(spark, data_dir),
        read_vocabulary(model_file),
        round_trip=True,
        keep=["doc_id"],
    )
    return encoded.select("doc_id", *token_digests())
