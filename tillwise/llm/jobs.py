"""Job entry points that each apply one corpus operator to a folder of ``<table>.parquet``.

Audit jobs return counts and digests instead of full text, so runs are cheap to compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import (
    decontamination,
    line_dedup,
    near_dedup,
    quality,
    sharding,
    substring_dedup,
    tokenization,
)
from tillwise.llm.documents import text_or_empty
from tillwise.session import apply_runtime_defaults
from tillwise.sources.scratch import materialize


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return apply_runtime_defaults(spark).read.parquet(f"{folder}/{table}.parquet")


def contamination_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's contaminated word count and a summary of matched benchmark items."""
    contamination = decontamination.find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def shard_manifest(spark: SparkSession, folder: str, n_shards: int = 16) -> DataFrame:
    """Assign documents to shards balanced by byte size, with a checksum of each text.

    ``law`` is the balancing metric. ``grown_shard`` is null because adding a shard shifts every
    shard boundary.
    """
    entries = read_table(spark, folder, "documents").select(
        "doc_id",
        sharding.stored_size().alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    )
    assignments = sharding.assign_shards(
        materialize(entries), n_shards, size=F.col("size")
    )
    return assignments.withColumn("grown_shard", F.lit(None).cast("int"))


def substring_dedup_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words removed as duplicate spans per document, with a digest of the rest."""
    normalized_text = F.trim(F.regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return substring_dedup.remove_duplicate_spans(
        read_table(spark, folder, "documents")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return near_dedup.find_near_duplicates(read_table(spark, folder, "documents"))


def tokenized_documents(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Encode documents as SentencePiece ids with BPE dropout, verified by round-trip decoding."""
    vocabulary = tokenization.load_vocabulary(model_file)
    return tokenization.encode(read_table(spark, folder, "documents"), vocabulary)


def line_dedup_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the boilerplate lines dropped per document, with a digest of the remaining text."""
    return line_dedup.deduplicate_lines(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_lines",
        F.size("dropped").cast("bigint").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality metrics, filter decision and outlier signals."""
    return quality.assess_quality(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )
