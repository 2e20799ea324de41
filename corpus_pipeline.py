"""Clean and tokenize a training corpus: ``spark-submit corpus_pipeline.py <tables> <target>``.

Quality filtering runs first so that low-quality documents do not affect downstream counts. Line
deduplication runs before near-deduplication so that boilerplate does not inflate document
similarity. Each stage's output is materialized as Parquet on shared storage for the next stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm import decontamination, line_dedup, near_dedup, quality, tokenization
from tillwise.llm.jobs import read_table
from tillwise.session import get_session, apply_runtime_defaults
from tillwise.sources.scratch import materialize, release


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    apply_runtime_defaults(spark)
    return quality.drop_low_quality(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    apply_runtime_defaults(spark)
    return line_dedup.drop_shared_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    apply_runtime_defaults(spark)
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return tokenization.encode(docs, tokenization.load_vocabulary())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the tokenized output."""
    source_df = docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_df = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if previous_df is not source_df:
            release(previous_df)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument(
        "tables", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="a new folder for the tokens")
    options = parser.parse_args()
    run(get_session(), options.tables).write.parquet(options.target)
