"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = (
    "document",
    "row",
    "spans",
    "dropped",
    "line",
    "size",
    "order",
    "kept",
    "node",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "É é x \x1c y\x85z",
    "\0 🙂\r\n\v\f",
    "w" * 5000,
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` rows.

    All rows share one language and source. Extra columns are added to expose name collisions.
    """
    docs = spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(2)
    metadata_cols = {
        "lang": F.lit("en"),
        "source": F.lit("web"),
        "n_chars": F.length("text").cast("long"),
    }
    return docs.withColumns(
        metadata_cols | {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


def generate_text(seed: object, n_words: int) -> str:
    """Generate a deterministic sequence of random words that is unique to the seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(n_words)
    )


# A benchmark item, and a line that is long enough to count as boilerplate.
ITEM = generate_text("item", 20)
FOOTER = generate_text("footer", 12)


def write_corpus(spark: SparkSession, output_dir: Path, rows: Iterable[tuple]) -> str:
    """Write the documents and a benchmark containing only ``ITEM``, and return the directory."""
    create_documents_df(spark, rows).write.parquet(f"{output_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame([(1, ITEM)], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


def replace_words(text: str, *positions: int, suffix: str = "x") -> str:
    """Return the text with ``suffix`` appended to the words at the given positions."""
    return " ".join(
        word + suffix * (i in positions) for i, word in enumerate(text.split())
    )


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def positions(spans: Iterable[tuple[int, int]]) -> list[int]:
    return [position for start, end in spans for position in range(start, end)]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
