"""Input contract and shared helpers for the corpus operators.

The input must have an integer ``doc_id`` and a string ``text``. Unless an operator says otherwise:

- Null text is treated as an empty string, and text is never truncated.
- A document is identified by its id and text. Duplicate rows count as one document and get the
  same result. Rows with a shared or null id are each evaluated on their own text.
- Other columns are never read, so their names cannot collide with an operator's internal columns.
- Empty input returns an empty result with the usual schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def document_key() -> Column:
    """Build the document join key. It is a struct, so it matches even when the id is null."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def document_sort_key() -> Column:
    """Build a sort key that orders by id, nulls last. Deduplication keeps the first document."""
    return F.coalesce("document.doc_id", F.lit(2**63 - 1))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return ``(document, text)`` for every row, replacing null text with an empty string."""
    return docs.select(document_key().alias("document"), text_or_empty().alias("text"))


def pack_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``(document, row)``, nesting input columns in a struct to avoid name collisions."""
    return docs.select(document_key().alias("document"), F.struct("*").alias("row"))


def join_results(texts: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join text rows to narrow per-document results on the ``document`` key.

    The results grow with the corpus, so they are never broadcast. A shuffle hash join avoids
    sorting the texts, which a sort-merge join would require.
    """
    return texts.join(results.hint("shuffle_hash"), "document", how)


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` to ``excluded_keys`` on ``document``, preserving all input columns."""
    return join_results(pack_keyed_rows(docs), excluded_keys, "left_anti").select(
        "row.*"
    )


def hash_sample(df: DataFrame, column: str, n: int) -> DataFrame:
    """Sample one row for each of the ``n`` lowest hashes of a column, adding the hash as ``order``.

    Only hashes are sorted. A plain limit would send ``n`` full rows from every task to one task.
    """
    hashed = df.withColumn("order", F.xxhash64(column))
    cutoff = (
        hashed.select("order")
        .distinct()
        .sort("order")
        .limit(n)
        .agg(F.max("order"))
        .scalar()
    )
    return hashed.filter(F.col("order") <= cutoff).dropDuplicates(["order"])


def replace_key_with_doc_id(results: DataFrame) -> DataFrame:
    """Replace the ``document`` key with ``doc_id`` as the first column."""
    return results.select("document.doc_id", "*").drop("document")
