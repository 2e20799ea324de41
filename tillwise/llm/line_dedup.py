"""Deduplicate lines shared by many documents, such as footers and licence notices.

Only 128-bit hashes and line positions are aggregated and joined. Each text is shuffled once, to
join it with the positions of its dropped lines.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.documents import (
    replace_key_with_doc_id,
    join_results,
    pack_keyed_rows,
    select_keyed_texts,
)
from tillwise.llm.expressions import WHITE_SPACE, let, empty_if_null
from tillwise.sources.scratch import materialize, release

MIN_CHARS = 40
MIN_DOCUMENTS = 5


def deduplicate_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_lines``, ``dropped`` line indices and remaining ``text``.

    Text is split on line feeds, so null or empty text is one empty line. Indices are zero-based.
    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A normalized line of at
    least ``min_chars`` characters that appears in ``min_documents`` or more documents is dropped
    from all but the one with the largest ``doc_id``, which keeps every occurrence. Null ids sort
    first and duplicate rows count once; see ``documents`` for other edge cases.
    """
    text, dropped = F.col("text"), F.col("dropped")
    n_newlines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    dropped_positions = _find_dropped_positions(docs, min_chars, min_documents)
    return replace_key_with_doc_id(
        join_results(select_keyed_texts(docs), dropped_positions, "left").select(
            "document",
            (n_newlines.cast("bigint") + 1).alias("n_lines"),
            empty_if_null(dropped).alias("dropped"),
            _remove_lines(text, dropped).alias("text"),
        )
    )


def drop_shared_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Remove the same lines as ``deduplicate_lines``, preserving all rows and columns of ``docs``.

    Rows with no dropped lines are unchanged, including those with null text. For other rows,
    ``n_chars`` is updated if the column exists. If every line is dropped, the text becomes empty.
    """
    dropped_positions = _find_dropped_positions(docs, min_chars, min_documents)
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").try_cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    return (
        join_results(pack_keyed_rows(docs), dropped_positions, "left")
        .withColumn("text", _remove_lines(F.col("row.text"), F.col("dropped")))
        .withColumn(
            "row", F.when(F.isnull("dropped"), F.col("row")).otherwise(updated_row)
        )
        .select("row.*")
    )


def _find_dropped_positions(
    docs: DataFrame, min_chars: int, min_documents: int
) -> DataFrame:
    """Return ``(document, dropped)`` for documents with at least one line to drop."""
    normalized_line = F.translate("line", ascii_uppercase, ascii_lowercase)
    lines = materialize(
        select_keyed_texts(docs)
        .select(
            "document", F.posexplode(F.split("text", "\n")).alias("position", "line")
        )
        .withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
        .filter(F.length(F.left("line", F.lit(min_chars))) >= min_chars)
        .select(
            "document", "position", F.unhex(F.md5(normalized_line)).alias("line_hash")
        )
    )
    shared_lines = materialize(
        lines.groupBy("line_hash")
        .agg(
            F.count_distinct("document").alias("n"),
            F.max("document.doc_id").alias("keeper"),
        )
        .filter(F.col("n") >= min_documents)
    )
    dropped_positions = materialize(
        lines.join(shared_lines, "line_hash")
        .filter(~F.col("document.doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("document")
        .agg(F.sort_array(F.collect_set("position")).alias("dropped"))
    )
    release(lines, shared_lines)
    return dropped_positions


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return F.when(positions.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )
