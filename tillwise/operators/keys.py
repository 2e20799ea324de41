"""Infer candidate keys and foreign keys from CSV exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.csv_text import strip
from tillwise.operators.inference import scan_cells, table_headers
from tillwise.sources.scratch import materialize

_COLUMN_KEY = ["table_name", "position"]


def discover_keys(records: DataFrame) -> DataFrame:
    """Profile each column: exact counts, ``is_key`` and foreign key targets (``may_refer_to``).

    Values are compared as trimmed strings, and records are deduplicated. A key is unique and
    never blank. A column may reference any key in another table that contains all its non-blank
    values. Columns are reduced to distinct values before the join, so the fan-out per value is
    bounded by the number of columns, regardless of the value's frequency.
    """
    value_counts = materialize(
        scan_cells(records)
        .select("table_name", F.transform("cells", strip).alias("cells"))
        .distinct()
        .select("table_name", F.posexplode("cells").alias("position", "value"))
        .groupBy(*_COLUMN_KEY, "value")
        .count()
    )
    is_blank = F.col("value") == ""
    n_distinct = F.col("n_distinct")
    column_counts = value_counts.groupBy(_COLUMN_KEY).agg(
        F.sum("count").alias("n_records"),
        F.sum(F.when(is_blank, F.col("count"))).alias("n_blank"),
        F.count_if(~is_blank).alias("n_distinct"),
    )
    profiles = materialize(
        table_headers(records)
        .select(
            "table_name", F.posexplode("column_names").alias("position", "column_name")
        )
        .join(column_counts, _COLUMN_KEY, "left")
        .fillna(0)
        .withColumn("is_key", (n_distinct == F.col("n_records")) & (n_distinct > 0))
    )
    key = F.struct("table_name", "column_name").alias("key")
    key_values = value_counts.join(profiles.filter("is_key"), _COLUMN_KEY).select(
        "value", key
    )
    key_name = F.concat_ws(".", "key.table_name", "key.column_name")
    references = (
        value_counts.join(key_values, "value")
        .filter(F.col("table_name") != F.col("key.table_name"))
        .groupBy(*_COLUMN_KEY, "key")
        .agg(F.count("*").alias("n_distinct"))
        .groupBy(*_COLUMN_KEY, "n_distinct")
        .agg(F.sort_array(F.collect_list(key_name)).alias("may_refer_to"))
    )
    return profiles.join(references, [*_COLUMN_KEY, "n_distinct"], "left").select(
        *profiles.drop("position").columns,
        F.coalesce("may_refer_to", F.array()).alias("may_refer_to"),
    )
