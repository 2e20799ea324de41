"""Helpers for Spark catalog tables, views and parameterized SQL queries."""

import re
from collections import Counter
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.functions.names import quote_identifier
from tillwise.sources.files import Location


def read_query(
    spark: SparkSession, sql: str, parameters: Mapping[str, object], **tables: DataFrame
) -> DataFrame:
    """Run SQL with ``:name`` markers bound to values, and ``{name}`` markers to DataFrames.

    Values are bound after parsing, which prevents SQL injection.
    """
    return spark.sql(sql, args=dict(parameters), **tables)


def create_temp_views(views: Mapping[str, DataFrame]) -> None:
    """Create or replace a session-scoped temporary view for each named DataFrame."""
    for name, df in views.items():
        df.createOrReplaceTempView(quote_identifier(name))


def create_parquet_view(
    database: str, view: str, data_location: Location, db_location: Location
) -> None:
    """Create or replace a permanent view over a Parquet folder.

    The database is created at ``db_location`` if it doesn't exist.
    """
    _create_database(database, db_location)
    data_location.spark.sql(
        f"CREATE OR REPLACE VIEW {_qualified_name(database, view)}"
        f" AS SELECT * FROM parquet.{quote_identifier(data_location.qualified())}"
    )


def encode_catalog_names(export_names: Collection[str]) -> dict[str, str]:
    """Map each export name to a valid catalog identifier using a reversible encoding.

    Each unsupported byte is escaped as two underscores and its hex code, so ``stock-levels``
    becomes ``stock__2dlevels``. Underscores that could be mistaken for an escape prefix are also
    escaped, as are uppercase letters in names that differ only by case.
    """
    name_counts = Counter(name.lower() for name in export_names)

    def escape_name(name: str) -> str:
        safe_chars = "a-z0-9" if name_counts[name.lower()] > 1 else "A-Za-z0-9"
        return re.sub(
            rf"[^{safe_chars}_]|_(?=[^{safe_chars}])",
            lambda match: "".join(f"__{byte:02x}" for byte in match[0].encode()),
            name,
        )

    return {name: escape_name(name) for name in export_names}


def generate_schema_ddl(schemas: Mapping[str, StructType]) -> str:
    """Generate idempotent Spark SQL DDL that drops and recreates every table."""
    statements = []
    for name, encoded_name in sorted(encode_catalog_names(schemas).items()):
        table = quote_identifier(encoded_name)
        columns = ",\n".join(
            f"  {quote_identifier(field.name)} {field.dataType.simpleString()}"
            for field in schemas[name]
        )
        statements.append(f"DROP TABLE IF EXISTS {table}")
        statements.append(f"CREATE TABLE {table} (\n{columns}\n) USING parquet")
    return "".join(f"{statement};\n\n" for statement in statements)


def create_tables(
    spark: SparkSession, schemas: Mapping[str, StructType], database: str, folder: str
) -> dict[str, DataFrame]:
    """Create or replace an empty table in ``database`` for each schema, and return the tables.

    The tables are external and each gets a new subfolder, so existing data files are preserved.
    """
    root = Location(spark, folder)
    _create_database(database, root)
    tables = {}
    for name, encoded_name in encode_catalog_names(schemas).items():
        table = _qualified_name(database, encoded_name)
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        path = root.new_folder().qualified()
        tables[name] = spark.catalog.createTable(table, path, "parquet", schemas[name])
    return tables


def _qualified_name(database: str, name: str) -> str:
    return f"{quote_identifier(database)}.{quote_identifier(name)}"


def _create_database(database: str, location: Location) -> None:
    path = location.qualified().replace("\\", "\\\\").replace("'", "\\'")
    location.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION '{path}'"
    )
