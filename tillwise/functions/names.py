"""Product name validation and SQL identifier quoting."""

from pyspark.sql import Column


def is_valid_product_name(name: Column) -> Column:
    """Check that a product name ends with a model number. Return null for a null name."""
    # "$" would also match before a trailing newline.
    return name.rlike(r"[0-9]\z")


def quote_identifier(name: str) -> str:
    """Quote a Spark SQL identifier so reserved words and dots are treated literally."""
    return "`" + name.replace("`", "``") + "`"
