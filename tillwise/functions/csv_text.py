"""Column expressions for splitting CSV text into records and fields.

Spark's CSV parser discards information needed for strict validation: a record's actual field
count and whether an empty field was quoted. Raw fields are therefore split first, then unquoted.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD_THEN_COMMA = rf'((?:"{_QUOTED_TEXT}")?+[^,]*+),'
_CLOSED_FIELD_THEN_COMMA = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,'
_ENDS_INSIDE_QUOTES = rf'\A(?:{_CLOSED_FIELD_THEN_COMMA})*+"{_QUOTED_TEXT}\z'


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes spaces."""
    # Most values start and end with visible ASCII, and checking that is much cheaper than trimming.
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving enclosing quotes."""
    quote_aware = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_THEN_COMMA), 1
    )
    return F.when(record.contains('"'), quote_aware).otherwise(F.split(record, ","))


def unquote(field: Column) -> Column:
    """Remove a field's enclosing quotes and unescape doubled quotes inside them."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    content = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        field
    )


def parse_header(header: Column) -> Column:
    """Parse a header record into unquoted, trimmed column names."""
    return F.transform(split_fields(header), lambda field: strip(unquote(field)))


def pad_or_truncate(fields: Column, n_fields: Column) -> Column:
    """Return exactly ``n_fields`` fields, padding with empty strings or truncating as needed."""
    padded = F.slice(F.concat(fields, F.array_repeat(F.lit(""), n_fields)), 1, n_fields)
    return F.when(F.size(fields) == n_fields, fields).otherwise(padded)


def ends_inside_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Check whether a physical line ends inside a quoted field.

    Quoting can only begin at the start of a field, so an inch mark in unquoted text is literal.
    """
    text = F.concat(F.lit('"'), line) if starts_in_quotes else line
    return F.when(line.contains('"'), text.rlike(_ENDS_INSIDE_QUOTES)).otherwise(
        starts_in_quotes
    )
