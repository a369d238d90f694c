"""Parsing of CSV lines with a variable number of fields.

``from_csv`` requires a fixed field count and can't distinguish an empty field from a missing one.
Both limitations affect the comment exports, where unquoted commas shift the label to the right.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
# An optional quoted section (to the end of the input if unterminated), then anything up to the next comma.
_FIELD = rf',((?:"{_QUOTED_CONTENT}"?)?[^,]*+)'
_QUOTED_FIELD = rf'(?s)^"({_QUOTED_CONTENT})"?(.*)'

_CLOSED_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+'
_ENDS_IN_QUOTES = rf'^(?:{_CLOSED_FIELD},)*+"{_QUOTED_CONTENT}\z'


def without_line_end(line: Column) -> Column:
    """Strip trailing carriage returns, preserving any elsewhere in the line."""
    return F.when(line.endswith("\r"), F.rtrim(line, F.lit("\r"))).otherwise(line)


def split_raw_fields(line: Column) -> Column:
    """Split a record on unquoted commas, preserving each field's quotes."""
    return (
        F.when(line == "", F.array().cast("array<string>"))
        .when(~line.contains('"'), F.split(line, ","))
        .otherwise(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1))
    )


def unquote(field: Column) -> Column:
    """Strip a raw field's enclosing quotes and unescape the doubled quotes between them."""
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_FIELD, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)


def quote(value: Column) -> Column:
    """Quote and escape a value if it contains a comma or a quote. Inverse of :func:`unquote`."""
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.contains(",") | value.contains('"'), quoted).otherwise(value)


def split_fields(line: Column) -> Column:
    """Split a record into unquoted field values. An empty line yields an empty array."""
    return F.transform(split_raw_fields(line), unquote)


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Return whether the line ends inside an unterminated quoted field."""
    text = F.concat(F.lit('"'), line) if starts_in_quotes else line
    return F.when(line.contains('"'), text.rlike(_ENDS_IN_QUOTES)).otherwise(
        starts_in_quotes
    )
