"""Strict JSON decoding against a declared schema, and the matching encoders."""

import operator
import re
import uuid
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Keys of the envelope that wraps a value for parsing. They are randomized so that input can't forge the envelope.
_VALUES, _END = (f"{name}_{uuid.uuid4().hex[:16]}" for name in ("values", "end"))

# Numeric literals that Spark would reformat: those with a fraction or an exponent, and negative zero.
_REFORMATTED_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)|-0"


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse UTF-8 JSON into a struct of ``fields_ddl``; return null unless it is exactly one complete object.

    A number in a string field keeps its original formatting. Any other type mismatch nulls only
    that field. ``from_json`` alone returns the same all-null struct for ``{}`` and for malformed
    input, and ignores trailing text. The value is therefore wrapped in an envelope as the first
    element of an array, followed by a sentinel element and a sentinel key that the parser only
    reaches on success.
    """
    quoted_json = _quote_numbers(F.try_validate_utf8(text.cast("string")), fields_ddl)
    wrapped_json = F.concat(
        F.lit(f'{{"{_VALUES}":['),
        quoted_json,
        F.lit(f',{{"{_END}":true}}],"{_END}":true}}'),
    )
    parsed = F.from_json(
        wrapped_json,
        f"{_VALUES} array<struct<{fields_ddl}, {_END} boolean>>, {_END} boolean, flawed string",
        {**_STRICT, "columnNameOfCorruptRecord": "flawed"},
    )

    def unwrap_envelope(envelope: Column) -> Column:
        # Spark recovers from syntax errors in a field the same way as from type mismatches. To
        # distinguish them, reparse the few corrupt records without the typed fields.
        has_valid_syntax = F.from_json(envelope.flawed, f"{_END} boolean", _STRICT)[
            _END
        ]
        items = envelope[_VALUES]
        is_complete = envelope[_END] & (F.size(items) == 2) & F.get(items, 1)[_END]
        return F.when(
            is_complete & (envelope.flawed.isNull() | has_valid_syntax),
            items[0].dropFields(_END),
        )

    return F.transform(F.array(parsed), unwrap_envelope)[0]


def _quote_numbers(text: Column, fields_ddl: str) -> Column:
    """Quote numbers in string fields where Spark would reformat them. JSON validity is unaffected."""
    string_fields = sorted(set(re.findall(r"(\w+):? +string\b", fields_ddl)))
    if not string_fields:
        return text

    def quote_for_keys(key_patterns: list[str]) -> Column:
        return F.regexp_replace(
            text,
            rf'("(?:{"|".join(key_patterns)})"\s*+:\s*+)({_REFORMATTED_NUMBER})',
            '$1"$2"',
        )

    # Keys may contain Unicode escapes. The escape-aware pattern is much slower, so use it only when they are present.
    escape_checks = [
        text.contains(rf"\u00{high_nibble}")
        for high_nibble in sorted({ord(char) >> 4 for char in "".join(string_fields)})
    ]
    escape_patterns = [
        "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)
        for name in string_fields
    ]
    return F.when(
        reduce(operator.or_, escape_checks), quote_for_keys(escape_patterns)
    ).otherwise(quote_for_keys(string_fields))


def encode_object(*columns: Column | str, keep_nulls: bool) -> Column:
    """Serialize columns as a single-line JSON object, omitting null fields unless ``keep_nulls`` is set."""
    return F.to_json(
        F.struct(*columns), {"ignoreNullFields": str(not keep_nulls).lower()}
    )


def encode_value(value: Column) -> Column:
    """Serialize any value, including a scalar string or number, as ASCII-only JSON."""
    options = {"ignoreNullFields": "false", "writeNonAsciiCharacterAsCodePoint": "true"}
    return F.regexp_extract(F.to_json(F.array(value), options), r"(?s)^\[(.*)\]\z", 1)


def decode_value(text: Column, data_type: str) -> Column:
    """Deserialize a JSON value as ``data_type``. Inverse of :func:`encode_value`."""
    json_array = F.concat(F.lit("["), text, F.lit("]"))
    return F.get(F.from_json(json_array, f"array<{data_type}>", _STRICT), 0)
