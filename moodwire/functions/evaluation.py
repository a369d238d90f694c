"""Helpers that avoid repeated evaluation of expensive expressions."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how it is used downstream.

    With a plain ``withColumn``, the optimizer inlines the expression into every filter that
    references the column, so a parser would run once per predicate. Generators are never inlined.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def array_literal(values: Iterable[int | float | None], element_type: str) -> Column:
    """Build a numeric array literal that is evaluated once per query and sent to the JVM in one call.

    ``lit`` makes one JVM call per element, and ``from_json`` isn't constant-folded, so it would run per row.
    """
    string_values = [str(value) for value in values]
    items = F.split(F.lit(" ".join(string_values)), " ") if string_values else F.array()
    return items.try_cast(f"array<{element_type}>")
