"""Rounding and formatting of doubles with C and Python semantics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Veltkamp splitting constant: splits a double into high and low parts of at most 26 bits each.
_SPLITTER = float(2**27 + 1)
# Every double of at least this magnitude is an integer.
_WHOLE_NUMBERS = float(2**52)


def round_exact(number: Column, places: int) -> Column:
    """Round a double's exact binary value to ``places`` decimals (at most ten), ties to even.

    ``round`` and ``bround`` use the shortest decimal representation instead. They treat 3/160
    as a tie, although that double is slightly below 0.01875 and should round to 0.0187.
    Scaling can only change the result when the product is exactly halfway between two integers.
    In that case the product's rounding error, which can be computed exactly, breaks the tie.
    """
    scale = float(10**places)
    scaled = number * scale
    split_product = number * _SPLITTER
    high = split_product - (split_product - number)
    error = (high * scale - scaled) + (number - high) * scale
    is_halfway = F.abs(scaled - F.rint(scaled)) == 0.5
    adjusted = F.when(
        is_halfway & (error != 0), scaled + F.signum(error) * 0.25
    ).otherwise(scaled)
    return F.when(F.abs(scaled) < _WHOLE_NUMBERS, F.rint(adjusted) / scale).otherwise(
        number
    )


def format_fixed(number: Column, places: int) -> Column:
    """Format a double with ``places`` decimals. A negative number that rounds to zero keeps its sign."""
    return F.format_string(f"%.{places}f", round_exact(number, places))
