"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, places: int) -> Column:
    """Scale by ``10**places``, round half to even, scale back.

    This is how spreadsheet-style tools round to ``places`` decimals.  It is
    not ``bround``: ``bround`` rounds the decimal representation, so 1.015
    goes to 1.02 there, while scaling first gives 1.01 because 1.015 * 100 is
    just below 101.5 in binary floating point.
    """
    factor = float(10 ** places)
    return F.rint(col * F.lit(factor)) / F.lit(factor)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``; 0 when the denominator is 0, null when it is null."""
    return F.when(denominator == 0, F.lit(0.0)).otherwise(F.try_divide(numerator, denominator))


def convert_and_round(col: Column, factor: float, places: int | None) -> Column:
    """Unit conversion by ``factor`` followed by optional half-even rounding."""
    scaled = col * F.lit(float(factor))
    return scaled if places is None else round_half_even(scaled, places)
