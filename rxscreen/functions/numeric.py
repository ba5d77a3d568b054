"""Numeric expressions that safely handle zeros, negative values and nulls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that match to this many decimal places are treated as equal when ranking or thresholding.
COMPARISON_DECIMALS = 9


def log10_plus_one(value: Column) -> Column:
    """Return ``log10(value + 1)``, or null if the value is -1 or less."""
    return F.log10(value.cast("double") + 1.0)


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability, saturating at exactly 0 or 1 for extreme values."""
    return 1.0 / (1.0 + F.exp(-log_odds))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def to_dollars(amount: Column) -> Column:
    """Cast an exact monetary amount to a double for reporting, replacing null with 0."""
    return null_to_zero(amount).cast("double")


def round_for_comparison(name: str) -> Column:
    """Round a column so that floating-point noise cannot break ties.

    Works like ``round`` but avoids its slow conversion through decimal strings.
    """
    scale = 10.0**COMPARISON_DECIMALS
    return F.rint(F.col(name) * scale) / scale


def sample_variance(value: Column) -> Column:
    """Aggregate the sample variance: exactly 0 for constant values, null for fewer than two.

    Merging partial variances leaves a small rounding error even when all values are equal,
    which a later division would amplify.
    """
    return F.var_samp(value) * (F.min(value) != F.max(value)).cast("int")


def double_sql(number: float) -> str:
    """Format a finite number as a SQL double literal that round-trips exactly."""
    return f"({float(number)!r}D)"
