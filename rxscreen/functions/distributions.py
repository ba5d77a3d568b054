"""Tail probabilities computed with the Commons Math library bundled with Spark."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# At or above this many degrees of freedom, df / (df + t^2) is too close to 1 for double precision,
# while the corrected normal approximation (Abramowitz and Stegun, 26.7.8) has an error below 1e-12.
NORMAL_APPROXIMATION_DF = 1_000_000


def _call_special_function(class_name: str, method: str, *arguments: Column) -> Column:
    java_class = F.lit(f"org.apache.commons.math3.special.{class_name}")
    double_args = (argument.cast("double") for argument in arguments)
    return F.try_reflect(java_class, F.lit(method), *double_args).cast("double")


def _incomplete_beta(x: Column, a: Column, b: Column) -> Column:
    return _call_special_function("Beta", "regularizedBeta", x, a, b)


def student_two_sided_p(t: Column, df: Column) -> Column:
    """Return the two-sided p-value of a Student's t statistic; null if ``t`` is null."""
    t_squared, half = t * t, F.lit(0.5)
    z = F.abs(t) * (1.0 - 0.25 / df) / F.sqrt(1.0 + t_squared / (2.0 * df))
    return (
        F.when(t.isNull(), None)
        .when(
            df >= NORMAL_APPROXIMATION_DF,
            _call_special_function("Erf", "erfc", z / math.sqrt(2)),
        )
        .when(
            t_squared < 1.0,
            1.0 - _incomplete_beta(t_squared / (df + t_squared), half, df / 2.0),
        )
        .otherwise(_incomplete_beta(df / (df + t_squared), df / 2.0, half))
    )
