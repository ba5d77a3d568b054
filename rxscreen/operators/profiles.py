"""Claim measure statistics per provider, specialty or any other group.

Statistics are derived from *totals*, partial aggregates holding a line count and each measure's
sum, non-null count and maximum. Totals from separate batches merge exactly, which the
incremental and streaming jobs rely on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxscreen.columns import ATTRIBUTE_COLUMNS, COST, MEASURES
from rxscreen.functions.keys import all_not_null
from rxscreen.operators.joins import join_lookup

_MEASURE_TOTALS = tuple(
    f"{measure}_{suffix}" for measure in MEASURES for suffix in ("sum", "n", "max")
)


def line_total_aggs() -> list[Column]:
    """Return the aggregates that compute totals from claim lines.

    Costs are summed as decimals and counts as integer-valued doubles, so sums are independent
    of row order and an extreme count cannot cause an overflow.
    """
    agg_exprs = ["count(*) AS n_lines"]
    for measure in MEASURES:
        value_expr = measure if measure == COST else f"DOUBLE({measure})"
        agg_exprs += [
            f"sum({value_expr}) AS {measure}_sum",
            f"count({measure}) AS {measure}_n",
            f"max({measure}) AS {measure}_max",
        ]
    return [F.expr(expr) for expr in agg_exprs]


def merge_total_aggs() -> list[Column]:
    """Return the aggregates that merge rows of totals, preserving their data types."""
    agg_exprs = ["sum(n_lines) AS n_lines"]
    for measure in MEASURES:
        sum_type = "DECIMAL(28, 2)" if measure == COST else "DOUBLE"
        agg_exprs += [
            f"CAST(sum({measure}_sum) AS {sum_type}) AS {measure}_sum",
            f"sum({measure}_n) AS {measure}_n",
            f"max({measure}_max) AS {measure}_max",
        ]
    return [F.expr(expr) for expr in agg_exprs]


def totals_to_statistics(totals: DataFrame) -> DataFrame:
    """Replace each measure's totals with ``_sum``, ``_mean`` and ``_max`` as doubles.

    If a measure has no non-null values, its sum is 0 and its mean and maximum are null.
    """
    select_exprs = [name for name in totals.columns if name not in _MEASURE_TOTALS]
    for measure in MEASURES:
        # Divide in whole cents so that the mean of identical values exactly equals their maximum.
        select_exprs += [
            f"coalesce(DOUBLE({measure}_sum), 0D) AS {measure}_sum",
            f"try_divide(DOUBLE({measure}_sum * 100), {measure}_n) / 100 AS {measure}_mean",
            f"DOUBLE({measure}_max) AS {measure}_max",
        ]
    return totals.selectExpr(*select_exprs)


def compute_measure_stats(claims: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each measure's sum, mean and maximum per group, skipping null grouping keys."""
    totals = claims.filter(all_not_null(by)).groupBy(*by).agg(*line_total_aggs())
    return totals_to_statistics(totals).drop("n_lines")


def provider_stats(claims: DataFrame) -> DataFrame:
    """Compute each measure's sum, mean and maximum per provider."""
    return compute_measure_stats(claims, ["npi"])


def specialty_stats(claims: DataFrame) -> DataFrame:
    """Compute each measure's sum, mean and maximum over the claim lines of each specialty."""
    return compute_measure_stats(claims, ["specialty"])


def distinct_providers(
    claims: DataFrame,
    one_per_npi: bool = False,
    attributes: Sequence[str] = ATTRIBUTE_COLUMNS,
) -> DataFrame:
    """Return each provider's distinct attribute sets, or only the earliest if ``one_per_npi``."""
    if one_per_npi:
        return _aggregate_by_provider(
            _aggregate_by_identity(claims, [], attributes), [], attributes
        ).drop("line_no")
    return claims.filter("npi IS NOT NULL").select("npi", *attributes).distinct()


def join_provider_profile(stats: DataFrame, providers: DataFrame) -> DataFrame:
    """Left join the provider statistics onto ``providers`` by NPI."""
    return join_lookup(providers, stats, ["npi"], costly_facts=True)


def build_all_profiles(claims: DataFrame) -> DataFrame:
    """Build one row per provider and distinct attribute set, with the provider's statistics."""
    return join_provider_profile(provider_stats(claims), distinct_providers(claims))


def compute_provider_totals(claims: DataFrame) -> DataFrame:
    """Compute each provider's totals, with the ``line_no`` and attributes of its earliest line."""
    return merge_provider_totals(_aggregate_by_identity(claims, line_total_aggs()))


def merge_provider_totals(totals: DataFrame) -> DataFrame:
    """Merge rows from :func:`compute_provider_totals` that have the same NPI."""
    return _aggregate_by_provider(totals, merge_total_aggs())


def build_unique_profiles(claims: DataFrame) -> DataFrame:
    """Build one row per provider, with its statistics and the attributes of its earliest line."""
    return totals_to_statistics(compute_provider_totals(claims)).drop(
        "line_no", "n_lines"
    )


def _aggregate_by_identity(
    claims: DataFrame,
    aggregates: Sequence[Column],
    attributes: Sequence[str] = ATTRIBUTE_COLUMNS,
) -> DataFrame:
    """Hash-aggregate by NPI and attributes first, since ``min_by`` over strings needs a sort."""
    grouped = claims.filter("npi IS NOT NULL").groupBy("npi", *attributes)
    return grouped.agg(F.min("line_no").alias("line_no"), *aggregates)


def _aggregate_by_provider(
    df: DataFrame,
    aggregates: Sequence[Column],
    attributes: Sequence[str] = ATTRIBUTE_COLUMNS,
) -> DataFrame:
    earliest_line = F.expr(
        f"min_by(struct(line_no, {', '.join(attributes)}), line_no) AS earliest"
    )
    aggregated = (
        df.filter("npi IS NOT NULL").groupBy("npi").agg(earliest_line, *aggregates)
    )
    return aggregated.selectExpr("npi", "earliest.*", *aggregated.columns[2:])
