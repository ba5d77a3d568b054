"""Exact and approximate quantiles per group, for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxscreen.functions.numeric import double_sql, sample_variance
from rxscreen.operators.joins import join_lookup
from rxscreen.operators.ordering import add_running_totals
from rxscreen.operators.prepare import cast_columns

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# The sketch's rank error is at most 1 / SKETCH_ACCURACY of the group size.
SKETCH_ACCURACY = 2000
# Half-width of the bracket around a quantile, as a fraction of the group: 10x the sketch error.
BRACKET_MARGIN = 10 / SKETCH_ACCURACY
# In smaller groups a bracket might miss the values adjacent to a quantile, so all are ranked.
MIN_BRACKETED_GROUP = round(5 / BRACKET_MARGIN)


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's size ``n`` and one column per named quantile of ``value_col``.

    Quantile q is the value at zero-based position ``q * (n - 1)`` of the sorted group, with
    linear interpolation. Grouping keys and values must not be null.

    Spark's ``percentile`` collects a group's values in one task. To avoid that, a sketch first
    brackets each quantile, and only the distinct values inside the brackets are shuffled and
    ranked.
    """
    values = df.select(*by, F.col(value_col).cast("double").alias("value"))
    collapsed = _collapse_outside_brackets(values, by, sorted(quantiles.values()))
    value_counts = collapsed.groupBy(*by, "value").agg(F.count("*").alias("n"))
    cumulative_counts = add_running_totals(value_counts, ["value"], ["n"], by)

    def build_quantile_expr(q: float) -> str:
        position = f"{double_sql(q)} * (n_total - 1)"
        lower = f"min(value) FILTER (WHERE n_running > floor({position}))"
        upper = f"min(value) FILTER (WHERE n_running > ceil({position}))"
        return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"

    return cumulative_counts.groupBy(*by).agg(
        F.max("n_total").alias("n"),
        *(F.expr(build_quantile_expr(q)).alias(name) for name, q in quantiles.items()),
    )


def _collapse_outside_brackets(
    values: DataFrame, by: Sequence[str], quantiles: Sequence[float]
) -> DataFrame:
    """Clamp values outside all brackets to the next bracket edge, or to the last edge.

    Sort order and values inside a bracket are preserved, so the quantiles are unchanged while
    the number of distinct values drops sharply.
    """
    probabilities = [
        min(max(q + offset, 0.0), 1.0)
        for q in quantiles
        for offset in (-BRACKET_MARGIN, BRACKET_MARGIN)
    ]
    brackets = (
        values.groupBy(*by)
        .agg(
            F.count("*").alias("size"),
            F.percentile_approx("value", probabilities, SKETCH_ACCURACY).alias("edges"),
        )
        .filter(F.col("size") >= MIN_BRACKETED_GROUP)
        .drop("size")
    )
    value, edges = F.col("value"), F.col("edges")
    collapsed = F.when(edges.isNull(), value)
    for lower_idx in range(0, len(probabilities), 2):
        collapsed = collapsed.when(
            value <= edges[lower_idx + 1], F.greatest(value, edges[lower_idx])
        )
    collapsed = collapsed.otherwise(edges[len(probabilities) - 1])
    return join_lookup(values, brackets, by).select(*by, collapsed.alias("value"))


def approx_quantiles(
    df: DataFrame,
    by: Sequence[str],
    measures: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute approximate quantiles and exact ``n``, min and max per group and ``measure``.

    Measures with no non-null values in a group are omitted.
    """
    probabilities = list(quantiles.values())

    def summarize_measure(measure: str) -> Column:
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("n"),
            F.min(measure).alias("min"),
            F.percentile_approx(measure, probabilities, SKETCH_ACCURACY).alias(
                "sketched"
            ),
            F.max(measure).alias("max"),
        )

    typed_df = cast_columns(df, dict.fromkeys(measures, "double"))
    aggregated = typed_df.groupBy(*by).agg(
        F.array(*map(summarize_measure, measures)).alias("summaries")
    )
    summaries = aggregated.select(*by, F.inline("summaries")).filter("n > 0")
    quantile_cols = (
        F.col("sketched")[i].alias(name) for i, name in enumerate(quantiles)
    )
    return summaries.select(*by, "measure", "n", "min", *quantile_cols, "max")


def describe_features(feature_values: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per feature.

    ``feature_values`` is scanned three times, so materialize it first if it is expensive.
    """
    basic_stats = feature_values.groupBy("feature").agg(
        F.avg("value").alias("mean"),
        F.sqrt(sample_variance(F.col("value"))).alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    stats = basic_stats.join(
        exact_quantiles(feature_values, ["feature"], "value", QUARTILES), "feature"
    )
    return stats.select("feature", "n", "mean", "std", "min", *QUARTILES, "max")
