"""Feature selection: find drugs that excluded providers prescribe differently from other providers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxscreen.columns import COST, LABEL, MEASURES
from rxscreen.functions.distributions import student_two_sided_p
from rxscreen.functions.numeric import sample_variance
from rxscreen.operators.ordering import add_row_numbers
from rxscreen.runtime import materialize

MIN_CLASS_SIZE = 3
SIGNIFICANCE_LEVEL = 0.05


def project_drug_claims(claims: DataFrame) -> DataFrame:
    """Select the identifier, drug, specialty and measure columns of each claim line."""
    return claims.select("line_no", "npi", "drug_name", "specialty", *MEASURES)


def feature_name_expr() -> Column:
    """Build the ``feature`` name column from ``drug_name`` and ``measure``."""
    return F.expr("concat(drug_name, '_', measure) AS feature")


def count_lines_by_drug_class(lines: DataFrame) -> DataFrame:
    """Count labelled lines as ``n`` for each observed combination of drug and class."""
    lines_with_drug = lines.filter("drug_name IS NOT NULL")
    return lines_with_drug.groupBy("drug_name", LABEL).agg(F.count("*").alias("n"))


def drug_vocabulary(lines: DataFrame) -> DataFrame:
    """Return each drug's line count per class (``n0``, ``n1``) and an ``in_both_classes`` flag."""
    count_aggs = (
        F.count_if(F.col(LABEL) == label).alias(f"n{label}") for label in (0, 1)
    )
    drug_counts = (
        lines.filter("drug_name IS NOT NULL").groupBy("drug_name").agg(*count_aggs)
    )
    return drug_counts.withColumn("in_both_classes", F.expr("n0 > 0 AND n1 > 0"))


def drugs_in_both_classes(lines: DataFrame) -> DataFrame:
    """Return the drugs prescribed by both excluded and non-excluded providers."""
    return drug_vocabulary(lines).filter("in_both_classes").select("drug_name")


def filter_by_drug(lines: DataFrame, drug: str) -> DataFrame:
    """Return the lines from both classes whose ``drug_name`` exactly matches ``drug``."""
    return lines.filter(F.col("drug_name") == drug)


def drug_ttest(
    lines: DataFrame,
    measures: Sequence[str] = MEASURES,
    min_class_size: int = MIN_CLASS_SIZE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Run Student's pooled two-sample t-test (class 0 minus class 1) per drug and measure.

    A pair is tested only if each class has at least ``min_class_size`` values. Each result row
    holds the per-class counts, exact sums and means, plus ``df``, ``t`` and the two-sided ``p``.
    If both classes have zero variance, ``t`` is null, and ``p`` is 0 when the means differ and
    null when they are equal.

    All tests for all ``by`` groups come from one aggregation with a map-side combine, so a very
    frequent drug does not skew the shuffle.
    """
    if min_class_size < 2:
        raise ValueError("A class needs at least two values to have a variance.")
    group_keys = [*by, "drug_name", "measure"]
    pivot_aggs = [
        F.expr(f"max({moment}) FILTER (WHERE {LABEL} = {label}) AS {moment}{label}")
        for moment in ("n", "sum", "variance")
        for label in (0, 1)
    ]
    class_stats = (
        _compute_class_moments(lines, measures, by)
        .groupBy(*group_keys)
        .agg(*pivot_aggs)
    )
    test_inputs = class_stats.filter(
        f"n0 >= {min_class_size} AND n1 >= {min_class_size}"
    ).selectExpr(
        "*",
        "DOUBLE(sum0) / n0 AS mean0",
        "DOUBLE(sum1) / n1 AS mean1",
        "n0 + n1 - 2 AS df",
        # Divide in whole cents so that equal means give a difference of exactly zero.
        "(DOUBLE(sum0 * 100) / n0 - DOUBLE(sum1 * 100) / n1) / 100 AS difference",
        "((n0 - 1) * variance0 + (n1 - 1) * variance1) / (n0 + n1 - 2) AS pooled_variance",
    )
    t_statistic = F.expr(
        "try_divide(difference, sqrt(pooled_variance * (1D / n0 + 1D / n1)))"
    )
    p_value = F.coalesce(
        student_two_sided_p(F.col("t"), F.col("df")),
        F.expr("CASE WHEN pooled_variance = 0 AND difference != 0 THEN 0D END"),
    )
    return test_inputs.withColumn("t", t_statistic).select(
        *group_keys,
        "n0",
        "n1",
        "sum0",
        "sum1",
        "mean0",
        "mean1",
        "df",
        "t",
        p_value.alias("p"),
    )


def _compute_class_moments(
    lines: DataFrame, measures: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute ``n``, exact ``sum`` and sample ``variance`` per drug, class and measure."""

    def build_moments_struct(measure: str) -> Column:
        value = F.col(measure).cast("double")
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("n"),
            F.sum(measure if measure == COST else value)
            .cast("decimal(32,2)")
            .alias("sum"),
            sample_variance(value).alias("variance"),
        )

    group_keys = [*by, "drug_name", LABEL]
    grouped = lines.filter("drug_name IS NOT NULL").groupBy(*group_keys)
    aggregated = grouped.agg(
        F.array(*map(build_moments_struct, measures)).alias("moments")
    )
    return aggregated.select(*group_keys, F.inline("moments"))


def significant_drug_measures(
    tests: DataFrame, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Keep tests with uncorrected ``p <= alpha``, adding ``feature`` and ``higher_in_fraud``."""
    higher_in_fraud = F.expr("mean1 > mean0 AS higher_in_fraud")
    return tests.filter(F.col("p") <= alpha).select(
        "*", feature_name_expr(), higher_in_fraud
    )


def apply_fdr_correction(
    tests: DataFrame, fdr: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Add ``survives``, marking tests that stay significant after multiple-testing correction.

    Uses the Benjamini-Hochberg (1995) procedure to control the false discovery rate at ``fdr``.
    Tests with a null p-value are dropped.
    """
    ranked = add_row_numbers(
        materialize(tests.filter("p IS NOT NULL")), ["p", "drug_name", "measure"]
    )
    within_bound = ranked.filter(
        F.col("p") <= fdr * F.col("position") / F.col("n_rows")
    )
    [cutoff] = within_bound.agg(F.coalesce(F.max("p"), F.lit(-1.0))).first()
    return ranked.select(*tests.columns, (F.col("p") <= cutoff).alias("survives"))
