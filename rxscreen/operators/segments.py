"""Prepare provider summaries for clustering and profile the resulting clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxscreen.columns import CLUSTER_FEATURES, COST, LABEL
from rxscreen.functions.numeric import double_sql
from rxscreen.operators.evaluation import global_row_number
from rxscreen.operators.labels import with_label

# Counts from 1 to 10 are suppressed for patient privacy; this value is imputed for every null.
SUPPRESSED_VALUE = 7

SCALED_FEATURE_COLS = tuple(f"{feature}_axis" for feature in CLUSTER_FEATURES)
SCALED_COST_COL = SCALED_FEATURE_COLS[CLUSTER_FEATURES.index(COST)]


def filter_has_patient_count(summary: DataFrame) -> DataFrame:
    """Keep providers with a non-null patient count."""
    return summary.filter("bene_count IS NOT NULL")


def impute_suppressed(
    summary: DataFrame, fill_value: float = SUPPRESSED_VALUE
) -> DataFrame:
    """Add the imputed features as ``SCALED_FEATURE_COLS`` and the null count as ``n_filled``.

    The original feature columns keep their nulls.
    """
    imputed_exprs = (
        f"coalesce(DOUBLE({feature}), {double_sql(fill_value)}) AS {output_col}"
        for feature, output_col in zip(CLUSTER_FEATURES, SCALED_FEATURE_COLS)
    )
    null_count_expr = " + ".join(
        f"INT({feature} IS NULL)" for feature in CLUSTER_FEATURES
    )
    return summary.selectExpr("*", *imputed_exprs, f"{null_count_expr} AS n_filled")


def log_standardize(df: DataFrame) -> DataFrame:
    """Replace each x in ``SCALED_FEATURE_COLS`` with the z-score of ``log10(max(x, 0) + 1)``."""
    log_scaled = df.withColumns(
        {c: F.expr(f"log10(greatest({c}, 0D) + 1)") for c in SCALED_FEATURE_COLS}
    )
    stats = log_scaled.selectExpr(
        *(
            f"struct(avg({c}), IF(min({c}) = max({c}), 0D, stddev_pop({c})))"
            for c in SCALED_FEATURE_COLS
        )
    ).first()
    return log_scaled.withColumns(
        {
            c: (F.col(c) - mean) / stddev if stddev else F.lit(0.0)
            for c, (mean, stddev) in zip(SCALED_FEATURE_COLS, stats)
        }
    )


def profile_clusters(clustered: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Compute the fraud rate, cost, opioid share and top specialty per ``cluster`` of summary rows.

    Per-claim ratios include only providers with a non-null numerator and denominator.
    """
    claims_col = "total_claim_count"
    opioids_col = "opioid_claim_count"
    by_specialty = with_label(clustered, exclusions).groupBy(
        "cluster", F.col("specialty_description").alias("specialty")
    )
    totals = by_specialty.agg(
        F.count("*").alias("n"),
        F.sum(LABEL).alias("n_excluded"),
        F.sum(COST).alias("cost"),
        F.count(COST).alias("n_costs"),
        F.expr(f"sum({COST}) FILTER (WHERE {claims_col} IS NOT NULL) AS paired_cost"),
        F.expr(
            f"sum({claims_col}) FILTER (WHERE {COST} IS NOT NULL) AS claims_with_cost"
        ),
        F.expr(
            f"sum({opioids_col}) FILTER (WHERE {claims_col} IS NOT NULL) AS paired_opioids"
        ),
        F.expr(
            f"sum({claims_col}) FILTER (WHERE {opioids_col} IS NOT NULL) AS claims_with_opioids"
        ),
    )
    top_specialty_expr = (
        "min_by(specialty, struct(-n, specialty)) FILTER (WHERE specialty IS NOT NULL)"
    )
    profile = totals.groupBy("cluster").agg(
        F.expr("sum(n) AS n_providers"),
        F.expr("sum(n_excluded) AS n_excluded"),
        F.expr("sum(n_excluded) / sum(n) AS fraud_rate"),
        F.expr("try_divide(DOUBLE(sum(cost)), sum(n_costs)) AS mean_cost"),
        F.expr(
            "try_divide(DOUBLE(sum(paired_cost)), sum(claims_with_cost)) AS cost_per_claim"
        ),
        F.expr(
            "try_divide(sum(paired_opioids), sum(claims_with_opioids)) AS opioid_share"
        ),
        F.expr(f"{top_specialty_expr} AS top_specialty"),
    )
    return profile.withColumn(
        "is_riskiest", global_row_number(F.desc("fraud_rate"), "cluster") == 1
    )
