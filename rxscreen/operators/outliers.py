"""Peer-group outlier detection for claim lines and providers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxscreen.columns import COST, MEASURES
from rxscreen.functions.numeric import (
    round_for_comparison,
    safe_divide,
    sample_variance,
)
from rxscreen.operators.joins import join_lookup
from rxscreen.operators.prepare import unpivot_columns
from rxscreen.operators.quantiles import exact_quantiles


def find_cost_outliers(
    claims: DataFrame, min_peers: int = 10, max_ratio: float = 3.0
) -> DataFrame:
    """Return lines whose cost per claim exceeds ``max_ratio`` times the drug's exact median."""
    lines = claims.filter(
        f"drug_name IS NOT NULL AND {COST} > 0 AND total_claim_count > 0"
    ).select(
        "line_no",
        "npi",
        "drug_name",
        safe_divide(F.col(COST), F.col("total_claim_count")).alias("cost_per_claim"),
    )
    medians = exact_quantiles(
        lines, ["drug_name"], "cost_per_claim", {"peer_median": 0.5}
    )
    peer_stats = medians.withColumnRenamed("n", "n_peers").filter(
        F.col("n_peers") >= min_peers
    )
    cost_ratios = join_lookup(lines, peer_stats, ["drug_name"], "inner").withColumn(
        "cost_ratio", safe_divide(F.col("cost_per_claim"), F.col("peer_median"))
    )
    return cost_ratios.filter(round_for_comparison("cost_ratio") > max_ratio)


def compute_opioid_z_scores(summary: DataFrame, max_z_score: float = 3.0) -> DataFrame:
    """Compute the z-score of each provider's opioid claim share within its specialty."""
    opioid_shares = summary.filter(
        "specialty_description IS NOT NULL AND opioid_claim_count IS NOT NULL"
        " AND total_claim_count > 0"
    ).select(
        "npi",
        F.col("specialty_description").alias("specialty"),
        safe_divide(F.col("opioid_claim_count"), F.col("total_claim_count")).alias(
            "opioid_share"
        ),
    )
    peer_stats = opioid_shares.groupBy("specialty").agg(
        F.count("*").alias("n_peers"),
        F.avg("opioid_share").alias("peer_mean"),
        F.sqrt(sample_variance(F.col("opioid_share"))).alias("deviation"),
    )
    return (
        join_lookup(opioid_shares, peer_stats, ["specialty"], "inner")
        .withColumn(
            "z_score", F.expr("try_divide(opioid_share - peer_mean, deviation)")
        )
        .withColumn(
            "is_outlier",
            F.coalesce(round_for_comparison("z_score") > max_z_score, F.lit(False)),
        )
        .drop("deviation")
    )


def find_lines_above_excluded_mean(
    lines: DataFrame, selected_pairs: DataFrame
) -> DataFrame:
    """Return each line measure that exceeds the excluded providers' mean for the same drug.

    Only selected (drug, measure) pairs that are higher for excluded providers are considered.
    The comparison uses the exact sum and count, so a value equal to the mean is never flagged.
    """
    elevated_pairs = selected_pairs.filter("higher_in_fraud").select(
        "drug_name", "measure", "n1", "sum1", "mean0", "mean1"
    )
    measure_values = unpivot_columns(
        lines, ["line_no", "npi", "drug_name"], MEASURES, "measure", "decimal(21,2)"
    )
    joined = join_lookup(
        measure_values, elevated_pairs, ["drug_name", "measure"], "inner"
    )
    return joined.filter("value * n1 > sum1").selectExpr(
        "line_no",
        "npi",
        "drug_name",
        "measure",
        "DOUBLE(value) AS value",
        "mean0 AS other_mean",
        "mean1 AS excluded_mean",
    )
