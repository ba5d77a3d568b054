"""Descriptive reports on the distribution of fraud, drug cost and industry payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxscreen.columns import LABEL, PAYMENT_TOTAL
from rxscreen.functions.numeric import safe_divide
from rxscreen.operators.labels import label_providers
from rxscreen.operators.outliers import find_cost_outliers, compute_opioid_z_scores
from rxscreen.sources.layouts import BASE_YEAR_SOURCES, CLAIMS, PROVIDER_SUMMARY
from rxscreen.sources.tables import read_source, read_sources

# Cube level names, indexed by Spark's grouping_id for (specialty, state).
GROUPING_LEVELS = ("specialty_state", "specialty", "state", "all")
# Band 0 is unpaid and band 1 starts above 0; these are the dollar lower bounds of bands 2 to 4.
PAYMENT_BAND_STARTS = (100, 1_000, 10_000)


def fraud_rates_by_specialty_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate exclusion rates, drug cost and payments by specialty and state, with subtotals."""
    providers = label_providers(*read_sources(spark, data_dir, *BASE_YEAR_SOURCES))
    cost = F.col("total_drug_cost_sum")
    cube = providers.cube("specialty", "state").agg(
        F.get(F.lit(list(GROUPING_LEVELS)), F.grouping_id().cast("int")).alias(
            "grouping_level"
        ),
        *_exclusion_aggs(),
        F.sum(cost).alias("drug_cost"),
        F.sum(cost * F.col(LABEL)).alias("excluded_drug_cost"),
        F.avg(PAYMENT_TOTAL).alias("mean_payment"),
    )
    return cube.select("grouping_level", *cube.drop("grouping_level").columns)


def payment_band_prescribing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate drug cost and exclusion rates by specialty and industry payment band."""
    providers = label_providers(*read_sources(spark, data_dir, *BASE_YEAR_SOURCES))
    payment_total = F.col(PAYMENT_TOTAL)
    band_conditions = [
        payment_total > 0,
        *(payment_total >= start for start in PAYMENT_BAND_STARTS),
    ]
    band = sum(condition.cast("int") for condition in band_conditions)
    return providers.groupBy("specialty", band.alias("payment_band")).agg(
        *_exclusion_aggs(),
        F.avg("total_drug_cost_sum").alias("mean_drug_cost"),
        safe_divide(F.sum("total_drug_cost_sum"), F.sum("total_claim_count_sum")).alias(
            "cost_per_claim"
        ),
    )


def peer_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag claim lines whose cost per claim is far above the median for the same drug."""
    return find_cost_outliers(read_source(spark, data_dir, CLAIMS))


def opioid_share_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's opioid claim share z-score within its specialty and flag outliers."""
    layout = PROVIDER_SUMMARY.requiring("specialty_description")
    return compute_opioid_z_scores(read_source(spark, data_dir, layout))


def _exclusion_aggs() -> list[Column]:
    return [
        F.count("*").alias("n_providers"),
        F.sum(LABEL).alias("n_excluded"),
        F.avg(LABEL).alias("fraud_rate"),
    ]
