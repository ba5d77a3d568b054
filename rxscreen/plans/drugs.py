"""Drug-level feature selection against the fraud label, and the resulting drug features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxscreen.columns import LABEL, MEASURES
from rxscreen.models.feature_state import select_drug_measures, get_training_lines
from rxscreen.operators import drug_features, drug_selection
from rxscreen.operators.correlation import cell_correlations
from rxscreen.operators.labels import (
    label_claims,
    train_valid_split,
    filter_train_split,
    with_label,
)
from rxscreen.operators.prepare import unpivot_columns
from rxscreen.operators.profiles import distinct_providers
from rxscreen.operators.quantiles import QUARTILES, approx_quantiles, describe_features
from rxscreen.runtime import materialize, create_local_df
from rxscreen.sources.layouts import CLAIMS, EXCLUSIONS, NEW_CLAIMS
from rxscreen.sources.store import Store
from rxscreen.sources.tables import read_source, read_sources

# Theta sketches retain 2 ** 13 hashes: exact up to that count, about 1.1% relative error above it.
SKETCH_BITS = 13


def labelled_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the prescriber's fraud label and train/validation split to each claim line."""
    claims, exclusions = read_sources(spark, data_dir, CLAIMS, EXCLUSIONS)
    return train_valid_split(
        label_claims(drug_selection.project_drug_claims(claims), exclusions)
    )


def drug_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the drugs in the training claims, with their line counts per class."""
    train_lines = get_training_lines(*read_sources(spark, data_dir, CLAIMS, EXCLUSIONS))
    return drug_selection.drug_vocabulary(train_lines)


def drug_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a t-test of excluded versus non-excluded prescribers for each drug and measure."""
    train_lines = get_training_lines(*read_sources(spark, data_dir, CLAIMS, EXCLUSIONS))
    return drug_selection.drug_ttest(train_lines).drop("sum0", "sum1")


def significant_drug_measures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select and write the statistically significant (drug, measure) pairs to use as features."""
    selected_pairs = select_drug_measures(
        *read_sources(spark, data_dir, CLAIMS, EXCLUSIONS)
    )
    published = Store(spark, output_dir).publish("selected_pairs", selected_pairs)
    return published.select("drug_name", "measure", "feature", "higher_in_fraud")


def corrected_drug_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the selected pairs that remain significant after false discovery rate correction."""
    test_results = drug_selection.apply_fdr_correction(drug_ttest(spark, data_dir))
    selected_pairs = drug_selection.significant_drug_measures(test_results)
    return selected_pairs.select("drug_name", "measure", "p", "survives")


def drug_drilldown(
    spark: SparkSession, data_dir: str, drug: str | None = None
) -> DataFrame:
    """Return one drug's labelled claim lines; defaults to the selected drug with the most lines."""
    claims, exclusions = read_sources(spark, data_dir, CLAIMS, EXCLUSIONS)
    if drug is None:
        line_counts = claims.filter("npi IS NOT NULL").groupBy("drug_name").count()
        candidates = line_counts.join(
            select_drug_measures(claims, exclusions), "drug_name", "left_semi"
        )
        top_row = candidates.orderBy(F.desc("count"), "drug_name").first()
        drug = top_row.drug_name if top_row else None
    labelled_lines = label_claims(
        drug_selection.project_drug_claims(claims), exclusions
    )
    return drug_selection.filter_by_drug(labelled_lines, drug)


def first_claim_per_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate claims to the first line per provider and drug, and count the dropped lines."""
    claims = read_source(spark, data_dir, CLAIMS)
    return drug_features.first_claim_per_drug(claims, ["generic_name", *MEASURES])


def pivot_drug_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a wide table with one column per selected pair, and return it in long format."""
    claims, _, selected_pairs = _selection(spark, data_dir)
    providers = distinct_providers(claims, attributes=[])
    cells = drug_features.build_drug_cells(claims, selected_pairs)
    feature_names = drug_features.get_feature_names(selected_pairs)
    wide_df = drug_features.pivot_drug_features(providers, cells, feature_names)
    column_mapping = drug_features.get_wide_column_mapping(wide_df).items()
    published = Store(spark, output_dir).publish_all(
        drug_features=wide_df,
        drug_feature_names=create_local_df(
            spark, column_mapping, "column_name string, feature string"
        ),
    )
    return drug_features.wide_to_cells(published["drug_features"])


def describe_drug_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each selected drug feature."""
    claims, _, selected_pairs = _selection(spark, data_dir)
    cells = materialize(
        drug_features.build_drug_cells(claims, selected_pairs).drop("npi")
    )
    stats = selected_pairs.select("feature").join(
        describe_features(cells), "feature", "left"
    )
    return stats.fillna(0, ["n"])


def drug_row_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each provider's selected drug features into a sum, mean and variance."""
    claims, _, selected_pairs = _selection(spark, data_dir)
    cells = drug_features.build_drug_cells(claims, selected_pairs)
    return drug_features.join_drug_features(
        distinct_providers(claims, attributes=[]), cells
    )


def drug_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the sparse drug features with each other and the label on the training split."""
    claims, exclusions, selected_pairs = _selection(spark, data_dir)
    train_lines = filter_train_split(train_valid_split(claims))
    provider_labels = with_label(
        distinct_providers(train_lines, attributes=[]), exclusions
    )
    cells = drug_features.build_drug_cells(train_lines, selected_pairs).unionByName(
        unpivot_columns(provider_labels, ["npi"], [LABEL], "feature")
    )
    return cell_correlations(cells)


def approx_drug_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of each measure per drug in a single pass."""
    claims = read_source(spark, data_dir, CLAIMS).filter("drug_name IS NOT NULL")
    return approx_quantiles(claims, ["drug_name"], MEASURES, {**QUARTILES, "q99": 0.99})


def approx_drug_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct prescriber count per drug, for each year and both years combined.

    Theta sketches retain the smallest hashes, so row order and duplicates do not affect estimates.
    """
    base_df, new_df = (
        claims.select("drug_name", "npi", F.lit(is_new).alias("is_new")).dropna()
        for is_new, claims in zip(
            (False, True), read_sources(spark, data_dir, CLAIMS, NEW_CLAIMS)
        )
    )
    sketch_agg = F.theta_sketch_agg("npi", SKETCH_BITS).alias("sketch")
    yearly_sketches = (
        base_df.union(new_df).groupBy("drug_name", "is_new").agg(sketch_agg)
    )

    def estimate_distinct(sketch_expr: str) -> Column:
        return F.theta_sketch_estimate(
            F.theta_union_agg(F.expr(sketch_expr), SKETCH_BITS)
        )

    return yearly_sketches.groupBy("drug_name").agg(
        estimate_distinct("IF(is_new, NULL, sketch)").alias("prescribers_base"),
        estimate_distinct("IF(is_new, sketch, NULL)").alias("prescribers_new"),
        estimate_distinct("sketch").alias("prescribers_either"),
    )


def _selection(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the claims, the exclusions and the materialized (drug, measure) selection."""
    claims, exclusions = read_sources(spark, data_dir, CLAIMS, EXCLUSIONS)
    return claims, exclusions, materialize(select_drug_measures(claims, exclusions))
