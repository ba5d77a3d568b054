"""Provider features: log-scaled aggregates, spreads and the specialty encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxscreen.columns import LABEL, PAYMENT_TOTAL, SPREAD_FEATURES, AGGREGATE_COLUMNS
from rxscreen.functions.numeric import log10_plus_one, null_to_zero
from rxscreen.operators.joins import join_lookup
from rxscreen.operators.labels import filter_positive


def log_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column x with ``log10(x + 1)``, or with 0 where x is null or at most -1."""
    return df.withColumns(
        {name: null_to_zero(log10_plus_one(F.col(name))) for name in columns}
    )


def add_spread_features(df: DataFrame) -> DataFrame:
    """Add a spread feature per measure: the provider's maximum minus its mean."""
    return df.withColumns(
        {
            name: F.expr(f"{measure}_max - {measure}_mean")
            for name, measure in SPREAD_FEATURES.items()
        }
    )


def with_base_features(profiles: DataFrame) -> DataFrame:
    """Derive the 13 label-independent features from the claim aggregates and payment total."""
    return add_spread_features(log_scale(profiles, [*AGGREGATE_COLUMNS, PAYMENT_TOTAL]))


def specialty_fraud_counts(training_providers: DataFrame) -> DataFrame:
    """Compute ``spec_weight`` per specialty as the count (not the rate) of excluded providers."""
    positives = filter_positive(training_providers)
    return positives.groupBy("specialty").agg(F.count("*").alias("spec_weight"))


def join_specialty_weight(
    providers: DataFrame, specialty_counts: DataFrame
) -> DataFrame:
    """Add each provider's ``spec_weight`` as a double, defaulting to 0 for unseen specialties."""
    joined = join_lookup(providers, specialty_counts, ["specialty"], costly_facts=True)
    return joined.withColumn("spec_weight", null_to_zero("spec_weight").cast("double"))


def select_model_columns(
    df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    label_col: str = LABEL,
) -> DataFrame:
    """Select the categorical columns, the label and the numeric features, in that order."""
    return df.select(*categorical_cols, label_col, *numeric_cols)


def assemble_features(df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Assemble ``input_cols``, in order, into an MLlib ``features`` vector column."""
    return VectorAssembler(inputCols=list(input_cols), outputCol="features").transform(
        df
    )
