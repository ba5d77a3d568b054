"""Class-weighted logistic regression, fitted with MLlib and scored with column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PCA, VectorSlicer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxscreen.functions.keys import quoted
from rxscreen.functions.numeric import double_sql, sigmoid
from rxscreen.models.scaling import TrainingExamples
from rxscreen.runtime import map_in_parallel
from rxscreen.sources.files import read_json, write_json

# Fraud is rare, so by default one false negative costs as much as this many false positives.
POSITIVE_WEIGHT = 2000
# Inverse regularization strength (C). The default effectively disables the L2 penalty.
LOSS_FACTOR = 1e5

MAX_ITERATIONS = 1000
# Target minimum and maximum number of rows per training task.
ROWS_PER_TASK = (50_000, 1_000_000)
# Principal components with a lower explained variance ratio are floating-point noise.
MIN_VARIANCE_SHARE = 1e-12


class LogisticParams(NamedTuple):
    """Hyperparameters for the objective ``c * sum(weighted log loss) + sum(coefficient**2) / 2``."""

    c: float = LOSS_FACTOR
    positive_weight: float = POSITIVE_WEIGHT


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model with an intercept and one coefficient per standardized feature."""

    intercept: float
    coefficients: Mapping[str, float]

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``log_odds``, the probability ``score`` and ``prediction`` to standardized rows."""
        terms = [
            f"{double_sql(beta)} * {quoted(name)}"
            for name, beta in self.coefficients.items()
        ]
        log_odds_df = df.withColumn(
            "log_odds", F.expr(" + ".join([double_sql(self.intercept), *terms]))
        )
        return with_prediction(
            log_odds_df.withColumn("score", sigmoid(F.col("log_odds")))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        write_json(spark, f"{path}/coefficients.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        """Load a model written by :meth:`save`."""
        return cls(**read_json(spark, f"{path}/coefficients.json"))


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add a binary ``prediction`` column that is 1 where ``score`` exceeds 0.5."""
    return scored_df.withColumn("prediction", F.expr("INT(score > 0.5D)"))


def class_weight(positive_weight: float) -> Column:
    """Return the MLlib sample weight column: ``positive_weight`` for label 1, otherwise 1."""
    return F.when(F.col("label") == 1, float(positive_weight)).otherwise(1.0)


def fit_logistic(
    examples: TrainingExamples,
    c: float = LOSS_FACTOR,
    positive_weight: float = POSITIVE_WEIGHT,
) -> LogisticModel:
    """Fit a model for one set of hyperparameters. The intercept is not regularized."""
    params = LogisticParams(c, positive_weight)
    return fit_logistic_grid(examples, [params])[params]


def fit_balanced_logistic(examples: TrainingExamples) -> LogisticModel:
    """Fit a lightly regularized model with balanced class weights."""
    examples.require_both_classes()
    return fit_logistic(
        examples, c=1.0, positive_weight=examples.count(0) / examples.count(1)
    )


def fit_logistic_grid(
    examples: TrainingExamples, param_grid: Iterable[LogisticParams]
) -> dict[LogisticParams, LogisticModel]:
    """Fit one model per set of hyperparameters, in parallel on a shared input.

    The features are highly correlated, and each spread feature is the difference of two others,
    which slows convergence. The solver therefore runs on the principal components, and the
    coefficients are rotated back. The rotation affects neither the loss nor the penalty. The
    examples are already materialized and MLlib caches its input, so nothing is persisted here.
    """
    vectors_df = examples.vectors(*ROWS_PER_TASK)
    pca_model = PCA(
        k=len(examples.features), inputCol="features", outputCol="rotated"
    ).fit(vectors_df)
    n_components = max(
        1, int((pca_model.explainedVariance.toArray() > MIN_VARIANCE_SHARE).sum())
    )
    slicer = VectorSlicer(
        inputCol="rotated", outputCol="axes", indices=list(range(n_components))
    )
    train_df = slicer.transform(pca_model.transform(vectors_df)).select("axes", "label")
    components = pca_model.pc.toArray()[:, :n_components]

    def fit(params: LogisticParams) -> LogisticModel:
        # MLlib minimizes the weighted mean loss, so divide the penalty by the total weight.
        total_weight = examples.count(0) + params.positive_weight * examples.count(1)
        model = LogisticRegression(
            featuresCol="axes",
            weightCol="weight",
            regParam=1 / (params.c * total_weight),
            standardization=False,
            maxIter=MAX_ITERATIONS,
        ).fit(train_df.withColumn("weight", class_weight(params.positive_weight)))
        coefficients = (components @ model.coefficients.toArray()).tolist()
        return LogisticModel(
            model.intercept, dict(zip(examples.features, coefficients))
        )

    return map_in_parallel(vectors_df.sparkSession, fit, param_grid)
