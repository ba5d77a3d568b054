"""Gaussian naive Bayes, scored with column expressions.

MLlib's implementation returns only vectors of probabilities and log probabilities. This one also
exposes each feature's contribution to the log odds, which is used to explain a score.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxscreen.functions.keys import quoted
from rxscreen.functions.numeric import double_sql, sigmoid
from rxscreen.models.scaling import TrainingExamples, Moments
from rxscreen.runtime import create_local_df
from rxscreen.sources.files import read_json, write_json

VARIANCE_SMOOTHING = 1e-9
PARAMETER_SCHEMA = (
    "is_fraud int, feature string, n long, prior double, mean double, variance double"
)


@dataclass(frozen=True)
class GaussianNaiveBayes:
    """A fitted model with one normal distribution per feature and class."""

    negative: Mapping[str, Moments]
    positive: Mapping[str, Moments]

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``log_odds``, the probability ``score`` and ``prediction`` to standardized rows."""
        n_negative, n_positive = self._class_sizes()
        terms = [
            double_sql(math.log(n_positive / n_negative)),
            *map(self._evidence, self.positive),
        ]
        log_odds = F.col("log_odds")
        return df.withColumn("log_odds", F.expr(" + ".join(terms))).withColumns(
            {"score": sigmoid(log_odds), "prediction": (log_odds > 0).cast("int")}
        )

    def top_feature(self) -> Column:
        """Return the name of the feature adding most to the log odds, breaking ties by name."""
        names = sorted(self.positive)
        contributions = F.expr(f"array({', '.join(map(self._evidence, names))})")
        max_position = F.array_position(contributions, F.array_max(contributions)).cast(
            "int"
        )
        return F.element_at(F.lit(names), max_position)

    def explain(self, providers_df: DataFrame) -> DataFrame:
        """Return ``z_score`` and ``log_odds_part`` per standardized provider and ``feature``."""
        contributions = (
            F.struct(
                F.lit(name).alias("feature"),
                F.col(name).alias("z_score"),
                F.expr(self._evidence(name)).alias("log_odds_part"),
            )
            for name in self.positive
        )
        return providers_df.select("npi", F.inline(F.array(*contributions)))

    def parameters(self, spark: SparkSession) -> DataFrame:
        """Return one row of parameters per class and feature, including class size and prior."""
        n_rows = sum(self._class_sizes())
        rows = [
            (label, name, n, n / n_rows, mean, variance)
            for label, distributions in enumerate((self.negative, self.positive))
            for name, (n, mean, variance) in distributions.items()
        ]
        return create_local_df(spark, rows, PARAMETER_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        write_json(spark, f"{path}/distributions.json", [self.negative, self.positive])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> GaussianNaiveBayes:
        """Load a model written by :meth:`save`."""
        class_stats = read_json(spark, f"{path}/distributions.json")
        return cls(
            *({name: Moments(*stats[name]) for name in stats} for stats in class_stats)
        )

    def _class_sizes(self) -> tuple[int, int]:
        name = next(iter(self.positive))
        return self.negative[name].n, self.positive[name].n

    def _evidence(self, name: str) -> str:
        """Build the SQL for a feature's log-likelihood ratio, positive class over negative."""

        def log_density_sql(moments: Moments) -> str:
            delta = f"({quoted(name)} - {double_sql(moments.mean)})"
            log_normalizer = double_sql(-0.5 * math.log(2 * math.pi * moments.variance))
            return f"({log_normalizer} - {delta} * {delta} * {double_sql(0.5 / moments.variance)})"

        return f"({log_density_sql(self.positive[name])} - {log_density_sql(self.negative[name])})"


def fit_gaussian_nb(examples: TrainingExamples) -> GaussianNaiveBayes:
    """Fit an unweighted model from the precomputed class moments, without scanning any rows."""
    examples.require_both_classes()

    def smooth_variances(label: int) -> dict[str, Moments]:
        return {
            name: moments._replace(variance=moments.variance + VARIANCE_SMOOTHING)
            for name, moments in examples.moments[label].items()
        }

    return GaussianNaiveBayes(smooth_variances(0), smooth_variances(1))
