"""Calibration of a model's log odds to probabilities that match the observed fraud rates."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxscreen.columns import LABEL
from rxscreen.functions.numeric import double_sql
from rxscreen.runtime import create_local_df
from rxscreen.sources.store import Table

# Round log odds to six decimals so that floating-point noise cannot break ties.
ROUNDED_LOG_ODDS = "round(log_odds, 6)"


@dataclass(frozen=True)
class Calibration:
    """An increasing step function, stored as (log odds lower bound, probability) pairs."""

    steps: Sequence[tuple[float, float]]

    @classmethod
    def fit(cls, scored: DataFrame) -> Calibration:
        """Fit an isotonic regression of the label on ``log_odds``. Expects held-out rows.

        Each task pools its own range of log odds first, so only the steps are collected.
        """
        training_df = scored.selectExpr(
            f"{ROUNDED_LOG_ODDS} AS features", f"DOUBLE({LABEL}) AS label"
        )
        model = IsotonicRegression().fit(training_df)
        points = zip(
            model.boundaries.toArray().tolist(), model.predictions.toArray().tolist()
        )
        return cls(
            [next(step) for _, step in groupby(points, key=lambda point: point[1])]
        )

    def apply(self, scored: DataFrame) -> DataFrame:
        """Add each row's calibrated ``probability``. The first and last steps are unbounded.

        Returns an empty DataFrame if there are no steps.
        """
        if len(self.steps) < 2:
            probability_array = F.lit(
                [probability for _, probability in self.steps]
            ).cast("array<double>")
            return scored.withColumn("probability", F.explode(probability_array))
        lower_bounds, probabilities = zip(*self.steps)
        splits = [-math.inf, *lower_bounds[1:], math.inf]
        bucketizer = Bucketizer(splits=splits, inputCol="_x", outputCol="_i")
        bucketed = bucketizer.transform(
            scored.selectExpr("*", f"{ROUNDED_LOG_ODDS} AS _x")
        )
        probabilities_sql = f"array({', '.join(map(double_sql, probabilities))})"
        return bucketed.withColumn(
            "probability", F.expr(f"{probabilities_sql}[INT(_i)]")
        ).drop("_x", "_i")

    def save(self, table: Table) -> None:
        """Publish the steps as a new version of the table."""
        schema = "from_log_odds double, probability double"
        table.replace(create_local_df(table.spark, self.steps, schema))

    @classmethod
    def load(cls, table: Table) -> Calibration:
        """Load the calibration from the latest version of the table."""
        return cls(sorted(map(tuple, table.read().collect())))
