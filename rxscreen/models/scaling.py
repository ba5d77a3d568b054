"""Feature standardization and the training examples shared by all classifiers."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxscreen.columns import LABEL
from rxscreen.functions.keys import quoted
from rxscreen.functions.numeric import double_sql
from rxscreen.operators.features import assemble_features

# Maximum number of tasks for a small training set, regardless of the available hardware.
SMALL_FIT_TASKS = 8


class MissingClassError(ValueError):
    """Raised when the training data lacks either the positive (fraud) or the negative class."""


class Moments(NamedTuple):
    """Count, mean and population variance of one feature."""

    n: int
    mean: float
    variance: float

    def merge(self, other: Moments) -> Moments:
        """Return the combined moments of both sets of rows."""
        n = self.n + other.n
        weight = other.n / n
        delta = other.mean - self.mean
        within_variance = (1 - weight) * self.variance + weight * other.variance
        return Moments(
            n,
            self.mean + weight * delta,
            within_variance + weight * (1 - weight) * delta**2,
        )


def compute_class_moments(
    df: DataFrame, features: Sequence[str]
) -> dict[int, dict[str, Moments]]:
    """Compute the moments of every feature for each class present, in one pass over ``df``.

    A constant feature gets its exact value as the mean and a variance of exactly 0.
    """
    values_sql = ", ".join(f"DOUBLE({quoted(name)})" for name in features)
    summary_df = (
        df.selectExpr(LABEL, f"posexplode(array({values_sql})) AS (index, value)")
        .groupBy(LABEL, "index")
        .agg(
            F.expr("count(*)"),
            F.expr("IF(min(value) = max(value), min(value), avg(value))"),
            F.expr("IF(min(value) = max(value), 0D, var_pop(value))"),
        )
    )
    moments: dict[int, dict[str, Moments]] = {}
    for label, index, *stats in sorted(summary_df.collect()):
        moments.setdefault(label, {})[features[index]] = Moments(*stats)
    return moments


@dataclass(frozen=True)
class Scaler:
    """The training mean and population standard deviation of each feature, in feature order."""

    means: Mapping[str, float]
    deviations: Mapping[str, float]

    @classmethod
    def from_moments(cls, moments: Mapping[str, Moments]) -> Scaler:
        """Build a scaler from per-feature moments. Constant features get a scale of 1."""
        return cls(
            {name: moment.mean for name, moment in moments.items()},
            {
                name: math.sqrt(moment.variance) or 1.0
                for name, moment in moments.items()
            },
        )

    def standardize(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its z-score."""

        def build_select_expr(name: str) -> str:
            if name not in self.means:
                return quoted(name)
            mean = double_sql(self.means[name])
            stddev = double_sql(self.deviations[name])
            return f"({quoted(name)} - {mean}) / {stddev} AS {quoted(name)}"

        return df.selectExpr(*map(build_select_expr, df.columns))

    def standardize_moments(self, name: str, moments: Moments) -> Moments:
        """Return the moments of a feature after standardization."""
        shift = self.means[name]
        scale = self.deviations[name]
        return Moments(
            moments.n, (moments.mean - shift) / scale, moments.variance / scale**2
        )


@dataclass(frozen=True)
class TrainingExamples:
    """Standardized training rows with a unique ``key``, their scaler and their class moments."""

    rows: DataFrame
    key: str
    features: tuple[str, ...]
    scaler: Scaler
    moments: Mapping[int, Mapping[str, Moments]]

    @classmethod
    def from_rows(
        cls, train_df: DataFrame, features: Sequence[str], key: str = "npi"
    ) -> TrainingExamples:
        """Fit a scaler on labelled rows and standardize them. Features must be non-null."""
        raw_moments = compute_class_moments(train_df, features)
        scaler = Scaler.from_moments(
            {
                f: reduce(
                    Moments.merge, (raw_moments[label][f] for label in raw_moments)
                )
                for f in features
                if raw_moments
            }
        )
        moments = {
            label: {
                name: scaler.standardize_moments(name, raw_moments[label][name])
                for name in features
            }
            for label in raw_moments
        }
        return cls(scaler.standardize(train_df), key, tuple(features), scaler, moments)

    def count(self, label: int | None = None) -> int:
        """Return the row count, overall or for one class."""
        classes = self.moments if label is None else self.moments.keys() & {label}
        return sum(
            self.moments[class_label][self.features[0]].n for class_label in classes
        )

    @property
    def has_both_classes(self) -> bool:
        """Whether both classes are present, as required to fit a classifier."""
        return len(self.moments) == 2

    def require_both_classes(self) -> None:
        """Raise :class:`MissingClassError` unless both classes are present."""
        if not self.has_both_classes:
            raise MissingClassError(
                f"Training needs both classes, but has {self.count(1)} positive and "
                f"{self.count(0)} negative rows."
            )

    def n_tasks(self, min_rows_per_task: int, max_rows_per_task: int) -> int:
        """Return an efficient task count for a learner that scans the rows hundreds of times."""
        self.require_both_classes()
        n_rows = self.count()
        return max(
            -(-n_rows // max_rows_per_task),
            min(SMALL_FIT_TASKS, n_rows // min_rows_per_task),
        )

    def placed(self, min_rows_per_task: int, max_rows_per_task: int) -> DataFrame:
        """Repartition the rows by key into :meth:`n_tasks` partitions, each sorted by key.

        Seeded sampling depends on the partitioning, so the partitioning is determined only by the
        row count and the keys.
        """
        n_tasks = self.n_tasks(min_rows_per_task, max_rows_per_task)
        return self.rows.repartition(n_tasks, self.key).sortWithinPartitions(self.key)

    def vectors(self, min_rows_per_task: int, max_rows_per_task: int) -> DataFrame:
        """Return the rows as the ``features`` and ``label`` columns that MLlib expects.

        Every fit recomputes the result, so it is coalesced to avoid a shuffle. Only in the
        single-task case are the rows sorted by key, which makes that task's sums reproducible.
        """
        row_limits = min_rows_per_task, max_rows_per_task
        n_tasks = self.n_tasks(*row_limits)
        partitioned_df = (
            self.rows.coalesce(n_tasks) if n_tasks > 1 else self.placed(*row_limits)
        )
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
        label = F.col(LABEL).cast("double").alias("label", metadata=label_metadata)
        return assemble_features(partitioned_df, self.features).select(
            "features", label
        )
