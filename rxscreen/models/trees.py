"""Random forest and gradient-boosted tree classifiers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxscreen.functions.keys import quoted
from rxscreen.models.logistic import POSITIVE_WEIGHT, with_prediction
from rxscreen.models.scaling import TrainingExamples
from rxscreen.models.tree_growth import grow_boosted_trees, grow_forest
from rxscreen.models.tree_nodes import Trees
from rxscreen.runtime import create_local_df, task_count
from rxscreen.sources.files import read_bytes, read_json, write_bytes, write_json

SEED = 42
# Approximate rows per scoring batch. Large batches amortize the fixed per-node overhead.
SCORED_ROWS = 1 << 17
IMPORTANCE_SCHEMA = "feature string, importance_percent double, importance_rank int"


@dataclass(frozen=True)
class TreeEnsemble:
    """A fitted tree ensemble and its ordered feature names."""

    model: Trees
    features: tuple[str, ...]

    # True if leaf values are probabilities to average, False if they sum to half the log odds.
    averages: ClassVar[bool]

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score`` (a probability) and ``prediction`` to standardized provider features.

        Spark sizes partitions by bytes, but traversing hundreds of trees costs far more per row
        than a shuffle does. The rows are therefore repartitioned across all cores first, with at
        most two partitions per core to keep the batches large.
        """
        model, averages = self.model, self.averages

        def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for first_batch in batches:
                chunks, n_rows = [first_batch], len(first_batch)
                while (
                    n_rows < SCORED_ROWS and (batch := next(batches, None)) is not None
                ):
                    chunks.append(batch)
                    n_rows += len(batch)
                leaf_sum = model.total(pa.chunked_array(chunks).flatten())
                n_trees = len(model.trees)
                proba = (
                    leaf_sum / n_trees
                    if averages
                    else np.exp(-np.logaddexp(0, -2 * leaf_sum))
                )
                yield pa.array(proba.clip(0, 1))

        n_cores = df.sparkSession.sparkContext.defaultParallelism
        repartitioned = df.repartition(
            min(task_count(df.sparkSession), 2 * n_cores), "npi"
        )
        features = (
            F.col(quoted(name)).cast("double").alias(name) for name in self.features
        )
        score = F.arrow_udf(predict_proba, "double")(F.struct(*features))
        return with_prediction(repartitioned.withColumn("score", score))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        write_bytes(spark, f"{path}/trees.npz", self.model.to_bytes())
        write_json(spark, f"{path}/features.json", self.features)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        features = tuple(read_json(spark, f"{path}/features.json"))
        return cls(Trees.from_bytes(read_bytes(spark, f"{path}/trees.npz")), features)


class RandomForest(TreeEnsemble):
    """An ensemble that averages the class probabilities of trees fitted on bootstrap samples."""

    averages = True

    def feature_importance(self, spark: SparkSession) -> DataFrame:
        """Rank the features by impurity decrease, scaled so that the largest is 100."""
        importances = self.model.importances()
        percents = (100 * (importances / (importances.max() or 1.0))).tolist()
        ranking = sorted(
            zip(self.features, percents), key=lambda pair: (-pair[1], pair[0])
        )
        rows = [(*pair, rank) for rank, pair in enumerate(ranking, start=1)]
        return create_local_df(spark, rows, IMPORTANCE_SCHEMA)


class BoostedTrees(TreeEnsemble):
    """A gradient-boosted ensemble in which each tree fits the residuals of the earlier ones."""

    averages = False


def fit_random_forest(
    examples: TrainingExamples,
    n_trees: int = 500,
    max_depth: int = 10,
    positive_weight: float = POSITIVE_WEIGHT,
    seed: int = SEED,
) -> RandomForest:
    """Fit a class-weighted random forest using Gini impurity, with at least two rows per leaf."""
    if n_trees < 1 or max_depth < 0 or positive_weight < 0:
        raise ValueError(
            "A forest needs a tree, and neither depth nor weight may be negative."
        )
    model = grow_forest(examples, n_trees, max_depth, positive_weight, seed)
    return RandomForest(model, examples.features)


def fit_gbt(
    examples: TrainingExamples,
    n_trees: int = 300,
    max_depth: int = 6,
    learning_rate: float = 0.01,
    seed: int = SEED,
) -> BoostedTrees:
    """Fit gradient-boosted trees with unweighted log loss."""
    if n_trees < 1 or max_depth < 0 or not 0 < learning_rate <= 1:
        raise ValueError(
            "Boosting needs a tree, a depth from 0 and a learning rate in (0, 1]."
        )
    model = grow_boosted_trees(examples, n_trees, max_depth, learning_rate, seed)
    return BoostedTrees(model, examples.features)
