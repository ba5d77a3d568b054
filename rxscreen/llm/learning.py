"""Shared training utilities: bounded labelled sampling, an optimizer and calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxscreen.llm.frames import sanitize_text
from rxscreen.operators.joins import Lookup, join_lookup
from rxscreen.operators.ordering import add_row_numbers

# One fold of the labelled texts is held out from training for probability calibration.
CALIBRATION_FOLDS = 5


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents and flag a calibration holdout.

    Returns ``doc_id``, ``text``, ``label`` and ``calibrates``. ``labels`` has ``doc_id`` and
    ``label``. Labels other than 0 and 1 are ignored, as are documents with conflicting labels.
    Sampling hashes the id and the holdout split hashes the text, so both are deterministic and
    duplicate texts never leak across the split.
    """
    id_counts = docs.groupBy("doc_id").agg(F.count("*").alias("n_copies"))
    labels_by_doc = labels.filter("label IN (0, 1)").groupBy("doc_id")
    consistent_labels = labels_by_doc.agg(
        F.avg(F.col("label").cast("int")).alias("label")
    ).filter("label IN (0, 1)")
    # A plain top-k would make a single task merge max_rows rows from every partition.
    ranked = add_row_numbers(
        consistent_labels.join(id_counts, "doc_id"), [F.xxhash64("doc_id"), "doc_id"]
    )
    sampled_labels = ranked.filter(F.col("position") <= max_rows).select(
        "doc_id", "label", "n_copies"
    )
    sampled_labels = docs.sparkSession.createDataFrame(sampled_labels.toArrow())
    texts = docs.select("doc_id", sanitize_text())
    sample = join_lookup(
        texts, Lookup(sampled_labels.drop("n_copies"), fits=True), ["doc_id"], "inner"
    )
    if not sampled_labels.filter("n_copies > 1").isEmpty():
        sample = sample.distinct()
    return sample.withColumn("calibrates", F.xxhash64("text") % CALIBRATION_FOLDS == 0)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def prior_logit(labels: np.ndarray) -> float:
    """Return the smoothed log-odds of label 1, the only estimate single-class data supports."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def fit_platt_scaling(
    logits: np.ndarray, labels: np.ndarray, with_offset: bool
) -> tuple[float, float]:
    """Fit the slope and offset of ``sigmoid(slope * logit + offset)`` to held-out labels.

    Without an offset this is temperature scaling. Targets are smoothed as in Platt (1999) to keep
    the slope finite when the classes are separable. Returns the identity transform if a class is
    missing or the fitted slope is not positive.
    """
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    if not (n_positive and n_negative):
        return 1.0, 0.0
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    features = np.column_stack([logits, np.full(len(logits), with_offset)])
    coefs = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(features @ coefs)
        hessian = (features.T * (probs * (1 - probs))) @ features + 1e-6 * np.eye(2)
        coefs -= np.linalg.solve(hessian, features.T @ (probs - targets))
    return (float(coefs[0]), float(coefs[1])) if coefs[0] > 0 else (1.0, 0.0)


def split_weights(
    flat_weights: np.ndarray, shapes: list[tuple[int, ...]]
) -> list[np.ndarray]:
    """Split a flat parameter vector into shaped views, so one optimizer step updates them all."""
    ends = np.cumsum([np.prod(shape) for shape in shapes])
    return [
        part.reshape(shape)
        for part, shape in zip(np.split(flat_weights, ends[:-1]), shapes)
    ]


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: np.ndarray):
        self._weights, self._n_steps = weights, 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one bias-corrected update to the weights."""
        self._n_steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        learning_rate *= (1 - 0.99**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        self._weights -= learning_rate * self._mean / (np.sqrt(self._square) + 1e-8)
