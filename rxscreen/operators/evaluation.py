"""Evaluation metrics for binary classifiers.

``scored`` is a DataFrame with the label ``is_fraud``, a ``score`` from 0 to 1 and a ``prediction``
of 0 or 1. The positive class is always 1.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxscreen.columns import LABEL
from rxscreen.functions.numeric import safe_divide
from rxscreen.operators.ordering import add_row_numbers, add_running_totals
from rxscreen.operators.roc import roc_auc_agg, roc_points
from rxscreen.runtime import create_local_df

# Each cell of the confusion matrix, as (actual, predicted).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

METRICS_SCHEMA = (
    "n_valid long, n_positive long, tn long, fp long, fn long, tp long, brier double, "
    "precision double, recall double, f1 double, accuracy double, roc_auc double"
)


def confusion_count_aggs() -> list[Column]:
    """Return aggregate expressions for ``tn``, ``fp``, ``fn`` and ``tp``."""
    return [
        F.expr(f"count_if({LABEL} = {actual} AND prediction = {predicted}) AS {cell}")
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def precision() -> Column:
    """Compute precision from confusion counts; 0 if there are no predicted positives."""
    return F.expr("coalesce(try_divide(tp, tp + fp), 0D) AS precision")


def recall() -> Column:
    """Compute recall from confusion counts; 0 if there are no actual positives."""
    return F.expr("coalesce(try_divide(tp, tp + fn), 0D) AS recall")


def f1_score() -> Column:
    """Compute the F1 score from confusion counts; 0 if undefined."""
    return F.expr("coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0D) AS f1")


def accuracy() -> Column:
    """Compute accuracy from confusion counts."""
    return F.expr("try_divide(tn + tp, tn + fp + fn + tp) AS accuracy")


def brier_score() -> Column:
    """Compute the Brier score from confusion counts and the summed ``squared_error``."""
    return F.expr("try_divide(squared_error, tn + fp + fn + tp) AS brier")


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Return the confusion matrix as four (``actual``, ``predicted``, ``n``) rows, including zeros."""
    stack_args = ", ".join(
        f"{a}, {p}, {cell}" for cell, (a, p) in CONFUSION_CELLS.items()
    )
    return scored.agg(*confusion_count_aggs()).selectExpr(
        f"stack(4, {stack_args}) (actual, predicted, n)"
    )


def classification_metrics(
    scored: DataFrame, by: Sequence[str] = (), rank_by: str = "score"
) -> DataFrame:
    """Compute counts, Brier score, precision, recall, F1, accuracy and exact AUC per non-empty group.

    The AUC ranks by ``rank_by``. Ranking by log odds avoids ties when scores saturate at 0 or 1.
    """
    squared_error = F.expr(f"sum(pow(score - {LABEL}, 2)) AS squared_error")
    points = roc_points(
        scored, rank_by, by, also=[*confusion_count_aggs(), squared_error]
    )
    sum_aggs = (F.sum(name).alias(name) for name in (*CONFUSION_CELLS, "squared_error"))
    totals = points.groupBy(*by).agg(*sum_aggs, roc_auc_agg().alias("roc_auc"))
    return totals.filter("tn IS NOT NULL").select(
        *by,
        F.expr("tn + fp + fn + tp AS n_valid"),
        F.expr("fn + tp AS n_positive"),
        *CONFUSION_CELLS,
        brier_score(),
        precision(),
        recall(),
        f1_score(),
        accuracy(),
        "roc_auc",
    )


def global_row_number(*order_by: Column | str) -> Column:
    """Return a 1-based row number over an unpartitioned window. Use only on small, bounded reports."""
    return F.row_number().over(Window.orderBy(*order_by))


def select_best_model(metrics: DataFrame, metric: str = "roc_auc") -> DataFrame:
    """Add ``is_best`` for the best ``metric``, breaking ties by name. Expects one row per ``model``."""
    metric_order = (
        F.asc_nulls_last(metric) if metric == "brier" else F.desc_nulls_last(metric)
    )
    return metrics.withColumn("is_best", global_row_number(metric_order, "model") == 1)


def threshold_sweep(scored: DataFrame) -> DataFrame:
    """Compute confusion counts and metrics for ``score > threshold`` at thresholds 0.01 to 0.99.

    A single pass buckets rows by label and number of thresholds exceeded; the sweep then runs on
    the driver over at most 200 buckets. ``is_best`` marks the highest F1, with ties going to the
    lowest threshold.
    """
    # The nearest whole percentage is the only threshold that needs an exact comparison.
    nearest_percent = "INT(rint(score * 100))"
    bucket = F.expr(
        f"greatest(0, {nearest_percent} - INT(score <= {nearest_percent} / 100D)) AS exceeded"
    )
    histogram = scored.groupBy(bucket, LABEL).count().collect()

    counts_by_threshold = {
        percent: dict.fromkeys(CONFUSION_CELLS, 0)
        for percent in range(1, 100)
        if histogram
    }
    cell_by_outcome = {outcome: cell for cell, outcome in CONFUSION_CELLS.items()}
    for percent, counts in counts_by_threshold.items():
        for n_exceeded, label, n in histogram:
            counts[cell_by_outcome[label, int(n_exceeded >= percent)]] += n

    def compute_exact_f1(percent: int) -> Fraction:
        _, fp, fn, tp = counts_by_threshold[percent].values()
        return Fraction(2 * tp, max(2 * tp + fp + fn, 1))

    best_threshold = max(counts_by_threshold, key=compute_exact_f1, default=None)
    report = create_local_df(
        scored.sparkSession,
        [
            (percent, *counts.values(), percent == best_threshold)
            for percent, counts in counts_by_threshold.items()
        ],
        "threshold_percent int, tn long, fp long, fn long, tp long, is_best boolean",
    )
    metric_cols = precision(), recall(), f1_score()
    return report.select("threshold_percent", *CONFUSION_CELLS, *metric_cols, "is_best")


def compute_workload_cutoffs(scores: DataFrame) -> DataFrame:
    """Compute each ``model``'s metrics when flagging its top 1% to 100% of providers.

    Providers are ranked by descending ``risk``, then ``npi``. ``is_best`` marks each model's
    highest F1, with ties going to the smallest workload.
    """
    with_counts = scores.selectExpr(
        "model", "npi", "score", "risk", "1 AS n", f"{LABEL} AS hits"
    )
    ranked = add_running_totals(
        with_counts, [F.desc("risk"), "npi"], ["n", "hits"], by=["model"]
    )
    # A provider is the cutoff for every percentage whose row count rounds up to its rank.
    min_percent = "100 * (n_running - 1) DIV n_total + 1"
    max_percent = "100 * n_running DIV n_total"
    cutoffs = ranked.filter(f"{min_percent} <= {max_percent}").selectExpr(
        "model",
        f"explode(sequence(INT({min_percent}), INT({max_percent}))) AS top_percent",
        "n_running AS n_flagged",
        "score AS cutoff_score",
        "hits_running AS tp",
        "n_running - hits_running AS fp",
        "hits_total - hits_running AS fn",
        "try_divide(hits_running / n_running, hits_total / n_total) AS lift",
    )
    rows = sorted(cutoffs.collect())
    best_rows = {
        max(
            model_rows,
            key=lambda row: Fraction(2 * row.tp, 2 * row.tp + row.fp + row.fn),
        )
        for _, model_rows in groupby(rows, key=lambda row: row.model)
    }
    schema = ", ".join([*map(" ".join, cutoffs.dtypes), "is_best boolean"])
    report = create_local_df(
        scores.sparkSession, [(*row, row in best_rows) for row in rows], schema
    )
    return report.select(
        *cutoffs.columns[:5], precision(), recall(), f1_score(), "lift", "is_best"
    )


def lift_deciles(scored: DataFrame, rank_by: str = "score") -> DataFrame:
    """Compute fraud rate, lift, mean score and cumulative recall per risk decile."""
    projected = scored.select("npi", LABEL, "score", F.col(rank_by).alias("risk"))
    deciles = (
        add_row_numbers(projected, [F.desc("risk"), "npi"])
        .groupBy(F.expr("INT(1 + 10 * (position - 1) DIV n_rows) AS decile"))
        .agg(
            F.count("*").alias("n_providers"),
            F.sum(LABEL).alias("n_positive"),
            F.avg("score").alias("mean_score"),
            F.avg(LABEL).alias("fraud_rate"),
        )
    )
    running_window = Window.orderBy("decile")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_positives = F.sum("n_positive").over(full_window)
    total_providers = F.sum("n_providers").over(full_window)
    return deciles.withColumns(
        {
            "lift": safe_divide(F.col("fraud_rate"), total_positives / total_providers),
            "cumulative_recall": safe_divide(
                F.sum("n_positive").over(running_window), total_positives
            ),
        }
    )
