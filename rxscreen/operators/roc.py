"""ROC curves and other rank-based metrics for comparing two groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxscreen.columns import LABEL
from rxscreen.functions.numeric import round_for_comparison
from rxscreen.operators.ordering import add_row_numbers, add_running_totals
from rxscreen.operators.prepare import unpivot_columns

# An approximate curve represents each class by this many quantiles, taken from a sketch of the
# given accuracy. This keeps the error in each point's FPR and TPR below 0.001.
QUANTILES_PER_CLASS = 2000
SKETCH_ACCURACY = 10_000

_ROC_COLUMN_RENAMES = {
    "negatives_running": "fp_above",
    "positives_running": "tp_above",
    "negatives_total": "n_negative",
    "positives_total": "n_positive",
}


def roc_points(
    scored: DataFrame,
    score_col: str = "score",
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per ``by`` group and distinct, non-null score, aliased as ``threshold``.

    ``negatives`` and ``positives`` count the rows at the threshold, ``fp_above`` and
    ``tp_above`` those at or above it, and ``n_negative`` and ``n_positive`` the whole group.
    ``also`` lists extra aggregates to compute over the rows at each threshold.
    """
    threshold_counts = _count_per_threshold(scored, score_col, by, also)
    points = add_running_totals(
        threshold_counts, [F.desc("threshold")], ["negatives", "positives"], by
    )
    return points.withColumnsRenamed(_ROC_COLUMN_RENAMES)


def _count_per_threshold(
    scored: DataFrame,
    score_col: str,
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    return scored.groupBy(*by, F.col(score_col).alias("threshold")).agg(
        F.expr(f"count_if({LABEL} = 0) AS negatives"),
        F.expr(f"count_if({LABEL} = 1) AS positives"),
        *also,
    )


def roc_auc_agg() -> Column:
    """Return the trapezoidal AUC aggregate over :func:`roc_points`; null if a class is missing.

    The AUC is the probability that a positive scores higher than a negative, with ties counting
    half. The sum uses exact integer arithmetic, so equal areas compare equal.
    """
    doubled_area = "sum(CAST(negatives AS DECIMAL(18)) * CAST(2 * tp_above - positives AS DECIMAL(18)))"
    return F.expr(
        f"try_divide(DOUBLE({doubled_area}), 2D * max(n_negative) * max(n_positive))"
    )


def roc_auc(
    scored: DataFrame, score_col: str = "score", by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ``roc_auc`` of each ``by`` group."""
    return (
        roc_points(scored, score_col, by)
        .groupBy(*by)
        .agg(roc_auc_agg().alias("roc_auc"))
    )


def roc_curve(points: DataFrame, drop_intermediate: bool = True) -> DataFrame:
    """Build the curve from ungrouped :func:`roc_points`, numbered by ``point_no`` from the origin.

    With ``drop_intermediate``, a point is dropped if its incoming and outgoing steps are equal.
    ``points`` is scanned twice and should be materialized. Returns no rows if a class is missing.
    """
    points = points.filter("n_negative > 0 AND n_positive > 0")
    points = points.withColumn("n_above", F.expr("fp_above + tp_above"))
    if drop_intermediate:
        # Key each point's step by its predecessor's position, so the anti join drops any
        # predecessor with the same step. The first point is always kept.
        redundant_keys = points.selectExpr(
            "n_above - negatives - positives AS n_above", "negatives", "positives"
        ).filter("n_above > negatives + positives")
        points = points.join(redundant_keys, redundant_keys.columns, "left_anti")
    numbered = add_row_numbers(points, ["n_above"])
    curve = numbered.selectExpr(
        "position AS point_no",
        "DOUBLE(threshold) AS threshold",
        "fp_above AS fp",
        "tp_above AS tp",
        "fp_above / n_negative AS fpr",
        "tp_above / n_positive AS tpr",
    )
    origin = numbered.limit(1).selectExpr("0L", "DOUBLE(NULL)", "0L", "0L", "0D", "0D")
    return curve.union(origin)


def interpolate_roc_curve(points: DataFrame) -> DataFrame:
    """Return the maximum ``tpr`` at each ``fpr_percent`` (0-100), with class counts and ``area``.

    Each integer percentage is linearly interpolated along the curve segment that covers it.
    ``points`` is scanned twice and should be materialized. Returns no rows if a class is missing.
    """
    auc = points.agg(roc_auc_agg()).first()[0]
    segments = points.filter("n_negative > 0 AND n_positive > 0").selectExpr(
        "*",
        "(100 * (fp_above - negatives) + n_negative - 1) DIV nullif(n_negative, 0) AS lowest",
        "100 * fp_above DIV nullif(n_negative, 0) AS highest",
    )
    grid_points = segments.filter("lowest <= highest").selectExpr(
        "*", "explode(sequence(INT(lowest), INT(highest))) AS fpr_percent"
    )
    remaining_fraction = (
        "try_divide(100 * fp_above - fpr_percent * n_negative, 100 * negatives)"
    )
    return grid_points.groupBy("fpr_percent").agg(
        F.expr(
            f"max((tp_above - positives * coalesce({remaining_fraction}, 0)) / n_positive) AS tpr"
        ),
        F.max("n_negative").alias("n_negative"),
        F.max("n_positive").alias("n_positive"),
        F.lit(auc).cast("double").alias("area"),
    )


def build_score_sketches(scored: DataFrame, score_col: str = "score") -> DataFrame:
    """Compute each class's size ``n`` and evenly spaced ``quantiles`` in one pass, with no sort."""
    probabilities = ", ".join(
        str((i + 0.5) / QUANTILES_PER_CLASS) for i in range(QUANTILES_PER_CLASS)
    )
    return scored.groupBy(LABEL).agg(
        F.count("*").alias("n"),
        F.percentile_approx(
            score_col, F.expr(f"array({probabilities})"), SKETCH_ACCURACY
        ).alias("quantiles"),
    )


def approx_roc_points(sketches: DataFrame) -> DataFrame:
    """Approximate :func:`roc_points` from the quantiles of :func:`build_score_sketches`.

    The sketches hold a few thousand quantiles at most, so an unpartitioned window is safe.
    """
    quantile_scores = sketches.select(LABEL, F.explode("quantiles").alias("score"))
    running_window = Window.orderBy(F.desc("threshold"))
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return _count_per_threshold(quantile_scores, "score").withColumns(
        {
            "fp_above": F.sum("negatives").over(running_window),
            "tp_above": F.sum("positives").over(running_window),
            "n_negative": F.sum("negatives").over(total_window),
            "n_positive": F.sum("positives").over(total_window),
        }
    )


def compare_groups(df: DataFrame, features: Sequence[str], group: Column) -> DataFrame:
    """Compare each feature's distribution between the rows where ``group`` is 0 and 1.

    Returns the sizes ``n0`` and ``n1``, the means ``mean0`` and ``mean1``, the exact ``roc_auc``
    and the exact Kolmogorov-Smirnov ``ks_distance``. All features share one sort. Features with
    only null values are omitted.
    """
    feature_values = unpivot_columns(
        df.select(group.alias(LABEL), *features), [LABEL], features, "feature"
    )
    sum_aggs = [
        F.expr(f"sum(value) FILTER (WHERE {LABEL} = {label}) AS sum{label}")
        for label in (0, 1)
    ]
    points = roc_points(
        feature_values.withColumn("level", round_for_comparison("value")),
        "level",
        ["feature"],
        sum_aggs,
    )
    cdf_diff = (
        "abs(try_divide(fp_above, n_negative) - try_divide(tp_above, n_positive))"
    )
    return points.groupBy("feature").agg(
        F.max("n_negative").alias("n0"),
        F.max("n_positive").alias("n1"),
        F.expr("try_divide(sum(sum0), max(n_negative)) AS mean0"),
        F.expr("try_divide(sum(sum1), max(n_positive)) AS mean1"),
        roc_auc_agg().alias("roc_auc"),
        F.expr(f"max({cdf_diff}) AS ks_distance"),
    )
