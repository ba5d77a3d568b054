"""Fraud scoring for individual claim lines.

A logistic regression combines two signals: how far a line deviates from its drug's baseline, and
the prescriber's overall risk, given as the log odds of a provider model. A line's label is its
audit outcome if it has one, and otherwise its prescriber's label.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxscreen.columns import LABEL, MEASURES
from rxscreen.functions.numeric import log10_plus_one, sample_variance
from rxscreen.models.logistic import LogisticModel, fit_balanced_logistic
from rxscreen.models.scaling import TrainingExamples, Scaler
from rxscreen.operators.joins import join_lookup
from rxscreen.sources.files import read_json, write_json
from rxscreen.sources.store import Table

# Line-level metrics that are compared, on a log scale, with other lines for the same drug.
LINE_METRICS = {
    "cost_per_claim": "try_divide(DOUBLE(total_drug_cost), total_claim_count)",
    "days_per_claim": "try_divide(total_day_supply, total_claim_count)",
    "claim_count": "total_claim_count",
}
Z_SCORE_COLUMNS = tuple(f"{name}_z" for name in LINE_METRICS)
LINE_FEATURES = (*Z_SCORE_COLUMNS, "provider_risk")


def _with_line_metrics(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {n: log10_plus_one(F.expr(sql)) for n, sql in LINE_METRICS.items()}
    )


def compute_drug_baselines(claims: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of each line metric per drug. Needs no labels."""
    aggregations = []
    for name in LINE_METRICS:
        stddev = F.sqrt(sample_variance(F.col(name)))
        aggregations += [
            F.avg(name).alias(f"{name}_mean"),
            stddev.alias(f"{name}_deviation"),
        ]
    return _with_line_metrics(claims).groupBy("drug_name").agg(*aggregations)


def get_latest_audit_labels(audits: DataFrame) -> DataFrame:
    """Return ``line_no`` and ``is_fraud`` from each line's latest conclusive audit."""
    finding_sql = "CASE upper(trim(outcome)) WHEN 'FRAUD' THEN 1 WHEN 'CLEAN' THEN 0 END AS finding"
    conclusive = audits.selectExpr("line_no", "audit_id", finding_sql).dropna()
    return conclusive.groupBy("line_no").agg(
        F.max_by("finding", "audit_id").alias(LABEL)
    )


def compute_line_z_scores(
    lines: DataFrame, baselines: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Return ``keep_columns`` and the metric z-scores for every line.

    A data entry error can put a line hundreds of standard deviations from the mean, so z-scores
    are transformed with ``asinh``, which preserves their order but stops a single outlier from
    dominating a fit. The z-score is 0 if the metric is missing or the drug has no baseline.
    """
    z_scores = (
        f"asinh(coalesce(try_divide({n} - {n}_mean, {n}_deviation), 0)) AS {n}_z"
        for n in LINE_METRICS
    )
    return _with_line_metrics(join_lookup(lines, baselines, ["drug_name"])).selectExpr(
        *keep_columns, *z_scores
    )


def build_line_features(
    lines: DataFrame, baselines: DataFrame, providers: DataFrame
) -> DataFrame:
    """Return every line with its z-scores and the ``providers`` columns, such as ``provider_risk``.

    Lines with no matching provider get a ``provider_risk`` of 0 (even odds). ``providers`` may be
    too large to broadcast, so it is joined first, before metrics and baselines widen the rows.
    """
    projected = lines.select("line_no", "npi", "drug_name", *MEASURES)
    joined = join_lookup(projected, providers, ["npi"]).fillna(0.0, ["provider_risk"])
    return compute_line_z_scores(
        joined, baselines, ["line_no", "drug_name", *providers.columns]
    )


@dataclass(frozen=True)
class ClaimModel:
    """A scaler and logistic regression fitted on the output of :func:`build_line_features`."""

    scaler: Scaler
    regression: LogisticModel

    @classmethod
    def fit(cls, training_lines: DataFrame) -> ClaimModel:
        """Fit on the training providers' lines that have line-level labels."""
        examples = TrainingExamples.from_rows(
            training_lines, LINE_FEATURES, key="line_no"
        )
        return cls(examples.scaler, fit_balanced_logistic(examples))

    @classmethod
    def fit_on_inherited_labels(cls, training_lines: DataFrame) -> ClaimModel:
        """Fit on lines that inherit their label from the prescriber.

        In a joint fit, provider risk alone would explain these labels, leaving no weight for the
        line metrics. The metrics are therefore fitted separately, and the two log odds are summed.
        """
        examples = TrainingExamples.from_rows(
            training_lines, Z_SCORE_COLUMNS, key="line_no"
        )
        line_model = fit_balanced_logistic(examples)
        scaler = examples.scaler
        risk_zero = {"provider_risk": 0.0}
        risk_one = {"provider_risk": 1.0}
        return cls(
            Scaler({**scaler.means, **risk_zero}, {**scaler.deviations, **risk_one}),
            LogisticModel(
                line_model.intercept, {**line_model.coefficients, **risk_one}
            ),
        )

    def save(self, table: Table) -> None:
        """Publish the model as a new version of the table."""
        with table.new_folder() as folder:
            write_json(table.spark, f"{folder}/model.json", asdict(self))

    @classmethod
    def load(cls, table: Table) -> ClaimModel:
        """Load the model from the latest version of the table."""
        params = read_json(table.spark, f"{table.latest_folder()}/model.json")
        return cls(Scaler(**params["scaler"]), LogisticModel(**params["regression"]))

    def score(self, lines: DataFrame) -> DataFrame:
        """Add ``score``, ``prediction`` and two explanation columns.

        ``line_log_odds`` is the line metrics' contribution to the log odds, relative to a baseline
        line from the same prescriber. ``most_unusual`` is the metric with the largest absolute
        z-score.
        """
        abs_z_scores = (
            F.expr(f"struct(abs({n}_z) AS z, '{n}' AS name)") for n in LINE_METRICS
        )
        largest = F.greatest(*abs_z_scores)
        coefficients = self.regression.coefficients
        stddevs = self.scaler.deviations
        explained = lines.withColumns(
            {
                "most_unusual": F.when(largest["z"] > 0, largest["name"]),
                "line_log_odds": sum(
                    F.col(z) * (coefficients[z] / stddevs[z]) for z in Z_SCORE_COLUMNS
                ),
            }
        )
        return self.regression.score(self.scaler.standardize(explained))
