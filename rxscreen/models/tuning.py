"""Inner splits of the training providers, for hyperparameter tuning without label leakage."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Mapping
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxscreen.columns import LABEL
from rxscreen.functions.keys import TRAIN, VALID
from rxscreen.models.feature_state import (
    FeatureState,
    TrainingSet,
    build_labelled_features,
    get_training_lines,
)
from rxscreen.models.screening_model import get_prediction_columns
from rxscreen.operators.drug_features import build_drug_cells
from rxscreen.operators.drug_selection import drug_ttest, significant_drug_measures
from rxscreen.operators.features import specialty_fraud_counts
from rxscreen.operators.joins import join_lookup
from rxscreen.operators.labels import (
    train_valid_split,
    filter_train_split,
    filter_valid_split,
)
from rxscreen.operators.prepare import union_all
from rxscreen.operators.roc import roc_auc
from rxscreen.runtime import run_in_parallel, map_in_parallel, materialize

Trial = TypeVar("Trial", bound=Hashable)


def build_inner_training_sets(
    claims: DataFrame,
    payments: DataFrame,
    exclusions: DataFrame,
    holdout_conditions: list[Column],
) -> list[TrainingSet]:
    """Build one training set per holdout condition on ``npi``, using only training providers.

    Providers that match the condition form the fold's validation split. Drug selection, specialty
    counts and scaling are all fitted on the rest. The number of scans over the claims does not
    depend on the number of folds.
    """
    spark = claims.sparkSession
    train_fold_ids = F.array_compact(
        F.array(*(F.when(~cond, i) for i, cond in enumerate(holdout_conditions)))
    )

    def select_drugs_per_fold() -> DataFrame:
        lines = get_training_lines(claims, exclusions).withColumn(
            "set_no", F.explode(train_fold_ids)
        )
        return materialize(significant_drug_measures(drug_ttest(lines, by=["set_no"])))

    providers, selected_pairs = run_in_parallel(
        spark,
        lambda: materialize(
            filter_train_split(build_labelled_features(claims, payments, exclusions))
        ),
        select_drugs_per_fold,
    )
    train_lines = filter_train_split(train_valid_split(claims))
    cells = materialize(build_drug_cells(train_lines, selected_pairs, by_provider=True))

    def build_fold(fold_id: int) -> TrainingSet:
        fold_providers = providers.withColumn(
            "split", F.when(holdout_conditions[fold_id], VALID).otherwise(TRAIN)
        )
        fold_pairs = selected_pairs.filter(F.col("set_no") == fold_id).drop("set_no")
        fold_cells = join_lookup(
            cells, fold_pairs.select("feature"), ["feature"], "left_semi"
        )
        state = FeatureState(
            fold_pairs, specialty_fraud_counts(filter_train_split(fold_providers))
        )
        return TrainingSet.from_features(
            state, materialize(state.apply_cells(fold_providers, fold_cells))
        )

    return list(
        map_in_parallel(spark, build_fold, range(len(holdout_conditions))).values()
    )


def count_validation_providers(training: TrainingSet) -> tuple[int, int]:
    """Return the total and positive provider counts of the validation split."""
    counts = filter_valid_split(training.providers).agg(
        F.count("*"), F.count_if(F.col(LABEL) == 1)
    )
    return tuple(counts.first())


def compute_trial_aucs(scores: Mapping[Trial, DataFrame]) -> dict[Trial, float | None]:
    """Compute each scored trial's exact AUC with a single sort; None if a class is missing."""
    if not scores:
        return {}
    trials = list(scores)
    all_scores = union_all(
        scored.selectExpr(
            f"{trial_id} AS trial",
            LABEL,
            f"{get_prediction_columns(scored)[0]} AS score",
        )
        for trial_id, scored in enumerate(scores.values())
    )
    return {
        trials[trial_id]: auc
        for trial_id, auc in roc_auc(all_scores, by=["trial"]).collect()
    }


def select_best_params(
    param_grid: Iterable[Trial], aucs: Mapping[Trial, float | None]
) -> Trial:
    """Return the parameters with the highest AUC. Missing AUCs rank last; ties go to the first."""
    return max(
        param_grid,
        key=lambda params: -1.0 if aucs.get(params) is None else aucs[params],
    )
