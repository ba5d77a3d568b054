"""Hyperparameter tuning on the training split, with the validation split held out."""

from __future__ import annotations

from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxscreen.columns import LABEL
from rxscreen.models.logistic import LogisticParams, fit_logistic_grid
from rxscreen.models.screening_model import LOGISTIC, RANDOM_FOREST, ScreeningModel
from rxscreen.models.trees import fit_random_forest
from rxscreen.models.tuning import (
    select_best_params,
    count_validation_providers,
    build_inner_training_sets,
    compute_trial_aucs,
)
from rxscreen.operators.labels import filter_valid_split
from rxscreen.plans.common import empty_on_missing_class, load_training_set
from rxscreen.runtime import run_in_parallel, map_in_parallel, create_local_df
from rxscreen.sources.layouts import BASE_YEAR_SOURCES, NEW_YEAR_SOURCES
from rxscreen.sources.store import Store
from rxscreen.sources.tables import read_sources

N_FOLDS = 3
LOGISTIC_C_EXPONENTS = (-2, 5)
LOGISTIC_WEIGHTS = (1, 20, 2000)
FOREST_DEPTHS = (5, 10)
FOREST_WEIGHTS = (20, 2000)


def tune_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune logistic regularization and class weight by cross-validation, then refit and save.

    Returns one row per parameter combination and fold. Features are fitted separately for each
    fold to prevent leakage of held-out labels.
    """
    folds = range(N_FOLDS)
    holdout_conditions = [F.pmod("npi", N_FOLDS) == fold for fold in folds]
    sources = read_sources(spark, data_dir, *BASE_YEAR_SOURCES)
    *fold_sets, full_set = build_inner_training_sets(
        *sources, [*holdout_conditions, F.lit(False)]
    )
    grid = {
        LogisticParams(10.0**exponent, weight): (exponent, weight)
        for exponent, weight in product(LOGISTIC_C_EXPONENTS, LOGISTIC_WEIGHTS)
    }

    trainable_folds = [
        fold for fold in folds if fold_sets[fold].examples.has_both_classes
    ]
    fold_models = map_in_parallel(
        spark,
        lambda fold: fit_logistic_grid(fold_sets[fold].examples, grid),
        trainable_folds,
    )
    aucs = compute_trial_aucs(
        {
            (params, fold): fold_models[fold][params].score(
                filter_valid_split(fold_sets[fold].providers)
            )
            for params, fold in product(grid, trainable_folds)
        }
    )
    mean_aucs = {}
    for params in grid:
        fold_aucs = [
            auc for fold in folds if (auc := aucs.get((params, fold))) is not None
        ]
        mean_aucs[params] = fmean(fold_aucs) if fold_aucs else None
    best_params = select_best_params(grid, mean_aucs)

    if full_set.examples.has_both_classes:
        model = ScreeningModel.fit(full_set, [LOGISTIC], logistic=best_params._asdict())
        model.save(Store(spark, output_dir).table("tuned_logistic_model"))

    counts = map_in_parallel(
        spark, lambda fold: count_validation_providers(fold_sets[fold]), folds
    )
    return create_local_df(
        spark,
        [
            (
                *grid[params],
                fold,
                *counts[fold],
                aucs.get((params, fold)),
                mean_aucs[params],
                params == best_params,
            )
            for params, fold in product(grid, folds)
        ],
        "c_exponent int, positive_weight int, fold int, n_held_out long, n_positive long, "
        "roc_auc double, mean_auc double, is_best boolean",
    )


def tune_random_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_trees: int = 100,
) -> DataFrame:
    """Tune forest depth and class weight on an inner holdout set, and store the best parameters."""
    sources = read_sources(spark, data_dir, *BASE_YEAR_SOURCES)
    [inner_set] = build_inner_training_sets(*sources, [F.pmod("npi", N_FOLDS) == 0])
    grid = list(product(FOREST_DEPTHS, FOREST_WEIGHTS))

    def fit_and_score_holdout(params: tuple[int, int]) -> DataFrame:
        forest = fit_random_forest(inner_set.examples, n_trees, *params)
        return forest.score(filter_valid_split(inner_set.providers))

    trial_params = grid if inner_set.examples.has_both_classes else []
    aucs = compute_trial_aucs(
        map_in_parallel(spark, fit_and_score_holdout, trial_params)
    )
    best_params = select_best_params(grid, aucs)
    counts = (inner_set.examples.count(), *count_validation_providers(inner_set))
    report = create_local_df(
        spark,
        [
            (*params, n_trees, *counts, aucs.get(params), params == best_params)
            for params in grid
        ],
        "max_depth int, positive_weight int, n_trees int, n_fitted long, n_held_out long, "
        "n_positive long, roc_auc double, is_best boolean",
    )
    Store(spark, output_dir).publish(
        "forest_setting", report.filter("is_best").drop("is_best")
    )
    return report


@empty_on_missing_class(
    "period string, npi long, is_fraud int, max_depth int, positive_weight int, n_trees int, "
    "score double, prediction int"
)
def screen_with_tuned_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_setting: bool = False,
) -> DataFrame:
    """Fit and save the forest with tuned parameters, and score validation and new providers.

    If ``keep_setting`` is true, skip tuning and reuse the parameters in the output directory.
    """
    store = Store(spark, output_dir)
    feeds = read_sources(spark, data_dir, *NEW_YEAR_SOURCES)
    training, _ = run_in_parallel(
        spark,
        lambda: load_training_set(spark, data_dir),
        lambda: keep_setting or tune_random_forest(spark, data_dir, store.root),
    )
    best_params = (
        store.read("forest_setting").select("max_depth", "positive_weight").first()
    )
    model_table = store.table("tuned_forest_model")
    ScreeningModel.fit(
        training, [RANDOM_FOREST], random_forest=best_params.asDict()
    ).save(model_table)

    model = ScreeningModel.load(model_table)
    valid_providers = filter_valid_split(training.providers).withColumn(
        "period", F.lit("base")
    )
    new_providers = model.features(*feeds).withColumn("period", F.lit("new"))
    scored = model.classifier().score(
        valid_providers.unionByName(new_providers, allowMissingColumns=True)
    )
    param_cols = (
        F.lit(model.settings[RANDOM_FOREST][name]).alias(name)
        for name in ("max_depth", "positive_weight", "n_trees")
    )
    scores = scored.select("period", "npi", LABEL, *param_cols, "score", "prediction")
    return store.publish("tuned_forest_scores", scores)
