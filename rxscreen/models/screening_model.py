"""Classifiers bundled with all the fitted state needed to score new providers."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxscreen.columns import LABEL
from rxscreen.models.feature_state import (
    FeatureState,
    PreparedTables,
    TrainingSet,
    build_feed_features,
    build_labelled_features,
)
from rxscreen.models.logistic import LogisticModel, fit_logistic
from rxscreen.models.naive_bayes import GaussianNaiveBayes, fit_gaussian_nb
from rxscreen.models.scaling import Scaler
from rxscreen.models.trees import BoostedTrees, RandomForest, fit_gbt, fit_random_forest
from rxscreen.operators.evaluation import classification_metrics, select_best_model
from rxscreen.operators.labels import train_valid_split, filter_valid_split
from rxscreen.operators.prepare import union_all
from rxscreen.runtime import run_in_parallel, map_in_parallel, materialize
from rxscreen.sources.files import read_json, write_json
from rxscreen.sources.store import Table

LOGISTIC, NAIVE_BAYES = "logistic", "naive_bayes"
RANDOM_FOREST = "random_forest"
BOOSTED_TREES = "boosted_trees"


class Classifier(Protocol):
    """A model fitted on standardized features."""

    def score(self, df: DataFrame) -> DataFrame:
        """Add at least the probability ``score`` and ``prediction``."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""


class ModelFamily(NamedTuple):
    """The fit and load functions for one type of classifier."""

    fit: Callable[..., Classifier]
    load: Callable[[SparkSession, str], Classifier]

    def settings(self, overrides: Mapping[str, float]) -> dict[str, float]:
        """Return the default hyperparameters of ``fit`` with ``overrides`` applied."""
        _, *parameters = inspect.signature(self.fit).parameters.values()
        defaults = {parameter.name: parameter.default for parameter in parameters}
        if unknown := overrides.keys() - defaults.keys():
            raise ValueError(
                f"{', '.join(unknown)} is none of the settings {', '.join(defaults)}."
            )
        return {**defaults, **overrides}


MODEL_FAMILIES = {
    LOGISTIC: ModelFamily(fit_logistic, LogisticModel.load),
    NAIVE_BAYES: ModelFamily(fit_gaussian_nb, GaussianNaiveBayes.load),
    RANDOM_FOREST: ModelFamily(fit_random_forest, RandomForest.load),
    BOOSTED_TREES: ModelFamily(fit_gbt, BoostedTrees.load),
}


@dataclass(frozen=True)
class ScreeningModel:
    """Feature state, scaler, and per-family classifiers and hyperparameters, persisted together."""

    state: FeatureState
    scaler: Scaler
    classifiers: Mapping[str, Classifier]
    settings: Mapping[str, Mapping[str, float]] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        training_set: TrainingSet,
        families: Iterable[str] = MODEL_FAMILIES,
        **overrides: Mapping,
    ) -> ScreeningModel:
        """Fit one classifier per model family, in parallel.

        Override hyperparameters by family name, e.g. ``random_forest={"max_depth": 5}``.
        """
        if unknown := {*families, *overrides} - MODEL_FAMILIES.keys():
            raise ValueError(
                f"{', '.join(unknown)} is none of the families {', '.join(MODEL_FAMILIES)}."
            )
        settings = {
            name: MODEL_FAMILIES[name].settings(overrides.get(name, {}))
            for name in families
        }
        examples = training_set.examples
        spark = training_set.providers.sparkSession
        examples.require_both_classes()
        classifiers = map_in_parallel(
            spark,
            lambda name: MODEL_FAMILIES[name].fit(examples, **settings[name]),
            settings,
        )
        return cls(training_set.state, examples.scaler, classifiers, settings)

    def classifier(self, family: str | None = None) -> Classifier:
        """Return the classifier for ``family``, which may be omitted if there is only one."""
        if family is None and len(self.classifiers) == 1:
            [family] = self.classifiers
        if family not in self.classifiers:
            raise ValueError(
                f"Choose one of the classifiers {', '.join(self.classifiers)}."
            )
        return self.classifiers[family]

    def only(self, family: str) -> ScreeningModel:
        """Return a copy of the model containing only the classifier for ``family``."""
        return replace(self, classifiers={family: self.classifier(family)})

    def features(
        self,
        claims_df: DataFrame,
        payments_df: DataFrame,
        prepared: PreparedTables | None = None,
    ) -> DataFrame:
        """Build standardized provider features from unlabelled feeds, counting duplicates once."""
        if prepared is None:
            providers_df = build_feed_features(claims_df, payments_df)
            cells_df = None
        else:
            providers_df = prepared.providers
            cells_df = prepared.cells
        # Drug features use only the first claim lines, so they need no deduplication shuffle.
        return self.scaler.standardize(
            self.state.apply(providers_df, claims_df, cells_df)
        )

    def score_new_data(
        self,
        claims_df: DataFrame,
        payments_df: DataFrame,
        prepared: PreparedTables | None = None,
    ) -> DataFrame:
        """Return features and scores for the providers in unlabelled feeds, without refitting."""
        return self.classifier().score(self.features(claims_df, payments_df, prepared))

    def validation_features(
        self,
        claims_df: DataFrame,
        payments_df: DataFrame,
        exclusions_df: DataFrame,
        prepared: PreparedTables | None = None,
    ) -> DataFrame:
        """Materialize and standardize labelled validation features using the fitted state."""
        valid_claims_df = filter_valid_split(train_valid_split(claims_df))
        if prepared is None:
            providers_df = build_labelled_features(
                valid_claims_df, payments_df, exclusions_df
            )
            cells_df = None
        else:
            providers_df = filter_valid_split(prepared.providers)
            cells_df = filter_valid_split(train_valid_split(prepared.cells))
        return self.scaler.standardize(
            materialize(self.state.apply(providers_df, valid_claims_df, cells_df))
        )

    def score_validation_side(
        self,
        claims_df: DataFrame,
        payments_df: DataFrame,
        exclusions_df: DataFrame,
        prepared: PreparedTables | None = None,
    ) -> DataFrame:
        """Return features, labels and scores for the validation split, without refitting."""
        features_df = self.validation_features(
            claims_df, payments_df, exclusions_df, prepared
        )
        return self.classifier().score(features_df)

    def score_with_all(self, providers_df: DataFrame) -> DataFrame:
        """Score labelled, standardized providers, returning one row per provider and ``model``.

        ``risk`` ranks providers like ``score``, but avoids ties caused by saturated probabilities.
        """

        def score_with_family(family: str) -> DataFrame:
            scored_df = self.classifiers[family].score(providers_df)
            risk = F.col(get_prediction_columns(scored_df)[0]).alias("risk")
            model = F.lit(family).alias("model")
            return scored_df.select(model, "npi", LABEL, "score", "prediction", risk)

        return union_all(map(score_with_family, self.classifiers))

    def save(self, table: Table) -> None:
        """Atomically publish the model as a new version of the table."""
        spark = table.spark
        with table.new_folder() as version_dir:
            run_in_parallel(
                spark,
                lambda: self.state.save(version_dir),
                lambda: map_in_parallel(
                    spark,
                    lambda name: self.classifiers[name].save(
                        spark, f"{version_dir}/{name}"
                    ),
                    self.classifiers,
                ),
            )
            metadata = {
                "scaler": asdict(self.scaler),
                "families": list(self.classifiers),
            }
            write_json(
                spark,
                f"{version_dir}/model.json",
                {**metadata, "settings": self.settings},
            )

    @classmethod
    def load(cls, table: Table, family: str | None = None) -> ScreeningModel:
        """Load the latest published model, with all classifiers or only the one for ``family``."""
        spark = table.spark
        version_dir = table.latest_folder()
        metadata = read_json(spark, f"{version_dir}/model.json")
        families = [name for name in metadata["families"] if family in (None, name)]
        if not families:
            raise ValueError(
                f"{table.path} holds {', '.join(metadata['families'])}, not {family}."
            )
        classifiers = map_in_parallel(
            spark,
            lambda f: MODEL_FAMILIES[f].load(spark, f"{version_dir}/{f}"),
            families,
        )
        state = FeatureState.load(spark, version_dir)
        scaler = Scaler(**metadata["scaler"])
        return cls(state, scaler, classifiers, metadata.get("settings", {}))


def get_prediction_columns(scored_df: DataFrame) -> list[str]:
    """Return the classifier's output columns, most granular first. Tree models lack ``log_odds``."""
    return [
        name
        for name in ("log_odds", "score", "prediction")
        if name in scored_df.columns
    ]


def compare_models(scores_df: DataFrame) -> DataFrame:
    """Compute per-model metrics and ``is_best`` from :meth:`ScreeningModel.score_with_all` output."""
    return select_best_model(
        classification_metrics(scores_df, by=["model"], rank_by="risk")
    )
