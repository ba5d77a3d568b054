"""Label-dependent features, and the pipeline that builds a training set from the raw sources."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from rxscreen.columns import BASE_FEATURES, LABEL, MEASURES, MODEL_FEATURES
from rxscreen.models.scaling import TrainingExamples
from rxscreen.operators.drug_features import build_drug_cells, join_drug_features
from rxscreen.operators.drug_selection import drug_ttest, significant_drug_measures
from rxscreen.operators.features import (
    select_model_columns,
    specialty_fraud_counts,
    join_specialty_weight,
    with_base_features,
)
from rxscreen.operators.joins import join_lookup
from rxscreen.operators.labels import (
    label_claims,
    build_profiles_with_payments,
    build_profiles_from_feeds,
    train_valid_split,
    filter_train_split,
    with_label,
)
from rxscreen.operators.prepare import MISSING_TEXT, union_all
from rxscreen.operators.profiles import distinct_providers, build_unique_profiles
from rxscreen.runtime import run_in_parallel, map_in_parallel, materialize

SELECTED_PAIRS_SCHEMA = (
    "drug_name string, measure string, n0 long, n1 long, sum0 decimal(32,2), sum1 decimal(32,2), "
    "mean0 double, mean1 double, df long, t double, p double, feature string, "
    "higher_in_fraud boolean"
)
SPECIALTY_COUNTS_SCHEMA = "specialty string, spec_weight long"


def build_base_features(
    profiles: DataFrame, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Return specialty, state, the 13 base features and ``keep_columns`` for each provider.

    ``profiles`` must have one row per provider and include payments.
    """
    categorical = ["specialty", "state"]
    features = with_base_features(profiles).select(
        "npi", *categorical, *BASE_FEATURES, *keep_columns
    )
    return features.fillna(MISSING_TEXT, categorical)


def build_feed_features(claims: DataFrame, payments: DataFrame) -> DataFrame:
    """Build label-free features for every provider in unlabelled feeds, ignoring duplicates."""
    return build_base_features(build_profiles_from_feeds(claims, payments))


def build_labelled_features(
    claims: DataFrame,
    payments: DataFrame,
    exclusions: DataFrame,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Build label-free features for every provider and add ``is_fraud`` and ``split``."""
    features = build_base_features(
        build_profiles_with_payments(claims, payments, profiles)
    )
    return train_valid_split(with_label(features, exclusions))


def get_labelled_specialties(claims: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return each provider's specialty with ``is_fraud`` and ``split``."""
    providers = distinct_providers(claims, one_per_npi=True, attributes=["specialty"])
    return train_valid_split(with_label(providers.fillna(MISSING_TEXT), exclusions))


def get_training_lines(claims: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the labelled claim lines of the providers in the training split."""
    return filter_train_split(train_valid_split(label_claims(claims, exclusions)))


def select_drug_measures(
    claims: DataFrame, exclusions: DataFrame | Mapping[int, DataFrame]
) -> DataFrame:
    """Select the (drug, measure) pairs on which excluded training providers differ significantly.

    If ``exclusions`` is keyed by version, the pairs for every ``version`` are selected in a single
    pass over the claims.
    """
    if isinstance(exclusions, Mapping):
        tests = drug_ttest(
            _get_training_lines_by_version(claims, exclusions), by=["version"]
        )
        return significant_drug_measures(tests)
    return significant_drug_measures(drug_ttest(get_training_lines(claims, exclusions)))


def _get_training_lines_by_version(
    claims: DataFrame, exclusions: Mapping[int, DataFrame]
) -> DataFrame:
    """Return one row per training line and ``version``, with that version's label."""
    lines = claims
    for version, version_exclusions in exclusions.items():
        lines = get_training_lines(lines, version_exclusions).withColumnRenamed(
            LABEL, f"label_{version}"
        )
    stack_args = ", ".join(f"{version}, label_{version}" for version in exclusions)
    stack_sql = f"stack({len(exclusions)}, {stack_args}) AS (version, {LABEL})"
    return lines.selectExpr("drug_name", *MEASURES, stack_sql)


@dataclass(frozen=True)
class FeatureState:
    """State fitted on the training labels: selected (drug, measure) pairs and specialty counts."""

    selected: DataFrame
    specialty_counts: DataFrame

    def apply(
        self,
        providers: DataFrame,
        claims: DataFrame,
        shared_cells: DataFrame | None = None,
    ) -> DataFrame:
        """Add the drug features and ``spec_weight`` to providers with label-free features.

        To avoid scanning the claims, pass ``shared_cells``: drug cells precomputed from the claims
        for a superset of the selected pairs.
        """
        if shared_cells is not None:
            selected_features = self.selected.select("feature")
            cells = join_lookup(
                shared_cells, selected_features, ["feature"], "left_semi"
            )
            return self.apply_cells(providers, cells)
        weighted, cells = run_in_parallel(
            providers.sparkSession,
            lambda: join_specialty_weight(providers, self.specialty_counts),
            lambda: build_drug_cells(claims, self.selected, by_provider=True),
        )
        return join_drug_features(weighted, cells)

    def apply_cells(self, providers: DataFrame, cells: DataFrame) -> DataFrame:
        """Add the same features as :meth:`apply`, using precomputed cells of the selected pairs."""
        return join_drug_features(
            join_specialty_weight(providers, self.specialty_counts), cells
        )

    def save(self, path: str) -> None:
        """Write both tables as Parquet under ``path``."""
        run_in_parallel(
            self.selected.sparkSession,
            lambda: self.selected.write.parquet(f"{path}/selected_pairs"),
            lambda: self.specialty_counts.write.parquet(f"{path}/specialty_counts"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureState:
        """Read the tables written by :meth:`save`."""
        return cls(
            spark.read.schema(SELECTED_PAIRS_SCHEMA).parquet(f"{path}/selected_pairs"),
            spark.read.schema(SPECIALTY_COUNTS_SCHEMA).parquet(
                f"{path}/specialty_counts"
            ),
        )


def fit_feature_state(
    claims: DataFrame,
    payments: DataFrame,
    exclusions: DataFrame,
    profiles: DataFrame | None = None,
    pairs: DataFrame | None = None,
) -> tuple[FeatureState, DataFrame]:
    """Fit the feature state on the training split.

    Returns the state and the materialized output of :func:`build_labelled_features`. ``pairs`` is
    the materialized output of :func:`select_drug_measures`, if it has already been computed.
    """
    providers, selected = run_in_parallel(
        claims.sparkSession,
        lambda: materialize(
            build_labelled_features(claims, payments, exclusions, profiles)
        ),
        lambda: (
            materialize(select_drug_measures(claims, exclusions))
            if pairs is None
            else pairs
        ),
    )
    return (
        FeatureState(selected, specialty_fraud_counts(filter_train_split(providers))),
        providers,
    )


@dataclass(frozen=True)
class PreparedTables:
    """Materialized tables that let a multi-model job avoid rescanning its sources for each model.

    ``providers`` holds the label-free features, and ``cells`` covers the pairs of all the models.
    For labelled sources, ``state`` is the feature state fitted on them. Functions that receive both
    these tables and their original sources read only the tables.
    """

    providers: DataFrame
    cells: DataFrame
    state: FeatureState | None = None


def prepare_versions(
    claims: DataFrame, sources: Mapping[int, Sequence[DataFrame]]
) -> dict[int, PreparedTables]:
    """Prepare tables for each version of the labelled sources. All must share ``claims``."""
    exclusions = {
        version: version_exclusions
        for version, (_, _, version_exclusions) in sources.items()
    }
    profiles, pairs = run_in_parallel(
        claims.sparkSession,
        lambda: materialize(build_unique_profiles(claims)),
        lambda: materialize(select_drug_measures(claims, exclusions)),
    )

    def fit_version(version: int) -> tuple[FeatureState, DataFrame]:
        version_pairs = pairs.filter(pairs["version"] == version).drop("version")
        state, providers = fit_feature_state(*sources[version], profiles, version_pairs)
        return (
            replace(state, specialty_counts=materialize(state.specialty_counts)),
            providers,
        )

    fitted = map_in_parallel(claims.sparkSession, fit_version, sources)
    cells = _materialize_shared_cells(claims, [state for state, _ in fitted.values()])
    return {
        v: PreparedTables(providers, cells, state)
        for v, (state, providers) in fitted.items()
    }


def prepare_feeds(
    claims: DataFrame, payments: DataFrame, states: Iterable[FeatureState]
) -> PreparedTables:
    """Prepare tables from unlabelled feeds for models that use any of the given ``states``."""
    providers, cells = run_in_parallel(
        claims.sparkSession,
        lambda: materialize(build_feed_features(claims, payments)),
        lambda: _materialize_shared_cells(claims, states),
    )
    return PreparedTables(providers, cells)


def _materialize_shared_cells(
    claims: DataFrame, states: Iterable[FeatureState]
) -> DataFrame:
    selected = union_all(state.selected for state in states)
    return materialize(build_drug_cells(claims, selected, by_provider=True))


def fit_feature_table(
    claims: DataFrame,
    payments: DataFrame,
    exclusions: DataFrame,
    prepared: PreparedTables | None = None,
) -> tuple[FeatureState, DataFrame]:
    """Fit the feature state on the training providers and apply it to all providers.

    Every fitted step uses the same split, so validation labels cannot leak into the features.
    """
    if prepared is None:
        state, providers = fit_feature_state(claims, payments, exclusions)
        cells = None
    else:
        state = prepared.state
        providers = prepared.providers
        cells = prepared.cells
    return state, select_feature_columns(state.apply(providers, claims, cells))


def select_feature_columns(features: DataFrame) -> DataFrame:
    """Select the feature table's columns in schema order."""
    numeric = [*MODEL_FEATURES, "drug_mean", "drug_variance"]
    return select_model_columns(features, ["npi", "specialty", "split"], numeric)


@dataclass(frozen=True)
class TrainingSet:
    """Standardized features for all ``providers``, with the fitted state and training examples."""

    state: FeatureState
    examples: TrainingExamples
    providers: DataFrame

    @classmethod
    def from_sources(
        cls,
        claims: DataFrame,
        payments: DataFrame,
        exclusions: DataFrame,
        prepared: PreparedTables | None = None,
    ) -> TrainingSet:
        """Build the features, split the providers and fit the scaler."""
        state, features = fit_feature_table(claims, payments, exclusions, prepared)
        model_features = select_model_columns(
            features, ["npi", "split"], MODEL_FEATURES
        )
        return cls.from_features(state, materialize(model_features))

    @classmethod
    def from_features(cls, state: FeatureState, features: DataFrame) -> TrainingSet:
        """Fit the scaler on the training split of a stored or materialized feature table."""
        examples = TrainingExamples.from_rows(
            filter_train_split(features), MODEL_FEATURES
        )
        return cls(state, examples, examples.scaler.standardize(features))
