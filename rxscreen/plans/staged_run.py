"""Resumable end-to-end screening pipeline."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from rxscreen.models.feature_state import (
    FeatureState,
    TrainingSet,
    select_feature_columns,
    select_drug_measures,
)
from rxscreen.models.naive_bayes import PARAMETER_SCHEMA
from rxscreen.models.screening_model import NAIVE_BAYES, ScreeningModel
from rxscreen.operators.features import specialty_fraud_counts, with_base_features
from rxscreen.operators.labels import (
    label_providers,
    train_valid_split,
    filter_train_split,
)
from rxscreen.plans.screening import NEW_SCORES_SCHEMA, new_provider_scores
from rxscreen.runtime import map_in_parallel, create_local_df
from rxscreen.sources.files import read_json, write_json
from rxscreen.sources.layouts import BASE_YEAR_SOURCES, NEW_YEAR_SOURCES
from rxscreen.sources.store import Store
from rxscreen.sources.tables import read_table, get_source_location

STAGES = ("labelled", "selection", "features", "model", "scores")
SOURCES = (*BASE_YEAR_SOURCES, *NEW_YEAR_SOURCES)

log = logging.getLogger(__name__)


def run_screening(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run or resume the screening pipeline on ``data_dir`` and return a per-stage report."""
    return ScreeningRun(spark, get_source_locations(data_dir), output_dir).run()


def get_source_locations(data_dir: str) -> dict[str, str]:
    """Map each pipeline source name to its location in ``data_dir``."""
    return {layout.name: get_source_location(data_dir, layout) for layout in SOURCES}


class ScreeningRun:
    """A five-stage pipeline that writes one table per stage, named after it, to ``output_dir``.

    A stage is complete once its table is published, and the table's label records the attempt
    that published it. All sources are validated on construction, before any stage starts.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: Mapping[str, str],
        output_dir: str | None = None,
    ):
        self.spark = spark
        self.locations = dict(locations)
        self.store = Store(spark, output_dir)
        sources = map_in_parallel(
            spark,
            lambda layout: read_table(spark, locations[layout.name], layout),
            SOURCES,
        )
        self.claims, self.payments, self.exclusions, *self.new_feeds = sources.values()
        self.saved_model = self.store.table(f"{NAIVE_BAYES}_model")
        self.attempts = self.store.table("attempts")
        self._refuse_other_sources()

    def run(self, approve: Callable[[str, DataFrame], None] | None = None) -> DataFrame:
        """Run the pending stages and return the :meth:`report`.

        ``approve`` is called with each stage's name and output, after writing but before
        publishing. If it raises, the attempt is aborted and the stage remains incomplete.
        """
        pending = [stage for stage in STAGES if not self.store.table(stage).exists()]
        if pending:
            attempt = self._record_attempt()
            for stage in pending:
                log.info("Attempt %d starts stage '%s'.", attempt, stage)
                self._run_stage(stage, attempt, approve)
        return self.report()

    def report(self) -> DataFrame:
        """Return one row per completed stage with its number, row count and publishing attempt."""
        tables = {stage: self.store.table(stage) for stage in STAGES}
        completed = [stage for stage in STAGES if tables[stage].exists()]
        row_counts = map_in_parallel(
            self.spark, lambda stage: tables[stage].read().count(), completed
        )
        rows = [
            (
                stage,
                STAGES.index(stage) + 1,
                n_rows,
                int(tables[stage].versions()[-1].label),
            )
            for stage, n_rows in row_counts.items()
        ]
        return create_local_df(
            self.spark, rows, "stage string, stage_no int, n_rows long, attempt int"
        )

    def _refuse_other_sources(self) -> None:
        if self.attempts.exists():
            previous_locations = read_json(
                self.spark, f"{self.attempts.latest_folder()}/sources.json"
            )
            if previous_locations != self.locations:
                raise ValueError(
                    f"{self.store.root} holds a run over other sources: {previous_locations}"
                )

    def _record_attempt(self) -> int:
        with self.attempts.new_folder() as attempt_dir:
            write_json(self.spark, f"{attempt_dir}/sources.json", self.locations)
        return len(self.attempts.versions())

    def _run_stage(
        self, stage: str, attempt: int, approve: Callable[[str, DataFrame], None] | None
    ) -> None:
        builders = (
            self._labelled,
            self._selection,
            self._features,
            self._model,
            self._scores,
        )
        df = builders[STAGES.index(stage)]()
        with self.store.table(stage).new_folder(
            label=str(attempt), schema=df.schema
        ) as stage_dir:
            df.write.parquet(stage_dir)
            if approve:
                approve(stage, self.spark.read.schema(df.schema).parquet(stage_dir))

    def _labelled(self) -> DataFrame:
        return label_providers(self.claims, self.payments, self.exclusions)

    def _selection(self) -> DataFrame:
        return select_drug_measures(self.claims, self.exclusions)

    def _features(self) -> DataFrame:
        providers = with_base_features(train_valid_split(self.store.read("labelled")))
        return select_feature_columns(
            self._feature_state().apply(providers, self.claims)
        )

    def _model(self) -> DataFrame:
        training = TrainingSet.from_features(
            self._feature_state(), self.store.read("features")
        )
        if not training.examples.has_both_classes:
            return create_local_df(self.spark, [], PARAMETER_SCHEMA)
        model = ScreeningModel.fit(training, [NAIVE_BAYES])
        model.save(self.saved_model)
        return model.classifier().parameters(self.spark)

    def _scores(self) -> DataFrame:
        if not self.saved_model.exists():
            return create_local_df(self.spark, [], NEW_SCORES_SCHEMA)
        return new_provider_scores(
            ScreeningModel.load(self.saved_model), *self.new_feeds
        )

    def _feature_state(self) -> FeatureState:
        train_providers = filter_train_split(
            train_valid_split(self.store.read("labelled"))
        )
        return FeatureState(
            self.store.read("selection"), specialty_fraud_counts(train_providers)
        )
