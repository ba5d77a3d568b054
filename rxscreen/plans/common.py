"""The first steps that many batch jobs share."""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rxscreen.models.feature_state import TrainingSet
from rxscreen.models.scaling import MissingClassError
from rxscreen.runtime import create_local_df
from rxscreen.sources.layouts import BASE_YEAR_SOURCES
from rxscreen.sources.tables import read_sources

Job = Callable[..., DataFrame]

log = logging.getLogger(__name__)


def load_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    """The training set of the base year."""
    return TrainingSet.from_sources(*read_sources(spark, data_dir, *BASE_YEAR_SOURCES))


def empty_on_missing_class(schema: str) -> Callable[[Job], Job]:
    """Make a job warn and return no rows, with this schema, where no classifier can be fitted."""

    def decorate(job: Job) -> Job:
        @functools.wraps(job)
        def guarded(spark: SparkSession, *args, **kwargs) -> DataFrame:
            try:
                return job(spark, *args, **kwargs)
            except MissingClassError as error:
                log.warning("%s has no result. %s", job.__name__, error)
                return create_local_df(spark, [], schema)

        return guarded

    return decorate
