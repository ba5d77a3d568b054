"""Streaming job entry points. Each processes all available files and returns its output table.

With ``follow``, a job keeps waiting for new files until it is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxscreen.models.screening_model import ScreeningModel
from rxscreen.sources.layouts import (
    EXCLUSION_UPDATES,
    EXCLUSIONS,
    NEW_CLAIMS,
    NEW_PAYMENTS,
)
from rxscreen.sources.store import Store, Table
from rxscreen.sources.tables import read_sources
from rxscreen.streaming import claims, payments, scores
from rxscreen.streaming.feeds import read_feed


def land_claims(
    spark: SparkSession, claims_feed: str, output_dir: str, follow: bool = False
) -> DataFrame:
    """Ingest the claims feed into a table exactly once, quarantining lines with a null NPI."""
    store = Store(spark, output_dir)
    stream = read_feed(spark, claims_feed, NEW_CLAIMS)
    claims.land_claims(stream, store, follow).awaitTermination()
    return claims.get_landed_claims_table(store).read()


def track_monthly_specialty_stats(
    spark: SparkSession, claims_feed: str, output_dir: str, follow: bool = False
) -> DataFrame:
    """Maintain prescribing statistics per specialty and submission month."""
    store = Store(spark, output_dir)
    stream = read_feed(spark, claims_feed, NEW_CLAIMS)
    claims.track_monthly_specialty_stats(stream, store, follow).awaitTermination()
    return claims.monthly_specialty_stats(store).read()


def alert_on_excluded_prescribers(
    spark: SparkSession,
    data_dir: str,
    claims_feed: str,
    output_dir: str,
    follow: bool = False,
) -> DataFrame:
    """Emit an alert for each claim line whose prescriber was excluded on the submission date."""
    store = Store(spark, output_dir)
    stream = read_feed(spark, claims_feed, NEW_CLAIMS)
    exclusion_sources = read_sources(spark, data_dir, EXCLUSIONS, EXCLUSION_UPDATES)
    claims.alert_on_excluded_prescribers(
        stream, *exclusion_sources, store, follow
    ).awaitTermination()
    return claims.get_claim_alerts_table(store).read()


def track_payment_totals(
    spark: SparkSession, payments_feed: str, output_dir: str, follow: bool = False
) -> DataFrame:
    """Maintain a running payment total for each recipient."""
    store = Store(spark, output_dir)
    stream = read_feed(spark, payments_feed, NEW_PAYMENTS)
    payments.track_payment_totals(stream, store, follow).awaitTermination()
    return payments.recipient_totals(store).read()


def track_provider_scores(
    spark: SparkSession,
    model_dir: str,
    claims_feed: str,
    payments_feed: str,
    output_dir: str,
    family: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain each prescriber's fraud score using a saved model.

    ``family`` selects the classifier when the model contains more than one.
    """
    store = Store(spark, output_dir)
    model = ScreeningModel.load(Table(spark, model_dir), family)
    streams = read_feed(spark, claims_feed, NEW_CLAIMS), read_feed(
        spark, payments_feed, NEW_PAYMENTS
    )
    scores.track_provider_scores(*streams, model, store, follow).awaitTermination()
    return scores.live_scores(store).read()
