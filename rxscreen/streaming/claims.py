"""Streaming jobs for the claims feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxscreen.columns import COST, MEASURES
from rxscreen.functions.keys import utc_date
from rxscreen.incremental.exclusions import build_exclusion_periods
from rxscreen.incremental.merge import find_already_ingested_lines
from rxscreen.operators.joins import join_lookup
from rxscreen.operators.profiles import line_total_aggs, totals_to_statistics
from rxscreen.runtime import run_in_parallel, materialize
from rxscreen.sources.store import Store, Table
from rxscreen.streaming.feeds import deduplicate_stream, start_streaming_query


def get_landed_claims_table(store: Store) -> Table:
    """Return the table that :func:`land_claims` appends to."""
    return store.table("landed_claims")


def land_claims(
    claims: DataFrame, store: Store, follow: bool = False
) -> StreamingQuery:
    """Ingest each claim line exactly once, quarantining lines with a null NPI."""
    landed_table = get_landed_claims_table(store)
    quarantine_table = store.table("landed_claims_quarantine")

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        missing_npi_df = batch_df.filter("npi IS NULL").withColumn(
            "reason", F.lit("no_npi")
        )
        run_in_parallel(
            store.spark,
            lambda: landed_table.add(batch_df.filter("npi IS NOT NULL"), batch_id),
            lambda: quarantine_table.add(missing_npi_df, batch_id),
        )

    dated_claims = claims.withColumn("submitted_date", utc_date("submitted_at")).drop(
        "submitted_at"
    )
    return start_streaming_query(
        deduplicate_stream(dated_claims, ["line_no"]),
        store,
        "land_claims",
        write_batch,
        follow,
    )


def monthly_specialty_stats(store: Store) -> Table:
    """Return the table that :func:`track_monthly_specialty_stats` upserts into."""
    return store.table("monthly_specialty_stats", key=["month_start", "specialty"])


def track_monthly_specialty_stats(
    claims: DataFrame, store: Store, follow: bool = False
) -> StreamingQuery:
    """Maintain statistics per specialty and UTC month. Late lines update their submission month."""
    month_start = F.trunc(utc_date("submitted_at"), "month").alias("month_start")
    valid_claims = claims.filter("submitted_at IS NOT NULL AND specialty IS NOT NULL")
    claim_lines = deduplicate_stream(
        valid_claims.select("line_no", month_start, "specialty", *MEASURES), ["line_no"]
    )
    totals = claim_lines.groupBy("month_start", "specialty").agg(*line_total_aggs())
    table = monthly_specialty_stats(store)
    return start_streaming_query(
        totals_to_statistics(totals), store, "monthly_specialty_stats", table, follow
    )


def get_claim_alerts_table(store: Store) -> Table:
    """Return the table that :func:`alert_on_excluded_prescribers` appends to."""
    return store.table("excluded_claim_alerts")


def alert_on_excluded_prescribers(
    claims: DataFrame,
    exclusions: DataFrame,
    updates: DataFrame,
    store: Store,
    follow: bool = False,
) -> StreamingQuery:
    """Emit one alert for each claim line whose prescriber was excluded on the submission date.

    Alerts are rare, so the query is stateless: redelivered lines are deduplicated against the
    existing alerts table.
    """
    exclusion_periods = materialize(build_exclusion_periods(exclusions, updates))
    alerts_table = get_claim_alerts_table(store)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        alerts_df = (
            join_lookup(batch_df, exclusion_periods, ["npi"], "inner")
            .filter("first_day IS NULL OR first_day <= submitted_date")
            .filter("end_day IS NULL OR submitted_date < end_day")
            .drop("first_day", "end_day")
            .distinct()
        )
        if alerts_table.exists():
            alerts_df = materialize(alerts_df)
            alerts_df = alerts_df.join(
                find_already_ingested_lines(alerts_df, alerts_table.read()),
                "line_no",
                "left_anti",
            )
        alerts_table.add(alerts_df.sortWithinPartitions("line_no"), batch_id)

    claim_lines = claims.filter("submitted_at IS NOT NULL AND npi != 0").select(
        "line_no",
        "npi",
        "drug_name",
        COST,
        utc_date("submitted_at").alias("submitted_date"),
    )
    return start_streaming_query(
        claim_lines, store, "excluded_claim_alerts", write_batch, follow
    )
