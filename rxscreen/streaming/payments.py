"""Streaming jobs for the industry payments feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxscreen.columns import NAME_AND_LOCATION_COLUMNS, PAYMENT_TOTAL
from rxscreen.operators.payments import payment_total_aggs, prepare_join_keys
from rxscreen.operators.prepare import cast_columns
from rxscreen.sources.store import Store, Table
from rxscreen.streaming.feeds import deduplicate_stream, start_streaming_query


def recipient_totals(store: Store) -> Table:
    """Return the table that :func:`track_payment_totals` upserts into."""
    return store.table("recipient_totals", key=NAME_AND_LOCATION_COLUMNS)


def track_payment_totals(
    payments: DataFrame, store: Store, follow: bool = False
) -> StreamingQuery:
    """Maintain each recipient's payment count, total amount and latest payment date."""
    projected_df = payments.select(
        "record_id", *NAME_AND_LOCATION_COLUMNS, "total_payment", "date_of_payment"
    )
    totals = (
        deduplicate_stream(prepare_join_keys(projected_df), ["record_id"])
        .groupBy(*NAME_AND_LOCATION_COLUMNS)
        .agg(*payment_total_aggs(), F.max("date_of_payment").alias("last_payment_date"))
    )
    output_df = cast_columns(totals, {PAYMENT_TOTAL: "double"})
    return start_streaming_query(
        output_df, store, "recipient_totals", recipient_totals(store), follow
    )
