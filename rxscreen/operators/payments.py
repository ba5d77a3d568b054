"""Aggregate industry payments and join them on name and location, since they have no NPI."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxscreen.columns import NAME_AND_LOCATION_COLUMNS, PAYMENT_TOTAL
from rxscreen.functions.keys import all_not_null
from rxscreen.operators.joins import join_lookup
from rxscreen.operators.ordering import rank_descending
from rxscreen.operators.prepare import uppercase_columns
from rxscreen.runtime import materialize


def prepare_join_keys(df: DataFrame, normalize_keys: bool = True) -> DataFrame:
    """Drop rows with a null name or location key and, by default, uppercase the keys."""
    valid_df = df.filter(all_not_null(NAME_AND_LOCATION_COLUMNS))
    return (
        uppercase_columns(valid_df, NAME_AND_LOCATION_COLUMNS)
        if normalize_keys
        else valid_df
    )


def payment_total_aggs() -> list[Column]:
    """Return aggregates for the payment count and exact sum (0 if all amounts are null)."""
    return [
        F.expr("count(*) AS n_payments"),
        F.expr(f"coalesce(sum(total_payment), 0) AS {PAYMENT_TOTAL}"),
    ]


def payment_totals(payments: DataFrame, normalize_keys: bool = True) -> DataFrame:
    """Compute ``n_payments`` and the exact ``total_payment_sum`` per name and location."""
    return (
        prepare_join_keys(payments, normalize_keys)
        .groupBy(*NAME_AND_LOCATION_COLUMNS)
        .agg(*payment_total_aggs())
    )


def rank_payments(totals: DataFrame) -> DataFrame:
    """Add ``payment_rank``, where 1 is the highest total and ties share a rank."""
    return rank_descending(materialize(totals), PAYMENT_TOTAL, "payment_rank")


def join_payments(
    profiles: DataFrame,
    totals: DataFrame,
    normalize_keys: bool = True,
    exact: bool = False,
    stored: bool = False,
) -> DataFrame:
    """Left join ``total_payment_sum`` onto the profiles by name and location.

    Providers with the same join key each get the full total. ``normalize_keys`` must match the
    setting used to build ``totals``. The total is a double, or a decimal if ``exact`` is set.
    Set ``stored`` if the profiles are already a table, so the join need not materialize them.
    """
    join_keys = {f"_{name}": name for name in NAME_AND_LOCATION_COLUMNS}
    key_template = "upper({})" if normalize_keys else "{}"
    keyed_profiles = profiles.selectExpr(
        "*",
        *(f"{key_template.format(name)} AS {key}" for key, name in join_keys.items()),
    )
    lookup = totals.selectExpr(
        *(f"{name} AS {key}" for key, name in join_keys.items()),
        PAYMENT_TOTAL if exact else f"DOUBLE({PAYMENT_TOTAL}) AS {PAYMENT_TOTAL}",
    )
    return join_lookup(
        keyed_profiles, lookup, list(join_keys), costly_facts=not stored
    ).drop(*join_keys)
