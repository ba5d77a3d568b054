"""Data quality checks within and across sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxscreen.columns import ATTRIBUTE_COLUMNS, COST, NAME_AND_LOCATION_COLUMNS
from rxscreen.functions.keys import has_npi
from rxscreen.functions.numeric import to_dollars, null_to_zero
from rxscreen.operators.joins import join_lookup
from rxscreen.operators.payments import prepare_join_keys
from rxscreen.operators.prepare import MISSING_TEXT
from rxscreen.runtime import materialize


def find_attribute_conflicts(claims: DataFrame) -> DataFrame:
    """Find providers with inconsistent name, location or specialty, and the first conflict line."""
    variants = materialize(
        claims.filter("npi IS NOT NULL")
        .groupBy("npi", *ATTRIBUTE_COLUMNS)
        .agg(F.count("*").alias("n_lines"), F.min("line_no").alias("line_no"))
    )

    def has_multiple_values(columns: Sequence[str]) -> Column:
        return F.min(F.struct(*columns)) != F.max(F.struct(*columns))

    conflicts = (
        variants.groupBy("npi")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.count("*").alias("n_variants"),
            has_multiple_values(["first_name", "last_name"]).alias("name_differs"),
            has_multiple_values(["city", "state"]).alias("place_differs"),
            has_multiple_values(["specialty"]).alias("specialty_differs"),
        )
        .filter("n_variants > 1")
    )
    # Spark's window group limit keeps only two variants per provider before the shuffle.
    provider_window = Window.partitionBy("npi").orderBy("line_no")
    first_conflicts = (
        variants.withColumn("place", F.row_number().over(provider_window))
        .filter("place = 2")
        .selectExpr("npi", "line_no AS first_conflict_line")
    )
    return conflicts.join(first_conflicts, "npi")


def exclusion_coverage(exclusions: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute the entry count, matched prescribers and their drug cost per exclusion type."""
    entry_counts = exclusions.groupBy(
        F.coalesce("excltype", F.lit(MISSING_TEXT)).alias("excltype"),
        F.when(has_npi(), F.col("npi")).alias("npi"),
    ).agg(F.count("*").alias("n"))
    provider_costs = claims.groupBy("npi").agg(null_to_zero(F.sum(COST)).alias("cost"))
    return (
        join_lookup(entry_counts, provider_costs, ["npi"])
        .groupBy("excltype")
        .agg(
            F.sum("n").alias("n_entries"),
            F.expr("sum(IF(npi IS NULL, n, 0)) AS n_without_npi"),
            F.count("npi").alias("n_npis"),
            F.count("cost").alias("n_prescribers"),
            to_dollars(F.sum("cost")).alias("prescriber_drug_cost"),
        )
    )


def reconcile_claims(claims: DataFrame, summary: DataFrame) -> DataFrame:
    """Reconcile each provider's claim line totals with its summary row and assign a ``status``."""
    line_totals = (
        claims.filter("npi IS NOT NULL")
        .groupBy("npi")
        .agg(
            null_to_zero(F.sum("total_claim_count")).alias("lines_count"),
            null_to_zero(F.sum(COST)).alias("lines_cost"),
        )
    )
    summary_totals = summary.selectExpr(
        "npi",
        "total_claim_count AS summary_count",
        f"{COST} AS summary_cost",
        "true AS summarised",
    )
    status_expr = """
        CASE WHEN summarised IS NULL THEN 'claims_only'
             WHEN lines_count IS NULL THEN 'summary_only'
             WHEN summary_count IS NULL OR summary_cost IS NULL THEN 'unknown'
             WHEN lines_count > summary_count OR lines_cost > summary_cost THEN 'lines_exceed'
             WHEN lines_count = summary_count AND lines_cost = summary_cost THEN 'equal'
             ELSE 'lines_below'
        END
    """
    return line_totals.join(summary_totals, "npi", "full").selectExpr(
        "npi",
        "lines_count AS lines_claim_count",
        "summary_count AS summary_claim_count",
        "DOUBLE(lines_cost) AS lines_drug_cost",
        "DOUBLE(summary_cost) AS summary_drug_cost",
        f"{status_expr} AS status",
    )


def find_duplicate_payments(payments: DataFrame) -> DataFrame:
    """Find payments with the same recipient, date and amount, and total the duplicated amount."""
    return (
        prepare_join_keys(payments)
        .filter("date_of_payment IS NOT NULL AND total_payment IS NOT NULL")
        .groupBy(*NAME_AND_LOCATION_COLUMNS, "date_of_payment", "total_payment")
        .agg(
            F.count("*").alias("n_records"), F.min("record_id").alias("first_record_id")
        )
        .filter("n_records > 1")
        .withColumn(
            "extra_amount", to_dollars(F.expr("total_payment * (n_records - 1)"))
        )
    )
