"""Record linkage across sources by name and location, and audits of match quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxscreen.columns import LABEL, NAME_AND_LOCATION_COLUMNS, PAYMENT_TOTAL
from rxscreen.functions.keys import all_not_null, has_npi
from rxscreen.functions.numeric import to_dollars
from rxscreen.operators.components import connected_components
from rxscreen.operators.joins import Lookup, join_lookup
from rxscreen.operators.labels import with_label
from rxscreen.operators.payments import payment_total_aggs, prepare_join_keys
from rxscreen.operators.prepare import uppercase_columns
from rxscreen.runtime import run_in_parallel, materialize, create_local_df

LINK_STATUSES = ("exact", "case_only", "ambiguous", "unmatched", "incomplete")

# Recipients and providers share a block when these columns are equal after trimming.
BLOCKING_KEY = ("first_name", "city", "state")
# Pairwise comparison in a block of this size costs at most 64 comparisons per name.
MAX_COMPARED_BLOCK = 256


def audit_payment_link(payments: DataFrame, providers: DataFrame) -> DataFrame:
    """Summarize payment counts and amounts by match status against ``providers``.

    ``providers`` must have one row per npi. ``credited_amount`` counts an amount once per
    matching provider, as the payment join does.
    """
    raw_key = F.struct(*NAME_AND_LOCATION_COLUMNS)
    provider_counts = (
        prepare_join_keys(providers.withColumn("spelling", raw_key))
        .groupBy(*NAME_AND_LOCATION_COLUMNS)
        .agg(
            F.count("*").alias("n_providers"),
            F.min("spelling").alias("provider_spelling"),
        )
    )
    recipients = payments.groupBy(*NAME_AND_LOCATION_COLUMNS).agg(*payment_total_aggs())
    recipients = uppercase_columns(
        recipients.withColumn("spelling", raw_key), NAME_AND_LOCATION_COLUMNS
    )
    status = (
        F.when(~all_not_null(NAME_AND_LOCATION_COLUMNS), "incomplete")
        .when(F.col("n_providers").isNull(), "unmatched")
        .when(F.col("n_providers") > 1, "ambiguous")
        .when(F.col("spelling") == F.col("provider_spelling"), "exact")
        .otherwise("case_only")
    )
    status_totals = (
        join_lookup(
            recipients, provider_counts, NAME_AND_LOCATION_COLUMNS, costly_facts=True
        )
        .groupBy(status.alias("status"))
        .agg(
            F.sum("n_payments").alias("n_payments"),
            to_dollars(F.sum(PAYMENT_TOTAL)).alias("total_amount"),
            to_dollars(F.sum(F.col(PAYMENT_TOTAL) * F.col("n_providers"))).alias(
                "credited_amount"
            ),
        )
    )
    statuses = create_local_df(
        payments.sparkSession, zip(LINK_STATUSES), "status string"
    )
    return statuses.join(status_totals, "status", "left").fillna(0)


def propose_fuzzy_links(totals: DataFrame, providers: DataFrame) -> DataFrame:
    """Return all fuzzy provider matches for each recipient that has no exact match.

    A fuzzy match has the same first name, city and state, and a last name within edit distance 1,
    all after trimming. ``totals`` must have one row per recipient.

    Most blocks are small, so their last names are compared pairwise. In skewed blocks that would
    be quadratic work for a single task, so they are joined on deletion variants instead.
    """
    provider_keys, totals = run_in_parallel(
        providers.sparkSession,
        lambda: materialize(
            prepare_join_keys(providers).select("npi", *NAME_AND_LOCATION_COLUMNS)
        ),
        lambda: materialize(
            totals.select(
                *NAME_AND_LOCATION_COLUMNS, F.col(PAYMENT_TOTAL).cast("double")
            )
        ),
    )
    # Hash collisions merge block counts, which affects only the matching strategy, not the result.
    block_hash = F.hash(*map(F.trim, BLOCKING_KEY))
    totals, provider_keys = sides = [
        side.withColumn("block", block_hash) for side in (totals, provider_keys)
    ]
    block_sizes = (
        totals.select("block")
        .union(provider_keys.select("block"))
        .groupBy("block")
        .count()
    )
    skewed_blocks = Lookup.of(
        materialize(
            block_sizes.filter(F.col("count") > MAX_COMPARED_BLOCK).drop("count")
        )
    )
    small_block_dfs, skewed_block_dfs = (
        [
            join_lookup(side, skewed_blocks, ["block"], how).drop("block")
            for side in sides
        ]
        for how in ("left_anti", "left_semi")
    )
    output_cols = (
        *NAME_AND_LOCATION_COLUMNS,
        "npi",
        "edit_distance",
        "n_candidates",
        PAYMENT_TOTAL,
    )
    links = _match_small_blocks(*small_block_dfs).select(*output_cols)
    return links.union(_match_skewed_blocks(*skewed_block_dfs).select(*output_cols))


def _match_small_blocks(totals: DataFrame, providers: DataFrame) -> DataFrame:
    """Compare each recipient with all providers in its block, shuffling each side only once."""
    provider_cols = {name: f"provider_{name}" for name in NAME_AND_LOCATION_COLUMNS}
    same_block = [F.trim(name) == F.trim(provider_cols[name]) for name in BLOCKING_KEY]
    distance = F.levenshtein(F.trim("last_name"), F.trim(provider_cols["last_name"]), 1)
    is_exact = F.expr(
        " AND ".join(
            f"{name} = {provider_cols[name]}" for name in NAME_AND_LOCATION_COLUMNS
        )
    )
    # Including the blocking key lets the window reuse the join's partitioning.
    recipient_window = Window.partitionBy(
        *map(F.trim, BLOCKING_KEY), *NAME_AND_LOCATION_COLUMNS
    )
    return (
        totals.join(
            providers.withColumnsRenamed(provider_cols).hint("merge"), same_block
        )
        .withColumn("edit_distance", distance)
        .filter("edit_distance >= 0")
        .select(
            "*",
            F.count("*").over(recipient_window).alias("n_candidates"),
            F.bool_or(is_exact).over(recipient_window).alias("is_matched"),
        )
        .filter("NOT is_matched")
    )


def _match_skewed_blocks(totals: DataFrame, providers: DataFrame) -> DataFrame:
    """Match using :func:`_near_names`, distributing even a single hot block or name across tasks."""
    providers = materialize(providers)
    trimmed_key = F.struct(
        *(F.trim(name).alias(name) for name in NAME_AND_LOCATION_COLUMNS)
    )
    unmatched = totals.join(
        providers.drop("npi").distinct(), list(NAME_AND_LOCATION_COLUMNS), "left_anti"
    )
    recipients = materialize(unmatched.withColumn("recipient", trimmed_key))
    providers = providers.select("npi", trimmed_key.alias("provider"))

    name_pairs = _near_names(
        recipients.select("recipient").distinct(),
        providers.select("provider").distinct(),
    )
    candidates = materialize(
        join_lookup(providers, name_pairs, ["provider"], "inner").drop("provider")
    )
    candidate_counts = candidates.groupBy("recipient").agg(
        F.count("*").alias("n_candidates")
    )
    recipients_with_counts = join_lookup(
        recipients, candidate_counts, ["recipient"], "inner"
    )
    return join_lookup(candidates, recipients_with_counts, ["recipient"], "inner")


def _near_names(recipients: DataFrame, providers: DataFrame) -> DataFrame:
    """Pair distinct ``recipient`` and ``provider`` names with ``edit_distance`` 0 or 1.

    Uses symmetric deletion: two last names within one edit become equal after deleting at most
    one character from each. Joining on these variants makes the cost scale with the number of near
    matches, even when many people share a first name and city. That join shuffles only hashes;
    each candidate pair is then verified against the actual names.
    """

    def explode_deletion_variants(df: DataFrame, side: str) -> DataFrame:
        last_name = f"{side}.last_name"
        variant_expr = f"concat(left({last_name}, cut), substr({last_name}, cut + 2))"
        return df.selectExpr(
            "*", f"explode(sequence(0, length({last_name}))) AS cut"
        ).selectExpr(
            f"{side}_id",
            f"xxhash64({side}.first_name, {side}.city, {side}.state, {variant_expr}) AS form",
        )

    recipients = recipients.withColumn("recipient_id", F.xxhash64("recipient"))
    providers = providers.withColumn("provider_id", F.xxhash64("provider"))
    candidate_pairs = (
        explode_deletion_variants(providers, "provider")
        # Force a sort-merge join: the optimizer ignores the explode's fan-out and might broadcast.
        .join(explode_deletion_variants(recipients, "recipient").hint("merge"), "form")
        .select("recipient_id", "provider_id")
        .distinct()
    )
    same_block = (f"recipient.{name} = provider.{name}" for name in BLOCKING_KEY)
    distance = (
        "levenshtein(recipient.last_name, provider.last_name, 1) AS edit_distance"
    )
    return (
        candidate_pairs.join(recipients, "recipient_id")
        .join(providers, "provider_id")
        .selectExpr("recipient", "provider", distance)
        .filter(" AND ".join(["edit_distance >= 0", *same_block]))
    )


def group_recipient_profiles(payments: DataFrame) -> DataFrame:
    """Group profile ids into connected components linked by a shared name and location.

    Returns one row per id, with its group's smallest id, size and total payments.
    """
    id_col = "physician_profile_id"
    payments_with_id = payments.filter(F.col(id_col).isNotNull())
    aliases = materialize(
        prepare_join_keys(payments_with_id)
        .select(id_col, *NAME_AND_LOCATION_COLUMNS)
        .distinct()
    )
    # Linking each id to the smallest id with the same key connects them without an all-pairs join.
    grouped = aliases.groupBy(*NAME_AND_LOCATION_COLUMNS)
    hubs = grouped.agg(F.min(id_col).alias("hub"), F.count("*").alias("n")).filter(
        "n > 1"
    )
    edges = join_lookup(aliases, hubs, NAME_AND_LOCATION_COLUMNS, "inner")
    roots = connected_components(edges.select(id_col, "hub")).withColumnRenamed(
        "node", id_col
    )

    amounts = payments_with_id.groupBy(id_col).agg(
        F.sum("total_payment").alias("amount")
    )
    members = materialize(
        amounts.join(roots, id_col, "left").select(
            id_col, F.coalesce("root", id_col).alias("group_id"), "amount"
        )
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        to_dollars(F.sum("amount")).alias("group_payment_sum"),
    )
    return join_lookup(members.drop("amount"), groups, ["group_id"], "inner")


def match_exclusions_by_name(providers: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the providers whose name and location match an exclusion that has no NPI."""
    exclusion_stats = (
        prepare_join_keys(exclusions.filter(~has_npi()))
        .groupBy(*NAME_AND_LOCATION_COLUMNS)
        .agg(F.count("*").alias("n_entries"), F.min("excldate").alias("first_excldate"))
    )
    provider_keys = prepare_join_keys(providers).select(
        "npi", *NAME_AND_LOCATION_COLUMNS
    )
    matches = materialize(
        join_lookup(
            provider_keys,
            exclusion_stats,
            NAME_AND_LOCATION_COLUMNS,
            "inner",
            costly_facts=True,
        )
    )
    same_name_counts = matches.groupBy(*NAME_AND_LOCATION_COLUMNS).agg(
        (F.count("*") - 1).alias("n_namesakes")
    )
    return with_label(
        join_lookup(matches, same_name_counts, NAME_AND_LOCATION_COLUMNS), exclusions
    ).select(
        "npi",
        "n_entries",
        "first_excldate",
        "n_namesakes",
        (F.col(LABEL) == 1).alias("already_labelled"),
    )
