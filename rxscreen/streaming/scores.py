"""Streaming fraud scoring over the claim and payment feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxscreen.columns import (
    ATTRIBUTE_COLUMNS,
    MEASURES,
    NAME_AND_LOCATION_COLUMNS,
    PAYMENT_TOTAL,
)
from rxscreen.incremental.merge import (
    merge_into,
    get_name_index,
    get_provider_join_keys,
)
from rxscreen.models.feature_state import build_base_features
from rxscreen.models.screening_model import ScreeningModel, get_prediction_columns
from rxscreen.operators.drug_features import (
    first_claim_per_drug,
    first_lines_to_cells,
    filter_selected_lines,
)
from rxscreen.operators.joins import Lookup
from rxscreen.operators.payments import join_payments, prepare_join_keys, payment_totals
from rxscreen.operators.profiles import (
    merge_provider_totals,
    compute_provider_totals,
    totals_to_statistics,
)
from rxscreen.runtime import run_in_parallel, materialize
from rxscreen.sources.store import Store, Table
from rxscreen.streaming.feeds import deduplicate_stream, start_streaming_query


def live_scores(store: Store) -> Table:
    """Return the scores table maintained by :func:`track_provider_scores`."""
    return store.table("live_scores", key=["npi"])


def track_provider_scores(
    claims: DataFrame,
    payments: DataFrame,
    model: ScreeningModel,
    store: Store,
    follow: bool = False,
) -> StreamingQuery:
    """Rescore providers with a fitted model as their claim lines and payments arrive.

    The feeds are unioned into one stream so each batch keeps claims, payments and scores in sync.
    """
    claim_lines = claims.select(
        "line_no", "npi", *ATTRIBUTE_COLUMNS, "drug_name", *MEASURES
    )
    payment_amounts = prepare_join_keys(payments).select(
        "record_id", *NAME_AND_LOCATION_COLUMNS, "total_payment"
    )
    events = claim_lines.filter("npi IS NOT NULL").unionByName(
        payment_amounts, allowMissingColumns=True
    )
    deduplicated = deduplicate_stream(events, ["line_no", "record_id"])
    return start_streaming_query(
        deduplicated,
        store,
        "live_scores",
        _IncrementalScorer(model, store).write,
        follow,
    )


class _IncrementalScorer:
    """Merges each micro-batch into three state tables and rescores the affected providers."""

    def __init__(self, model: ScreeningModel, store: Store):
        self.model = model
        self.providers = store.table("live_provider_totals", key=["npi"])
        # Append each batch's first claim lines without merging, since scoring reads them all anyway.
        self.first_lines = store.table(
            "live_first_lines", ["npi", "line_no"], bucket_by=["npi"]
        )
        self.names = get_name_index(store, "live_provider_names")
        self.recipients = store.table(
            "live_recipient_totals", key=NAME_AND_LOCATION_COLUMNS
        )
        self.scores = live_scores(store)

    def write(self, batch_df: DataFrame, batch_id: str) -> None:
        claim_lines = batch_df.filter("line_no IS NOT NULL")
        provider_totals = compute_provider_totals(claim_lines)
        drug_lines = _deduplicate_drug_lines(
            filter_selected_lines(claim_lines, self.model.state.selected)
        )
        recipient_totals = payment_totals(
            batch_df.filter("record_id IS NOT NULL")
        ).drop("n_payments")
        run_in_parallel(
            self.scores.spark,
            lambda: merge_into(
                self.providers, provider_totals, merge_provider_totals, batch_id
            ),
            lambda: self.first_lines.add(drug_lines, batch_id),
            lambda: merge_into(
                self.recipients, recipient_totals, _merge_payment_totals, batch_id
            ),
        )
        self.names.add(get_provider_join_keys(self.providers.batch(batch_id)), batch_id)
        self.scores.add(self._score(self._touched_providers(batch_id)), batch_id)

    def _touched_providers(self, batch_id: str) -> Lookup:
        """Return the current totals for providers with a new claim line or payment.

        The name index also retains former names, which at worst causes redundant rescoring.
        """
        paid_providers = self.names.history(Lookup.of(self.recipients.batch(batch_id)))
        affected_npis = paid_providers.select("npi").union(
            self.providers.batch(batch_id).select("npi")
        )
        return Lookup.of(
            materialize(self.providers.read(keys=Lookup.of(affected_npis)))
        )

    def _score(self, affected: Lookup) -> DataFrame:
        join_keys = get_provider_join_keys(affected.rows).drop("npi").distinct()
        totals = self.recipients.read(keys=Lookup.of(join_keys))
        profiles = join_payments(totals_to_statistics(affected.rows), totals)
        cells = first_lines_to_cells(
            _deduplicate_drug_lines(self.first_lines.history(affected.select("npi")))
        )
        features = self.model.state.apply_cells(
            build_base_features(profiles, ["n_lines"]), cells
        )
        scored = self.model.classifier().score(self.model.scaler.standardize(features))
        return scored.select("npi", "n_lines", *get_prediction_columns(scored))


def _deduplicate_drug_lines(claim_lines: DataFrame) -> DataFrame:
    return first_claim_per_drug(claim_lines).drop("n_dropped")


def _merge_payment_totals(totals: DataFrame) -> DataFrame:
    total = F.sum(PAYMENT_TOTAL).cast("decimal(28,2)").alias(PAYMENT_TOTAL)
    return totals.groupBy(*NAME_AND_LOCATION_COLUMNS).agg(total)
