"""Tests that incremental merges are order-independent, idempotent and safe to interrupt."""

from datetime import UTC, date, datetime

import pytest

from rxscreen.incremental import jobs
from rxscreen.incremental import providers as provider_tables
from rxscreen.incremental.merge import find_already_ingested_lines
from rxscreen.sources import layouts
from rxscreen.sources.store import Store
from tests.builders import (
    make_claim_line,
    make_payment,
    make_person,
    get_physical_plan,
    make_source_df,
    write_source,
)
from tests.comparison import assert_rows_equal

ANA = make_person("Ana", "Lee")
BO = make_person("Bo", "Kim")
NAMELESS = make_person(None, "Elm")
CALLED_NA = make_person("NA", "Elm")
parametrize_batch_order = pytest.mark.parametrize("order", ["aba", "bab"])


def _make_exclusion_update(update_id, npi, update_type, month):
    effective_date = month and date(2024, month, 1)
    return {
        "update_id": update_id,
        "npi": npi,
        "update_type": update_type,
        "effective_date": effective_date,
    }


def _make_payment_change(
    change_id, record_id, change_type, hour, amount=None, recipient=None
):
    changed_at = hour and datetime(2024, 1, 1, hour, tzinfo=UTC)
    change_fields = {
        "change_id": change_id,
        "change_type": change_type,
        "changed_at": changed_at,
    }
    return make_payment(record_id, amount, recipient or {}, **change_fields)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that runs a merge job on one batch, using base-year data in ``tmp_path``."""

    def run_merge_job(job, layout, rows, batch_id):
        batch_path = write_source(
            tmp_path / layout.name / f"{batch_id}.parquet", layout, rows
        )
        return job(spark, str(tmp_path), str(tmp_path / "out"), batch_path, batch_id)

    return run_merge_job


@parametrize_batch_order
def test_latest_effective_update_determines_exclusion_status(
    spark, tmp_path, deliver, order
):
    base_exclusions = [
        {"npi": npi, "excldate": date(2030, 1, 1)} for npi in (0, 1, 2)
    ] + [{"npi": 2}]
    write_source(tmp_path / "exclusions.parquet", layouts.EXCLUSIONS, base_exclusions)
    batches = {
        "a": [
            _make_exclusion_update(1, 1, "REINSTATE", 2),
            _make_exclusion_update(2, 3, "EXCLUDE", 5),
            _make_exclusion_update(3, 0, "x", 1),
        ],
        "b": [
            _make_exclusion_update(4, 1, "EXCLUDE", 1),
            _make_exclusion_update(5, 3, "REINSTATE", 5),
            _make_exclusion_update(6, 2, "x", 1),
        ],
    }
    for batch_id in order:
        job = jobs.merge_exclusion_supplement
        status = deliver(job, layouts.EXCLUSION_UPDATES, batches[batch_id], batch_id)

    assert_rows_equal(
        status.drop("status_date"), [(1, False, 1), (2, True, None), (3, False, 5)]
    )
    quarantine = Store(spark, tmp_path / "out").read("exclusion_updates_quarantine")
    reasons = quarantine.select("update_id", "reason")
    assert_rows_equal(reasons, [(3, "no_npi"), (6, "unknown_update_type")])


@parametrize_batch_order
def test_stale_change_does_not_restore_deleted_payment(spark, tmp_path, deliver, order):
    base_payments = [make_payment(record_id, 10, ANA) for record_id in (1, 2, 3)]
    write_source(tmp_path / "payments.parquet", layouts.PAYMENTS, base_payments)
    batches = {
        "a": [
            _make_payment_change(1, 1, "DELETE", 9),
            _make_payment_change(2, 2, "DELETE", 5),
            _make_payment_change(3, 3, "ADD", None),
        ],
        "b": [
            _make_payment_change(4, 1, "ADD", 8),
            _make_payment_change(5, 2, "ADD", 5),
            _make_payment_change(6, 4, "CHANGE", 1, 4, BO),
        ],
    }
    for batch_id in order:
        payments = deliver(
            jobs.merge_payment_changes,
            layouts.PAYMENT_CHANGES,
            batches[batch_id],
            batch_id,
        )

    assert_rows_equal(
        payments.select("record_id", "first_name", "total_payment", "change_id"),
        [(2, None, None, 5), (3, "Ana", 10, None), (4, "Bo", 4, 6)],
    )
    quarantine = Store(spark, tmp_path / "out").read("payment_changes_quarantine")
    assert_rows_equal(quarantine.select("change_id", "reason"), [(3, "no_change_time")])


@parametrize_batch_order
def test_claim_lines_are_deduplicated_across_batches(tmp_path, deliver, order):
    write_source(
        tmp_path / "claims.parquet",
        layouts.CLAIMS,
        [make_claim_line(1, 7, cost=10), make_claim_line(2, 8)],
    )
    duplicate = make_claim_line(1, 7, cost=2)
    batches = {
        "a": [duplicate, duplicate, make_claim_line(2, None)],
        "b": [duplicate, make_claim_line(3, 7), make_claim_line(4, 9)],
    }
    for batch_id in order:
        statistics = deliver(
            jobs.merge_claim_delivery, layouts.NEW_CLAIMS, batches[batch_id], batch_id
        )

    assert_rows_equal(
        statistics.select(
            "npi", "n_lines", "total_drug_cost_sum", "total_drug_cost_mean"
        ),
        [(7, 3, 12.0, 6.0), (8, 1, 0.0, None), (9, 1, 0.0, None)],
    )


def test_redelivered_invalid_row_is_quarantined_once(spark, tmp_path, deliver):
    write_source(tmp_path / "payments.parquet", layouts.PAYMENTS, [])
    write_source(tmp_path / "exclusions.parquet", layouts.EXCLUSIONS, [])
    for job, layout, row in (
        (
            jobs.merge_payment_changes,
            layouts.PAYMENT_CHANGES,
            _make_payment_change(1, 1, "x", 1),
        ),
        (
            jobs.merge_exclusion_supplement,
            layouts.EXCLUSION_UPDATES,
            _make_exclusion_update(1, 1, "x", 1),
        ),
    ):
        for batch_id in "ab":
            deliver(job, layout, [row, row], batch_id)
        assert (
            Store(spark, tmp_path / "out").read(f"{layout.name}_quarantine").count()
            == 1
        )


def test_batch_line_range_is_pushed_down_to_history_scan(spark):
    history = Store(spark).publish("history", spark.range(0, 1000, 2).toDF("line_no"))
    ingested = find_already_ingested_lines(
        spark.range(500, 504).toDF("line_no"), history
    )
    assert (
        "GreaterThanOrEqual(line_no,500), LessThanOrEqual(line_no,503)"
        in get_physical_plan(ingested)
    )
    assert_rows_equal(ingested, [[500], [502]])


def test_failure_between_ledger_and_totals_writes_loses_no_lines(spark, monkeypatch):
    def make_claims_df(*line_numbers):
        return make_source_df(
            spark,
            layouts.CLAIMS,
            [make_claim_line(line_no, 7) for line_no in line_numbers],
        )

    def raise_interrupted(*_):
        raise InterruptedError

    statistics = provider_tables.ProviderStatistics(Store(spark))
    statistics.start(make_claims_df(1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(provider_tables, "merge_into", raise_interrupted)
        statistics.merge(make_claims_df(1, 2), "first")
    assert statistics.read().first().n_lines == 1
    statistics.merge(make_claims_df(2, 3), "second")
    assert statistics.read().first().n_lines == 3
    statistics.merge(make_claims_df(1, 2), "first")
    assert statistics.read().first().n_lines == 4


def test_refresh_updates_payments_and_labels_without_rereading_sources(
    spark, tmp_path, deliver
):
    people = [ANA, BO, NAMELESS, CALLED_NA]
    claims = [
        make_claim_line(npi, npi, **person)
        for npi, person in enumerate(people, start=1)
    ]
    write_source(tmp_path / "claims.parquet", layouts.CLAIMS, claims)
    write_source(
        tmp_path / "payments.parquet", layouts.PAYMENTS, [make_payment(1, 10, ANA)]
    )
    write_source(tmp_path / "exclusions.parquet", layouts.EXCLUSIONS, [{"npi": 1}])
    jobs.refresh_providers(spark, str(tmp_path), str(tmp_path / "out"), "start")

    changes = [
        _make_payment_change(1, 1, "CHANGE", 1, 10, BO),
        _make_payment_change(2, 2, "ADD", 1, 5, CALLED_NA),
    ]
    deliver(jobs.merge_payment_changes, layouts.PAYMENT_CHANGES, changes, "a")
    updates = [
        _make_exclusion_update(1, 1, "REINSTATE", 1),
        _make_exclusion_update(2, 3, "EXCLUDE", 1),
    ]
    deliver(jobs.merge_exclusion_supplement, layouts.EXCLUSION_UPDATES, updates, "a")

    for refresh_id in ("first", "first", "second"):
        refreshed = jobs.refresh_providers(
            spark, "/no/sources", str(tmp_path / "out"), refresh_id
        )
        assert_rows_equal(
            refreshed.select(
                "npi",
                "total_payment_sum",
                "is_fraud",
                "payment_changed",
                "label_changed",
            ),
            [
                (1, 0.0, 0, True, True),
                (2, 10.0, 0, True, False),
                (3, 0.0, 1, False, True),
                (4, 5.0, 0, True, False),
            ],
        )

    # The next refresh processes only the new batches, ignoring their duplicate and stale changes.
    later_changes = [
        changes[0],
        _make_payment_change(3, 2, "DELETE", 5),
        _make_payment_change(4, 1, "CHANGE", 2, 10, ANA),
    ]
    deliver(jobs.merge_payment_changes, layouts.PAYMENT_CHANGES, later_changes, "b")
    deliver(jobs.merge_payment_changes, layouts.PAYMENT_CHANGES, changes, "c")
    refreshed = jobs.refresh_providers(
        spark, "/no/sources", str(tmp_path / "out"), "third"
    )
    assert_rows_equal(
        refreshed.filter("total_payment_sum != 0")["npi", "total_payment_sum"],
        [(1, 10.0)],
    )
    assert_rows_equal(
        refreshed.filter("payment_changed OR is_fraud = 1").select("npi"), [[3]]
    )
