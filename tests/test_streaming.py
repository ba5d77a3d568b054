"""Tests for exactly-once stream processing with late data, duplicates and crash recovery."""

from datetime import UTC, date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rxscreen.plans.screening import score_new_providers
from rxscreen.runtime import session_settings
from rxscreen.sources import layouts
from rxscreen.sources.store import Store, Table
from rxscreen.streaming import jobs
from rxscreen.streaming.claims import land_claims
from rxscreen.streaming.feeds import read_feed
from tests.builders import make_claim_line, make_payment, make_person, write_source
from tests.comparison import assert_rows_equal, assert_tables_equal

ANA = make_person("Ana", "Lee")


def _make_claim_line(line_no, npi, month, cost=1):
    """Build a claim line at the UTC start of a month, still the previous month west of UTC."""
    submitted_at = month and datetime(2024, month, 1, tzinfo=UTC)
    return make_claim_line(
        line_no, npi, cost=cost, specialty="Heart", submitted_at=submitted_at
    )


CLAIM_BATCHES = [
    [
        _make_claim_line(1, 7, 1, 10),
        _make_claim_line(2, 7, 12),
        _make_claim_line(2, 7, 12),
        _make_claim_line(3, None, 12),
    ],
    [
        _make_claim_line(1, 7, 1, 10),
        _make_claim_line(4, 8, 1, 20),
        _make_claim_line(5, 7, None),
    ],
    [_make_claim_line(3, None, 12), _make_claim_line(6, 8, 6)],
]


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def replay(tmp_path, monkeypatch):
    """Run a job after each input batch, injecting a crash just after the second run commits."""
    original_add = Table.add

    def add_then_fail(*args):
        original_add(*args)
        raise InterruptedError

    def run_batches(job, layout, batches):
        for batch_num, rows in enumerate(batches):
            write_source(tmp_path / "feed" / f"{batch_num}.parquet", layout, rows)
            if batch_num == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(Table, "add", add_then_fail)
                    job(str(tmp_path / "feed"), str(tmp_path / "out"))
            else:
                result_df = job(str(tmp_path / "feed"), str(tmp_path / "out"))
        return result_df

    return run_batches


def test_claims_are_ingested_or_quarantined_exactly_once(spark, tmp_path, replay):
    landed_df = replay(
        partial(jobs.land_claims, spark), layouts.NEW_CLAIMS, CLAIM_BATCHES
    )
    month_by_line = {1: 1, 2: 12, 4: 1, 5: None, 6: 6}
    expected = [
        (line_no, month and date(2024, month, 1))
        for line_no, month in month_by_line.items()
    ]
    assert_rows_equal(landed_df.select("line_no", "submitted_date"), expected)
    quarantine_df = Store(spark, tmp_path / "out").read("landed_claims_quarantine")
    assert_rows_equal(quarantine_df.select("line_no", "reason"), [(3, "no_npi")])


def test_late_claim_updates_stats_for_its_event_time_month(spark, replay):
    job = partial(jobs.track_monthly_specialty_stats, spark)
    stats_df = replay(job, layouts.NEW_CLAIMS, CLAIM_BATCHES)
    assert_rows_equal(
        stats_df.selectExpr("month(month_start)", "n_lines", "total_drug_cost_mean"),
        [(1, 2, 15.0), (6, 1, 1.0), (12, 2, 1.0)],
    )


def test_alerts_use_exclusion_status_as_of_submission_date(spark, tmp_path, replay):
    updates = [
        {
            "update_id": update_id,
            "npi": npi,
            "update_type": update_type,
            "effective_date": date(2024, 6, 1),
        }
        for update_id, npi, update_type in [
            (1, 7, "REINSTATE"),
            (2, 8, "REINSTATE"),
            (3, 8, "EXCLUDE"),
        ]
    ]
    write_source(
        tmp_path / "exclusion_updates.parquet", layouts.EXCLUSION_UPDATES, updates
    )
    write_source(
        tmp_path / "exclusions.parquet", layouts.EXCLUSIONS, [{"npi": 7}, {"npi": 7}]
    )
    job = partial(jobs.alert_on_excluded_prescribers, spark, str(tmp_path))
    alerts_df = replay(job, layouts.NEW_CLAIMS, CLAIM_BATCHES)
    assert_rows_equal(alerts_df.select("line_no", "update_id"), [(1, None), (6, 3)])


def test_payment_totals_deduplicate_records_and_ignore_name_case(spark, replay):
    first = make_payment(1, 10, ANA, date_of_payment=date(2024, 5, 1))
    late = make_payment(
        2, -3, make_person("ANA", "lee"), date_of_payment=date(2023, 1, 1)
    )
    null_name = make_payment(3, 9, make_person(None, "Lee"))
    null_amount = make_payment(4, None, ANA)
    batches = [[first, null_name], [late], [first, null_amount]]
    totals_df = replay(
        partial(jobs.track_payment_totals, spark), layouts.NEW_PAYMENTS, batches
    )
    assert_rows_equal(
        totals_df, [("ANA", "LEE", "AVIL", "XA", 3, 7.0, date(2024, 5, 1))]
    )


def test_streaming_scores_converge_to_batch_scores(spark, awkward_data, tmp_path):
    store = Store(spark, tmp_path / "out")
    expected_df = score_new_providers(spark, awkward_data, store.root).drop(
        "specialty", "state"
    )
    claims = pq.read_table(f"{awkward_data}/new_claims.parquet")
    payments = pq.read_table(f"{awkward_data}/new_payments.parquet")

    # High line numbers arrive first, batches overlap, and the last batch contains only payments.
    batches = [
        {"claims": claims[:5000], "payments": payments[:1500]},
        {"claims": claims[4000:]},
        {"payments": payments[1000:]},
    ]
    job_dirs = [str(tmp_path / name) for name in ("claims", "payments", "out")]
    for batch_num, batch in enumerate(batches):
        for feed, rows in batch.items():
            (tmp_path / feed).mkdir(exist_ok=True)
            pq.write_table(rows, tmp_path / feed / f"{batch_num}.parquet")
        scores_df = jobs.track_provider_scores(
            spark, store.table("naive_bayes_model").path, *job_dirs
        )
    assert_tables_equal(scores_df.drop("n_lines"), expected_df)


def test_duplicates_within_batch_are_dropped_before_rocksdb_state_store(
    spark, tmp_path
):
    for batch_num in range(2):
        rows = [_make_claim_line(1, 7, 1)] * 3000 + [
            _make_claim_line(2 + batch_num, 7, 1)
        ]
        write_source(
            tmp_path / "feed" / f"{batch_num}.parquet", layouts.NEW_CLAIMS, rows
        )
    stream_df = read_feed(
        spark, str(tmp_path / "feed"), layouts.NEW_CLAIMS, bytes_per_batch=1
    )
    query = land_claims(stream_df, Store(spark, tmp_path / "out"))
    query.awaitTermination()

    metrics = [
        progress.stateOperators[0].customMetrics for progress in query.recentProgress
    ]
    assert [batch_metrics["numDroppedDuplicateRows"] for batch_metrics in metrics] == [
        0,
        1,
    ]
    assert "rocksdbPutCount" in metrics[0]


def test_micro_batch_writes_one_file_per_bucket(spark, tmp_path):
    payments = [make_payment(n, 1, make_person(f"Ana{n}", "Lee")) for n in range(500)]
    write_source(tmp_path / "feed" / "0.parquet", layouts.NEW_PAYMENTS, payments)
    totals_df = jobs.track_payment_totals(
        spark, str(tmp_path / "feed"), str(tmp_path / "out")
    )
    bucket_dirs = [path.rsplit("/", 1)[0] for path in totals_df.inputFiles()]
    assert len(bucket_dirs) == len(set(bucket_dirs))
    assert totals_df.count() == 500
