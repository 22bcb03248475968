"""Test that streams match batch results regardless of arrival order, batching and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lapsewatch.models.forest import ForestSettings
from lapsewatch.operators.requests import validate_requests
from lapsewatch.plans.members import train_member_model
from lapsewatch.queries import streams_sql
from lapsewatch.queries.common import AS_OF
from lapsewatch.sources.files import MissingArtifact
from lapsewatch.sources.tables import read_table, stream_table
from lapsewatch.streaming.customers import LapseStream, RfmStream, SupportStream
from lapsewatch.streaming.feed import DailyTotalsStream
from lapsewatch.streaming.requests import (
    RequestHealthStream,
    MemberDecisionStream,
    ScoreStream,
)
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_tables_equal, run_sql, stopping_at, values

SMALL_FOREST_SETTINGS = ForestSettings(trees=16)


@pytest.fixture
def deliver(spark, odd_data, tmp_path):
    """Stream a table in three out-of-order micro-batches, injecting a failure in the second."""

    def run_stream(make_job, table_name, stop):
        source = pq.read_table(f"{odd_data}/{table_name}.parquet")
        work_dir = str(tmp_path / "work")
        landing_dir = tmp_path / f"{table_name}.parquet"
        landing_dir.mkdir()
        stream_df = stream_table(spark, str(tmp_path), table_name)
        for batch_id in range(3):
            batch = source.take(list(range(2 - batch_id, source.num_rows, 3)))
            pq.write_table(batch, landing_dir / f"{batch_id}.parquet")
            if batch_id == 1:
                with stopping_at(f"{stop}/_commits"):
                    make_job(work_dir).catch_up(stream_df)
            job = make_job(work_dir)
            job.catch_up(stream_df)
        return job

    return run_stream


def test_rfm_stream_matches_batch(spark, odd_data, deliver):
    job = deliver(
        lambda work_dir: RfmStream(spark, work_dir), "purchases", stop="customers"
    )
    assert_tables_equal(
        job.result().toArrow(), run_sql(streams_sql.STREAM_RFM_STATE, odd_data)
    )


def test_support_stream_matches_batch(spark, odd_data, deliver):
    customers_df = read_table(spark, odd_data, "customers")
    job = deliver(
        lambda work_dir: SupportStream(spark, work_dir, customers_df),
        "support_logs",
        "customers",
    )
    expected = run_sql(streams_sql.STREAM_SUPPORT_FEATURES, odd_data)
    assert_tables_equal(job.result().toArrow(), expected)


def test_lapse_stream_matches_batch(spark, odd_data, deliver):
    job = deliver(
        lambda work_dir: LapseStream(spark, work_dir, AS_OF),
        "purchases",
        stop="customers",
    )
    assert_tables_equal(
        job.result().toArrow(), run_sql(streams_sql.STREAM_LAPSE_EVENTS, odd_data)
    )


def test_late_purchase_retracts_lapse_idempotently(spark, tmp_path):
    dates = ["2025-03-01", "2025-06-01", "2025-04-15"]
    data_dir = write_edge_case_tables(
        tmp_path, {"purchases": [(n, 1, day) for n, day in enumerate(dates)]}
    )
    purchases_df = read_table(spark, data_dir, "purchases")
    job = LapseStream(spark, f"{data_dir}/work", AS_OF)
    job.apply(purchases_df.filter("txn_id < 2"), "first")
    assert job.result().count() == 1
    for _ in range(2):
        job.apply(purchases_df.filter("txn_id = 2"), "second")
    assert job.result().isEmpty()
    assert values(job.customers.read(), "spells.num_purchases") == [([3],)]


@pytest.mark.parametrize("stop", ["days", "counted"])
def test_daily_totals_stream_matches_batch_and_quarantines_invalid_rows(
    spark, odd_data, deliver, stop
):
    job = deliver(
        lambda work_dir: DailyTotalsStream(spark, work_dir), "purchase_feed", stop
    )
    expected = run_sql(streams_sql.STREAM_FEED_DAILY_TOTALS, odd_data)
    assert_tables_equal(job.result().toArrow(), expected)
    expected_quarantined = [
        (6, "null_key"),
        (7, "unreadable_date"),
        (9, "unreadable_date"),
    ]
    assert values(job.quarantine.read(), "feed_id", "reason") == expected_quarantined


def test_request_health_stream_matches_batch(spark, odd_data, deliver):
    job = deliver(
        lambda work_dir: RequestHealthStream(spark, work_dir),
        "score_requests",
        stop="hours",
    )
    assert_tables_equal(
        job.result().toArrow(), run_sql(streams_sql.STREAM_REQUEST_HEALTH, odd_data)
    )


def assert_stream_matches_batch_scoring(job, requests_df):
    valid_df = validate_requests(requests_df.distinct(), job.fields).filter(
        "errors is null"
    )
    assert values(job.result().filter("errors is null").drop("errors")) == values(
        job.answer(valid_df)
    )


def test_member_requests_are_processed_exactly_once(
    spark, small_data, odd_data, deliver, tmp_path
):
    model_dir = str(tmp_path / "model")
    train_member_model(spark, small_data, model_dir, SMALL_FOREST_SETTINGS)
    job = deliver(
        lambda work_dir: MemberDecisionStream(spark, work_dir, model_dir),
        "member_requests",
        "rejected",
    )
    assert_stream_matches_batch_scoring(
        job, read_table(spark, odd_data, "member_requests")
    )
    expected_errors = [(1, None), (2, None), (3, "age,gender_M"), (4, "payload")]
    assert values(job.result(), "request_id", "errors") == expected_errors


def test_score_stream_raises_when_model_is_missing(spark, tmp_path: Path):
    with pytest.raises(MissingArtifact, match="current.json"):
        ScoreStream(spark, str(tmp_path / "work"), str(tmp_path / "no-model"))
