"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.plans.members import train_member_model
from lapsewatch.queries.common import AS_OF
from lapsewatch.queries.training import train_and_save_forest
from lapsewatch.sources.tables import read_table, read_warehouse, stream_table
from lapsewatch.streaming.customers import (
    LapseStream,
    RfmStream,
    RiskStream,
    SupportStream,
)
from lapsewatch.streaming.feed import DailyTotalsStream
from lapsewatch.streaming.requests import (
    RequestHealthStream,
    MemberDecisionStream,
    ScoreStream,
)
from lapsewatch.workspace import create_scratch_folder


def stream_rfm_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's last purchase, frequency and spend from the purchase stream."""
    job = RfmStream(spark, create_scratch_folder(spark))
    return job.catch_up(stream_table(spark, data_dir, "purchases"))


def stream_support_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed tickets into per-customer counts, satisfaction and unresolved rates."""
    job = SupportStream(
        spark, create_scratch_folder(spark), read_table(spark, data_dir, "customers")
    )
    return job.catch_up(stream_table(spark, data_dir, "support_logs"))


def stream_lapse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer lapse event with its reactivation time, if any."""
    job = LapseStream(spark, create_scratch_folder(spark), closing=AS_OF)
    return job.catch_up(stream_table(spark, data_dir, "purchases"))


def stream_customer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each customer's churn risk with the saved random forest as purchases arrive."""
    model_dir = train_and_save_forest(spark, data_dir)
    warehouse = read_warehouse(spark, data_dir)
    job = RiskStream(spark, create_scratch_folder(spark), model_dir, warehouse, AS_OF)
    return job.catch_up(stream_table(spark, data_dir, "purchases"))


def stream_feed_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deduplicated purchases and spend by day and category, including late arrivals."""
    job = DailyTotalsStream(spark, create_scratch_folder(spark))
    return job.catch_up(stream_table(spark, data_dir, "purchase_feed"))


def stream_request_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, malformed and rejected scoring requests per hour."""
    job = RequestHealthStream(spark, create_scratch_folder(spark))
    return job.catch_up(stream_table(spark, data_dir, "score_requests"))


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a response to each scoring request using the saved warehouse random forest."""
    job = ScoreStream(
        spark, create_scratch_folder(spark), train_and_save_forest(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "score_requests"))


def member_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member model's retention decision for each member request."""
    model_dir = create_scratch_folder(spark)
    train_member_model(spark, data_dir, model_dir)
    job = MemberDecisionStream(spark, create_scratch_folder(spark), model_dir)
    return job.catch_up(stream_table(spark, data_dir, "member_requests"))
