"""Command-line interface: run ``python -m lapsewatch <job> ...``, or use ``spark-submit``.

A job is a function that takes a SparkSession and plain values. Its required parameters become
positional arguments, and its optional parameters become options.
"""

import argparse
import inspect
import json
import logging
import os
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators.roles import UnusableSheet
from lapsewatch.plans import (
    database,
    evaluation,
    features,
    members,
    sheets,
    training,
    workbooks,
)
from lapsewatch.plans.maintenance import RfmStore, SnapshotStore
from lapsewatch.plans.refresh import merge_feeds, refresh_warehouse
from lapsewatch.session import build_session
from lapsewatch.sources import files
from lapsewatch.sources.database import Database
from lapsewatch.sources.tables import read_table, read_warehouse, stream_table
from lapsewatch.streaming.customers import (
    LapseStream,
    RfmStream,
    RiskStream,
    SupportStream,
)
from lapsewatch.streaming.feed import DailyTotalsStream
from lapsewatch.streaming.job import StreamJob
from lapsewatch.streaming.requests import (
    RequestHealthStream,
    MemberDecisionStream,
    ScoreStream,
)

# Environment variable with JDBC options as a JSON object. Keeps passwords out of the process list.
JDBC_OPTIONS_VARIABLE = "LAPSEWATCH_JDBC_OPTIONS"

# argparse settings per type annotation. Parameters of other types keep their defaults.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    bool: {"action": "store_true"},
    datetime: {"type": datetime.fromisoformat},
    Sequence[str]: {"nargs": "+"},
    Sequence[date]: {"nargs": "+", "type": date.fromisoformat},
}


def load_database(
    spark: SparkSession, source: str, url: str, tables: Sequence[str] = ()
) -> DataFrame:
    """Load the warehouse tables into the database at a JDBC URL, and reconcile them.

    Tables can be mapped to different names in the database, e.g. purchases=transactions.
    """
    warehouse = read_warehouse(spark, source)
    target = _build_database(url, tables)
    database.load_warehouse(spark, warehouse, target)
    return database.reconcile(spark, warehouse, target)


def copy_database(
    spark: SparkSession, url: str, output: str, tables: Sequence[str] = ()
) -> None:
    """Export the warehouse tables from a database to a folder that other jobs can use as source.

    Tables can be mapped to different names in the database, e.g. purchases=transactions.
    """
    database.copy_warehouse(spark, _build_database(url, tables), output)


def report_sheet(
    spark: SparkSession,
    export: str,
    output: str | None = None,
    roles: Sequence[str] = (),
    row_key: str | None = None,
    date_styles: Sequence[str] = (),
) -> None:
    """Write the risk report for a CSV or Parquet export.

    Roles can be mapped to columns explicitly, e.g. sales=Paid. Ties are broken by the smallest row
    key, which defaults to the first column; pass _file_order to prefer the earliest line. Date
    styles are additional Spark datetime patterns, such as 'd MMM yyyy'.
    """
    if export.endswith(".xlsx"):
        raise SystemExit("Workbooks get their reports from the job report-workbooks.")
    role_overrides = _parse_key_value_pairs(roles)
    sheets.report_sheet(
        spark, export, output, role_overrides, row_key=row_key, date_styles=date_styles
    )


def report_stores(
    spark: SparkSession, export: str, store_column: str, output: str
) -> None:
    """Write a risk report for every store in a sales export, using one model per store."""
    sheets.report_stores(sheets.read_export(spark, export), store_column, output)


def report_workbooks(
    spark: SparkSession, path: str, date_styles: Sequence[str] = ()
) -> DataFrame:
    """Write a risk workbook next to every .xlsx file at a path, and show the skipped files."""
    _, skipped_df = workbooks.report_workbooks(spark, path, date_styles=date_styles)
    return skipped_df


def apply_feeds(spark: SparkSession, source: str, work: str, as_of: datetime) -> None:
    """Update the working copies of customers, purchases, totals and churn flags from the feeds."""
    warehouse = read_warehouse(spark, source)
    customers, purchases = merge_feeds(spark, warehouse, source, work)
    customers.write_churn_flags(purchases.purchases.read(), as_of)
    # Exclude the as-of day: its data may still be arriving, and each day is merged only once.
    rfm_store = RfmStore(spark, f"{work}/totals")
    rfm_store.start_from(warehouse.purchases)
    rfm_store.merge(purchases.loaded_before(as_of.date()))


def backfill_snapshots(
    spark: SparkSession, source: str, output: str, dates: Sequence[date]
) -> None:
    """Backfill point-in-time customer features for the given dates that have no snapshot yet."""
    SnapshotStore(spark, output).backfill(read_warehouse(spark, source), dates)


def stream_scores(
    spark: SparkSession, source: str, work: str, model: str, follow: bool = False
) -> DataFrame:
    """Score incoming score_requests with a saved warehouse model."""
    return _run_job(ScoreStream(spark, work, model), source, "score_requests", follow)


def stream_members(
    spark: SparkSession, source: str, work: str, model: str, follow: bool = False
) -> DataFrame:
    """Score incoming member_requests with a saved member model."""
    return _run_job(
        MemberDecisionStream(spark, work, model), source, "member_requests", follow
    )


def stream_health(
    spark: SparkSession, source: str, work: str, follow: bool = False
) -> DataFrame:
    """Count valid, malformed and rejected score_requests per hour."""
    return _run_job(RequestHealthStream(spark, work), source, "score_requests", follow)


def stream_rfm(
    spark: SparkSession, source: str, work: str, follow: bool = False
) -> DataFrame:
    """Incrementally update each customer's last purchase, frequency and spend."""
    return _run_job(RfmStream(spark, work), source, "purchases", follow)


def stream_support(
    spark: SparkSession, source: str, work: str, follow: bool = False
) -> DataFrame:
    """Incrementally update each customer's support features."""
    job = SupportStream(spark, work, read_table(spark, source, "customers"))
    return _run_job(job, source, "support_logs", follow)


def stream_lapses(
    spark: SparkSession, source: str, work: str, closing: datetime, follow: bool = False
) -> DataFrame:
    """Maintain a table of customer lapses and reactivations up to a closing time."""
    return _run_job(LapseStream(spark, work, closing), source, "purchases", follow)


def stream_risk(
    spark: SparkSession,
    source: str,
    work: str,
    model: str,
    as_of: datetime,
    follow: bool = False,
) -> DataFrame:
    """Rescore customers with a saved model as their purchases arrive."""
    job = RiskStream(spark, work, model, read_warehouse(spark, source), as_of)
    return _run_job(job, source, "purchases", follow)


def stream_daily_totals(
    spark: SparkSession, source: str, work: str, follow: bool = False
) -> DataFrame:
    """Incrementally aggregate purchases and spend by day and category from the purchase_feed."""
    return _run_job(DailyTotalsStream(spark, work), source, "purchase_feed", follow)


def query(
    spark: SparkSession, name: str, source: str, output: str | None = None
) -> DataFrame:
    """Run a ready-made query, such as trends.cohort_retention, and show or store its rows."""
    result = pkgutil.resolve_name(f"lapsewatch.queries.{name}")(spark, source)
    return files.write_table(result, output) if output else result


JOBS: tuple[Callable[..., DataFrame | None], ...] = (
    load_database,
    copy_database,
    features.extract_and_clean,
    features.build_feature_table,
    training.train_tuned_models,
    evaluation.evaluate_saved_models,
    training.run_end_to_end,
    features.store_customer_features,
    training.retrain_forest,
    training.score_customer_base,
    training.explain_scores,
    refresh_warehouse,
    members.report_member_model,
    report_sheet,
    report_stores,
    report_workbooks,
    workbooks.ingest_workbooks,
    sheets.label_exports,
    apply_feeds,
    backfill_snapshots,
    stream_scores,
    stream_members,
    stream_health,
    stream_rfm,
    stream_support,
    stream_lapses,
    stream_risk,
    stream_daily_totals,
    query,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "lapsewatch", description="Customer churn analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job).replace("`", "")
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for param in inspect.signature(job).parameters.values():
            if param.annotation in _ARGPARSE_KWARGS_BY_TYPE:
                option = f"--{param.name.replace('_', '-')}"
                arg_name = param.name if param.default is param.empty else option
                subparser.add_argument(
                    arg_name,
                    default=argparse.SUPPRESS,
                    **_ARGPARSE_KWARGS_BY_TYPE[param.annotation],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, show the first rows of its result, and return the exit status."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lapsewatch").setLevel(logging.INFO)
    try:
        result = args.pop("job")(build_session(), **args)
    except (files.MissingArtifact, UnusableSheet) as error:
        print(error, file=sys.stderr)
        return 1
    if result is not None:
        result.show(30, truncate=80)
    return 0


def _parse_key_value_pairs(pairs: Sequence[str]) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in pairs)


def _build_database(url: str, tables: Sequence[str]) -> Database:
    options = json.loads(os.environ.get(JDBC_OPTIONS_VARIABLE, "{}"))
    return Database(url, options, tables=_parse_key_value_pairs(tables))


def _run_job(job: StreamJob, source: str, table: str, follow: bool) -> DataFrame:
    stream = stream_table(job.spark, source, table)
    if not follow:
        return job.catch_up(stream)
    job.start(stream).awaitTermination()
    return job.result()
