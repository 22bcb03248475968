"""Reporting dates and helpers shared by the predefined queries."""

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lapsewatch.operators.cleaning import fill_unknown
from lapsewatch.operators.features import customer_features
from lapsewatch.operators.rfm import label_customers
from lapsewatch.session import run_concurrently
from lapsewatch.sources.tables import read_table, read_warehouse

# Historical data spans HISTORY_START to AS_OF, and the feeds cover the following two weeks.
HISTORY_START = date(2023, 7, 1)
AS_OF = datetime(2025, 7, 1)
FEEDS_END = datetime(2025, 7, 15)


def load_warehouse_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_features(read_warehouse(spark, data_dir), AS_OF)


def load_warehouse_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's city and churn label without computing the other features."""
    customers = read_table(spark, data_dir, "customers").select(
        "customer_id", fill_unknown("city")
    )
    return label_customers(customers, read_table(spark, data_dir, "purchases"), AS_OF)


def union_table_reports(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    report_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``report_fn`` to each table and union the results, adding a ``table_name`` column."""

    def build_report(table_name: str) -> DataFrame:
        report = report_fn(read_table(spark, data_dir, table_name))
        return report.select(lit(table_name).alias("table_name"), "*")

    reports = run_concurrently(
        spark, [partial(build_report, name) for name in table_names]
    )
    return reduce(DataFrame.unionByName, reports)
