"""Recency, frequency and monetary (RFM) features, and the inactivity-based churn label."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, col, count, lit

from lapsewatch.functions.dates import elapsed_days, timestamp_ntz_literal
from lapsewatch.functions.numbers import MONEY_TYPE, average_ticket, total
from lapsewatch.policy import CHURN_DAYS, NO_PURCHASE_RECENCY


def aggregate_purchases(
    purchases: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each customer's last purchase, dated purchase count, total spend and ``extra_aggs``.

    Supports batch and streaming DataFrames. Partial aggregation before the shuffle avoids skew
    from hot customers.
    """
    return (
        purchases.filter(col("customer_id").isNotNull())
        .groupBy("customer_id", *by)
        .agg(
            F.max("txn_date").alias("last_purchase"),
            count("txn_date").alias("frequency"),
            total("amount").alias("monetary"),
            *extra_aggs,
        )
    )


def accumulate_totals(
    initial_totals: DataFrame, increments: DataFrame, period_col: str
) -> DataFrame:
    """Return running `aggregate_purchases` totals for each customer and period in ``increments``."""
    running_window = Window.partitionBy("customer_id").orderBy(
        asc_nulls_first(period_col)
    )
    return (
        initial_totals.unionByName(increments, allowMissingColumns=True)
        .select(
            "customer_id",
            period_col,
            F.max("last_purchase").over(running_window).alias("last_purchase"),
            F.sum("frequency").over(running_window).alias("frequency"),
            F.sum("monetary").over(running_window).cast(MONEY_TYPE).alias("monetary"),
        )
        .filter(col(period_col).isNotNull())
    )


def with_churn_label(
    df: DataFrame, as_of: Column, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Add ``recency`` (negative if ``last_purchase`` is after ``as_of``) and ``is_churned``."""
    recency = coalesce(
        elapsed_days(col("last_purchase"), as_of), lit(NO_PURCHASE_RECENCY)
    )
    return df.withColumns(
        {"recency": recency, "is_churned": (recency > churn_days).cast("int")}
    )


def compute_rfm(
    purchases: DataFrame, as_of: datetime, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Compute recency, frequency, raw spend and the churn label per customer in ``purchases``."""
    return with_churn_label(
        aggregate_purchases(purchases), timestamp_ntz_literal(as_of), churn_days
    ).select(
        "customer_id",
        "last_purchase",
        "recency",
        "frequency",
        col("monetary").cast(MONEY_TYPE),
        average_ticket(col("monetary"), col("frequency")).alias("avg_ticket_size"),
        "is_churned",
    )


def label_customers(
    customers: DataFrame,
    purchases: DataFrame,
    as_of: datetime,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Set ``is_churned`` on ``customers`` from purchases, for jobs that need no other features."""
    last_purchases = aggregate_purchases(purchases).select(
        "customer_id", "last_purchase"
    )
    joined = customers.join(last_purchases, "customer_id", "left")
    return with_churn_label(joined, timestamp_ntz_literal(as_of), churn_days).drop(
        "last_purchase", "recency"
    )
