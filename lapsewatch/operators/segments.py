"""Churn rate and churned spend by customer segment."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, date_format, lit, when

from lapsewatch.functions.dates import timestamp_ntz_literal
from lapsewatch.functions.numbers import total
from lapsewatch.operators.cleaning import AmountBounds, fill_unknown
from lapsewatch.operators.features import aggregate_clean_purchases
from lapsewatch.operators.rfm import with_churn_label
from lapsewatch.policy import CHURN_DAYS


def compute_churn_by_segment(
    customers: DataFrame,
    purchases: DataFrame,
    as_of: datetime,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Aggregate customers, churn and cleaned spend by plan, gender, city, signup month and overall."""
    spend = aggregate_clean_purchases(purchases, AmountBounds.fit(purchases))
    totals = customers.join(spend, "customer_id", "left")
    labelled_df = with_churn_label(
        totals, timestamp_ntz_literal(as_of), churn_days
    ).withColumns(
        {"signup_month": date_format("signup_date", "yyyy-MM"), "all": lit("all")}
    )
    segment_types = ["subscription_plan", "gender", "city", "signup_month", "all"]
    is_churned = col("is_churned") == 1
    return (
        labelled_df.unpivot(
            ["is_churned", "monetary"], segment_types, "segment_type", "segment"
        )
        .groupBy("segment_type", fill_unknown("segment"))
        .agg(
            count("*").alias("num_customers"),
            count_if(is_churned).alias("churned_customers"),
            avg("is_churned").alias("churn_rate"),
            total("monetary").cast("double").alias("total_spend"),
            total(when(is_churned, col("monetary")))
            .cast("double")
            .alias("churned_spend"),
        )
    )
