"""Churn labels for a flat table with one pre-aggregated row per loyalty member."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from lapsewatch.operators.skew import join_summary

# The weights of the raw risk score, and the scaled score above which a member has churned.
RISK_WEIGHTS = {
    "days_since_last_purchase": Decimal("0.4"),
    "support_tickets_opened": Decimal("5.0"),
    "total_orders": Decimal("-0.2"),
}
CHURN_SCORE_THRESHOLD = Decimal("0.65")


def label_members(
    members: DataFrame, churn_threshold: Decimal = CHURN_SCORE_THRESHOLD
) -> DataFrame:
    """Add ``risk_score`` (min-max scaled over the table), ``churn`` and ``avg_ticket_size``.

    The label uses decimal arithmetic, so a score exactly at the threshold never counts as churned.
    """
    raw_score = sum(col(name) * lit(weight) for name, weight in RISK_WEIGHTS.items())
    score_stats = members.agg(
        F.min(raw_score).alias("_least"),
        (F.max(raw_score) - F.min(raw_score)).alias("_span"),
    )
    shifted_score = raw_score - col("_least")
    score_range = col("_span")
    orders = col("total_orders")
    return join_summary(members, score_stats, by=()).select(
        *members.columns,
        try_divide(shifted_score, score_range).cast("double").alias("risk_score"),
        when(shifted_score > score_range * lit(churn_threshold), 1)
        .otherwise(0)
        .alias("churn"),
        when(orders == 0, 0.0)
        .otherwise(col("total_spend") / orders)
        .alias("avg_ticket_size"),
    )
