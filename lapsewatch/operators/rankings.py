"""Customer rankings by churn risk."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, row_number

from lapsewatch.functions import risk
from lapsewatch.functions.dates import elapsed_days
from lapsewatch.operators.ordering import add_row_numbers
from lapsewatch.operators.skew import join_summary
from lapsewatch.workspace import materialize

DEFAULT_TOP_N = 10


def descending_risk_order() -> list[Column]:
    return [desc("churn_probability_pct"), asc("customer_id")]


def compute_recency_risk(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each customer's recency in days and as a percentage of their group's maximum.

    Recency is measured as of the group's latest sale.
    """
    last_purchase = col("last_purchase")
    customers = sales.groupBy(*by, "customer_id").agg(
        F.max("order_date").alias("last_purchase")
    )
    customers = materialize(customers)
    date_ranges = customers.groupBy(*by).agg(
        F.min(last_purchase).alias("longest_ago"), F.max(last_purchase).alias("as_of")
    )
    recency = elapsed_days(last_purchase, col("as_of"))
    risk_pct = risk.recency_percent(
        recency, elapsed_days(col("longest_ago"), col("as_of"))
    )
    return join_summary(customers, date_ranges, by).select(
        *by,
        "customer_id",
        recency.alias("recency"),
        risk_pct.alias("churn_probability_pct")
    )


def build_recency_report(sales: DataFrame) -> DataFrame:
    """Return all customers with their recency risk, risk tier and rank by descending risk."""
    tiered = compute_recency_risk(sales).withColumn(
        "churn_risk", risk.risk_tier(col("churn_probability_pct"))
    )
    return add_row_numbers(tiered, descending_risk_order(), "list_position")


def get_top_risk_customers(scored: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the ``top_n`` highest-risk customers overall."""
    return scored.orderBy(*descending_risk_order()).limit(top_n)


def get_top_risk_per_group(
    scored: DataFrame, by: Sequence[str], top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the ``top_n`` highest-risk customers in each group, with their ``list_position``.

    Spark applies the limit in every partition before the shuffle, so large groups don't cause skew.
    """
    risk_window = Window.partitionBy(*by).orderBy(*descending_risk_order())
    ranked = scored.withColumn("list_position", row_number().over(risk_window))
    return ranked.filter(col("list_position") <= top_n)
