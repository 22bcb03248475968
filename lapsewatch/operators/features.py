"""Demographic, purchase and support features, with one labelled row per warehouse customer.

`customer_features` counts every purchase and ticket once. `build_features_from_extract` and
`joined_features` count the rows of the denormalised extract instead, where a purchase appears
once per ticket; they exist for compatibility with models trained on that extract.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, zeroifnull

from lapsewatch.functions.dates import elapsed_days, timestamp_ntz_literal
from lapsewatch.functions.numbers import average_ticket, share
from lapsewatch.operators.cleaning import (
    CLEAN_AMOUNT_TYPE,
    AmountBounds,
    satisfaction_score_mode,
    fill_unknown,
    clip_age,
)
from lapsewatch.operators.extract import CUSTOMER_COLUMNS, ExtractFills
from lapsewatch.operators.rfm import aggregate_purchases, with_churn_label
from lapsewatch.policy import CHURN_DAYS, NEUTRAL_SATISFACTION, UNRESOLVED_STATUS
from lapsewatch.sources.tables import Warehouse

NUMERIC_FEATURES = (
    "age",
    "tenure_days",
    "recency",
    "frequency",
    "monetary",
    "avg_ticket_size",
    "num_support_tickets",
    "avg_satisfaction",
    "pct_unresolved",
)


def aggregate_clean_purchases(
    purchases: DataFrame, bounds: AmountBounds, *extra_aggs: Column
) -> DataFrame:
    """Apply `aggregate_purchases` after imputing and clipping the amounts."""
    return aggregate_purchases(
        purchases.withColumn("amount", bounds.clean(col("amount"))), *extra_aggs
    )


def aggregate_tickets(tickets: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ticket count, mean satisfaction and unresolved rate per customer, batch or stream."""
    valid_tickets = tickets.filter(col("customer_id").isNotNull())
    return valid_tickets.groupBy("customer_id").agg(
        *_ticket_aggregations(), *extra_aggs
    )


def build_customer_profiles(
    customers: DataFrame, tickets: DataFrame, fill_score: Column | None = None
) -> DataFrame:
    """Left-join customers to `aggregate_tickets`, imputing null scores with the mode by default."""
    fill_score = satisfaction_score_mode(tickets) if fill_score is None else fill_score
    imputed_tickets = tickets.withColumn(
        "satisfaction_score", coalesce("satisfaction_score", fill_score)
    )
    return customers.join(aggregate_tickets(imputed_tickets), "customer_id", "left")


def finalise_features(
    totals: DataFrame, as_of: datetime, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Derive features from profiles with purchase totals, using defaults for missing activity."""
    frequency = zeroifnull("frequency")
    monetary = zeroifnull("monetary")
    return with_churn_label(totals, timestamp_ntz_literal(as_of), churn_days).select(
        "customer_id",
        clip_age(),
        fill_unknown("gender"),
        fill_unknown("city"),
        fill_unknown("subscription_plan"),
        elapsed_days(col("signup_date"), timestamp_ntz_literal(as_of)).alias(
            "tenure_days"
        ),
        "recency",
        frequency.alias("frequency"),
        monetary.cast("double").alias("monetary"),
        average_ticket(monetary, frequency).cast("double").alias("avg_ticket_size"),
        zeroifnull("num_support_tickets").alias("num_support_tickets"),
        coalesce("avg_satisfaction", lit(NEUTRAL_SATISFACTION)).alias(
            "avg_satisfaction"
        ),
        zeroifnull("pct_unresolved").alias("pct_unresolved"),
        "is_churned",
    )


def customer_features(
    warehouse: Warehouse,
    as_of: datetime,
    churn_days: int = CHURN_DAYS,
    bounds: AmountBounds | None = None,
) -> DataFrame:
    """Build features and a label per customer, aggregating each fact table before the join."""
    bounds = bounds or AmountBounds.fit(warehouse.purchases)
    profiles = build_customer_profiles(warehouse.customers, warehouse.support_logs)
    totals = profiles.join(
        aggregate_clean_purchases(warehouse.purchases, bounds), "customer_id", "left"
    )
    return finalise_features(totals, as_of, churn_days)


def build_features_from_extract(
    cleaned_extract: DataFrame, as_of: datetime, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Build features and a label per customer by aggregating the rows of a cleaned extract."""
    totals = cleaned_extract.groupBy(*CUSTOMER_COLUMNS).agg(
        F.max("txn_date").alias("last_purchase"),
        count("txn_date").alias("frequency"),
        F.sum(col("amount").cast(CLEAN_AMOUNT_TYPE)).alias("monetary"),
        *_ticket_aggregations(),
    )
    return finalise_features(totals, as_of, churn_days)


def joined_features(
    warehouse: Warehouse, as_of: datetime, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Match `build_features_from_extract` without the extract, scaling totals by join fan-out."""
    fill_values = ExtractFills.fit(warehouse)
    purchase_totals = aggregate_clean_purchases(
        warehouse.purchases, fill_values.amounts, count("*").alias("purchases")
    )
    profiles = build_customer_profiles(
        warehouse.customers, warehouse.support_logs, fill_values.score
    )
    # An unmatched left join still yields one row, whose null amount or score is imputed as usual.
    ticket_fanout = coalesce("num_support_tickets", lit(1))
    spend = coalesce("monetary", fill_values.amounts.clean(lit(None)))
    totals = profiles.join(purchase_totals, "customer_id", "left").withColumns(
        {
            "frequency": col("frequency") * ticket_fanout,
            "monetary": (spend * ticket_fanout).cast("decimal(27,5)"),
            "num_support_tickets": coalesce("purchases", lit(1)) * ticket_fanout,
            "avg_satisfaction": coalesce("avg_satisfaction", fill_values.score),
        }
    )
    return finalise_features(totals, as_of, churn_days)


def _ticket_aggregations() -> list[Column]:
    unresolved_count = count_if(col("resolution_status") == UNRESOLVED_STATUS)
    avg_satisfaction = coalesce(avg("satisfaction_score"), lit(NEUTRAL_SATISFACTION))
    return [
        count("*").alias("num_support_tickets"),
        avg_satisfaction.alias("avg_satisfaction"),
        share(unresolved_count, count("*")).alias("pct_unresolved"),
    ]
