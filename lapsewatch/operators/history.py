"""Customer history: feature snapshots, monthly churn flows, activity spells and ticket outcomes.

Purchases are first aggregated to one row per customer and period, so the size of each per-customer
window is bounded by the number of periods rather than the number of purchases.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    desc,
    every,
    explode,
    expr,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    least,
    lit,
    months_between,
    sequence,
    to_date,
    trunc,
    try_divide,
    unix_date,
    when,
)

from lapsewatch.functions.dates import days, elapsed_days, timestamp_ntz_literal
from lapsewatch.functions.numbers import MONEY_TYPE, total
from lapsewatch.operators.cleaning import fill_unknown
from lapsewatch.operators.ordering import forward_fill
from lapsewatch.operators.rfm import with_churn_label
from lapsewatch.policy import CHURN_DAYS

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def filter_valid_facts(facts: DataFrame, time_col: str = "txn_date") -> DataFrame:
    """Return the facts with a non-null customer ID and timestamp."""
    return facts.filter(col("customer_id").isNotNull() & col(time_col).isNotNull())


def build_feature_snapshots(
    customers: DataFrame,
    purchases: DataFrame,
    tickets: DataFrame,
    snapshot_dates: Sequence[date],
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Build each buyer's point-in-time features and label from the facts before each date."""
    snapshot_dates = sorted(snapshot_dates)

    def assign_first_snapshot(
        facts: DataFrame, time_col: str, *columns: Column | str
    ) -> DataFrame:
        snapshot_index = coalesce(
            *(
                when(col(time_col) < timestamp_ntz_literal(day), i)
                for i, day in enumerate(snapshot_dates)
            )
        )
        prior_facts = filter_valid_facts(facts, time_col).filter(
            col(time_col) < timestamp_ntz_literal(snapshot_dates[-1])
        )
        return prior_facts.select("customer_id", snapshot_index.alias("step"), *columns)

    facts = assign_first_snapshot(
        purchases, "txn_date", "txn_date", "amount"
    ).unionByName(
        assign_first_snapshot(tickets, "ticket_date", "ticket_date"),
        allowMissingColumns=True,
    )
    period_totals = facts.groupBy("customer_id", "step").agg(
        F.max("txn_date").alias("latest"),
        count("txn_date").alias("purchases"),
        total("amount").alias("spend"),
        count("ticket_date").alias("tickets"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("step")
    running_totals = period_totals.join(customers, "customer_id", "left_semi").select(
        "customer_id",
        "step",
        (
            lead("step", default=len(snapshot_dates)).over(customer_window)
            - col("step")
        ).alias("lasts"),
        F.max("latest").over(customer_window).alias("last_purchase"),
        F.sum("purchases").over(customer_window).alias("frequency"),
        F.sum("spend").over(customer_window).cast(MONEY_TYPE).alias("monetary"),
        F.sum("tickets").over(customer_window).alias("num_support_tickets"),
    )
    snapshots = running_totals.filter(col("frequency") > 0).withColumn(
        "snapshot_date",
        explode(F.slice(lit(snapshot_dates), col("step") + 1, col("lasts"))),
    )
    return with_churn_label(snapshots, col("snapshot_date"), churn_days).select(
        "snapshot_date",
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        "num_support_tickets",
        "is_churned",
    )


def compute_monthly_churn_flow(
    purchases: DataFrame,
    first_month: date,
    last_month: date,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Count each month's new, lapsed and won-back customers, and those active at start and end."""
    activity = _build_monthly_activity(purchases, churn_days)
    month_start = col("month_start")
    calendar = _build_calendar(
        purchases.sparkSession, "month_start", first_month, last_month, "1 month"
    )
    was_active = col("was_active")
    is_active = col("is_active")
    return (
        activity.filter(month_start.between(first_month, last_month))
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy(month_start)
        .agg(
            count_if(was_active).alias("active_start"),
            count_if(was_active.isNull() & is_active).alias("new_customers"),
            count_if(was_active & ~is_active).alias("lapsed_customers"),
            count_if(~was_active & is_active).alias("won_back_customers"),
            count_if(is_active).alias("active_end"),
        )
        .withColumn("lapse_rate", try_divide("lapsed_customers", "active_start"))
    )


def cohort_retention(
    purchases: DataFrame, last_month: date, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Compute month-end retention for each cohort, defined by the month of first purchase."""
    cohort = col("cohort_month")
    month = col("month_start")
    counts = (
        _build_monthly_activity(purchases, churn_days)
        .filter(month <= last_month)
        .groupBy(cohort, month)
        .agg(
            count_if(month == cohort).alias("joined"),
            count_if("is_active").alias("active"),
        )
    )
    cohort_window = Window.partitionBy(cohort).orderBy(month)
    # Months in which the whole cohort has lapsed have no row, so fill those gaps with 0.
    fill_until = coalesce(date_sub(lead(month).over(cohort_window), 1), lit(last_month))
    active_count = when(col("shown") == month, col("active")).otherwise(0)
    return (
        counts.withColumns(
            {
                "cohort_customers": F.sum("joined").over(cohort_window),
                "until": fill_until,
            }
        )
        .withColumn("shown", _explode_date_range(month, col("until"), "1 month"))
        .select(
            cohort,
            months_between("shown", cohort).cast("int").alias("months_since"),
            "cohort_customers",
            active_count.alias("active_customers"),
            (active_count / col("cohort_customers")).alias("retention_rate"),
        )
    )


def estimate_active_customers(
    purchases: DataFrame, first_day: date, last_day: date, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Count purchases and estimate distinct buyers in the churn window ending at 00:00 each day.

    HyperLogLog sketches are built once per purchase day, and only the sketches are merged into
    the rolling windows.
    """
    purchase_date = to_date("txn_date")
    # A purchase exactly at midnight is a full day older at each later midnight.
    active_days = churn_days + (
        col("txn_date") > purchase_date.cast("timestamp_ntz")
    ).cast("int")
    sketches = (
        filter_valid_facts(purchases)
        .groupBy(
            greatest(date_add(purchase_date, 1), lit(first_day)).alias("since"),
            least(date_add(purchase_date, active_days), lit(last_day)).alias("until"),
        )
        .agg(
            count("*").alias("purchases"),
            hll_sketch_agg("customer_id", _SKETCH_BITS).alias("buyers"),
        )
        .filter(col("since") <= col("until"))
    )
    calendar = _build_calendar(
        purchases.sparkSession, "as_of_day", first_day, last_day, "1 day"
    )
    return (
        sketches.withColumn(
            "as_of_day", _explode_date_range(col("since"), col("until"), "1 day")
        )
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("as_of_day")
        .agg(
            total("purchases").alias("window_purchases"),
            hll_sketch_estimate(hll_union_agg("buyers", True)).alias("active_estimate"),
        )
    )


def build_partial_spells(
    purchases: DataFrame, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Aggregate purchases into partial spells, by customer and period too short for a lapse."""
    period = floor(unix_date(to_date("txn_date")) / (churn_days + 1))
    return (
        filter_valid_facts(purchases)
        .groupBy("customer_id", period.alias("period"))
        .agg(
            F.min("txn_date").alias("spell_start"),
            F.max("txn_date").alias("last_purchase"),
            count("*").alias("num_purchases"),
        )
        .drop("period")
    )


def merge_spells(spells: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Merge each customer's full or partial spells that are at most ``churn_days`` apart."""
    customer_window = Window.partitionBy("customer_id").orderBy("spell_start")
    previous_purchase = F.max("last_purchase").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells.withColumn(
            "is_return",
            elapsed_days(previous_purchase, col("spell_start")) > churn_days,
        )
        .withColumn("spell", count_if("is_return").over(customer_window))
        .groupBy("customer_id", "spell")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("last_purchase").alias("last_purchase"),
            F.sum("num_purchases").alias("num_purchases"),
        )
        .drop("spell")
    )


def compute_churn_after_tickets(
    tickets: DataFrame,
    purchases: DataFrame,
    ticket_cutoff: datetime,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Compute the lapse rate and mean days to the next purchase by ticket issue type and status.

    Tickets after ``ticket_cutoff`` are excluded, since their outcome is not known yet.
    """
    ticket_events = (
        filter_valid_facts(tickets, "ticket_date")
        .filter(col("ticket_date") <= timestamp_ntz_literal(ticket_cutoff))
        .select(
            "customer_id",
            col("ticket_date").alias("time"),
            col("log_id").alias("id"),
            lit(False).alias("is_purchase"),
            fill_unknown("issue_type"),
            fill_unknown("resolution_status"),
        )
    )
    purchase_events = filter_valid_facts(purchases).select(
        "customer_id",
        col("txn_date").alias("time"),
        col("txn_id").alias("id"),
        lit(True).alias("is_purchase"),
    )
    # Sort newest first, with tickets first on ties, so a ticket only matches a later purchase.
    events = forward_fill(
        ticket_events.unionByName(purchase_events, allowMissingColumns=True),
        order=[desc("time"), "is_purchase", "id"],
        value=when(col("is_purchase"), col("time")),
        name="next_purchase",
        by=["customer_id"],
    )
    wait_days = elapsed_days(col("time"), col("next_purchase"))
    lapsed_count = count_if(wait_days.isNull() | (wait_days > churn_days))
    return (
        events.filter(~col("is_purchase"))
        .groupBy("issue_type", "resolution_status")
        .agg(
            count("*").alias("num_tickets"),
            count_distinct("customer_id").alias("num_customers"),
            lapsed_count.alias("lapsed_tickets"),
            (lapsed_count / count("*")).alias("lapse_rate"),
            avg(wait_days).alias("mean_wait_days"),
        )
    )


def label_outcomes_after_cutoff(
    purchases: DataFrame, cutoff: datetime, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Return RFM features for the customers active at ``cutoff``, and whether they then lapsed."""
    is_before_cutoff = col("txn_date") < timestamp_ntz_literal(cutoff)
    last_purchase = F.max(when(is_before_cutoff, col("txn_date")))
    return (
        filter_valid_facts(purchases)
        .filter(col("txn_date") < timestamp_ntz_literal(cutoff) + days(churn_days))
        .groupBy("customer_id")
        .agg(
            elapsed_days(last_purchase, timestamp_ntz_literal(cutoff)).alias("recency"),
            count_if(is_before_cutoff).alias("frequency"),
            total(when(is_before_cutoff, col("amount")))
            .cast(MONEY_TYPE)
            .alias("monetary"),
            every(is_before_cutoff).cast("int").alias("lapsed"),
        )
        .filter(col("recency") <= churn_days)
    )


def _build_monthly_activity(purchases: DataFrame, churn_days: int) -> DataFrame:
    """Return one row per customer and month in which they are active at any point.

    ``was_active`` is the status at the start of the month, and is null before the first purchase,
    which falls in ``cohort_month``. ``is_active`` is the status at the end of the month.
    """
    month = col("month")
    month_start = col("month_start")
    lapses_at = col("lapses_at")
    customer_window = Window.partitionBy("customer_id").orderBy(month)
    # Carry each purchase month forward until the customer lapses or the next purchase month.
    valid_until = least(
        to_date(lapses_at), date_sub(lead(month).over(customer_window), 1)
    )
    lapse_at_start = when(month_start == month, col("lapsed_before")).otherwise(
        lapses_at
    )
    return (
        filter_valid_facts(purchases)
        .groupBy("customer_id", trunc(to_date("txn_date"), "month").alias("month"))
        .agg((F.max("txn_date") + days(churn_days + 1)).alias("lapses_at"))
        .select(
            "*",
            F.min(month).over(customer_window).alias("cohort_month"),
            lag(lapses_at).over(customer_window).alias("lapsed_before"),
            valid_until.alias("until"),
        )
        .withColumn("month_start", _explode_date_range(month, col("until"), "1 month"))
        .select(
            "cohort_month",
            month_start,
            (lapse_at_start > month_start.cast("timestamp_ntz")).alias("was_active"),
            (lapses_at > add_months(month_start, 1).cast("timestamp_ntz")).alias(
                "is_active"
            ),
        )
    )


def _explode_date_range(start: Column, end: Column, step: str) -> Column:
    return explode(sequence(start, end, expr(f"interval {step}")))


def _build_calendar(
    spark: SparkSession, date_col: str, start: date, end: date, step: str
) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        _explode_date_range(lit(start), lit(end), step).alias(date_col)
    )
