"""Queries on churn over time and across warehouse customer segments."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import categories, history, segments
from lapsewatch.policy import CHURN_DAYS
from lapsewatch.queries.common import AS_OF, HISTORY_START
from lapsewatch.sources.tables import read_table, read_warehouse

LAST_COMPLETE_MONTH: date = (AS_OF.date() - timedelta(days=1)).replace(day=1)

# Later tickets have no known outcome yet: the customer may still buy within the churn window.
TICKET_OUTCOME_CUTOFF: datetime = AS_OF - timedelta(days=CHURN_DAYS + 1)


def monthly_churn_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new, lapsed and won-back customers per month."""
    purchases_df = read_table(spark, data_dir, "purchases")
    return history.compute_monthly_churn_flow(
        purchases_df, HISTORY_START, LAST_COMPLETE_MONTH
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention rates for cohorts defined by first purchase month."""
    return history.cohort_retention(
        read_table(spark, data_dir, "purchases"), LAST_COMPLETE_MONTH
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active customers on each day of the purchase history."""
    purchases_df = read_table(spark, data_dir, "purchases")
    start_date = HISTORY_START + timedelta(days=1)
    return history.estimate_active_customers(purchases_df, start_date, AS_OF.date())


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate and churned customers' spend by plan, gender, city and signup month."""
    customers_df, purchases_df, _ = read_warehouse(spark, data_dir)
    return segments.compute_churn_by_segment(customers_df, purchases_df, AS_OF)


def churn_by_support_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lapse rate after support tickets, by issue type and resolution status."""
    _, purchases_df, tickets_df = read_warehouse(spark, data_dir)
    return history.compute_churn_after_tickets(
        tickets_df, purchases_df, TICKET_OUTCOME_CUTOFF
    )


def label_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category-aware and fixed-threshold churn labels for warehouse customers."""
    sales_df = categories.convert_purchases_to_sales(
        read_table(spark, data_dir, "purchases")
    )
    return categories.compare_with_fixed_rule(
        categories.label_by_category(sales_df, as_of=AS_OF)
    )


def approx_category_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category churn thresholds over the full purchase history.

    Gaps are whole days, so their histogram is as compact as a quantile sketch and is exact.
    """
    sales_df = categories.convert_purchases_to_sales(
        read_table(spark, data_dir, "purchases")
    )
    return categories.compute_category_thresholds(
        categories.compute_category_gap_stats(sales_df)
    )


def category_rebuy_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-to-repurchase survival curves per category, for evaluating churn thresholds."""
    sales_df = categories.convert_purchases_to_sales(
        read_table(spark, data_dir, "purchases")
    )
    return categories.compute_repurchase_curves(sales_df, AS_OF)
