"""Churn labelling based on each category's repurchase interval.

Forty days without a purchase signals churn for groceries but is normal for furniture. These
operators expect sales with the schema of `roles.extract_valid_sales`. With ``by``, each group,
such as a store, is processed independently.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    least,
    lit,
    percentile,
    posexplode,
    product,
    rint,
    size,
    struct,
    to_date,
    when,
)

from lapsewatch.functions.columns import hash_prefixed_keys
from lapsewatch.functions.dates import (
    elapsed_days,
    timestamp_ntz_literal,
    descending_time_key,
)
from lapsewatch.functions.numbers import (
    MONEY_TYPE,
    average_ticket,
    exact_percent,
    total,
)
from lapsewatch.operators.ordering import forward_fill, add_row_numbers
from lapsewatch.operators.skew import join_summary, skew_join
from lapsewatch.policy import CHURN_DAYS
from lapsewatch.workspace import materialize


@dataclass(frozen=True)
class ThresholdRule:
    """Settings for deriving a category's churn threshold in days from its median purchase gap."""

    multiplier: float = 2.5
    shortest_days: int = 30
    longest_days: int = 365
    fewest_gaps: int = 5
    default_days: int = CHURN_DAYS

    def days(self) -> Column:
        """Return the threshold for a `compute_category_gap_stats` row, or the default if absent."""
        scaled = rint(col("median_gap") * self.multiplier)
        clamped = least(
            greatest(scaled, lit(self.shortest_days)), lit(self.longest_days)
        )
        has_enough_gaps = col("gap_count") >= self.fewest_gaps
        return when(has_enough_gaps, clamped.cast("int")).otherwise(self.default_days)


DEFAULT_RULE = ThresholdRule()


class PurchaseSummaries(NamedTuple):
    """Two materialised aggregates from a single scan of the sales, grouped by ``by``."""

    by: Sequence[str]
    per_customer_and_category: DataFrame
    paces: DataFrame


def convert_purchases_to_sales(purchases: DataFrame) -> DataFrame:
    """Map warehouse purchases to the sales schema, dropping null customers, dates and amounts."""
    return purchases.dropna(subset=["customer_id", "txn_date", "amount"]).select(
        col("txn_id").alias("row_id"),
        "customer_id",
        lit(None).cast("string").alias("customer_name"),
        col("txn_date").alias("order_date"),
        col("amount").alias("sales"),
        col("product_category").alias("category"),
    )


def compute_purchase_gaps(sales: DataFrame) -> DataFrame:
    """Compute the whole days between consecutive sales for each customer and category."""
    categorised = sales.filter(col("category").isNotNull())
    with_previous = forward_fill(
        categorised.select("row_id", "customer_id", "category", "order_date"),
        order=["order_date", "row_id"],
        value=struct("row_id", "order_date"),
        name="previous",
        by=["customer_id", "category"],
    )
    return with_previous.filter(col("previous").isNotNull()).select(
        "row_id",
        "customer_id",
        "category",
        col("previous.row_id").alias("previous_row_id"),
        elapsed_days(col("previous.order_date"), col("order_date")).alias("gap_days"),
    )


def compute_category_gap_stats(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the purchase gap count, median gap and last sale per category, including null.

    The median is exact, and its aggregation buffer holds only one count per distinct gap length.
    """
    return _aggregate_gap_stats(
        _aggregate_customer_categories(_aggregate_daily_sales(sales, by), by), by
    )


def summarise_purchases(sales: DataFrame, by: Sequence[str] = ()) -> PurchaseSummaries:
    """Aggregate totals, first and latest rows and gaps per customer-category, plus gap stats."""
    daily_sales = _aggregate_daily_sales(
        sales,
        by,
        F.min(struct("row_id", "customer_name")).alias("first_row"),
        F.min(struct(descending_time_key(col("order_date")), "row_id")).alias(
            "latest_row"
        ),
        F.sum("sales").alias("monetary"),
    )
    first_and_latest = (F.min(name).alias(name) for name in ("first_row", "latest_row"))
    customer_categories = materialize(
        _aggregate_customer_categories(
            daily_sales, by, *first_and_latest, F.sum("monetary").alias("monetary")
        )
    )
    return PurchaseSummaries(
        by,
        customer_categories,
        materialize(_aggregate_gap_stats(customer_categories, by)),
    )


def compute_repurchase_curves(sales: DataFrame, as_of: datetime) -> DataFrame:
    """Estimate the probability of not yet having repurchased, per category and days elapsed.

    The median gap only covers customers who repurchased, so it understates the repurchase interval.
    This survival estimate also includes intervals right-censored at ``as_of`` (Kaplan and Meier,
    "Nonparametric Estimation from Incomplete Observations", 1958).
    """
    observed_sales = sales.filter(
        col("category").isNotNull() & (col("order_date") < timestamp_ntz_literal(as_of))
    )
    duration = elapsed_days(
        col("last_sale"), coalesce("next_visit", timestamp_ntz_literal(as_of))
    )
    event_counts = (
        _aggregate_daily_sales(observed_sales, by=())
        .groupBy("category", duration.alias("days"))
        .agg(
            count("next_visit").alias("returns"),
            count_if(isnull("next_visit")).alias("open"),
            F.sum("repeats").alias("repeats"),
        )
        .selectExpr(
            "category",
            "stack(2, days, returns, open, 0, repeats, 0L) as (days, n, open)",
        )
        .groupBy("category", col("days").alias("wait_days"))
        .agg(F.sum("n").alias("rebuys"), F.sum("open").alias("open_waits"))
    )
    num_intervals = col("rebuys") + col("open_waits")
    category_window = Window.partitionBy("category")
    conditional_survival = 1 - col("rebuys") / col("waits_this_long")
    return (
        event_counts.filter(num_intervals > 0)
        .withColumn(
            "waits_this_long",
            F.sum(num_intervals).over(category_window.orderBy(desc("wait_days"))),
        )
        .withColumn(
            "share_not_back",
            product(conditional_survival).over(category_window.orderBy("wait_days")),
        )
    )


def compute_category_thresholds(
    gap_stats: DataFrame, rule: ThresholdRule = DEFAULT_RULE
) -> DataFrame:
    """Add ``threshold_days`` to the non-null categories from `compute_category_gap_stats`."""
    categorised = gap_stats.filter(col("category").isNotNull()).drop("last_sale")
    return categorised.withColumn("threshold_days", rule.days())


def rank_category_thresholds(
    gap_stats: DataFrame, rule: ThresholdRule = DEFAULT_RULE
) -> DataFrame:
    """Rank the output of `compute_category_thresholds` by ascending threshold."""
    return _add_list_position(
        compute_category_thresholds(gap_stats, rule), "threshold_days", "category"
    )


def label_by_category(
    sales: DataFrame,
    by: Sequence[str] = (),
    rule: ThresholdRule = DEFAULT_RULE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Label each customer as churned if recency exceeds their last category's threshold.

    Recency is measured at ``as_of``, which defaults to the latest sale so old exports stay valid.
    """
    return label_from_summaries(summarise_purchases(sales, by), rule, as_of)


def label_from_summaries(
    summaries: PurchaseSummaries,
    rule: ThresholdRule = DEFAULT_RULE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Compute the `label_by_category` labels from summaries shared with other reports."""
    by, customer_categories, gap_stats = summaries
    latest = F.min(struct("latest_row", "category"))
    customers = customer_categories.groupBy(hash_prefixed_keys(*by, "customer_id")).agg(
        F.min("first_row")["customer_name"].alias("customer_name"),
        latest["category"].alias("category"),
        F.max("last_sale").alias("last_purchase"),
        F.sum("frequency").alias("frequency"),
        F.sum("monetary").alias("monetary"),
    )
    if as_of is None:
        as_of_dates = gap_stats.groupBy(*by).agg(F.max("last_sale").alias("as_of"))
        customers = join_summary(customers, as_of_dates, by)
    else:
        customers = customers.withColumn("as_of", timestamp_ntz_literal(as_of))
    recency = elapsed_days(col("last_purchase"), col("as_of"))
    return skew_join(customers, gap_stats, [*by, "category"]).select(
        *by,
        "customer_id",
        "customer_name",
        recency.alias("recency"),
        "frequency",
        col("monetary").cast(MONEY_TYPE),
        average_ticket(col("monetary"), col("frequency")).alias("avg_ticket_size"),
        col("category").alias("last_purchase_category"),
        rule.days().alias("churn_threshold_days"),
        (recency > rule.days()).cast("int").alias("is_churned"),
    )


def compute_category_churn_rates(customers: DataFrame) -> DataFrame:
    """Compute the churn rate of labelled customers by last purchase category."""
    churned_count = F.sum("is_churned")
    return (
        customers.filter(col("last_purchase_category").isNotNull())
        .groupBy(
            col("last_purchase_category").alias("category"),
            col("churn_threshold_days").alias("threshold_days"),
        )
        .agg(
            count("*").alias("num_customers"),
            churned_count.alias("churned_customers"),
            exact_percent(churned_count, count("*"), 1).alias("churn_rate_pct"),
        )
    )


def rank_category_churn_rates(customers: DataFrame) -> DataFrame:
    """Rank the output of `compute_category_churn_rates` by descending churn rate."""
    return _add_list_position(
        compute_category_churn_rates(customers), desc("churn_rate_pct"), "category"
    )


def compare_with_fixed_rule(
    customers: DataFrame, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Cross-tabulate category-based and fixed-threshold churn labels by last purchase category."""
    churned_by_fixed = col("recency") > churn_days
    churned_by_category = col("is_churned") == 1
    return customers.groupBy(
        col("last_purchase_category").alias("category"),
        col("churn_threshold_days").alias("threshold_days"),
    ).agg(
        count("*").alias("num_customers"),
        count_if(churned_by_fixed & churned_by_category).alias("churned_both"),
        count_if(churned_by_fixed & ~churned_by_category).alias("churned_fixed_only"),
        count_if(~churned_by_fixed & churned_by_category).alias(
            "churned_category_only"
        ),
        count_if(~churned_by_fixed & ~churned_by_category).alias("active_both"),
    )


def compare_with_dominant_category(
    sales: DataFrame, rule: ThresholdRule = DEFAULT_RULE
) -> DataFrame:
    """Compare each customer's churn label under their last and most-purchased categories."""
    summaries = summarise_purchases(sales)
    dominant_categories = (
        summaries.per_customer_and_category.filter(col("category").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(struct(-col("frequency"), "category"))["category"].alias("category"))
    )
    dominant_gap_stats = skew_join(dominant_categories, summaries.paces, ["category"])
    customers = label_from_summaries(summaries, rule)
    return customers.join(dominant_gap_stats, "customer_id", "left").select(
        "customer_id",
        "recency",
        "last_purchase_category",
        col("category").alias("dominant_category"),
        col("is_churned").alias("churned_by_last"),
        (col("recency") > rule.days()).cast("int").alias("churned_by_dominant"),
    )


def sweep_multipliers(
    sales: DataFrame, multipliers: Sequence[float], rule: ThresholdRule = DEFAULT_RULE
) -> DataFrame:
    """Compute each category's threshold and churn rate for each multiplier."""
    summaries = summarise_purchases(sales)
    recency_counts = (
        label_from_summaries(summaries, rule)
        .groupBy(col("last_purchase_category").alias("category"), "recency")
        .count()
    )
    variants = [
        struct(
            lit(float(multiplier)).alias("multiplier"),
            replace(rule, multiplier=multiplier).days().alias("threshold_days"),
        )
        for multiplier in multipliers
    ]
    churned_count = total(when(col("recency") > col("threshold_days"), col("count")))
    return (
        recency_counts.join(summaries.paces, "category")
        .select("*", inline(array(*variants)))
        .groupBy("multiplier", "category", "threshold_days")
        .agg(
            F.sum("count").alias("num_customers"),
            churned_count.alias("churned_customers"),
            (churned_count / F.sum("count")).alias("churn_rate"),
        )
    )


def _aggregate_customer_categories(
    daily_sales: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate daily sales per customer and category, collecting at most one gap per day."""
    return daily_sales.groupBy("buyer_hash", *by, "category", "customer_id").agg(
        F.max("last_sale").alias("last_sale"),
        F.sum(col("repeats") + 1).alias("frequency"),
        collect_list(elapsed_days(col("last_visit"), col("first_sale"))).alias("gaps"),
        *extra_aggs,
    )


def _aggregate_gap_stats(
    customer_categories: DataFrame, by: Sequence[str]
) -> DataFrame:
    gaps = posexplode(array_prepend("gaps", 0)).alias("place", "gap_days")
    same_day_gap_count = col("frequency") - size("gaps") - 1
    weight = (
        when(isnull("category"), 0)
        .when(col("place") == 0, same_day_gap_count)
        .otherwise(1)
    )
    return (
        customer_categories.select("*", gaps)
        .groupBy(*by, "category")
        .agg(
            F.sum(weight).alias("gap_count"),
            percentile("gap_days", 0.5, weight).alias("median_gap"),
            F.max("last_sale").alias("last_sale"),
        )
    )


def _aggregate_daily_sales(
    sales: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate per customer, category and calendar day, adding the previous and next sale times.

    Same-day gaps are always 0, so they are only counted, in ``repeats``. This bounds each window
    partition to one row per day, regardless of how many sales a customer has.
    """
    key_hash, *keys = hash_prefixed_keys(*by, "category", "customer_id")
    window = Window.partitionBy("buyer_hash", *keys).orderBy("first_sale")
    return (
        sales.groupBy(key_hash.alias("buyer_hash"), *keys, to_date("order_date"))
        .agg(
            (count("*") - 1).alias("repeats"),
            F.min("order_date").alias("first_sale"),
            F.max("order_date").alias("last_sale"),
            *extra_aggs,
        )
        .withColumns(
            {
                "last_visit": lag("last_sale").over(window),
                "next_visit": lead("first_sale").over(window),
            }
        )
    )


def _add_list_position(categories: DataFrame, *order: Column | str) -> DataFrame:
    numbered = add_row_numbers(categories, order, "list_position")
    return numbered.withColumn("list_position", col("list_position").cast("int"))
