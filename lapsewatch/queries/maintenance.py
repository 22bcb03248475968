"""Queries that check key constraints and update stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewatch.operators import feeds
from lapsewatch.plans.maintenance import (
    CustomerStore,
    PurchaseStore,
    RfmStore,
    SnapshotStore,
)
from lapsewatch.queries.common import AS_OF, FEEDS_END
from lapsewatch.sources.tables import read_table, read_warehouse
from lapsewatch.workspace import create_scratch_folder

SNAPSHOT_MONTHS = 12


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored and incoming rows that violate a primary or foreign key constraint."""
    feed_dfs = (
        read_table(spark, data_dir, name) for name in ("customer_feed", "purchase_feed")
    )
    return feeds.key_violations(read_warehouse(spark, data_dir), *feed_dfs)


def purchase_feed_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the purchase feed to a working copy and return each feed record's load outcome."""
    store = PurchaseStore(spark, create_scratch_folder(spark))
    store.start_from(read_table(spark, data_dir, "purchases"))
    store.append(
        read_table(spark, data_dir, "purchase_feed"),
        _load_known_customers(spark, data_dir),
    )
    return store.ledger.read().drop("landed_at", "product_category", "payment_method")


def customer_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each customer's latest feed record into a working copy and return the result."""
    store = CustomerStore(spark, create_scratch_folder(spark))
    store.start_from(read_table(spark, data_dir, "customers"))
    store.upsert(read_table(spark, data_dir, "customer_feed"))
    return store.read()


def churn_flag_writeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the placeholder churn flags in a working copy and return the old and new values."""
    customers = read_table(spark, data_dir, "customers")
    store = CustomerStore(spark, create_scratch_folder(spark))
    store.start_from(customers)
    store.write_churn_flags(read_table(spark, data_dir, "purchases"), AS_OF)
    old_flags = customers.select("customer_id", col("is_churned").alias("old_flag"))
    flags = old_flags.join(
        store.read().select("customer_id", "is_churned"), "customer_id"
    )
    return flags.withColumn("changed", ~col("old_flag").eqNullSafe(col("is_churned")))


def incremental_rfm_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored RFM aggregates after merging accepted feed purchases in daily batches."""
    purchases = read_table(spark, data_dir, "purchases")
    feed = read_table(spark, data_dir, "purchase_feed")
    classified_feed = feeds.judge_deliveries(
        feed, purchases, _load_known_customers(spark, data_dir)
    )
    store = RfmStore(spark, create_scratch_folder(spark))
    store.start_from(purchases)
    store.merge(classified_feed.filter(col("outcome") == feeds.LOADED))
    return store.read(FEEDS_END)


def feature_snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill monthly point-in-time snapshots of features and labels, up to the as-of time."""
    last_month_index = AS_OF.year * 12 + AS_OF.month - 1
    months = (
        divmod(last_month_index - offset, 12) for offset in range(SNAPSHOT_MONTHS)
    )
    store = SnapshotStore(spark, f"{create_scratch_folder(spark)}/snapshots")
    store.backfill(
        read_warehouse(spark, data_dir), [date(y, m + 1, 1) for y, m in months]
    )
    return store.read()


def _load_known_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = (
        read_table(spark, data_dir, name) for name in ("customers", "customer_feed")
    )
    return feeds.known_customers(*tables)
