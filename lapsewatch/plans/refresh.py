"""Routine refresh between training runs: ingest feeds, rescore and report risk tier changes."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lapsewatch.functions import risk
from lapsewatch.models.classifiers import ChurnModel
from lapsewatch.operators.cleaning import AmountBounds
from lapsewatch.operators.features import customer_features
from lapsewatch.plans.maintenance import CustomerStore, PurchaseStore
from lapsewatch.plans.training import store_scores
from lapsewatch.session import run_concurrently
from lapsewatch.sources import files
from lapsewatch.sources.database import Database
from lapsewatch.sources.tables import Warehouse, read_loosely_typed, read_table

_REPORT_FEATURES = ("tenure_days", "recency", "frequency", "monetary", "is_churned")


def merge_feeds(
    spark: SparkSession, warehouse: Warehouse, source: str, work: str
) -> tuple[CustomerStore, PurchaseStore]:
    """Merge both feeds in ``source`` into working copies in ``work``, created on the first run."""
    customer_store = CustomerStore(spark, f"{work}/customers")
    purchase_store = PurchaseStore(spark, f"{work}/purchases")
    customer_store.start_from(warehouse.customers)
    tasks = [
        partial(customer_store.upsert, read_table(spark, source, "customer_feed")),
        partial(purchase_store.start_from, warehouse.purchases),
    ]
    run_concurrently(spark, tasks)
    purchase_store.append(
        read_table(spark, source, "purchase_feed"), customer_store.read()
    )
    return customer_store, purchase_store


def refresh_warehouse(
    spark: SparkSession,
    source: str,
    model: str,
    work: str,
    as_of: datetime,
    database: Database | None = None,
) -> DataFrame:
    """Merge both feeds, rebuild the features, score them with a saved model and compare tiers.

    Feeds are read from ``source``, as is the warehouse unless ``database`` is given. The
    ``features`` and ``scores`` tables in ``work`` are overwritten. Existing scores provide the
    previous tiers and are snapshotted once per as-of time, so an interrupted run can be retried.
    Customers whose tier changed are written to ``<work>/runs/<as-of time>/moved``. The returned
    DataFrame contains all customers.
    """
    churn_model = ChurnModel.load(spark, model)
    run_dir = f"{work}/runs/{as_of:%Y%m%dT%H%M%S}"
    read = (
        partial(database.read, spark)
        if database
        else partial(read_loosely_typed, spark, source)
    )
    warehouse = Warehouse(*map(read, Warehouse._fields))
    if not files.is_complete(spark, run_dir):
        # Fit the bounds on historical purchases only, to match the cleaning used in training.
        AmountBounds.fit(warehouse.purchases).save(spark, run_dir)
        if files.exists(spark, f"{work}/scores"):
            previous_scores = files.read_parquet_artifact(spark, f"{work}/scores")
            files.write_table(
                _select_risk_tiers(previous_scores, "old"), f"{run_dir}/old"
            )
        files.mark_complete(spark, run_dir)

    customer_store, purchase_store = merge_feeds(spark, warehouse, source, work)
    merged = warehouse._replace(
        customers=customer_store.read(), purchases=purchase_store.purchases.read()
    )
    features = customer_features(
        merged, as_of, bounds=AmountBounds.load(spark, run_dir)
    )
    features = files.write_table(features, f"{work}/features")
    scores = store_scores(churn_model, features, f"{work}/scores")

    has_old_tiers = files.exists(spark, f"{run_dir}/old")
    old_tiers = (
        files.read_parquet_artifact(spark, f"{run_dir}/old")
        if has_old_tiers
        else _select_risk_tiers(scores.limit(0), "old")
    )
    comparison = (
        features.select("customer_id", *_REPORT_FEATURES)
        .join(old_tiers, "customer_id", "left")
        .join(_select_risk_tiers(scores, "new"), "customer_id")
        .withColumn(
            "movement",
            _classify_tier_change(col("old_risk_level"), col("new_risk_level")),
        )
    )
    comparison = files.write_table(comparison, f"{run_dir}/customers")
    files.write_table(
        comparison.filter("movement in ('up', 'down')"), f"{run_dir}/moved"
    )
    return comparison


def _select_risk_tiers(scores: DataFrame, prefix: str) -> DataFrame:
    tiers = scores.select(
        "customer_id", "customer_churn_probability", "churn_risk_level"
    )
    return tiers.toDF(
        "customer_id", f"{prefix}_probability_pct", f"{prefix}_risk_level"
    )


def _classify_tier_change(old_tier: Column, new_tier: Column) -> Column:
    rank_delta = risk.tier_rank(new_tier) - risk.tier_rank(old_tier)
    direction = when(rank_delta > 0, "up").when(rank_delta < 0, "down")
    return direction.when(rank_delta == 0, "same").otherwise("new")
