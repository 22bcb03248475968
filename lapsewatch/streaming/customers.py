"""Streaming jobs that maintain one row per customer.

Running totals are kept in Spark's state store, one row per customer. Partial aggregation in each
task prevents skew from high-volume accounts, and only changed customers are written.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    inline,
    posexplode,
    sort_array,
    struct,
    when,
)

from lapsewatch.functions import risk
from lapsewatch.functions.dates import days, timestamp_ntz_literal, descending_time_key
from lapsewatch.functions.numbers import MONEY_TYPE
from lapsewatch.models.classifiers import ChurnModel
from lapsewatch.operators import features, history
from lapsewatch.operators.cleaning import AmountBounds, fill_unknown
from lapsewatch.operators.rfm import aggregate_purchases
from lapsewatch.policy import CHURN_DAYS
from lapsewatch.sources import files
from lapsewatch.sources.tables import Warehouse
from lapsewatch.streaming.job import StreamJob
from lapsewatch.workspace import materialize


class CustomerStream(StreamJob):
    """Base class for jobs that upsert rows of ``schema`` keyed by customer."""

    output_mode = "update"
    schema: str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.customers = self.table("customers", self.schema, ["customer_id"])

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.customers.commit(batch_df, label)

    def result(self) -> DataFrame:
        return self.customers.read()


class RfmStream(CustomerStream):
    """Aggregates purchases into each customer's latest time and category, frequency and spend."""

    schema = (
        "customer_id bigint, last_purchase timestamp_ntz, last_category string, "
        f"frequency bigint, monetary {MONEY_TYPE}"
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        purchase = struct(
            descending_time_key(col("txn_date")), "txn_id", "product_category"
        )
        latest_purchase = F.min(when(col("txn_date").isNotNull(), purchase))
        return aggregate_purchases(
            stream_df, latest_purchase["product_category"].alias("last_category")
        )


class SupportStream(CustomerStream):
    """Aggregates support tickets into count, satisfaction and unresolved rate per known customer."""

    schema = (
        "customer_id bigint, subscription_plan string, num_support_tickets bigint, "
        "avg_satisfaction double, pct_unresolved double, last_ticket timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, folder: str, customers: DataFrame) -> None:
        super().__init__(spark, folder)
        self.plans = customers.select("customer_id", fill_unknown("subscription_plan"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return features.aggregate_tickets(
            stream_df, F.max("ticket_date").alias("last_ticket")
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        super().apply(batch_df.join(self.plans, "customer_id"), label)


class RiskStream(CustomerStream):
    """Rescores a customer's churn risk with a saved model whenever they make a purchase.

    The warehouse's customers, tickets and amount bounds are snapshotted on the first run. Restarts
    reuse the snapshot, so all amounts in a running total are cleaned consistently.
    """

    schema = (
        "customer_id bigint, frequency bigint, monetary double, "
        "customer_churn_probability double, churn_risk_level string"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model_path: str,
        warehouse: Warehouse,
        as_of: datetime,
    ) -> None:
        super().__init__(spark, folder)
        self.model = ChurnModel.load(spark, model_path)
        self.as_of = as_of
        snapshot_path = f"{folder}/fixed"
        if not files.is_complete(spark, snapshot_path):
            profiles_df = features.build_customer_profiles(
                warehouse.customers, warehouse.support_logs
            )
            files.write_table(profiles_df, f"{snapshot_path}/profiles")
            AmountBounds.fit(warehouse.purchases).save(spark, snapshot_path)
            files.mark_complete(spark, snapshot_path)
        self.profiles = files.read_parquet_artifact(spark, f"{snapshot_path}/profiles")
        self.bounds = AmountBounds.load(spark, snapshot_path)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return features.aggregate_clean_purchases(stream_df, self.bounds)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        features_df = features.finalise_features(
            self.profiles.join(batch_df, "customer_id"), self.as_of
        )
        scored_df = self.model.score(
            materialize(features_df), "customer_id", "frequency", "monetary"
        )
        super().apply(
            scored_df.select(
                "*", *risk.tiered_output_columns(col("churn_probability"))
            ),
            label,
        )


class LapseStream(CustomerStream):
    """Derives each lapse and subsequent reactivation from purchases, up to the cutoff ``closing``.

    Each customer's row holds an array of activity spells (purchase sessions). Spells are at least
    one churn period apart, so the date range bounds the array size. A late-arriving purchase that
    extends or merges spells replaces the row.
    """

    output_mode = "append"
    schema = (
        "customer_id bigint, spells array<struct<"
        "spell_start timestamp_ntz, last_purchase timestamp_ntz, num_purchases bigint>>"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        closing: datetime,
        churn_days: int = CHURN_DAYS,
    ) -> None:
        super().__init__(spark, folder)
        self.closing = closing
        self.churn_days = churn_days

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        before_cutoff_df = stream_df.filter(
            col("txn_date") < timestamp_ntz_literal(self.closing)
        )
        return history.filter_valid_facts(before_cutoff_df).select(
            "customer_id", "txn_date"
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        existing_df = self.customers.read_matching(batch_df, before=label)
        partial_spells_df = history.build_partial_spells(
            batch_df, self.churn_days
        ).unionByName(existing_df.select("customer_id", inline("spells")))
        spells_df = history.merge_spells(partial_spells_df, self.churn_days)
        sorted_spells = sort_array(
            collect_list(struct(*spells_df.drop("customer_id").columns))
        )
        super().apply(
            spells_df.groupBy("customer_id").agg(sorted_spells.alias("spells")), label
        )

    def result(self) -> DataFrame:
        """Return one row per lapsed spell."""
        spells_df = self.customers.read().select(
            "*", posexplode("spells").alias("at", "spell")
        )
        lapses_df = spells_df.select(
            "customer_id",
            "spell.*",
            (col("spell.last_purchase") + days(self.churn_days + 1)).alias("lapsed_at"),
            get("spells", col("at") + 1)["spell_start"].alias("returned_at"),
        )
        return lapses_df.filter(col("lapsed_at") <= timestamp_ntz_literal(self.closing))
