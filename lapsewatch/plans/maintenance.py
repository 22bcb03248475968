"""Incremental table maintenance. Every job is idempotent and safe to rerun after interruption."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_date, when

from lapsewatch.functions.dates import timestamp_ntz_literal
from lapsewatch.functions.numbers import MONEY_TYPE
from lapsewatch.operators import feeds, rfm
from lapsewatch.operators.history import build_feature_snapshots
from lapsewatch.policy import CHURN_DAYS
from lapsewatch.sources import files
from lapsewatch.sources.tables import SCHEMAS, Warehouse
from lapsewatch.sources.versioned import VersionedTable
from lapsewatch.workspace import materialize

_START = "start"


class PurchaseStore:
    """A working copy of the purchases table that ingests feed records and enforces its keys.

    The ledger is a write-ahead log: each record's outcome is committed there first. The purchases
    and quarantine tables are derived from it, and recover by replaying it after an interruption.
    """

    _JUDGED = f"feed_id bigint, landed_at timestamp_ntz, {SCHEMAS['purchases']}, outcome string"

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.purchases = VersionedTable(
            spark, f"{base_path}/purchases", SCHEMAS["purchases"]
        )
        self.quarantine = VersionedTable(spark, f"{base_path}/quarantine", self._JUDGED)
        self.ledger = VersionedTable(spark, f"{base_path}/ledger", self._JUDGED)

    def start_from(self, purchases: DataFrame) -> None:
        """Run the initial load. Does nothing if it has already been committed."""
        self.purchases.commit(purchases, _START)

    def append(self, feed: DataFrame, customers: DataFrame) -> None:
        """Validate unprocessed feed records, then load or quarantine them."""
        self._follow_ledger()
        if self.ledger.labels:
            feed = feed.distinct().join(self.ledger.read(), "feed_id", "left_anti")
        self.ledger.commit(
            feeds.judge_deliveries(feed, self.purchases.read(), customers)
        )
        self._follow_ledger()

    def loaded_before(self, day: date) -> DataFrame:
        """Return the loaded feed records that landed before ``day``."""
        is_earlier = col("landed_at") < timestamp_ntz_literal(day)
        return self.ledger.read().filter(is_earlier & (col("outcome") == feeds.LOADED))

    def _follow_ledger(self) -> None:
        is_loaded = col("outcome") == feeds.LOADED
        for label in self.ledger.labels[-1:]:
            batch_df = self.ledger.read_commit(label)
            self.quarantine.commit(batch_df.filter(~is_loaded), label)
            self.purchases.commit(batch_df.filter(is_loaded), label)


class CustomerStore:
    """A working copy of the customers table, updated from a change feed and computed churn flags.

    Each row tracks its source change record, so late-arriving older changes are ignored.
    ``merge_action`` records whether the feed has 'kept', 'updated' or 'inserted' the customer.
    """

    _STORED = f"{SCHEMAS['customers']}, merge_action string, changed_at timestamp_ntz, feed_id bigint"

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.table = VersionedTable(
            spark, f"{base_path}/customers", self._STORED, ["customer_id"]
        )
        self.quarantine = VersionedTable(
            spark, f"{base_path}/quarantine", SCHEMAS["customer_feed"], ["feed_id"]
        )

    def start_from(self, customers: DataFrame) -> None:
        """Run the initial load. Does nothing if it has already been committed."""
        initial_metadata = {
            "merge_action": lit("kept"),
            "changed_at": lit(None),
            "feed_id": lit(None),
        }
        self.table.commit(customers.withColumns(initial_metadata), _START)

    def read(self) -> DataFrame:
        return self.table.read().drop("changed_at", "feed_id")

    def upsert(self, feed: DataFrame) -> None:
        """Upsert new and changed records, and quarantine those with a null ``customer_id``."""
        self.quarantine.commit(feed.filter(col("customer_id").isNull()).distinct())
        changes_df = materialize(feeds.latest_edits(feed))
        existing_df = self.table.read_matching(changes_df).select(
            "customer_id", struct("*").alias("old")
        )
        old = col("old")
        is_newer = struct("changed_at", "feed_id") > struct(
            "old.changed_at", "old.feed_id"
        )
        is_insert = old.isNull() | (old["merge_action"] == "inserted")
        self.table.commit(
            changes_df.join(existing_df, "customer_id", "left")
            .filter(old["feed_id"].isNull() | is_newer)
            .withColumn(
                "is_churned", when(old.isNull(), 0).otherwise(old["is_churned"])
            )
            .withColumn(
                "merge_action", when(is_insert, "inserted").otherwise("updated")
            )
        )

    def write_churn_flags(
        self, purchases: DataFrame, as_of: datetime, churn_days: int = CHURN_DAYS
    ) -> None:
        """Set ``is_churned`` from purchases, rewriting only the customers whose flag changes."""
        existing_df = self.table.read().withColumnRenamed("is_churned", "old_flag")
        labelled_df = rfm.label_customers(existing_df, purchases, as_of, churn_days)
        self.table.commit(
            labelled_df.filter(~col("old_flag").eqNullSafe(col("is_churned")))
        )


class RfmStore:
    """Per-customer purchase totals, updated incrementally by landing date.

    Recency is derived at read time rather than stored, so a merge touches only that day's buyers.
    """

    _TOTALS = f"customer_id bigint, last_purchase timestamp_ntz, frequency bigint, monetary {MONEY_TYPE}"

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.table = VersionedTable(spark, base_path, self._TOTALS, ["customer_id"])

    @property
    def merged_days(self) -> list[date]:
        return [
            date.fromisoformat(label) for label in self.table.labels if label != _START
        ]

    def start_from(self, purchases: DataFrame) -> None:
        """Load the historical totals. Does nothing if they have already been committed."""
        self.table.commit(rfm.aggregate_purchases(purchases), _START)

    def merge(self, purchases: DataFrame) -> None:
        """Merge each unprocessed ``landed_at`` date in full, with one commit per day.

        The stored table is read once, regardless of how many days are pending.
        """
        landed_df = purchases.withColumn("day", to_date("landed_at"))
        pending_df = landed_df.filter(~col("day").isin(self.merged_days))
        daily_totals = materialize(rfm.aggregate_purchases(pending_df, by=["day"]))
        running_totals = rfm.accumulate_totals(
            self.table.read_matching(daily_totals), daily_totals, "day"
        )
        # Sort by day so that each day's scan can skip the row groups of other days.
        running_totals = materialize(running_totals.sortWithinPartitions("day"))
        for (day,) in sorted(daily_totals.select("day").distinct().collect()):
            self.table.commit(running_totals.filter(col("day") == day), day.isoformat())

    def read(self, as_of: datetime, churn_days: int = CHURN_DAYS) -> DataFrame:
        return rfm.with_churn_label(
            self.table.read(), timestamp_ntz_literal(as_of), churn_days
        )


class SnapshotStore:
    """Point-in-time customer features, partitioned by snapshot date."""

    _SNAPSHOT = (
        f"snapshot_date date, customer_id bigint, recency int, frequency bigint, monetary {MONEY_TYPE}, "
        "num_support_tickets bigint, is_churned int"
    )

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.spark, self.folder = spark, base_path

    def backfill(self, warehouse: Warehouse, dates: Sequence[date]) -> None:
        """Build missing or incomplete snapshots in a single pass over the history."""
        missing_dates = [
            day for day in dates if not files.is_complete(self.spark, self._path(day))
        ]
        if not missing_dates:
            return
        writer = build_feature_snapshots(*warehouse, missing_dates).write.partitionBy(
            "snapshot_date"
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.folder
        )
        for day in missing_dates:
            files.mark_complete(self.spark, self._path(day))

    def rebuild(self, warehouse: Warehouse, day: date) -> None:
        """Rebuild one snapshot partition, leaving the others untouched."""
        snapshot = build_feature_snapshots(*warehouse, [day]).drop("snapshot_date")
        files.write_table(snapshot, self._path(day))
        files.mark_complete(self.spark, self._path(day))

    def read(self) -> DataFrame:
        snapshots = self.spark.read.schema(self._SNAPSHOT).parquet(self.folder)
        return snapshots.select(
            "snapshot_date", *snapshots.drop("snapshot_date").columns
        )

    def _path(self, day: date) -> str:
        return f"{self.folder}/snapshot_date={day.isoformat()}"
