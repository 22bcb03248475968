"""Streaming aggregation of the raw purchase feed into daily totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_date, when

from lapsewatch.functions.dates import elapsed_days, parse_feed_time
from lapsewatch.functions.numbers import MONEY_TYPE, total
from lapsewatch.operators.cleaning import fill_unknown
from lapsewatch.sources.tables import SCHEMAS
from lapsewatch.streaming.job import StreamJob
from lapsewatch.workspace import materialize

_DAILY_KEY_COLUMNS = ["txn_day", "product_category"]
_MEASURE_COLUMNS = ["num_purchases", "total_amount", "late_purchases"]
_TOTALS = (
    "txn_day date, product_category string, "
    f"num_purchases bigint, total_amount {MONEY_TYPE}, late_purchases bigint"
)


class DailyTotalsStream(StreamJob):
    """Aggregates purchase count and spend by day and category, using each purchase's first delivery.

    Deliveries can arrive out of order, so the job stores each purchase's contribution and retracts
    it if an earlier delivery arrives. Rows with a null key or an unparseable date are quarantined.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.days = self.table("days", _TOTALS, _DAILY_KEY_COLUMNS)
        self.counted = self.table(
            "counted", f"txn_id bigint, feed_id bigint, {_TOTALS}", ["txn_id"]
        )
        self.quarantine = self.table(
            "quarantine", f"{SCHEMAS['purchase_feed']}, reason string", ["feed_id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn("txn_time", parse_feed_time(col("txn_date")))

    def apply(self, batch_df: DataFrame, label: str) -> None:
        reason = when(col("txn_id").isNull(), "null_key").when(
            col("txn_time").isNull(), "unreadable_date"
        )
        rejected_df = batch_df.withColumn("reason", reason).dropna(subset="reason")
        self.quarantine.commit(rejected_df.distinct(), label)

        changes_df = materialize(self._changes(batch_df, label))
        additions_df = changes_df.select("txn_id", "new.*")
        retractions_df = changes_df.select("old.*").withColumns(
            {name: -col(name) for name in _MEASURE_COLUMNS}
        )
        deltas_df = additions_df.drop("txn_id").unionByName(retractions_df)
        deltas_df = deltas_df.drop("feed_id").dropna(subset="txn_day")
        daily_totals_df = (
            deltas_df.unionByName(self.days.read_matching(deltas_df, before=label))
            .groupBy(*_DAILY_KEY_COLUMNS)
            .agg(*(total(name).alias(name) for name in _MEASURE_COLUMNS))
        )
        self.days.commit(daily_totals_df, label)
        self.counted.commit(additions_df, label)

    def result(self) -> DataFrame:
        return self.days.read().filter(col("num_purchases") > 0)

    def _changes(self, batch_df: DataFrame, label: str) -> DataFrame:
        """Return ``new`` and ``old`` contributions of purchases first delivered in this batch."""
        is_late = elapsed_days(col("txn_time"), col("landed_at")) >= 1
        contribution = struct(
            "feed_id",
            to_date("txn_time").alias("txn_day"),
            fill_unknown("product_category"),
            lit(1).alias("num_purchases"),
            col("amount").alias("total_amount"),
            is_late.cast("int").alias("late_purchases"),
        )
        keyed_df = batch_df.dropna(subset="txn_id")
        existing_df = self.counted.read_matching(keyed_df, before=label).select(
            "txn_id",
            struct("feed_id", *_DAILY_KEY_COLUMNS, *_MEASURE_COLUMNS).alias("old"),
        )
        return (
            keyed_df.groupBy("txn_id")
            .agg(F.min(contribution).alias("new"))
            .join(existing_df, "txn_id", "left")
            .filter("old is null or new.feed_id < old.feed_id")
        )
