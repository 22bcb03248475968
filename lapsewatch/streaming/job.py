"""Shared checkpointing and exactly-once micro-batch processing for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.sources.versioned import VersionedTable
from lapsewatch.workspace import create_scratch_folder, scratch_scope


class StreamJob(ABC):
    """Base class for streaming jobs that maintain tables in ``folder``.

    Spark replays the last micro-batch after a restart. To stay idempotent, each batch commits
    under a unique label, which a table accepts only once, and reads the table snapshots preceding
    that label. No job sets a watermark, because late data must never be dropped.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Process and commit one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the job, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._on_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the `result`."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()

    def table(self, name: str, schema: str, keys: Sequence[str] = ()) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema, keys)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Writing the batch evaluates it once, even on a replay, as Spark's state store requires.
        # It is read back in the job's session because the stream's session has AQE disabled.
        with scratch_scope(self.spark):
            path = f"{create_scratch_folder(self.spark)}/batch"
            batch_df.write.parquet(path)
            self.apply(
                self.spark.read.schema(batch_df.schema).parquet(path),
                f"batch-{batch_id}",
            )


def deduplicate_batch(
    batch_df: DataFrame, seen_table: VersionedTable, label: str
) -> DataFrame:
    """Drop duplicate rows and rows already in ``seen_table``, keyed by its first column."""
    join_key = seen_table.schema.names[0]
    return batch_df.distinct().join(
        seen_table.read_near(batch_df, before=label), join_key, "left_anti"
    )
