"""Atomic, idempotent appends and upserts on plain Parquet.

Each commit writes only its own rows to a separate folder, then writes a commit marker. Readers
only see folders with a marker, so a job that fails midway has no effect, and a commit retried
under the same label is skipped. A table supports one writer at a time.

Recent folders are periodically compacted, along with older folders that are no larger. This keeps
both the number of live folders and the number of times a row is rewritten logarithmic.
"""

import operator
import re
from collections.abc import Sequence
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, lit, row_number
from pyspark.sql.types import IntegralType, StructType

from lapsewatch.session import create_local_df
from lapsewatch.sources import files

COMPACTION_INTERVAL = 16

_VERSION_COLUMN = "version"
_LABEL_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_-]*")
_LOOKUP_RANGES = 32


class _Commit(NamedTuple):
    """A commit whose folder covers all versions from ``since`` through ``version``."""

    version: int
    label: str
    since: int


class VersionedTable:
    """A table of labelled commits. Commits upsert if ``keys`` is given and append otherwise.

    Files are sorted by the first column. If it is an integer, lookups use it for data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        compact_every: int | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.compact_every = compact_every or COMPACTION_INTERVAL
        self._lead = col(self.schema.names[0])
        self._extents: dict[int, Row | None] = {}

    @cached_property
    def _commits(self) -> list[_Commit]:
        names = files.list_directory(self.spark, f"{self.path}/_commits")
        markers = (name.split(".") for name in names)
        return [
            _Commit(int(version), label, int(since))
            for version, label, since in markers
        ]

    @property
    def labels(self) -> list[str]:
        """The labels committed so far, oldest first."""
        return [commit.label for commit in self._commits]

    def commit(self, df: DataFrame, label: str | None = None) -> None:
        """Commit ``df``, which must have at most one row per key. No-op if ``label`` exists."""
        version = len(self._commits)
        new_commit = _Commit(version, label or f"change-{version}", since=version)
        if not _LABEL_PATTERN.fullmatch(new_commit.label):
            raise ValueError(
                f"A label may hold letters, digits, '-' and '_', not {label!r}."
            )
        if new_commit.label in self.labels:
            return
        typed_columns = [col(field.name).cast(field.dataType) for field in self.schema]
        self._write(df.select(typed_columns), new_commit)
        if version and version % self.compact_every == 0:
            new_commit = self._compact([*self._live(), new_commit])
        marker = f"{version:010d}.{new_commit.label}.{new_commit.since}"
        files.write_bytes(self.spark, f"{self.path}/_commits/{marker}")
        self._commits.append(new_commit)

    def read(self, before: str | None = None) -> DataFrame:
        """Read the latest snapshot, or the one preceding the commit ``before`` if it exists."""
        live_commits = self._live(before)
        if not self.keys or len(live_commits) < 2:
            return self._scan(live_commits).drop(_VERSION_COLUMN)
        base_df = self._scan(live_commits[:1]).drop(_VERSION_COLUMN)
        updates_df = self._newest(self._scan(live_commits[1:]))
        return self._join_keys(base_df, updates_df, "left_anti").unionByName(updates_df)

    def read_matching(
        self, lookup_df: DataFrame, before: str | None = None
    ) -> DataFrame:
        """Like `read`, but filter to the keys in ``lookup_df`` before merging versions."""
        keys_df = lookup_df.select(*self.keys).distinct()
        return self._newest(
            self._join_keys(self.read_near(lookup_df, before), keys_df, "left_semi")
        )

    def read_near(self, lookup_df: DataFrame, before: str | None = None) -> DataFrame:
        """Read a superset of rows matching ``lookup_df`` on the first column, in any version."""
        live_commits = self._live(before)
        if not live_commits or not isinstance(self.schema[0].dataType, IntegralType):
            return self._scan(live_commits)
        ranges = self._ranges(lookup_df)
        if (None, None) in ranges:
            return self._scan(live_commits)

        def overlaps_ranges(stats: Row | None) -> bool:
            has_bounds = stats and stats.low is not None
            return bool(has_bounds) and any(
                low <= stats.high and stats.low <= high for low, high in ranges
            )

        overlapping_commits = [
            commit
            for commit, stats in zip(live_commits, self._measure(live_commits))
            if overlaps_ranges(stats)
        ]
        range_filter = reduce(
            operator.or_, (self._lead.between(*bounds) for bounds in ranges), lit(False)
        )
        return self._scan(overlapping_commits).filter(range_filter)

    def read_commit(self, label: str) -> DataFrame:
        """Read the rows written by a single commit."""
        version = self.labels.index(label)
        return self._scan([_Commit(version, label, since=version)]).drop(
            _VERSION_COLUMN
        )

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/{_VERSION_COLUMN}={commit.version}/since={commit.since}"

    def _write(self, df: DataFrame, commit: _Commit) -> None:
        self._extents.pop(commit.version, None)
        df.sortWithinPartitions(self._lead).write.mode("overwrite").parquet(
            self._folder(commit)
        )

    def _compact(self, live_commits: list[_Commit]) -> _Commit:
        row_counts = [
            stats.rows if stats else 0 for stats in self._measure(live_commits)
        ]
        start = len(live_commits) - max(self.compact_every, 2)
        while start and row_counts[start - 1] <= sum(row_counts[start:]):
            start -= 1
        df = self._scan(live_commits[start:])
        compacted_commit = live_commits[-1]._replace(since=live_commits[start].since)
        df = df.repartitionByRange(*self.keys or [self._lead])
        self._write(
            self._newest(df) if self.keys else df.drop(_VERSION_COLUMN),
            compacted_commit,
        )
        return compacted_commit

    def _live(self, before: str | None = None) -> list[_Commit]:
        labels, live_commits = self.labels, []
        end = labels.index(before) if before in labels else len(labels)
        while end:
            live_commits.insert(0, self._commits[end - 1])
            end = live_commits[0].since
        return live_commits

    def _measure(self, commits: Sequence[_Commit]) -> list[Row | None]:
        """Return each commit's row count and first-column min and max, or None if it is empty."""
        if uncached := [
            commit for commit in commits if commit.version not in self._extents
        ]:
            stats_df = (
                self._scan(uncached)
                .groupBy(_VERSION_COLUMN)
                .agg(count("*").alias("rows"), *self._ends)
            )
            stats_by_version = {row[_VERSION_COLUMN]: row for row in stats_df.collect()}
            self._extents |= {
                commit.version: stats_by_version.get(commit.version)
                for commit in uncached
            }
        return [self._extents[commit.version] for commit in commits]

    def _ranges(self, lookup_df: DataFrame) -> list[tuple]:
        """Bucket the first column into a few ranges, so an outlier key barely widens the scan."""
        low, high = lookup_df.agg(*self._ends).first()
        bucket_width = 1 if low is None else (high - low) // _LOOKUP_RANGES + 1
        buckets_df = lookup_df.groupBy(floor(self._lead / bucket_width)).agg(
            *self._ends
        )
        return [(row.low, row.high) for row in buckets_df.collect()]

    @property
    def _ends(self) -> list[Column]:
        return [F.min(self._lead).alias("low"), F.max(self._lead).alias("high")]

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        schema = StructType(list(self.schema)).add(_VERSION_COLUMN, "integer")
        if not commits:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, commits)).select(schema.names)

    def _newest(self, df: DataFrame) -> DataFrame:
        # A key has at most one row per version, so the window partitions are small.
        latest_first = Window.partitionBy(*self.keys).orderBy(desc(_VERSION_COLUMN))
        ranked_df = df.withColumn(_VERSION_COLUMN, row_number().over(latest_first))
        return ranked_df.filter(col(_VERSION_COLUMN) == 1).drop(_VERSION_COLUMN)

    def _join_keys(self, df: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        other_df = other_df.select(
            [col(key).alias(f"_other_{key}") for key in self.keys]
        )
        join_condition = [
            col(key).eqNullSafe(col(f"_other_{key}")) for key in self.keys
        ]
        return df.join(other_df, join_condition, how)
