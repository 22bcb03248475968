"""Exact quantiles without sorting a column or collecting its values in one task.

Spark's ``percentile`` holds every distinct value in a single buffer. This module builds a histogram
with logarithmic buckets, then subdivides only the buckets that contain a requested rank. A monetary
column takes two or three scans, and each shuffles just a few thousand counts.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    lit,
    log2,
    posexplode,
    signum,
    when,
)

from lapsewatch.functions.numbers import finite_or_null

HALF = Fraction(1, 2)

# Doubles span about 2,100 octaves (powers of two) per sign, bounding the first scan's bucket count.
_BUCKETS_PER_OCTAVE = 16
_SUBDIVISIONS = 8192


class _Bucket(NamedTuple):
    low: float
    high: float
    rows: int


class QuantileIndex:
    """Histogram index for looking up column values by rank. NaN and infinities count as missing.

    If given, ``weight`` names a column of frequency weights: how many times each row is counted.
    """

    def __init__(
        self, rows: DataFrame, columns: Sequence[str], weight: str | None = None
    ) -> None:
        self._columns = list(columns)
        self._values = rows.select(
            posexplode(array(*(finite_or_null(col(name)) for name in columns))).alias(
                "at", "value"
            ),
            (col(weight) if weight else lit(1)).alias("weight"),
        )
        self._buckets: dict[str, list[_Bucket]] = {name: [] for name in columns}
        self.missing = dict.fromkeys(columns, 0)
        log_bucket = floor(log2(F.abs("value")) * _BUCKETS_PER_OCTAVE)
        self._count(self._values, signum("value"), log_bucket)
        self.present = {
            name: sum(bucket.rows for bucket in self._buckets[name]) for name in columns
        }

    def extremes(self, column: str) -> tuple[float, float]:
        """Return the minimum and maximum of a non-empty column."""
        buckets = self._buckets[column]
        return buckets[0].low, buckets[-1].high

    def values_at(
        self, ranks: Mapping[str, Iterable[int]]
    ) -> dict[str, dict[int, float]]:
        """Return the value at each of the given zero-based ranks, per column."""
        requested = [
            (name, rank)
            for name, column_ranks in ranks.items()
            for rank in column_ranks
        ]
        while True:
            rank_buckets = {
                (name, rank): self._bucket_at(name, rank) for name, rank in requested
            }
            unresolved = {
                (name, bucket)
                for (name, _), bucket in rank_buckets.items()
                if bucket.low < bucket.high
            }
            if not unresolved:
                break
            self._subdivide(sorted(unresolved))
        values: dict[str, dict[int, float]] = {name: {} for name in ranks}
        for (name, rank), bucket in rank_buckets.items():
            values[name][rank] = bucket.low
        return values

    def medians(self) -> dict[str, float]:
        """Return the median of each non-empty column."""
        median_ranks = {
            name: get_bounding_ranks(HALF, n) for name, n in self.present.items() if n
        }
        values = self.values_at(median_ranks)
        return {
            name: sum(values[name].values()) / len(values[name])
            for name in median_ranks
        }

    def _bucket_at(self, column: str, rank: int) -> _Bucket:
        buckets = self._buckets[column]
        return buckets[
            bisect_right(list(accumulate(bucket.rows for bucket in buckets)), rank)
        ]

    def _subdivide(self, unresolved: Sequence[tuple[str, _Bucket]]) -> None:
        value, bucket_id_exprs = col("value"), []
        for i, (name, bucket) in enumerate(unresolved):
            self._buckets[name].remove(bucket)
            in_bucket = (col("at") == self._columns.index(name)) & value.between(
                *bucket[:2]
            )
            sub_bucket = floor(
                (value - bucket.low) / (bucket.high - bucket.low) * _SUBDIVISIONS
            )
            bucket_id_exprs.append(when(in_bucket, sub_bucket * len(unresolved) + i))
        bucket_id = coalesce(*bucket_id_exprs)
        self._count(self._values.filter(bucket_id.isNotNull()), bucket_id)

    def _count(self, values: DataFrame, *bucket_keys: Column) -> None:
        counts = values.groupBy("at", *bucket_keys).agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("weight").alias("rows"),
        )
        for column_index, low, high, row_count in counts.select(
            "at", "low", "high", "rows"
        ).collect():
            if low is None:
                self.missing[self._columns[column_index]] = row_count
            else:
                self._buckets[self._columns[column_index]].append(
                    _Bucket(low, high, row_count)
                )
        for buckets in self._buckets.values():
            buckets.sort()


def get_bounding_ranks(quantile: Fraction, count: int) -> tuple[int, int]:
    """Return the two zero-based ranks between which a quantile of ``count`` values lies."""
    position = quantile * (count - 1)
    return math.floor(position), math.ceil(position)


def interpolate_quantile(
    quantile: Fraction, count: int, value_at: Callable[[int], Fraction]
) -> Fraction:
    """Linearly interpolate a quantile of ``count`` sorted values between its bounding ranks."""
    lower, upper = get_bounding_ranks(quantile, count)
    return value_at(lower) + (quantile * (count - 1) - lower) * (
        value_at(upper) - value_at(lower)
    )
