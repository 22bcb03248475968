"""Salted joins for skewed data, where a hot key such as a shared guest account has many rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    nvl,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from lapsewatch.functions.columns import named
from lapsewatch.workspace import materialize

ROWS_PER_LANE = 200_000

# Row limit for the broadcast table of hot keys. Keys beyond the limit are joined unsalted; each
# accounts for at most 1 / MAX_HOT_KEYS of the table's rows.
MAX_HOT_KEYS = 10_000

_SAMPLED_ROWS_PER_SALT = 200
_SALT_COUNT_COL = "_lane_count"


@dataclass(frozen=True)
class KeySalter:
    """Splits each hot key into a number of salt buckets proportional to its row count.

    Salt the skewed side with `deal`, replicate the other side with `copy`, then join or cogroup
    on the keys plus `columns`. All other keys get salt 0 and are never replicated.
    """

    keys: Sequence[str]
    name: str
    hot_keys: DataFrame | None

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: Sequence[str], name: str = "_lane"
    ) -> KeySalter:
        """Detect hot keys by sampling ``rows``. Sampling error affects only partition balance."""
        samples_per_salt = min(_SAMPLED_ROWS_PER_SALT, ROWS_PER_LANE)
        salt_counts = (
            rows.select(*keys)
            .sample(samples_per_salt / ROWS_PER_LANE, seed=0)
            .groupBy(*keys)
            .agg(ceil(count("*") / samples_per_salt).alias(_SALT_COUNT_COL))
        )
        return cls.sized(salt_counts, keys, col(_SALT_COUNT_COL), name)

    @classmethod
    def grid(
        cls, key_counts: DataFrame, keys: Sequence[str], left_col: str, right_col: str
    ) -> list[KeySalter]:
        """Build a salter for each side of a many-to-many join from both sides' row counts per key."""
        num_buckets = ceil(col(left_col) / ROWS_PER_LANE * col(right_col))
        key_counts = materialize(
            key_counts.filter(num_buckets > 1).select(*keys, left_col, right_col)
        )
        left_salts = least(
            ceil(sqrt(num_buckets / col(right_col) * col(left_col))), num_buckets
        )
        salt_counts = {left_col: left_salts, right_col: ceil(num_buckets / left_salts)}
        return [
            cls.sized(key_counts, keys, num_salts, f"_{name}_lane")
            for name, num_salts in salt_counts.items()
        ]

    @classmethod
    def sized(
        cls, key_counts: DataFrame, keys: Sequence[str], num_salts: Column, name: str
    ) -> KeySalter:
        """Build a salter with ``num_salts`` buckets per key. ``key_counts`` has one row per key."""
        hot_key_cols = (col(key).alias(f"_hot_{key}") for key in keys)
        salt_counts = key_counts.filter(num_salts > 1).select(
            *hot_key_cols, num_salts.cast("int").alias(_SALT_COUNT_COL)
        )
        if salt_counts.isEmpty():
            return cls(keys, name, None)
        return cls(
            keys,
            name,
            materialize(salt_counts.orderBy(desc(_SALT_COUNT_COL)).limit(MAX_HOT_KEYS)),
        )

    @property
    def columns(self) -> list[str]:
        """The salt column name as a list, or an empty list if there are no hot keys."""
        return [] if self.hot_keys is None else [self.name]

    def deal(self, rows: DataFrame) -> DataFrame:
        """Salt each row with a hash of its values, so that task retries are deterministic."""
        if self.hot_keys is None:
            return rows
        hashable_cols = (
            named(name) for name, dtype in rows.dtypes if "map<" not in dtype
        )
        salt = pmod(xxhash64(*hashable_cols), col(_SALT_COUNT_COL)).cast("int") + 1
        return self._with_lane(rows, nvl(salt, lit(0)))

    def copy(self, rows: DataFrame) -> DataFrame:
        """Replicate each row across all salt values of its key."""
        if self.hot_keys is None:
            return rows
        salts = nvl(sequence(lit(1), col(_SALT_COUNT_COL)), array(lit(0)))
        return self._with_lane(rows, explode(salts))

    def separate(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``rows`` into non-hot and hot-key rows. The latter is None if no key is hot."""
        if self.hot_keys is None:
            return rows, None
        return self._join_hot(rows, "left_anti"), self._join_hot(rows, "left_semi")

    def _with_lane(self, rows: DataFrame, salt: Column) -> DataFrame:
        return self._join_hot(rows).select(
            *map(named, rows.columns), salt.alias(self.name)
        )

    def _join_hot(self, rows: DataFrame, how: str = "left") -> DataFrame:
        join_condition = [col(key).eqNullSafe(col(f"_hot_{key}")) for key in self.keys]
        return rows.join(broadcast(self.hot_keys), join_condition, how)


def skew_join(
    fact_df: DataFrame, dim_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``fact_df`` to a ``dim_df`` with few rows per key.

    Spark broadcasts ``dim_df`` if it is within the broadcast threshold; otherwise hot keys are
    salted. ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'.
    """
    if _is_broadcastable(dim_df):
        return fact_df.join(dim_df, list(keys), how)
    salter = KeySalter.measure(fact_df, keys)
    joined = salter.deal(fact_df).join(
        salter.copy(dim_df), [*keys, *salter.columns], how
    )
    return joined.drop(*salter.columns)


def join_summary(rows: DataFrame, summary: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join a per-group ``summary`` onto ``rows``. Without ``by``, the summary is a single row."""
    if by:
        return skew_join(rows, summary, by)
    return rows.withColumns(
        {name: summary.select(name).scalar() for name in summary.columns}
    )


def _is_broadcastable(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
