"""Feature encoding: convert customer features to numeric model inputs.

The equivalent MLlib stages compute different values: its scaler uses the sample standard deviation,
its imputer uses an approximate median, its one-hot encoder drops the last level, and its target
encoder smooths differently and collects all categories in one process.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, exp, lit, posexplode, try_divide

from lapsewatch.functions.numbers import finite_or_null
from lapsewatch.operators.cells import FEATURES
from lapsewatch.operators.quantiles import QuantileIndex
from lapsewatch.operators.skew import join_summary, skew_join
from lapsewatch.session import run_concurrently
from lapsewatch.sources import files
from lapsewatch.workspace import materialize

# A city's own churn rate gets half the weight at this many customers; SMOOTHING controls how
# gradually the weight rises (Micci-Barreca, "A preprocessing scheme for high-cardinality
# categorical attributes in classification and prediction problems", 2001).
HALF_WEIGHT_CUSTOMERS = 20
SMOOTHING = 2.0

# Every level becomes a model input, so fitting fails on columns with more levels than this.
MAX_LEVELS = 10_000

_FIXED_POINT_SCALE = 2**62


class FeatureSpec(NamedTuple):
    """A model's input columns: numeric ``measures``, one-hot ``indicators`` and optionally city."""

    measures: tuple[str, ...]
    indicators: tuple[str, ...] = ()
    uses_city: bool = False


# Recency is excluded because it defines the label.
WAREHOUSE_FEATURES = FeatureSpec(
    measures=(
        "age",
        "tenure_days",
        "frequency",
        "monetary",
        "avg_ticket_size",
        "num_support_tickets",
        "avg_satisfaction",
        "pct_unresolved",
    ),
    indicators=("gender", "subscription_plan"),
    uses_city=True,
)


class ScalerStats(NamedTuple):
    """Imputation and scaling statistics for one column; all None if it had no training values."""

    fill: float | None = None
    mean: float | None = None
    divisor: float | None = None

    def standardise(self, value: Column) -> Column:
        """Return the z-score of the value, preserving nulls."""
        return (finite_or_null(value) - lit(self.mean)) / lit(self.divisor).cast(
            "double"
        )

    def as_input(self, value: Column) -> Column:
        imputed = coalesce(finite_or_null(value), lit(self.fill))
        return coalesce(self.standardise(imputed), lit(0.0))


def fit_scales(
    rows: DataFrame, measures: Sequence[str], fill_median: bool
) -> dict[str, ScalerStats]:
    """Compute the mean and population standard deviation of each numeric column.

    Missing values are imputed with the median if ``fill_median`` is set, and ignored otherwise.
    Sums use fixed-point integers because the last digit of a floating-point sum depends on row
    order, which is enough to send a customer down a different branch of a tree.
    """
    quantiles = QuantileIndex(rows, measures)
    medians = quantiles.medians()
    ranges = {
        name: (high - low) or 1.0
        for name in medians
        for low, high in [quantiles.extremes(name)]
    }
    sum_exprs = []
    for name, median in medians.items():
        offset = (finite_or_null(col(name)) - median) / ranges[name]
        terms = [
            (expr * _FIXED_POINT_SCALE).cast("bigint")
            for expr in (offset, offset * offset)
        ]
        sum_exprs.append(array(*(F.sum(term.cast("decimal(19,0)")) for term in terms)))
    scales = dict.fromkeys(measures, ScalerStats())
    for name, totals in zip(medians, rows.agg(*sum_exprs).first() if sum_exprs else ()):
        count = quantiles.present[name] + (
            quantiles.missing[name] if fill_median else 0
        )
        mean_offset, mean_square = (
            int(total) / (_FIXED_POINT_SCALE * count) for total in totals
        )
        mean = medians[name] + mean_offset * ranges[name]
        stddev = (
            math.sqrt(max(mean_square - mean_offset * mean_offset, 0.0)) * ranges[name]
        )
        scales[name] = ScalerStats(
            medians[name] if fill_median else mean, mean, stddev or 1.0
        )
    return scales


def fit_levels(rows: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Return each column's levels to one-hot encode, dropping the first in code point order."""
    if not columns:
        return {}
    levels_df = rows.unpivot([], list(columns), "column", "level").dropna().distinct()
    level_rows = levels_df.orderBy("column", "level").limit(MAX_LEVELS + 1).collect()
    if len(level_rows) > MAX_LEVELS:
        raise ValueError(
            f"The columns {list(columns)} have more than {MAX_LEVELS} levels."
        )
    return {
        name: [level for column, level in level_rows if column == name][1:]
        for name in columns
    }


@dataclass(frozen=True)
class CityEncoding:
    """Target encoding of city: smoothed churn rates, with the overall rate for unseen cities."""

    codes: DataFrame
    prior: float

    @classmethod
    def fit(cls, rows: DataFrame, label: str = "is_churned") -> CityEncoding:
        counts_df = materialize(_label_counts(rows, label, "city"))
        num_customers, num_churned = counts_df.agg(
            F.sum("customers"), F.sum("churned")
        ).first()
        prior = num_churned / num_customers if num_customers else 0.0
        codes_df = counts_df.select(
            "city",
            col("customers").alias("num_customers"),
            (col("churned") / col("customers")).alias("city_rate"),
            lit(prior).alias("prior_rate"),
            _smoothed_churn_rate(col("customers"), col("churned"), lit(prior)).alias(
                "city_code"
            ),
        )
        return cls(codes_df, prior)

    def apply(self, rows: DataFrame) -> DataFrame:
        """Add the target-encoded ``city_code`` column."""
        encoded_df = skew_join(rows, self.codes.select("city", "city_code"), ["city"])
        return encoded_df.fillna(self.prior, ["city_code"])

    def save(self, spark: SparkSession, folder: str) -> None:
        files.write_table(self.codes, f"{folder}/city_codes")
        files.write_json(spark, f"{folder}/city_prior.json", self.prior)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> CityEncoding:
        prior = files.read_json(spark, f"{folder}/city_prior.json")
        return cls(files.read_parquet_artifact(spark, f"{folder}/city_codes"), prior)


def encode_city_out_of_fold(rows: DataFrame, label: str = "is_churned") -> DataFrame:
    """Add an out-of-fold target-encoded ``city_code``, null if the other folds are empty."""
    counts_df = materialize(_label_counts(rows, label, "city", "fold"))
    sum_exprs = [F.sum(name).alias(name) for name in ("customers", "churned")]
    totals_df = counts_df.agg(*sum_exprs).toDF("all_customers", "all_churned")
    priors_df = join_summary(
        counts_df.groupBy("fold").agg(*sum_exprs), totals_df, by=()
    ).selectExpr(
        "fold", "try_divide(all_churned - churned, all_customers - customers) as prior"
    )
    oof_customers, oof_churned = (
        F.sum(name).over(Window.partitionBy("city")) - col(name)
        for name in ("customers", "churned")
    )
    codes_df = counts_df.join(priors_df, "fold").select(
        "city",
        "fold",
        _smoothed_churn_rate(oof_customers, oof_churned, col("prior")).alias(
            "city_code"
        ),
    )
    return skew_join(rows, materialize(codes_df), ["city", "fold"]).select(
        *rows.columns, "city_code"
    )


@dataclass(frozen=True)
class InputEncoder:
    """Fitted preprocessing state that maps any row to a feature vector with a fixed order."""

    scales: Mapping[str, ScalerStats]
    city: CityEncoding | None
    levels: Mapping[str, Sequence[str]]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        spec: FeatureSpec,
        label: str = "is_churned",
        fill_median: bool = True,
    ) -> InputEncoder:
        """Fit on ``rows``, which should be materialized because it is scanned several times."""
        fit_tasks = [
            partial(fit_scales, rows, spec.measures, fill_median),
            lambda: CityEncoding.fit(rows, label) if spec.uses_city else None,
            partial(fit_levels, rows, spec.indicators),
        ]
        return cls(*run_concurrently(rows.sparkSession, fit_tasks))

    @property
    def indicator_names(self) -> list[str]:
        return [
            f"{column}_{level}"
            for column, levels in self.levels.items()
            for level in levels
        ]

    @property
    def names(self) -> list[str]:
        """The feature names, in vector order."""
        return [*self.scales, *(["city"] if self.city else []), *self.indicator_names]

    def indicators(self) -> list[Column]:
        """Return the one-hot columns. The dropped level, unseen levels and null are all zeros."""
        return [
            col(column).eqNullSafe(level).cast("int")
            for column, levels in self.levels.items()
            for level in levels
        ]

    def encode(
        self,
        rows: DataFrame,
        *keep: Column | str,
        indicators: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Return the ``keep`` columns and the ``features`` array, encoding each row independently.

        Pass ``indicators`` if the rows are already one-hot encoded; any not listed default to 0.
        """
        feature_cols = [
            stats.as_input(col(name)) for name, stats in self.scales.items()
        ]
        if self.city:
            rows = self.city.apply(rows)
            feature_cols.append(col("city_code"))
        if indicators is None:
            feature_cols += self.indicators()
        else:
            feature_cols += [
                indicators.get(name, lit(0)) for name in self.indicator_names
            ]
        return rows.select(
            *keep, array(*feature_cols).cast("array<double>").alias(FEATURES)
        )

    def list_inputs(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the features in long format for inspection, one row per ``key`` and feature."""
        exploded_cols = posexplode(FEATURES).alias("at", "input_value")
        long_df = self.encode(rows, key).select(key, exploded_cols)
        return long_df.select(
            key,
            (col("at") + 1).alias("input_position"),
            lit(self.names)[col("at")].alias("input_name"),
            "input_value",
        )

    def only(self, measures: Sequence[str]) -> InputEncoder:
        """Return a copy of the encoder whose numeric features are limited to ``measures``."""
        return replace(self, scales={name: self.scales[name] for name in measures})

    def save(self, spark: SparkSession, folder: str) -> None:
        if self.city:
            self.city.save(spark, folder)
        state = {
            "input_order": self.names,
            "scales": {name: stats._asdict() for name, stats in self.scales.items()},
            "uses_city": self.city is not None,
            "levels": self.levels,
        }
        files.write_json(spark, f"{folder}/encoder.json", state)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> InputEncoder:
        state = files.read_json(spark, f"{folder}/encoder.json")
        scales = {name: ScalerStats(**stats) for name, stats in state["scales"].items()}
        city = CityEncoding.load(spark, folder) if state["uses_city"] else None
        return cls(scales, city, state["levels"])


def _label_counts(rows: DataFrame, label: str, *by: str) -> DataFrame:
    return rows.groupBy(*by).agg(
        F.count("*").alias("customers"), F.sum(label).alias("churned")
    )


def _smoothed_churn_rate(customers: Column, churned: Column, prior: Column) -> Column:
    weight = 1 / (1 + exp((HALF_WEIGHT_CUSTOMERS - customers) / SMOOTHING))
    return prior + weight * (coalesce(try_divide(churned, customers), prior) - prior)
