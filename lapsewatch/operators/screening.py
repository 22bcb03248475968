"""Screen features for target leakage and collinearity before training."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    covar_pop,
    get,
    lit,
    posexplode,
    stack,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from lapsewatch.functions.numbers import clip
from lapsewatch.operators.ordering import add_running_totals
from lapsewatch.session import create_local_df

# Correlations equal to this many decimal places are tied; further digits are floating-point noise.
_TIE_DECIMALS = 12


def screen_features(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Compute ``filled_rows``, ``label_auc``, ``closest_feature`` and ``correlation`` per feature.

    An AUC near 0 or 1 means that the feature alone separates the classes. The closest feature has
    the largest absolute Pearson correlation, with ties broken by order in ``features``. It is null
    for a constant feature.
    """
    names_df = create_local_df(
        df.sparkSession, enumerate(features), "feature int, feature_name string"
    )
    return (
        names_df.join(_compute_label_auc(df, features, label), "feature", "left")
        .join(_find_most_correlated(df, features), "feature", "left")
        .select(
            "feature_name",
            zeroifnull("filled_rows").alias("filled_rows"),
            "label_auc",
            get(lit(list(features)), "closest.other").alias("closest_feature"),
            "closest.correlation",
        )
    )


def _compute_label_auc(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Compute each feature's exact ROC AUC from the Mann-Whitney U statistic (ties count half)."""
    values = posexplode(array(*(col(name).cast("double") for name in features)))
    value_counts = (
        df.select(label, values.alias("feature", "value"))
        .filter("value is not null")
        .groupBy("feature", "value")
        .agg(F.sum(label).alias("churned"), F.sum(1 - col(label)).alias("active"))
    )
    cumulative_df = add_running_totals(
        value_counts, ["value"], {"active_so_far": col("active")}, by=["feature"]
    )
    churned = col("churned").cast("decimal(18,0)")
    twice_u_statistic = F.sum(
        churned * (2 * col("active_so_far") - col("active"))
    ).cast("double")
    return cumulative_df.groupBy("feature").agg(
        (F.sum("churned") + F.sum("active")).alias("filled_rows"),
        try_divide(twice_u_statistic, 2.0 * F.sum("churned") * F.sum("active")).alias(
            "label_auc"
        ),
    )


def _find_most_correlated(df: DataFrame, features: Sequence[str]) -> DataFrame:
    def build_pair_columns(i: int, j: int) -> tuple[Column, ...]:
        x, y = (col(features[index]).cast("double") for index in (i, j))
        return lit(i), lit(j), x, y

    pairs = [
        build_pair_columns(*indices)
        for indices in combinations(range(len(features)), 2)
    ]
    stacked = stack(lit(len(pairs)), *(column for pair in pairs for column in pair))
    correlation = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    abs_correlation = F.round(F.abs("correlation"), _TIE_DECIMALS)
    return (
        df.select(stacked.alias("first", "second", "x", "y"))
        .dropna()
        .groupBy("first", "second")
        .agg(when(has_variance, clip(correlation, -1.0, 1.0)).alias("correlation"))
        .dropna()
        .selectExpr(
            "stack(2, first, second, second, first) as (feature, other)", "correlation"
        )
        .groupBy("feature")
        .agg(F.min(struct(-abs_correlation, "other", "correlation")).alias("closest"))
    )
