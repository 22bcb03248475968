"""Class balance statistics and exact, deterministic stratified splits."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    when,
)

from lapsewatch.functions.draws import uniform_draw
from lapsewatch.operators.ordering import add_random_rank
from lapsewatch.operators.quantiles import HALF, QuantileIndex
from lapsewatch.operators.skew import skew_join
from lapsewatch.policy import SEED
from lapsewatch.workspace import materialize

TRAIN, TEST = "train", "test"
HOLDOUT_FRACTION = Fraction(1, 5)
DEFAULT_NUM_FOLDS = 5


def stratified_split(
    df: DataFrame,
    key: str = "customer_id",
    label: str = "is_churned",
    test_share: Fraction = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``subset``: 'test' for ``test_share`` of each class, to the nearest row, else 'train'.

    The rows with the lowest random values are held out. Each class's cutoff is found in a few
    scans rather than with a shuffle, so ``df`` should be materialized.
    """
    random_value = uniform_draw("split", seed, key)
    class_filters = {"active": col(label) == 0, "churned": col(label) == 1}
    by_class = df.select(
        [
            when(in_class, random_value).alias(name)
            for name, in_class in class_filters.items()
        ]
    )
    quantile_index = QuantileIndex(by_class, list(class_filters))
    test_sizes = {
        name: int(size * test_share + HALF)
        for name, size in quantile_index.present.items()
    }
    cutoffs = quantile_index.values_at(
        {name: [size - 1] for name, size in test_sizes.items() if size}
    )
    holdout_exprs = [
        when(
            class_filters[name]
            & (random_value <= values_by_rank[test_sizes[name] - 1]),
            TEST,
        )
        for name, values_by_rank in cutoffs.items()
    ]
    return df.withColumn("subset", coalesce(*holdout_exprs, lit(TRAIN)))


def assign_stratified_folds(
    df: DataFrame,
    key: str = "customer_id",
    label: str = "is_churned",
    num_folds: int = DEFAULT_NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add a 0-based ``fold`` column. Within each class, fold sizes differ by at most one row."""
    fold = ((col("place") - 1) % num_folds).cast("int")
    ranked_df = add_random_rank(df, key, "fold", seed, by=[label])
    return ranked_df.select(*df.columns, fold.alias("fold"))


def compute_churn_rates(
    df: DataFrame, label: str = "is_churned", by: Sequence[str] = ()
) -> DataFrame:
    """Compute the customer count and churn rate for each group."""
    return df.groupBy(*by).agg(
        count("*").alias("num_customers"), avg(label).alias("churn_rate")
    )


def compute_class_balance(
    df: DataFrame, label: str = "is_churned", by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, share and balanced class weight of each class present."""
    class_counts = array(*(count_if(col(label) == value) for value in (0, 1)))
    num_classes = F.size(array_remove("sizes", 0))
    return (
        df.groupBy(*by)
        .agg(count("*").alias("rows"), class_counts.alias("sizes"))
        .select("*", posexplode("sizes").alias(label, "num_customers"))
        .filter(col("num_customers") > 0)
        .select(
            *by,
            label,
            "num_customers",
            (col("num_customers") / col("rows")).alias("class_share"),
            (col("rows") / (num_classes * col("num_customers"))).alias("class_weight"),
        )
    )


def with_class_weights(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``weight``, the `compute_class_balance` weight of each row's class within its group."""
    weights = compute_class_balance(df, label, by).withColumnRenamed(
        "class_weight", "weight"
    )
    weights = weights.select(*by, label, "weight")
    return skew_join(df, materialize(weights), [*by, label])
