"""Risk scores for customers of a sheet, from a model trained on that same sheet."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, least, sqrt, when

from lapsewatch.functions import risk
from lapsewatch.models.classifiers import example_columns
from lapsewatch.models.forest import ForestSettings, fit_and_score
from lapsewatch.operators.cells import FEATURES
from lapsewatch.operators.neighbours import DEFAULT_NUM_NEIGHBOURS
from lapsewatch.operators.oversampling import oversample
from lapsewatch.operators.skew import join_summary
from lapsewatch.workspace import materialize

# Recency is left out because it defines the label.
SHEET_FEATURES = ("frequency", "monetary", "avg_ticket_size")

BY_RECENCY = "recency"
BY_FOREST = "forest"
BY_OVERSAMPLED_FOREST = "smote_forest"

SHEET_FOREST_SETTINGS = ForestSettings()


def standardise_features(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``features``, the standardised `SHEET_INPUTS`, and the totals of the customer's group."""
    customers = materialize(customers)
    groups = customers.groupBy(*by).agg(
        count("*").alias("group_customers"),
        F.sum("is_churned").alias("group_churned"),
        F.max("recency").alias("greatest_recency"),
        array(*(_exact_mean(col(name)) for name in SHEET_FEATURES)).alias("means"),
        array(*(_scaling_stddev(col(name)) for name in SHEET_FEATURES)).alias(
            "divisors"
        ),
    )
    inputs = [
        (col(name).cast("double") - col("means")[at]) / col("divisors")[at]
        for at, name in enumerate(SHEET_FEATURES)
    ]
    grouped = join_summary(customers, materialize(groups), by)
    return grouped.withColumn(FEATURES, array(*inputs)).drop("means", "divisors")


def score_customers(
    customers: DataFrame,
    by: Sequence[str] = (),
    settings: ForestSettings = SHEET_FOREST_SETTINGS,
) -> DataFrame:
    """Add ``scoring_method``, ``churn_probability_pct`` and ``churn_risk`` to labelled customers.

    Each group is modelled on its own rows, all groups in the same jobs. With one class there is
    nothing to learn and recency gives the score. With too few minority customers to have their
    full set of neighbours, a forest is fitted with class weights; otherwise after oversampling.
    The scores are in-sample: they rank a customer base and say nothing of a model's quality.
    """
    everyone = col("group_customers")
    churned = col("group_churned")
    minority = least(churned, everyone - churned)
    method = (
        when(minority == 0, BY_RECENCY)
        .when(minority <= DEFAULT_NUM_NEIGHBOURS, BY_FOREST)
        .otherwise(BY_OVERSAMPLED_FOREST)
    )
    points = standardise_features(customers, by).withColumn("scoring_method", method)
    points = points.select("*", *example_columns())

    def using(*methods: str) -> DataFrame:
        return points.filter(col("scoring_method").isin(*methods))

    balanced = oversample(
        using(BY_OVERSAMPLED_FOREST), by, settings.neighbour_reach, settings.seed
    )
    examples = balanced.unionByName(using(BY_FOREST).select(balanced.columns))
    modelled = using(BY_FOREST, BY_OVERSAMPLED_FOREST).select(
        *by, "customer_id", FEATURES
    )
    scores = fit_and_score(examples, modelled, settings, by)
    pct = coalesce(
        risk.percent(col("churn_probability")[0]),
        risk.recency_percent(col("recency"), col("greatest_recency")),
    )
    return points.join(scores, [*by, "customer_id"], "left").select(
        *customers.columns,
        "scoring_method",
        pct.alias("churn_probability_pct"),
        risk.risk_tier(pct).alias("churn_risk"),
    )


def _exact_mean(exact: Column) -> Column:
    return F.sum(exact).cast("double") / count("*")


def _scaling_stddev(value: Column) -> Column:
    """The population deviation, or 1 if constant, from exact sums so that reruns agree."""
    exact = value.cast("decimal(18,2)")
    variance = _exact_mean(exact * exact) - F.pow(_exact_mean(exact), 2)
    varies = (F.min(value) < F.max(value)) & (variance > 0)
    return when(varies, sqrt(variance)).otherwise(1.0)
