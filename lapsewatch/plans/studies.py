"""Experiments that inform modelling choices: regularisation, class balancing and backtesting."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, asinh, col, inline, lit, struct

from lapsewatch.models.classifiers import example_columns, fit_balanced
from lapsewatch.models.encoding import WAREHOUSE_FEATURES, InputEncoder
from lapsewatch.models.logistic import Logistic, LogisticSettings
from lapsewatch.operators.cells import FEATURES
from lapsewatch.operators.history import label_outcomes_after_cutoff
from lapsewatch.operators.metrics import outcome_counts
from lapsewatch.operators.oversampling import oversample
from lapsewatch.operators.sampling import TEST, TRAIN, with_class_weights
from lapsewatch.policy import CHURN_DAYS
from lapsewatch.session import run_concurrently, create_local_df
from lapsewatch.workspace import materialize

RIDGE_SETTINGS = LogisticSettings(c=1.0, penalty="l2")


def compute_logistic_coefficients(
    features: DataFrame, param_grid: Sequence[LogisticSettings]
) -> DataFrame:
    """Fit a class-weighted model on all customers for each setting and return its coefficients.

    The result has one row per setting and term, and ``objective`` is the minimised objective
    value. It is empty if the data contains only one class.
    """
    spark = features.sparkSession
    features = materialize(features)
    schema = "c_value double, term string, coefficient double, objective double"
    encoder = InputEncoder.fit(features, WAREHOUSE_FEATURES)
    if encoder.city.prior in (0, 1):
        return create_local_df(spark, [], schema)
    examples = encoder.encode(features, *example_columns())
    examples = materialize(with_class_weights(examples, "label"))
    models = Logistic.fit_each(examples, param_grid)
    objectives = examples.agg(*(model.objective() for model in models)).first()
    rows = [
        (model.settings.c, term, coefficient, objective)
        for model, objective in zip(models, objectives)
        for term, coefficient in zip(
            [*encoder.names, "intercept"], [*model.coefficients, model.intercept]
        )
    ]
    return create_local_df(spark, rows, schema)


def compare_balancing_strategies(
    customers: DataFrame, settings: LogisticSettings = RIDGE_SETTINGS
) -> DataFrame:
    """Compare a model's hold-out outcomes with no balancing, class weights and SMOTE.

    ``customers`` is a stored feature table with a ``subset`` column.
    """
    encoder = InputEncoder.fit(
        customers.filter(col("subset") == TRAIN), WAREHOUSE_FEATURES
    )
    examples = materialize(encoder.encode(customers, *example_columns(), "subset"))
    training, holdout = (
        examples.filter(col("subset") == name) for name in (TRAIN, TEST)
    )
    strategies = {
        "none": lambda: training,
        "weights": lambda: with_class_weights(training, "label"),
        "smote": lambda: materialize(oversample(training)),
    }

    def fit_and_score(strategy: str):
        score = Logistic.fit(strategies[strategy](), settings).probability()
        return struct(lit(strategy).alias("strategy"), score.alias("score"))

    score_structs = run_concurrently(
        customers.sparkSession, [partial(fit_and_score, name) for name in strategies]
    )
    cases = holdout.select(col("label").alias("actual"), inline(array(*score_structs)))
    return outcome_counts(cases, by=["strategy"])


def backtest(
    purchases: DataFrame,
    trained_at: datetime,
    applied_at: datetime,
    settings: LogisticSettings = RIDGE_SETTINGS,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Train on churn outcomes after ``trained_at`` and score customers active at ``applied_at``."""
    if (applied_at - trained_at).days < churn_days:
        raise ValueError(
            "The training outcomes must be known before the model is applied."
        )
    # Counts and spend are long-tailed, so compress them for the linear model. Unlike log, asinh
    # also handles the negative totals caused by refunds.
    spend = col("monetary").cast("double")
    frequency = col("frequency")
    skewed_cols = [frequency, spend, spend / frequency]
    feature_vector = array(col("recency") / churn_days, *map(asinh, skewed_cols)).alias(
        FEATURES
    )
    train_df = label_outcomes_after_cutoff(purchases, trained_at, churn_days)
    examples = materialize(
        train_df.select(*example_columns(label="lapsed"), feature_vector)
    )
    test_df = label_outcomes_after_cutoff(purchases, applied_at, churn_days)
    return fit_balanced(examples, settings).score(test_df.select("*", feature_vector))
