"""Regularised logistic regression, scored as a native column expression."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log1p,
    nanvl,
    size,
    zeroifnull,
    zip_with,
)

from lapsewatch.models import newton
from lapsewatch.operators.cells import FEATURES
from lapsewatch.operators.skew import skew_join
from lapsewatch.session import create_local_df
from lapsewatch.sources import files


@dataclass(frozen=True)
class LogisticSettings:
    """Logistic regression hyperparameters.

    The objective is the 'l1' or 'l2' penalty plus ``c`` times the weighted sum of log losses.
    """

    c: float = 1.0
    penalty: str = "l2"
    max_iterations: int = 1000

    @property
    def name(self) -> str:
        """A short label for the tuned hyperparameters, such as '0.1/l2'."""
        return f"{self.c:g}/{self.penalty}"


@dataclass(frozen=True)
class Logistic:
    """A fitted logistic regression model. The intercept is not penalised."""

    settings: LogisticSettings
    coefficients: list[float]
    intercept: float

    @classmethod
    def fit(cls, train_df: DataFrame, settings: LogisticSettings) -> Logistic:
        """Fit on a DataFrame with ``features``, ``label`` and an optional ``weight`` column."""
        return cls.fit_each(train_df, [settings])[0]

    @classmethod
    def fit_each(
        cls, train_df: DataFrame, param_grid: Sequence[LogisticSettings]
    ) -> list[Logistic]:
        """Fit one model per entry in ``param_grid``."""
        return cls.fit_folds(train_df.withColumn("fold", lit(0)), param_grid, folds=1)[
            0
        ]

    @classmethod
    def fit_folds(
        cls, train_df: DataFrame, param_grid: Sequence[LogisticSettings], folds: int
    ) -> list[list[Logistic]]:
        """Fit one model per ``fold`` and ``param_grid`` entry, indexed in that order."""
        if "weight" not in train_df.columns:
            train_df = train_df.withColumn("weight", lit(1.0))
        (num_features,) = train_df.agg(zeroifnull(F.max(size(FEATURES)))).first()
        c = np.array([settings.c for settings in param_grid])
        is_l1 = np.array([settings.penalty == "l1" for settings in param_grid])
        max_iterations = max(settings.max_iterations for settings in param_grid)
        return [
            [
                cls(settings, terms[:-1], terms[-1])
                for settings, terms in zip(param_grid, fold_terms)
            ]
            for fold_terms in newton.minimise(
                train_df, folds, num_features, c, is_l1, max_iterations
            ).tolist()
        ]

    def margin(self) -> Column:
        """Return the log-odds of churn, computed from the ``features`` column."""
        return _margin(lit(np.array(self.coefficients, float)), lit(self.intercept))

    def probability(self) -> Column:
        return _sigmoid(self.margin())

    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``churn_probability``."""
        return df.withColumn("churn_probability", self.probability()).drop(FEATURES)

    def objective(self) -> Column:
        """Return this model's training objective as an aggregate over weighted examples."""
        negated_margin = self.margin() * (1 - 2 * col("label"))
        loss = greatest(negated_margin, lit(0.0)) + log1p(exp(-F.abs(negated_margin)))
        if self.settings.penalty == "l1":
            penalty = math.fsum(map(abs, self.coefficients))
        else:
            penalty = math.fsum(coef * coef for coef in self.coefficients) / 2
        return F.sum(loss * col("weight")) * self.settings.c + penalty

    def save(self, spark: SparkSession, folder: str) -> None:
        files.write_json(spark, f"{folder}/logistic.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Logistic:
        state = files.read_json(spark, f"{folder}/logistic.json")
        return cls(LogisticSettings(**state.pop("settings")), **state)


def score_folds(df: DataFrame, models: Sequence[Sequence[Logistic]]) -> DataFrame:
    """Score each row with its fold's `Logistic.fit_folds` models, one row per ``setting``."""
    model_rows = [
        (fold, setting_idx, model.coefficients, model.intercept)
        for fold, fold_models in enumerate(models)
        for setting_idx, model in enumerate(fold_models)
    ]
    schema = "fold int, setting int, coefficients array<double>, intercept double"
    score = _sigmoid(_margin(col("coefficients"), col("intercept")))
    joined_df = skew_join(
        df, create_local_df(df.sparkSession, model_rows, schema), ["fold"]
    )
    return joined_df.select(*df.columns, "setting", score.alias("score"))


def _margin(coefficients: Column, intercept: Column) -> Column:
    products = zip_with(FEATURES, coefficients, lambda value, coef: value * coef)
    return aggregate(products, intercept, lambda acc, x: acc + coalesce(x, lit(0.0)))


def _sigmoid(margin: Column) -> Column:
    # Extreme inputs can overflow to +inf and -inf, which sum to NaN; treat that as a zero margin.
    return 1 / (1 + exp(-nanvl(margin, lit(0.0))))
