import numpy as np
import pytest
from pyspark.sql.functions import lit

from lapsewatch.models.logistic import Logistic, LogisticSettings
from lapsewatch.queries import preparation, training
from lapsewatch.queries.common import load_warehouse_labels
from tests.support import table, values

EXAMPLES_SCHEMA = "fold int, features array<double>, label int, weight double"
PARAM_GRID = [
    LogisticSettings(c, penalty) for c in (0.01, 1.0) for penalty in ("l1", "l2")
]


def objective(coefs, x, y, weights, settings):
    margin = x @ coefs[:-1] + coefs[-1]
    abs_coefs = np.abs(coefs[:-1])
    penalty = abs_coefs.sum() if settings.penalty == "l1" else abs_coefs @ abs_coefs / 2
    return penalty + settings.c * weights @ (np.logaddexp(0, margin) - y * margin)


def compute_reference_minimum(x, y, weights, settings):
    """Return the minimum objective value found by accelerated proximal gradient descent."""
    design = np.column_stack([x, np.ones(len(x))])
    step_size = 4 / (settings.c * np.linalg.eigvalsh(design.T * weights @ design)[-1])
    coefs = lookahead = np.zeros(design.shape[1])
    for step in range(5000):
        probabilities = (1 + np.tanh(design @ lookahead / 2)) / 2
        updated = (
            lookahead
            - step_size * settings.c * (weights * (probabilities - y)) @ design
        )
        if settings.penalty == "l1":
            updated[:-1] -= np.clip(updated[:-1], -step_size, step_size)
        else:
            updated[:-1] /= 1 + step_size
        coefs, lookahead = updated, updated + step / (step + 3) * (updated - coefs)
    return objective(coefs, x, y, weights, settings)


@pytest.mark.parametrize("inputs", [19, 200])
def test_converges_with_few_and_many_features(spark, inputs):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, inputs))
    y = (x[:, 0] + rng.normal(size=400) > 0).astype(int)
    df = table(
        spark, EXAMPLES_SCHEMA, [(0, *row, 2.0) for row in zip(x.tolist(), y.tolist())]
    )
    models = Logistic.fit_each(df, PARAM_GRID[:2])
    for model in models:
        data = x, y, np.full(400, 2.0), model.settings
        loss = objective(np.array([*model.coefficients, model.intercept]), *data)
        assert loss <= compute_reference_minimum(*data) * (1 + 1e-5)
    assert not any(models[0].coefficients[1:])


def test_param_grid_converges_on_nearly_collinear_features(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 4))
    x[:, 1] = x[:, 0] + rng.normal(size=600) / 100
    x[0, :2] = 40
    y = (x[:, 0] - x[:, 2] + rng.normal(size=600) > 1).astype(int)
    folds = np.arange(600) % 2
    weights = np.where(y == 1, 2.0, 0.7)
    rows = list(zip(folds.tolist(), x.tolist(), y.tolist(), weights.tolist()))
    for fold, models in enumerate(
        Logistic.fit_folds(table(spark, EXAMPLES_SCHEMA, rows), PARAM_GRID, folds=2)
    ):
        data = x[folds == fold], y[folds == fold], weights[folds == fold]
        for model in models:
            coefs = np.array([*model.coefficients, model.intercept])
            loss = objective(coefs, *data, model.settings)
            assert loss <= compute_reference_minimum(*data, model.settings) * (1 + 1e-5)


def test_fit_handles_single_class_and_empty_folds(spark):
    df = table(spark, EXAMPLES_SCHEMA, [(0, [1.0], 1, 1.0), (0, [2.0], 1, 1.0)])
    single_class_models, empty_fold_models = Logistic.fit_folds(
        df, PARAM_GRID[-1:], folds=2
    )
    for model in (single_class_models[0], Logistic.fit(df, PARAM_GRID[-1])):
        assert min(values(model.score(df), "churn_probability")) > (0.999,)
    assert values(empty_fold_models[0].score(df), "churn_probability") == [
        (0.5,),
        (0.5,),
    ]


def test_reported_coefficients_minimise_objective(spark, small_data):
    inputs = preparation.model_inputs(spark, small_data).toPandas()
    x = inputs.pivot(index="customer_id", columns="input_name", values="input_value")
    y = np.array(
        values(load_warehouse_labels(spark, small_data), "customer_id", "is_churned")
    )[:, 1]
    data = x.to_numpy(), y, len(y) / (2 * np.bincount(y)[y])
    ridge_df = training.logistic_l2_fit(spark, small_data).withColumn("c_value", lit(1))
    lasso_df = training.logistic_l1_path(spark, small_data)
    for penalty, fits_df in (("l2", ridge_df), ("l1", lasso_df)):
        for c, fit in fits_df.toPandas().groupby("c_value"):
            settings = LogisticSettings(float(c), penalty)
            coefs = (
                fit.set_index("term").coefficient[[*x.columns, "intercept"]].to_numpy()
            )
            assert list(set(fit.objective)) == [
                pytest.approx(objective(coefs, *data, settings))
            ]
            assert (
                fit.objective.max()
                <= compute_reference_minimum(*data, settings) * 1.001
            )
    assert lasso_df.where("c_value = 0.1 and coefficient = 0").count() > 5
