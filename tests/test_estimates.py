"""Check that approximate queries stay within their error tolerance of the exact results."""

import numpy as np
import pandas as pd
import pytest
from lapsewatch.queries import evaluation, preparation, sheets, sheets_sql, trends
from lapsewatch.queries.common import load_warehouse_labels
from tests.support import nearest_distances, run_sql, values


@pytest.fixture(params=["odd_data", "medium_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, data):
    exact = run_sql(sheets_sql.SHEET_COLUMN_PROFILE, data).to_pandas()
    merged = sheets.approx_column_distincts(spark, data).toPandas().merge(exact)
    assert len(merged) == 20
    assert list(merged.distinct_estimate) == pytest.approx(
        list(merged.distinct_values), rel=0.04
    )
    expected_flags = merged.distinct_estimate.between(
        1, 0.95 * merged.total_rows, inclusive="neither"
    )
    assert (merged.is_id_candidate == expected_flags).all()


def test_approx_active_customers_are_within_tolerance_each_day(spark, data):
    purchases = pd.read_parquet(f"{data}/purchases.parquet").dropna(
        subset="customer_id"
    )
    actual = values(trends.approx_active_customers(spark, data))
    assert len(actual) == 731
    for day, count, estimate in actual:
        end = pd.Timestamp(day)
        in_window = purchases.txn_date.between(
            end - pd.Timedelta(days=61), end, inclusive="neither"
        )
        assert count == in_window.sum()
        assert estimate == pytest.approx(
            purchases.customer_id[in_window].nunique(), rel=0.04
        )


def test_approx_roc_auc_is_within_tolerance(spark, data):
    exact = values(evaluation.model_comparison(spark, data), "model_name", "roc_auc")
    estimates = values(
        evaluation.approx_roc_auc(spark, data), "model_name", "auc_estimate"
    )
    assert dict(estimates) == pytest.approx(dict(exact), abs=0.002)


def test_approx_minority_neighbours_have_high_recall(spark, small_data):
    inputs = preparation.model_inputs(spark, small_data).toPandas()
    points = inputs.pivot(
        index="customer_id", columns="input_position", values="input_value"
    )
    churned_df = load_warehouse_labels(spark, small_data).where("is_churned = 1")
    exact = nearest_distances(
        points.loc[np.ravel(values(churned_df, "customer_id"))].to_numpy(), 5
    )
    actual = values(preparation.approx_minority_neighbours(spark, small_data))
    assert (
        np.array(actual)[:, -1].reshape(exact.shape) <= exact[:, -1:] + 1e-9
    ).mean() >= 0.9
