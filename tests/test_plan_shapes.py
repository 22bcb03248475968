"""Test that physical plans scale to large tables and that jobs handle empty inputs."""

import re

import pytest

from lapsewatch.models.forest import Forest, ForestSettings
from lapsewatch.operators.sampling import stratified_split
from lapsewatch.queries import evaluation, preparation, sheets, training, trends
from lapsewatch.sources.tables import read_table
from tests.odd_tables import write_edge_case_tables
from tests.support import values


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        sheets.category_aware_churn,
        sheets.purchase_gaps,
        preparation.stratified_folds,
        trends.cohort_retention,
        evaluation.roc_curve,
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_unpartitioned_windows(
    spark, odd_data, as_if_large, plan_of, query
):
    plan = plan_of(query(spark, odd_data))
    assert not re.search("Python|InArrow|CartesianProduct|NestedLoop", plan)
    assert not re.search(r"Window.*\n.*Sort.*\n.*SinglePartition", plan)


def test_stratified_split_and_small_forest_scoring_avoid_hash_shuffles(
    spark, odd_data, plan_of
):
    customers_df = stratified_split(read_table(spark, odd_data, "customers").fillna(0))
    examples_df = customers_df.selectExpr(
        "customer_id as example_id",
        "array(double(age)) as features",
        "is_churned label",
        "subset",
    )
    assert "Exchange" not in plan_of(examples_df)
    scored_df = Forest.fit(examples_df, ForestSettings(trees=2)).score(examples_df)
    assert "hashpartitioning" not in plan_of(scored_df)


def test_jobs_handle_single_class_data_from_empty_fact_tables(spark, tmp_path):
    data_dir = write_edge_case_tables(
        tmp_path, {"customers": [(1,), (2,), (3,)], "store_sheet": [(1,)]}
    )
    assert (
        values(training.forest_holdout_scores(spark, data_dir), "churn_probability")
        == [(1.0,)] * 3
    )
    for query in (
        training.logistic_l2_fit,
        preparation.smote_oversample,
        sheets.sheet_risk_report,
    ):
        assert query(spark, data_dir).isEmpty()
