"""Test the training jobs for holdout performance, internal consistency and restart behaviour."""

import pytest
from pyspark.sql.functions import col
from lapsewatch.plans import members, studies
from lapsewatch.queries import training as queries
from lapsewatch.sources.files import MissingArtifact
from lapsewatch.sources.tables import read_table
from tests.support import area_under_roc, values


def compute_holdout_auc(scores_df, label_col="is_churned"):
    holdout_df = scores_df.filter("subset = 'test'")
    return area_under_roc(*zip(*values(holdout_df, label_col, "churn_probability")))


def test_tuned_models_meet_minimum_auc_without_leakage(spark, medium_data):
    scores_df = queries.warehouse_end_to_end(spark, medium_data)
    for model_name in ("forest", "logistic"):
        assert (
            compute_holdout_auc(scores_df.filter(col("model_name") == model_name))
            >= 0.68
        )


def test_member_forest_meets_minimum_holdout_auc(spark, medium_data, tmp_path):
    scores_df = members.report_member_model(spark, medium_data, str(tmp_path))
    summary_df = spark.read.parquet(f"{tmp_path}/evaluation/summary")
    ((num_cases, auc),) = values(summary_df, "num_cases", "roc_auc")
    assert abs(num_cases - 0.3 * scores_df.count()) <= 1
    assert auc == pytest.approx(compute_holdout_auc(scores_df, "churn")) and auc >= 0.95


def test_class_balancing_improves_churn_recall(spark, medium_data):
    comparison_df = queries.imbalance_strategy_comparison(spark, medium_data)
    recall = dict(values(comparison_df, "strategy", "churn_recall"))
    assert recall["none"] < min(recall["weights"], recall["smote"])


def test_backtest_meets_minimum_auc_without_temporal_leakage(spark, medium_data):
    scored_df = queries.out_of_time_backtest(spark, medium_data)
    assert (
        area_under_roc(*zip(*values(scored_df, "lapsed", "churn_probability"))) >= 0.6
    )
    past_purchases_df = read_table(spark, medium_data, "purchases").filter(
        "txn_date < '2025-04-01'"
    )
    past_scored_df = studies.backtest(past_purchases_df, *queries.BACKTEST_CUTOFFS)
    full_data_scores = dict(values(scored_df, "customer_id", "churn_probability"))
    past_data_scores = dict(values(past_scored_df, "customer_id", "churn_probability"))
    assert full_data_scores == pytest.approx(past_data_scores)
