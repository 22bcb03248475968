"""Queries that train, save, apply and compare models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewatch.models.classifiers import FOREST, LOGISTIC, ChurnModel
from lapsewatch.models.tuning import DEFAULT_GRIDS
from lapsewatch.operators.features import joined_features
from lapsewatch.plans import evaluation, members, refresh, studies, training
from lapsewatch.plans.features import store_feature_table
from lapsewatch.queries.common import AS_OF, FEEDS_END, load_warehouse_features
from lapsewatch.sources.tables import read_table, read_warehouse
from lapsewatch.workspace import create_scratch_folder

BACKTEST_CUTOFFS = (datetime(2025, 1, 1), datetime(2025, 4, 1))

_HOLDOUT_COLUMN_RENAMES = {"num_cases": "holdout_rows", "churned_cases": "churned_rows"}


def train_tuned_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validated F1 for each forest and logistic configuration, flagging the best."""
    features_dir = _write_feature_table(spark, data_dir)
    return training.train_tuned_models(
        spark, features_dir, create_scratch_folder(spark)
    )


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload untuned forest and logistic models, then return their holdout metrics."""
    features_dir = _write_feature_table(spark, data_dir)
    work_dir = create_scratch_folder(spark)
    untuned_params = {FOREST: training.ROUTINE_FOREST, LOGISTIC: studies.RIDGE_SETTINGS}
    training.train_models(spark, features_dir, f"{work_dir}/models", untuned_params)
    summary_df = evaluation.evaluate_saved_models(
        spark, f"{work_dir}/models", f"{work_dir}/evaluation"
    )
    return summary_df.withColumnsRenamed(_HOLDOUT_COLUMN_RENAMES)


def warehouse_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune both models from the raw tables without data leakage and score every customer."""
    return training.run_end_to_end(spark, data_dir, create_scratch_folder(spark), AS_OF)


def forest_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a routine retraining of the random forest and score the training and holdout sets."""
    return training.retrain_forest(spark, data_dir, create_scratch_folder(spark), AS_OF)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most important features of the warehouse random forest."""
    return evaluation.top_inputs(
        spark, ChurnModel.load(spark, train_and_save_forest(spark, data_dir))
    )


def score_customer_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn probability, risk tier and action from the saved forest."""
    model_dir = train_and_save_forest(spark, data_dir)
    output_path = f"{create_scratch_folder(spark)}/scores"
    return training.score_customer_base(spark, data_dir, model_dir, output_path, AS_OF)


def customer_risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved forest's feature contributions to each customer's churn probability."""
    model_dir = train_and_save_forest(spark, data_dir)
    output_path = f"{create_scratch_folder(spark)}/contributions"
    return training.explain_scores(spark, data_dir, model_dir, output_path, AS_OF)


def warehouse_refresh_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's risk tier before and after applying the two weeks of feed data."""
    model_dir = train_and_save_forest(spark, data_dir)
    work_dir = create_scratch_folder(spark)
    training.score_customer_base(
        spark, data_dir, model_dir, f"{work_dir}/scores", AS_OF
    )
    return refresh.refresh_warehouse(spark, data_dir, model_dir, work_dir, FEEDS_END)


def member_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each loyalty member with the random forest trained on the flat member table."""
    return members.report_member_model(spark, data_dir, create_scratch_folder(spark))


def logistic_l2_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of the class-weighted, L2-regularised logistic regression."""
    features_df = load_warehouse_features(spark, data_dir)
    return studies.compute_logistic_coefficients(
        features_df, [studies.RIDGE_SETTINGS]
    ).drop("c_value")


def logistic_l1_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coefficients at four L1 regularisation strengths, showing which stay non-zero."""
    l1_grid = [params for params in DEFAULT_GRIDS.logistic if params.penalty == "l1"]
    coefficients_df = studies.compute_logistic_coefficients(
        load_warehouse_features(spark, data_dir), l1_grid
    )
    return coefficients_df.withColumn("c_value", col("c_value").cast("decimal(4,2)"))


def imbalance_strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout churn detection with no balancing, class weights and oversampling."""
    metrics_df = studies.compare_balancing_strategies(
        training.split_customers(spark, data_dir, AS_OF)
    )
    return metrics_df.withColumnsRenamed(_HOLDOUT_COLUMN_RENAMES).drop(
        "fn", "tn", "accuracy"
    )


def out_of_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scores and actual outcomes at a cutoff, using a model trained three months earlier."""
    return studies.backtest(read_table(spark, data_dir, "purchases"), *BACKTEST_CUTOFFS)


def train_and_save_forest(spark: SparkSession, data_dir: str) -> str:
    """Train and save the warehouse random forest, and return the model directory."""
    model_dir = create_scratch_folder(spark)
    training.train_forest(spark, data_dir, model_dir, AS_OF)
    return model_dir


def _write_feature_table(spark: SparkSession, data_dir: str) -> str:
    """Write features in the `build_feature_table` layout without materialising the extract."""
    features_dir = create_scratch_folder(spark)
    store_feature_table(
        joined_features(read_warehouse(spark, data_dir), AS_OF), features_dir
    )
    return features_dir
