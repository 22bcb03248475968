"""Queries that evaluate the hold-out scores of externally trained models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewatch.functions import risk
from lapsewatch.operators import metrics
from lapsewatch.sources.tables import read_table

RECALL_TARGETS = (80, 90, 95)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's cases by actual and predicted class."""
    return metrics.confusion_matrix(_load_holdout_cases(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall and F1, their averages, and accuracy."""
    return metrics.classification_report(_load_holdout_cases(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each model's exact ROC curve."""
    return metrics.roc_curve(metrics.score_steps(_load_holdout_cases(spark, data_dir)))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models on recall, precision, F1, accuracy and exact ROC AUC."""
    metric_cols = ["churn_recall", "churn_precision", "churn_f1", "accuracy", "roc_auc"]
    comparison = metrics.compare_models(_load_holdout_cases(spark, data_dir))
    return comparison.select("model_name", "num_cases", *metric_cols)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.002, without ranking its cases."""
    return metrics.estimate_roc_auc(_load_holdout_cases(spark, data_dir))


def recall_target_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest score threshold that meets each recall target, and its precision."""
    return metrics.recall_cutoffs(
        metrics.score_steps(_load_holdout_cases(spark, data_dir)), RECALL_TARGETS
    )


def score_decile_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative gains and lift by score decile."""
    return metrics.decile_gains(_load_holdout_cases(spark, data_dir))


def risk_tier_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cases and actual churners in each risk tier."""
    return metrics.tier_outcomes(_load_holdout_cases(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed churn rate per score band."""
    return metrics.calibration(_load_holdout_cases(spark, data_dir))


def retention_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk tier, recommendation and retention decision for every scored case."""
    score = col("score")
    pct = risk.percent(score)
    scored = read_table(spark, data_dir, "holdout_scores").filter(score.between(0, 1))
    return scored.select(
        "case_id",
        "model_name",
        pct.alias("churn_probability_pct"),
        risk.risk_tier(pct).alias("churn_risk_level"),
        risk.recommendation(pct).alias("recommendation"),
        risk.predict_label(score).alias("churn_prediction"),
        risk.status(score).alias("risk_status"),
    )


def _load_holdout_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.usable_cases(read_table(spark, data_dir, "holdout_scores"))
