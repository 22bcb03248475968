"""Queries on sales sheets: ingestion, column detection, category-aware labels and risk reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewatch.operators import categories, profiles, rankings, roles
from lapsewatch.plans import sheets as plans
from lapsewatch.queries.common import union_table_reports
from lapsewatch.session import get_task_count
from lapsewatch.sources.sheets import read_csv, write_csv
from lapsewatch.sources.tables import read_table, table_path
from lapsewatch.workspace import create_scratch_folder

SHEET_TABLES = ("store_sheet", "till_sheet")
EXPORT_TABLES = (*SHEET_TABLES, "purchases", "member_profiles")
MULTIPLIERS = (1.5, 2.0, 2.5, 3.0, 4.0)
STORE_COL = "store_code"


def sheet_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the store sheet through CSV, reading it back without an explicit schema."""
    sheet_df = read_table(spark, data_dir, "store_sheet")
    csv_df = read_csv(spark, _export_sheet(sheet_df))
    return csv_df.select(
        [col(field.name).cast(field.dataType) for field in sheet_df.schema]
    )


def roles_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each role to a column in each export, based on header names."""
    return union_table_reports(spark, data_dir, EXPORT_TABLES, roles.header_role_report)


def roles_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each sheet's date, amount and customer columns from their values only."""
    return union_table_reports(spark, data_dir, SHEET_TABLES, roles.content_role_report)


def sheet_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of nulls, distinct values, dates and non-negative numbers per column."""
    return union_table_reports(spark, data_dir, SHEET_TABLES, profiles.profile_columns)


def approx_column_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts per column to find candidate customer keys cheaply."""
    return union_table_reports(
        spark, data_dir, SHEET_TABLES, profiles.estimate_distincts
    )


def sheet_valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store sheet's valid sales with canonical column names and parsed dates."""
    return roles.extract_valid_sales(read_table(spark, data_dir, "store_sheet"))


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days between consecutive purchases per customer and category."""
    return categories.compute_purchase_gaps(sheet_valid_sales(spark, data_dir))


def category_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by churn threshold (days of inactivity) in ascending order."""
    sales_df = sheet_valid_sales(spark, data_dir)
    return categories.rank_category_thresholds(
        categories.compute_category_gap_stats(sales_df)
    )


def category_aware_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label churn using the repurchase interval of each customer's last purchase category."""
    return categories.label_by_category(sheet_valid_sales(spark, data_dir))


def churn_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by churn rate, grouping customers by their last purchase category."""
    return categories.rank_category_churn_rates(category_aware_churn(spark, data_dir))


def last_vs_dominant_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's churn label under their last and most frequent categories."""
    return categories.compare_with_dominant_category(sheet_valid_sales(spark, data_dir))


def threshold_multiplier_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute thresholds and churn rates for each multiplier of the median purchase gap."""
    sweep_df = categories.sweep_multipliers(
        sheet_valid_sales(spark, data_dir), MULTIPLIERS
    )
    return sweep_df.withColumn("multiplier", col("multiplier").cast("decimal(2,1)"))


def per_store_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label churn for all stores, using each store's own latest sale and category thresholds."""
    sheet_df = read_table(spark, data_dir, "store_sheet")
    return plans.label_stores(sheet_df, STORE_COL).drop("customer_name")


def mixed_sheet_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label four exports with different schemas in one run and summarise each."""
    export_paths = [table_path(data_dir, name) for name in EXPORT_TABLES]
    summary_df = plans.label_exports(spark, export_paths, create_scratch_folder(spark))
    return summary_df.drop("available_columns", "problem")


def recency_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by a heuristic risk score based only on recency."""
    sheet_df = read_table(spark, data_dir, "store_sheet")
    return plans.report_by_recency(sheet_df, f"{create_scratch_folder(spark)}/report")


def top_risk_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers per store by recency-based risk, for outreach."""
    sales_df = plans.store_sales(read_table(spark, data_dir, "store_sheet"), STORE_COL)
    top_risk_df = rankings.get_top_risk_per_group(
        rankings.compute_recency_risk(sales_df, [STORE_COL]), [STORE_COL]
    )
    return top_risk_df.select(
        STORE_COL, "list_position", "customer_id", "recency", "churn_probability_pct"
    )


def sheet_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on the store sheet's CSV export and return its risk report."""
    return plans.report_sheet(
        spark, _export_sheet(read_table(spark, data_dir, "store_sheet"))
    )


def till_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the risk report for the till sheet, which has generic headers and no category."""
    export_path = table_path(data_dir, "till_sheet")
    return plans.report_sheet(
        spark, export_path, f"{create_scratch_folder(spark)}/report"
    )


def per_store_risk_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each store's customers with a model trained only on that store's data."""
    sheet_df = read_table(spark, data_dir, "store_sheet")
    report_df = plans.report_stores(
        sheet_df, STORE_COL, f"{create_scratch_folder(spark)}/reports"
    )
    return report_df.select(
        STORE_COL,
        "customer_id",
        "is_churned",
        "scoring_method",
        "churn_probability_pct",
        "churn_risk",
    )


def _export_sheet(sheet_df: DataFrame) -> str:
    spark = sheet_df.sparkSession
    output_dir = f"{create_scratch_folder(spark)}/sales"
    write_csv(
        sheet_df.repartition(max(get_task_count(spark), 2), sheet_df.columns[0]),
        output_dir,
    )
    return output_dir
