"""Queries that prepare data for models: labels, splits, encodings, oversampling and requests."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from lapsewatch.models.encoding import (
    WAREHOUSE_FEATURES,
    CityEncoding,
    InputEncoder,
    encode_city_out_of_fold,
)
from lapsewatch.models.self_trained import SHEET_FEATURES, standardise_features
from lapsewatch.operators import sampling
from lapsewatch.operators.features import (
    NUMERIC_FEATURES,
    customer_features,
    joined_features,
)
from lapsewatch.operators.members import label_members
from lapsewatch.operators.neighbours import (
    APPROX_RADIUS_FACTOR,
    find_nearest_neighbours,
)
from lapsewatch.operators.oversampling import (
    select_minority_rows,
    generate_synthetic_rows,
)
from lapsewatch.operators.requests import compute_feature_drift, validate_requests
from lapsewatch.operators.screening import screen_features
from lapsewatch.plans.features import store_split
from lapsewatch.plans.requests import validate_and_quarantine, encode_requests
from lapsewatch.queries.common import (
    AS_OF,
    load_warehouse_features,
    load_warehouse_labels,
)
from lapsewatch.queries.sheets import category_aware_churn
from lapsewatch.session import run_concurrently
from lapsewatch.sources.tables import read_table, read_warehouse
from lapsewatch.workspace import materialize, create_scratch_folder


def member_churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loyalty member's scaled risk score, churn label and average ticket size."""
    members = label_members(read_table(spark, data_dir, "member_profiles"))
    return members.select("customer_id", "risk_score", "churn", "avg_ticket_size")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts, proportions and weights for the three labelled data sets."""
    labels = {
        "warehouse": load_warehouse_labels(spark, data_dir).select("is_churned"),
        "sheet": category_aware_churn(spark, data_dir).select("is_churned"),
        "members": member_churn_labels(spark, data_dir).select(
            col("churn").alias("is_churned")
        ),
    }
    tagged_dfs = (df.withColumn("data_set", lit(name)) for name, df in labels.items())
    return sampling.compute_class_balance(
        reduce(DataFrame.unionByName, tagged_dfs), by=["data_set"]
    )


def feature_leakage_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen both feature tables for target leakage and highly correlated features."""
    warehouse = read_warehouse(spark, data_dir)

    def screen_data_set(name: str, builder: Callable[..., DataFrame]) -> DataFrame:
        report = screen_features(
            materialize(builder(warehouse, AS_OF)), NUMERIC_FEATURES, "is_churned"
        )
        return report.select(lit(name).alias("data_set"), "*")

    builders = {"source": customer_features, "joined": joined_features}
    tasks = [partial(screen_data_set, *item) for item in builders.items()]
    return reduce(DataFrame.unionByName, run_concurrently(spark, tasks))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split customers into training and hold-out sets, stratified by churn label."""
    labels = materialize(load_warehouse_labels(spark, data_dir).drop("city"))
    return store_split(labels, f"{create_scratch_folder(spark)}/split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to five shuffled folds, stratified by churn label."""
    return sampling.assign_stratified_folds(
        materialize(load_warehouse_labels(spark, data_dir).drop("city"))
    )


def city_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each city as its smoothed churn rate."""
    encoding = CityEncoding.fit(load_warehouse_labels(spark, data_dir))
    encoding.save(spark, create_scratch_folder(spark))
    return encoding.codes


def out_of_fold_city_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each customer's city from the other folds, so their own label cannot leak."""
    folds = sampling.assign_stratified_folds(
        materialize(load_warehouse_labels(spark, data_dir))
    )
    return encode_city_out_of_fold(materialize(folds))


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered inputs of the warehouse models, one row per customer and input."""
    features, encoder = _fit_on_all_customers(spark, data_dir)
    encoder.save(spark, create_scratch_folder(spark))
    return encoder.list_inputs(features, "customer_id")


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoring request's typed values, or the fields that failed validation."""
    requests = read_table(spark, data_dir, "score_requests")
    validated = validate_and_quarantine(
        requests, f"{create_scratch_folder(spark)}/quarantine"
    )
    return validated.drop("sent_at", "payload")


def request_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an encoder on all customers, then use it to encode each valid request."""
    encoder_path = create_scratch_folder(spark)
    _, encoder = _fit_on_all_customers(spark, data_dir)
    encoder.save(spark, encoder_path)
    return encode_requests(
        spark, read_table(spark, data_dir, "score_requests"), encoder_path
    )


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between valid requests and the customers used to fit the scaling."""
    requests = validate_requests(
        read_table(spark, data_dir, "score_requests").distinct()
    )
    valid_requests = requests.filter("errors is null")
    return compute_feature_drift(
        load_warehouse_features(spark, data_dir), valid_requests, NUMERIC_FEATURES
    )


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact nearest neighbours among the store sheet's minority-class customers."""
    customers = standardise_features(category_aware_churn(spark, data_dir))
    return find_nearest_neighbours(
        materialize(select_minority_rows(customers, "is_churned")), "customer_id"
    )


def approx_minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate nearest neighbours in the minority class, using all warehouse inputs.

    This is much cheaper than an exact search.
    """
    features, encoder = _fit_on_all_customers(spark, data_dir)
    points = encoder.encode(select_minority_rows(features, "is_churned"), "customer_id")
    return find_nearest_neighbours(
        materialize(points), "customer_id", reach=APPROX_RADIUS_FACTOR
    )


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the SMOTE samples that balance the store sheet's classes, in unscaled units."""
    customers = standardise_features(category_aware_churn(spark, data_dir))
    customers = customers.withColumn(
        "plain", array(*SHEET_FEATURES).cast("array<double>")
    )
    return generate_synthetic_rows(
        customers, "customer_id", "is_churned", values="plain"
    ).select(
        "synthetic_id",
        "base_id",
        "neighbour_id",
        "mix",
        *(col("plain")[i].alias(name) for i, name in enumerate(SHEET_FEATURES)),
        "is_churned",
    )


def _fit_on_all_customers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, InputEncoder]:
    features = materialize(load_warehouse_features(spark, data_dir))
    return features, InputEncoder.fit(features, WAREHOUSE_FEATURES)
