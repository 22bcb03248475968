"""Train and evaluate the churn model for a flat table of loyalty members."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lapsewatch.functions import risk
from lapsewatch.models.classifiers import FOREST, ChurnModel, example_columns
from lapsewatch.models.encoding import InputEncoder, FeatureSpec
from lapsewatch.models.forest import Forest, ForestSettings
from lapsewatch.operators.members import label_members
from lapsewatch.operators.sampling import TEST, TRAIN, stratified_split
from lapsewatch.plans.evaluation import top_inputs, write_evaluation
from lapsewatch.plans.features import log_churn_rates
from lapsewatch.sources import files
from lapsewatch.sources.tables import read_table
from lapsewatch.workspace import materialize

MEMBER_INPUTS = FeatureSpec(
    measures=(
        "age",
        "total_orders",
        "total_spend",
        "days_since_last_purchase",
        "support_tickets_opened",
        "avg_ticket_size",
    ),
    indicators=("gender", "membership_tier"),
)
MEMBER_FOREST = ForestSettings(trees=150)
MEMBER_HOLDOUT_FRACTION = Fraction(3, 10)
MEMBER_NUM_TOP_INPUTS = 3


def train_member_model(
    spark: SparkSession,
    source: str,
    model_path: str,
    settings: ForestSettings = MEMBER_FOREST,
) -> tuple[ChurnModel, DataFrame]:
    """Fit and save a class-weighted random forest. Return it with the members' train/test split."""
    labelled_df = materialize(
        label_members(read_table(spark, source, "member_profiles"))
    )
    members = stratified_split(
        labelled_df, label="churn", test_share=MEMBER_HOLDOUT_FRACTION
    )
    train_df = members.filter(col("subset") == TRAIN)
    encoder = InputEncoder.fit(train_df, MEMBER_INPUTS, label="churn")
    examples = encoder.encode(train_df, *example_columns(label="churn"))
    model = ChurnModel(encoder, Forest.fit(examples, settings))
    model.save(spark, model_path)
    return model, members


def report_member_model(
    spark: SparkSession,
    source: str,
    output: str,
    settings: ForestSettings = MEMBER_FOREST,
) -> DataFrame:
    """Train the member model and write it to ``output`` with its evaluation and all scores.

    The label is a formula of three input features (target leakage), so the holdout metrics only
    show that the forest has learned that formula.
    """
    model, members = train_member_model(spark, source, f"{output}/model", settings)
    log_churn_rates(members, "churn")
    scored_df = model.score(members, "customer_id", "churn", "subset")
    scored_df = scored_df.withColumn(
        "churn_prediction", risk.predict_label(col("churn_probability"))
    )
    scores = files.write_table(scored_df, f"{output}/scores")
    holdout_df = scores.filter(col("subset") == TEST).withColumn(
        "model_name", lit(FOREST)
    )
    write_evaluation(holdout_df, "churn", f"{output}/evaluation")
    top_features = top_inputs(spark, model, MEMBER_NUM_TOP_INPUTS)
    files.write_table(top_features, f"{output}/evaluation/top_inputs")
    return scores
