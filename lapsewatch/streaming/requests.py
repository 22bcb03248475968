"""Streaming inference and monitoring for scoring requests. Redelivered requests are deduplicated."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from lapsewatch.functions import risk
from lapsewatch.functions.dates import truncate_to_hour
from lapsewatch.models.classifiers import ChurnModel
from lapsewatch.operators.requests import (
    MEMBER_FIELDS,
    SCORE_FIELDS,
    MALFORMED_PAYLOAD_ERROR,
    FieldSpec,
    validate_requests,
)
from lapsewatch.sources.tables import SCHEMAS
from lapsewatch.streaming.job import StreamJob, deduplicate_batch
from lapsewatch.workspace import materialize


class InferenceStream(StreamJob):
    """Appends a response for every request, using a model loaded once before the stream starts.

    A rejected request gets an errors-only response and is quarantined with its payload.
    """

    fields: Sequence[FieldSpec]
    answer_schema: str

    def __init__(self, spark: SparkSession, folder: str, model_path: str) -> None:
        super().__init__(spark, folder)
        self.model = ChurnModel.load(spark, model_path)
        response_schema = f"request_id bigint, errors string, {self.answer_schema}"
        self.answers = self.table("answers", response_schema)
        self.rejected = self.table(
            "rejected", f"{SCHEMAS['score_requests']}, errors string"
        )

    @abstractmethod
    def answer(self, valid_df: DataFrame) -> DataFrame:
        """Score valid requests into ``request_id`` and response columns. Also works in batch mode."""

    def apply(self, batch_df: DataFrame, label: str) -> None:
        new_requests_df = deduplicate_batch(batch_df, self.answers, label)
        validated_df = materialize(validate_requests(new_requests_df, self.fields))
        rejected_df = validated_df.filter("errors is not null")
        self.rejected.commit(rejected_df, label)
        responses_df = self.answer(validated_df.filter("errors is null")).unionByName(
            rejected_df.select("request_id", "errors"), allowMissingColumns=True
        )
        self.answers.commit(responses_df, label)

    def result(self) -> DataFrame:
        return self.answers.read()


class ScoreStream(InferenceStream):
    """Serves the warehouse model, returning a churn percentage, risk tier and recommendation."""

    fields = SCORE_FIELDS
    answer_schema = "customer_churn_probability double, churn_risk_level string, recommendation string"

    def answer(self, valid_df: DataFrame) -> DataFrame:
        scored_df = self.model.score(valid_df, "request_id")
        return scored_df.select(
            "request_id", *risk.tiered_output_columns(col("churn_probability"))
        )


class MemberDecisionStream(InferenceStream):
    """Serves the member model, returning a decision. Requests supply their own indicator columns."""

    fields = MEMBER_FIELDS
    answer_schema = (
        "churn_prediction int, churn_probability_percentage double, risk_status string"
    )

    def answer(self, valid_df: DataFrame) -> DataFrame:
        request_columns = {field.name: col(field.name) for field in self.fields}
        encoded_df = self.model.encoder.encode(
            valid_df, "request_id", indicators=request_columns
        )
        scored_df = self.model.classifier.score(encoded_df)
        return scored_df.select(
            "request_id", *risk.decision_output_columns(col("churn_probability"))
        )


class RequestHealthStream(StreamJob):
    """Counts valid, malformed and rejected requests by hour sent, including late arrivals."""

    _COUNTS = (
        "num_requests",
        "valid_requests",
        "unreadable_requests",
        "rejected_requests",
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fields: Sequence[FieldSpec] = SCORE_FIELDS,
    ) -> None:
        super().__init__(spark, folder)
        self.fields = fields
        counts_ddl = ", ".join(f"{name} bigint" for name in self._COUNTS)
        self.hours = self.table(
            "hours", f"hour_start timestamp_ntz, {counts_ddl}", ["hour_start"]
        )
        self.verdicts = self.table(
            "verdicts", "request_id bigint, sent_at timestamp_ntz, errors string"
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        new_requests_df = deduplicate_batch(batch_df, self.verdicts, label)
        self.verdicts.commit(validate_requests(new_requests_df, self.fields), label)
        errors = col("errors")
        conditions = [
            lit(True),
            errors.isNull(),
            errors == MALFORMED_PAYLOAD_ERROR,
            errors != MALFORMED_PAYLOAD_ERROR,
        ]
        batch_counts_df = (
            self.verdicts.read_commit(label)
            .groupBy(truncate_to_hour(col("sent_at")).alias("hour_start"))
            .agg(
                *(
                    count_if(condition).alias(name)
                    for name, condition in zip(self._COUNTS, conditions)
                )
            )
        )
        hourly_counts_df = (
            batch_counts_df.unionByName(
                self.hours.read_matching(batch_counts_df, before=label)
            )
            .groupBy("hour_start")
            .agg(*(F.sum(name).alias(name) for name in self._COUNTS))
        )
        self.hours.commit(hourly_counts_df, label)

    def result(self) -> DataFrame:
        return self.hours.read()
