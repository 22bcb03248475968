"""Validation and encoding of a stored batch of scoring requests."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.models.encoding import InputEncoder
from lapsewatch.operators.requests import validate_requests
from lapsewatch.sources import files
from lapsewatch.workspace import materialize


def validate_and_quarantine(requests: DataFrame, quarantine_path: str) -> DataFrame:
    """Validate distinct requests and quarantine the rejected ones with their payload and errors."""
    validated = materialize(validate_requests(requests.distinct()))
    rejected = validated.filter("errors is not null").select(
        *requests.columns, "errors"
    )
    files.write_table(rejected, quarantine_path)
    return validated


def encode_requests(
    spark: SparkSession, requests: DataFrame, encoder_path: str
) -> DataFrame:
    """Encode each distinct valid request as model inputs, using the encoder at ``encoder_path``."""
    encoder = InputEncoder.load(spark, encoder_path)
    valid_requests = validate_requests(requests.distinct()).filter("errors is null")
    return encoder.list_inputs(valid_requests, "request_id")
