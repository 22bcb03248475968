"""Schemas and readers for the input tables, stored in a folder as ``<name>.parquet``."""

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, StructType, TimestampNTZType

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 256

_REQUESTS_SCHEMA = "request_id bigint, sent_at timestamp_ntz, payload string"

SCHEMAS = {
    "customers": (
        "customer_id bigint, age int, gender string, city string, signup_date date, "
        "subscription_plan string, is_churned tinyint"
    ),
    "purchases": (
        "txn_id bigint, customer_id bigint, txn_date timestamp_ntz, amount decimal(10,2), "
        "product_category string, payment_method string"
    ),
    "support_logs": (
        "log_id bigint, customer_id bigint, ticket_date timestamp_ntz, issue_type string, "
        "resolution_status string, satisfaction_score tinyint"
    ),
    "customer_feed": (
        "feed_id bigint, changed_at timestamp_ntz, customer_id bigint, age int, gender string, "
        "city string, signup_date string, subscription_plan string"
    ),
    "purchase_feed": (
        "feed_id bigint, landed_at timestamp_ntz, txn_id bigint, customer_id bigint, "
        "txn_date string, amount decimal(10,2), product_category string, payment_method string"
    ),
    "member_profiles": (
        "customer_id bigint, age int, gender string, total_orders int, total_spend double, "
        "days_since_last_purchase int, support_tickets_opened int, membership_tier string"
    ),
    "score_requests": _REQUESTS_SCHEMA,
    "member_requests": _REQUESTS_SCHEMA,
    "holdout_scores": "case_id bigint, model_name string, actual tinyint, score double",
}


class Warehouse(NamedTuple):
    """The three warehouse tables. The first column of each is its primary key."""

    customers: DataFrame
    purchases: DataFrame
    support_logs: DataFrame


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Sales sheets have none and use the file schema."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(folder, name))


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Cast ``df`` to the table's declared schema. Unparseable date strings become null."""
    schema = StructType.fromDDL(SCHEMAS[name])
    typed_columns = [
        (
            col(field.name).try_cast(field.dataType)
            if isinstance(field.dataType, DateType | TimestampNTZType)
            else col(field.name).cast(field.dataType)
        )
        for field in schema
    ]
    return df.select(typed_columns).toDF(*schema.names)


def read_loosely_typed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Like `read_table`, but cast files whose types may differ, such as dates stored as strings."""
    return conform_to_schema(spark.read.parquet(table_path(folder, name)), name)


def read_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(*(read_table(spark, folder, name) for name in Warehouse._fields))


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source requires a directory or a glob; this glob also matches a single-file table.
    return reader.parquet(re.sub(r"t$", "[t]", table_path(folder, name)))
