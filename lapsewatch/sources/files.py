"""I/O for Parquet tables, JSON and marker files on any file system configured in Spark."""

import json
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_COMPLETE = "_COMPLETE"


class MissingArtifact(FileNotFoundError):
    """Raised when an artifact expected from an upstream job does not exist."""


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with Spark's default scheme and host so tasks resolve it consistently."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise `MissingArtifact` if it does not exist."""
    if not exists(spark, path):
        raise MissingArtifact(f"{path} is missing. Run the job that writes it first.")
    return path


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_bytes(spark: SparkSession, path: str, content: bytes = b"") -> None:
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write JSON via a temp file and rename, so a crash leaves the old or new document intact."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_bytes(spark, temp_path, json.dumps(document, indent=2).encode())
    fs, target_path = locate(spark, path)
    _, source_path = locate(spark, temp_path)
    if not fs.rename(source_path, target_path):
        # HDFS and object stores need an explicit OVERWRITE option to replace an existing file.
        hadoop_fs = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        file_context = hadoop_fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
        file_context.rename(source_path, target_path, options)


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = locate(spark, require_path(spark, path))
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write a marker file indicating that all output in ``folder`` has been written."""
    write_bytes(spark, f"{folder}/{_COMPLETE}")


def is_complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{_COMPLETE}")


def write_table(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    rows.write.mode("overwrite").options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_parquet_artifact(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table written by an upstream job."""
    return spark.read.parquet(require_path(spark, path))
