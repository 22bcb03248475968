"""Store intermediate results on the cluster's shared storage, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which every node in the cluster can access."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return files.qualify_path(spark, folder)
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lapsewatch-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder that is deleted when the enclosing `scratch_scope` or application exits."""
    folder = f"{get_shared_folder(spark).rstrip('/')}/lapsewatch-{uuid.uuid4().hex}"
    fs, path = files.locate(spark, folder)
    fs.mkdirs(path)
    scope = _scoped_folders.get()
    if scope is None:
        fs.deleteOnExit(path)
    else:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit, so streaming jobs don't accumulate them."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            fs, path = files.locate(spark, folder)
            fs.delete(path, True)


@contextmanager
def released_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, have Spark delete each query's shuffle files as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage, enables column pruning for downstream reads, and gives the
    optimizer accurate size statistics for choosing join strategies.
    """
    return files.write_table(
        df, f"{create_scratch_folder(df.sparkSession)}/rows", **options
    )
