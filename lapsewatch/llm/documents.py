"""Helpers for keying documents, materialising per-document results and joining them back."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from lapsewatch.sources import files
from lapsewatch.workspace import released_shuffles, create_scratch_folder, scratch_scope

KEY_COLUMNS = ("doc_id", "doc_key")


def null_to_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def doc_key() -> Column:
    """Hash the id and text to distinguish documents whose ``doc_id`` is null or duplicated."""
    return xxhash64("doc_id", null_to_empty())


def select_with_key(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select the `KEY_COLUMNS` of each document, followed by ``columns``."""
    return docs.select("doc_id", doc_key().alias("doc_key"), *columns)


def temp_column_name() -> str:
    """Generate a unique temporary column name that does not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    temp_col = temp_column_name()
    docs = docs.withColumn(temp_col, struct)
    fields = docs.schema[temp_col].dataType.names
    return docs.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_on_doc_key(
    docs: DataFrame,
    results_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    how: str = "left",
) -> DataFrame:
    """Join ``results_df`` to ``docs`` and add the columns derived from each matched row.

    ``results_df`` must be unique on `KEY_COLUMNS`. ``build_columns`` receives the row as a struct.
    """
    temp_col = temp_column_name()
    result_row = col(temp_col)
    join_condition = (doc_key() == result_row["doc_key"]) & col("doc_id").eqNullSafe(
        result_row["doc_id"]
    )
    joined_df = docs.join(
        results_df.select(F.struct("*").alias(temp_col)), join_condition, how
    )
    return joined_df.withColumns(dict(build_columns(result_row))).drop(temp_col)


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to ``path`` or the cluster's shared scratch folder, and return the stored table.

    The table survives executor loss, so its upstream shuffle files are released immediately.
    """
    spark = df.sparkSession
    with released_shuffles(spark):
        return files.write_table(
            df, path or f"{create_scratch_folder(spark)}/rows", compression="zstd"
        )


def materialise_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of ``build_df``, then delete its intermediate scratch tables."""
    path = f"{create_scratch_folder(spark)}/rows"
    with scratch_scope(spark):
        return store(build_df(), path)
