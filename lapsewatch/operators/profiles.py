"""Column profiling for sheets of unknown schema: nulls, distinct values, dates and numbers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnan,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from lapsewatch.functions.columns import named
from lapsewatch.functions.dates import parse_sheet_date
from lapsewatch.functions.numbers import total
from lapsewatch.session import create_local_df

# A customer key repeats, so its distinct count stays below this percentage of the row count.
KEY_DISTINCT_PERCENT = 95

# Metadata key for the inferred type of a string column in which every value is numeric.
NUMBER_TYPE_KEY = "number_type"

TIME_TYPES = (DateType, TimestampType, TimestampNTZType)

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def get_value_type(field: StructField) -> DataType:
    """Return a column's data type, or its inferred numeric type if it stores numbers as strings."""
    inferred_type = field.metadata.get(NUMBER_TYPE_KEY)
    return DataType.fromDDL(inferred_type) if inferred_type else field.dataType


def cell_text(field: StructField) -> Column:
    """Cast a column to strings that are equal exactly when the values are. NaN becomes null."""
    value = named(field.name)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        value = when(value == 0, F.abs(value)).when(~isnan(value), value)
    return value.cast("string")


def profile_cells(
    df: DataFrame,
    cells: Column,
    by: Sequence[str] = (),
    date_styles: Sequence[str] = (),
) -> DataFrame:
    """Compute exact counts for each position of the string array ``cells``, in one scan.

    Rows are pre-aggregated by value, so each value is parsed once and cannot become a hot key.
    """
    value = col("value")
    numeric_value = col("value").try_cast("double")

    def count_rows_where(condition: Column) -> Column:
        return total(when(condition, col("count")))

    return (
        df.select(*by, posexplode(cells).alias("index", "value"))
        .groupBy(*by, "index", "value")
        .count()
        .groupBy(*by, (col("index") + 1).alias("column_position"))
        .agg(
            F.sum("count").alias("total_rows"),
            count_rows_where(value.isNull()).alias("null_rows"),
            count(value).alias("distinct_values"),
            count_rows_where(parse_sheet_date(value, date_styles).isNotNull()).alias(
                "date_rows"
            ),
            count_rows_where(numeric_value >= 0).alias("non_negative_rows"),
        )
    )


def profile_columns(sheet: DataFrame, date_styles: Sequence[str] = ()) -> DataFrame:
    """Return one profile row per column.

    ``date_rows`` is null for numeric columns, and ``non_negative_rows`` is null for the rest.
    """
    column_metadata = _build_column_metadata(sheet)
    counts = profile_cells(sheet, array(*map(cell_text, sheet.schema)), (), date_styles)
    date_count = when(col("is_time"), col("total_rows") - col("null_rows")).when(
        ~col("is_numeric"), col("date_rows")
    )
    return (
        column_metadata.join(counts, "column_position", "left")
        .fillna(0)
        .select(
            "column_name",
            "column_position",
            "total_rows",
            "null_rows",
            "distinct_values",
            date_count.alias("date_rows"),
            when(col("is_numeric"), col("non_negative_rows")).alias(
                "non_negative_rows"
            ),
        )
    )


def estimate_distincts(sheet: DataFrame) -> DataFrame:
    """Estimate each column's distinct count and flag the columns that could be a customer key."""
    estimates = []
    for field in sheet.schema:
        # The sketch ignores empty strings, so hash the values first to include them in the count.
        value_hash = when(cell_text(field).isNotNull(), xxhash64(named(field.name)))
        estimate = hll_sketch_estimate(hll_sketch_agg(value_hash, _SKETCH_BITS))
        estimates.append(
            struct(
                lit(field.name).alias("column_name"),
                estimate.alias("distinct_estimate"),
            )
        )
    distinct_count = col("distinct_estimate")
    row_count = col("total_rows")
    has_repeats = distinct_count * 100 < row_count * KEY_DISTINCT_PERCENT
    return (
        sheet.agg(count("*").alias("total_rows"), array(*estimates).alias("estimates"))
        .select(row_count, inline("estimates"))
        .select(
            "column_name",
            row_count,
            distinct_count,
            ((distinct_count > 1) & has_repeats).alias("is_id_candidate"),
        )
    )


def _build_column_metadata(sheet: DataFrame) -> DataFrame:
    column_types = [(field.name, get_value_type(field)) for field in sheet.schema]
    metadata_rows = [
        (
            name,
            position,
            isinstance(data_type, NumericType),
            isinstance(data_type, TIME_TYPES),
        )
        for position, (name, data_type) in enumerate(column_types, 1)
    ]
    schema = (
        "column_name string, column_position int, is_numeric boolean, is_time boolean"
    )
    return create_local_df(sheet.sparkSession, metadata_rows, schema)
