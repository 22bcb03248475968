"""Read and write sheets as folders of CSV files with a header row."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    every,
    greatest,
    input_file_name,
    length,
    lit,
    monotonically_increasing_id,
    rtrim,
    struct,
    substring_index,
    when,
)

from lapsewatch.functions.columns import named
from lapsewatch.operators.profiles import NUMBER_TYPE_KEY

log = logging.getLogger(__name__)

# Values may contain line breaks, so files are not splittable and each is read by a single task.
ROWS_PER_FILE = 1_000_000

# An unquoted empty field is null and "" is an empty string. Spark only distinguishes the two when
# null has a dedicated token; this one consists of Unicode noncharacters.
_NULL_TOKEN = "\ufdd0\ufdd1"

# Leading zeros indicate a code, such as '007', rather than a number.
_PLAIN_NUMBER_PATTERN = r"\A-?(?:0|[1-9]\d*)(?:\.\d+)?\z"
_SCIENTIFIC_NUMBER_PATTERN = r"\A-?\d(?:\.\d+[eE][+-]?|[eE][+-])\d{1,3}\z"

# One non-numeric value makes a column a string, and most string columns have one in this many rows.
_INFERENCE_SAMPLE_ROWS = 100


def write_csv(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write ``rows`` as UTF-8 CSV files with headers. Sorted input stays sorted by file name."""
    rows.write.mode("overwrite").partitionBy(*partition_by).options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss",
        maxRecordsPerFile=rows_per_file,
    ).csv(folder)


def read_csv(spark: SparkSession, path: str, position: str | None = None) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, with lossless type inference.

    A numeric column is cast to an exact numeric type if every value round-trips unchanged.
    Otherwise, as with 12.1 and 12.10 in one column, it stays a string and
    `profiles.get_value_type` returns its numeric type. Spark's built-in inference would read money
    as doubles, strip leading zeros from codes and guess at dates.

    ``position`` names an extra column that orders the rows by file name and line.
    """
    read = partial(
        spark.read.csv, path, escape='"', multiLine=True, nullValue=_NULL_TOKEN
    )
    raw_df = read(header=True)
    if not raw_df.columns:
        return raw_df
    # Spark renames blank and duplicate headers, and can only validate headers it left unchanged.
    headers = read(schema=raw_df.schema, header=False).first()
    if all(headers) and len({header.lower() for header in headers}) == len(headers):
        raw_df = read(schema=raw_df.schema, header=True, enforceSchema=False)
    candidates = _find_numeric_candidates(raw_df)
    row_count, *column_stats = raw_df.agg(
        count("*"), *map(_number_shape, map(named, candidates))
    ).first()
    log.info("%s has %d rows of %d columns", path, row_count, len(raw_df.columns))
    typed_columns = {
        header: _apply_inferred_type(header, *stats)
        for header, stats in zip(candidates, column_stats)
    }
    columns = [typed_columns.get(header, named(header)) for header in raw_df.columns]
    if position:
        # Files are never split, so these IDs increase in line order within each file.
        row_id = monotonically_increasing_id()
        columns.append(struct(input_file_name(), row_id).alias(position))
    return raw_df.select(columns)


def _find_numeric_candidates(raw_df: DataFrame) -> list[str]:
    """Return the columns whose sampled values are all numeric or null, and so need a full scan."""
    number_pattern = f"{_PLAIN_NUMBER_PATTERN}|{_SCIENTIFIC_NUMBER_PATTERN}"
    non_numeric_flags_df = raw_df.select(
        [~named(header).rlike(number_pattern) for header in raw_df.columns]
    )
    sample_rows = non_numeric_flags_df.take(_INFERENCE_SAMPLE_ROWS)
    return [
        header
        for i, header in enumerate(raw_df.columns)
        if not any(row[i] for row in sample_rows)
    ]


def _apply_inferred_type(header: str, is_uniform: bool, *stats: int) -> Column:
    data_type = _infer_narrowest_type(*stats)
    if is_uniform or data_type == "string":
        return named(header).cast(data_type).alias(header)
    return named(header).alias(header, metadata={NUMBER_TYPE_KEY: data_type})


def _number_shape(value: Column) -> Column:
    """Aggregate format flags (uniform, all plain, all numeric) and maximum digit counts."""
    is_plain = value.rlike(_PLAIN_NUMBER_PATTERN)
    integer_digits = when(is_plain, length(substring_index(value, ".", 1)))
    scale = when(is_plain, greatest(length(value) - integer_digits - 1, lit(0)))
    is_negative_zero = value.startswith("-") & (rtrim(value, lit("0.")) == "-")
    return struct(
        every(is_plain & ~is_negative_zero) & (F.min(scale) == F.max(scale)),
        every(is_plain),
        every(is_plain | value.rlike(_SCIENTIFIC_NUMBER_PATTERN)),
        F.max(integer_digits),
        F.max(scale),
    )


def _infer_narrowest_type(
    all_plain: bool, all_numeric: bool, integer_digits: int, scale: int
) -> str:
    if not all_plain:
        return "double" if all_numeric else "string"
    if not scale and integer_digits <= 18:
        return "bigint"
    precision = integer_digits + scale
    return f"decimal({precision},{scale})" if precision <= 38 else "string"
