"""Helpers for naming and computing columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    inline,
    md5,
    regexp_replace,
    struct,
    substring,
    when,
    xxhash64,
)


def named(header: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return col("`" + header.replace("`", "``") + "`")


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap expensive columns for a ``select`` so that downstream filters do not recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. It does not do this for the output of a generator.
    """
    return inline(
        array(struct(*(value.alias(name) for name, value in columns.items())))
    )


def hash_prefixed_keys(*keys: str) -> list[Column | str]:
    """Prefix grouping keys with their hash. Spark sorts much faster if the first key rarely ties."""
    return [xxhash64(*keys), *keys]


def safe_folder_name(text: Column) -> Column:
    """Return a folder name that is valid on any file system and distinct for distinct inputs."""
    slug = substring(regexp_replace(text, "[^A-Za-z0-9]+", "_"), 1, 40)
    hashed_name = concat_ws("-", slug, md5(text))
    return when(text.rlike(r"\A[A-Z0-9]{1,40}\z"), text).otherwise(hashed_name)
