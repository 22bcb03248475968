"""A size-bounded Bloom filter that lets tasks skip most hashes that are absent from a table.

There are no false negatives. A saturated filter only passes more false positives to the exact join.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    col,
    explode,
    floor,
    shiftright,
)

# 16 MB.
MAX_BITS = 1 << 27

# Each 32-bit half of a hash selects one bit of the filter.
_PROBE_SHIFTS = (0, 32)
_BITS_PER_HASH = 32
_BITS_PER_PAGE = 1 << 15


def build_bloom_filter(df: DataFrame, column: str) -> np.ndarray:
    """Build a Bloom filter from a column of uniformly distributed 64-bit hashes."""
    num_bits = min(1 << (df.count() * _BITS_PER_HASH).bit_length(), MAX_BITS)
    pages = np.zeros(
        (max(num_bits // _BITS_PER_PAGE, 1), _BITS_PER_PAGE // 8), np.uint8
    )
    probes = (
        shiftright(column, shift).bitwiseAND(pages.size * 8 - 1)
        for shift in _PROBE_SHIFTS
    )
    bit = col("bit")
    page_bitmaps = (
        df.select(explode(array(*probes)).alias("bit"))
        .select(
            floor(bit / _BITS_PER_PAGE).alias("page"),
            (bit % _BITS_PER_PAGE).alias("at"),
        )
        .repartition("page")
        .groupBy("page")
        .agg(bitmap_construct_agg("at"))
    )
    for page, bitmap in page_bitmaps.collect():
        pages[page] = np.frombuffer(bitmap, np.uint8)
    return pages.ravel()


def might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    maybe_present = np.ones(len(hashes), np.uint8)
    for probes in (hashes >> shift for shift in _PROBE_SHIFTS):
        maybe_present &= bloom_filter.take(probes >> 3 & len(bloom_filter) - 1) >> (
            probes.astype(np.uint8) & 7
        )
    return maybe_present.view(bool)
