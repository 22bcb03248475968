"""Row numbers, running totals and forward fill over groups of any size.

A window function processes a whole group in one task. These operators split each group into
ordered blocks, run the window within each block, and combine them using one summary row per block.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from lapsewatch.functions.columns import hash_prefixed_keys
from lapsewatch.functions.draws import uniform_draw
from lapsewatch.operators.skew import KeySalter
from lapsewatch.session import get_task_count
from lapsewatch.workspace import materialize

SortOrder = Sequence[Column | str]

_BLOCK_COL = "_block"


def add_running_totals(
    df: DataFrame,
    order: SortOrder,
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a running total ``<name>`` and a group total ``total_<name>`` for each integer measure.

    ``order`` must not have ties within a group.
    """
    return _sum_across_blocks(_range_partition(df, by, order), by, order, measures)


def add_row_numbers(
    df: DataFrame, order: SortOrder, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Number each group's rows from 1. ``order`` must not have ties within a group."""
    return add_running_totals(df, order, {name: lit(1)}, by).drop(f"total_{name}")


def add_random_rank(
    df: DataFrame, key: str, purpose: str, seed: int, by: Sequence[str]
) -> DataFrame:
    """Add ``place``, the row's 1-based seeded random rank within its group, and ``group_size``.

    The random values are uniform, so bucketing them gives balanced blocks without a sort.
    """
    random_value = uniform_draw(purpose, seed, key)
    blocks = df.withColumn(
        _BLOCK_COL, floor(random_value * get_task_count(df.sparkSession) * 4)
    )
    ranked = _sum_across_blocks(blocks, by, [random_value, key], {"place": lit(1)})
    return ranked.withColumnRenamed("total_place", "group_size")


def forward_fill(
    df: DataFrame, order: SortOrder, value: Column, name: str, by: Sequence[str]
) -> DataFrame:
    """Add column ``name`` with the last non-null ``value`` among the group's preceding rows.

    This acts as ``lag`` when the value is never null, and as an as-of join on a union of two
    tables. Only groups with hot keys are split into blocks. The columns in ``by`` must not be null.
    """
    regular_df, hot_df = KeySalter.measure(df, by).separate(df)
    filled_df = regular_df.withColumn(name, _previous_non_null(value, by, order))
    if hot_df is None:
        return filled_df
    return filled_df.unionByName(
        _forward_fill_across_blocks(hot_df, order, value, name, by)
    )


def _previous_non_null(value: Column, by: Sequence[str], order: SortOrder) -> Column:
    window = Window.partitionBy(*hash_prefixed_keys(*by)).orderBy(*order)
    return last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _forward_fill_across_blocks(
    df: DataFrame, order: SortOrder, value: Column, name: str, by: Sequence[str]
) -> DataFrame:
    blocks = materialize(
        df.repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumns(
            {_BLOCK_COL: spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    # Only a block's last non-null value can fill later blocks, so keep one row per partition.
    tail_keys = [f"_tail_{key}" for key in by]
    block_tails = (
        blocks.filter(value.isNotNull())
        .groupBy(_BLOCK_COL)
        .agg(max_by(struct(*by, value), "_row").alias("tail"))
        .select(_BLOCK_COL, "tail.*")
        .toDF("_from", *tail_keys, "_carried")
        .withColumn(
            "_until",
            lead("_from").over(Window.partitionBy(*tail_keys).orderBy("_from")),
        )
    )
    join_conditions = [
        *(col(key) == col(tail_key) for key, tail_key in zip(by, tail_keys)),
        col(_BLOCK_COL) > col("_from"),
        col(_BLOCK_COL) <= coalesce("_until", _BLOCK_COL),
    ]
    return (
        blocks.withColumn(
            "_nearby", _previous_non_null(value, [_BLOCK_COL, *by], ["_row"])
        )
        .join(broadcast(block_tails), join_conditions, "left")
        .select(*df.columns, coalesce("_nearby", "_carried").alias(name))
    )


def _range_partition(df: DataFrame, by: Sequence[str], order: SortOrder) -> DataFrame:
    # Range boundaries are non-deterministic; materialize so every consumer sees the same blocks.
    partitioned_df = df.repartitionByRange(*by, *order)
    return materialize(partitioned_df.withColumn(_BLOCK_COL, spark_partition_id()))


def _sum_across_blocks(
    blocks: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    measures: Mapping[str, Column],
) -> DataFrame:
    block_sums = blocks.groupBy(*by, _BLOCK_COL).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    block_window = Window.partitionBy(*by, _BLOCK_COL).orderBy(*order)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    df = blocks.withColumns(
        {
            name: F.sum(measure).over(running_window)
            for name, measure in measures.items()
        }
    )
    if by:
        df = df.join(
            _compute_group_offsets(block_sums, by, list(measures)), [*by, _BLOCK_COL]
        )
    else:
        df = df.withColumns(_collect_global_offsets(block_sums, list(measures)))
    df = df.withColumns({name: col(name) + col(f"_before_{name}") for name in measures})
    return df.drop(_BLOCK_COL, *(f"_before_{name}" for name in measures))


def _compute_group_offsets(
    block_sums: DataFrame, by: Sequence[str], measure_names: Sequence[str]
) -> DataFrame:
    group_window = Window.partitionBy(*by)
    offsets = {
        name: F.sum(name).over(group_window.orderBy(_BLOCK_COL)) - col(name)
        for name in measure_names
    }
    return block_sums.select(
        *by,
        _BLOCK_COL,
        *(offsets[name].alias(f"_before_{name}") for name in measure_names),
        *(
            F.sum(name).over(group_window).alias(f"total_{name}")
            for name in measure_names
        ),
    )


def _collect_global_offsets(
    block_sums: DataFrame, measure_names: Sequence[str]
) -> dict[str, Column]:
    """Return offsets and totals as literals; ungrouped sums have only one row per partition."""
    sums_by_block = {row[_BLOCK_COL]: row for row in block_sums.collect()}
    block_ids = range(max(sums_by_block, default=0) + 1)
    offsets = {}
    for name in measure_names:
        subtotals = (
            sums_by_block[block_id][name] if block_id in sums_by_block else 0
            for block_id in block_ids
        )
        *prefix_sums, grand_total = accumulate(subtotals, initial=0)
        offsets[f"_before_{name}"] = lit(prefix_sums)[col(_BLOCK_COL)]
        offsets[f"total_{name}"] = lit(grand_total).cast("bigint")
    return offsets
