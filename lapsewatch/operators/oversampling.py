"""Class balancing by oversampling the minority class with synthetic rows.

The method is SMOTE (Chawla et al., "Synthetic Minority Over-sampling Technique", 2002): each new
row is interpolated between a minority row and one of its nearest minority neighbours.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    try_mod,
    xxhash64,
    zip_with,
)

from lapsewatch.functions.draws import uniform_draw
from lapsewatch.operators.cells import FEATURES
from lapsewatch.operators.neighbours import (
    EXACT_RADIUS_FACTOR,
    DEFAULT_NUM_NEIGHBOURS,
    find_nearest_neighbours,
)
from lapsewatch.operators.ordering import add_random_rank
from lapsewatch.operators.skew import skew_join
from lapsewatch.policy import SEED
from lapsewatch.session import get_task_count
from lapsewatch.workspace import materialize

# Maximum synthetic rows per batch for one base-neighbour pair. Batches are spread across tasks.
_RUN_LENGTH = 10_000


def select_minority_rows(
    rows: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's minority rows (class 1 on a tie), with the class gap as ``shortfall``."""
    class_imbalance = F.sum(col(label) * 2 - 1)
    minority_classes = rows.groupBy(*by).agg(
        (class_imbalance <= 0).cast("int").alias(label),
        F.abs(class_imbalance).alias("shortfall"),
    )
    return skew_join(rows, materialize(minority_classes), [*by, label], "inner")


def generate_synthetic_rows(
    rows: DataFrame,
    key: str,
    label: str,
    values: str = FEATURES,
    by: Sequence[str] = (),
    num_neighbours: int = DEFAULT_NUM_NEIGHBOURS,
    reach: float = EXACT_RADIUS_FACTOR,
    seed: int = SEED,
) -> DataFrame:
    """Generate rows to balance each group's classes; none if it has fewer than two minority rows.

    Neighbours are found by ``features``, and the ``values`` array is interpolated. Base rows are
    used round-robin in shuffled order, each cycling through its neighbours from a random offset.
    This makes every pair equally likely and avoids joining a table of random samples to a minority
    class that may be tiny.
    """
    minority = select_minority_rows(rows, label, by)
    minority = materialize(
        add_random_rank(minority, key, "base", seed, by=[*by, label])
    )
    neighbours = find_nearest_neighbours(minority, key, num_neighbours, by, reach)
    group_size = col("group_size")
    num_candidates = least(col("group_size") - 1, lit(num_neighbours))
    random_offset = floor(uniform_draw("neighbour", seed, key) * num_candidates)
    round_index = try_mod(col("neighbour_rank") + random_offset, num_candidates)
    neighbour_values = minority.select(
        *by, col(key).alias("neighbour_id"), col(values).alias("end")
    )
    pairs = (
        neighbours.join(minority, [*by, key])
        .withColumns(
            {
                "first_id": col("place") + round_index * group_size,
                "stride": group_size * num_candidates,
            }
        )
        .filter(col("first_id") <= col("shortfall"))
        .join(neighbour_values, [*by, "neighbour_id"])
    )
    batch_span = col("stride") * _RUN_LENGTH
    batch_end = least(col("run") + batch_span - 1, col("shortfall"))
    weight = col("mix")
    return (
        pairs.withColumn("run", explode(sequence("first_id", "shortfall", batch_span)))
        .repartition(get_task_count(rows.sparkSession), *by, "run")
        .withColumn("synthetic_id", explode(sequence("run", batch_end, "stride")))
        .withColumn("mix", uniform_draw("mix", seed, "synthetic_id"))
        .select(
            *by,
            "synthetic_id",
            col(key).alias("base_id"),
            "neighbour_id",
            weight,
            zip_with(
                values,
                "end",
                lambda base, neighbour: base + weight * (neighbour - base),
            ).alias(values),
            label,
        )
    )


def oversample(
    examples: DataFrame,
    by: Sequence[str] = (),
    reach: float = EXACT_RADIUS_FACTOR,
    seed: int = SEED,
) -> DataFrame:
    """Append SMOTE rows to a DataFrame of ``example_id``, ``features`` and ``label``."""
    synthetic = generate_synthetic_rows(
        examples, "example_id", "label", by=by, reach=reach, seed=seed
    )
    synthetic = synthetic.withColumn("example_id", xxhash64("base_id", "synthetic_id"))
    columns = [*by, "example_id", FEATURES, "label"]
    return examples.select(columns).unionByName(synthetic.select(columns))
