"""Resample sources to target weights by entropy balancing, entirely in Spark SQL.

A document can be sampled up to ``max_copies`` times. Among all inclusion probabilities that meet
each source's token target in expectation, the maximum-entropy ones have odds ``exp(tilt * size)``,
with one tilt per source (Hainmueller 2012). The tilts minimise the convex dual

    sum over documents of max_copies * log(1 + exp(tilt * size))  -  tilt * target,

which Newton's method solves with one aggregation per step. The sampling rates are then rounded to
whole copies. Per-source state stays in DataFrames, so the number of sources is not limited.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    nvl,
    regexp_count,
    shiftleft,
    shiftright,
    signum,
    struct,
    transform,
    try_divide,
    when,
)

from lapsewatch.functions.draws import uniform_draw
from lapsewatch.llm.documents import (
    null_to_empty,
    store,
    materialise_and_clean_up,
    temp_column_name,
)
from lapsewatch.operators.ordering import add_row_numbers
from lapsewatch.operators.skew import skew_join

# Newton's method stops when the expected token count is within this relative tolerance of the
# target, or within half a token.
TOLERANCE = 1e-4

_MAX_STEPS = 100
_SATURATION_TILT = 1000.0
_PRIORITY_BITS, _BAND_BITS = 52, 40


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: ``budget`` is a multiple of the input tokens, ``max_copies`` a per-document cap."""

    budget: float = 1.5
    max_copies: int = 2
    seed: int = 42

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_copies < 1:
            raise ValueError(
                "The budget cannot be negative, and one copy must be allowed."
            )


def count_words(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources, sorted by code point, null last."""
    sources = add_row_numbers(
        store(docs.select("source").distinct()), [_source_key()], "place"
    )
    index = ((col("place") - 1) % len(cycle)).cast("int")
    return sources.select(
        "source", lit([float(weight) for weight in cycle])[index].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Add each document's ``size``, ``rate`` and ``copies``, and its source's size and target.

    The per-source columns are ``source_size`` and ``target``. ``weights`` has the columns
    ``source`` and ``weight``. The budget is allocated by weight; a source too small for its
    allocation is capped and the remainder is redistributed. ``size`` is a document's token count
    and defaults to its word count. Rounding misses a target by at most half a document.

    A null source is its own group. Duplicate weights are summed, and a source without a positive
    weight is not sampled. Null and empty texts get no copies. Rows with the same source, ``doc_id``
    and size share a random draw and are rounded as one document. Results are deterministic. Null
    ``doc_id`` values, empty inputs and extra columns are supported.
    """
    size = _token_count(size)
    key_col = temp_column_name()
    plan_col = temp_column_name()
    source_plan = col(plan_col)
    return (
        _join_sources(docs, weights, config, size, key_col, plan_col)
        .withColumns(
            {
                "size": size,
                "source_size": source_plan["source_size"],
                "target": source_plan["target"],
                "rate": _sampling_rate(source_plan["tilt"], size, config),
                "copies": _num_copies(source_plan, size, config),
            }
        )
        .drop(key_col, plan_col)
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Return one row per copy planned by `plan_mix`, with a zero-based ``copy`` index."""
    size = _token_count(size)
    key_col = temp_column_name()
    plan_col = temp_column_name()
    copy_col = temp_column_name()
    copy_indices = F.slice(
        lit(list(range(config.max_copies))), 1, _num_copies(col(plan_col), size, config)
    )
    joined = _join_sources(docs, weights, config, size, key_col, plan_col)
    exploded = joined.withColumn(copy_col, explode(copy_indices))
    return exploded.withColumn("copy", col(copy_col)).drop(key_col, plan_col, copy_col)


def _token_count(size: Column | None) -> Column:
    return greatest(count_words() if size is None else size.cast("long"), lit(0))


def _source_key() -> Column:
    """Return a null-safe join key for ``source`` that sorts the null source last."""
    return nvl(concat(lit("0"), col("source").cast("string")), lit("1"))


def _sampling_draw(config: MixConfig, size: Column) -> Column:
    return uniform_draw("mix", config.seed, "doc_id", size)


def _join_sources(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig,
    size: Column,
    key_col: str,
    plan_col: str,
) -> DataFrame:
    def build_source_plans() -> DataFrame:
        sizes = store(
            docs.select(_source_key().alias("group"), "doc_id", size.alias("size"))
        )
        histogram = store(sizes.groupBy("group", "size").count())
        tilts = _solve_tilts(histogram, _targets(histogram, weights, config), config)
        return tilts.join(_priority_cutoffs(sizes, tilts, config), "group", "left")

    sources = materialise_and_clean_up(docs.sparkSession, build_source_plans)
    source_plans = sources.select(
        col("group").alias(key_col), struct("*").alias(plan_col)
    )
    return skew_join(docs.withColumn(key_col, _source_key()), source_plans, [key_col])


def _targets(histogram: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's token target by water-filling.

    Tokens per unit of weight increase until the budget is spent or every source is at capacity.
    """
    weights = weights.groupBy(_source_key().alias("group")).agg(
        F.sum("weight").alias("weight")
    )
    sources = store(
        histogram.groupBy("group")
        .agg(F.sum(col("size") * col("count")).alias("source_size"))
        .join(weights, "group", "left")
    )
    weight = greatest(col("weight").cast("double"), lit(0.0))
    capacity = col("source_size") * float(config.max_copies)
    tokens_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * tokens_per_weight >= capacity
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * config.budget
            - F.sum(when(is_capped, capacity).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            target = least(weight * tokens_per_weight, capacity).alias("target")
            return sources.select("group", "source_size", target)
        tokens_per_weight = remaining_budget / uncapped_weight
        prev_n_capped = n_capped


def _sampling_rate(tilt: Column, size: Column, config: MixConfig) -> Column:
    return signum(size) * config.max_copies / (1 + exp(-tilt * size))


def _solve_tilts(
    histogram: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Solve for each source's ``tilt`` by Newton's method and add it as a column.

    The Hessian is diagonal because each document has one source. The dual's curvature peaks at a
    tilt of 0, so steps starting there never overshoot.
    """
    target = col("target")
    tilt = col("tilt")
    size = col("size")
    initial_tilt = (
        when(target <= 0, -_SATURATION_TILT)
        .when(target >= col("source_size") * config.max_copies, _SATURATION_TILT)
        .otherwise(0.0)
    )
    sources = sources.withColumn("tilt", initial_tilt)
    rate = _sampling_rate(tilt, size, config)
    tokens = col("count") * size * rate
    step = nvl(try_divide("gradient", "curvature"), lit(0.0))
    is_unconverged = F.abs("gradient") > greatest(target * TOLERANCE, lit(0.5))
    for _ in range(_MAX_STEPS):
        derivatives = store(
            histogram.join(sources, "group")
            .groupBy(*sources.columns)
            .agg(
                (F.sum(tokens) - target).alias("gradient"),
                F.sum(tokens * size * (1 - rate / config.max_copies)).alias(
                    "curvature"
                ),
            )
        )
        if derivatives.filter(is_unconverged).isEmpty():
            return sources
        # Round to single precision to mask differences caused by floating-point summation order.
        next_tilt = (
            when(is_unconverged, tilt - step)
            .otherwise(tilt)
            .cast("float")
            .cast("double")
        )
        sources = derivatives.withColumn("tilt", next_tilt).select(*sources.columns)
    raise ArithmeticError(f"The tilts did not settle in {_MAX_STEPS} Newton steps.")


def _pareto_priority(rate: Column, draw: Column) -> Column:
    """Return the priority for an extra copy; documents with lower values are selected first.

    This is Pareto order sampling (Rosén 1997): documents are ranked by the odds ratio of the draw
    to the rate's fractional part, so the inclusion probability is approximately that fraction.
    """
    fraction = rate % 1
    numerator = draw * (1 - fraction)
    priority = when(
        fraction > 0, numerator / (numerator + fraction * (1 - draw))
    ).otherwise(1.0)
    return floor(priority * float(1 << _PRIORITY_BITS))


def _priority_cutoffs(
    sizes: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Find the priority cutoff for extra copies that brings each source closest to its target.

    Token totals per priority band locate the band containing the cutoff, so only it is sorted.
    """
    size = col("size")
    band = col("band")
    tokens = col("tokens")
    rate = _sampling_rate(col("tilt"), size, config)
    ranked = skew_join(sizes, sources, ["group"], "inner").select(
        "group",
        "target",
        size,
        (floor(rate) * size).alias("certain"),
        _pareto_priority(rate, _sampling_draw(config, size)).alias("priority"),
    )
    ranked = ranked.withColumn("band", shiftright("priority", _BAND_BITS))
    source_window = Window.partitionBy("group")
    preceding_tokens = F.sum(tokens).over(source_window.orderBy(band)) - tokens
    cutoff_bands = store(
        ranked.groupBy("group", "target", band)
        .agg(F.sum(size).alias("tokens"), F.sum("certain").alias("certain"))
        .withColumn(
            "missing",
            col("target") - F.sum("certain").over(source_window) - preceding_tokens,
        )
        .filter(col("missing") < tokens)
        .groupBy("group")
        .agg(F.min(band).alias("band"), F.max("missing").alias("missing"))
    )
    midpoint = F.sum(tokens).over(source_window.orderBy("priority")) - tokens / 2
    first_rejected = F.min(when(col("midpoint") > col("missing"), col("priority")))
    return (
        ranked.join(cutoff_bands, ["group", "band"])
        .groupBy("group", band, "missing", "priority")
        .agg(F.sum(size).alias("tokens"))
        .withColumn("midpoint", midpoint)
        .groupBy("group", band)
        .agg(nvl(first_rejected, shiftleft(band + 1, _BAND_BITS)).alias("cutoff"))
        .drop("band")
    )


def _num_copies(source_plan: Column, size: Column, config: MixConfig) -> Column:
    def copies_for_size(tokens: Column) -> Column:
        rate = _sampling_rate(source_plan["tilt"], tokens, config)
        cutoff = least(source_plan["cutoff"], lit(1 << _PRIORITY_BITS))
        return floor(rate) + (
            _pareto_priority(rate, _sampling_draw(config, tokens)) < cutoff
        ).cast("int")

    # Wrap the size in a single-element array so that Spark evaluates it only once.
    return transform(array(size), copies_for_size)[0].cast("int")
