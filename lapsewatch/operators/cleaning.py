"""Missing value imputation and outlier clipping for the warehouse tables."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    percentile_approx,
    stack,
)

from lapsewatch.functions.numbers import clip
from lapsewatch.operators.quantiles import (
    HALF,
    QuantileIndex,
    interpolate_quantile,
    get_bounding_ranks,
)
from lapsewatch.policy import AGE_RANGE, AMOUNT_QUANTILES, UNKNOWN
from lapsewatch.sources import files

# Scale 5 is exact: a median of cent amounts needs 3 decimals, and a percentile adjacent to it 5.
CLEAN_AMOUNT_TYPE = "decimal(13,5)"


@dataclass(frozen=True)
class AmountBounds:
    """The fill value and clipping bounds for amounts; all None if there are no non-null amounts."""

    median: Decimal | None = None
    lower: Decimal | None = None
    upper: Decimal | None = None

    @classmethod
    def fit(cls, df: DataFrame, weight: str | None = None) -> AmountBounds:
        """Compute the exact median of ``amount`` and the exact percentiles after imputing it.

        Imputation only inserts a run of medians into the sorted amounts, so both share their scans.
        """
        quantile_index = QuantileIndex(df, ["amount"], weight)
        non_null_count = quantile_index.present["amount"]
        null_count = quantile_index.missing["amount"]
        if not non_null_count:
            return cls()
        bounding_ranks = [
            rank
            for q in AMOUNT_QUANTILES
            for rank in get_bounding_ranks(q, non_null_count + null_count)
        ]
        ranks = {
            *get_bounding_ranks(HALF, non_null_count),
            *bounding_ranks,
            *(rank - null_count for rank in bounding_ranks),
        }
        rank_values = quantile_index.values_at(
            {"amount": [rank for rank in ranks if 0 <= rank < non_null_count]}
        )
        amount_by_rank = {
            rank: Fraction(repr(value)) for rank, value in rank_values["amount"].items()
        }
        median = interpolate_quantile(HALF, non_null_count, amount_by_rank.__getitem__)

        def get_imputed_amount(rank: int) -> Fraction:
            if amount_by_rank.get(rank, median) < median:
                return amount_by_rank[rank]
            return max(amount_by_rank.get(rank - null_count, median), median)

        bounds = (
            interpolate_quantile(q, non_null_count + null_count, get_imputed_amount)
            for q in AMOUNT_QUANTILES
        )
        return cls(
            *(
                Decimal(value.numerator) / value.denominator
                for value in (median, *bounds)
            )
        )

    def fill(self, amount: Column, dtype: str = CLEAN_AMOUNT_TYPE) -> Column:
        return coalesce(amount.cast(dtype), lit(self.median).cast(dtype))

    def clean(self, amount: Column, dtype: str = CLEAN_AMOUNT_TYPE) -> Column:
        """Impute and then clip the amount. The default decimal type keeps sums exact."""
        return clip(self.fill(amount, dtype), self.lower, self.upper).cast(dtype)

    def save(self, spark: SparkSession, folder: str) -> None:
        payload = {
            name: str(value)
            for name, value in asdict(self).items()
            if value is not None
        }
        files.write_json(spark, f"{folder}/amount_bounds.json", payload)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> AmountBounds:
        payload = files.read_json(spark, f"{folder}/amount_bounds.json")
        return cls(**{name: Decimal(value) for name, value in payload.items()})


def fill_unknown(name: str) -> Column:
    """Replace nulls in a string column with `UNKNOWN`. Empty strings are left unchanged."""
    return coalesce(col(name), lit(UNKNOWN)).alias(name)


def clip_age() -> Column:
    return clip(col("age"), *AGE_RANGE).alias("age")


def satisfaction_score_mode(tickets: DataFrame, weight: str | None = None) -> Column:
    """Return the most frequent satisfaction score (smallest on ties), or null if there is none."""
    score = col("satisfaction_score")
    row_count = F.sum(weight) if weight else count("*")
    counts = (
        tickets.filter(score.isNotNull()).groupBy(score).agg(row_count.alias("rows"))
    )
    return counts.orderBy(desc("rows"), score).limit(1).select(score).scalar()


def clean_purchases(
    purchases: DataFrame, bounds: AmountBounds | None = None
) -> DataFrame:
    """Impute and clip purchase amounts, flag the affected rows and fill null strings."""
    bounds = bounds or AmountBounds.fit(purchases)
    amount = col("amount")
    filled = bounds.fill(amount, "double")
    cleaned = bounds.clean(amount, "double")
    return purchases.select(
        "txn_id",
        "customer_id",
        "txn_date",
        cleaned.alias("amount"),
        fill_unknown("product_category"),
        fill_unknown("payment_method"),
        (amount.isNull() & filled.isNotNull()).alias("was_filled"),
        (~cleaned.eqNullSafe(filled)).alias("was_clipped"),
    )


def estimate_amount_bounds(
    purchases: DataFrame, rank_error: float = 0.0002
) -> DataFrame:
    """Approximate the three `AmountBounds` values with quantile sketches, one row per statistic."""
    accuracy = round(1 / rank_error)
    amounts = purchases.select(col("amount").cast("double"))
    non_null_count, median = amounts.agg(
        count("amount"), percentile_approx("amount", 0.5, accuracy)
    ).first()
    median = lit(median).cast("double")
    filled = coalesce("amount", median)
    summary = amounts.agg(
        count(filled).alias("filled"),
        percentile_approx(filled, list(map(float, AMOUNT_QUANTILES)), accuracy).alias(
            "bounds"
        ),
    )
    return summary.select(
        stack(
            lit(3),
            *(lit("median"), lit(non_null_count).cast("bigint"), median),
            *(lit("lower"), col("filled"), col("bounds")[0]),
            *(lit("upper"), col("filled"), col("bounds")[1]),
        ).alias("statistic", "num_values", "amount")
    )
