"""Check distributed ordering, quantiles and salted joins against plain windows, sorts and joins."""

from decimal import Decimal
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, last

from lapsewatch.operators import ordering, skew
from lapsewatch.operators.cleaning import AmountBounds
from lapsewatch.operators.quantiles import QuantileIndex
from tests.support import table, values


@pytest.fixture
def lopsided(spark):
    """Skewed data: one key has over half the rows, and ``rare`` is null for consecutive blocks."""
    return spark.range(600).selectExpr(
        "id",
        "if(id % 2 = 0, 0, id % 7) as shop",
        "pmod(hash(id), 5) as size",
        "if(id % 290 < 2, id, null) as rare",
    )


@pytest.mark.parametrize("by", [[], ["shop"]])
def test_running_totals_match_window_function(lopsided, as_if_large, by):
    order_by = [desc("size"), "id"]
    window = Window.partitionBy(*by)
    totals_df = ordering.add_running_totals(
        lopsided, order_by, {"run": col("size")}, by
    )
    expected_df = lopsided.select(
        "id", F.sum("size").over(window.orderBy(*order_by)), F.sum("size").over(window)
    )
    assert values(totals_df, "id", "run", "total_run") == values(expected_df)


@pytest.mark.parametrize("value", ["id", "rare"])
@pytest.mark.parametrize(
    "hot_above", [3, 100, 1000], ids=["all hot", "one hot", "none hot"]
)
def test_forward_fill_matches_window_function(lopsided, as_if_large, value, hot_above):
    with patch.object(skew, "ROWS_PER_LANE", hot_above):
        filled_df = ordering.forward_fill(
            lopsided, [desc("id")], col(value), "seen", ["shop"]
        )
    preceding_window = (
        Window.partitionBy("shop").orderBy(desc("id")).rowsBetween(-1000, -1)
    )
    expected_df = lopsided.select(
        "id", last(value, ignorenulls=True).over(preceding_window)
    )
    assert values(filled_df, "id", "seen") == values(expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, lopsided, as_if_large, how):
    facts_df = lopsided.selectExpr("id", "nullif(shop, 3) as shop")
    shops_df = table(
        spark, "shop bigint, name string", [(0, "a"), (0, "b"), (1, "c"), (None, "d")]
    )
    joined_df = skew.skew_join(facts_df, shops_df, ["shop"], how)
    assert values(joined_df) == values(facts_df.join(shops_df, "shop", how))


def test_only_hot_keys_are_salted_and_replicated(spark):
    facts_df = spark.range(3_000_000).selectExpr(
        "id", "if(id % 3 = 0, null, id % 1000) as shop"
    )
    salter = skew.KeySalter.measure(facts_df, ["shop"])
    bucket_sizes_df = salter.deal(facts_df).groupBy("shop", *salter.columns).count()
    (max_bucket_size,) = bucket_sizes_df.agg(F.max("count")).first()
    assert max_bucket_size < 1.3 * skew.ROWS_PER_LANE
    assert salter.copy(spark.range(1000).toDF("shop")).count() == 1000


def test_medians_are_exact_for_extreme_distributions(spark):
    rng = np.random.default_rng(0)
    columns = {
        "crowded": 1 + rng.integers(0, 999, 2000) * 2.0**-52,
        "vast": rng.normal(size=2000) * 10.0 ** rng.integers(-200, 200, 2000),
        "constant": np.full(2000, -3.0),
        "holes": np.where(np.arange(2000) % 3, rng.normal(size=2000), np.nan),
        "unknown": np.full(2000, np.inf),
    }
    schema = ", ".join(f"{name} double" for name in columns)
    df = table(spark, schema, np.column_stack(list(columns.values())).tolist())
    expected = {
        name: np.nanmedian(column)
        for name, column in columns.items()
        if name != "unknown"
    }
    assert QuantileIndex(df, list(columns)).medians() == expected


@given(
    st.lists(
        st.tuples(st.none() | st.integers(-500, 10**6), st.integers(1, 300)),
        max_size=12,
    )
)
@example([(100, 1), (200, 1), (None, 1), (300, 1), (1000, 1)])
@example([(100, 1), (201, 1), (None, 99)])
@settings(deadline=None, max_examples=20, database=None, derandomize=True)
def test_amount_bounds_match_quantiles_after_median_imputation(spark, amount_counts):
    rows = [
        (cents if cents is None else Decimal(cents) / 100, n)
        for cents, n in amount_counts
    ]
    bounds = AmountBounds.fit(
        table(spark, "amount decimal(10,2), n bigint", rows), weight="n"
    )
    amounts = np.array([amount for amount, n in rows for _ in range(n)], float)
    if np.isnan(amounts).all():
        assert bounds == AmountBounds()
    else:
        median = np.nanmedian(amounts)
        expected = [
            median,
            *np.quantile(np.nan_to_num(amounts, nan=median), [0.01, 0.99]),
        ]
        actual = [float(bounds.median), float(bounds.lower), float(bounds.upper)]
        assert actual == pytest.approx(expected, abs=1e-7)


def test_salt_grid_is_sized_by_join_output_rows(spark):
    sizes_df = table(
        spark, "key int, a bigint, b bigint", [(1, 150_000, 1000), (2, 400, 500)]
    )
    left_salter, right_salter = skew.KeySalter.grid(sizes_df, ["key"], "a", "b")
    cell_counts = dict(
        values(right_salter.copy(left_salter.copy(sizes_df)).groupBy("key").count())
    )
    assert 750 <= cell_counts[1] <= 1500 and cell_counts[2] == 1
