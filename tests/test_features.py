"""Check features, thresholds, encodings and splits against hand-computed values."""

import math
from datetime import datetime, timedelta
from fractions import Fraction
from statistics import mean

import pytest
from pyspark.sql import functions as F

from lapsewatch.models import encoding
from lapsewatch.models.encoding import CityEncoding, InputEncoder, FeatureSpec
from lapsewatch.operators import categories, features, sampling
from lapsewatch.sources.files import MissingArtifact
from lapsewatch.sources.tables import SCHEMAS, Warehouse
from tests.support import table, values

AS_OF = datetime(2024, 3, 31)
OUTPUT_COLUMNS = ("customer_id", *features.NUMERIC_FEATURES[2:], "is_churned")


@pytest.fixture
def warehouse(spark):
    purchases = [
        (1, 1, "2024-03-01", "100"),
        (2, 1, "2024-03-21", "300"),
        (3, 2, "2024-01-31", "200"),
    ]
    tickets = [
        (1, 1, None, "Late", "Resolved", 5),
        (2, 1, None, "Late", "Resolved", 5),
        (3, 1, None, "Late", "Pending"),
    ]
    rows = ([(1,), (2,), (3,)], purchases, tickets)
    return Warehouse(
        *(table(spark, SCHEMAS[name], r) for name, r in zip(Warehouse._fields, rows))
    )


def test_customer_features_avoid_join_fan_out(warehouse):
    assert values(features.customer_features(warehouse, AS_OF), *OUTPUT_COLUMNS) == [
        (1, 10, 2, 400, 200, 3, 5, 1 / 3, 0),
        (2, 60, 1, 200, 200, 0, 3, 0, 0),
        (3, 9999, 0, 0, 0, 0, 3, 0, 1),
    ]
    stricter_df = features.customer_features(warehouse, AS_OF, churn_days=59)
    assert values(stricter_df, "customer_id", "is_churned") == [(1, 0), (2, 1), (3, 1)]


def test_thresholds_are_clamped_and_rounded_half_to_even(spark):
    rows = [
        (f"{gaps} of {days}", "ann", AS_OF + timedelta(days=days * n))
        for gaps, days in [(5, 13), (5, 15), (5, 0), (5, 200), (4, 20), (0, 1)]
        for n in range(gaps + 1)
    ]
    sales_df = table(
        spark, "category string, customer_id string, order_date timestamp_ntz", rows
    )
    ranked_df = categories.rank_category_thresholds(
        categories.compute_category_gap_stats(sales_df)
    )
    assert values(ranked_df, "list_position", "category", "threshold_days") == [
        (1, "5 of 0", 30),
        (2, "5 of 13", 32),
        (3, "5 of 15", 38),
        (4, "0 of 1", 60),
        (5, "4 of 20", 60),
        (6, "5 of 200", 365),
    ]


def test_city_encoding_smooths_small_cities_towards_prior(spark):
    counts = {"mid": (20, 10), "tiny": (2, 2), "calm": (26, 0)}
    rows = [
        (city, int(n < churned))
        for city, (size, churned) in counts.items()
        for n in range(size)
    ]
    encoder = CityEncoding.fit(table(spark, "city string, is_churned int", rows))
    encoded_df = encoder.apply(
        table(spark, "city string", [(city,) for city in (*counts, "Mid")])
    )
    expected = {"mid": 0.375, "tiny": 0.250093, "calm": 0.011856, "Mid": 0.25}
    assert dict(values(encoded_df)) == pytest.approx(expected, abs=1e-6)


def test_out_of_fold_city_encoding_excludes_own_fold(spark, as_if_large):
    schema = "id int, city string, fold int, is_churned int"
    rows = [(n, "big" if n % 7 else "", n % 5, int(n % 3 == 0)) for n in range(40)]
    rows.append((40, "alone", 2, 1))

    def compute_expected(city, fold):
        out_of_fold = [
            (row_city, label)
            for _, row_city, row_fold, label in rows
            if row_fold != fold
        ]
        prior = mean(label for _, label in out_of_fold)
        city_labels = [label for row_city, label in out_of_fold if row_city == city]
        weight = 1 / (1 + math.exp(-(len(city_labels) - 20) / 2))
        return (
            weight * mean(city_labels) + (1 - weight) * prior if city_labels else prior
        )

    encoded_df = encoding.encode_city_out_of_fold(table(spark, schema, rows))
    expected = {key: compute_expected(city, fold) for key, city, fold, _ in rows}
    assert dict(values(encoded_df, "id", "city_code")) == pytest.approx(expected)
    single_row_df = encoding.encode_city_out_of_fold(table(spark, schema, rows[:1]))
    assert values(single_row_df, "city_code") == [(None,)]


def test_loaded_encoder_applies_training_statistics_to_single_row(spark, tmp_path):
    schema = "spread double, flat double, unknown double, gender string"
    rows = [
        (1.0, 0.1, None, "Other"),
        (None, 0.1, None, "Female"),
        (3.0, 0.1, None, "Male"),
    ]
    spec = FeatureSpec(("spread", "flat", "unknown"), ("gender",))
    InputEncoder.fit(table(spark, schema, rows), spec).save(spark, str(tmp_path))
    encoder = InputEncoder.load(spark, str(tmp_path))
    assert encoder.names == ["spread", "flat", "unknown", "gender_Male", "gender_Other"]
    ((encoded,),) = values(
        encoder.encode(table(spark, schema, [(1.0, 2.1, 7.0, "Male")]))
    )
    assert encoded == pytest.approx([-1.224745, 2, 0, 1, 0])
    with pytest.raises(MissingArtifact):
        InputEncoder.load(spark, str(tmp_path / "elsewhere"))


def test_fit_levels_rejects_high_cardinality_column(spark, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_LEVELS", 5)
    with pytest.raises(ValueError, match="more than 5 levels"):
        encoding.fit_levels(spark.range(6).selectExpr("string(id) as plan"), ["plan"])


@pytest.fixture
def labelled(spark):
    return spark.range(5011).selectExpr(
        "id as customer_id", "int(id % 5 = 0) as is_churned"
    )


def test_stratified_split_is_exact_and_independent_of_partitioning(labelled):
    split_df = sampling.stratified_split(labelled)
    test_df = split_df.filter("subset = 'test'")
    assert values(test_df.groupBy("is_churned").count()) == [(0, 802), (1, 201)]
    assert 430 < test_df.filter("customer_id < 2505").count() < 570
    assert values(sampling.stratified_split(labelled.repartition(3))) == values(
        split_df
    )
    assert values(sampling.stratified_split(labelled, seed=7)) != values(split_df)
    larger_split_df = sampling.stratified_split(labelled, test_share=Fraction(3, 10))
    assert larger_split_df.filter("subset = 'test'").count() == 1202 + 301


def test_stratified_folds_are_balanced_and_shuffled(labelled):
    folds_df = sampling.assign_stratified_folds(labelled)
    sizes = folds_df.groupBy("is_churned", "fold").count().groupBy("is_churned")
    assert values(sizes.agg(F.min("count"), F.max("count"))) == [
        (0, 801, 802),
        (1, 200, 201),
    ]
    fold_ids = [
        fold
        for _, fold in values(folds_df.filter("is_churned = 0"), "customer_id", "fold")
    ]
    assert (
        0.17
        < sum(a == b for a, b in zip(fold_ids, fold_ids[1:])) / len(fold_ids)
        < 0.23
    )


def test_class_weights_balance_classes(labelled):
    weighted_df = sampling.with_class_weights(
        labelled.filter("customer_id < 10"), "is_churned"
    )
    assert set(values(weighted_df, "is_churned", "weight")) == {(0, 0.625), (1, 2.5)}
