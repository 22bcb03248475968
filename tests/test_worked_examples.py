"""Test reports against hand-calculated results for a small synthetic dataset as of 2025-07-01."""

from datetime import date
from decimal import Decimal

import pytest

from lapsewatch.operators.requests import compute_feature_drift
from lapsewatch.operators.screening import screen_features
from lapsewatch.queries import evaluation, maintenance, preparation, sheets, trends
from tests.odd_tables import write_edge_case_tables
from tests.support import table, values


def make_sale_row(
    row_id: int, store: str, order_date: str, customer_id: str, category: str
) -> tuple:
    return (
        row_id,
        None,
        store,
        None,
        order_date,
        customer_id,
        None,
        category,
        1,
        None,
        "1.00",
    )


ROWS = {
    "customers": [
        (1, 30, "F", "Oslo", "2025-01-31", "Free", 0),
        (2, None, "M", "Oslo", "2025-02-01", "Plus", 0),
        (3, 50, "F", None, "2025-01-01", "Free", 0),
        (4, 60, "F", "Bern", None, "Free", 0),
    ],
    # On the as-of date, recency is exactly 60 days for customer 1 and 61 days for customer 2.
    "purchases": [
        (1, 1, "2025-01-10", "10.00", "tea"),
        (2, 1, "2025-05-02", "10.00", "tea"),
        (3, 2, "2025-05-01", "10.00", "tea"),
        *((4 + n, 3, f"2025-05-{20 + n}", "10.00", "milk") for n in range(6)),
    ],
    # The first two tickets precede the next purchase by 60 and 61 days; the last is too recent.
    "support_logs": [
        (1, 1, "2025-03-03", "Billing", "Resolved", 5),
        (2, 1, "2025-03-02", "Billing", "Resolved", None),
        (3, 2, "2025-05-01", None, "Pending", None),
        (4, 9, "2025-05-01 00:00:01", "Billing", "Resolved", 1),
    ],
    "customer_feed": [(1, None, None), (2, None, 7)],
    "purchase_feed": [
        (1, "2025-07-01", 9, 7),
        (2, "2025-07-01", 20, 8),
        (3, "2025-07-01", 20, None),
        (4, "2025-07-01", None, 1),
        (5, "2025-07-01", 21, 1),
        (5, "2025-07-01", 21, 1),
    ],
    # The repurchase interval for tea is 16 days. Recency is 41 days for Bo and 40 days for Cy.
    "store_sheet": [
        make_sale_row(1, "A", "2024-10-28", "ann", "tea"),
        make_sale_row(2, "A", "2024-11-13", "ann", "tea"),
        make_sale_row(3, "A", "2024-11-29", "ann", "tea"),
        make_sale_row(4, "A", "2024-12-15", "ann", "tea"),
        make_sale_row(5, "A", "2024-12-31", "ann", "tea"),
        make_sale_row(6, "A", "2024-10-01", "bo", "tea"),
        make_sale_row(7, "A", "2024-10-17", "bo", "tea"),
        make_sale_row(8, "A", "2024-11-20", "bo", "sofa"),
        make_sale_row(9, "A", "2024-11-21", "cy", "tea"),
        *(
            make_sale_row(10 + n, "B", "2024-12-31", f"k{n:02d}", None)
            for n in range(11)
        ),
    ],
    "member_profiles": [
        (1, 30, "F", 0, 0.0, 0, 0),
        (2, 30, "F", 5, 50.0, 165, 0),
        (3, 30, "F", 4, 10.0, 165, 0),
        (4, 30, "F", 0, 0.0, 0, 20),
    ],
    "holdout_scores": [
        (n, "m", actual, score)
        for n, (actual, score) in enumerate(
            [
                (1, 1.0),
                (1, 0.7),
                (0, 0.7),
                (1, 0.6),
                (1, 0.4),
                (0, 0.39),
                (1, 0.1),
                (0, 0.0),
            ]
        )
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_edge_case_tables(tmp_path_factory.mktemp("worked"), ROWS)
    return lambda query: query(spark, data_dir)


def approx_rows(*rows: tuple) -> list:
    return [pytest.approx(row) for row in rows]


def test_cohort_retention(run):
    january = [
        (date(2025, 1, 1), month_offset, 1, n, n)
        for month_offset, n in enumerate([1, 1, 0, 0, 1, 1])
    ]
    may = [(date(2025, 5, 1), 0, 2, 2, 1.0), (date(2025, 5, 1), 1, 2, 1, 0.5)]
    assert values(run(trends.cohort_retention)) == january + may


def test_category_repurchase_curves(run):
    assert values(run(trends.category_rebuy_curves)) == approx_rows(
        ("milk", 1, 5, 0, 6, 1 / 6),
        ("milk", 37, 0, 1, 1, 1 / 6),
        ("tea", 60, 0, 1, 3, 1.0),
        ("tea", 61, 0, 1, 2, 1.0),
        ("tea", 112, 1, 0, 1, 0.0),
    )


def test_monthly_churn_flow(run):
    assert values(run(trends.monthly_churn_flow))[-7:] == [
        (date(2024, 12, 1), 0, 0, 0, 0, 0, None),
        (date(2025, 1, 1), 0, 1, 0, 0, 1, None),
        (date(2025, 2, 1), 1, 0, 0, 0, 1, 0.0),
        (date(2025, 3, 1), 1, 0, 1, 0, 0, 1.0),
        (date(2025, 4, 1), 0, 0, 0, 0, 0, None),
        (date(2025, 5, 1), 0, 2, 0, 1, 3, None),
        (date(2025, 6, 1), 3, 0, 1, 0, 2, 1 / 3),
    ]


def test_churn_by_support_issue(run):
    assert values(run(trends.churn_by_support_issue)) == [
        ("Billing", "Resolved", 2, 1, 1, 0.5, 60.5),
        ("Unknown", "Pending", 1, 1, 1, 1.0, None),
    ]


def test_churn_by_segment(run):
    assert values(run(trends.churn_by_segment)) == approx_rows(
        ("all", "all", 4, 2, 0.5, 90, 10),
        ("city", "Bern", 1, 1, 1, 0, 0),
        ("city", "Oslo", 2, 1, 0.5, 30, 10),
        ("city", "Unknown", 1, 0, 0, 60, 0),
        ("gender", "F", 3, 1, 1 / 3, 80, 0),
        ("gender", "M", 1, 1, 1, 10, 10),
        ("signup_month", "2025-01", 2, 0, 0, 80, 0),
        ("signup_month", "2025-02", 1, 1, 1, 10, 10),
        ("signup_month", "Unknown", 1, 1, 1, 0, 0),
        ("subscription_plan", "Free", 3, 1, 1 / 3, 80, 0),
        ("subscription_plan", "Plus", 1, 1, 1, 10, 10),
    )


def test_label_rule_comparison(run):
    assert values(run(trends.label_rule_comparison)) == [
        ("milk", 30, 1, 0, 0, 1, 0),
        ("tea", 60, 2, 1, 0, 0, 1),
    ]


def test_last_vs_dominant_category(run):
    assert values(run(sheets.last_vs_dominant_category))[:4] == [
        ("ann", 0, "tea", "tea", 0, 0),
        ("bo", 41, "sofa", "tea", 0, 1),
        ("cy", 40, "tea", "tea", 0, 0),
        ("k00", 0, None, None, 0, 0),
    ]


def test_churn_by_category_breaks_ties_by_name(run):
    ranked = values(run(sheets.churn_by_category))
    assert ranked == [("sofa", 60, 1, 0, 0, 1), ("tea", 40, 2, 0, 0, 2)]


def test_threshold_multiplier_sweep(run):
    sweep_df = run(sheets.threshold_multiplier_sweep)
    no_purchase_gaps_df = sweep_df.filter("category = 'sofa'").drop("multiplier")
    assert set(values(no_purchase_gaps_df)) == {("sofa", 60, 1, 0, 0)}
    assert values(sweep_df.filter("category = 'tea'").drop("category")) == [
        (Decimal("1.5"), 30, 2, 1, 0.5),
        (Decimal("2.0"), 32, 2, 1, 0.5),
        (Decimal("2.5"), 40, 2, 0, 0.0),
        (Decimal("3.0"), 48, 2, 0, 0.0),
        (Decimal("4.0"), 64, 2, 0, 0.0),
    ]


def test_top_risk_per_store(run):
    assert values(run(sheets.top_risk_per_store)) == [
        ("A", 1, "bo", 41, 100.0),
        ("A", 2, "cy", 40, 97.56),
        ("A", 3, "ann", 0, 0.0),
        *(("B", n + 1, f"k{n:02d}", 0, 0.0) for n in range(10)),
    ]


def test_key_violations(run):
    assert values(run(maintenance.key_violations)) == [
        ("customer_feed", 1, "null_key", None),
        ("purchase_feed", 1, "stored_key", 9),
        ("purchase_feed", 2, "orphan", 8),
        ("purchase_feed", 2, "repeated_key", 20),
        ("purchase_feed", 3, "repeated_key", 20),
        ("purchase_feed", 4, "null_key", None),
        ("support_logs", 4, "orphan", 9),
    ]


def test_member_churn_labels(run):
    assert values(run(preparation.member_churn_labels)) == approx_rows(
        (1, 0, 0, 0), (2, 0.65, 0, 10), (3, 0.652, 1, 2.5), (4, 1, 1, 0)
    )


def test_roc_curve(run):
    assert values(run(evaluation.roc_curve).drop("model_name")) == approx_rows(
        (0, None, 0, 0, 0, 0),
        (1, 1.0, 1, 0, 0.2, 0),
        (2, 0.7, 2, 1, 0.4, 1 / 3),
        (3, 0.6, 3, 1, 0.6, 1 / 3),
        (4, 0.4, 4, 1, 0.8, 1 / 3),
        (5, 0.39, 4, 2, 0.8, 2 / 3),
        (6, 0.1, 5, 2, 1, 2 / 3),
        (7, 0.0, 5, 3, 1, 1),
    )


def test_recall_target_cutoffs(run):
    assert values(
        run(evaluation.recall_target_cutoffs).drop("model_name")
    ) == approx_rows(
        (80, 0.4, 5, 4, 0.8, 0.8), (90, 0.1, 7, 5, 1, 5 / 7), (95, 0.1, 7, 5, 1, 5 / 7)
    )


def test_score_decile_gains(run):
    assert values(
        run(evaluation.score_decile_gains).drop("model_name", "num_cases")
    ) == approx_rows(
        (1, 1, 1.0, 0.2, 1.6),
        (2, 1, 0.7, 0.4, 1.6),
        (3, 0, 0.7, 0.4, 0),
        (4, 1, 0.6, 0.6, 1.6),
        (6, 1, 0.4, 0.8, 1.6),
        (7, 0, 0.39, 0.8, 0),
        (8, 1, 0.1, 1, 1.6),
        (9, 0, 0.0, 1, 0),
    )


def test_risk_tier_outcomes(run):
    assert values(run(evaluation.risk_tier_outcomes).drop("model_name")) == approx_rows(
        ("HIGH", 3, 2, 2 / 3, 0.8, 0.4),
        ("LOW", 3, 1, 1 / 3, 0.49 / 3, 0.2),
        ("MEDIUM", 2, 2, 1, 0.5, 0.4),
    )


def test_score_calibration(run):
    assert values(run(evaluation.score_calibration).drop("model_name")) == approx_rows(
        (1, 1, 0.0, 0, 0),
        (2, 1, 0.1, 1, 0.81),
        (4, 1, 0.39, 0, 0.1521),
        (5, 1, 0.4, 1, 0.36),
        (7, 1, 0.6, 1, 0.16),
        (8, 2, 0.7, 0.5, 0.29),
        (10, 1, 1.0, 1, 0),
    )


def test_feature_drift(spark):
    training_df = table(spark, "a double, b double", [(1, 5), (5, 5)])
    requests_df = table(spark, "a double, b double", [(5, 5), (7, 9)])
    assert values(compute_feature_drift(training_df, requests_df, ["a", "b"])) == [
        ("a", 3, 2, 6, 1, 1.5, 0.5),
        ("b", 5, 0, 7, 2, 2, 0.5),
    ]


def test_feature_leakage_screening(spark):
    rows = [
        (1, -1, 1, 0.1, None, 0),
        (2, -2, 1, 0.1, None, 0),
        (2, -2, None, 0.1, None, 1),
    ]
    rows += [(3, -3, 4, 0.1, 7, 1)]
    feature_cols = ["rises", "falls", "gappy", "flat", "single"]
    features_df = table(
        spark,
        ", ".join(f"{name} double" for name in feature_cols) + ", label int",
        rows,
    )
    assert values(screen_features(features_df, feature_cols, "label")) == approx_rows(
        ("falls", 4, 0.125, "rises", -1),
        ("flat", 4, 0.5, None, None),
        ("gappy", 3, 1, "rises", 3**0.5 / 2),
        ("rises", 4, 0.875, "falls", -1),
        ("single", 1, None, None, None),
    )
