from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from lapsewatch.functions import dates, numbers, risk
from lapsewatch.functions.columns import safe_folder_name
from tests.support import table, values


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function and maps each input to its result.

    Each input is a single value or a tuple matching the space-separated Spark SQL types.
    """

    def evaluate(column_fn, dtypes, inputs):
        schema = ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(dtypes.split()))
        rows = [args if isinstance(args, tuple) else (args,) for args in inputs]
        df = table(spark, schema, rows)
        results = df.select(column_fn(*map(col, df.columns))).collect()
        return {args: result for args, (result,) in zip(inputs, results)}

    return evaluate


def test_elapsed_days_floors_to_24_hour_periods(apply):
    cases = {
        ("2024-01-01 23:00:00", "2024-01-02 01:00:00"): 0,
        ("2024-01-02 01:00:00", "2024-01-01 23:00:00"): -1,
        ("2024-01-02 00:00:00", "2024-01-01 00:00:00"): -1,
        ("2024-01-01 00:00:00.000001", "2024-01-01 00:00:00"): -1,
        ("2024-01-31 00:00:00", "2024-03-31 00:00:00"): 60,
        (None, "2024-03-31 00:00:00"): None,
    }
    assert apply(dates.elapsed_days, "timestamp_ntz timestamp_ntz", cases) == cases


def test_parse_sheet_date_accepts_iso_and_day_first_formats(apply):
    invalid_dates = [
        *(
            "31/02/2024",
            "29.2.2023",
            "1/13/2024",
            "0/1/2024",
            "1001",
            "",
            None,
            "1/2-2024",
        ),
        *("2024-1-2", "1/2/24", "2024/01/02", "2024-01-02T10:00", "2024-01-02  10:00"),
        *("2024-01-02 24:00", "2024-01-02 10:60", "1.2.2024 23:59:60", "1.2.2024 9:30"),
        *("2024-01-02\n", "\t2024-01-02", "0000-01-02", "٢٠٢٤-01-02"),
    ]
    cases = {
        "02/01/2024": datetime(2024, 1, 2),
        "2024-01-13": datetime(2024, 1, 13),
        " 29.2.2024 09:30 ": datetime(2024, 2, 29, 9, 30),
        "1-12-2024 23:59:59": datetime(2024, 12, 1, 23, 59, 59),
        **dict.fromkeys(invalid_dates),
    }
    assert apply(dates.parse_sheet_date, "string", cases) == cases


def test_feed_date_parsers_accept_only_iso_format(apply):
    time_cases = {
        " 2025-07-01 ": datetime(2025, 7, 1),
        "2025-07-01 10:20:30": datetime(2025, 7, 1, 10, 20, 30),
        **dict.fromkeys(
            ["2025-07-01 10:20", "01/07/2025", "2025-06-31", "2025-07-01 24:00:00"]
        ),
    }
    assert apply(dates.parse_feed_time, "string", time_cases) == time_cases
    date_cases = {**dict.fromkeys(time_cases), " 2025-07-01 ": date(2025, 7, 1)}
    assert apply(dates.parse_feed_date, "string", date_cases) == date_cases


def test_average_ticket_rounds_half_to_even(apply):
    cases = {
        ("0.05", 2): Decimal("0.02"),
        ("0.07", 2): Decimal("0.04"),
        ("-0.05", 2): Decimal("-0.02"),
        ("2.03", 2): Decimal("1.02"),
        ("25000000000.01", 10**12): Decimal("0.03"),
        ("9.00", 0): Decimal(0),
    }
    assert apply(numbers.average_ticket, "decimal(22,2) bigint", cases) == cases


def test_risk_tier_uses_rounded_percentage(apply):
    cases = {
        0.3999: "LOW",
        0.4: "MEDIUM",
        0.6999: "MEDIUM",
        0.69996: "HIGH",
        None: None,
    }
    assert (
        apply(lambda score: risk.risk_tier(risk.percent(score)), "double", cases)
        == cases
    )
    tie_cases = {0.00125: 0.12, 0.00135: 0.14, 0.69995: 70.0}
    assert apply(risk.percent, "double", tie_cases) == tie_cases


def test_risk_status_uses_unrounded_probability(apply):
    cases = {
        0.5: "Low Risk",
        0.50004: "High Risk - Trigger Retention Offer",
        None: None,
    }
    assert apply(risk.status, "double", cases) == cases


def test_recency_percent_handles_zero_max_recency(apply):
    cases = {(0, 0): 0.0, (20, 50): 40.0, (50, 50): 100.0, (1, 800): 0.12}
    assert apply(risk.recency_percent, "int int", cases) == cases


def test_folder_names_are_safe_and_distinct(spark):
    df = table(
        spark,
        "text string",
        [(t,) for t in ("WEB", "web", "", "a/b", "a b", "é" * 999)],
    )
    names = [name for (name,) in values(df.select(safe_folder_name(col("text"))))]
    assert "WEB" in names and len({name.lower() for name in names}) == 6
    assert all(name.isascii() and "/" not in name and len(name) < 80 for name in names)
