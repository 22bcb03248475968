import csv
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError

from lapsewatch.cli import main
from lapsewatch.models.forest import ForestSettings
from lapsewatch.models.self_trained import SHEET_FEATURES, score_customers
from lapsewatch.operators import roles
from lapsewatch.operators.profiles import get_value_type
from lapsewatch.queries import preparation, sheets
from lapsewatch.sources import sheets as sheet_files
from lapsewatch.sources.sheets import read_csv, write_csv
from lapsewatch.sources.tables import read_table
from tests.support import area_under_roc, nearest_distances, table, values


def read_report_rows(report_dir: Path) -> list[dict]:
    lines_per_file = [
        path.read_text().splitlines() for path in sorted(report_dir.glob("*.csv"))
    ]
    return [row for lines in lines_per_file for row in csv.DictReader(lines)]


def assert_sorted_by_rank(rows: list[dict]) -> None:
    sort_keys = [
        (-float(row["churn_probability_pct"]), row["customer_id"]) for row in rows
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [None, "", " ", " a ", "a\r\nb", "\r", "\n", "\0", "📦"]
    texts += ['"', '""', "\\", '\\"', "#", "a,b", "first"]
    df = table(
        spark, "first string, n bigint, `a.b c` string", [(t, 1, t) for t in texts]
    )
    write_csv(df, str(tmp_path), rows_per_file=3)
    assert values(read_csv(spark, str(tmp_path))) == values(df)


def test_infers_numeric_types_only_for_fully_numeric_columns(spark, tmp_path):
    csv_path = tmp_path / "export.csv"
    csv_path.write_bytes(
        b"n,money,tiny,code,mixed,day,none\r\n1,2.5,1e-7,007,1,2024-01-02,\r\n-20,3.25,2,8,x,,\r\n"
    )
    sheet_df = read_csv(spark, str(csv_path))
    value_types = [get_value_type(field).simpleString() for field in sheet_df.schema]
    assert value_types == ["bigint", "decimal(3,2)", "double", *["string"] * 4]
    assert values(sheet_df)[1] == (1, "2.5", "1e-7", "007", "1", "2024-01-02", None)


def test_numeric_strings_keep_formatting_and_parse_as_amounts(spark, tmp_path):
    lines = [
        "a,b,cust_no,c,d",
        "2024-01-02,5,12.1,1.50,-0",
        "2024-01-03,2.25,12.10,2.00,1",
    ]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    sheet_df = read_csv(spark, str(tmp_path))
    assert values(sheet_df)[0] == ("2024-01-02", "5", "12.1", Decimal("1.50"), "-0")
    sales_df = roles.extract_valid_sales(sheet_df)
    assert values(sales_df, "customer_id", "sales") == [
        ("12.1", 5),
        ("12.10", Decimal("2.25")),
    ]


def test_accepts_blank_and_duplicate_headers(spark, tmp_path):
    (tmp_path / "export.csv").write_text(",Note,note\n0,a,b\n")
    assert values(read_csv(spark, str(tmp_path))) == [(0, "a", "b")]


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "may.csv").write_text("who,paid\nann,1\n")
    (tmp_path / "june.csv").write_text("paid,who\n2,bo\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(spark, str(tmp_path))


def test_keyword_order_takes_precedence_over_column_order():
    headers = [
        "Ship Date",
        "Amount",
        "ORDER_date",
        "Net Sales",
        "Gross Sales",
        "Cust. No",
    ]
    assert roles.match_headers(headers) == {
        "customer_id": (6, "custno"),
        "order_date": (3, "orderdate"),
        "sales": (4, "sales"),
    }


@pytest.mark.parametrize(
    ("margin", "found"), [(0, set()), (1, set(roles.REQUIRED_ROLES))]
)
def test_content_match_thresholds_are_exclusive(margin, found):
    base_profile = {
        "total_rows": 100,
        "date_rows": None,
        "non_negative_rows": None,
        "distinct_values": 1,
    }
    profiles = [
        {**base_profile, "column_position": 1, "date_rows": 70 + margin},
        {**base_profile, "column_position": 2, "non_negative_rows": 90 + margin},
        {**base_profile, "column_position": 3, "distinct_values": 95 - margin},
    ]
    assert set(roles.match_content(profiles, roles.REQUIRED_ROLES)) == found


def test_column_matching_two_required_roles_raises_unless_overridden(spark):
    schema = "`Customer.ID` int, `Sales Date` date, Amount double"
    sheet_df = table(
        spark, schema, [(7, "2024-01-02", 1.5), (8, "2024-01-02", float("nan"))]
    )
    with pytest.raises(
        roles.UnusableSheet, match=r"\['sales'\].*'Sales Date', 'Amount'"
    ):
        roles.detect_roles(sheet_df)
    sales_df = roles.extract_valid_sales(
        sheet_df, roles.detect_roles(sheet_df, {"sales": "Amount"})
    )
    assert values(sales_df) == [
        (7, "7", None, datetime(2024, 1, 2), Decimal("1.5"), None)
    ]


def test_roles_by_header_reports_counts_for_matched_columns(spark, odd_data):
    report = {
        row[:2]: row[2:] for row in values(sheets.roles_by_header(spark, odd_data))
    }
    assert len(report) == 20
    assert report["store_sheet", "customer_id"] == ("cust_no", "custno", 20)
    assert report["member_profiles", "sales"] == ("total_orders", "total", 5)
    assert report["till_sheet", "order_date"] == (None, None, None)


def test_scoring_method_depends_on_minority_class_size(spark):
    rows = [
        (
            f"{num_churned} churned",
            f"c{n}",
            10 * n,
            20 - n,
            "50.00",
            "5.00",
            int(n >= 20 - num_churned),
        )
        for num_churned in (0, 5, 6, 20)
        for n in range(20)
    ]
    schema = (
        "shop string, customer_id string, recency int, frequency bigint, monetary decimal(22,2), "
        "avg_ticket_size decimal(22,2), is_churned int"
    )
    customers_df = table(spark, schema, rows)
    scored = score_customers(
        customers_df, ["shop"], ForestSettings(trees=24)
    ).toPandas()
    assert dict(zip(scored.shop, scored.scoring_method)) == {
        "0 churned": "recency",
        "5 churned": "forest",
        "6 churned": "smote_forest",
        "20 churned": "recency",
    }
    for method, group in scored.groupby("scoring_method"):
        if method == "recency":
            assert list(group.churn_probability_pct) == list(
                (group.recency / 1.9).round(2)
            )
        else:
            assert area_under_roc(group.is_churned, group.churn_probability_pct) == 1


def test_cli_writes_ranked_report_next_to_input(spark, small_data, tmp_path, caplog):
    write_csv(read_table(spark, small_data, "store_sheet"), str(tmp_path / "shop"))
    assert main(["report-sheet", str(tmp_path / "shop")]) == 0
    rows = read_report_rows(tmp_path / "shop_churn_predictions")
    assert_sorted_by_rank(rows)
    assert f" 1. {rows[0]['customer_id']}" in caplog.text
    assert (
        "threshold_days"
        in read_report_rows(tmp_path / "shop_churn_predictions_by_category")[0]
    )


def test_cli_reports_missing_required_role(spark, odd_data, capsys):
    assert main(["report-sheet", f"{odd_data}/member_profiles.parquet"]) == 1
    assert "['order_date']" in capsys.readouterr().err


def test_sheet_reports_preserve_labels_and_rank_churners_high(spark, medium_data):
    report_df = sheets.sheet_risk_report(spark, medium_data)
    labelled_df = sheets.category_aware_churn(spark, medium_data)
    assert values(report_df, *labelled_df.columns) == values(labelled_df)
    for scored_df in (report_df, sheets.till_risk_report(spark, medium_data)):
        assert (
            area_under_roc(
                *zip(*values(scored_df, "is_churned", "churn_probability_pct"))
            )
            > 0.95
        )


def test_smote_interpolates_sheet_customers_between_exact_neighbours(spark, small_data):
    customers = (
        sheets.category_aware_churn(spark, small_data)
        .toPandas()
        .set_index("customer_id")
    )
    points = customers[list(SHEET_FEATURES)].astype(float).sort_index()
    minority = (points / points.std(ddof=0))[customers.is_churned.sort_index() == 1]
    pairs = values(preparation.minority_neighbours(spark, small_data))
    expected = nearest_distances(minority.to_numpy(), 5).ravel()
    np.testing.assert_allclose(
        [distance for *_, distance in pairs], expected, atol=1e-9
    )

    samples = preparation.smote_oversample(spark, small_data).toPandas()
    assert len(samples) == len(points) - 2 * len(minority)
    assert set(zip(samples.base_id, samples.neighbour_id)) <= {
        (a, b) for a, _, b, _ in pairs
    }
    base = points.loc[samples.base_id].to_numpy()
    neighbour = points.loc[samples.neighbour_id].to_numpy()
    np.testing.assert_allclose(
        samples[points.columns], base + samples[["mix"]].to_numpy() * (neighbour - base)
    )


def test_type_inference_scans_only_candidate_numeric_columns(spark, tmp_path):
    lines = ["key,note,late_text,late_number", *(f"{n},x{n},{n}," for n in range(500))]
    (tmp_path / "sales.csv").write_text("\n".join([*lines, "500,7,none,1.25"]))
    with patch.object(
        sheet_files, "_number_shape", wraps=sheet_files._number_shape
    ) as scan_spy:
        sheet_df = read_csv(spark, str(tmp_path / "sales.csv"))
    assert scan_spy.call_count == 3
    assert [dtype for _, dtype in sheet_df.dtypes] == [
        "bigint",
        "string",
        "string",
        "decimal(3,2)",
    ]
    assert values(sheet_df.where("key = 500")) == [(500, "7", "none", Decimal("1.25"))]
