"""Small synthetic versions of all input tables, with rows covering each rule's boundary cases."""

import json
from pathlib import Path

import pyarrow.parquet as pq

from lapsewatch.sources.tables import SCHEMAS
from tests.support import create_arrow_table

NAN = float("nan")

ALL_SCHEMAS = {
    **SCHEMAS,
    "store_sheet": (
        "row_id bigint, order_ref string, store_code string, ship_date string, order_date string, "
        "cust_no string, client_name string, product_category string, quantity int, "
        "discount_amount decimal(12,2), net_sales decimal(12,2), remarks string"
    ),
    "till_sheet": (
        "field_1 string, field_2 string, field_3 string, field_4 double, field_5 string, "
        "field_6 decimal(12,2), field_7 bigint, field_8 int"
    ),
}

VALID_REQUEST = {
    "age": 30,
    "tenure_days": 400,
    "recency": 5,
    "frequency": 4,
    "monetary": 100.5,
    "avg_ticket_size": 25.1,
}
VALID_MEMBER_REQUEST = {
    "age": 30,
    "total_orders": 3,
    "total_spend": 90.0,
    "days_since_last_purchase": 100,
    "support_tickets_opened": 8,
    "avg_ticket_size": 30.0,
    "gender_M": 1,
    "membership_tier_Gold": 1,
    "membership_tier_Silver": 0,
}


def make_request_payload(**overrides) -> str:
    return json.dumps({**VALID_REQUEST, **overrides})


def _make_sale_row(
    row_id, store, date, customer, category, amount="10.00", name=None, remarks=None
):
    order_fields = row_id, f"R{row_id}", store, None, date
    return *order_fields, customer, name, category, 1, None, amount, remarks


ROWS = {
    "customers": [
        (1, 999, "Male", "Café", "2021-07-01", "Free", 0),
        (2, -1, "male", "Café", "2025-07-02", "", 1),
        (3,),
        (4, 16, "Female ", "", "2024-02-29", "Plus", None),
        (5, 85, "Female", "Café", "2023-01-31", "Plus", 0),
        (6, 40, "a.b`c", "Unknown", "2023-01-01", "Free", 0),
        (7, 41, "Male", "Café", "2023-01-01", "Free", 1),
    ],
    "purchases": [
        *(
            (n, 1, f"2025-03-{n:02d} 23:00:00", f"{n}.01", "Food", "Card")
            for n in range(1, 10)
        ),
        (10, 1, "2025-03-10 01:00:00", "-5.00", "Food", None),
        (11, 1, "2025-07-01 01:00:00", "99999999.99", "Toys", ""),
        (12, 1, "2025-07-01 01:00:00", None, None, "Cash"),
        (13, 2, "2025-05-01 00:00:00", "0.01", "Food"),
        (14, 2, "2025-03-01 00:00:00", "0.04", "food"),
        (15, 4, "2025-05-01 00:00:00.000001", "0.00", ""),
        (16, 4, "2025-03-01 00:00:00.000002", None, ""),
        (17, 5, None, "7.00", "Food"),
        (18, None, "2025-01-01 00:00:00", "3.00", "Food"),
        (19, 99, "2024-08-01 00:00:00", "3.00", "Food"),
        (20, 6, "2023-06-30 12:00:00", "3.00", "Food"),
        (21, 6, "2024-08-01 00:00:00", None, "Food"),
        (22, 6, "2024-12-31 23:59:59", "3.00", "Food"),
        (23, 6, "2025-03-30 02:30:00", "3.00", "Food"),
    ],
    "support_logs": [
        (1, 1, "2025-03-09 23:00:00", "Late", "Pending", None),
        (2, 1, "2025-03-09 23:00:00", "Late", "Pending", 5),
        (3, 1, "2025-03-10 01:00:00", None, "pending", 5),
        (4, 1, None, "", "Escalated", 0),
        (5, 2, "2025-03-01 00:00:00", "Late", "Resolved", 2),
        (6, 3, "2025-05-01 00:00:00", "Late", None, 2),
        (7, 4, "2025-05-01 00:00:01", "Late", "Pending ", None),
        (8, None, "2024-01-01 00:00:00", "Late", "Pending", 10),
        (9, 98, "2024-01-01 00:00:00", "Unknown", "Pending", 1),
    ],
    "customer_feed": [
        (1, "2025-07-02 00:00:00", 1, 20, "Male", "Oak", " 2024-01-31 ", "Plus"),
        (1, "2025-07-02 00:00:00", 1, 20, "Male", "Oak", " 2024-01-31 ", "Plus"),
        (2, "2025-07-01 00:00:00", 1, 21),
        (3, None, 1, 22),
        (4, None, 4, None, None, None, "2025-02-30"),
        (5, "2025-07-03 00:00:00", 50, 30, None, None, "2024-01-01"),
        (6, "2025-07-03 00:00:00", 50, 31, None, None, "2024-01-01 00:00:00"),
        (7, "2025-07-03 00:00:00", None, 32),
        (7, "2025-07-03 00:00:00", None, 32),
    ],
    "purchase_feed": [
        (1, "2025-07-01 10:00:00", 100, 77, "2025-07-01 09:00:00", "1.00", "Rare"),
        (2, "2025-07-01 11:00:00", 100, 1, " 2025-07-01 ", "2.00", "Food"),
        (2, "2025-07-01 11:00:00", 100, 1, " 2025-07-01 ", "2.00", "Food"),
        (3, "2025-07-02 00:00:00", 100, 1, "2025-06-01", "3.00", "Gone"),
        (4, "2025-07-02 00:00:00", 101, 50, "2025-07-01 00:00:00", None, None),
        (5, "2025-07-02 00:00:00", 1, 1, "2025-07-01 00:00:01", "5.00", "Food"),
        (6, "2025-07-02 00:00:00", None, 77, "2025-07-01", "6.00", "Food"),
        (7, "2025-07-03 00:00:00", 102, None, "2025-07-01 24:00:00", "7.00", "Food"),
        (8, "2025-07-03 00:00:00", 102, 2, "2025-07-01", "8.00", "Food"),
        (9, "2025-07-03 00:00:00", 103, 2, "2025-01-01 10:00", "9.00", "Food"),
        (10, "2025-07-03 00:00:00", 104, 2, "2024-01-01", "9.50", ""),
    ],
    "store_sheet": [
        *(
            _make_sale_row(n, "WEB", f"{n}.{n}.2024", "COUNTER", "Food", name=f"N{n}")
            for n in range(2, 9)
        ),
        _make_sale_row(
            1, "WEB", "2024-02-02 23:00", "COUNTER", "Food", remarks='a,"b"\\\r\n\n#c '
        ),
        _make_sale_row(
            9, "WEB", "03/02/2024 01:00:00", "COUNTER", "Food", "-4.00", remarks=""
        ),
        _make_sale_row(10, "WEB", " 31-12-2024 ", "007", None, "0.01", " Ann ", "📦"),
        _make_sale_row(11, "WEB", "2024-12-31", "007", "Food", "0.04", "Ann"),
        _make_sale_row(12, "web", "2024-10-31", "", "", name=""),
        _make_sale_row(13, "S/1", "2024-11-01", "counter", "food"),
        _make_sale_row(14, None, "2024-01-01", "é", "Food"),
        _make_sale_row(15, "S/1", "31/02/2024", "x", "Food"),
        _make_sale_row(16, "S/1", "1001", "x", "Food"),
        _make_sale_row(17, "S/1", "1/2-2024", "x", "Food"),
        _make_sale_row(18, "S/1", "2024-01-01", None, "Food"),
        _make_sale_row(19, "S/1", "2024-01-01", "x", "Food", None),
        _make_sale_row(20, "S/1", "2024-03-31 02:30", "COUNTER", "Toys"),
        _make_sale_row(21, "S/1", "2024-03-31 02:30", "COUNTER", "Toys"),
    ],
    "till_sheet": [
        *(
            (f"T{n}", "Oak", None, -0.01, f"{n}/{n}/2024", f"{n}.00", 70 + n // 3, 1)
            for n in range(1, 13)
        ),
        ("T13", "", "2024-01-01", NAN, "junk", "-1.00", None, None),
        ("T14", None, None, -0.0, None, "2.00", 70, 1),
        ("T15", None, None, 0.0, "2024-01-01", "2.00", 70, 1),
    ],
    "member_profiles": [
        (1, 20, "F", 0, None, 0, 0, "Bronze"),
        (2, 30, "M", 5, 50.0, 140, 9, "Gold"),
        (3, 40, "m", 5, NAN, 40, 10, "gold "),
        (4, None, None, 4, 10.0, 40, 10, None),
        (5, 50, "F", None, 10.0, 500, 1, "Silver"),
        (6, 60, "M", 3, None, 10, None, "Silver"),
    ],
    "score_requests": [
        (1, "2025-07-01 10:00:00", make_request_payload()),
        (1, "2025-07-01 10:00:00", make_request_payload()),
        (2, "2025-07-01 10:59:59", make_request_payload(recency=900)),
        (
            3,
            "2025-07-01 11:00:00",
            make_request_payload(age="85", frequency=3.0, city="Café", gender="Male"),
        ),
        (4, None, make_request_payload(age=15, monetary=None, city=7)),
        (5, None, make_request_payload()[:-1]),
        (6, "2025-03-30 02:30:00", None),
        (
            7,
            "2025-07-01 11:30:00",
            make_request_payload(
                city="Nowhere", subscription_plan="Plus", monetary=1e9
            ),
        ),
    ],
    "member_requests": [
        (1, "2025-07-01 10:00:00", json.dumps(VALID_MEMBER_REQUEST)),
        (1, "2025-07-01 10:00:00", json.dumps(VALID_MEMBER_REQUEST)),
        (
            2,
            None,
            json.dumps(
                {**VALID_MEMBER_REQUEST, "age": -5, "support_tickets_opened": 0}
            ),
        ),
        (3, None, json.dumps({**VALID_MEMBER_REQUEST, "gender_M": 0.5, "age": None})),
        (4, None, "[]"),
    ],
    "holdout_scores": [
        *zip(range(5), "aaaaa", (1, 1, 0, 0, 1), (0.9, 0.6, 0.6, 0.2, 0.5)),
        *(
            (n, "A", 0, p)
            for n, p in enumerate((0.3999, 0.4, 0.6999, 0.69996, 0.0, 1.0))
        ),
        (1, "", 1, 0.1),
        (1, "unusable", 2, 0.5),
        (2, "unusable", 1, NAN),
        (3, "unusable", None, 0.5),
        (4, "unusable", 0, 1.5),
        (5, "unusable", 0, None),
    ],
}


def write_edge_case_tables(
    output_dir: Path, rows_by_table: dict[str, list] = ROWS
) -> str:
    """Write all tables to ``output_dir`` as Parquet. Tables not in ``rows_by_table`` are empty."""
    for name, schema in ALL_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
