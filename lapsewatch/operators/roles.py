"""Infer the customer, date, amount, name and category columns of an arbitrary sales sheet."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct
from pyspark.sql.types import DecimalType

from lapsewatch.functions.columns import with_pushdown_barrier, named
from lapsewatch.functions.dates import parse_sheet_date
from lapsewatch.operators.profiles import (
    KEY_DISTINCT_PERCENT,
    TIME_TYPES,
    cell_text,
    profile_columns,
)
from lapsewatch.session import create_local_df

# Header keywords for each role, in priority order.
ROLE_KEYWORDS = {
    "customer_id": (
        "customerid",
        "custid",
        "clientid",
        "userid",
        "customerno",
        "custno",
        "customernumber",
        "memberid",
    ),
    "order_date": (
        "orderdate",
        "purchasedate",
        "txndate",
        "transactiondate",
        "saledate",
        "invoicedate",
        "dateofpurchase",
        "timestamp",
        "date",
    ),
    "sales": (
        "sales",
        "amount",
        "total",
        "revenue",
        "price",
        "ordervalue",
        "netsales",
        "grandtotal",
        "invoiceamount",
        "spend",
    ),
    "customer_name": ("customername", "clientname", "custname"),
    "category": (
        "category",
        "productcategory",
        "itemcategory",
        "producttype",
        "department",
    ),
}
REQUIRED_ROLES = ("customer_id", "order_date", "sales")

# A column qualifies when its percentage of dates or non-negative numbers exceeds the threshold.
MIN_DATE_PERCENT = 70
MIN_AMOUNT_PERCENT = 90

# Target type for amounts that are not already decimals.
AMOUNT_TYPE = "decimal(28,8)"


class ColumnMatch(NamedTuple):
    """A matched column's 1-based position and the keyword or count that it matched on."""

    position: int
    evidence: str | int


class UnusableSheet(ValueError):
    """Raised when a required role cannot be mapped to a distinct column."""

    def __init__(self, missing_roles: Sequence[str], columns: Sequence[str]) -> None:
        super().__init__(
            f"No separate column was found for the roles {list(missing_roles)}. "
            f"The available columns are {list(columns)}; rename them or name the roles' columns."
        )
        self.missing_roles = list(missing_roles)
        self.columns = list(columns)


def match_headers(headers: Sequence[str]) -> dict[str, ColumnMatch]:
    """Map each role to the leftmost header containing its highest-priority matching keyword."""
    normalized_headers = [
        "".join(filter(str.isalnum, header.lower())) for header in headers
    ]
    matches = {}
    for role, keywords in ROLE_KEYWORDS.items():
        candidates = [
            ColumnMatch(position, keyword)
            for keyword in keywords
            for position, header in enumerate(normalized_headers, 1)
            if keyword in header
        ]
        if candidates:
            matches[role] = candidates[0]
    return matches


def match_content(
    profiles: Iterable[Mapping[str, Any]], roles: Iterable[str]
) -> dict[str, ColumnMatch]:
    """Infer columns for the given required ``roles`` from the profiles of unassigned columns."""
    candidates: dict[str, list[ColumnMatch]] = {
        "order_date": [],
        "sales": [],
        "customer_id": [],
    }
    for profile in sorted(profiles, key=lambda profile: profile["column_position"]):
        position = profile["column_position"]
        total_rows = profile["total_rows"]
        if 100 * (profile["date_rows"] or 0) > MIN_DATE_PERCENT * total_rows:
            candidates["order_date"].append(ColumnMatch(position, profile["date_rows"]))
        if 100 * (profile["non_negative_rows"] or 0) > MIN_AMOUNT_PERCENT * total_rows:
            candidates["sales"].append(
                ColumnMatch(position, profile["non_negative_rows"])
            )
        if 100 < 100 * profile["distinct_values"] < KEY_DISTINCT_PERCENT * total_rows:
            candidates["customer_id"].append(
                ColumnMatch(position, profile["distinct_values"])
            )
    candidates["customer_id"].sort(key=lambda match: -match.evidence)
    selected: dict[str, ColumnMatch] = {}
    for role, matches in candidates.items():
        used_positions = {match.position for match in selected.values()}
        available = [match for match in matches if match.position not in used_positions]
        if role in roles and available:
            selected[role] = available[0]
    return selected


def missing_roles(columns: Mapping[str, Any]) -> list[str]:
    """Return required roles that are unmapped or share a column with an earlier required role."""
    required_columns = [columns.get(role) for role in REQUIRED_ROLES]
    return [
        role
        for i, (role, column) in enumerate(zip(REQUIRED_ROLES, required_columns))
        if column is None or column in required_columns[:i]
    ]


def detect_roles(
    sheet: DataFrame,
    overrides: Mapping[str, str] | None = None,
    date_styles: Sequence[str] = (),
) -> dict[str, str]:
    """Map roles to headers, profiling the data only if a required role is still unmatched.

    Raises `UnusableSheet` unless customer, date and amount each map to a distinct column.
    """
    headers = sheet.columns
    roles = {
        role: headers[match.position - 1]
        for role, match in match_headers(headers).items()
    }
    roles.update(overrides or {})
    unmatched_roles = [role for role in REQUIRED_ROLES if role not in roles]
    unassigned_headers = [header for header in headers if header not in roles.values()]
    if unmatched_roles and unassigned_headers:
        profiles = profile_columns(
            sheet.select(*map(named, unassigned_headers)), date_styles
        ).collect()
        for role, match in match_content(profiles, unmatched_roles).items():
            roles[role] = unassigned_headers[match.position - 1]
    if missing := missing_roles(roles):
        raise UnusableSheet(missing, headers)
    return roles


def cast_amount(value: Column) -> Column:
    """Cast a string or numeric column to a decimal wide enough for any value a total can hold."""
    return value.try_cast(AMOUNT_TYPE)


def extract_valid_sales(
    sheet: DataFrame,
    roles: Mapping[str, str] | None = None,
    passthrough_cols: Sequence[str] = (),
    row_key: str | None = None,
    date_styles: Sequence[str] = (),
) -> DataFrame:
    """Return sales with a customer, a parseable date and an amount, with columns named by role.

    ``row_key`` (the first column by default) becomes ``row_id`` and serves as the tiebreaker.
    ``passthrough_cols``, such as a store code, are kept unchanged. ``date_styles`` are additional
    Spark datetime patterns for parsing string dates.
    """
    roles = roles or detect_roles(sheet, date_styles=date_styles)
    fields = {role: sheet.schema[header] for role, header in roles.items()}

    def as_string(role: str) -> Column:
        return cell_text(fields[role]) if role in fields else lit(None).cast("string")

    if isinstance(fields["order_date"].dataType, TIME_TYPES):
        order_date = named(roles["order_date"]).cast("timestamp_ntz")
    else:
        order_date = parse_sheet_date(as_string("order_date"), date_styles)
    sales = named(roles["sales"])
    if not isinstance(fields["sales"].dataType, DecimalType):
        sales = cast_amount(sales)
    return (
        sheet.filter(as_string("customer_id").isNotNull() & sales.isNotNull())
        .select(
            *map(named, passthrough_cols),
            named(row_key or sheet.columns[0]).alias("row_id"),
            as_string("customer_id").alias("customer_id"),
            as_string("customer_name").alias("customer_name"),
            with_pushdown_barrier(order_date=order_date),
            sales.alias("sales"),
            as_string("category").alias("category"),
        )
        .filter(col("order_date").isNotNull())
    )


def header_role_report(sheet: DataFrame) -> DataFrame:
    """Report the matched header, matched keyword and non-null count for each role."""
    matches = match_headers(sheet.columns)
    role_structs = []
    for role in ROLE_KEYWORDS:
        position, keyword = matches.get(role, (None, None))
        header = sheet.columns[position - 1] if position else None
        non_null_count = count(named(header)) if position else lit(None).cast("bigint")
        role_structs.append(
            struct(
                lit(role).alias("role_name"),
                lit(header).cast("string").alias("column_name"),
                lit(keyword).cast("string").alias("matched_keyword"),
                non_null_count.alias("filled_rows"),
            )
        )
    return sheet.agg(array(*role_structs).alias("lines")).select(inline("lines"))


def content_role_report(sheet: DataFrame) -> DataFrame:
    """Report each required role's column, inferred from content alone, and the supporting count."""
    matches = match_content(profile_columns(sheet).collect(), REQUIRED_ROLES)
    report_rows = []
    for role in REQUIRED_ROLES:
        position, evidence = matches.get(role, (None, None))
        report_rows.append(
            (role, sheet.columns[position - 1] if position else None, evidence)
        )
    schema = "role_name string, column_name string, evidence bigint"
    return create_local_df(sheet.sparkSession, report_rows, schema)
