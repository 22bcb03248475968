"""DuckDB SQL equivalents of the sales sheet queries."""

from lapsewatch.queries.common_sql import (
    avg_ticket_size_sql,
    days,
    divide_half_even,
    parse_sheet_date,
    churn_threshold_sql,
    risk_tier_sql,
)

# Column names of each sheet in schema order. Numeric columns are prefixed with '#'.
_SHEET_COLUMNS = {
    "store_sheet": (
        "#row_id order_ref store_code ship_date order_date cust_no client_name product_category "
        "#quantity #discount_amount #net_sales remarks"
    ),
    "till_sheet": "field_1 field_2 field_3 #field_4 field_5 #field_6 #field_7 #field_8",
}


def build_labelling_ctes(
    sales_sql: str, as_of: str = "max(max(order_date)) over (partition by part)"
) -> str:
    """Build the ``sales``, ``gaps``, ``paces`` and ``labelled`` CTEs, computed per ``part``."""
    return f"""
    with sales as ({sales_sql}),
    gaps as (
        select *, lag(row_id) over w as previous_row_id,
            {days("lag(order_date) over w", "order_date")} as gap_days
        from sales where category is not null
        window w as (partition by part, customer_id, category order by order_date, row_id)),
    paces as (
        select part, category, count(gap_days) as gap_count, median(gap_days::double) as median_gap
        from gaps group by all),
    totals as (
        select part, customer_id, first(customer_name order by row_id) as customer_name,
            {days("max(order_date)", as_of)} as recency, count(*) as frequency,
            sum(sales)::decimal(22,2) as monetary,
            first(category order by order_date desc, row_id) as category
        from sales group by part, customer_id),
    labelled as (
        select part, customer_id, customer_name, recency, frequency, monetary,
            {avg_ticket_size_sql()}::decimal(22,2) as avg_ticket_size,
            category as last_purchase_category,
            {churn_threshold_sql()} as churn_threshold_days,
            (recency > churn_threshold_days)::int as is_churned
        from totals left join paces using (part, category))
    """


def _store_sales_sql(partition_expr: str) -> str:
    return f"""
        select * from (
            select {partition_expr} as part, row_id, cust_no as customer_id, client_name as customer_name,
                {parse_sheet_date("order_date")} as order_date, net_sales as sales,
                product_category as category
            from store_sheet)
        where part is not null and customer_id is not null and order_date is not null
            and sales is not null"""


def _column_profile_sql(table: str, position: int, column_spec: str) -> str:
    name, is_numeric = column_spec.lstrip("#"), column_spec.startswith("#")
    # Detect NaN as a string: DuckDB would evaluate ``isnan`` from file statistics, which omit NaN.
    value_expr = (
        f"if({name}::varchar like '%nan', null, {name})" if is_numeric else name
    )
    date_count_expr = "null" if is_numeric else f"count({parse_sheet_date(name)})"
    non_negative_count_expr = (
        f"count(*) filter ({value_expr} >= 0)" if is_numeric else "null"
    )
    return f"""
        select '{table}' as table_name, '{name}' as column_name, {position} as column_position,
            count(*) as total_rows, count(*) - count({value_expr}) as null_rows,
            count(distinct {value_expr}) as distinct_values, {date_count_expr}::bigint as date_rows,
            {non_negative_count_expr}::bigint as non_negative_rows
        from {table}"""


_SHEET = build_labelling_ctes(_store_sales_sql("0"))
_STORES = build_labelling_ctes(_store_sales_sql("store_code"))
_RECENCY_RISK = f"""
    select part, customer_id, recency, {divide_half_even("100 * recency::bigint", "most", 2)} as pct,
        row_number() over (partition by part order by pct desc, customer_id) as list_position
    from (select *, greatest(max(recency) over (partition by part), 1) as most from labelled)
"""

PURCHASES_AS_SALES = """
    select 0 as part, txn_id as row_id, customer_id, null as customer_name, txn_date as order_date,
        amount as sales, product_category as category
    from purchases where customer_id is not null and txn_date is not null and amount is not null
"""

SHEET_FILES_INGEST = "select * from store_sheet"

SHEET_COLUMN_PROFILE = " union all ".join(
    _column_profile_sql(table, position, column_spec)
    for table, column_specs in _SHEET_COLUMNS.items()
    for position, column_spec in enumerate(column_specs.split(), 1)
)

ROLES_BY_CONTENT = f"""
    with profile as ({SHEET_COLUMN_PROFILE}),
    dates as (
        select table_name, 'order_date' as role_name, column_name, date_rows as evidence
        from profile where date_rows > 0.7 * total_rows
        qualify row_number() over (partition by table_name order by column_position) = 1),
    amounts as (
        select table_name, 'sales', column_name, non_negative_rows
        from profile where non_negative_rows > 0.9 * total_rows
        qualify row_number() over (partition by table_name order by column_position) = 1),
    taken as (from dates union all from amounts),
    keys as (
        select table_name, 'customer_id', column_name, distinct_values
        from profile anti join taken using (table_name, column_name)
        where distinct_values > 1 and distinct_values < 0.95 * total_rows
        qualify row_number() over (
            partition by table_name order by distinct_values desc, column_position) = 1)
    select * from (
        select distinct table_name, unnest(['order_date', 'sales', 'customer_id']) as role_name
        from profile)
    left join (from taken union all from keys) using (table_name, role_name)
"""

SHEET_VALID_SALES = f"{_SHEET} select * exclude (part) from sales"

PURCHASE_GAPS = f"""{_SHEET}
    select row_id, customer_id, category, previous_row_id, gap_days
    from gaps where previous_row_id is not null
"""

CATEGORY_THRESHOLDS = f"""{_SHEET}
    select * exclude (part), {churn_threshold_sql()} as threshold_days,
        row_number() over (order by threshold_days, category)::int as list_position
    from paces
"""

CATEGORY_AWARE_CHURN = f"{_SHEET} select * exclude (part) from labelled"

CHURN_BY_CATEGORY = f"""{_SHEET}
    select *, {divide_half_even("100 * churned_customers", "num_customers", 1)} as churn_rate_pct,
        row_number() over (order by churn_rate_pct desc, category)::int as list_position
    from (
        select last_purchase_category as category, churn_threshold_days as threshold_days,
            count(*) as num_customers, sum(is_churned)::bigint as churned_customers
        from labelled where last_purchase_category is not null group by all)
"""

LAST_VS_DOMINANT_CATEGORY = f"""{_SHEET}
    select customer_id, recency, last_purchase_category, category as dominant_category,
        is_churned as churned_by_last, (recency > {churn_threshold_sql()})::int as churned_by_dominant
    from labelled
    left join (
        select customer_id, category from gaps group by 1, 2
        qualify row_number() over (partition by customer_id order by count(*) desc, category) = 1
    ) using (customer_id)
    left join paces using (category)
"""

THRESHOLD_MULTIPLIER_SWEEP = f"""{_SHEET}
    select multiplier, category, threshold_days, count(*) as num_customers,
        count(*) filter (recency > threshold_days) as churned_customers,
        churned_customers / num_customers as churn_rate
    from (
        select *, {churn_threshold_sql("multiplier")} as threshold_days
        from (select *, unnest([1.5, 2, 2.5, 3, 4])::decimal(2,1) as multiplier from paces))
    join labelled on category = last_purchase_category group by 1, 2, 3
"""

PER_STORE_CHURN = f"""{_STORES}
    select part as store_code, * exclude (part, customer_name) from labelled
"""

RECENCY_RISK_REPORT = f"""{_SHEET}
    select customer_id, recency, pct as churn_probability_pct, {risk_tier_sql("pct")} as churn_risk,
        list_position
    from ({_RECENCY_RISK})
"""

TOP_RISK_PER_STORE = f"""{_STORES}
    select part as store_code, list_position::int as list_position, customer_id, recency,
        pct as churn_probability_pct
    from ({_RECENCY_RISK}) where list_position <= 10
"""
