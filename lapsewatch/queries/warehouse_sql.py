"""DuckDB SQL equivalents of the warehouse queries."""

from lapsewatch.queries.common_sql import (
    AS_OF,
    FEATURES,
    avg_ticket_size_sql,
    clean_amounts_sql,
    days,
    build_features_sql,
)

_TEXT_COLUMNS = "gender city subscription_plan product_category payment_method issue_type resolution_status"
_NON_TEXT_COLUMNS = (
    "customer_id age signup_date is_churned txn_date amount satisfaction_score"
)
_NUMERIC_FEATURES = (
    "age tenure_days recency frequency monetary avg_ticket_size num_support_tickets "
    "avg_satisfaction pct_unresolved"
)

WAREHOUSE_LOAD = " union all ".join(
    f"""
    select '{table}' as table_name, count(*) filter (fits) as loaded_rows,
        count(*) filter (not fits) as refused_rows,
        count(distinct customer_id) filter (fits) as distinct_customers,
        coalesce(sum({value_col}) filter (fits), 0)::decimal(22,2) as value_sum
    from (select *,
              customer_id is null or customer_id in (select customer_id from customers) as fits
          from {table})"""
    for table, value_col in (
        ("customers", "age"),
        ("purchases", "amount"),
        ("support_logs", "satisfaction_score"),
    )
)

DATABASE_EXTRACT = """
    select customers.*, txn_date, amount, product_category, payment_method,
        issue_type, resolution_status, satisfaction_score
    from customers
    left join purchases using (customer_id) left join support_logs using (customer_id)
"""

_FILL_UNKNOWN_EXPRS = ", ".join(
    f"coalesce({name}, 'Unknown') as {name}" for name in _TEXT_COLUMNS.split()
)

EXTRACT_AND_CLEAN = f"""
    with joined as ({DATABASE_EXTRACT})
    select * exclude (filled, clean) replace (
        {_FILL_UNKNOWN_EXPRS}, clean::double as amount,
        case when age < 16 then 16 when age > 85 then 85 else age end as age,
        coalesce(satisfaction_score, (
            select satisfaction_score from joined where satisfaction_score is not null
            group by 1 order by count(*) desc, 1 limit 1)) as satisfaction_score)
    from ({clean_amounts_sql("joined")})
"""

EXTRACT_NULL_AUDIT = (
    f"with raw as ({DATABASE_EXTRACT}), cleaned as ({EXTRACT_AND_CLEAN}) "
    + " union all ".join(f"""
        select '{name}' as column_name, count(*) - count({name}) as nulls_before,
            (select count(*) - count({name}) from cleaned) as nulls_after,
            count(*) as joined_rows, count(distinct customer_id) as distinct_customers
        from raw""" for name in f"{_TEXT_COLUMNS} {_NON_TEXT_COLUMNS}".split())
)

JOIN_FANOUT_AUDIT = """
    select s as ticket_count, count(*) as num_customers, sum(t)::bigint as purchase_rows,
        sum(greatest(t, 1) * greatest(s, 1))::bigint as joined_rows,
        max(greatest(t, 1) * greatest(s, 1)) as largest_customer_rows,
        sum(a)::decimal(22,2) as true_spend, sum(a * greatest(s, 1))::decimal(28,2) as joined_spend
    from (
        select (select count(*) from purchases p where p.customer_id = c.customer_id) as t,
            (select count(*) from support_logs l where l.customer_id = c.customer_id) as s,
            (select coalesce(sum(amount), 0) from purchases p
             where p.customer_id = c.customer_id) as a
        from customers c)
    group by s
"""

CLEAN_PURCHASES = f"""
    select txn_id, customer_id, txn_date, clean::double as amount,
        coalesce(product_category, 'Unknown') as product_category,
        coalesce(payment_method, 'Unknown') as payment_method,
        p.amount is null and filled is not null as was_filled,
        clean is distinct from filled as was_clipped
    from ({clean_amounts_sql("purchases")}) p
"""

RFM_AS_OF = f"""
    select *, {avg_ticket_size_sql()}::decimal(22,2) as avg_ticket_size,
        (recency > 60)::int as is_churned
    from (
        select customer_id, max(txn_date) as last_purchase,
            coalesce({days("max(txn_date)", AS_OF)}, 9999) as recency, count(txn_date) as frequency,
            coalesce(sum(amount), 0)::decimal(22,2) as monetary
        from purchases where customer_id is not null group by customer_id)
"""

CUSTOMER_FEATURES = FEATURES

CUSTOMER_FEATURES_JOINED = build_features_sql(f"""(
    select customer_id, age, gender, city, subscription_plan, signup_date,
        max(txn_date) as latest, count(txn_date) as dated, sum(amount::decimal(18,5)) as spend,
        count(*) as tickets, avg(satisfaction_score) as score,
        count(*) filter (resolution_status = 'Pending') as pending
    from ({EXTRACT_AND_CLEAN}) group by all)""")

_SCALED_FEATURE_EXPRS = ", ".join(
    f"({name} - avg({name}) over ()) / if(min({name}) over () < max({name}) over (), "
    f"stddev_pop({name}) over (), 1) as {name}"
    for name in _NUMERIC_FEATURES.split()
)

BUILD_FEATURE_TABLE = f"""
    select customer_id, {_SCALED_FEATURE_EXPRS},
        w * avg(is_churned) over (partition by city) + (1 - w) * avg(is_churned) over ()
            as city_code,
        'gender_' || nullif(gender, min(gender) over ()) as gender_indicator,
        'subscription_plan_' || nullif(subscription_plan, min(subscription_plan) over ())
            as plan_indicator,
        is_churned
    from (select *, 1 / (1 + exp(-(count(*) over (partition by city) - 20) / 2)) as w
          from ({CUSTOMER_FEATURES_JOINED}))
"""
