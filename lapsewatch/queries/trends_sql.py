"""DuckDB SQL equivalents of the churn trend and segment queries."""

from lapsewatch.queries.common_sql import AS_OF, FEATURES, days, churn_threshold_sql
from lapsewatch.queries.sheets_sql import PURCHASES_AS_SALES, build_labelling_ctes

MONTHLY_CHURN_FLOW = f"""
    with months as (
        select opens, opens + interval 1 month as closes
        from range(timestamp '2023-07-01', {AS_OF}, interval 1 month) m(opens)),
    states as (
        select opens, {days("max(txn_date) filter (txn_date < opens)", "opens")} as was,
            {days("max(txn_date)", "closes")} as now
        from months join purchases on txn_date < closes
        where customer_id is not null group by opens, closes, customer_id)
    select opens::date as month_start, count(*) filter (was <= 60) as active_start,
        count(*) filter (was is null and now <= 60) as new_customers,
        count(*) filter (was <= 60 and now > 60) as lapsed_customers,
        count(*) filter (was > 60 and now <= 60) as won_back_customers,
        count(*) filter (now <= 60) as active_end,
        lapsed_customers / nullif(active_start, 0) as lapse_rate
    from months left join states using (opens) group by opens
"""

CHURN_BY_SEGMENT = f"""
    select segment_type, segment, count(*) as num_customers,
        sum(is_churned)::bigint as churned_customers, avg(is_churned) as churn_rate,
        sum(monetary) as total_spend, sum(monetary * is_churned) as churned_spend
    from (
        select f.is_churned, monetary,
            unnest(['subscription_plan', 'gender', 'city', 'signup_month', 'all']) as segment_type,
            unnest([f.subscription_plan, f.gender, f.city,
                coalesce(strftime(signup_date, '%Y-%m'), 'Unknown'), 'all']) as segment
        from ({FEATURES}) f join customers using (customer_id))
    group by 1, 2
"""

CHURN_BY_SUPPORT_ISSUE = f"""
    select coalesce(issue_type, 'Unknown') as issue_type,
        coalesce(resolution_status, 'Unknown') as resolution_status,
        count(*) as num_tickets, count(distinct customer_id) as num_customers,
        count(*) filter (wait is null or wait > 60) as lapsed_tickets,
        lapsed_tickets / num_tickets as lapse_rate, avg(wait) as mean_wait_days
    from (
        select log_id, l.customer_id, issue_type, resolution_status,
            min({days("ticket_date", "txn_date")}) as wait
        from support_logs l
        left join purchases p on p.customer_id = l.customer_id and txn_date > ticket_date
        where l.customer_id is not null and ticket_date <= timestamp '2025-05-01' group by all)
    group by 1, 2
"""

LABEL_RULE_COMPARISON = f"""{build_labelling_ctes(PURCHASES_AS_SALES, AS_OF)}
    select last_purchase_category as category, churn_threshold_days as threshold_days,
        count(*) as num_customers,
        count(*) filter (recency > 60 and is_churned = 1) as churned_both,
        count(*) filter (recency > 60 and is_churned = 0) as churned_fixed_only,
        count(*) filter (recency <= 60 and is_churned = 1) as churned_category_only,
        count(*) filter (recency <= 60 and is_churned = 0) as active_both
    from labelled group by 1, 2
"""

APPROX_CATEGORY_THRESHOLDS = f"""{build_labelling_ctes(PURCHASES_AS_SALES)}
    select * exclude (part), {churn_threshold_sql()} as threshold_days from paces
"""

COHORT_RETENTION = f"""
    with months as (
        select customer_id, cohort, unnest(range(cohort, {AS_OF}, interval 1 month)) as month
        from (select customer_id, date_trunc('month', min(txn_date))::timestamp as cohort
              from purchases where customer_id is not null group by 1))
    select cohort::date as cohort_month, date_diff('month', cohort, month)::int as months_since,
        count(*) as cohort_customers,
        count(*) filter ({days("txn_date", "month_end")} <= 60) as active_customers,
        active_customers / cohort_customers as retention_rate
    from (select *, month + interval 1 month as month_end from months) m
    asof join purchases p on m.customer_id = p.customer_id and month_end > txn_date
    group by 1, 2
"""

CATEGORY_REBUY_CURVES = f"""
    with waits as (
        select category, order_date, lead(order_date) over (
            partition by customer_id, category order by order_date) as next_date
        from ({PURCHASES_AS_SALES}) where category is not null and order_date < {AS_OF}),
    counts as (
        select category, {days("order_date", f"coalesce(next_date, {AS_OF})")} as wait_days,
            count(next_date) as rebuys, count(*) - rebuys as open_waits
        from waits group by 1, 2)
    select *, product(1 - rebuys / waits_this_long) over (partition by category order by wait_days)
        as share_not_back
    from (
        select *, sum(rebuys + open_waits) over (
            partition by category order by wait_days desc)::bigint as waits_this_long
        from counts)
"""
