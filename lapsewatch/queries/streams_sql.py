"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from lapsewatch.queries.common_sql import AS_OF, parse_feed_timestamp
from lapsewatch.queries.preparation_sql import REQUEST_VALIDATION

STREAM_RFM_STATE = """
    select customer_id, max(txn_date) as last_purchase,
        first(product_category order by txn_date desc, txn_id) filter (txn_date is not null)
            as last_category,
        count(txn_date) as frequency, coalesce(sum(amount), 0)::decimal(22,2) as monetary
    from purchases where customer_id is not null group by customer_id
"""

STREAM_SUPPORT_FEATURES = """
    select customer_id, coalesce(subscription_plan, 'Unknown') as subscription_plan,
        count(*) as num_support_tickets, coalesce(avg(satisfaction_score), 3) as avg_satisfaction,
        count(*) filter (resolution_status = 'Pending') / count(*) as pct_unresolved,
        max(ticket_date) as last_ticket
    from support_logs join customers using (customer_id) group by 1, 2
"""

STREAM_LAPSE_EVENTS = f"""
    with marked as (
        select *, txn_date >= lag(txn_date) over (partition by customer_id order by txn_date)
            + interval 61 day as is_return
        from purchases where customer_id is not null and txn_date < {AS_OF}),
    numbered as (
        select *, count(*) filter (is_return) over (partition by customer_id order by txn_date)
            as spell
        from marked)
    select customer_id, min(txn_date) as spell_start, max(txn_date) as last_purchase,
        count(*) as num_purchases, max(txn_date) + interval 61 day as lapsed_at,
        lead(min(txn_date)) over (partition by customer_id order by spell) as returned_at
    from numbered group by customer_id, spell qualify lapsed_at <= {AS_OF}
"""

STREAM_FEED_DAILY_TOTALS = f"""
    select bought::date as txn_day, coalesce(product_category, 'Unknown') as product_category,
        count(*) as num_purchases, coalesce(sum(amount), 0)::decimal(22,2) as total_amount,
        count(*) filter (landed_at >= bought + interval 24 hour) as late_purchases
    from (
        select *, {parse_feed_timestamp("txn_date")} as bought from purchase_feed where txn_id is not null
        qualify row_number() over (partition by txn_id order by feed_id) = 1)
    where bought is not null group by 1, 2
"""

STREAM_REQUEST_HEALTH = f"""
    select date_trunc('hour', sent_at) as hour_start, count(*) as num_requests,
        count(*) filter (errors is null) as valid_requests,
        count(*) filter (errors = 'payload') as unreadable_requests,
        count(*) filter (errors <> 'payload') as rejected_requests
    from ({REQUEST_VALIDATION})
    join (select distinct request_id, sent_at from score_requests) using (request_id) group by 1
"""
