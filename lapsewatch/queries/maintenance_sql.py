"""DuckDB SQL equivalents of the maintenance queries."""

from lapsewatch.queries.common_sql import AS_OF, days, parse_feed_timestamp

_FEEDS_END = "timestamp '2025-07-15'"
_ISO_DATE_PATTERN = r"\d{4}-\d\d-\d\d"

_DELIVERIES = """
    select *,
        customer_id is not null and customer_id not in (
            select customer_id from customers
            union select customer_id from customer_feed where customer_id is not null) as is_orphan,
        txn_id in (select txn_id from purchases) as is_stored
    from (select distinct * from purchase_feed)
"""

KEY_VIOLATIONS = f"""
    with deliveries as ({_DELIVERIES})
    select distinct 'customer_feed' as table_name, feed_id as row_ref, 'null_key' as violation,
        null::bigint as key_value
    from customer_feed where customer_id is null
    union all select 'purchase_feed', feed_id, 'null_key', null from deliveries where txn_id is null
    union all select 'purchase_feed', feed_id, 'repeated_key', txn_id from deliveries
        where txn_id is not null qualify count(*) over (partition by txn_id) > 1
    union all select 'purchase_feed', feed_id, 'stored_key', txn_id from deliveries where is_stored
    union all select 'purchase_feed', feed_id, 'orphan', customer_id from deliveries where is_orphan
    union all select 'purchases', txn_id, 'orphan', customer_id
        from purchases anti join customers using (customer_id) where customer_id is not null
    union all select 'support_logs', log_id, 'orphan', customer_id
        from support_logs anti join customers using (customer_id) where customer_id is not null
"""

PURCHASE_FEED_APPEND = f"""
    select feed_id, txn_id, customer_id, {parse_feed_timestamp("txn_date")} as txn_date, amount,
        case when txn_id is null then 'null_key' when is_orphan then 'orphan'
            when is_stored
                or row_number() over (partition by txn_id, is_orphan order by feed_id) > 1
            then 'duplicate' else 'loaded' end as outcome
    from ({_DELIVERIES})
"""

CUSTOMER_FEED_UPSERT = f"""
    with edits as (
        select * from customer_feed where customer_id is not null
        qualify row_number() over (
            partition by customer_id order by changed_at desc nulls last, feed_id desc) = 1)
    select *, 'kept' as merge_action from customers anti join edits using (customer_id)
    union all
    select e.customer_id, e.age, e.gender, e.city,
        case when regexp_full_match(e.signup_date, ' *{_ISO_DATE_PATTERN} *')
            then try_cast(e.signup_date as date) end,
        e.subscription_plan, if(c.customer_id is null, 0, c.is_churned)::tinyint,
        if(c.customer_id is null, 'inserted', 'updated')
    from edits e left join customers c on c.customer_id = e.customer_id
"""

CHURN_FLAG_WRITEBACK = f"""
    select *, old_flag is distinct from is_churned as changed
    from (
        select customer_id, c.is_churned as old_flag,
            coalesce({days("max(txn_date)", AS_OF)} > 60, true)::tinyint as is_churned
        from customers c left join purchases using (customer_id) group by 1, 2)
"""

INCREMENTAL_RFM_MERGE = f"""
    select customer_id, max(txn_date) as last_purchase, count(txn_date) as frequency,
        coalesce(sum(amount), 0)::decimal(22,2) as monetary,
        coalesce({days("max(txn_date)", _FEEDS_END)}, 9999) as recency,
        (recency > 60)::int as is_churned
    from (
        select customer_id, txn_date, amount from purchases
        union all
        select customer_id, txn_date, amount from ({PURCHASE_FEED_APPEND}) where outcome = 'loaded')
    where customer_id is not null group by customer_id
"""

FEATURE_SNAPSHOT_BACKFILL = f"""
    select taken::date as snapshot_date, customer_id, {days("latest", "taken")} as recency,
        frequency, monetary,
        (select count(*) from support_logs l
         where l.customer_id = seen.customer_id and ticket_date < taken) as num_support_tickets,
        (recency > 60)::int as is_churned
    from (
        select taken, customer_id, max(txn_date) as latest, count(*) as frequency,
            coalesce(sum(amount), 0)::decimal(22,2) as monetary
        from generate_series(timestamp '2024-08-01', {AS_OF}, interval 1 month) s(taken)
        join purchases on txn_date < taken join customers using (customer_id) group by 1, 2) seen
"""
