"""DuckDB SQL fragments shared by several queries."""

AS_OF = "timestamp '2025-07-01'"


def days(start: str, end: str) -> str:
    """Build SQL for the number of 24-hour periods between two timestamps, rounded down."""
    elapsed_us = f"epoch_us(({end})::timestamp) - epoch_us(({start})::timestamp)"
    return f"floor(({elapsed_us}) / 86400000000)::int"


def divide_half_even(numerator: str, denominator: str, places: int) -> str:
    """Build SQL for ``numerator / denominator``, rounded half-even using integer arithmetic.

    ``numerator`` may have up to five decimal places.
    """
    dividend = f"(abs({numerator}) * 100000)::hugeint * {10**places}"
    divisor = f"(({denominator})::hugeint * 100000)"
    quotient = f"(({dividend}) // {divisor})"
    twice_remainder = f"2 * (({dividend}) % {divisor})"
    round_up = f"({twice_remainder} + {quotient} % 2 > {divisor})::int"
    return f"(sign({numerator}) * ({quotient} + {round_up}) / {10**places})"


def avg_ticket_size_sql(
    monetary: str = "monetary", frequency: str = "frequency"
) -> str:
    return f"(case when {frequency} > 0 then {divide_half_even(monetary, frequency, 2)} else 0 end)"


def risk_tier_sql(pct: str) -> str:
    return f"(case when {pct} >= 70 then 'HIGH' when {pct} >= 40 then 'MEDIUM' else 'LOW' end)"


def churn_threshold_sql(multiplier: str = "2.5") -> str:
    """Build SQL for the churn threshold in days, from columns ``gap_count`` and ``median_gap``."""
    clamped = f"least(greatest(median_gap * {multiplier}, 30), 365)"
    return f"(case when gap_count >= 5 then round_even({clamped}, 0) else 60 end)::int"


def parse_feed_timestamp(expr: str) -> str:
    """Build SQL that parses a feed's date string as a timestamp."""
    pattern = r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    trimmed = f"trim({expr}, ' ')"
    return f"if(regexp_full_match({trimmed}, '{pattern}'), try_cast({trimmed} as timestamp), null)"


def parse_sheet_date(expr: str) -> str:
    """Build SQL that parses a sheet's ISO or day-first date string as a timestamp."""
    time_pattern = r"( ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?"
    trimmed = f"trim({expr}, ' ')"
    formats = {r"\d{4}-\d\d-\d\d": "%Y-%m-%d"}
    formats |= {
        rf"\d\d?[{sep}]\d\d?[{sep}]\d{{4}}": f"%d{sep}%m{sep}%Y" for sep in "/-."
    }
    when_clauses = " ".join(
        f"when regexp_full_match({trimmed}, '{date_pattern}{time_pattern}') "
        f"then try_strptime({trimmed}, ['{fmt}', '{fmt} %H:%M', '{fmt} %H:%M:%S'])"
        for date_pattern, fmt in formats.items()
    )
    return f"(case {when_clauses} end)"


def clean_amounts_sql(table: str) -> str:
    """Build SQL that adds ``filled`` (median-imputed) and ``clean`` (also clipped) amounts."""
    return f"""
        select *, least(
            greatest(filled, quantile_cont(filled::double, 0.01) over ()::decimal(18,5)),
            quantile_cont(filled::double, 0.99) over ()::decimal(18,5)) as clean
        from (select *, coalesce(amount, median(amount::double) over ()::decimal(18,5)) as filled
              from {table})"""


def build_features_sql(customer_totals: str) -> str:
    """Build SQL that derives features from customers joined to their purchase and ticket totals."""
    return f"""
        select customer_id,
            case when age < 16 then 16 when age > 85 then 85 else age end as age,
            coalesce(gender, 'Unknown') as gender, coalesce(city, 'Unknown') as city,
            coalesce(subscription_plan, 'Unknown') as subscription_plan,
            {days("signup_date", AS_OF)} as tenure_days,
            coalesce({days("latest", AS_OF)}, 9999) as recency,
            coalesce(dated, 0) as frequency, coalesce(spend, 0)::double as monetary,
            {avg_ticket_size_sql("coalesce(spend, 0)", "dated")}::double as avg_ticket_size,
            coalesce(tickets, 0) as num_support_tickets, coalesce(score, 3) as avg_satisfaction,
            coalesce(pending / tickets, 0) as pct_unresolved, (recency > 60)::int as is_churned
        from {customer_totals}"""


FEATURES = build_features_sql(f"""
    customers
    left join (
        select customer_id, max(txn_date) as latest, count(txn_date) as dated, sum(clean) as spend
        from ({clean_amounts_sql("purchases")}) group by all) using (customer_id)
    left join (
        select customer_id, count(*) as tickets,
            count(*) filter (resolution_status = 'Pending') as pending,
            avg(coalesce(satisfaction_score, (
                select satisfaction_score from support_logs where satisfaction_score is not null
                group by 1 order by count(*) desc, 1 limit 1))) as score
        from support_logs group by customer_id) using (customer_id)""")
