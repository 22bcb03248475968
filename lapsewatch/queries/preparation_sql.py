"""DuckDB SQL equivalents of the data preparation queries."""

from lapsewatch.queries.common_sql import FEATURES
from lapsewatch.queries.sheets_sql import CATEGORY_AWARE_CHURN
from lapsewatch.queries.warehouse_sql import CUSTOMER_FEATURES_JOINED

_INPUTS = (
    "age tenure_days frequency monetary avg_ticket_size num_support_tickets avg_satisfaction "
    "pct_unresolved"
).split()

# Maps each request field to its SQL type, validation condition and default value.
_FIELD_RULES = {
    "age": ("bigint", "between 16 and 85", "null"),
    "tenure_days": ("bigint", ">= 0", "null"),
    "recency": ("bigint", ">= 0", "null"),
    "frequency": ("bigint", ">= 1", "null"),
    "monetary": ("double", ">= 0", "null"),
    "avg_ticket_size": ("double", ">= 0", "null"),
    "num_support_tickets": ("bigint", ">= 0", "0"),
    "avg_satisfaction": ("double", "between 1 and 5", "3"),
    "pct_unresolved": ("double", "between 0 and 1", "0"),
    "city": ("varchar", "", "'Unknown'"),
    "gender": ("varchar", "", "'Unknown'"),
    "subscription_plan": ("varchar", "", "'Free'"),
}


def _validated_field_sql(name: str, sql_type: str, condition: str, default: str) -> str:
    raw = f"(body ->> '$.{name}')"
    number = f"try_cast(body ->> '$.{name}' as double)"
    number_pattern = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
    is_valid = f"regexp_full_match({raw}, '{number_pattern}') and isfinite({number}) and {number} {condition}"
    if sql_type == "bigint":
        is_valid += f" and {number} = floor({number})"
    if sql_type == "varchar":
        is_valid = f"json_type(body, '$.{name}') = 'VARCHAR'"
    value = f"try_cast({raw} as {sql_type})"
    return f"case when {raw} is null then {default} when {is_valid} then {value} end as {name}"


def _unpivot_measures(table: str, key: str, columns: list[str]) -> str:
    """Build SQL that unpivots a table's numeric columns to long format."""
    values = ", ".join(f"{name}::double" for name in columns)
    return f"""
        select {key}, unnest({columns}) as name, unnest(range({len(columns)})) as place,
            unnest([{values}]) as x
        from {table}"""


MEMBER_CHURN_LABELS = """
    select customer_id, (raw - low) / nullif(high - low, 0) as risk_score,
        coalesce(100 * (raw - low) > 65 * (high - low), false)::int as churn,
        if(total_orders = 0, 0, total_spend / total_orders) as avg_ticket_size
    from (
        select *, 2 * days_since_last_purchase::bigint + 25 * support_tickets_opened::bigint
            - total_orders as raw, min(raw) over () as low, max(raw) over () as high
        from member_profiles)
"""

CLASS_BALANCE = f"""
    select data_set, is_churned, count(*) as num_customers,
        count(*) / sum(count(*)) over w as class_share,
        sum(count(*)) over w / (count(*) over w * count(*)) as class_weight
    from (
        select 'warehouse' as data_set, is_churned from ({FEATURES})
        union all select 'sheet', is_churned from ({CATEGORY_AWARE_CHURN})
        union all select 'members', churn from ({MEMBER_CHURN_LABELS}))
    group by 1, 2 window w as (partition by data_set)
"""

CITY_TARGET_ENCODING = f"""
    select *, prior_rate + (city_rate - prior_rate) / (1 + exp(-(num_customers - 20) / 2))
        as city_code
    from (
        select city, count(*) as num_customers, avg(is_churned) as city_rate,
            sum(sum(is_churned)) over () / sum(count(*)) over () as prior_rate
        from ({FEATURES}) group by city)
"""

_FIELD_VALUE_EXPRS = ", ".join(
    _validated_field_sql(name, *rule) for name, rule in _FIELD_RULES.items()
)
_FIELD_ERROR_EXPRS = ", ".join(
    f"if({name} is null, '{name}', null)" for name in _FIELD_RULES
)
_VALID_FIELD_EXPRS = ", ".join(
    f"if(errors is null, {name}, null) as {name}" for name in _FIELD_RULES
)

# DuckDB reads the first occurrence of a duplicate JSON key, so this query is only equivalent for
# payloads without duplicate keys.
REQUEST_VALIDATION = f"""
    with bodies as (
        select request_id, case when json_valid(payload) then
            case when json_type(payload) = 'OBJECT' then payload end end as body
        from (select distinct request_id, payload from score_requests)),
    checked as (
        select *, if(body is null, 'payload', nullif(concat_ws(',', {_FIELD_ERROR_EXPRS}), '')) as errors
        from (select *, {_FIELD_VALUE_EXPRS} from bodies))
    select request_id, errors, {_VALID_FIELD_EXPRS} from checked
"""

_SOURCE_CTES = f"""
    with features as ({FEATURES}), requests as (from ({REQUEST_VALIDATION}) where errors is null)
"""


def _model_inputs_sql(table: str, key: str) -> str:
    return f"""{_SOURCE_CTES},
    scales as (
        select name, any_value(middle) as middle, avg(coalesce(x, middle)) as mean,
            if(min(x) < max(x), stddev_pop(coalesce(x, middle)), 1) as divisor
        from (select *, median(x) over (partition by name) as middle
              from ({_unpivot_measures("features", "customer_id", _INPUTS)}))
        group by name),
    levels as (
        select * from (
            select distinct unnest(['gender', 'subscription_plan']) as name,
                unnest([gender, subscription_plan]) as level
            from features)
        qualify level > min(level) over (partition by name))
    select {key}, place::int + 1 as input_position, name as input_name,
        coalesce((coalesce(x, middle) - mean) / divisor, 0) as input_value
    from ({_unpivot_measures(table, key, _INPUTS)}) left join scales using (name)
    union all
    select {key}, 9, 'city', coalesce(city_code, (select avg(is_churned) from features))
    from {table} left join ({CITY_TARGET_ENCODING}) using (city)
    union all
    select {key}, 9 + dense_rank() over (order by name, level)::int, name || '_' || level,
        (level = if(name = 'gender', gender, subscription_plan))::int
    from {table}, levels
    """


MODEL_INPUTS = _model_inputs_sql("features", "customer_id")

REQUEST_MODEL_INPUTS = _model_inputs_sql("requests", "request_id")

_DRIFT_FEATURES = [*_INPUTS, "recency"]

REQUEST_FEATURE_DRIFT = f"""{_SOURCE_CTES},
    known as (
        select name, avg(x) as train_mean, stddev_pop(x) as train_std, min(x) as low, max(x) as high
        from ({_unpivot_measures("features", "customer_id", _DRIFT_FEATURES)}) group by name)
    select name as feature_name, train_mean, train_std, avg(x) as request_mean,
        stddev_pop(x) as request_std,
        (avg(x) - train_mean) / if(low < high, train_std, 1) as mean_shift,
        avg((x < low or x > high)::int) as outside_share
    from (select unnest({_DRIFT_FEATURES}) as name)
    left join known using (name)
    left join ({_unpivot_measures("requests", "request_id", _DRIFT_FEATURES)}) using (name)
    group by name, train_mean, train_std, low, high
"""

_SCREENED_FEATURES = [*_INPUTS[:2], "recency", *_INPUTS[2:]]

FEATURE_LEAKAGE_SCREEN = f"""
with cells as (
    select data_set, customer_id, is_churned, unnest({_SCREENED_FEATURES}) as feature_name,
        unnest([{", ".join(f"{name}::double" for name in _SCREENED_FEATURES)}]) as value
    from (
        select 'source' as data_set, * from ({FEATURES})
        union all select 'joined', * from ({CUSTOMER_FEATURES_JOINED})
    )
), ranks as (
    select *, rank() over (partition by data_set, feature_name order by value nulls last)
        + (count(*) over (partition by data_set, feature_name, value) - 1) / 2 as place
    from cells
), areas as (
    select data_set, feature_name, count(value) as filled_rows,
        count(value) filter (is_churned = 1) as churned,
        sum(place) filter (is_churned = 1 and value is not null) as places
    from ranks group by all
), closest as (
    select a.data_set, a.feature_name, b.feature_name as closest_feature,
        corr(a.value, b.value) as correlation
    from cells a join cells b using (data_set, customer_id)
    where a.feature_name <> b.feature_name and a.value + b.value is not null
    group by 1, 2, 3
    having min(a.value) < max(a.value) and min(b.value) < max(b.value)
    qualify 1 = row_number() over (
        partition by a.data_set, a.feature_name
        order by round(abs(correlation), 12) desc, list_position({_SCREENED_FEATURES}, b.feature_name)
    )
)
select data_set, feature_name, filled_rows,
    (places - churned * (churned + 1) / 2) / nullif(churned * (filled_rows - churned), 0)
        as label_auc,
    closest_feature, correlation
from areas left join closest using (data_set, feature_name)
"""
