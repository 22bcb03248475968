"""DuckDB SQL equivalents of the hold-out evaluation queries."""

from lapsewatch.queries.common_sql import risk_tier_sql

_PROBABILITY_PCT = "round_even(score * 10000, 0) / 100"

_CASES_CTE = """
    with cases as (
        select *, (score > 0.5)::int as predicted
        from holdout_scores where actual in (0, 1) and score between 0 and 1),
    models as (
        select model_name, count(*) as n, sum(actual)::bigint as churners from cases group by all),
    steps as (
        select model_name, row_number() over w as point_no, score,
            (sum(sum(actual)) over w)::bigint as tp, (sum(sum(1 - actual)) over w)::bigint as fp
        from cases group by model_name, score
        window w as (partition by model_name order by score desc)),
    classes as (
        select model_name, class, count(*) filter (actual = class) as support,
            count(*) filter (actual = class and predicted = class) as hits,
            coalesce(hits / nullif(count(*) filter (predicted = class), 0), 0) as p,
            coalesce(hits / nullif(support, 0), 0) as r,
            coalesce(2 * p * r / nullif(p + r, 0), 0) as f1
        from (select *, unnest([0, 1]) as class from cases) group by 1, 2)
"""

CONFUSION_MATRIX = f"""{_CASES_CTE}
    select model_name, actual, predicted, count(case_id) as num_cases
    from (select model_name, unnest([0, 0, 1, 1]) as actual, unnest([0, 1, 0, 1]) as predicted
          from models)
    left join cases using (model_name, actual, predicted) group by all
"""

CLASSIFICATION_REPORT = f"""{_CASES_CTE}
    select model_name, if(class = 1, 'Churned', 'Active') as report_line, p as precision_score,
        r as recall_score, f1 as f1_score, support
    from classes
    union all select model_name, 'accuracy', null, null, sum(hits) / sum(support),
        sum(support)::bigint from classes group by 1
    union all select model_name, 'macro avg', avg(p), avg(r), avg(f1), sum(support)::bigint
        from classes group by 1
    union all select model_name, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support),
        weighted_avg(f1, support), sum(support)::bigint from classes group by 1
"""

ROC_CURVE = f"""{_CASES_CTE}
    select model_name, point_no, score as threshold, tp, fp, tp / nullif(churners, 0) as tpr,
        fp / nullif(n - churners, 0) as fpr
    from (from steps union all select model_name, 0, null, 0, 0 from models)
    join models using (model_name)
"""

MODEL_COMPARISON = f"""{_CASES_CTE}
    select model_name, n as num_cases, r as churn_recall, p as churn_precision, f1 as churn_f1,
        accuracy,
        (ranks - churners * (churners + 1) / 2) / nullif(churners * (n - churners), 0) as roc_auc
    from (
        select model_name, avg((actual = predicted)::int) as accuracy, sum(actual * place) as ranks
        from (
            select *, rank() over (partition by model_name order by score)
                + (count(*) over (partition by model_name, score) - 1) / 2 as place
            from cases)
        group by 1)
    join models using (model_name) join classes using (model_name) where class = 1
"""

RECALL_TARGET_CUTOFFS = f"""{_CASES_CTE}
    select model_name, target_pct, score as cutoff, tp + fp as flagged_cases, tp as caught_churners,
        tp / churners as churn_recall, tp / (tp + fp) as churn_precision
    from steps join (select *, unnest([80, 90, 95]) as target_pct from models) using (model_name)
    where churners > 0 and 100 * tp >= target_pct * churners
    qualify row_number() over (partition by model_name, target_pct order by point_no) = 1
"""

SCORE_DECILE_GAINS = f"""{_CASES_CTE}
    select model_name, (10 * (place - 1) // n + 1)::int as decile, count(*) as num_cases,
        sum(actual)::bigint as churned_cases, min(score) as lowest_score,
        sum(sum(actual)) over (partition by model_name order by decile) / nullif(churners, 0)
            as cumulative_recall,
        avg(actual) / nullif(churners / n, 0) as lift
    from (
        select *, row_number() over (partition by model_name order by score desc, case_id) as place
        from cases)
    join models using (model_name) group by model_name, decile, n, churners
"""

RISK_TIER_OUTCOMES = f"""{_CASES_CTE}
    select model_name, churn_risk_level, count(score) as num_cases,
        count(*) filter (actual = 1) as churned_cases, avg(actual) as churn_rate,
        avg(score) as mean_score, churned_cases / nullif(churners, 0) as share_of_churners
    from (select *, unnest(['HIGH', 'MEDIUM', 'LOW']) as churn_risk_level from models)
    left join (select *, {risk_tier_sql(_PROBABILITY_PCT)} as churn_risk_level from cases)
        using (model_name, churn_risk_level)
    group by model_name, churn_risk_level, churners
"""

SCORE_CALIBRATION = f"""{_CASES_CTE}
    select model_name, if(score = 1, 10, floor(score * 10) + 1)::int as score_band,
        count(*) as num_cases, avg(score) as mean_score, avg(actual) as churn_rate,
        avg(pow(score - actual, 2)) as brier_score
    from cases group by 1, 2
"""

RETENTION_ACTIONS = f"""
    select case_id, model_name, {_PROBABILITY_PCT} as churn_probability_pct,
        {risk_tier_sql(_PROBABILITY_PCT)} as churn_risk_level,
        case churn_risk_level when 'HIGH' then 'Immediate retention offer'
            when 'MEDIUM' then 'Send re-engagement email' else 'No action needed' end
            as recommendation,
        (score > 0.5)::int as churn_prediction,
        if(score > 0.5, 'High Risk - Trigger Retention Offer', 'Low Risk') as risk_status
    from holdout_scores where score between 0 and 1
"""
