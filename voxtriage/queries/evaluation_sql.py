"""DuckDB reference SQL for the evaluation queries."""

from voxtriage.queries.shared_sql import (
    CELLS,
    FEATURE_LIST_MEANS,
    METRICS,
    REPORT,
    SCORES,
)

# Defines the `scores` CTE for all patients with no missing features, whether or not they have a diagnosis.
PATIENT_SCORES = f"""{FEATURE_LIST_MEANS},
inputs as materialized (select id as item, feature, x from listed_means join complete using (id)),
{SCORES}"""

_VALIDATION_SCORES = f"""{FEATURE_LIST_MEANS},
held_out as (from patients join complete using (id) where split = 'validation'),
inputs as materialized (select id as item, feature, x from listed_means join held_out using (id)),
{SCORES}"""

_RANKED = f"""{_VALIDATION_SCORES},
scored as (select model as subject, class, score from scores join held_out on id = item),
{METRICS},
ranked as (
    select model, coalesce(n_rows, 0) as n_patients, coalesce(tn, 0) as tn, coalesce(fp, 0) as fp,
        coalesce(fn, 0) as fn, coalesce(tp, 0) as tp, accuracy, coalesce(f1, 0) as f1, roc_auc,
        row_number() over (order by roc_auc desc nulls last, model)::int as place
    from saved_models left join rounded on subject = model
)"""

EVALUATE_JOB = f"with recursive {_RANKED} select * exclude (place), place = 1 as is_best from ranked"

EVALUATE_ONE_MODEL_JOB = f"""
with recursive {_RANKED}, {REPORT}
select row_name, subject as model, precision_score, recall_score, f1_score, support
from report where subject = 'logistic_regression'"""

REPORT_JOB = f"""
with recursive {_RANKED}
select model, place,
    array_to_string([upper(w[1]) || lower(w[2:]) for w in regexp_split_to_array(model, '[_ ]')], ' ') as display_name,
    accuracy, f1, roc_auc, place = 1 as is_best, model = 'logistic_regression' as recommended,
    (select count(*)::int from feature_list) as n_features,
    (select string_agg(feature, ', ' order by pos) from feature_list) as features
from ranked"""

SCORE_PATIENTS = f"""
with recursive {PATIENT_SCORES}
select model, item as id, score as probability, (score > 0.5)::int as prediction
from (select distinct model, id as item from saved_models, listed_means) left join scores using (model, item)"""

SCORE_RECORDINGS = f"""
with recursive {CELLS},
numbered as materialized (
    select row_number() over () as item, id, list_value(*columns(*))::double[] as row_values
    from recordings where id is not null
),
inputs as materialized (
    select item, feature, row_values[features.pos + 1] as x from numbered, features join feature_list using (feature)
    qualify bool_and(coalesce(isfinite(x), false)) over (partition by item)
),
{SCORES}
select model, id, count(*) as n_scored, count(*) filter (score > 0.5) as n_positive, avg(score) as mean_probability,
    min(score) as min_probability, max(score) as max_probability, n_positive in (0, n_scored) as unanimous
from scores join numbered using (item) group by model, id"""

DECISION_SCORE_FALLBACK = f"""
with recursive {PATIENT_SCORES}
select model, item as id, z as decision_score, (z > 0)::int as prediction, round(score, 4) as probability_positive,
    round(1 - probability_positive, 4) as probability_healthy
from scores join saved_models using (model) where kind = 'margin'"""

MISSED_PATIENTS = f"""
with recursive {_VALIDATION_SCORES}
select id, list(model order by model) filter (score <= 0.5) as missed_by, bool_and(score <= 0.5) as missed_by_all,
    min(score) as min_probability, max(score) as max_probability
from scores join held_out on id = item where class = 1 group by id having bool_or(score <= 0.5)"""

METRICS_BY_GENDER = f"""
with recursive {_VALIDATION_SCORES},
scored as (
    select struct_pack(model, gender := x::int) as subject, class, score
    from scores join held_out on id = item join means using (id) where column_name = 'gender' and x in (0, 1)
),
{METRICS}
select subject.model, subject.gender, n_rows as n_patients, accuracy, tp / nullif(n_positive, 0) as sensitivity,
    tn / nullif(n_negative, 0) as specificity, roc_auc
from metrics"""
