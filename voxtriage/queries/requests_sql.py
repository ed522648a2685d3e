"""DuckDB reference SQL for the request queries."""

from voxtriage.queries.shared_sql import CELLS, FEATURE_LIST_MEANS, SCORES

# Defines the CTEs `verdicts` (validation status per request), `vectors` (features of well-formed requests)
# and `inputs` (features of valid requests).
_VALIDATED_REQUESTS = """
requests as (select distinct *, if(json_valid(body), body, null)::json as document from predict_requests),
members as (
    select request_id, key, arg_max(value, place) as value
    from (
        select request_id, unnest(json_keys(document)) as key, unnest(json_extract(document, '$.*')::text[]) as value,
            generate_subscripts(json_keys(document), 1) as place
        from requests where json_type(document) = 'OBJECT'
    ) group by all
),
objects as (from members where key = 'features' and json_type(value) = 'OBJECT'),
entries as (
    select request_id, feature, if(json_type(entry) in ('DOUBLE', 'BIGINT', 'UBIGINT'), entry::double, null) as x
    from (
        select request_id, unnest(json_keys(value)) as feature, unnest(json_extract(value, '$.*')::text[]) as entry,
            generate_subscripts(json_keys(value), 1) as place
        from objects
    ) qualify place = max(place) over (partition by request_id, feature)
),
well_formed as (select request_id from objects except select request_id from entries where isfinite(x) is not true),
vectors as (from (from well_formed, feature_list) left join entries using (request_id, feature)),
asked as (
    select request_id, coalesce(list(feature order by pos) filter (x is null), []) as absent,
        if(max(key) is null, 'logistic_regression', max(value) ->> '$') as name
    from vectors left join (from members where key = 'model') using (request_id) group by request_id
),
verdicts as materialized (
    select request_id, received_at, caller, absent, name,
        case when absent is null then 'malformed'
            when name is null or name not in ('logistic_regression', 'random_forest', 'gradient_boosting')
                then 'bad_model'
            when name not in (select model from saved_models) then 'unavailable'
            when len(absent) > 0 then 'missing_features' else 'ok' end as status
    from requests left join asked using (request_id)
),
inputs as materialized (
    select request_id as item, feature, x from vectors join verdicts using (request_id) where status = 'ok'
)"""

# Defines the `answers` CTE: validation results joined with the requested model's score for each valid request.
SCORED_REQUESTS = f"""{_VALIDATED_REQUESTS}, {SCORES},
answers as (from verdicts left join scores on item = request_id and model = name)"""

PREDICT_BATCH_JOB = f"""
with recursive {SCORED_REQUESTS}
select request_id, status, model, (score > 0.5)::int as prediction, ['Healthy', 'Affected'][prediction + 1] as label,
    round(score, 4) as probability_positive, round(1 - score, 4) as probability_healthy
from answers"""

VALIDATE_REQUESTS = f"""
with {_VALIDATED_REQUESTS}
select request_id, status, case status when 'ok' then 200 when 'unavailable' then 503 else 422 end as code,
    if(status in ('malformed', 'bad_model'), null, name) as model,
    if(status = 'missing_features', absent, []) as missing
from verdicts"""

REQUEST_FEATURE_VECTORS = f"""
with {_VALIDATED_REQUESTS}
select request_id, pos::int as pos, feature, x as feature_value from vectors"""

MISSING_FEATURE_REPORT = f"""
with {_VALIDATED_REQUESTS}
select caller, feature, count(*) as n_requests, min(received_at) as first_seen, max(received_at) as last_seen
from (select *, unnest(absent) as feature from verdicts where status = 'missing_features') group by all"""

REQUEST_MODEL_AGREEMENT = f"""
with recursive {_VALIDATED_REQUESTS}, {SCORES},
compared as (
    select a.model as model_a, b.model as model_b, a.score as first, b.score as second
    from scores a join scores b using (item)
)
select model_a, model_b, count(first) as n_requests, count(*) filter (first > 0.5 and second <= 0.5) as only_a,
    count(*) filter (first <= 0.5 and second > 0.5) as only_b, avg(abs(first - second)) as mean_difference
from (select a.model as model_a, b.model as model_b from saved_models a join saved_models b on a.model < b.model)
left join compared using (model_a, model_b) group by all"""

REQUEST_RANGE_CHECK = f"""
with {_VALIDATED_REQUESTS}, {CELLS},
ranges as (
    select feature, min(x) as min_value, max(x) as max_value
    from cells join features using (pos) where isfinite(x) group by feature
)
select feature, min_value, max_value, count(x) as n_requests, count(*) filter (x < min_value) as n_below,
    count(*) filter (x > max_value) as n_above
from feature_list left join ranges using (feature) left join inputs using (feature) group by all"""

EXPLAIN_REQUESTS = f"""
with {_VALIDATED_REQUESTS}, {FEATURE_LIST_MEANS},
baselines as (
    select feature, avg(x) as baseline from listed_means join complete using (id) join patients using (id) group by all
),
contributions as (
    select request_id, feature, pos, weight * (x - baseline) as contribution
    from inputs join verdicts on item = request_id join baselines using (feature) join feature_list using (feature)
    join model_weights using (feature) join saved_models using (model) where model = name and kind = 'linear'
)
select request_id, row_number() over (partition by request_id order by abs(contribution) desc, pos)::int as place,
    feature, contribution
from contributions qualify place <= 3"""
