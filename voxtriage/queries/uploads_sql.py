"""DuckDB reference SQL for the upload queries."""

from voxtriage.queries.shared_sql import CELLS

# Defines CTEs: uploads, header, fields, statuses, accepted (column names and values of the valid lines).
LINES = r"""
uploads as (select distinct * from csv_uploads),
lines as (
    select upload_id, (generate_subscripts(parts, 1) - 1)::int as line_no, string_split(unnest(parts), ',') as line
    from (select upload_id, [l for l in regexp_split_to_array(content, '\r?\n') if l <> ''] as parts from uploads)
),
tokens as (
    select upload_id, line_no, len(line) as width, (generate_subscripts(line, 1) - 1)::int as slot,
        trim(unnest(line), ' ') as token
    from lines
),
header as (select upload_id, width as header_width, slot, token as column_name from tokens where line_no = 0),
fields as (
    select *, token in ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') as is_missing,
        if(regexp_full_match(token, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(token as double), null) as x,
        if(regexp_full_match(token, '[+-]?\d+'), try_cast(token as bigint), null) as whole,
        is_missing or coalesce(isfinite(x), false) as is_readable,
        slot = min(slot) over (partition by upload_id, column_name) as is_first
    from tokens left join header using (upload_id, slot) where line_no > 0
),
statuses as (
    select upload_id, line_no, max(whole) filter (is_first and column_name = 'id') as id,
        max(x) filter (is_first and column_name = 'class') as class, count(*) filter (is_missing)::int as n_missing,
        case when max(width) <> max(header_width) then 'bad_width' when not bool_and(is_readable) then 'bad_number'
            when id is null then 'no_id' else 'ok' end as status
    from fields group by upload_id, line_no
),
accepted as (
    select upload_id, line_no, column_name as feature, x
    from fields join statuses using (upload_id, line_no) where is_first and status = 'ok'
)"""

_ALIGNED = f"""{LINES},
aligned as (
    select upload_id, line_no, pos::int as pos, id, feature, x as feature_value,
        accepted.line_no is null as column_absent
    from (from statuses, feature_list where status = 'ok') left join accepted using (upload_id, line_no, feature)
)"""

INGEST_CSV_JOB = f"""
with {LINES}
select upload_id, line_no, status, if(status = 'ok', id, null) as id, if(status = 'ok', class, null) as class,
    if(status = 'ok', n_missing, null) as n_missing
from statuses"""

INFER_CSV_SCHEMA = f"""
with {LINES}
select upload_id, slot as pos, header.column_name,
    case when not coalesce(bool_and(is_readable), false) then 'string'
        when count(whole) = count(token) then 'bigint' else 'double' end as inferred_type,
    count(token) as n_lines, count(*) filter (is_missing) as n_missing
from header left join (from fields where width = header_width) using (upload_id, slot) group by all"""

ALIGN_TO_FEATURE_LIST = f"with {_ALIGNED} from aligned"

SCORE_UPLOADS = f"""
with {_ALIGNED}
select upload_id, line_no, id, coalesce(list(feature order by pos) filter (feature_value is null), []) as missing,
    if(len(missing) = 0, 1 / (1 + exp(-max(intercept) - sum(weight * feature_value))), null) as probability,
    (probability > 0.5)::int as prediction
from aligned
left join (from model_weights join saved_models using (model) where model = 'logistic_regression') using (feature)
group by upload_id, line_no, id"""

UPSERT_PATIENT_MEANS = f"""
with {LINES}, {CELLS},
kept as (select feature from feature_list union all select 'class'),
both_sources as (
    select id, feature, x, false as is_new from cells join columns using (pos) join kept on feature = column_name
    union all
    select id, feature, x, true
    from (from statuses, kept where status = 'ok') left join accepted using (upload_id, line_no, feature)
)
select id, feature as column_name, count(*) filter (isfinite(x)) as n_values, avg(x) filter (isfinite(x)) as mean_value,
    case when bool_and(is_new) then 'inserted' when bool_or(is_new) then 'updated' else 'unchanged' end as merge_action
from both_sources where id is not null group by all"""
