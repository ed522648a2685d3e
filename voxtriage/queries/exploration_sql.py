"""DuckDB reference SQL for the exploration queries."""

from voxtriage.queries.shared_sql import CELLS, MEANS

EXPLORE_JOB = f"""
with {CELLS}
select count(*) as n_rows, (select count(*)::int from columns) as n_columns,
    (select count(*) from cells where x is null or isnan(x)) as missing_cells,
    count(*) filter (class = 1) as n_class_1, count(*) filter (class = 0) as n_class_0,
    round(1000 * n_class_1 / nullif(count(class), 0)) / 10 as pct_class_1,
    round(1000 * n_class_0 / nullif(count(class), 0)) / 10 as pct_class_0
from recordings"""

COLUMN_PROFILE = f"""
with {CELLS}
select column_name, columns.pos, count(cells.pos) filter (x is null or isnan(x)) as n_missing,
    count(*) filter (isinf(x)) as n_infinite, count(*) filter (isfinite(x)) as n_finite,
    min(x) filter (isfinite(x)) as min_value, max(x) filter (isfinite(x)) as max_value,
    coalesce(min_value = max_value, false) as is_constant
from columns left join cells using (pos) group by column_name, columns.pos"""

CLASS_DISTRIBUTION = """
select class, case class when 1 then 'Affected' when 0 then 'Healthy' end as label, count(*) as n_rows,
    round(1000 * n_rows / sum(n_rows) over ()) / 10 as pct,
    row_number() over (order by n_rows desc, class)::int as place
from recordings where class is not null group by class"""

CORRELATION_HEATMAP = f"""
with {CELLS},
first_cells as (
    select row_no, unnest(range(20)) as pos, unnest(row_values[1:20]) as raw
    from (select row_number() over () as row_no, list_value(*columns(*))::double[] as row_values from recordings)
),
named as (select row_no, column_name, if(isfinite(raw), raw, null) as x from first_cells join columns using (pos))
select a.column_name as column_a, b.column_name as column_b, count(a.x + b.x) as n_rows,
    nullif(corr(a.x, b.x), 'nan'::double) as r
from named a join named b using (row_no) group by all"""

PATIENT_LABEL_AUDIT = """
select id, if(count(class) = 0, 'no_class', 'unclear_class') as problem, avg(class) as mean_class,
    count(*) as n_recordings, count(*) filter (class = 1) as n_class_1, count(*) filter (class = 0) as n_class_0,
    count(*) - count(class) as n_unlabelled
from recordings where id is not null group by id having mean_class is null or mean_class not in (0, 1)"""

PATIENT_MEANS = f"with {MEANS} select id, column_name, n_values, x as mean_value from means where column_name <> 'id'"
