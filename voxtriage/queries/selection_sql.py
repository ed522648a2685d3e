"""DuckDB reference SQL for the feature selection queries."""

from voxtriage.queries.shared_sql import MEANS


def _build_selection_ctes(
    cohorts_sql: str = "select 0 as cohort, id from patients",
    percents: str = "70",
    strength: str = "r",
) -> str:
    """Build the CTEs that run feature selection once per patient cohort and correlation threshold."""
    return f"""
with recursive {MEANS},
members as (select cohort, id, class, pos, x from matrix join ({cohorts_sql}) using (id)),
pairs as materialized (
    select cohort, a.pos as a, b.pos as b, count(a.x + b.x) as n_patients, nullif(corr(a.x, b.x), 'nan'::double) as r
    from members a join members b using (cohort, id) where a.pos < b.pos group by all
),
runs as (select distinct cohort, unnest([{percents}]) as pct from ({cohorts_sql})),
rivals as materialized (
    select cohort, pct, b, list(a) as earlier
    from pairs join runs using (cohort) where {strength} > pct / 100 group by all
),
walk as (
    select cohort, pct, (select max(pos) from features) as last, 1 as b, []::int[] as kept from runs
    union all
    select cohort, pct, last, b + 1, if(coalesce(list_has_any(kept, earlier), false), kept, list_append(kept, b))
    from walk left join rivals using (cohort, pct, b) where b <= last
),
survivors as materialized (select cohort, pct, unnest(kept) as pos from walk where b > last),
scaled as (
    select *, (x - min(x) over same) / nullif(max(x) over same - min(x) over same, 0) as mass
    from members window same as (partition by cohort, pos)
),
masses as (
    select cohort, pos, count(*) as n, sum(mass) as observed, n / sum(n) over same * sum(observed) over same as expected
    from scaled where x is not null group by cohort, pos, class window same as (partition by cohort, pos)
),
tests as (
    select cohort, pos, sum(n)::bigint as n_patients, sum((observed - expected) ** 2 / expected) as chi2
    from masses group by all
),
best as (
    from survivors join features using (pos) left join tests using (cohort, pos)
    qualify row_number() over (partition by cohort, pct order by round(chi2, 12) desc nulls last, pos) <= 30
),
selected as (
    select cohort, pct, feature, (row_number() over (partition by cohort, pct order by pos desc) - 1)::int as new_pos
    from best
)"""


_PRUNING_DECISIONS = """
select feature, survivors.pos is not null as kept,
    if(kept, row_number() over (partition by kept order by features.pos desc) - 1, null)::int as new_pos, dropped_by, r
from features left join survivors using (pos)
left join (
    select b as pos, arg_min(feature, a) as dropped_by, arg_min(r, a) as r
    from (select b, unnest(earlier) as a from rivals) join pairs using (a, b)
    join survivors on survivors.pos = a join features using (pos) group by b
) using (pos)"""

_NAMED_PAIRS = (
    "pairs join features first on first.pos = a join features second on second.pos = b"
)

_TRAINING_AND_ALL = "select 0 as cohort, id from patients where split = 'training' union all select 1, id from patients"

_LEAVE_ONE_FOLD_OUT = (
    "select cohort, id from patients join range(5) folds(cohort) on cohort <> fold"
)

PREPROCESS_JOB = f"""{_build_selection_ctes()}
select id, feature, new_pos as pos, class, x as mean_value from matrix join selected using (feature)"""

PREPROCESSING_FUNNEL = f"""{_build_selection_ctes()},
usable as (select id, class, split from matrix join selected using (feature) group by all having count(x) = count(*)),
counts as (
    select 1 as place, class, count(*) as n from recordings group by class
    union all select unnest([2, 3, 4]), class, count(*) from patients group by class
    union all select if(split = 'validation', 5, 6), class, count(*) from usable group by all
    union all select 7, class, max(count(*)) over () from usable where split = 'training' group by class
),
steps as (
    select unnest(range(1, 8))::int as place,
        unnest(['recordings', 'patients', 'uncorrelated', 'selected', 'validation', 'training', 'oversampled']) as step
)
select place, step,
    case when place < 3 then (select count(*) from features) when place = 3 then (select count(*) from survivors)
        else (select count(*) from selected) end::int as n_features,
    coalesce(max(n) filter (class = 0), 0) as n_class_0, coalesce(max(n) filter (class = 1), 0) as n_class_1
from steps left join counts using (place) group by place, step"""

CORRELATION_MATRIX = f"""{_build_selection_ctes()}
select first.feature as feature_a, second.feature as feature_b, n_patients, r from {_NAMED_PAIRS}"""

APPROX_CORRELATED_PAIRS = f"""{_build_selection_ctes()}
select first.feature as feature_a, second.feature as feature_b, r from {_NAMED_PAIRS} where r > 0.7"""

DROP_CORRELATED = _build_selection_ctes() + _PRUNING_DECISIONS

DROP_CORRELATED_ABSOLUTE = _build_selection_ctes(strength="abs(r)") + _PRUNING_DECISIONS

MINMAX_SCALE = f"""{_build_selection_ctes()}
select id, feature, if(x is null, null, coalesce(mass, 0)) as scaled from scaled join features using (pos)"""

CHI2_SCORES = f"""{_build_selection_ctes()}
select feature, coalesce(n_patients, 0) as n_patients, chi2,
    row_number() over (order by round(chi2, 12) desc nulls last, pos desc)::int as place
from features left join tests using (pos)"""

SELECT_K_BEST = f"""{_build_selection_ctes()}
select feature, (row_number() over (order by top.pos) - 1)::int as pos, chi2
from (from features left join tests using (pos) order by round(chi2, 12) desc nulls last, pos desc limit 30) top"""

CORRELATION_THRESHOLD_SWEEP = f"""{_build_selection_ctes(percents="50, 60, 70, 80, 90")}
select pct as threshold_pct, (select count(*)::int from survivors where pct = chosen.pct) as n_kept,
    list(feature order by new_pos) as selected,
    count(*) filter (feature in (select feature from selected where pct = 70))::int as n_shared
from selected chosen group by pct"""

LEAK_FREE_SELECTION = f"""{_build_selection_ctes(_TRAINING_AND_ALL)}
select feature, max(new_pos) filter (cohort = 0) as training_pos, max(new_pos) filter (cohort = 1) as all_pos
from selected group by feature"""

SELECTION_STABILITY = f"""{_build_selection_ctes(_LEAVE_ONE_FOLD_OUT)}
select feature, count(new_pos)::int as times_selected, count(*)::int as times_kept
from survivors join features using (pos) left join selected using (cohort, feature)
group by feature having times_selected > 0"""
