"""DuckDB reference SQL for the catalog and feature importance queries."""

from voxtriage.queries.shared_sql import FEATURE_LIST_MEANS, METRICS, SCORES

FEATURE_CATALOG = "select count(*)::int as feature_count, list(feature order by pos) as features from feature_list"

MODEL_CATALOG = """
with used as (
    select model, feature from model_weights where weight <> 0
    union
    select model, feature from tree_nodes where not is_leaf
)
select model, kind, (select count(distinct tree)::int from tree_nodes where model = saved.model) as n_trees,
    (select count(*)::int from used where model = saved.model) as n_features_used,
    model in ('logistic_regression', 'random_forest', 'gradient_boosting') as servable
from saved_models saved"""

FEATURE_IMPORTANCE = """
with trees as (
    select model, tree, sum(gain) as total, count(*) over (partition by model) as n_trees
    from tree_nodes group by model, tree having total > 0
),
known as (
    select model, feature, sum(gain / total / n_trees) as importance
    from tree_nodes join trees using (model, tree) where not is_leaf group by all
    union all
    select model, feature, abs(weight) from model_weights
)
select model, feature, pos::int as pos, coalesce(importance, 0) as importance
from (from saved_models, feature_list) left join known using (model, feature)"""

TOP_FEATURE_IMPORTANCES = f"""
select model, row_number() over (partition by model order by importance desc, pos)::int as place, feature, importance
from ({FEATURE_IMPORTANCE}) qualify place <= 20"""

PERMUTATION_IMPORTANCE = f"""
with recursive {FEATURE_LIST_MEANS},
ring as (
    select id, class, coalesce(lead(id) over circle, first(id) over circle) as lender
    from patients join complete using (id) where split = 'validation' window circle as (order by md5('42:' || id))
),
variants as materialized (
    select row_number() over () as item, * from ring, (select feature as scrambled from feature_list union select '')
),
inputs as materialized (
    select item, feature, x from variants join listed_means using (id) where feature <> scrambled
    union all
    select item, feature, x from variants join listed_means on listed_means.id = lender and feature = scrambled
),
{SCORES},
scored as (select struct_pack(model, scrambled) as subject, class, score from scores join variants using (item)),
{METRICS}
select subject.model, subject.scrambled as feature, roc_auc,
    max(roc_auc) filter (feature = '') over (partition by subject.model) - roc_auc as auc_drop
from metrics qualify feature <> ''"""
