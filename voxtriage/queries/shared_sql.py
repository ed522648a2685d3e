"""DuckDB common table expressions (CTEs) shared by the ``*_sql`` modules."""

# Defines CTEs: columns, features, cells.
CELLS = """
columns as (select column_name, (row_number() over () - 1)::int as pos from (describe recordings)),
features as (select column_name as feature, pos from columns where column_name not in ('id', 'class')),
cells as (
    select id, class, generate_subscripts(row_values, 1) - 1 as pos, unnest(row_values) as x
    from (select id, class, list_value(*columns(*))::double[] as row_values from recordings)
)"""

# Defines CTE: patients (each patient's shuffled position, split and fold).
PATIENTS = """
shuffled as (
    select id, avg(class)::int as class, row_number() over (order by md5('10:' || id)) - 1 as place
    from recordings where id is not null group by id having avg(class) in (0, 1)
),
patients as (
    select *, if(place < ceil(count(*) over () / 5), 'validation', 'training') as split, place % 5 as fold
    from shuffled
)"""

# Extends CELLS and PATIENTS with: means (per id and column), matrix (means restricted to patients and features).
MEANS = f"""{CELLS}, {PATIENTS},
means as (
    select id, column_name, pos, count(*) filter (isfinite(x)) as n_values, avg(x) filter (isfinite(x)) as x
    from cells join columns using (pos) where id is not null group by all
),
matrix as (select * exclude (column_name, n_values) from means join features using (pos) join patients using (id))"""

# Extends MEANS with: listed_means, complete (ids with a value for every feature in the feature list).
FEATURE_LIST_MEANS = f"""{MEANS},
listed_means as (select id, feature, x from means join feature_list on feature = column_name),
complete as (select id from listed_means group by id having count(x) = count(*))"""

# Requires inputs (item, feature, x) and WITH RECURSIVE. Defines CTE: scores (model, item, z, score).
SCORES = """
ordered as (select item, list(x order by pos) as xs from inputs join feature_list using (feature) group by item),
splits as materialized (from tree_nodes join feature_list using (feature) where not is_leaf),
walk as (
    select model, item, tree, node, xs from tree_nodes, ordered where node = 0
    union all
    select model, item, tree, if(xs[pos + 1] <= threshold, left_node, right_node), xs
    from walk join splits using (model, tree, node)
),
terms as (
    select model, item, tree as pos, leaf_value as term
    from walk join tree_nodes using (model, tree, node) where is_leaf
    union all
    select model, item, pos, weight * x from inputs join model_weights using (feature) join feature_list using (feature)
),
scores as (
    select model, item, intercept + sum(term order by pos) as z,
        if(kind = 'forest', sum(term order by pos) / count(*), 1 / (1 + exp(-z))) as score
    from terms join saved_models using (model) group by model, item, kind, intercept
)"""

# Requires scored (subject, class, score).
# Defines CTEs: steps (one row per subject and distinct score), metrics (one row per subject).
METRICS = """
steps as (
    select subject, score, count(*) filter (class = 1) as positives, count(*) filter (class = 0) as negatives,
        sum(positives) over falling::bigint as positives_above, sum(negatives) over falling::bigint as negatives_above
    from scored group by subject, score window falling as (partition by subject order by score desc)
),
metrics as (
    select subject, sum(positives)::bigint as n_positive, sum(negatives)::bigint as n_negative,
        n_positive + n_negative as n_rows,
        sum(if(score > 0.5, positives, 0))::bigint as tp, sum(if(score > 0.5, negatives, 0))::bigint as fp,
        n_positive - tp as fn, n_negative - fp as tn,
        (tp + tn) / n_rows as accuracy, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) as f1,
        sum(negatives * (positives_above - positives / 2)) / nullif(n_positive * n_negative, 0) as roc_auc
    from steps group by subject
),
rounded as (
    select * replace (
        round(accuracy::decimal(18, 15), 4)::double as accuracy,
        round(f1::decimal(18, 15), 4)::double as f1,
        round(roc_auc::decimal(18, 15), 4)::double as roc_auc
    ) from metrics
)"""

# Requires metrics. Defines CTE: report (five rows per subject).
REPORT = """
sides as (
    select subject, 'Healthy' as row_name, tn as hits, tn + fn as named, tn + fp as support from metrics
    union all
    select subject, 'Affected', tp, tp + fp, tp + fn from metrics
),
classes as (
    select subject, row_name, coalesce(hits / nullif(named, 0), 0) as precision_score,
        coalesce(hits / nullif(support, 0), 0) as recall_score,
        coalesce(2 * hits / nullif(named + support, 0), 0) as f1_score, support
    from sides
),
report as (
    from classes
    union all
    select subject, 'accuracy', null, null, accuracy, n_rows from metrics
    union all
    select subject, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::bigint
    from classes group by subject
    union all
    select subject, 'weighted avg', weighted_avg(precision_score, support), weighted_avg(recall_score, support),
        weighted_avg(f1_score, support), sum(support)::bigint
    from classes group by subject
)"""
