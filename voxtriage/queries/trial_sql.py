"""DuckDB reference SQL for the field trial queries with exact results."""

from voxtriage.queries.shared_sql import METRICS, REPORT

# Check for NaN explicitly: Parquet statistics ignore NaN, and DuckDB may use them to optimize away the range filter.
VALID_SCORES = "usable as (from trial_scores where class in (0, 1) and score between 0 and 1 and not isnan(score))"

_PER_MODEL = f"{VALID_SCORES}, scored as (select model as subject, class, score from usable), {METRICS}"

CONFUSION_MATRIX = f"""
with {_PER_MODEL}
select subject as model, unnest([0, 0, 1, 1]) as true_class, unnest([0, 1, 0, 1]) as predicted_class,
    unnest([tn, fp, fn, tp]) as n_rows
from metrics"""

ACCURACY_AND_F1 = f"""
with {_PER_MODEL}
select subject as model, n_rows, (select count(*) from trial_scores t where t.model = subject) - n_rows as n_skipped,
    accuracy, f1
from rounded"""

CLASSIFICATION_REPORT = (
    f"with {_PER_MODEL}, {REPORT} select * rename (subject as model) from report"
)

CALIBRATION_TABLE = f"""
with {VALID_SCORES}
select model, len([step for step in range(1, 10) if step / 10 <= score])::int as bin, count(*) as n_rows,
    avg(score) as mean_score, avg(class) as positive_share, avg((score - class) ** 2) as brier
from usable group by all"""

ROC_AUC = f"with {_PER_MODEL} select subject as model, n_positive, n_negative, roc_auc from metrics"

ROC_CURVE = f"""
with {_PER_MODEL}
select subject as model, score as threshold, positives_above as tp, negatives_above as fp,
    positives_above / nullif(n_positive, 0) as tpr, negatives_above / nullif(n_negative, 0) as fpr
from steps join metrics using (subject)"""

SCREENING_THRESHOLD = f"""
select model, threshold, tp, fp, tpr as sensitivity, 1 - fpr as specificity from ({ROC_CURVE})
where tpr >= 0.95 qualify threshold = max(threshold) over (partition by model)"""

METRIC_COMPARISON = f"""
with {_PER_MODEL}
select *, round(max(metric_value) over (partition by metric) - metric_value, 4) as behind_best
from (
    select subject as model, unnest(['accuracy', 'f1', 'roc_auc']) as metric,
        unnest([accuracy, f1, roc_auc]) as metric_value
    from rounded
)"""

LEADERBOARD = f"""
with {_PER_MODEL}
select subject as model, row_number() over (order by roc_auc desc nulls last, subject)::int as place,
    accuracy, f1, roc_auc, place = 1 as is_best
from rounded"""

PATIENT_LEVEL_METRICS = f"""
with {VALID_SCORES},
scored as (
    select model as subject, avg(class) as class, round(avg(score), 12) as score
    from usable where id is not null group by model, id having avg(class) in (0, 1)
),
{METRICS}
select subject as model, n_rows as n_patients, accuracy, f1, roc_auc from rounded"""
