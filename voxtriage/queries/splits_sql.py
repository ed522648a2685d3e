"""DuckDB reference SQL for the deterministic split queries."""

from voxtriage.queries.shared_sql import FEATURE_LIST_MEANS, PATIENTS

TRAIN_VALIDATION_SPLIT = f"with {PATIENTS} select id, class, split from patients"

SPLIT_AND_RESAMPLE = f"""
with {FEATURE_LIST_MEANS}
select split, class, count(complete.id) as n_patients,
    if(split = 'training', max(n_patients) over (partition by split), n_patients) as n_rows,
    count(patients.id) - n_patients as n_incomplete
from (values ('training', 0), ('training', 1), ('validation', 0), ('validation', 1)) sides(split, class)
left join patients using (split, class) left join complete using (id) group by split, class"""

BALANCED_CLASS_WEIGHTS = f"""
with {PATIENTS}
select id, class, count(*) over () / (count(distinct class) over () * count(*) over (partition by class)) as weight
from patients where split = 'training'"""
