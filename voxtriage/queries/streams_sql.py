"""DuckDB reference SQL for the streaming jobs' output after all available input is processed."""

from voxtriage.queries.evaluation_sql import PATIENT_SCORES
from voxtriage.queries.exploration_sql import PATIENT_MEANS
from voxtriage.queries.requests_sql import SCORED_REQUESTS, PREDICT_BATCH_JOB
from voxtriage.queries.shared_sql import METRICS
from voxtriage.queries.trial_sql import VALID_SCORES
from voxtriage.queries.uploads_sql import LINES

PREDICT_STREAM_JOB = PREDICT_BATCH_JOB

STREAM_PATIENT_MEANS = PATIENT_MEANS

STREAM_REQUEST_HEALTH = f"""
with recursive {SCORED_REQUESTS}
select date_trunc('hour', received_at) as hour_start, status, count(*) as n_requests,
    count(*) filter (score > 0.5) as n_positive
from answers group by all"""

STREAM_INGEST_UPLOADS = f"""
with {LINES}
select site, received_at::date as upload_day, count(distinct upload_id) as n_uploads,
    count(*) filter (status = 'ok') as n_accepted, count(*) filter (status <> 'ok') as n_rejected
from uploads left join statuses using (upload_id) group by all"""

STREAM_PATIENT_RISK = f"""
with recursive {PATIENT_SCORES}
select id, count(*) as n_recordings, max(score) as probability, (probability > 0.5)::int as prediction
from recordings left join scores on item = id and model = 'logistic_regression' where id is not null group by id"""

STREAM_TRIAL_METRICS = f"""
with {VALID_SCORES},
scored as (select struct_pack(model, score_day := scored_at::date) as subject, class, score from usable),
{METRICS}
select subject.model, subject.score_day, tn, fp, fn, tp, accuracy, f1 from rounded"""
