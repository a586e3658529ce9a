"""DuckDB SQL for the service monitoring reports."""

from shelfwright.plans.labels.sql import KEY, LOGGED_ANSWERS, VALID_REVIEWS

HOURLY_HEALTH = """
SELECT service, date_trunc('hour', called_at) AS hour_start, count(*) AS calls,
       count(*) FILTER (status_code IS NULL) AS no_reply,
       count(*) FILTER (status_code <> 200) AS bad_status,
       avg(elapsed_ms) AS mean_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
FROM (SELECT DISTINCT * FROM service_replies) GROUP BY ALL
"""

OUTAGES = f"""
WITH bad_hours AS (
    SELECT *, lag(hour_start) OVER (PARTITION BY service ORDER BY hour_start)
              IS DISTINCT FROM hour_start - INTERVAL 1 HOUR AS starts_run
    FROM ({HOURLY_HEALTH}) WHERE (no_reply + bad_status) * 2 > calls
)
SELECT service, min(hour_start) AS started_at, max(hour_start) + INTERVAL 1 HOUR AS ended_at,
       CAST(sum(calls) AS BIGINT) AS calls, CAST(sum(no_reply + bad_status) AS BIGINT) AS failed_calls
FROM (SELECT *, count_if(starts_run) OVER (PARTITION BY service ORDER BY hour_start) AS run
      FROM bad_hours)
GROUP BY service, run
"""

AGREEMENT_WITH_HISTORY = f"""
SELECT subject_id, count(*) AS calls, count(*) FILTER (a.label_id <> 0) AS answered,
       count(given) FILTER (a.label_id <> 0) AS compared,
       count(*) FILTER (list_contains(given, a.label_id)) AS agreed,
       agreed / nullif(compared, 0) AS agreement
FROM ({LOGGED_ANSWERS}) a JOIN questions USING (doc_id)
LEFT JOIN (SELECT {KEY}, list(label_id) AS given FROM ({VALID_REVIEWS}) GROUP BY ALL) USING ({KEY})
GROUP BY subject_id
"""

AVOIDABLE_CALLS = f"""
SELECT CAST(called_at AS DATE) AS day, count(*) AS calls,
       count(*) FILTER (kind = 'unknown_document') AS unknown_document,
       count(*) FILTER (kind = 'in_history') AS in_history,
       count(*) FILTER (kind = 'already_answered') AS already_answered,
       count(*) FILTER (kind = 'needed') AS needed
FROM (
    SELECT called_at, CASE
        WHEN q.doc_id IS NULL THEN 'unknown_document'
        WHEN reviewed AND book_id <> 0 THEN 'in_history'
        WHEN subject_id IS NOT NULL AND question_text IS NOT NULL AND bool_or(a.label_id <> 0) OVER (
            PARTITION BY subject_id, question_text ORDER BY called_at, call_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 'already_answered'
        ELSE 'needed' END AS kind
    FROM ({LOGGED_ANSWERS}) a LEFT JOIN questions q ON q.doc_id = a.doc_id
    LEFT JOIN (SELECT DISTINCT {KEY}, true AS reviewed FROM ({VALID_REVIEWS})) USING ({KEY})
)
GROUP BY day
"""

SORTED_LATENCIES = """
SELECT service, CAST(called_at AS DATE) AS day, list(elapsed_ms ORDER BY elapsed_ms) AS latencies
FROM (SELECT DISTINCT * FROM service_replies) WHERE elapsed_ms IS NOT NULL GROUP BY ALL
"""

EXACT_LABEL_COUNTS = f"""
SELECT label_id, count(*) AS calls FROM ({LOGGED_ANSWERS}) WHERE label_id <> 0 GROUP BY label_id
"""
