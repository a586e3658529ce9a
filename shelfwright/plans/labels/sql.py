"""DuckDB SQL equivalents of the label queries, reproducing the offline model's predictions."""

from shelfwright.functions.sql import json_id_sql, parse_id_sql, parse_strict_json_sql
from shelfwright.plans.books.sql import REQUESTS

KEY = "book_id, test_id, question_no"

VALID_REVIEWS = """
SELECT DISTINCT * FROM label_history
WHERE book_id IS NOT NULL AND test_id IS NOT NULL AND question_no IS NOT NULL AND label_id <> 0
"""


def build_decisions_sql(documents_sql: str) -> str:
    """Build SQL that selects the unlabeled rows of `documents_sql` with their route and new label."""
    return f"""
    SELECT *, CASE route
        WHEN 'history' THEN history_label
        WHEN 'no_text' THEN 0
        WHEN 'model' THEN CASE WHEN abs(subject_id + length(question_text)) % 10 <= 2 THEN 0
                               ELSE subject_id * 1000 + length(question_text) END
        END AS new_label_id
    FROM (
        SELECT *, CASE
            WHEN coalesce(book_id, 0) = 0 OR test_id IS NULL OR question_no IS NULL
                THEN 'skip_missing_key'
            WHEN history_label IS NOT NULL THEN 'history'
            WHEN coalesce(subject_id, 0) = 0 THEN 'skip_no_subject'
            WHEN question_text IS NULL THEN 'no_text'
            ELSE 'model' END AS route
        FROM ({documents_sql}) LEFT JOIN (
            SELECT {KEY}, min(label_id) AS history_label FROM ({VALID_REVIEWS}) GROUP BY ALL
        ) USING ({KEY})
        WHERE coalesce(label_id, 0) = 0
    )
    """


DECIDED_DOCUMENTS = build_decisions_sql("SELECT * FROM questions")

BACKFILL_DECISIONS = f"""
SELECT doc_id, route, new_label_id, new_label_id IS NOT NULL AS updated FROM ({DECIDED_DOCUMENTS})
"""

WRITE_BACK_REPORT = (
    f"SELECT *, CAST(NULL AS VARCHAR) AS error FROM ({BACKFILL_DECISIONS})"
)

BACKFILLED_INDEX = f"""
SELECT q.* REPLACE (coalesce(d.new_label_id, q.label_id) AS label_id)
FROM questions q LEFT JOIN ({BACKFILL_DECISIONS}) d ON d.doc_id = q.doc_id
"""

SCOPE_ANSWERS = f"""
WITH asked AS (
    SELECT request_id, {parse_id_sql("subject_param")} AS subject_id,
           {parse_id_sql("book_param")} AS book_id,
           (subject_param IS NULL OR subject_id IS NOT NULL)
               AND (book_param IS NULL OR book_id IS NOT NULL) AS accepted
    FROM ({REQUESTS}) WHERE endpoint = 'backfill'
)
SELECT request_id, 'ok' AS status, a.subject_id, a.book_id,
       count(d.doc_id) AS processed_count, count(d.new_label_id) AS updated_count
FROM asked a LEFT JOIN ({DECIDED_DOCUMENTS}) d
  ON (coalesce(a.subject_id, 0) = 0 OR a.subject_id = d.subject_id)
 AND (coalesce(a.book_id, 0) = 0 OR a.book_id = d.book_id)
WHERE accepted GROUP BY ALL
UNION ALL BY NAME
SELECT request_id, 'bad_request' AS status FROM asked WHERE NOT accepted
"""

DRY_RUN = f"""
SELECT subject_id, count(*) AS processed,
       count(*) FILTER (route = 'skip_missing_key') AS skip_missing_key,
       count(*) FILTER (route = 'history') AS from_history,
       count(*) FILTER (route = 'skip_no_subject') AS skip_no_subject,
       count(*) FILTER (route = 'no_text') AS no_text,
       count(*) FILTER (route = 'model') AS to_model,
       count(DISTINCT question_text) FILTER (route = 'model') AS model_inputs
FROM ({DECIDED_DOCUMENTS}) GROUP BY subject_id
"""

MODEL_REQUESTS = f"""
SELECT doc_id, 'https://model.example/predict?soru_metni='
    || replace(replace(replace(url_encode(question_text), '%20', '+'), '%2A', '*'), '~', '%7E')
    || '&ders_id=' || subject_id AS url
FROM ({DECIDED_DOCUMENTS}) WHERE route = 'model'
"""

PREDICTIONS = """
SELECT doc_id, CASE digit WHEN 0 THEN 500 WHEN 2 THEN NULL ELSE 200 END AS status_code,
       CASE WHEN digit <= 2 THEN 0
            ELSE subject_id * 1000 + length(question_text) END AS predicted_label_id
FROM (SELECT *, abs(subject_id + length(question_text)) % 10 AS digit FROM questions)
WHERE subject_id <> 0 AND question_text IS NOT NULL
"""

LOGGED_ANSWERS = f"""
SELECT call_id, called_at, doc_id,
       CASE WHEN status_code IS NULL THEN 'no_reply' WHEN status_code <> 200 THEN 'bad_status'
            WHEN reply IS NULL THEN 'bad_json' WHEN label <> 0 THEN 'labeled'
            ELSE 'no_label' END AS outcome,
       CASE WHEN outcome = 'labeled' THEN label ELSE 0 END AS label_id
FROM (
    SELECT *, {json_id_sql("json_extract(reply, '$.result.kazanim_id')")} AS label
    FROM (SELECT DISTINCT *, {parse_strict_json_sql("body")} AS reply
          FROM service_replies WHERE service = 'model')
)
"""

REPLY_LABELS = f"SELECT * EXCLUDE (called_at) FROM ({LOGGED_ANSWERS})"

UPDATE_OUTCOMES = f"""
SELECT a.doc_id, q.label_id AS old_label_id, a.label_id AS new_label_id,
       q.doc_id IS NOT NULL AS applied
FROM ({LOGGED_ANSWERS}) a LEFT JOIN questions q ON q.doc_id = a.doc_id
WHERE a.doc_id IS NOT NULL AND a.label_id <> 0
QUALIFY row_number() OVER (PARTITION BY a.doc_id ORDER BY called_at DESC, call_id DESC) = 1
"""

REPEATED_BACKFILL_COUNTS = f"""
WITH calls AS (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY called_at, call_id) AS call_no
    FROM ({LOGGED_ANSWERS})
), fates AS (
    SELECT doc_id, new_label_id IS NOT NULL AS updated, CASE route
        WHEN 'history' THEN 1
        WHEN 'model' THEN (SELECT min(call_no) FROM calls c
                           WHERE c.doc_id = d.doc_id AND c.label_id <> 0)
        END AS resolved_in
    FROM ({DECIDED_DOCUMENTS}) d
), runs AS (
    SELECT CAST(run_no AS INTEGER) AS run_no, count(doc_id) AS processed_count,
           count(*) FILTER (updated) AS updated_count,
           count(*) FILTER (resolved_in = run_no) AS resolved_count
    FROM (SELECT unnest(generate_series(1, coalesce(max(resolved_in), 0) + 1)) AS run_no FROM fates)
    LEFT JOIN fates ON coalesce(resolved_in, run_no) >= run_no
    GROUP BY ALL
)
SELECT * FROM runs WHERE run_no <= (SELECT min(run_no) FROM runs WHERE resolved_count = 0)
"""

LABELS_PER_QUESTION = f"""
SELECT {KEY}, min(r.label_id) AS label_id,
       first(r.label_id ORDER BY recorded_at DESC NULLS LAST, r.label_id) AS latest_label_id,
       count(DISTINCT r.label_id) AS label_count, count(*) AS review_count
FROM ({VALID_REVIEWS}) r GROUP BY {KEY}
"""

CORRECTIONS = f"""
SELECT from_label_id, label_id AS to_label_id, count(*) AS corrections,
       count(DISTINCT ({KEY})) AS question_count, max(recorded_at) AS last_corrected_at
FROM (
    SELECT *, lag(label_id) OVER (PARTITION BY {KEY} ORDER BY recorded_at, label_id) AS from_label_id
    FROM ({VALID_REVIEWS}) WHERE recorded_at IS NOT NULL
)
WHERE from_label_id <> label_id GROUP BY ALL
"""

DISAGREEMENTS = f"""
SELECT doc_id, book_id, q.label_id, list_sort(list(DISTINCT r.label_id)) AS history_labels
FROM questions q JOIN ({VALID_REVIEWS}) r USING ({KEY})
WHERE q.label_id <> 0 AND book_id <> 0
GROUP BY ALL HAVING bool_and(r.label_id <> q.label_id)
"""

HISTORY_MATCHES_BY_BOOK = f"""
SELECT book_id, count(*) AS reviewed, count(*) FILTER (depth = 3) AS matched,
       count(*) FILTER (depth = 2) AS number_missing, count(*) FILTER (depth = 1) AS test_missing,
       count(*) FILTER (depth = 0) AS book_missing
FROM (
    SELECT book_id, CASE
        WHEN EXISTS (SELECT 1 FROM questions q WHERE q.book_id = r.book_id
                     AND q.test_id = r.test_id AND q.question_no = r.question_no) THEN 3
        WHEN EXISTS (SELECT 1 FROM questions q WHERE q.book_id = r.book_id
                     AND q.test_id = r.test_id) THEN 2
        WHEN EXISTS (SELECT 1 FROM questions q WHERE q.book_id = r.book_id) THEN 1
        ELSE 0 END AS depth
    FROM (SELECT DISTINCT {KEY} FROM ({VALID_REVIEWS}) WHERE book_id <> 0) r
)
GROUP BY book_id
"""

_ROUTED_INDEX = (
    f"SELECT * FROM questions LEFT JOIN ({BACKFILL_DECISIONS}) USING (doc_id)"
)

COVERAGE_ROLLUP = f"""
SELECT CASE grouping(level_id, subject_id) WHEN 0 THEN 'subject' WHEN 1 THEN 'level'
            ELSE 'total' END AS scope,
       level_id, subject_id, count(*) AS doc_count, count(nullif(label_id, 0)) AS labeled_count,
       count(*) FILTER (route = 'history') AS fillable_count,
       labeled_count / nullif(doc_count, 0) AS labeled_share
FROM ({_ROUTED_INDEX}) LEFT JOIN subjects USING (subject_id)
GROUP BY ROLLUP (level_id, subject_id)
"""

BOOKS_BY_MISSING_LABELS = f"""
SELECT publisher_id,
       CAST(row_number() OVER (PARTITION BY publisher_id ORDER BY open_count DESC, book_id)
            AS INTEGER) AS position,
       book_id, open_count, doc_count
FROM (
    SELECT book_id, count(*) FILTER (route <> 'history') AS open_count, count(*) AS doc_count
    FROM ({_ROUTED_INDEX}) GROUP BY book_id
) JOIN books USING (book_id)
WHERE NOT is_deleted AND publisher_id IS NOT NULL AND open_count > 0
QUALIFY position <= 10
"""

PROPOSALS_FROM_DUPLICATES = """
SELECT doc_id, proposed_label_id, votes, copies
FROM questions JOIN (
    SELECT subject_id, question_text, label_id AS proposed_label_id, count(*) AS votes,
           CAST(sum(count(*)) OVER (PARTITION BY subject_id, question_text) AS BIGINT) AS copies
    FROM questions WHERE label_id <> 0 GROUP BY subject_id, question_text, label_id
) USING (subject_id, question_text)
WHERE coalesce(label_id, 0) = 0 AND subject_id <> 0 AND question_text <> '' AND votes * 2 > copies
"""

LABEL_SUBJECT_MISMATCHES = """
SELECT doc_id, label_id, subject_id, home_subject_id, home_share
FROM questions JOIN (
    SELECT label_id, subject_id AS home_subject_id,
           count(*) / sum(count(*)) OVER (PARTITION BY label_id) AS home_share
    FROM questions WHERE label_id <> 0 AND subject_id <> 0 GROUP BY label_id, subject_id
) USING (label_id)
WHERE home_share > 0.5 AND subject_id NOT IN (0, home_subject_id)
"""

REVIEW_SAMPLE = """
SELECT label_id,
       CAST(row_number() OVER (PARTITION BY label_id ORDER BY sha256(doc_id)) AS INTEGER) AS position,
       doc_id, book_id, question_text
FROM questions WHERE label_id <> 0 AND question_text <> '' QUALIFY position <= 5
"""
