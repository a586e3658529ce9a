"""DuckDB SQL equivalents of the marking queries, reproducing the offline service's replies."""

from shelfwright.functions.sql import parse_id_sql, parse_strict_json_sql
from shelfwright.plans.books.sql import BOOK_RECORDS, REQUESTS
from shelfwright.plans.gaps.sql import GAP_BOOKS


def _answered(attempts_sql: str) -> str:
    return f"""
    SELECT *,
           CASE WHEN book_id % 10 = 0 THEN 404 WHEN book_id % 3 = 0 AND confidence = 0.97 THEN 503
                ELSE 200 END AS status_code,
           CASE status_code WHEN 404 THEN 'bulunamadı' WHEN 503 THEN 'meşgul'
                ELSE '{{"marked": ' || (book_id % 40 + 40) % 40 || '}}' END AS reply,
           status_code = 200 AS ok
    FROM ({attempts_sql})
    """


ATTEMPT_COUNTS = """
count(ok) AS total_attempts, count(*) FILTER (ok) AS successful_attempts,
count(*) FILTER (NOT ok) AS failed_attempts
"""

MARK_REQUESTS = f"""
SELECT request_id, {parse_id_sql("book_param")} AS book_id, received_at
FROM ({REQUESTS}) WHERE endpoint = 'mark'
"""

REQUEST_ATTEMPTS = _answered(
    f"SELECT *, CAST(0.97 AS DOUBLE) AS confidence FROM ({MARK_REQUESTS}) WHERE book_id IS NOT NULL"
)

LOGGED_CALLS = f"""
SELECT DISTINCT *, coalesce(status_code = 200, false) AND {parse_strict_json_sql("body")} IS NOT NULL AS ok
FROM service_replies WHERE service = 'marking'
"""

REQUEST_SUMMARIES = f"""
SELECT request_id, book_id,
       CASE WHEN book_id IS NULL THEN 'bad_request' WHEN bool_or(ok) THEN 'ok'
            ELSE 'failed' END AS status,
       {ATTEMPT_COUNTS}, max(status_code) AS status_code, max(reply) AS reply
FROM ({MARK_REQUESTS}) LEFT JOIN ({REQUEST_ATTEMPTS}) USING (request_id, book_id)
GROUP BY request_id, book_id
"""

FINISHED_RUN = f"""
WITH attempts AS ({REQUEST_ATTEMPTS}), calls AS ({LOGGED_CALLS})
(SELECT request_id, a.book_id, 'saved' AS origin, c.status_code, c.body AS reply, c.ok AS succeeded
 FROM attempts a JOIN calls c USING (request_id)
 QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY called_at DESC, call_id DESC) = 1)
UNION ALL
SELECT request_id, book_id, 'sent', status_code, reply, ok
FROM attempts ANTI JOIN calls USING (request_id)
"""

SWEEP_ATTEMPTS = """
SELECT book_id, unnest([1, 2]) AS attempt_no, unnest(CAST([0.9, 0.97] AS DOUBLE[])) AS confidence
FROM books
"""

MARKING_CALLS = f"""
SELECT *, 'https://marking.example/books/' || book_id || '/mark' AS url,
       CAST(json_object('bookId', book_id, 'marking', false, 'Confidence', confidence,
                        'ExcelFolderPath', 'out/marking') AS VARCHAR) AS payload
FROM ({SWEEP_ATTEMPTS})
"""

SWEEP_SUMMARIES = f"""
SELECT book_id, {ATTEMPT_COUNTS}, bool_or(ok) AS succeeded,
       list(struct_pack(confidence, response := reply) ORDER BY attempt_no)
           FILTER (ok) AS successful_results,
       list(struct_pack(confidence, status_code, error_message := reply) ORDER BY attempt_no)
           FILTER (NOT ok) AS failed_results
FROM ({_answered(SWEEP_ATTEMPTS)}) GROUP BY book_id
"""

MARKED_GAPS = f"""
SELECT book_id, path,
       CASE WHEN path IS NULL THEN 'no_path' WHEN ok THEN 'marked' ELSE 'failed' END AS status,
       CASE WHEN path IS NOT NULL THEN status_code END AS status_code
FROM ({_answered(f"SELECT book_id, 0.97 AS confidence FROM ({GAP_BOOKS})")})
LEFT JOIN ({BOOK_RECORDS}) USING (book_id)
"""

FAILED_CALLS = f"""
SELECT call_id, book_id, confidence, status_code, body AS error_message,
       CASE WHEN status_code IS NULL THEN 'no_reply' WHEN status_code <> 200 THEN 'bad_status'
            ELSE 'bad_json' END AS reason
FROM ({LOGGED_CALLS}) WHERE NOT ok
"""

RETRY_QUEUE = f"""
SELECT book_id, confidence, count(*) AS total_attempts, count(*) FILTER (ok) AS successful_attempts,
       count(*) FILTER (NOT made_good) AS failures_in_a_row,
       min(called_at) FILTER (NOT made_good) AS failing_since,
       last(status_code ORDER BY called_at, call_id) AS last_status_code
FROM (
    SELECT *, bool_or(ok) OVER (PARTITION BY book_id, confidence
                                ORDER BY called_at DESC, call_id DESC) AS made_good
    FROM ({LOGGED_CALLS}) WHERE book_id IS NOT NULL AND confidence IS NOT NULL
)
GROUP BY book_id, confidence HAVING failures_in_a_row > 0
"""

RETRY_OUTCOMES = f"""
SELECT book_id, confidence,
       CASE WHEN unknown_book THEN 'permanent' WHEN busy_for = 3 THEN 'exhausted'
            ELSE 'succeeded' END AS outcome,
       CAST(CASE WHEN unknown_book THEN 1 ELSE least(busy_for + 1, 3) END AS INTEGER) AS rounds,
       CASE outcome WHEN 'permanent' THEN 404 WHEN 'exhausted' THEN 503 ELSE 200 END AS status_code
FROM (SELECT *, book_id % 10 = 0 AS unknown_book, (book_id % 4 + 4) % 4 AS busy_for
      FROM ({RETRY_QUEUE}))
"""
