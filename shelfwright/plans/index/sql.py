"""DuckDB SQL equivalents of the index queries."""

from shelfwright.functions.sql import json_id_sql, parse_strict_json_sql
from shelfwright.plans.catalog.sql import BOOK_ACTIONS, LIVE_TESTS, on_next_snapshot
from shelfwright.plans.labels.sql import UPDATE_OUTCOMES, build_decisions_sql

FIELDS = "book_id, test_id, question_no, subject_id, question_text, label_id"

PARSED_HITS = f"""
WITH raw AS (
    SELECT *, {parse_strict_json_sql("source_json")} AS doc FROM (SELECT DISTINCT * FROM index_hits)
), typed AS (
    SELECT hit_id, doc_id, indexed_at, doc,
           {json_id_sql("json_extract(doc, '$.KitapId')")} AS book_id,
           {json_id_sql("json_extract(doc, '$.TestId')")} AS test_id,
           {json_id_sql("json_extract(doc, '$.SoruNo')")} AS question_no,
           {json_id_sql("json_extract(doc, '$.DersId')")} AS subject_id,
           CASE WHEN json_type(doc, '$.SoruMetin') IS NULL THEN ''
                ELSE json_extract_string(doc, '$.SoruMetin') END AS question_text,
           {json_id_sql("json_extract(doc, '$.KazanimId')")} AS label_id
    FROM raw
), judged AS (
    SELECT *, CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN json_type(doc, '$.SoruMetin') NOT IN ('VARCHAR', 'NULL')
          OR json_type(doc, '$.KitapId') <> 'NULL' AND book_id IS NULL
          OR json_type(doc, '$.TestId') <> 'NULL' AND test_id IS NULL
          OR json_type(doc, '$.SoruNo') <> 'NULL' AND question_no IS NULL
          OR json_type(doc, '$.DersId') <> 'NULL' AND subject_id IS NULL
          OR json_type(doc, '$.KazanimId') <> 'NULL' AND label_id IS NULL THEN 'bad_field'
        ELSE 'ok' END AS status
    FROM typed
)
SELECT hit_id, doc_id, indexed_at, status, {FIELDS} FROM judged WHERE status = 'ok'
UNION ALL BY NAME
SELECT hit_id, doc_id, indexed_at, status FROM judged WHERE status <> 'ok'
"""

HIT_OUTCOMES = f"SELECT * EXCLUDE (indexed_at) FROM ({PARSED_HITS})"

READABLE_HITS = f"SELECT doc_id, {FIELDS}, hit_id, indexed_at FROM ({PARSED_HITS}) WHERE status = 'ok'"

CURRENT_INDEX = f"""
SELECT * FROM ({READABLE_HITS} UNION ALL BY NAME SELECT * FROM questions)
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY indexed_at DESC NULLS LAST, hit_id DESC) = 1
"""

MERGED_INDEX = f"""
SELECT doc_id, {FIELDS},
       CASE WHEN hit_id IS NULL THEN 'kept'
            WHEN doc_id IN (SELECT doc_id FROM questions) THEN 'replaced'
            ELSE 'inserted' END AS origin
FROM ({CURRENT_INDEX})
"""

MERGED_AND_RELABELED_INDEX = f"""
SELECT m.* EXCLUDE (origin) REPLACE (coalesce(u.new_label_id, m.label_id) AS label_id)
FROM ({MERGED_INDEX}) m LEFT JOIN ({UPDATE_OUTCOMES}) u ON u.doc_id = m.doc_id
"""

LOST_LABELS = f"""
WITH versions AS (
    SELECT doc_id, label_id, row_number() OVER in_order AS version_no,
           lead(hit_id) OVER in_order AS next_hit, lead(indexed_at) OVER in_order AS next_time
    FROM ({READABLE_HITS} UNION ALL BY NAME SELECT * FROM questions)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY indexed_at NULLS FIRST, hit_id)
)
SELECT doc_id, label_id AS lost_label_id, next_hit AS hit_id, next_time AS lost_at
FROM versions WHERE label_id <> 0
QUALIFY version_no = max(version_no) OVER (PARTITION BY doc_id) AND next_hit IS NOT NULL
"""

RESTORED_LABELS = f"""
WITH last_labeled AS (
    SELECT * FROM ({READABLE_HITS} UNION ALL BY NAME SELECT * FROM questions) WHERE label_id <> 0
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY indexed_at DESC NULLS LAST, hit_id DESC) = 1
)
SELECT doc_id, lost_label_id,
       CASE WHEN coalesce(a.book_id, 0) = 0 OR a.test_id IS NULL OR a.question_no IS NULL
              OR coalesce(b.book_id, 0) = 0 OR b.test_id IS NULL OR b.question_no IS NULL THEN 'missing_key'
            WHEN a.book_id <> b.book_id OR a.test_id <> b.test_id OR a.question_no <> b.question_no
                THEN 'other_question'
            ELSE 'restored' END AS outcome,
       CASE WHEN outcome = 'restored' THEN lost_label_id ELSE b.label_id END AS label_id
FROM ({LOST_LABELS}) JOIN last_labeled a USING (doc_id) JOIN ({MERGED_INDEX}) b USING (doc_id)
"""

REFRESHED_INDEX = f"""
WITH restored AS (
    SELECT m.* REPLACE (coalesce(r.label_id, m.label_id) AS label_id), outcome
    FROM ({MERGED_INDEX}) m LEFT JOIN ({RESTORED_LABELS}) r ON r.doc_id = m.doc_id
)
SELECT r.* EXCLUDE (origin, outcome) REPLACE (coalesce(d.new_label_id, r.label_id) AS label_id),
       coalesce(d.route, CASE WHEN r.outcome = 'restored' THEN 'restored' ELSE 'already_labeled' END) AS route
FROM restored r LEFT JOIN ({build_decisions_sql("SELECT * FROM restored")}) d ON d.doc_id = r.doc_id
"""

ARCHIVED_DOCUMENTS = f"""
SELECT q.*, CASE WHEN b.book_id IS NOT NULL THEN 'book_removed'
                 WHEN t.test_id IS NOT NULL THEN 'test_removed' END AS reason
FROM questions q
LEFT JOIN ({BOOK_ACTIONS}) b ON b.book_id = q.book_id AND b.action = 'remove'
LEFT JOIN (
    SELECT book_id, test_id FROM ({LIVE_TESTS})
    EXCEPT SELECT book_id, test_id FROM ({on_next_snapshot(LIVE_TESTS)})
) t ON t.book_id = q.book_id AND t.test_id = q.test_id
WHERE q.book_id <> 0 AND reason IS NOT NULL
"""

BOOK_INVENTORY = "SELECT book_id, count(*) AS doc_count FROM questions WHERE book_id IS NOT NULL GROUP BY ALL"

_TESTS_OF_INDEXED_BOOKS = f"{LIVE_TESTS} AND book_id IN (SELECT book_id FROM questions)"

INCOMPLETE_TESTS = f"""
SELECT test_id, book_id, question_count, found, question_count - found AS missing, surplus
FROM (
    SELECT test_id, book_id, question_count,
           count(DISTINCT question_no) FILTER (question_no BETWEEN 1 AND question_count) AS found,
           count(DISTINCT question_no) - found AS surplus
    FROM ({_TESTS_OF_INDEXED_BOOKS}) LEFT JOIN questions USING (test_id, book_id)
    GROUP BY test_id, book_id, question_count
)
WHERE found < question_count OR surplus > 0
"""

MISSING_RANGES = f"""
WITH expected AS (
    SELECT test_id, book_id, unnest(generate_series(1, question_count)) AS question_no
    FROM ({_TESTS_OF_INDEXED_BOOKS})
), absent AS (
    SELECT *, question_no - row_number() OVER (PARTITION BY test_id ORDER BY question_no) AS run
    FROM expected ANTI JOIN questions USING (test_id, book_id, question_no)
)
SELECT test_id, book_id, min(question_no) AS first_no, max(question_no) AS last_no
FROM absent GROUP BY test_id, book_id, run
"""

_QUESTIONS_WITH_KEY = "SELECT * FROM questions WHERE book_id <> 0 AND test_id IS NOT NULL AND question_no IS NOT NULL"

DUPLICATE_KEYS = f"""
SELECT book_id, test_id, question_no, count(*) AS doc_count, list(doc_id ORDER BY doc_id) AS doc_ids,
       count(DISTINCT question_text) AS text_count, count(DISTINCT nullif(label_id, 0)) AS label_count
FROM ({_QUESTIONS_WITH_KEY}) GROUP BY ALL HAVING count(*) > 1
"""

REDUNDANT_DOCUMENTS = f"""
SELECT doc_id, book_id, test_id, question_no, first(doc_id) OVER best AS kept_doc_id,
       coalesce(question_text, '') <> ''
           AND question_text IS DISTINCT FROM first(question_text) OVER best AS other_text,
       coalesce(label_id, 0) <> 0 AND label_id <> first(label_id) OVER best AS other_label
FROM ({_QUESTIONS_WITH_KEY})
WINDOW best AS (PARTITION BY book_id, test_id, question_no
                ORDER BY coalesce(label_id, 0) = 0, coalesce(question_text, '') = '', doc_id)
QUALIFY row_number() OVER best > 1
"""

CATALOG_MISMATCHES = """
SELECT q.doc_id, q.book_id, q.test_id, list_filter([
    CASE WHEN coalesce(q.book_id, 0) = 0 OR q.test_id IS NULL OR q.question_no IS NULL
         THEN 'missing_key' END,
    CASE WHEN q.book_id <> 0 AND b.book_id IS NULL THEN 'unknown_book' END,
    CASE WHEN q.test_id IS NOT NULL AND t.test_id IS NULL THEN 'unknown_test' END,
    CASE WHEN nullif(t.book_id, 0) <> nullif(q.book_id, 0) THEN 'other_book' END,
    CASE WHEN t.is_deleted THEN 'deleted_test' END,
    CASE WHEN q.book_id <> 0 AND nullif(b.subject_id, 0) <> nullif(q.subject_id, 0)
         THEN 'other_subject' END
], lambda problem: problem IS NOT NULL) AS problems
FROM questions q LEFT JOIN books b ON b.book_id = q.book_id LEFT JOIN tests t ON t.test_id = q.test_id
WHERE len(problems) > 0
"""

KEY_REPAIRS = """
SELECT doc_id, coalesce(found_book, q.book_id) AS book_id,
       coalesce(b.subject_id, q.subject_id) AS subject_id,
       list_filter([CASE WHEN found_book IS NOT NULL THEN 'book_id' END,
                    CASE WHEN b.subject_id IS NOT NULL THEN 'subject_id' END],
                   lambda field: field IS NOT NULL) AS repaired
FROM (
    SELECT q.*, nullif(t.book_id, 0) AS found_book
    FROM questions q LEFT JOIN tests t ON t.test_id = q.test_id AND coalesce(q.book_id, 0) = 0
) q
LEFT JOIN books b ON b.book_id = coalesce(found_book, nullif(q.book_id, 0))
                 AND b.subject_id <> 0 AND coalesce(q.subject_id, 0) = 0
WHERE len(repaired) > 0
"""

EXACT_CARDINALITY = """
SELECT subject_id, count(*) AS doc_count, count(DISTINCT book_id) AS books,
       count(DISTINCT test_id) AS tests, count(DISTINCT question_text) AS texts
FROM questions GROUP BY subject_id
"""
