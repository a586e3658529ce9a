"""DuckDB SQL equivalents of the gap queries."""

from shelfwright.plans.books.sql import BOOK_RECORDS, REQUESTED_IDS
from shelfwright.plans.catalog.sql import ELIGIBLE_BOOKS, ELIGIBLE_ROWS, LIVE_TESTS
from shelfwright.plans.index.sql import CURRENT_INDEX

GAP_BOOKS = f"SELECT * FROM ({ELIGIBLE_BOOKS}) ANTI JOIN questions USING (book_id)"

GAP_REPORT = f"""
SELECT * FROM ({ELIGIBLE_ROWS}) ANTI JOIN questions USING (book_id)
WHERE NOT EXISTS (SELECT 1 FROM retired_books r WHERE r.book_id IS NULL)
"""

MISSING_BOOK_KEYS = "SELECT book_id FROM books EXCEPT SELECT book_id FROM questions"

EXCLUSION_REASONS = f"""
SELECT *, len(reasons) = 0 AS is_gap FROM (
    SELECT book_id, list_filter(rules, lambda reason: reason IS NOT NULL) AS reasons FROM (
        SELECT b.book_id, [
            CASE WHEN p.publisher_id IS NULL THEN 'unknown_publisher'
                 WHEN p.is_active IS NOT TRUE THEN 'inactive_publisher' END,
            CASE WHEN b.publisher_id = 117 THEN 'excluded_publisher' END,
            CASE WHEN b.is_deleted IS NOT FALSE THEN 'deleted' END,
            CASE WHEN b.book_id IN (SELECT book_id FROM retired_books) THEN 'retired' END,
            CASE WHEN NOT EXISTS (SELECT 1 FROM ebook_settings s
                                  WHERE s.book_id = b.book_id AND s.ebook_version IS NOT NULL)
                 THEN 'no_ebook_version' END,
            CASE (SELECT bool_and(package_exe IS NOT NULL) FROM book_details d
                  WHERE d.book_id = b.book_id)
                 WHEN true THEN 'packaged' WHEN false THEN NULL ELSE 'no_details' END,
            CASE WHEN NOT EXISTS (SELECT 1 FROM ({LIVE_TESTS}) t WHERE t.book_id = b.book_id)
                 THEN 'no_live_test' END
        ] AS rules
        FROM books b LEFT JOIN publishers p ON p.publisher_id = b.publisher_id
        WHERE b.book_id IN ({MISSING_BOOK_KEYS})
    )
)
"""

WORK_LIST = f"""
SELECT book_id, publisher_id, path, count(*) AS live_tests,
       TRY_CAST(sum(question_count) AS BIGINT) AS expected_questions
FROM ({GAP_BOOKS}) LEFT JOIN ({BOOK_RECORDS}) USING (book_id) JOIN ({LIVE_TESTS}) USING (book_id)
GROUP BY ALL
"""

GAP_CHANGES = f"""
SELECT book_id,
       CASE WHEN docs_after > 0 THEN 'closed' WHEN docs_before > 0 THEN 'opened'
            ELSE 'still_missing' END AS change,
       docs_before, docs_after
FROM (
    SELECT book_id,
           (SELECT count(*) FROM questions q WHERE q.book_id = e.book_id) AS docs_before,
           (SELECT count(*) FROM ({CURRENT_INDEX}) q WHERE q.book_id = e.book_id) AS docs_after
    FROM ({ELIGIBLE_BOOKS}) e
)
WHERE docs_before = 0 OR docs_after = 0
"""

COVERAGE_BY_PUBLISHER = f"""
SELECT publisher_id, publisher_name, count(DISTINCT book_id) AS eligible_books,
       count(*) FILTER (doc_id IS NULL) AS missing_books,
       (eligible_books - missing_books) / eligible_books AS coverage,
       count(doc_id) AS doc_count,
       count(doc_id) FILTER (coalesce(label_id, 0) = 0) AS unlabeled_count
FROM ({ELIGIBLE_BOOKS}) LEFT JOIN questions USING (book_id)
GROUP BY publisher_id, publisher_name
"""

ORPHAN_BOOKS = """
SELECT book_id, reason, count(*) AS doc_count, count(nullif(label_id, 0)) AS labeled_count
FROM (
    SELECT q.book_id, q.label_id,
           CASE WHEN b.book_id IS NULL THEN 'unknown' WHEN b.is_deleted THEN 'deleted'
                WHEN q.book_id IN (SELECT book_id FROM retired_books) THEN 'retired' END AS reason
    FROM questions q LEFT JOIN books b ON b.book_id = q.book_id
)
WHERE book_id <> 0 AND reason IS NOT NULL GROUP BY ALL
"""

GAPS_BY_DEMAND = f"""
SELECT book_id, count(*) AS request_count, max(received_at) AS last_requested_at,
       rank() OVER (ORDER BY count(*) DESC) AS demand_rank
FROM ({REQUESTED_IDS}) JOIN ({GAP_BOOKS}) USING (book_id) GROUP BY book_id
"""

FINAL_EDITIONS = """
WITH RECURSIVE next_edition AS (
    SELECT book_id, max(successor_id) AS successor_id FROM retired_books
    WHERE book_id IS NOT NULL GROUP BY book_id
), walk AS (
    SELECT book_id, book_id AS reached, CAST([] AS BIGINT[]) AS passed FROM next_edition
    UNION ALL
    SELECT w.book_id, n.successor_id, list_append(w.passed, w.reached)
    FROM walk w JOIN next_edition n ON n.book_id = w.reached
    WHERE n.successor_id IS NOT NULL AND NOT list_contains(w.passed, w.reached)
), last_step AS (
    SELECT *, list_contains(passed, reached) AS looped FROM walk
    QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY len(passed) DESC) = 1
)
SELECT book_id,
       CASE WHEN looped THEN 'loop'
            WHEN reached IN (SELECT book_id FROM next_edition) THEN 'dead_end'
            WHEN reached IN (SELECT book_id FROM books) THEN 'current' ELSE 'unknown' END AS status,
       CASE WHEN NOT looped THEN reached END AS final_book_id,
       CASE WHEN NOT looped THEN len(passed) END AS hops
FROM last_step
"""

STALE_EDITION_GAPS = f"""
SELECT g.book_id, count(DISTINCT old.book_id) AS indexed_editions, count(*) AS old_doc_count,
       min(old.hops) AS nearest_hops
FROM ({GAP_BOOKS}) g
JOIN ({FINAL_EDITIONS}) old ON old.final_book_id = g.book_id
JOIN questions q ON q.book_id = old.book_id
GROUP BY g.book_id
"""
