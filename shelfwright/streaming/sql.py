"""DuckDB reference queries for the streaming jobs' results after all input has been processed."""

from shelfwright.plans.books.sql import EXPORT_RESPONSES
from shelfwright.plans.gaps.sql import GAP_BOOKS
from shelfwright.plans.index.sql import READABLE_HITS
from shelfwright.plans.labels.sql import BACKFILL_DECISIONS, build_decisions_sql
from shelfwright.plans.marking.sql import (
    ATTEMPT_COUNTS,
    MARK_REQUESTS,
    REQUEST_ATTEMPTS,
)

HIT_DECISIONS = f"SELECT hit_id, doc_id, route, new_label_id FROM ({build_decisions_sql(READABLE_HITS)})"

REVIEWED_LABELS = f"""
SELECT doc_id, new_label_id AS label_id FROM ({BACKFILL_DECISIONS}) WHERE route = 'history'
"""

GAP_CLOSURES = f"""
SELECT book_id, min(indexed_at) AS first_indexed_at, count(DISTINCT doc_id) AS docs_seen
FROM ({GAP_BOOKS}) LEFT JOIN ({READABLE_HITS}) USING (book_id) GROUP BY book_id
"""

EXPORTED_BOOKS = f"""
SELECT request_id, book.* FROM (SELECT request_id, unnest(books) AS book FROM ({EXPORT_RESPONSES}))
"""

ATTEMPTS_BY_BOOK = f"""
SELECT book_id, {ATTEMPT_COUNTS}, max(received_at) AS last_requested_at
FROM ({REQUEST_ATTEMPTS}) GROUP BY book_id
"""

UNSENT_REQUESTS = f"""
SELECT * FROM ({MARK_REQUESTS}) r
WHERE book_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM service_replies c
    WHERE c.service = 'marking' AND c.request_id = r.request_id
      AND c.called_at BETWEEN r.received_at AND r.received_at + INTERVAL 10 MINUTE
)
"""
