"""DuckDB SQL equivalents of the catalog queries."""

from shelfwright.plans.books.sql import BOOK_RECORDS
from shelfwright.plans.catalog.integrity import (
    FOREIGN_KEYS,
    PRIMARY_KEY_TABLES,
    ONE_ROW_PER_BOOK,
)
from shelfwright.plans.labels.sql import VALID_REVIEWS
from shelfwright.schemas import CATALOG_KEYS, TABLES

LIVE_TESTS = "SELECT * FROM tests WHERE NOT is_deleted AND question_count > 0"

ELIGIBLE_ROWS = f"""
SELECT DISTINCT p.publisher_id, p.publisher_name, p.domain, b.book_id, b.book_name,
       d.make_mock_exam, b.ebook_id, s.zip_version, s.is_ebook, s.ebook_version
FROM books b
JOIN publishers p ON p.publisher_id = b.publisher_id AND p.is_active AND p.publisher_id <> 117
JOIN ebook_settings s ON s.book_id = b.book_id AND s.ebook_version IS NOT NULL
JOIN book_details d ON d.book_id = b.book_id AND d.package_exe IS NULL
WHERE NOT b.is_deleted
  AND EXISTS (SELECT 1 FROM ({LIVE_TESTS}) t WHERE t.book_id = b.book_id)
  AND NOT EXISTS (SELECT 1 FROM retired_books r WHERE r.book_id = b.book_id)
"""

ELIGIBLE_BOOKS = (
    f"SELECT DISTINCT book_id, publisher_id, publisher_name FROM ({ELIGIBLE_ROWS})"
)

CONTROL_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(*) - count({key}) AS null_keys,
           count(DISTINCT {key}) AS distinct_keys, min({key}) AS min_key, max({key}) AS max_key
    FROM {table}
    """ for table, key in CATALOG_KEYS.items())

INTEGRITY_SUMMARY = " UNION ALL ".join(
    [f"""
        SELECT '{table}.{column}' AS check_name, count(*) AS checked,
               count(*) - count(parent.{column}) AS failed
        FROM {table} child LEFT JOIN {parent_table} parent ON parent.{column} = child.{column}
        """ for table, column, parent_table in FOREIGN_KEYS]
    + [f"""
        SELECT '{table}.conflict', count(*), count(*) FILTER (variants > 1)
        FROM (SELECT count(*) AS variants FROM (SELECT DISTINCT * FROM {table})
              WHERE book_id IS NOT NULL GROUP BY book_id)
        """ for table in ONE_ROW_PER_BOOK]
)

KEY_CONFLICTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, {CATALOG_KEYS[table]} AS key, count(*) AS row_count,
           count(DISTINCT whole) AS variants,
           list_filter(
               [{", ".join(f"if(count(DISTINCT [{name}]) > 1, '{name}', '')" for name in TABLES[table])}],
               lambda name: name <> ''
           ) AS differing
    FROM {table} whole WHERE key IS NOT NULL GROUP BY key HAVING count(*) > 1
    """ for table in (*PRIMARY_KEY_TABLES, *ONE_ROW_PER_BOOK))

_NEXT_SNAPSHOT_CTES = ", ".join(
    (
        f"{table} AS (FROM {table}_next)"
        if f"{table}_next" in TABLES
        else f"{table} AS (SELECT {', '.join(TABLES[table])} FROM catalog_rows_next WHERE table_name = '{table}')"
    )
    for table in CATALOG_KEYS
)


def on_next_snapshot(query: str) -> str:
    """Wrap a catalog query so that it runs against the next snapshot."""
    return f"WITH {_NEXT_SNAPSHOT_CTES} SELECT * FROM ({query})"


_BOOK_STATES = f"""
SELECT book_id, subject_id AS subject, book_id IN (SELECT book_id FROM ({ELIGIBLE_ROWS})) AS eligible,
       path, versions, tests, labels
FROM books
LEFT JOIN (SELECT book_id, path FROM ({BOOK_RECORDS})) USING (book_id)
LEFT JOIN (
    SELECT book_id, list_sort(list(DISTINCT [zip_version, ebook_version])) AS versions
    FROM ebook_settings GROUP BY ALL
) USING (book_id)
LEFT JOIN (
    SELECT book_id, list_sort(list(DISTINCT [test_id, question_count])) AS tests
    FROM ({LIVE_TESTS}) GROUP BY ALL
) USING (book_id)
LEFT JOIN (
    SELECT book_id, list_sort(list([test_id, question_no, smallest])) AS labels
    FROM (SELECT book_id, test_id, question_no, min(label_id) AS smallest
          FROM ({VALID_REVIEWS}) GROUP BY ALL)
    GROUP BY ALL
) USING (book_id)
"""

_DIFFERENCES = ", ".join(
    f"CASE WHEN a.eligible AND b.eligible AND a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in ("subject", "path", "versions", "tests", "labels")
)

BOOK_ACTIONS = f"""
SELECT book_id,
       CASE WHEN a.eligible AND b.eligible THEN 'reindex' WHEN a.eligible THEN 'remove'
            WHEN b.eligible THEN 'index' END AS action,
       list_filter([{_DIFFERENCES}], lambda change: change IS NOT NULL) AS changes,
       a.path AS old_path, b.path AS new_path
FROM ({_BOOK_STATES}) a FULL JOIN ({on_next_snapshot(_BOOK_STATES)}) b USING (book_id)
WHERE action <> 'reindex' OR len(changes) > 0
"""
