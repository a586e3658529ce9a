"""DuckDB SQL equivalents of the book queries."""

from shelfwright.functions.sql import (
    DIGITS_PATTERN,
    PADDED_INTEGER_PATTERN,
    json_id_sql,
    parse_id_sql,
    parse_strict_json_sql,
    deduplicate_sql,
)

REQUESTS = "SELECT DISTINCT * FROM api_requests"

BOOK_RECORDS = rf"""
SELECT book_id, subject_id, book_name, subject_name, level_id,
       CASE WHEN book_id <> 0 AND domain <> '' AND zip_version <> '' THEN
           '\\files.example\sites\'
           || CASE site WHEN 'hub.example' THEN 'hub.example\' || site ELSE site || '\httpdocs' END
           || '\assets\zip\' || book_id || '-' || zip_version
       END AS path,
       domain, corporate_name, zip_version
FROM (
    SELECT b.book_id, b.subject_id, b.book_name, s.level_id, p.domain, p.corporate_name,
           CASE WHEN b.subject_id <> 0 THEN s.subject_name END AS subject_name,
           replace(p.domain, 'www.', '') AS site,
           (SELECT max(zip_version) FROM ebook_settings e WHERE e.book_id = b.book_id) AS zip_version
    FROM books b
    JOIN ({deduplicate_sql("subjects")}) s ON s.subject_id = b.subject_id
    LEFT JOIN ({deduplicate_sql("publishers")}) p ON p.publisher_id = nullif(b.publisher_id, 0)
)
"""

LISTED_BOOKS = f"""
SELECT a.book_id,
       CASE WHEN a.book_id NOT IN (SELECT book_id FROM books) THEN 'unknown'
            WHEN r.book_id IS NULL THEN 'no_details' ELSE 'ok' END AS status,
       r.* EXCLUDE (book_id)
FROM (SELECT unnest([731, 0, -1, 30305, 30306, 99999] || range(1000, 1200)) AS book_id) a
LEFT JOIN ({BOOK_RECORDS}) r ON r.book_id = a.book_id
"""

BOOKS_WITHOUT_PATH = f"""
SELECT book_id, publisher_id, list_filter([
    CASE WHEN coalesce(domain, '') = '' THEN 'Domain' END,
    CASE WHEN book_id = 0 THEN 'KitapId' END,
    CASE WHEN coalesce(zip_version, '') = '' THEN 'ZipVersiyon' END
], lambda field: field IS NOT NULL) AS missing
FROM ({BOOK_RECORDS}) JOIN books USING (book_id)
WHERE len(missing) > 0
"""

OUTDATED_PATHS = f"""
SELECT book_id, r.zip_version, s.zip_version AS newest_version, path,
       left(path, -length(r.zip_version)) || s.zip_version AS newest_path
FROM ({BOOK_RECORDS}) r
JOIN (SELECT *, {parse_id_sql("zip_version", DIGITS_PATTERN)} AS number FROM ebook_settings) s USING (book_id)
WHERE path IS NOT NULL AND s.number > {parse_id_sql("r.zip_version", DIGITS_PATTERN)}
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY s.number DESC, s.zip_version DESC) = 1
"""

PUBLISHER_REPORTS = f"""
SELECT publisher_id,
       CASE WHEN count(*) = 1 THEN 'kitap_' || min(book_id)
            ELSE 'kitaplar_' || count(*) || '_adet' END || '_20250331_060000' AS report_name,
       count(*) AS book_count, count(path) AS path_count
FROM ({BOOK_RECORDS}) JOIN books USING (book_id)
GROUP BY publisher_id
"""

ID_LISTS = f"""
SELECT request_id, endpoint, received_at,
       list_transform(json_extract({parse_strict_json_sql("body")}, '$.kitap_ids[*]'),
                      lambda element: {json_id_sql("element", PADDED_INTEGER_PATTERN)}) AS ids,
       coalesce(len(ids) > 0 AND list_count(ids) = len(ids), false) AS well_formed
FROM ({REQUESTS}) WHERE endpoint IN ('export', 'validate')
"""

REQUESTED_IDS = f"""
SELECT DISTINCT request_id, received_at, unnest(ids) AS book_id FROM ({ID_LISTS}) WHERE well_formed
"""

_LIST_RESPONSES = f"""
SELECT request_id, endpoint, received_at, well_formed,
       CASE WHEN well_formed THEN len(ids) END AS total_requested,
       len(valid_ids) AS total_valid, len(invalid_ids) AS total_invalid,
       valid_ids, invalid_ids, records,
       CASE WHEN NOT well_formed THEN 'bad_request' WHEN len(valid_ids) = 0 THEN 'not_found'
            WHEN records IS NULL THEN 'no_details' ELSE 'ok' END AS export_status
FROM ({ID_LISTS}) LEFT JOIN (
    SELECT request_id,
           coalesce(list(a.book_id ORDER BY a.book_id) FILTER (b.book_id IS NOT NULL), []) AS valid_ids,
           coalesce(list(a.book_id ORDER BY a.book_id) FILTER (b.book_id IS NULL), []) AS invalid_ids,
           list(r ORDER BY a.book_id) FILTER (r.book_id IS NOT NULL) AS records
    FROM ({REQUESTED_IDS}) a
    LEFT JOIN books b ON b.book_id = a.book_id
    LEFT JOIN ({BOOK_RECORDS}) r ON r.book_id = a.book_id
    GROUP BY request_id
) USING (request_id)
"""

_SUMMARY_COLUMNS = "total_requested, total_valid, total_invalid, valid_ids, invalid_ids"

VALIDATION_RESPONSES = f"""
SELECT request_id, CASE WHEN well_formed THEN 'ok' ELSE 'bad_request' END AS status, {_SUMMARY_COLUMNS}
FROM ({_LIST_RESPONSES}) WHERE endpoint = 'validate'
"""

EXPORT_RESPONSES = f"""
WITH answers AS (SELECT *, export_status AS status FROM ({_LIST_RESPONSES}) WHERE endpoint = 'export')
SELECT request_id, status, {_SUMMARY_COLUMNS}, records AS books FROM answers WHERE status = 'ok'
UNION ALL BY NAME
SELECT request_id, status FROM answers WHERE status <> 'ok'
"""

EXPORT_OUTCOMES = f"""
SELECT CAST(received_at AS DATE) AS day, export_status AS status, count(*) AS request_count,
       CAST(coalesce(sum(total_requested), 0) AS BIGINT) AS requested_ids,
       CAST(coalesce(sum(len(records)), 0) AS BIGINT) AS exported_books
FROM ({_LIST_RESPONSES}) WHERE endpoint = 'export' GROUP BY ALL
"""

LIST_ELEMENTS = f"""
WITH lists AS ({ID_LISTS}), elements AS (
    SELECT request_id, CAST(generate_subscripts(ids, 1) AS INTEGER) AS pos, unnest(ids) AS book_id
    FROM lists
)
SELECT request_id, pos, book_id,
       CASE WHEN book_id IS NULL THEN 'malformed'
            WHEN book_id IN (SELECT book_id FROM books) THEN 'valid' ELSE 'unknown' END AS status,
       book_id IS NOT NULL AND pos > min(pos) OVER (PARTITION BY request_id, book_id) AS is_repeat
FROM elements
UNION ALL
SELECT request_id, 0, NULL, 'no_list', false FROM lists WHERE coalesce(len(ids), 0) = 0
"""

TOP_REQUESTED_UNKNOWN_BOOKS = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, book_id) AS INTEGER) AS position, book_id,
       count(*) AS request_count, min(received_at) AS first_seen_at, max(received_at) AS last_seen_at
FROM ({REQUESTED_IDS}) ANTI JOIN books USING (book_id)
GROUP BY book_id QUALIFY position <= 100
"""

_SINGLE_BOOK_REQUESTS = f"SELECT *, {parse_id_sql('book_param', DIGITS_PATTERN)} AS book_id FROM ({REQUESTS})"

INFO_RESPONSES = f"""
SELECT request_id, CASE WHEN r.book_id IS NULL THEN 'not_found' ELSE 'ok' END AS status,
       a.book_id, r.* EXCLUDE (book_id),
       'kitap_' || r.book_id || strftime(received_at, '_%Y%m%d_%H%M%S') AS report_name
FROM ({_SINGLE_BOOK_REQUESTS}) a LEFT JOIN ({BOOK_RECORDS}) r ON r.book_id = a.book_id
WHERE endpoint = 'info'
"""

DIAGNOSTICS = f"""
SELECT request_id, a.book_id,
       CASE WHEN a.book_id IS NOT NULL THEN b.book_id IS NOT NULL END AS book_exists,
       CASE WHEN b.book_id IS NOT NULL THEN b END AS raw_book,
       CASE WHEN a.book_id IS NOT NULL THEN CAST(r.book_id IS NOT NULL AS BIGINT) END AS record_count,
       CASE WHEN r.book_id IS NOT NULL THEN r END AS record
FROM ({_SINGLE_BOOK_REQUESTS}) a
LEFT JOIN (SELECT book_id, book_name, subject_id, publisher_id, book_level FROM books) b
       ON b.book_id = a.book_id
LEFT JOIN ({BOOK_RECORDS}) r ON r.book_id = a.book_id
WHERE endpoint = 'debug'
"""
