"""Schema definitions and validation for the input tables."""

from pyspark.sql import DataFrame

TABLES: dict[str, dict[str, str]] = {
    "publishers": {
        "publisher_id": "bigint",
        "publisher_name": "string",
        "corporate_name": "string",
        "domain": "string",
        "is_active": "boolean",
    },
    "subjects": {
        "subject_id": "bigint",
        "subject_name": "string",
        "level_id": "bigint",
    },
    "books": {
        "book_id": "bigint",
        "book_name": "string",
        "subject_id": "bigint",
        "publisher_id": "bigint",
        "ebook_id": "bigint",
        "book_level": "string",
        "is_deleted": "boolean",
    },
    "ebook_settings": {
        "book_id": "bigint",
        "zip_version": "string",
        "is_ebook": "boolean",
        "ebook_version": "string",
    },
    "book_details": {
        "book_id": "bigint",
        "make_mock_exam": "boolean",
        "package_exe": "string",
    },
    "tests": {
        "test_id": "bigint",
        "book_id": "bigint",
        "is_deleted": "boolean",
        "question_count": "bigint",
    },
    "retired_books": {"book_id": "bigint", "successor_id": "bigint"},
    "label_history": {
        "book_id": "bigint",
        "test_id": "bigint",
        "question_no": "bigint",
        "label_id": "bigint",
        "recorded_at": "timestamp_ntz",
    },
    "questions": {
        "doc_id": "string",
        "book_id": "bigint",
        "test_id": "bigint",
        "question_no": "bigint",
        "subject_id": "bigint",
        "question_text": "string",
        "label_id": "bigint",
    },
    "index_hits": {
        "hit_id": "bigint",
        "doc_id": "string",
        "indexed_at": "timestamp_ntz",
        "source_json": "string",
    },
    "api_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "endpoint": "string",
        "body": "string",
        "book_param": "string",
        "subject_param": "string",
    },
    "service_replies": {
        "call_id": "bigint",
        "called_at": "timestamp_ntz",
        "service": "string",
        "doc_id": "string",
        "request_id": "bigint",
        "book_id": "bigint",
        "confidence": "double",
        "status_code": "int",
        "body": "string",
        "elapsed_ms": "bigint",
    },
}

# The next catalog snapshot. Three tables are stored separately, and the rest share one combined table.
NEXT_SNAPSHOT_SUFFIX = "_next"
NEXT_CATALOG_ROWS_TABLE = "catalog_rows_next"
TABLES |= {
    table + NEXT_SNAPSHOT_SUFFIX: TABLES[table]
    for table in ("publishers", "books", "tests")
}
TABLES[NEXT_CATALOG_ROWS_TABLE] = {"table_name": "string"} | {
    name: dtype
    for table in (
        "subjects",
        "ebook_settings",
        "book_details",
        "retired_books",
        "label_history",
    )
    for name, dtype in TABLES[table].items()
}

# Maps each relational table to the key column used for counts and partitioned reads.
CATALOG_KEYS = {
    "publishers": "publisher_id",
    "subjects": "subject_id",
    "books": "book_id",
    "ebook_settings": "book_id",
    "book_details": "book_id",
    "tests": "test_id",
    "retired_books": "book_id",
    "label_history": "book_id",
}

DOCUMENT_COLUMNS = tuple(TABLES["questions"])
QUESTION_KEY = ("book_id", "test_id", "question_no")


class SchemaError(ValueError):
    """Raised when a source is missing a declared column."""


def get_ddl(table: str) -> str:
    """Return the declared schema of a table as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in TABLES[table].items())


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the declared columns of a table.

    A missing column raises `SchemaError`, since filling it with nulls would look like missing data.
    """
    actual_schema = dict(df.dtypes)
    expected_schema = TABLES[table]
    missing_columns = [name for name in expected_schema if name not in actual_schema]
    if missing_columns:
        raise SchemaError(
            f"table {table} lacks the columns {', '.join(missing_columns)}"
        )
    if list(actual_schema.items()) == list(expected_schema.items()):
        return df
    return df.select(*(df[name].cast(dtype) for name, dtype in expected_schema.items()))
