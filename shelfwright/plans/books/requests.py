"""Build responses to book API requests, processing a whole request log in one batch.

A malformed request gets its own status and never fails the batch. Lists are collected per request,
so their size is bounded by the size of the request body.
"""

import json
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.functions.ids import DIGITS_PATTERN, parse_id
from shelfwright.functions.json_values import evaluate_once, expand_struct
from shelfwright.functions.naming import report_name
from shelfwright.functions.payloads import (
    ID_LIST_KEY,
    parse_valid_id_list,
    parse_id_list,
)
from shelfwright.operators.joins import flag_matches, lookup_join
from shelfwright.plans.books.records import RECORD_COLUMNS, headed_record
from shelfwright.schemas import get_ddl
from shelfwright.sources.logs import get_endpoint_requests

LIST_ENDPOINTS = ("export", "validate")
SUMMARY_COLUMNS = (
    "total_requested",
    "total_valid",
    "total_invalid",
    "valid_ids",
    "invalid_ids",
)
RAW_BOOK_COLUMNS = ("book_id", "book_name", "subject_id", "publisher_id", "book_level")


def build_book_requests(
    spark: SparkSession,
    endpoint: str,
    book_ids: Sequence[int],
    received_at: datetime | None = None,
) -> DataFrame:
    """Build a request log for `book_ids`: a single request for list endpoints, otherwise one per book."""
    timestamp = received_at or datetime.now()
    if endpoint in LIST_ENDPOINTS:
        rows = [
            (
                1,
                timestamp,
                endpoint,
                json.dumps({ID_LIST_KEY: list(book_ids)}),
                None,
                None,
            )
        ]
    else:
        rows = [
            (i, timestamp, endpoint, None, str(book_id), None)
            for i, book_id in enumerate(book_ids, 1)
        ]
    return spark.createDataFrame(rows, get_ddl("api_requests"))


def explode_requested_books(requests: DataFrame) -> DataFrame:
    """Explode each request `body` into one row per distinct ID, with the list length as `total_requested`.

    A malformed body produces a single row with null `book_id` and `total_requested`.
    """
    other_columns = [name for name in requests.columns if name != "body"]
    parsed = requests.select(
        *other_columns,
        expand_struct(F.struct(parse_valid_id_list(F.col("body")).alias("ids"))),
    )
    return parsed.withColumn(
        "total_requested", F.array_size("ids").cast("bigint")
    ).select(
        *other_columns,
        "total_requested",
        F.explode_outer(F.array_distinct("ids")).alias("book_id"),
    )


def build_validation_responses(api_requests: DataFrame, books: DataFrame) -> DataFrame:
    """Split each validation request's IDs into valid (present in the catalog) and invalid."""
    requested = explode_requested_books(
        get_endpoint_requests(api_requests, ["validate"], "body")
    )
    responses = _summarize(
        flag_matches(requested, books, "book_id", "is_valid", spread_by="request_id")
    )
    status = F.when(F.col("total_requested").isNull(), "bad_request").otherwise("ok")
    return _nullify_unless_ok(responses.withColumn("status", status), SUMMARY_COLUMNS)


def build_book_lookup(books: DataFrame, records: DataFrame) -> DataFrame:
    """Build a lookup table with each book's `is_valid` flag, `raw_book` row and enriched `record`, if any."""
    raw_book = F.struct(*RAW_BOOK_COLUMNS).alias("raw_book")
    record = F.struct(*(name for name in RECORD_COLUMNS if name in records.columns))
    return books.select("book_id", F.lit(True).alias("is_valid"), raw_book).join(
        records.select("book_id", record.alias("record")), "book_id", "left"
    )


def export_status() -> Column:
    """Return an aggregate expression that derives an export request's status from its book lookup rows."""
    return (
        F.when(F.count("book_id") == 0, "bad_request")
        .when(F.count("is_valid") == 0, "not_found")
        .when(F.count("record") == 0, "no_details")
        .otherwise("ok")
    )


def build_export_responses(
    api_requests: DataFrame, books: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the status, summary and book records for each export request."""
    requested = explode_requested_books(
        get_endpoint_requests(api_requests, ["export"], "body")
    )
    responses = _summarize(
        lookup_join(
            requested,
            build_book_lookup(books, records),
            "book_id",
            spread_by="request_id",
        ),
        export_status().alias("status"),
        F.sort_array(F.collect_list("record")).alias("books"),
    )
    return _nullify_unless_ok(responses, [*SUMMARY_COLUMNS, "books"])


def to_export_documents(responses: DataFrame) -> DataFrame:
    """Convert successful responses to the nested export format."""
    return responses.where(F.col("status") == "ok").select(
        "request_id",
        F.transform("books", headed_record).alias("books"),
        F.struct(*SUMMARY_COLUMNS).alias("summary"),
    )


def _summarize(flagged_ids: DataFrame, *extra_aggs: Column) -> DataFrame:
    def collect_ids(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.col("book_id"))))

    is_valid = F.col("is_valid").eqNullSafe(True)
    return flagged_ids.groupBy("request_id", "total_requested").agg(
        F.count_if(is_valid).alias("total_valid"),
        F.count_if(~is_valid).alias("total_invalid"),
        collect_ids(is_valid).alias("valid_ids"),
        collect_ids(~is_valid).alias("invalid_ids"),
        *extra_aggs,
    )


def _nullify_unless_ok(responses: DataFrame, columns: Sequence[str]) -> DataFrame:
    masked_columns = (
        F.when(F.col("status") == "ok", F.col(name)).alias(name) for name in columns
    )
    return responses.select("request_id", "status", *masked_columns)


def validate_list_elements(api_requests: DataFrame, books: DataFrame) -> DataFrame:
    """Validate every element of each ID list so callers can identify the invalid ones."""
    elements = get_endpoint_requests(api_requests, LIST_ENDPOINTS, "body").select(
        "request_id", F.inline_outer(_enumerate_ids(parse_id_list(F.col("body"))))
    )
    status = (
        F.when(F.col("pos").isNull(), "no_list")
        .when(F.col("book_id").isNull(), "malformed")
        .when(F.col("is_valid"), "valid")
        .otherwise("unknown")
    )
    return (
        flag_matches(elements, books, "book_id", "is_valid", spread_by="request_id")
        .select("request_id", "pos", "book_id", status.alias("status"), "is_repeat")
        .fillna({"pos": 0, "is_repeat": False})
    )


def _enumerate_ids(ids: Column) -> Column:
    """Pair each ID with its 1-based position, and flag repeats by sorting and comparing adjacent IDs."""
    indexed_ids = F.transform(
        ids, lambda book_id, i: F.struct(book_id.alias("book_id"), (i + 1).alias("pos"))
    )
    return evaluate_once(
        F.sort_array(indexed_ids),
        lambda sorted_ids: F.transform(
            sorted_ids,
            lambda element, i: element.withField(
                "is_repeat", element["book_id"] == F.get(sorted_ids, i - 1)["book_id"]
            ),
        ),
    )


def parse_single_book_requests(api_requests: DataFrame, endpoint: str) -> DataFrame:
    """Parse `book_id` from each request's URL path parameter, returning null unless it is all digits."""
    requests = get_endpoint_requests(
        api_requests, [endpoint], "received_at", "book_param"
    )
    book_id = parse_id(F.col("book_param"), DIGITS_PATTERN)
    return requests.select("request_id", "received_at", book_id.alias("book_id"))


def build_info_responses(api_requests: DataFrame, records: DataFrame) -> DataFrame:
    """Return the book record and report name for each info request."""
    lookup = records.withColumn("status", F.lit("ok"))
    responses = lookup_join(
        parse_single_book_requests(api_requests, "info"),
        lookup,
        "book_id",
        spread_by="request_id",
    )
    name = report_name(F.lit(1), F.col("book_id"), F.col("received_at"))
    return responses.select(
        "request_id",
        F.coalesce("status", F.lit("not_found")).alias("status"),
        *RECORD_COLUMNS,
        F.when(F.col("status") == "ok", name).alias("report_name"),
    )


def build_debug_responses(
    api_requests: DataFrame, books: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the raw book row and enriched record for each debug request."""
    requests = parse_single_book_requests(api_requests, "debug")
    has_id = F.col("book_id").isNotNull()
    return lookup_join(
        requests, build_book_lookup(books, records), "book_id", spread_by="request_id"
    ).select(
        "request_id",
        "book_id",
        F.when(has_id, F.col("raw_book").isNotNull()).alias("book_exists"),
        "raw_book",
        F.when(has_id, F.col("record").isNotNull().cast("bigint")).alias(
            "record_count"
        ),
        "record",
    )
