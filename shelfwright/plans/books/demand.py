"""Metrics on book demand and request outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.operators.joins import lookup_join
from shelfwright.operators.ranking import top_n_overall
from shelfwright.plans.books.records import with_subject
from shelfwright.plans.books.requests import (
    LIST_ENDPOINTS,
    build_book_lookup,
    export_status,
    explode_requested_books,
)
from shelfwright.sources.logs import get_endpoint_requests


def demand_by_book(api_requests: DataFrame) -> DataFrame:
    """Count the well-formed list requests that contain each book ID, with the first and last request times."""
    requested_books = explode_requested_books(
        get_endpoint_requests(api_requests, LIST_ENDPOINTS, "received_at", "body")
    )
    return (
        requested_books.where(F.col("book_id").isNotNull())
        .groupBy("book_id")
        .agg(
            F.count("*").alias("request_count"),
            F.min("received_at").alias("first_seen_at"),
            F.max("received_at").alias("last_seen_at"),
        )
    )


def top_requested_unknown_books(
    api_requests: DataFrame, books: DataFrame, n: int = 100
) -> DataFrame:
    """Return the `n` most requested unknown book IDs, which suggest that callers have stale ID lists."""
    unknown_books = demand_by_book(api_requests).join(books, "book_id", "left_anti")
    ranked = top_n_overall(unknown_books, [F.desc("request_count"), "book_id"], n)
    return ranked.select("position", *unknown_books.columns)


def summarize_export_outcomes(
    api_requests: DataFrame, books: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Count export requests, requested IDs and exported books per day and status."""
    requested_books = explode_requested_books(
        get_endpoint_requests(api_requests, ["export"], "received_at", "body")
    )
    book_lookup = build_book_lookup(
        books, with_subject(books, subjects).select("book_id")
    )
    return (
        lookup_join(requested_books, book_lookup, "book_id", spread_by="request_id")
        .groupBy(
            "request_id",
            F.col("received_at").cast("date").alias("day"),
            "total_requested",
        )
        .agg(export_status().alias("status"), F.count("record").alias("exported"))
        .groupBy("day", "status")
        .agg(
            F.count("*").alias("request_count"),
            F.sum(F.zeroifnull("total_requested")).alias("requested_ids"),
            F.sum("exported").alias("exported_books"),
        )
    )
