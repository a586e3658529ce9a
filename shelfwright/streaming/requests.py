"""Streaming jobs that deduplicate and process incoming API requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.naming import AssetLayout
from shelfwright.operators.joins import lookup_join
from shelfwright.plans.books.records import RECORD_SCHEMA, enrich_books
from shelfwright.plans.books.requests import (
    build_book_lookup,
    export_status,
    explode_requested_books,
)
from shelfwright.plans.marking.attempts import (
    FAILURE_SCHEMA,
    MarkingClient,
    accepted,
    attempt_count_aggs,
    request_origin,
    build_failure_records,
    parse_marking_requests,
)
from shelfwright.sinks.log_table import AppendTable, AggregateTable
from shelfwright.sources import Tables
from shelfwright.streaming.base import StreamJob, cached, cached_new_events
from shelfwright.streaming.sightings import filter_new_events, with_seen_keys


class BookExport(StreamJob):
    """Exports each requested book as JSON, and writes requests that export nothing to `rejects`."""

    inputs = ("api_requests",)

    def __init__(
        self, tables: Tables, folder: str, layout: AssetLayout = AssetLayout()
    ):
        super().__init__(tables.spark, folder, layout=layout)
        self._directory = self._prepared.stage(
            "books",
            lambda: build_book_lookup(tables.books, enrich_books(tables, layout)),
        )
        schema = f"request_id bigint, {RECORD_SCHEMA}"
        self.exports = AppendTable(
            self.spark, f"{folder}/exports", schema, as_json=True
        )
        self.rejects = AppendTable(
            self.spark, f"{folder}/rejects", "request_id bigint, status string"
        )

    def result(self) -> DataFrame:
        """Return one record per request and exported book."""
        return self.exports.read()

    def _transform(self, api_requests: DataFrame) -> DataFrame:
        export_requests = api_requests.where(F.col("endpoint") == "export")
        return with_seen_keys(
            export_requests.select("request_id", "body"), "request_id"
        )

    def _write(self, batch: DataFrame, tag: str) -> None:
        with cached(batch), cached(
            explode_requested_books(filter_new_events(batch, "request_id"))
        ) as books:
            resolved = lookup_join(
                books, self._directory, "book_id", spread_by="request_id"
            )
            records = resolved.where(F.col("record").isNotNull()).select(
                "request_id", "record.*"
            )
            self.exports.add(tag, records)
            statuses = resolved.groupBy("request_id").agg(
                export_status().alias("status")
            )
            self.rejects.add(tag, statuses.where(F.col("status") != "ok"))


class MarkingDispatch(StreamJob):
    """Sends each accepted marking request, and logs `failures` and `rejects` as JSON.

    Each request is processed only in the first batch that contains it. Replies are persisted by
    attempt key, so replaying a batch sends only the requests with no saved reply.
    """

    inputs = ("api_requests",)

    _COUNTS = ("total_attempts", "successful_attempts", "failed_attempts")

    def __init__(self, tables: Tables, folder: str, client: MarkingClient):
        super().__init__(tables.spark, folder)
        self._marker = client
        counts_ddl = ", ".join(f"{name} bigint" for name in self._COUNTS)
        counts_schema = f"book_id bigint, {counts_ddl}, last_requested_at timestamp_ntz"
        rejects_schema = (
            "request_id bigint, received_at timestamp_ntz, book_param string"
        )
        aggs = dict.fromkeys(self._COUNTS, F.sum) | {"last_requested_at": F.max}
        self._tallies = AggregateTable(
            self.spark, f"{folder}/tallies", counts_schema, ["book_id"], aggs
        )
        self.failures = AppendTable(
            self.spark, f"{folder}/failures", FAILURE_SCHEMA, as_json=True
        )
        self.rejects = AppendTable(
            self.spark, f"{folder}/rejects", rejects_schema, as_json=True
        )

    def result(self) -> DataFrame:
        """Return the running attempt counts and latest request time for each book."""
        return self._tallies.read()

    def _transform(self, api_requests: DataFrame) -> DataFrame:
        marking_requests = api_requests.where(F.col("endpoint") == "mark")
        return with_seen_keys(
            marking_requests.drop("body", "subject_param"), "request_id"
        )

    def _write(self, batch: DataFrame, tag: str) -> None:
        with cached_new_events(batch, "request_id") as raw_requests:
            requests = parse_marking_requests(raw_requests)
            self.rejects.add(
                tag, requests.where(F.col("book_id").isNull()).drop("book_id")
            )
            replies = self._marker.mark(
                accepted(requests), request_origin(), f"{self.folder}/replies/{tag}"
            )
            self.failures.add(tag, build_failure_records(replies))
            last_requested_at = F.max("received_at").alias("last_requested_at")
            self._tallies.add(
                tag,
                replies.groupBy("book_id").agg(
                    *attempt_count_aggs(), last_requested_at
                ),
            )
