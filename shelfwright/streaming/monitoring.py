"""Streaming jobs that monitor the remote services."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.ids import parse_id
from shelfwright.functions.times import minute_start
from shelfwright.plans.marking.call_log import get_marking_calls
from shelfwright.plans.monitoring.health import (
    CALL_COLUMNS,
    aggregate_hourly_totals,
    with_mean_latency,
)
from shelfwright.sinks.log_table import AggregateTable, UpsertTable
from shelfwright.sources import Tables
from shelfwright.streaming.base import StreamJob
from shelfwright.streaming.sightings import track_seen_keys

# A marking request must be sent within this many minutes. Must be a divisor of 60.
SEND_WITHIN_MINUTES = 10


class ReplyHealth(StreamJob):
    """Maintains hourly call, failure and latency metrics. Late calls update their event-time hour."""

    inputs = ("service_replies",)

    def __init__(self, tables: Tables, folder: str):
        super().__init__(tables.spark, folder)
        schema = (
            "service string, hour_start timestamp_ntz, calls bigint, no_reply bigint, "
            "bad_status bigint, timed_calls bigint, total_elapsed_ms double, max_elapsed_ms bigint"
        )
        sum_columns = (
            "calls",
            "no_reply",
            "bad_status",
            "timed_calls",
            "total_elapsed_ms",
        )
        aggs = dict.fromkeys(sum_columns, F.sum) | {"max_elapsed_ms": F.max}
        self._hours = AggregateTable(
            self.spark, f"{folder}/hours", schema, ["service", "hour_start"], aggs
        )

    def result(self) -> DataFrame:
        """Return one row per service and hour with at least one call."""
        return with_mean_latency(self._hours.read())

    def _transform(self, service_replies: DataFrame) -> DataFrame:
        return track_seen_keys(service_replies, list(CALL_COLUMNS))

    def _write(self, batch: DataFrame, tag: str) -> None:
        self._hours.add(tag, aggregate_hourly_totals(batch.where("is_new")))


class UnsentMarkings(StreamJob):
    """Matches requests with calls, and flags the marking requests that were not sent in time.

    A stream-stream join would retain every call indefinitely and send all calls for a request to one
    task. Instead, events are bucketed into tumbling windows as long as the send timeout. A request's
    timeout spans the end of one window and the start of the next, so only the last call of the first
    window and the first call of the second matter. State holds just the first and last call times per
    request and window, regardless of arrival order or duplicates.
    """

    inputs = ("api_requests", "service_replies")

    def __init__(self, tables: Tables, folder: str):
        super().__init__(tables.spark, folder)
        schema = (
            "request_id bigint, book_id bigint, received_at timestamp_ntz, sent boolean"
        )
        self._requests = UpsertTable(
            self.spark, f"{folder}/requests", schema, ["request_id"], ["sent"]
        )

    def result(self) -> DataFrame:
        """Return requests with no on-time call so far. A request drops out if such a call arrives later."""
        return self._requests.read().where(~F.col("sent")).drop("sent")

    def _transform(
        self, api_requests: DataFrame, service_replies: DataFrame
    ) -> DataFrame:
        timeout = F.expr(f"INTERVAL {SEND_WITHIN_MINUTES} MINUTES")
        received_at = F.col("received_at")
        called_at = F.col("called_at")
        window_start = minute_start(received_at, SEND_WITHIN_MINUTES)
        requests = api_requests.where(F.col("endpoint") == "mark").select(
            "request_id",
            parse_id(F.col("book_param")).alias("book_id"),
            received_at,
            F.explode(F.array(window_start, window_start + timeout)).alias("slot"),
        )
        calls = (
            get_marking_calls(service_replies)
            .where(F.col("request_id").isNotNull())
            .select(
                "request_id",
                called_at,
                minute_start(called_at, SEND_WITHIN_MINUTES).alias("slot"),
            )
        )
        first_on_time, last_on_time = (
            call_time.between(F.max(received_at), F.max(received_at) + timeout)
            for call_time in (F.min(called_at), F.max(called_at))
        )
        return (
            requests.unionByName(calls, allowMissingColumns=True)
            .groupBy("request_id", "slot")
            .agg(
                F.max("book_id").alias("book_id"),
                F.max(received_at).alias("received_at"),
                (first_on_time | last_on_time).eqNullSafe(True).alias("sent"),
            )
            .where(F.col("book_id").isNotNull())
            .drop("slot")
        )

    def _write(self, batch: DataFrame, tag: str) -> None:
        self._requests.add(tag, batch)
