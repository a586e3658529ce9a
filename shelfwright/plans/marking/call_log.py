"""Transformations over the marking call log that identify failed calls and retry candidates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.payloads import with_failure_reason
from shelfwright.operators.sequences import rows_after_last_match, latest_per_key
from shelfwright.plans.marking.attempts import with_success
from shelfwright.sources.logs import CALL_ORDER, deduplicate_events

ATTEMPT_KEY = ("book_id", "confidence")


def get_marking_calls(service_replies: DataFrame) -> DataFrame:
    """Return the logged calls to the marking service, including duplicate rows."""
    return service_replies.where(F.col("service") == "marking")


def get_failed_calls(service_replies: DataFrame) -> DataFrame:
    """Return deduplicated failed calls with their full response body and failure `reason`."""
    classified_calls = with_failure_reason(
        get_marking_calls(service_replies)
    ).withColumnRenamed("body", "error_message")
    failed_calls = classified_calls.where(F.col("reason").isNotNull())
    return deduplicate_events(
        failed_calls, "call_id", *ATTEMPT_KEY, "status_code", "error_message", "reason"
    )


def get_latest_call_per_request(service_replies: DataFrame) -> DataFrame:
    """Return the confidence, status and body of the latest call for each request."""
    calls = get_marking_calls(service_replies).where(F.col("request_id").isNotNull())
    replies = calls.select(
        "request_id", "confidence", "status_code", "body", *CALL_ORDER
    )
    return with_success(
        latest_per_key(replies, ["request_id"], CALL_ORDER).drop(*CALL_ORDER)
    )


def _get_attempts(service_replies: DataFrame) -> DataFrame:
    has_attempt_key = F.col("book_id").isNotNull() & F.col("confidence").isNotNull()
    calls = with_success(get_marking_calls(service_replies).where(has_attempt_key))
    return calls.select(*CALL_ORDER, *ATTEMPT_KEY, "status_code", "succeeded")


def get_unresolved_failures(service_replies: DataFrame) -> DataFrame:
    """Return the (book_id, confidence) pairs whose latest call failed."""
    latest_attempts = latest_per_key(
        _get_attempts(service_replies), ATTEMPT_KEY, CALL_ORDER
    )
    return latest_attempts.where(~F.col("succeeded")).select(*ATTEMPT_KEY)


def build_retry_queue(service_replies: DataFrame) -> DataFrame:
    """Return unresolved failures with their attempt totals and current consecutive failure count."""
    trailing_failures = rows_after_last_match(
        _get_attempts(service_replies).distinct(),
        ATTEMPT_KEY,
        CALL_ORDER,
        F.col("succeeded"),
        F.count("*").alias("total_attempts"),
        F.count_if("succeeded").alias("successful_attempts"),
    )
    return trailing_failures.groupBy(
        *ATTEMPT_KEY, "total_attempts", "successful_attempts"
    ).agg(
        F.count("*").alias("failures_in_a_row"),
        F.min("called_at").alias("failing_since"),
        F.max_by("status_code", F.struct(*CALL_ORDER)).alias("last_status_code"),
    )
