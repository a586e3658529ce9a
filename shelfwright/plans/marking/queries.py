"""Marking jobs and reports that run against a data directory using the offline service stubs."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.plans.marking import attempts, call_log, jobs
from shelfwright.services.offline import offline_marking, recovering_marking
from shelfwright.sinks.filesystem import scratch_folder
from shelfwright.sources import Tables

OFFLINE_MARKER = attempts.MarkingClient(offline_marking)
SWEEP_SETTINGS = attempts.MarkingSettings(confidences=(0.9, 0.97))


def marking_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send each requested book to the marking service, summarize the attempts and log the failures."""
    output_dir = scratch_folder(spark, "marking")
    return jobs.mark_requested_books(
        Tables(spark, data_dir), OFFLINE_MARKER, output_dir
    )


def marking_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a stopped marking run, reusing its saved replies and sending only unsent requests."""
    output_dir = scratch_folder(spark, "finished-marking")
    return jobs.resume_stopped_run(Tables(spark, data_dir), OFFLINE_MARKER, output_dir)


def marking_confidence_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark every catalog book at several confidences, and aggregate successes and failures per book."""
    client = attempts.MarkingClient(offline_marking, SWEEP_SETTINGS)
    return jobs.mark_catalog(
        Tables(spark, data_dir), client, scratch_folder(spark, "sweep")
    )


def gap_marking_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the books missing from the index, resolve their paths and send them to the marking service."""
    output_dir = scratch_folder(spark, "gap-marking")
    return jobs.mark_gaps(Tables(spark, data_dir), OFFLINE_MARKER, output_dir)


def marking_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry failed attempts until they succeed, fail permanently or reach the retry limit."""
    client = attempts.MarkingClient(recovering_marking)
    return jobs.retry_failed(
        Tables(spark, data_dir), client, scratch_folder(spark, "retries")
    )


def marking_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the URL and payload of the marking call for every book and confidence."""
    books = Tables(spark, data_dir).books.select("book_id")
    return attempts.with_url_and_payload(
        attempts.plan_attempts(books, SWEEP_SETTINGS), SWEEP_SETTINGS
    )


def marking_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the failed marking calls and their failure reasons to a JSON log."""
    return jobs.log_failed_calls(
        Tables(spark, data_dir), scratch_folder(spark, "dead-letters")
    )


def marking_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the (book_id, confidence) pairs whose latest marking attempt failed."""
    return call_log.build_retry_queue(Tables(spark, data_dir).service_replies)
