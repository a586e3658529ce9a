"""Jobs that call the marking service.

Each run publishes a `summary` and its own JSON log of `failures`, so the log is never stale. A job
restarted with the same `run_id` sends only the attempts that have no saved reply.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.functions.naming import AssetLayout
from shelfwright.plans.books.records import enrich_books
from shelfwright.plans.books.requests import build_book_requests
from shelfwright.plans.catalog.eligibility import EXCLUDED_PUBLISHERS
from shelfwright.plans.gaps.jobs import find_gap_books
from shelfwright.plans.marking import call_log
from shelfwright.plans.marking.attempts import (
    MarkingClient,
    accepted,
    request_origin,
    build_failure_records,
    parse_marking_requests,
    summarize_books,
    summarize_requests,
)
from shelfwright.sinks.formats import write_records, write_table
from shelfwright.sinks.versions import Run, VersionedFolder
from shelfwright.sources import Tables

# The service returns this status for an unknown book, so the failure is not retryable.
PERMANENT_FAILURE_STATUS = 404


def mark_requested_books(
    tables: Tables, client: MarkingClient, output_dir: str, run_id: str | None = None
) -> DataFrame:
    """Mark the book for each accepted request in the log, and return a summary of all requests."""
    run = Run(
        tables.spark, output_dir, run_id, job="mark-requested", settings=client.settings
    )
    return _publish_run(
        run,
        lambda: _process_requests(tables.api_requests, request_origin(), client, run),
    )


def mark_listed_books(
    spark: SparkSession,
    book_ids: Sequence[int],
    client: MarkingClient,
    output_dir: str,
    run_id: str | None = None,
) -> DataFrame:
    """Mark the given books as requests numbered from 1, namespaced by run ID to avoid collisions."""
    run = Run(
        spark,
        output_dir,
        run_id,
        job="mark-listed",
        settings=client.settings,
        book_ids=book_ids,
    )
    origin = F.concat_ws("/", F.lit(run.id), request_origin())
    return _publish_run(
        run,
        lambda: _process_requests(
            build_book_requests(spark, "mark", book_ids), origin, client, run
        ),
    )


def _process_requests(
    api_requests: DataFrame, origin: Column, client: MarkingClient, run: Run
) -> tuple[DataFrame, DataFrame]:
    requests = parse_marking_requests(api_requests).drop("received_at")
    replies = client.mark(accepted(requests), origin, run.folder("replies"))
    return summarize_requests(requests, replies), replies


def resume_stopped_run(
    tables: Tables, client: MarkingClient, output_dir: str
) -> DataFrame:
    """Send the requests that have no logged call, and union their replies with the logged ones.

    New replies are checkpointed per output directory rather than per run, so later runs do not resend them.
    """
    run = Run(tables.spark, output_dir)

    def compute_results() -> tuple[DataFrame, DataFrame]:
        requests = accepted(parse_marking_requests(tables.api_requests)).select(
            "request_id", "book_id"
        )
        logged_calls = call_log.get_latest_call_per_request(tables.service_replies)
        requests_with_calls = run.stage(
            "logged", lambda: requests.join(logged_calls, "request_id", "left")
        )
        is_saved = F.col("succeeded").isNotNull()
        unsent_requests = requests_with_calls.where(~is_saved).select(*requests.columns)
        new_replies = client.mark(
            unsent_requests, request_origin(), f"{output_dir}/_replies"
        ).drop("attempt_no")
        saved_replies = requests_with_calls.where(is_saved).withColumn(
            "origin", F.lit("saved")
        )
        replies = saved_replies.unionByName(
            new_replies.withColumn("origin", F.lit("sent"))
        )
        reply = F.col("body").alias("reply")
        return (
            replies.select(
                *requests.columns, "origin", "status_code", reply, "succeeded"
            ),
            replies,
        )

    return _publish_run(run, compute_results)


def mark_catalog(
    tables: Tables, client: MarkingClient, output_dir: str, run_id: str | None = None
) -> DataFrame:
    """Mark every catalog book at each configured confidence, and return a summary per book."""
    run = Run(
        tables.spark, output_dir, run_id, job="mark-catalog", settings=client.settings
    )

    def compute_results() -> tuple[DataFrame, DataFrame]:
        replies = client.mark(
            tables.books.select("book_id"), F.lit(run.id), run.folder("replies")
        )
        return summarize_books(replies), replies

    return _publish_run(run, compute_results)


def mark_gaps(
    tables: Tables,
    client: MarkingClient,
    output_dir: str,
    excluded_publishers: Sequence[int] = EXCLUDED_PUBLISHERS,
    layout: AssetLayout = AssetLayout(),
    run_id: str | None = None,
) -> DataFrame:
    """Find the books missing from the index, resolve their asset paths, and mark those that have a path."""
    run = Run(
        tables.spark,
        output_dir,
        run_id,
        job="mark-gaps",
        settings=client.settings,
        excluded=excluded_publishers,
        layout=layout,
    )

    def resolve_paths() -> DataFrame:
        gaps = run.stage(
            "gaps",
            lambda: find_gap_books(tables, excluded_publishers).select("book_id"),
        )
        return gaps.join(
            enrich_books(tables, layout).select("book_id", "path"), "book_id", "left"
        )

    def compute_results() -> tuple[DataFrame, DataFrame]:
        book_paths = run.stage("paths", resolve_paths)
        has_path = F.col("path").isNotNull()
        replies = client.mark(
            book_paths.where(has_path), F.lit(run.id), run.folder("replies")
        )
        status = (
            F.when(~has_path, "no_path")
            .when(F.bool_or("succeeded"), "marked")
            .otherwise("failed")
        )
        summary = (
            replies.unionByName(book_paths.where(~has_path), allowMissingColumns=True)
            .groupBy("book_id", "path")
            .agg(
                status.alias("status"),
                F.max_by("status_code", "attempt_no").alias("status_code"),
            )
        )
        return summary, replies

    return _publish_run(run, compute_results)


def retry_failed(
    tables: Tables,
    client: MarkingClient,
    output_dir: str,
    max_tries: int = 3,
    run_id: str | None = None,
) -> DataFrame:
    """Retry unresolved failures until each has the outcome `succeeded`, `permanent` or `exhausted`."""
    if max_tries < 1:
        raise ValueError("max_tries must be positive")
    run = Run(
        tables.spark,
        output_dir,
        run_id,
        job="mark-retry",
        settings=client.settings,
        max_tries=max_tries,
    )

    def compute_results() -> tuple[DataFrame, DataFrame]:
        pending = run.stage(
            "queue", lambda: call_log.get_unresolved_failures(tables.service_replies)
        )
        completed_dfs = []
        for retry_no in range(1, max_tries + 1):
            outcome = (
                F.when(F.col("succeeded"), "succeeded")
                .when(F.col("status_code") == PERMANENT_FAILURE_STATUS, "permanent")
                .otherwise("exhausted" if retry_no == max_tries else None)
            )
            replies = client.send(
                pending, F.lit(run.id), run.folder(f"retry-{retry_no}"), retry_no
            )
            classified_replies = replies.withColumns(
                {"outcome": outcome, "rounds": F.lit(retry_no)}
            )
            completed_dfs.append(classified_replies.where(F.col("outcome").isNotNull()))
            pending = classified_replies.where(F.col("outcome").isNull()).select(
                *call_log.ATTEMPT_KEY
            )
            if pending.isEmpty():
                break
        final_replies = reduce(DataFrame.unionByName, completed_dfs)
        return (
            final_replies.select(
                *call_log.ATTEMPT_KEY, "outcome", "rounds", "status_code"
            ),
            final_replies,
        )

    return _publish_run(run, compute_results)


def log_failed_calls(tables: Tables, output_dir: str) -> DataFrame:
    """Publish the failed marking calls as a JSON `failures` log and return them."""
    failures = call_log.get_failed_calls(tables.service_replies)
    with VersionedFolder(tables.spark, output_dir).publish() as version_dir:
        return write_records(failures, f"{version_dir}/failures")


def _publish_run(
    run: Run, compute_results: Callable[[], tuple[DataFrame, DataFrame]]
) -> DataFrame:
    """Publish the summary and failed replies from `compute_results`, and return the summary."""

    def write_outputs(version_dir: str) -> None:
        summary, replies = compute_results()
        write_table(summary, f"{version_dir}/summary")
        write_records(build_failure_records(replies), f"{version_dir}/failures")

    return run.spark.read.parquet(f"{run.finish(write_outputs)}/summary")
