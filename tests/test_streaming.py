"""Streaming jobs restart after a mid-batch crash without losing or duplicating records."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shelfwright.plans.books.sql import EXPORT_RESPONSES
from shelfwright.plans.index.sql import CURRENT_INDEX, PARSED_HITS
from shelfwright.plans.labels.models import RemoteModel
from shelfwright.plans.marking.attempts import MarkingClient
from shelfwright.plans.marking.sql import MARK_REQUESTS, REQUEST_ATTEMPTS
from shelfwright.plans.monitoring.sql import HOURLY_HEALTH
from shelfwright.services.offline import offline_marking, offline_model
from shelfwright.sinks.log_table import AppendTable
from shelfwright.sources import FileSource, Tables
from shelfwright.streaming import sql
from shelfwright.streaming.index import (
    GapClosures,
    HistoryBackfill,
    IndexUpsert,
    LabelBackfill,
)
from shelfwright.streaming.monitoring import ReplyHealth, UnsentMarkings
from shelfwright.streaming.requests import BookExport, MarkingDispatch
from tests.comparison import assert_matches_sql, rows, query_rows
from tests.tables import (
    at,
    make_eligible_catalog,
    make_hit_row,
    make_request_row,
    write_rows,
)

UNPARSEABLE_HITS_SQL = (
    f"SELECT hit_id, status FROM ({PARSED_HITS}) WHERE status <> 'ok'"
)


class LogLandingZone:
    """Input directories that receive log files for a streaming job to process."""

    def __init__(self, spark, folder):
        self._spark = spark
        self._folder = folder
        self._deliveries = 0
        self.query = None

    def deliver(self, **rows_by_table) -> None:
        self._deliveries += 1
        for table, table_rows in rows_by_table.items():
            write_rows(
                self._folder / f"{table}.parquet" / f"{self._deliveries}.parquet",
                table,
                table_rows,
            )

    def feed(self, job):
        source = FileSource(str(self._folder))
        streams = [source.stream(self._spark, table) for table in job.inputs]
        self.query = job.start(*streams, partitions=2)
        self.query.awaitTermination()
        return job


@pytest.fixture
def inbox(spark, tmp_path) -> LogLandingZone:
    return LogLandingZone(spark, tmp_path / "inbox")


@pytest.fixture
def run_with_a_crash(spark, awkward_dir, inbox, output, monkeypatch):
    """Deliver the edge-case logs in two halves, failing the first batch after `fail_after` table writes."""

    def run(job_class, *job_args, fail_after=1):
        def create_job():
            return job_class(Tables(spark, awkward_dir), output, *job_args)

        logs = {
            table: query_rows(f"SELECT * FROM {table}", awkward_dir)
            for table in job_class.inputs
        }
        original_add = AppendTable.add
        completed_writes = []

        def add_then_fail(table, tag, batch_df):
            completed_writes.append(original_add(table, tag, batch_df))
            if len(completed_writes) == fail_after:
                raise ConnectionError("the job was killed")

        inbox.deliver(**{table: log[::2] for table, log in logs.items()})
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="killed"
        ):
            patch.setattr(AppendTable, "add", add_then_fail)
            inbox.feed(create_job())
        inbox.deliver(**{table: log[1::2] for table, log in logs.items()})
        return inbox.feed(create_job())

    return run


@pytest.mark.parametrize(
    ("job_class", "statement"),
    [
        pytest.param(HistoryBackfill, sql.REVIEWED_LABELS, id="history backfill"),
        pytest.param(GapClosures, sql.GAP_CLOSURES, id="gap closures"),
        pytest.param(ReplyHealth, HOURLY_HEALTH, id="reply health"),
        pytest.param(UnsentMarkings, sql.UNSENT_REQUESTS, id="unsent markings"),
    ],
)
def test_aggregation_jobs_recover_from_crash(
    run_with_a_crash, awkward_dir, job_class, statement
):
    assert_matches_sql(run_with_a_crash(job_class).result(), statement, awkward_dir)


def test_index_upsert_recovers_from_crash(run_with_a_crash, awkward_dir):
    job = run_with_a_crash(IndexUpsert)
    assert_matches_sql(job.result(), CURRENT_INDEX, awkward_dir)
    assert_matches_sql(
        job.quarantine.read().select("hit_id", "status"),
        UNPARSEABLE_HITS_SQL,
        awkward_dir,
    )


def test_label_backfill_recovers_from_crash(run_with_a_crash, awkward_dir):
    job = run_with_a_crash(LabelBackfill, RemoteModel(offline_model), fail_after=2)
    assert_matches_sql(job.result(), sql.HIT_DECISIONS, awkward_dir)
    assert_matches_sql(
        job.quarantine.read().select("hit_id", "status"),
        UNPARSEABLE_HITS_SQL,
        awkward_dir,
    )


def test_book_export_recovers_from_crash(run_with_a_crash, awkward_dir):
    job = run_with_a_crash(BookExport)
    assert_matches_sql(job.result(), sql.EXPORTED_BOOKS, awkward_dir)
    rejected_sql = (
        f"SELECT request_id, status FROM ({EXPORT_RESPONSES}) WHERE status <> 'ok'"
    )
    assert_matches_sql(job.rejects.read(), rejected_sql, awkward_dir)


def test_marking_dispatch_does_not_resend_after_crash(
    run_with_a_crash, awkward_dir, calls
):
    job = run_with_a_crash(
        MarkingDispatch, MarkingClient(calls.watching(offline_marking)), fail_after=2
    )
    assert_matches_sql(job.result(), sql.ATTEMPTS_BY_BOOK, awkward_dir)
    assert (
        len(calls.made())
        == len(set(calls.made()))
        == len(query_rows(REQUEST_ATTEMPTS, awkward_dir))
    )
    failed_sql = (
        f"SELECT book_id AS bookId, status_code FROM ({REQUEST_ATTEMPTS}) WHERE NOT ok"
    )
    assert_matches_sql(
        job.failures.read().select("bookId", "status_code"), failed_sql, awkward_dir
    )
    rejected_sql = f"SELECT request_id FROM ({MARK_REQUESTS}) WHERE book_id IS NULL"
    assert_matches_sql(
        job.rejects.read().select("request_id"), rejected_sql, awkward_dir
    )


def test_duplicates_are_preaggregated_before_state_store(
    make_tables, inbox, output, capsys
):
    inbox.deliver(
        service_replies=[{"call_id": 1, "called_at": at(0), "service": "model"}]
        * 50_000
    )
    job = inbox.feed(ReplyHealth(make_tables(), output))
    assert rows(job.result(), "calls") == [(1,)]
    assert [
        state.numRowsTotal for state in inbox.query.lastProgress.stateOperators
    ] == [1]
    inbox.query.explain()
    plan = capsys.readouterr().out
    assert "partial_min" in plan.partition("Exchange")[2] and "Arrow" not in plan


def test_uses_rocksdb_state_store_without_session_config(
    spark, make_tables, inbox, output
):
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    inbox.deliver(label_history=[(1, 1, 1, 7, None)])
    inbox.feed(HistoryBackfill(make_tables(), output))
    assert (
        "RocksDBStateStoreProvider"
        in Path(output, "_checkpoint", "offsets", "0").read_text()
    )


def test_reads_file_with_old_modification_time(make_tables, inbox, tmp_path, output):
    job = ReplyHealth(make_tables(), output)
    inbox.deliver(
        service_replies=[{"call_id": 1, "called_at": at(0), "service": "model"}]
    )
    inbox.feed(job)
    inbox.deliver(
        service_replies=[{"call_id": 2, "called_at": at(0), "service": "model"}]
    )
    os.utime(
        tmp_path / "inbox" / "service_replies.parquet" / "2.parquet", (10**9, 10**9)
    )
    assert rows(inbox.feed(job).result(), "calls") == [(2,)]


def test_gap_table_is_updated_after_each_batch(make_tables, inbox, output):
    job = GapClosures(make_tables(**make_eligible_catalog(1, 2)), output)
    assert rows(job.result()) == [(1, None, 0), (2, None, 0)]
    inbox.deliver(index_hits=[make_hit_row(1, "a", 50, book_id=1)])
    assert rows(inbox.feed(job).result()) == [(1, at(50), 1), (2, None, 0)]
    inbox.deliver(
        index_hits=[
            make_hit_row(2, "a", -90_000, book_id=1),
            make_hit_row(3, "a", 60, book_id=2),
        ]
    )
    assert rows(inbox.feed(job).result()) == [(1, at(-90_000), 1), (2, at(60), 1)]


def test_call_within_deadline_clears_request_in_any_arrival_order(
    make_tables, inbox, output
):
    def make_call(request_id, minute):
        return {
            "call_id": minute,
            "called_at": at(minute),
            "service": "marking",
            "request_id": request_id,
        }

    job = UnsentMarkings(make_tables(), output)
    request_1, request_2, request_3 = (
        make_request_row(i, "mark", book_param="7") for i in (1, 2, 3)
    )
    inbox.deliver(
        api_requests=[request_1, request_2],
        service_replies=[make_call(2, 1), make_call(2, 13), make_call(3, 3)],
    )
    assert rows(inbox.feed(job).result(), "request_id") == [(1,), (2,)]
    inbox.deliver(api_requests=[request_3], service_replies=[make_call(1, 11)])
    assert rows(inbox.feed(job).result(), "request_id") == [(2,)]


@pytest.mark.parametrize(
    ("job_class", "delivery"),
    [
        (HistoryBackfill, {"label_history": [(1, 1, 1, 7, None)]}),
        (GapClosures, {"index_hits": [make_hit_row(1, "a", 0, book_id=1)]}),
        (
            BookExport,
            {
                "api_requests": [
                    make_request_row(1, "export", body='{"kitap_ids": [1]}')
                ]
            },
        ),
    ],
)
def test_stream_handles_empty_static_tables(
    make_tables, inbox, output, job_class, delivery
):
    job = job_class(make_tables(), output)
    for _ in range(2):
        inbox.deliver(**delivery)
        assert rows(inbox.feed(job).result()) == []
