"""Entry points that replay the full logs in a data directory through each streaming job."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.plans.labels.queries import OFFLINE_MODEL
from shelfwright.plans.marking.queries import OFFLINE_MARKER
from shelfwright.sinks.filesystem import scratch_folder
from shelfwright.sources import Tables
from shelfwright.streaming.index import (
    GapClosures,
    HistoryBackfill,
    IndexUpsert,
    LabelBackfill,
)
from shelfwright.streaming.monitoring import ReplyHealth, UnsentMarkings
from shelfwright.streaming.replay import replay
from shelfwright.streaming.requests import BookExport, MarkingDispatch


def stream_index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of raw documents into the index, handling duplicates and late arrivals."""
    tables = Tables(spark, data_dir)
    return replay(IndexUpsert(tables, scratch_folder(spark, "index-stream")), tables)


def stream_label_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label newly indexed questions from history as they arrive, falling back to the model."""
    tables = Tables(spark, data_dir)
    job = LabelBackfill(tables, scratch_folder(spark, "label-stream"), OFFLINE_MODEL)
    return replay(job, tables)


def stream_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply reviewed labels to unlabeled documents as the reviews arrive."""
    tables = Tables(spark, data_dir)
    return replay(
        HistoryBackfill(tables, scratch_folder(spark, "review-stream")), tables
    )


def stream_gap_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each missing book first appears in a stream of indexed documents."""
    tables = Tables(spark, data_dir)
    return replay(GapClosures(tables, scratch_folder(spark, "gap-stream")), tables)


def stream_book_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process export requests as they arrive, writing each requested book with its asset path."""
    tables = Tables(spark, data_dir)
    return replay(BookExport(tables, scratch_folder(spark, "export-stream")), tables)


def stream_marking_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and send marking requests as they arrive, and maintain attempt counts per book."""
    tables = Tables(spark, data_dir)
    job = MarkingDispatch(
        tables, scratch_folder(spark, "marking-stream"), OFFLINE_MARKER
    )
    return replay(job, tables)


def stream_reply_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly call, failure and latency metrics for both services."""
    tables = Tables(spark, data_dir)
    return replay(ReplyHealth(tables, scratch_folder(spark, "health-stream")), tables)


def stream_unsent_markings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match requests with calls, and flag marking requests that were not sent within ten minutes."""
    tables = Tables(spark, data_dir)
    job = UnsentMarkings(tables, scratch_folder(spark, "unsent-stream"))
    replay(job, tables)
    return job.publish()
