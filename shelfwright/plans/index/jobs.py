"""Jobs that store the index, ingest raw documents and publish the index inventory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.functions.payloads import DOCUMENT_KEYS
from shelfwright.plans.index.documents import (
    get_latest_versions,
    parse_hits,
    filter_valid_hits,
    filter_invalid_hits,
    upsert,
)
from shelfwright.plans.index.history import get_index_as_of, build_version_history
from shelfwright.schemas import conform_to_schema
from shelfwright.sinks.buckets import Buckets, repartition_like, open_table, write_like
from shelfwright.sinks.formats import write_table
from shelfwright.sinks.scratch import Scratch
from shelfwright.sinks.versions import VersionedFolder, publish_table
from shelfwright.sources import Tables


def bucket_index(
    tables: Tables, output: str, num_buckets: int | None = None
) -> DataFrame:
    """Publish and return the `index` bucketed by document ID, by default one bucket per shuffle partition.

    This shuffles the index once. Downstream jobs join their changes bucket by bucket and write
    their own `index` with the same bucketing. Aim for a few hundred megabytes per bucket.
    """
    buckets = (
        Buckets("doc_id", num_buckets)
        if num_buckets
        else Buckets.for_session(tables.spark, "doc_id")
    )
    with VersionedFolder(tables.spark, output).publish() as version_dir:
        return buckets.write(buckets.deal(tables.questions), f"{version_dir}/index")


def open_index(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest `index` published to `output`, for use as a downstream job's `questions` table."""
    return conform_to_schema(
        open_table(spark, f"{VersionedFolder(spark, output).current()}/index"),
        "questions",
    )


def ingest_hits(tables: Tables, output: str) -> DataFrame:
    """Publish the raw hits as typed `documents` and a `quarantine`; return each hit's parse status."""
    with Scratch(tables.spark, "hits") as scratch, VersionedFolder(
        tables.spark, output
    ).publish() as version_dir:
        parsed = scratch.save(parse_hits(tables.index_hits.distinct()), "parsed")
        documents = write_table(filter_valid_hits(parsed), f"{version_dir}/documents")
        quarantine = write_table(
            filter_invalid_hits(parsed), f"{version_dir}/quarantine"
        )
    return (
        documents.withColumn("status", F.lit("ok"))
        .unionByName(quarantine, allowMissingColumns=True)
        .select("hit_id", "doc_id", "status", *DOCUMENT_KEYS)
    )


def merge_hits(tables: Tables, output: str) -> DataFrame:
    """Upsert the latest version of each document, and publish the resulting `index` and a `quarantine`."""
    index = tables.questions
    with Scratch(tables.spark, "hits") as scratch, VersionedFolder(
        tables.spark, output
    ).publish() as version_dir:
        parsed = scratch.save(parse_hits(tables.index_hits), "parsed")
        write_table(filter_invalid_hits(parsed).distinct(), f"{version_dir}/quarantine")
        return write_like(
            upsert(index, get_latest_versions(filter_valid_hits(parsed))),
            index,
            f"{version_dir}/index",
        )


def replay_history(
    tables: Tables, deletions: DataFrame, output: str, as_of: datetime | None = None
) -> DataFrame:
    """Replay the hits and a deletion log on the index snapshot, and return the version history.

    Publishes the `history`, a `quarantine` and the `index` together. The index reflects its state at
    `as_of`, or its latest state if `as_of` is omitted.
    """
    index = tables.questions
    with Scratch(tables.spark, "hits") as scratch, VersionedFolder(
        tables.spark, output
    ).publish() as version_dir:
        parsed = scratch.save(parse_hits(tables.index_hits), "parsed")
        write_table(filter_invalid_hits(parsed).distinct(), f"{version_dir}/quarantine")
        history = write_table(
            build_version_history(index, filter_valid_hits(parsed), deletions),
            f"{version_dir}/history",
        )
        write_like(
            repartition_like(get_index_as_of(history, as_of), index),
            index,
            f"{version_dir}/index",
        )
    return history


def publish_inventory(tables: Tables, output: str) -> DataFrame:
    """Publish and return the `inventory`: the document count of each indexed book."""
    return publish_table(tables.indexed_books, output, "inventory")
