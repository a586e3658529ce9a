"""Version history (SCD Type 2) of index documents and point-in-time views of the index."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.operators.joins import flag_matches, lookup_join
from shelfwright.operators.sequences import with_running_total_and_next
from shelfwright.schemas import DOCUMENT_COLUMNS
from shelfwright.sinks.buckets import repartition_like

# Each deletion log row references a document, a book or both.
DELETION_COLUMNS = {
    "doc_id": "string",
    "book_id": "bigint",
    "deleted_at": "timestamp_ntz",
}


def resolve_document_deletions(deletions: DataFrame, index: DataFrame) -> DataFrame:
    """Return `doc_id` and `deleted_at` for every document deletion, ignoring rows without a timestamp.

    A book's earliest deletion cascades to all of its documents in the `index` snapshot.
    """
    deletion_log = deletions.select(
        *(F.col(name).cast(dtype) for name, dtype in DELETION_COLUMNS.items())
    )
    book_deletions = deletion_log.groupBy("book_id").agg(
        F.min("deleted_at").alias("deleted_at")
    )
    cascaded = lookup_join(
        index.select("doc_id", "book_id"),
        book_deletions,
        "book_id",
        "inner",
        spread_by="doc_id",
    )
    return deletion_log.unionByName(cascaded).select("doc_id", "deleted_at").dropna()


def build_version_history(
    index: DataFrame, documents: DataFrame, deletions: DataFrame
) -> DataFrame:
    """Build each document's version history from its row in the `index` snapshot, if any, and later writes.

    Versions are numbered from 1 as `version_no`. Each is valid from `valid_from` (inclusive) to `valid_to`
    (exclusive), the time of the document's next event; null means unbounded. Its `state` is `replaced`,
    `deleted` or `current`. When timestamps tie, writes are ordered by hit ID and deletions come last.

    Only IDs and timestamps are sorted, using range partitioning to handle skew in events per document.
    """
    writes = documents.selectExpr(
        "doc_id", "indexed_at AS at", "false AS deletes", "hit_id"
    )
    deletes = (
        resolve_document_deletions(deletions, index)
        .toDF("doc_id", "at")
        .withColumn("deletes", F.lit(True))
    )
    event = F.struct("at", "deletes")
    events = with_running_total_and_next(
        writes.unionByName(deletes, allowMissingColumns=True).distinct(),
        "doc_id",
        ["at", "deletes", "hit_id"],
        amount=(~F.col("deletes")).cast("bigint"),
        value=event,
    )
    first_events = events.groupBy("doc_id").agg(F.min(event).alias("next"))
    initial = index.join(
        repartition_like(first_events, index), "doc_id", "left"
    ).withColumn("version_no", F.lit(1))
    numbered_writes = flag_matches(
        events.where(~F.col("deletes")), index, "doc_id", "listed", spread_by="hit_id"
    )
    version_no = (F.col("total") + F.col("listed").cast("bigint")).alias("version_no")
    version_metadata = numbered_writes.select("hit_id", version_no, "next")
    hit_versions = documents.dropDuplicates(["hit_id"]).join(version_metadata, "hit_id")
    state = F.when(F.col("next").isNull(), "current").when(
        F.col("next.deletes"), "deleted"
    )
    return hit_versions.unionByName(initial, allowMissingColumns=True).select(
        "doc_id",
        "version_no",
        *DOCUMENT_COLUMNS[1:],
        F.col("indexed_at").alias("valid_from"),
        F.col("next.at").alias("valid_to"),
        state.otherwise("replaced").alias("state"),
    )


def get_index_as_of(history: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the index as of a wall-clock time (inclusive), or its latest state if `as_of` is omitted."""
    is_active = F.col("valid_to").isNull()
    if as_of:
        as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
        has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= as_of_ts)
        is_active = has_started & (is_active | (F.col("valid_to") > as_of_ts))
    return history.where(is_active).select(*DOCUMENT_COLUMNS)
