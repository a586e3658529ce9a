"""Index maintenance jobs: ingest and label new documents, and prune withdrawn ones.

Each job publishes all its tables atomically, so readers see the previous index until it completes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.ids import is_set
from shelfwright.operators.joins import flag_matches
from shelfwright.plans.catalog.changes import find_withdrawn_books, find_withdrawn_tests
from shelfwright.plans.catalog.eligibility import EXCLUDED_PUBLISHERS
from shelfwright.plans.index.documents import (
    parse_hits,
    filter_valid_hits,
    restore_lost_labels,
    filter_invalid_hits,
    upsert,
)
from shelfwright.plans.labels.jobs import checkpoint_routes
from shelfwright.plans.labels.models import LabelModel, decide_labels_with_model
from shelfwright.plans.labels.routing import filter_unlabeled
from shelfwright.schemas import DOCUMENT_COLUMNS
from shelfwright.sinks.buckets import repartition_like, open_table, write_like
from shelfwright.sinks.formats import write_table
from shelfwright.sinks.scratch import Scratch
from shelfwright.sinks.versions import Run, VersionedFolder
from shelfwright.sources import Tables


def restore_labels(tables: Tables, output: str) -> DataFrame:
    """Upsert the hits and restore labels lost on reindex where the question key is unchanged.

    Publishes `index`, `quarantine` and `outcomes`. Returns `outcomes`, with one row per lost label.
    """
    index = tables.questions
    with Scratch(tables.spark, "restore") as scratch, VersionedFolder(
        tables.spark, output
    ).publish() as path:
        parsed_hits = scratch.save(parse_hits(tables.index_hits), "hits")
        versions = scratch.save(
            restore_lost_labels(index, filter_valid_hits(parsed_hits)), "versions"
        )
        write_table(filter_invalid_hits(parsed_hits).distinct(), f"{path}/quarantine")
        index_labels = write_like(
            upsert(index, versions), index, f"{path}/index"
        ).select("doc_id", "label_id")
        lost_labels = versions.where(F.col("outcome").isNotNull()).select(
            "doc_id", "lost_label_id", "outcome"
        )
        return write_table(
            repartition_like(lost_labels, index).join(index_labels, "doc_id"),
            f"{path}/outcomes",
        )


def refresh_index(
    tables: Tables, model: LabelModel, output: str, run_id: str | None = None
) -> DataFrame:
    """Upsert the hits, restore lost labels and backfill the remaining unlabeled documents.

    Publishes `index`, `route_counts` and `quarantine`. Returns `index`, with each document's `route`.
    Stages checkpoint only the documents they change, so the index is written once.
    A rerun with the same `run_id` skips completed stages and checkpointed model calls.
    """
    run = Run(tables.spark, output, run_id, job="refresh")

    def write_outputs(path: str) -> None:
        index = tables.questions
        history = tables.label_history
        parsed_hits = run.stage("hits", lambda: parse_hits(tables.index_hits))
        versions = run.stage(
            "versions",
            lambda: restore_lost_labels(index, filter_valid_hits(parsed_hits)),
        )
        versions = repartition_like(versions, index)
        merged = index.join(
            versions.select("doc_id"), "doc_id", "left_anti"
        ).unionByName(versions, allowMissingColumns=True)
        routes = checkpoint_routes(run, filter_unlabeled(merged), history)
        decisions = run.stage(
            "decisions",
            lambda: decide_labels_with_model(
                model, routes, run.folder("replies")
            ).select("doc_id", "route", "new_label_id"),
        )
        backfilled = filter_unlabeled(merged).join(
            repartition_like(decisions, index), "doc_id", "left"
        )
        backfilled = backfilled.withColumn(
            "label_id", F.coalesce("new_label_id", "label_id")
        )
        labeled_route = F.when(F.col("outcome") == "restored", "restored").otherwise(
            "already_labeled"
        )
        labeled = merged.where(is_set("label_id")).select(
            *DOCUMENT_COLUMNS, labeled_route.alias("route")
        )
        refreshed = write_like(
            labeled.unionByName(backfilled.select(*labeled.columns)),
            index,
            f"{path}/index",
        )
        write_table(
            refreshed.groupBy("route").agg(F.count("*").alias("doc_count")),
            f"{path}/route_counts",
        )
        write_table(filter_invalid_hits(parsed_hits).distinct(), f"{path}/quarantine")

    return open_table(tables.spark, f"{run.finish(write_outputs)}/index")


def prune_index(
    index: DataFrame,
    old_catalog: Tables,
    new_catalog: Tables,
    output: str,
    excluded_publishers: Sequence[int] = EXCLUDED_PUBLISHERS,
) -> DataFrame:
    """Archive the documents of books and tests that were withdrawn in the new catalog.

    Publishes the pruned `index` and the `archive`. Returns `archive`, with each document's `reason`.
    Previously archived documents are carried forward unless they are back in `index`, so a
    rerun neither drops nor duplicates rows.
    """
    folder = VersionedFolder(index.sparkSession, output)
    with Scratch(folder.spark, "prune") as scratch:
        books = scratch.save(
            find_withdrawn_books(
                old_catalog, new_catalog, excluded_publishers
            ).distinct(),
            "books",
        )
        tests = scratch.save(
            find_withdrawn_tests(old_catalog, new_catalog).distinct(), "tests"
        )
        flagged = flag_matches(
            index, books, "book_id", "book_removed", spread_by="doc_id"
        )
        flagged = flag_matches(
            flagged, tests, ["book_id", "test_id"], "test_removed", spread_by="doc_id"
        )
        reason = F.when(F.col("book_removed"), "book_removed").when(
            F.col("test_removed"), "test_removed"
        )
        archive = flagged.where(reason.isNotNull()).select(
            *DOCUMENT_COLUMNS, reason.alias("reason")
        )
        if folder.versions():
            previous_archive = folder.spark.read.parquet(f"{folder.current()}/archive")
            archive = archive.unionByName(
                previous_archive.join(index.select("doc_id"), "doc_id", "left_anti")
            )
        with folder.publish() as path:
            pruned_index = flagged.where(reason.isNull()).select(*DOCUMENT_COLUMNS)
            write_like(repartition_like(pruned_index, index), index, f"{path}/index")
            return write_table(archive, f"{path}/archive")
