"""Entry points for the index jobs and data quality checks, each reading tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.plans.catalog.changes import get_next_snapshot
from shelfwright.plans.index import documents, jobs, quality, upkeep
from shelfwright.plans.labels.jobs import update_labels
from shelfwright.plans.labels.models import get_latest_logged_labels
from shelfwright.plans.labels.queries import OFFLINE_MODEL
from shelfwright.sinks.filesystem import scratch_folder
from shelfwright.sources import Tables


def index_hits_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw index documents into typed rows and quarantine the malformed ones."""
    return jobs.ingest_hits(Tables(spark, data_dir), scratch_folder(spark, "hits"))


def index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new documents into the index snapshot, keeping the latest version of each."""
    return jobs.merge_hits(
        Tables(spark, data_dir), scratch_folder(spark, "merged-index")
    )


def bucketed_index_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the index once, then merge new documents and logged model predictions without shuffling it."""
    tables = Tables(spark, data_dir)
    output = scratch_folder(spark, "bucketed-index")
    merged = jobs.merge_hits(
        tables.replace(questions=jobs.bucket_index(tables, output)), output
    )
    update_labels(merged, get_latest_logged_labels(tables.service_replies), output)
    return jobs.open_index(spark, output)


def labels_lost_on_reindex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that lost their label when they were reindexed."""
    tables = Tables(spark, data_dir)
    return documents.find_lost_labels(tables.questions, tables.index_hits)


def lost_label_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore lost labels in the merged index for documents whose question key is unchanged."""
    return upkeep.restore_labels(
        Tables(spark, data_dir), scratch_folder(spark, "restored-index")
    )


def index_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new documents, restore lost labels, backfill the rest, and publish the index once."""
    return upkeep.refresh_index(
        Tables(spark, data_dir), OFFLINE_MODEL, scratch_folder(spark, "refresh")
    )


def index_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the documents of withdrawn books and tests from the index to an archive."""
    tables = Tables(spark, data_dir)
    output = scratch_folder(spark, "pruned-index")
    return upkeep.prune_index(
        tables.questions, tables, get_next_snapshot(tables), output
    )


def index_book_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the indexed books with their document counts, as reported by the index."""
    return jobs.publish_inventory(
        Tables(spark, data_dir), scratch_folder(spark, "inventory")
    )


def question_gaps_by_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tests whose indexed questions do not match their declared count."""
    tables = Tables(spark, data_dir)
    return quality.find_incomplete_tests(tables.tests, tables.questions)


def missing_question_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of question numbers missing from the index for each test."""
    tables = Tables(spark, data_dir)
    return quality.find_missing_ranges(tables.tests, tables.questions)


def duplicate_question_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate question keys in the index and report whether the duplicates conflict."""
    return quality.find_duplicate_keys(Tables(spark, data_dir).questions)


def redundant_index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents to remove to deduplicate the index by question key."""
    return quality.find_redundant_documents(Tables(spark, data_dir).questions)


def question_catalog_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every indexed question's book, test and subject against the catalog."""
    tables = Tables(spark, data_dir)
    return quality.find_catalog_mismatches(tables.questions, tables.books, tables.tests)


def document_key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing book and subject IDs from the catalog so the backfill skips fewer documents."""
    tables = Tables(spark, data_dir)
    return quality.compute_key_repairs(tables.questions, tables.books, tables.tests)


def approx_index_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of books, tests and model inputs per subject, for sizing runs."""
    return quality.estimate_cardinality(Tables(spark, data_dir).questions)
