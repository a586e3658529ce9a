"""Entry points that run the gap jobs and reports on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.plans.catalog.eligibility import eligible_books, exclusion_reasons
from shelfwright.plans.gaps import editions, jobs, reconcile
from shelfwright.sinks.filesystem import scratch_folder
from shelfwright.sources import Tables


def index_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report of eligible books that have no document in the index."""
    return jobs.report_gaps(
        Tables(spark, data_dir), scratch_folder(spark, "gap-report")
    )


def missing_book_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all catalog book IDs missing from the index, regardless of eligibility."""
    tables = Tables(spark, data_dir)
    return reconcile.filter_unindexed(tables.books.select("book_id"), tables.questions)


def gap_exclusion_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the exclusion reasons for each unindexed book, flagging books with none as gaps."""
    tables = Tables(spark, data_dir)
    books_with_reasons = exclusion_reasons(
        reconcile.filter_unindexed(tables.books, tables.questions), tables
    )
    return books_with_reasons.withColumn("is_gap", F.size("reasons") == 0)


def gap_books_with_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an indexing work list from the gaps, with asset paths and expected question counts."""
    return jobs.plan_indexing(
        Tables(spark, data_dir), scratch_folder(spark, "work-list")
    )


def gap_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which gaps the newly written documents closed, which they opened, and which remain."""
    tables = Tables(spark, data_dir)
    return reconcile.compute_gap_changes(
        eligible_books(tables), tables.questions, tables.index_hits
    )


def index_coverage_by_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per publisher how much of its eligible catalog is indexed and labeled."""
    tables = Tables(spark, data_dir)
    return reconcile.coverage_by_publisher(eligible_books(tables), tables.questions)


def index_orphan_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find indexed books that are missing from the catalog, deleted or retired."""
    tables = Tables(spark, data_dir)
    return reconcile.find_orphan_books(
        tables.questions, tables.books, tables.retired_books
    )


def requested_gap_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the missing books by request count."""
    tables = Tables(spark, data_dir)
    return reconcile.rank_gaps_by_demand(
        jobs.find_gap_books(tables), tables.api_requests
    )


def retired_book_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each retired book to its final edition through its successor chain."""
    tables = Tables(spark, data_dir)
    return editions.resolve_final_editions(tables.retired_books, tables.books)


def stale_edition_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing books whose retired earlier editions are still being served."""
    tables = Tables(spark, data_dir)
    gaps = jobs.find_gap_books(tables)
    return editions.find_stale_edition_gaps(
        gaps, tables.retired_books, tables.questions
    )


def approx_gap_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of the indexed book IDs and use it to screen the catalog for gaps."""
    tables = Tables(spark, data_dir)
    summary_output = scratch_folder(spark, "index-summary")
    jobs.summarize_index(tables, summary_output)
    return jobs.screen_for_gaps(tables, summary_output)
