"""Entry points that run each book job and report over a folder of tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfwright.plans.books import demand, jobs, records, requests
from shelfwright.sinks.filesystem import scratch_folder
from shelfwright.sources import Tables

# A fixed run time keeps report names deterministic in sample runs.
SAMPLE_RUN_TIME = datetime(2025, 3, 31, 6, 0, 0)
# Sample input that includes a duplicate, book 0 and unknown IDs.
SAMPLE_BOOK_IDS = (731, 0, 731, -1, 30305, 30306, 99999, *range(1000, 1200))


def book_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every book with its subject, publisher, archive version and asset path."""
    try:
        return jobs.report_books(
            Tables(spark, data_dir), scratch_folder(spark, "book-report")
        )
    except jobs.EmptyReportError:
        return spark.createDataFrame([], records.RECORD_SCHEMA)


def keyed_book_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, enrich and report a list of book IDs, fetching only those books from the catalog."""
    return jobs.report_listed_books(
        Tables(spark, data_dir), SAMPLE_BOOK_IDS, scratch_folder(spark, "lookup")
    )


def missing_path_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the books for which no asset path can be built, along with the missing fields."""
    return records.find_books_without_path(
        records.enrich_books(Tables(spark, data_dir))
    )


def outdated_asset_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find books whose asset path points to an older archive than their highest-numbered one."""
    tables = Tables(spark, data_dir)
    return records.find_outdated_paths(
        records.enrich_books(tables), tables.ebook_settings
    )


def publisher_book_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one book report per publisher, and list the reports."""
    output = scratch_folder(spark, "publisher-reports")
    return jobs.report_by_publisher(Tables(spark, data_dir), output, SAMPLE_RUN_TIME)


def validate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the book IDs of each validation request into known and unknown ones."""
    return jobs.validate_requests(
        Tables(spark, data_dir), scratch_folder(spark, "validation")
    )


def book_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respond to each export request with its enriched books and a summary, written as JSON."""
    return jobs.export_books(Tables(spark, data_dir), scratch_folder(spark, "export"))


def book_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respond to each single-book request with the enriched book and a named report."""
    return jobs.describe_books(
        Tables(spark, data_dir), scratch_folder(spark, "book-info")
    )


def book_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show for each queried ID whether the book exists, its raw row, and its enriched record."""
    return jobs.diagnose_books(
        Tables(spark, data_dir), scratch_folder(spark, "diagnostics")
    )


def request_id_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the ID lists of all requests, and flag each element that is malformed or unknown."""
    tables = Tables(spark, data_dir)
    return requests.validate_list_elements(tables.api_requests, tables.books)


def top_invalid_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 100 most requested unknown book IDs."""
    tables = Tables(spark, data_dir)
    return demand.top_requested_unknown_books(tables.api_requests, tables.books)


def export_status_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count export requests, requested IDs and exported books per day and status."""
    tables = Tables(spark, data_dir)
    return demand.summarize_export_outcomes(
        tables.api_requests, tables.books, tables.subjects
    )
