"""Jobs that process book requests and write book reports.

The request jobs process `tables.api_requests`. If `book_ids` is given, they process that list instead, and
fetch only those books from the catalog's source.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.functions.naming import DEFAULT_REPORT_FORMAT, AssetLayout, report_name
from shelfwright.operators.joins import lookup_join
from shelfwright.operators.sizing import rebalance_for_write
from shelfwright.plans.books import requests
from shelfwright.plans.books.records import (
    RECORD_COLUMNS,
    RECORD_HEADERS,
    REPORT_SCHEMA,
    enrich_books,
    look_up_books,
    with_headers,
)
from shelfwright.sinks.filesystem import validate_name
from shelfwright.sinks.formats import (
    REPORT_EXTENSION,
    read_report,
    write_records,
    write_report,
    write_report_files,
    write_table,
)
from shelfwright.sinks.scratch import Scratch
from shelfwright.sinks.versions import VersionedFolder, publish_table
from shelfwright.sources import Tables

# Approximate number of books per shared sheet of single-book reports, and per part file of a publisher report.
BOOKS_PER_SHEET = 50_000


class EmptyReportError(ValueError):
    """Raised when there are no books to report. Nothing is published."""


def validate_requests(
    tables: Tables, output: str, book_ids: Sequence[int] | None = None
) -> DataFrame:
    """Publish the responses to all validation requests as `answers`, and return them."""
    tables = _with_book_requests(tables, "validate", book_ids)
    responses = requests.build_validation_responses(tables.api_requests, tables.books)
    return publish_table(responses, output, "answers")


def export_books(
    tables: Tables,
    output: str,
    layout: AssetLayout = AssetLayout(),
    book_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Publish the responses to all export requests as `answers`, and the successful ones as JSON `exports`."""
    tables = _with_book_requests(tables, "export", book_ids)
    responses = requests.build_export_responses(
        tables.api_requests, tables.books, enrich_books(tables, layout)
    )
    with VersionedFolder(tables.spark, output).publish() as version_dir:
        responses = write_table(responses, f"{version_dir}/answers")
        write_records(requests.to_export_documents(responses), f"{version_dir}/exports")
    return responses


def describe_books(
    tables: Tables,
    output: str,
    layout: AssetLayout = AssetLayout(),
    book_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Publish the responses to all info requests as `answers`, and `reports` for `read_book_report`.

    One file per single-row report would create too many small files. Each requested book is instead written
    once to a shared nine-column sheet, and `report_names` maps each report name to its sheet and book.
    """
    tables = _with_book_requests(tables, "info", book_ids)
    responses = requests.build_info_responses(
        tables.api_requests, enrich_books(tables, layout)
    )
    with VersionedFolder(tables.spark, output).publish() as version_dir:
        responses = write_table(responses, f"{version_dir}/answers")
        successful = responses.where(F.col("status") == "ok")
        (book_count,) = successful.agg(F.approx_count_distinct("book_id")).first()
        successful = successful.withColumn(
            "sheet", F.pmod(F.hash("book_id"), F.lit(1 + book_count // BOOKS_PER_SHEET))
        )
        report_index = successful.select("report_name", "sheet", "book_id").distinct()
        write_table(
            report_index.sortWithinPartitions("report_name"),
            f"{version_dir}/report_names",
        )
        sheets = rebalance_for_write(
            with_headers(successful, "sheet").distinct(), "sheet"
        )
        write_report(sheets, f"{version_dir}/reports", ["sheet"])
    return responses


def read_book_report(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read a `describe_books` report by name, scanning only its sheet. Return no rows if it does not exist."""
    version_dir = VersionedFolder(spark, output).current()
    index_entry = (
        spark.read.parquet(f"{version_dir}/report_names")
        .where(F.col("report_name") == name)
        .first()
    )
    if not index_entry:
        return spark.createDataFrame([], REPORT_SCHEMA)
    sheet = read_report(
        spark, f"{version_dir}/reports/sheet={index_entry.sheet}", REPORT_SCHEMA
    )
    return sheet.where(F.col(RECORD_HEADERS["book_id"]) == index_entry.book_id)


def diagnose_books(
    tables: Tables,
    output: str,
    layout: AssetLayout = AssetLayout(),
    book_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Publish the responses to all debug requests as `answers`, and return them."""
    tables = _with_book_requests(tables, "debug", book_ids)
    responses = requests.build_debug_responses(
        tables.api_requests, tables.books, enrich_books(tables, layout)
    )
    return publish_table(responses, output, "answers")


def report_books(
    tables: Tables,
    output: str,
    layout: AssetLayout = AssetLayout(),
    book_ids: Sequence[int] | None = None,
    name: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Publish one report of all books, or only `book_ids`, along with its `records`, and return the records.

    The report is named after the run time unless `name` is given. Raises `EmptyReportError` if there
    are no books, so that the previous report is not mistaken for this run's output.
    """
    filename = _report_filename(name, run_time)
    with VersionedFolder(tables.spark, output).publish() as version_dir:
        records = enrich_books(tables, layout, book_ids).select(*RECORD_COLUMNS)
        records = write_table(records, f"{version_dir}/records")
        _write_nonempty_report(records, f"{version_dir}/{filename}")
    return records


def report_listed_books(
    tables: Tables,
    book_ids: Sequence[int],
    output: str,
    layout: AssetLayout = AssetLayout(),
    name: str | None = None,
) -> DataFrame:
    """Publish and return the responses for `book_ids` as `answers`, with a report of the successful lookups.

    Raises `EmptyReportError` if none succeeds; `records.look_up_books` returns the responses without a report.
    """
    filename = _report_filename(name, None)
    with VersionedFolder(tables.spark, output).publish() as version_dir:
        responses = write_table(
            look_up_books(tables, book_ids, layout), f"{version_dir}/answers"
        )
        _write_nonempty_report(
            responses.where(F.col("status") == "ok"), f"{version_dir}/{filename}"
        )
    return responses


def report_by_publisher(
    tables: Tables, output: str, run_time: datetime, layout: AssetLayout = AssetLayout()
) -> DataFrame:
    """Publish one book report per publisher, and return per-report counts read back from storage.

    Each report is a folder, `publisher=<id>/<name>.csv`, with several part files if it is large. Tasks
    write directly to these paths. Reports are derived from the book rows, so none is empty.
    """
    spark = tables.spark
    publisher = F.coalesce(F.col("publisher_id").cast("string"), F.lit("none"))
    name = report_name(
        F.count("*"),
        F.min("book_id"),
        F.lit(run_time.isoformat()).cast("timestamp_ntz"),
    )
    part_index = F.pmod(F.hash("book_id"), F.col("parts"))
    file_path = F.format_string(
        f"publisher=%s/%s{REPORT_EXTENSION}/part-%05d.csv",
        "publisher",
        "name",
        part_index,
    )
    with Scratch(spark, "reports") as scratch, VersionedFolder(
        spark, output
    ).publish() as version_dir:
        records = scratch.save(
            enrich_books(tables, layout).withColumn("publisher", publisher), "records"
        )
        num_parts = F.ceil(F.count("*") / BOOKS_PER_SHEET).alias("parts")
        report_metadata = records.groupBy("publisher").agg(
            name.alias("name"), num_parts
        )
        records_with_file = lookup_join(
            records, report_metadata, "publisher", spread_by="book_id"
        ).withColumn("file", file_path)
        write_report_files(
            with_headers(records_with_file, "file"), f"{version_dir}/reports", "file"
        )
    written_records = read_report(
        spark, f"{version_dir}/reports", f"{REPORT_SCHEMA}, publisher string"
    )
    report_dir = F.split_part(F.col("_metadata.file_path"), F.lit("/"), F.lit(-2))
    return written_records.groupBy(
        F.col("publisher").try_cast("bigint").alias("publisher_id"),
        F.substring_index(report_dir, REPORT_EXTENSION, 1).alias("report_name"),
    ).agg(
        F.count("*").alias("book_count"),
        F.count(RECORD_HEADERS["path"]).alias("path_count"),
    )


def _with_book_requests(
    tables: Tables, endpoint: str, book_ids: Sequence[int] | None
) -> Tables:
    if book_ids is None:
        return tables
    book_requests = requests.build_book_requests(tables.spark, endpoint, book_ids)
    return tables.only_books(book_ids).replace(api_requests=book_requests)


def _report_filename(name: str | None, run_time: datetime | None) -> str:
    name = name or DEFAULT_REPORT_FORMAT.format(run_time or datetime.now())
    return validate_name(name.removesuffix(REPORT_EXTENSION)) + REPORT_EXTENSION


def _write_nonempty_report(records: DataFrame, path: str) -> None:
    if records.isEmpty():
        raise EmptyReportError("there are no books to report")
    write_report(with_headers(records), path)
