"""Jobs that report the books missing from the index."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.naming import AssetLayout
from shelfwright.operators.bloom import build_filter, flag_absent
from shelfwright.plans.books.records import enrich_books
from shelfwright.plans.catalog.eligibility import (
    EXCLUDED_PUBLISHERS,
    eligible_books,
    eligible_rows,
)
from shelfwright.plans.gaps.periods import compute_gap_periods
from shelfwright.plans.gaps.reconcile import filter_unindexed, build_work_list
from shelfwright.plans.index.documents import parse_hits, filter_valid_hits
from shelfwright.plans.index.history import build_version_history
from shelfwright.sinks.formats import write_report
from shelfwright.sinks.scratch import Scratch
from shelfwright.sinks.versions import VersionedFolder, publish_table
from shelfwright.sources import Tables

# The version columns break ties, so the sort can split a skewed book across partitions.
REPORT_ORDER = ("publisher_id", "book_id", "zip_version", "ebook_version")


def find_gap_books(
    tables: Tables, excluded_publishers: Sequence[int] = EXCLUDED_PUBLISHERS
) -> DataFrame:
    """Return one row per eligible book that has no document in the index."""
    return filter_unindexed(
        eligible_books(tables, excluded_publishers), tables.indexed_books
    )


def report_gaps(
    tables: Tables,
    output: str,
    excluded_publishers: Sequence[int] = EXCLUDED_PUBLISHERS,
    strict_nulls: bool = True,
) -> DataFrame:
    """Publish and return the gap `report`, sorted by publisher and book.

    With `strict_nulls`, a retired row with a null book ID empties the report, since any book could
    then be retired (SQL `NOT IN` semantics).
    """
    unindexed_tables = tables.replace(
        books=filter_unindexed(tables.books, tables.indexed_books)
    )
    report = eligible_rows(unindexed_tables, excluded_publishers, strict_nulls).orderBy(
        *REPORT_ORDER
    )
    with VersionedFolder(tables.spark, output).publish() as version_dir:
        return write_report(report, f"{version_dir}/report")


def plan_indexing(
    tables: Tables,
    output: str,
    excluded_publishers: Sequence[int] = EXCLUDED_PUBLISHERS,
    layout: AssetLayout = AssetLayout(),
) -> DataFrame:
    """Publish and return the `work_list` for indexing the missing books."""
    work_list = build_work_list(
        find_gap_books(tables, excluded_publishers),
        enrich_books(tables, layout),
        tables.tests,
    )
    return publish_table(work_list, output, "work_list")


def report_gap_periods(
    tables: Tables,
    deletions: DataFrame,
    output: str,
    excluded_publishers: Sequence[int] = EXCLUDED_PUBLISHERS,
) -> DataFrame:
    """Replay the hits and a deletion log, then publish and return the eligible books' gap `periods`."""
    with Scratch(tables.spark, "periods") as scratch:
        books = scratch.save(
            eligible_books(tables, excluded_publishers).select("book_id"), "books"
        )
        hits_without_text = filter_valid_hits(parse_hits(tables.index_hits)).withColumn(
            "question_text", F.lit("")
        )
        history = build_version_history(
            tables.questions, scratch.save(hits_without_text, "hits"), deletions
        )
        return publish_table(compute_gap_periods(books, history), output, "periods")


def summarize_index(tables: Tables, output: str) -> None:
    """Publish a Bloom filter of the indexed book IDs as `summary`, for use by `screen_for_gaps`."""
    publish_table(build_filter(tables.indexed_books, "book_id"), output, "summary")


def screen_for_gaps(
    tables: Tables,
    summary_output: str,
    excluded_publishers: Sequence[int] = EXCLUDED_PUBLISHERS,
) -> DataFrame:
    """Add a `surely_missing` flag to each eligible book using the Bloom filter, without reading the index.

    An indexed book is never flagged. False positives leave about 1 in 2,000 missing books unflagged.
    """
    version_dir = VersionedFolder(tables.spark, summary_output).current()
    bloom_filter = tables.spark.read.parquet(f"{version_dir}/summary")
    books = eligible_books(tables, excluded_publishers).select("book_id")
    return flag_absent(books, "book_id", bloom_filter, "surely_missing")
