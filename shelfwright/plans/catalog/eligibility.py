"""Determine which catalog books are eligible for the question index.

A book is eligible if it is neither deleted nor retired, its publisher is active and not excluded,
and it has an e-book version, an edition that is not packaged as an executable, and a test with
questions. A null flag never satisfies a rule.

Tables with multiple rows per book are deduplicated before being joined to the books. This avoids
skew: a book with a large share of the tests contributes only one row to the join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.rules import get_matching_rule_names
from shelfwright.operators.joins import lookup_join
from shelfwright.operators.keys import deduplicate_by_key
from shelfwright.sources import Tables

EXCLUDED_PUBLISHERS = (117,)

CATALOG_ROW_COLUMNS = (
    "publisher_id",
    "publisher_name",
    "domain",
    "book_id",
    "book_name",
    "make_mock_exam",
    "ebook_id",
    "zip_version",
    "is_ebook",
    "ebook_version",
)


def distinct_book_ids(df: DataFrame) -> DataFrame:
    """Return the distinct non-null book IDs in `df`."""
    return df.select("book_id").where(F.col("book_id").isNotNull()).distinct()


def live_tests(tests: DataFrame) -> DataFrame:
    """Return tests that are not deleted and have a positive question count."""
    return tests.where(~F.col("is_deleted") & (F.col("question_count") > 0)).drop(
        "is_deleted"
    )


def versioned_settings(ebook_settings: DataFrame) -> DataFrame:
    """Return settings rows with a non-null e-book version."""
    return ebook_settings.where(F.col("ebook_version").isNotNull())


def unpackaged_details(book_details: DataFrame) -> DataFrame:
    """Return details rows for editions that are not packaged as an executable."""
    return book_details.where(F.col("package_exe").isNull()).drop("package_exe")


def active_books(
    tables: Tables, excluded: Sequence[int] = EXCLUDED_PUBLISHERS
) -> DataFrame:
    """Return non-deleted books from active, non-excluded publishers, joined to their publisher."""
    is_eligible_publisher = F.col("is_active") & ~F.col("publisher_id").isin(*excluded)
    publishers = deduplicate_by_key(tables.publishers, "publisher_id").where(
        is_eligible_publisher
    )
    books = tables.books.where(~F.col("is_deleted"))
    return lookup_join(books, publishers, "publisher_id", "inner", spread_by="book_id")


def filter_books_with_live_tests(books: DataFrame, tests: DataFrame) -> DataFrame:
    """Return books with at least one live test."""
    return books.join(distinct_book_ids(live_tests(tests)), "book_id", "left_semi")


def exclude_retired(
    books: DataFrame, retired_books: DataFrame, strict_nulls: bool = False
) -> DataFrame:
    """Filter out retired books.

    Null IDs in `retired_books` are ignored by default. With `strict_nulls`, any null ID makes the result
    empty, matching SQL `NOT IN` semantics. Unlike `NOT IN`, this does not broadcast `retired_books`.
    """
    if strict_nulls:
        books = books.where(~retired_books.where(F.col("book_id").isNull()).exists())
    return books.join(distinct_book_ids(retired_books), "book_id", "left_anti")


def eligible_books(
    tables: Tables, excluded: Sequence[int] = EXCLUDED_PUBLISHERS
) -> DataFrame:
    """Return one row per eligible book, with its publisher."""
    return (
        _current_books(tables, excluded, strict_nulls=False)
        .join(
            distinct_book_ids(versioned_settings(tables.ebook_settings)),
            "book_id",
            "left_semi",
        )
        .join(
            distinct_book_ids(unpackaged_details(tables.book_details)),
            "book_id",
            "left_semi",
        )
        .select("book_id", "publisher_id", "publisher_name")
    )


def eligible_rows(
    tables: Tables,
    excluded: Sequence[int] = EXCLUDED_PUBLISHERS,
    strict_nulls: bool = False,
) -> DataFrame:
    """Return one row per eligible book and distinct combination of its settings and details."""
    details = unpackaged_details(tables.book_details).distinct()
    editions = _current_books(tables, excluded, strict_nulls).join(details, "book_id")
    # A book has at most three distinct details rows, but an unbounded number of distinct settings rows.
    settings = versioned_settings(tables.ebook_settings).distinct()
    joined = lookup_join(
        settings,
        editions,
        "book_id",
        "inner",
        spread_by=["zip_version", "ebook_version"],
    )
    return joined.select(*CATALOG_ROW_COLUMNS)


def _current_books(
    tables: Tables, excluded: Sequence[int], strict_nulls: bool
) -> DataFrame:
    books_with_tests = filter_books_with_live_tests(
        active_books(tables, excluded), tables.tests
    )
    return exclude_retired(books_with_tests, tables.retired_books, strict_nulls)


def exclusion_reasons(
    books: DataFrame, tables: Tables, excluded: Sequence[int] = EXCLUDED_PUBLISHERS
) -> DataFrame:
    """Return all exclusion `reasons` for each given book. The array is empty for eligible books."""
    publishers = deduplicate_by_key(tables.publishers, "publisher_id").select(
        "publisher_id", "is_active"
    )
    books = lookup_join(
        books,
        publishers.fillna({"is_active": False}),
        "publisher_id",
        spread_by="book_id",
    )
    flag_sources = {
        "retired": tables.retired_books,
        "versioned": versioned_settings(tables.ebook_settings),
        "detailed": tables.book_details,
        "unpackaged": unpackaged_details(tables.book_details),
        "tested": live_tests(tables.tests),
    }
    for name, df in flag_sources.items():
        books = books.join(
            distinct_book_ids(df).withColumn(name, F.lit(True)), "book_id", "left"
        )
    flags = {name: F.col(name).isNotNull() for name in flag_sources}
    reasons = get_matching_rule_names(
        {
            "unknown_publisher": F.col("is_active").isNull(),
            "inactive_publisher": ~F.col("is_active"),
            "excluded_publisher": F.col("publisher_id").isin(*excluded),
            "deleted": ~F.col("is_deleted").eqNullSafe(False),
            "retired": flags["retired"],
            "no_ebook_version": ~flags["versioned"],
            "no_details": ~flags["detailed"],
            "packaged": flags["detailed"] & ~flags["unpackaged"],
            "no_live_test": ~flags["tested"],
        }
    )
    return books.select("book_id", reasons.alias("reasons"))
