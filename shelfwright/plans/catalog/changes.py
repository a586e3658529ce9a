"""Diff two full catalog snapshots to determine the required index updates."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.ids import is_set
from shelfwright.functions.naming import AssetLayout
from shelfwright.functions.rules import get_matching_rule_names
from shelfwright.plans.books.records import enrich_books
from shelfwright.plans.catalog.eligibility import (
    EXCLUDED_PUBLISHERS,
    eligible_books,
    live_tests,
)
from shelfwright.plans.labels.history import filter_valid_reviews
from shelfwright.schemas import (
    CATALOG_KEYS,
    NEXT_CATALOG_ROWS_TABLE,
    NEXT_SNAPSHOT_SUFFIX,
    QUESTION_KEY,
    TABLES,
)
from shelfwright.sources import Tables


def get_next_snapshot(tables: Tables) -> Tables:
    """Return the next snapshot, delivered alongside the current one, under the standard table names."""

    def get_next_table(table: str) -> DataFrame:
        if table + NEXT_SNAPSHOT_SUFFIX in TABLES:
            return tables[table + NEXT_SNAPSHOT_SUFFIX]
        return tables[NEXT_CATALOG_ROWS_TABLE].where(F.col("table_name") == table)

    return tables.replace(**{table: get_next_table(table) for table in CATALOG_KEYS})


def compute_book_actions(
    earlier: Tables,
    later: Tables,
    excluded: Sequence[int] = EXCLUDED_PUBLISHERS,
    layout: AssetLayout = AssetLayout(),
) -> DataFrame:
    """Return the books to `index` or `remove` due to changed eligibility, or to `reindex` due to `changes`.

    Changes cover the subject, the asset path, and the sets of versions, live tests and reviewed labels.
    Sets are compared row by row, so duplicate rows and very large books are handled safely.
    """
    old_states, new_states = (
        _book_states(tables, excluded, layout).toDF("book_id", side)
        for tables, side in ((earlier, "old"), (later, "new"))
    )
    set_changes = {
        "versions": _find_changed_books(
            earlier, later, _versions, ["zip_version", "ebook_version"]
        ),
        "tests": _find_changed_books(earlier, later, _question_counts, ["test_id"]),
        "labels": _find_changed_books(
            earlier, later, _reviewed_labels, QUESTION_KEY[1:]
        ),
    }
    books = old_states.join(new_states, "book_id", "full")
    for name, changed_books in set_changes.items():
        books = books.join(
            changed_books.withColumn(name, F.lit(True)), "book_id", "left"
        )
    field_changes = {
        name: ~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))
        for name in ("subject", "path")
    }
    changes = get_matching_rule_names(
        field_changes | {name: F.col(name) for name in set_changes}
    )
    was_eligible, is_eligible = (
        F.col(f"{side}.eligible").isNotNull() for side in ("old", "new")
    )
    action = (
        F.when(~was_eligible, "index").when(~is_eligible, "remove").otherwise("reindex")
    )
    return books.where(
        (was_eligible != is_eligible) | (was_eligible & (F.size(changes) > 0))
    ).select(
        "book_id",
        action.alias("action"),
        F.when(was_eligible & is_eligible, changes)
        .otherwise(F.array())
        .alias("changes"),
        F.col("old.path").alias("old_path"),
        F.col("new.path").alias("new_path"),
    )


def find_withdrawn_books(
    earlier: Tables, later: Tables, excluded: Sequence[int] = EXCLUDED_PUBLISHERS
) -> DataFrame:
    """Return the non-zero IDs of books that are no longer eligible."""
    before, after = (
        eligible_books(tables, excluded).select("book_id")
        for tables in (earlier, later)
    )
    return before.where(is_set("book_id")).join(after, "book_id", "left_anti")


def find_withdrawn_tests(earlier: Tables, later: Tables) -> DataFrame:
    """Return tests that are no longer live for their book: soft-deleted, emptied, moved or removed."""
    before, after = (
        live_tests(tables.tests).select("book_id", "test_id")
        for tables in (earlier, later)
    )
    return before.where(is_set("book_id")).join(
        after, ["book_id", "test_id"], "left_anti"
    )


def _book_states(
    tables: Tables, excluded: Sequence[int], layout: AssetLayout
) -> DataFrame:
    eligible = eligible_books(tables, excluded).select(
        "book_id", F.lit(True).alias("eligible")
    )
    return (
        tables.books.select("book_id", F.col("subject_id").alias("subject"))
        .join(eligible, "book_id", "left")
        .join(enrich_books(tables, layout).select("book_id", "path"), "book_id", "left")
        .select("book_id", F.struct("eligible", "subject", "path"))
    )


def _find_changed_books(
    earlier: Tables,
    later: Tables,
    get_rows: Callable[[Tables], DataFrame],
    keys: Sequence[str],
) -> DataFrame:
    """Return books where any key's minimum non-null `value` differs or exists in only one snapshot."""
    before, after = (
        get_rows(tables).select("book_id", *keys, F.col("value").alias(side))
        for tables, side in ((earlier, "before"), (later, "after"))
    )
    return (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy("book_id", *keys)
        .agg(F.min("before").eqNullSafe(F.min("after")).alias("same"))
        .where(~F.col("same"))
        .select("book_id")
        .distinct()
    )


def _versions(tables: Tables) -> DataFrame:
    return tables.ebook_settings.withColumn("value", F.lit(True))


def _question_counts(tables: Tables) -> DataFrame:
    return live_tests(tables.tests).withColumnRenamed("question_count", "value")


def _reviewed_labels(tables: Tables) -> DataFrame:
    return filter_valid_reviews(tables.label_history).withColumnRenamed(
        "label_id", "value"
    )
