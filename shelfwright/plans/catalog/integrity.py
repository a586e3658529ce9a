"""Detect foreign key violations and conflicting rows, which silently drop or duplicate books in reports."""

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.operators.joins import lookup_join
from shelfwright.operators.keys import find_duplicate_keys
from shelfwright.schemas import CATALOG_KEYS
from shelfwright.sinks.scratch import materialize
from shelfwright.sources import Tables

# Each entry is (child table, foreign key column, parent table).
FOREIGN_KEYS = (
    ("books", "publisher_id", "publishers"),
    ("books", "subject_id", "subjects"),
    ("ebook_settings", "book_id", "books"),
    ("book_details", "book_id", "books"),
    ("tests", "book_id", "books"),
    ("retired_books", "book_id", "books"),
    ("label_history", "book_id", "books"),
)
ONE_ROW_PER_BOOK = ("ebook_settings", "book_details")
# Tables whose key uniquely identifies a row.
PRIMARY_KEY_TABLES = ("publishers", "subjects", "books", "tests")


class IntegrityCheck(NamedTuple):
    """A constraint on the `key` column of `rows`.

    `units` holds the items being counted, either rows or keys. `bad_keys` holds each key that
    violates the constraint, with the `count` of its units.
    """

    name: str
    rows: DataFrame
    key: str
    units: DataFrame
    bad_keys: DataFrame


class AuditResult(NamedTuple):
    """Results of the integrity checks.

    summary: The number of `checked` and `failed` units per `check_name`.
    offenders: Each row that violates a check, with its `key` and the full `row` as JSON.
    """

    summary: DataFrame
    offenders: DataFrame


def run_audit(tables: Tables) -> AuditResult:
    """Run all checks. Keys are validated before rows, avoiding full-table shuffles when few keys fail."""
    checks = [
        *(_foreign_key_check(tables, *foreign_key) for foreign_key in FOREIGN_KEYS),
        *(_conflict_check(tables, table) for table in ONE_ROW_PER_BOOK),
    ]
    bad_keys = materialize(
        _union(
            check.bad_keys.select(*_name_and_key(check), "count") for check in checks
        ),
        "bad-keys",
    )
    return AuditResult(
        _summarize_checks(checks, bad_keys),
        _union(_find_violations(check, bad_keys) for check in checks),
    )


def find_key_conflicts(
    tables: Tables,
    table_names: Iterable[str] = (*PRIMARY_KEY_TABLES, *ONE_ROW_PER_BOOK),
) -> DataFrame:
    """Return the duplicate keys per `table_name`, with the columns whose values conflict."""
    return _union(
        find_duplicate_keys(tables[table], CATALOG_KEYS[table]).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table in table_names
    )


def _foreign_key_check(
    tables: Tables, table: str, column: str, parent_table: str
) -> IntegrityCheck:
    df = tables[table]
    orphan_keys = (
        df.groupBy(column).count().join(tables[parent_table], column, "left_anti")
    )
    return IntegrityCheck(f"{table}.{column}", df, column, df, orphan_keys)


def _conflict_check(tables: Tables, table: str) -> IntegrityCheck:
    df = tables[table].where(F.col("book_id").isNotNull())
    variant_counts = (
        df.distinct().groupBy("book_id").agg(F.count("*").alias("variants"))
    )
    conflicts = variant_counts.where(F.col("variants") > 1).withColumn(
        "count", F.lit(1)
    )
    return IntegrityCheck(
        f"{table}.conflict", df, "book_id", df.select("book_id").distinct(), conflicts
    )


def _find_violations(check: IntegrityCheck, bad_keys: DataFrame) -> DataFrame:
    failed_keys = bad_keys.where(F.col("check_name") == check.name).select(
        F.col("key").alias(check.key)
    )
    # These tables have no row ID, so only the partition ID can distinguish identical rows.
    df = check.rows.withColumn("reader", F.spark_partition_id())
    matched_rows = lookup_join(
        df, failed_keys, check.key, "left_semi", spread_by=df.columns
    ).drop("reader")
    row_json = F.to_json(F.struct(*check.rows.columns), {"ignoreNullFields": "false"})
    violations = matched_rows.unionByName(check.rows.where(F.col(check.key).isNull()))
    return violations.select(*_name_and_key(check), row_json.alias("row"))


def _summarize_checks(checks: list[IntegrityCheck], bad_keys: DataFrame) -> DataFrame:
    checked_counts = _union(
        check.units.agg(
            F.lit(check.name).alias("check_name"), F.count("*").alias("checked")
        )
        for check in checks
    )
    failed_counts = bad_keys.groupBy("check_name").agg(F.sum("count").alias("failed"))
    return checked_counts.join(failed_counts, "check_name", "left").fillna(
        {"failed": 0}
    )


def _name_and_key(check: IntegrityCheck) -> tuple[Column, Column]:
    return F.lit(check.name).alias("check_name"), F.col(check.key).alias("key")


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
