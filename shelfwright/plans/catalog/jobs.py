"""Jobs that snapshot, compare and audit the catalog."""

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.naming import AssetLayout
from shelfwright.operators.sizing import reads_files
from shelfwright.plans.catalog.changes import compute_book_actions
from shelfwright.plans.catalog.eligibility import EXCLUDED_PUBLISHERS
from shelfwright.plans.catalog.integrity import (
    PRIMARY_KEY_TABLES,
    run_audit,
    find_key_conflicts,
)
from shelfwright.schemas import CATALOG_KEYS
from shelfwright.sinks.clustered import write_clustered
from shelfwright.sinks.formats import write_table
from shelfwright.sinks.scratch import Scratch
from shelfwright.sinks.versions import VersionedFolder, publish_table
from shelfwright.sources import FileSource, Tables


class SnapshotMismatchError(RuntimeError):
    """Raised when a copied table's row count does not match its source."""


class KeyConflictError(ValueError):
    """Raised when rows with the same primary key have conflicting values."""


def snapshot_catalog(
    tables: Tables, output: str, strict_keys: bool = False
) -> DataFrame:
    """Copy the relational tables into a snapshot, and return its control counts.

    Each table is clustered by its key, so lookups by book ID read only the matching pages.
    The snapshot is published only when every table is fully written and matches its source row count.
    With `strict_keys`, publishers, subjects, books and tests must also have no key conflicts. Other jobs
    read the snapshot with `Tables(spark, VersionedFolder(spark, output).current())`.
    """
    sources = {table: tables[table] for table in CATALOG_KEYS}
    with VersionedFolder(tables.spark, output).publish() as version_dir:
        copies = _copy_tables(sources, FileSource(version_dir))
        counts = write_table(_control_counts(copies), f"{version_dir}/control_counts")
        source_counts = dict(_keys(sources).groupBy("table_name").count().collect())
        for table, row_count in counts.select("table_name", "row_count").collect():
            if row_count != source_counts.get(table, 0):
                raise SnapshotMismatchError(
                    f"{table}: copied {row_count} of {source_counts.get(table, 0)} rows"
                )
        if strict_keys:
            _raise_on_key_conflicts(tables.replace(**copies))
    return counts


def _copy_tables(
    sources: Mapping[str, DataFrame], target: FileSource
) -> dict[str, DataFrame]:
    """Write the tables concurrently, since most are too small to saturate a cluster on their own."""
    spark = next(iter(sources.values())).sparkSession

    def copy_table(table: str) -> DataFrame:
        df = sources[table]
        with Scratch(spark, "snapshot") as scratch:
            # Sorting scans the input twice, so stage database sources to avoid a second query.
            staged = df if reads_files(df) else write_table(df, scratch.path(table))
            return write_clustered(staged, target.path(table), CATALOG_KEYS[table])

    with ThreadPoolExecutor(len(sources)) as pool:
        futures = {
            table: pool.submit(inheritable_thread_target(spark)(copy_table), table)
            for table in sources
        }
    return {table: future.result() for table, future in futures.items()}


def _raise_on_key_conflicts(snapshot: Tables) -> None:
    conflict = (
        find_key_conflicts(snapshot, PRIMARY_KEY_TABLES)
        .where(F.col("variants") > 1)
        .first()
    )
    if conflict:
        columns = ", ".join(conflict.differing)
        raise KeyConflictError(
            f"{conflict.table_name}: the rows of key {conflict.key} disagree in {columns}"
        )


def _keys(table_dfs: Mapping[str, DataFrame]) -> DataFrame:
    key_dfs = (
        df.select(
            F.lit(table).alias("table_name"), F.col(CATALOG_KEYS[table]).alias("key")
        )
        for table, df in table_dfs.items()
    )
    return reduce(DataFrame.unionByName, key_dfs)


def _control_counts(table_dfs: Mapping[str, DataFrame]) -> DataFrame:
    key_counts = _keys(table_dfs).groupBy("table_name", "key").count()
    # Add a zero count for every table so that empty tables still appear in the result.
    zero_counts = key_counts.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(table_dfs))).alias("table_name"), F.lit(0).alias("count")
    )
    return (
        key_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("key").isNull(), F.col("count"))).alias("null_keys"),
            F.count("key").alias("distinct_keys"),
            F.min("key").alias("min_key"),
            F.max("key").alias("max_key"),
        )
    )


def compare_snapshots(
    earlier: Tables,
    later: Tables,
    output: str,
    excluded: Sequence[int] = EXCLUDED_PUBLISHERS,
    layout: AssetLayout = AssetLayout(),
) -> DataFrame:
    """Publish and return the `work_list` of books to index, reindex or remove."""
    return publish_table(
        compute_book_actions(earlier, later, excluded, layout), output, "work_list"
    )


def audit_catalog(tables: Tables, output: str) -> DataFrame:
    """Run the integrity checks, publish the `offenders` and `summary` tables, and return the summary."""
    audit_result = run_audit(tables)
    with VersionedFolder(tables.spark, output).publish() as version_dir:
        write_table(audit_result.offenders, f"{version_dir}/offenders")
        return write_table(audit_result.summary, f"{version_dir}/summary")
