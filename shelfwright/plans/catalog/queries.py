"""Entry points that run the catalog jobs and reports against a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.plans.catalog import changes, eligibility, integrity, jobs
from shelfwright.sinks.filesystem import scratch_folder
from shelfwright.sources import Tables


def catalog_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the relational tables into a typed snapshot, and return its control counts."""
    return jobs.snapshot_catalog(
        Tables(spark, data_dir), scratch_folder(spark, "snapshot")
    )


def catalog_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare two catalog snapshots, and list the books to index, reindex or remove."""
    tables = Tables(spark, data_dir)
    return jobs.compare_snapshots(
        tables, changes.get_next_snapshot(tables), scratch_folder(spark, "changes")
    )


def catalog_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the foreign key violations and conflicting rows that drop or duplicate books in reports."""
    return jobs.audit_catalog(Tables(spark, data_dir), scratch_folder(spark, "audit"))


def catalog_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that violate uniqueness, with the columns whose values conflict."""
    return integrity.find_key_conflicts(Tables(spark, data_dir))


def eligible_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all catalog rows eligible for indexing, as the input to a full rebuild."""
    return eligibility.eligible_rows(Tables(spark, data_dir))
