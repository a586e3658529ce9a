"""Bucketed tables, which can be joined on their bucket key without a shuffle.

Spark reads bucketing metadata only from the catalog. This module stores it in the table's folder and
registers a catalog entry only while writing or opening the table, so no metastore is needed. Other
readers see the folder as plain Parquet.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from shelfwright.session import configured
from shelfwright.sinks.filesystem import create_file, exists, qualify_path, read_file
from shelfwright.sinks.formats import write_table

LAYOUT_FILE = "_buckets.json"
# Spark writes no file for an empty bucket, so an empty table's schema is stored in this file.
COLUMNS_FILE = "_columns.ddl"

# Make each task read one bucket in its stored sort order and write one file.
_BUCKETED_SCAN_SETTINGS = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


@dataclass(frozen=True)
class Buckets:
    """A bucket spec: rows are hash partitioned by `key` into `count` buckets, each sorted by `key`."""

    key: str
    count: int

    @classmethod
    def for_session(cls, spark: SparkSession, key: str) -> "Buckets":
        """Return a spec with one bucket per shuffle partition."""
        return cls(key, int(spark.conf.get("spark.sql.shuffle.partitions")))

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Buckets | None":
        """Load the bucket spec of the table at `path`, or return None if it is not bucketed."""
        layout_path = f"{path}/{LAYOUT_FILE}"
        return (
            cls(**json.loads(read_file(spark, layout_path)))
            if exists(spark, layout_path)
            else None
        )

    @classmethod
    def of(cls, df: DataFrame) -> "Buckets | None":
        """Return the bucket spec of the DataFrame's source table, if any."""
        # Fetch only the first path from the JVM, as there may be a million files.
        files = df._jdf.inputFiles()
        return (
            cls.at(df.sparkSession, unquote(files[0]).rpartition("/")[0])
            if len(files)
            else None
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. Spark skips the shuffle if the partitioning already matches."""
        return df.repartition(self.count, self.key)

    def write(self, df: DataFrame, path: str) -> DataFrame:
        """Write a bucketed table without a shuffle and read it back.

        Each task writes one file per bucket it has rows for, so repartition with `deal` first.
        """
        spark = df.sparkSession
        writer = df.write.bucketBy(self.count, self.key).sortBy(self.key)
        with _temp_table_name(spark) as name, configured(
            spark, _BUCKETED_SCAN_SETTINGS
        ):
            writer.saveAsTable(name, "parquet", path=qualify_path(spark, path))
            create_file(spark, f"{path}/{LAYOUT_FILE}", json.dumps(asdict(self)))
            stored_df = spark.table(name)
            if not len(stored_df._jdf.inputFiles()):
                create_file(spark, f"{path}/{COLUMNS_FILE}", stored_df.schema.toDDL())
            return stored_df


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, applying its bucket spec if it has one."""
    schema_path = f"{path}/{COLUMNS_FILE}"
    reader = (
        spark.read.schema(read_file(spark, schema_path))
        if exists(spark, schema_path)
        else spark.read
    )
    parquet_df = reader.parquet(path)
    buckets = Buckets.at(spark, path)
    if not buckets:
        return parquet_df
    bucket_clause = f"CLUSTERED BY (`{buckets.key}`) SORTED BY (`{buckets.key}`) INTO {buckets.count:d} BUCKETS"
    with _temp_table_name(spark) as name:
        ddl = f"CREATE TABLE {name} ({parquet_df.schema.toDDL()}) USING parquet {bucket_clause} LOCATION :path"
        spark.sql(ddl, {"path": qualify_path(spark, path)})
        return spark.table(name)


def repartition_like(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Repartition `df` to match the bucketing of `reference_df`, if any, so a join shuffles only `df`."""
    buckets = Buckets.of(reference_df)
    return buckets.deal(df) if buckets else df


def write_like(df: DataFrame, reference_df: DataFrame, path: str) -> DataFrame:
    """Write `df` in the layout of `reference_df`. Rows should come from that table or be partitioned like it."""
    buckets = Buckets.of(reference_df)
    return buckets.write(df, path) if buckets else write_table(df, path)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit. Its files and DataFrames stay usable."""
    name = f"shelfwright_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
