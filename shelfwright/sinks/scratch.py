"""Intermediate tables in the storage that all executors share."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.session import configured
from shelfwright.sinks.filesystem import get_fs_and_path, scratch_folder
from shelfwright.sinks.formats import write_table

_WRITE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Downstream steps read the saved table, so upstream shuffle files can be deleted immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


class Scratch:
    """A temporary folder for tables used only inside one `with` block, deleted on exit.

    Saving a table computes it once and truncates its lineage, so losing an executor only causes a re-read.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = scratch_folder(spark, purpose)
        self._tables = 0

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate table and read it back."""
        return _write(df, self.path(name))

    def path(self, name: str) -> str:
        """Allocate a unique path for a table."""
        self._tables += 1
        return f"{self._folder}/{self._tables}-{name}"

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error) -> None:
        fs, path = get_fs_and_path(self._spark, self._folder)
        fs.delete(path, True)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back. The files are deleted when the application exits."""
    folder = scratch_folder(df.sparkSession, purpose)
    stored_df = _write(df, folder)
    fs, path = get_fs_and_path(df.sparkSession, folder)
    fs.deleteOnExit(path)
    return stored_df


def _write(df: DataFrame, folder: str) -> DataFrame:
    with configured(df.sparkSession, _WRITE_SETTINGS):
        return write_table(df, folder)
