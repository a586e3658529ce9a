"""Broadcast and partitioning decisions based on a plan's input size."""

from functools import lru_cache
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from shelfwright.operators.parquet_sizes import estimate_decoded_bytes
from shelfwright.sinks.filesystem import StoredFile, get_fs_and_path

# The broadcast threshold is meant for compressed files. Once decoded, they may be this many times larger.
MAX_EXPANSION = 8


def is_small(df: DataFrame) -> bool:
    """Return whether a DataFrame's total input size is within the session's broadcast threshold.

    Spark's output size estimate multiplies at every join, so the input sizes are summed instead.
    An input of unknown size, such as a database table, is never small. A cached input uses its cached size.
    """
    return input_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def input_bytes(df: DataFrame) -> int:
    """Return the total stored size of a DataFrame's inputs, in bytes."""
    inputs = df._jdf.queryExecution().withCachedData().collectLeaves()
    return sum(
        inputs.apply(index).computeStats().sizeInBytes()
        for index in range(inputs.size())
    )


def estimate_num_partitions(df: DataFrame) -> int:
    """Return the greater of the core count and the input split count, capped at the session's shuffle partitions."""
    spark = df.sparkSession
    num_splits = input_bytes(df) // spark._jconf.filesMaxPartitionBytes() + 1
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(max(num_splits, spark.sparkContext.defaultParallelism), max_partitions)


def exceeds_decoded_size_limit(df: DataFrame) -> bool:
    """Return whether the Parquet inputs of a DataFrame that `is_small` are too large to broadcast once decoded.

    A few kilobytes can decode to gigabytes of repeated values, so each file is measured once per session.
    The check triggers no Spark job, reads little more than the footer, and stops at the limit.
    """
    spark = df.sparkSession
    limit = MAX_EXPANSION * spark._jconf.autoBroadcastJoinThreshold()

    def get_decoded_size(file: str) -> int:
        fs, path = get_fs_and_path(spark, file)
        return _decoded_bytes(
            spark, file, fs.getFileStatus(path).getModificationTime(), limit
        )

    return any(
        total > limit
        for total in accumulate(
            get_decoded_size(unquote(file)) for file in df.inputFiles()
        )
    )


def reads_files(df: DataFrame) -> bool:
    """Return whether a DataFrame reads any files, rather than only a database, a cache or local data."""
    return len(df._jdf.inputFiles()) > 0


def repartition_if_small(df: DataFrame, column: str) -> DataFrame:
    """Repartition a small input across all cores, so expensive per-row work does not run in a single task."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, column) if is_small(df) else df


def rebalance_for_write(df: DataFrame, column: str) -> DataFrame:
    """Colocate the rows of each output partition, splitting any partition too large for one task."""
    return (
        repartition_if_small(df, column)
        if is_small(df)
        else df.hint("rebalance", column)
    )


@lru_cache(maxsize=4096)
def _decoded_bytes(spark: SparkSession, file: str, modified_at: int, limit: int) -> int:
    """Estimate a file's decoded size, stopping once it exceeds `limit`. `modified_at` only invalidates the cache."""
    with StoredFile(spark, file) as stored_file:
        decoded_size = estimate_decoded_bytes(stored_file, limit)
        return stored_file.size if decoded_size is None else decoded_size
