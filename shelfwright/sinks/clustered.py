"""Tables clustered by a key to support point lookups without a full scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.operators.sizing import is_small

# Readers skip row groups by min/max statistics or Bloom filter, and pages within them by min/max statistics.
ROW_GROUP_BYTES = 32 << 20
PAGE_ROWS = 2000


def write_clustered(df: DataFrame, path: str, key: str) -> DataFrame:
    """Write Parquet files range partitioned and sorted by `key`, and read them back.

    Sampling the range boundaries costs an extra scan of a large table. The input partition ID is a
    secondary partitioning key, so a heavily skewed key is spread across several files.
    """
    if is_small(df):
        partitioned_df = df.coalesce(1)
    else:
        partitioned_df = df.withColumn(
            "_reader", F.spark_partition_id()
        ).repartitionByRange(key, "_reader")
    options = {
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.page.row.count.limit": PAGE_ROWS,
        f"parquet.bloom.filter.enabled#{key}": True,
        "parquet.bloom.filter.adaptive.enabled": True,
    }
    partitioned_df.select(*df.columns).sortWithinPartitions(key).write.options(
        **options
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
