"""Order-dependent operations per key that avoid moving all of a key's rows into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.operators.joins import lookup_join
from shelfwright.sinks.scratch import materialize


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key. Each task pre-aggregates to one row per key before the shuffle."""
    values = F.struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order_by)).alias("latest")
    )
    return latest.select(*keys, "latest.*").select(*df.columns)


def rows_after_last_match(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    condition: Column,
    *aggregates: Column
) -> DataFrame:
    """Return each key's rows after the last one that matches `condition`, or all its rows if none matches.

    `aggregates` are computed over all rows of a key and added to each returned row. The input
    is read twice and therefore materialized first, so it should have few columns.
    """
    df = materialize(df, "sequence")
    sort_key = F.struct(*order_by)
    last_match = F.col("_last_good")
    keys_with_trailing_rows = (
        df.groupBy(*keys)
        .agg(
            F.max(sort_key).alias("_last"),
            F.max(F.when(condition, sort_key)).alias("_last_good"),
            *aggregates,
        )
        .where(~F.col("_last").eqNullSafe(last_match))
        .drop("_last")
    )
    return (
        lookup_join(df, keys_with_trailing_rows, keys, "inner", spread_by=order_by)
        .where(last_match.isNull() | (sort_key > last_match))
        .drop("_last_good")
    )


def with_running_total_and_next(
    df: DataFrame, key: str, order_by: Sequence[str], *, amount: Column, value: Column
) -> DataFrame:
    """Add the running `total` of `amount` per key, and the following row's `value` as `next`.

    The key must be non-null, and `order_by` must be unique within a key. The input is evenly range-partitioned
    and materialized, so it should have few columns, and no window over its rows spans partitions. Only a
    partition's first and last keys can cross a boundary, so at most two rows per partition are carried over.
    """
    partitioned = df.repartitionByRange(key, *order_by)
    helper_cols = {
        "_range": F.spark_partition_id(),
        "_amount": amount,
        "_value": F.struct(value.alias("next")),
    }
    partitioned = materialize(partitioned.withColumns(helper_cols), "sequence")
    boundary_keys = partitioned.groupBy("_range").agg(
        F.array(F.min(key), F.max(key)).alias(key)
    )
    key_window = Window.partitionBy(key).orderBy("_range")
    carryover = (
        partitioned.join(
            F.broadcast(boundary_keys.withColumn(key, F.explode(key))),
            [key, "_range"],
            "left_semi",
        )
        .groupBy(key, "_range")
        .agg(
            F.sum("_amount").alias("_sum"),
            F.min_by("_value", F.struct(*order_by)).alias("_first"),
        )
        .select(
            key,
            "_range",
            (F.sum("_sum").over(key_window) - F.col("_sum")).alias("_before"),
            F.lead("_first").over(key_window).alias("_after"),
        )
    )
    partition_window = Window.partitionBy(key, "_range").orderBy(*order_by)
    running_total = F.sum("_amount").over(
        partition_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.join(F.broadcast(carryover), [key, "_range"], "left").select(
        *df.columns,
        (running_total + F.zeroifnull("_before")).alias("total"),
        F.coalesce(F.lead("_value").over(partition_window), "_after")["next"].alias(
            "next"
        ),
    )


def consecutive_pairs(
    df: DataFrame, keys: Sequence[str], value: Column, bucket: Column
) -> DataFrame:
    """Return each pair of consecutive distinct values per key, as `earlier` and `later`.

    `bucket` splits a key's values into small ranges and must be non-decreasing in `value`.
    Pairs are found within each bucket, and then across bucket boundaries. Both
    steps reuse the same shuffle, so the input is scanned once.
    """
    values = df.select(*keys, bucket.alias("_block"), value.alias("later")).distinct()
    values = values.repartition(*keys, "_block")
    bucket_window = Window.partitionBy(*keys, "_block").orderBy("later")
    in_bucket_pairs = values.select(
        *keys, F.lag("later").over(bucket_window).alias("earlier"), "later"
    )
    key_window = Window.partitionBy(*keys).orderBy("_block")
    boundary_pairs = (
        values.groupBy(*keys, "_block")
        .agg(F.min("later").alias("later"), F.max("later").alias("_end"))
        .select(*keys, F.lag("_end").over(key_window).alias("earlier"), "later")
    )
    return in_bucket_pairs.unionByName(boundary_pairs).where(
        F.col("earlier").isNotNull()
    )
