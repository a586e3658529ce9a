"""Split a corpus into size-bounded shards with extendible hashing, using only DataFrame operations.

A shard contains the documents whose hash starts with its prefix. The corpus starts as a single bucket,
and a bucket is split on the next hash bit only if it exceeds the size limit. Shard assignment is therefore
independent of row order, and as the corpus grows, shards within the limit keep their IDs and documents.

A prefix is encoded as an integer with a leading 1 bit: the root is 1, and the children of n are
2n and 2n + 1. The directory is stored in levels of `level_bits` bits, and each level has entries only
for the buckets that overflowed in the previous level.
"""

from collections.abc import Iterable
from functools import reduce
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.llm.frames import column, text_or_empty, with_struct_fields
from shelfwright.operators.joins import lookup_join
from shelfwright.sinks.formats import write_table
from shelfwright.sinks.scratch import Scratch, materialize
from shelfwright.sinks.versions import VersionedFolder

HASH_BITS = 60
SHARD_COLUMNS = ("shard_id", "shard_depth", "shard_bytes", "oversized")


class ShardPlan(NamedTuple):
    """Input `rows` with shard assignments, and a `manifest` of each shard's depth, size and document count."""

    rows: DataFrame
    manifest: DataFrame


def plan_shards(
    docs: DataFrame,
    max_bytes: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    level_bits: int = 10,
) -> ShardPlan:
    """Assign each row a `shard_id`, along with `shard_depth` (bits) and `shard_bytes` (UTF-8 text size).

    A shard exceeds `max_bytes` only if it cannot be split, in which case it is flagged `oversized`: it
    contains either a single text over the limit or rows with identical ID and text, which hash together.
    The manifest is derived from the directory and does not scan the text.

    Null and empty texts count as zero bytes and are still assigned a shard. IDs may be null or duplicated.
    Other columns pass through unless their names collide with an added column. Empty input returns no rows.
    """
    if max_bytes < 1 or level_bits < 1 or HASH_BITS % level_bits:
        raise ValueError(
            f"max_bytes must be positive, and level_bits must divide {HASH_BITS}"
        )
    row_hash = F.shiftrightunsigned(
        F.xxhash64(column(id_col), column(text_col)), 64 - HASH_BITS
    )
    hash_path = (row_hash + (1 << HASH_BITS)).alias("path")
    sizes_df = docs.select(
        hash_path, F.octet_length(text_or_empty(text_col)).alias("bytes")
    )
    levels = _build_directory(sizes_df, max_bytes, level_bits)
    df = docs.select(F.struct("*").alias("row"), hash_path, F.lit(None).alias("found"))
    for level, directory_df in enumerate(levels, start=1):
        keyed_df = df.withColumn("slot", _hash_prefix(level * level_bits))
        joined_df = lookup_join(keyed_df, directory_df, "slot", spread_by="path")
        df = joined_df.select(
            "row", "path", F.coalesce("found", "shard").alias("found")
        )
    temp_col = "_" * (1 + max(map(len, docs.columns)))
    df = with_struct_fields(
        df.select("row.*", F.col("found").alias(temp_col)),
        F.col(temp_col),
        *SHARD_COLUMNS,
    )
    manifest_df = (
        reduce(DataFrame.union, levels)
        .where("shard IS NOT NULL")
        .select("shard.*")
        .distinct()
    )
    return ShardPlan(df.drop(temp_col), manifest_df)


def assign_shards(docs: DataFrame, max_bytes: int, **options: str | int) -> DataFrame:
    """Return the rows with their shard assignments. Accepts the same options as `plan_shards`."""
    return plan_shards(docs, max_bytes, **options).rows


def write_shards(
    docs: DataFrame,
    output_path: str,
    max_bytes: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    task_bytes: int = 256 << 20,
) -> DataFrame:
    """Publish the `shards` from `plan_shards`, one Parquet file each, along with their `manifest`.

    Returns the rows with their shard assignments. The result still reads from `docs`, so the output files
    are never listed. Each task writes whole shards totaling about `task_bytes`. Rows within a shard are
    sorted by a hash of their ID and input position, which spreads out duplicates of a document.
    """
    if task_bytes < 1:
        raise ValueError("task_bytes must be positive")
    spark = docs.sparkSession
    plan = plan_shards(docs, max_bytes, id_col=id_col, text_col=text_col)
    sort_col = "_" * (1 + max(map(len, plan.rows.columns)))
    keyed_df = plan.rows.withColumn(
        sort_col, F.xxhash64(column(id_col), F.monotonically_increasing_id())
    )
    with VersionedFolder(spark, output_path).publish() as version_path:
        num_tasks = _num_write_tasks(
            write_table(plan.manifest, f"{version_path}/manifest"), task_bytes
        )
        # Shard IDs are nearly contiguous, so modulo partitioning balances tasks better than hash partitioning.
        partitioned_df = keyed_df.repartitionById(
            num_tasks, (F.col("shard_id") % num_tasks).cast("int")
        )
        sorted_df = partitioned_df.sortWithinPartitions("shard_id", sort_col).drop(
            sort_col
        )
        sorted_df.write.partitionBy("shard_id").parquet(f"{version_path}/shards")
    return plan.rows


def read_shards(
    spark: SparkSession, output_path: str, shard_ids: Iterable[int]
) -> DataFrame:
    """Read one or more shards from the latest published version without listing the other partitions."""
    base_path = f"{VersionedFolder(spark, output_path).current()}/shards"
    partition_paths = [
        f"{base_path}/shard_id={shard_id}" for shard_id in sorted(set(shard_ids))
    ]
    if not partition_paths:
        raise ValueError("name at least one shard")
    shards_df = spark.read.option("basePath", base_path).parquet(*partition_paths)
    return shards_df.withColumn("shard_id", F.col("shard_id").cast("bigint"))


def _num_write_tasks(manifest_df: DataFrame, task_bytes: int) -> int:
    """Return the larger of the size-based task count and the shuffle partitions, capped at the shard count."""
    num_shards, total_bytes = manifest_df.agg(
        F.count("*"), F.zeroifnull(F.sum("shard_bytes"))
    ).first()
    shuffle_partitions = int(
        manifest_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return min(max(shuffle_partitions, ceil(total_bytes / task_bytes)), num_shards or 1)


def _hash_prefix(depth: int) -> Column:
    return F.shiftright("path", HASH_BITS - depth)


def _build_directory(
    sizes_df: DataFrame, max_bytes: int, level_bits: int
) -> list[DataFrame]:
    """Build one `slot` to `shard` lookup table per level. A null `shard` defers to the next level."""
    levels = []
    with Scratch(sizes_df.sparkSession, "sharding") as scratch:
        for depth in range(level_bits, HASH_BITS + 1, level_bits):
            sizes_df = scratch.save(sizes_df, "sizes").withColumn(
                "slot", _hash_prefix(depth)
            )
            levels.append(
                materialize(
                    _build_directory_level(sizes_df, depth, level_bits, max_bytes),
                    "shard-directory",
                )
            )
            overflow_df = levels[-1].where("shard IS NULL").select("slot")
            if overflow_df.isEmpty():
                break
            sizes_df = lookup_join(
                sizes_df, overflow_df, "slot", "left_semi", spread_by="path"
            ).drop("slot")
    return levels


def _build_directory_level(
    sizes_df: DataFrame, depth: int, level_bits: int, max_bytes: int
) -> DataFrame:
    """Map each slot to its shortest prefix that needs no split, where recursive splitting would stop."""
    agg_funcs = {"bytes": F.sum, "documents": F.sum, "low": F.min, "high": F.max}
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    doc_stats_df = sizes_df.withColumns(
        {"documents": F.lit(1), "low": F.col("path"), "high": F.col("path")}
    )
    slot_stats_df = doc_stats_df.groupBy("slot").agg(*agg_exprs)
    buckets_df = (
        slot_stats_df.withColumn(
            "unused_bits", F.explode(F.sequence(F.lit(0), F.lit(level_bits)))
        )
        .groupBy("unused_bits", F.expr("shiftright(slot, unused_bits)").alias("bucket"))
        .agg(*agg_exprs, F.collect_list("slot").alias("slots"))
    )
    is_oversized = F.col("bytes") > max_bytes
    shard_fields = (
        F.col("bucket"),
        depth - F.col("unused_bits"),
        F.col("bytes"),
        is_oversized,
    )
    shard = F.struct(
        *(value.alias(name) for value, name in zip(shard_fields, SHARD_COLUMNS)),
        "documents",
    )
    shards_df = buckets_df.withColumn(
        "shard", F.when(~is_oversized | (F.col("low") == F.col("high")), shard)
    )
    candidates_df = shards_df.select(F.explode("slots").alias("slot"), "shard")
    return candidates_df.groupBy("slot").agg(F.min("shard").alias("shard"))
