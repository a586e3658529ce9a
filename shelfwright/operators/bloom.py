"""A blocked Bloom filter stored as a DataFrame, so it does not need to fit on a single machine."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.operators.joins import lookup_join

# Each block is one Spark bitmap. With 16 bits per key and 8 hashes, the false positive rate
# is about 0.06%.
BLOCK_BITS = 32_768
BITS_PER_KEY = 16
NUM_HASHES = 8


def build_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter over a column's non-null values, using about two bytes per distinct value."""
    keys_df = df.select(key).dropna()
    (approx_count,) = keys_df.agg(F.approx_count_distinct(key)).first()
    num_blocks = max(1, math.ceil(approx_count * BITS_PER_KEY / BLOCK_BITS))
    return (
        keys_df.distinct()
        .withColumn("block", _block_index(key, num_blocks))
        # Shuffling the keys is far cheaper than shuffling each task's sparse bitmaps.
        .repartition("block")
        .select("block", F.explode(F.array(*_bit_positions(key))).alias("position"))
        .groupBy("block")
        .agg(F.bitmap_construct_agg("position").alias("bits"))
        .withColumn("blocks", F.lit(num_blocks))
    )


def flag_absent(
    df: DataFrame, key: str, bloom_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` that is true only if the row's key is definitely not in the Bloom filter."""
    metadata = bloom_df.select("blocks").first()
    with_block_df = df.withColumn(
        "block", _block_index(key, metadata.blocks if metadata else 1)
    )
    all_bits_set = reduce(and_, map(_is_bit_set, _bit_positions(key)))
    return lookup_join(
        with_block_df, bloom_df.select("block", "bits"), "block", spread_by=key
    ).select(*df.columns, (~F.coalesce(all_bits_set, F.lit(False))).alias(flag_col))


def _block_index(key: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks))


def _bit_positions(key: str) -> list[Column]:
    return [
        F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(BLOCK_BITS))
        for seed in range(NUM_HASHES)
    ]


def _is_bit_set(position: Column) -> Column:
    byte = F.substring("bits", (F.shiftright(position, 3) + 1).cast("int"), 1)
    return (
        F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int"))
        == 1
    )
