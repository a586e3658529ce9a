"""Partition the pairwise comparisons within arbitrarily large groups into tasks of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.operators.joins import lookup_join
from shelfwright.sinks.scratch import Scratch

TILE_COLUMNS = ("low_block", "high_block")


def replicate_to_tiles(
    df: DataFrame,
    group_cols: Sequence[str],
    hash_col: str,
    block_rows: int,
    scratch: Scratch,
) -> DataFrame:
    """Replicate rows to tiles so that each pair of rows in a group is compared in exactly one tile.

    Each group is hash-partitioned on `hash_col` into blocks of about `block_rows` rows, and a tile is a
    pair of blocks. Adds the row's own `block` and the `TILE_COLUMNS`. A diagonal tile compares one block
    with itself; any other compares only its low block with its high block. A small group has a single tile.
    """
    block_counts_df = df.groupBy(*group_cols).agg(
        F.ceil(F.count("*") / block_rows).cast("int").alias("blocks")
    )
    large_groups_df = scratch.save(block_counts_df.where("blocks > 1"), "large-groups")
    num_blocks = F.coalesce("blocks", F.lit(1))
    return (
        lookup_join(df, large_groups_df, group_cols, spread_by=hash_col)
        .withColumn("block", F.pmod(F.hash(hash_col), num_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumns(
            {
                "low_block": F.least("block", "partner"),
                "high_block": F.greatest("block", "partner"),
            }
        )
        .drop("blocks", "partner")
    )
