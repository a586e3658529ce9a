"""Ranking and top-N operators that never sort a whole group or table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOP_N_SALT_BUCKETS = 256


def top_n_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    n: int,
    *,
    spread_by: str
) -> DataFrame:
    """Return the top `n` rows of each group, with their 1-based `position`.

    Each group is salted into `TOP_N_SALT_BUCKETS` buckets, and only each bucket's top rows are ranked together.
    """
    salt = F.pmod(F.xxhash64(spread_by), F.lit(TOP_N_SALT_BUCKETS))
    for window in (Window.partitionBy(group_col, salt), Window.partitionBy(group_col)):
        position = F.row_number().over(window.orderBy(*order_by))
        df = df.withColumn("position", position).where(F.col("position") <= n)
    return df


def top_n_overall(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top `n` rows of a DataFrame, with their 1-based `position`."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn(
        "position", F.row_number().over(Window.orderBy(*order_by))
    )


def rank_by_count(df: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Add `rank_col` as 1 plus the number of rows with a greater `count_col`, so ties share a rank.

    Ranks are computed once per distinct count and broadcast. The rank table is small for any
    input: counts that sum to N have fewer than sqrt(2N) distinct values.
    """
    preceding_window = Window.orderBy(F.desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    num_preceding = F.coalesce(F.sum("count").over(preceding_window), F.lit(0))
    ranks = (
        df.groupBy(count_col)
        .count()
        .select(count_col, (num_preceding + 1).alias(rank_col))
    )
    return df.join(F.broadcast(ranks), count_col).select(*df.columns, rank_col)
