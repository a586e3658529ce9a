"""Skew-tolerant joins between a large DataFrame and a lookup table."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.operators.sizing import exceeds_decoded_size_limit, is_small

# Salt buckets per join key, used when Spark has no runtime shuffle statistics to detect skew.
NUM_SALT_BUCKETS = 16

_ROUTE = "_route"
_SALT = "_salt"
_SPREAD = "_spread"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: str | Sequence[str],
) -> DataFrame:
    """Join to a lookup table with few rows per key. The result is the same as `df.join(lookup_df, ...)`.

    This is lazy at any input size: it triggers no jobs and writes nothing. The lookup table is assumed
    only to reduce or add columns to its sources, so it is broadcast if they are small both on disk and
    decoded. If `df` is small instead, as in a micro-batch, its keys are broadcast and the lookup table
    is only scanned. Otherwise, each side is read once and shuffled so that adaptive query execution
    (AQE) can split skewed partitions. Without AQE, as in streaming queries, all keys are salted.

    `spread_by` names columns that vary among rows with the same join key. The salt is their hash, so
    partitioning is deterministic across task retries.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    join_keys = _to_column_list(on)
    if is_small(lookup_df):
        if not exceeds_decoded_size_limit(lookup_df):
            return df.join(F.broadcast(lookup_df), join_keys, how)
        # Force a sort-merge join, or Spark would auto-broadcast based on file size alone.
        lookup_df = lookup_df.hint("merge")
    elif not df.isStreaming and is_small(df) and not exceeds_decoded_size_limit(df):
        keys_df = F.broadcast(df.select(*join_keys).distinct())
        return df.join(lookup_df.join(keys_df, join_keys, "left_semi"), join_keys, how)
    row_hash = F.hash(*_to_column_list(spread_by)).cast("bigint")
    if (
        df.isStreaming
        or df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() != "true"
    ):
        return _salted_join(df, lookup_df, join_keys, how, row_hash)
    return _splittable_join(df, lookup_df, join_keys, how, row_hash)


def flag_matches(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    flag_col: str,
    *,
    spread_by: str | Sequence[str],
) -> DataFrame:
    """Add a non-null `flag_col` indicating whether the row's key is in `lookup_df`, whose keys must be unique."""
    flagged_df = lookup_df.select(*_to_column_list(on), F.lit(True).alias(flag_col))
    return lookup_join(df, flagged_df, on, spread_by=spread_by).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def _splittable_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    how: str,
    row_hash: Column,
) -> DataFrame:
    """Build a shuffle join whose skewed partitions AQE can split.

    AQE will not split a partition if an adjacent operator, such as the aggregation that built the lookup
    table, shares the join's partitioning. Adding the keys' hash as an extra join key prevents that.
    AQE also misses skewed partitions that compress well, so an always-true join predicate keeps each
    row's `row_hash` in the shuffle data.
    """
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    key_hash = F.hash(
        *(
            (
                key
                if left_types[key] == right_types[key]
                else F.col(key).try_cast(left_types[key])
            )
            for key in join_keys
        )
    )
    key_aliases = {key: f"_table_{key}" for key in (*join_keys, _ROUTE)}
    join_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    left_df = df.withColumns({_ROUTE: key_hash, _SPREAD: row_hash + 2**32})
    right_df = lookup_df.withColumn(_ROUTE, key_hash).withColumnsRenamed(key_aliases)
    joined_df = left_df.join(
        right_df, [*join_conditions, F.col(_SPREAD) > F.col(key_aliases[_ROUTE])], how
    )
    excluded_cols = {*join_keys, _ROUTE, _SPREAD, *key_aliases.values()}
    return joined_df.select(
        *join_keys, *(name for name in joined_df.columns if name not in excluded_cols)
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    how: str,
    row_hash: Column,
) -> DataFrame:
    # Rows with a null join key never match, so they can go to any partition.
    has_null_key = reduce(or_, (F.col(key).isNull() for key in join_keys))
    salted_df = df.withColumn(
        _SALT,
        F.when(has_null_key, row_hash).otherwise(
            F.pmod(row_hash, F.lit(NUM_SALT_BUCKETS))
        ),
    )
    replicated_df = lookup_df.withColumn(
        _SALT,
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(NUM_SALT_BUCKETS - 1))),
    )
    return salted_df.join(replicated_df, [*join_keys, _SALT], how).drop(_SALT)


def _to_column_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)
