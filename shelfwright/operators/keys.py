"""Deduplication and duplicate detection for tables whose source does not enforce a unique key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.rules import get_matching_rule_names
from shelfwright.operators.sizing import is_small


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return exactly one row per non-null key, so that joins on the key do not fan out.

    Among conflicting rows, keep the whole row with the fewest nulls, breaking ties by the greatest values
    in column order. The result does not depend on row order or on how often a row is repeated.
    """
    value_cols = [name for name in df.columns if name != key]
    non_null_count = sum(
        (F.col(name).isNotNull().cast("int") for name in value_cols), F.lit(0)
    )
    keyed_df = df.where(F.col(key).isNotNull())
    # Coalesce a small table to one partition so that it is grouped without a shuffle.
    grouped = (keyed_df.coalesce(1) if is_small(df) else keyed_df).groupBy(key)
    deduplicated = grouped.agg(
        F.max(F.struct(non_null_count.alias("_filled"), *value_cols)).alias("_best")
    )
    return deduplicated.select(
        *(key if name == key else f"_best.{name}" for name in df.columns)
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate `key` with its `row_count`, distinct row count (`variants`) and `differing` columns."""

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    variants = (
        df.where(F.col(key).isNotNull())
        .groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
    )
    differing_cols = get_matching_rule_names(
        {name: has_conflict(name) for name in df.columns if name != key}
    )
    counts = F.sum("_copies").alias("row_count"), F.count("*").alias("variants")
    key_stats = variants.groupBy(F.col(key).alias("key")).agg(
        *counts, differing_cols.alias("differing")
    )
    return key_stats.where(F.col("row_count") > 1)
