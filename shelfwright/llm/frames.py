"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.operators.joins import lookup_join
from shelfwright.operators.sizing import input_bytes, reads_files


def column(name: str) -> Column:
    """Reference a top-level column by its exact name, even if the name contains dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def sanitize_utf8(name: str) -> Column:
    """Apply `text_or_empty` and replace invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(name))


def digest(value: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash of a string or binary column."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def row_key(id_col: str, text_col: str) -> Column:
    """Build a non-null hash key shared only by rows with the same ID and text."""
    encoded_id = F.coalesce(F.hex(column(id_col).cast("string")), F.lit("null"))
    return digest(F.concat(encoded_id, F.lit(":"), text_or_empty(text_col)))


def left_join_lookup(
    df: DataFrame, lookup_df: DataFrame, *, spread_by: str, **join_keys: Column
) -> DataFrame:
    """Left join `lookup_df` onto `df`, filling the added columns with nulls for unmatched rows.

    Each keyword argument maps a join key column of `lookup_df` to the expression over `df` that it must
    equal. `lookup_df` must have one row per key. The added columns overwrite any with the same name.
    All other columns of `df` are preserved, regardless of their names.
    """
    prefix = "_" * (1 + max(len(name) - len(name.lstrip("_")) for name in df.columns))
    packed_df = df.select(
        F.struct("*").alias("row"),
        column(spread_by).alias("spread"),
        *(expr.alias(prefix + name) for name, expr in join_keys.items()),
    )
    prefixed_df = lookup_df.toDF(*(prefix + name for name in lookup_df.columns))
    joined_df = lookup_join(
        packed_df,
        prefixed_df,
        [prefix + name for name in join_keys],
        spread_by="spread",
    )
    aliases = {
        name: prefix + name for name in lookup_df.columns if name not in join_keys
    }
    unpacked_df = joined_df.select("row.*", *aliases.values())
    return unpacked_df.withColumns(
        {name: F.col(alias) for name, alias in aliases.items()}
    ).drop(*aliases.values())


def with_struct_fields(df: DataFrame, struct_col: Column, *fields: str) -> DataFrame:
    """Add struct fields as top-level columns, overwriting any with the same name."""
    temp_col = "_" * (1 + max(map(len, df.columns)))
    struct_df = df.withColumn(temp_col, struct_col)
    return struct_df.withColumns({name: F.col(temp_col)[name] for name in fields}).drop(
        temp_col
    )


def repartition_if_small(df: DataFrame, key: Column) -> DataFrame:
    """Repartition input that fits in one file split, so expensive per-row work does not run in a single task."""
    spark = df.sparkSession
    is_single_split = (
        reads_files(df) and input_bytes(df) <= spark._jconf.filesMaxPartitionBytes()
    )
    return (
        df.repartition(spark.sparkContext.defaultParallelism, key)
        if is_single_split
        else df
    )


def bounded_sample(keys_df: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` distinct rows, choosing those with the smallest hashes.

    Rows are prefiltered to a few times the limit, which bounds the input to the final task.
    """
    distinct_df = keys_df.distinct()
    sample_hash = (
        F.shiftrightunsigned(F.xxhash64(*keys_df.columns, F.lit("sample")), 11)
        / 2.0**53
    )
    fraction = (2 * limit + 100) / max(distinct_df.count(), 1)
    return (
        distinct_df.where(sample_hash < fraction)
        .orderBy(sample_hash, *keys_df.columns)
        .limit(limit)
    )
