"""Streaming deduplication that handles any number of duplicates, however late they arrive.

Spark's `dropDuplicates` shuffles every duplicate of a key to the same task, whereas an aggregation
combines them map-side first. The aggregation state stores the first and last batch in which each key
appeared, and a key is new when the two are equal. The stream must run in update mode.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def track_seen_keys(stream: DataFrame, keys: list[str], *aggs: Column) -> DataFrame:
    """Emit each batch's keys with running `aggs` and an `is_new` flag for keys first seen in that batch."""
    # The batch timestamp is checkpointed, so it stays the same when a batch is replayed.
    timestamped = stream.withColumn("_batch", F.current_timestamp())
    return timestamped.groupBy(*keys).agg(
        (F.min("_batch") == F.max("_batch")).alias("is_new"), *aggs
    )


def with_seen_keys(
    events: DataFrame, id_column: str, raw_events: DataFrame | None = None
) -> DataFrame:
    """Union the events with an `is_new` marker row per ID, keeping other event columns out of the state.

    If `events` is expensive to compute, pass the upstream `raw_events` to read the IDs from instead.
    """
    seen_keys = track_seen_keys(
        (events if raw_events is None else raw_events).select(id_column), [id_column]
    )
    return events.unionByName(seen_keys, allowMissingColumns=True)


def filter_new_events(batch: DataFrame, id_column: str) -> DataFrame:
    """Return the deduplicated events in a `with_seen_keys` batch that were not seen in earlier batches."""
    events = batch.where(F.col("is_new").isNull()).drop("is_new").distinct()
    # Use an inner join because the optimizer would push a semi join below the deduplication.
    return events.join(batch.where("is_new").select(id_column), id_column)
