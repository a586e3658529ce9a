"""Availability and latency metrics for the model and marking services."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.functions.times import hour_start
from shelfwright.sources.logs import deduplicate_events

CALL_COLUMNS = ("call_id", "service", "called_at", "status_code", "elapsed_ms")
LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def compute_hourly_health(service_replies: DataFrame) -> DataFrame:
    """Compute call counts, failure counts and latency per service and clock hour."""
    return with_mean_latency(
        aggregate_hourly_totals(deduplicate_events(service_replies, *CALL_COLUMNS))
    )


def aggregate_hourly_totals(calls: DataFrame) -> DataFrame:
    """Compute mergeable partial aggregates per service and hour from deduplicated calls."""
    return calls.groupBy(
        "service", hour_start(F.col("called_at")).alias("hour_start")
    ).agg(
        F.count("*").alias("calls"),
        F.count_if(F.col("status_code").isNull()).alias("no_reply"),
        F.count_if(F.col("status_code") != 200).alias("bad_status"),
        F.count("elapsed_ms").alias("timed_calls"),
        F.sum(F.col("elapsed_ms").cast("double")).alias("total_elapsed_ms"),
        F.max("elapsed_ms").alias("max_elapsed_ms"),
    )


def with_mean_latency(hourly_totals: DataFrame) -> DataFrame:
    """Build the health report, with mean latency, from fully merged `aggregate_hourly_totals` output."""
    mean_latency = F.try_divide("total_elapsed_ms", "timed_calls").alias(
        "mean_elapsed_ms"
    )
    return hourly_totals.select(
        "service",
        "hour_start",
        "calls",
        "no_reply",
        "bad_status",
        mean_latency,
        "max_elapsed_ms",
    )


def find_outages(service_replies: DataFrame) -> DataFrame:
    """Find periods of consecutive hours in which a service's hourly failure rate exceeded 50%.

    The window runs over one row per service and hour, regardless of call volume.
    """
    unhealthy_hours = (
        compute_hourly_health(service_replies)
        .withColumn("failed", F.col("no_reply") + F.col("bad_status"))
        .where(F.col("failed") * 2 > F.col("calls"))
    )
    one_hour = F.expr("INTERVAL 1 HOUR")
    row_number = F.row_number().over(
        Window.partitionBy("service").orderBy("hour_start")
    )
    return (
        # Gaps and islands: the hour minus its row number is constant across consecutive hours.
        unhealthy_hours.withColumn("run", F.col("hour_start") - row_number * one_hour)
        .groupBy("service", "run")
        .agg(
            F.min("hour_start").alias("started_at"),
            (F.max("hour_start") + one_hour).alias("ended_at"),
            F.sum("calls").alias("calls"),
            F.sum("failed").alias("failed_calls"),
        )
        .drop("run")
    )


def estimate_daily_latency(service_replies: DataFrame) -> DataFrame:
    """Estimate median and tail latency per service and day using mergeable quantile sketches."""
    timed_calls = service_replies.where(F.col("elapsed_ms").isNotNull())
    quantiles = F.percentile_approx(
        "elapsed_ms", list(LATENCY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        deduplicate_events(timed_calls, "call_id", "service", "called_at", "elapsed_ms")
        .groupBy("service", F.col("called_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("calls"),
            *(quantiles[i].alias(name) for i, name in enumerate(LATENCY_QUANTILES)),
        )
    )
