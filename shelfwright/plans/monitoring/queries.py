"""Service monitoring reports that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.plans.monitoring import health, model_quality
from shelfwright.sources import Tables


def service_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which most calls to a service failed, so that they can be reprocessed."""
    return health.find_outages(Tables(spark, data_dir).service_replies)


def approx_reply_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service's daily median and tail latency, for tuning timeouts."""
    return health.estimate_daily_latency(Tables(spark, data_dir).service_replies)


def model_history_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per subject how often the model's predictions agree with reviewed labels."""
    tables = Tables(spark, data_dir)
    return model_quality.compute_history_agreement(
        tables.service_replies, tables.questions, tables.label_history
    )


def avoidable_model_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the daily model calls that reusing label history or an earlier prediction would have avoided."""
    tables = Tables(spark, data_dir)
    return model_quality.count_avoidable_calls(
        tables.service_replies, tables.questions, tables.label_history
    )


def approx_frequent_model_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently predicted labels, to detect the model falling back to a default."""
    return model_quality.find_frequent_labels(Tables(spark, data_dir).service_replies)
