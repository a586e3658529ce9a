"""Entry points that run the model training jobs on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.plans.learning import jobs
from shelfwright.sinks.filesystem import scratch_folder
from shelfwright.sources import Tables


def label_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a label model on the index, and predict labels for the holdout set."""
    return jobs.evaluate_label_model(
        Tables(spark, data_dir), scratch_folder(spark, "holdout")
    )


def confident_label_marking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the holdout questions whose predicted label has a confidence of at least 0.97."""
    return jobs.evaluate_confidence_threshold(
        Tables(spark, data_dir), scratch_folder(spark, "marks")
    )


def label_backfill_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill with a model trained on the index in place of the remote one."""
    output_dir = scratch_folder(spark, "learned-backfill")
    return jobs.backfill_with_learned_model(Tables(spark, data_dir), output_dir).drop(
        "updated"
    )


def subject_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing subjects from question text, so the backfill need not skip those documents."""
    return jobs.predict_missing_subjects(
        Tables(spark, data_dir), scratch_folder(spark, "subjects")
    )


def suspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ranked manual review queue of questions whose text suggests they are mislabeled."""
    return jobs.queue_suspect_labels(
        Tables(spark, data_dir), scratch_folder(spark, "suspects")
    )
