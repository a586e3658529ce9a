"""Jobs that train a model on the index. Each publishes its `model` alongside its results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.plans.labels.history import get_history_labels
from shelfwright.plans.labels.jobs import write_backfill
from shelfwright.plans.labels.routing import (
    decide_labels,
    route_documents,
    filter_unlabeled,
)
from shelfwright.plans.learning.models import (
    LearnedModel,
    compute_accuracy_by_subject,
    infer_subjects,
    get_labeled_examples,
    split_by_test,
)
from shelfwright.plans.learning.suspects import find_suspect_labels
from shelfwright.sinks.formats import write_table
from shelfwright.sinks.versions import VersionedFolder
from shelfwright.sources import Tables


def evaluate_label_model(tables: Tables, output_dir: str) -> DataFrame:
    """Train on the training split, then publish holdout `predictions` and per-subject `accuracy`."""
    training_set, holdout_set = split_by_test(get_labeled_examples(tables.questions))
    with VersionedFolder(tables.spark, output_dir).publish() as version_dir:
        scored = LearnedModel.train(training_set, f"{version_dir}/model").predict(
            holdout_set
        )
        columns = ("doc_id", "subject_id", "label_id", "predicted_label_id")
        predictions = write_table(scored.select(*columns), f"{version_dir}/predictions")
        write_table(
            compute_accuracy_by_subject(predictions, training_set),
            f"{version_dir}/accuracy",
        )
    return predictions


def evaluate_confidence_threshold(
    tables: Tables, output_dir: str, threshold: float = 0.97
) -> DataFrame:
    """Flag the holdout predictions whose confidence meets `threshold`.

    Publishes and returns `marks`, and publishes their counts as `per_book`. The index is not modified.
    """
    training_set, holdout_set = split_by_test(get_labeled_examples(tables.questions))
    is_marked = (F.col("confidence") >= threshold).alias("marked")
    with VersionedFolder(tables.spark, output_dir).publish() as version_dir:
        predictions = LearnedModel.train(training_set, f"{version_dir}/model").predict(
            holdout_set
        )
        columns = (
            "doc_id",
            "book_id",
            "label_id",
            "predicted_label_id",
            "confidence",
            is_marked,
        )
        marks = write_table(predictions.select(*columns), f"{version_dir}/marks")
        counts_by_book = marks.groupBy("book_id").agg(
            F.count_if("marked").alias("marked_count"),
            F.count_if(~F.col("marked")).alias("unmarked_count"),
        )
        write_table(counts_by_book, f"{version_dir}/per_book")
    return marks


def backfill_with_learned_model(tables: Tables, output_dir: str) -> DataFrame:
    """Train on all labeled documents, backfill with that model, and return the `decisions`.

    Documents on every route get a prediction, so those labeled from history can be used to
    evaluate the model.
    """
    documents = filter_unlabeled(tables.questions)
    routed = route_documents(documents, get_history_labels(tables.label_history))
    with VersionedFolder(tables.spark, output_dir).publish() as version_dir:
        model = LearnedModel.train(
            get_labeled_examples(tables.questions), f"{version_dir}/model"
        )
        predictions = model.predict(documents).select("doc_id", "predicted_label_id")
        decisions = decide_labels(routed.join(predictions, "doc_id"))
        columns = ("doc_id", "route", "predicted_label_id", "new_label_id", "updated")
        return write_backfill(tables.questions, decisions.select(*columns), version_dir)


def predict_missing_subjects(tables: Tables, output_dir: str) -> DataFrame:
    """Publish and return subject `predictions` for documents with no subject."""
    with VersionedFolder(tables.spark, output_dir).publish() as version_dir:
        predictions = infer_subjects(tables.questions, f"{version_dir}/model")
        return write_table(predictions, f"{version_dir}/predictions")


def queue_suspect_labels(
    tables: Tables, output_dir: str, min_suspicion: float = 0.9
) -> DataFrame:
    """Publish and return the `queue` of suspect labels for manual review."""
    questions = tables.questions
    history = tables.label_history
    with VersionedFolder(tables.spark, output_dir).publish() as version_dir:
        review_queue = find_suspect_labels(
            questions, history, f"{version_dir}/model", min_suspicion
        )
        return write_table(review_queue, f"{version_dir}/queue")
