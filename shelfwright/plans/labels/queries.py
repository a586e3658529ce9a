"""Entry points that run the label jobs and reports on a data directory, using the offline model."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from shelfwright.operators.remote import CallPolicy, RunPaused
from shelfwright.plans.index.stored import StoredIndex
from shelfwright.plans.labels import coverage, history, jobs, models, routing
from shelfwright.services.offline import offline_model
from shelfwright.sinks.filesystem import scratch_folder
from shelfwright.sources import Tables

OFFLINE_MODEL = models.RemoteModel(offline_model)
EXAMPLE_MODEL_ADDRESS = "https://model.example/predict"


def label_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing labels from review history, falling back to the model, and return the decisions."""
    output_dir = scratch_folder(spark, "backfill")
    return jobs.backfill(Tables(spark, data_dir), OFFLINE_MODEL, output_dir).decisions


def label_backfill_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process backfill requests scoped to a subject, a book or both, and return counts per request."""
    output_dir = scratch_folder(spark, "scoped-backfill")
    return jobs.serve_backfill_requests(
        Tables(spark, data_dir), OFFLINE_MODEL, output_dir
    )


def label_backfill_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pause a backfill halfway through its model calls, resume it, and return the final index."""
    output_dir = scratch_folder(spark, "resumed-backfill")
    pausing_model = models.RemoteModel(
        offline_model, CallPolicy(chunks=2, pause_after=1)
    )
    with suppress(RunPaused):
        jobs.backfill(
            Tables(spark, data_dir), pausing_model, output_dir, run_id="rehearsal"
        )
    return jobs.backfill(
        Tables(spark, data_dir), pausing_model, output_dir, run_id="rehearsal"
    ).index


def backfill_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the backfill, replaying logged model responses, until a run resolves no more labels."""
    tables = Tables(spark, data_dir)
    model_factory = models.make_replay_model_factory(tables.service_replies)
    return jobs.repeat_backfill(
        tables, model_factory, scratch_folder(spark, "repeated-backfill")
    ).counts


def live_index_write_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan a stored index for unlabeled documents, label them in place, and report each update."""
    tables = Tables(spark, data_dir)
    output_dir = scratch_folder(spark, "write-back")
    index = StoredIndex(spark, f"{output_dir}/index").seed(tables.questions)
    return jobs.backfill_live(
        index, tables.label_history, OFFLINE_MODEL, f"{output_dir}/report"
    )


def predict_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the model over the whole index, making one call per distinct subject and text."""
    output_dir = scratch_folder(spark, "predictions")
    return jobs.predict_index(Tables(spark, data_dir), OFFLINE_MODEL, output_dir)


def label_partial_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge logged predictions into the index, and report whether each update matched a document."""
    tables = Tables(spark, data_dir)
    updates = models.get_latest_logged_labels(tables.service_replies)
    return jobs.update_labels(
        tables.questions, updates, scratch_folder(spark, "label-update")
    )


def model_reply_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the label from each logged model response, or the reason it has none."""
    return models.parse_model_replies(Tables(spark, data_dir).service_replies).drop(
        "called_at"
    )


def backfill_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize per subject what a backfill would do, without calling the model or writing output."""
    tables = Tables(spark, data_dir)
    return routing.summarize_dry_run(tables.questions, tables.label_history)


def model_request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the encoded request URL for each question routed to the model."""
    tables = Tables(spark, data_dir)
    return routing.build_model_requests(
        tables.questions, tables.label_history, EXAMPLE_MODEL_ADDRESS
    )


def history_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the review history to one label per question, and show where reviews disagree."""
    return history.summarize_labels_per_question(Tables(spark, data_dir).label_history)


def history_label_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often a review replaced one label with another."""
    return history.count_label_corrections(Tables(spark, data_dir).label_history)


def index_history_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviewed questions whose indexed label matches none of their reviews."""
    tables = Tables(spark, data_dir)
    return history.find_label_disagreements(tables.questions, tables.label_history)


def history_match_by_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per book how many reviewed questions match an indexed question."""
    tables = Tables(spark, data_dir)
    return history.count_history_matches_by_book(tables.label_history, tables.questions)


def label_coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report label coverage and how many labels history could fill, per subject, level and overall."""
    tables = Tables(spark, data_dir)
    return coverage.build_coverage_rollup(
        tables.questions, tables.subjects, tables.label_history
    )


def books_needing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each publisher's top ten books by the number of missing labels that history cannot fill."""
    tables = Tables(spark, data_dir)
    return coverage.rank_books_by_missing_labels(
        tables.questions, tables.label_history, tables.books
    )


def label_from_same_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose labels for unlabeled questions from labeled duplicates with the same subject and text."""
    return coverage.propose_labels_from_duplicates(Tables(spark, data_dir).questions)


def labels_outside_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find questions that carry a label of another subject, so that label or subject is wrong."""
    return coverage.find_label_subject_mismatches(Tables(spark, data_dir).questions)


def label_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of five questions per label for manual review."""
    return coverage.sample_for_review(Tables(spark, data_dir).questions)
