"""Routing rules that select the label source for each unlabeled document.

Each document is assigned the first matching route:

    skip_missing_key  The question key is incomplete.
    history           The question has been reviewed; use the label from review history.
    skip_no_subject   The subject is missing, and the model requires one.
    no_text           The question text is null; write label 0.
    model             Use the model's prediction, or 0 if it returns none.

A document with label 0 is still unlabeled, so the next backfill retries it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.ids import has_question_key, is_set, is_unset
from shelfwright.functions.naming import model_url
from shelfwright.functions.text import text_digest
from shelfwright.operators.joins import lookup_join
from shelfwright.plans.labels.history import get_history_labels
from shelfwright.schemas import QUESTION_KEY

DECISION_COLUMNS = ("doc_id", "route", "new_label_id", "updated")
# Maps each route to its count column in the dry-run summary.
ROUTE_COUNTS = {
    "skip_missing_key": "skip_missing_key",
    "history": "from_history",
    "skip_no_subject": "skip_no_subject",
    "no_text": "no_text",
    "model": "to_model",
}


def filter_unlabeled(documents: DataFrame) -> DataFrame:
    """Return the documents whose label is null or 0."""
    return documents.where(is_unset("label_id"))


def route_documents(
    documents: DataFrame, history_labels: DataFrame, row_id: str = "doc_id"
) -> DataFrame:
    """Add each document's `route`, and its `history_label` from the output of `get_history_labels`."""
    # Evaluate the non-history routes before the join, so the text need not be carried through it.
    fallback_route = (
        F.when(~has_question_key(), "skip_missing_key")
        .when(is_unset("subject_id"), "skip_no_subject")
        .when(F.col("question_text").isNull(), "no_text")
        .otherwise("model")
    )
    routed = documents.withColumn("route", fallback_route)
    return lookup_join(
        routed, history_labels, QUESTION_KEY, spread_by=row_id
    ).withColumn(
        "route",
        F.when(F.col("history_label").isNotNull(), "history").otherwise(F.col("route")),
    )


def filter_routed_to_model(routed: DataFrame) -> DataFrame:
    """Return the documents routed to the model."""
    return routed.where(F.col("route") == "model")


def decide_labels(routed: DataFrame) -> DataFrame:
    """Add `new_label_id` and the `updated` flag based on the route and `predicted_label_id`."""
    route = F.col("route")
    new_label = (
        F.when(route == "history", F.col("history_label"))
        .when(route == "no_text", 0)
        .when(route == "model", F.zeroifnull("predicted_label_id"))
    )
    return routed.withColumns(
        {"new_label_id": new_label, "updated": new_label.isNotNull()}
    )


def count_decisions(decisions: DataFrame) -> DataFrame:
    """Return one row with the counts of processed, updated and resolved (nonzero label) documents."""
    return decisions.agg(
        F.count("*").alias("processed_count"),
        F.count_if("updated").alias("updated_count"),
        F.count_if(F.col("updated") & is_set("new_label_id")).alias("resolved_count"),
    )


def summarize_dry_run(questions: DataFrame, history: DataFrame) -> DataFrame:
    """Count the documents on each route and the model calls required, per subject."""
    hashed_documents = filter_unlabeled(questions).withColumn(
        "question_text", text_digest(F.col("question_text"))
    )
    model_input = F.when(F.col("route") == "model", F.col("question_text"))
    return (
        route_documents(hashed_documents, get_history_labels(history))
        .groupBy("subject_id")
        .agg(
            F.count("*").alias("processed"),
            *(
                F.count_if(F.col("route") == route).alias(column)
                for route, column in ROUTE_COUNTS.items()
            ),
            F.count_distinct(model_input).alias("model_inputs"),
        )
    )


def build_model_requests(
    questions: DataFrame, history: DataFrame, base_url: str
) -> DataFrame:
    """Build the request `url` for each document routed to the model at `base_url`."""
    routed = route_documents(filter_unlabeled(questions), get_history_labels(history))
    return filter_routed_to_model(routed).select(
        "doc_id", model_url(base_url).alias("url")
    )
