"""Quality metrics for the remote model's predictions."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.text import model_input_digest
from shelfwright.operators.joins import flag_matches, lookup_join
from shelfwright.plans.labels.history import filter_valid_reviews, with_history_label
from shelfwright.plans.labels.models import parse_model_replies
from shelfwright.schemas import QUESTION_KEY
from shelfwright.sinks.scratch import materialize
from shelfwright.sources.logs import CALL_ORDER

# Number of labels the sketch tracks. Bounds each count's error to 0.04% of all predictions.
TRACKED_LABELS = 10_000

CALL_KINDS = ("unknown_document", "in_history", "already_answered", "needed")


def compute_history_agreement(
    service_replies: DataFrame, questions: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute per subject how often the model returned a label and how often it matched a reviewed label."""
    documents = questions.select("doc_id", "subject_id", *QUESTION_KEY)
    predictions = lookup_join(
        parse_model_replies(service_replies),
        documents,
        "doc_id",
        "inner",
        spread_by="call_id",
    )
    call_counts = materialize(
        predictions.groupBy(*QUESTION_KEY, "subject_id", "label_id").count(), "answers"
    )
    for flag_column, join_keys in (
        ("reviewed", QUESTION_KEY),
        ("confirmed", (*QUESTION_KEY, "label_id")),
    ):
        reviewed_keys = filter_valid_reviews(history).select(*join_keys).distinct()
        call_counts = flag_matches(
            call_counts,
            reviewed_keys,
            join_keys,
            flag_column,
            spread_by=["subject_id", "label_id"],
        )
    has_label = F.col("label_id") != 0
    conditions = {
        "answered": has_label,
        "compared": has_label & F.col("reviewed"),
        "agreed": F.col("confirmed"),
    }
    totals = (
        F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    )
    return (
        call_counts.groupBy("subject_id")
        .agg(F.sum("count").alias("calls"), *totals)
        .withColumn("agreement", F.try_divide("agreed", "compared"))
    )


def count_avoidable_calls(
    service_replies: DataFrame, questions: DataFrame, history: DataFrame
) -> DataFrame:
    """Count `needed` and avoidable model calls per day, breaking avoidable calls down by reason.

    Each call gets the first matching category: `unknown_document` if its document is not in the index,
    `in_history` if a review provides the label, and `already_answered` if an earlier call returned a
    label for the same subject and text.
    """
    documents = with_history_label(
        questions.withColumn("input", model_input_digest()), history
    ).select("doc_id", "input", F.col("history_label").isNotNull().alias("reviewed"))
    calls = materialize(
        lookup_join(
            parse_model_replies(service_replies),
            documents,
            "doc_id",
            spread_by="call_id",
        ),
        "model-calls",
    )
    sort_key = F.struct(*CALL_ORDER)
    first_answers = (
        calls.where(F.col("label_id") != 0)
        .groupBy("input")
        .agg(F.min(sort_key).alias("first_answer"))
    )
    call_kind = (
        F.when(F.col("reviewed").isNull(), "unknown_document")
        .when(F.col("reviewed"), "in_history")
        .when(sort_key > F.col("first_answer"), "already_answered")
        .otherwise("needed")
    )
    return (
        lookup_join(calls, first_answers, "input", spread_by="call_id")
        .groupBy(F.col("called_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("calls"),
            *(F.count_if(call_kind == name).alias(name) for name in CALL_KINDS),
        )
    )


def find_frequent_labels(
    service_replies: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find the labels that make up at least `min_share` of the predictions, with approximate counts.

    A single dominant label indicates that the model is falling back to a default. The threshold is
    75% of `min_share`, so that the sketch's error cannot exclude a frequent label.
    """
    threshold = min_share * 0.75
    top_labels = F.expr(
        f"approx_top_k(label_id, {math.ceil(1 / threshold)}, {TRACKED_LABELS})"
    )
    return (
        parse_model_replies(service_replies)
        .where(F.col("label_id") != 0)
        .agg(top_labels.alias("top"), F.count("*").alias("answered_calls"))
        .select(F.inline("top").alias("label_id", "approx_calls"), "answered_calls")
        .where(F.col("approx_calls") >= F.col("answered_calls") * threshold)
    )
