"""Label models used by the backfill, and helpers for parsing logged model responses."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.payloads import with_model_answer
from shelfwright.functions.text import model_input_digest
from shelfwright.operators.joins import lookup_join
from shelfwright.operators.remote import CALL_KEY, CallPolicy, call_once
from shelfwright.plans.labels.routing import decide_labels, filter_routed_to_model
from shelfwright.services.pool import Service
from shelfwright.sinks.scratch import materialize
from shelfwright.sources.logs import CALL_ORDER, deduplicate_events

MODEL_INPUTS = ("subject_id", "question_text")


class LabelModel(Protocol):
    """Interface for models that predict labels for a DataFrame of documents."""

    def predict(
        self, documents: DataFrame, checkpoint_dir: str, row_id: str = "doc_id"
    ) -> DataFrame:
        """Add `predicted_label_id`, saving expensive results in `checkpoint_dir` for reuse."""


@dataclass(frozen=True)
class RemoteModel:
    """A model served by `service(subject_id, question_text)`, which returns a status code and body."""

    service: Service
    policy: CallPolicy = CallPolicy()

    def predict(
        self, documents: DataFrame, checkpoint_dir: str, row_id: str = "doc_id"
    ) -> DataFrame:
        """Add `status_code` and `predicted_label_id`, making one call per distinct subject and text."""
        inputs = (
            documents.select(*MODEL_INPUTS)
            .distinct()
            .withColumn(CALL_KEY, model_input_digest())
        )
        responses = call_once(
            inputs, self.service, MODEL_INPUTS, checkpoint_dir, self.policy
        )
        label = F.col("label_id").alias("predicted_label_id")
        predictions = with_model_answer(responses).select(
            CALL_KEY, "status_code", label
        )
        keyed_documents = documents.withColumn(CALL_KEY, model_input_digest())
        return lookup_join(
            keyed_documents, predictions, CALL_KEY, spread_by=row_id
        ).drop(CALL_KEY)


@dataclass(frozen=True)
class LookupModel:
    """A model backed by a lookup table with one `predicted_label_id` per `doc_id`."""

    answers: DataFrame

    def predict(
        self, documents: DataFrame, checkpoint_dir: str, row_id: str = "doc_id"
    ) -> DataFrame:
        """Add `predicted_label_id` from the lookup table, or null if there is no match."""
        return documents.join(self.answers, "doc_id", "left")


def decide_labels_with_model(
    model: LabelModel, routed: DataFrame, checkpoint_dir: str, row_id: str = "doc_id"
) -> DataFrame:
    """Decide labels for all routed documents, running inference only on the `model` route."""
    predictions = model.predict(filter_routed_to_model(routed), checkpoint_dir, row_id)
    non_model_rows = routed.where(F.col("route") != "model")
    model_rows = predictions.select(*routed.columns, "predicted_label_id")
    return decide_labels(
        non_model_rows.unionByName(model_rows, allowMissingColumns=True)
    ).drop("predicted_label_id")


def parse_model_replies(service_replies: DataFrame) -> DataFrame:
    """Return deduplicated model calls with their `outcome` and `label_id` (0 if none was returned)."""
    calls = service_replies.where(F.col("service") == "model")
    return deduplicate_events(
        with_model_answer(calls),
        "call_id",
        "called_at",
        "doc_id",
        "outcome",
        "label_id",
    )


def get_latest_logged_labels(service_replies: DataFrame) -> DataFrame:
    """Return each document's latest logged label as `new_label_id`, ignoring later failed calls."""
    return (
        parse_model_replies(service_replies.where(F.col("doc_id").isNotNull()))
        .where(F.col("label_id") != 0)
        .groupBy("doc_id")
        .agg(F.max_by("label_id", F.struct(*CALL_ORDER)).alias("new_label_id"))
    )


def make_replay_model_factory(
    service_replies: DataFrame,
) -> Callable[[int], LabelModel]:
    """Return a factory that, given k, builds a model replaying each document's k-th logged call.

    A labeled document is not sent to the model again, so only the first call that returned a label
    matters. Its position is found by counting, which avoids sorting the calls of a hot `doc_id`.
    """
    document_replies = service_replies.where(F.col("doc_id").isNotNull())
    calls = materialize(
        parse_model_replies(document_replies).drop("outcome"), "model-calls"
    )
    call_struct = F.struct(*CALL_ORDER, "label_id")
    first_labeled_calls = (
        calls.where(F.col("label_id") != 0)
        .groupBy("doc_id")
        .agg(F.min(call_struct).alias("useful"))
    )
    first_predictions = materialize(
        lookup_join(calls, first_labeled_calls, "doc_id", "inner", spread_by="call_id")
        .where(call_struct <= F.col("useful"))
        .groupBy("doc_id", F.col("useful.label_id").alias("predicted_label_id"))
        .agg(F.count("*").alias("call_no")),
        "first-answers",
    )
    return lambda call_no: LookupModel(
        first_predictions.where(F.col("call_no") == call_no).drop("call_no")
    )
