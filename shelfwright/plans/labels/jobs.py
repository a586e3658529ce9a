"""Jobs that write labels into the index.

Each job publishes a new version of its output and leaves the source index unchanged. A rerun with
the same `run_id` resumes from its checkpoints, skips checkpointed model calls, and is a no-op if
the run already completed. Reusing a `run_id` with different parameters is rejected.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.functions.ids import is_set, is_unset
from shelfwright.operators.sizing import is_small, estimate_num_partitions
from shelfwright.plans.index.documents import (
    fill_labels,
    filter_valid_hits,
    set_labels,
    filter_invalid_hits,
)
from shelfwright.plans.labels import scopes
from shelfwright.plans.labels.history import get_history_labels
from shelfwright.plans.labels.models import (
    MODEL_INPUTS,
    LabelModel,
    decide_labels_with_model,
)
from shelfwright.plans.labels.routing import (
    DECISION_COLUMNS,
    count_decisions,
    decide_labels,
    filter_routed_to_model,
    route_documents,
    filter_unlabeled,
)
from shelfwright.plans.labels.scopes import Scope
from shelfwright.sinks.buckets import Buckets, repartition_like, open_table, write_like
from shelfwright.sinks.formats import write_table
from shelfwright.sinks.versions import Run, VersionedFolder
from shelfwright.sources import Tables


class LiveIndex(Protocol):
    """An index that is updated in place."""

    def scan_unlabeled(self, conditions: dict[str, int]) -> DataFrame:
        """Return unlabeled documents matching the given column values, with `status` and `source_json`."""

    def update_labels(self, updates: DataFrame) -> DataFrame:
        """Apply each `new_label_id` and return an `error` per `doc_id`, which is null on success."""


@dataclass(frozen=True)
class BackfillResult:
    """The published tables of a backfill."""

    spark: SparkSession
    path: str

    @property
    def decisions(self) -> DataFrame:
        """The route and new label of each processed document."""
        return self.spark.read.parquet(f"{self.path}/decisions")

    @property
    def index(self) -> DataFrame:
        """The full index with the new labels applied."""
        return open_table(self.spark, f"{self.path}/index")

    @property
    def counts(self) -> DataFrame:
        """The counts of processed, updated and resolved documents."""
        return self.spark.read.parquet(f"{self.path}/counts")


def backfill(
    tables: Tables,
    model: LabelModel,
    output: str,
    scope: Scope = Scope(),
    run_id: str | None = None,
) -> BackfillResult:
    """Backfill the unlabeled documents in scope from history, falling back to the model."""
    run = Run(tables.spark, output, run_id, job="backfill", scope=scope.conditions())

    def write_outputs(path: str) -> None:
        routes = checkpoint_routes(
            run, scope.select(filter_unlabeled(tables.questions)), tables.label_history
        )
        decisions = decide_labels_with_model(
            model, routes, run.folder("replies")
        ).select(*DECISION_COLUMNS)
        write_backfill(tables.questions, decisions, path)

    return BackfillResult(tables.spark, run.finish(write_outputs))


def write_backfill(index: DataFrame, decisions: DataFrame, path: str) -> DataFrame:
    """Write `decisions`, the updated `index` and `counts`, and return the written decisions."""
    decisions = write_table(decisions, f"{path}/decisions")
    write_like(fill_labels(index, decisions), index, f"{path}/index")
    write_table(count_decisions(decisions), f"{path}/counts")
    return decisions


def checkpoint_routes(run: Run, documents: DataFrame, history: DataFrame) -> DataFrame:
    """Checkpoint the routes so both sources are fully read before the first model call."""
    return run.stage("routes", lambda: _compute_routes(documents, history))


def _compute_routes(documents: DataFrame, history: DataFrame) -> DataFrame:
    model_text = F.when(F.col("route") == "model", F.col("question_text")).alias(
        "question_text"
    )
    columns = ("doc_id", "book_id", "subject_id", model_text, "history_label", "route")
    return route_documents(documents, get_history_labels(history)).select(*columns)


def serve_backfill_requests(
    tables: Tables, model: LabelModel, output: str, run_id: str | None = None
) -> DataFrame:
    """Backfill the scopes of all accepted requests in one batch, then publish and return `answers`."""
    run = Run(tables.spark, output, run_id, job="backfill-requests")

    def write_outputs(path: str) -> None:
        requests = run.stage(
            "requests", lambda: scopes.parse_scope_requests(tables.api_requests)
        )
        in_scope = scopes.filter_in_scope(filter_unlabeled(tables.questions), requests)
        results = decide_labels_with_model(
            model,
            checkpoint_routes(run, in_scope, tables.label_history),
            run.folder("replies"),
        )
        columns = (*DECISION_COLUMNS, *scopes.SCOPE_PARAMETERS)
        decisions = write_backfill(tables.questions, results.select(*columns), path)
        write_table(scopes.with_scope_counts(requests, decisions), f"{path}/answers")

    return tables.spark.read.parquet(f"{run.finish(write_outputs)}/answers")


def repeat_backfill(
    tables: Tables,
    model_factory: Callable[[int], LabelModel],
    output: str,
    run_id: str | None = None,
) -> BackfillResult:
    """Run the backfill iteratively until a pass resolves no more documents.

    `model_factory` returns the model for a 1-based pass number. `counts` has one row per pass (`run_no`).
    The unlabeled documents are checkpointed once as a bucketed table, and each pass writes only its new labels
    with the same bucketing. This avoids rewriting or reshuffling the unresolved documents between passes.
    The index is written once, at the end.
    """
    run = Run(tables.spark, output, run_id, job="backfill-repeat")

    def run_pass(
        pass_no: int, documents: DataFrame, buckets: Buckets | None
    ) -> DataFrame:
        def resolve_labels() -> DataFrame:
            # After the first pass, only documents routed to the model can get a different result.
            candidates = (
                documents if pass_no == 1 else filter_routed_to_model(documents)
            )
            results = decide_labels_with_model(
                model_factory(pass_no), candidates, run.folder(f"replies-{pass_no}")
            )
            return results.where(is_set("new_label_id")).select(
                *DECISION_COLUMNS, "has_id", "row_no"
            )

        return run.stage(f"resolved-{pass_no}", resolve_labels, buckets)

    def write_outputs(path: str) -> None:
        routes = run.stage(
            "numbered-routes",
            lambda: _with_row_ids(
                _compute_routes(
                    filter_unlabeled(tables.questions), tables.label_history
                )
            ),
            Buckets("doc_id", estimate_num_partitions(tables.questions)),
        )
        unresolved, resolved_by_pass = routes, []
        for pass_no in count(1):
            resolved = run_pass(pass_no, unresolved, Buckets.of(routes))
            if resolved.isEmpty():
                break
            resolved_by_pass.append(resolved)
            unresolved = _exclude_resolved(
                routes, reduce(DataFrame.unionByName, resolved_by_pass)
            )
        # The final pass produced no labels for the remaining documents.
        unresolved_decisions = decide_labels(
            unresolved.withColumn("predicted_label_id", F.lit(0))
        ).select(*resolved.columns)
        all_decisions = reduce(
            DataFrame.unionByName, resolved_by_pass, unresolved_decisions
        )
        decisions = all_decisions.withColumn(
            "doc_id", F.when(F.col("has_id"), F.col("doc_id"))
        )
        decisions = write_table(
            decisions.select(*DECISION_COLUMNS), f"{path}/decisions"
        )
        write_like(
            fill_labels(tables.questions, decisions), tables.questions, f"{path}/index"
        )
        write_table(
            _count_decisions_by_pass(
                [*resolved_by_pass, decisions.where(is_unset("new_label_id"))]
            ),
            f"{path}/counts",
        )

    return BackfillResult(tables.spark, run.finish(write_outputs))


def _with_row_ids(documents: DataFrame) -> DataFrame:
    """Add a unique join key: `row_no` distinguishes duplicate IDs, and null IDs get a surrogate key."""
    surrogate_key = F.sha2(F.to_json(F.struct(*documents.columns)), 256)
    return documents.withColumns(
        {
            "doc_id": F.coalesce("doc_id", surrogate_key),
            "has_id": F.col("doc_id").isNotNull(),
            "row_no": F.monotonically_increasing_id(),
        }
    )


def _exclude_resolved(documents: DataFrame, resolved: DataFrame) -> DataFrame:
    """Remove resolved documents with an anti join on `doc_id` and `row_no`."""
    resolved_keys = resolved.select(
        F.col("doc_id").alias("done_id"), F.col("row_no").alias("done_no")
    )
    # Use between() because an equality would add a second join key and make Spark shuffle the bucketed data.
    is_same_row = F.col("row_no").between(F.col("done_no"), F.col("done_no"))
    return documents.join(
        resolved_keys, (F.col("doc_id") == F.col("done_id")) & is_same_row, "left_anti"
    )


def _count_decisions_by_pass(decisions_by_pass: list[DataFrame]) -> DataFrame:
    """Compute per-pass counts. Decisions finalized in a pass also count toward all earlier passes."""
    counts = (
        count_decisions(df).withColumn("last_no", F.lit(pass_no))
        for pass_no, df in enumerate(decisions_by_pass, 1)
    )
    return (
        reduce(DataFrame.unionByName, counts)
        .withColumn("run_no", F.explode(F.sequence(F.lit(1), "last_no")))
        .groupBy("run_no")
        .agg(
            F.sum("processed_count").alias("processed_count"),
            F.sum("updated_count").alias("updated_count"),
            F.min_by("resolved_count", "last_no").alias("resolved_count"),
        )
        .orderBy("run_no")
    )


def backfill_live(
    index: LiveIndex,
    history: DataFrame,
    model: LabelModel,
    output: str,
    scope: Scope = Scope(),
    run_id: str | None = None,
) -> DataFrame:
    """Backfill an index in place, publish `counts` and `decisions`, and return `decisions`.

    A document is marked `updated` only if the index accepted the write; `error` explains any failure.
    Malformed documents are skipped and published to `quarantine` with their raw text.
    """
    run = Run(
        history.sparkSession,
        output,
        run_id,
        job="backfill-live",
        scope=scope.conditions(),
    )

    def write_outputs(path: str) -> None:
        hits = run.stage("scan", lambda: index.scan_unlabeled(scope.conditions()))
        write_table(filter_invalid_hits(hits), f"{path}/quarantine")
        routes = checkpoint_routes(run, filter_valid_hits(hits), history)
        decisions = run.stage(
            "decisions",
            lambda: decide_labels_with_model(
                model, routes, run.folder("replies")
            ).select(*DECISION_COLUMNS),
        )
        updates = decisions.where("updated").select("doc_id", "new_label_id")
        outcomes = run.stage("updates", lambda: index.update_labels(updates))
        report = decisions.join(outcomes, "doc_id", "left").withColumn(
            "updated", F.col("updated") & F.col("error").isNull()
        )
        write_table(
            count_decisions(write_table(report, f"{path}/decisions")), f"{path}/counts"
        )

    return BackfillResult(run.spark, run.finish(write_outputs)).decisions


def predict_index(
    tables: Tables, model: LabelModel, output: str, run_id: str | None = None
) -> DataFrame:
    """Publish and return the model's `predictions` for every document with a subject and question text."""
    run = Run(tables.spark, output, run_id, job="predict")

    def write_outputs(path: str) -> None:
        eligible = tables.questions.where(
            is_set("subject_id") & F.col("question_text").isNotNull()
        )
        predictions = model.predict(
            eligible.select("doc_id", *MODEL_INPUTS), run.folder("replies")
        )
        write_table(predictions.drop(*MODEL_INPUTS), f"{path}/predictions")

    return tables.spark.read.parquet(f"{run.finish(write_outputs)}/predictions")


def update_labels(index: DataFrame, updates: DataFrame, output: str) -> DataFrame:
    """Overwrite labels from a table with one `new_label_id` per `doc_id`.

    Publishes the new `index`, `outcomes` and `failures` (updates with no matching document), and returns
    `outcomes`. A bucketed index is never shuffled. An unbucketed index must be shuffled for a large
    update, so it is then written bucketed to avoid the shuffle on later runs.
    """
    current_labels = index.select("doc_id", F.struct("label_id").alias("document"))
    outcomes = (
        repartition_like(updates, index)
        .join(current_labels, "doc_id", "left")
        .select(
            "doc_id",
            F.col("document.label_id").alias("old_label_id"),
            "new_label_id",
            F.col("document").isNotNull().alias("applied"),
        )
    )
    with VersionedFolder(index.sparkSession, output).publish() as path:
        outcomes = write_table(outcomes, f"{path}/outcomes")
        updated_index = set_labels(index, outcomes)
        if Buckets.of(index) or is_small(outcomes):
            write_like(updated_index, index, f"{path}/index")
        else:
            buckets = Buckets.for_session(index.sparkSession, "doc_id")
            buckets.write(buckets.deal(updated_index), f"{path}/index")
        failures = outcomes.where(~F.col("applied")).select("doc_id", "new_label_id")
        write_table(failures, f"{path}/failures")
    return outcomes
