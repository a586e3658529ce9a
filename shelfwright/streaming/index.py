"""Streaming jobs for the question index."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.functions.ids import has_question_key, is_set
from shelfwright.operators.joins import lookup_join
from shelfwright.plans.catalog.eligibility import EXCLUDED_PUBLISHERS
from shelfwright.plans.gaps.jobs import find_gap_books
from shelfwright.plans.index.documents import (
    parse_hits,
    filter_valid_hits,
    filter_invalid_hits,
)
from shelfwright.plans.index.stored import StoredIndex
from shelfwright.plans.labels.history import get_history_labels
from shelfwright.plans.labels.models import LabelModel, decide_labels_with_model
from shelfwright.plans.labels.routing import route_documents, filter_unlabeled
from shelfwright.schemas import QUESTION_KEY
from shelfwright.sinks.log_table import AppendTable, AggregateTable, UpsertTable
from shelfwright.sources import Tables
from shelfwright.streaming.base import StreamJob, cached, cached_new_events
from shelfwright.streaming.sightings import track_seen_keys, with_seen_keys


def _open_quarantine_table(spark: SparkSession, folder: str) -> UpsertTable:
    schema = "hit_id bigint, doc_id string, indexed_at timestamp_ntz, status string, source_json string"
    return UpsertTable(spark, f"{folder}/quarantine", schema, ["hit_id"])


class IndexUpsert(StreamJob):
    """Upserts raw documents into a stored index.

    The table itself keeps the latest version, so duplicates and late arrivals need no streaming state.
    """

    inputs = ("index_hits",)

    def __init__(self, tables: Tables, folder: str):
        super().__init__(tables.spark, folder)
        self.index = StoredIndex(self.spark, f"{folder}/index").seed(tables.questions)
        self.quarantine = _open_quarantine_table(self.spark, folder)

    def result(self) -> DataFrame:
        """Return the current index."""
        return self.index.read()

    def _transform(self, hits: DataFrame) -> DataFrame:
        return parse_hits(hits)

    def _write(self, batch: DataFrame, tag: str) -> None:
        with cached(batch):
            self.index.put_documents(tag, filter_valid_hits(batch))
            self.quarantine.add(tag, filter_invalid_hits(batch))


class LabelBackfill(StreamJob):
    """Labels each newly indexed, unlabeled question from history, falling back to the model."""

    inputs = ("index_hits",)

    def __init__(self, tables: Tables, folder: str, model: LabelModel):
        super().__init__(tables.spark, folder)
        self._model = model
        self._labels = self._prepared.stage(
            "labels", lambda: get_history_labels(tables.label_history)
        )
        schema = "hit_id bigint, doc_id string, route string, new_label_id bigint"
        self.decisions = AppendTable(self.spark, f"{folder}/decisions", schema)
        self.quarantine = _open_quarantine_table(self.spark, folder)

    def result(self) -> DataFrame:
        """Return the labeling decision for each unlabeled document version."""
        return self.decisions.read()

    def _transform(self, hits: DataFrame) -> DataFrame:
        return with_seen_keys(filter_unlabeled(parse_hits(hits)), "hit_id", hits)

    def _write(self, batch: DataFrame, tag: str) -> None:
        with cached_new_events(batch, "hit_id") as hits:
            self.quarantine.add(tag, filter_invalid_hits(hits))
            routed = route_documents(filter_valid_hits(hits), self._labels, "hit_id")
            decisions = decide_labels_with_model(
                self._model, routed, f"{self.folder}/replies/{tag}", "hit_id"
            )
            self.decisions.add(
                tag, decisions.select("hit_id", "doc_id", "route", "new_label_id")
            )


class HistoryBackfill(StreamJob):
    """Applies incoming reviews to the snapshot's unlabeled documents.

    State holds the minimum label ID per question, so a smaller one that arrives later replaces it.
    """

    inputs = ("label_history",)

    def __init__(self, tables: Tables, folder: str):
        super().__init__(tables.spark, folder)
        self.index = StoredIndex(self.spark, f"{folder}/index").seed(tables.questions)
        self._open = self._prepared.stage("open", self._open_documents)

    def result(self) -> DataFrame:
        """Return the documents that were labeled from a review."""
        labeled = self.index.read().where(is_set("label_id"))
        return labeled.join(self._open, "doc_id", "left_semi").select(
            "doc_id", "label_id"
        )

    def _open_documents(self) -> DataFrame:
        candidates = filter_unlabeled(self.index.read()).where(has_question_key())
        return candidates.select("doc_id", "hit_id", *QUESTION_KEY)

    def _transform(self, reviews: DataFrame) -> DataFrame:
        return get_history_labels(reviews).withColumnRenamed(
            "history_label", "new_label_id"
        )

    def _write(self, batch: DataFrame, tag: str) -> None:
        with cached(batch):
            updates = lookup_join(
                self._open, batch, QUESTION_KEY, "inner", spread_by="doc_id"
            )
            self.index.put_labels(tag, updates)


class GapClosures(StreamJob):
    """Tracks when each book that is missing from the snapshot first appears in the index."""

    inputs = ("index_hits",)

    def __init__(
        self, tables: Tables, folder: str, excluded: Sequence[int] = EXCLUDED_PUBLISHERS
    ):
        super().__init__(tables.spark, folder, excluded=excluded)
        self._gaps = self._prepared.stage(
            "gaps", lambda: find_gap_books(tables, excluded).select("book_id")
        )
        schema = "book_id bigint, first_indexed_at timestamp_ntz, docs_seen bigint"
        aggs = {"first_indexed_at": F.min, "docs_seen": F.sum}
        self._closures = AggregateTable(
            self.spark, f"{folder}/closures", schema, ["book_id"], aggs
        )

    def result(self) -> DataFrame:
        """Return each gap book with its earliest indexing time and running document count."""
        return self._gaps.join(self._closures.read(), "book_id", "left").fillna(
            {"docs_seen": 0}
        )

    def _transform(self, hits: DataFrame) -> DataFrame:
        documents = filter_valid_hits(parse_hits(hits)).select(
            "book_id", "doc_id", "indexed_at", "hit_id"
        )
        gap_documents = lookup_join(
            documents, self._gaps, "book_id", "left_semi", spread_by="hit_id"
        )
        return track_seen_keys(
            gap_documents,
            ["book_id", "doc_id"],
            F.min("indexed_at").alias("indexed_at"),
        )

    def _write(self, batch: DataFrame, tag: str) -> None:
        first_seen = F.min("indexed_at").alias("first_indexed_at")
        new_count = F.count_if("is_new").alias("docs_seen")
        self._closures.add(tag, batch.groupBy("book_id").agg(first_seen, new_count))
