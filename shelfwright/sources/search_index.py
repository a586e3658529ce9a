"""A live search index, scanned and updated in parallel from the executors."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.functions.payloads import DOCUMENT_KEYS, with_document_fields
from shelfwright.schemas import DOCUMENT_COLUMNS
from shelfwright.services.search import SearchClient, SearchError
from shelfwright.sinks.scratch import materialize
from shelfwright.sinks.versions import publish_table
from shelfwright.sources.base import Source

_BOOK_KEY = DOCUMENT_KEYS["book_id"]
_LABEL_KEY = DOCUMENT_KEYS["label_id"]


@dataclass(frozen=True)
class SearchIndex(Source):
    """Exposes a search index as the `questions` table.

    Scans run as `slices` tasks, ideally one per shard, and updates as `writers` tasks. Only the
    fields mapped to `columns` are fetched. Malformed documents are published with their raw JSON
    to the `quarantine` folder; if none is configured, they cause the read to fail.
    """

    spark: SparkSession
    client: SearchClient
    slices: int = 16
    writers: int = 16
    columns: Sequence[str] = tuple(DOCUMENT_KEYS)
    quarantine: str | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read all valid documents. The scan is materialized so the index is scrolled only once."""
        if table != "questions":
            raise ValueError(f"a search index holds questions, not {table}")
        documents = materialize(self._scan({"match_all": {}}), "index-scan")
        malformed = documents.where(F.col("status") != "ok").select(
            "doc_id", "status", "source_json"
        )
        if self.quarantine:
            publish_table(malformed, self.quarantine, "quarantine")
        elif example := malformed.first():
            raise SearchError(
                f"document {example.doc_id} cannot be read; name a quarantine folder to go on"
            )
        return documents.where(F.col("status") == "ok").select(*DOCUMENT_COLUMNS)

    def read_inventory(self, spark: SparkSession) -> DataFrame:
        """Count documents per book server-side, paginating through book ID ranges in parallel."""
        ranges = self.client.value_ranges(_BOOK_KEY, self.slices)
        ranges_df = spark.createDataFrame(ranges, "gte bigint, lt bigint").repartition(
            len(ranges)
        )
        count = partial(self.client.count_values, key=_BOOK_KEY)
        doc_counts = ranges_df.mapInArrow(count, "value bigint, documents bigint")
        return materialize(doc_counts.toDF("book_id", "doc_count"), "index-inventory")

    def scan_unlabeled(self, filters: dict[str, int]) -> DataFrame:
        """Scan unlabeled documents, pushing the given equality filters down to the index."""
        term_filters = [
            {"term": {DOCUMENT_KEYS[column]: value}}
            for column, value in filters.items()
        ]
        has_label = [{"range": {_LABEL_KEY: {op: 0}}} for op in ("lt", "gt")]
        return self._scan({"bool": {"filter": term_filters, "must_not": has_label}})

    def update_labels(self, updates: DataFrame) -> DataFrame:
        """Lazily write each `new_label_id`, returning `doc_id` and `error` (null on success).

        Updates are idempotent and never insert, so tasks are safe to retry.
        """
        changes = updates.select("doc_id", "new_label_id").repartition(
            self.writers, "doc_id"
        )
        update = partial(self.client.update_field, key=_LABEL_KEY)
        return changes.mapInArrow(update, "doc_id string, error string")

    def _scan(self, query: dict) -> DataFrame:
        """Return matching documents with their `status`, keeping `source_json` only for malformed ones."""
        search = {
            "query": query,
            "_source": [DOCUMENT_KEYS[column] for column in self.columns],
        }
        scan = partial(self.client.scan_slices, search=search, slices=self.slices)
        slices = self.spark.range(self.slices, numPartitions=self.slices)
        parsed = with_document_fields(
            slices.mapInArrow(scan, "doc_id string, source_json string")
        )
        return parsed.withColumn(
            "source_json", F.when(F.col("status") != "ok", F.col("source_json"))
        )
