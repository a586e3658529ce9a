"""An index on shared storage that supports in-place updates."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.functions.ids import is_unset
from shelfwright.plans.index.documents import VERSION_ORDER, get_latest_versions
from shelfwright.schemas import DOCUMENT_COLUMNS, get_ddl
from shelfwright.sinks.formats import write_table
from shelfwright.sinks.log_table import UpsertTable
from shelfwright.sinks.scratch import materialize
from shelfwright.sinks.versions import VersionedFolder

_COLUMNS = (*DOCUMENT_COLUMNS, "hit_id", "indexed_at")


class StoredIndex:
    """A merge-on-read index: a base snapshot plus later document and label upserts.

    The snapshot is immutable, so write cost scales with the size of the change, not the index. A
    label applies only to the document version it was set on: as in a search index, reindexing
    the document overwrites it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._snapshot = VersionedFolder(spark, f"{folder}/snapshot")
        document_schema = (
            f"{get_ddl('questions')}, hit_id bigint, indexed_at timestamp_ntz"
        )
        self._documents = UpsertTable(
            spark, f"{folder}/documents", document_schema, ["doc_id"], VERSION_ORDER
        )
        label_schema = "doc_id string, set_on bigint, new_label_id bigint"
        self._labels = UpsertTable(spark, f"{folder}/labels", label_schema, ["doc_id"])

    def seed(self, questions: DataFrame) -> "StoredIndex":
        """Initialize the index from a snapshot, unless it is already initialized."""
        if not self._snapshot.versions():
            with self._snapshot.publish("seed") as path:
                write_table(questions, path)
        return self

    def snapshot(self) -> DataFrame:
        """Return the base snapshot, without later upserts."""
        return self.spark.read.schema(get_ddl("questions")).parquet(
            self._snapshot.current()
        )

    def read(self) -> DataFrame:
        """Return the current documents. `hit_id` and `indexed_at` are null for snapshot rows."""
        upserted = self._documents.read()
        unchanged = self.snapshot().join(upserted, "doc_id", "left_anti")
        documents = unchanged.unionByName(upserted, allowMissingColumns=True)
        label_override = F.when(
            F.col("set_on").eqNullSafe(F.col("hit_id")), F.col("new_label_id")
        )
        return (
            documents.join(self._labels.read(), "doc_id", "left")
            .withColumn("label_id", F.coalesce(label_override, "label_id"))
            .select(*_COLUMNS)
        )

    def put_documents(self, tag: str, documents: DataFrame) -> None:
        """Upsert full documents, idempotently per tag. An older version never replaces a newer one."""
        self._documents.add(tag, get_latest_versions(documents.select(*_COLUMNS)))

    def put_labels(self, tag: str, labels: DataFrame) -> None:
        """Upsert `new_label_id` for each document version (`doc_id`, `hit_id`), idempotently per tag."""
        self._labels.add(
            tag,
            labels.select("doc_id", F.col("hit_id").alias("set_on"), "new_label_id"),
        )

    def scan_unlabeled(self, conditions: dict[str, int]) -> DataFrame:
        """Return the unlabeled documents matching the given column values. `status` is always "ok"."""
        documents = self.read().where(is_unset("label_id"))
        for column, value in conditions.items():
            documents = documents.where(F.col(column) == value)
        return documents.withColumns(
            {"status": F.lit("ok"), "source_json": F.lit(None).cast("string")}
        )

    def update_labels(self, updates: DataFrame) -> DataFrame:
        """Apply each `new_label_id` and return an `error` per `doc_id`, which is null on success."""
        versions = self.read().select("doc_id", "hit_id", F.lit(True).alias("found"))
        versioned_updates = materialize(
            updates.join(versions, "doc_id", "left"), "label-updates"
        )
        self.put_labels(uuid.uuid4().hex, versioned_updates.where("found"))
        return versioned_updates.select(
            "doc_id", F.when(F.col("found").isNull(), "document_missing").alias("error")
        )
