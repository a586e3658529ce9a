"""Parse raw documents, resolve their versions and apply changes to the index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.ids import has_question_key, is_set, is_unset
from shelfwright.functions.payloads import with_document_fields
from shelfwright.operators.sequences import rows_after_last_match, latest_per_key
from shelfwright.schemas import DOCUMENT_COLUMNS, QUESTION_KEY
from shelfwright.sinks.buckets import repartition_like

VERSION_ORDER = ("indexed_at", "hit_id")


def parse_hits(hits: DataFrame) -> DataFrame:
    """Add a `status` and the six typed fields to each raw hit.

    The raw JSON is kept only for hits that fail to parse, which halves the size of valid rows.
    """
    parsed = with_document_fields(hits)
    return parsed.withColumn(
        "source_json", F.when(F.col("status") != "ok", F.col("source_json"))
    )


def filter_valid_hits(parsed: DataFrame) -> DataFrame:
    """Return the hits that parsed into valid documents."""
    return parsed.where(F.col("status") == "ok").drop("status", "source_json")


def filter_invalid_hits(parsed: DataFrame) -> DataFrame:
    """Return the hits to quarantine, with their raw JSON and error status."""
    rejected = parsed.where(F.col("status") != "ok")
    metadata_cols = (
        name for name in ("hit_id", "doc_id", "indexed_at") if name in parsed.columns
    )
    return rejected.select(*metadata_cols, "status", "source_json")


def get_latest_versions(documents: DataFrame) -> DataFrame:
    """Return the latest version of each document by event time, regardless of arrival order."""
    return latest_per_key(documents, ["doc_id"], VERSION_ORDER)


def restore_lost_labels(index: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the latest version of each incoming document, restoring its last label if it was cleared.

    A cleared label is reported as `lost_label_id` with an `outcome`: `missing_key` if either version has
    an incomplete question key, `other_question` if their keys differ, and `restored` otherwise.
    """
    question_key = F.when(has_question_key(), F.struct(*QUESTION_KEY))
    keyed_label = F.struct(question_key.alias("question"), "label_id")
    sort_key = F.struct(*VERSION_ORDER)
    latest_versions = documents.groupBy("doc_id").agg(
        F.max_by(F.struct(*DOCUMENT_COLUMNS[1:]), sort_key).alias("latest"),
        F.max_by(keyed_label, F.when(is_set("label_id"), sort_key)).alias(
            "labeled_hit"
        ),
    )
    snapshot_labels = index.where(is_set("label_id")).select(
        "doc_id", keyed_label.alias("labeled_row")
    )
    last_labeled = F.coalesce("labeled_hit", "labeled_row")
    lost_label = F.when(is_unset("label_id"), last_labeled["label_id"])
    keys_match = question_key == last_labeled["question"]
    outcome = (
        F.when(keys_match, "restored")
        .when(~keys_match, "other_question")
        .otherwise("missing_key")
    )
    return (
        repartition_like(
            latest_versions.select("doc_id", "latest.*", "labeled_hit"), index
        )
        .join(snapshot_labels, "doc_id", "left")
        .select(
            *DOCUMENT_COLUMNS[:-1],
            F.coalesce(F.when(keys_match, lost_label), "label_id").alias("label_id"),
            lost_label.alias("lost_label_id"),
            F.when(lost_label.isNotNull(), outcome).alias("outcome"),
        )
    )


def upsert(index: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert whole documents, one per `doc_id`, and tag each row with its `origin`.

    Only document IDs are joined to the index, which is not shuffled if it is bucketed or `updates` is small.
    """
    updates = repartition_like(updates, index)
    update_ids = updates.select("doc_id")
    unchanged = index.join(update_ids, "doc_id", "left_anti").withColumn(
        "origin", F.lit("kept")
    )
    replaced = index.join(update_ids, "doc_id", "left_semi").select(
        "doc_id", F.lit("replaced").alias("origin")
    )
    upserted = updates.select(*index.columns).join(replaced, "doc_id", "left")
    return unchanged.unionByName(upserted.fillna({"origin": "inserted"}))


def set_labels(index: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply each non-null `new_label_id` to its document, without changing other columns or inserting rows.

    A bucketed index is not shuffled, regardless of the number of updates.
    """
    label_updates = repartition_like(
        updates.select("doc_id", "new_label_id").dropna(), index
    )
    return (
        index.join(label_updates, "doc_id", "left")
        .withColumn("label_id", F.coalesce("new_label_id", "label_id"))
        .select(*DOCUMENT_COLUMNS)
    )


def fill_labels(index: DataFrame, updates: DataFrame) -> DataFrame:
    """Like `set_labels`, but labeled documents keep their label and bypass the join."""
    filled = set_labels(index.where(is_unset("label_id")), updates)
    return filled.unionByName(index.where(is_set("label_id")))


def find_lost_labels(index: DataFrame, hits: DataFrame) -> DataFrame:
    """Return documents whose latest version is unlabeled although an earlier version had a label.

    Each row includes the last known label and the hit that cleared it.
    """
    versions = (
        filter_valid_hits(parse_hits(hits))
        .select("doc_id", *VERSION_ORDER, "label_id")
        .distinct()
    )
    is_labeled = is_set("label_id")
    hit_label = F.max_by(
        "label_id", F.when(is_labeled, F.struct(*VERSION_ORDER))
    ).alias("hit_label")
    clearing_hits = (
        rows_after_last_match(
            versions, ["doc_id"], VERSION_ORDER, is_labeled, hit_label
        )
        .groupBy("doc_id", "hit_label")
        .agg(F.min(F.struct(*VERSION_ORDER)).alias("wipe"))
    )
    return (
        clearing_hits.join(index.where(is_labeled), "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("hit_label", "label_id").alias("lost_label_id"),
            "wipe.hit_id",
            F.col("wipe.indexed_at").alias("lost_at"),
        )
        .where(F.col("lost_label_id").isNotNull())
    )
