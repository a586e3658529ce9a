"""Book-level reconciliation of the catalog and the index.

The index is always aggregated to one row per book first. This prunes unused columns and keeps a book
with a large share of the documents from skewing the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.ids import is_set
from shelfwright.operators.ranking import rank_by_count
from shelfwright.plans.books.demand import demand_by_book
from shelfwright.plans.catalog.eligibility import distinct_book_ids, live_tests
from shelfwright.plans.index.documents import (
    VERSION_ORDER,
    get_latest_versions,
    parse_hits,
    filter_valid_hits,
)
from shelfwright.sinks.scratch import materialize


def filter_unindexed(books: DataFrame, indexed: DataFrame) -> DataFrame:
    """Return rows whose book is not in `indexed`, which may be the index or its per-book inventory."""
    return books.join(distinct_book_ids(indexed), "book_id", "left_anti").select(
        *books.columns
    )


def count_documents_per_book(questions: DataFrame) -> DataFrame:
    """Return the `doc_count` and `labeled_count` of each indexed book."""
    return questions.groupBy("book_id").agg(
        F.count("*").alias("doc_count"),
        F.count_if(is_set("label_id")).alias("labeled_count"),
    )


def build_work_list(
    gaps: DataFrame, book_records: DataFrame, tests: DataFrame
) -> DataFrame:
    """Return each missing book's asset path, if known, and its expected question count."""
    expected_counts = (
        live_tests(tests)
        .groupBy("book_id")
        .agg(
            F.count("*").alias("live_tests"),
            F.try_sum("question_count").alias("expected_questions"),
        )
    )
    return (
        gaps.select("book_id", "publisher_id")
        .join(book_records.select("book_id", "path"), "book_id", "left")
        .join(expected_counts, "book_id")
    )


def coverage_by_publisher(eligible: DataFrame, questions: DataFrame) -> DataFrame:
    """Compute index coverage and unlabeled document counts for each publisher's eligible books."""
    indexed_count = F.count("doc_count")
    return (
        eligible.join(count_documents_per_book(questions), "book_id", "left")
        .groupBy("publisher_id", "publisher_name")
        .agg(
            F.count("*").alias("eligible_books"),
            (F.count("*") - indexed_count).alias("missing_books"),
            (indexed_count / F.count("*")).alias("coverage"),
            F.zeroifnull(F.sum("doc_count")).alias("doc_count"),
            F.zeroifnull(F.sum(F.col("doc_count") - F.col("labeled_count"))).alias(
                "unlabeled_count"
            ),
        )
    )


def find_orphan_books(
    questions: DataFrame, books: DataFrame, retired: DataFrame
) -> DataFrame:
    """Return indexed books that are missing from the catalog, deleted or retired."""
    catalog = books.select("book_id", "is_deleted").fillna({"is_deleted": False})
    reason = (
        F.when(F.col("is_deleted").isNull(), "unknown")
        .when(F.col("is_deleted"), "deleted")
        .when(F.col("is_retired"), "retired")
    )
    return (
        count_documents_per_book(questions.where(is_set("book_id")))
        .join(catalog, "book_id", "left")
        .join(
            distinct_book_ids(retired).withColumn("is_retired", F.lit(True)),
            "book_id",
            "left",
        )
        .select("book_id", reason.alias("reason"), "doc_count", "labeled_count")
        .where(F.col("reason").isNotNull())
    )


def compute_gap_changes(
    eligible: DataFrame, questions: DataFrame, hits: DataFrame
) -> DataFrame:
    """Return the gaps that merging the hits would close, open or leave unchanged.

    Avoids building the merged index by adjusting each book's count for its incoming and
    replaced documents.
    """
    versions = filter_valid_hits(parse_hits(hits)).select(
        "doc_id", "book_id", *VERSION_ORDER
    )
    updates = materialize(
        get_latest_versions(versions).select("doc_id", "book_id"), "written-documents"
    )
    replaced_flags = updates.select("doc_id", F.lit(True).alias("replaced"))
    presence_flags = (
        questions.join(replaced_flags, "doc_id", "left")
        .select(
            "book_id",
            F.lit(True).alias("before"),
            F.col("replaced").isNull().alias("after"),
        )
        .union(updates.select("book_id", F.lit(False), F.lit(True)))
    )
    counts = presence_flags.groupBy("book_id").agg(
        F.count_if("before").alias("docs_before"),
        F.count_if("after").alias("docs_after"),
    )
    was_missing = F.col("docs_before") == 0
    is_missing = F.col("docs_after") == 0
    change = (
        F.when(~is_missing, "closed")
        .when(~was_missing, "opened")
        .otherwise("still_missing")
    )
    return (
        eligible.join(counts, "book_id", "left")
        .fillna(0, ["docs_before", "docs_after"])
        .where(was_missing | is_missing)
        .select("book_id", change.alias("change"), "docs_before", "docs_after")
    )


def rank_gaps_by_demand(gaps: DataFrame, api_requests: DataFrame) -> DataFrame:
    """Rank the missing books that users have requested by request count."""
    requested_gaps = demand_by_book(api_requests).join(gaps, "book_id", "left_semi")
    last_requested_at = F.col("last_seen_at").alias("last_requested_at")
    demand = materialize(
        requested_gaps.select("book_id", "request_count", last_requested_at), "demand"
    )
    return rank_by_count(demand, "request_count", "demand_rank")
