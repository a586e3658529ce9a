"""Transformations on the review history, which records manually assigned question labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.ids import is_set
from shelfwright.functions.times import minute_start
from shelfwright.operators.joins import lookup_join
from shelfwright.operators.sequences import consecutive_pairs
from shelfwright.schemas import QUESTION_KEY


def filter_valid_reviews(history: DataFrame) -> DataFrame:
    """Return the reviews that have a complete question key and a label."""
    has_book, has_test, has_question_no = (
        F.col(column).isNotNull() for column in QUESTION_KEY
    )
    return history.where(has_book & has_test & has_question_no & is_set("label_id"))


def get_history_labels(history: DataFrame) -> DataFrame:
    """Return each question's `history_label`, using the smallest label ID for determinism."""
    reviews = filter_valid_reviews(history).where(is_set("book_id"))
    return reviews.groupBy(*QUESTION_KEY).agg(F.min("label_id").alias("history_label"))


def with_history_label(
    documents: DataFrame, history: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Add each document's `history_label`, or null if there is no match."""
    return lookup_join(
        documents, get_history_labels(history), QUESTION_KEY, spread_by=id_col
    )


def summarize_labels_per_question(history: DataFrame) -> DataFrame:
    """Return each reviewed question's smallest and latest label, with label and review counts.

    Reviews with a null timestamp sort as oldest, and ties are broken by the smaller label ID.
    """
    recency = F.struct("recorded_at", F.bitwise_not("label_id"))
    return (
        filter_valid_reviews(history)
        .distinct()
        .groupBy(*QUESTION_KEY)
        .agg(
            F.min("label_id").alias("label_id"),
            F.max_by("label_id", recency).alias("latest_label_id"),
            F.count_distinct("label_id").alias("label_count"),
            F.count("*").alias("review_count"),
        )
    )


def count_label_corrections(history: DataFrame) -> DataFrame:
    """Count corrections from one label to another to identify commonly confused learning outcomes."""
    timestamped_reviews = filter_valid_reviews(history).where(
        F.col("recorded_at").isNotNull()
    )
    review = F.struct("recorded_at", "label_id")
    from_label = F.col("earlier.label_id")
    to_label = F.col("later.label_id")
    return (
        consecutive_pairs(
            timestamped_reviews,
            QUESTION_KEY,
            review,
            minute_start(F.col("recorded_at")),
        )
        .where(from_label != to_label)
        .groupBy(from_label.alias("from_label_id"), to_label.alias("to_label_id"))
        .agg(
            F.count("*").alias("corrections"),
            F.count_distinct(*QUESTION_KEY).alias("question_count"),
            F.max("later.recorded_at").alias("last_corrected_at"),
        )
    )


def find_label_disagreements(questions: DataFrame, history: DataFrame) -> DataFrame:
    """Find labeled documents whose question was reviewed but never assigned that label."""
    history_labels = (
        filter_valid_reviews(history)
        .groupBy(*QUESTION_KEY)
        .agg(F.sort_array(F.collect_set("label_id")).alias("history_labels"))
    )
    labeled = questions.where(is_set("label_id") & is_set("book_id"))
    return (
        lookup_join(labeled, history_labels, QUESTION_KEY, "inner", spread_by="doc_id")
        .where(~F.array_contains("history_labels", F.col("label_id")))
        .select("doc_id", "book_id", "label_id", "history_labels")
    )


def count_history_matches_by_book(
    history: DataFrame, questions: DataFrame
) -> DataFrame:
    """Count each book's reviewed questions found in the index, and unmatched ones by missing key level.

    A high `number_missing` suggests that the history and the index number questions differently. The
    tables are unioned and aggregated by question, then test, then book, which avoids a join.
    """
    reviewed_keys = filter_valid_reviews(history).select(
        *QUESTION_KEY, F.lit(False).alias("is_document")
    )
    all_keys = reviewed_keys.union(questions.select(*QUESTION_KEY, F.lit(True))).where(
        is_set("book_id")
    )
    any_indexed = F.bool_or("indexed")
    per_question = all_keys.groupBy(*QUESTION_KEY).agg(
        F.bool_or(~F.col("is_document")).alias("reviewed"),
        F.bool_or("is_document").alias("indexed"),
    )
    per_test = per_question.groupBy("book_id", "test_id").agg(
        F.count_if("reviewed").alias("reviewed"),
        F.count_if(F.col("reviewed") & F.col("indexed")).alias("matched"),
        any_indexed.alias("indexed"),
    )
    count_in_indexed_tests = F.sum(
        F.when(F.col("indexed"), F.col("reviewed")).otherwise(0)
    )
    count_in_missing_tests = F.sum("reviewed") - count_in_indexed_tests
    per_book = per_test.groupBy("book_id").agg(
        F.sum("reviewed").alias("reviewed"),
        F.sum("matched").alias("matched"),
        (count_in_indexed_tests - F.sum("matched")).alias("number_missing"),
        F.when(any_indexed, count_in_missing_tests).otherwise(0).alias("test_missing"),
        F.when(any_indexed, 0).otherwise(count_in_missing_tests).alias("book_missing"),
    )
    return per_book.where(F.col("reviewed") > 0)
