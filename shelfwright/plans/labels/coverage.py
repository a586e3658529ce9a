"""Where labels are missing, and what could supply or check them short of calling the model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.ids import is_set
from shelfwright.functions.text import has_text, model_input_digest
from shelfwright.operators.joins import lookup_join
from shelfwright.operators.keys import deduplicate_by_key
from shelfwright.operators.ranking import top_n_per_group
from shelfwright.plans.labels.history import with_history_label
from shelfwright.plans.labels.routing import filter_unlabeled
from shelfwright.sinks.scratch import materialize

_COUNTS = ("doc_count", "labeled_count", "fillable_count")


def count_label_coverage(
    questions: DataFrame, history: DataFrame, key: str
) -> DataFrame:
    """Per value of `key`: all documents, the labeled ones, and those that history could label."""
    fillable = with_history_label(filter_unlabeled(questions), history)
    documents = fillable.unionByName(
        questions.where(is_set("label_id")), allowMissingColumns=True
    )
    return documents.groupBy(key).agg(
        F.count("*").alias("doc_count"),
        F.count_if(is_set("label_id")).alias("labeled_count"),
        F.count("history_label").alias("fillable_count"),
    )


def build_coverage_rollup(
    questions: DataFrame, subjects: DataFrame, history: DataFrame
) -> DataFrame:
    """Label counts per subject, per school level and in total. An empty index still has a total."""
    levels = deduplicate_by_key(subjects, "subject_id")
    per_subject = count_label_coverage(questions, history, "subject_id").join(
        levels, "subject_id", "left"
    )
    sums = [F.zeroifnull(F.sum(count)).alias(count) for count in _COUNTS]
    scope = F.when(F.grouping("subject_id") == 0, "subject").otherwise("level")
    grouped = per_subject.groupingSets(
        [["level_id", "subject_id"], ["level_id"]], "level_id", "subject_id"
    ).agg(scope.alias("scope"), *sums)
    total = per_subject.agg(F.lit("total").alias("scope"), *sums)
    share = F.try_divide("labeled_count", "doc_count").alias("labeled_share")
    return grouped.unionByName(total, allowMissingColumns=True).select(
        "scope", "level_id", "subject_id", *_COUNTS, share
    )


def rank_books_by_missing_labels(
    questions: DataFrame, history: DataFrame, books: DataFrame, count: int = 10
) -> DataFrame:
    """Each publisher's books with the most documents that neither have nor can inherit a label."""
    open_count = F.col("doc_count") - F.col("labeled_count") - F.col("fillable_count")
    candidates = (
        count_label_coverage(questions, history, "book_id")
        .withColumn("open_count", open_count)
        .where(F.col("open_count") > 0)
        .join(
            books.where(~F.col("is_deleted") & F.col("publisher_id").isNotNull()),
            "book_id",
        )
    )
    order = [F.desc("open_count"), "book_id"]
    leaders = top_n_per_group(
        candidates, "publisher_id", order, count, spread_by="book_id"
    )
    return leaders.select(
        "publisher_id", "position", "book_id", "open_count", "doc_count"
    )


def propose_labels_from_duplicates(questions: DataFrame) -> DataFrame:
    """For unlabeled reprints, the label that over half of their labeled copies carry.

    Copies have the same subject and exactly the same text. They are counted and never paired, so a
    text that is reprinted a million times costs one row per label.
    """
    texts = questions.where(is_set("subject_id") & has_text("question_text")).select(
        "doc_id", "label_id", model_input_digest().alias("text_key")
    )
    majorities = _majority_vote(texts.where(is_set("label_id")), "text_key", "label_id")
    return lookup_join(
        filter_unlabeled(texts), majorities, "text_key", "inner", spread_by="doc_id"
    ).select(
        "doc_id",
        F.col("winner").alias("proposed_label_id"),
        "votes",
        F.col("total").alias("copies"),
    )


def find_label_subject_mismatches(questions: DataFrame) -> DataFrame:
    """Documents whose label belongs to another subject: the one that has over half of its uses."""
    labeled = questions.where(is_set("label_id") & is_set("subject_id"))
    homes = _majority_vote(labeled, "label_id", "subject_id").select(
        "label_id",
        F.col("winner").alias("home_subject_id"),
        (F.col("votes") / F.col("total")).alias("home_share"),
    )
    return (
        lookup_join(labeled, homes, "label_id", "inner", spread_by="doc_id")
        .where(F.col("subject_id") != F.col("home_subject_id"))
        .select("doc_id", "label_id", "subject_id", "home_subject_id", "home_share")
    )


def _majority_vote(rows: DataFrame, key: str, choice: str) -> DataFrame:
    """For each key that has one, the `winner` chosen by over half of its rows: `votes` of `total`."""
    return (
        rows.groupBy(key, choice)
        .count()
        .groupBy(key)
        .agg(
            F.max_by(choice, "count").alias("winner"),
            F.max("count").alias("votes"),
            F.sum("count").alias("total"),
        )
        .where(F.col("votes") * 2 > F.col("total"))
    )


def sample_for_review(questions: DataFrame, size: int = 5) -> DataFrame:
    """A sample of each label's questions, in the order of a digest of their ID.

    Every run picks the same documents, and a new document displaces at most one of them.
    """
    candidates = questions.where(is_set("label_id") & has_text("question_text"))
    drawn = top_n_per_group(
        candidates.select("label_id", "doc_id"),
        "label_id",
        [F.sha2("doc_id", 256)],
        size,
        spread_by="doc_id",
    )
    # Only IDs are sorted. Saved, the sample has a known size, and fetching its texts needs no shuffle.
    return candidates.join(materialize(drawn, "sample"), ["label_id", "doc_id"]).select(
        "label_id", "position", "doc_id", "book_id", "question_text"
    )
