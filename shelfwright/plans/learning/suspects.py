"""Detection of likely label errors from question text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.operators.joins import flag_matches
from shelfwright.operators.naive_bayes import TextClassifier
from shelfwright.operators.ranking import rank_by_count
from shelfwright.plans.labels.history import filter_valid_reviews
from shelfwright.plans.learning.models import to_training_examples, get_labeled_examples
from shelfwright.schemas import QUESTION_KEY
from shelfwright.sinks.scratch import materialize

NUM_FOLDS = 3
# Suspicion scores are quantized into this many buckets, which also bounds the ranking table's size.
SUSPICION_STEPS = 100_000


def find_suspect_labels(
    questions: DataFrame, history: DataFrame, model_dir: str, min_suspicion: float = 0.9
) -> DataFrame:
    """Return a ranked queue of labeled documents for which another label is far more probable.

    `suspicion` is the probability of `suggested_label_id` minus that of the indexed label. The
    latter is 0 if no other text in the same subject has that label.
    `history_verdict` says whether reviews assigned the `suggested` label, the `indexed` label,
    `both` or `neither`. `queue_rank` puts suggestions confirmed by reviews first and those
    contradicted by reviews last, ordering each group by descending suspicion.
    """
    predictions = _predict_out_of_fold(get_labeled_examples(questions), model_dir)
    suspicion = F.col("confidence") - F.col("claim_probability")
    suspects = materialize(
        predictions.where(suspicion >= min_suspicion).select(
            "doc_id",
            *QUESTION_KEY,
            "subject_id",
            "label_id",
            F.col("prediction").alias("suggested_label_id"),
            suspicion.alias("suspicion"),
        ),
        "suspects",
    )
    reviewed_labels = (
        filter_valid_reviews(history).select(*QUESTION_KEY, "label_id").distinct()
    )
    for flag_column, label_column in (
        ("backs_indexed", "label_id"),
        ("backs_suggested", "suggested_label_id"),
    ):
        review_lookup = reviewed_labels.withColumnRenamed("label_id", label_column)
        suspects = flag_matches(
            suspects,
            review_lookup,
            [*QUESTION_KEY, label_column],
            flag_column,
            spread_by="doc_id",
        )
    supports_indexed = F.col("backs_indexed")
    supports_suggested = F.col("backs_suggested")
    verdict = (
        F.when(supports_indexed & supports_suggested, "both")
        .when(supports_suggested, "suggested")
        .when(supports_indexed, "indexed")
        .otherwise("neither")
    )
    priority = (
        supports_suggested.cast("int") - supports_indexed.cast("int")
    ) * 2 + F.col("suspicion")
    prioritized_suspects = suspects.withColumns(
        {"history_verdict": verdict, "priority": F.floor(priority * SUSPICION_STEPS)}
    )
    return rank_by_count(prioritized_suspects, "priority", "queue_rank").select(
        "doc_id",
        "book_id",
        "subject_id",
        "label_id",
        "suggested_label_id",
        "suspicion",
        "history_verdict",
        "queue_rank",
    )


def _predict_out_of_fold(examples: DataFrame, model_dir: str) -> DataFrame:
    """Score each example with a model trained on neither that example nor a duplicate of its text.

    Folds are assigned by text hash. Each fold has its own classifier context, trained on the other folds.
    """

    def build_context(fold: Column) -> Column:
        return F.struct("subject_id", fold.alias("fold"))

    holdout_fold = F.pmod(F.xxhash64("question_text"), F.lit(NUM_FOLDS)).cast("int")
    training_set = examples.withColumn(
        "taught", F.explode(F.array_remove(F.lit(list(range(NUM_FOLDS))), holdout_fold))
    )
    model = TextClassifier.train(
        to_training_examples(training_set, build_context(F.col("taught")), "label_id"),
        model_dir,
    )
    return model.assess(
        examples,
        "doc_id",
        build_context(holdout_fold),
        "question_text",
        F.col("label_id"),
    )
