"""Classifiers that predict labels and subjects from question text."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.functions.ids import is_set, is_unset
from shelfwright.functions.text import has_text
from shelfwright.operators.naive_bayes import TextClassifier

# Hold out every Nth `test_id`. A test's questions stay in the same split, to simulate a new book.
HOLDOUT_STEP = 5


def get_labeled_examples(questions: DataFrame) -> DataFrame:
    """Return the documents that have the label, subject and text required for training."""
    return questions.where(
        is_set("label_id") & is_set("subject_id") & F.col("question_text").isNotNull()
    )


def split_by_test(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split examples into training and holdout sets by `test_id`."""
    is_holdout = (F.col("test_id") % HOLDOUT_STEP).eqNullSafe(0)
    return examples.where(~is_holdout), examples.where(is_holdout)


def to_training_examples(
    documents: DataFrame, context: Column, target_column: str
) -> DataFrame:
    """Convert documents to the classifier's training schema: `context`, `text` and `target`."""
    return documents.select(
        context.alias("context"),
        F.col("question_text").alias("text"),
        F.col(target_column).alias("target"),
    )


@dataclass(frozen=True)
class LearnedModel:
    """A drop-in replacement for the remote label model, with the same inputs: subject and text."""

    classifier: TextClassifier

    @classmethod
    def train(cls, examples: DataFrame, model_dir: str) -> "LearnedModel":
        """Train a per-subject label classifier, save it to `model_dir`, and return the saved model."""
        return cls(
            TextClassifier.train(
                to_training_examples(examples, F.col("subject_id"), "label_id"),
                model_dir,
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LearnedModel":
        """Load a saved model from `model_dir`."""
        return cls(TextClassifier.load(spark, model_dir))

    def predict(
        self, documents: DataFrame, checkpoint_dir: str = "", row_id: str = "doc_id"
    ) -> DataFrame:
        """Add `predicted_label_id` and `confidence` (null and 0 for missing text or an unknown subject)."""
        predictions = self.classifier.predict(
            documents, row_id, F.col("subject_id"), "question_text"
        )
        return predictions.select(
            *documents.columns,
            F.col("prediction").alias("predicted_label_id"),
            F.zeroifnull("confidence").alias("confidence"),
        )


def compute_accuracy_by_subject(
    predictions: DataFrame, training_set: DataFrame
) -> DataFrame:
    """Compute the prediction accuracy and the majority-class baseline for each subject."""
    majority_labels = (
        training_set.groupBy("subject_id", "label_id")
        .count()
        .groupBy("subject_id")
        .agg(
            F.min_by("label_id", F.struct(-F.col("count"), "label_id")).alias(
                "usual_label_id"
            )
        )
    )

    def accuracy_agg(prediction_column: str) -> Column:
        return F.avg(
            F.col("label_id").eqNullSafe(F.col(prediction_column)).cast("double")
        )

    return (
        predictions.groupBy("subject_id", "label_id")
        .agg(
            F.count("*").alias("documents"),
            accuracy_agg("predicted_label_id").alias("right"),
        )
        .join(majority_labels, "subject_id", "left")
        .groupBy("subject_id")
        .agg(
            F.sum("documents").alias("held_out"),
            _weighted_mean(F.col("right")).alias("accuracy"),
            _weighted_mean(F.col("label_id").eqNullSafe(F.col("usual_label_id"))).alias(
                "baseline"
            ),
        )
    )


def _weighted_mean(value: Column) -> Column:
    return F.sum(value.cast("double") * F.col("documents")) / F.sum("documents")


def infer_subjects(questions: DataFrame, model_dir: str) -> DataFrame:
    """Train a text-only classifier and return `predicted_subject_id` for documents with no subject."""
    questions_with_text = questions.where(has_text("question_text"))
    global_context = F.lit(0)
    examples = to_training_examples(
        questions_with_text.where(is_set("subject_id")), global_context, "subject_id"
    )
    return (
        TextClassifier.train(examples, model_dir)
        .predict(
            questions_with_text.where(is_unset("subject_id")),
            "doc_id",
            global_context,
            "question_text",
        )
        .select("doc_id", "book_id", F.col("prediction").alias("predicted_subject_id"))
    )
