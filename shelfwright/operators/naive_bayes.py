"""A naive Bayes text classifier whose training data, model and predictions are all DataFrames.

Each `context`, such as a subject, has its own classes and vocabulary, and all contexts are trained in
one pass. Most words are uninformative, and their accumulated noise makes naive Bayes inaccurate and
overconfident. A word is therefore selected as a feature (stored in `cues`) only for the classes in
which a G-test finds it overrepresented. This keeps the model small, excludes the most frequent words,
and gives probabilities reliable enough for a confidence threshold.

Scoring is sparse: a class with no matching features keeps its prior and needs no row, so the cost
scales with the number of matched features rather than the number of classes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwright.functions.text import distinct_words, text_digest
from shelfwright.operators.joins import lookup_join
from shelfwright.operators.sizing import repartition_if_small
from shelfwright.sinks.formats import write_table
from shelfwright.sinks.scratch import Scratch

# A feature must occur in at least this many documents of its class, and be significant at the 1% level.
MIN_FEATURE_DOC_FREQ = 2
MIN_G_STATISTIC = 6.63
# Pseudo-counts for a word's in-class and out-of-class rates. Feature selection favors words that
# are rare outside the class, so that rate is smoothed more heavily.
IN_CLASS_SMOOTHING = 0.5
OUT_OF_CLASS_SMOOTHING = 2.0
# Logarithms are stored as fixed-point integers, so that their sum does not depend on row order.
LOG_SCALE = 1_000_000
# Sentinel token added to every document, so that one pass counts both words and documents.
ANY_TEXT = ""

CLASS_KEY = ["context", "target"]
# A case is one input to score: a text, its context and its claimed target.
CASE_KEY = [*CLASS_KEY, "digest"]


@dataclass(frozen=True)
class TextClassifier:
    """A trained naive Bayes model.

    classes: The `prior` per `context` and `target`: its log-probability when no features match.
    cues: The positive feature `weight` per `context`, `word` and `target`, added to the prior on a match.
    """

    classes: DataFrame
    cues: DataFrame

    @classmethod
    def train(cls, examples: DataFrame, model_dir: str) -> "TextClassifier":
        """Train on rows of `context`, `text` and `target`, and return the model saved in `model_dir`."""
        with Scratch(examples.sparkSession, "classifier") as scratch:
            doc_freqs = scratch.save(
                _compute_document_frequencies(examples), "word-counts"
            )
            class_sizes = doc_freqs.where(F.col("word") == ANY_TEXT).select(
                *CLASS_KEY,
                F.col("inside").alias("class_texts"),
                F.col("total").alias("texts"),
            )
            features = write_table(
                _compute_feature_weights(
                    doc_freqs.where(F.col("word") != ANY_TEXT), class_sizes
                ),
                f"{model_dir}/cues",
            )
            return cls(
                write_table(
                    _compute_priors(class_sizes, features), f"{model_dir}/classes"
                ),
                features,
            )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "TextClassifier":
        """Load a saved model."""
        return cls(
            spark.read.parquet(f"{model_dir}/classes"),
            spark.read.parquet(f"{model_dir}/cues"),
        )

    def predict(
        self, df: DataFrame, id_col: str, context: Column, text_col: str
    ) -> DataFrame:
        """Add each row's `prediction` and its probability as `confidence`.

        Both are null for a null text and for a context that the model has not seen. Ties go to the
        smallest target.
        """
        return self.assess(df, id_col, context, text_col, F.lit(0)).drop(
            "claim_probability"
        )

    def assess(
        self,
        df: DataFrame,
        id_col: str,
        context: Column,
        text_col: str,
        claimed_target: Column,
    ) -> DataFrame:
        """Like `predict`, but also add `claim_probability`: the probability of `claimed_target`, or 0 if unseen."""
        inputs = df.withColumns(
            {"context": context, "target": claimed_target, "text": F.col(text_col)}
        )
        digest = text_digest(F.col("text"))
        # Deduplicate so that a text shared by many rows is scored only once.
        cases = repartition_if_small(
            inputs.select(*CLASS_KEY, "text").dropna(), "text"
        ).distinct()
        predictions = self._verdicts(
            self._cued_classes(cases.withColumn("digest", digest))
        )
        scored = lookup_join(
            inputs.withColumn("digest", digest), predictions, CASE_KEY, spread_by=id_col
        )
        return scored.select(
            *df.columns, "prediction", "confidence", "claim_probability"
        )

    def _cued_classes(self, cases: DataFrame) -> DataFrame:
        """Return the classes with matching features for each case, sorted by descending score."""
        words = cases.select(
            *CASE_KEY, F.explode_outer(distinct_words(F.col("text"))).alias("word")
        )
        features = lookup_join(
            self.cues, self.classes, CLASS_KEY, "inner", spread_by="word"
        )
        features = features.withColumnRenamed("target", "cued_target")
        candidate = F.when(
            F.col("score").isNotNull(), _candidate("score", "cued_target")
        )
        return (
            lookup_join(words, features, ["context", "word"], spread_by="digest")
            .groupBy(*CASE_KEY, "cued_target", "prior")
            .agg((F.col("prior") + F.sum("weight")).alias("score"))
            .groupBy(*CASE_KEY)
            .agg(F.sort_array(F.collect_list(candidate), asc=False).alias("cued"))
        )

    def _verdicts(self, cases: DataFrame) -> DataFrame:
        default = F.max(_candidate("prior", "target")).alias("default")
        defaults = self.classes.groupBy("context").agg(default)
        cases = lookup_join(cases, defaults, "context", "inner", spread_by="digest")
        best_score = F.col("best.score")
        # The prior probabilities sum to 1, so each matched class adds only its increase over its prior.
        total_odds = F.aggregate(
            "cued",
            _odds(F.lit(0), best_score),
            lambda acc, x: acc
            + _odds(x["score"], best_score)
            - _odds(x["prior"], best_score),
        )
        claimed_class = F.get(
            F.filter("cued", lambda x: x["target"] == F.col("target")), 0
        )
        claim_odds = _odds(F.coalesce(claimed_class["score"], "prior"), best_score)
        return (
            lookup_join(cases, self.classes, CLASS_KEY, spread_by="digest")
            .withColumn("best", F.greatest(F.get("cued", 0), "default"))
            .withColumn("confidence", F.least(1 / total_odds, F.lit(1.0)))
            .select(
                *CASE_KEY,
                F.col("best.target").alias("prediction"),
                "confidence",
                F.zeroifnull(claim_odds * F.col("confidence")).alias(
                    "claim_probability"
                ),
            )
        )


def _compute_document_frequencies(examples: DataFrame) -> DataFrame:
    """Count the distinct documents that contain each word, per class (`inside`) and per context (`total`).

    Duplicate documents count once: they add no evidence, and would make chance words look significant.
    """
    words = F.array_append(distinct_words(F.col("text")), ANY_TEXT)
    return (
        repartition_if_small(examples, "text")
        .distinct()
        .select(*CLASS_KEY, F.explode(words).alias("word"))
        .groupBy(*CLASS_KEY, "word")
        .agg(F.count("*").alias("inside"))
        .withColumn(
            "total", F.sum("inside").over(Window.partitionBy("context", "word"))
        )
        .where((F.col("inside") >= MIN_FEATURE_DOC_FREQ) | (F.col("word") == ANY_TEXT))
    )


def _compute_feature_weights(doc_freqs: DataFrame, class_sizes: DataFrame) -> DataFrame:
    """Select features and compute each one's score when `absent` and its additional `weight` when present."""
    in_class_freq, total_freq, class_docs, total_docs = map(
        F.col, ("inside", "total", "class_texts", "texts")
    )
    out_of_class_freq = total_freq - in_class_freq
    expected = total_freq * (class_docs / total_docs)
    g_statistic = 2 * (
        _g_statistic_term(in_class_freq, expected)
        + _g_statistic_term(out_of_class_freq, total_freq - expected)
    )
    in_class_rate = (in_class_freq + IN_CLASS_SMOOTHING) / (
        class_docs + 2 * IN_CLASS_SMOOTHING
    )
    out_of_class_rate = (out_of_class_freq + OUT_OF_CLASS_SMOOTHING) / (
        total_docs - class_docs + 2 * OUT_OF_CLASS_SMOOTHING
    )
    absent_weight = F.log((1 - in_class_rate) / (1 - out_of_class_rate))
    return (
        lookup_join(doc_freqs, class_sizes, CLASS_KEY, "inner", spread_by="word")
        .where(
            (in_class_freq > expected)
            & (in_class_rate > out_of_class_rate)
            & (g_statistic >= MIN_G_STATISTIC)
        )
        .select(
            *CLASS_KEY,
            "word",
            _to_fixed_point(absent_weight).alias("absent"),
            _to_fixed_point(
                F.log(in_class_rate / out_of_class_rate) - absent_weight
            ).alias("weight"),
        )
    )


def _compute_priors(class_sizes: DataFrame, features: DataFrame) -> DataFrame:
    absent_weights = features.groupBy(*CLASS_KEY).agg(F.sum("absent").alias("absent"))
    context_window = Window.partitionBy("context")
    return (
        class_sizes.join(absent_weights, CLASS_KEY, "left")
        .withColumn(
            "score", _to_fixed_point(F.log("class_texts")) + F.zeroifnull("absent")
        )
        .withColumn("score", F.col("score") - F.max("score").over(context_window))
        .withColumn(
            "total", F.sum(_odds(F.col("score"), F.lit(0))).over(context_window)
        )
        .select(
            *CLASS_KEY,
            (F.col("score") - _to_fixed_point(F.log("total"))).alias("prior"),
        )
    )


def _candidate(score_col: str, target_col: str) -> Column:
    """Build a struct of a class and its score, ordered so that the maximum is the prediction."""
    tie_break = F.bitwise_not(target_col).alias("tie_break")
    return F.struct(
        F.col(score_col).alias("score"),
        tie_break,
        F.col(target_col).alias("target"),
        "prior",
    )


def _g_statistic_term(observed: Column, expected: Column) -> Column:
    return F.coalesce(observed * F.log(F.try_divide(observed, expected)), F.lit(0.0))


def _to_fixed_point(log_value: Column) -> Column:
    return F.rint(log_value * LOG_SCALE).cast("bigint")


def _odds(score: Column, reference_score: Column) -> Column:
    return F.exp((score - reference_score) / LOG_SCALE)
