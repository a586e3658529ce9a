"""A quality classifier using pooled random-indexing vectors, a two-layer network and temperature scaling."""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.calibration import fit_temperature, sigmoid
from shelfwright.llm.frames import bounded_sample, column, text_or_empty
from shelfwright.llm.network import TwoLayerNetwork
from shelfwright.llm.word_vectors import RandomIndex, pool, pooled_width
from shelfwright.sinks.scratch import Scratch

# Hold out every Nth example from training to calibrate the temperature.
CALIBRATION_STEP = 5


@dataclass(frozen=True)
class QualityModel:
    """A classifier that scores each document using only its full text.

    Null text is scored as an empty string, and identical texts get the same score. Scoring preserves all
    rows, including duplicates, and all other columns. Empty input returns no rows. `informed` is true if
    the training data contained both classes.
    """

    vectors: Broadcast
    network: TwoLayerNetwork
    temperature: float
    informed: bool = True

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace `score`, the calibrated probability of label 1."""
        return docs.withColumn("score", self._scorer()(text_or_empty(text_col)))

    def keep_good(
        self, docs: DataFrame, threshold: float, text_col: str = "text"
    ) -> DataFrame:
        """Filter to rows scoring at least `threshold`. If `informed` is false, warn and return all rows."""
        if not self.informed:
            warnings.warn(
                "the quality labels lack a class, so no document is rejected",
                stacklevel=2,
            )
            return docs
        return docs.where(self._scorer()(text_or_empty(text_col)) >= threshold)

    def _scorer(self):
        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    self.network.logits(pool(texts, self.vectors.value))
                    / self.temperature
                )
            )

        return quality_score


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_examples: int = 20_000,
    index: RandomIndex = RandomIndex(),
    hidden: int = 32,
) -> QualityModel:
    """Learn word vectors from all of `docs`, then train the network on up to `max_examples` labeled documents.

    Examples are sampled by ID hash for reproducibility, and only their pooled vectors are collected to the
    driver. Labels other than 0 and 1, labels with null or unknown IDs, and IDs with conflicting labels
    are ignored. Duplicate rows count as one example. With no examples, every text scores 0.5.
    """
    texts_df = docs.select(
        column(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    vectors = docs.sparkSession.sparkContext.broadcast(index.word_vectors(texts_df))
    labels_df = labels.select(
        column(id_col).alias("id"), column(label_col).cast("double").alias("label")
    )
    inputs, targets = _build_training_examples(
        texts_df, labels_df, vectors, max_examples
    )
    is_holdout = np.arange(1, len(targets) + 1) % CALIBRATION_STEP == 0
    network = TwoLayerNetwork.fit(inputs[~is_holdout], targets[~is_holdout], hidden)
    temperature = fit_temperature(
        network.logits(inputs[is_holdout]), targets[is_holdout]
    )
    return QualityModel(
        vectors, network, temperature, informed=len(set(targets[~is_holdout])) == 2
    )


def _build_training_examples(
    texts_df: DataFrame, labels_df: DataFrame, vectors: Broadcast, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    def pool_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pooled_vectors = pa.array(
                list(pool(batch["text"], vectors.value)), pa.list_(pa.float32())
            )
            yield pa.record_batch(
                {
                    "draw": batch["draw"],
                    "label": batch["label"],
                    "pooled": pooled_vectors,
                }
            )

    mean_labels_df = (
        labels_df.where("label IN (0, 1)")
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )
    valid_labels_df = mean_labels_df.where("label IN (0, 1)").join(
        texts_df.select("id").distinct(), "id"
    )
    with Scratch(texts_df.sparkSession, "quality") as scratch:
        sampled_labels_df = F.broadcast(
            bounded_sample(scratch.save(valid_labels_df, "labels"), limit)
        )
        labeled_df = texts_df.join(sampled_labels_df, "id").select(
            F.xxhash64("id").alias("draw"), "label", "text"
        )
        pooled_df = labeled_df.mapInArrow(
            pool_batches, "draw bigint, label double, pooled array<float>"
        )
        table = (
            pooled_df.groupBy("draw", "label")
            .agg(F.min("pooled").alias("pooled"))
            .toArrow()
            .sort_by("draw")
        )
    inputs = table["pooled"].combine_chunks().flatten().to_numpy()
    return inputs.reshape(-1, pooled_width(vectors.value)), table["label"].to_numpy()
