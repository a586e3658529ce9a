"""Corpus preparation settings shared by the reports and the pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.quality import QualityModel, fit_quality_model

QUALITY_THRESHOLD = 0.7
LABEL_FOLDS = 4
HELD_OUT_FOLD = 2

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
MIN_COSINE = 0.98
MIN_REPEAT_BYTES = 400
# Passages of over 50 words shared between documents are reported even if they are too short to be removed.
MIN_SHARED_WORDS = 51

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_PASSES = 2

SHARD_BYTES = 16 << 20

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

DIMENSIONS = 64
CLUSTERS = 40
CLUSTER_ROUNDS = 5
CLUSTER_SCALE = 256
CLUSTER_SEED = 2


def held_out() -> Column:
    """Return whether a document's label is held out from training to evaluate the quality model."""
    return (F.crc32(F.col("doc_id").cast("string")) % LABEL_FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )


def fit_corpus_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the corpus quality model, excluding the held-out labels."""
    return fit_quality_model(docs, labels.where(~held_out()))
