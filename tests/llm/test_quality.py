"""Tests for the quality classifier: components against reference implementations, end to end on held-out texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from shelfwright.llm import word_vectors
from shelfwright.llm.calibration import fit_temperature, sigmoid
from shelfwright.llm.frames import bounded_sample
from shelfwright.llm.network import TwoLayerNetwork
from shelfwright.llm.quality import fit_quality_model
from shelfwright.llm.word_vectors import RandomIndex, pool, token_slots
from tests.comparison import rows
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    generate_text,
    with_clashing_columns,
)

LABELS = "doc_id bigint, quality int"
SMALL_RANDOM_INDEX = RandomIndex(slot_bits=12, dimensions=32)


def make_synthetic_text(doc_id: int) -> str:
    """Return clean prose for even IDs and deliberately corrupted prose for odd IDs."""
    words = generate_text(doc_id, 40 + doc_id % 90).split()
    if doc_id % 2 == 0:
        return " ".join(words)
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:4] * 20)),
    ][doc_id % 3]


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, ((i, make_synthetic_text(i)) for i in range(900)))


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels_df = spark.createDataFrame([(i, 1 - i % 2) for i in range(700)], LABELS)
    return fit_quality_model(
        corpus, labels_df, max_examples=600, index=SMALL_RANDOM_INDEX
    )


def test_held_out_scores_are_accurate_and_calibrated(model, corpus):
    ids, scores = np.array(
        rows(model.score(corpus.where("doc_id >= 700")), "doc_id", "score")
    ).T
    assert np.mean((scores >= 0.7) == (ids % 2 == 0)) > 0.97
    assert np.mean((scores - (ids % 2 == 0)) ** 2) < 0.02


def test_scores_match_reference_forward_pass(model, corpus):
    network = model.network
    hidden_weights, hidden_bias, output_weights, (output_bias,) = network.weights
    for text, score in rows(model.score(corpus.where("doc_id < 20")), "text", "score"):
        inputs = (
            pool(pa.array([text]), model.vectors.value)[0] - network.center
        ) / network.scale
        activations = (
            max(0, sum(inputs * weights) + bias)
            for weights, bias in zip(hidden_weights.T, hidden_bias)
        )
        logit = (
            sum(
                activation * weight
                for activation, weight in zip(activations, output_weights)
            )
            + output_bias
        )
        assert score == pytest.approx(
            1 / (1 + np.exp(-logit / model.temperature)), abs=1e-5
        )


def test_word_vectors_match_reference_context_sums(corpus):
    def normalize(vectors):
        return vectors / np.maximum(
            np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9
        )

    index_vectors, contexts = np.zeros((2, 4096, 32))
    for positions, signs in SMALL_RANDOM_INDEX._index_entries():
        index_vectors[range(4096), positions] = signs
    for (text,) in rows(corpus.where("doc_id < 200"), "text"):
        for left, right in pairwise(token_slots(pa.array([text]), 4096)[0]):
            contexts[left] += index_vectors[right]
            contexts[right] += np.roll(index_vectors[left], 1)
    centroid = normalize(contexts.sum(axis=0))
    expected = normalize(
        normalize(contexts - np.outer(contexts @ centroid, centroid))
        + normalize(index_vectors)
    )
    assert np.allclose(
        SMALL_RANDOM_INDEX.word_vectors(corpus.where("doc_id < 200")),
        expected,
        atol=1e-3,
    )


def test_clean_texts_are_not_rejected_for_being_short(spark, model):
    short_docs_df = documents(
        spark, ((i, generate_text(i, 1 + i % 6)) for i in range(100))
    )
    assert model.keep_good(short_docs_df, 0.7).count() >= 95


def test_filtering_matches_score_threshold(model, corpus):
    assert rows(model.keep_good(corpus, 0.7)) == rows(
        model.score(corpus).where("score >= 0.7").drop("score")
    )


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    text_with_bad_suffix = generate_text(2, 2000) + make_synthetic_text(3) * 2000
    edge_cases = [
        (1, None),
        (2, ""),
        (None, generate_text(2, 99)),
        (3, generate_text(2, 99)),
        (3, generate_text(2, 99)),
        (4, text_with_bad_suffix),
    ]
    scored_rows = model.score(
        with_clashing_columns(documents(spark, edge_cases))
    ).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert (
        len(scored_rows) == 6
        and scores[1] == pytest.approx(scores[2])
        and 0 <= scores[1] <= 1
    )
    assert scores[None] == pytest.approx(scores[3]) and scores[4] < 0.7 < scores[3]
    assert_clashing_columns_kept(scored_rows)


def test_unusable_labels_yield_neutral_scores(spark):
    docs_df = documents(spark, [(1, "a b"), (2, "c"), (3, "d"), (None, "e")])
    labels_df = spark.createDataFrame(
        [(1, 0), (1, 1), (2, None), (3, 7), (None, 1), (99, 1)], LABELS
    )
    assert (
        rows(
            fit_quality_model(docs_df, labels_df, index=SMALL_RANDOM_INDEX).score(
                docs_df
            ),
            "score",
        )
        == [(0.5,)] * 4
    )


def test_words_with_same_context_get_similar_vectors_regardless_of_partitioning(spark):
    contexts = [("the", "purrs", ["cat", "kitten"]), ("a", "rusts", ["car", "truck"])]
    texts = [
        f"{left} {word} {right} {generate_text(i, 9)}"
        for left, right, words in contexts
        for i, word in enumerate(words * 9)
    ]
    docs_df = documents(spark, enumerate(texts))
    vectors = RandomIndex().word_vectors(docs_df)
    cat, kitten, car, truck = vectors[
        token_slots(pa.array(["cat kitten car truck"]), len(vectors))[0]
    ]
    assert min(cat @ kitten, car @ truck) > max(cat @ car, kitten @ truck) + 0.15
    assert np.array_equal(vectors, RandomIndex().word_vectors(docs_df.repartition(7)))


def test_chunked_pooling_matches_unchunked_reference(monkeypatch):
    monkeypatch.setattr(word_vectors, "POOLING_STEP", 7)
    vectors = np.random.default_rng(0).normal(size=(256, 4)).astype(np.float32)
    texts = pa.array([generate_text(1, 50), "", generate_text(2, 14)])
    slots, offsets = token_slots(texts, 256)
    for actual, (start, stop) in zip(pool(texts, vectors), pairwise(offsets)):
        token_vectors, divisor = (
            vectors[slots[start:stop]],
            stop - start + word_vectors.NEUTRAL_TOKENS,
        )
        mean = token_vectors.sum(axis=0) / divisor
        similarities = [
            (token_vectors[:-lag] * token_vectors[lag:]).sum() / divisor
            for lag in (1, 2, 3, 4)
        ]
        assert actual == pytest.approx(
            [*mean, *similarities, mean @ mean, np.log1p(len(token_vectors))], abs=1e-4
        )


def test_network_learns_nonlinear_decision_boundary():
    inputs = np.random.default_rng(0).normal(size=(1500, 2))
    labels = inputs[:, 0] * inputs[:, 1] > 0
    network = TwoLayerNetwork.fit(inputs[:1000], labels[:1000], hidden=16)
    assert np.mean((network.logits(inputs[1000:]) > 0) == labels[1000:]) > 0.95


@pytest.mark.parametrize("temperature", [0.5, 3.0])
def test_calibration_recovers_true_temperature(temperature):
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < sigmoid(logits)
    assert fit_temperature(logits * temperature, labels) == pytest.approx(
        temperature, rel=0.05
    )


def test_bounded_sample_respects_limit_and_ignores_order_and_duplicates(spark):
    ids_df = spark.range(5000)
    sample = rows(bounded_sample(ids_df, 70))
    assert len(sample) == 70 and sample == rows(
        bounded_sample(ids_df.union(ids_df).repartition(5), 70)
    )
