"""Tests for learned models: scoring against a brute-force reference, and accuracy on held-out documents."""

import math
import random
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F

from shelfwright.operators.naive_bayes import LOG_SCALE, TextClassifier
from shelfwright.plans.labels.jobs import backfill
from shelfwright.plans.labels.sql import DECIDED_DOCUMENTS
from shelfwright.plans.learning import jobs, queries
from shelfwright.plans.learning.models import LearnedModel
from shelfwright.sources import Tables
from tests.comparison import get_published_path, read_published_table, rows, query_rows

TOPICS = {
    11: ["kuvvet", "ivme", "kütle"],
    12: ["ışık", "ayna", "mercek"],
    13: ["akım", "direnç", "volt"],
}


def make_physics_questions(count: int) -> list[tuple]:
    """Generate synthetic questions whose words uniquely determine their label."""
    rng = random.Random(2)
    labels = rng.choices(list(TOPICS), weights=[3, 2, 1], k=count)
    return [
        (
            f"q{n}",
            1,
            n // 10,
            n,
            1,
            f"{n}. hangisi {' '.join(rng.sample(TOPICS[label], 2))} ?",
            label,
        )
        for n, label in enumerate(labels)
    ]


def get_mode_by_group(
    folder: str, group_col: str, value_col: str, predicate: str
) -> dict:
    counts_by_group = defaultdict(Counter)
    for row in query_rows(
        f"SELECT * FROM questions WHERE subject_id <> 0 AND {predicate}", folder
    ):
        counts_by_group[row[group_col]][row[value_col]] += 1
    return {
        key: min(counts, key=lambda x: (-counts[x], x))
        for key, counts in counts_by_group.items()
    }


def test_sparse_scoring_matches_softmax_over_all_classes(spark, output, as_if_large):
    examples = [(1, text, label) for *_, text, label in make_physics_questions(60)] + [
        (2, "a", 5),
        (2, "b", 4),
    ]
    training_df = spark.createDataFrame(
        examples, "context long, text string, target long"
    )
    model = TextClassifier.train(training_df, output)
    texts = [
        "",
        "hangisi",
        "ayna",
        "ayna volt",
        "kuvvet ivme ayna volt yeni",
        "volt " * 5000,
    ]
    cases = [(case_id, 1, text, 13) for case_id, text in enumerate(texts)]
    cases += [(10, 2, "a", 5), (11, 3, "ayna", 13), (12, 1, None, 13)]
    input_df = spark.createDataFrame(
        cases, "id long, subject long, body string, claim long"
    )
    scored_df = model.assess(input_df, "id", F.col("subject"), "body", F.col("claim"))
    *scored_rows, tie, unknown_subject, null_text = rows(
        scored_df.drop("subject", "body", "claim")
    )
    priors = model.classes.where("context = 1").collect()
    features = model.cues.collect()
    assert {feature.word for feature in features} == {
        word for words in TOPICS.values() for word in words
    }
    for (_, prediction, confidence, label_probability), text in zip(
        scored_rows, texts, strict=True
    ):
        scores = Counter({row.target: row.prior for row in priors})
        for feature in features:
            scores[feature.target] += feature.weight * (feature.word in text.split())
        exp_scores = {
            target: math.exp(score / LOG_SCALE) for target, score in scores.items()
        }
        assert prediction == max(exp_scores, key=exp_scores.get)
        assert confidence == pytest.approx(
            exp_scores[prediction] / sum(exp_scores.values()), rel=1e-5
        )
        assert label_probability == pytest.approx(
            exp_scores[13] / sum(exp_scores.values()), rel=1e-5
        )
    assert tie[1:3] == (4, pytest.approx(0.5, rel=1e-5))
    assert unknown_subject[1:] == null_text[1:] == (None, None, None)


def test_label_model_beats_majority_baseline_on_holdout(spark, sample_dir, output):
    predictions = jobs.evaluate_label_model(Tables(spark, sample_dir), output).collect()
    labeled_filter = "label_id <> 0 AND question_text IS NOT NULL"
    holdout_sql = f"SELECT doc_id FROM questions WHERE subject_id <> 0 AND {labeled_filter} AND test_id % 5 = 0"
    majority_labels = get_mode_by_group(
        sample_dir,
        "subject_id",
        "label_id",
        f"{labeled_filter} AND doc_id NOT IN ({holdout_sql})",
    )
    accuracy = mean(row.predicted_label_id == row.label_id for row in predictions)
    baseline = mean(
        majority_labels.get(row.subject_id) == row.label_id for row in predictions
    )
    assert len(predictions) == len(query_rows(holdout_sql, sample_dir))
    assert accuracy > baseline + 0.3
    metrics = read_published_table(output, "accuracy").collect()
    assert sum(row.accuracy * row.held_out for row in metrics) == pytest.approx(
        accuracy * len(predictions)
    )
    assert sum(row.baseline * row.held_out for row in metrics) == pytest.approx(
        baseline * len(predictions)
    )


def test_holdout_labels_do_not_leak_into_training(make_tables, output):
    original = make_physics_questions(100) + [("other subject", 1, 5, 1, 2, "ayna", 12)]
    corrupted = [
        (*question[:-1], 99) if question[2] % 5 == 0 else question
        for question in original
    ]
    first, second = (
        rows(
            jobs.evaluate_confidence_threshold(
                make_tables(questions=questions), output
            ).drop("label_id")
        )
        for questions in (original, corrupted)
    )
    assert first == second
    assert ("other subject", 1, None, 0.0, False) in first
    assert rows(read_published_table(output, "per_book")) == [(1, 20, 1)]


def test_high_confidence_predictions_have_high_precision(spark, data_root):
    predictions = queries.confident_label_marking(
        spark, str(data_root / "sf0.1")
    ).collect()
    assert all(
        row.marked == (row.confidence >= 0.97) and 0 <= row.confidence <= 1
        for row in predictions
    )
    assert mean(row.marked for row in predictions) > 0.3
    assert (
        mean(
            row.predicted_label_id == row.label_id for row in predictions if row.marked
        )
        > 0.95
    )


@pytest.mark.parametrize("tables_fixture", ["sample_dir", "awkward_dir"])
def test_learned_backfill_matches_standard_routing(spark, request, tables_fixture):
    folder = request.getfixturevalue(tables_fixture)
    decisions = {
        row.doc_id: row
        for row in queries.label_backfill_learned(spark, folder).collect()
    }
    majority_labels = get_mode_by_group(
        folder, "subject_id", "label_id", "label_id <> 0 AND question_text IS NOT NULL"
    )
    accuracy_gains = []
    for document in query_rows(DECIDED_DOCUMENTS, folder):
        _, route, predicted, new_label = decisions.pop(document["doc_id"])
        baseline_label = majority_labels.get(document["subject_id"])
        assert route == document["route"]
        assert (predicted is None) == (
            baseline_label is None or document["question_text"] is None
        )
        assert new_label == (
            (predicted or 0) if route == "model" else document["new_label_id"]
        )
        if route == "history":
            accuracy_gains.append(
                (predicted == new_label) - (baseline_label == new_label)
            )
    assert not decisions
    assert tables_fixture == "awkward_dir" or mean(accuracy_gains) > 0.2


def test_saved_model_can_replace_remote_model(spark, make_tables, output):
    tables = make_tables(
        questions=make_physics_questions(100)
        + [("open", 1, 1, 0, 1, "IŞIK ve Ayna", None)]
    )
    jobs.evaluate_label_model(tables, output)
    model = LearnedModel.load(spark, str(get_published_path(output, "model")))
    assert rows(backfill(tables, model, f"{output}/backfill").decisions) == [
        ("open", "model", 12, True)
    ]


def test_inferred_subjects_match_majority_subject_of_book(spark, sample_dir):
    inferred = queries.subject_inference(spark, sample_dir).collect()
    mode_by_book = get_mode_by_group(
        sample_dir, "book_id", "subject_id", "book_id <> 0 AND question_text <> ''"
    )
    missing_subject_sql = "SELECT 1 FROM questions WHERE coalesce(subject_id, 0) = 0 AND question_text <> ''"
    assert len(inferred) == len(query_rows(missing_subject_sql, sample_dir))
    assert all(row.predicted_subject_id for row in inferred)
    assert (
        mean(
            subject == mode_by_book[book]
            for _, book, subject in inferred
            if book in mode_by_book
        )
        > 0.85
    )


def test_suspect_labels_are_ranked_by_history_verdict(make_tables, output):
    mislabeled = [
        (f"wrong {n}", 2, 1, n, 1, f"ışık ayna mercek {n}", 11) for n in (1, 2, 3)
    ]
    reviews = [(2, 1, 1, 11, None), (2, 1, 3, 12, None)]
    tables = make_tables(
        questions=make_physics_questions(900) + mislabeled, label_history=reviews
    )
    queue = jobs.queue_suspect_labels(tables, output)
    assert rows(
        queue, "queue_rank", "doc_id", "suggested_label_id", "history_verdict"
    ) == [
        (1, "wrong 3", 12, "suggested"),
        (2, "wrong 2", 12, "neither"),
        (3, "wrong 1", 12, "indexed"),
    ]


def test_singleton_and_cross_subject_labels_are_queued(make_tables, output):
    outliers = [
        (f"stray {label}", 2, 1, label, 1, f"ışık ayna mercek {label}", label)
        for label in range(900, 910)
    ]
    chemistry = [(f"c{n}", 3, 1, n, 2, f"asit baz {n}", 900) for n in range(30)]
    queue = jobs.queue_suspect_labels(
        make_tables(questions=make_physics_questions(900) + outliers + chemistry),
        output,
    )
    assert rows(queue, "doc_id", "suggested_label_id") == [
        (doc_id, 12) for doc_id, *_ in outliers
    ]


@pytest.mark.parametrize("query", [queries.label_model_holdout, queries.suspect_labels])
def test_empty_index_returns_no_rows(spark, empty_dir, query):
    assert rows(query(spark, empty_dir)) == []
