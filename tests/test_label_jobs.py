"""Tests for the label jobs' model calls and outputs, including interrupted and resumed runs."""

from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from shelfwright.operators.remote import CallPolicy, RunPaused
from shelfwright.plans.index.documents import parse_hits, filter_valid_hits
from shelfwright.plans.index.stored import StoredIndex
from shelfwright.plans.labels import jobs, sql
from shelfwright.plans.labels.models import LookupModel, RemoteModel
from shelfwright.plans.labels.scopes import Scope
from shelfwright.schemas import DOCUMENT_COLUMNS
from shelfwright.services.offline import offline_model
from shelfwright.session import configured
from shelfwright.sinks.versions import RunMismatchError, VersionedFolder
from shelfwright.sources import FileSource, Tables
from tests.comparison import assert_matches_sql, read_published_table, rows
from tests.tables import make_hit_row, make_request_row

QUESTIONS = [
    ("book 0", 0, 1, 1, 3, "abc", None),
    ("test 0", 1, 0, 0, None, "abc", 0),
    ("no subject", 1, 1, 2, 0, "abc", 0),
    ("null text", 1, 1, 3, 3, None, None),
    ("empty text", 1, 1, 4, 3, "", None),
    ("answered", 2, 1, 1, 3, "abc", 0),
    ("reprint", 2, 1, 2, 3, "abc", None),
    ("model fails", 2, 1, 3, 7, "abc", None),
    ("labeled", 1, 0, 0, 3, "abcd", 5),
]
HISTORY = [(1, 0, 0, label, None) for label in (None, 0, 9, 7)] + [(0, 1, 1, 8, None)]
INITIAL_LABELS = {question[0]: question[-1] for question in QUESTIONS}
NEW_LABELS = {
    "test 0": 7,
    "null text": 0,
    "empty text": 3000,
    "answered": 3003,
    "reprint": 3003,
    "model fails": 0,
}


@pytest.fixture
def tables(make_tables):
    return make_tables(questions=QUESTIONS, label_history=HISTORY)


@pytest.fixture
def model(calls):
    return RemoteModel(calls.watching(offline_model))


def get_changed_labels(index) -> dict:
    """Return the labels that differ from the input, asserting that the other columns are unchanged."""
    assert rows(index, *DOCUMENT_COLUMNS[:-1]) == sorted(
        question[:-1] for question in QUESTIONS
    )
    return {
        doc: label
        for doc, label in rows(index, "doc_id", "label_id")
        if label != INITIAL_LABELS[doc]
    }


def test_model_is_called_once_per_input_not_resolved_by_history(
    tables, model, calls, output
):
    result = jobs.backfill(tables, model, output)
    assert get_changed_labels(result.index) == NEW_LABELS
    assert rows(result.counts) == [(8, 6, 4)]
    assert sorted(calls.made()) == [(3, ""), (3, "abc"), (7, "abc")]


def test_backfill_is_idempotent(tables, model, output):
    first = jobs.backfill(tables, model, output)
    second = jobs.backfill(tables.replace(questions=first.index), model, output)
    assert rows(second.index) == rows(first.index)
    assert rows(second.counts) == [(4, 2, 0)]


@pytest.mark.parametrize(
    ("scope", "documents"),
    [
        (Scope(subject_id=0, book_id=2), {"answered", "reprint", "model fails"}),
        (Scope(subject_id=3, book_id=1), {"null text", "empty text"}),
        (Scope(subject_id=99), set()),
    ],
)
def test_out_of_scope_documents_are_unchanged(tables, model, output, scope, documents):
    assert (
        get_changed_labels(jobs.backfill(tables, model, output, scope).index).keys()
        == documents
    )


def test_resume_rejects_different_scope(tables, model, output):
    first = jobs.backfill(tables, model, output, Scope(book_id=2), "nightly")
    assert jobs.backfill(tables, model, output, Scope(0, 2), "nightly") == first
    with pytest.raises(RunMismatchError, match='"book_id": 2'):
        jobs.backfill(tables, model, output, Scope(book_id=1), "nightly")


def test_overlapping_requests_share_model_calls(make_tables, model, calls, output):
    requests = [
        make_request_row(1, "backfill", subject_param="3", book_param="0"),
        make_request_row(2, "backfill", subject_param="3", book_param=" 2 "),
        make_request_row(3, "backfill", book_param=""),
    ]
    tables = make_tables(
        questions=QUESTIONS, label_history=HISTORY, api_requests=requests
    )
    responses = jobs.serve_backfill_requests(tables, model, output)
    assert rows(responses) == [
        (1, "ok", 3, 0, 5, 4),
        (2, "ok", 3, 2, 2, 2),
        (3, "bad_request", *[None] * 4),
    ]
    changed = get_changed_labels(read_published_table(output, "index"))
    assert changed.keys() == {"null text", "empty text", "answered", "reprint"}
    assert len(calls.made()) == 2


def test_unreadable_history_fails_before_any_model_call(tables, model, calls, output):
    with pytest.raises(AnalysisException):
        jobs.backfill(
            tables.replace(label_history=FileSource(f"{output}/nowhere")), model, output
        )
    assert calls.made() == []


def test_resumed_backfill_matches_uninterrupted_run(spark, awkward_dir, calls, output):
    model = RemoteModel(
        calls.watching(offline_model), CallPolicy(chunks=3, pause_after=1)
    )
    version_counts = []
    for _ in range(4):
        with suppress(RunPaused):
            jobs.backfill(Tables(spark, awkward_dir), model, output, run_id="nightly")
        version_counts.append(len(VersionedFolder(spark, output).versions()))
    assert version_counts == [0, 0, 1, 1]
    assert len(calls.made()) == len(set(calls.made()))
    assert_matches_sql(
        read_published_table(output, "index"), sql.BACKFILLED_INDEX, awkward_dir
    )


def test_repeat_backfill_resumes_after_last_completed_pass(spark, tables, output):
    predictions = {
        1: [("answered", 21)],
        2: [("answered", 99), ("reprint", 22)],
        3: [],
        4: [("empty text", 24)],
    }
    passes = []

    def make_model(pass_no):
        passes.append(pass_no)
        if passes == [1, 2]:
            raise ConnectionError
        return LookupModel(
            spark.createDataFrame(
                predictions[pass_no], "doc_id string, predicted_label_id long"
            )
        )

    with pytest.raises(ConnectionError):
        jobs.repeat_backfill(tables, make_model, output, "nightly")
    result = jobs.repeat_backfill(tables, make_model, output, "nightly")
    assert passes == [1, 2, 2, 3]
    assert rows(result.counts) == [(1, 8, 6, 2), (2, 6, 4, 1), (3, 5, 3, 0)]
    assert get_changed_labels(result.index) == NEW_LABELS | {
        "answered": 21,
        "reprint": 22,
        "empty text": 0,
    }


def test_additional_pass_writes_only_resolved_labels(spark, make_tables, output):
    tables = make_tables(
        questions=[(f"doc {n}", 1, 1, n, 3, "abc", None) for n in range(100)]
    )

    def count_written_rows(passes: int) -> int:
        def make_model(pass_no):
            predictions = [(f"doc {pass_no}", 5 if pass_no < passes else 0)]
            return LookupModel(
                spark.createDataFrame(
                    predictions, "doc_id string, predicted_label_id long"
                )
            )

        result = jobs.repeat_backfill(tables, make_model, f"{output}/{passes}")
        assert rows(result.counts) == [
            (n, 101 - n, 101 - n, int(n < passes)) for n in range(1, passes + 1)
        ]
        return sum(
            pq.read_metadata(file).num_rows
            for file in Path(output, str(passes)).rglob("part-*")
        )

    # Each additional pass writes one label row and one counts row.
    assert count_written_rows(5) - count_written_rows(2) == 3 * 2


def test_repeat_backfill_resumes_after_final_pass_with_different_spark_conf(
    spark, tables, model, calls, as_if_large, output, monkeypatch
):
    def fail(*args):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(jobs, "fill_labels", fail)
        jobs.repeat_backfill(tables, lambda pass_no: model, output, "nightly")
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        result = jobs.repeat_backfill(tables, fail, output, "nightly")
    assert rows(result.counts) == [(1, 8, 6, 4), (2, 4, 2, 0)]
    assert get_changed_labels(result.index) == NEW_LABELS
    assert sorted(calls.made()) == [(3, ""), (3, "abc"), (7, "abc"), (7, "abc")]


@pytest.mark.parametrize("doc_id", ["shared", None])
def test_repeat_backfill_distinguishes_rows_with_duplicate_or_null_doc_ids(
    make_tables, as_if_large, output, doc_id
):
    questions = [
        (doc_id, 1, 0, subject, subject, "abc", None) for subject in (0, 1, 2, 2, 9)
    ]
    tables = make_tables(questions=questions, label_history=HISTORY)

    def make_model(pass_no):
        return RemoteModel(
            lambda subject, text: offline_model(
                subject if subject == pass_no else 7, text
            )
        )

    result = jobs.repeat_backfill(tables, make_model, output)
    assert rows(result.counts) == [(1, 5, 5, 2), (2, 3, 3, 2), (3, 1, 1, 0)]
    labels = [(doc_id, label) for label in (0, 7, 1003, 2003, 2003)]
    assert rows(result.decisions, "doc_id", "new_label_id") == labels


def test_predictions_include_labeled_documents(tables, model, calls, output):
    assert ("labeled", 200, 3004) in rows(jobs.predict_index(tables, model, output))
    assert sorted(calls.made()) == [(3, ""), (3, "abc"), (3, "abcd"), (7, "abc")]


def test_updates_overwrite_labels_without_inserting_rows(spark, tables, output):
    updates = spark.createDataFrame(
        [("labeled", 6), ("Labeled", 7)], "doc_id string, new_label_id bigint"
    )
    jobs.update_labels(tables.questions, updates, output)
    outcomes = jobs.update_labels(
        read_published_table(output, "index"), updates, output
    )
    assert rows(outcomes) == [("Labeled", None, 7, False), ("labeled", 6, 6, True)]
    assert get_changed_labels(read_published_table(output, "index")) == {"labeled": 6}
    assert rows(read_published_table(output, "failures")) == [("Labeled", 7)]


def test_live_backfill_updates_stored_index_in_place(spark, tables, model, output):
    index = StoredIndex(spark, f"{output}/index").seed(tables.questions)
    jobs.backfill_live(index, tables.label_history, model, output, Scope(book_id=2))
    assert get_changed_labels(index.read()).keys() == {
        "answered",
        "reprint",
        "model fails",
    }
    assert jobs.backfill_live(index, tables.label_history, model, output).count() == 6
    assert get_changed_labels(index.read()) == NEW_LABELS


def test_new_document_version_supersedes_stored_label(spark, make_tables, output):
    tables = make_tables(
        questions=[{"doc_id": "a"}], index_hits=[make_hit_row(1, "a", 0, label_id=0)]
    )
    index = StoredIndex(spark, output).seed(tables.questions)
    updates = spark.createDataFrame(
        [("a", 6), ("b", 7)], "doc_id string, new_label_id bigint"
    )
    assert rows(index.update_labels(updates)) == [
        ("a", None),
        ("b", "document_missing"),
    ]
    assert rows(index.read(), "doc_id", "label_id") == [("a", 6)]
    index.put_documents("reindex", filter_valid_hits(parse_hits(tables.index_hits)))
    assert rows(index.read(), "doc_id", "label_id") == [("a", 0)]
    index.update_labels(updates)
    assert rows(index.read(), "doc_id", "label_id") == [("a", 6)]
