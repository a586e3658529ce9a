"""Test reports on small datasets against expected results computed by hand, without SQL."""

import json
from hashlib import sha256
from math import isnan, nan

import pytest

from shelfwright.plans.books import queries as books
from shelfwright.plans.gaps import queries as gaps
from shelfwright.plans.index import queries as index
from shelfwright.plans.labels import queries as labels
from shelfwright.plans.marking import queries as marking
from shelfwright.plans.monitoring import queries as monitoring
from tests.comparison import rows
from tests.tables import (
    at,
    make_eligible_catalog,
    make_hit_row,
    make_request_row,
    write_tables,
)


@pytest.fixture
def answer(spark, tmp_path):
    return lambda query, **tables: rows(query(spark, write_tables(tmp_path, **tables)))


def make_call_row(
    call_id: int, minute: float, service: str, status: int | None, **fields
) -> dict:
    return {
        "call_id": call_id,
        "called_at": at(minute),
        "service": service,
        "status_code": status,
        **fields,
    }


def make_model_call_row(
    call_id: int, doc_id: str, label: int | str, status: int = 200
) -> dict:
    return make_call_row(
        call_id,
        call_id,
        "model",
        status,
        doc_id=doc_id,
        body=f'{{"result": {{"kazanim_id": {label}}}}}',
    )


def make_books_request_row(
    request_id: int, *book_ids, endpoint: str = "export"
) -> dict:
    return make_request_row(
        request_id, endpoint, body=json.dumps({"kitap_ids": book_ids})
    )


def make_index_documents(*documents: tuple) -> list[dict]:
    """Build documents with IDs from 0 out of (book, test, number, label, text); trailing fields are optional."""
    columns = ("book_id", "test_id", "question_no", "label_id", "question_text")
    return [
        dict(zip(columns, document), doc_id=str(i))
        for i, document in enumerate(documents)
    ]


def test_gap_changes(answer):
    hits = [
        make_hit_row(1, "moves", 1, book_id=2),
        make_hit_row(3, "new", 1, book_id=3),
        make_hit_row(2, "new", 2, book_id=2),
    ]
    questions = [{"doc_id": "moves", "book_id": 1}, {"doc_id": "stays", "book_id": 4}]
    malformed_hit = make_hit_row(4, "mistyped", 1, book_id=3, test_id="x")
    actual = answer(
        gaps.gap_changes,
        **make_eligible_catalog(1, 2, 3, 4),
        questions=questions,
        index_hits=[*hits * 2, malformed_hit],
    )
    assert actual == [
        (1, "opened", 1, 0),
        (2, "closed", 0, 2),
        (3, "still_missing", 0, 0),
    ]


def test_history_label_corrections(answer):
    question_1_history = [
        (1, 1, 1, label, at(minute))
        for label, minute in [(8, 90), (7, 0), (8, 0), (0, 1), (7, 2), (7, 2)]
    ]
    question_2_history = [
        (1, 1, 2, 7, at(5)),
        (1, 1, 2, 7, at(5.5)),
        (1, 1, 2, 9, None),
        (1, 1, 2, 8, at(6)),
    ]
    actual = answer(
        labels.history_label_corrections,
        label_history=question_1_history + question_2_history,
    )
    assert actual == [(7, 8, 3, 2, at(90)), (8, 7, 1, 1, at(2))]


def test_service_outages(answer):
    statuses_by_minute = {
        -120: [500],
        -1: [None, 404, 200],
        0: [500, 200],
        60: [201],
        180: [503],
    }
    events = [
        (minute, status)
        for minute, statuses in statuses_by_minute.items()
        for status in statuses
    ]
    replies = [
        make_call_row(call_id, minute, "model", status)
        for call_id, (minute, status) in enumerate(events)
    ]
    assert answer(
        monitoring.service_outages,
        service_replies=[*replies, replies[4], make_call_row(99, 60, "marking", 200)],
    ) == [
        ("model", at(-120), at(0), 4, 3),
        ("model", at(60), at(120), 1, 1),
        ("model", at(180), at(240), 1, 1),
    ]


def test_marking_retry_queue(answer):
    def make_attempt(call_id, minute, book_id, confidence, status, body="{}"):
        return make_call_row(
            call_id,
            minute,
            "marking",
            status,
            book_id=book_id,
            confidence=confidence,
            body=body,
        )

    failing = [
        make_attempt(1, 0, 1, 0.9, 503),
        make_attempt(2, 5, 1, 0.9, 200),
        make_attempt(3, 5, 1, 0.9, 200, "no JSON"),
    ]
    recovered = [make_attempt(5, 9, 1, 0.97, 200), make_attempt(6, 1, 1, 0.97, 503)]
    replies = [
        *failing * 2,
        make_attempt(4, 7, 1, 0.9, None),
        *recovered,
        make_attempt(7, 1, 2, None, 503),
    ]
    assert answer(marking.marking_retry_queue, service_replies=replies) == [
        (1, 0.9, 4, 1, 2, at(5), None)
    ]


@pytest.mark.parametrize(
    "query", [marking.marking_retry_queue, marking.marking_retries]
)
def test_attempt_with_nan_confidence_is_retried(answer, query):
    ((book_id, confidence, *_),) = answer(
        query,
        service_replies=[
            make_call_row(1, 0, "marking", 503, book_id=4, confidence=nan)
        ],
    )
    assert book_id == 4 and isnan(confidence)


def test_model_history_agreement(answer):
    questions = [
        ("a", 1, 1, 1, 3, "", 0),
        ("b", 1, 1, 2, 3, "", 0),
        ("c", 1, None, 1, None, "", 0),
    ]
    history = [
        (1, 1, 1, 7, None),
        (1, 1, 1, 8, None),
        (1, 1, 2, 0, None),
        (1, None, 1, 7, None),
    ]
    model_calls = [
        ("a", '"8"'),
        ("a", 9),
        ("a", 7, 500),
        ("b", 7),
        ("c", 7),
        ("unknown", 7),
    ]
    replies = [
        make_model_call_row(call_id, *args) for call_id, args in enumerate(model_calls)
    ] * 2
    actual = answer(
        monitoring.model_history_agreement,
        questions=questions,
        label_history=history,
        service_replies=replies,
    )
    assert actual == [(None, 1, 1, 0, 0, None), (3, 4, 3, 2, 1, 0.5)]


def test_label_from_same_text(answer):
    labels_by_subject_and_text = {
        (1, "won"): [7, 7, 8, 0],
        (1, "tie"): [7, 8, None],
        (1, "Won"): [0],
        (2, "won"): [0],
        (1, ""): [7, 0],
    }
    questions = [
        (f"{text} {subject}.{i}", i, 1, 1, subject, text, label)
        for (subject, text), label_ids in labels_by_subject_and_text.items()
        for i, label in enumerate(label_ids)
    ]
    assert answer(labels.label_from_same_text, questions=questions) == [
        ("won 1.3", 7, 2, 3)
    ]


def test_label_coverage_rollup(answer):
    documents = [
        (1, 1, 7),
        (1, 1, 0),
        (1, 2, None),
        (0, 2, None),
        (2, 0, 7),
        (1, None, None),
    ]
    questions = [
        (str(i), book_id, 1, 1, subject, "", label)
        for i, (book_id, subject, label) in enumerate(documents)
    ]
    history = [(1, 1, 1, 7, None), (1, 1, 1, 8, None), (0, 1, 1, 7, None)]
    subjects = [(1, "Fizik", 4), (2, "Kimya", 4)]
    assert answer(
        labels.label_coverage_rollup,
        questions=questions,
        label_history=history,
        subjects=subjects,
    ) == [
        ("level", None, None, 2, 1, 1, 0.5),
        ("level", 4, None, 4, 1, 2, 0.25),
        ("subject", None, None, 1, 0, 1, 0.0),
        ("subject", None, 0, 1, 1, 0, 1.0),
        ("subject", 4, 1, 2, 1, 1, 0.5),
        ("subject", 4, 2, 2, 0, 1, 0.0),
        ("total", None, None, 6, 2, 3, 1 / 3),
    ]


def test_outdated_asset_paths(answer):
    catalog = make_eligible_catalog(1, 2, 3)
    catalog["ebook_settings"] += [
        (1, "10", True, "v1"),
        (2, "3", True, "v1"),
        (3, "10b", True, "v1"),
    ]
    folder = r"\\files.example\sites\ada.example\httpdocs\assets\zip"
    assert answer(books.outdated_asset_paths, **catalog) == [
        (1, "2", "10", rf"{folder}\1-2", rf"{folder}\1-10")
    ]


def test_redundant_index_documents(answer):
    duplicates = [("a", "text", 0), ("b", "", 7), ("c", "text", 8), ("d", "other", 8)]
    questions = [
        (doc_id, 1, 0, 0, 1, text, label) for doc_id, text, label in duplicates
    ]
    questions += [
        ("e", 0, 1, 1, 1, "", 7),
        ("f", 0, 1, 1, 1, "", 7),
        ("g", 1, 0, 1, 1, "text", 8),
    ]
    assert answer(index.redundant_index_documents, questions=questions) == [
        ("a", 1, 0, 0, "c", False, False),
        ("b", 1, 0, 0, "c", False, True),
        ("d", 1, 0, 0, "c", True, False),
    ]


def test_document_key_repairs(answer):
    keys = {
        "both": (0, 10, None),
        "book": (None, 10, 4),
        "subject": (2, 10, 0),
        "lost": (0, 99, 0),
        "whole": (1, 10, 4),
    }
    questions = [
        (doc_id, book_id, test_id, 1, subject, "", 0)
        for doc_id, (book_id, test_id, subject) in keys.items()
    ]
    assert answer(
        index.document_key_repairs, **make_eligible_catalog(1, 2), questions=questions
    ) == [
        ("book", 1, 4, ["book_id"]),
        ("both", 1, 1, ["book_id", "subject_id"]),
        ("subject", 2, 1, ["subject_id"]),
    ]


def test_labels_outside_subject(answer):
    subject_labels = [(1, 7), (1, 7), (1, 7), (2, 7), (0, 7), (1, 8), (2, 8)]
    questions = [
        (str(i), 1, 1, 1, subject, "", label)
        for i, (subject, label) in enumerate(subject_labels)
    ]
    assert answer(labels.labels_outside_subject, questions=questions) == [
        ("3", 7, 2, 1, 0.75)
    ]


def test_avoidable_model_calls(spark, tmp_path):
    questions = [
        ("reviewed", 1, 1, 1, 3, "x", 0),
        ("first", 1, 1, 2, 3, "y", 0),
        ("reprint", 2, 1, 2, 3, "y", 0),
    ]
    model_calls = [
        ("reviewed", 7),
        ("first", 0),
        ("first", 7),
        ("reprint", 7),
        ("first", 7),
        ("first", 7),
    ]
    replies = [
        make_model_call_row(call_id, *args)
        for call_id, args in enumerate(model_calls + [("unknown", 7)] * 4)
    ]
    folder = write_tables(
        tmp_path,
        questions=questions,
        label_history=[(1, 1, 1, 7, None)],
        service_replies=replies * 2,
    )
    count_columns = (
        "calls",
        "in_history",
        "needed",
        "already_answered",
        "unknown_document",
    )
    assert rows(monitoring.avoidable_model_calls(spark, folder), *count_columns) == [
        (10, 1, 2, 3, 4)
    ]


def test_index_orphan_books(answer):
    actual = answer(
        gaps.index_orphan_books,
        books=[
            {"book_id": book_id, "is_deleted": is_deleted}
            for book_id, is_deleted in [(1, True), (2, None), (3, None)]
        ],
        retired_books=[(1, None), (2, None), (2, 3), (4, None), (None, None)],
        questions=make_index_documents(
            (1, 1, 1, 5), (1, 1, 2, 0), (2,), (3,), (4, 1, 1, -1), (0,), (None,)
        ),
    )
    assert actual == [(1, "deleted", 2, 1), (2, "retired", 1, 0), (4, "unknown", 1, 1)]


def test_requested_gap_books(answer):
    requests = [
        make_books_request_row(1, 1, 1, 2, 4, 99),
        make_books_request_row(2, "1", 2, 3, endpoint="validate"),
        make_books_request_row(3, 3, 5, "x"),
    ]
    actual = answer(
        gaps.requested_gap_books,
        **make_eligible_catalog(1, 2, 3, 4, 5),
        questions=make_index_documents((4,)),
        api_requests=[*requests * 2, make_books_request_row(4, 5, endpoint="mark")],
    )
    assert actual == [(1, 2, at(2), 1), (2, 2, at(2), 1), (3, 1, at(2), 3)]


def test_stale_edition_gaps(answer):
    actual = answer(
        gaps.stale_edition_gaps,
        **make_eligible_catalog(1, 2, 3),
        retired_books=[
            (13, 12),
            (12, 11),
            (11, 1),
            (11, 2),
            (11, None),
            (30, 3),
            (40, 41),
            (41, 40),
        ],
        questions=make_index_documents((13,), (13,), (12,), (30,), (3,), (40,)),
    )
    assert actual == [(2, 2, 3, 2)]


def test_question_gaps_by_test(answer):
    tests = [
        (1, 1, False, 3),
        (2, 1, False, 1),
        (3, 1, False, 2),
        (4, 1, True, 2),
        (5, 7, False, 2),
    ]
    questions = make_index_documents(
        (1, 1, 1), (1, 1, 1), (1, 1, 0), (1, 1, 9), (1, 1, None), (1, 2, 1), (2, 3, 1)
    )
    actual = answer(index.question_gaps_by_test, tests=tests, questions=questions)
    assert actual == [(1, 1, 3, 1, 2, 2), (3, 1, 2, 0, 2, 0)]


def test_duplicate_question_keys(answer):
    duplicates = [
        (1, 0, 0, 5, ""),
        (1, 0, 0, 0, " "),
        (1, 0, 0, 5, None),
        (1, 1, 1),
        (1, 1, 1),
    ]
    excluded = [(1, 1, 2), (0, 1, 1), (0, 1, 1), (1, None, 1), (1, None, 1)]
    actual = answer(
        index.duplicate_question_keys,
        questions=make_index_documents(*duplicates, *excluded),
    )
    assert actual == [
        (1, 0, 0, 3, ["0", "1", "2"], 2, 1),
        (1, 1, 1, 2, ["3", "4"], 0, 0),
    ]


def test_index_history_disagreements(answer):
    history = [
        *((1, 1, 1, label, None) for label in (9, 7, 7, 0)),
        (1, 1, 2, 0, None),
        (0, 1, 1, 7, None),
    ]
    questions = make_index_documents(
        (1, 1, 1, 8), (1, 1, 1, 9), (1, 1, 1, 0), (1, 1, 2, 8), (0, 1, 1, 8)
    )
    actual = answer(
        labels.index_history_disagreements, questions=questions, label_history=history
    )
    assert actual == [("0", 1, 8, [7, 9])]


def test_history_match_by_book(answer):
    reviewed_keys = [
        (1, 1, 1),
        (1, 1, 1),
        (1, 1, 2),
        (1, 2, 1),
        (1, 3, 1),
        (2, 1, 1),
        (0, 1, 1),
        (1, None, 1),
    ]
    history = [*((*key, 7, None) for key in reviewed_keys), (3, 1, 1, 0, None)]
    questions = make_index_documents((1, 1, 1), (1, 1, 1), (1, 2, None))
    actual = answer(
        labels.history_match_by_book, questions=questions, label_history=history
    )
    assert actual == [(1, 4, 1, 2, 1, 0), (2, 1, 0, 0, 0, 1)]


def test_top_invalid_ids(answer):
    requests = [
        make_books_request_row(1, 1, 500, 500),
        make_books_request_row(2, " +500", -4, endpoint="validate"),
        make_books_request_row(3, -9, 1.5),
    ]
    requests += [make_books_request_row(4, *range(100, 300))] * 2
    actual = answer(
        books.top_invalid_ids, books=[{"book_id": 1}], api_requests=requests
    )
    assert actual[:2] == [(1, 500, 2, at(1), at(2)), (2, -4, 1, at(2), at(2))]
    assert actual[-1] == (100, 197, 1, at(4), at(4))


def test_export_status_by_day(answer):
    catalog = make_eligible_catalog(1, 2)
    catalog["books"].append({"book_id": 3, "subject_id": 99})
    requests = [
        make_books_request_row(1, 1, 1, 2, 3, 9),
        make_books_request_row(2, 2),
        make_books_request_row(3, 3, 9),
        make_books_request_row(4),
        make_books_request_row(24 * 60, 9),
    ]
    today, tomorrow = at(0).date(), at(24 * 60).date()
    assert answer(books.export_status_by_day, **catalog, api_requests=requests * 2) == [
        (today, "bad_request", 1, 0, 0),
        (today, "no_details", 1, 2, 0),
        (today, "ok", 2, 6, 3),
        (tomorrow, "not_found", 1, 1, 0),
    ]


def test_label_review_sample(answer):
    questions = make_index_documents(
        *[(1, 1, 1, 7, "a")] * 8, (2, 1, 1, 8, " "), (2, 1, 1, 8, ""), (2, 1, 1, 0, "a")
    )
    sampled_ids = sorted(
        "01234567", key=lambda doc_id: sha256(doc_id.encode()).hexdigest()
    )[:5]
    expected = [
        (7, position, doc_id, 1, "a") for position, doc_id in enumerate(sampled_ids, 1)
    ]
    assert answer(labels.label_review_sample, questions=questions) == [
        *expected,
        (8, 1, "8", 2, " "),
    ]


def test_books_needing_labels(answer):
    catalog = make_eligible_catalog(*range(1, 14))
    catalog["books"].append({"book_id": 20, "publisher_id": 2, "is_deleted": True})
    unlabeled_documents = [(book_id, 1, 1) for book_id in (*range(1, 14), 20)]
    questions = make_index_documents(*unlabeled_documents, (13, 1, 2, 0), (13, 1, 3, 5))
    history = [(1, 1, 1, 7, None), (2, 1, 1, 0, None)]
    actual = answer(
        labels.books_needing_labels,
        **catalog,
        questions=questions,
        label_history=history,
    )
    assert actual == [
        (1, 1, 13, 2, 3),
        *((1, book_id, book_id, 1, 1) for book_id in range(2, 11)),
    ]
