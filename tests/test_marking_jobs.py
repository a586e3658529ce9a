"""Tests for the marking jobs' service requests and failure logs."""

import json
from collections import Counter

import pytest

from shelfwright.operators.remote import CallPolicy, RunPaused
from shelfwright.plans.marking import jobs
from shelfwright.plans.marking.attempts import MarkingClient, MarkingSettings
from shelfwright.services.offline import offline_marking, recovering_marking
from shelfwright.sources import Tables
from tests.comparison import read_json_lines, get_published_path, rows
from tests.tables import at, make_eligible_catalog, make_request_row


def make_marking_call_row(call_id: int, **fields) -> dict:
    return {
        "call_id": call_id,
        "called_at": at(call_id),
        "service": "marking",
        "confidence": 0.97,
        **fields,
    }


def failures(output: str) -> list[dict]:
    return sorted(
        read_json_lines(get_published_path(output, "failures")), key=json.dumps
    )


def count_calls_by_book(calls) -> Counter:
    return Counter(json.loads(payload)["bookId"] for _, payload, _, _ in calls.made())


def test_each_accepted_request_is_sent_once(make_tables, calls, output):
    requests = [make_request_row(1, "mark", book_param=" 10 ")] * 2 + [
        make_request_row(2, "mark", book_param="1.5")
    ]
    settings = MarkingSettings(
        url_template="https://m.example/{book_id}", sheet_folder="çıktı"
    )
    client = MarkingClient(calls.watching(offline_marking), settings)
    jobs.mark_requested_books(make_tables(api_requests=requests), client, output)
    ((url, payload, _, _),) = calls.made()
    assert url == "https://m.example/10"
    expected = {
        "bookId": 10,
        "marking": False,
        "Confidence": 0.97,
        "ExcelFolderPath": "çıktı",
    }
    assert json.loads(payload) == expected
    failure = {
        "bookId": 10,
        "confidence": 0.97,
        "status_code": 404,
        "error_message": "bulunamadı",
    }
    assert failures(output) == [failure]


def test_book_succeeds_if_any_attempt_succeeds(make_tables, output):
    def fake_service(url, payload, call_key, retry_no):
        responses = {0.1: (200, "{}"), 0.2: (201, "{}"), 0.3: (200, "<html>")}
        return responses[json.loads(payload)["Confidence"]]

    client = MarkingClient(
        fake_service, MarkingSettings(confidences=(0.1, 0.2, 0.4, 0.3))
    )
    tables = make_tables(api_requests=[make_request_row(1, "mark", book_param="7")])
    assert rows(jobs.mark_requested_books(tables, client, output)) == [
        (1, 7, "ok", 4, 1, 3, 200, "<html>")
    ]
    logged_errors = [
        (failure["status_code"], failure["error_message"])
        for failure in failures(output)
    ]
    assert logged_errors == [(201, "{}"), (200, "<html>"), (None, "KeyError: 0.4")]


def test_successful_run_leaves_no_stale_failure_log(make_tables, output):
    jobs.mark_catalog(
        make_tables(books=[{"book_id": 10}]), MarkingClient(offline_marking), output
    )
    assert len(failures(output)) == 1
    jobs.mark_catalog(
        make_tables(books=[{"book_id": 7}]), MarkingClient(offline_marking), output
    )
    assert failures(output) == []


def test_results_are_ordered_by_attempt_not_confidence(make_tables, output):
    client = MarkingClient(
        offline_marking, MarkingSettings(confidences=(0.9, 0.5, 0.9))
    )
    (book,) = jobs.mark_catalog(
        make_tables(books=[{"book_id": 7}]), client, output
    ).collect()
    assert [result.confidence for result in book.successful_results] == [0.9, 0.5, 0.9]
    assert book.failed_results is None


@pytest.mark.parametrize("confidences", [(), (97,)])
def test_rejects_invalid_confidences(confidences):
    with pytest.raises(ValueError, match="confidence"):
        MarkingSettings(confidences)


def test_resume_stopped_run_is_idempotent(make_tables, calls, output):
    tables = make_tables(
        api_requests=[
            make_request_row(book, "mark", book_param=str(book)) for book in (1, 2, 3)
        ],
        service_replies=[make_marking_call_row(1, request_id=1)],
    )
    client = MarkingClient(calls.watching(offline_marking))
    first_result = rows(jobs.resume_stopped_run(tables, client, output))
    assert rows(jobs.resume_stopped_run(tables, client, output)) == first_result
    assert count_calls_by_book(calls) == {2: 1, 3: 1}
    assert [(entry["bookId"], entry["status_code"]) for entry in failures(output)] == [
        (1, None),
        (3, 503),
    ]


def test_mark_gaps_resumes_from_checkpoints_without_source_tables(
    spark, make_tables, calls, output
):
    catalog = make_eligible_catalog(*range(1, 12))
    catalog["ebook_settings"][0] = (1, "", True, "v1")
    client = MarkingClient(
        calls.watching(offline_marking), policy=CallPolicy(chunks=2, pause_after=1)
    )
    with pytest.raises(RunPaused):
        jobs.mark_gaps(make_tables(**catalog), client, output, run_id="nightly")
    summary = jobs.mark_gaps(
        Tables(spark, f"{output}/nowhere"), client, output, run_id="nightly"
    )
    assert rows(summary.groupBy("status").count()) == [
        ("failed", 4),
        ("marked", 6),
        ("no_path", 1),
    ]
    assert count_calls_by_book(calls) == dict.fromkeys(range(2, 12), 1)


def test_retries_only_unresolved_failures(make_tables, calls, output):
    call_log = [
        make_marking_call_row(book, book_id=book, status_code=503)
        for book in (4, 5, 7, 10, 11)
    ]
    call_log.append(make_marking_call_row(12, book_id=11, status_code=200, body="{}"))
    client = MarkingClient(calls.watching(recovering_marking))
    jobs.retry_failed(make_tables(service_replies=call_log), client, output)
    assert count_calls_by_book(calls) == {4: 1, 5: 2, 7: 3, 10: 1}
    assert {(entry["bookId"], entry["status_code"]) for entry in failures(output)} == {
        (7, 503),
        (10, 404),
    }


def test_dead_letters_preserve_null_fields(make_tables, output):
    jobs.log_failed_calls(
        make_tables(service_replies=[make_marking_call_row(1)]), output
    )
    null_fields = dict.fromkeys(["book_id", "status_code", "error_message"])
    assert failures(output) == [
        {"call_id": 1, "confidence": 0.97, "reason": "no_reply", **null_fields}
    ]


def test_separate_runs_for_same_books_use_distinct_idempotency_keys(
    spark, output, calls
):
    for run_id in ("monday", "monday", "tuesday", None):
        jobs.mark_listed_books(
            spark, [7], MarkingClient(calls.watching(offline_marking)), output, run_id
        )
    keys = [key for _, _, key, _ in calls.made()]
    assert len(keys) == len(set(keys)) == 3
