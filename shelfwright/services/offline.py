"""Deterministic stubs of the remote services, for dry runs without network calls.

Each stub fails for a fixed subset of inputs, so that dry runs also exercise the failure paths.
"""

import json


def offline_model(subject_id: int, question_text: str) -> tuple[int, str]:
    """Return a label derived from the subject and text length, or simulate one of three failure modes."""
    last_digit = abs(subject_id + len(question_text)) % 10
    if last_digit == 0:
        return 500, ""
    if last_digit == 1:
        return 200, "{}"
    if last_digit == 2:
        raise ConnectionError("the model is unreachable")
    return 200, json.dumps(
        {"result": {"kazanim_id": subject_id * 1000 + len(question_text)}}
    )


def offline_marking(
    url: str, payload: str, call_key: str, retry_no: int
) -> tuple[int, str]:
    """Return 404 for book IDs divisible by 10, 503 for those divisible by 3 at confidence 0.97, else 200."""
    request = json.loads(payload)
    book_id = request["bookId"]
    return _marking_reply(
        book_id, busy=book_id % 3 == 0 and request["Confidence"] == 0.97
    )


def recovering_marking(
    url: str, payload: str, call_key: str, retry_no: int
) -> tuple[int, str]:
    """Return 404 for book IDs divisible by 10; otherwise return 503 for up to three retries, then 200."""
    book_id = json.loads(payload)["bookId"]
    return _marking_reply(book_id, busy=retry_no <= book_id % 4)


def _marking_reply(book_id: int, busy: bool) -> tuple[int, str]:
    if book_id % 10 == 0:
        return 404, "bulunamadı"
    if busy:
        return 503, "meşgul"
    return 200, json.dumps({"marked": book_id % 40})
