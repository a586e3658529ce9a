"""Test remote calls: call counts, concurrency and rate limits, and the resulting HTTP requests."""

import io
import multiprocessing
import os
import re
import shutil
import signal
import subprocess
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import chain
from pathlib import Path
from unittest import mock
from urllib.error import HTTPError

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from shelfwright.operators.remote import (
    CALL_KEY,
    CallPolicy,
    RunPaused,
    ServiceUnavailableError,
    call_once,
)
from shelfwright.services.http import ConnectionConfig, HttpMarkingService, HttpModel
from shelfwright.services.journal import ServiceCallTask, OutageDetector
from shelfwright.services.pool import CallPool, RateLimiter
from tests.comparison import rows
from tests.fakes import FakeResponse, peak_concurrency, make_slow_service

pytestmark = pytest.mark.filterwarnings("ignore:.*use of fork")


def answers(service, arguments, lanes=1, timeout=10.0, pace=None) -> list:
    """Call the service once per argument through a CallPool and return the responses in input order."""
    batches = CallPool(service, lanes, timeout, pace).answer(
        enumerate((arg,) for arg in arguments)
    )
    return [response for _, response in sorted(chain.from_iterable(batches))]


def list_parquet_files(output: str) -> list[Path]:
    return list(Path(output).rglob("*.parquet"))


def wait_for(condition, timeout_seconds=60.0) -> bool:
    deadline = time.monotonic() + timeout_seconds
    while not condition() and time.monotonic() < deadline:
        time.sleep(0.02)
    return bool(condition())


def make_requests_df(spark, count):
    return spark.range(count).select(
        F.col("id").alias(CALL_KEY), F.col("id").alias("number")
    )


def test_responses_are_reused_across_actions(spark, output, calls):
    service = calls.watching(lambda number: (200, f"ş{number}"))
    responses_df = call_once(make_requests_df(spark, 20), service, ["number"], output)
    assert responses_df.count() == 20
    assert rows(responses_df) == [(number, 200, f"ş{number}") for number in range(20)]
    assert sorted(calls.made()) == [(number,) for number in range(20)]


def test_paused_run_resumes_without_repeating_calls(spark, output, calls):
    requests_df = make_requests_df(spark, 60)
    service = calls.watching(lambda number: (200, "{}"))
    with pytest.raises(RunPaused):
        call_once(
            requests_df,
            service,
            ["number"],
            output,
            CallPolicy(chunks=4, pause_after=2),
        )
    assert 0 < len(calls.made()) < 60
    assert (
        call_once(
            requests_df, service, ["number"], output, CallPolicy(chunks=3)
        ).count()
        == 60
    )
    assert (
        call_once(requests_df.where("number < 5"), service, ["number"], output).count()
        == 5
    )
    assert sorted(calls.made()) == [(number,) for number in range(60)]


@pytest.mark.parametrize("limit", [1, 3, 20])
def test_in_flight_calls_respect_concurrency_limit(spark, output, calls, limit):
    requests_df = make_requests_df(spark, 8 * limit)
    call_once(
        requests_df,
        make_slow_service(calls, 0.05),
        ["number"],
        output,
        CallPolicy(max_concurrent=limit),
    )
    assert peak_concurrency(calls) <= limit


def test_timed_out_calls_respect_concurrency_limit(spark, output, calls):
    policy = CallPolicy(timeout=0.2, max_concurrent=2)
    responses_df = call_once(
        make_requests_df(spark, 20),
        make_slow_service(calls, 600),
        ["number"],
        output,
        policy,
    )
    assert len(dict(calls.made())) == 20 and set(rows(responses_df, "status_code")) == {
        (None,)
    }
    assert peak_concurrency(calls) <= 2


def test_slow_call_does_not_block_other_calls_or_checkpointing(spark, output, calls):
    def service(number):
        calls.note(number)
        # Block the first call until all other calls have been made and every task has saved responses.
        while calls.made()[0] == (number,):
            dirs_with_output = {file.parent for file in Path(output).rglob("*.parquet")}
            if len(calls.made()) == 400 and dirs_with_output == set(
                Path(output).glob("*/task-*")
            ):
                break
            time.sleep(0.05)
        return 200, "{}"

    policy = CallPolicy(
        timeout=60,
        max_concurrent=2 * spark.sparkContext.defaultParallelism,
        save_every=0.1,
    )
    responses_df = call_once(
        make_requests_df(spark, 400), service, ["number"], output, policy
    )
    assert rows(responses_df, "status_code") == [(200,)] * 400


def test_cancelled_job_keeps_saved_responses(spark, output, calls):
    requests_df = make_requests_df(spark, 50)
    policy = CallPolicy(timeout=20, max_concurrent=1, save_every=0.05)
    hanging_service = calls.watching(
        lambda number: time.sleep(600 * (number == 30)) or (200, "{}")
    )
    reader = spark.read.schema(f"{CALL_KEY} bigint").option("recursiveFileLookup", True)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            call_once, requests_df, hanging_service, ["number"], output, policy
        )
        assert wait_for(
            lambda: list_parquet_files(output) and reader.parquet(output).count() == 30
        )
        spark.sparkContext.cancelAllJobs()
        assert "cancelled" in str(future.exception())
    assert (
        call_once(
            requests_df, calls.watching(lambda number: (200, "{}")), ["number"], output
        ).count()
        == 50
    )
    assert sorted(calls.made()) == [(number,) for number in sorted([*range(50), 30])]


def test_retried_task_repeats_only_unsaved_calls(spark, output, calls):
    def run_task_attempt(numbers):
        batch = pa.record_batch({CALL_KEY: numbers, "number": numbers})
        service = calls.watching(lambda number: (200, "{}"))
        folder = f"file:{output}/sitting"
        task = ServiceCallTask(
            service, CALL_KEY, ["number"], [CALL_KEY], folder, 1, 2, 10.0, 60.0, 600.0
        )
        with mock.patch.object(
            TaskContext, "get", lambda: mock.Mock(partitionId=lambda: 0)
        ):
            return next(task(iter([batch[:4], batch[4:]]))).to_pylist()

    expected_report = {"files": 1, "finished": True, "outage": False}
    assert (
        run_task_attempt([0, 1, 2, 3, 5])
        == run_task_attempt(list(range(9)))
        == [expected_report]
    )
    assert sorted(calls.made()) == [(number,) for number in range(9)]
    # Simulate a zombie task (presumed lost but still running) writing duplicate responses.
    shutil.copy(list_parquet_files(output)[0], f"{output}/sitting/task-0/late.parquet")
    responses_df = call_once(
        make_requests_df(spark, 9), calls.watching(abs), ["number"], output
    )
    assert (
        rows(responses_df) == [(number, 200, "{}") for number in range(9)]
        and len(calls.made()) == 9
    )


def test_slow_service_responses_are_saved_periodically(spark, output, calls):
    policy = CallPolicy(max_concurrent=2, save_every=0.2)
    responses_df = call_once(
        make_requests_df(spark, 40),
        make_slow_service(calls, 0.05),
        ["number"],
        output,
        policy,
    )
    assert responses_df.count() == 40 and len(list_parquet_files(output)) >= 4


def test_run_pauses_after_time_limit(spark, output, calls):
    requests_df = make_requests_df(spark, 30)
    time_limited_policy = CallPolicy(max_concurrent=1, save_every=0.1, pause_after=2)
    service = calls.watching(lambda number: time.sleep(0.05) or (200, ""))
    with pytest.raises(RunPaused):
        call_once(requests_df, service, ["number"], output, time_limited_policy)
    assert 0 < len(calls.made()) < 10
    assert (
        call_once(requests_df, service, ["number"], output).count()
        == len(calls.made())
        == 30
    )


def test_rate_limit_applies_across_all_tasks(spark, output, calls):
    def service(number):
        calls.note(time.time())
        return 200, "{}"

    policy = CallPolicy(max_concurrent=16, max_per_second=40)
    assert (
        call_once(
            make_requests_df(spark, 160), service, ["number"], output, policy
        ).count()
        == 160
    )
    start_times = [start for (start,) in calls.made()]
    num_tasks = min(16, spark.sparkContext.defaultParallelism)
    assert (
        max(
            sum(first <= start < first + 2 for start in start_times)
            for first in start_times
        )
        <= 80 + 2 * num_tasks
    )


def test_rate_limiter_does_not_burst_after_slow_call_or_crash():
    def service(kind):
        time.sleep(0.6 * (kind == "slow"))
        return os._exit(1) if kind == "crashes" else (200, "{}")

    start_time = time.monotonic()
    responses = answers(
        service, ["slow", *["quick", "crashes"] * 5], pace=RateLimiter(0.1)
    )
    assert [status for status, _ in responses] == [200, *[200, None] * 5]
    assert time.monotonic() - start_time > 0.6 + 0.85


def test_pool_yields_empty_batches_while_rate_limited():
    batches = list(
        CallPool(lambda: (200, ""), 1, 10.0, RateLimiter(0.01, delay=1.0)).answer(
            [("only", ())]
        )
    )
    assert batches[:2] == [[], []] and sum(batches, []) == [("only", (200, ""))]


@pytest.mark.parametrize("limit", [1, 12])
def test_outage_pauses_job_without_losing_rows(spark, output, calls, limit):
    def failing_service(number):
        return (200, "{}") if number < 100 else (503, "down") if number % 2 else 1 / 0

    requests_df = make_requests_df(spark, 50_000)
    policy = CallPolicy(max_concurrent=limit, outage_after=20)
    with pytest.raises(ServiceUnavailableError):
        call_once(
            requests_df, calls.watching(failing_service), ["number"], output, policy
        )
    assert len(calls.made()) < 5000
    responses_df = call_once(
        requests_df, lambda number: (200, "later"), ["number"], output, policy
    )
    counts_by_body = dict(rows(responses_df.groupBy("body").count()))
    assert counts_by_body.pop("{}") == 100
    # With concurrent calls, a late success can arrive after the first failures, which are then saved as final.
    assert (
        counts_by_body.pop("later")
        == 49_900 - sum(counts_by_body.values())
        >= 49_900 - 20 * (limit - 1)
    )


def test_intermittent_failures_do_not_trigger_outage(spark, output):
    def service(number):
        return (200 if number % 4 == 0 else 503, "") if number >= 20 else (500, "")

    policy = CallPolicy(max_concurrent=1, outage_after=4)
    responses_df = call_once(
        make_requests_df(spark, 40), service, ["number"], output, policy
    )
    assert rows(responses_df) == [(number, *service(number)) for number in range(40)]


def test_non_transient_responses_are_kept_during_outage():
    detector = OutageDetector(2)
    statuses = [503, 200, None, 429, 502, 404, 504]
    finalized = [
        detector.settled([(i, (status, ""))]) for i, status in enumerate(statuses)
    ]
    assert [[i for i, _ in responses] for responses in finalized] == [
        [],
        [0, 1],
        [],
        [],
        [],
        [5],
        [],
    ]
    assert detector.outage and not detector.doubtful


def test_pool_runs_calls_concurrently():
    barrier = multiprocessing.Barrier(3, timeout=5)
    responses = answers(lambda number: (200, str(barrier.wait())), range(3), lanes=3)
    assert sorted(responses) == [(200, "0"), (200, "1"), (200, "2")]


def test_hangs_exceptions_and_crashes_are_isolated_per_call():
    behaviors = {
        "hangs": lambda: time.sleep(600),
        "raises": lambda: 1 / 0,
        "bytes": lambda: (200, "ş".encode()),
        "spins in C": lambda: re.match("(a+)+b", "a" * 99),
        "ignores the alarm": lambda: (
            signal.signal(signal.SIGALRM, signal.SIG_IGN),
            time.sleep(600),
        ),
        "crashes": lambda: os._exit(7),
        "garbage": lambda: "no pair",
        "large": lambda: (200, "x\n" * 10**6),
        "plain": lambda: (201, None),
    }
    start_time = time.monotonic()
    responses = dict(
        zip(behaviors, answers(lambda kind: behaviors[kind](), behaviors, timeout=0.5))
    )
    assert time.monotonic() - start_time < 10
    assert responses.pop("garbage")[0] is None
    for timeout_case in ("hangs", "spins in C", "ignores the alarm"):
        assert responses.pop(timeout_case) == (None, "TimeoutError: no reply in 0.5 s")
    assert responses == {
        "raises": (None, "ZeroDivisionError: division by zero"),
        "bytes": (200, "ş"),
        "crashes": (
            None,
            "ChildProcessError: the call ended its process with status 7",
        ),
        "large": (200, "x\n" * 10**6),
        "plain": (201, None),
    }


def test_each_call_runs_exactly_once_when_some_calls_hang(calls):
    service = calls.watching(
        lambda number: time.sleep(600 * (number % 1000 == 700)) or (200, str(number))
    )
    responses = answers(service, range(3000), lanes=2, timeout=1.0)
    assert [i for i, response in enumerate(responses) if response != (200, str(i))] == [
        700,
        1700,
        2700,
    ]
    assert sorted(calls.made()) == [(number,) for number in range(3000)]


def test_timeout_kills_child_processes(tmp_path):
    answers(
        subprocess.run, [["sh", "-c", f"sleep 1; touch {tmp_path}/late"]], timeout=0.2
    )
    assert not wait_for((tmp_path / "late").exists, 1.5)


def test_call_policy_requires_positive_concurrency():
    with pytest.raises(ValueError, match="max_concurrent"):
        CallPolicy(max_concurrent=0)


def test_model_request_url_encodes_text_and_sends_api_key_in_header():
    sent_requests = []

    def opener(request, timeout):
        sent_requests.append(
            (request.method, request.full_url, request.unredirected_hdrs, timeout)
        )
        return FakeResponse(200, "{}")

    # Dummy API key, used only in this test.
    model = HttpModel(
        "https://m.example/p", ConnectionConfig({"x-api-key": "made-up"}, opener=opener)
    )
    assert model(3, "a&b #ç+") == (200, "{}")
    expected_url = "https://m.example/p?soru_metni=a%26b+%23%C3%A7%2B&ders_id=3"
    assert sent_requests == [("GET", expected_url, {"X-api-key": "made-up"}, 10.0)]
    assert "made-up" not in repr(model)


def test_http_error_is_returned_as_response():
    def opener(request, timeout):
        assert (request.method, request.data) == ("POST", b"{}")
        assert request.get_header("Idempotency-key") == "request-1/2"
        raise HTTPError(
            request.full_url, 503, "busy", {}, io.BytesIO("meşgul".encode())
        )

    marking_service = HttpMarkingService(ConnectionConfig(opener=opener))
    assert marking_service("https://m.example/7", "{}", "request-1", 2) == (
        503,
        "meşgul",
    )
