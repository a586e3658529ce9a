"""Run a task's service calls with bounded concurrency, a per-call timeout and no retries.

Threads cannot be interrupted, so calls run in worker processes (lanes) forked from the task. A worker sets
a SIGALRM timer before each call. When it fires, the OS terminates the worker and closes its connections,
regardless of what the call is doing or how busy the task is. A replacement worker starts only after that,
so timed-out calls never add to the load on a service.
"""

import json
import os
import pickle
import signal
import socket
import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from itertools import islice
from multiprocessing.connection import wait
from typing import Any, NoReturn

Reply = tuple[int | None, str | None]
Service = Callable[..., Reply]
# A caller-defined identifier and the arguments to pass to the service.
Call = tuple[Any, tuple]
CompletedCall = tuple[Any, Reply]

# Target duration of each batch of calls sent to a worker. With a real service, a batch is a single call.
BATCH_SECONDS = 0.02
MAX_BATCH_SIZE = 1024
# The pool yields at least this often.
POLL_INTERVAL_SECONDS = 0.25
# Grace period after the timeout before the task kills a worker that ignores SIGALRM.
GRACE_SECONDS = 2.0


class RateLimiter:
    """Allows one call every `interval` seconds, after an initial `delay`.

    Unused capacity carries over for at most `BATCH_SECONDS`, which prevents a burst after a slow period.
    """

    def __init__(self, interval: float = 0.0, delay: float = 0.0):
        self._spacing = interval
        self._next_at = time.monotonic() + delay

    def allows(self, batch_size: int) -> int:
        """Return how many calls an idle worker may take. If rate limited, at most one, started immediately."""
        if not self._spacing:
            return batch_size
        return int(not self.seconds_left())

    def count_call(self) -> None:
        """Record a call against the rate limit."""
        self._next_at = (
            max(self._next_at, time.monotonic() - BATCH_SECONDS) + self._spacing
        )

    def seconds_left(self) -> float:
        """Return the seconds until the next call is allowed."""
        return max(0.0, self._next_at - time.monotonic())


class CallPool:
    """Runs calls in at most `lanes` worker processes, rate limited by `pace`.

    A call that raises, exceeds `timeout` or crashes its worker returns a None status and an error
    message as its body. Other calls are unaffected.
    """

    def __init__(
        self,
        service: Service,
        lanes: int,
        timeout: float,
        pace: RateLimiter | None = None,
    ):
        self._service = service
        self._timeout = timeout
        self._pace = pace or RateLimiter()
        self._lanes: list[_Lane | None] = [None] * lanes

    def answer(self, calls: Iterable[Call]) -> Iterator[list[CompletedCall]]:
        """Yield each poll's completed calls, possibly none. `calls` is consumed only as workers become idle."""
        pending, requeued = iter(calls), deque()
        try:
            while True:
                throttled = self._deal(pending, requeued)
                busy_workers = [
                    worker for worker in self._lanes if worker and worker.hand
                ]
                if not (busy_workers or throttled):
                    return
                if not throttled and all(
                    len(worker.hand) > 1 for worker in busy_workers
                ):
                    # Let fast replies accumulate, since they are cheaper to read in bulk.
                    time.sleep(BATCH_SECONDS / 10)
                polled_at = time.monotonic()
                poll_timeout = (
                    min(POLL_INTERVAL_SECONDS, self._pace.seconds_left())
                    if throttled
                    else POLL_INTERVAL_SECONDS
                )
                ready = wait([worker.line for worker in busy_workers], poll_timeout)
                completed = []
                for worker in busy_workers:
                    alive = (
                        worker.read(completed)
                        if worker.line in ready
                        else polled_at < worker.deadline
                    )
                    if not alive:
                        completed.append(
                            (worker.hand.popleft()[0], self._retire(worker))
                        )
                        requeued.extend(worker.hand)
                yield completed
        finally:
            for worker in filter(None, self._lanes):
                self._retire(worker)

    def _deal(self, pending: Iterator[Call], requeued: deque[Call]) -> bool:
        """Dispatch calls to idle workers. Return True if the rate limiter throttled any of them."""
        for slot, worker in enumerate(self._lanes):
            if worker and worker.hand:
                continue
            if not (allowed := self._pace.allows(worker.share if worker else 1)):
                return True
            if batch := (
                [requeued.popleft()] if requeued else list(islice(pending, allowed))
            ):
                self._lanes[slot] = worker or self._open_lane()
                self._lanes[slot].take(batch)
                self._pace.count_call()
        return False

    def _open_lane(self) -> "_Lane":
        parent_sock, child_sock = socket.socketpair()
        pid = os.fork()
        if not pid:
            inherited = [
                parent_sock,
                *(worker.line for worker in self._lanes if worker),
            ]
            _run_worker(child_sock, inherited, self._service, self._timeout)
        child_sock.close()
        # Give the worker its own process group so any subprocesses a call starts are killed with it.
        os.setpgid(pid, pid)
        return _Lane(pid, parent_sock, self._timeout + GRACE_SECONDS)

    def _retire(self, worker: "_Lane") -> Reply:
        """Kill a worker, wait for it to exit, and return the error reply for its in-flight call."""
        self._lanes[self._lanes.index(worker)] = None
        with suppress(ProcessLookupError, PermissionError):
            os.killpg(worker.process, signal.SIGKILL)
        exit_code = os.waitstatus_to_exitcode(os.waitpid(worker.process, 0)[1])
        worker.line.close()
        if exit_code == -signal.SIGALRM or (
            exit_code == -signal.SIGKILL and time.monotonic() >= worker.deadline
        ):
            return None, f"TimeoutError: no reply in {self._timeout:g} s"
        return (
            None,
            f"ChildProcessError: the call ended its process with status {exit_code}",
        )


class _Lane:
    """Parent-side handle for a worker process. `hand` queues its pending calls; the first is in flight."""

    def __init__(self, pid: int, sock: socket.socket, hard_timeout: float):
        self.process = pid
        self.line = sock
        self.hand: deque[Call] = deque()
        self.share = 1
        self.deadline = self._dealt_at = 0.0
        self._patience = hard_timeout
        self._unread = b""

    def take(self, calls: list[Call]) -> None:
        self.hand.extend(calls)
        # A dead worker is detected on the next read.
        with suppress(ConnectionError):
            self.line.sendall(pickle.dumps([args for _, args in calls]))
        self._dealt_at = time.monotonic()
        self.deadline = self._dealt_at + self._patience

    def read(self, completed: list[CompletedCall]) -> bool:
        """Append the received replies to `completed` and return whether the worker is still alive."""
        received = b""
        with suppress(ConnectionError):
            received = self.line.recv(1 << 20)
        if not received:
            return False
        *lines, self._unread = (self._unread + received).split(b"\n")
        replies = json.loads(b"[" + b",".join(lines) + b"]")
        completed += [(self.hand.popleft()[0], tuple(reply)) for reply in replies]
        now = time.monotonic()
        self.deadline = now + self._patience
        if not self.hand:
            scale_factor = min(4.0, BATCH_SECONDS / max(now - self._dealt_at, 1e-6))
            self.share = max(1, min(MAX_BATCH_SIZE, int(self.share * scale_factor)))
        return True


def _run_worker(
    sock: socket.socket,
    inherited: list[socket.socket],
    service: Service,
    timeout: float,
) -> NoReturn:
    """Process calls until the parent closes the socket, then exit without returning to the task's code."""
    try:
        for inherited_sock in inherited:
            inherited_sock.close()
        signal.signal(signal.SIGALRM, signal.SIG_DFL)
        reader = sock.makefile("rb")
        while True:
            for args in pickle.load(reader):
                signal.setitimer(signal.ITIMER_REAL, timeout)
                reply = _call(service, args)
                signal.setitimer(signal.ITIMER_REAL, 0)
                sock.sendall(json.dumps(reply).encode() + b"\n")
    finally:
        os._exit(1)


def _call(service: Service, args: tuple) -> Reply:
    try:
        status, body = service(*args)
        if isinstance(body, str):
            body = body.encode("utf-8", "replace")
        text = None if body is None else body.decode("utf-8", "replace")
        return None if status is None else int(status), text
    except Exception as error:
        return (
            None,
            f"{type(error).__name__}: {error}".encode("utf-8", "replace").decode(),
        )
