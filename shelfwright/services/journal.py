"""Per-task logic for calling a service and incrementally checkpointing its replies."""

import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from math import inf

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext

from shelfwright.services.pool import (
    CompletedCall,
    Call,
    CallPool,
    RateLimiter,
    Service,
)
from shelfwright.services.storage import TaskFolder

# Soft limits on a task's buffer (reply count and total characters), regardless of service throughput.
MAX_UNSAVED_REPLIES = 200_000
MAX_UNSAVED_TEXT = 32 << 20
# Statuses that a down or overloaded service returns for any request. None means no reply.
UNAVAILABLE_STATUSES = (None, 429, 502, 503, 504)


class Journal:
    """Checkpoints one task's replies as atomically written Parquet files.

    A retried task opens the same directory, so it can skip requests saved by earlier attempts.
    """

    def __init__(self, path: str, key: str, save_every: float):
        self.files_written = 0
        self._folder = TaskFolder(path)
        self._earlier = self._folder.files()
        self._key = key
        self._save_every = save_every
        self._unsaved: list[CompletedCall] = []
        self._unsaved_text = 0
        self._saved_at = time.monotonic()

    def unanswered(self, requests: pa.RecordBatch) -> pa.RecordBatch:
        """Return the requests that no earlier attempt saved, reading only keys in the batch's key range."""
        if not self._earlier:
            return requests
        keys = requests[self._key]
        key_field = pc.field(self._key)
        range_filter = (key_field >= pc.min(keys)) & (key_field <= pc.max(keys))
        filesystem = self._folder.system
        saved_keys = pq.read_table(
            self._earlier,
            columns=[self._key],
            filters=range_filter,
            filesystem=filesystem,
        )
        return requests.filter(pc.invert(pc.is_in(keys, saved_keys[self._key])))

    def add(self, answered: list[CompletedCall]) -> None:
        """Buffer replies, each identified by batch and row index, and flush at the size or time limit."""
        self._unsaved += answered
        self._unsaved_text += sum(len(body or "") for _, (_, body) in answered)
        buffer_full = (
            len(self._unsaved) >= MAX_UNSAVED_REPLIES
            or self._unsaved_text >= MAX_UNSAVED_TEXT
        )
        if buffer_full or time.monotonic() - self._saved_at >= self._save_every:
            self.save()

    def save(self) -> None:
        """Flush the buffered replies and their request columns to a single Parquet file."""
        replies_by_batch = defaultdict(list)
        for (batch, row_index), reply in self._unsaved:
            replies_by_batch[id(batch)].append((batch, row_index, *reply))
        if replies_by_batch:
            stream = pa.BufferOutputStream()
            pq.write_table(
                pa.Table.from_batches(
                    map(_build_reply_batch, replies_by_batch.values())
                ),
                stream,
            )
            self._folder.put(f"{uuid.uuid4().hex}.parquet", stream.getvalue())
            self.files_written += 1
            self._unsaved, self._unsaved_text, self._saved_at = [], 0, time.monotonic()


class OutageDetector:
    """Buffers replies with a status in `UNAVAILABLE_STATUSES` to distinguish row failures from outages.

    Any other status shows that the service is up and releases them as row-level failures. `limit` consecutive
    unavailable replies signal an outage: they and any later ones are dropped, so their calls count as unsent.
    """

    def __init__(self, limit: int | None):
        self.outage = False
        self.doubtful: list[CompletedCall] = []
        self._limit = limit

    def settled(self, answered: list[CompletedCall]) -> list[CompletedCall]:
        """Process the latest replies and return all replies that are now safe to save."""
        if self._limit is None:
            return answered
        ready_to_save = []
        for call, reply in answered:
            if reply[0] not in UNAVAILABLE_STATUSES:
                ready_to_save += [*self.doubtful, (call, reply)]
                self.doubtful = []
            elif self.outage or len(self.doubtful) + 1 >= self._limit:
                self.outage, self.doubtful = True, []
            else:
                self.doubtful.append((call, reply))
        return ready_to_save


@dataclass(frozen=True)
class ServiceCallTask:
    """Calls `service` with each row's `arguments` columns and saves the reply with the `kept` columns.

    The `max_concurrent` and `max_per_second` limits are split across all `tasks`, which stagger their calls.
    A task stops taking new calls after `seconds` or on an outage. It yields one status row: the number of
    `files` written, whether it `finished` its rows, and whether it detected an `outage`.
    """

    service: Service
    key: str
    arguments: Sequence[str]
    kept: Sequence[str]
    folder: str
    tasks: int
    max_concurrent: int
    timeout: float
    save_every: float
    seconds: float
    max_per_second: float = inf
    outage_after: int | None = None

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        deadline = time.monotonic() + self.seconds
        journal = Journal(
            f"{self.folder}/task-{partition_id}", self.key, self.save_every
        )
        concurrency = len(range(partition_id, self.max_concurrent, self.tasks))
        rate_limiter = RateLimiter(
            self.tasks / self.max_per_second, partition_id / self.max_per_second
        )
        calls = self._calls(map(journal.unanswered, batches))
        detector = OutageDetector(self.outage_after)
        calls_to_send = _iter_until_stopped(
            lambda: detector.outage or time.monotonic() >= deadline, calls
        )
        try:
            with closing(
                CallPool(self.service, concurrency, self.timeout, rate_limiter).answer(
                    calls_to_send
                )
            ) as replies:
                for completed_calls in replies:
                    journal.add(detector.settled(completed_calls))
            journal.add(detector.doubtful)
        finally:
            journal.save()
        finished = not detector.outage and next(calls, None) is None
        report = {
            "files": journal.files_written,
            "finished": finished,
            "outage": detector.outage,
        }
        yield pa.RecordBatch.from_pylist([report])

    def _calls(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Call]:
        for batch in batches:
            passthrough_batch = batch.select(self.kept)
            for row_index, arguments in enumerate(
                zip(*(batch[name].to_pylist() for name in self.arguments))
            ):
                yield (passthrough_batch, row_index), arguments


def _iter_until_stopped(
    should_stop: Callable[[], bool], calls: Iterator[Call]
) -> Iterator[Call]:
    """Yield the first call, then continue until `should_stop()` is true, leaving the rest in `calls`."""
    for call in calls:
        yield call
        if should_stop():
            return


def _build_reply_batch(answered: list[tuple]) -> pa.RecordBatch:
    batches, row_indices, statuses, bodies = zip(*answered)
    return (
        batches[0]
        .take(pa.array(row_indices))
        .append_column("status_code", pa.array(statuses, pa.int32()))
        .append_column("body", pa.array(bodies, pa.string()))
    )
