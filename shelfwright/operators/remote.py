"""Call a remote service once per row of a DataFrame and checkpoint the responses.

Spark re-evaluates a lazy plan on every action, which would repeat the calls. Responses are therefore
written directly to storage, and everything downstream reads the saved copy.

All calls are made in one job. Its tasks share the concurrency limit, and each checkpoints its own
responses independently, so no task blocks on another::

    <folder>/<run ID>/task-3/<one file per checkpoint>

A lost task or an interrupted job repeats only the calls since its last checkpoint. Delivery is
therefore at least once, and `call_key` identifies duplicates.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from shelfwright.operators.sequences import latest_per_key
from shelfwright.services.journal import ServiceCallTask
from shelfwright.services.pool import Service
from shelfwright.sinks.filesystem import exists, qualify_path

CALL_KEY = "call_key"

_CHUNK_BITS = 40
_RESPONSE_FIELDS = (
    StructField("status_code", IntegerType()),
    StructField("body", StringType()),
)


@dataclass(frozen=True)
class CallPolicy:
    """Concurrency, rate limit and checkpoint settings for service calls.

    timeout: Seconds after which a call is cancelled and recorded with no response. Calls are not retried.
    max_concurrent: Maximum concurrent calls across the cluster; defaults to one per core.
    save_every: Maximum interval, in seconds, between a task's checkpoints of new responses.
    pause_after: Raise `RunPaused` after this many `save_every` intervals, to spread a job over several runs.
    chunks: Split the calls into this many chunks, and make `pause_after` count chunks instead of intervals.
    max_per_second: Maximum calls started per second across the cluster, for a rate-limited service.
    outage_after: Raise `ServiceUnavailableError` after this many consecutive calls in a task get no
        response, or status 429 or 502 to 504. These calls are not saved, so the next run retries them.
        If unset, an outage fails all remaining rows.
    """

    timeout: float = 10.0
    max_concurrent: int | None = None
    save_every: float = 60.0
    pause_after: int | None = None
    chunks: int | None = None
    max_per_second: float | None = None
    outage_after: int | None = None

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if value is not None and value <= 0:
                raise ValueError(f"{name} must be positive")


class RunPaused(Exception):
    """Raised when a job pauses according to its policy. Rerunning it resumes from the saved responses."""


class ServiceUnavailableError(RunPaused):
    """Raised when a job stops because the service was repeatedly unavailable."""


def call_once(
    requests: DataFrame,
    service: Service,
    arguments: Sequence[str],
    folder: str,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Call `service(*arguments)` for each request that has no response saved in `folder`.

    `requests` has one row per `call_key`, and is read in full before the first call. The result contains
    the key, the non-argument columns, and the `status_code` and `body` of the response. A call
    that raised or timed out has a null status; it fails only its own row.
    """
    spark = requests.sparkSession
    passthrough_cols = [
        name for name in requests.columns if name == CALL_KEY or name not in arguments
    ]
    schema = StructType(
        [*(requests.schema[name] for name in passthrough_cols), *_RESPONSE_FIELDS]
    )

    def read_responses() -> DataFrame:
        folders = [folder] if exists(spark, folder) else []
        return spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)

    is_resuming = exists(spark, folder)
    pending = (
        requests.join(read_responses(), CALL_KEY, "left_anti")
        if is_resuming
        else requests
    )
    run_requests, has_deferred = _select_requests_for_run(pending, policy)
    cores = spark.sparkContext.defaultParallelism
    max_concurrent = policy.max_concurrent or cores
    task = ServiceCallTask(
        service,
        CALL_KEY,
        arguments,
        passthrough_cols,
        folder=f"{qualify_path(spark, folder)}/{uuid.uuid4().hex}",
        tasks=min(max_concurrent, cores),
        max_concurrent=max_concurrent,
        timeout=policy.timeout,
        save_every=policy.save_every,
        seconds=(
            policy.pause_after * policy.save_every
            if policy.pause_after and not policy.chunks
            else inf
        ),
        max_per_second=policy.max_per_second or inf,
        outage_after=policy.outage_after,
    )
    # Sort by key so that a retried task finds each batch's saved keys in one narrow range.
    partitioned = run_requests.repartition(
        task.tasks, F.xxhash64(CALL_KEY)
    ).sortWithinPartitions(CALL_KEY)
    task_results = partitioned.mapInArrow(
        task, "files bigint, finished boolean, outage boolean"
    ).collect()
    if any(result.outage for result in task_results):
        raise ServiceUnavailableError(
            f"{policy.outage_after} calls in a row failed; the replies so far are in {folder}"
        )
    if has_deferred or not all(result.finished for result in task_results):
        raise RunPaused(
            f"paused as the policy asks; the replies so far are in {folder}"
        )
    responses = read_responses()
    if len(responses.inputFiles()) == sum(result.files for result in task_results):
        return responses
    return (
        _deduplicate_responses(responses)
        .join(requests, CALL_KEY, "left_semi")
        .select(*schema.names)
    )


def _select_requests_for_run(
    pending: DataFrame, policy: CallPolicy
) -> tuple[DataFrame, bool]:
    """Return the requests in this run's chunks, and whether any are deferred to a later run."""
    if not (policy.chunks and policy.pause_after):
        return pending, False
    key_hash = F.shiftrightunsigned(F.xxhash64(CALL_KEY), 64 - _CHUNK_BITS)
    chunk = F.floor(key_hash / 2**_CHUNK_BITS * policy.chunks)
    first_chunks = (
        pending.select(chunk.alias("chunk"))
        .distinct()
        .orderBy("chunk")
        .take(policy.pause_after + 1)
    )
    if len(first_chunks) <= policy.pause_after:
        return pending, False
    return pending.where(chunk < first_chunks[-1].chunk), True


def _deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Keep one response per key, preferring a non-null status. A zombie task may have run alongside its retry."""
    sort_keys = {
        "_answered": F.col("status_code").isNotNull(),
        "_file": F.col("_metadata.file_name"),
    }
    return latest_per_key(
        responses.withColumns(sort_keys), [CALL_KEY], list(sort_keys)
    ).drop(*sort_keys)
