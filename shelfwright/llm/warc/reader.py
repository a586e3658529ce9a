"""Read WARC files in parallel byte ranges, verifying every record boundary.

A task that starts mid-file cannot distinguish a real record from an archive embedded in a payload.
Each task therefore emits every *candidate* (a well-formed record at an occurrence of the magic bytes)
along with its successor's offset. The real records are the candidates reachable from offset 0.

Reachability is computed by pointer jumping at two levels. Each task first compresses its local chains
to the offsets where they exit its range. Spark then applies pointer jumping across ranges, in a number
of passes logarithmic in the ranges per file, to find where the real record chain enters each range.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwright.llm.arrays import MAX_BATCH_BYTES
from shelfwright.llm.frames import left_join_lookup, column
from shelfwright.llm.warc import records
from shelfwright.llm.warc.storage import open_range
from shelfwright.llm.workers import prepare_workers
from shelfwright.operators.joins import lookup_join
from shelfwright.sinks.scratch import Scratch, materialize

# Maps output columns to the WARC header fields extracted as strings.
FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page_id": "warc-page-id",
    "declared_digest": "warc-payload-digest",
}

# Minimum tasks per core, capped at one task per range, so small inputs still use every core.
TASKS_PER_CORE = 2

_RECORD_SCHEMA = pa.schema(
    {"path": pa.string(), "offset": pa.int64()}
    | dict.fromkeys([*FIELDS, "payload_digest"], pa.string())
    | {"payload": pa.binary()}
)
_CANDIDATE_SCHEMA = pa.schema(
    {"path": pa.string(), "start": pa.int64(), "stop": pa.int64()}
    | dict.fromkeys(["offsets", "successors", "exits"], pa.list_(pa.int64()))
)


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the `path` and `length` of the WARC files in a directory."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(input_dir).select("path", "length")


def read_warc(
    files: DataFrame,
    *,
    range_bytes: int = 8 << 20,
    task_bytes: int = 1 << 30,
    strict: bool = True,
) -> DataFrame:
    """Read records from the listed WARC files (`path`, `length`), uncompressed or gzipped per record.

    Returns `path`, `offset`, the `FIELDS` columns, the `payload` without HTTP headers, and its computed
    `payload_digest`. The last two are null for revisit records; see `resolve_revisits`. Each task reads
    up to `task_bytes`, buffering one range at a time.

    If the record chain breaks before the end of a file, the job fails. With `strict=False`, the records
    before the break are returned instead. Duplicate file entries are read once. Empty files, rows with
    nulls and empty input produce no records. Other columns are ignored.
    """
    if range_bytes < 1 or task_bytes < range_bytes:
        raise ValueError("range_bytes must be positive, and at most task_bytes")
    listing_df = files.select("path", F.col("length").cast("bigint"))
    files = listing_df.where("path IS NOT NULL AND length > 0").distinct()
    prepare_workers()
    ranges_per_file = F.ceil(F.col("length") / range_bytes)
    total_ranges, max_ranges = (
        count or 1
        for count in files.agg(F.sum(ranges_per_file), F.max(ranges_per_file)).first()
    )
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        ceil(total_ranges / (task_bytes // range_bytes)),
        min(total_ranges, TASKS_PER_CORE * num_cores),
    )
    starts_df = files.withColumn(
        "start",
        F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))),
    )
    ranges_df = starts_df.select(
        "path", "start", F.least(F.col("start") + range_bytes, "length").alias("stop")
    )
    with Scratch(files.sparkSession, "warc-chains") as scratch:
        scanned_df = ranges_df.repartition(num_tasks).mapInArrow(
            _find_candidates, from_arrow_schema(_CANDIDATE_SCHEMA)
        )
        candidates_df = scratch.save(scanned_df, "candidates")
        entries_df = _find_entry_offsets(
            candidates_df, range_bytes, (max_ranges - 1).bit_length(), scratch
        )
        bounds_df = materialize(
            candidates_df.drop("exits").join(entries_df, ["path", "start"]),
            "warc-boundaries",
        )
    records_df = bounds_df.repartition(num_tasks).mapInArrow(
        partial(_read_ranges, strict), from_arrow_schema(_RECORD_SCHEMA)
    )
    return records_df.withColumn("page_id", F.col("page_id").try_cast("bigint"))


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with the given columns from the response that each revisit refers to.

    Responses get their own values, and revisits with no matching response get null. An existing `original`
    column is replaced and all others are preserved. The input is scanned twice, so materialize it first.
    """
    own_values = F.when(
        F.col("record_type") != "revisit", F.struct(*map(column, columns))
    )
    responses_by_id = records_df.where("record_type = 'response'").groupBy(
        F.col("record_id").alias("refers_to")
    )
    originals_df = responses_by_id.agg(F.min(own_values).alias("original"))
    joined_df = left_join_lookup(
        records_df, originals_df, refers_to=F.col("refers_to"), spread_by="record_id"
    )
    return joined_df.withColumn("original", F.coalesce(own_values, "original"))


def _find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        start = split["start"]
        stop = split["stop"]
        edges = []
        with open_range(
            split["path"], start, stop + len(records.RECORD_MAGIC)
        ) as source:
            for magic in (records.RECORD_MAGIC, records.GZIP_MAGIC):
                pos = -1
                while 0 <= (pos := source.held.find(magic, pos + 1)) < stop - start:
                    if next_offset := records.next_record_offset(source, start + pos):
                        edges.append((start + pos, next_offset))
        offsets, successors = np.array(sorted(edges), np.int64).reshape(-1, 2).T
        *_, terminal_indices = _iter_jump_pointers(offsets, successors)
        candidates = {
            "offsets": offsets,
            "successors": successors,
            "exits": successors[terminal_indices],
        }
        yield pa.RecordBatch.from_pylist([split | candidates], _CANDIDATE_SCHEMA)


def _iter_jump_pointers(
    offsets: np.ndarray, successors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the indices 1, 2, 4, ... hops ahead of each candidate. The last in a chain points to itself."""
    pointers = np.where(
        np.isin(successors, offsets),
        np.searchsorted(offsets, successors),
        np.arange(len(offsets)),
    )
    yield pointers
    while not np.array_equal(next_pointers := pointers[pointers], pointers):
        yield (pointers := next_pointers)


def _find_entry_offsets(
    candidates_df: DataFrame, range_bytes: int, num_passes: int, scratch: Scratch
) -> DataFrame:
    """Return `entry`, the first offset reachable from offset 0, for each range (`path`, `start`) that has one."""
    node_keys = ["path", "offset"]
    range_start = (F.col("offset") - F.col("offset") % range_bytes).alias("start")
    node_offsets = F.array_union(
        "exits", F.when(F.col("start") == 0, F.array("start")).otherwise(F.array())
    )
    nodes_df = (
        candidates_df.select("path", F.explode(node_offsets).alias("offset"))
        .distinct()
        .select("*", range_start)
    )
    target = F.get(
        "exits", (F.array_position("offsets", F.col("offset")) - 1).cast("int")
    )
    nodes_df = nodes_df.join(candidates_df, ["path", "start"]).select(
        *node_keys, target.alias("target"), (F.col("offset") == 0).alias("reached")
    )
    for _ in range(num_passes):
        nodes_df = scratch.save(nodes_df, "pointers")
        reachable_df = (
            nodes_df.where("reached")
            .select("path", "target", "reached")
            .toDF(*node_keys, "arrived")
        )
        next_hop_df = nodes_df.select(*node_keys, "target").toDF(
            "path", "target", "further"
        )
        joined_df = lookup_join(
            nodes_df, next_hop_df, ["path", "target"], spread_by="offset"
        ).join(reachable_df, node_keys, "left")
        is_reachable = F.col("reached") | F.isnotnull("arrived")
        nodes_df = joined_df.select(
            *node_keys, F.col("further").alias("target"), is_reachable.alias("reached")
        )
    return (
        nodes_df.where("reached")
        .groupBy("path", range_start)
        .agg(F.min("offset").alias("entry"))
    )


def _read_ranges(
    strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        offsets, successors = (
            np.array(split[name], np.int64) for name in ("offsets", "successors")
        )
        is_reachable = offsets == split["entry"]
        for pointers in _iter_jump_pointers(offsets, successors):
            is_reachable[pointers[is_reachable]] = True
        end = successors[is_reachable].max(initial=split["entry"])
        if strict and end < split["stop"]:
            raise records.CorruptArchiveError(
                f"no whole record at offset {end} of {split['path']}"
            )
        with open_range(split["path"], split["entry"], end) as source:
            yield from _batch_records(
                {"path": split["path"], "offset": start} | _record_to_row(fields, block)
                for start, stop in zip(
                    offsets[is_reachable].tolist(), successors[is_reachable].tolist()
                )
                for fields, block in records.decode(source, start, stop)
            )


def _batch_records(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    """Stream records in batches by payload size, since a range can decompress to an arbitrary size."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row.get("payload", b""))
        if batch_bytes >= MAX_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)


def _record_to_row(fields: dict[str, str], block: bytes) -> dict:
    row = {name: fields.get(field) for name, field in FIELDS.items()}
    if row["record_type"] == "revisit":
        return row
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(records.BLANK_LINE)[2] if is_http else block
    return row | {"payload": payload, "payload_digest": records.sha1_base32(payload)}
