"""Count the document frequency of each token link between two tokenizers with an external merge sort.

1. Each task buffers and sorts a *block* of records, one (A ID, B ID, document) per link. The block is
   spilled as zstd-compressed *runs*, one per *radix* (the low bits of the A ID).
2. Runs with the same radix go through a multi-level k-way merge, `fan_in` at a time, until a single run
   has every pair's count. The merge only reads each run's pairs and their counts, so a pair that appears
   in every document costs one record per run.
3. The final run is sorted by A ID, so each ID's highest count is the maximum of a contiguous range. It is
   joined back to the spilled runs, again `fan_in` at a time, and the pair metrics are summed per document.

A task's memory use is bounded by one block, `fan_in` runs, or the distinct pairs of one radix.
"""

import heapq
import io
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from shelfwright.llm.alignment import (
    ALIGNMENT_TYPE,
    iter_aligned_batches,
    find_token_links,
    with_prefix_space,
)
from shelfwright.llm.arrays import flag_run_starts
from shelfwright.llm.frames import column, repartition_if_small
from shelfwright.llm.vocabulary import TokenizerFile, Tokens
from shelfwright.llm.workers import prepare_workers
from shelfwright.sinks.scratch import Scratch, materialize

LINK_METRICS = ("n_links", "n_best", "count_sum")

# Each record is bit-packed into one integer: radix, A ID, B ID, and the document's position in its block.
_ID_BITS = 20
_POSITION_BITS = 16
_MAX_RADIX_BITS = 63 - 2 * _ID_BITS - _POSITION_BITS
# Runs are read and written this many pairs at a time.
_RECORDS_PER_READ = 4096
_PAIR_COUNT_STRUCT = struct.Struct("=qq")

# `pairs` stores each pair with its document count, `repeats` each pair's record count, and `places`
# each record's document position. `row_no` is the row number of the block's first document.
_COMPRESSED_FIELDS = dict.fromkeys(("pairs", "repeats", "places"), pa.binary())
_RUN_TYPE = pa.struct({"row_no": pa.int64(), "radix": pa.int32()} | _COMPRESSED_FIELDS)


def count_links(
    docs_df: DataFrame,
    a: TokenizerFile,
    b: TokenizerFile,
    *derived_cols: Column | str,
    text_col: str = "text",
    block_records: int = 1 << 21,
    radix_bits: int = 5,
    fan_in: int = 64,
) -> DataFrame:
    """Align each text as `align_tokens` does, and replace the text column with three link metrics.

    An ID pair's count is the number of rows that link it. `n_links` is the number of links in a row,
    `count_sum` is the sum of their counts, and `n_best` is the number of links with the highest count for
    their A ID, including ties. Alignments are several times larger than the corpus, so only the
    `derived_cols` computed from them are kept. The other settings bound memory and do not affect the metrics.

    Rows without tokens get zeros. Every row counts as a document, including duplicates, and a row with more
    than `block_records` links just enlarges its block. Other columns pass through unless their name collides
    with a metric or alignment column, and empty input returns no rows.
    """
    if block_records < 1 or fan_in < 2 or not 0 <= radix_bits <= _MAX_RADIX_BITS:
        raise ValueError(
            f"blocks need a record, merges two runs, and a radix 0 to {_MAX_RADIX_BITS} bits"
        )
    prepare_workers()
    passthrough_schema = docs_df.drop(
        text_col, *ALIGNMENT_TYPE.names, *LINK_METRICS
    ).schema
    input_cols = (
        F.monotonically_increasing_id(),
        with_prefix_space(text_col),
        *map(column, passthrough_schema.names),
    )
    partitioned_df = repartition_if_small(docs_df, column(text_col))
    numbered_df = partitioned_df.select(
        *(expr.alias(str(i)) for i, expr in enumerate(input_cols))
    )
    run_col = "_" * (1 + max(map(len, docs_df.columns)))
    spill_schema = from_arrow_schema(pa.schema([(run_col, _RUN_TYPE), *ALIGNMENT_TYPE]))
    spiller = _RunSpiller(a, b, block_records, radix_bits)
    aligned_df = numbered_df.mapInArrow(
        spiller, StructType([*spill_schema, *passthrough_schema.toNullable()])
    )
    projected_df = aligned_df.select(
        run_col, *map(column, passthrough_schema.names), *derived_cols
    )
    output_cols = [f"kept_{i}" for i in range(1, len(projected_df.columns))]
    with Scratch(docs_df.sparkSession, "links") as scratch:
        spilled_df = scratch.save(
            projected_df.toDF("run", *output_cols).select("run.*", *output_cols), "runs"
        )
        runs_df = spilled_df.where(F.col("radix").isNotNull()).select(*_RUN_TYPE.names)
        num_groups = max(1, ceil(runs_df.select("row_no").distinct().count() / fan_in))
        runs_df = runs_df.withColumn(
            "merge", F.pmod(F.xxhash64("row_no"), F.lit(num_groups))
        )
        totals_df = scratch.save(
            _merge_runs_by_radix(runs_df, num_groups, fan_in), "totals"
        )
        partial_metrics_df = (
            runs_df.groupBy("radix", "merge")
            .cogroup(
                totals_df.withColumn("merge", _explode_range(num_groups)).groupBy(
                    "radix", "merge"
                )
            )
            .applyInArrow(
                _compute_partial_metrics,
                ", ".join(f"{name} bigint" for name in ("row_no", *LINK_METRICS)),
            )
        )
        metrics_df = partial_metrics_df.groupBy("row_no").agg(
            *(F.sum(name).alias(name) for name in LINK_METRICS)
        )
        joined_df = spilled_df.where(F.col("radix").isNull()).join(
            metrics_df, "row_no", "left"
        )
        result_df = joined_df.select(
            *output_cols,
            *(F.coalesce(name, F.lit(0)).alias(name) for name in LINK_METRICS),
        )
        return materialize(result_df, "link-figures").toDF(
            *projected_df.columns[1:], *LINK_METRICS
        )


def merge_runs(runs: Iterable[bytes]) -> bytes:
    """K-way merge compressed runs of ascending (pair, count) records, summing the counts for each pair."""
    by_pair = groupby(heapq.merge(*map(_iter_pair_counts, runs)), itemgetter(0))
    totals = ((pair, sum(map(itemgetter(1), records))) for pair, records in by_pair)
    buffer = io.BytesIO()
    with zstandard.ZstdCompressor(1).stream_writer(buffer, closefd=False) as stream:
        for chunk in batched(totals, _RECORDS_PER_READ):
            stream.write(np.array(chunk, np.int64).tobytes())
    return buffer.getvalue()


@dataclass(frozen=True)
class _RunSpiller:
    """Converts a task's numbered texts into sorted runs, and also emits each aligned row with a null radix."""

    a: TokenizerFile
    b: TokenizerFile
    block_records: int
    radix_bits: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if max(len(self.a.load()), len(self.b.load())) > 1 << _ID_BITS:
            raise ValueError(f"a tokenizer may have at most {1 << _ID_BITS} IDs")
        block, first_row_no, columns = [], 0, []
        for batch_row_nos, texts, *passthrough_cols in (
            batch.columns for batch in batches
        ):
            for row_slice, aligned in iter_aligned_batches(
                texts, self.a.load(), self.b.load()
            ):
                row_nos = batch_row_nos[row_slice].to_numpy()
                columns = [
                    *aligned.flatten(),
                    *(values[row_slice] for values in passthrough_cols),
                ]
                if (
                    sum(map(len, block)) >= self.block_records
                    or (row_nos[-1] - first_row_no) >> _POSITION_BITS
                ):
                    yield _output(self._runs(block, first_row_no), columns, blank=True)
                    first_row_no = row_nos[0]
                block.append(self._records(aligned, row_nos - first_row_no))
                yield _output([{"row_no": row_no} for row_no in row_nos], columns)
        if block:
            yield _output(self._runs(block, first_row_no), columns, blank=True)

    def _records(self, aligned: pa.StructArray, positions: np.ndarray) -> np.ndarray:
        a = Tokens.from_arrow(aligned.field("a_ids"))
        b = Tokens.from_arrow(aligned.field("b_ids"))
        a_ids = a.ids.astype(np.int64)
        b_ids = b.ids.astype(np.int64)
        a_indices, b_indices = find_token_links(
            self.a.load().token_sizes[a_ids], self.b.load().token_sizes[b_ids]
        )
        prefixed_a_ids = (a_ids & (1 << self.radix_bits) - 1) << _ID_BITS | a_ids
        a_packed = prefixed_a_ids << _ID_BITS + _POSITION_BITS | np.repeat(
            positions, np.diff(a.bounds)
        )
        return a_packed[a_indices] | (b_ids << _POSITION_BITS)[b_indices]

    def _runs(self, block: list[np.ndarray], first_row_no: int) -> list[dict]:
        """Sort and compress a block's records into one run per radix, clearing `block` in place."""
        records = np.concatenate([np.empty(0, np.int64), *block])
        block.clear()
        records.sort()
        radix_bounds = (
            np.arange(1, 1 << self.radix_bits) << 2 * _ID_BITS + _POSITION_BITS
        )
        runs = enumerate(np.split(records, np.searchsorted(records, radix_bounds)))
        return [
            {"row_no": first_row_no, "radix": radix, **_serialize_run(run)}
            for radix, run in runs
            if len(run)
        ]


def _serialize_run(records: np.ndarray) -> dict[str, bytes]:
    pair_starts = np.flatnonzero(flag_run_starts(records >> _POSITION_BITS))
    pairs = records[pair_starts] >> _POSITION_BITS & (1 << 2 * _ID_BITS) - 1
    doc_counts = np.add.reduceat(flag_run_starts(records), pair_starts, dtype=np.int64)
    fields = {
        "pairs": np.column_stack([pairs, doc_counts]),
        "repeats": np.diff(pair_starts, append=len(records)),
        # Delta-encode the positions. Deltas are mostly small, and wrap around at the start of the next pair.
        "places": np.diff(records, prepend=0).astype(np.uint16),
    }
    return {
        name: zstandard.compress(values.tobytes(), 1) for name, values in fields.items()
    }


def _merge_runs_by_radix(runs_df: DataFrame, num_groups: int, fan_in: int) -> DataFrame:
    """Recursively merge runs assigned to `num_groups` merge groups into one run of `pairs` per `radix`."""

    def merge_group(group: pa.Table) -> pa.Table:
        pairs = pa.array([merge_runs(group["pairs"].to_pylist())])
        return group.select(["radix", "merge"])[:1].append_column("pairs", pairs)

    runs_df = runs_df.select("radix", "merge", "pairs")
    merged_df = runs_df.groupBy("radix", "merge").applyInArrow(
        merge_group, runs_df.schema
    )
    if num_groups == 1:
        return merged_df.drop("merge")
    next_num_groups = ceil(num_groups / fan_in)
    return _merge_runs_by_radix(
        merged_df.withColumn("merge", F.col("merge") % next_num_groups),
        next_num_groups,
        fan_in,
    )


def _compute_partial_metrics(runs: pa.Table, totals: pa.Table) -> pa.Table:
    """Compute partial per-document metrics for a group of runs, given the corpus-wide counts for their radix."""
    pairs, counts = (
        _decompress_array(totals["pairs"][0].as_py(), np.int64).reshape(-1, 2).T.copy()
    )
    is_new_a_id = flag_run_starts(pairs >> _ID_BITS)
    is_best = (
        counts
        == np.maximum.reduceat(counts, np.flatnonzero(is_new_a_id))[
            np.cumsum(is_new_a_id) - 1
        ]
    )
    partial_metrics = [np.empty((4, 0), np.int64)]
    for run in runs.to_pylist():
        pair_indices = np.searchsorted(
            pairs, _decompress_array(run["pairs"], np.int64)[::2]
        )
        repeats = _decompress_array(run["repeats"], np.int64)
        positions = np.cumsum(
            _decompress_array(run["places"], np.uint16), dtype=np.uint16
        ).astype(np.intp)
        n_links = np.bincount(positions)
        n_best, count_sum = np.zeros((2, len(n_links)), np.int64)
        np.add.at(
            n_best,
            positions,
            np.repeat(is_best[pair_indices].astype(np.int64), repeats),
        )
        np.add.at(count_sum, positions, np.repeat(counts[pair_indices], repeats))
        offsets = np.flatnonzero(n_links)
        partial_metrics.append(
            np.array(
                [
                    run["row_no"] + offsets,
                    n_links[offsets],
                    n_best[offsets],
                    count_sum[offsets],
                ]
            )
        )
    return pa.table(list(np.hstack(partial_metrics)), ["row_no", *LINK_METRICS])


def _iter_pair_counts(run: bytes) -> Iterator[tuple[int, int]]:
    with zstandard.ZstdDecompressor().stream_reader(run) as stream:
        while chunk := stream.read(_RECORDS_PER_READ * _PAIR_COUNT_STRUCT.size):
            yield from _PAIR_COUNT_STRUCT.iter_unpack(chunk)


def _decompress_array(run: bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(run), dtype
    )


def _output(
    runs: list[dict], columns: list[pa.Array], blank: bool = False
) -> pa.RecordBatch:
    """Build a spill batch of `runs` alongside `columns`, or alongside nulls of the same types if `blank` is set."""
    arrays = (
        [pa.nulls(len(runs), values.type) for values in columns] if blank else columns
    )
    return pa.record_batch(
        [pa.array(runs, _RUN_TYPE), *arrays], [str(i) for i in range(1 + len(columns))]
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1)))
