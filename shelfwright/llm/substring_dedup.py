"""Exact substring deduplication: use suffix sorting to remove every passage that repeats in a corpus.

A *window* is the first `min_bytes` bytes of a suffix. Equal windows are adjacent in the suffix array,
which is built one bucket at a time and never fully materialized:

1. Each suffix is bucketed by its minimizer, the smallest hash of a short n-gram in its window. Equal
   windows share a bucket, and so do long *runs* of consecutive suffixes.
2. A bucket with a single suffix is already sorted. For the others, the text of each run is extracted
   as one *fragment*, and identical fragments are deduplicated and counted.
3. Tasks sort their buckets' suffixes with `SuffixSorter` and emit those equal to an adjacent suffix.
4. A bucket too large for one task is processed recursively with a longer n-gram.

Hashes are used only to partition the suffixes. Windows are compared on their actual bytes.

Word-level passages are found with the same sort, after encoding each word as a fixed-width code.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.arrays import (
    GOLDEN_RATIO_64,
    flag_run_starts,
    split_bytes,
    flatten_to_bytes,
    hash_spans,
    concat_ranges,
    iter_text_slices,
    find_token_spans,
    iter_weighted_slices,
    sliding_byte_windows,
)
from shelfwright.llm.frames import (
    left_join_lookup,
    digest,
    repartition_if_small,
    row_key,
    text_or_empty,
)
from shelfwright.llm.suffix_array import SuffixSorter
from shelfwright.llm.workers import prepare_workers
from shelfwright.operators.joins import lookup_join
from shelfwright.sinks.scratch import Scratch, materialize

# A longer initial n-gram would give smaller buckets, but shorter runs and therefore more text to shuffle.
GRAMS_PER_WINDOW = 6
# Number of suffixes assigned to buckets per batch.
ROUTING_STEP = 1 << 15
# Size of each word's hash code. Two distinct words collide with a probability of about 1 in 16 million.
WORD_CODE_BYTES = 3

# `owner` identifies a text's document when within-document duplicates are ignored.
# This sentinel means any document or multiple documents.
_NO_DOCUMENT = 0
_RUNS_SCHEMA = "key binary, copies bigint, bucket bigint, start int, suffixes int"
_RANGES_SCHEMA = "fragment binary, first int, stop int"


def remove_duplicate_substrings(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_bytes: int = 400,
    shared_words: int | None = None,
    period: int = 64,
    block_bytes: int = 1 << 21,
) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that also occurs at another position.

    Texts are compared as UTF-8 bytes. All occurrences are removed, including overlapping and within-document
    ones, and no match spans a document boundary. Adds `removed_spans`, the maximal removed ranges as
    (`start`, `end`) byte offsets, and `kept_bytes`, the remainder, which is binary because a span boundary
    can fall inside a character. Each task sorts up to `block_bytes` of text at a time, using a difference
    cover with the given `period`.

    If `shared_words` is set, also adds `shared_passages`: the maximal ranges, as word offsets, covered by
    that many consecutive words that also occur in another document, regardless of their byte length.
    Words are split on ASCII whitespace, and rows with identical ID and text count as one document.

    Null texts are treated as empty, texts shorter than `min_bytes` are unchanged, and long texts are
    searched without truncation. Every row counts as an occurrence, so duplicate rows match each other.
    IDs may be null or duplicated. Other columns pass through unless their names collide with an added
    column. Empty input returns no rows.
    """
    if min(min_bytes, shared_words or 1, period, block_bytes) < 1:
        raise ValueError(
            "min_bytes, shared_words, period and block_bytes must be positive"
        )
    prepare_workers()
    key = row_key(id_col, text_col)
    data = text_or_empty(text_col).cast("binary")
    texts = docs.select(
        key.alias("key"), F.lit(1).cast("bigint").alias("copies"), data.alias("data")
    )
    texts = repartition_if_small(texts, F.col("key"))
    with Scratch(docs.sparkSession, "substrings") as scratch:
        bytes_df = texts.withColumn("owner", F.lit(_NO_DOCUMENT))
        spans_df = _DuplicateSubstringFinder(min_bytes, period, block_bytes).covered(
            bytes_df, 1, "removed_spans", scratch
        )
    if shared_words:
        with Scratch(docs.sparkSession, "passages") as scratch:
            encoded_df = texts.withColumn(
                "data", F.arrow_udf(_encode_words, "binary")("data")
            )
            words_df = scratch.save(encoded_df, "words").withColumn(
                "owner", F.xxhash64("key").bitwiseOR(1)
            )
            finder = _DuplicateSubstringFinder(
                shared_words * WORD_CODE_BYTES, period, block_bytes
            )
            passages_df = finder.covered(
                words_df, WORD_CODE_BYTES, "shared_passages", scratch
            )
        spans_df = spans_df.join(passages_df, "key", "full")
    annotated_df = left_join_lookup(docs, spans_df, key=key, spread_by=id_col)
    annotated_df = annotated_df.withColumns(
        {name: F.coalesce(name, F.array()) for name in spans_df.columns[1:]}
    )
    return annotated_df.withColumn(
        "kept_bytes", _remove_spans(data, F.col("removed_spans"))
    )


@dataclass(frozen=True)
class _DuplicateSubstringFinder:
    depth: int
    period: int
    block_bytes: int

    def covered(
        self, texts: DataFrame, unit_bytes: int, output_col: str, scratch: Scratch
    ) -> DataFrame:
        """Return the spans covered by duplicate windows for each `key`, in units of `unit_bytes` bytes.

        Only windows that start on a unit boundary are included.
        """
        eligible_df = texts.where(F.length("data") >= self.depth)
        ranges_df = self.repeated_suffixes(
            eligible_df, ceil(self.depth / GRAMS_PER_WINDOW), scratch
        )
        first = F.ceil(F.col("first") / unit_bytes).cast("int")
        last = F.floor((F.col("stop") - 1) / unit_bytes).cast("int")
        span = F.struct(
            first.alias("start"), (last + self.depth // unit_bytes).alias("end")
        )
        spans_df = (
            ranges_df.where(first <= last)
            .groupBy("key")
            .agg(F.array_sort(F.collect_set(span)).alias(output_col))
        )
        return materialize(
            spans_df.withColumn(output_col, _merged(F.col(output_col))), "repeats"
        )

    def repeated_suffixes(
        self, texts: DataFrame, ngram_size: int, scratch: Scratch
    ) -> DataFrame:
        """Return the ranges (`key`, `first`, `stop`) of positions in `texts` where a duplicate window starts."""
        fragments_df = scratch.save(
            self._fragments(texts, ngram_size, scratch), "fragments"
        )
        owner = F.when(F.min("owner") == F.max("owner"), F.min("owner")).otherwise(
            _NO_DOCUMENT
        )
        deduplicated_df = fragments_df.groupBy("bucket", "fragment").agg(
            F.sum("copies").alias("copies"),
            owner.alias("owner"),
            F.first("data").alias("data"),
        )
        sizes_df = (
            fragments_df.select("bucket", "fragment", "size")
            .distinct()
            .groupBy("bucket")
            .sum("size")
        )
        should_split = (F.col("sum(size)") > self.block_bytes) & F.lit(
            ngram_size < self.depth
        )
        oversized_df = scratch.save(
            sizes_df.where(should_split).select("bucket"), "crowded"
        )
        unsplit_df = lookup_join(
            deduplicated_df, oversized_df, "bucket", "left_anti", spread_by="fragment"
        )
        ranges_df = (
            unsplit_df.repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(self._sort, _RANGES_SCHEMA)
        )
        if not oversized_df.isEmpty():
            overflow_df = lookup_join(
                deduplicated_df,
                oversized_df,
                "bucket",
                "left_semi",
                spread_by="fragment",
            )
            overflow_df = scratch.save(
                overflow_df.drop("bucket").withColumnRenamed("fragment", "key"), "rest"
            )
            refined_df = self.repeated_suffixes(
                overflow_df, self.depth - (self.depth - ngram_size) // 4, scratch
            )
            ranges_df = ranges_df.unionByName(
                refined_df.withColumnRenamed("key", "fragment")
            )
        offsets_df = fragments_df.select("fragment", "key", "start")
        joined_df = lookup_join(
            offsets_df,
            scratch.save(ranges_df, "repeated"),
            "fragment",
            "inner",
            spread_by="key",
        )
        return joined_df.select(
            "key",
            *((F.col("start") + F.col(name)).alias(name) for name in ("first", "stop")),
        )

    def _fragments(
        self, texts: DataFrame, ngram_size: int, scratch: Scratch
    ) -> DataFrame:
        """Extract the text of every run whose bucket may contain a duplicate window."""
        runs_df = scratch.save(
            texts.mapInArrow(
                lambda batches: self._runs(batches, ngram_size), _RUNS_SCHEMA
            ),
            "runs",
        )
        shared_buckets_df = (
            runs_df.groupBy("bucket")
            .agg(F.sum("copies").alias("total"))
            .where("total > 1")
        )
        candidates_df = lookup_join(
            runs_df,
            scratch.save(shared_buckets_df.select("bucket"), "shared"),
            "bucket",
            "left_semi",
            spread_by="key",
        )
        runs_by_key_df = candidates_df.groupBy("key").agg(
            F.collect_set(F.struct("bucket", "start", "suffixes")).alias("runs")
        )
        df = lookup_join(
            texts, runs_by_key_df, "key", "inner", spread_by="copies"
        ).select("*", F.inline("runs"))
        size = F.col("suffixes") + (self.depth - 1)
        data = F.substring("data", F.col("start") + 1, size)
        df = df.select(
            "key",
            "copies",
            "owner",
            "bucket",
            "start",
            size.alias("size"),
            data.alias("data"),
        )
        return df.withColumn("fragment", digest(F.col("data")))

    def _runs(
        self, batches: Iterator[pa.RecordBatch], ngram_size: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield suffix runs. A run that may contain duplicates counts an extra copy, so its bucket is sorted."""
        for batch in batches:
            data, offsets = flatten_to_bytes(batch["data"])
            chunk_starts = range(0, len(data) - self.depth + 1, ROUTING_STEP)
            if not chunk_starts:
                continue
            chunk_runs = (
                _bucket_suffixes(data, offsets, start, self.depth, ngram_size)
                for start in chunk_starts
            )
            starts, buckets, may_repeat = map(np.concatenate, zip(*chunk_runs))
            rows = np.searchsorted(offsets, starts, side="right") - 1
            stops = np.minimum(
                np.append(starts[1:], len(data)), offsets[rows + 1] - self.depth + 1
            )
            runs = {
                "key": batch["key"].take(rows),
                "copies": batch["copies"].to_numpy()[rows] + may_repeat,
                "bucket": buckets.view(np.int64),
                "start": (starts - offsets[rows]).astype(np.int32),
                "suffixes": (stops - starts).astype(np.int32),
            }
            yield pa.record_batch(runs).filter(stops > starts)

    def _sort(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Smaller blocks sort faster, so only large buckets use the full block size.
        for block in _rebatch_by_bucket(batches, self.block_bytes // 4):
            data, offsets = flatten_to_bytes(block["data"])
            sizes = np.diff(offsets)
            is_duplicate = np.zeros(len(data) + 1, bool)
            has_copies = np.repeat(block["copies"].to_numpy() > 1, sizes)
            owners = block["owner"].to_numpy()
            owners = (
                np.repeat(owners, sizes) if (owners != _NO_DOCUMENT).any() else None
            )
            suffix_starts = concat_ranges(offsets[:-1], sizes - self.depth + 1)
            for suffixes, is_group_start in SuffixSorter(
                data, self.depth, self.period
            ).buckets(suffix_starts):
                is_duplicate[suffixes] = (
                    ~is_group_start
                    | ~np.append(is_group_start[1:], True)
                    | has_copies[suffixes]
                )
                if owners is not None:
                    is_duplicate[suffixes] &= _is_shared_across_documents(
                        owners[suffixes], is_group_start
                    )
            boundaries = flag_run_starts(is_duplicate)
            boundaries[offsets] = True
            boundaries = np.flatnonzero(boundaries)
            starts, stops = (
                boundaries[:-1][is_duplicate[boundaries[:-1]]],
                boundaries[1:][is_duplicate[boundaries[:-1]]],
            )
            rows = np.searchsorted(offsets, starts, side="right") - 1
            starts, stops = (
                (positions - offsets[rows]).astype(np.int32)
                for positions in (starts, stops)
            )
            yield pa.record_batch(
                {
                    "fragment": block["fragment"].take(rows),
                    "first": starts,
                    "stop": stops,
                }
            )


def _encode_words(texts: pa.Array) -> pa.Array:
    """Encode each text as the concatenated fixed-width hash codes of its words."""
    encoded = []
    for chunk in iter_text_slices(texts):
        data, offsets = flatten_to_bytes(texts[chunk])
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        starts, ends, word_offsets = find_token_spans(in_word, offsets)
        codes = (
            hash_spans(data, starts, ends)
            .view(np.uint8)
            .reshape(-1, 8)[:, :WORD_CODE_BYTES]
        )
        encoded.append(
            split_bytes(codes.flatten(), WORD_CODE_BYTES * word_offsets).cast(
                pa.binary()
            )
        )
    return pa.concat_arrays(encoded)


def _is_shared_across_documents(
    owners: np.ndarray, is_group_start: np.ndarray
) -> np.ndarray:
    """Flag the sorted suffixes whose group of equal windows spans more than one document."""
    starts = np.flatnonzero(is_group_start)
    min_owner = np.minimum.reduceat(owners, starts)
    max_owner = np.maximum.reduceat(owners, starts)
    return np.repeat(
        (min_owner != max_owner) | (min_owner == _NO_DOCUMENT),
        np.diff(starts, append=len(owners)),
    )


def _bucket_suffixes(
    data: np.ndarray, offsets: np.ndarray, start: int, depth: int, ngram_size: int
) -> tuple[np.ndarray, ...]:
    """Bucket up to `ROUTING_STEP` suffixes. Return each run's start, bucket, and whether its minimizer repeats."""
    hashes = _hash_ngrams(data[start : start + ROUTING_STEP + depth - 1], ngram_size)
    buckets = hashes
    width = 1
    num_ngrams = depth - ngram_size + 1
    while width < num_ngrams:
        step = min(width, num_ngrams - width)
        buckets = np.minimum(buckets[:-step], buckets[step:])
        width = width + step
    is_run_start = flag_run_starts(buckets)
    is_run_start[
        offsets[slice(*np.searchsorted(offsets, [start, start + len(buckets)]))] - start
    ] = True
    run_starts = np.flatnonzero(is_run_start)
    # Periodic text can stay in one bucket indefinitely, so split runs into chunks of at most `depth` suffixes.
    num_chunks = -(-np.diff(run_starts, append=len(buckets)) // depth)
    run_starts = np.repeat(run_starts, num_chunks) + depth * concat_ranges(
        np.zeros_like(num_chunks), num_chunks
    )
    # A run can contain two equal windows only if their minimizer enters the sliding window again.
    minimizer_repeats = hashes[num_ngrams - 1 :] == buckets
    minimizer_repeats[run_starts] = False
    return (
        start + run_starts,
        buckets[run_starts],
        np.logical_or.reduceat(minimizer_repeats, run_starts),
    )


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the `ngram_size` bytes at each position by repeatedly doubling the hashed width."""
    width = 8 if ngram_size >= 8 else 1
    hashes = (
        sliding_byte_windows(data, f"<u{width}")[: len(data) - width + 1].astype(
            np.uint64
        )
        * GOLDEN_RATIO_64
    )
    while width < ngram_size:
        step = min(width, ngram_size - width)
        combined = hashes[:-step] >> 29
        combined ^= hashes[:-step]
        combined += hashes[step:]
        combined *= GOLDEN_RATIO_64
        hashes, width = combined, width + step
    return hashes


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch fragments sorted by bucket into blocks of about `target_bytes`, without splitting a bucket."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        offsets = np.append(
            np.flatnonzero(flag_run_starts(batch["bucket"].to_numpy())), len(batch)
        )
        sizes = np.diff(flatten_to_bytes(batch["data"])[1][offsets])
        *complete, pending = (
            batch[offsets[chunk.start] : offsets[chunk.stop]]
            for chunk in iter_weighted_slices(sizes, target_bytes)
        )
        yield from complete
    if pending is not None:
        yield pending


def _merged(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Assumes they are sorted and that none contains another."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span["start"] > F.get(spans, i - 1)["end"])
    )
    last_spans = F.filter(
        spans,
        lambda span, i: F.coalesce(
            span["end"] < F.get(spans, i + 1)["start"], F.lit(True)
        ),
    )
    return F.zip_with(
        first_spans,
        last_spans,
        lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes of `data` outside `spans`, which must be sorted and disjoint."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])

    def concat_gaps(text_bytes: Column) -> Column:
        ends = F.concat(spans["start"], F.array(F.length(text_bytes)))
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(text_bytes, start + 1, end - start),
        )
        # `array_join` only accepts strings, and casting between binary and string preserves the bytes.
        return F.array_join(segments.cast("array<string>"), "").cast("binary")

    # Bind `data` to a lambda variable so that the text is converted once rather than once per gap.
    return F.transform(F.array(data), concat_gaps)[0]
