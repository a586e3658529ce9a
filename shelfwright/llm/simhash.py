"""SimHash near-duplicate detection using a byte-position inverted index and count filtering.

Two 64-bit fingerprints within Hamming distance k match in at least 8 - k of their eight bytes.
An inverted index from (position, byte) to fingerprints counts the matching bytes of each pair, and
the Hamming distance is checked only for the pairs that reach this threshold.

A single posting list contains 1/256 of the corpus, so the index is partitioned by a pair's first matching
bytes, the *key bytes*. Each index partition covers the later positions and counts its key bytes as matches.
A task processes thousands of small index partitions in one pass, so their number adds no overhead.
"""

from collections.abc import Iterator
from itertools import combinations
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfwright.llm.arrays import (
    flag_run_starts,
    flatten_to_bytes,
    concat_ranges,
    iter_text_slices,
    find_token_spans,
    iter_weighted_slices,
)
from shelfwright.llm.components import UnionFind, connected_components
from shelfwright.llm.frames import column, row_key, text_or_empty
from shelfwright.llm.tiles import TILE_COLUMNS, replicate_to_tiles
from shelfwright.llm.workers import prepare_workers
from shelfwright.operators.joins import lookup_join
from shelfwright.sinks.scratch import Scratch, materialize

HASH_SEED = 42
# Batch sizes for hashing shingles, indexing fingerprints and counting posting list matches.
HASH_BATCH_SIZE = 1 << 16
INDEX_BATCH_SIZE = 1 << 14
PAIR_COUNT_BATCH_SIZE = 1 << 18

_TILE_KEY = ("positions", "bytes", *TILE_COLUMNS)
# Lookup tables indexed by a bitmask of key byte positions: the selected positions, and those after them.
_SELECTED_POSITION_MASKS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(bool)
_LATER_POSITION_MASKS = np.arange(256)[:, None] >> np.arange(8) == 0
_BYTE_TO_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float64)


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is 1 if it is set in the
    XXH64 of more than half of the shingles, including duplicates. A text with fewer than `shingle_words`
    words is treated as a single shingle. Returns 0 for a null text or one without words.
    """
    prepare_workers()
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = np.zeros(len(texts), np.int64)
        for chunk in iter_text_slices(texts):
            fingerprints[chunk] = _compute_fingerprints(texts[chunk], shingle_words)
        return pa.array(fingerprints)

    return simhash(F.coalesce(text, F.lit("")))


def simhash_groups(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = 4096,
) -> DataFrame:
    """Group documents into connected components of fingerprints within Hamming distance `max_distance`.

    Returns one row per input row: the integer ID, `fingerprint`, and `component_id`, the smallest ID
    in its group. The search has no false negatives. Fingerprints are deduplicated first, and each
    comparison tile covers at most two blocks of about `block_rows` fingerprints.

    Null and empty texts have fingerprint 0 and so form one group. Duplicate rows and rows that share
    an ID are each grouped by their own text. A row with a null ID joins its group but never supplies the
    `component_id`, which is null if all IDs in the group are null. Other columns are ignored. Empty
    input returns no rows.
    """
    fingerprints_df = docs.select(
        column(id_col).cast("bigint").alias("id"),
        fingerprint(text_or_empty(text_col), shingle_words).alias("fingerprint"),
    )
    fingerprints_df = materialize(fingerprints_df, "fingerprints")
    with Scratch(docs.sparkSession, "simhash") as scratch:
        groups_df = _select_group_representatives(
            fingerprints_df, F.col("id"), max_distance, block_rows, scratch
        )
        groups_df = materialize(
            groups_df.select("fingerprint", "leader"), "simhash-groups"
        )
    joined_df = lookup_join(fingerprints_df, groups_df, "fingerprint", spread_by="id")
    return joined_df.select("id", "fingerprint", "leader").toDF(
        id_col, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = 4096,
) -> DataFrame:
    """Keep exactly one row per `simhash_groups` group, with all its columns unchanged.

    The row with the smallest ID is kept, with nulls last. Ties are broken by a digest of the text,
    and rows with identical ID and text are deduplicated.
    """
    key = row_key(id_col, text_col)
    fingerprints_df = docs.select(
        column(id_col).alias("id"),
        key.alias("key"),
        fingerprint(text_or_empty(text_col), shingle_words).alias("fingerprint"),
    )
    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        fingerprints_df = scratch.save(fingerprints_df, "fingerprints")
        sort_key = F.struct(F.isnull("id").alias("unnamed"), "id", "key")
        groups_df = _select_group_representatives(
            fingerprints_df, sort_key, max_distance, block_rows, scratch
        )
        retained_keys_df = materialize(
            groups_df.where("best = leader").select("best.key"), "kept-rows"
        )
        duplicate_keys_df = materialize(
            fingerprints_df.groupBy("key").count().where("count > 1"), "repeated-rows"
        )
    df = docs.select(F.struct("*").alias("row"), key.alias("key"))
    df = lookup_join(df, retained_keys_df, "key", "left_semi", spread_by="key")
    if duplicate_keys_df.isEmpty():
        return df.select("row.*")
    unique_df, duplicates_df = (
        lookup_join(df, duplicate_keys_df, "key", how, spread_by="key")
        for how in ("left_anti", "left_semi")
    )
    deduplicated_df = duplicates_df.groupBy("key").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return unique_df.unionByName(deduplicated_df).select("row.*")


def find_near_duplicate_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    block_rows: int,
    scratch: Scratch,
    num_key_bytes: int | None = None,
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct fingerprints, with the same connectivity as all near-duplicate pairs.

    `num_key_bytes` only trades off the number of postings against index partition size. It defaults to the
    smallest value at which an average partition fits in half a block, capped below the count filter threshold.
    """
    if not num_key_bytes:
        required_bytes = ceil(
            log(max(2 * fingerprints_df.count() / block_rows, 1), 256)
        )
        num_key_bytes = max(1, min(required_bytes, 7 - max_distance))
    # At most `max_distance` positions differ, so the first matching bytes must fall within this range.
    partition_keys = [
        F.struct(
            F.lit(sum(1 << position for position in positions)).alias("positions"),
            sum(
                F.shiftleft(
                    F.shiftrightunsigned("fingerprint", 8 * position).bitwiseAND(255),
                    8 * i,
                )
                for i, position in enumerate(positions)
            ).alias("bytes"),
        )
        for positions in combinations(
            range(max_distance + num_key_bytes), num_key_bytes
        )
    ]
    postings_df = fingerprints_df.select(
        "fingerprint", F.inline(F.array(*partition_keys))
    )
    tiles_df = replicate_to_tiles(
        postings_df, ("positions", "bytes"), "fingerprint", block_rows, scratch
    )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_tile_edges(batch, tile_ids, max_distance)
            for batch, tile_ids in _rebatch_by_tile(batches)
        )

    # Spark compares the first sort column fastest, so lead with one that has high cardinality.
    sorted_df = tiles_df.repartition(*_TILE_KEY).sortWithinPartitions(
        F.xxhash64(*_TILE_KEY), *_TILE_KEY
    )
    return sorted_df.mapInArrow(build_edges, "a bigint, b bigint")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    normalized, starts, word_offsets = _normalize_texts(texts)
    word_counts = np.diff(word_offsets)
    widths = np.minimum(word_counts, shingle_words)
    num_shingles = np.where(word_counts > 0, word_counts - widths + 1, 0)
    rows = np.repeat(np.arange(len(texts)), num_shingles)
    first_words = concat_ranges(word_offsets[:-1], num_shingles)
    bit_counts = np.zeros((len(texts), 8, 8))
    for i in range(0, len(first_words), HASH_BATCH_SIZE):
        batch_rows = rows[i : i + HASH_BATCH_SIZE]
        batch_words = first_words[i : i + HASH_BATCH_SIZE]
        spans = zip(
            starts[batch_words].tolist(),
            (starts[batch_words + widths[batch_rows]] - 1).tolist(),
        )
        hashes = np.array(
            [xxh64_intdigest(normalized[start:end], HASH_SEED) for start, end in spans],
            "<u8",
        )
        for position, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            byte_counts = np.bincount(
                256 * batch_rows + values, minlength=256 * len(texts)
            )
            bit_counts[:, position] += byte_counts.reshape(-1, 256) @ _BYTE_TO_BITS
    majority = 2 * bit_counts.reshape(-1, 64) > num_shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _normalize_texts(texts: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the lowercased, space-terminated words, each word's byte offset, and each text's word offset."""
    data, offsets = flatten_to_bytes(pc.ascii_lower(texts))
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    starts, ends, word_offsets = find_token_spans(in_word, offsets)
    starts = np.append(0, np.cumsum(ends - starts + 1))
    normalized = np.full(starts[-1], ord(" "), np.uint8)
    is_word_byte = np.ones(starts[-1], bool)
    is_word_byte[starts[1:] - 1] = False
    normalized[is_word_byte] = data[in_word]
    return normalized.tobytes(), starts, word_offsets


def _select_group_representatives(
    fingerprints_df: DataFrame,
    sort_key: Column,
    max_distance: int,
    block_rows: int,
    scratch: Scratch,
) -> DataFrame:
    """For each `fingerprint`, return the minimum `sort_key` of its rows (`best`) and of its group (`leader`)."""
    if not 0 <= max_distance < 8:
        raise ValueError(
            "max_distance must be from 0 to 7, or linked fingerprints need not share a byte"
        )
    nodes_df = scratch.save(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("best")),
        "different",
    )
    edges_df = find_near_duplicate_edges(
        nodes_df.select("fingerprint"), max_distance, block_rows, scratch
    )
    components_df = connected_components(edges_df, scratch).toDF(
        "fingerprint", "component"
    )
    linked_df = scratch.save(
        lookup_join(nodes_df, components_df, "fingerprint", "inner", spread_by="best"),
        "linked",
    )
    leaders_df = linked_df.groupBy("component").agg(F.min("best").alias("leader"))
    lookup_df = lookup_join(
        linked_df, leaders_df, "component", spread_by="fingerprint"
    ).select("fingerprint", "leader")
    joined_df = lookup_join(
        nodes_df, scratch.save(lookup_df, "led"), "fingerprint", spread_by="best"
    )
    return joined_df.withColumn("leader", F.coalesce("leader", "best"))


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by tile so that no tile spans batches. Yield each batch with its rows' tile IDs."""
    pending = None
    for batch in batches:
        rows = pa.concat_batches([pending[0], batch]) if pending else batch
        is_tile_start = np.any(
            [flag_run_starts(rows[name].to_numpy()) for name in _TILE_KEY], axis=0
        )
        tile_offsets = np.append(np.flatnonzero(is_tile_start), len(rows))
        tile_slices = iter_weighted_slices(np.diff(tile_offsets), INDEX_BATCH_SIZE)
        row_slices = (
            slice(tile_offsets[tiles.start], tile_offsets[tiles.stop])
            for tiles in tile_slices
        )
        *complete, pending = (
            (rows[row_slice], np.cumsum(is_tile_start[row_slice]))
            for row_slice in row_slices
        )
        yield from complete
    if pending:
        yield pending


def _build_tile_edges(
    batch: pa.RecordBatch, tile_ids: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Build a spanning forest of each tile's near-duplicate pairs, so that dense groups produce few edges."""
    fingerprints, positions, block, low, high = (
        batch[name].to_numpy()
        for name in ("fingerprint", "positions", "block", *TILE_COLUMNS)
    )
    fingerprint_bytes = fingerprints.astype("<i8").view(np.uint8).reshape(-1, 8)
    num_key_bytes = int(positions[0]).bit_count()
    min_matches = 8 - max_distance - num_key_bytes
    # If the key bytes alone meet the threshold, use them as the posting lists.
    row_ids, byte_indices = np.nonzero(
        (_LATER_POSITION_MASKS if min_matches else _SELECTED_POSITION_MASKS)[positions]
    )
    posting_list_ids = (tile_ids[row_ids] * 8 + byte_indices) * 256 + fingerprint_bytes[
        row_ids, byte_indices
    ]
    forest = UnionFind(len(fingerprints))
    for left, right, match_counts in _count_shared_postings(
        row_ids, posting_list_ids, block != low, low != high
    ):
        left = left[match_counts >= min_matches]
        right = right[match_counts >= min_matches]
        within_distance = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        left = left[within_distance]
        right = right[within_distance]
        # A pair that also matches on earlier bytes is handled by the index partition keyed on those bytes.
        prefix_matches = (
            fingerprint_bytes[left] == fingerprint_bytes[right]
        ) & ~_LATER_POSITION_MASKS[positions[left]]
        is_first_match = prefix_matches.sum(axis=1) == num_key_bytes
        forest.link(left[is_first_match], right[is_first_match])
    is_non_root = forest.roots != np.arange(len(fingerprints))
    return pa.record_batch(
        {"a": fingerprints[is_non_root], "b": fingerprints[forest.roots[is_non_root]]}
    )


def _count_shared_postings(
    row_ids: np.ndarray,
    posting_list_ids: np.ndarray,
    is_high_block: np.ndarray,
    is_cross_block: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each distinct pair of rows that share a posting list, with the number of lists they share.

    Entries must be sorted by `row_ids`. In a two-block tile, low-block rows pair only with high-block rows.
    """
    keys = 2 * posting_list_ids + is_high_block[row_ids]
    order = np.argsort(keys * len(is_high_block) + row_ids)
    keys, postings = keys[order], row_ids[order]
    list_ends = _run_ends(keys >> 1)
    block_ends = _run_ends(keys)
    starts = np.empty_like(order)
    counts = np.empty_like(order)
    starts[order] = np.where(
        is_cross_block[postings], block_ends, np.arange(len(order)) + 1
    )
    counts[order] = list_ends - starts[order]
    for chunk in iter_weighted_slices(
        np.bincount(row_ids, counts).astype(np.int64), PAIR_COUNT_BATCH_SIZE
    ):
        span = slice(*np.searchsorted(row_ids, [chunk.start, chunk.stop]))
        matches = (
            np.repeat(row_ids[span] << 32, counts[span])
            | postings[concat_ranges(starts[span], counts[span])]
        )
        pairs, match_counts = np.unique(matches, return_counts=True)
        yield pairs >> 32, pairs & 0xFFFFFFFF, match_counts


def _run_ends(values: np.ndarray) -> np.ndarray:
    """Return the exclusive end index of each element's run of equal values."""
    boundaries = np.append(np.flatnonzero(flag_run_starts(values)), len(values))
    return np.repeat(boundaries[1:], np.diff(boundaries))
