"""Detect benchmark contamination in training text using spaced seeds, tolerating word substitutions.

A mask such as `1110100111` hashes the words at its 1 positions and ignores the rest. The masks are
chosen so that at least one avoids all substitutions in a window, wherever they occur. Training and
benchmark seeds are joined on their hash, and each hit is verified by comparing its context words.

Many items may share a seed, such as "which of the following statements is true". A hit on such a hot key
is not joined to every item. An overlap either contains a word that is rare at its position relative to
the seed, and is looked up by that word, or contains only common words, on which the items' passages are
deduplicated. A passage-to-item mapping preserves every association, and item counts are computed once
for all documents that overlap the same set of passages.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_to_bytes,
    hash_spans,
    mix64,
    iter_text_slices,
    find_token_spans,
)
from shelfwright.llm.frames import left_join_lookup, digest, row_key, text_or_empty
from shelfwright.llm.workers import prepare_workers
from shelfwright.operators.joins import flag_matches, lookup_join
from shelfwright.sinks.scratch import Scratch, materialize

# The Bloom filter applied to training seeds has at most 2 ** MAX_SCREEN_BITS 64-bit words (32 MiB).
MAX_SCREEN_BITS = 22
# Maximum number of seeds per batch returned to Spark.
SEED_BATCH_SIZE = 1 << 16
# A seed, or a context word at a given position, is common if it occurs in more test passages than this.
RARE_PASSAGES = 16

_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
# Matches a character treated as a standalone word, or a non-ASCII word separator.
_UNICODE_BOUNDARY_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7f\pL\pM\pN]"
# Offsets of the 6-bit hash fields that select which bits a seed sets in its Bloom filter word.
_BLOOM_PROBE_SHIFTS = (0, 6, 12, 18)
# Padding sentinels for positions outside a text. Word hashes are non-negative, so neither can match.
_OUTSIDE_DOCUMENT, _OUTSIDE_ITEM = -1, -2
_INDEX_COLUMNS = ("seed", "item_around", "needed", "passage")


def _get_mask_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced seed settings. An overlap is `window` aligned words with at most `substitutions` mismatches."""

    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        if not all(
            mask.strip("0") == mask and set(mask) <= set("01") for mask in self.masks
        ):
            raise ValueError("a mask consists of 0 and 1, and starts and ends with 1")
        if not all(0 < len(mask) <= self.window for mask in self.masks):
            raise ValueError("a mask must fit the window")
        placements = [
            {shift + pos for pos in _get_mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(
            range(self.window), min(self.substitutions, self.window)
        ):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks would miss substitutions at the positions {mismatches}"
                )

    @property
    def shortest(self) -> int:
        """Length of the shortest mask, in words. A shorter item produces a single seed of all its words."""
        return min(map(len, self.masks))


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    seeds: SpacedSeeds = SpacedSeeds(),
) -> DataFrame:
    """Flag documents that overlap a benchmark item (`item_id`, `text`).

    Adds `contaminated`, `n_items` (the distinct item count), `first_item_id`, and `first_word` and
    `last_word` (the range of verified hits). Words are alphanumeric runs, compared in lowercase, and
    each Chinese or Japanese character counts as a word. An item shorter than the minimum overlap must
    match in full, however short it is, so exclude items that are too generic to indicate leakage.

    Null and empty texts never match, and long texts are not truncated. IDs on both sides may be null or
    duplicated; each row is evaluated on its own text. Other columns pass through unless their names collide
    with an added column. An empty benchmark flags nothing, and an empty corpus returns no rows.
    """
    with Scratch(docs.sparkSession, "decontamination") as scratch:
        overlaps, sources = _find_overlaps(
            docs, benchmark, id_col, text_col, seeds, scratch
        )
        overlap_stats = materialize(_with_item_stats(overlaps, sources), "contaminated")
    flagged = left_join_lookup(
        docs, overlap_stats, key=row_key(id_col, text_col), spread_by=id_col
    )
    return flagged.withColumns(
        {"contaminated": F.isnotnull("n_items"), "n_items": F.zeroifnull("n_items")}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    seeds: SpacedSeeds = SpacedSeeds(),
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, leaving all columns unchanged."""
    with Scratch(docs.sparkSession, "decontamination") as scratch:
        overlaps, _ = _find_overlaps(docs, benchmark, id_col, text_col, seeds, scratch)
        contaminated_keys = materialize(overlaps.select("key"), "contaminated")
    keyed_docs = docs.select(
        F.struct("*").alias("row"), row_key(id_col, text_col).alias("key")
    )
    return lookup_join(
        keyed_docs, contaminated_keys, "key", "left_anti", spread_by="key"
    ).select("row.*")


def _find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str,
    text_col: str,
    seeds: SpacedSeeds,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    """Return the matched `passages` per contaminated document `key`, and the `passage` to `item_id` mapping."""
    prepare_workers()
    items = benchmark.select(
        F.col("item_id").alias("owner"), text_or_empty("text").alias("text")
    )
    texts = docs.select(
        row_key(id_col, text_col).alias("owner"), text_or_empty(text_col).alias("text")
    )
    min_matches = F.least("words", F.lit(seeds.window - seeds.substitutions)).alias(
        "needed"
    )
    item_seeds = _build_seed_table(items, seeds, range(1, seeds.shortest)).select(
        "seed",
        F.col("around").alias("item_around"),
        min_matches,
        "words",
        F.col("owner").alias("item_id"),
    )
    item_seeds = scratch.save(_with_passage_hash(item_seeds), "item-seeds")
    short_lengths = (
        item_seeds.where(F.col("words") < seeds.shortest)
        .agg(F.collect_set("words"))
        .first()[0]
    )
    test_seeds = scratch.save(
        item_seeds.select(*_INDEX_COLUMNS).distinct(), "test-seeds"
    )
    common_seeds = scratch.save(_find_frequent_keys(test_seeds, "seed"), "common-seeds")
    seed_index, sources = _build_common_seed_index(
        test_seeds, common_seeds, item_seeds.select("passage", "item_id"), scratch
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(test_seeds)
    )
    hits = _hits(
        _build_seed_table(texts, seeds, short_lengths, bloom_filter),
        seed_index,
        common_seeds,
    )
    overlaps = (
        hits.where(_has_matching_window(seeds.window))
        .groupBy(F.col("owner").alias("key"))
        .agg(
            F.array_sort(F.collect_set("passage")).alias("passages"),
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
        )
    )
    overlaps = scratch.save(overlaps, "overlaps")
    bloom_filter.destroy()
    return overlaps, sources


def _with_item_stats(overlaps: DataFrame, sources: DataFrame) -> DataFrame:
    """Replace `passages` with the item count and minimum item ID, computed once per distinct passage set."""
    overlaps = overlaps.withColumn("set", digest(F.col("passages").cast("string")))
    set_passages = overlaps.select(
        "set", F.explode("passages").alias("passage")
    ).distinct()
    item_stats = (
        lookup_join(set_passages, sources, "passage", "inner", spread_by="set")
        .groupBy("set")
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.min("item_id").alias("first_item_id"),
        )
    )
    return lookup_join(
        overlaps.drop("passages"), item_stats, "set", spread_by="key"
    ).drop("set")


def _hits(training: DataFrame, entries: DataFrame, common: DataFrame) -> DataFrame:
    """Join each training seed to its candidate test passages."""
    if not common.isEmpty():
        seed_only = F.array("seed")
        join_keys = F.when(
            F.col("common"), F.concat(seed_only, _hash_seed_word_pairs("around"))
        ).otherwise(seed_only)
        probes = flag_matches(training, common, "seed", "common", spread_by="owner")
        training = probes.withColumn("seed", F.explode(join_keys))
    return lookup_join(training, entries, "seed", "inner", spread_by="owner")


def _build_common_seed_index(
    tests: DataFrame, common: DataFrame, sources: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Index passages with a common seed by each rare word, and index their common words by the seed.

    Also returns `sources`, extended to map each deduplicated common-word passage to all of its items.
    """
    if common.isEmpty():
        return tests, sources
    rare_seed_passages = lookup_join(
        tests, common, "seed", "left_anti", spread_by="passage"
    )
    common_seed_passages = lookup_join(
        tests, common, "seed", "left_semi", spread_by="passage"
    )
    words = common_seed_passages.select(
        "*", F.posexplode(_hash_seed_word_pairs("item_around")).alias("place", "longer")
    )
    words = flag_matches(
        words,
        _find_frequent_keys(words, "longer"),
        "longer",
        "common",
        spread_by="passage",
    )
    by_rare_word = (
        words.where("NOT common")
        .withColumn("seed", F.col("longer"))
        .select(*_INDEX_COLUMNS)
    )
    common_words = F.transform(
        "item_around",
        lambda word, pos: F.when(F.array_contains("places", pos), word).otherwise(
            _OUTSIDE_ITEM
        ),
    )
    masked_passages = (
        words.where("common")
        .groupBy(*_INDEX_COLUMNS)
        .agg(F.collect_list("place").alias("places"))
        .select(
            "seed",
            common_words.alias("item_around"),
            "needed",
            F.col("passage").alias("whole"),
        )
    )
    masked_passages = scratch.save(_with_passage_hash(masked_passages), "cores")
    seed_index = rare_seed_passages.unionByName(by_rare_word).unionByName(
        masked_passages.drop("whole").distinct()
    )
    masked_sources = lookup_join(
        sources.toDF("whole", "item_id"),
        masked_passages,
        "whole",
        "inner",
        spread_by="item_id",
    )
    return scratch.save(seed_index, "entries"), sources.unionByName(
        masked_sources.select(*sources.columns)
    )


def _with_passage_hash(passages: DataFrame) -> DataFrame:
    return passages.withColumn("passage", F.xxhash64("seed", "item_around", "needed"))


def _find_frequent_keys(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).count().where(F.col("count") > RARE_PASSAGES).select(key)


def _hash_seed_word_pairs(around: str) -> Column:
    return F.transform(around, lambda word, pos: F.xxhash64("seed", pos, word))


def _has_matching_window(window: int) -> Column:
    """Check whether any window around a hit has at least `needed` matching words."""

    def has_enough_matches(start: Column) -> Column:
        matches = F.zip_with(
            F.slice("around", start, window),
            F.slice("item_around", start, window),
            lambda a, b: a == b,
        )
        return F.size(F.array_remove(matches, False)) >= F.col("needed")

    return F.exists(
        F.sequence(F.lit(1), F.size("around") - window + 1), has_enough_matches
    )


def _build_bloom_filter(tests: DataFrame) -> np.ndarray:
    """Build a Bloom filter of test seeds. If a large benchmark saturates it, more seeds reach the exact join."""
    index_bits = min(MAX_SCREEN_BITS, max(10, tests.count().bit_length() + 1))
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _BLOOM_PROBE_SHIFTS
    )
    filter_words = (
        tests.groupBy(F.shiftrightunsigned("seed", 64 - index_bits))
        .agg(F.bit_or(F.expr(bitmask_sql)))
        .toArrow()
    )
    bloom_filter = np.zeros(1 << index_bits, np.int64)
    bloom_filter[filter_words[0].to_numpy()] = filter_words[1].to_numpy()
    return bloom_filter.view(np.uint64)


def _probe_bloom_filter(hashes: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be test seeds."""
    filter_words = bloom_filter[
        (hashes >> (65 - len(bloom_filter).bit_length())).view(np.int64)
    ]
    candidates = np.flatnonzero(filter_words)
    for shift in _BLOOM_PROBE_SHIFTS:
        candidates = candidates[
            (filter_words[candidates] >> (hashes[candidates] >> shift & 63) & 1).astype(
                bool
            )
        ]
    return candidates


def _build_seed_table(
    texts: DataFrame,
    seeds: SpacedSeeds,
    short_lengths: Sequence[int],
    bloom_filter: Broadcast | None = None,
) -> DataFrame:
    """Extract each text's seeds, with the hashes of the context words within window range in `around`.

    Texts are treated as training documents if `bloom_filter` is given, and as benchmark items otherwise.
    `short_lengths` lists the word counts of items shorter than every mask.
    """
    owner_type = texts.schema["owner"].dataType.simpleString()
    seed_schema = "seed bigint, first_word bigint, last_word bigint, words bigint, around array<int>"

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                yield from _iter_seed_batches(
                    batch[row_slice],
                    seeds,
                    short_lengths,
                    bloom_filter and bloom_filter.value,
                )

    return texts.mapInArrow(extract_seeds, f"owner {owner_type}, {seed_schema}")


def _iter_seed_batches(
    batch: pa.RecordBatch,
    seeds: SpacedSeeds,
    short_lengths: Sequence[int],
    bloom_filter: np.ndarray | None,
) -> Iterator[pa.RecordBatch]:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(batch["text"]), _UNICODE_BOUNDARY_PATTERN, r" \1 "
    )
    data, offsets = flatten_to_bytes(normalized)
    starts, ends, offsets = find_token_spans(_IS_WORD_BYTE[data], offsets)
    word_hashes = hash_spans(data, starts, ends)
    pad_value = _OUTSIDE_ITEM if bloom_filter is None else _OUTSIDE_DOCUMENT
    for mask in (*seeds.masks, *("1" * length for length in short_lengths)):
        seed_hashes = np.full(
            max(len(word_hashes) - len(mask) + 1, 0), int(mask, 2) % 2**64, np.uint64
        )
        for pos in _get_mask_positions(mask):
            seed_hashes *= GOLDEN_RATIO_64
            seed_hashes += word_hashes[pos : pos + len(seed_hashes)]
        seed_hashes = mix64(seed_hashes)
        candidates = (
            np.arange(len(seed_hashes))
            if bloom_filter is None
            else _probe_bloom_filter(seed_hashes, bloom_filter)
        )
        for i in range(0, len(candidates), SEED_BATCH_SIZE):
            seed_starts = candidates[i : i + SEED_BATCH_SIZE]
            row_idx = np.searchsorted(offsets, seed_starts, side="right") - 1
            text_starts = offsets[row_idx]
            text_ends = offsets[row_idx + 1]
            context_idx = seed_starts[:, None] + np.arange(
                len(mask) - seeds.window, seeds.window
            )
            in_bounds = (context_idx >= text_starts[:, None]) & (
                context_idx < text_ends[:, None]
            )
            context = np.where(
                in_bounds,
                (word_hashes.take(context_idx, mode="clip") >> 33).astype(np.int32),
                pad_value,
            )
            columns = {
                "owner": batch["owner"].take(row_idx),
                "seed": seed_hashes[seed_starts].view(np.int64),
                "first_word": seed_starts - text_starts,
                "last_word": seed_starts - text_starts + len(mask) - 1,
                "words": text_ends - text_starts,
                "around": pa.FixedSizeListArray.from_arrays(
                    context.ravel(), context_idx.shape[1]
                ).cast(pa.list_(pa.int32())),
            }
            mask_applies = (
                bloom_filter is not None
                or len(mask) not in short_lengths
                or text_ends - text_starts == len(mask)
            )
            yield pa.record_batch(columns).filter(
                (seed_starts + len(mask) <= text_ends) & mask_applies
            )
