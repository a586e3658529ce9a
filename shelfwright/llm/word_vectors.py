"""Build word vectors with random indexing (Kanerva et al., 2000) and pool them per document.

Each token has a fixed, sparse random *index vector*. Its *context vector* is the corpus-wide sum of its
neighbors' index vectors, rotated to distinguish left from right neighbors. Tokens are hashed into a
fixed number of slots, so the table size is independent of the corpus and the table can be broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwright.llm.arrays import (
    flatten_to_bytes,
    hash_spans,
    mix64,
    iter_text_slices,
    find_token_spans,
)
from shelfwright.llm.workers import prepare_workers

# Number of non-zero entries per index vector, each in a separate band of dimensions.
INDEX_ENTRIES = 4
# Tasks split their partial sums into this many blocks of slots, which are aggregated in parallel.
TABLE_BLOCKS = 256
# Number of token vectors gathered per pooling chunk.
POOLING_STEP = 2048
# Maximum distance at which tokens are compared to detect repetition.
SIMILARITY_LAGS = 4
# Smooth each mean with this many zero vectors so very short texts do not produce extreme values.
NEUTRAL_TOKENS = 16

_SPACE, _WORD, _SYMBOL = range(3)
_BYTE_CLASSES = np.array(
    [
        _WORD if byte > 127 or chr(byte).isalnum() else _SYMBOL if byte > 32 else _SPACE
        for byte in range(256)
    ],
    dtype=np.uint8,
)
_ONES = np.ones(POOLING_STEP, np.float32)
_BLOCK_SUMS_SCHEMA = "block int, sums binary"


@dataclass(frozen=True)
class RandomIndex:
    """A random indexing model with 2 ** `slot_bits` hash slots, each a vector of size `dimensions`."""

    slot_bits: int = 16
    dimensions: int = 64

    def __post_init__(self):
        if (
            not 8 <= self.slot_bits <= 20
            or self.dimensions < 1
            or self.dimensions % INDEX_ENTRIES
        ):
            raise ValueError(
                f"slot_bits must be from 8 to 20, and dimensions a multiple of {INDEX_ENTRIES}"
            )

    def word_vectors(self, texts_df: DataFrame) -> np.ndarray:
        """Compute one unit vector per slot from all tokens in the non-null `text` column.

        Each vector combines the token's index vector, which distinguishes rare words, with the component
        of its context vector orthogonal to the mean context. Sums use integer arithmetic, so the result
        does not depend on partitioning.
        """
        prepare_workers()
        partial_sums_df = texts_df.select("text").mapInArrow(
            self._sum_contexts, _BLOCK_SUMS_SCHEMA
        )
        totals_df = partial_sums_df.repartition("block").mapInArrow(
            self._add_blocks, _BLOCK_SUMS_SCHEMA
        )
        context_vectors = np.zeros(self._shape, np.float32)
        for block, sums in totals_df.collect():
            context_vectors.reshape(TABLE_BLOCKS, -1)[block] = self._unpack(sums)
        mean_direction = _l2_normalize(context_vectors.sum(axis=0))
        context_vectors -= np.outer(context_vectors @ mean_direction, mean_direction)
        index_vectors = np.zeros(self._shape, np.float32)
        for dims, signs in self._index_entries():
            index_vectors[np.arange(len(index_vectors)), dims] = signs
        return _l2_normalize(
            _l2_normalize(context_vectors) + _l2_normalize(index_vectors)
        )

    @property
    def _shape(self) -> tuple[int, int]:
        return 1 << self.slot_bits, self.dimensions

    def _index_entries(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return (dimension, sign) arrays, indexed by slot, for each non-zero index vector entry."""
        hashes = (
            mix64(np.arange(1, (INDEX_ENTRIES << self.slot_bits) + 1, dtype=np.uint64))
            >> 1
        )
        band_size = self.dimensions // INDEX_ENTRIES
        return [
            (
                entry * band_size + entry_hashes // 2 % band_size,
                entry_hashes % 2 * 2 - 1,
            )
            for entry, entry_hashes in enumerate(
                hashes.astype(np.int64).reshape(INDEX_ENTRIES, -1)
            )
        ]

    def _sum_contexts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(self._shape, np.int64).ravel()
        entries = self._index_entries()
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                slots, bounds = token_slots(batch["text"][text_slice], self._shape[0])
                has_previous = np.ones(len(slots) + 1, bool)
                has_previous[bounds] = False
                left_slots = slots[:-1][has_previous[1:-1]]
                right_slots = slots[1:][has_previous[1:-1]]
                for dims, signs in entries:
                    rotated_dims = (dims + 1) % self.dimensions
                    np.add.at(
                        sums,
                        left_slots * self.dimensions + dims[right_slots],
                        signs[right_slots],
                    )
                    np.add.at(
                        sums,
                        right_slots * self.dimensions + rotated_dims[left_slots],
                        signs[left_slots],
                    )
        yield _pack_blocks(
            {
                block: row
                for block, row in enumerate(sums.reshape(TABLE_BLOCKS, -1))
                if row.any()
            }
        )

    def _add_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, sums in zip(batch["block"].to_pylist(), batch["sums"]):
                totals[block] = totals.get(block, 0) + self._unpack(sums.as_buffer())
        yield _pack_blocks(totals)

    def _unpack(self, sums: bytes) -> np.ndarray:
        block_bytes = 8 * (self.dimensions << self.slot_bits) // TABLE_BLOCKS
        return np.frombuffer(pa.decompress(sums, block_bytes, "zstd"), np.int64)


def token_slots(texts: pa.Array, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the case-sensitive hash slot of each word or symbol run, and each text's token offsets."""
    data, bounds = flatten_to_bytes(texts)
    starts, ends, token_bounds = find_token_spans(_BYTE_CLASSES[data], bounds)
    return (hash_spans(data, starts, ends) & np.uint64(slots - 1)).astype(
        np.int64
    ), token_bounds


def pooled_width(vectors: np.ndarray) -> int:
    """Return the number of features that `pool` produces per text."""
    return vectors.shape[1] + SIMILARITY_LAGS + 2


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool all word vectors of each text into one feature vector.

    The features are the mean vector, the mean token similarity at lags 1 to `SIMILARITY_LAGS`, the mean
    vector's squared norm, and log1p of the token count. A text with no tokens produces all zeros.
    """
    num_dims = vectors.shape[1]
    sums = np.zeros((len(texts), num_dims + SIMILARITY_LAGS))
    token_counts = np.zeros((len(texts), 1))
    for text_slice in iter_text_slices(texts):
        slots, bounds = token_slots(texts[text_slice], len(vectors))
        token_counts[text_slice, 0] = np.diff(bounds)
        for row, (start, stop) in zip(sums[text_slice], pairwise(bounds.tolist())):
            for offset in range(start, stop, POOLING_STEP):
                window = vectors.take(
                    slots[offset : min(offset + POOLING_STEP + SIMILARITY_LAGS, stop)],
                    axis=0,
                )
                chunk, *shifted_chunks = (
                    window[lag : lag + POOLING_STEP]
                    for lag in range(SIMILARITY_LAGS + 1)
                )
                row[:num_dims] += _ONES[: len(chunk)] @ chunk
                row[num_dims:] += [
                    np.vdot(chunk[: len(shifted)], shifted)
                    for shifted in shifted_chunks
                ]
    means = sums / (token_counts + NEUTRAL_TOKENS)
    squared_norms = (means[:, :num_dims] ** 2).sum(axis=1, keepdims=True)
    return np.hstack([means, squared_norms, np.log1p(token_counts)], dtype=np.float32)


def _pack_blocks(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    compressed = [pa.compress(sums, "zstd", asbytes=True) for sums in blocks.values()]
    return pa.record_batch(
        {
            "block": pa.array(blocks, pa.int32()),
            "sums": pa.array(compressed, pa.binary()),
        }
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)
