"""Array helpers used within a task: byte views of Arrow strings, hashing and index ranges."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate size of a text batch, chosen so the arrays fit in the CPU cache.
MAX_BATCH_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + count)` for each start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative offsets, from 0 to the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def flag_run_starts(values: np.ndarray) -> np.ndarray:
    """Flag each value that differs from the previous one. The first value is always flagged."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def iter_weighted_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most `limit`. An oversized item gets its own slice."""
    totals = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(totals):
        stop = int(
            np.searchsorted(
                totals, totals[start] - weights[start] + limit, side="right"
            )
        )
        yield slice(start, start := max(stop, start + 1))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Batch non-null texts into slices of about `MAX_BATCH_BYTES`. An oversized text gets its own slice."""
    return iter_weighted_slices(pc.binary_length(texts).to_numpy(), MAX_BATCH_BYTES)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their offsets, from 0 to the total size."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split bytes at the given offsets without copying. This is the inverse of `flatten_to_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sliding_byte_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view with one `dtype` value starting at every byte, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def find_token_spans(
    classes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find tokens: maximal runs of bytes with the same non-zero class within a text.

    Returns the token start and end offsets, and the text offsets measured in tokens.
    """
    is_boundary = np.append(flag_run_starts(classes), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(classes[boundaries[:-1]])
    starts = boundaries[token_runs]
    return starts, boundaries[token_runs + 1], np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    words = sliding_byte_windows(data, "<u8")
    lengths = ends - starts
    hashes = (words[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]) + lengths.astype(
        np.uint64
    ) * GOLDEN_RATIO_64
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        counts = (lengths[long_spans] - 1) // 8
        span_indices = np.repeat(long_spans, counts)
        offsets = 8 * concat_ranges(np.ones_like(long_spans), counts)
        tail_words = (
            words[starts[span_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
        )
        mixed = mix64(tail_words + offsets.astype(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_spans] += np.add.reduceat(mixed, np.cumsum(counts) - counts)
    return mix64(hashes)
