"""Content-defined text chunking, and retokenization at the boundaries of separately encoded chunks."""

import numpy as np

from shelfwright.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    split_bytes,
    concat_ranges,
    mix64,
)
from shelfwright.llm.vocabulary import Tokens, Vocabulary, find_word_starts

# Rolling hash window: the number of preceding bytes that determine a chunk boundary.
HASH_WINDOW_BYTES = 16

_BYTE_HASHES = mix64(np.arange(256, dtype=np.uint64) + GOLDEN_RATIO_64).astype(
    np.uint32
)
_HASH_BASE = 0x01000193
# Byte offsets hashed per batch, sized to keep the arrays in the CPU cache.
_BATCH_BYTES = 1 << 16


def find_chunk_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, avg_chunk_bytes: int
) -> np.ndarray:
    """Return offsets that split texts into chunks of about `avg_chunk_bytes`, including `text_offsets`.

    A boundary is placed between two characters where the polynomial rolling hash of the preceding
    `HASH_WINDOW_BYTES` bytes is below a threshold, unless the previous candidate is too close. A passage
    is therefore chunked the same way in every text that contains it.
    """
    is_candidate = np.zeros(len(data), bool)
    for start in range(HASH_WINDOW_BYTES, len(data), _BATCH_BYTES):
        hashes = _compute_rolling_hashes(
            data[:-1][start - HASH_WINDOW_BYTES : start + _BATCH_BYTES - 1]
        )
        is_candidate[start : start + _BATCH_BYTES] = (
            hashes <= 0xFFFFFFFF // avg_chunk_bytes
        )
    cut_points = np.flatnonzero(is_candidate)
    text_starts = text_offsets[
        np.searchsorted(text_offsets, cut_points, side="right") - 1
    ]
    cut_points = cut_points[
        (cut_points - text_starts >= HASH_WINDOW_BYTES)
        & (data[cut_points] & 0xC0 != 0x80)
    ]
    return np.union1d(
        cut_points[np.diff(cut_points, prepend=0) >= HASH_WINDOW_BYTES], text_offsets
    )


def retokenize_chunk_boundaries(
    vocabulary: Vocabulary, data: np.ndarray, text_offsets: np.ndarray, chunks: Tokens
) -> Tokens:
    """Merge the tokens of consecutive chunks into the tokenization of the full texts.

    Re-encodes the words around each chunk boundary. While the new tokens differ from the old ones at
    either end of a span, the span is expanded and re-encoded, up to the full text. Matching ends guarantee
    correctness: word splitting is context-independent, and a token sequence is the BPE encoding of its
    bytes if and only if the same holds for every adjacent token pair.
    """
    offsets = sizes_to_offsets(vocabulary.token_sizes[chunks.ids])
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[find_word_starts(data, text_offsets)] = True
    word_bounds = np.flatnonzero(is_word_start[offsets])
    text_bounds = np.searchsorted(offsets, text_offsets)
    cut_points = np.setdiff1d(chunks.bounds, text_bounds)
    if not len(cut_points):
        return Tokens(chunks.ids, text_bounds)
    text_idx = np.searchsorted(text_bounds, cut_points)
    min_starts = np.searchsorted(word_bounds, text_bounds[text_idx - 1])
    max_ends = np.searchsorted(word_bounds, text_bounds[text_idx])
    starts = np.searchsorted(word_bounds, cut_points) - 1
    ends = np.searchsorted(word_bounds, cut_points, side="right")
    step = 1
    while True:
        # Merge overlapping spans.
        starts = np.minimum.accumulate(starts[::-1])[::-1]
        ends = np.maximum.accumulate(ends)
        is_new_span = np.append(True, starts[1:] >= ends[:-1])
        min_starts = min_starts[is_new_span]
        max_ends = max_ends[is_new_span]
        starts = starts[is_new_span]
        ends = ends[np.roll(is_new_span, -1)]
        token_starts = word_bounds[starts]
        token_ends = word_bounds[ends]
        sizes = offsets[token_ends] - offsets[token_starts]
        ids, span_bounds = retokenized = vocabulary.encode(
            split_bytes(
                data[concat_ranges(offsets[token_starts], sizes)],
                sizes_to_offsets(sizes),
            )
        )
        expand_left = (starts > min_starts) & (
            ids[span_bounds[:-1]] != chunks.ids[token_starts]
        )
        expand_right = (ends < max_ends) & (
            ids[span_bounds[1:] - 1] != chunks.ids[token_ends - 1]
        )
        if not (expand_left | expand_right).any():
            break
        starts = np.maximum(starts - step * expand_left, min_starts)
        ends = np.minimum(ends + step * expand_right, max_ends)
        step *= 2
    ids = _splice_tokens(chunks.ids, token_starts, token_ends, retokenized)
    return Tokens(
        ids,
        np.searchsorted(sizes_to_offsets(vocabulary.token_sizes[ids]), text_offsets),
    )


def _compute_rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Hash every window of `HASH_WINDOW_BYTES` bytes by repeatedly doubling the window width."""
    hashes, width = _BYTE_HASHES.take(data), 1
    while width < HASH_WINDOW_BYTES:
        hashes = (
            hashes[:-width] * np.uint32(pow(_HASH_BASE, width, 1 << 32))
            + hashes[width:]
        )
        width = 2 * width
    return hashes


def _splice_tokens(
    ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, replacements: Tokens
) -> np.ndarray:
    """Replace each span `ids[start:end]` with its new tokens. Spans must be sorted and disjoint."""
    spans = Tokens(
        ids, np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(ids)]])
    )
    order = np.arange(2 * len(starts) + 1)
    order[1::2] = len(order) + np.arange(len(starts))
    return spans.followed_by(replacements).take(order).ids
