"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), for one task's text.

For any two positions, a difference cover guarantees a shift smaller than its period that moves both
onto the cover. The suffixes that start on the cover (the sample) are ranked first. Two suffixes with the
same first `period` bytes can then be ordered by two sample ranks, however long their common prefix is.
This allows sorting one bucket at a time, with only the text, the sample and that bucket in memory.
"""

from collections.abc import Iterator
from math import isqrt

import numpy as np

from shelfwright.llm.arrays import flag_run_starts, mix64, sliding_byte_windows

# The smallest known difference covers, by period.
_MINIMAL_COVERS = {
    8: (0, 1, 2, 4),
    16: (0, 1, 2, 5, 8),
    32: (0, 1, 2, 3, 7, 11, 19),
    64: (0, 1, 2, 5, 14, 16, 34, 42, 59),
}
# Number of suffixes sampled per bucket when choosing bucket boundaries.
_OVERSAMPLING = 32


def difference_cover(period: int) -> tuple[int, ...]:
    """Return residues whose pairwise differences cover every value modulo `period`."""
    root = isqrt(period - 1) + 1
    fallback_cover = {*range(root), *(step * root % period for step in range(root + 1))}
    return _MINIMAL_COVERS.get(period) or tuple(sorted(fallback_cover))


class SuffixSorter:
    """Sorts suffixes of `data` by their first `depth` bytes. Each suffix must be at least that long."""

    def __init__(
        self, data: np.ndarray, depth: int, period: int = 64, bucket_size: int = 1 << 16
    ):
        self._depth = depth
        self._period = period = min(period, (depth + 1) // 2)
        self._bucket_size = bucket_size
        self._heads = sliding_byte_windows(data, f"S{period}")
        self._prefixes = sliding_byte_windows(
            data, f">u{min(8, 1 << depth.bit_length() - 1)}"
        )
        cover = np.array(difference_cover(period))
        in_cover = np.isin(
            (np.arange(period)[:, None] + np.arange(period)) % period, cover
        )
        self._shifts = (in_cover[:, None] & in_cover[None, :]).argmax(axis=2)
        self._slots = np.searchsorted(cover, np.arange(period))
        self._cover_size = len(cover)
        sample = (np.arange(0, len(data), period)[:, None] + cover).ravel()
        # Ranks cover a whole number of periods and must stay within `depth` after any shift.
        self._ranked_periods = (depth - period + 1) // period
        self._ranks = self._rank_sample(sample[sample < len(data)])

    def buckets(self, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the suffix array of `starts` in order, one bucket at a time.

        Each bucket comes with a mask of the suffixes that differ from their predecessor within `depth` bytes.
        """
        prefixes = self._prefixes[starts].astype(np.uint64)
        sampled_prefixes = np.sort(
            prefixes[:: max(1, self._bucket_size // _OVERSAMPLING)]
        )
        splitters = np.unique(sampled_prefixes[_OVERSAMPLING::_OVERSAMPLING])
        bucket_ids = np.searchsorted(splitters, prefixes).astype(
            np.min_scalar_type(len(splitters))
        )
        bucketed_starts = starts[np.argsort(bucket_ids, kind="stable")]
        for bucket in np.split(bucketed_starts, np.cumsum(np.bincount(bucket_ids))):
            if len(bucket):
                yield self._sort_bucket(bucket)

    def _rank_sample(self, sample: np.ndarray) -> np.ndarray:
        """Rank the sample by prefix doubling, which works because sample positions repeat every period."""
        ranks = _dense_ranks(self._heads[sample])
        periods_done = 1
        while periods_done < self._ranked_periods:
            step = min(periods_done, self._ranked_periods - periods_done)
            shifted_ranks = ranks[step * self._cover_size :]
            ranks = _dense_ranks(
                ranks << 32
                | np.pad(shifted_ranks, (0, len(ranks) - len(shifted_ranks)))
            )
            periods_done += step
        return ranks

    def _sort_bucket(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort by the first `period` bytes, then run a three-way quicksort on all tied groups at once."""
        prefixes = self._heads[suffixes]
        order = np.argsort(prefixes, kind="stable")
        suffixes = suffixes[order]
        is_group_start = flag_run_starts(prefixes[order])
        tied = np.flatnonzero(_has_ties(is_group_start))
        while len(tied):
            tied_suffixes = suffixes[tied]
            starts = np.flatnonzero(is_group_start[tied])
            sizes = np.diff(starts, append=len(tied))
            pivots = mix64(
                (tied_suffixes[starts] + sizes).astype(np.uint64)
            ) % sizes.astype(np.uint64)
            signs = self._compare(
                tied_suffixes,
                np.repeat(tied_suffixes[starts + pivots.astype(np.int64)], sizes),
            )
            sort_keys = 3 * np.repeat(starts, sizes) + signs
            order = np.argsort(sort_keys, kind="stable")
            suffixes[tied], is_group_start[tied] = tied_suffixes[
                order
            ], flag_run_starts(sort_keys[order])
            tied = tied[(signs[order] != 0) & _has_ties(is_group_start[tied])]
        return suffixes, is_group_start

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes whose first `period` bytes match, returning -1, 0 or 1 for each."""
        shifts = self._shifts[left % self._period, right % self._period]
        signs = np.sign(self._rank_at(left + shifts) - self._rank_at(right + shifts))
        # When ranks are equal, fewer than two periods of trailing bytes remain to be compared.
        for offset in (
            max(self._depth - 2 * self._period, 0),
            self._depth - self._period,
        ):
            tied = np.flatnonzero((signs == 0) & (left != right))
            left_bytes = self._heads[left[tied] + offset]
            right_bytes = self._heads[right[tied] + offset]
            is_mismatch = left_bytes != right_bytes
            signs[tied[is_mismatch]] = np.where(
                left_bytes[is_mismatch] < right_bytes[is_mismatch], -1, 1
            )
        return signs

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        periods, residues = np.divmod(positions, self._period)
        return self._ranks[periods * self._cover_size + self._slots[residues]]


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return 1-based dense ranks, where equal keys share a rank."""
    order = np.argsort(keys, kind="stable" if keys.dtype.kind == "S" else None)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(flag_run_starts(keys[order]))
    return ranks


def _has_ties(is_group_start: np.ndarray) -> np.ndarray:
    """Flag the elements whose group has more than one member, given a mask of group starts."""
    return ~(is_group_start & np.append(is_group_start[1:], True))
