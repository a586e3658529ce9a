"""Generate candidate PII spans."""

import re
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np

from shelfwright.llm.arrays import sizes_to_offsets, concat_ranges
from shelfwright.llm.pii.rules import PII_TYPES, Span

# Minimum and maximum digit count for each numeric PII type.
DIGIT_COUNT_RANGES = {"phone": (7, 15), "card": (13, 19)}
# Number of pattern matches, or starting digit groups for numeric candidates, per batch.
CANDIDATE_BATCH_SIZE = 8192

# A text with no case-insensitive match for this pattern has no candidates and no rule matches.
PREFILTER_PATTERN = (
    r"[0-9@]|[a-f]:[a-f:]|::|[\[(]at[\])]| at [^ ]+( ?[\[(]dot[\])]| dot |\.[^ ])"
)

_AT_DOMAIN_PATTERN = re.compile(
    r"(?:@| ?[\[(]at[\])] ?| at )(?=([\w-]{1,63}+(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]{1,63}+){1,8}))",
    re.IGNORECASE,
)
_REVERSED_LOCAL_PART_PATTERN = re.compile(r"[\w.%+-]{0,63}\w")
_IPV4_PATTERN = re.compile(
    r"[0-9](?<![0-9]{2})(?=([0-9]{0,2}(?:(?:\.|\[\.\])[0-9]{1,3}+){3}(?![0-9])))"
)
_COLON_RUN_PATTERN = re.compile(r":[0-9A-Fa-f:]++")
_NUMBER_RUN_PATTERN = re.compile(r"[+(0-9][0-9 ()./+-]{6,}+")
_SECRET_PATTERN = re.compile(
    r"(?<![\w+/-])(?=[0-9_+/-]*+[A-Za-z])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{12,}+={0,2}"
)


class Candidates(NamedTuple):
    """Spans stored as three parallel arrays, with each kind encoded as its index in `PII_TYPES`."""

    kinds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def spans(self) -> list[Span]:
        """Convert the candidates to a list of `Span` tuples."""
        return [
            Span(PII_TYPES[type_id], start, end)
            for type_id, start, end in np.column_stack(self).tolist()
        ]


def generate_candidates(text: str) -> Iterator[Candidates]:
    """Yield candidates of all types in batches. Tuned for recall: they overlap and most are false positives."""
    for spans in batched(_iter_pattern_matches(text), CANDIDATE_BATCH_SIZE):
        yield Candidates(
            *np.array(
                [
                    (PII_TYPES.index(pii_type), start, end)
                    for pii_type, start, end in spans
                ]
            ).T
        )
    yield from (
        candidates
        for candidates in _iter_number_candidates(text)
        if len(candidates.kinds)
    )


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def find_digit_groups(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each maximal run of ASCII digits."""
    return find_runs((code_points >= ord("0")) & (code_points <= ord("9")))


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def _iter_pattern_matches(text: str) -> Iterator[Span]:
    for match in _AT_DOMAIN_PATTERN.finditer(text):
        if local_part := _REVERSED_LOCAL_PART_PATTERN.match(
            text[max(0, match.start() - 64) : match.start()][::-1]
        ):
            yield Span("email", match.start() - local_part.end(), match.end(1))
    for match in _IPV4_PATTERN.finditer(text):
        yield Span("ip", match.start(), match.end(1))
    for match in _COLON_RUN_PATTERN.finditer(text):
        if match[0].count(":") > 1 and len(match[0]) < 40:
            prefix = text[max(0, match.start() - 4) : match.start()]
            start = (
                match.start()
                - len(prefix)
                + len(prefix.rstrip("0123456789abcdefABCDEF"))
            )
            yield Span("ip", start, match.end() - (match[0][-1] == ":" != match[0][-2]))
    for match in _SECRET_PATTERN.finditer(text):
        yield Span("secret", *match.span())


def _iter_number_candidates(text: str) -> Iterator[Candidates]:
    """Yield all sequences of adjacent digit groups whose digit count fits a phone or card number."""
    runs = np.array(
        [(0, 0), *(run.span() for run in _NUMBER_RUN_PATTERN.finditer(text))]
    )
    code_points = to_code_points(text)
    group_starts, group_ends = find_digit_groups(code_points)
    run_starts, run_ends = runs[
        np.searchsorted(runs[:, 0], group_starts, side="right") - 1
    ].T
    run_group_stops = np.searchsorted(group_ends, run_ends, side="right")
    digit_offsets = sizes_to_offsets(group_ends - group_starts)
    starts = group_starts - (
        (group_starts > run_starts)
        & np.isin(code_points[group_starts - 1], (ord("+"), ord("(")))
    )
    for batch_start in range(0, len(group_starts), CANDIDATE_BATCH_SIZE):
        first_groups = np.arange(
            batch_start, min(batch_start + CANDIDATE_BATCH_SIZE, len(group_starts))
        )
        for pii_type, (min_digits, max_digits) in DIGIT_COUNT_RANGES.items():
            min_stops = np.searchsorted(
                digit_offsets, digit_offsets[first_groups] + min_digits
            )
            max_stops = (
                np.searchsorted(
                    digit_offsets,
                    digit_offsets[first_groups] + max_digits,
                    side="right",
                )
                - 1
            )
            counts = np.maximum(
                np.minimum(max_stops, run_group_stops[first_groups]) - min_stops + 1, 0
            )
            ends = group_ends[concat_ranges(min_stops, counts) - 1]
            yield Candidates(
                np.full(len(ends), PII_TYPES.index(pii_type)),
                np.repeat(starts[first_groups], counts),
                ends,
            )
