"""Extract format and context features for PII candidates.

Counts use prefix sums computed once per text, so each candidate costs a few subtractions regardless of
overlap. Each word is looked up once, and only addresses and secrets are processed individually.
"""

import ipaddress
import re
from itertools import product

import numpy as np

from shelfwright.llm.arrays import sizes_to_offsets
from shelfwright.llm.pii.candidates import (
    Candidates,
    to_code_points,
    find_digit_groups,
    find_runs,
)
from shelfwright.llm.pii.rules import PII_TYPES

# Cue words that indicate each PII type, or a false positive, in English, German, French and Spanish.
CUES = {
    "email": "email mail contact write reach kontakt courriel correo".split(),
    "ip": "ip host server client address gateway adresse servidor".split(),
    "card": "card visa mastercard amex credit karte kreditkarte carte tarjeta".split(),
    "phone": "phone tel call mobile fax cell telefon handy téléphone portable teléfono móvil".split(),
    "secret": "token secret key apikey password passwd bearer auth passwort schlüssel clé clave".split(),
}
NEGATIVE_CUES = """order invoice serial isbn version release build section tracking ticket total price date
    commit checksum hash bestellung rechnung commande facture pedido factura""".split()
CONTEXT_CHARS = 48
CONTEXT_WORDS = 4
PUNCTUATION_CHARS = " -./(),:+@"

_LETTER = len(PUNCTUATION_CHARS) + 1
_DIGIT = len(PUNCTUATION_CHARS) + 2
_CUE_LISTS = [*(CUES[pii_type] for pii_type in PII_TYPES), NEGATIVE_CUES]
# Map each cue to a bitmask of the cue lists that contain it.
_CUE_MASKS = {
    cue: sum((cue in cue_list) << bit for bit, cue_list in enumerate(_CUE_LISTS))
    for cues in _CUE_LISTS
    for cue in cues
}
_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_DATE_PATTERN = re.compile(
    r"(?<![0-9])(?=(?:(?:19|20)\d\d([./-])[01]\d\1[0-3]\d|[0-3]\d([./-])[0-3]\d\2(?:19|20)\d\d)(?![0-9]))"
)
_DATE_CHARS = 10


def extract_features(text: str, candidates: Candidates) -> np.ndarray:
    """Return a uint8 feature matrix with one row per candidate. Requires at least one candidate."""
    text, candidates = _extract_context(text, candidates)
    type_ids, starts, ends = candidates
    code_points = to_code_points(text)
    char_classes = _classify_code_points(code_points)
    punct_counts = {
        char: _count_in_spans(code_points == ord(char), starts, ends)
        for char in PUNCTUATION_CHARS
    }
    columns = [
        type_ids,
        ends - starts,
        *_extract_digit_features(code_points, candidates),
        *punct_counts.values(),
        punct_counts["("] != punct_counts[")"],
        _contains_date(
            text,
            candidates,
            punct_counts["."] + punct_counts["/"] + punct_counts["-"] >= 2,
        ),
        *(
            char_classes[positions]
            for positions in (starts - 2, starts - 1, starts, ends, ends + 1)
        ),
        *_compute_cue_distances(text, char_classes == _LETTER, candidates),
        *_extract_address_features(text, char_classes == _LETTER, candidates),
    ]
    return np.array([np.minimum(values, 255).astype(np.uint8) for values in columns]).T


def classify_character(character: str) -> int:
    """Return the character class: 0 for whitespace, one per punctuation mark, one each for letters and digits."""
    if character.isspace():
        return 0
    if character.isalnum():
        return _DIGIT if character.isdecimal() else _LETTER
    return max(PUNCTUATION_CHARS.find(character), 0) + 1


def _extract_context(text: str, candidates: Candidates) -> tuple[str, Candidates]:
    """Trim the text to the candidates and their context windows, and remap the candidate offsets to match."""
    order = np.argsort(candidates.starts, kind="stable")
    window_starts, window_ends = (
        candidates.starts[order] - CONTEXT_CHARS,
        np.maximum.accumulate(candidates.ends[order]) + 2,
    )
    is_new_window = np.append(True, window_starts[1:] > window_ends[:-1])
    window_starts, window_ends = (
        window_starts[is_new_window],
        window_ends[np.roll(is_new_window, -1)],
    )
    windows = [
        " " * -start + text[max(start, 0) : end] + "  "
        for start, end in zip(window_starts, window_ends)
    ]
    shifts = sizes_to_offsets(np.array(list(map(len, windows))))[:-1] - window_starts
    shifts = shifts[np.searchsorted(window_starts, candidates.starts, side="right") - 1]
    return "".join(windows), Candidates(
        candidates.kinds, candidates.starts + shifts, candidates.ends + shifts
    )


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    lookup = np.zeros(int(code_points.max()) + 1, np.uint8)
    lookup[code_points] = 1
    unique_code_points = np.flatnonzero(lookup)
    lookup[unique_code_points] = [
        classify_character(chr(code_point)) for code_point in unique_code_points
    ]
    return lookup[code_points]


def _count_in_spans(
    mask: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    if not mask.any():
        return np.zeros(len(starts), np.uint8)
    prefix_sums = sizes_to_offsets(mask)
    return prefix_sums[ends] - prefix_sums[starts]


def _extract_digit_features(
    code_points: np.ndarray, candidates: Candidates
) -> list[np.ndarray]:
    """Return the digit and group counts, five group lengths, the first digit and the Luhn check result."""
    group_starts, group_ends = find_digit_groups(code_points)
    first_group = np.searchsorted(group_ends, candidates.starts, side="right")
    stop_group = np.searchsorted(group_starts, candidates.ends)
    lengths = np.append(group_ends - group_starts, 0)
    digit_start, digit_end = sizes_to_offsets(lengths)[[first_group, stop_group]]
    digits = np.append(
        code_points[(code_points >= ord("0")) & (code_points <= ord("9"))] - ord("0"), 0
    ).astype(np.int64)
    # Luhn doubles every second digit from the end, so keep one prefix sum per parity.
    doubled = 2 * digits - 9 * (digits > 4)
    is_odd = np.arange(len(digits)) % 2
    prefix_sums = np.array(
        [
            sizes_to_offsets(np.where(is_odd == parity, doubled, digits))
            for parity in (0, 1)
        ]
    )
    luhn_valid = (
        prefix_sums[digit_end & 1, digit_end] - prefix_sums[digit_end & 1, digit_start]
    ) % 10 == 0
    group_bounds = np.column_stack([first_group, stop_group]).ravel()
    min_max_lengths = (
        ufunc.reduceat(lengths, group_bounds)[::2] for ufunc in (np.minimum, np.maximum)
    )
    group_features = (
        *min_max_lengths,
        lengths[first_group],
        lengths[stop_group - 1],
        lengths[(first_group + stop_group) >> 1],
        digits[digit_start],
    )
    is_card = candidates.kinds == PII_TYPES.index("card")
    return [
        digit_end - digit_start,
        stop_group - first_group,
        *(values * (first_group < stop_group) for values in group_features),
        is_card & luhn_valid,
    ]


def _contains_date(
    text: str, candidates: Candidates, may_contain_date: np.ndarray
) -> np.ndarray:
    if not may_contain_date.any():
        return may_contain_date
    date_starts = np.array(
        [*(match.start() for match in _DATE_PATTERN.finditer(text)), len(text)]
    )
    return (
        date_starts[np.searchsorted(date_starts, candidates.starts)] + _DATE_CHARS
        <= candidates.ends
    )


def _compute_cue_distances(
    text: str, is_letter: np.ndarray, candidates: Candidates
) -> list[np.ndarray]:
    """Return word distances to the preceding same-type and negative cues, and whether the former is closer."""
    starts, start_indices = np.unique(candidates.starts, return_inverse=True)
    starts, (word_starts, word_ends) = starts[:, None], find_runs(is_letter)
    # Indices of the words before each start, nearest first. Missing words map to an empty sentinel at the end.
    preceding_words = np.maximum(
        np.searchsorted(word_starts, starts) - 1 - np.arange(CONTEXT_WORDS), -1
    )
    clipped_starts = np.maximum(
        np.append(word_starts, 0)[preceding_words], starts - CONTEXT_CHARS
    )
    lengths = (
        np.minimum(np.append(word_ends, 0)[preceding_words], starts) - clipped_starts
    )
    word_keys, word_indices = np.unique(
        np.where(lengths > 0, lengths * len(text) + clipped_starts, 0).ravel(),
        return_inverse=True,
    )
    spans = (divmod(word_key, len(text)) for word_key in word_keys.tolist())
    masks = np.array(
        [
            _CUE_MASKS.get(text[start : start + length].lower(), 0)
            for length, start in spans
        ],
        np.uint8,
    )
    masks = masks[word_indices].reshape(-1, CONTEXT_WORDS)
    distances = np.full((len(_CUE_LISTS), len(starts)), CONTEXT_WORDS, np.uint8)
    for distance, bit in product(
        reversed(range(CONTEXT_WORDS)), range(len(_CUE_LISTS))
    ):
        distances[bit, masks[:, distance] >> bit & 1 > 0] = distance
    positive_distance = distances[candidates.kinds, start_indices]
    negative_distance = distances[-1, start_indices]
    return [positive_distance, negative_distance, positive_distance < negative_distance]


def _extract_address_features(
    text: str, is_letter: np.ndarray, candidates: Candidates
) -> np.ndarray:
    """Return IP address validity, flags for a spelled-out "at" and "dot", and the trailing word's length."""
    features = np.zeros((4, len(candidates.kinds)), np.int32)
    has_letters = _count_in_spans(is_letter, candidates.starts, candidates.ends) > 0
    for i in np.flatnonzero(has_letters | (candidates.kinds == PII_TYPES.index("ip"))):
        pii_type = PII_TYPES[candidates.kinds[i]]
        value = text[candidates.starts[i] : candidates.ends[i]]
        words = _WORD_PATTERN.findall(value.lower())
        features[:, i] = (
            pii_type == "ip" and _is_valid_address(value.replace("[.]", ".")),
            " at " in value.lower(),
            "dot" in words,
            len(words[-1]) if value[-1].isalpha() else 0,
        )
    return features


def _is_valid_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True
