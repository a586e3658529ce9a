"""Rule-based detection of PII with strict formats. Rule matches are always redacted."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

RULE_BASED_PII_TYPES = ("email", "ip", "card", "phone")
# Keys and passwords have no strict format, so only the model detects them.
PII_TYPES = (*RULE_BASED_PII_TYPES, "secret")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind does not affect the matches. It only avoids retrying inside a long number.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")
_LUHN_DOUBLED_DIGITS = str.maketrans("0123456789", "0246813579")


class Span(NamedTuple):
    """A text span in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def find_rule_spans(text: str) -> list[Span]:
    """Return each PII type's valid, leftmost non-overlapping matches. Invalid matches are not retried."""
    rules = (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    numeric_spans = [
        Span(pii_type, *match.span())
        for pii_type, pattern, is_valid in rules
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return [*_find_email_spans(text), *numeric_spans]


def extract_digits(value: str) -> str:
    """Return only the ASCII digits of a string."""
    return _NON_DIGIT_PATTERN.sub("", value)


def passes_luhn(digits: str) -> bool:
    """Return whether the last digit is a valid Luhn check digit."""
    return (
        sum(map(int, digits[-1::-2] + digits[-2::-2].translate(_LUHN_DOUBLED_DIGITS)))
        % 10
        == 0
    )


def _find_email_spans(text: str) -> Iterator[Span]:
    """Find emails by scanning outward from each @, since trying a local part at every letter is quadratic."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()


def _is_ip(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_card(value: str) -> bool:
    return 16 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 8 <= len(extract_digits(value)) <= 15
