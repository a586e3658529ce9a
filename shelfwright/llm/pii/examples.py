"""Annotated training examples, sampled from a labeled table or generated with synthetic PII."""

import re
import string
from random import Random
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.frames import bounded_sample
from shelfwright.llm.pii.features import CUES, NEGATIVE_CUES
from shelfwright.llm.pii.rules import PII_TYPES, Span, extract_digits, passes_luhn

# Template placeholders: # is a digit, N a digit from 2 to 9, C a valid Luhn check digit, X an invalid one,
# B a number below 256, H a hexadecimal group, Y a year, M a month or day, W a word, T a top-level domain,
# D eight hexadecimal digits and S eight alphanumeric characters.
UNAMBIGUOUS_TEMPLATES = {
    "email": "W@W.T|W.W@W.T|W.##@W#.W.T|W_W+W@W-W.T|W [at] W [dot] T|W.W(at)W.T|W[at]W[dot]T|W at W dot T|"
    "W (at) W (dot) T",
    "ip": "B.B.B.B|B.B.B.B|B.B.B.B|B[.]B[.]B[.]B|B.B.B[.]B|H:H:H:H:H:H:H:H|2001:H::H|2001:H:H::H:H|"
    "fe80::H:H:H:H",
    "card": "4##############C|5##############C|6##############C|2##############C|4### #### #### ###C|"
    "5### #### #### ###C|4###-####-####-###C|5###.####.####.###C|37############C|34## ###### ####C|"
    "30## ###### ###C",
    "phone": "+1 (N##) N##-####|+1 (###) N##-####|+N# ## #### ####|+N# ### #######|+33 # ## ## ## ##|"
    "+N##########|(N##) N##-####|N##-N##-####|N##.N##.####|1-8##-N##-####|0N ## ## ## ##|0N# #### ####|"
    "0N##/#######",
    "secret": "sk_live_SS#S|ghp_SSS#S|key-SSS#S|pat_S#S_SSS",
}
# Templates that count as PII only when preceded by a cue word for their type.
CONTEXT_DEPENDENT_TEMPLATES = {
    "email": "W at W.T|W at W.W.T",
    "ip": "#.#.#.#|10.#.#.##|::1",
    "card": "4##############X|5### #### #### ###X",
    "phone": "N#########|0##########|N##-####|N## ### ###|N## N## ####|0N## ######",
    "secret": "DDDD|DDDDD|S#S|SS#S|SSS#S|SSSSS|SS/S+#SS=|WW####",
}
NEGATIVE_TEMPLATES = (
    "Y-M-M|M.M.Y|M/M/Y|Y-M-M M:M:M|M:M:M|Y-Y|(Y-Y)|Y Y Y|978-#-###-#####-#|978#########C|###############X|"
    "###############X|4##############X|##############X|1############|#######|########|############|N ### ###|"
    "N.###.###|####.####|N#.######|#.#.#|#.#|B.B.B.B.B|9##.B.B.B|B.B.7##.B|## ## ### # ##|B B B B B|B|Y|"
    "W::W|H:H:H|W@#.#.#|W at W.W|W at #.##|H########H|HH#######HH|W_#########|#####-####"
)

_LETTERS = string.ascii_lowercase * 4 + "éèüöñçß"
_TRAILING_PUNCTUATION = ["", "", "", "", ".", ",", ";", "!", "?", ")", '"', "*", ".\n"]
_CUE_SEPARATORS = [" ", ": ", " number ", " is ", " no. ", " us on ", "=", " (", ' = "']


class Example(NamedTuple):
    """A text annotated with all of its PII spans."""

    text: str
    spans: frozenset[Span]


def sample_examples(annotated_df: DataFrame, limit: int = 20_000) -> list[Example]:
    """Sample up to `limit` distinct rows of `text` and `spans`, an array of (`kind`, `start`, `end`)."""
    rows = bounded_sample(
        annotated_df.select("text", "spans").where(F.isnotnull("text")), limit
    ).collect()
    return [
        Example(text, frozenset(Span(s.kind, s.start, s.end) for s in spans or ()))
        for text, spans in rows
    ]


def generate_examples(count: int = 7500, seed: int = 0) -> list[Example]:
    """Generate synthetic PII and hard negatives, sometimes adjacent, surrounded by random words."""
    rng = Random(seed)
    return [_generate_example(rng) for _ in range(count)]


def generate_tables(count: int = 160, seed: int = 0) -> list[Example]:
    """Generate rows of small random numbers as hard negatives for phone and card numbers."""
    rng = Random(seed)
    return [Example(_generate_number_row(rng), frozenset()) for _ in range(count)]


def _generate_number_row(rng: Random) -> str:
    numbers = rng.choices(
        range(rng.choice([2, 10, 20, 50, 100, 300])), k=rng.randrange(8, 25)
    )
    # Oversample rows that pass the Luhn check as a whole: they are the hardest negatives and rare by chance.
    luhn_valid_row = _fill_template("# " * rng.randrange(12, 19) + "C", rng)
    (row,) = rng.choices([" ".join(map(str, numbers)), luhn_valid_row], [3, 1])
    return _generate_words(rng, rng.randrange(2)) + row


def _generate_example(rng: Random) -> Example:
    text = _generate_words(rng, rng.randrange(5))
    spans = set()
    for value_index in range(rng.choice([1, 1, 2])):
        pii_type = rng.choice(PII_TYPES)
        (case,) = rng.choices(["clear", "cued", "uncued", "other"], [9, 2, 3, 7])
        templates = {
            "clear": UNAMBIGUOUS_TEMPLATES[pii_type],
            "other": NEGATIVE_TEMPLATES,
        }.get(case, CONTEXT_DEPENDENT_TEMPLATES[pii_type])
        is_pii = case in ("clear", "cued")
        if case == "cued" or (case == "uncued" and value_index) or rng.random() < 0.3:
            text += rng.choice(
                CUES[pii_type] if is_pii else NEGATIVE_CUES
            ) + rng.choice(_CUE_SEPARATORS)
        value = _fill_template(rng.choice(templates.split("|")), rng)
        if is_pii:
            spans.add(Span(pii_type, len(text), len(text) + len(value)))
        text += value + rng.choice(_TRAILING_PUNCTUATION) + " "
    return Example(
        (text + _generate_words(rng, rng.randrange(3))).rstrip(), frozenset(spans)
    )


def _generate_words(rng: Random, count: int) -> str:
    return "".join(
        _fill_template(rng.choice("WWWWWWW&"), rng)
        + rng.choice(_TRAILING_PUNCTUATION)
        + " "
        for _ in range(count)
    )


def _fill_template(template: str, rng: Random) -> str:
    generators = {
        "#": lambda: rng.randrange(10),
        "N": lambda: rng.randrange(2, 10),
        "B": lambda: rng.randrange(256),
        "H": lambda: f"{rng.randrange(1 << rng.choice([8, 16, 16])):x}",
        "Y": lambda: rng.randrange(1950, 2040),
        "M": lambda: f"{rng.randrange(1, 13):02d}",
        "W": lambda: "".join(rng.choices(_LETTERS, k=rng.randrange(2, 11))),
        "D": lambda: f"{rng.getrandbits(32):08x}",
        "S": lambda: "".join(rng.choices(string.ascii_letters + string.digits, k=8)),
        "T": lambda: rng.choice(
            ["com", "org", "net", "de", "fr", "es", "info", "example"]
        ),
    }
    value = re.sub("[#NBHYMWDST]", lambda match: str(generators[match[0]]()), template)
    if template[-1] not in "CX":
        return value
    check_digit_choices = [
        digit
        for digit in string.digits
        if passes_luhn(extract_digits(value) + digit) == (value[-1] == "C")
    ]
    return value[:-1] + rng.choice(check_digit_choices)
