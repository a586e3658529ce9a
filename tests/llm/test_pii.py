"""Tests for PII detection: the rules against reference regexes, and the model on held-out texts.

All addresses, numbers and keys in this file are synthetic.
"""

import ipaddress
import re
import time
from itertools import combinations
from random import Random

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwright.llm.boosting import BoostedTrees
from shelfwright.llm.calibration import find_precision_threshold, sigmoid
from shelfwright.llm.pii.candidates import PREFILTER_PATTERN, generate_candidates
from shelfwright.llm.pii.examples import generate_examples, sample_examples
from shelfwright.llm.pii.features import (
    CUES,
    NEGATIVE_CUES,
    PUNCTUATION_CHARS,
    classify_character,
    extract_features,
)
from shelfwright.llm.pii.redaction import PiiModel, default_model, redact_pii
from shelfwright.llm.pii.rules import PII_TYPES, find_rule_spans
from tests.comparison import rows
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    generate_text,
    with_clashing_columns,
)

FRAGMENTS = [
    *"a_@.-+ ()1é:",
    "a@b.c",
    "255.",
    "256.",
    "0007.",
    "4111",
    "1111",
    "111111111111",
    "+1 555",
    " at ",
    " dot ",
]
PII_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)


def is_luhn_valid(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 8 <= len(digits) <= 15),
}


def get_candidate_spans(text: str) -> list:
    return [
        span for candidates in generate_candidates(text) for span in candidates.spans()
    ]


def reference_features(text: str, kind: str, start: int, end: int) -> list[int]:
    value, padded = text[start:end], f"  {text}  "
    groups = re.findall("[0-9]+", value)
    digits = "".join(groups)
    sizes = [*map(len, groups)] or [0]
    words, context_words = (
        re.findall(r"[^\W\d_]+", part.lower()) for part in (value, text[:start][-48:])
    )
    cue_distance, negative_cue_distance = (
        min([4, *(i for i, word in enumerate(context_words[::-1]) if word in cues)])
        for cues in (CUES[kind], NEGATIVE_CUES)
    )
    try:
        is_valid_ip = kind == "ip" and bool(
            ipaddress.ip_address(value.replace("[.]", "."))
        )
    except ValueError:
        is_valid_ip = False
    date_pattern = r"(?<!\d)((19|20)\d\d([./-])[01]\d\3[0-3]\d|[0-3]\d([./-])[0-3]\d\4(19|20)\d\d)(?!\d)"
    return [
        *(
            PII_TYPES.index(kind),
            min(len(value), 255),
            min(len(digits), 255),
            len(groups),
        ),
        *(
            min(size, 255)
            for size in (
                min(sizes),
                max(sizes),
                sizes[0],
                sizes[-1],
                sizes[len(sizes) // 2],
            )
        ),
        *(
            int(digits[:1] or 0),
            kind == "card" and is_luhn_valid(digits),
            *map(value.count, PUNCTUATION_CHARS),
        ),
        *(value.count("(") != value.count(")"), bool(re.search(date_pattern, value))),
        *(
            classify_character(padded[i + 2])
            for i in (start - 2, start - 1, start, end, end + 1)
        ),
        *(
            cue_distance,
            negative_cue_distance,
            cue_distance < negative_cue_distance,
            is_valid_ip,
            " at " in value.lower(),
            "dot" in words,
        ),
        len(words[-1]) if value[-1].isalpha() else 0,
    ]


@settings(max_examples=1500, deadline=None)
@given(PII_TEXT_STRATEGY)
def test_rules_match_reference_regexes(text):
    assert find_rule_spans(text) == [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub(r"\D", "", match[0]))
    ]


@settings(max_examples=500, deadline=None)
@given(PII_TEXT_STRATEGY)
def test_prefilter_has_no_false_negatives(text):
    spans = [*get_candidate_spans(text), *find_rule_spans(text)]
    assert (
        not spans
        or pc.match_substring_regex(text, PREFILTER_PATTERN, ignore_case=True).as_py()
    )
    assert (
        len(
            {
                extract_features(text, candidates).shape[1]
                for candidates in generate_candidates(text)
            }
        )
        <= 1
    )


def test_batch_scoring_matches_per_candidate_reference():
    model = default_model()
    texts = [example.text for example in generate_examples(800, seed=5)]
    accepted = model.accepted(texts)
    for i, text in enumerate(texts):
        spans = get_candidate_spans(text)
        features = [reference_features(text, *span) for span in spans]
        assert [
            row
            for candidates in generate_candidates(text)
            for row in extract_features(text, candidates).tolist()
        ] == features
        probs = [
            sigmoid(model.trees.logits(np.array([row])) / model.temperature)[0]
            for row in features
        ]
        expected = {
            span
            for span, prob in zip(spans, probs)
            if prob > model.thresholds[span.kind]
        }
        assert {span for _, span in accepted[i]} == expected


def test_numeric_table_is_scanned_quickly_without_false_positives():
    model = default_model()
    table = " ".join(map(str, Random(1).choices(range(1000), k=50_000)))
    start_time = time.process_time()
    assert not model.accepted([table])
    assert time.process_time() - start_time < 3


@pytest.mark.parametrize("top", [10, 100, 1000])
def test_detects_only_phone_number_among_numeric_rows(top):
    rng, phone = Random(top), "04 72 10 30 30"
    lines = [
        f"row {' '.join(map(str, rng.choices(range(top), k=15)))}" for _ in range(600)
    ]
    text = "\n".join([*lines[:300], f"tel {phone}", *lines[300:]])
    assert [
        text[span.start : span.end] for _, span in default_model().accepted([text])[0]
    ] == [phone]


def test_cue_features_respect_context_window_that_truncates_a_word():
    words = [
        "hotel",
        "Tel",
        "order",
        "card",
        "x" * 30,
        "12",
        "345",
        "6",
        "78901",
        "ab::1",
        "token9x8y7z6w5v",
    ]
    text = " ".join(Random(3).choices(words, [2, 1, 1, 1, 1, 9, 9, 9, 9, 1, 1], k=3000))
    features = [
        row
        for candidates in generate_candidates(text)
        for row in extract_features(text, candidates).tolist()
    ]
    assert features == [
        reference_features(text, *span) for span in get_candidate_spans(text)
    ]


def test_model_redacts_pii_missed_by_rules_and_ignores_hard_negatives(spark):
    cases = {
        "Write to jo@mail.example or jane [at] mail [dot] example.": "Write to [EMAIL] or [EMAIL].",
        "😀 andré.b@mail.example wrote": "😀 [EMAIL] wrote",
        "seen from 2001:db8::8a2e:370:7334 and 192.0.2.17!": "seen from [IP] and [IP]!",
        "with 3782 822463 10005 today": "with [CARD] today",
        "both 4111111111111111 5555555555554444 work": "both [CARD] [CARD] work",
        "try (202) 555-0143 or +1 (202) 555-0188 198.51.100.23 now": "try [PHONE] or [PHONE] [IP] now",
        "call 2025550143 today": "call [PHONE] today",
        f'set TOKEN = "{"a1b2c3d4" * 5}" first': 'set TOKEN = "[SECRET]" first',
    }
    hard_negatives = [
        "order 2025550143 shipped",
        "on 2025-03-31 at 06:00:00",
        "id 4111111111111112 here",
        "look at that.net",
        f"see commit {'a1b2c3d4' * 5} there",
    ]
    cases |= {
        text: text
        for text in [
            *hard_negatives,
            "ISBN 978-3-161-48410-0",
            "std::map in 1999-2004",
            generate_text(1, 500),
        ]
    }
    assert (
        dict(rows(redact_pii(documents(spark, enumerate(cases))), "text", "redacted"))
        == cases
    )


def test_precision_and_recall_on_unseen_examples():
    examples = generate_examples(1500, seed=99)
    accepted = default_model().accepted([example.text for example in examples])
    predicted = {(i, span) for i, spans in accepted.items() for _, span in spans}
    expected = {
        (i, span) for i, example in enumerate(examples) for span in example.spans
    }
    assert (
        len(predicted & expected) / len(predicted) > 0.96
        and len(predicted & expected) / len(expected) > 0.94
    )


def test_candidates_cover_all_digit_group_sequences_of_valid_length():
    groups = [*"12345678", "90", "123", *"4567890123"]
    text, expected = " ".join(groups), set()
    for start, stop in combinations(range(len(groups) + 1), 2):
        num_digits, end = len("".join(groups[start:stop])), len(" ".join(groups[:stop]))
        matching_kinds = ["phone"] * (7 <= num_digits <= 15) + ["card"] * (
            13 <= num_digits <= 19
        )
        expected |= {
            (kind, end - len(" ".join(groups[start:stop])), end)
            for kind in matching_kinds
        }
    assert set(get_candidate_spans(text)) == expected


def test_detects_unseen_formats_in_sample_prose(sample_dir):
    unseen_formats = [
        "+90 5## ### ## ##",
        "+81-3-####-####",
        "(0##) ### ## ##",
        "+61 (#) #### ####",
        "0###-######",
    ]
    unseen_formats += [
        "x#-y@z#.example",
        "j.r.r# [AT] post [DOT] example",
        "fd##:#::#a:#b",
    ]
    non_pii_formats = [
        "#.###,## EUR",
        "v#.##.#-rc#",
        "##:##-##:##",
        "§ ###.#",
        "##/##/##",
        "###-###",
        "#,###,###",
    ]
    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    clean_docs = [
        text.split()
        for text in texts
        if text and len(text) > 200 and not re.search("[0-9@]", text)
    ]
    rng = Random(0)
    injected_texts = []
    expected = set()
    for i, words in enumerate(clean_docs):
        template = rng.choice(unseen_formats + non_pii_formats)
        position = rng.randrange(1, len(words))
        prefix, value = " ".join(words[:position]), re.sub(
            "#", lambda _: str(rng.randrange(10)), template
        )
        injected_texts.append(" ".join([prefix, value, *words[position:]]))
        expected |= (
            {(i, len(prefix) + 1, len(prefix) + 1 + len(value))}
            if template in unseen_formats
            else set()
        )
    accepted = default_model().accepted(injected_texts)
    predicted = {
        (i, span.start, span.end) for i, spans in accepted.items() for _, span in spans
    }
    assert (
        len(predicted & expected) / len(predicted) > 0.9
        and len(predicted & expected) / len(expected) > 0.6
    )


def test_model_trains_on_annotated_dataframe(spark):
    records = [(f"x {i * 7919 + 10**7} y", [("phone", 2, 10)]) for i in range(200)]
    records += [(f"x {i * 7919 + 10**8} y", None) for i in range(200)] + [(None, None)]
    annotated_df = spark.createDataFrame(
        records, "text string, spans array<struct<kind: string, start: int, end: int>>"
    )
    examples = sample_examples(annotated_df, 300)
    redacted_df = redact_pii(
        documents(spark, [(1, "a 12345678 b 123456789 c")]), PiiModel.fit(examples)
    )
    assert len(examples) == 300 and rows(redacted_df, "redacted") == [
        ("a [PHONE] b 123456789 c",)
    ]


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(20, size=(3000, 4))
    labels = (features[:, 0] > 12) ^ (features[:, 1] > 4)
    trees = BoostedTrees.fit(features[:2000], labels[:2000], trees=20, depth=3)
    assert np.array_equal(trees.logits(features[2000:]) > 0, labels[2000:])


@pytest.mark.parametrize("precision, threshold", [(1.0, 0.8), (0.75, 0.6), (0.5, 0.5)])
def test_selects_lowest_threshold_meeting_target_precision(precision, threshold):
    scores = np.array([0.95, 0.9, 0.8, 0.7, 0.6, 0.2])
    labels = np.array([1, 1, 0, 1, 0, 1])
    assert find_precision_threshold(scores, labels, precision) == threshold


def test_handles_edge_case_rows(spark):
    pathological_text = "a" * 10**6 + " " + "7" * 10**6 + " " + "1.2.3." + "9" * 5000
    edge_cases = [
        (1, None),
        (2, ""),
        (None, "a@b.example"),
        (None, "a@b.example"),
        (3, f"{pathological_text} a@b.example"),
    ]
    redacted_df = redact_pii(
        with_clashing_columns(documents(spark, edge_cases)).selectExpr("*", "1 AS pii")
    )
    assert rows(redacted_df.selectExpr("doc_id", "size(pii)", "redacted")) == [
        (None, 1, "[EMAIL]"),
        (None, 1, "[EMAIL]"),
        (1, 0, None),
        (2, 0, ""),
        (3, 1, f"{pathological_text} [EMAIL]"),
    ]
    assert_clashing_columns_kept(redacted_df.collect())
