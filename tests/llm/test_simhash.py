"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfwright.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_edges,
    simhash_groups,
)
from shelfwright.sinks.scratch import Scratch
from tests.comparison import rows
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    generate_text,
    reference_connected_components,
    with_clashing_columns,
)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def plain_fingerprint(text: str | None, width: int = 4) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        words[i : i + width] for i in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


@pytest.mark.parametrize("width", [1, 4])
def test_fingerprints_match_reference(spark, width):
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "One",
        "a b",
        "A  b\tc\nd",
        "a b c d e",
        "İÉ x\xa0y \x1c 😀 \0",
        "x " * 50,
    ]
    texts.append(generate_text(1, 120_000))
    fingerprints_df = documents(spark, enumerate(texts)).select(
        "doc_id", fingerprint(F.col("text"), width)
    )
    assert rows(fingerprints_df) == [
        (i, plain_fingerprint(text, width)) for i, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "max_distance, block_rows, naming_bytes",
    [
        (4, 4096, None),
        (4, 1, None),
        (2, 16, None),
        (6, 1, None),
        (7, 50, None),
        (0, 8, None),
    ]
    + [(4, 2, naming_bytes) for naming_bytes in (1, 2, 3, 4)],
)
def test_edges_yield_same_components_as_brute_force(
    spark, max_distance, block_rows, naming_bytes
):
    rng, fingerprints = Random(max_distance), {0, -1}
    for _ in range(70):
        value = rng.getrandbits(64)
        for _ in range(4):
            # Flipping bits in different bytes is the worst case for the count filter.
            for byte in rng.sample(
                range(8), rng.choice([max_distance, max_distance + 1, 1])
            ):
                value ^= 1 << 8 * byte + rng.randrange(8)
            fingerprints.add(to_signed_int64(value))
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    with Scratch(spark, "test") as scratch:
        actual = rows(
            find_near_duplicate_edges(
                fingerprints_df, max_distance, block_rows, scratch, naming_bytes
            )
        )
    expected = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert reference_connected_components(
        fingerprints, actual
    ) == reference_connected_components(fingerprints, expected)


def test_groups_match_brute_force_with_many_exact_duplicates(spark, as_if_large):
    texts = [
        f"{generate_text(i % 12, 400)} {generate_text(i, i % 7)}" for i in range(100)
    ] + [generate_text(3, 400)] * 50
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    components = reference_connected_components(fingerprints, edges)
    docs_df = documents(spark, enumerate(texts))
    assert rows(simhash_groups(docs_df)) == [
        (i, fingerprints[i], components[i]) for i in fingerprints
    ]
    assert rows(drop_near_duplicates(docs_df)) == [
        (i, texts[i]) for i in sorted(set(components.values()))
    ]


EDGE_CASE_ROWS = [
    (5, None),
    (3, ""),
    (7, "same"),
    (7, "same"),
    (None, "SAME"),
    (7, "other"),
    (None, "alone"),
]


def test_grouping_handles_nulls_and_duplicate_rows(spark):
    groups_df = simhash_groups(with_clashing_columns(documents(spark, EDGE_CASE_ROWS)))
    expected = [(None, None), (None, 7), (3, 3), (5, 3), (7, 7), (7, 7), (7, 7)]
    assert rows(groups_df, "doc_id", "component_id") == expected


def test_deduplication_keeps_one_row_per_group(spark):
    deduped_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    )
    assert rows(deduped_df, "doc_id", "text") == [
        (None, "alone"),
        (3, ""),
        (7, "other"),
        (7, "same"),
    ]
    assert_clashing_columns_kept(deduped_df.collect())


def test_rejects_max_distance_too_large_for_byte_blocking(spark):
    with pytest.raises(ValueError, match="max_distance"):
        simhash_groups(documents(spark, []), max_distance=8)
