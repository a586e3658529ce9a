"""Tests for suffix sorting and substring deduplication against brute-force implementations."""

from collections import Counter, defaultdict
from hashlib import sha256
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwright.llm import queries
from shelfwright.llm.substring_dedup import remove_duplicate_substrings
from shelfwright.llm.suffix_array import SuffixSorter, difference_cover
from tests.comparison import rows
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    generate_text,
    with_clashing_columns,
)


def reference_substring_dedup(texts: list[str | None], min_bytes: int) -> list[tuple]:
    encoded = [(text or "").encode() for text in texts]
    substring_counts = Counter(
        data[i : i + min_bytes]
        for data in encoded
        for i in range(len(data) - min_bytes + 1)
    )
    results = []
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - min_bytes + 1):
            if substring_counts[data[i : i + min_bytes]] > 1:
                duplicate_mask[i : i + min_bytes] = b"\1" * min_bytes
        runs = (
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        )
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append((tuple((run[0], run[-1] + 1) for run in runs), kept_bytes))
    return results


def assert_dedup_matches_reference(docs_df, **options) -> list:
    deduped_rows = remove_duplicate_substrings(docs_df, **options).collect()
    assert len(deduped_rows) == docs_df.count()
    actual = [
        (tuple(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in deduped_rows
    ]
    assert actual == reference_substring_dedup(
        [row.text for row in deduped_rows], options.get("min_bytes", 400)
    )
    return deduped_rows


@pytest.mark.parametrize("period", [*range(1, 70), 200])
def test_difference_cover_generates_all_residues(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"a" * 30, b"\0" * 17]),
        max_size=40,
    ).map(b"".join),
    st.integers(1, 70),
    st.integers(1, 16),
    st.integers(1, 200),
)
def test_concatenated_buckets_form_suffix_array(text, depth, period, bucket_size):
    text += b"a" * depth
    starts = np.arange(len(text) - depth + 1)
    sorter = SuffixSorter(np.frombuffer(text, np.uint8), depth, period, bucket_size)
    suffixes, differs_from_previous = map(np.concatenate, zip(*sorter.buckets(starts)))
    prefixes = [text[i : i + depth] for i in suffixes]
    assert sorted(suffixes) == list(starts) and prefixes == sorted(prefixes)
    assert list(differs_from_previous) == [
        a != b for a, b in zip([None, *prefixes], prefixes)
    ]


def test_handles_duplicates_edits_and_passages_at_length_threshold(spark, as_if_large):
    shared_text = generate_text(0, 200).encode("ascii", "ignore").decode()
    texts = [
        f"{generate_text(i, 80)}{i}{shared_text[:399]}{i}{generate_text(-i, 5)}"
        for i in range(1, 8)
    ]
    texts += [f"{i}{shared_text[500:900]}{i}{generate_text(i, 30)}" for i in (8, 9)]
    texts += [generate_text(20, 900)] * 9 + [
        generate_text(20, 900).replace(" ka ", " edit "),
        generate_text(21, 900),
    ]
    texts += [
        "a" * 400,
        "b" * 401,
        "é" * 3000,
        "spam " * 500,
        generate_text(22, 90) * 2,
        generate_text(23, 40_000),
    ]
    texts.append(f"start {texts[-1][32_500:33_100]} middle {texts[-1][-450:]}")
    assert_dedup_matches_reference(documents(spark, enumerate(texts)))


@pytest.mark.parametrize(
    "min_bytes, period, block_bytes", [(12, 4, 300), (40, 8, 200), (1, 64, 50)]
)
def test_splitting_skewed_buckets_preserves_results(
    spark, min_bytes, period, block_bytes
):
    rng = Random(min_bytes)
    shared_text = "a line that stands in every text"
    noise = ["".join(rng.choices("abé", k=rng.randrange(60))) for _ in range(50)]
    texts = (
        [rng.choice(noise) + shared_text + rng.choice(noise) for _ in range(60)]
        + noise
        + ["#"]
    )
    docs_df = documents(spark, enumerate(texts))
    assert_dedup_matches_reference(
        docs_df, min_bytes=min_bytes, period=period, block_bytes=block_bytes
    )


@pytest.mark.parametrize("length, block_bytes", [(51, 1 << 21), (4, 200)])
def test_shared_passages_only_include_cross_document_ngrams(spark, length, block_bytes):
    rng = Random(length)
    words = generate_text(0, 400).split()
    records = [
        (i, f"{generate_text(i, 70)} x{i} {' '.join(words[: length + 2 - i])} y{i}")
        for i in range(1, 5)
    ]
    records += [
        (5, "\n ".join(words[100:200])),
        (6, " ".join(words[120:300])),
        (7, f"{generate_text(7, 90)} " * 3),
    ]
    records += [(8, generate_text(8, 90))] * 2 + [
        (9, None),
        (None, ""),
        (None, "la " * 200),
        (10, "la " * length),
    ]
    records += [(i, " ".join(rng.choices("abcdef", k=20))) for i in range(20, 50)]
    docs_by_ngram = defaultdict(set)
    for row in records:
        tokens = (row[1] or "").split()
        for i in range(len(tokens) - length + 1):
            docs_by_ngram[tuple(tokens[i : i + length])].add(row)
    deduped_rows = assert_dedup_matches_reference(
        documents(spark, records), shared_words=length, block_bytes=block_bytes
    )
    for row in deduped_rows:
        tokens = (row.text or "").split()
        starts = [
            i
            for i in range(len(tokens))
            if len(docs_by_ngram[tuple(tokens[i : i + length])]) > 1
        ]
        covered_positions = [i for span in row.shared_passages for i in range(*span)]
        assert covered_positions == sorted(
            {i + offset for i in starts for offset in range(length)}
        )
    assert any(row.shared_passages and not row.removed_spans for row in deduped_rows)


def test_handles_edge_case_rows(spark):
    boundary_cases = [(1, "first half|"), (2, "second half"), (3, "half|second")]
    edge_cases = [
        (4, None),
        (5, ""),
        (6, "repeated row"),
        (6, "repeated row"),
        (6, "same ID only"),
        (None, "ÄÄÄÄ-no-id-Ä"),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*boundary_cases, *edge_cases, (None, "ÖÄÄ-no-id-Ö")])
    )
    assert_clashing_columns_kept(
        assert_dedup_matches_reference(
            docs_df.withColumn("kept_bytes", docs_df.text), min_bytes=8
        )
    )


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    ids, texts = zip(
        *rows(spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text")
    )
    sizes = [len((text or "").encode()) for text in texts]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, (spans, kept_bytes) in zip(
            ids, sizes, reference_substring_dedup(texts, 400)
        )
    ]
    assert [
        row[:5] for row in rows(queries.repeated_passages(spark, sample_dir))
    ] == expected
