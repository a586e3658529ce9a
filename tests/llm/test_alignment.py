"""Test alignment groups, links and corpus-wide link counts against a token-by-token reference."""

from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from shelfwright.llm import queries
from shelfwright.llm.alignment import align_tokens, parse_groups
from shelfwright.llm.link_counts import LINK_METRICS, count_links, merge_runs
from tests.comparison import rows
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    plan_text,
    generate_text,
    with_clashing_columns,
)
from tests.llm.tokens import (
    byte_file,
    make_edge_case_text,
    reference_token_ids,
    library_pieces,
    library_tokenizer,
    piece_file,
)

TEXTS = [
    None,
    "",
    " ",
    "a",
    "lost ▁ mark",
    "<s> <|endoftext|>",
    "🙂" * 50,
    *[generate_text(0, 60)] * 15,
]
TEXTS += [
    *(make_edge_case_text(seed, 60) for seed in range(25)),
    *(generate_text(seed, 40) for seed in range(1, 25)),
]


def piece_bytes(number):
    piece = library_pieces().id_to_piece(number)
    return (
        bytes.fromhex(piece[3:5])
        if library_pieces().is_byte(number)
        else piece.replace("▁", " ").encode()
    )


@cache
def plain_alignment(text):
    """Compute a text's reference groups and links by mapping each byte to its token in both tokenizers."""
    a_ids = reference_token_ids(byte_file(), f" {text}")
    b_ids = library_pieces().encode(text or "")
    if not text or b"".join(map(piece_bytes, b_ids)) != f" {text}".encode():
        return [], []
    byte_to_a = [
        i
        for i, token_id in enumerate(a_ids)
        for _ in library_tokenizer(byte_file()).id_to_token(token_id)
    ]
    byte_to_b = [i for i, token_id in enumerate(b_ids) for _ in piece_bytes(token_id)]
    overlaps = sorted(set(zip(byte_to_a, byte_to_b, strict=True)))
    groups = []
    for (prev_a, prev_b), (index_a, index_b) in zip([(-1, -1), *overlaps], overlaps):
        if index_a != prev_a and index_b != prev_b:
            groups.append(([], []))
        groups[-1][0].extend([a_ids[index_a]] * (index_a != prev_a))
        groups[-1][1].extend([b_ids[index_b]] * (index_b != prev_b))
    return groups, [(a_ids[index_a], b_ids[index_b]) for index_a, index_b in overlaps]


def format_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def reference_link_counts(texts):
    links_per_doc = [plain_alignment(text)[1] for text in texts]
    counts = Counter(pair for links in links_per_doc for pair in set(links))
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return [
        (
            len(links),
            sum(counts[pair] == max_counts[pair[0]] for pair in links),
            sum(map(counts.get, links)),
        )
        for links in links_per_doc
    ]


def run_count_links(docs, **settings):
    return count_links(docs, byte_file(), piece_file(), **settings)


def test_groups_match_reference_without_shuffle(spark):
    texts = [*TEXTS, generate_text(99, 120_000)]
    aligned = align_tokens(
        documents(spark, enumerate(texts)), byte_file(), piece_file()
    )
    assert "Exchange" not in plan_text(aligned)
    for row in aligned.withColumn("parsed", parse_groups(F.col("groups"))).collect():
        groups, _ = plain_alignment(texts[row.doc_id])
        assert (row.n_groups, row.groups, row.parsed) == (
            len(groups),
            format_groups(groups),
            groups,
        )
        assert [row.a_ids, row.b_ids] == [
            [n for group in groups for n in group[side]] for side in (0, 1)
        ]


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"block_records": 50, "radix_bits": 2, "fan_in": 3},
        {"block_records": 900, "radix_bits": 0},
    ],
)
def test_link_metrics_match_reference_regardless_of_run_partitioning(
    spark, as_if_large, settings
):
    result = run_count_links(documents(spark, enumerate(TEXTS)), **settings)
    assert rows(result, "doc_id", *LINK_METRICS) == [
        (i, *row) for i, row in enumerate(reference_link_counts(TEXTS))
    ]


def test_handles_very_long_text_and_document_count_above_block_limit(spark):
    texts = ["on", "to be", "", generate_text(99, 120_000)]
    text = F.lit(texts)[
        F.when(F.col("id") == 0, 3).otherwise(F.col("id") % 3).cast("int")
    ]
    docs = spark.range(70_000, numPartitions=1).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    expected = reference_link_counts([texts[i % 3 if i else 3] for i in range(70_000)])
    assert rows(run_count_links(docs), "doc_id", *LINK_METRICS) == [
        (i, *row) for i, row in enumerate(expected)
    ]


def test_counts_duplicate_rows_and_treats_all_tied_links_as_best(spark):
    # One token from tokenizer A overlaps four from tokenizer B: the space and three single digits.
    result = run_count_links(
        documents(spark, [(None, "100"), (None, "100"), (1, "100 100")])
    )
    assert sorted(rows(result, *LINK_METRICS)) == [(4, 4, 12), (4, 4, 12), (8, 8, 24)]


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = with_clashing_columns(documents(spark, [(1, "to be"), (2, None)]))
    extra_columns = {
        "row_no": F.lit("own"),
        "kept_0": F.array(F.lit(1)),
        "radix": F.struct(F.lit(2).alias("x")),
    }
    result = (
        run_count_links(docs.withColumns(extra_columns | {"n_links": F.lit("old")}))
        .orderBy("doc_id")
        .collect()
    )
    assert_clashing_columns_kept(result)
    assert all(
        (row.row_no, row.kept_0, row.radix.x) == ("own", [1], 2) for row in result
    )
    assert [row.n_links for row in result] == [2, 0]
    assert run_count_links(documents(spark, [])).collect() == []


def test_merge_runs_sums_counts_across_multi_page_runs():
    runs = [
        {pair: pair % 7 + 1 for pair in range(step, 30_000, step)} for step in (1, 2, 3)
    ]
    merged = merge_runs(
        zstandard.compress(np.array([*run.items()]).tobytes()) for run in [*runs, {}]
    )
    result = np.frombuffer(zstandard.decompress(merged, 1 << 20), np.int64).reshape(
        -1, 2
    )
    assert list(map(tuple, result.tolist())) == sorted(
        sum(map(Counter, runs), Counter()).items()
    )


def test_alignment_report_matches_reference_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    doc_ids, texts = zip(
        *rows(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text")
    )
    expected = []
    for doc_id, text, metrics in zip(doc_ids, texts, reference_link_counts(texts)):
        groups, _ = plain_alignment(text)
        token_counts = (sum(len(group[side]) for group in groups) for side in (0, 1))
        digest = sha256(format_groups(groups).encode()).hexdigest() if groups else ""
        expected.append((doc_id, *token_counts, len(groups), *metrics, digest))
    assert rows(queries.tokenizer_alignment(spark, data_dir)) == expected
