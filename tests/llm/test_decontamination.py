"""Test benchmark overlap detection against a brute-force comparison of all alignments."""

from itertools import combinations
from random import Random

import pytest

from shelfwright.llm import decontamination
from shelfwright.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    flag_contaminated,
)
from tests.comparison import rows
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    generate_text,
    get_shuffle_schemas,
    with_clashing_columns,
)

BENCHMARK_ITEM = [f"word{i}" for i in range(13)]


def benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id bigint, text string")


def overlaps(text: list[str], item: list[str]) -> bool:
    for offset in range(-len(item), len(text)):
        matches = [
            0 <= offset + i < len(text) and text[offset + i] == word
            for i, word in enumerate(item)
        ]
        if any(
            sum(matches[i : i + 13]) >= min(11, len(item)) for i in range(len(item))
        ):
            return True
    return False


def test_flags_overlaps_with_at_most_two_substitutions(spark):
    substitutions = [
        positions
        for count in (0, 1, 2, 3)
        for positions in combinations(range(13), count)
    ]
    texts = [
        " ".join(
            "other" if i in positions else word for i, word in enumerate(BENCHMARK_ITEM)
        )
        for positions in substitutions
    ]
    result = flag_contaminated(
        documents(spark, enumerate(texts)),
        benchmark(spark, [(0, " ".join(BENCHMARK_ITEM))]),
    )
    assert rows(result, "doc_id", "contaminated") == [
        (i, len(positions) <= 2) for i, positions in enumerate(substitutions)
    ]


@pytest.mark.parametrize("screen_bits", [22, 1])
def test_flags_match_brute_force_even_with_saturated_prefilter(
    spark, as_if_large, monkeypatch, screen_bits
):
    monkeypatch.setattr(decontamination, "MAX_SCREEN_BITS", screen_bits)
    rng = Random(4)
    items = [rng.choices("abc", k=length) for length in (5, 6, 7, 9, 12, 13, 20, 40)]
    texts = [rng.choices("abc", k=rng.randrange(300)) for _ in range(150)]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    counts = [sum(overlaps(text, item) for item in items) for text in texts]
    assert 20 < counts.count(0) < 130
    assert rows(flag_contaminated(docs, benchmark_df), "doc_id", "n_items") == list(
        enumerate(counts)
    )
    assert rows(drop_contaminated(docs, benchmark_df), "doc_id") == [
        (i,) for i, count in enumerate(counts) if not count
    ]


@pytest.mark.parametrize("rare_passages", [0, 2, 16])
def test_flags_match_brute_force_when_items_share_phrases(
    spark, monkeypatch, rare_passages
):
    monkeypatch.setattr(decontamination, "RARE_PASSAGES", rare_passages)
    rng = Random(7)
    phrases = [
        BENCHMARK_ITEM[:8],
        BENCHMARK_ITEM[:8],
        BENCHMARK_ITEM[:8],
        [f"long{i}" for i in range(11)],
    ]

    def generate_passage() -> list[str]:
        prefix, suffix = (
            rng.choices("abcdefghijkl", k=rng.randrange(6)) for _ in range(2)
        )
        return [*prefix, *rng.choice(phrases), *suffix]

    items = [item for item in (generate_passage() for _ in range(90)) if len(item) > 10]
    texts = [generate_passage() for _ in range(200)]
    first_item_ids = [
        next((i for i, item in enumerate(items) if overlaps(text, item)), None)
        for text in texts
    ]
    assert 20 < first_item_ids.count(None) < 180 and len(set(first_item_ids)) > 8
    result = flag_contaminated(
        documents(spark, enumerate(map(" ".join, texts))),
        benchmark(spark, enumerate(map(" ".join, items))),
    )
    counts = [sum(overlaps(text, item) for item in items) for text in texts]
    expected = [
        (i, item_id is not None, item_id, counts[i])
        for i, item_id in enumerate(first_item_ids)
    ]
    assert (
        rows(result, "doc_id", "contaminated", "first_item_id", "n_items") == expected
    )


def test_counts_all_items_sharing_a_phrase(spark):
    sizes = (16, 17, 1000)
    items = [
        (size * 1000 + i, f"{generate_text(size, 13)} own{i}")
        for size in sizes
        for i in range(size)
    ]
    texts = [
        *((size, generate_text(size, 13)) for size in sizes),
        (0, f"{generate_text(17, 13)} own3 {generate_text(1000, 13)}"),
    ]
    result = flag_contaminated(documents(spark, texts), benchmark(spark, items))
    assert rows(result, "doc_id", "n_items") == [
        (0, 1017),
        *((size, size) for size in sizes),
    ]


def test_detects_short_items_and_items_without_whitespace(spark):
    cjk_text = "下列哪一项最能说明光合作用在植物生长过程中的主要作用"
    items = [
        (1, "What is the capital of Peru?"),
        (2, f"{cjk_text}？"),
        (3, "Xylophonics"),
    ]
    texts = [
        "so: what is the capital of peru",
        "what is the capital of Chile",
        f"题目{cjk_text[3:20]}等等",
    ]
    texts += [cjk_text[:9], "on xylophonics.", "xylophonic"]
    result = flag_contaminated(
        documents(spark, enumerate(texts)), benchmark(spark, items)
    )
    assert rows(result, "doc_id", "first_item_id") == list(
        enumerate([1, None, 2, None, 3, None])
    )


def test_common_phrase_does_not_cause_join_explosion(spark, as_if_large, monkeypatch):
    hit_counts, find_hits = [], decontamination._hits

    def find_and_count_hits(*args):
        hits = find_hits(*args)
        hit_counts.append(hits.count())
        return hits

    monkeypatch.setattr(decontamination, "_hits", find_and_count_hits)
    phrase = " ".join(BENCHMARK_ITEM[:8])
    items = [(i, f"{phrase} a{i} b{i} c{i} d{i} e{i}") for i in range(1000)]
    texts = [(i, f"{phrase} {generate_text(i, 5)}") for i in range(1000)] + [
        (-1, f"{phrase} x b7 y d7 e7")
    ]
    result = flag_contaminated(documents(spark, texts), benchmark(spark, items))
    assert rows(result.where("contaminated"), "doc_id", "n_items", "first_item_id") == [
        (-1, 1, 7)
    ]
    assert hit_counts[0] < 5 * len(texts)


def test_handles_edge_case_rows(spark):
    item_text = " ".join(BENCHMARK_ITEM)
    formatted_text = "“" + ",\n".join(BENCHMARK_ITEM).upper() + "”"
    long_text = f"{generate_text(1, 150_000)} {item_text}"
    edge_cases = [
        (1, None),
        (2, ""),
        (3, formatted_text),
        (3, formatted_text),
        (3, "clean"),
        (None, item_text),
        (4, long_text),
    ]
    edge_cases += [(5, " ".join(BENCHMARK_ITEM[:7])), (6, " ".join(BENCHMARK_ITEM[7:]))]
    docs = with_clashing_columns(documents(spark, edge_cases))
    benchmark_df = with_clashing_columns(
        benchmark(
            spark,
            [(9, item_text), (8, item_text), (8, item_text), (None, None), (7, "")],
        )
    )
    result = flag_contaminated(docs, benchmark_df)
    assert rows(
        result.where("contaminated"),
        "doc_id",
        "n_items",
        "first_item_id",
        "first_word",
        "last_word",
    ) == [
        (None, 2, 8, 0, 12),
        (3, 2, 8, 0, 12),
        (3, 2, 8, 0, 12),
        (4, 2, 8, 150_000, 150_012),
    ]
    clean_rows = drop_contaminated(docs, benchmark_df).collect()
    assert sorted(row.doc_id for row in clean_rows) == [1, 2, 3, 5, 6]
    assert_clashing_columns_kept(clean_rows + result.collect())


def test_text_column_is_not_shuffled_unless_selected(spark, as_if_large):
    flagged = flag_contaminated(
        documents(spark, [(1, " ".join(BENCHMARK_ITEM))]),
        benchmark(spark, [(1, " ".join(BENCHMARK_ITEM))]),
    )
    assert "string" not in get_shuffle_schemas(flagged.select("doc_id", "contaminated"))
    assert "string" in get_shuffle_schemas(flagged)


def test_empty_benchmark_flags_no_documents(spark):
    assert rows(
        drop_contaminated(
            documents(spark, [(1, generate_text(1, 30))]), benchmark(spark, [])
        ),
        "doc_id",
    ) == [(1,)]


@pytest.mark.parametrize("masks", [("1111111",), ("0111",), ("1x1",), ("1" * 14,), ()])
def test_rejects_masks_that_could_miss_an_overlap(masks):
    with pytest.raises(ValueError):
        SpacedSeeds(masks)
