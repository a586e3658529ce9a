"""Tests for source mixing against hand-computed targets and a reference budget allocation."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from shelfwright.llm.mixing import assign_mix, mix_sources, plan_mix
from tests.comparison import rows
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    plan_text,
    with_clashing_columns,
)

SCHEMA = "doc_id bigint, text string, source string"
SOURCES = ["Z", "a", "b", "ﬁ", "😀", None]
SHARES = (0.0, 0.2, 0.7, 1.5, 3.0)


def reference_mixing_targets(
    sizes: dict, weights: dict, budget: float, max_passes: float
) -> dict:
    targets, uncapped = {}, set(sizes)
    while uncapped:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source
            for source in uncapped
            if scale * weights[source] > max_passes * sizes[source]
        }
        if not capped:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= {source: max_passes * sizes[source] for source in capped}
        uncapped -= capped
    return targets


@pytest.fixture(scope="module")
def corpus(spark):
    rng = Random(2)
    records = [
        (i, "w " * rng.randint(1, 30), rng.choices(SOURCES, [1, 12, 6, 3, 6, 4])[0])
        for i in range(3000)
    ]
    return spark.createDataFrame(records, SCHEMA).cache()


def test_mixes_meet_their_targets_and_are_nested(corpus):
    plan, previous_copies = (
        plan_mix(corpus, (5, 2, 1), SHARES, max_passes=2, bucket_bits=4),
        Counter(),
    )
    for share in SHARES:
        assigned_rows, sizes, sampled_words = (
            assign_mix(corpus, plan, share).collect(),
            Counter(),
            Counter(),
        )
        for row in assigned_rows:
            sizes[row.source] += len(row.text.split())
            sampled_words[row.source] += row.taken
        targets = reference_mixing_targets(
            sizes, dict(zip(SOURCES, (5, 2, 1) * 2)), share * sizes.total(), 2
        )
        assert {row.source: row.source_size for row in assigned_rows} == sizes
        assert {row.source: row.target for row in assigned_rows} == pytest.approx(
            targets
        )
        assert all(
            abs(sampled_words[source] - targets[source]) <= 15 for source in SOURCES
        )
        assert all(
            previous_copies[row.doc_id] <= row.copies <= 2 for row in assigned_rows
        )
        previous_copies = Counter({row.doc_id: row.copies for row in assigned_rows})


def test_sampling_matches_selection_in_hash_order(corpus):
    assigned_df = assign_mix(
        corpus, plan_mix(corpus, (5, 2, 1), [1.5], max_passes=2, bucket_bits=4), 1.5
    )
    cumulative_words = Counter()
    for row in assigned_df.orderBy(
        F.expr("shiftrightunsigned(xxhash64('mix', doc_id, text), 4)")
    ).collect():
        passes, remainder = divmod(row.target, row.source_size)
        assert row.copies == passes + (
            cumulative_words[row.source] + row.size / 2 <= remainder
        )
        cumulative_words[row.source] += row.size


def test_plan_is_independent_of_bucketing_and_partitioning(corpus, as_if_large):
    coarse_plan = plan_mix(corpus.repartition(5), (5, 2, 1), [0.4], bucket_bits=5)
    assert rows(coarse_plan) == rows(plan_mix(corpus, (5, 2, 1), [0.4], bucket_bits=30))


def test_query_plan_has_no_sort_hash_shuffle_or_python_udf(corpus):
    plan = plan_text(mix_sources(corpus, (1,), 0.5))
    assert not any(
        node in plan
        for node in ("Sort", "Exchange hash", "EvalPython", "InArrow", "InPandas")
    )


def test_named_weights_exclude_unlisted_sources(spark):
    docs_df = spark.createDataFrame(
        [(i, "w", ["a", "b", "c", None][i % 4]) for i in range(400)], SCHEMA
    )
    mixed_df = mix_sources(docs_df, {"a": 8, "b": 1, None: 1}, 0.625, max_passes=1.5)
    assert rows(mixed_df.groupBy("source").count()) == [
        (None, 50),
        ("a", 150),
        ("b", 50),
    ]


def test_handles_edge_case_rows(spark):
    edge_cases = [
        (1, None, "empty"),
        (2, " \n", "empty"),
        (3, "a\xa0b c", None),
        (3, "a\xa0b c", None),
    ]
    docs_df = with_clashing_columns(
        spark.createDataFrame([*edge_cases, (None, "w " * 200_000, "long")], SCHEMA)
    )
    docs_df = docs_df.withColumn("size", docs_df.doc_id)
    assigned_df = assign_mix(docs_df, plan_mix(docs_df, (1,), [2], max_passes=2), 2)
    assert rows(assigned_df, "doc_id", "size", "source_size", "target", "taken") == [
        (None, 200_000, 200_000, 400_000.0, 400_000),
        (1, 0, 0, 0.0, 0),
        (2, 0, 0, 0.0, 0),
        (3, 2, 4, 8.0, 4),
        (3, 2, 4, 8.0, 4),
    ]
    mixed_df = mix_sources(docs_df, (1,), 2, max_passes=2)
    assert mixed_df.columns == docs_df.columns
    assert rows(mixed_df, "doc_id", "size") == [(None, None)] * 2 + [(3, 3)] * 4
    assert_clashing_columns_kept(mixed_df.collect() + assigned_df.collect())


@pytest.mark.parametrize("weights", [(), (-1,), {"a": float("nan")}])
def test_rejects_invalid_weights(corpus, weights):
    with pytest.raises(ValueError):
        plan_mix(corpus, weights)
