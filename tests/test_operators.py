"""Test the generic operators against plain joins and brute-force implementations."""

import random
from collections import defaultdict
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from shelfwright.operators.bloom import build_filter, flag_absent
from shelfwright.operators.chains import resolve_terminal_nodes
from shelfwright.operators.joins import lookup_join
from shelfwright.operators.ranking import rank_by_count, top_n_per_group
from shelfwright.operators.sequences import (
    rows_after_last_match,
    with_running_total_and_next,
    consecutive_pairs,
)
from shelfwright.operators.sizing import is_small
from shelfwright.session import configured
from shelfwright.streaming.base import cached
from tests.comparison import rows

NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}
AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("settings", [NO_BROADCAST_NO_AQE_CONF, AQE_CONF])
def test_shuffled_lookup_join_matches_plain_join(spark, how, settings):
    choice = random.Random(3).choice
    facts = [
        (i % 250, choice([None, 1, 1, 1, 2, 3, i]), choice([None, "a", "a", "b"]))
        for i in range(300)
    ]
    facts_df = spark.createDataFrame(facts, "id bigint, k1 bigint, k2 string")
    lookup_rows = [
        (1, "a", 10),
        (1, "a", 11),
        (2, "b", None),
        (None, "a", 12),
        (77, "a", 13),
    ]
    lookup_df = spark.createDataFrame(lookup_rows, "k1 bigint, k2 string, value bigint")
    keys = ["k1", "k2"]
    with configured(spark, settings):
        assert rows(
            lookup_join(facts_df, lookup_df, keys, how, spread_by="id")
        ) == rows(facts_df.join(lookup_df, keys, how))


@pytest.mark.parametrize("hot_key", [7, None])
@pytest.mark.parametrize("settings", [NO_BROADCAST_NO_AQE_CONF, AQE_CONF])
def test_lookup_join_distributes_skewed_key_across_partitions(spark, hot_key, settings):
    total_rows = 900_000
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    facts_df = spark.range(0, total_rows, numPartitions=8).withColumn("key", key)
    lookup_df = (
        spark.range(1000)
        .groupBy(F.col("id").alias("key"))
        .agg(F.max("id").alias("value"))
    )
    with configured(spark, settings | {"spark.sql.shuffle.partitions": "32"}):
        joined_df = lookup_join(facts_df, lookup_df, "key", spread_by="id")
        partition_counts = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.count("value"))
            .collect()
        )
    assert sum(row[1] for row in partition_counts) == total_rows
    assert max(row[1] for row in partition_counts) < total_rows / 10


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_with_small_left_side_matches_plain_join(spark, how):
    small_df = spark.range(-2, 3).withColumn("key", F.nullifzero("id"))
    large_df = spark.range(2_000_000).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    assert is_small(small_df) and not is_small(large_df)
    assert rows(lookup_join(small_df, large_df, "key", how, spread_by="id")) == rows(
        small_df.join(large_df, "key", how)
    )


def test_small_cached_batch_prefilters_large_table_with_semi_join(spark, capsys):
    batch_df = spark.createDataFrame([(1, 5)], "id bigint, key bigint")
    with cached(batch_df):
        lookup_join(
            batch_df.select("*"),
            spark.range(2_000_000).toDF("key"),
            "key",
            spread_by="id",
        ).explain()
    assert "LeftSemi, BuildRight" in capsys.readouterr().out


def test_uniformly_distributed_keys_are_not_salted(spark, capsys):
    facts_df = spark.range(200_000).withColumn("key", F.col("id") % 1000)
    with configured(spark, AQE_CONF):
        lookup_join(
            facts_df, spark.range(1000).toDF("key"), "key", spread_by="id"
        ).explain()
    assert "salt" not in capsys.readouterr().out


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_NO_AQE_CONF, AQE_CONF])
def test_building_lookup_join_triggers_no_jobs(spark, settings):
    failing_df = spark.range(10).withColumn(
        "key", F.raise_error(F.lit("was read")).cast("bigint")
    )
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "building")
    with configured(spark, settings):
        lookup_join(failing_df, failing_df.select("key"), "key", spread_by="id")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert get_job_ids("building") == []


def test_is_small_uses_input_sizes(spark):
    assert is_small(
        spark.range(1000).join(spark.range(1000), "id").join(spark.range(1000), "id")
    )
    assert not is_small(spark.range(10**9).where("id < 5"))


@pytest.mark.parametrize(("letters", "broadcast"), [(10, True), (20_000, False)])
def test_small_file_with_large_decoded_size_is_not_broadcast(
    spark, output, capsys, letters, broadcast
):
    spark.range(10_000, numPartitions=1).withColumn(
        "text", F.lit("x" * letters)
    ).write.parquet(output)
    lookup_df = spark.read.parquet(output)
    lookup_join(spark.range(10**8), lookup_df, "id", spread_by="id").explain()
    assert is_small(lookup_df) and ("Broadcast" in capsys.readouterr().out) == broadcast


def test_running_totals_and_next_values_span_range_partitions_of_hot_key(spark):
    data = [
        (0 if i % 3 == 0 else i % 200 - 100, i, i * 7 % 5 - 2, i % 4 or None)
        for i in range(3000)
    ]
    df = spark.createDataFrame(
        data, "key bigint, at bigint, change bigint, mark bigint"
    )
    with configured(spark, AQE_CONF | {"spark.sql.shuffle.partitions": "20"}):
        actual = rows(
            with_running_total_and_next(
                df, "key", ["at"], amount=F.col("change"), value=F.col("mark")
            )
        )
    expected = []
    for key in range(-100, 100):
        key_rows = [row for row in data if row[0] == key]
        totals, next_values = accumulate(row[2] for row in key_rows), [
            *(row[3] for row in key_rows[1:]),
            None,
        ]
        expected += [
            (*row, total, next_value)
            for row, total, next_value in zip(key_rows, totals, next_values)
        ]
    assert actual == expected


def test_top_n_per_group(spark):
    scores = [(row_id % 3 or None, row_id, row_id * 37 % 11) for row_id in range(2000)]
    df = spark.createDataFrame(scores, "team bigint, id bigint, score bigint")
    top_df = top_n_per_group(df, "team", [F.desc("score"), "id"], 4, spread_by="id")
    expected = []
    for team in (None, 1, 2):
        ranked = sorted(
            (-score, row_id) for row_team, row_id, score in scores if row_team == team
        )
        expected += [
            (team, position, row_id)
            for position, (_, row_id) in enumerate(ranked[:4], 1)
        ]
    assert rows(top_df, "team", "position", "id") == expected


def test_tied_counts_share_a_rank(spark):
    df = spark.createDataFrame([(5,), (9,), (5,), (1,), (9,)], "tally bigint")
    assert rows(rank_by_count(df, "tally", "rank")) == [
        (1, 5),
        (5, 3),
        (5, 3),
        (9, 1),
        (9, 1),
    ]


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_consecutive_pairs_are_independent_of_block_size(spark, block_size):
    rng = random.Random(5)
    data = [(rng.randrange(3), rng.randrange(-40, 90)) for _ in range(150)] + [(9, 1)]
    by_key = defaultdict(set)
    for key, value in data:
        by_key[key].add(value)
    df = spark.createDataFrame(data, "key bigint, value bigint")
    pairs_df = consecutive_pairs(
        df, ["key"], F.col("value"), F.floor(F.col("value") / block_size)
    )
    assert rows(pairs_df) == sorted(
        (key, *pair) for key in by_key for pair in pairwise(sorted(by_key[key]))
    )


def test_rows_after_last_match(spark):
    histories = {"ends well": "-+", "relapses": "-+-+--", "never": "--"}
    events = [
        (key, i, sign == "+")
        for key, signs in histories.items()
        for i, sign in enumerate(signs)
    ]
    df = spark.createDataFrame(events, "key string, at bigint, good boolean")
    trailing_df = rows_after_last_match(
        df, ["key"], ["at"], F.col("good"), F.count("*").alias("total")
    )
    expected = [
        ("never", 0, 2),
        ("never", 1, 2),
        ("relapses", 4, 6),
        ("relapses", 5, 6),
    ]
    assert rows(trailing_df, "key", "at", "total") == expected


def find_root_and_depth(edges: dict[int, int], node: int) -> tuple:
    visited = set()
    while node in edges:
        if node in visited:
            return None, None
        visited.add(node)
        node = edges[node]
    return node, len(visited)


def test_terminal_nodes_match_traversal_for_chains_merges_and_cycles(spark):
    rng = random.Random(8)
    edges = {node: node + 1 for node in range(300)}
    edges |= {node: rng.randrange(1000, 1210) for node in range(1000, 1200)}
    edges |= {2000 + step: 2000 + (step + 1) % 8 for step in range(8)} | {
        3000: 3000,
        3001: 2003,
    }
    resolved_df = resolve_terminal_nodes(
        spark.createDataFrame(list(edges.items()), "node bigint, target bigint")
    )
    assert rows(resolved_df) == [
        (node, *find_root_and_depth(edges, node)) for node in sorted(edges)
    ]


def test_bloom_filter_is_compact_and_has_no_false_negatives(spark):
    num_keys = 50_000
    bloom_df = build_filter(spark.range(0, 2 * num_keys, 2), "id")
    flagged_df = flag_absent(spark.range(2 * num_keys), "id", bloom_df, "absent")
    absent_counts = dict(
        rows(flagged_df.groupBy(F.col("id") % 2).agg(F.count_if("absent")))
    )
    assert absent_counts[0] == 0
    assert absent_counts[1] > 0.998 * num_keys
    num_blocks, size_bytes = bloom_df.agg(F.count("*"), F.sum(F.length("bits"))).first()
    assert num_blocks > 1
    assert size_bytes < 2.5 * num_keys


def test_empty_bloom_filter_flags_all_keys_absent(spark):
    flagged_df = flag_absent(
        spark.range(2), "id", build_filter(spark.range(0), "id"), "absent"
    )
    assert rows(flagged_df) == [(0, True), (1, True)]
