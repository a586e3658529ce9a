"""Tests for sharding against a reference implementation that recursively splits hash buckets."""

from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfwright.llm.sharding import (
    SHARD_COLUMNS,
    assign_shards,
    plan_shards,
    read_shards,
    write_shards,
)
from tests.comparison import get_published_path, read_published_table, rows
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    plan_text,
    with_clashing_columns,
)


def make_corpus(spark, num_docs: int):
    return documents(spark, ((i, "é" * (i * 37 % 101)) for i in range(num_docs)))


def split(bucket: list[tuple], max_bytes: int, shard_id: int = 1) -> list[tuple]:
    depth = shard_id.bit_length() - 1
    size = sum(size for _, _, size in bucket)
    if size <= max_bytes or len(bucket) == 1:
        return [
            (doc_id, shard_id, depth, size, size > max_bytes) for doc_id, _, _ in bucket
        ]
    children = (
        [row for row in bucket if row[1] >> 63 - depth & 1 == bit] for bit in (0, 1)
    )
    return [
        row
        for bit, child in enumerate(children)
        for row in split(child, max_bytes, 2 * shard_id + bit)
    ]


@pytest.mark.parametrize("limit, level_bits", [(10**6, 10), (3000, 2), (150, 10)])
def test_only_oversized_buckets_are_split(spark, as_if_large, limit, level_bits):
    docs_df = make_corpus(spark, 600)
    hashed_rows = rows(
        docs_df.select("doc_id", F.xxhash64("doc_id", "text"), F.octet_length("text"))
    )
    sharded_df = assign_shards(docs_df, limit, level_bits=level_bits)
    assert rows(sharded_df, "doc_id", *SHARD_COLUMNS) == sorted(
        split(hashed_rows, limit)
    )
    assert not any(
        node in plan_text(sharded_df) for node in ("EvalPython", "InArrow", "InPandas")
    )


def test_adding_documents_only_moves_rows_to_descendant_shards(spark):
    before, after = (
        dict(rows(assign_shards(make_corpus(spark, n), 3000), "doc_id", "shard_id"))
        for n in (400, 480)
    )
    assert all(
        bin(after[doc_id]).startswith(bin(shard_id))
        for doc_id, shard_id in before.items()
    )
    assert (
        0 < sum(after[doc_id] == shard_id for doc_id, shard_id in before.items()) < 400
    )


def test_writes_one_file_per_shard_and_returns_all_rows(spark, output):
    docs_df = make_corpus(spark, 300)
    assert rows(write_shards(docs_df, output, 5000), "doc_id", "text") == rows(docs_df)
    manifest = read_published_table(output, "manifest").collect()
    assert (
        sum(row.documents for row in manifest) == 300
        and max(row.shard_bytes for row in manifest) <= 5000
    )
    partition_dirs = [
        file.parent.name
        for file in get_published_path(output, "shards").glob("*/part-*")
    ]
    assert sorted(partition_dirs) == sorted(
        f"shard_id={row.shard_id}" for row in manifest
    )


def test_written_shards_match_returned_rows_and_can_be_read_individually(spark, output):
    returned_df = write_shards(make_corpus(spark, 300), output, 5000)
    assert not any(output in file for file in returned_df.inputFiles())
    shard_ids = [
        shard_id
        for (shard_id,) in rows(read_published_table(output, "manifest"), "shard_id")
    ]
    assert rows(read_shards(spark, output, shard_ids), *returned_df.columns) == rows(
        returned_df
    )
    shard_df = read_shards(spark, output, [shard_ids[0]] * 2)
    assert len(shard_df.inputFiles()) == 1
    assert rows(shard_df, *returned_df.columns) == rows(
        returned_df.where(F.col("shard_id") == shard_ids[0])
    )


def test_manifest_counts_rows_at_every_split_level(spark):
    docs_df = make_corpus(spark, 200)
    plan = plan_shards(
        docs_df.union(docs_df.where("doc_id % 3 = 0")), 1500, level_bits=4
    )
    assert rows(plan.manifest) == rows(plan.rows.groupBy(*SHARD_COLUMNS).count())
    assert {depth > 4 for (depth,) in rows(plan.manifest, "shard_depth")} == {
        False,
        True,
    }


def test_write_task_count_scales_with_data_size(spark, output):
    write_shards(make_corpus(spark, 600), output, 1500, task_bytes=3000)
    assert (
        17
        <= len(
            {
                file.name.split("-")[1]
                for file in get_published_path(output, "shards").glob("*/part-*")
            }
        )
        <= 21
    )


def test_duplicate_documents_are_rarely_adjacent_within_a_shard(spark, output):
    write_shards(
        documents(spark, ((i // 2, "text") for i in range(1000))), output, 10**6
    )
    (file,) = get_published_path(output, "shards").glob("*/part-*")
    doc_ids = pq.read_table(file)["doc_id"].to_pylist()
    assert len(doc_ids) == 1000 and sum(a == b for a, b in pairwise(doc_ids)) < 10


def test_handles_edge_case_rows(spark, output):
    edge_cases = [
        (1, None),
        (2, ""),
        (None, None),
        (None, "x" * 9),
        (None, "y" * 9),
        (3, "z" * 10**6),
        *[(4, "twice!")] * 2,
    ]
    docs_df = with_clashing_columns(documents(spark, edge_cases)).withColumn(
        "shard_id", F.lit("old")
    )
    returned_rows = write_shards(docs_df, output, 10).collect()
    stored_rows = read_shards(
        spark, output, (row.shard_id for row in returned_rows)
    ).collect()
    assert_clashing_columns_kept(returned_rows)
    assert len(stored_rows) == 8 and all(row.shard_id > 1 for row in stored_rows)
    assert sorted(
        (row.doc_id, row.shard_bytes) for row in stored_rows if row.oversized
    ) == [
        (3, 10**6),
        (4, 12),
        (4, 12),
    ]
    assert_clashing_columns_kept(stored_rows)
