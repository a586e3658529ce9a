"""Test that cell partitioning co-locates nearby vectors and keeps distant ones in separate tiles."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwright.llm.cells import (
    replicate_to_nearby_tiles,
    fit_centroids,
    find_nearby_cells,
)
from shelfwright.llm.embedding_dedup import quantize
from shelfwright.llm.tiles import TILE_COLUMNS
from shelfwright.llm.workers import prepare_workers
from shelfwright.sinks.scratch import Scratch


def tile_sizes(spark, vectors: np.ndarray, block_rows: int) -> list[int]:
    prepare_workers()
    quantized = pa.Table.from_struct_array(quantize(pa.array(vectors.tolist())))
    nodes_df = spark.createDataFrame(
        quantized.append_column("node", pa.array(range(len(vectors))))
    )
    with Scratch(spark, "cells") as scratch:
        tiles_df = replicate_to_nearby_tiles(
            nodes_df.withColumn("group", F.lit(b"all")), 0.2, block_rows, scratch
        )
        return [
            row["count"] for row in tiles_df.groupBy(*TILE_COLUMNS).count().collect()
        ]


@settings(deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 5), st.integers(1, 80), st.floats(0, 1))
def test_nearby_cells_cover_all_points_within_radius(
    seed, dimensions, n_centroids, radius
):
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(60, dimensions))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    left, right = np.nonzero(np.linalg.norm(points[:, None] - points, axis=2) <= radius)
    for centroids in (
        fit_centroids(points, n_centroids),
        rng.normal(size=(n_centroids, dimensions)).round(),
    ):
        cells, is_nearby = find_nearby_cells(points, np.full(60, radius), centroids)
        assert is_nearby[left, cells[right]].all()


def test_clustered_vectors_have_low_replication_across_tiles(spark):
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(60, 64)), 100, axis=0) + 0.5 * rng.normal(
        size=(6000, 64)
    )
    # Hash-partitioned blocks would require 60 copies of each vector.
    assert sum(tile_sizes(spark, vectors, 100)) < 1.5 * len(vectors)


def test_dense_cluster_is_split_into_blocks_when_centroids_cannot_separate_it(spark):
    vectors = np.arange(1.0, 8.0) + 1e-9 * np.random.default_rng(2).normal(
        size=(1000, 7)
    )
    sizes = tile_sizes(spark, vectors, 100)
    assert len(sizes) == 55 and max(sizes) < 300
