"""Voronoi partitioning that replicates a vector only to the tiles where it could have a neighbor.

A large group is partitioned into cells by nearest centroid. Two vectors in different cells lie on
opposite sides of the hyperplane that bisects their centroids, so they can be within a given distance
of each other only if both are within that distance of the hyperplane. All other vectors are pruned
from the tiles that pair the two cells. This holds for any centroids: the sample they are fitted on
affects how much work is saved, but never which pairs are found.

Only int8 codes are read. The distance is widened by the quantization error to cover the original vectors.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.arrays import flatten_to_bytes
from shelfwright.llm.tiles import TILE_COLUMNS
from shelfwright.operators.joins import lookup_join
from shelfwright.sinks.scratch import Scratch

# Maximum centroids per group. Groups that need more blocks get larger cells, each split into several blocks.
MAX_CELLS = 2048
SAMPLES_PER_CELL = 16
KMEANS_ITERATIONS = 3
# Vectors per cell-assignment split. Each split gets one copy of its group's centroids.
ROWS_PER_SPLIT = 16_384
# Vectors compared against all centroids in one batch.
BATCH_ROWS = 512
# Tolerance well above any floating-point error in a vector's distance to a hyperplane.
ROUNDING_MARGIN = 1e-6

_QUANTIZED_COLUMNS = ("group", "node", "codes", "scale", "error")
_CELL_ASSIGNMENT_SCHEMA = "group binary, node bigint, codes binary, scale double, error double, cell int, near array<int>"


def replicate_to_nearby_tiles(
    quantized: DataFrame, distance: float, block_rows: int, scratch: Scratch
) -> DataFrame:
    """Replicate unit vectors so that any two in a `group` within `distance` are paired in exactly one tile.

    Takes a unique `node` with its `codes`, `scale` and `error`, and adds `block` and `TILE_COLUMNS`,
    like `tiles.replicate_to_tiles`. A group of at most `block_rows` rows forms a single tile.
    """
    quantized = quantized.select(*_QUANTIZED_COLUMNS)
    group_stats = quantized.groupBy("group").agg(
        F.count("*").alias("size"), F.max("error").alias("worst_error")
    )
    large_groups = scratch.save(
        group_stats.where(F.col("size") > block_rows), "large-groups"
    )
    single_tile = quantized.withColumns(
        dict.fromkeys(("block", *TILE_COLUMNS), F.lit(0))
    )
    if large_groups.isEmpty():
        return single_tile
    members = lookup_join(quantized, large_groups, "group", "inner", spread_by="node")
    centroids = scratch.save(
        _fit_group_centroids(members, block_rows).join(large_groups, "group"), "centres"
    )
    assignments = scratch.save(_assign_cells(members, centroids, distance), "placed")
    small_group_tiles = lookup_join(
        single_tile, large_groups, "group", "left_anti", spread_by="node"
    )
    return small_group_tiles.unionByName(
        _assign_tiles(assignments, block_rows, scratch)
    )


def to_code_matrix(quantized: pa.Table) -> np.ndarray:
    """Return the int8 `codes` of equal-dimension vectors as a matrix with one row per vector."""
    return (
        flatten_to_bytes(quantized["codes"].combine_chunks())[0]
        .view(np.int8)
        .reshape(len(quantized), -1)
    )


def fit_centroids(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit up to `n_centroids` centroids using spherical k-means with farthest-point initialization."""
    seed_indices = [0]
    max_similarity = points @ points[0]
    while len(seed_indices) < min(n_centroids, len(points)):
        seed_indices.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, points @ points[seed_indices[-1]])
    centroids = points[seed_indices]
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for start in range(0, len(points), BATCH_ROWS):
            batch = points[start : start + BATCH_ROWS]
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def find_nearby_cells(
    points: np.ndarray, radius: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's cell and a mask of the cells that may be within its `radius`, including its own."""
    scores = points @ centroids.T
    cells = scores.argmax(axis=1)
    squared_norms = np.einsum("ij,ij->i", centroids, centroids)
    centroid_distances = np.sqrt(
        np.abs(
            squared_norms[cells, None]
            + squared_norms
            - 2 * centroids[cells] @ centroids.T
        )
    )
    score_gaps = scores.max(axis=1, keepdims=True) - scores
    return cells, score_gaps <= radius[:, None] * centroid_distances + ROUNDING_MARGIN


def _dequantize(quantized: pa.Table) -> np.ndarray:
    return to_code_matrix(quantized) * quantized["scale"].to_numpy()[:, None]


def _fit_group_centroids(members: DataFrame, block_rows: int) -> DataFrame:
    """Fit each group's centroids, serialized as `centres`, on a bounded sample of one vector per hash bucket."""

    def fit_group(sample: pa.Table) -> pa.Table:
        centroids = fit_centroids(
            _dequantize(sample.sort_by("slot")), sample["cells"][0].as_py()
        )
        return pa.table(
            {
                "group": sample["group"][:1],
                "centres": [centroids.astype(np.float32).tobytes()],
            }
        )

    n_cells = F.least(F.ceil(F.col("size") / block_rows), F.lit(MAX_CELLS))
    bucket = F.pmod(F.xxhash64("node"), n_cells * SAMPLES_PER_CELL)
    sample = members.groupBy("group", n_cells.alias("cells"), bucket.alias("slot")).agg(
        F.min_by(F.struct("codes", "scale"), F.hash("node")).alias("drawn")
    )
    sampled_vectors = sample.select("group", "cells", "slot", "drawn.*")
    return sampled_vectors.groupBy("group").applyInArrow(
        fit_group, "group binary, centres binary"
    )


def _assign_cells(
    members: DataFrame, centroids: DataFrame, distance: float
) -> DataFrame:
    """Add each vector's `cell` and a `near` array of the cells that could contain a neighbor."""

    def assign_split(split: pa.Table, group_centroids: pa.Table) -> pa.Table:
        (group,) = group_centroids.to_pylist()
        flat_centroids = np.frombuffer(group["centres"], np.float32).astype(np.float64)
        cells, nearby_cells = [], []
        for start in range(0, len(split), BATCH_ROWS):
            batch = split.slice(start, BATCH_ROWS)
            points = _dequantize(batch)
            radius = distance + group["worst_error"] + batch["error"].to_numpy()
            batch_cells, mask = find_nearby_cells(
                points, radius, flat_centroids.reshape(-1, points.shape[1])
            )
            offsets = np.append(0, np.cumsum(mask.sum(axis=1)))
            cells.append(batch_cells.astype(np.int32))
            nearby_cells.append(
                pa.ListArray.from_arrays(offsets, np.nonzero(mask)[1].astype(np.int32))
            )
        assignments = split.select(_QUANTIZED_COLUMNS).append_column(
            "cell", pa.chunked_array(cells, pa.int32())
        )
        return assignments.append_column(
            "near", pa.chunked_array(nearby_cells, pa.list_(pa.int32()))
        )

    n_splits = F.ceil(F.col("size") / ROWS_PER_SPLIT)
    salted_members = members.select(
        *_QUANTIZED_COLUMNS, F.pmod(F.xxhash64("node"), n_splits).alias("share")
    )
    replicated_centroids = centroids.withColumn(
        "share", F.explode(F.sequence(F.lit(0), n_splits - 1))
    )
    cogrouped = salted_members.groupBy("group", "share").cogroup(
        replicated_centroids.groupBy("group", "share")
    )
    return cogrouped.applyInArrow(assign_split, _CELL_ASSIGNMENT_SCHEMA)


def _assign_tiles(
    assignments: DataFrame, block_rows: int, scratch: Scratch
) -> DataFrame:
    """Hash-partition cells into blocks, and pair each vector's block with every block of its nearby cells."""
    n_blocks = F.greatest(F.round(F.count("*") / block_rows), F.lit(1)).cast("int")
    block_counts = scratch.save(
        assignments.groupBy("group", "cell").agg(n_blocks.alias("blocks")), "cells"
    )
    candidate_cells = lookup_join(
        assignments, block_counts, ["group", "cell"], "inner", spread_by="node"
    ).select(
        *_QUANTIZED_COLUMNS,
        (F.col("cell") + MAX_CELLS * F.pmod(F.hash("node"), "blocks")).alias("block"),
        F.explode("near").alias("cell"),
    )
    neighbor_block = F.col("cell") + MAX_CELLS * F.col("part")
    return (
        lookup_join(
            candidate_cells, block_counts, ["group", "cell"], "inner", spread_by="node"
        )
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {
                "low_block": F.least("block", neighbor_block),
                "high_block": F.greatest("block", neighbor_block),
            }
        )
        .select(*_QUANTIZED_COLUMNS, "block", *TILE_COLUMNS)
    )
