"""Exact k-means on integer vectors, using a VA-file for nearest-centroid search.

The vector-approximation file (Weber, Schek and Blott, 1998) quantizes each component to a *cell* index
of a few bits. In each iteration, two lookup tables map a vector's cells to lower and upper bounds on its
distance to every centroid. The full vector is fetched only if several of these intervals overlap, and a
refinement step then compares it with just those candidate centroids.

Cells and vectors are columns of the same stored table, so fetching a vector needs no join, and each
iteration shuffles only partial sums. Integer arithmetic makes the results independent of partitioning.
"""

import json
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.arrays import (
    sizes_to_offsets,
    flag_run_starts,
    split_bytes,
    flatten_to_bytes,
)
from shelfwright.llm.frames import column
from shelfwright.llm.workers import prepare_workers
from shelfwright.sinks.scratch import Scratch, materialize

# Intervals or components processed per batch, sized to fit in the CPU cache.
_BATCH_ELEMENTS = 1 << 14
# Approximate ratio of a histogram bin's magnitude to its width, which gives at most 5,700 bins.
_HISTOGRAM_RESOLUTION = 64


@dataclass(frozen=True)
class ClusteringResult:
    """The final `centroids`, one per row, and the cluster assignments in `members`."""

    centroids: np.ndarray
    members: DataFrame

    def summary(self) -> DataFrame:
        """Return `n_members`, `centroid` and `cluster_inertia` for each non-empty `cluster`."""
        aggregations = F.count("*").alias("n_members"), F.sum("distance").alias(
            "cluster_inertia"
        )
        centroid = _centroids_to_literal(self.centroids)[F.col("cluster")]
        return (
            self.members.groupBy("cluster")
            .agg(*aggregations)
            .withColumn("centroid", centroid)
        )


@dataclass(frozen=True)
class CellGrid:
    """Quantization grid with `2 ** bits` cells per dimension. `edges` holds each cell's inclusive bounds."""

    edges: np.ndarray
    bits: int

    @classmethod
    def fit(cls, histograms: Iterable[np.ndarray], bits: int) -> "CellGrid":
        """Fit the grid to per-dimension histograms, given as ascending (min, max, count) bins.

        Cell density is proportional to the square root of the data density, which minimizes the expected
        cell width. Large gaps, such as those between clusters or before an outlier, belong to no cell.
        """
        return cls(
            np.array([_compute_cell_edges(*bins.T, 1 << bits) for bins in histograms]),
            bits,
        )

    def compress(self, points: np.ndarray) -> np.ndarray:
        """Quantize each point to cell indices and bit-pack them into bytes."""
        cells_by_dim = [
            cut_points.searchsorted(values, "right")
            for cut_points, values in zip(self.edges[:, 1:, 0], points.T)
        ]
        cells = np.column_stack(cells_by_dim).astype(np.uint8)
        bit_planes = (
            cells[:, None, :] >> np.arange(self.bits, dtype=np.uint8)[:, None] & 1
        )
        return np.packbits(bit_planes.reshape(len(points), -1), axis=1)

    def cells(self, packed: np.ndarray) -> np.ndarray:
        """Unpack the cell indices from the output of `compress`."""
        bit_planes = np.hsplit(
            np.unpackbits(packed, axis=1, count=self.bits * len(self.edges)), self.bits
        )
        return sum(plane << bit for bit, plane in enumerate(bit_planes))

    def tables(self, centroids: np.ndarray) -> np.ndarray:
        """Build lookup tables of the min and max distance contribution per dimension, cell and centroid.

        A point's distance to the centroids' `componentwise_median` is the same for every centroid, so it is
        omitted. Each term is then linear in the component, with tighter bounds for centroids near the median.
        """
        origin = componentwise_median(centroids)
        centered = (centroids - origin).T[:, None, :]
        edges = self.edges - origin[:, None, None]
        start_terms, end_terms = (
            centered * (centered - 2 * edges[..., [side]]) for side in (0, 1)
        )
        return np.stack(
            [np.minimum(start_terms, end_terms), np.maximum(start_terms, end_terms)],
            axis=2,
        )


def componentwise_median(centroids: np.ndarray) -> np.ndarray:
    """Return the median of each component, which minimizes the total L1 distance to the centroids."""
    return np.sort(centroids, axis=0)[len(centroids) // 2]


def find_candidate_centroids(cells: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """For each point, flag the centroids whose lower bound does not exceed the smallest upper bound."""
    intervals = np.zeros((len(cells), *tables.shape[2:]), np.int64)
    for table, cell_indices in zip(tables, cells.T):
        intervals += table[cell_indices]
    return intervals[:, 0] <= intervals[:, 1].min(axis=1, keepdims=True)


def cluster_vectors(
    vectors: DataFrame,
    n_clusters: int,
    n_dimensions: int,
    *,
    rounds: int = 5,
    scale: int = 256,
    seed: int = 0,
    cell_bits: int = 6,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> ClusteringResult:
    """Cluster vectors by squared Euclidean distance, converting each component x to floor(`scale` * x).

    Centroids are initialized to the vectors with the smallest SHA-256 of `<seed>:<ID>`. Each iteration
    updates the centroid of every non-empty cluster to its mean, rounded down. Ties go to the lower cluster
    ID. Each member row has its ID, final `cluster` and `distance`, and `n_contenders`, the number of
    candidate centroids left after pruning. `cell_bits` only trades VA-file size against that number.

    A vector is dropped if it is null, its length is not `n_dimensions`, or it has a null or non-finite
    component. All other rows are assigned, including duplicates; null IDs are sampled last. With fewer
    vectors than `n_clusters` there is one centroid per vector, and empty input returns no rows. Other
    columns are ignored. Raises `ValueError` if the value range could make a distance overflow 64 bits.
    """
    if min(n_clusters, n_dimensions, scale) < 1 or not 1 <= cell_bits <= 8:
        raise ValueError(
            "clusters, dimensions and scale must be positive, and cell_bits 1 to 8"
        )
    prepare_workers()
    vector = column(vector_col).cast("array<double>")
    is_valid = (F.size(vector) == n_dimensions) & F.forall(
        vector, lambda x: F.abs(x) < float("inf")
    )
    point = F.transform(vector, lambda x: F.floor(x * scale))
    points = vectors.where(is_valid).select(
        column(id_col).alias("id"), point.alias("point")
    )
    sample_key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    sampled = (
        points.withColumn("draw", sample_key)
        .orderBy(F.asc_nulls_last("draw"), "point")
        .limit(n_clusters)
    )
    centroids = np.array([row.point for row in sampled.collect()], np.int64).reshape(
        -1, n_dimensions
    )
    grid = _fit_quantization_grid(points, n_dimensions, cell_bits)
    with Scratch(vectors.sparkSession, "clusters") as scratch:
        quantized = scratch.save(
            points.withColumn("cells", _quantize_point(F.col("point"), grid)), "cells"
        )
        for _ in range(rounds):
            prev_centroids, centroids = centroids, _update_centroids(
                _assign_clusters(quantized, grid, centroids), centroids
            )
            if np.array_equal(prev_centroids, centroids):
                break
        members = _assign_clusters(quantized, grid, centroids, measure=True).drop(
            "point"
        )
        return ClusteringResult(
            centroids, materialize(members, "members").withColumnRenamed("id", id_col)
        )


def _fit_quantization_grid(points: DataFrame, n_dimensions: int, bits: int) -> CellGrid:
    """Fit a grid to histograms of all components. Collects one row per dimension and bin to the driver."""
    components = points.select(F.posexplode("point").alias("dimension", "value"))
    binned = components.groupBy(
        "dimension", F.floor(F.asinh("value") * _HISTOGRAM_RESOLUTION)
    )
    bin_rows = sorted(
        binned.agg(F.min("value"), F.max("value"), F.count("*")).collect()
    )
    bins = np.array(
        bin_rows or [(dimension, 0, 0, 0, 1) for dimension in range(n_dimensions)],
        np.int64,
    )
    histograms = np.split(bins[:, 2:], np.flatnonzero(flag_run_starts(bins[:, 0]))[1:])
    if sum((int(hist[-1, 1]) - int(hist[0, 0])) ** 2 for hist in histograms) >> 63:
        raise ValueError(
            "distances between these vectors may not fit 64 bits; use a smaller scale"
        )
    return CellGrid.fit(histograms, bits)


def _compute_cell_edges(
    bin_mins: np.ndarray, bin_maxs: np.ndarray, counts: np.ndarray, n_cells: int
) -> np.ndarray:
    """Compute one dimension's inclusive cell bounds. If cells share a start value, only the last is used."""
    widths = bin_maxs - bin_mins + 1
    gaps = bin_mins[1:] - bin_maxs[:-1] - 1
    widest_gap_idx = np.argsort(-gaps, kind="stable")[: n_cells // 2]
    gap_ends = bin_mins[1:][widest_gap_idx[4 * gaps[widest_gap_idx] > widths.sum()]]
    cum_weights = np.append(0, np.cumsum(np.sqrt(counts) * np.sqrt(widths)))
    target_weights = np.linspace(
        0, cum_weights[-1], n_cells - len(gap_ends), endpoint=False
    )
    positions = np.interp(target_weights, cum_weights, np.arange(len(cum_weights)))
    bins = positions.astype(np.intp)
    starts = np.sort(
        np.append(
            gap_ends,
            bin_mins[bins] + ((positions - bins) * widths[bins]).astype(np.int64),
        )
    )
    ends = np.append(np.maximum(starts[:-1], starts[1:] - 1), bin_maxs[-1])
    return np.column_stack(
        [starts, np.minimum(ends, bin_maxs[bin_mins.searchsorted(ends, "right") - 1])]
    )


def _quantize_point(point: Column, grid: CellGrid) -> Column:
    @F.arrow_udf("binary")
    def compress_points(points: pa.Array) -> pa.Array:
        packed = grid.compress(points.flatten().to_numpy().reshape(len(points), -1))
        return split_bytes(
            packed.ravel(), packed.shape[1] * np.arange(len(packed) + 1)
        ).cast(pa.binary())

    return compress_points(point)


def _assign_clusters(
    quantized: DataFrame, grid: CellGrid, centroids: np.ndarray, measure: bool = False
) -> DataFrame:
    """Add each point's nearest `cluster` and `n_contenders`. `measure` fetches all points for `distance`."""

    @F.arrow_udf("array<int>")
    def prune_centroids(packed: pa.Array) -> pa.Array:
        cells = grid.cells(flatten_to_bytes(packed)[0].reshape(len(packed), -1))
        tables = grid.tables(centroids)
        batch_size = max(1, _BATCH_ELEMENTS // len(centroids))
        is_candidate = np.vstack(
            [
                find_candidate_centroids(cells[i : i + batch_size], tables)
                for i in range(0, len(cells), batch_size)
            ]
        )
        offsets = sizes_to_offsets(is_candidate.sum(axis=1))
        cluster_ids = is_candidate.nonzero()[1]
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(cluster_ids, pa.int32())
        )

    @F.arrow_udf("cluster int, distance bigint")
    def refine_candidates(points: pa.Array, candidates: pa.Array) -> pa.Array:
        return _find_nearest_centroids(points, candidates, centroids)

    n_candidates = F.size("left").alias("n_contenders")
    point_to_refine = F.when(F.lit(measure) | (n_candidates > 1), F.col("point"))
    # Mark the UDF nondeterministic so Spark does not evaluate it again in the refinement step.
    pruned = quantized.withColumn("left", prune_centroids.asNondeterministic()("cells"))
    cluster = F.coalesce("exact.cluster", F.col("left")[0]).alias("cluster")
    refined = pruned.withColumn("exact", refine_candidates(point_to_refine, "left"))
    return refined.select("id", "point", cluster, "exact.distance", n_candidates)


def _find_nearest_centroids(
    points: pa.Array, candidates: pa.Array, centroids: np.ndarray
) -> pa.Array:
    """Return each point's nearest candidate and its distance, or null if the point was not fetched."""
    is_fetched = points.is_valid().to_numpy(zero_copy_only=False)
    vectors = points.flatten().to_numpy().reshape(-1, centroids.shape[1])
    candidates = candidates.filter(is_fetched)
    point_idx = candidates.value_parent_indices().to_numpy()
    cluster_ids = candidates.flatten().to_numpy()
    distances = np.empty(len(cluster_ids), np.int64)
    batch_size = max(1, _BATCH_ELEMENTS // centroids.shape[1])
    for i in range(0, len(cluster_ids), batch_size):
        diffs = (
            vectors[point_idx[i : i + batch_size]]
            - centroids[cluster_ids[i : i + batch_size]]
        )
        distances[i : i + batch_size] = np.einsum("ij,ij->i", diffs, diffs)
    nearest_idx = np.lexsort((distances, point_idx))[flag_run_starts(point_idx)]
    cluster = np.zeros(len(points), np.int32)
    distance = np.zeros(len(points), np.int64)
    cluster[is_fetched], distance[is_fetched] = (
        cluster_ids[nearest_idx],
        distances[nearest_idx],
    )
    return pa.StructArray.from_arrays(
        [cluster, distance], ["cluster", "distance"], mask=pa.array(~is_fetched)
    )


def _update_centroids(assignments: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Recompute the centroids. Collects one row per cluster and dimension to the driver."""
    components = assignments.select(
        "cluster", F.posexplode("point").alias("dimension", "value")
    )
    sums = components.groupBy("cluster", "dimension").agg(F.sum("value"), F.count("*"))
    new_centroids = centroids.copy()
    for cluster, dimension, total, n_members in sums.collect():
        new_centroids[cluster, dimension] = total // n_members
    return new_centroids


def _centroids_to_literal(centroids: np.ndarray) -> Column:
    # A single JSON string is constant-folded, whereas a nested list would be built element by element.
    return F.from_json(F.lit(json.dumps(centroids.tolist())), "array<array<bigint>>")
