"""Near-duplicate detection by cosine similarity, using an int8 prefilter with no false negatives.

A unit vector u is quantized to a scale s and int8 codes q, with error e = |u - s q|. By the
Cauchy-Schwarz inequality, the cosine similarity of two vectors is at most

    s1 s2 (q1 . q2) + e1 + e2 + e1 e2.

Tiles of codes are multiplied exactly, and only candidate pairs whose bound reaches the threshold are
recomputed in double precision. Codes are shuffled only to the tiles that `cells` cannot prune, and
full vectors only to the tiles where they belong to a candidate pair.
"""

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.cells import to_code_matrix, replicate_to_nearby_tiles
from shelfwright.llm.components import UnionFind, connected_components
from shelfwright.llm.frames import column, digest
from shelfwright.llm.tiles import TILE_COLUMNS
from shelfwright.llm.workers import prepare_workers
from shelfwright.operators.joins import lookup_join
from shelfwright.sinks.scratch import Scratch, materialize

MAX_CODE = 127
# Tolerance well above the worst-case single-precision rounding error in a bound.
ROUNDING_MARGIN = 1e-5
# Array elements per batch of a tile's matrix product or of the exact verification pass.
BATCH_ELEMENTS = 1 << 20
# Pair density at which one matrix product becomes faster than gathering individual pairs.
DENSITY_THRESHOLD = 1 / 8

_TILE_KEY = ("group", *TILE_COLUMNS)
_QUANTIZED_SCHEMA = "codes binary, scale double, error double"


def group_similar_embeddings(
    vectors: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str | None = "label",
    threshold: float = 0.98,
    block_rows: int = 4096,
) -> DataFrame:
    """Link all vectors in the same group whose cosine similarity is at least `threshold`.

    Returns one row per input row: the integer ID, `n_links` (the number of direct neighbors),
    `component_id` (the smallest reachable ID) and `kept` (whether that is the row's own ID). Without a
    `group_col`, all rows form one group. The search is exact and is partitioned into tiles, each pairing
    two blocks of about `block_rows` similar vectors. Cost is quadratic in the number of distinct vectors
    per cluster, or at worst per group if the group has no cluster structure.

    A row has no links if its group is null, or its vector is null, empty, zero, or contains a null or
    non-finite value. Vectors of different lengths are never linked. Duplicate rows are linked to each other
    and all are returned. A row with a null ID is linked normally, but never supplies a component ID and is
    not kept. Other columns are ignored, and empty input returns no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold is a cosine, from -1 to 1")
    prepare_workers()
    keyed_rows = _with_dedup_keys(vectors, id_col, vector_col, group_col)
    with Scratch(vectors.sparkSession, "embedding-dedup") as scratch:
        nodes = scratch.save(_build_distinct_nodes(keyed_rows), "vectors")
        neighbors = scratch.save(
            _find_neighbors(nodes, threshold, block_rows, scratch), "neighbors"
        )
        edges = neighbors.where("node != root").select("node", "root").toDF("a", "b")
        members = (
            nodes.select("node", "key", "first_id", "copies")
            .join(
                neighbors.groupBy("node").agg(F.sum("neighbors").alias("neighbors")),
                "node",
                "left",
            )
            .join(connected_components(edges, scratch), "node", "left")
            .withColumn("component", F.coalesce("component", "node"))
        )
        members = scratch.save(members, "members")
        component_ids = members.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        assignments = lookup_join(
            members, component_ids, "component", spread_by="node"
        ).select(
            "key",
            "component_id",
            (F.zeroifnull("neighbors") + F.col("copies") - 1).alias("n_links"),
        )
        assignments = materialize(assignments, "embedding-groups")
    component_id = F.coalesce("component_id", "id")
    return lookup_join(
        keyed_rows.select("id", "key"), assignments, "key", spread_by="id"
    ).select(
        F.col("id").alias(id_col),
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("id") == component_id, F.lit(False)).alias("kept"),
    )


def quantize(vectors: pa.Array) -> pa.Array:
    """L2-normalize finite, non-zero vectors and return their int8 `codes`, `scale` and `error`."""
    normalized, offsets = _normalize_vectors(vectors)
    scales = np.maximum.reduceat(np.abs(normalized), offsets[:-1]) / MAX_CODE
    step_sizes = np.repeat(scales, np.diff(offsets))
    codes = np.rint(normalized / step_sizes).astype(np.int8)
    errors = np.sqrt(
        np.add.reduceat((normalized - codes * step_sizes) ** 2, offsets[:-1])
    )
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(codes)]
    packed = pa.Array.from_buffers(pa.binary(), len(vectors), buffers)
    return pa.StructArray.from_arrays(
        [packed, scales, errors], ["codes", "scale", "error"]
    )


def compute_pair_dot_products(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each row pair's dot product, with one matrix product if the pairs are dense, else pair by pair."""
    row_mask, col_mask = (
        np.bincount(side, minlength=len(vectors)) > 0 for side in (left, right)
    )
    if len(left) >= DENSITY_THRESHOLD * row_mask.sum() * col_mask.sum():
        return (vectors[row_mask] @ vectors[col_mask].T)[
            np.cumsum(row_mask)[left] - 1, np.cumsum(col_mask)[right] - 1
        ]
    batch_size = max(1, BATCH_ELEMENTS // vectors.shape[1])
    batches = (
        slice(start, start + batch_size) for start in range(0, len(left), batch_size)
    )
    return np.concatenate(
        [
            np.einsum("ij,ij->i", vectors[left[batch]], vectors[right[batch]])
            for batch in batches
        ]
    )


def _with_dedup_keys(
    vectors: DataFrame, id_col: str, vector_col: str, group_col: str | None
) -> DataFrame:
    """Add the blocking key `group` and a `key` shared by exact duplicates, which is null for invalid rows."""
    rows = vectors.select(
        column(id_col).cast("bigint").alias("id"),
        column(vector_col).cast("array<double>").alias("vector"),
        (column(group_col) if group_col else F.lit(0)).alias("label"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    group = digest(F.to_json(F.struct("label", F.size("vector").alias("length"))))
    key_hashes = (
        F.xxhash64("group", "vector").alias("high"),
        F.xxhash64("vector", "group").alias("low"),
    )
    key = F.when(is_valid, F.struct(*key_hashes))
    return rows.withColumn("group", group).select(
        "id", "vector", "group", key.alias("key")
    )


def _build_distinct_nodes(rows: DataFrame) -> DataFrame:
    """Deduplicate and quantize vectors, and assign `node` IDs. The result must be saved to keep IDs stable."""
    deduplicated = (
        rows.where("key IS NOT NULL")
        .groupBy("key", "group")
        .agg(
            F.min("id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )
    quantized = deduplicated.withColumn(
        "coded", F.arrow_udf(quantize, _QUANTIZED_SCHEMA)("vector")
    )
    return quantized.select(
        "*", "coded.*", F.monotonically_increasing_id().alias("node")
    ).drop("coded")


def _find_neighbors(
    nodes: DataFrame, threshold: float, block_rows: int, scratch: Scratch
) -> DataFrame:
    """Return the local `root` and neighboring row count (`neighbors`) of each linked `node` per tile."""

    def prefilter(tile: pa.Table) -> pa.Table:
        is_candidate = np.zeros(len(tile), bool)
        for left, right in _iter_candidate_pairs(tile, threshold):
            is_candidate[left] = is_candidate[right] = True
        return tile.select([*TILE_COLUMNS, "block", "node"]).filter(is_candidate)

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, threshold)

    tiles = replicate_to_nearby_tiles(
        nodes, sqrt(2 - 2 * threshold), block_rows, scratch
    ).groupBy(*_TILE_KEY)
    candidates = tiles.applyInArrow(
        prefilter, "low_block int, high_block int, block int, node bigint"
    )
    candidate_vectors = lookup_join(
        candidates,
        nodes.drop("key", "first_id"),
        "node",
        "inner",
        spread_by=TILE_COLUMNS,
    )
    return candidate_vectors.groupBy(*_TILE_KEY).applyInArrow(
        verify, "node bigint, root bigint, neighbors bigint"
    )


def _iter_candidate_pairs(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each unique pair in the tile whose upper bound reaches the threshold."""
    codes = to_code_matrix(tile)
    # Use a float type that represents the integer dot products exactly and allows fast BLAS multiplication.
    dtype = np.float32 if codes.shape[1] * MAX_CODE**2 < 2**24 else np.float64
    scales, errors = (
        tile[name].to_numpy().astype(dtype) for name in ("scale", "error")
    )
    low_block, high_block = (tile[name][0].as_py() for name in TILE_COLUMNS)
    probes, targets = (
        np.flatnonzero(tile["block"].to_numpy() == block)
        for block in (low_block, high_block)
    )
    target_codes = codes[targets].astype(dtype).T
    batch_size = max(1, BATCH_ELEMENTS // max(len(targets), 1))
    for start in range(0, len(probes), batch_size):
        batch = probes[start : start + batch_size]
        upper_bounds = codes[batch].astype(dtype) @ target_codes
        upper_bounds *= np.outer(scales[batch], scales[targets])
        upper_bounds += np.outer(1 + errors[batch], 1 + errors[targets])
        left, right = np.nonzero(upper_bounds >= 1 + threshold - ROUNDING_MARGIN)
        left, right = batch[left], targets[right]
        is_unique_pair = (left < right) | (low_block != high_block)
        yield left[is_unique_pair], right[is_unique_pair]


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    values, _ = _rescale_vectors(tile["vector"].combine_chunks())
    vectors = values.reshape(len(tile), -1)
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    nodes = tile["node"].to_numpy()
    row_counts = tile["copies"].to_numpy()
    neighbor_counts = np.zeros(len(tile), np.int64)
    union_find = UnionFind(len(tile))
    for left, right in _iter_candidate_pairs(tile, threshold):
        is_match = (
            compute_pair_dot_products(vectors, left, right)
            / np.sqrt(sq_norms[left] * sq_norms[right])
            >= threshold
        )
        left, right = left[is_match], right[is_match]
        np.add.at(neighbor_counts, left, row_counts[right])
        np.add.at(neighbor_counts, right, row_counts[left])
        union_find.link(left, right)
    result = pa.table(
        {"node": nodes, "root": nodes[union_find.roots], "neighbors": neighbor_counts}
    )
    return result.filter(neighbor_counts > 0)


def _rescale_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened values and offsets, scaling each vector by a power of two so squares cannot overflow."""
    values = vectors.flatten().to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    offsets = np.append(0, np.cumsum(lengths))
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))
    return np.ldexp(values, -np.repeat(exponents, lengths)), offsets


def _normalize_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    values, offsets = _rescale_vectors(vectors)
    return (
        values
        / np.repeat(
            np.sqrt(np.add.reduceat(values**2, offsets[:-1])), np.diff(offsets)
        ),
        offsets,
    )
