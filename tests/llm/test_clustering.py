"""Test that clustering with cell-based pruning exactly matches brute-force k-means."""

from collections import Counter
from hashlib import sha256
from math import floor, inf, isfinite, nan

import numpy as np
import pytest

from shelfwright.llm import queries
from shelfwright.llm.clustering import (
    CellGrid,
    cluster_vectors,
    find_candidate_centroids,
    componentwise_median,
)
from tests.comparison import rows
from tests.llm.corpus import with_clashing_columns


def table(spark, vectors):
    return spark.createDataFrame(
        vectors, "vec_id bigint, embedding array<double>"
    ).coalesce(3)


def reference_kmeans(vectors, n_clusters, dimensions, n_iterations, seed=0):
    valid_rows = [
        (vec_id, [floor(256 * x) for x in vector])
        for vec_id, vector in vectors
        if vector
        and len(vector) == dimensions
        and all(x is not None and isfinite(x) for x in vector)
    ]

    def get_sampling_key(row):
        return (
            "z" if row[0] is None else sha256(f"{seed}:{row[0]}".encode()).hexdigest()
        ), row[1]

    points = np.array([point for _, point in valid_rows])
    centroids = np.array(
        [point for _, point in sorted(valid_rows, key=get_sampling_key)[:n_clusters]]
    )
    for iteration in range(n_iterations + 1):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels = distances.argmin(axis=1)
        for cluster in set(labels) if iteration < n_iterations else ():
            centroids[cluster] = (
                points[labels == cluster].sum(axis=0) // (labels == cluster).sum()
            )
    members = zip(
        (vec_id for vec_id, _ in valid_rows),
        labels.tolist(),
        distances.min(axis=1).tolist(),
    )
    return centroids.tolist(), list(members)


def histogram(values):
    distinct, counts = np.unique(values, return_counts=True)
    bins = np.array_split(np.arange(len(distinct)), min(len(distinct), 20))
    return np.array(
        [
            (distinct[indices[0]], distinct[indices[-1]], counts[indices].sum())
            for indices in bins
        ]
    )


def mean_contenders(members) -> float:
    return np.mean(rows(members, "n_contenders"))


@pytest.mark.parametrize("bits", [1, 3, 6, 8])
@pytest.mark.parametrize("spread", [2, 300, 10**8])
def test_bounds_contain_true_distances_and_never_prune_nearest_centroids(bits, spread):
    points = np.random.default_rng(bits).integers(-spread, spread, (500, 11))
    grid = CellGrid.fit(map(histogram, points.T), bits)
    centroids = points[:9]
    packed = grid.compress(points)
    assert packed.shape == (500, -(-11 * bits // 8))
    cells = grid.cells(packed)
    lookup_tables = grid.tables(centroids)
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    shifted = distances - ((points - componentwise_median(centroids)) ** 2).sum(
        axis=1, keepdims=True
    )
    bounds = lookup_tables[np.arange(11), cells].sum(axis=1)
    assert (bounds[:, 0] <= shifted).all() and (shifted <= bounds[:, 1]).all()
    assert find_candidate_centroids(cells, lookup_tables)[
        distances == distances.min(axis=1, keepdims=True)
    ].all()


@pytest.mark.parametrize("bits", [1, 6])
def test_edge_case_vectors_match_reference_kmeans(spark, bits):
    rng = np.random.default_rng(1)
    vectors = list(
        enumerate([*rng.normal(size=(200, 4)).tolist(), *[[0.5, 0.5, -0.5, 0.0]] * 150])
    )
    vectors += [
        (vec_id, (rng.integers(-1, 2, 4) / 256).tolist()) for vec_id in range(400, 500)
    ]
    edge_cases = [
        None,
        [],
        [1.0] * 3,
        [1.0] * 5,
        [1.0, None, 1.0, 1.0],
        [nan] * 4,
        [0.0, 0.0, -inf, 0.0],
        [0.0] * 4,
    ]
    vectors += [
        *enumerate(edge_cases, 600),
        (None, [2.0] * 4),
        vectors[0],
        (1, [-3.0] * 4),
    ]
    result = cluster_vectors(
        with_clashing_columns(table(spark, vectors)), 12, 4, rounds=3, cell_bits=bits
    )
    centroids, members = reference_kmeans(vectors, 12, 4, 3)
    assert result.centroids.tolist() == centroids
    assert Counter(rows(result.members, "vec_id", "cluster", "distance")) == Counter(
        members
    )


def test_well_separated_clusters_leave_one_candidate_per_vector(spark):
    rng = np.random.default_rng(2)
    vectors = [
        (vec_id, (np.eye(16)[vec_id % 2] + rng.normal(0, 0.02, 16)).tolist())
        for vec_id in range(300)
    ]
    result = cluster_vectors(table(spark, vectors), 2, 16, cell_bits=3)
    assert set(rows(result.members, "n_contenders")) == {(1,)}
    assert rows(result.summary(), "n_members") == [(150,), (150,)]


@pytest.mark.parametrize(("offset", "outlier"), [(0, 0), (0, 10**4), (-5000, 0)])
def test_pruning_resolves_most_vectors_despite_offset_or_outlier(
    spark, offset, outlier
):
    points = np.random.default_rng(3).normal(offset, 1 / 8, (2000, 64))
    points[0] += outlier
    vectors = list(enumerate(points.tolist()))
    result = cluster_vectors(table(spark, vectors), 40, 64, rounds=2)
    assert (
        rows(result.members, "vec_id", "cluster", "distance")
        == reference_kmeans(vectors, 40, 64, 2)[1]
    )
    assert mean_contenders(result.members) < 2.5
    assert result.members.where("n_contenders = 1").count() > 1000


def test_cells_are_independent_of_partitioning(spark):
    vectors_df = table(
        spark, list(enumerate(np.random.default_rng(4).normal(size=(300, 8)).tolist()))
    )
    single_partition, multi_partition = (
        cluster_vectors(vectors_df.repartition(n), 6, 8, cell_bits=3) for n in (1, 7)
    )
    assert rows(single_partition.members) == rows(multi_partition.members)


def test_handles_fewer_vectors_than_clusters_and_empty_input(spark):
    result = cluster_vectors(
        table(spark, [(None, [1.0]), (7, [1.0]), (8, [-0.001])]), 40, 1
    )
    assert (
        result.centroids.tolist()
        == reference_kmeans([(None, [1.0]), (7, [1.0]), (8, [-0.001])], 40, 1, 5)[0]
    )
    assert sorted(rows(result.summary(), "n_members", "cluster_inertia")) == [
        (1, 0),
        (2, 0),
    ]
    for vectors in ([], [(1, None)]):
        empty_result = cluster_vectors(table(spark, vectors), 40, 64)
        assert empty_result.members.collect() == empty_result.summary().collect() == []


def test_rejects_vectors_whose_distances_could_overflow(spark):
    with pytest.raises(ValueError, match="smaller scale"):
        cluster_vectors(table(spark, [(1, [1e30]), (2, [0.0])]), 2, 1)


def test_cluster_report_matches_reference_on_sample_data(spark, sample_dir):
    vectors = rows(
        spark.read.parquet(f"{sample_dir}/embeddings.parquet"), "vec_id", "embedding"
    )
    centroids, members = reference_kmeans(vectors, 40, 64, 5, seed=2)
    inertia = Counter()
    for _, cluster, distance in members:
        inertia[cluster] += distance
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (*member, inertia[member[1]], inertia.total(), digests[member[1]])
        for member in members
    ]
    report = queries.embedding_clusters(spark, sample_dir)
    assert rows(report.drop("n_contenders")) == sorted(expected)
    assert mean_contenders(report) < 1.5
