"""Test the embedding similarity join and top-k search against brute-force results."""

import numpy as np
import pytest

from casework.llm.embedding_dedup import find_near_duplicate_vectors
from casework.llm.range_join import partition_into_tiles, find_pairs_within_distance
from casework.llm.search import Shard, build_pivot_table, pivot_distances
from tests.compare import sorted_rows
from tests.llm.made_up import reference_components, table

INT_VECTORS_DDL = "vec_id long, vector array<long>"
NAN, INFINITY = float("nan"), float("inf")


def brute_force_similarity_clusters(
    matrix: np.ndarray, threshold: float
) -> list[tuple]:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    is_similar = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(matrix), dtype=bool
    )
    component_ids = reference_components(
        list(range(len(matrix))), np.argwhere(np.triu(is_similar)).tolist()
    )
    return [
        (n, is_similar[n].sum(), component_ids[n], component_ids[n] == n)
        for n in component_ids
    ]


def test_edges_near_threshold_and_in_dense_cluster_are_counted_once(spark):
    rng = np.random.default_rng(1)
    borderline = np.repeat(rng.normal(size=(60, 20)), 6, 0) + rng.normal(
        0, 0.33, (360, 20)
    )
    dense_cluster = rng.normal(size=20) + rng.normal(0, 0.01, (150, 20))
    matrix = np.vstack(
        [borderline, dense_cluster, dense_cluster[[0] * 40], 4 * borderline[:5]]
    ).astype(np.float32)
    vectors = table(
        spark, "vec_id long, embedding array<float>", list(enumerate(matrix.tolist()))
    )
    actual = find_near_duplicate_vectors(vectors, tile_rows=100, sample_rows=200)
    assert sorted_rows(actual) == brute_force_similarity_clusters(
        matrix.astype(float), 0.9
    )


def test_handles_edge_case_vectors_and_similarity_at_threshold(spark):
    invalid = [None, [], [0.0, -0.0], [NAN, 1.0], [INFINITY, 1.0], [None, 1.0]] * 2
    # The first two vectors have a cosine similarity of exactly 0.5.
    valid = [
        [1.0, 1.0, 1.0, 1.0],
        [1.0],
        [0.0, 1e300, -1e300],
        [0.0, 1e-300, -1e-300],
        [-1.0],
    ]
    rows = [*enumerate(valid), *enumerate(invalid, 10), (0, valid[0]), (None, [1.0])]
    vectors = table(spark, "vec_id long, embedding array<double>", rows)
    assert sorted_rows(
        find_near_duplicate_vectors(vectors, threshold=0.5, block_dimensions=2)
    ) == [
        *(
            (0, 1, 0, True),
            (1, 1, 0, False),
            (2, 1, 2, True),
            (3, 1, 2, False),
            (4, 0, 4, True),
        ),
        *((n, 0, n, True) for n in range(10, 22)),
    ]


def test_empty_input_returns_no_rows(spark):
    vectors = table(spark, "vec_id long, embedding array<float>", [])
    assert find_near_duplicate_vectors(vectors).collect() == []
    index = build_pivot_table(table(spark, INT_VECTORS_DDL, []))
    assert (
        index.search(table(spark, INT_VECTORS_DDL, [(1, [1, 2])]), k=3).collect() == []
    )


@pytest.mark.parametrize("is_self_join", [True, False])
def test_range_join_returns_each_matching_pair_once(is_self_join):
    points = np.random.default_rng(2).normal(size=(1_500, 3))
    in_range = np.triu(((points[:, None] - points) ** 2).sum(axis=2) <= 0.1, 1)
    left, right = np.arange(1_500), None
    if not is_self_join:
        left, right = np.split(left, [900])
        in_range[900:] = in_range[:, :900] = False
    actual = np.hstack(
        [
            np.sort(chunk, axis=0)
            for chunk in find_pairs_within_distance(points, left, right, 0.1)
        ]
    )
    assert sorted(actual.T.tolist()) == np.argwhere(in_range).tolist()


def test_tile_size_is_bounded_with_duplicate_points():
    points = np.vstack(
        [np.zeros((700, 2)), np.random.default_rng(3).normal(size=(300, 2))]
    )
    membership = np.array(
        [
            tile.holds(points, np.arange(1_000))
            for tile in partition_into_tiles(points, 50)
        ]
    )
    assert (membership.sum(axis=0) == 1).all() and membership.sum(axis=1).max() <= 60


@pytest.mark.parametrize("region_rows", [1_000, 20])
def test_search_is_exact_across_regions_shards_and_blocks(spark, region_rows):
    rng = np.random.default_rng(4)
    matrix = rng.integers(-3, 4, (200, 5)) * rng.integers(1, 4, (200, 1))
    matrix = np.vstack(
        [matrix, matrix[[7] * 100], np.zeros((2, 5), int), [[10**9, 0, 0, 0, 0]]]
    )
    invalid_rows = [
        (-1, None),
        (-2, []),
        (-3, [1, None]),
        (-4, [2**40]),
        (None, [9]),
        (0, None),
    ]
    rows = [
        *enumerate(matrix[:-1].tolist()),
        (302, [10**9]),
        (7, matrix[7].tolist()),
        *invalid_rows,
    ]
    vectors = table(spark, INT_VECTORS_DDL, rows)
    index = build_pivot_table(vectors, pivots=6, region_rows=region_rows)
    actual = index.search(vectors, 5, shard_rows=100, block_rows=160)
    expected = []
    for query_id, scores in enumerate((matrix @ matrix.T).tolist()):
        top_k = sorted((-score, n) for n, score in enumerate(scores) if n != query_id)[
            :5
        ]
        expected += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(top_k, 1)
        ]
    assert sorted_rows(actual) == expected


def test_search_returns_all_candidates_when_fewer_than_k(spark):
    vectors = table(spark, INT_VECTORS_DDL, [(1, [1, 2]), (2, [-3, 0])])
    actual = build_pivot_table(vectors).search(
        vectors.filter("vec_id = 1"), 5, skip_own_id=False
    )
    assert sorted_rows(actual) == [(1, 1, 1, 5), (1, 2, 2, -3)]


def test_search_prunes_most_regions_for_clustered_vectors(spark):
    rng = np.random.default_rng(6)
    centroids = rng.integers(-200, 200, (16, 64))
    matrix = centroids[rng.integers(16, size=1_600)] + rng.integers(
        -20, 20, (1_600, 64)
    )
    vectors = table(spark, INT_VECTORS_DDL, list(enumerate(matrix.tolist())))
    index = build_pivot_table(vectors, region_rows=40)
    actual = index.search(vectors.filter("vec_id < 100"), 5, skip_own_id=False)

    queries = matrix[:100]
    scores = queries @ matrix.T
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    assert [row[2] for row in sorted_rows(actual)] == top_k.ravel().tolist()
    bounds = index.regions.bounds(queries, pivot_distances(queries, index.pivots))
    assert (bounds >= np.take_along_axis(scores, top_k[:, -1:], axis=1)).mean() < 0.25


def test_pivots_prune_most_candidates_in_low_dimensions():
    matrix = np.random.default_rng(5).integers(-1_000, 1_000, (5_000, 4))
    pivots = matrix[:32]
    shard = Shard(np.arange(5_000), matrix, pivot_distances(matrix, pivots), pivots)
    for query in matrix[100:150]:
        assert shard.best(query, 5, None)[1].tolist() == sorted(matrix @ query)[:-6:-1]
    assert shard.evaluated < 0.05 * 50 * 5_000
