"""Tests for nearest-neighbour search and embedding near-duplicate detection against brute-force results."""

import numpy as np
import pytest

from secondbite.llm import neighbours, queries
from secondbite.llm.cover_tree import DISTANCE_TOLERANCE, CoverTree, find_similar_ranges
from secondbite.llm.embedding_dedup import find_embedding_components
from secondbite.llm.embeddings import normalize_rows
from secondbite.llm.rows import materialize_to_parquet
from tests.llm.brute_force import nulls_last_key, connected_components
from tests.llm.corpora import sort_rows, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"

EDGE_CASE_ROWS = [
    (1, [1.0, 0.0], 0),
    (1, [1.0, 0.0], 0),
    (2, [2.0, -0.0], 0),
    (3, [1.0, 0.25], 0),
    (4, [1.0, 0.625], 0),
    (5, [1.0, 0.0], 1),
    (6, [1.0, 0.0], None),
    (7, [1.0, 0.0, 0.0], 0),
    (None, [1.0, 0.125], 0),
    (None, [-1.0, 0.0], 0),
    (8, None, 0),
    (9, [], 0),
    (10, [0.0, 0.0], 0),
    (11, [1.0, None], 0),
    (12, [1.0, float("nan")], 0),
    (13, [float("-inf"), 1.0], 0),
    (14, [0.0, -(2.0**-600)], 0),
    (15, [0.0, -3.0], 0),
]


def is_valid_vector(vector):
    return (
        bool(vector)
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
    )


def make_clustered_embeddings(count, dimensions, seed=0):
    """Generate clusters whose spread ranges from exact duplicates to wider than any threshold."""
    rng = np.random.default_rng(seed)
    cluster_ids = rng.integers(0, 12, count)
    noise_scale = np.array(
        [0, 1e-9, 1e-4, 0.01, 0.1, 0.2, 0.25, 0.3, 0.35, 0.4, 0.6, 3]
    )[cluster_ids]
    noise = noise_scale[:, None] * rng.standard_normal((count, dimensions))
    return rng.standard_normal((12, dimensions))[cluster_ids] + noise


def expected_components(rows, min_cosine):
    groups, edges = {}, []
    for idx, (_, vector, label) in enumerate(rows):
        if is_valid_vector(vector) and label is not None:
            groups.setdefault((label, len(vector)), []).append(idx)
    for members in groups.values():
        unit_vectors = normalize_rows(np.array([rows[idx][1] for idx in members]))
        similar_pairs = np.argwhere(unit_vectors @ unit_vectors.T >= min_cosine)
        edges += [(members[a], members[b]) for a, b in similar_pairs if a != b]
    roots = connected_components(range(len(rows)), edges)
    degrees = np.bincount([a for a, _ in edges], minlength=len(rows)).tolist()
    for idx, (vec_id, _, _) in enumerate(rows):
        component_id = min(
            (rows[n][0] for n in roots if roots[n] == roots[idx]), key=nulls_last_key
        )
        yield vec_id, degrees[idx], component_id, vec_id == component_id


def compute_recall_at_k(results, vectors, query_ids, k=20):
    """Return recall@k after validating all ranks and scores. ``vectors`` maps each ID to its embedding."""
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[vec_id] for vec_id in ids])
    hits = 0
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).sum(axis=1)
        true_top_k = [
            n for n in ids[np.argsort(-scores, kind="stable")[: k + 1]] if n != query_id
        ][:k]
        rows = sorted(row[1:] for row in results if row.query_id == query_id)
        assert [rank for rank, _, _ in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row[2], row[1]))
        assert [row[2] for row in rows] == [
            scores[ids.searchsorted(row[1])] for row in rows
        ]
        hits += len({vec_id for _, vec_id, _ in rows} & set(true_top_k))
    return hits / (k * len(query_ids))


def test_cover_tree_levels_are_nested_with_halving_radii():
    tree = CoverTree.build(normalize_rows(make_clustered_embeddings(600, 5)))
    assert sorted(tree.order) == list(range(600)) and len(tree.levels[-1].radii) == 600
    for depth, (parent_level, child_level) in enumerate(
        zip(tree.levels, tree.levels[1:])
    ):
        assert set(parent_level.offsets) <= set(child_level.offsets)
        assert child_level.radii.max() <= 2.0**-depth + 2 * DISTANCE_TOLERANCE


@pytest.mark.parametrize("min_cosine", [-0.2, 0.93, 0.9999])
def test_traversal_yields_each_similar_pair_once(min_cosine):
    points = normalize_rows(make_clustered_embeddings(1200, 6))
    left = CoverTree.build(points[:700])
    right = CoverTree.build(points[700:])
    pair_counts = np.zeros((700, 500), int)
    num_blocks = 0
    for ranges in find_similar_ranges(left, right, min_cosine):
        for left_start, left_end, right_start, right_end in zip(*ranges):
            pair_counts[left_start:left_end, right_start:right_end] += 1
            num_blocks += 1
    assert (pair_counts == (left.points @ right.points.T >= min_cosine)).all()
    assert num_blocks < pair_counts.sum() / 2


def test_components_match_brute_force_on_edge_case_rows(spark):
    components_df = find_embedding_components(
        with_conflicting_columns(
            spark.createDataFrame(EDGE_CASE_ROWS, EMBEDDINGS_SCHEMA)
        )
    )
    assert sort_rows(components_df.collect()) == sort_rows(
        expected_components(EDGE_CASE_ROWS, 0.93)
    )


def test_partitioning_labels_into_cells_preserves_all_edges(spark):
    rows = [
        (n, vector, n % 7 // 5)
        for n, vector in enumerate(make_clustered_embeddings(700, 8).tolist())
    ]
    components_df = find_embedding_components(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), cell_rows=40
    )
    assert sort_rows(components_df.collect()) == sort_rows(
        expected_components(rows, 0.93)
    )


def test_dense_cluster_is_resolved_from_cell_radii_without_traversal(
    spark, monkeypatch
):
    monkeypatch.delattr("secondbite.llm.embedding_dedup._traversed")
    near_duplicates = 1 + 0.01 * np.random.default_rng(0).standard_normal((2000, 8))
    rows = [(n, vector, 0) for n, vector in enumerate(near_duplicates.tolist() * 2)]
    components_df = find_embedding_components(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), cell_rows=40
    )
    assert components_df.groupBy("n_links", "component_id").count().collect() == [
        (3999, 0, 4000)
    ]


def test_neighbours_match_brute_force_on_edge_case_rows(spark):
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_ROWS, EMBEDDINGS_SCHEMA)
    )
    actual = neighbours.search(
        materialize_to_parquet(neighbours.build_index(embeddings_df), "index"),
        embeddings_df,
    ).collect()
    vectors = {
        n: vector
        for n, vector, _ in EDGE_CASE_ROWS
        if n and is_valid_vector(vector) and len(vector) == 2
    }
    expected = []
    for query_id, query in vectors.items():
        candidates = sorted(
            (-np.dot(query, vectors[n]), n) for n in vectors if n != query_id
        )
        expected += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(candidates, 1)
        ]
    assert sorted(map(tuple, actual)) == sorted(expected)


@pytest.mark.parametrize("shape", ["random", "uneven lengths", "outliers", "clustered"])
def test_recall_across_multiple_shards(spark, shape):
    rng = np.random.default_rng(1)
    vectors = (
        make_clustered_embeddings(4500, 48)
        if shape == "clustered"
        else rng.standard_normal((4500, 48))
    )
    if shape == "uneven lengths":
        vectors *= rng.lognormal(0, 0.5, (4500, 1))
    if shape == "outliers":
        vectors[::401] *= 10_000
    embeddings_df = spark.createDataFrame(
        [(n, v, 0) for n, v in enumerate(vectors.tolist())], EMBEDDINGS_SCHEMA
    )
    index_df = materialize_to_parquet(
        neighbours.build_index(embeddings_df, shard_rows=2000), "index"
    )
    actual = neighbours.search(
        index_df, embeddings_df.filter("vec_id % 50 = 0")
    ).collect()
    assert index_df.selectExpr("count(*)", "sum(size(vec_ids))").first() == (3, 4500)
    assert (
        compute_recall_at_k(actual, dict(enumerate(vectors)), range(0, 4500, 50)) >= 0.9
    )


def test_empty_table(spark):
    empty_df = spark.createDataFrame([], EMBEDDINGS_SCHEMA)
    assert find_embedding_components(empty_df).collect() == []
    assert neighbours.search(neighbours.build_index(empty_df), empty_df).collect() == []


def test_queries_match_brute_force(spark, folder):
    rows = queries.embeddings(spark, folder).collect()
    actual = queries.embedding_near_duplicates(spark, folder).collect()
    assert sort_rows(actual) == sort_rows(expected_components(rows, 0.93))
    vectors = {
        row.vec_id: row.embedding for row in rows if is_valid_vector(row.embedding)
    }
    actual = queries.nearest_neighbours(spark, folder).collect()
    assert (
        compute_recall_at_k(actual, vectors, [n for n in vectors if n % 20 == 0])
        >= 0.99
    )
