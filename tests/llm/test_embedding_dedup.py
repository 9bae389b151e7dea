"""Tests for near-duplicate embedding detection against a brute-force all-pairs baseline."""

import numpy as np
import pytest

from hubwright.llm import embedding_dedup, queries
from hubwright.llm.embedding_dedup import SearchSettings, find_duplicate_vectors
from tests.comparing import run_sql, collect_sorted_tuples
from tests.llm.samples import find_connected_components

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    component_ids = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = zip(component_ids, adjacency.sum(axis=1))
    return sorted(
        (vec_id, degree, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, degree in degrees
    )


def make_embedding_rows(vectors: np.ndarray, labels: int = 1) -> list[tuple]:
    shuffled = np.random.default_rng(0).permutation(vectors).astype(np.float32).tolist()
    return [(vec_id, vector, vec_id % labels) for vec_id, vector in enumerate(shuffled)]


def generate_vectors_at_cosine(
    unit_vectors: np.ndarray, cosine: float, seed: int
) -> np.ndarray:
    """For each unit vector, generate a random one with the given cosine similarity to it."""
    orthogonal = np.random.default_rng(seed).standard_normal(unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def generate_cluster(size: int, pairwise_cosine: float, seed: int) -> np.ndarray:
    return generate_vectors_at_cosine(
        np.full((size, 64), 1 / 8), np.sqrt(pairwise_cosine), seed
    )


def test_sample_table_matches_brute_force(spark, sample_dir):
    rows = [tuple(row.values()) for row in run_sql(sample_dir, "FROM embeddings")]
    assert collect_sorted_tuples(
        queries.duplicate_embeddings(spark, sample_dir)
    ) == brute_force_dedup(rows)


@pytest.mark.usefixtures("as_if_large")
def test_counts_neighbors_in_clusters_larger_than_window(frame, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_SIDE", 50)
    normal = np.random.default_rng(1).standard_normal
    tight_cluster, loose_cluster = (
        normal(32) + stddev * normal((600, 32)) for stddev in (0.05, 0.2)
    )
    angles = np.arange(60)[:, None] * 0.05
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    duplicates = np.repeat([normal(32), loose_cluster[0], chain[0]], 100, axis=0)
    rows = make_embedding_rows(
        np.concatenate(
            [tight_cluster, loose_cluster, chain, duplicates, normal((500, 32))]
        ),
        labels=2,
    )
    result_df = find_duplicate_vectors(
        frame(VECTORS_SCHEMA, *rows), SearchSettings(window=32, passes=40)
    )
    assert collect_sorted_tuples(result_df) == brute_force_dedup(rows)


@pytest.mark.parametrize("common_direction", [0, 1])
def test_recall_just_above_similarity_threshold(frame, common_direction):
    normal = np.random.default_rng(2).standard_normal
    base_vectors = normal((2000, 64)) + common_direction * normal(64)
    orthogonal = normal((2000, 64))
    base_vectors /= np.linalg.norm(base_vectors, axis=1, keepdims=True)
    orthogonal -= (orthogonal * base_vectors).sum(axis=1, keepdims=True) * base_vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    cosine = np.tile([0.9301, 0.9299], 1000)[:, None]
    rows = make_embedding_rows(
        np.concatenate(
            [base_vectors, cosine * base_vectors + np.sqrt(1 - cosine**2) * orthogonal]
        )
    )
    actual = {
        row
        for row in collect_sorted_tuples(
            find_duplicate_vectors(frame(VECTORS_SCHEMA, *rows))
        )
        if row[1]
    }
    expected = {row for row in brute_force_dedup(rows) if row[1]}
    assert actual <= expected and len(actual) >= 0.98 * len(expected)


def test_recall_in_dense_cluster(frame):
    n_pairs = 5000
    base_vectors = generate_cluster(n_pairs, 0.8, seed=101)
    noise_vectors = np.random.default_rng(102).standard_normal((4 * n_pairs, 64))
    vectors = np.concatenate(
        [
            base_vectors,
            generate_vectors_at_cosine(base_vectors, 0.931, seed=103),
            noise_vectors,
        ]
    ).tolist()
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    component_ids = dict(
        collect_sorted_tuples(
            find_duplicate_vectors(frame(VECTORS_SCHEMA, *rows)),
            "vec_id",
            "component_id",
        )
    )
    assert (
        sum(
            component_ids[vec_id] == component_ids[vec_id + n_pairs]
            for vec_id in range(n_pairs)
        )
        >= 0.998 * n_pairs
    )


@pytest.mark.usefixtures("as_if_large")
def test_merges_components_split_by_dense_cluster(frame, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_SIDE", 100)
    base_vectors = generate_cluster(400, 0.89, seed=104)
    near_duplicates = generate_vectors_at_cosine(
        np.repeat(base_vectors[:1], 200, axis=0), 0.999, seed=105
    )
    rows = make_embedding_rows(
        np.concatenate(
            [
                base_vectors,
                generate_vectors_at_cosine(base_vectors, 0.94, seed=106),
                near_duplicates,
            ]
        )
    )
    result_df = find_duplicate_vectors(
        frame(VECTORS_SCHEMA, *rows), SearchSettings(window=8, passes=40)
    )
    assert collect_sorted_tuples(result_df) == brute_force_dedup(rows)


def test_invalid_vectors_have_no_matches(frame, with_clashing_columns):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(12, [1.0, 0.0], None), (13, [1.0, 0.0], None), (14, [1.0, 0.0, 0.0], 0)]
    rows += [
        (20, [1.0, 0.0], 0),
        (21, [1.0, -0.0], 0),
        (22, [3e38, 1.0], 0),
        (23, [1e-40, 0.0], 0),
    ]
    rows += [(20, [1.0, 0.0], 0), (None, [1.0, 0.0], 0)]
    result_df = find_duplicate_vectors(
        with_clashing_columns(frame(VECTORS_SCHEMA, *rows))
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(15)]
    assert collect_sorted_tuples(result_df) == singletons + [
        (vec_id, 3, 20, vec_id == 20) for vec_id in range(20, 24)
    ]
    assert find_duplicate_vectors(frame(VECTORS_SCHEMA)).isEmpty()
