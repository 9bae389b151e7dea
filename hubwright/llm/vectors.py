"""Cosine similarity and locality-sensitive hashing (LSH) for a batch of vectors."""

from math import ceil, log, log1p, log2, pi

import numpy as np
import pyarrow as pa

HASH_BITS = 48
ROWS_PER_BLOCK = 256


def normalize_embeddings(embeddings: pa.Array) -> np.ndarray:
    """Return a matrix of unit row vectors. Inputs must be finite, non-zero and of equal dimension."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def compute_projection_keys(embeddings: pa.Array, n_passes: int) -> np.ndarray:
    """Compute a random-hyperplane LSH key of `HASH_BITS` bits for each vector and pass."""
    dimensions = embeddings.value_lengths().to_numpy()
    keys = np.zeros((len(embeddings), n_passes), np.int64)
    for dimension in np.unique(dimensions):
        rows = np.flatnonzero(dimensions == dimension)
        unit_vectors = normalize_embeddings(embeddings.take(rows))
        for pass_index in range(n_passes):
            hyperplanes = np.random.default_rng(pass_index).standard_normal(
                (dimension, HASH_BITS)
            )
            keys[rows, pass_index] = (unit_vectors @ hyperplanes > 0) @ (
                1 << np.arange(HASH_BITS)
            )
    return keys


def bucket_bits(n_vectors: int, window_size: int) -> int:
    """Return the number of leading key bits that define an LSH bucket.

    For uniformly distributed vectors, a prefix of log2(n_vectors / window_size) bits gives about
    `window_size` vectors per bucket. One extra bit adds headroom so few buckets exceed the window.
    """
    return ceil(log2(n_vectors / window_size)) + 1 if n_vectors > window_size + 1 else 0


def passes_needed(n_bits: int, angle: float, recall: float) -> int:
    """Return the passes needed for a pair at `angle` to share a bucket with probability `recall`.

    Each bit matches with probability 1 - angle / pi, regardless of the other vectors.
    """
    collision_prob = (1 - angle / pi) ** n_bits
    return ceil(log(1 - recall) / log1p(-collision_prob)) if collision_prob < 1 else 1


def find_neighbour_links(
    unit_vectors: np.ndarray, window_size: int, threshold: float
) -> np.ndarray:
    """Return similar pairs at most `window_size` rows apart, as a (2, n) array of row indices."""
    links = []
    for start in range(0, len(unit_vectors), ROWS_PER_BLOCK):
        end = start + ROWS_PER_BLOCK
        pairs = np.argwhere(
            unit_vectors[start:end] @ unit_vectors[start : end + window_size].T
            >= threshold
        )
        row_distance = pairs[:, 1] - pairs[:, 0]
        links.append(pairs[(row_distance > 0) & (row_distance <= window_size)] + start)
    return np.concatenate(links).T


def find_component_min_ids(ids: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Return the minimum id in each row's connected component."""
    sorted_ids, rank = np.unique(ids, return_inverse=True)
    parent = np.arange(len(sorted_ids))
    endpoints = rank[links]
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        endpoints = parent[endpoints]
    return sorted_ids[parent[rank]]
