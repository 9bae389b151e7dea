"""Near-duplicate embedding detection using sorted random projections (Charikar, STOC 2002).

Each pass sorts the vectors by a random-projection hash and compares them within a sliding window.
Vectors that share a hash prefix form a bucket. If a bucket is larger than the window, its
components are compared exhaustively so that no links between them are missed. Verified pairs from
all passes are merged into connected components, and links are then counted exactly within each
component.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import acos, cos

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubwright.llm.arrays import matrix_to_list_array
from hubwright.llm.corpus import deduplicate_by_id, find_connected_components
from hubwright.llm.tasks import (
    Batches,
    Columns,
    split_batch_by_keys,
    map_batches,
    map_groups,
)
from hubwright.llm.tiles import map_tiles
from hubwright.llm.vectors import (
    HASH_BITS,
    bucket_bits,
    find_component_min_ids,
    find_neighbour_links,
    passes_needed,
    compute_projection_keys,
    normalize_embeddings,
)
from hubwright.operators.ordering import number_rows
from hubwright.operators.skew import lookup_join
from hubwright.sources.scratch import materialize

WINDOWS_PER_BLOCK = 16
TILE_SIDE = 2048

# Well above cosine rounding error, so the angle bounds still hold in floating point.
COSINE_MARGIN = 1e-9


@dataclass(frozen=True)
class SearchSettings:
    """Settings for linking vectors whose cosine similarity is at least `threshold`.

    Unless `passes` is set, it is chosen to achieve `recall` for pairs at the threshold, regardless
    of the data distribution. Recall is higher for more similar pairs. A dense cluster of unlinked
    vectors takes time quadratic in its size, distributed across tasks.
    """

    threshold: float = 0.93
    window: int = 128
    recall: float = 0.999
    passes: int | None = None

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and self.window > 0):
            raise ValueError(f"Cannot search with {self}")


def find_duplicate_vectors(
    embeddings: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Group (vec_id, embedding, label) rows into components of similar vectors within each label.

    Returns (vec_id, n_links, component_id, kept) for every vector. Each component is identified by
    its smallest id, and that vector is kept. Cosine similarity is computed in double precision,
    and hash ties are broken by id.

    A vector has no links if its label is null, or if it is null, empty, zero or contains a null
    or non-finite element. Vectors of different dimensions are not compared. Rows with a null id
    are dropped, and duplicate ids are resolved by keeping the greatest vector. Other columns are
    ignored. Empty input produces empty output.
    """
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label"
    )
    rows = deduplicate_by_id(rows, "vec_id", "embedding")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_non_zero = F.exists("embedding", lambda value: value != 0)
    valid_rows = rows.filter(F.col("label").isNotNull() & is_finite & is_non_zero)
    dedup_keys = ["label", "embedding"]
    nodes = valid_rows.groupBy(*dedup_keys).agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    nodes = materialize(nodes, "distinct-vectors")
    components = _find_components(nodes, settings)
    component_vectors = materialize(
        nodes.drop("label").join(components, "node"), "grouped-vectors"
    )
    link_counts = nodes.join(
        _count_neighbours(component_vectors, settings.threshold), "node", "left"
    ).select(
        *dedup_keys,
        (F.coalesce("neighbours", "copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component"),
    )
    linked_rows = lookup_join(
        valid_rows, link_counts.filter("n_links > 0"), dedup_keys
    ).drop(*dedup_keys)
    component = F.coalesce("component", "vec_id")
    return rows.join(linked_rows, "vec_id", "left").select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )


def _find_components(nodes: DataFrame, settings: SearchSettings) -> DataFrame:
    """Return (node, component) for each vector linked to at least one other."""

    def hash_vectors(batch: pa.RecordBatch) -> Columns:
        keys = matrix_to_list_array(compute_projection_keys(batch["embedding"], passes))
        return {"node": batch["node"], "scope": batch["scope"], "keys": keys}

    scope = F.concat_ws(":", F.size("embedding"), F.col("label").cast("string"))
    nodes = nodes.select("node", scope.alias("scope"), "embedding")
    (max_scope_size,) = (
        nodes.groupBy("scope").count().agg(F.zeroifnull(F.max("count"))).first()
    )
    bits = bucket_bits(max_scope_size, settings.window)
    passes = settings.passes or passes_needed(
        bits, acos(settings.threshold), settings.recall
    )
    hashed = map_batches(
        nodes, hash_vectors, "node BIGINT, scope STRING, keys ARRAY<BIGINT>"
    )
    keys = hashed.select("node", "scope", F.posexplode("keys").alias("pass", "key"))
    ranked = number_rows(
        keys, ["pass", "scope", "key", "node"], "rank", start=settings.window
    )
    components = materialize(
        find_connected_components(_find_window_edges(nodes, ranked, settings)),
        "window-groups",
    )
    unresolved_buckets = materialize(
        _find_unresolved_buckets(ranked, components, bits, settings.window), "crowds"
    )
    if unresolved_buckets.isEmpty():
        return components
    bucket_edges = materialize(
        _find_bucket_edges(nodes, unresolved_buckets, settings.threshold), "crowd-links"
    )
    return (
        components
        if bucket_edges.isEmpty()
        else find_connected_components(bucket_edges.union(components))
    )


def _find_window_edges(
    nodes: DataFrame, ranked: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Return spanning edges (a, b) for the verified pairs, at most one per vector per pass.

    Only the keys are sorted. The ranks are then split into blocks that overlap by one window, and
    each vector is shuffled to its blocks, so the result is independent of Spark's partitioning.
    """

    def compare_block(_: tuple, batches: Batches) -> Iterator[Columns]:
        for run in split_batch_by_keys(pa.concat_batches(batches), ["pass", "scope"]):
            links = find_neighbour_links(
                normalize_embeddings(run["embedding"]),
                settings.window,
                settings.threshold,
            )
            yield _spanning_edges(run["node"].to_numpy(), links)

    node_ranks = ranked.groupBy("node").agg(
        F.collect_list(F.struct("pass", "rank")).alias("places")
    )
    block_rows = WINDOWS_PER_BLOCK * settings.window
    block_ids = (
        F.floor((F.col("rank") - offset) / block_rows)
        for offset in (0, settings.window)
    )
    block_vectors = (
        nodes.join(node_ranks, "node")
        .select(*nodes.columns, F.inline("places"))
        .withColumn("block", F.explode(F.array_distinct(F.array(*block_ids))))
    )
    return map_groups(
        block_vectors, ["block"], compare_block, "a BIGINT, b BIGINT", order=["rank"]
    ).distinct()


def _find_unresolved_buckets(
    ranked: DataFrame, components: DataFrame, bits: int, window: int
) -> DataFrame:
    """Return (bucket, node, component, outsider) for buckets where the window may miss links.

    These buckets are larger than the window and contain multiple components. `outsider` flags
    vectors outside the component with the most vectors in the bucket.
    """
    bucket_keys = ["pass", "scope", "prefix"]
    prefixed = ranked.withColumn("prefix", F.shiftright("key", HASH_BITS - bits))
    sizes = prefixed.groupBy(*bucket_keys).agg(
        F.min("rank").alias("bucket"), F.count("*").alias("size")
    )
    oversized_buckets = materialize(
        sizes.filter(F.col("size") > window + 1), "crowded-buckets"
    )
    members = (
        lookup_join(prefixed, oversized_buckets, bucket_keys)
        .join(components, "node", "left")
        .select("bucket", "node", F.coalesce("component", "node").alias("component"))
    )
    members = materialize(members, "bucket-members")
    mixed_buckets = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("component", "count").alias("largest"),
            F.count("*").alias("groups"),
        )
        .filter("groups > 1")
    )
    members = lookup_join(
        members, materialize(mixed_buckets, "mixed-buckets"), ["bucket"]
    )
    is_outside_largest = F.col("component") != F.col("largest")
    return members.select(
        "bucket", "node", "component", is_outside_largest.alias("outsider")
    )


def _find_bucket_edges(
    nodes: DataFrame, unresolved_buckets: DataFrame, threshold: float
) -> DataFrame:
    """Return edges (a, b) connecting components that have a similar pair in the same bucket.

    Only vectors outside the largest component are compared with the whole bucket, which avoids
    comparing a large cluster of near-duplicates with itself.
    """

    def compare_tile(
        queries: pa.RecordBatch, candidates: pa.RecordBatch
    ) -> Iterator[Columns]:
        is_similar = (
            normalize_embeddings(queries["embedding"])
            @ normalize_embeddings(candidates["embedding"]).T
            >= threshold
        )
        query_components = queries["component"].to_numpy()
        candidate_components = candidates["component"].to_numpy()
        links = np.argwhere(
            is_similar & (query_components[:, None] != candidate_components)
        ) + [0, len(query_components)]
        yield _spanning_edges(
            np.concatenate([query_components, candidate_components]), links.T
        )

    return map_tiles(
        unresolved_buckets.join(nodes.drop("scope"), "node"),
        group="bucket",
        member="node",
        is_row=F.col("outsider"),
        share=F.lit(1 / TILE_SIDE),
        work=compare_tile,
        ddl="a BIGINT, b BIGINT",
    ).distinct()


def _spanning_edges(ids: np.ndarray, links: np.ndarray) -> Columns:
    """Return edges from each component's minimum id to its other ids, given links between rows."""
    min_ids = find_component_min_ids(ids, links)
    return {"a": min_ids[min_ids != ids], "b": ids[min_ids != ids]}


def _count_neighbours(component_vectors: DataFrame, threshold: float) -> DataFrame:
    """Return (node, component, neighbours), counting similar rows in the component, self included.

    Vectors within half the threshold angle of the centroid form the component's core. By the
    triangle inequality they are all similar to each other, so core-to-core comparisons are skipped.
    """

    def count_tile_neighbours(
        queries: pa.RecordBatch, candidates: pa.RecordBatch
    ) -> Iterator[Columns]:
        is_similar = (
            normalize_embeddings(queries["embedding"])
            @ normalize_embeddings(candidates["embedding"]).T
            >= threshold
        )
        is_similar |= (
            queries["node"].to_numpy()[:, None] == candidates["node"].to_numpy()
        )
        query_counts = is_similar @ candidates["copies"].to_numpy()
        core_counts = (
            queries["copies"].to_numpy() @ is_similar * np.asarray(candidates["core"])
        )
        for batch, counts in ((queries, query_counts), (candidates, core_counts)):
            yield {
                "node": batch["node"],
                "component": batch["component"],
                "neighbours": counts,
            }

    is_core = (
        _dot(_l2_normalise("embedding"), _l2_normalise("mean"))
        >= cos(acos(threshold) / 2) + COSINE_MARGIN
    )
    vectors = lookup_join(
        component_vectors,
        materialize(_compute_centroids(component_vectors), "means"),
        ["component"],
    )
    vectors = vectors.withColumn("core", is_core.eqNullSafe(True)).drop("mean")
    vectors = materialize(vectors, "placed-vectors")
    core = vectors.filter("core").select("node", "component", "copies")
    core_sizes = materialize(
        core.groupBy("component").agg(F.sum("copies").alias("neighbours")), "cores"
    )
    tile_counts = map_tiles(
        vectors,
        group="component",
        member="node",
        is_row=~F.col("core"),
        share=F.lit(1 / TILE_SIDE),
        work=count_tile_neighbours,
        ddl="node BIGINT, component BIGINT, neighbours BIGINT",
    )
    partial_counts = tile_counts.unionByName(
        lookup_join(core.drop("copies"), core_sizes, ["component"])
    )
    return partial_counts.groupBy("node", "component").agg(
        F.sum("neighbours").alias("neighbours")
    )


def _compute_centroids(component_vectors: DataFrame) -> DataFrame:
    """Compute each component's mean direction, summing per axis so no task holds a component."""
    values = component_vectors.select(
        "component", F.posexplode(_l2_normalise("embedding")).alias("axis", "value")
    )
    sums = values.groupBy("component", "axis").agg(F.sum("value").alias("value"))
    centroid = F.sort_array(F.collect_list(F.struct("axis", "value")))["value"]
    return sums.groupBy("component").agg(centroid.alias("mean"))


def _l2_normalise(vector_col: str) -> Column:
    values = F.col(vector_col).cast("array<double>")
    return F.aggregate(
        values,
        F.lit(0.0),
        lambda norm, value: F.hypot(norm, value),
        lambda norm: F.transform(values, lambda value: F.try_divide(value, norm)),
    )


def _dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)
