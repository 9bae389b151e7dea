"""Near-duplicate clustering with MinHash LSH, without enumerating all pairs in a bucket.

Texts with identical shingle sets are deduplicated first. Each bucket is then treated as a star
graph, and only the edges from its hub to the other members are verified against the full sets.
This resolves a bucket of near-duplicates of any size with one comparison per member.

Buckets that still span several components are resolved exactly: each pair is already in the same
component, is compared, or is provably below the threshold. The star graphs therefore lose no
connectivity compared with checking every candidate pair.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from hubwright.llm.arrays import matrix_to_list_array, pack_lists
from hubwright.llm.corpus import (
    among,
    select_texts_with_unique_ids,
    deduplicate_by_id,
    find_connected_components,
    exclude_keys,
)
from hubwright.llm.minhash import (
    MinHashConfig,
    compute_band_buckets,
    build_shingle_sets,
)
from hubwright.llm.set_links import verify_star_edges, find_cross_group_links
from hubwright.llm.tasks import Columns, map_batches
from hubwright.operators.skew import lookup_join
from hubwright.sources.scratch import materialize


def find_near_duplicates(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster documents into connected components of similar pairs.

    Returns (doc_id, n_shingles, component_id, kept) for every document. Each component is labelled
    with its smallest id, and that document is kept. Words are compared after ASCII lowercasing.

    Null texts and texts with no words never match, even with each other. Long texts are shingled
    in full. Rows with a null id are dropped, and duplicate ids keep the greatest text. Other
    columns are ignored. Empty input produces empty output.
    """
    documents = select_texts_with_unique_ids(documents)
    sketches = materialize(_compute_sketches(documents, config), "sketches")
    duplicate_sets = materialize(_find_identical_sets(sketches), "equal-sets")
    members = materialize(
        _get_bucket_members(exclude_keys(sketches, duplicate_sets)), "bucket-members"
    )
    components = _cluster_candidates(documents, members, config)
    inherited = lookup_join(
        duplicate_sets,
        components.withColumnRenamed("doc_id", "original"),
        ["original"],
        "left",
    )
    components = components.union(
        inherited.select("doc_id", F.coalesce("component", "original"))
    )
    component_id = F.coalesce("component", "doc_id")
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all their columns."""
    duplicate_ids = (
        find_near_duplicates(documents, config).filter(~F.col("kept")).select("doc_id")
    )
    return exclude_keys(
        deduplicate_by_id(documents), materialize(duplicate_ids, "near-copies")
    )


def _compute_sketches(documents: DataFrame, config: MinHashConfig) -> DataFrame:
    """Compute each shingle set's size and, if non-empty, its 128-bit digest and LSH buckets."""

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = build_shingle_sets(batch["text"], config.shingle_words)
        sizes = np.diff(offsets)
        buckets = matrix_to_list_array(
            compute_band_buckets(shingles, sizes[sizes > 0], config)
        )
        shingle_sets = np.split(shingles, offsets[1:-1])
        return {
            "doc_id": batch["doc_id"],
            "size": sizes,
            "digest": [
                xxh3_128_digest(hashes) if len(hashes) else None
                for hashes in shingle_sets
            ],
            "buckets": buckets.take(
                pa.array(np.cumsum(sizes > 0) - 1, mask=sizes == 0)
            ),
        }

    schema = "doc_id BIGINT, size BIGINT, digest BINARY, buckets ARRAY<BIGINT>"
    return map_batches(documents, sketch_batch, schema)


def _find_identical_sets(sketches: DataFrame) -> DataFrame:
    """Return (doc_id, original), mapping each duplicate set to the smallest id with that set."""
    digests = sketches.select("doc_id", "digest").dropna()
    return (
        _filter_shared_keys(digests, "digest")
        .filter("doc_id != least")
        .select("doc_id", F.col("least").alias("original"))
    )


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    return _filter_shared_keys(
        sketches.select("doc_id", F.explode("buckets").alias("bucket")), "bucket"
    )


def _filter_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows with a non-unique key, adding its count (`holders`) and minimum id (`least`)."""
    key_stats = df.groupBy(key).agg(
        F.min("doc_id").alias("least"), F.count("*").alias("holders")
    )
    return lookup_join(
        df, materialize(key_stats.filter("holders > 1"), "shared-keys"), [key]
    )


def _cluster_candidates(
    documents: DataFrame, members: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return (doc_id, component) for every document that shares a bucket."""
    candidates = members.groupBy("doc_id").agg(F.sum("holders").alias("company"))
    candidates = materialize(candidates, "candidates")
    shingle_sets = materialize(
        _shingle_documents(among(documents, candidates), config), "sets"
    )
    bucket_edges = materialize(_build_star_edges(members, candidates), "spokes")
    edges = materialize(bucket_edges.select("doc_id", "hub").distinct(), "star-edges")
    labels = find_connected_components(verify_star_edges(edges, shingle_sets, config))
    components = _relabel_components(
        candidates.withColumn("component", F.col("doc_id")), labels
    )
    unresolved = materialize(
        _find_unresolved_members(bucket_edges, components), "unsettled"
    )
    if unresolved.isEmpty():
        return components
    return _relabel_components(
        components,
        find_connected_components(
            find_cross_group_links(unresolved, shingle_sets, config)
        ),
    )


def _shingle_documents(documents: DataFrame, config: MinHashConfig) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = build_shingle_sets(batch["text"], config.shingle_words)
        packed = pack_lists(shingles, offsets)
        return {"doc_id": batch["doc_id"], "size": np.diff(offsets), "shingles": packed}

    return map_batches(
        documents, shingle_batch, "doc_id BIGINT, size BIGINT, shingles BINARY"
    )


def _build_star_edges(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return (bucket, doc_id, hub) for each bucket member other than the hub.

    The hub is the member whose buckets have the largest total size (`company`). Among
    near-duplicates this is the least edited document, which most of the others are similar to.
    """
    hub = F.min(F.struct(-F.col("company"), "doc_id"))["doc_id"].alias("hub")
    hubs = materialize(
        members.join(candidates, "doc_id").groupBy("bucket").agg(hub), "hubs"
    )
    return lookup_join(members.select("bucket", "doc_id"), hubs, ["bucket"]).filter(
        "doc_id != hub"
    )


def _find_unresolved_members(
    bucket_edges: DataFrame, components: DataFrame
) -> DataFrame:
    """Return (site, doc_id, component) for buckets that span several components.

    `site` is the largest component in the bucket.
    """
    labelled_edges = bucket_edges.join(components, "doc_id")
    largest_component = F.max(F.struct("count", "component"))["component"]
    mixed_buckets = (
        labelled_edges.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(largest_component.alias("site"), F.count("*").alias("groups"))
        .filter("groups > 1")
    )
    members = lookup_join(
        labelled_edges,
        materialize(mixed_buckets, "mixed-buckets"),
        ["bucket"],
        census=bucket_edges,
    )
    return members.select("site", "doc_id", "component").distinct()


def _relabel_components(components: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply labels from `find_connected_components`, leaving unmatched components unchanged."""
    joined = lookup_join(
        components, labels.toDF("component", "name"), ["component"], "left"
    )
    relabelled = joined.select(
        "doc_id", F.coalesce("name", "component").alias("component")
    )
    return materialize(relabelled, "groups")
