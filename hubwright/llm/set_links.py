"""Verify candidate links between documents against their full shingle sets.

`shingle_sets` has one (doc_id, size, shingles) row per document. Links are returned as (a, b) rows.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubwright.llm.arrays import parent_indices, unpack_lists
from hubwright.llm.corpus import among
from hubwright.llm.minhash import MinHashConfig, intersection_size
from hubwright.llm.tasks import Batches, Columns, map_batches, map_groups
from hubwright.llm.tiles import map_tiles
from hubwright.operators.skew import lookup_join
from hubwright.sources.scratch import materialize

# Average per-task budget for each side of a comparison: 32 MB of shingles, with a cap on set count.
SHINGLES_PER_SIDE = 2**22
SETS_PER_SIDE = 2**12

LINK_COLUMNS = "a BIGINT, b BIGINT"


def verify_star_edges(
    edges: DataFrame, shingle_sets: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return the (doc_id, hub) edges whose shingle sets meet the similarity threshold.

    Edges are hash-partitioned by `doc_id`, and each set is shuffled once to every partition that
    needs it. A hub is therefore replicated once per partition rather than once per edge.
    """

    def verify_partition(_: tuple, batches: Batches) -> Iterator[Columns]:
        hub_shingles = {}
        for batch in batches:
            links = []
            for row in batch.to_pylist():
                shingles = np.frombuffer(row["shingles"], np.uint64)
                if not row["is_spoke"]:
                    hub_shingles[row["doc_id"]] = shingles
                for hub in row["hubs"] or ():
                    if config.reached(
                        intersection_size(shingles, hub_shingles[hub]),
                        len(shingles),
                        len(hub_shingles[hub]),
                    ):
                        links.append((row["doc_id"], hub))
            yield _links_to_columns(links)

    hub_degrees = (
        edges.groupBy(F.col("hub").alias("doc_id")).count().join(shingle_sets, "doc_id")
    )
    (total_shingles,) = hub_degrees.agg(
        F.zeroifnull(F.sum(F.col("count") * F.col("size")))
    ).first()
    partition_id = F.pmod(
        F.xxhash64("doc_id"), max(ceil(total_shingles / SHINGLES_PER_SIDE), 1)
    )
    partitioned_edges = edges.withColumn("part", partition_id)
    hubs = partitioned_edges.select("part", F.col("hub").alias("doc_id")).distinct()
    spokes = partitioned_edges.groupBy("part", "doc_id").agg(
        F.collect_list("hub").alias("hubs")
    )
    assignments = hubs.unionByName(spokes, allowMissingColumns=True)
    assigned_sets = shingle_sets.join(assignments.hint("shuffle_hash"), "doc_id")
    assigned_sets = assigned_sets.withColumn("is_spoke", F.col("hubs").isNotNull())
    return map_groups(
        assigned_sets, ["part"], verify_partition, LINK_COLUMNS, order=["is_spoke"]
    )


def find_cross_group_links(
    members: DataFrame, shingle_sets: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return enough links to merge the components that contain similar documents.

    `members` has columns (site, doc_id, component). Comparisons are limited to a `site`, a block
    of candidates identified by its most common component. Members that provably overlap too little
    with other components are pruned first, in time linear in their length. This removes texts that
    only share a passage, as well as heavily edited copies. The few remaining members outside the
    site's main component are compared with every member of the site.
    """

    def compare_tile(
        probes: pa.RecordBatch, candidates: pa.RecordBatch
    ) -> Iterator[Columns]:
        sizes = candidates["size"].to_numpy()
        bounds = candidates["limit"].to_numpy()
        shingles, offsets = unpack_lists(candidates["shingles"], np.uint64)
        components = candidates["component"].to_numpy().copy()
        links = []
        probe_components = probes["component"].to_numpy().copy()
        for i, row in enumerate(probes.to_pylist()):
            probe_shingles = np.frombuffer(row["shingles"], np.uint64)
            component = probe_components[i]
            is_feasible = config.reached(
                np.minimum(row["limit"], bounds), len(probe_shingles), sizes
            )
            for j in np.flatnonzero(is_feasible & (components != component)):
                if components[j] == component:
                    continue
                overlap = intersection_size(
                    probe_shingles, shingles[offsets[j] : offsets[j + 1]]
                )
                if config.reached(overlap, len(probe_shingles), sizes[j]):
                    links.append((component, components[j]))
                    probe_components[probe_components == components[j]] = component
                    components[components == components[j]] = component
        yield _links_to_columns(links)

    doc_components = materialize(
        members.select("doc_id", "component").distinct(), "holders"
    )
    shingle_sets = among(shingle_sets, doc_components).join(
        doc_components.hint("shuffle_hash"), "doc_id"
    )
    shingle_sets = materialize(shingle_sets, "sets")
    overlap_bounds = materialize(
        _compute_overlap_bounds(shingle_sets, config), "overlap-limits"
    )
    site_members = members.select("site", "doc_id").join(overlap_bounds, "doc_id")
    min_sizes = materialize(
        site_members.groupBy("site").agg(F.min("size").alias("smallest")), "sites"
    )
    could_match = config.reached(F.col("limit"), F.col("size"), F.col("smallest"))
    site_members = materialize(
        lookup_join(site_members, min_sizes, ["site"]).filter(could_match),
        "site-members",
    )
    tile_fraction = F.greatest(
        F.col("size") / SHINGLES_PER_SIDE, F.lit(1 / SETS_PER_SIDE)
    )
    return map_tiles(
        shingle_sets.drop("size").join(site_members.hint("shuffle_hash"), "doc_id"),
        group="site",
        member="doc_id",
        is_row=F.col("component") != F.col("site"),
        share=tile_fraction,
        work=compare_tile,
        ddl=LINK_COLUMNS,
    )


def _compute_overlap_bounds(
    shingle_sets: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return (doc_id, size, limit), where `limit` counts shingles also found in other components.

    Sets that cannot meet the similarity threshold even with the smallest possible match are dropped.
    """

    def explode_shingles(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = unpack_lists(batch["shingles"], np.int64)
        parent_rows = batch.select(["doc_id", "component"]).take(
            parent_indices(np.diff(offsets))
        )
        return {
            "doc_id": parent_rows["doc_id"],
            "component": parent_rows["component"],
            "shingle": shingles,
        }

    postings = map_batches(
        shingle_sets,
        explode_shingles,
        "doc_id BIGINT, component BIGINT, shingle BIGINT",
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg((F.min("component") < F.max("component")).alias("crosses"))
        .filter("crosses")
    )
    shared_postings = lookup_join(
        postings,
        materialize(shared_shingles, "crossing-shingles"),
        ["shingle"],
        "left_semi",
    )
    overlap_bounds = shared_postings.groupBy("doc_id").agg(F.count("*").alias("limit"))
    could_match = config.reached(F.col("limit"), F.col("size"), F.col("limit"))
    return overlap_bounds.join(shingle_sets.select("doc_id", "size"), "doc_id").filter(
        could_match
    )


def _links_to_columns(links: list[tuple[int, int]]) -> Columns:
    return dict(zip("ab", np.array(links, np.int64).reshape(-1, 2).T))
