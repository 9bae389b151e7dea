"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubwright.functions.columns import record
from hubwright.operators.skew import lookup_join, lookup_columns
from hubwright.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node of an undirected edge list (a, b).

    Each component is labelled with one of its nodes. Each level merges every node into the member
    of its neighbourhood with the lowest hash, reseeded per level. This removes a constant fraction
    of the nodes regardless of topology, so the number of levels is logarithmic even for long
    chains, and fully contracted components drop out of later levels. The first level ranks nodes by
    value instead, which immediately resolves components whose minimum node is adjacent to all others.
    """
    mappings = []
    edges = materialize(edges.select("a", "b"), "edges")
    while not mappings or not edges.isEmpty():
        mapping = materialize(
            _merge_into_neighbours(edges, level=len(mappings)), "merged"
        )
        mappings.append(mapping)
        edges = materialize(_contract_edges(edges, mapping), "edges")

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping, labels.toDF("component", "outcome"), ["component"], "left"
        )
        labels = joined.select(
            "node", F.coalesce("outcome", "component").alias("component")
        )
    return labels


def _merge_into_neighbours(edges: DataFrame, level: int) -> DataFrame:
    def build_sort_key(node_col: str) -> Column:
        return record(rank=F.xxhash64(F.lit(level), node_col), node=node_col)

    if level:
        representative = F.min(F.least(build_sort_key("a"), build_sort_key("b")))[
            "node"
        ]
    else:
        representative = F.min(F.least("a", "b"))
    endpoints = edges.withColumn("node", F.explode(F.array("a", "b")))
    return endpoints.groupBy("node").agg(representative.alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map endpoints to their representatives, dropping self-loops and duplicate edges."""
    # Keep the original endpoints until both are replaced: salting cannot spread identical rows.
    endpoints = edges.withColumns({"new_a": F.col("a"), "new_b": F.col("b")})
    return (
        lookup_columns(endpoints, mapping, ["new_a", "new_b"])
        .filter(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
