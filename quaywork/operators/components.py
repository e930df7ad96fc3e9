"""Find connected components of ids that are transitively linked by shared keys.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each iteration merges every node into its lowest-ranked neighbour by hash. This
removes a constant fraction of the nodes, so the iteration count is logarithmic in component size.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywork.operators.lookup import fits_broadcast, lookup_join
from quaywork.storage.scratch import ScratchSpace, MaterializedFrame


def build_edges_by_key(
    members: DataFrame, keys: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Build edges ``(a, b)`` that connect every ``id`` sharing the same non-null ``keys``.

    Each id is linked only to its key's minimum id, so n ids give n - 1 edges instead of all pairs.
    """
    members = members.select("id", *keys).dropna()
    id_ranges = members.groupBy(*keys).agg(
        F.min("id").alias("a"), F.max("id").alias("last")
    )
    shared_keys = scratch.store(
        id_ranges.filter(F.col("a") < F.col("last")).drop("last")
    )
    edges = lookup_join(members, shared_keys, keys).select("a", F.col("id").alias("b"))
    return edges.filter(F.col("a") != F.col("b"))


def find_connected_components(
    ids: DataFrame, edges: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add the ``group_id`` (minimum id) and ``group_size`` of each id's connected component."""
    labels = _component_labels(edges, scratch)
    components = labels.groupBy("label").agg(
        F.min("id").alias("group_id"), F.count("*").alias("group_size")
    )
    memberships = scratch.store(
        lookup_join(labels, scratch.store(components), ["label"]).drop("label")
    )
    singleton_defaults = {
        "group_id": F.coalesce("group_id", "id"),
        "group_size": F.coalesce("group_size", F.lit(1)),
    }
    return lookup_join(ids, memberships, ["id"]).withColumns(singleton_defaults)


def _component_labels(input_edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the ``id`` and component ``label`` of every id that is linked to another."""
    edges = scratch.store(_distinct_edges(input_edges))
    mappings: list[MaterializedFrame] = []
    while edges.count or not mappings:
        representatives = scratch.store(
            _choose_representatives(edges.rows, seed=len(mappings))
        )
        contracted = _relabel_nodes(
            _relabel_nodes(edges.rows, "a", representatives), "b", representatives
        )
        edges = scratch.store(_distinct_edges(contracted))
        mappings.append(representatives)

    labels = mappings[0].rows.toDF("id", "label")
    for representatives in mappings[1:]:
        labels = _relabel_nodes(labels, "label", representatives)
        if not fits_broadcast(representatives):
            labels = scratch.store(labels).rows
    return scratch.store(labels).rows


def _distinct_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``leader``: the lowest-ranked of itself and its neighbours.

    The first iteration ranks by id, which contracts every star graph from
    :func:`build_edges_by_key` in one step. Later iterations rank by hash, since a path of
    increasing ids would otherwise shrink by only one node per iteration.
    """

    def rank(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column) if seed else F.col(column)

    min_endpoint = F.when(rank("a") < rank("b"), F.col("a")).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("leader")
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", rank("leader")).alias("leader")
    )


def _relabel_nodes(
    df: DataFrame, column: str, representatives: MaterializedFrame
) -> DataFrame:
    """Replace each node in ``column`` with its representative; unmapped nodes are unchanged."""
    lookup = replace(
        representatives, rows=representatives.rows.withColumnRenamed("node", column)
    )
    joined = lookup_join(df, lookup, [column])
    return joined.withColumn(column, F.coalesce("leader", column)).drop("leader")
