"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Before each round, tasks locally contract bounded chunks of edges into stars, which eliminates most rounds.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from yearwise.llm.batches import Batches, coalesce_batches
from yearwise.llm.corpus import prepare_for_skew_join
from yearwise.sources.scratch import materialize

LINKS_PER_TASK = 500_000


def _local_stars(batches: Batches) -> Batches:
    """Replace each bounded chunk of edges with star graphs that preserve its connectivity."""
    for chunk in coalesce_batches(batches, LINKS_PER_TASK):
        edges = np.array([column.to_numpy() for column in chunk.columns])
        nodes, endpoints = np.unique(edges, return_inverse=True)
        roots = np.arange(len(nodes))
        while ((root_pairs := roots[endpoints])[0] != root_pairs[1]).any():
            np.minimum.at(roots, root_pairs.max(axis=0), root_pairs.min(axis=0))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
        children = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes[children], "parent": nodes[roots[children]]}
        )


def _contract_edges(edges: DataFrame) -> DataFrame:
    edges = materialize(edges)
    coalesced = edges.coalesce(edges.count() // LINKS_PER_TASK + 1)
    return materialize(coalesced.mapInArrow(_local_stars, "node long, parent long"))


def _with_min_parent(edges: DataFrame) -> DataFrame:
    return edges.join(
        prepare_for_skew_join(
            edges.groupBy("node").agg(F.min("parent").alias("least"))
        ),
        "node",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional = _with_min_parent(edges.union(edges.select("parent", "node")))
    return bidirectional.where("parent > node").selectExpr(
        "parent AS node", "least(least, node) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return _with_min_parent(edges).selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (node, parents)")
    is_unconverged = (F.sum("parents") > 0) & (count("*") > 1)
    return (
        not endpoints.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .where("unsettled")
        .count()
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with the smallest node in its component as ``parent``.

    ``input_edges`` must have two non-null integer columns. The number of rounds grows with the logarithm
    of the longest path, and no step collects a whole component or a node's neighbours in one task.
    """
    edges = _contract_edges(
        input_edges.toDF("node", "parent").selectExpr("bigint(node)", "bigint(parent)")
    )
    while not _has_converged(edges):
        edges = _contract_edges(_small_star(_large_star(edges)).distinct())
    return edges
