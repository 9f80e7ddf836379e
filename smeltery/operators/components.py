"""Connected components of a graph of any size and diameter.

The algorithm alternates large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). Neither step increases the edge count, and the number of iterations
grows logarithmically rather than linearly with path length.

Throughout this module, an edge points from a ``node`` to a ``root`` with a smaller id.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count

from smeltery.operators.skew import add_group_aggregate
from smeltery.scratch import scratch_table

# Maximum number of Arrow batches of edges that a task holds in memory at a time.
_BATCHES_IN_MEMORY = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest reachable id.

    Root nodes have no row of their own in the result.
    """
    valid_edges = edges.toDF("a", "b").filter("a != b")
    forest = scratch_table(
        _compress_paths_in_partitions(valid_edges.selectExpr("bigint(a)", "bigint(b)"))
    )
    while not _is_star_forest(forest):
        forest = scratch_table(_small_star(_large_star(forest)))
    return forest


def _compress_paths_in_partitions(edges: DataFrame) -> DataFrame:
    """Compress partition-local paths into stars to reduce the number of global iterations."""

    def compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_IN_MEMORY):
            endpoints = np.stack(
                [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            )
            ids, indices = np.unique(endpoints, return_inverse=True)
            pairs = indices.reshape(endpoints.shape)
            root = np.arange(len(ids))
            while (root[pairs[0]] != root[pairs[1]]).any():
                np.minimum.at(root, root[pairs].max(axis=0), root[pairs].min(axis=0))
                while (root != root[root]).any():
                    root = root[root]
            is_child = ids != ids[root]
            yield pa.record_batch({"node": ids[is_child], "root": ids[root][is_child]})

    return edges.mapInArrow(compress_paths, "node bigint, root bigint")


def _add_min_neighbour(edges: DataFrame) -> DataFrame:
    return add_group_aggregate(
        edges, ["node"], "least", F.min, "root", spread_by="root"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, root, root, node) AS (node, root)"
    )
    larger_neighbours = _add_min_neighbour(symmetric_edges).filter("root > node")
    return larger_neighbours.selectExpr(
        "root AS node", "least(node, least) AS root"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    relinked_edges = _add_min_neighbour(edges).selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )
    return relinked_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one root and no children of its own."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, hangs)")
    violates_star = bool_or("hangs") & (count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
