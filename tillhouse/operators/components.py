"""Connected components for graphs of any diameter.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), which converge in a number of iterations polylogarithmic in the path length. Between iterations,
each task runs union-find on the edges in its partition, so short paths converge early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.operators.joins import join_lookups
from tillhouse.sources.scratch import materialize


def connected_components(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node ID in its connected component.

    ``df`` is an edge list with two ``bigint`` columns. Roots do not get a row of their own. ``like`` is an optional
    stored table with one row per node, used to size intermediate output and avoid small files.
    """
    src, dst = df.columns
    edges_df = df.selectExpr(
        f"greatest({src}, {dst}) AS node", f"least({src}, {dst}) AS root"
    )
    while True:
        edges_df = materialize(
            _flatten_partitions(edges_df.filter("node != root").distinct()), like
        )
        if _has_converged(edges_df):
            return edges_df
        edges_df = _small_star(materialize(_large_star(edges_df), like))


def _get_min_roots(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    grandparents_df = _get_min_roots(edges_df).withColumnRenamed("node", "root")
    return join_lookups(edges_df, (grandparents_df, ["root"])).selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node, and all of its other roots, to its minimum root."""
    with_min_root_df = join_lookups(edges_df, (_get_min_roots(edges_df), ["node"]))
    return with_min_root_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (id, below)"
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        expr("count_if(below) AS roots"), expr("count(*) AS links")
    )
    return degrees_df.filter("roots > 0 AND links > 1").isEmpty()


def _flatten_partitions(edges_df: DataFrame) -> DataFrame:
    """Collapse each partition's edges into stars. Rebalancing bounds partition size, even for high-degree nodes."""

    def flatten(batches):
        import numpy as np
        import pyarrow as pa

        batches = list(batches)
        if not batches:
            return
        edge_table = pa.Table.from_batches(batches)
        node_ids, endpoints = np.unique(
            np.concatenate(
                [edge_table["node"].to_numpy(), edge_table["root"].to_numpy()]
            ),
            return_inverse=True,
        )
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(node_ids))
        while (parent[endpoints[0]] != parent[endpoints[1]]).any():
            np.minimum.at(
                parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
            )
            while (parent != parent[parent]).any():
                parent = parent[parent]
        is_child = parent != np.arange(len(node_ids))
        yield pa.record_batch(
            {"node": node_ids[is_child], "root": node_ids[parent[is_child]]}
        )

    return edges_df.hint("rebalance", "root").mapInArrow(
        flatten, "node bigint, root bigint"
    )
