"""Record linkage: group captures connected by shared listing numbers or URLs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from flatgauge.columns import ROW_ID
from flatgauge.frames import explode_records
from flatgauge.operators.groups import salted_join, with_group_minimum
from flatgauge.operators.tasks import pickle_module_by_value
from flatgauge.session import get_rows_per_task
from flatgauge.sources.scratch import stage

pickle_module_by_value(__name__)


def find_linked_groups(captures: DataFrame) -> DataFrame:
    """Return the minimum row ID (``group_seq``) and row count (``group_rows``) of each capture's group.

    Captures with the same listing number are first collapsed into one node. Only URLs shared by multiple nodes
    become edges, so the graph is much smaller than the table. Null keys never match.
    """
    keys_df = captures.select(ROW_ID, "ilan_no", "url")
    has_listing_number = col("ilan_no").isNotNull()
    numbered_df = with_group_minimum(
        keys_df.filter(has_listing_number), "ilan_no", ROW_ID, "node"
    )
    capture_nodes = stage(
        numbered_df.unionByName(
            keys_df.filter(~has_listing_number).withColumn("node", col(ROW_ID))
        ).drop("ilan_no")
    )

    url_nodes = with_group_minimum(
        capture_nodes.select("url", "node").dropna(), "url", "node", "first_node"
    )
    roots = connected_components(
        url_nodes.select(col("node").alias("a"), col("first_node").alias("b"))
    )

    nodes = (
        capture_nodes.groupBy("node")
        .agg(count("*").alias("node_rows"))
        .join(roots, "node", "left")
    )
    duplicate_nodes = stage(
        nodes.filter(col("root").isNotNull() | (col("node_rows") > 1))
    )
    linked_nodes = duplicate_nodes.filter(col("root").isNotNull())
    group_sizes = linked_nodes.groupBy("root").agg(
        F.sum("node_rows").alias("group_rows"), count("*").alias("key_rows")
    )
    isolated_nodes = duplicate_nodes.filter(col("root").isNull()).withColumn(
        "group_rows", col("node_rows")
    )
    node_groups = salted_join(
        linked_nodes, group_sizes, "root", spread_by="node"
    ).unionByName(isolated_nodes)

    capture_groups = salted_join(
        capture_nodes.drop("url"),
        node_groups.withColumnRenamed("node_rows", "key_rows"),
        "node",
        ROW_ID,
    )
    return capture_groups.select(
        ROW_ID,
        coalesce("root", "node").alias("group_seq"),
        coalesce("group_rows", lit(1)).alias("group_rows"),
    )


def connected_components(edges: DataFrame, level: int = 0) -> DataFrame:
    """Given edges (a, b), return (node, root) rows mapping each linked node to its component's minimum node ID.

    Each recursion level contracts every node into the neighbour with the lowest hash. This shrinks any graph, even a
    long chain, by a constant factor on average (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Once the remaining edges fit in a single task, they are resolved with union-find.
    """
    non_loop_edges = edges.filter(col("a") != col("b"))
    edges = stage(
        non_loop_edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )
    if edges.count() <= get_rows_per_task(edges.sparkSession):
        return edges.coalesce(1).mapInArrow(
            _local_connected_components, "node bigint, root bigint"
        )

    node_clusters = _merge_neighbours(edges, level)
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        clusters = node_clusters.select(
            col("node").alias(endpoint),
            col("cluster").alias(f"cluster_{endpoint}"),
            "key_rows",
        )
        edges = salted_join(edges, clusters, endpoint, spread_by=other_endpoint)
    cluster_components = connected_components(
        edges.select(col("cluster_a").alias("a"), col("cluster_b").alias("b")),
        level + 1,
    )

    cluster_sizes = node_clusters.groupBy("cluster").agg(count("*").alias("key_rows"))
    cluster_roots = cluster_sizes.join(
        cluster_components.withColumnRenamed("node", "cluster"), "cluster"
    )
    node_roots = salted_join(
        node_clusters.drop("key_rows"), cluster_roots, "cluster", spread_by="node"
    )
    return node_roots.select("node", coalesce("root", "cluster").alias("root"))


def _merge_neighbours(edges: DataFrame, level: int) -> DataFrame:
    """Return each ``node`` with its cluster's minimum node ID (``cluster``) and its degree (``key_rows``)."""

    def build_sort_key(node_col: str) -> Column:
        return struct(
            xxhash64(lit(level), node_col).alias("hash"), col(node_col).alias("node")
        )

    a, b = col("a"), col("b")
    directed_edges = edges.select(
        explode_records([{"node": a, "other": b}, {"node": b, "other": a}])
    )
    leader = F.min(least(build_sort_key("node"), build_sort_key("other")))["node"]
    nodes = stage(
        directed_edges.groupBy("node").agg(
            leader.alias("leader"), count("*").alias("key_rows")
        )
    )
    return stage(with_group_minimum(nodes, "leader", "node", "cluster").drop("leader"))


def _local_connected_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if edge_arrays:
        yield pa.record_batch(
            list(union_find(np.hstack(edge_arrays))), ["node", "root"]
        )


def union_find(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of a 2 x n edge array and the minimum node ID of each node's component.

    Repeatedly attaches each edge's higher root to its lower root and compresses paths until no edge spans two trees.
    """
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]
