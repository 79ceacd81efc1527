"""Connected components for many graphs, most of them small and some too large for one task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinweave.operators.joins import lookup, split_by_group_size
from spinweave.sources.scratch import materialize, collect_or_materialize


def connected_components(
    edges: DataFrame, graph_keys: Sequence[str], src: str, dst: str
) -> DataFrame:
    """Return one row per graph and integer `node`, with its `component` ID and component `size`.

    The component ID is the smallest node ID in the component. Edges are undirected and their
    columns must be non-null. Graphs that fit in one task are processed there after a single
    shuffle. Larger graphs are contracted with joins until they fit: each node merges into the
    neighbour with the smallest hash, which removes a constant fraction of the nodes per step,
    regardless of graph diameter.
    """
    typed_edges = edges.select(
        *graph_keys,
        F.col(src).cast("bigint").alias("a"),
        F.col(dst).cast("bigint").alias("b"),
    )
    return _compute_components(typed_edges, graph_keys, step=0)


def _compute_components(edges: DataFrame, keys: Sequence[str], step: int) -> DataFrame:
    regular_df, oversized_df = split_by_group_size(edges, keys)
    components = _solve_in_tasks(regular_df, keys)
    if oversized_df is None:
        return components
    return components.unionByName(_solve_by_contraction(oversized_df, keys, step))


def _solve_by_contraction(
    edges: DataFrame, keys: Sequence[str], step: int
) -> DataFrame:
    hub_sql = f"if(xxhash64(a, {step}) <= xxhash64(b, {step}), a, b) AS hub"
    hubs = materialize(
        edges.selectExpr(*keys, "explode(array(a, b)) AS node", hub_sql)
        .groupBy(*keys, "node")
        .agg(F.expr(f"min_by(hub, xxhash64(hub, {step})) AS hub"))
    )
    for endpoint in ("a", "b"):
        edges = lookup(
            edges, hubs.withColumnRenamed("node", endpoint), [*keys, endpoint]
        )
        edges = edges.withColumn(endpoint, F.col("hub")).drop("hub")
    hub_edges = edges.where("a != b").selectExpr(
        *keys, "least(a, b) a", "greatest(a, b) b"
    )
    hub_components = _compute_components(
        materialize(hub_edges.distinct()), keys, step + 1
    )

    labels = hub_components.selectExpr(*keys, "node AS hub", "component")
    members = materialize(
        lookup(hubs, labels, [*keys, "hub"]).selectExpr(
            *keys, "node", "coalesce(component, hub) AS label"
        )
    )
    component_stats = members.groupBy(*keys, "label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(
        members, collect_or_materialize(component_stats), [*keys, "label"]
    ).drop("label")


def _solve_in_tasks(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns("edges").append_column(
                "nodes", _label_graphs(batch["edges"])
            )

    grouped_df = edges.groupBy(*keys).agg(
        F.collect_list(F.struct("a", "b")).alias("edges")
    )
    nodes = F.lit(None).cast(
        "array<struct<node: bigint, component: bigint, size: bigint>>"
    )
    schema = grouped_df.select(*keys, nodes.alias("nodes")).schema
    return grouped_df.mapInArrow(label_batches, schema).select(*keys, F.inline("nodes"))


def _label_graphs(graphs: pa.ListArray) -> pa.ListArray:
    """Convert edge lists to labelled node lists, treating the batch as one disconnected graph."""
    edges = graphs.flatten()
    graph_indices = np.tile(graphs.value_parent_indices().to_numpy(), 2)
    node_ids, ranks = np.unique(
        np.concatenate([edges.field(name).to_numpy() for name in ("a", "b")]),
        return_inverse=True,
    )
    # Nodes are indexed by graph and then by ID, so a component's lowest index has its lowest ID.
    nodes, endpoints = np.unique(
        graph_indices * len(node_ids) + ranks, return_inverse=True
    )
    roots = label_components(*np.split(endpoints, 2), len(nodes))
    node_graph_indices, node_ranks = np.divmod(nodes, len(node_ids))
    members = pa.StructArray.from_arrays(
        [node_ids[node_ranks], node_ids[node_ranks[roots]], np.bincount(roots)[roots]],
        ["node", "component", "size"],
    )
    offsets = np.searchsorted(node_graph_indices, np.arange(len(graphs) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, members)


def label_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with the smallest index in its component, using vectorized union-find.

    Links each root to its smallest adjacent root and compresses paths, until no edge connects two
    different roots.
    """
    roots = np.arange(n_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, compressed_roots := roots[roots]):
            roots = compressed_roots
    return roots
