"""Connected components for graphs of any size, including those with very high-degree nodes."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from siftline.operators.joins import LookupTable
from siftline.workspace import materialize_as_parquet

MAX_EDGES_PER_TASK = 1_000_000

Edges = tuple[np.ndarray, np.ndarray]


def connected_components(
    edges_df: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` rows for a graph given as ``(node, other)`` edges.

    ``component`` is the smallest reachable node, which has no output row of its own. Duplicate
    edges, self-loops and edges with a null endpoint are ignored.

    Each node takes its smallest neighbor as its parent, and the resulting trees are contracted into
    their roots. Every two rounds at least halve the number of connected nodes. Once at most
    ``max_edges_per_task`` edges remain, they are resolved in a single task.
    """
    endpoints = (
        greatest("node", "other").alias("node"),
        least("node", "other").alias("other"),
    )
    edges_df = materialize_as_parquet(
        edges_df.filter(col("node") != col("other")).select(*endpoints).distinct()
    )
    if edges_df.count() <= max_edges_per_task:
        return edges_df.coalesce(1).mapInArrow(
            _resolve_local_components, "node bigint, component bigint"
        )

    roots = _compress_paths(
        edges_df.groupBy("node").agg(F.min("other").alias("component"))
    )
    contracted_df = _relabel(_relabel(edges_df, "node", roots), "other", roots)
    root_components = LookupTable(
        connected_components(contracted_df, max_edges_per_task), ["node"]
    )
    return _relabel(roots.table, "component", root_components).unionByName(
        root_components.table
    )


def compute_spanning_edges(batches: Iterable[Edges]) -> Edges:
    """Reduce edge batches to one edge per non-root node, pointing to its smallest reachable node."""
    buffer = [(np.empty(0, np.int64),) * 2]
    edge_count = 0
    contracted_count = 0
    for batch in batches:
        buffer.append(batch)
        edge_count += len(batch[0])
        if edge_count > 2 * contracted_count + 100_000:
            buffer = [_contract_to_stars(buffer)]
            edge_count = contracted_count = len(buffer[0][0])
    return _contract_to_stars(buffer)


def _contract_to_stars(batches: list[Edges]) -> Edges:
    left_batches, right_batches = zip(*batches)
    nodes, node_indices = np.unique(
        np.concatenate([*left_batches, *right_batches]), return_inverse=True
    )
    left, right = np.split(node_indices, 2)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    is_non_root = nodes[parent] != nodes
    return nodes[is_non_root], nodes[parent[is_non_root]]


def _resolve_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = ((batch["node"].to_numpy(), batch["other"].to_numpy()) for batch in batches)
    yield pa.record_batch(
        list(compute_spanning_edges(edges)), names=["node", "component"]
    )


def _compress_paths(parents_df: DataFrame) -> LookupTable:
    """Apply pointer jumping until every node points directly to its root."""
    while True:
        lookup = LookupTable(parents_df, ["node"])
        targets_df = lookup.table.select(col("component").alias("node")).distinct()
        if targets_df.join(lookup.table, "node", "left_semi").isEmpty():
            return lookup
        parents_df = _relabel(lookup.table, "component", lookup)


def _relabel(pairs_df: DataFrame, column: str, labels: LookupTable) -> DataFrame:
    """Replace the nodes in one of two columns with their labels, leaving unlabeled nodes as is."""
    (other_column,) = set(pairs_df.columns) - {column}
    joined_df = labels.attach(
        pairs_df.select(col(other_column).alias("kept"), col(column).alias("node"))
    )
    return joined_df.select(
        col("kept").alias(other_column), coalesce("component", "node").alias(column)
    )
