"""Connected components by repeated graph contraction.

Each task contracts its own edges locally, and only cross-task connections are passed to the next level.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, least, lit, pmod, xxhash64

from cardiomill.llm.joins import salted_join
from cardiomill.runtime import checkpoint, ship_package

EDGES_PER_TASK = 500_000


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the connected component of each node from 0 to `num_nodes` - 1."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _contract_edges(
    edges: DataFrame, num_tasks: int, edges_per_task: int, level: int
) -> DataFrame:
    """Contract the edges within each partition and return (`node`, `root`) rows.

    Edges are partitioned by the smaller of their endpoint hashes, so adjacent edges tend to be co-located.
    """
    ship_package(edges.sparkSession)

    def compute_roots(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        nodes, endpoints = np.unique(
            np.hstack([np.stack(batch.columns) for batch in buffer]),
            return_inverse=True,
        )
        return pa.record_batch(
            {"node": nodes, "root": nodes[find_local_roots(len(nodes), *endpoints)]}
        )

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > 2 * edges_per_task:
                yield compute_roots(buffer)
                buffer = []
        if buffer:
            yield compute_roots(buffer)

    min_hash = least(*(xxhash64(lit(level), endpoint) for endpoint in edges.columns))
    return edges.repartitionById(
        num_tasks, pmod(min_hash, num_tasks).cast("int")
    ).mapInArrow(contract, "node long, root long")


def merge_roots(
    roots_df: DataFrame, edges_per_task: int = EDGES_PER_TASK, level: int = 0
) -> DataFrame:
    """Return one row per `node`, with the smallest node in its connected component as `root`.

    `roots_df` holds per-task results: each task maps the nodes it saw to the smallest node in their local component.
    A node with several roots links those roots together. These links form a smaller graph, which is contracted
    recursively.
    """
    nodes = checkpoint(
        roots_df.groupBy("node").agg(
            F.min("root").alias("root"), collect_set("root").alias("roots")
        )
    )
    root_edges = checkpoint(
        nodes.select("root", explode("roots").alias("other"))
        .filter("other != root")
        .distinct()
    )
    nodes = nodes.drop("roots")
    num_tasks = math.ceil(root_edges.count() / edges_per_task)
    if not num_tasks:
        return nodes
    merged = _contract_edges(root_edges, num_tasks, edges_per_task, level)
    if num_tasks > 1:
        merged = merge_roots(merged, edges_per_task, level + 1)
    root_mapping = checkpoint(
        nodes.groupBy("root").count().join(merged.toDF("root", "final"), "root", "left")
    )
    return salted_join(nodes, root_mapping, "root", "count", by="node").selectExpr(
        "node", "coalesce(final, root) as root"
    )
