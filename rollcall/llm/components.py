"""Distributed connected components for graphs that do not fit on one machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from rollcall.llm.frames import Stage, lookup

EDGES_PER_TASK = 500_000


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Rewrite the edges so that each node points directly to the smallest node in its local component."""
    edges = pa.Table.from_batches(batches)
    nodes, (left, right) = np.unique(
        [edges["high"].to_numpy(), edges["low"].to_numpy()], return_inverse=True
    )
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    is_leaf = nodes[root] != nodes
    return pa.record_batch([nodes[is_leaf], nodes[root[is_leaf]]], ["high", "low"])


def _contract_partitions(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Contract the materialized edges locally within each partition, in chunks of about ``edges_per_task``."""

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, len(batch), edges_per_task):
                buffer.append(batch.slice(start, edges_per_task))
                if sum(map(len, buffer)) >= edges_per_task:
                    yield _contract_to_stars(buffer)
                    buffer = []
        if buffer:
            yield _contract_to_stars(buffer)

    return edges.coalesce(edges.count() // edges_per_task + 1).mapInArrow(
        contract_partition, "high long, low long"
    )


def _find_parents(edges: DataFrame, node_col: str, stage: Stage) -> DataFrame:
    return lookup(
        stage(
            edges.groupBy("high")
            .agg(F.min("low").alias("parent"))
            .withColumnRenamed("high", node_col)
        )
    )


def _large_star(edges: DataFrame, stage: Stage) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_find_parents(edges, "low", stage), "low", "left")
    return joined.select("high", coalesce("parent", "low").alias("low")).distinct()


def _small_star(edges: DataFrame, stage: Stage) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    joined = edges.join(_find_parents(edges, "high", stage), "high")
    return joined.select(child.alias("high"), col("parent").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter((col("is_high") == 1) & (col("degree") > 1)).count() == 0


def connected_components(
    edges: DataFrame, stage: Stage, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest reachable node ID. Root nodes are omitted.

    ``edges`` has two columns of node IDs. The large-star/small-star algorithm (Kiveris et al., 2014) converges in
    a roughly logarithmic number of rounds and never increases the edge count. Every step is materialized.
    """
    edges = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    while True:
        edges = stage(_contract_partitions(stage(edges), edges_per_task))
        if _has_converged(edges):
            return edges.toDF("node", "component")
        edges = _small_star(stage(_large_star(edges, stage)), stage)
