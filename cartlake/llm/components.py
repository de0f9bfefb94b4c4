"""Distributed connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each edge points from a node to a parent with a smaller id. Edges are only partitioned by the larger endpoint, which
each task emits once. This avoids skew: the members of a giant component are never shuffled to their root's task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from cartlake.llm.frames import store
from cartlake.operators.joins import join_summary

_EDGE_SCHEMA = "node bigint, parent bigint"
_MAX_BUFFERED_EDGES = 2**20


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each component to a star, with one edge from every non-root node to the component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = nodes != nodes[root]
    return nodes[has_parent], nodes[root[has_parent]]


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_buffer = [np.zeros((2, 0), np.int64)]
    n_pending = 0
    for batch in batches:
        edge_buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        n_pending += len(batch)
        if n_pending > max(_MAX_BUFFERED_EDGES, edge_buffer[0].shape[1]):
            edge_buffer = [np.stack(contract_to_stars(*np.hstack(edge_buffer)))]
            n_pending = 0
    yield pa.record_batch(
        list(contract_to_stars(*np.hstack(edge_buffer))), ["node", "parent"]
    )


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``input_edges_df`` must have two non-null bigint columns. Edge direction, duplicates and self-loops don't affect
    the result. Each iteration is materialized to truncate the lineage, so losing an executor only requires
    recomputing part of one iteration.
    """
    edges_df = store(input_edges_df.mapInArrow(_contract_partition, _EDGE_SCHEMA))
    while True:
        endpoints_df = edges_df.unionByName(
            edges_df.select(col("parent").alias("node")), allowMissingColumns=True
        )
        unconverged_df = store(
            endpoints_df.groupBy("node")
            .agg(F.min("parent").alias("grandparent"), count("*").alias("edge_count"))
            .filter("grandparent IS NOT NULL AND edge_count > 1")
            .select(col("node").alias("parent"), "grandparent")
        )
        if not unconverged_df.count():
            return edges_df.toDF("node", "root")
        reparented_df = edges_df.join(unconverged_df, "parent", "left").select(
            "node", coalesce("grandparent", "parent")
        )
        edges_df = store(
            reparented_df.repartition("node").mapInArrow(
                _contract_partition, _EDGE_SCHEMA
            )
        )


def with_component_id(
    members_df: DataFrame, roots_df: DataFrame, id_column: str
) -> DataFrame:
    """Join on ``node`` to add ``root`` and ``component_id``, the smallest ``id_column`` value in the component."""
    with_root_df = store(
        members_df.join(roots_df, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
    )
    component_ids_df = with_root_df.groupBy("root").agg(
        F.min(id_column).alias("component_id")
    )
    return join_summary(with_root_df, component_ids_df, ["root"])
