"""Executor-side step of connected components: finding components within a single partition."""

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limits each merge to a million edges at Spark's default Arrow batch size, regardless of partition size.
_BATCHES_PER_MERGE = 100


def min_connected_nodes(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node ID in each node's component, for nodes 0 to ``num_nodes - 1``."""
    root = np.arange(num_nodes)
    while not np.array_equal(root[a], root[b]):
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def local_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each chunk of edges ``a, b, rank_a, rank_b``, map every node to the minimum-rank node in its component."""
    while chunk := list(islice(batches, _BATCHES_PER_MERGE)):
        a, b, rank_a, rank_b = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        nodes, first_indices, endpoints = np.unique(
            np.concatenate([a, b]), return_index=True, return_inverse=True
        )
        ranks = np.concatenate([rank_a, rank_b])[first_indices]
        rank_order = np.argsort(ranks)
        nodes = nodes[rank_order]
        ranks = ranks[rank_order]
        endpoints = np.argsort(rank_order)[endpoints]
        leader = min_connected_nodes(
            endpoints[: len(a)], endpoints[len(a) :], len(nodes)
        )
        yield pa.record_batch(
            {"node": nodes, "leader": nodes[leader], "rank": ranks[leader]}
        )
