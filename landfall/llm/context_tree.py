"""Bitwise context-tree weighting (CTW), computed from a table of byte n-gram counts.

A *gram* packs a byte and its ``depth`` preceding bytes into a little-endian integer. The byte is predicted bit by
bit, and each binary decision has its own context tree, with nodes for the last 0, 1, ... ``depth`` bytes. A node's
zero and one counts give a Krichevsky-Trofimov (KT) estimate ``Pe``, and its weighted probability is ``Pw = (Pe +
product of its children's Pw) / 2``. The next bit's probability mixes the node's own estimate, with weight
``Pe / (2 Pw)``, and that of the deeper context. The tree is not updated during scoring.

Subtrees are keyed by the last two context bytes. They are independent and weighted in parallel, and each holds at most
``256 ** (depth - 1)`` grams regardless of corpus size. Only the top two levels are collected to the driver.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from landfall.llm import batches as B
from landfall.runtime.scratch import Materializer

DEPTHS = range(2, 7)
_WEIGHTING_BATCH_SIZE = 2**22
_SUBTREE_RESULT_SCHEMA = """gram bigint, uses bigint, chances array<double>,
    node bigint, zeros double, ones double, weighted double"""


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in unique_values])[inverse]


class _TreeLevel:
    """The nodes at one depth. ``child_log_pw`` is the summed log ``Pw`` of each node's children, or None for leaves."""

    def __init__(
        self,
        zeros: np.ndarray,
        ones: np.ndarray,
        child_log_pw: np.ndarray | None = None,
    ):
        log_pe = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        self.zeros, self.ones = zeros, ones
        self.weighted = (
            log_pe
            if child_log_pw is None
            else np.logaddexp(log_pe, child_log_pw) - math.log(2)
        )
        self.own_share = (
            np.ones(len(zeros))
            if child_log_pw is None
            else np.exp(-np.logaddexp(0, child_log_pw - log_pe))
        )

    def summed(self, parents: np.ndarray) -> list[np.ndarray]:
        """Sum the zero counts, one counts and log ``Pw`` by parent index, giving the inputs of the parent level."""
        return [
            np.bincount(parents, values)
            for values in (self.zeros, self.ones, self.weighted)
        ]

    def mix(
        self, nodes: np.ndarray, bits: np.ndarray, child_probs: np.ndarray | float
    ) -> np.ndarray:
        """Return each bit's probability, mixing its node's KT estimate with that of the next deeper context."""
        zeros = self.zeros[nodes]
        ones = self.ones[nodes]
        weight = self.own_share[nodes]
        return (
            weight * (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
            + (1 - weight) * child_probs
        )


def _iter_bit_decisions(
    grams: np.ndarray, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each bit position in the predicted bytes, yield the preceding bits (with a leading sentinel 1) and the bit."""
    with_sentinel = grams >> 8 * depth | 256
    return (
        (with_sentinel >> shift + 1, with_sentinel >> shift & 1)
        for shift in reversed(range(8))
    )


def _compute_subtree_weights(
    batches: Iterator[pa.RecordBatch], depth: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield two row types: each gram's eight bit probabilities mixed over depths >= 2, and sums for depth-1 nodes.

    The probabilities are stored in ``chances``. A node id is its context followed by one byte for the decision.
    """

    def build_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
        n_rows = len(next(iter(columns.values())))
        return pa.record_batch(
            [columns.get(field.name, pa.nulls(n_rows, field.type)) for field in schema],
            schema,
        )

    for batch in B.rebatch_by_key(batches, "subtree", _WEIGHTING_BATCH_SIZE):
        grams = batch["gram"].to_numpy()
        counts = batch["count"].to_numpy()
        probs_by_bit = []
        for decisions, bits in _iter_bit_decisions(grams, depth):
            nodes, node_indices = np.unique(
                grams % 256**depth << 8 | decisions, return_inverse=True
            )
            sums = [
                np.bincount(node_indices, counts * (1 - bits)),
                np.bincount(node_indices, counts * bits),
            ]
            probs = 0.5
            for _ in range(depth - 1):
                level = _TreeLevel(*sums)
                probs = level.mix(node_indices, bits, probs)
                nodes, parents = np.unique(
                    nodes >> 16 << 8 | nodes & 255, return_inverse=True
                )
                sums = level.summed(parents)
                node_indices = parents[node_indices]
            probs_by_bit.append(probs)
            yield build_batch(node=nodes, zeros=sums[0], ones=sums[1], weighted=sums[2])
        probs_by_gram = B.to_list_array(
            np.stack(probs_by_bit, axis=1).ravel(), 8 * np.arange(len(grams) + 1)
        )
        yield build_batch(gram=grams, uses=batch["uses"], chances=probs_by_gram)


def _build_top_levels(subtrees: DataFrame) -> tuple[_TreeLevel, _TreeLevel]:
    """Build the levels at depths 1 and 0, which have at most 65,536 and 256 nodes respectively."""
    sums = (
        subtrees.where("node IS NOT NULL")
        .groupBy("node")
        .sum("zeros", "ones", "weighted")
        .toArrow()
    )
    nodes, *values = (column.to_numpy() for column in sums.columns)
    dense = np.zeros((3, 2**16))
    dense[:, nodes] = values
    first = _TreeLevel(*dense)
    return first, _TreeLevel(*first.summed(np.arange(2**16) & 255))


def _finalize_code_lengths(
    batches: Iterator[pa.RecordBatch], depth: int, first: _TreeLevel, root: _TreeLevel
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grams, subtree_probs = batch["gram"].to_numpy(), batch[
            "chances"
        ].flatten().to_numpy().reshape(-1, 8)
        last_byte = grams >> 8 * (depth - 1) & 255
        code_lengths = -sum(
            np.log2(
                root.mix(
                    decisions,
                    bits,
                    first.mix(last_byte << 8 | decisions, bits, child_probs),
                )
            )
            for (decisions, bits), child_probs in zip(
                _iter_bit_decisions(grams, depth), subtree_probs.T
            )
        )
        yield pa.record_batch(
            {"gram": grams, "uses": batch["uses"], "bits": code_lengths}
        )


def compute_code_lengths(grams: DataFrame, depth: int, keep: Materializer) -> DataFrame:
    """Map distinct ``gram, uses, count`` rows to ``gram, uses, bits``, where ``bits`` is the last byte's code length.

    ``count`` is the number of occurrences in the training data and may be 0. ``uses`` is passed through.
    """
    schema = DataType.fromDDL(_SUBTREE_RESULT_SCHEMA)
    subtrees = keep(
        grams.withColumn("subtree", shiftright("gram", 8 * (depth - 2)) % 2**16)
        .repartition("subtree")
        .sortWithinPartitions("subtree")
        .mapInArrow(
            partial(
                _compute_subtree_weights, depth=depth, schema=to_arrow_schema(schema)
            ),
            schema,
        )
    )
    first, root = _build_top_levels(subtrees)
    subtree_probs = subtrees.where("gram IS NOT NULL").select("gram", "uses", "chances")
    finalize = partial(_finalize_code_lengths, depth=depth, first=first, root=root)
    return subtree_probs.mapInArrow(finalize, "gram bigint, uses bigint, bits double")
