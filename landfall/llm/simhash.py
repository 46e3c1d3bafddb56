"""SimHash near-duplicate detection, using an inverted index of fingerprint bytes and a count filter.

Fingerprints within Hamming distance ``d`` have the same byte in at least ``8 - d`` of their eight positions.
The index has a posting list for each position and byte value. Matching bytes are counted for each pair in a list,
pairs that reach the threshold are verified by Hamming distance, and tasks emit only a spanning forest of the matches.

There are only 2,048 posting lists, so a long one is first intersected with the lists of later positions, for as long
as the threshold guarantees another matching byte. Its members can then differ in only ``d`` bytes, and a matching pair
shares at least ``d`` of their nibbles, so a very long list is split further by nibble. With the default settings, no
list ends up with more than 65,536 members for any corpus, and the longer lists are compared in tiles.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, isnull, struct

from landfall.llm import batches as B
from landfall.llm.corpus import ROW_KEY, filter_kept_documents, row_key, text_bytes
from landfall.llm.postings import (
    Refinement,
    deal_tiles,
    filter_shared_lists,
    split_oversized_lists,
)
from landfall.operators.edge_merging import min_connected_nodes
from landfall.operators.graph import connected_components
from landfall.runtime.scratch import Materializer, materialize, workspace

_SEED = 42
_POSITIONS = 8
# Up to this many blocks, tiling replicates a member fewer times than splitting by nibble would.
_TILED_BLOCKS = 8
_SHINGLE_BATCH_SIZE = 2**19
_TALLY_BATCH_SIZE = 2**19


def _hash_shingles(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of every shingle, and the offsets of each text's hashes."""
    words = B.split_words(texts)
    data, word_starts = B.flatten_strings(
        pc.binary_join_element_wise(words.values, b"", b" ")
    )
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - shingle + 1, word_counts > 0)
    starts = B.ranges(words.offsets[:-1], shingle_counts)
    stops = np.minimum(starts + shingle, np.repeat(words.offsets[1:], shingle_counts))
    byte_slices = map(
        slice, memoryview(word_starts[starts]), memoryview(word_starts[stops] - 1)
    )
    hashes = map(
        xxhash.xxh64_intdigest,
        map(data.tobytes().lower().__getitem__, byte_slices),
        repeat(_SEED),
    )
    return np.fromiter(hashes, np.uint64, len(starts)).view(
        np.int64
    ), B.sizes_to_offsets(shingle_counts)


def _compute_fingerprints(texts: pa.Array, shingle: int) -> pa.Array:
    hashes, offsets = _hash_shingles(texts, shingle)
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(64):
        fingerprints |= (
            2 * B.run_sums(hashes >> bit & 1, offsets) > np.diff(offsets)
        ).astype(np.int64) << bit
    return pa.array(fingerprints)


def fingerprint(shingle: int = 4) -> Column:
    """Return the 64-bit SimHash of ``text`` as a bigint.

    The text is ASCII-lowercased, and each sequence of ``shingle`` words is hashed with XXH64; a shorter text is one
    shingle. A bit is set if it is set in more than half of the hashes, so a null text or one with no words gives 0.
    """
    return B.map_text_batches(
        partial(_compute_fingerprints, shingle=shingle),
        "bigint",
        text_bytes(),
        _SHINGLE_BATCH_SIZE,
    )


def _refine_by_next_band(
    postings: DataFrame,
    bits: int,
    is_first: bool,
    max_distance: int,
    keep: Materializer,
) -> DataFrame:
    """Re-key each member by its ``mask`` plus one more band of ``bits`` bits, after the last band of that width.

    A matching pair differs in at most ``max_distance`` bands, so at most that many unmasked bands are skipped.
    """
    start = 0 if is_first else f"position + {bits}"
    extended = (
        postings.selectExpr(
            "key",
            "member",
            "mask",
            f"explode(sequence({start}, 63, {bits})) AS position",
        )
        .filter(
            f"getbit(mask, position) = 0 AND bit_count(~(mask | shiftleft(-1L, position))) <= {bits * max_distance}"
        )
        .withColumn("mask", expr(f"mask | shiftleft({2**bits - 1}L, position)"))
    )
    return filter_shared_lists(
        extended.withColumn("key", expr("xxhash64(key, mask, member & mask)")), keep
    )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each tile's matching pairs, comparing every row with the one ``step`` rows ahead."""
    for batch in B.rebatch_by_key(batches, "tile", _TALLY_BATCH_SIZE):
        members = batch["member"].to_numpy()
        tiles = batch["tile"].to_numpy()
        tile_end = np.searchsorted(tiles, tiles, "right")
        nodes, node_indices = np.unique(members, return_inverse=True)
        roots = np.arange(len(nodes))
        left_rows = np.arange(len(members))
        step = 1
        while len(left_rows := left_rows[left_rows + step < tile_end[left_rows]]):
            differing_bits = (members[left_rows] ^ members[left_rows + step]).view(
                np.uint64
            )
            matching_bytes = np.bitwise_count(
                (differing_bits.view(np.uint8) == 0).view(np.uint64)
            )
            candidates = np.flatnonzero(matching_bytes >= _POSITIONS - max_distance)
            matches = left_rows[
                candidates[np.bitwise_count(differing_bits[candidates]) <= max_distance]
            ]
            a = roots[node_indices[matches]]
            b = roots[node_indices[matches + step]]
            if (a != b).any():
                roots = min_connected_nodes(a, b, len(nodes))[roots]
            step += 1
        is_merged = nodes[roots] != nodes
        yield pa.record_batch({"a": nodes[roots][is_merged], "b": nodes[is_merged]})


def _build_edges(
    fingerprints: DataFrame,
    max_distance: int,
    max_list: int,
    block_size: int,
    keep: Materializer,
) -> DataFrame:
    """Return edges ``a, b`` with the same connected components as the graph of all pairs within ``max_distance``."""

    def build_refinements(bits: int, num_bands: int, max_size: int) -> list[Refinement]:
        refine = partial(
            _refine_by_next_band, bits=bits, max_distance=max_distance, keep=keep
        )
        return [
            Refinement(partial(refine, is_first=i == 0), max_size)
            for i in range(num_bands)
        ]

    index_step, *byte_steps = build_refinements(8, _POSITIONS - max_distance, max_list)
    nibble_steps = build_refinements(4, max_distance, _TILED_BLOCKS * block_size)
    initial_postings = fingerprints.selectExpr(
        "0L AS key", "fingerprint AS member", "0L AS mask"
    ).distinct()
    postings = split_oversized_lists(
        index_step.divide(initial_postings), byte_steps + nibble_steps, keep
    )
    tiles = deal_tiles(postings.select("key", "member", "size"), block_size)
    return tiles.mapInArrow(
        partial(_find_spanning_edges, max_distance=max_distance), "a bigint, b bigint"
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 4,
    max_list: int = 128,
    block_size: int = 2048,
) -> DataFrame:
    """Assign each ``fingerprint`` to a connected ``component``, identified by one of its members.

    ``max_list`` and ``block_size`` only affect performance. Fingerprints that match no other are omitted.
    """
    if not 0 <= max_distance < _POSITIONS:
        raise ValueError(
            f"Fingerprints are sure to share a byte only up to 7 differing bits, not {max_distance}"
        )
    with workspace(fingerprints.sparkSession) as materialize_temp:
        edges = _build_edges(
            fingerprints, max_distance, max_list, block_size, materialize_temp
        )
        return materialize(connected_components(edges).toDF("fingerprint", "component"))


def _assign_representatives(
    docs: DataFrame, shingle: int, max_distance: int
) -> DataFrame:
    fingerprints = materialize(
        docs.select("doc_id", *row_key(), fingerprint(shingle).alias("fingerprint"))
    )
    members = fingerprints.join(
        cluster_fingerprints(fingerprints, max_distance), "fingerprint", "left"
    )
    members = members.withColumn("component", coalesce("component", "fingerprint"))
    representative = F.min(struct(isnull("doc_id").alias("no_id"), "doc_id", *ROW_KEY))
    return members.join(
        materialize(members.groupBy("component").agg(representative.alias("leader"))),
        "component",
    )


def find_near_duplicates(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the cluster.

    Null and blank texts have fingerprint 0 and are matched like any other; long texts are not truncated. Duplicate
    rows share a cluster. Null ids sort last, so ``component_id`` is null only if every id in the cluster is null.
    Other columns are ignored, and empty input gives empty output.
    """
    members = _assign_representatives(docs, shingle, max_distance)
    return members.selectExpr("doc_id", "fingerprint", "leader.doc_id AS component_id")


def drop_near_copies(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row with the smallest id from each ``find_near_duplicates`` cluster, preserving all columns."""
    is_representative = expr("id_key = leader.id_key AND text_key = leader.text_key")
    return filter_kept_documents(
        docs,
        _assign_representatives(docs, shingle, max_distance).withColumn(
            "kept", is_representative
        ),
    )
