"""Executor-side steps of the suffix sort: assigning buckets and radix-sorting each bucket.

A *window* is the first ``window`` bytes of a suffix. Its *anchor* is its minimizer: the lowest hash among its
substrings of ``gram`` bytes. Equal windows have equal anchors, and adjacent windows usually share an anchor, so a
whole *run* of windows can be shuffled to its bucket as one short string.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from landfall.llm import batches as B

MAX_CHUNK_LENGTH = 2**16
"""The maximum number of windows in a string passed to ``anchor_runs``, and the maximum window size in bytes."""

_HASH_BATCH_SIZE = 2**16
_SORT_BATCH_SIZE = 2**19
_POSITION_MASK = np.uint64(2**18 - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_ngrams(data: np.ndarray, gram: int) -> np.ndarray:
    """Hash the ``gram`` bytes starting at each position, doubling the hashed width at each step."""
    width = min(gram, 8)
    hashes = (
        B.sliding_uint64(data)[: len(data) - width + 1] << np.uint64(64 - 8 * width)
    ) * _HASH_MULTIPLIER
    while width < gram:
        step = min(width, gram - width)
        combined = hashes[:-step] >> np.uint64(31)
        combined ^= hashes[:-step]
        combined *= _HASH_MULTIPLIER
        combined += hashes[step:]
        hashes, width = combined, width + step
    return hashes


def _sliding_minimum(values: np.ndarray, span: int) -> np.ndarray:
    width = 1
    while width < span:
        step = min(width, span - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def _runs(
    chunks: pa.RecordBatch, window: int, gram: int, with_bytes: bool
) -> pa.RecordBatch:
    data, offsets = B.flatten_strings(chunks["bytes"])
    hashes = _hash_ngrams(data, gram)
    # Pack the position into the low bits so the minimum also gives its index. Ties resolve to the leftmost hash.
    minimizers = _sliding_minimum(
        hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64),
        window - gram + 1,
    )
    is_run_start = B.run_start_mask(minimizers)
    is_run_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    ends = offsets[1:] - window + 1
    rows = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts < ends[rows]
    starts, rows = starts[in_bounds], rows[in_bounds]
    anchors = hashes[minimizers[starts] & _POSITION_MASK].view(np.int64)

    # In periodic text, the same anchor recurs every few bytes. Merge these occurrences into runs of bounded length.
    first_indices = np.flatnonzero(
        B.run_start_mask(rows, anchors, (starts - offsets[rows]) // window)
    )
    occurrences = np.diff(first_indices, append=len(starts))
    starts, rows = starts[first_indices], rows[first_indices]
    window_counts = np.minimum(np.append(starts[1:], ends[-1]), ends[rows]) - starts
    doc_offsets = chunks["start"].to_numpy()[rows] + starts - offsets[rows]
    runs = {key: chunks[key].to_numpy()[rows] for key in ("id_key", "text_key")}
    runs |= {"anchor": anchors[first_indices], "start": doc_offsets.astype(np.int32)}
    if with_bytes:
        sizes = window_counts + window - 1
        runs["copies"] = chunks["copies"].to_numpy()[rows]
        return pa.record_batch(
            runs
            | {
                "bytes": B.to_binary_array(
                    data[B.ranges(starts, sizes)], B.sizes_to_offsets(sizes)
                )
            }
        )
    return pa.record_batch(
        runs
        | {
            "stop": (doc_offsets + window_counts).astype(np.int32),
            "sightings": occurrences,
        }
    )


def anchor_runs(
    batches: Iterator[pa.RecordBatch], window: int, gram: int, with_bytes: bool
) -> Iterator[pa.RecordBatch]:
    """Split text chunks (``id_key, text_key, start, bytes``) into runs of windows that share an anchor.

    If ``with_bytes`` is set, each run includes its text and inherits the ``copies`` of its chunk.
    """
    for batch in batches:
        for rows in B.chunk_slices(
            B.byte_lengths(batch["bytes"]), 16 * _HASH_BATCH_SIZE
        ):
            sub_batch = batch[rows]
            hash_slices = B.chunk_slices(
                B.byte_lengths(sub_batch["bytes"]), _HASH_BATCH_SIZE
            )
            yield pa.concat_batches(
                [
                    _runs(sub_batch[hash_slice], window, gram, with_bytes)
                    for hash_slice in hash_slices
                ]
            )


def find_tied_suffixes(
    data: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return the suffixes whose first ``depth`` bytes match another suffix in the same bucket.

    This is a most-significant-digit radix sort with eight-byte digits. Each pass sorts the groups that are still
    tied by their next digit; a suffix in a singleton group is fully sorted and is dropped from later passes.
    """
    all_digits = B.sliding_uint64(data).byteswap()
    is_group_start = B.run_start_mask(buckets)
    for offset in range(0, depth, 8):
        digits = all_digits[offset:][suffixes] >> np.uint64(
            8 * max(0, offset + 8 - depth)
        )
        digit_changed = B.run_start_mask(digits) & ~is_group_start
        if digit_changed.any():
            boundaries = np.append(np.flatnonzero(is_group_start), len(suffixes))
            groups_to_sort = np.unique(
                np.searchsorted(boundaries, np.flatnonzero(digit_changed)) - 1
            )
            sizes = boundaries[groups_to_sort + 1] - boundaries[groups_to_sort]
            indices = B.ranges(boundaries[groups_to_sort], sizes)
            sorted_indices = indices[
                np.lexsort((digits[indices], np.repeat(groups_to_sort, sizes)))
            ]
            suffixes = suffixes.copy()
            suffixes[indices], digits[indices] = (
                suffixes[sorted_indices],
                digits[sorted_indices],
            )
            is_group_start |= B.run_start_mask(digits)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        suffixes = suffixes[is_tied]
        is_group_start = is_group_start[is_tied]
    return suffixes


def unique_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Find the ranges of windows that occur only once, given distinct runs and their ``copies`` sorted by anchor."""
    for runs in B.rebatch_by_key(batches, "anchor", _SORT_BATCH_SIZE):
        data, offsets = B.flatten_strings(runs["bytes"])
        window_counts = np.diff(offsets) - window + 1
        suffixes = B.ranges(offsets[:-1], window_counts)
        is_unique = np.zeros(len(data), bool)
        is_unique[suffixes] = np.repeat(runs["copies"].to_numpy() == 1, window_counts)
        is_unique[
            find_tied_suffixes(
                data,
                suffixes,
                np.repeat(runs["anchor"].to_numpy(), window_counts),
                window,
            )
        ] = False

        starts, stops = (
            np.flatnonzero(np.diff(is_unique, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        shift = runs["start"].to_numpy()[rows] - offsets[rows]
        yield pa.record_batch(
            {key: runs[key].to_numpy()[rows] for key in ("id_key", "text_key")}
            | {
                "start": (starts + shift).astype(np.int32),
                "stop": (stops + shift).astype(np.int32),
            }
        )
