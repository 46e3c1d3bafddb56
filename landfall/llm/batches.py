"""NumPy helpers for processing Arrow string batches in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run delimited by ``offsets``, which must cover all values. Empty runs sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(
        (len(non_empty), *values.shape[1:]), np.result_type(values, np.int64)
    )
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key differs from its previous value."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def byte_lengths(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(texts).to_numpy()


def flatten_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a contiguous byte view of non-null strings, along with each string's offset."""
    is_large = texts.type in (pa.large_binary(), pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets. The inverse of ``flatten_strings``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``flatten_strings``, but return code points and code point offsets. Requires valid UTF-8."""
    code_points = np.frombuffer(
        flatten_strings(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return code_points, sizes_to_offsets(
        pc.utf8_length(texts.cast(pa.string())).to_numpy()
    )


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window at each position as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


class Words(NamedTuple):
    """Words in a batch of texts. ``offsets`` delimits each text's words; ``starts`` holds each word's byte offset."""

    values: pa.BinaryArray
    offsets: np.ndarray
    starts: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on whitespace. Word starts are byte offsets into the concatenated texts."""
    data, offsets = flatten_strings(texts)
    in_word = ~is_whitespace(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    return Words(
        to_binary_array(data[in_word], sizes_to_offsets(ends - starts + 1)),
        np.searchsorted(starts, offsets),
        starts,
    )


def numbered(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values in order of first appearance, returning the indices and the distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


def chunk_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Slice consecutive items into chunks, each exceeding ``target_size`` by at most the size of its last item."""
    starts = np.flatnonzero(run_start_mask(sizes_to_offsets(sizes)[:-1] // target_size))
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by ``key`` to about ``target_bytes``, never splitting a key across batches."""
    buffer = None
    for batch in filter(len, batches):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        if buffer.nbytes > target_bytes:
            key_offsets = np.append(
                np.flatnonzero(run_start_mask(buffer[key].to_numpy())), len(buffer)
            )
            *complete, remainder = chunk_slices(
                np.diff(key_offsets),
                max(1, len(buffer) * target_bytes // buffer.nbytes),
            )
            yield from (
                buffer[key_offsets[chunk.start] : key_offsets[chunk.stop]]
                for chunk in complete
            )
            buffer = buffer[key_offsets[remainder.start] :]
    if buffer is not None:
        yield buffer


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Python workers outlive their tasks and would retain it while idle."""
    pa.default_memory_pool().release_unused()


def map_text_batches(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column,
    target_bytes: int,
) -> Column:
    """Apply ``func`` to a non-null text column as an Arrow UDF, in chunks of about ``target_bytes``."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_slices(byte_lengths(texts), target_bytes):
                yield func(texts[chunk])
                release_memory()

    # Mark the UDF nondeterministic so the optimizer does not inline it into every filter and field that uses it.
    return arrow_udf(apply_in_chunks, result_type).asNondeterministic()(text)
