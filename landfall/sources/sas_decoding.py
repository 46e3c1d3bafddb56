"""Executor-side SAS reader, which uses pandas to decode file splits into Arrow batches.

A split covers the pages that begin in the byte range ``[start, stop)`` of the file at ``path`` or of the bytes in
``content``. ``before`` is the number of records on preceding pages, and ``held`` is the number in the split.
"""

import sys
from collections.abc import Iterator
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

from landfall.runtime.task_files import open_file_system

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALL_REMAINING = 2**40
"""Sentinel count for the last split, or one whose pages cannot be counted: it must yield all remaining records."""

_RECORDS_PER_BATCH = 50_000
_DATA_PAGE, _MIXED_PAGE = 0x100, 0x200

FileSplit = dict[str, Any]


class _SeekableSasReader:
    """A pandas SAS reader that can seek to any page. Only the file's metadata is read up front."""

    def __init__(self, stream: pa.NativeFile):
        if not stream.size():
            raise ValueError("the file is empty")
        self._stream = stream
        self.reader = pd.read_sas(
            stream, format="sas7bdat", chunksize=_RECORDS_PER_BATCH
        )
        self.declared, self.page_length = (
            self.reader.row_count,
            self.reader._page_length,
        )
        self.head_length = stream.tell()

    def require_complete(self, file_size: int) -> None:
        reader = self.reader
        header = self._stream.read_at(288, 0)
        offset = 208 if header[35:36] == b"3" else 204
        page_count_bytes = header[offset : offset + (8 if reader.U64 else 4)]
        page_count = int.from_bytes(
            page_count_bytes, "little" if reader.byte_order == "<" else "big"
        )
        if file_size < reader.header_length + page_count * self.page_length:
            raise ValueError("the file is shorter than its header declares")

    def page_from(self, start: int) -> int:
        """Return the first page offset at or after ``start``, skipping leading pages that contain no records."""
        return max(
            self.head_length - self.page_length,
            start + (self.head_length - start) % self.page_length,
        )

    def count(self, start: int, stop: int) -> int:
        """Count the records in a byte range without decoding them. Compressed files store records in subheaders."""
        reader, total = self.reader, 0
        self._stream.seek(min(self.page_from(start), self._stream.size()))
        while self._stream.tell() < stop and not reader._read_next_page():
            if self._stream.tell() - self.page_length >= stop:
                break
            if reader._current_page_type == _DATA_PAGE:
                total += reader._current_page_block_count or ALL_REMAINING
            elif reader._current_page_type == _MIXED_PAGE:
                total += reader._mix_page_row_count or ALL_REMAINING
            else:
                total += len(reader._current_page_data_subheader_pointers)
        return min(total, ALL_REMAINING)

    def stored_names(self, fields: list[pa.Field]) -> list[str]:
        """Resolve fields to SAS column names case-insensitively, raising on a missing column or type mismatch."""
        sas_columns = {column.name.lower(): column for column in self.reader.columns}
        for field in fields:
            if field.name.lower() not in sas_columns:
                raise ValueError(f"column {field.name} is missing")
            if (sas_columns[field.name.lower()].ctype == b"d") != pa.types.is_floating(
                field.type
            ):
                raise ValueError(f"column {field.name} is not of type {field.type}")
        return [sas_columns[field.name.lower()].name for field in fields]

    def records(
        self, start: int, num_records: int, fields: list[pa.Field], encoding: str
    ) -> list[list[pa.Array]]:
        """Decode ``num_records`` records into column batches, starting from the first page at or after ``start``."""
        reader = self.reader
        col_names = self.stored_names(fields)
        if num_records <= 0:
            return []
        # Arrow validates UTF-8 bytes much faster than pandas decodes them.
        reader.convert_dates, reader.encoding = False, (
            None if encoding.lower() == "utf-8" else encoding
        )
        self._stream.seek(min(self.page_from(start), self._stream.size()))
        chunk_sizes = [
            min(_RECORDS_PER_BATCH, num_records - offset)
            for offset in range(0, num_records, _RECORDS_PER_BATCH)
        ]
        with _Damage() as error_handler:
            chunks = (
                [] if reader._read_next_page() else list(map(reader.read, chunk_sizes))
            )
        if error_handler.problem or sum(map(len, chunks)) != num_records:
            raise ValueError("the records cannot be decoded to their end")
        return [
            [
                pa.array(chunk[name].to_numpy(), field.type, from_pandas=True)
                for name, field in zip(col_names, fields)
            ]
            for chunk in chunks
        ]


class _Damage:
    """Suppress decoding errors and record the message in ``problem``. Corrupt data can raise any exception type.

    Memory and I/O errors do not indicate a corrupt file, so they propagate and Spark retries the task.
    """

    problem: str | None = None

    def __enter__(self) -> "_Damage":
        return self

    def __exit__(
        self, exc_type: type | None, exc_value: BaseException | None, _: object
    ) -> bool:
        if isinstance(exc_value, Exception) and not isinstance(
            exc_value, MemoryError | OSError
        ):
            self.problem = str(exc_value) or exc_type.__name__
        return self.problem is not None


def _open(split: FileSplit) -> pa.NativeFile:
    if "content" in split:
        return pa.BufferReader(split["content"])
    file_system, path = open_file_system(split["path"])
    return file_system.open_input_file(path)


def _rows(batch: pa.RecordBatch) -> Iterator[FileSplit]:
    """Yield rows as dicts, with ``content`` as a zero-copy buffer and ``received_at`` as an integer."""
    converters = {
        "content": lambda content: content.as_buffer() or b"",
        "received_at": lambda ts: ts.value,
    }
    for values in zip(*batch.columns):
        items = zip(batch.schema.names, values)
        yield {
            name: converters[name](value) if name in converters else value.as_py()
            for name, value in items
        }


def _count_records_in_range(file: FileSplit, start: int, stop: int) -> int:
    if stop < file["size"]:
        with _open(file) as stream, _Damage():
            return _SeekableSasReader(stream).count(start, stop)
    return ALL_REMAINING


def count_pieces(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append the record count (``held``) to each split of a stored file."""
    for batch in pieces:
        record_counts = [
            _count_records_in_range(split, split["start"], split["stop"])
            for split in _rows(batch)
        ]
        yield batch.append_column("held", pa.array(record_counts, pa.int64()))


def _split_file(file: FileSplit, piece_bytes: int) -> Iterator[FileSplit]:
    """Yield self-contained splits: the file's metadata, the split's pages, and one lookahead page for the decoder."""
    content = file["content"]
    reader = None
    record_offset = 0
    if file["size"] > piece_bytes:
        with _Damage():
            reader = _SeekableSasReader(_open(file))
    if reader is None or not reader.page_length:
        yield file | {"start": 0, "before": 0, "held": ALL_REMAINING}
        return
    for start in range(0, file["size"], piece_bytes):
        slice_start = min(reader.page_from(start), file["size"])
        slice_stop = reader.page_from(start + piece_bytes) + reader.page_length
        metadata = content[: min(slice_start, reader.head_length)]
        num_records = _count_records_in_range(file, start, start + piece_bytes)
        split_content = b"".join([metadata, content[slice_start:slice_stop]])
        yield file | {
            "content": split_content,
            "start": len(metadata),
            "before": record_offset,
            "held": num_records,
        }
        record_offset += num_records


def cut_files(
    files: Iterator[pa.RecordBatch], schema: pa.Schema, piece_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Divide files stored in a ``content`` column into splits that can be distributed across tasks."""
    splits, buffered_bytes = [], 0
    for split in (
        split
        for batch in files
        for file in _rows(batch)
        for split in _split_file(file, piece_bytes)
    ):
        splits.append(split | {"content": memoryview(split["content"])})
        buffered_bytes += len(split["content"])
        if buffered_bytes >= piece_bytes:
            yield pa.RecordBatch.from_pylist(splits, schema)
            splits, buffered_bytes = [], 0
    if splits:
        yield pa.RecordBatch.from_pylist(splits, schema)


def decode_pieces(
    pieces: Iterator[pa.RecordBatch], schema: pa.Schema, encoding: str
) -> Iterator[pa.RecordBatch]:
    """Yield the decoded records of each readable split, plus one receipt row for every split.

    ``schema`` must contain, in order: ``file_id``, the ``record`` index, the columns to decode, the ``receipt`` struct
    and the ``part`` partition column.
    """
    _, index_field, *data_fields, receipt_field, _ = schema
    for batch in pieces:
        receipts = []
        for split in _rows(batch):
            chunks, record_offset = [], split["before"]
            with _open(split) as stream, _Damage() as error_handler:
                reader = _SeekableSasReader(stream)
                reader.require_complete(split["size"])
                chunks = reader.records(
                    split["start"],
                    min(split["held"], reader.declared - record_offset),
                    data_fields,
                    encoding,
                )
            for columns in chunks:
                num_records = len(columns[0])
                file_ids = pa.repeat(split["file_id"], num_records)
                partition_values = pa.repeat(split["part"], num_records)
                record_indices = pa.arange(record_offset, record_offset + num_records)
                record_offset = record_offset + num_records
                yield pa.record_batch(
                    [
                        file_ids,
                        record_indices,
                        *columns,
                        pa.nulls(num_records, receipt_field.type),
                        partition_values,
                    ],
                    schema,
                )
            receipts.append(
                (
                    split["file_name"],
                    split["received_at"],
                    record_offset - split["before"],
                    error_handler.problem,
                )
            )
        null_columns = [pa.nulls(len(batch), field.type) for field in data_fields]
        partition_values = pa.repeat("receipts", len(batch))
        key_columns = batch["file_id"], batch["before"].cast(index_field.type)
        yield pa.record_batch(
            [
                *key_columns,
                *null_columns,
                pa.array(receipts, receipt_field.type),
                partition_values,
            ],
            schema,
        )
