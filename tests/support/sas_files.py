"""A minimal SAS7BDAT writer for tests."""

import math
import struct
from dataclasses import dataclass

from pandas.io.sas.sas_constants import magic, rle_compression

from landfall.sources.tables import SCHEMAS

PAGE_SIZE = 8192
_TEXT_WIDTH = 72
_METADATA_PAGE = 0x000
_DATA_PAGE = 0x100
_MIXED_PAGE = 0x200


@dataclass(frozen=True)
class Layout:
    """File format options that vary between SAS installations. Compressed files store their rows as subheaders."""

    word: int = 8
    byte_order: str = "<"
    rows_beside_metadata: int = 0
    compressed: bool = False
    spare_metadata_pages: int = 0

    def block(self, size: int, *fields: tuple) -> bytes:
        """Pack ``(offset, struct format, *values)`` fields into a zeroed buffer. W and w are unsigned and signed words."""
        buffer = bytearray(size)
        word_formats = str.maketrans("Ww", "Qq" if self.word == 8 else "Ii")
        for offset, fmt, *values in fields:
            struct.pack_into(
                self.byte_order + fmt.translate(word_formats), buffer, offset, *values
            )
        return bytes(buffer)

    def page(self, subheaders: list[bytes], records: list[bytes]) -> bytes:
        page_type = (
            _MIXED_PAGE
            if subheaders and records
            else _DATA_PAGE if records else _METADATA_PAGE
        )
        fields = [
            (
                4 * self.word,
                "HHH",
                page_type,
                len(subheaders) + len(records),
                len(subheaders),
            )
        ]
        pointer_offset = 4 * self.word + 8
        subheader_offset = PAGE_SIZE
        for subheader in subheaders:
            subheader_offset -= len(subheader)
            fields += [
                (pointer_offset, "WWxB", subheader_offset, len(subheader), 1),
                (subheader_offset, f"{len(subheader)}s", subheader),
            ]
            pointer_offset += 3 * self.word
        data = b"".join(records)
        return self.block(
            PAGE_SIZE,
            *fields,
            (pointer_offset + pointer_offset % 8, f"{len(data)}s", data),
        )


def _metadata(
    schema: dict, widths: list[int], num_rows: int, layout: Layout
) -> list[bytes]:
    pack_block = layout.block
    word_size = layout.word
    num_columns = len(schema)
    size_fields = [
        (5 * word_size, "WW", sum(widths), num_rows),
        (9 * word_size, "W", num_columns),
        (15 * word_size, "W", layout.rows_beside_metadata),
    ]
    names = b"".join(name.encode().ljust(32) for name in schema) + (
        rle_compression if layout.compressed else b""
    )
    name_pointers = [
        (word_size + 8 + 8 * i, "HHH", 0, 32 + 32 * i, len(name))
        for i, name in enumerate(schema)
    ]
    attributes = [
        (
            (word_size + 8) * (i + 1),
            "WIxxB",
            sum(widths[:i]),
            widths[i],
            1 if dtype == "double" else 2,
        )
        for i, dtype in enumerate(schema.values())
    ]
    return [
        pack_block(808, (0, "W", 0xF7F7F7F7), *size_fields),
        pack_block(3 * word_size, (0, "WW", 0xF6F6F6F6, num_columns)),
        pack_block(word_size + 32, (0, "wH", -3, 32 + len(names))) + names,
        pack_block(2 * word_size + 12 + 8 * num_columns, (0, "w", -1), *name_pointers),
        pack_block(
            2 * word_size + 12 + (word_size + 8) * num_columns,
            (0, "w", -4),
            *attributes,
        ),
        *[pack_block(64, (0, "w", -1026))] * num_columns,
    ]


def _encode_cell(value, dtype: str, layout: Layout) -> bytes:
    if dtype == "double":
        return layout.block(8, (0, "d", math.nan if value is None else value))
    return (value if isinstance(value, bytes) else (value or "").encode()).ljust(
        _TEXT_WIDTH
    )


def sas_file(
    rows: list[dict],
    schema=SCHEMAS["arrivals"],
    layout: Layout = Layout(),
    surplus: int = 0,
) -> bytes:
    """Encode rows as a SAS7BDAT file. The last ``surplus`` rows are written but excluded from the declared row count."""
    widths = [8 if dtype == "double" else _TEXT_WIDTH for dtype in schema.values()]
    records = [
        b"".join(
            _encode_cell(row.get(name.lower()), dtype, layout)
            for name, dtype in schema.items()
        )
        for row in rows
    ]
    metadata = _metadata(schema, widths, len(rows) - surplus, layout)
    pages = [layout.page([], [])] * layout.spare_metadata_pages
    pages.append(layout.page(metadata, records[: layout.rows_beside_metadata]))
    rows_per_page = (PAGE_SIZE - 40) // (sum(widths) + 24)
    for start in range(layout.rows_beside_metadata, len(records), rows_per_page):
        chunk = records[start : start + rows_per_page]
        pages.append(
            layout.page(chunk, []) if layout.compressed else layout.page([], chunk)
        )
    word_size_flag = b"3" if layout.word == 8 else b"\x22"
    flags = (32, "cxxcxB", word_size_flag, word_size_flag, layout.byte_order == "<")
    header = layout.block(
        PAGE_SIZE,
        (0, "32s", magic),
        flags,
        (192 + layout.word, "IIW", PAGE_SIZE, PAGE_SIZE, len(pages)),
    )
    return header + b"".join(pages)
