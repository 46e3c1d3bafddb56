"""Byte-level byte-pair encoding (BPE) with the ``tokenizers`` library, and decoding via the inverse byte mapping.

The library operates on characters, so each of the 256 byte values maps to a printable character in its vocabulary.
Texts are split at boundaries that no token can cross, and each distinct segment in a batch is encoded only once.
"""

import base64
import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from landfall.llm import batches as B
from landfall.llm.corpus import valid_text

OUTPUTS = {
    "token_ids": "array<int>",
    "packed_ids": "binary",
    "starts": "array<int>",
    "stops": "array<int>",
    "decoded": "binary",
}

# Printable Latin-1 bytes map to themselves. The remaining bytes map, in order, to characters starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_CHAR = dict(
    zip(sorted(set(range(256)) - set(_PRINTABLE)), range(0x100, 0x200))
)
_CHAR_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHAR.items()}

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(c).encode()[-2:], "big")
    for c in range(0x80, 0x3001)
    if chr(c).isspace()
]

_TEXT_BYTES_PER_BATCH = 2**23
_TOKENS_PER_BATCH = 2**20
_SEGMENTS_PER_BATCH = 2**14


def _bytes_to_chars(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _chars_to_bytes(token: str) -> bytes:
    return token.translate(_CHAR_TO_BYTE).encode("latin-1")


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Merge a token's bytes in rank order until two parts remain. BPE always builds the token from this pair."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        merges = [
            (ranks[a + b], index)
            for index, (a, b) in enumerate(zip(parts, parts[1:]))
            if a + b in ranks
        ]
        if not merges:
            break
        _, index = min(merges)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts


def _split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space that follows non-whitespace. Return the segments and each text's offsets into them.

    The pre-tokenizer pattern never matches or looks across these boundaries.
    """
    data, offsets = B.flatten_strings(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] > ord(" "))
    ambiguous = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[ambiguous] = ~np.isin(
        data[ambiguous - 2].astype(int) << 8 | data[ambiguous - 1],
        _UNICODE_SPACE_SUFFIXES,
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return B.to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class Vocabulary:
    """A byte-level BPE vocabulary without special tokens. Texts are pre-tokenized with the standard byte-level pattern:
    contractions, runs of letters, digits or symbols with an optional leading space, and whitespace.
    """

    def __init__(self, ranks: dict[bytes, int]):
        sorted_tokens = sorted(ranks, key=ranks.get)
        merges = (
            tuple(map(_bytes_to_chars, _find_last_merge(token, ranks)))
            for token in sorted_tokens
        )
        token_to_id = {_bytes_to_chars(token): rank for token, rank in ranks.items()}
        merge_pairs = [merge for merge in merges if len(merge) == 2]
        self.tokenizer = Tokenizer(
            models.BPE(token_to_id, merge_pairs, ignore_merges=True)
        )
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        id_to_token = {
            token_id: _chars_to_bytes(token)
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        self._token_bytes = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )

    @classmethod
    def from_rank_file(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Load a file with one base64 token and its rank per line from ``folder`` (default: ``TOKENIZER_DIR``)."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, filter(None, lines))
            }
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must be valid UTF-8."""
        segments, offsets = _split_segments(texts)
        segment_indices, unique_segments = B.numbered(segments)
        ids = [np.empty(0, np.int32)]
        for chunk in B.chunk_slices(
            B.byte_lengths(unique_segments), _SEGMENTS_PER_BATCH
        ):
            words = (
                unique_segments[chunk]
                .cast(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids.append(
                np.array(
                    self.tokenizer.encode(words, is_pretokenized=True).ids, np.int32
                )
            )
        ids = np.concatenate(ids)
        token_offsets = B.sizes_to_offsets(B.byte_lengths(self._token_bytes.take(ids)))
        ids_by_segment = B.to_list_array(
            ids, np.searchsorted(token_offsets, B.flatten_strings(unique_segments)[1])
        ).take(segment_indices)
        return B.to_list_array(
            ids_by_segment.values, ids_by_segment.offsets.to_numpy()[offsets]
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Concatenate the token bytes of each id list, restoring characters that were split across tokens."""
        sizes = pc.list_value_length(ids).fill_null(0).to_numpy()
        return pc.binary_join(
            B.to_list_array(
                self._token_bytes.take(ids.flatten()), B.sizes_to_offsets(sizes)
            ),
            pa.scalar(b""),
        )

    def character_offsets(self, ids: pa.ListArray) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each token's start and stop offsets in code points. Tokens that share a character all include it."""
        data, byte_offsets = B.flatten_strings(self._token_bytes.fill_null(b"?"))
        chars_started = B.run_sums(~B.is_continuation_byte(data), byte_offsets).astype(
            np.int32
        )
        chars_spanned = chars_started + B.is_continuation_byte(data[byte_offsets[:-1]])
        tokens = ids.values.to_numpy()
        offsets = ids.offsets.to_numpy()
        cumulative_chars = np.cumulative_sum(
            chars_started[tokens], dtype=np.int32, include_initial=True
        )
        stops = cumulative_chars[1:] - np.repeat(
            cumulative_chars[offsets[:-1]], np.diff(offsets)
        )
        return B.to_list_array(stops - chars_spanned[tokens], offsets), B.to_list_array(
            stops, offsets
        )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    outputs: Sequence[str] = ("token_ids",),
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each text in full. Return one row per input row with ``passthrough_cols``, ``n_tokens`` and ``outputs``.

    - ``token_ids`` or ``packed_ids``: the ids as an array, or packed as little-endian int32 for training code.
    - ``starts`` and ``stops``: each token's range in the text, as zero-based code point offsets.
    - ``decoded``: the ids decoded back to bytes, computed in the same pass.

    Null text is treated as empty and has no tokens; invalid UTF-8 is replaced with U+FFFD. Special token strings are
    encoded as ordinary text. Merges of equal rank are applied left to right. Duplicate rows get identical results,
    other columns are ignored, and empty input produces empty output.
    """

    def encode(texts: pa.Array) -> pa.StructArray:
        ids = vocabulary.encode(texts)
        offsets = ids.offsets.to_numpy().astype(np.int64)
        packed = B.to_binary_array(
            ids.values.to_numpy().astype("<i4", copy=False).view(np.uint8), 4 * offsets
        )
        columns = {"token_ids": ids, "packed_ids": packed}
        if {"starts", "stops"} & set(outputs):
            columns["starts"], columns["stops"] = vocabulary.character_offsets(ids)
        if "decoded" in outputs:
            columns["decoded"] = vocabulary.decode(ids)
        return B.to_struct_array(
            n_tokens=np.diff(offsets), **{name: columns[name] for name in outputs}
        )

    fields = ", ".join(
        ["n_tokens bigint", *(f"{name} {OUTPUTS[name]}" for name in outputs)]
    )
    encoded = B.map_text_batches(encode, fields, valid_text(), _TEXT_BYTES_PER_BATCH)
    return docs.select(*passthrough_cols, encoded.alias("encoded")).select(
        *passthrough_cols, "encoded.*"
    )


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, adding or replacing ``decoded`` (the exact bytes) and ``text`` (those bytes as a string).

    If a list starts or ends mid-character, as a slice of a text's ids can, ``text`` has U+FFFD at that position. A null
    list is treated as empty, a list containing a null decodes to null, and an out-of-range id raises an error.
    """

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for chunk in B.chunk_slices(
                pc.list_value_length(ids).fill_null(0).to_numpy(), _TOKENS_PER_BATCH
            ):
                yield vocabulary.decode(ids[chunk])

    decoded = df.withColumn("decoded", decode("token_ids"))
    return decoded.withColumn("text", make_valid_utf8(col("decoded").cast("string")))
