import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken

from landfall.llm.bpe import decode_tokens, encode_texts
from landfall.llm.jobs import multilingual_vocabulary, token_round_trip
from tests.llm.texts import stored_rows
from tests.support.compare import assert_same_rows

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary():
    return multilingual_vocabulary()


@pytest.fixture(scope="module")
def plain_encode():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def garbled():
    """Generate synthetic strings that exercise the boundary cases of the split pattern."""
    rng = random.Random(1)
    parts = [
        *"    \n\t\r\x0b\x1c\x00\x85\xa0 ᠎  　aeàÅ1٣'!.世😀́",
        "'s",
        "'ll",
        "the",
        "aaa",
    ]
    return ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(5000)] + [
        "<|endoftext|>"
    ]


def test_token_ids_match_tiktoken_and_round_trip(vocabulary, plain_encode, garbled):
    ids = vocabulary.encode(pa.array(garbled))
    assert ids.to_pylist() == list(map(plain_encode, garbled))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in garbled]


def test_pretokenization_matches_tiktoken_for_each_code_point(vocabulary, plain_encode):
    texts = [
        f"{chr(code_point)}'s"
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    encoded = vocabulary.encode(pa.array(texts)).to_pylist()
    assert [
        text for text, ids in zip(texts, encoded) if ids != plain_encode(text)
    ] == []


def test_character_offsets_match_tokenizer_on_full_texts(vocabulary, garbled):
    starts, stops = vocabulary.character_offsets(vocabulary.encode(pa.array(garbled)))
    offsets = [
        list(zip(*bounds)) for bounds in zip(starts.to_pylist(), stops.to_pylist())
    ]
    assert offsets == [vocabulary.tokenizer.encode(text).offsets for text in garbled]


def test_decode_preserves_bytes_of_truncated_character(spark, vocabulary, plain_encode):
    ids = plain_encode("a𓀀")
    df = spark.createDataFrame(
        [(ids, "old"), (ids[:-1], "old"), (None, "old")],
        "token_ids array<int>, text string",
    )
    assert decode_tokens(df, vocabulary).select("decoded", "text").collect() == [
        ("a𓀀".encode(), "a𓀀"),
        ("a𓀀".encode()[:-1], "a�"),
        (b"", ""),
    ]


def test_handles_edge_case_rows(odd_docs, odd_rows, vocabulary, plain_encode):
    actual_df = decode_tokens(
        encode_texts(odd_docs, vocabulary, ["token_ids", "starts"]), vocabulary
    )
    expected = [
        (doc_id, plain_encode(text or ""), text or "") for doc_id, text in odd_rows
    ]
    assert_same_rows(actual_df.select("doc_id", "token_ids", "text"), expected)


def test_job_matches_tiktoken(spark, medium_dir, plain_encode):
    expected = []
    for doc_id, text in stored_rows(medium_dir, "documents", "doc_id", "text"):
        ids = plain_encode(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests, len(text)))
    assert_same_rows(token_round_trip(spark, medium_dir), expected)
