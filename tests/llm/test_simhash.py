import random

import pytest
import xxhash

from landfall.llm.jobs import near_copies
from landfall.llm.simhash import find_near_duplicates, cluster_fingerprints
from tests.llm.texts import id_order, lower_words, stored_rows
from tests.support.compare import assert_same_rows


def reference_fingerprint(text):
    words = lower_words(text)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints, max_distance):
    groups = []
    for value in set(fingerprints):
        connected = [
            group
            for group in groups
            if any((value ^ member).bit_count() <= max_distance for member in group)
        ]
        groups = [group for group in groups if group not in connected] + [
            frozenset([value]).union(*connected)
        ]
    return groups


def brute_force(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    for group in reference_groups([value for _, value in doc_fingerprints], 4):
        members = [
            (doc_id, value) for doc_id, value in doc_fingerprints if value in group
        ]
        yield from (
            (*member, min((doc_id for doc_id, _ in members), key=id_order))
            for member in members
        )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize(
    ("max_distance", "max_list", "block_size"), [(4, 128, 2048), (4, 2, 8), (7, 2, 40)]
)
def test_splitting_posting_lists_preserves_all_matches(
    spark, max_distance, max_list, block_size
):
    rng = random.Random(max_list)

    def flip_bits(value, num_bits):
        """Flip one bit in each of ``num_bits`` distinct bytes, leaving as few matching bytes as possible."""
        return value ^ sum(
            1 << 8 * byte + rng.randrange(8) for byte in rng.sample(range(8), num_bits)
        )

    centre, *singletons = (rng.getrandbits(64) for _ in range(200))
    values = singletons + [
        flip_bits(value, max_distance + i % 2) for i, value in enumerate(singletons)
    ]
    values += [flip_bits(centre, rng.randint(0, 6)) for _ in range(300)]
    fingerprints_df = spark.createDataFrame(
        [(to_signed_int64(value),) for value in values], "fingerprint bigint"
    )
    actual = {}
    for value, component in cluster_fingerprints(
        fingerprints_df, max_distance, max_list, block_size
    ).collect():
        actual.setdefault(component, set()).add(value % 2**64)
    expected = {
        group for group in reference_groups(values, max_distance) if len(group) > 1
    }
    assert set(map(frozenset, actual.values())) == expected


def test_handles_edge_case_rows(odd_docs, odd_rows):
    expected = [
        (doc_id, to_signed_int64(value), component)
        for doc_id, value, component in brute_force(odd_rows)
    ]
    assert_same_rows(find_near_duplicates(odd_docs), expected)


def test_job_matches_brute_force(spark, medium_dir):
    rows = stored_rows(medium_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, f"{value:016x}", component)
        for doc_id, value, component in brute_force(rows)
    ]
    assert_same_rows(near_copies(spark, medium_dir), expected)
