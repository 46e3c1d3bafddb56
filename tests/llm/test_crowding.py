"""Test that skewed posting lists and large duplicate groups are split across tasks without changing results."""

import random
from collections import defaultdict

import numpy as np
import pytest

from landfall.llm.copies import drop_copies
from landfall.llm.postings import filter_shared_lists
from landfall.llm.simhash import drop_near_copies, cluster_fingerprints
from landfall.runtime.scratch import materialize
from tests.llm.texts import random_text
from tests.support.settings import session_settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def reference_groups(fingerprints, max_distance):
    values = np.array(sorted(fingerprints), np.int64)
    adjacency = (
        np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= max_distance
    )
    labels = np.arange(len(values))
    while (
        (min_labels := np.where(adjacency, labels, len(values)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return sorted(
        values[labels == label].tolist()
        for label in np.flatnonzero(np.bincount(labels) > 1)
    )


def test_long_posting_list_uses_skew_join_when_broadcast_is_disabled(spark):
    postings_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 10 > 0, -1, id DIV 20) AS key", "hash(id) AS member"
    )
    with session_settings(spark, NO_BROADCAST_CONF | SMALL_PARTITIONS_CONF):
        assert "skew=true" in executed_plan(
            filter_shared_lists(postings_df, materialize)
        )


@pytest.mark.parametrize("free_bytes, count", [((0, 2, 5, 7), 1200), ((3, 7), 150)])
def test_fingerprints_sharing_all_guaranteed_bytes_are_split_by_nibble(
    spark, list_sizes, free_bytes, count
):
    rng = random.Random(count)
    max_distance = len(free_bytes)
    bit_masks = np.int64(1) << np.array(
        [8 * byte + bit for byte in free_bytes for bit in range(8)]
    )
    originals = [
        int(bit_masks.sum()) & rng.randrange(-(2**63), 2**63) for _ in range(count)
    ]
    flip_masks = (
        sum(rng.sample(bit_masks.tolist(), max_distance + rng.randint(0, 1)))
        for _ in range(count // 2)
    )
    fingerprints = {
        *originals,
        *(original ^ mask for original, mask in zip(originals, flip_masks)),
    }

    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    groups = defaultdict(list)
    for value, component in sorted(
        cluster_fingerprints(df, max_distance, max_list=32, block_size=4).collect()
    ):
        groups[component].append(value)
    assert sorted(groups.values()) == reference_groups(fingerprints, max_distance)
    assert max(list_sizes) <= 32


@pytest.mark.parametrize("drop", [drop_copies, drop_near_copies])
def test_dropping_few_duplicates_does_not_shuffle_retained_rows(spark, drop):
    rows = [
        (doc_id, random_text(doc_id % 20, 30), {"seen": doc_id}) for doc_id in range(30)
    ]
    deduplicated_df = drop(
        spark.createDataFrame(rows, "doc_id bigint, text string, kept map<string, int>")
    )
    assert sorted(deduplicated_df.collect()) == rows[:20]
    assert "hashpartitioning" not in executed_plan(deduplicated_df)


def test_deduplicates_identical_rows_when_broadcast_is_disabled(spark):
    rows = (
        [(1, "often")] * 200
        + [(2, "often")] * 100
        + [(3, "once"), (None, "once"), (None, "twice"), (None, "twice")]
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        actual = drop_copies(
            spark.createDataFrame(rows, "doc_id bigint, text string")
        ).collect()
    assert sorted(actual, key=lambda row: row.text) == [
        (1, "often"),
        (3, "once"),
        (None, "twice"),
    ]
