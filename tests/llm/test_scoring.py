import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col, lit, median

from landfall.llm.jobs import document_scores
from landfall.llm.scoring import score_texts
from tests.llm.texts import documents, lower_words, random_text, stored_rows
from tests.support.compare import assert_same_rows


def bit_contexts(text, depth):
    """Yield (byte context, preceding bits in the byte, value) for each bit. The context is most recent byte first."""
    data = b"\n" * depth + b" ".join(lower_words(text)) + b"\n"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (data[pos - depth : pos][::-1], bits[:bit_index], int(bits[bit_index]))
            for bit_index in range(8)
        )


def reference_context_tree(training_texts, depth):
    """Build a reference context tree weighting scorer.

    By definition, a bit's probability is the root's weighted probability after observing it, divided by that before.
    """
    counts = defaultdict(lambda: [0, 0])
    estimates = defaultdict(float)
    children = defaultdict(set)

    def next_estimate(node, bit):
        return estimates[node] + math.log(
            (counts[node][bit] + 0.5) / (sum(counts[node]) + 1)
        )

    def log_mean_exp(a, b):
        return max(a, b) + math.log((1 + math.exp(-abs(a - b))) / 2)

    for context, prefix, bit in (
        observation
        for text in training_texts
        for observation in bit_contexts(text, depth)
    ):
        for length in range(depth + 1):
            node = context[:length], prefix
            estimates[node] = next_estimate(node, bit)
            counts[node][bit] += 1
            children[node].add((context[: length + 1], prefix))

    @cache
    def weighted_log_prob(node):
        if len(node[0]) == depth:
            return estimates[node]
        return log_mean_exp(
            estimates[node], sum(map(weighted_log_prob, children[node]))
        )

    @cache
    def bit_log_prob(context, prefix, bit):
        log_prob = next_estimate((context, prefix), bit)
        for length in reversed(range(depth)):
            node = (context[:length], prefix)
            child = (context[: length + 1], prefix)
            log_prob = log_mean_exp(
                next_estimate(node, bit),
                log_prob + sum(map(weighted_log_prob, children[node] - {child})),
            )
        return log_prob - weighted_log_prob((b"", prefix))

    return lambda text: sum(
        bit_log_prob(*observation) for observation in bit_contexts(text, depth)
    ) / math.log(10)


def reference_baseline_scores(rows, is_training):
    counts = Counter(
        token
        for doc_id, text in rows
        if is_training(doc_id)
        for token in [*lower_words(text), None]
    )
    total = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*lower_words(text), None]]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), total, score


@pytest.mark.parametrize(("depth", "shared_tokens"), [(2, 0), (4, 40), (6, 10**6)])
def test_scores_match_reference_regardless_of_broadcast_size(
    spark, depth, shared_tokens
):
    rows = [
        (doc_id, random_text(doc_id % 9, 25, "aAbé") + " the Cat\tsat" * doc_id)
        for doc_id in range(12)
    ]
    rows += [(12, "unseen 世界"), (13, None), (15, "")]
    scores_df = score_texts(
        documents(spark, rows), col("doc_id") % 3 > 0, depth, shared_tokens
    )
    scorer = reference_context_tree(
        [text for doc_id, text in rows if doc_id % 3], depth
    )
    assert dict(scores_df.select("doc_id", "score").collect()) == pytest.approx(
        {key: scorer(text) for key, text in rows}
    )
    assert_same_rows(
        scores_df.drop("score", "bits_per_byte"),
        reference_baseline_scores(rows, lambda doc_id: doc_id % 3),
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scores_df = score_texts(documents(spark, [(1, "two words"), (2, None)]), lit(False))
    assert_same_rows(
        scores_df.drop("score"), [(1, 3, 0, 0, 0.0, 8.0), (2, 1, 0, 0, 0.0, 8.0)]
    )


def test_handles_edge_case_rows(odd_docs, odd_rows):
    scores_df = score_texts(odd_docs, col("doc_id") > 1)
    assert_same_rows(
        scores_df.drop("score", "bits_per_byte"),
        reference_baseline_scores(odd_rows, lambda doc_id: (doc_id or 0) > 1),
    )
    assert all(-math.inf < row.score < 0 for row in scores_df.collect())


def test_job_matches_baseline_scores_and_compresses_held_out_text(spark, medium_dir):
    rows = stored_rows(medium_dir, "documents", "doc_id", "text")
    scores_df = document_scores(spark, medium_dir)
    expected = reference_baseline_scores(
        rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 != 2
    )
    assert_same_rows(scores_df.drop("held_out", "score", "bits_per_byte"), expected)
    assert scores_df.filter("held_out").agg(median("bits_per_byte")).first()[0] < 2.6
