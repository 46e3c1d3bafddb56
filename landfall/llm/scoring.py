"""Score texts with a byte-level context-tree model and a word-level unigram baseline.

Under both models, a text's score is a sum of lookup table values over its tokens: words or byte n-grams.
The tables cover every token in the corpus and stay distributed. A bounded number of the most frequent entries is
broadcast to all tasks, and the remaining tokens are looked up with a join, which therefore has no hot keys.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    length,
    lit,
    log2,
    monotonically_increasing_id,
)

from landfall.llm import batches as B
from landfall.llm.context_tree import DEPTHS, compute_code_lengths
from landfall.llm.corpus import text_bytes
from landfall.operators.stacking import union_and_sum
from landfall.runtime.scratch import materialize, workspace

# Words never contain a line feed, so it can serve as both the end-of-text marker and the initial context padding.
_END_MARKER = b"\n"
_TEXT_BYTES_PER_BATCH = 2**21
_MERGE_BATCH_SIZE = 2**23
_MAX_SHARED_TOKEN_LENGTH = 32
_LOOKUP_RESULT_SCHEMA = """words struct<tokens: bigint, rare: array<binary>, base: double, known: double>,
    grams struct<tokens: bigint, rare: array<bigint>, bits: double>"""


def _tokenize_lowercase_words(texts: pa.Array) -> pa.ListArray:
    data, offsets = B.flatten_strings(texts)
    words = B.split_words(
        B.to_binary_array(np.frombuffer(data.tobytes().lower(), np.uint8), offsets)
    )
    return B.to_list_array(words.values, words.offsets)


def _tokenize_byte_ngrams(texts: pa.Array, depth: int) -> pa.ListArray:
    """Return an n-gram (a byte and its context) for each byte of the space-joined words and for the end marker."""
    joined = pc.binary_join(_tokenize_lowercase_words(texts), pa.scalar(b" "))
    data, offsets = B.flatten_strings(
        pc.binary_join_element_wise(_END_MARKER * depth, joined, _END_MARKER, b"")
    )
    is_complete = np.ones(len(data), bool)
    is_complete[offsets[1:, None] - np.arange(1, depth + 1)] = False
    ngrams = (B.sliding_uint64(data) & np.uint64(256 ** (depth + 1) - 1))[is_complete]
    return B.to_list_array(
        ngrams.view(np.int64), offsets - depth * np.arange(len(offsets))
    )


@dataclass(frozen=True)
class _Tokenizer:
    """A tokenization function and the Spark SQL type of its tokens."""

    split: Callable[[pa.Array], pa.ListArray]
    type: str

    def _count(self, texts: pa.Array, trains: bool) -> Iterator[pa.Table]:
        for chunk in B.chunk_slices(B.byte_lengths(texts), _TEXT_BYTES_PER_BATCH):
            tokens, frequencies = pc.value_counts(
                self.split(texts[chunk]).values
            ).flatten()
            yield pa.table(
                {
                    "token": tokens,
                    "uses": frequencies,
                    "count": frequencies.to_numpy() * trains,
                }
            )

    def _count_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in B.chunk_slices(
                B.byte_lengths(batch["bytes"]), _MERGE_BATCH_SIZE
            ):
                texts = batch["bytes"][chunk]
                is_training = batch["trains"][chunk]
                partial_counts = list(self._count(texts.filter(is_training), True))
                partial_counts += self._count(
                    texts.filter(pc.invert(is_training)), False
                )
                by_token = pa.concat_tables(partial_counts).group_by(
                    "token", use_threads=False
                )
                yield from by_token.aggregate(
                    [("uses", "sum"), ("count", "sum")]
                ).to_batches()
                B.release_memory()

    def counts(self, texts: DataFrame) -> DataFrame:
        """Return each ``token`` with its frequency in all texts (``uses``) and in the training texts (``count``)."""
        partial_counts = texts.mapInArrow(
            self._count_batches, f"token {self.type}, uses_sum bigint, count_sum bigint"
        )
        return partial_counts.groupBy("token").agg(
            F.sum("uses_sum").alias("uses"), F.sum("count_sum").alias("count")
        )

    def look_up(self, texts: pa.Array, frequent: pa.Table) -> pa.StructArray:
        """Return each text's number of ``tokens``, value sums over ``frequent``, and unmatched (``rare``) tokens."""
        tokens = self.split(texts)
        offsets = tokens.offsets.to_numpy()
        indices = (
            pc.index_in(tokens.values, frequent["token"].cast(tokens.type.value_type))
            .fill_null(-1)
            .to_numpy()
        )
        rare_positions = np.flatnonzero(indices < 0)
        sums = {
            name: B.run_sums(np.append(frequent[name], 0.0)[indices], offsets)
            for name in frequent.column_names[1:]
        }
        rare_by_text = B.to_list_array(
            tokens.values.take(rare_positions), np.searchsorted(rare_positions, offsets)
        )
        return B.to_struct_array(
            tokens=np.diff(offsets).astype(np.int64), rare=rare_by_text, **sums
        )


def _collect_frequent_tokens(table: DataFrame, max_entries: int) -> pa.Table:
    """Collect the most frequent short tokens, using the lowest power-of-two cutoff that fits ``max_entries``."""
    short_tokens = table.filter(length("token") <= _MAX_SHARED_TOKEN_LENGTH).withColumn(
        "power", floor(log2("uses"))
    )
    histogram = sorted(short_tokens.groupBy("power").count().collect(), reverse=True)
    top_powers = [
        power
        for (power, _), total in zip(
            histogram, accumulate(size for _, size in histogram)
        )
        if total <= max_entries
    ]
    return (
        short_tokens.filter(col("power").isin(top_powers))
        .drop("uses", "power")
        .toArrow()
        .combine_chunks()
    )


def _join_rare_tokens(
    lookup_results: DataFrame, column: str, table: DataFrame
) -> DataFrame:
    rare_tokens = lookup_results.select("row", explode(f"{column}.rare").alias("token"))
    return rare_tokens.join(table, "token").drop("token", "uses")


def score_texts(
    docs: DataFrame, trains: Column, depth: int = 4, shared_tokens: int = 2**19
) -> DataFrame:
    """Train on the rows where ``trains`` is true, and score all rows.

    Both models treat a text as its ASCII-lowercased words plus an end marker. Returns one row per input row:

    - ``doc_id``; ``n_tokens``, the words plus the end marker; ``n_known``, those seen in training; ``train_tokens``.
    - ``base_score``: the log10 probability under a unigram model with add-one smoothing and one unknown-word token.
    - ``score``: the log10 probability of the space-joined words under context-tree weighting with contexts of up
      to ``depth`` bytes, and ``bits_per_byte``, their code length divided by their byte count, end marker included.

    A null or blank text is just the end marker, and long texts are not truncated. Duplicate rows each count in
    training and get identical results; ids do not affect scores. A null in ``trains`` is false, and with no training
    data every byte costs 8 bits. Other columns are ignored, and empty input gives empty output. ``shared_tokens``
    limits the number of entries (at most 52 bytes each) broadcast per table; it does not affect the result.
    """
    if depth not in DEPTHS:
        raise ValueError(
            f"A context has {DEPTHS[0]} to {DEPTHS[-1]} bytes, not {depth}"
        )
    word_tokenizer = _Tokenizer(_tokenize_lowercase_words, "binary")
    ngram_tokenizer = _Tokenizer(partial(_tokenize_byte_ngrams, depth=depth), "bigint")
    texts = docs.select(
        "doc_id", trains.eqNullSafe(True).alias("trains"), text_bytes().alias("bytes")
    )

    with workspace(docs.sparkSession) as materialize_temp:
        word_counts = materialize_temp(word_tokenizer.counts(texts))
        num_train_docs = texts.filter("trains").count()
        num_train_words, vocab_size = word_counts.selectExpr(
            "nvl(sum(count), 0)", "count_if(count > 0)"
        ).first()
        num_train_tokens = num_train_words + num_train_docs
        smoothed_total = num_train_tokens + vocab_size + (num_train_docs > 0) + 1
        word_table = word_counts.selectExpr(
            "token",
            "uses",
            f"log10((count + 1) / {smoothed_total}) AS base",
            "sign(count) AS known",
        )
        ngram_counts = ngram_tokenizer.counts(texts).withColumnRenamed("token", "gram")
        ngram_table = materialize_temp(
            compute_code_lengths(
                ngram_counts, depth, materialize_temp
            ).withColumnRenamed("gram", "token")
        )

        frequent_words = _collect_frequent_tokens(word_table, shared_tokens)
        frequent_ngrams = _collect_frequent_tokens(ngram_table, shared_tokens)

        def look_up_tokens(batch: pa.Array) -> pa.StructArray:
            return B.to_struct_array(
                words=word_tokenizer.look_up(batch, frequent_words),
                grams=ngram_tokenizer.look_up(batch, frequent_ngrams),
            )

        nested_results = texts.select(
            "doc_id",
            B.map_text_batches(
                look_up_tokens,
                _LOOKUP_RESULT_SCHEMA,
                col("bytes"),
                _TEXT_BYTES_PER_BATCH,
            ).alias("found"),
        )
        lookup_results = materialize_temp(
            nested_results.select(
                "doc_id", "found.*", monotonically_increasing_id().alias("row")
            )
        )
        sums = union_and_sum(
            ["row"],
            lookup_results.select("row", "words.base", "words.known", "grams.bits"),
            _join_rare_tokens(lookup_results, "words", word_table),
            _join_rare_tokens(lookup_results, "grams", ngram_table),
        )
        doc_lengths = lookup_results.selectExpr(
            "row", "doc_id", "words.tokens + 1 AS n_tokens", "grams.tokens AS n_bytes"
        )
        return materialize(
            doc_lengths.join(sums, "row").select(
                "doc_id",
                "n_tokens",
                (col("known").cast("bigint") + int(num_train_docs > 0)).alias(
                    "n_known"
                ),
                lit(num_train_tokens).cast("bigint").alias("train_tokens"),
                (col("base") + math.log10((num_train_docs + 1) / smoothed_total)).alias(
                    "base_score"
                ),
                (col("bits") * -math.log10(2)).alias("score"),
                (col("bits") / col("n_bytes")).alias("bits_per_byte"),
            )
        )
