"""Document quality rules: word, symbol and repetition counts, and the fraction of a text that is content.

A conditional random field (CRF) labels each line as content or boilerplate from its surface features and neighbouring
lines. It uses no lexical features, so one model works for all languages.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, posexplode, xxhash64

from landfall.llm import batches as B
from landfall.llm.corpus import valid_text
from landfall.llm.crf import LinearChainCRF, fit_crf
from landfall.runtime.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_REPEAT_WINDOW = 5
_CHARACTER_CLASSES = {
    "symbols": b"#*$%&|<>",
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "exclamations": b"!?",
    "pauses": b".,;:",
}
FEATURES = (
    *_CHARACTER_CLASSES,
    "words",
    "word_length",
    "short_words",
    "repeats",
    "stutters",
    "copied",
    "first",
    "last",
)

_CHAIN_LENGTH = 32
_TEXT_BYTES_PER_BATCH = 2**20
_METRICS_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    content_share double, boilerplate_lines array<int>"""


def _factorize_pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return B.numbered(a.astype(np.int64) << 32 | b)[0]


def _in_repeated_window(word_ids: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text.

    Words are factorized per text, so an n-gram that crosses a text boundary never matches another.
    """
    ngram_ids = _factorize_pairs(text_ids, word_ids)
    width = 1
    while width < _REPEAT_WINDOW:
        step = min(width, _REPEAT_WINDOW - width)
        ngram_ids = _factorize_pairs(ngram_ids[:-step], ngram_ids[step:])
        width = width + step
    repeated = np.bincount(ngram_ids)[ngram_ids] > 1
    covered = np.zeros(len(word_ids), bool)
    for offset in range(_REPEAT_WINDOW):
        covered[offset : offset + len(repeated)] |= repeated
    return covered


class _LineStats:
    """Counts and features for the non-blank lines in a batch of texts. ``offsets`` marks the text boundaries."""

    def __init__(self, texts: pa.Array):
        split = pc.split_pattern(texts, "\n")
        line_offsets = split.offsets.to_numpy()
        lines = split.values
        line_text_ids = B.offsets_to_run_ids(line_offsets)
        words = B.split_words(lines)
        data, byte_offsets = B.flatten_strings(lines)
        word_ids = B.numbered(words.values)[0]
        lengths = B.byte_lengths(words.values)
        word_text_ids = np.repeat(line_text_ids, np.diff(words.offsets))

        def count_per_line(byte_mask: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(np.flatnonzero(byte_mask), byte_offsets))

        counts = {
            name: count_per_line(_byte_membership_mask(data, charset))
            for name, charset in _CHARACTER_CLASSES.items()
        }
        counts["words"] = np.diff(words.offsets)
        counts["chars"] = B.run_sums(lengths, words.offsets) - count_per_line(
            B.is_continuation_byte(data)
        )
        counts["short_words"] = B.run_sums(lengths <= 3, words.offsets)
        counts["repeats"] = B.run_sums(
            _in_repeated_window(word_ids, word_text_ids), words.offsets
        )
        counts["stutters"] = B.run_sums(
            ~B.run_start_mask(word_text_ids, word_ids), words.offsets
        )
        running_max_line_id = np.maximum.accumulate(
            _factorize_pairs(line_text_ids, B.numbered(lines)[0])
        )
        counts["copied"] = ~B.run_start_mask(running_max_line_id)

        non_blank = np.flatnonzero(counts["words"])
        self.counts = {name: values[non_blank] for name, values in counts.items()}
        self.numbers = non_blank - line_offsets[line_text_ids[non_blank]]
        self.offsets = np.searchsorted(non_blank, line_offsets)

    def total(self, name: str) -> np.ndarray:
        return B.run_sums(self.counts[name], self.offsets)

    def features(self) -> np.ndarray:
        words = self.counts["words"]
        chars = self.counts["chars"]
        features = {
            name: np.sqrt(self.counts[name] / chars) for name in _CHARACTER_CLASSES
        }
        features |= {
            name: self.counts[name] / words
            for name in ("short_words", "repeats", "stutters")
        }
        features |= {
            "words": np.log(words),
            "word_length": np.log(chars / words),
            "copied": self.counts["copied"],
        }
        features["first"] = np.isin(np.arange(len(words)), self.offsets)
        features["last"] = np.isin(np.arange(len(words)) + 1, self.offsets)
        return np.stack([features[name] for name in FEATURES], axis=1)


def _byte_membership_mask(data: np.ndarray, charset: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in charset for byte in range(256))), bool
    )


def _extract_line_features(texts: pa.Array) -> pa.ListArray:
    stats = _LineStats(texts)
    features = stats.features()
    return B.to_list_array(
        B.to_list_array(features.ravel(), len(FEATURES) * np.arange(len(features) + 1)),
        stats.offsets,
    )


def fit_line_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_lines: int = 50_000,
) -> LinearChainCRF:
    """Fit the CRF on documents whose ``quality`` in ``labels`` is 1 (content) or 0 (boilerplate).

    Training uses at most ``max_documents`` documents, sampled by id hash, and ``max_lines`` lines. Lines inherit their
    document's label, except that lines of a negative document are relabelled as content if an initial model, fitted
    without neighbouring lines, predicts so. Documents are concatenated so that the CRF sees label transitions.

    If an id has several labels, the lowest is used; null labels and ids are skipped. Unless both classes are present,
    the model labels every line as content.
    """
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(
        "doc_id"
    )
    sample = (
        labels_by_doc.agg((F.min("quality") > 0).alias("good"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    line_features = B.map_text_batches(
        _extract_line_features,
        "array<array<double>>",
        valid_text(),
        _TEXT_BYTES_PER_BATCH,
    )
    lines = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select(
            "good",
            xxhash64("doc_id", "text").alias("draw"),
            line_features.alias("lines"),
        )
        .select("good", "draw", posexplode("lines").alias("number", "features"))
        .orderBy("draw", "number")
        .limit(max_lines)
    )
    lines = (
        materialize(lines)
        .toArrow()
        .sort_by([("draw", "ascending"), ("number", "ascending")])
    )
    is_positive = lines["good"].to_numpy()
    if is_positive.all() or not is_positive.any():
        return LinearChainCRF(np.zeros(len(FEATURES)), bias=1.0, switch_cost=0.0)
    features = (
        pc.list_flatten(lines["features"]).to_numpy().reshape(len(is_positive), -1)
    )
    unary_model = fit_crf(features[None], is_positive[None])
    is_content = is_positive | (features @ unary_model.weights + unary_model.bias > 0)
    chains = (
        np.arange(_CHAIN_LENGTH)[:, None]
        + np.arange(0, len(is_positive), _CHAIN_LENGTH)
    ) % len(is_positive)
    return fit_crf(features[chains], is_content[chains])


def _compute_metrics(texts: pa.Array, field: LinearChainCRF) -> pa.StructArray:
    stats = _LineStats(texts)
    is_content = field.decode(stats.features(), stats.offsets)
    boilerplate = np.flatnonzero(~is_content)
    chars = stats.total("chars")
    return B.to_struct_array(
        n_words=stats.total("words"),
        word_chars=chars,
        n_symbols=stats.total("symbols"),
        n_dup_lines=stats.total("copied"),
        n_repeat_words=stats.total("repeats"),
        content_share=B.run_sums(stats.counts["chars"] * is_content, stats.offsets)
        / np.maximum(chars, 1),
        boilerplate_lines=B.to_list_array(
            stats.numbers[boilerplate].astype(np.int32),
            np.searchsorted(boilerplate, stats.offsets),
        ),
    )


def evaluate_quality(
    docs: DataFrame, field: LinearChainCRF, min_content_share: float = 0.5
) -> DataFrame:
    """Compute quality metrics over each full text and flag whether to keep it. Returns one row per input row:

    - ``doc_id``; ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the characters in ``#*$%&|<>``.
    - ``n_dup_lines``, the non-blank lines that duplicate an earlier line, and ``n_repeat_words``, the words covered by
      a 5-gram that occurs more than once in the text.
    - ``base_failed``: there are fewer than ``MIN_WORDS`` words, or over ``MAX_REPEAT_PERCENT`` of them are repeated.
    - ``kept``: the text passes those rules, and its ``content_share`` is at least ``min_content_share``. That is the
      fraction of word characters outside ``boilerplate_lines``, which holds zero-based line numbers.

    Null or blank text has no words and a share of 0. Classifier ties resolve to content. Duplicate rows get
    identical results, other columns are ignored, and empty input yields empty output.
    """
    metrics = B.map_text_batches(
        partial(_compute_metrics, field=field),
        _METRICS_SCHEMA,
        valid_text(),
        _TEXT_BYTES_PER_BATCH,
    )
    failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    doc_metrics = docs.select("doc_id", metrics.alias("measures")).select(
        "doc_id", "measures.*"
    )
    return doc_metrics.select(
        *doc_metrics.drop("content_share", "boilerplate_lines").columns,
        failed.alias("base_failed"),
        (~failed & (col("content_share") >= min_content_share)).alias("kept"),
        "content_share",
        "boilerplate_lines",
    )
