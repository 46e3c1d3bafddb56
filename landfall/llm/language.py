"""Language identification with support for mixed-language text.

A word's script restricts its candidate languages. Each candidate scores the word by its character n-grams, and
Viterbi decoding with a language-switch penalty turns the scores into monolingual spans.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, struct

from landfall.llm import batches as B
from landfall.llm.corpus import valid_text
from landfall.llm.viterbi import viterbi_decode

UNDETERMINED = "und"
MAX_LANGUAGES = 256
"""Caps the size of the model, which is sent to every executor, at 64 MB."""

# The first code point of each script's Unicode ranges. Each range ends where the next one starts.
_SCRIPT_RANGES = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0700: "other",
    0x0900: "Devanagari",
    0x0980: "Bengali",
    0x0A00: "Gurmukhi",
    0x0A80: "Gujarati",
    0x0B00: "Oriya",
    0x0B80: "Tamil",
    0x0C00: "Telugu",
    0x0C80: "Kannada",
    0x0D00: "Malayalam",
    0x0D80: "Sinhala",
    0x0E00: "Thai",
    0x0E80: "Lao",
    0x0F00: "Tibetan",
    0x1000: "Myanmar",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Ethiopic",
    0x13A0: "other",
    0x1780: "Khmer",
    0x1800: "other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "other",
    0x3040: "Kana",
    0x3100: "other",
    0x3400: "Han",
    0xA000: "other",
    0xAC00: "Hangul",
    0xF900: "Han",
    0xFB00: "Latin",
    0xFB13: "other",
    0xFB50: "Arabic",
    0xFF00: "other",
    0x20000: "Han",
}
_SCRIPTS, _SCRIPT_OF_RANGE = np.unique(
    list(_SCRIPT_RANGES.values()), return_inverse=True
)

_NGRAM_ORDERS = 4
_BUCKET_BITS = 16
_BUCKETS = 2**_BUCKET_BITS
_SMOOTHING = 0.01
_MIN_SCRIPT_SHARE = 0.01
_TEXT_BYTES_PER_BATCH = 2**23
_WORD_BYTES_PER_BATCH = 2**17
_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<lang: string, start: bigint, stop: bigint>>"


class _WordFeatures:
    """Letter counts, scripts and hashed n-grams for a batch of words. Non-letters act as word boundaries."""

    def __init__(self, words: pa.Array):
        code_points, self.offsets = B.to_code_points(
            pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
        )
        is_letter = np.strings.isalpha(code_points.view("<U1"))
        self.letters = B.run_sums(is_letter, self.offsets)
        max_code_points = np.maximum.reduceat(
            code_points * is_letter, self.offsets[:-1]
        )
        self.script = _SCRIPT_OF_RANGE[
            np.searchsorted(list(_SCRIPT_RANGES), max_code_points, "right") - 1
        ]

        lowercase, _ = B.to_code_points(
            pc.binary_join_element_wise(pc.utf8_lower(words.cast(pa.string())), "", " ")
        )
        follows_letter = np.roll(is_letter, 1)
        self.counted = is_letter | follows_letter
        self.grams = []
        hashes = np.zeros_like(code_points)
        for order in range(1, _NGRAM_ORDERS + 1):
            hashes = (
                np.roll(hashes ^ hashes >> 15, 1) * follows_letter
                + lowercase * is_letter
                + np.uint32(order << 21)
            )
            hashes *= np.uint32(0x9E3779B1)
            self.grams.append((hashes >> 32 - _BUCKET_BITS).astype(np.uint16))


def _iter_word_features(words: pa.Array) -> Iterator[tuple[slice, _WordFeatures]]:
    return (
        (chunk, _WordFeatures(words[chunk]))
        for chunk in B.chunk_slices(B.byte_lengths(words), _WORD_BYTES_PER_BATCH)
    )


def _count_features(texts: pa.Array) -> np.ndarray:
    """Return a vector of n-gram counts per hash bucket, followed by letter counts per script."""
    counts = np.zeros(_BUCKETS + len(_SCRIPTS))
    for rows in B.chunk_slices(B.byte_lengths(texts), _TEXT_BYTES_PER_BATCH):
        words, word_counts = pc.value_counts(
            B.split_words(texts[rows]).values
        ).flatten()
        for chunk, features in _iter_word_features(words):
            frequencies = word_counts[chunk].to_numpy()
            weights = np.repeat(
                frequencies, np.diff(features.offsets)
            ) * features.counted.astype(float)
            counts[:_BUCKETS] += sum(
                np.bincount(grams, weights, _BUCKETS) for grams in features.grams
            )
            counts[_BUCKETS:] += np.bincount(
                features.script, frequencies * features.letters, len(_SCRIPTS)
            )
    return counts


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            counts = _count_features(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(nonzero)),
                    "feature": nonzero,
                    "count": counts[nonzero],
                }
            )


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language n-gram log probabilities and scripts, in descending order of training text size."""

    languages: list[str]
    gram_scores: np.ndarray
    uses_script: np.ndarray

    def _word_scores(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's per-language scores, its letter count, and whether any language uses its script."""
        scores = np.zeros((len(words), len(self.languages)), np.float32)
        letter_counts = np.zeros(len(words), np.int64)
        has_known_script = np.zeros(len(words), bool)
        for chunk, features in _iter_word_features(words):
            candidates = self.uses_script[:, features.script] & (features.letters > 0)
            letter_counts[chunk], has_known_script[chunk] = (
                features.letters,
                candidates.any(axis=0),
            )
            for language in np.flatnonzero(candidates.any(axis=1)):
                char_scores = (
                    sum(self.gram_scores[language][grams] for grams in features.grams)
                    * features.counted
                )
                scores[chunk, language] = (
                    B.run_sums(char_scores, features.offsets) / _NGRAM_ORDERS
                )
            scores[chunk][(has_known_script[chunk] & ~candidates).T] = -np.inf
        return scores, letter_counts, has_known_script

    def label(self, texts: pa.Array, switch_penalty: float) -> pa.StructArray:
        """Predict the language, score and spans of each text. See ``identify_languages`` for details."""
        words = B.split_words(texts)
        word_ids, unique_words = B.numbered(words.values)
        scores, letter_counts, has_known_script = self._word_scores(unique_words)
        labels = viterbi_decode(scores, word_ids, words.offsets, switch_penalty)
        text_indices = B.offsets_to_run_ids(words.offsets)

        shape = len(texts), len(self.languages)
        votes = np.bincount(
            text_indices * shape[1] + labels,
            (letter_counts * has_known_script)[word_ids],
            np.prod(shape),
        ).reshape(shape)
        top_label = votes.argmax(axis=1)
        total_letters = B.run_sums(letter_counts[word_ids], words.offsets)
        has_top_label = labels == top_label[text_indices]
        log_likelihoods = np.stack(
            [
                B.run_sums(np.where(has_top_label, column[word_ids], 0), words.offsets)
                for column in scores.T
            ]
        )
        log_ratios = np.minimum(
            log_likelihoods - log_likelihoods[top_label, np.arange(len(texts))], 0
        )
        score = (
            votes.max(axis=1)
            / np.maximum(total_letters, 1)
            / np.exp(log_ratios).sum(axis=0)
        )

        names = pa.array([*self.languages, UNDETERMINED])
        language = names.take(
            np.where(total_letters > 0, top_label, len(self.languages))
        )
        return B.to_struct_array(
            lang_pred=language,
            score=score,
            spans=_build_language_spans(texts, words, text_indices, labels, names),
        )


def _build_language_spans(
    texts: pa.Array,
    words: B.Words,
    text_indices: np.ndarray,
    labels: np.ndarray,
    names: pa.Array,
) -> pa.Array:
    """Merge each text's consecutive words with the same label into spans with code point offsets."""
    data, offsets = B.flatten_strings(texts)
    continuation_positions = np.flatnonzero(B.is_continuation_byte(data))
    boundaries = np.append(
        np.flatnonzero(B.run_start_mask(text_indices, labels)), len(labels)
    )
    first, last = boundaries[:-1], boundaries[1:] - 1
    byte_offsets = (
        offsets[text_indices[first]],
        words.starts[first],
        words.starts[last] + B.byte_lengths(words.values)[last],
    )
    text_start, start, stop = (
        positions - np.searchsorted(continuation_positions, positions)
        for positions in byte_offsets
    )
    spans = B.to_struct_array(
        lang=names.take(labels[first]), start=start - text_start, stop=stop - text_start
    )
    return B.to_list_array(spans, np.searchsorted(first, words.offsets))


def fit_language_profiles(docs: DataFrame) -> LanguageProfiles:
    """Fit language profiles from the n-gram and script counts of all texts with a non-null ``lang``.

    If none contains a letter, the only language is ``und``. Raises ``ValueError`` above ``MAX_LANGUAGES`` labels.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        "lang", valid_text().alias("text")
    )
    counts = labelled.mapInArrow(
        _count_by_language, "lang string, feature bigint, count double"
    )
    totals = counts.groupBy("lang", "feature").agg(
        F.sum("count").cast("float").alias("count")
    )
    features = collect_list(
        struct(col("feature").cast("int").alias("feature"), "count")
    ).alias("features")
    profiles = (
        totals.groupBy("lang")
        .agg(features, F.sum("count").alias("size"))
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")

    profiles = profiles.sort_by([("size", "descending"), ("lang", "ascending")])
    count_matrix = np.zeros(
        (max(len(profiles), 1), _BUCKETS + len(_SCRIPTS)), np.float32
    )
    for row, feature_counts in zip(count_matrix, profiles["features"]):
        feature, count = feature_counts.values.flatten()
        row[feature.to_numpy()] = count.to_numpy()
    gram_freqs, script_freqs = (
        block / np.maximum(block.sum(axis=1, keepdims=True), 1)
        for block in np.hsplit(count_matrix, [_BUCKETS])
    )
    gram_scores = np.log((1 - _SMOOTHING) * gram_freqs + _SMOOTHING / _BUCKETS)
    return LanguageProfiles(
        profiles["lang"].to_pylist() or [UNDETERMINED],
        gram_scores,
        script_freqs >= _MIN_SCRIPT_SHARE,
    )


def _predict_language(profiles: LanguageProfiles, switch_penalty: float) -> Column:
    batch_bytes = _TEXT_BYTES_PER_BATCH // (1 + len(profiles.languages) // 32)
    return B.map_text_batches(
        partial(profiles.label, switch_penalty=switch_penalty),
        _PREDICTION_SCHEMA,
        valid_text(),
        batch_bytes,
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, switch_penalty: float = 12.0
) -> DataFrame:
    """Predict each document's language from its text alone. Each language switch costs ``switch_penalty`` nats.

    Returns one row per input row: ``doc_id``; ``spans`` (``lang``, zero-based ``start`` and exclusive ``stop``, in
    code points); ``lang_pred``, the language covering the most letters; and ``score``, its fraction of the letters
    multiplied by the probability that the words assigned to it are in that language rather than another.

    Text that is null or has no letters gets ``und`` with score 0. Letters in an unknown script count toward no
    language. Ties resolve to the language with the most training text. Long texts are not truncated, and duplicate
    rows get identical results. Other columns are ignored, and empty input produces empty output.
    """
    return docs.select(
        "doc_id", _predict_language(profiles, switch_penalty).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language_score(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.3,
    switch_penalty: float = 12.0,
) -> DataFrame:
    """Return the rows whose ``identify_languages`` score is at least ``min_score``, preserving all columns.

    A null ``lang`` is filled with the prediction. If the profiles are empty, this only drops texts without letters.
    """
    if not profiles.uses_script.any():
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_docs = docs.select(
        struct("*").alias("row"),
        _predict_language(profiles, switch_penalty).alias("found"),
    )
    labelled_row = col("row").withField("lang", coalesce("row.lang", "found.lang_pred"))
    return (
        scored_docs.filter(col("found.score") >= min_score)
        .select(labelled_row.alias("row"))
        .select("row.*")
    )
