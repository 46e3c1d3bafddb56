"""Jobs that run each operator with its production settings on a full table from a source directory."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, lpad

from landfall.llm import (
    bpe,
    copies,
    language,
    lines,
    mixing,
    passages,
    quality,
    scoring,
    simhash,
    warc,
)
from landfall.llm.corpus import ROW_KEY, in_fold, read_table
from landfall.runtime.scratch import scratch_path


@cache
def multilingual_vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """Load the 50,000-token multilingual byte-level vocabulary from ``folder`` (default: ``TOKENIZER_DIR``)."""
    return bpe.Vocabulary.from_rank_file("byte_bpe_multi_50k.tiktoken", folder)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how much of each document lies in duplicated 200-byte passages, with a digest of the remaining text."""
    return passages.remove_repeated_passages(
        read_table(spark, source_dir, "documents"), window=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(removed) AS bigint) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same whitespace-normalized text."""
    return copies.find_exact_duplicates(
        read_table(spark, source_dir, "documents")
    ).drop(*ROW_KEY)


def archived_pages(
    spark: SparkSession, source_dir: str, path: str | None = None
) -> DataFrame:
    """Write all pages as WARC records to ``path`` (default: scratch space), then read them back and index them."""
    archive = warc.archive_pages(
        read_table(spark, source_dir, "pages"), path or scratch_path(spark, "archive")
    )
    return warc.index_records(archive.records())


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each document's SimHash over four-word shingles and its near-duplicate group (Hamming distance <= 4)."""
    groups = simhash.find_near_duplicates(
        read_table(spark, source_dir, "documents"), shingle=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove from each document the lines that are within two edits of an earlier line in the corpus."""
    return lines.remove_repeated_lines(read_table(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on four of five folds."""
    docs = read_table(spark, source_dir, "documents")
    held_out = in_fold(5, 0)
    predictions = language.identify_languages(
        docs, language.fit_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's likelihood under models trained on six of seven folds."""
    held_out = in_fold(7, 2)
    scores = scoring.score_texts(
        read_table(spark, source_dir, "documents"), trains=~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document a position in a mixture that downweights the largest sources to the square root of their excess."""
    return mixing.schedule_sources(
        read_table(spark, source_dir, "documents").select("doc_id", "source")
    )


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's token count, digests of its token ids and decoded bytes, and its character count."""
    docs = read_table(spark, source_dir, "documents")
    return bpe.encode_texts(
        docs, multilingual_vocabulary(), ["packed_ids", "stops", "decoded"]
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "CAST(nvl(try_element_at(stops, -1), 0) AS bigint) AS n_chars",
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each document's quality metrics and filter decision, using a line classifier fit on labelled documents."""
    docs = read_table(spark, source_dir, "documents")
    return quality.evaluate_quality(
        docs, quality.fit_line_classifier(docs, read_table(spark, source_dir, "labels"))
    )
