"""Corpus pipeline: language filtering, exact and near deduplication, source mixing, and tokenization.

Each stage takes a session, the previous stage's output, and the source directory. Every stage except the last
preserves the input columns, including extra ones, and returns an empty DataFrame for empty input.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from landfall.llm import bpe, copies, language, mixing, simhash
from landfall.llm.corpus import read_table
from landfall.llm.jobs import multilingual_vocabulary
from landfall.operators.identity import assign_ids, assign_ids_to_scan
from landfall.runtime.scratch import materialize, workspace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles on the labelled documents and drop documents that match no profile.

    Null texts and texts with no letters are dropped, a null ``lang`` is imputed, and duplicates get the same result.
    """
    return language.filter_by_language_score(docs, language.fit_language_profiles(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id. Null texts count as empty and null ids sort last."""
    return copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Null and blank texts form one cluster."""
    return simhash.drop_near_copies(docs, shingle=4, max_distance=4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources and downsample those that exceed their weight. Null counts as its own source."""
    return mixing.mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``position``, ``n_tokens``, ``token_ids`` and the SHA-256 of the decoded text for each row.

    Positions are zero-based and follow the previous stage's file order, so the mixing order is preserved regardless
    of partitioning. A null text has no tokens, and duplicate rows get identical tokens.
    """
    texts_df = docs.select("doc_id", "text")
    try:
        indexed_df = assign_ids_to_scan(texts_df, 0, "position")
    except AnalysisException:
        # The input is not a direct file scan, so there is no order to preserve.
        indexed_df = assign_ids(texts_df, 0, "position")
    encoded_df = bpe.encode_texts(
        indexed_df,
        multilingual_vocabulary(),
        ["token_ids", "decoded"],
        ["doc_id", "position"],
    )
    return encoded_df.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_to_weights),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results in shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    *prep_stages, (_, final_stage) = STAGES
    with workspace(spark) as materialize_temp:
        for stage_number, (_, stage) in enumerate(prep_stages, start=1):
            # Only the final stage's input needs to outlive this call.
            write = (
                materialize if stage_number == len(prep_stages) else materialize_temp
            )
            docs = write(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
