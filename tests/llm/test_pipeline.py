import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.texts import documents, random_text, stored_rows
from tests.support.settings import session_settings

COLUMNS = ("doc_id", "text", "lang", "source")

# Document IDs that each stage drops when run on the full set of edge-case rows.
DROPPED = {
    "language_id": [1, 2, 3, 11],
    "exact_dedup": [2, 5, None, None],
    "simhash_near_dedup": [2, 3, 5, None, None],
    "mix_sources": [],
    "byte_level_bpe": [],
}


@pytest.mark.parametrize("name", DROPPED)
def test_each_stage_handles_edge_case_rows(spark, odd_rows, name):
    docs_df = documents(spark, [(*row, "xx", None) for row in odd_rows], COLUMNS)
    actual_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    rows = actual_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in odd_rows
    ) - Counter(DROPPED[name])
    if name != corpus_pipeline.STAGES[-1][0]:
        assert actual_df.dtypes == docs_df.dtypes
        assert Counter(rows) <= Counter(docs_df.collect())


def test_pipeline_output_reflects_every_stage(spark, tmp_path):
    sources = {
        doc_id: "large" if doc_id < 36 else "ab"[doc_id % 2] for doc_id in range(44)
    }
    rows = [
        (doc_id, random_text(doc_id, 800), "xx", source)
        for doc_id, source in sources.items()
    ]
    rows += [
        (100, "1 2 3", "xx", "a"),
        (101, random_text(40, 800), "xx", "a"),
        (102, random_text(41, 800).upper(), None, "b"),
    ]
    documents(spark, rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = sorted(
            corpus_pipeline.run(spark, str(tmp_path)).collect(),
            key=lambda row: row.position,
        )
    assert [sources[row.doc_id] for row in actual] == [
        "large",
        "large",
        "a",
        "b",
        "large",
    ] * 4


def test_pipeline_retains_most_documents_without_duplicates_and_round_trips_text(
    spark, medium_dir
):
    texts = dict(stored_rows(medium_dir, "documents", "doc_id", "text"))
    rows = corpus_pipeline.run(spark, medium_dir).collect()
    assert len({texts[row.doc_id] for row in rows}) == len(rows) > 0.8 * len(texts)
    assert all(
        row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        for row in rows
    )
