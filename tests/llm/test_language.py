import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from landfall.llm.jobs import document_languages
from landfall.llm.language import (
    identify_languages,
    filter_by_language_score,
    fit_language_profiles,
)
from landfall.llm.viterbi import viterbi_decode
from tests.llm.texts import documents, random_text, stored_rows

COLUMNS = ("doc_id", "text", "lang")

# Alphabets for three synthetic languages.
LETTERS = {"front": "abcdefghi", "back": "aeirstuvw", "cyrillic": "абвгдежзи"}


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (i, random_text(i, 3000 - 900 * i, alphabet), lang)
        for i, (lang, alphabet) in enumerate(LETTERS.items())
    ]
    return fit_language_profiles(
        documents(spark, [*rows, (8, "αβγ", None), (9, None, "silent")], COLUMNS)
    )


@pytest.mark.parametrize("lane_length", [1, 2, 1024])
@pytest.mark.parametrize("penalty", [0, 0.7, 2, 50])
def test_viterbi_finds_optimal_label_sequence(penalty, lane_length):
    offsets = np.cumsum([0, 0, 1, 6, 0, 3, 6, 5, 0])
    scores = np.random.default_rng(1).normal(size=(offsets[-1], 3))
    labels = viterbi_decode(
        scores, np.arange(len(scores)), offsets, penalty, lane_length
    )
    for start, stop in pairwise(offsets):
        path_scores = {
            path: sum(scores[range(start, stop), list(path)])
            - penalty * sum(a != b for a, b in pairwise(path))
            for path in product(range(3), repeat=stop - start)
        }
        assert tuple(labels[start:stop]) == max(path_scores, key=path_scores.get)


def test_splits_mixed_language_text_into_spans_ignoring_single_word_noise(
    spark, profiles
):
    front = "bad chef hid big cab fig dice"
    back = "rust wust truv sturw"
    cyrillic = "где"
    rows = [
        (1, f" {cyrillic} {front}\n{back} "),
        (2, f"{front} s {front}"),
        (3, "αβγ δε"),
        (4, "вид αβγ"),
    ]
    predictions = {
        row.doc_id: row
        for row in identify_languages(documents(spark, rows), profiles).collect()
    }
    assert [
        (lang, rows[0][1][start:stop]) for lang, start, stop in predictions[1].spans
    ] == [
        ("cyrillic", cyrillic),
        ("front", front),
        ("back", back),
    ]
    assert (predictions[1].lang_pred, predictions[1].score) == (
        "front",
        pytest.approx(23 / 43),
    )
    assert [span.lang for span in predictions[2].spans] == ["front"]
    assert (predictions[3].lang_pred, predictions[3].score) == ("front", 0)
    assert (predictions[4].lang_pred, predictions[4].score) == ("cyrillic", 0.5)


def test_handles_edge_case_rows(odd_docs, odd_rows, profiles):
    predictions = identify_languages(odd_docs, profiles).collect()
    assert len(predictions) == len(odd_rows)
    non_alpha_ids = {
        doc_id for doc_id, text in odd_rows if not any(map(str.isalpha, text or ""))
    }
    for row in predictions:
        assert row.lang_pred in (["und"] if row.doc_id in non_alpha_ids else LETTERS)
        assert 0 <= row.score <= (row.doc_id not in non_alpha_ids)


def test_filter_keeps_only_identified_rows_and_fills_missing_labels(spark, profiles):
    rows = [
        (1, "rust wust", None),
        (2, "bad chef", "given"),
        (3, "αβγ", "front"),
        (4, "1 2 3", "front"),
    ]
    filtered_df = filter_by_language_score(documents(spark, rows, COLUMNS), profiles)
    assert sorted(filtered_df.select("doc_id", "lang").collect()) == [
        (1, "back"),
        (2, "given"),
    ]


def test_unlabelled_corpus_is_undetermined_and_filter_keeps_texts_with_letters(spark):
    docs_df = documents(spark, [(1, "some words", None), (2, "1 2 3", None)], COLUMNS)
    profiles = fit_language_profiles(docs_df)
    assert {
        (row.lang_pred, row.score)
        for row in identify_languages(docs_df, profiles).collect()
    } == {("und", 0)}
    assert [
        row.doc_id for row in filter_by_language_score(docs_df, profiles).collect()
    ] == [1]


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = dict(stored_rows(medium_dir, "documents", "doc_id", "lang"))
    predictions = document_languages(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        key: zlib.crc32(b"%d" % key) % 5 == 0 for key in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )
