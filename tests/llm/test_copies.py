import random
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from landfall.definitions import load_sql_definition
from landfall.llm.copies import find_exact_duplicates
from landfall.llm.corpus import ROW_KEY
from landfall.llm.jobs import exact_copies
from landfall.llm.trie import PatriciaTrie, Terminal
from tests.llm.texts import documents, random_text, stored_rows
from tests.support.compare import assert_same_rows


def reference_copy_owners(rows):
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        duckdb.connect()
        .register("documents", table)
        .sql(load_sql_definition("copy_owners"))
        .fetchall()
    )


@pytest.mark.parametrize("limit", [0, 20_000, 10**9])
def test_duplicates_of_a_string_are_all_in_memory_or_all_spilled(limit):
    rng = random.Random(limit)
    strings = [bytes(rng.choices(b"\x00ab", k=rng.randint(0, 6))) for _ in range(2000)]
    trie, spilled = PatriciaTrie(), Counter()
    for index, string in enumerate(strings):
        if not trie.insert(string, Terminal((index,), 1, [index])):
            spilled[string] += 1
        elif trie.size > limit:
            spilled.update(
                {string: terminal.copies for string, terminal in trie.spill()}
            )
    in_memory = dict(trie)
    assert in_memory and not in_memory.keys() & spilled.keys()
    assert bool(spilled) == (limit < 10**9)
    assert trie.size < limit + 2000
    assert spilled + Counter(
        {string: terminal.copies for string, terminal in in_memory.items()}
    ) == Counter(strings)
    assert all(
        terminal.owner == (strings.index(string),)
        for string, terminal in in_memory.items()
    )


def test_normalization_only_collapses_ascii_whitespace(spark):
    rows = [
        (4, "a b"),
        (3, "a\n\t b"),
        (5, "a\x0bb"),
        (6, "a b "),
        (7, "A b"),
        (8, "a b"),
        (2, None),
        (9, ""),
    ]
    keep_ids = dict(
        find_exact_duplicates(documents(spark, rows))
        .select("doc_id", "keep_id")
        .collect()
    )
    assert keep_ids == {3: 3, 4: 3, 5: 3, 6: 6, 7: 7, 8: 8, 2: 2, 9: 2}


def test_handles_edge_case_rows(odd_docs, odd_rows):
    assert_same_rows(
        find_exact_duplicates(odd_docs).drop(*ROW_KEY), reference_copy_owners(odd_rows)
    )


def test_spilled_subtrees_are_deduplicated_in_later_passes(spark):
    rows = [
        (doc_id, "shared " + random_text(doc_id % 90 * (doc_id % 3 > 0), 5))
        for doc_id in range(400)
    ]
    assert_same_rows(
        find_exact_duplicates(documents(spark, rows), trie_bytes=4000).drop(*ROW_KEY),
        reference_copy_owners(rows),
    )


def test_job_matches_sql_definition(spark, medium_dir):
    assert_same_rows(
        exact_copies(spark, medium_dir),
        reference_copy_owners(stored_rows(medium_dir, "documents", "doc_id", "text")),
    )
