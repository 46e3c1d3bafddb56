import random

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm.batches import to_code_points
from landfall.llm.edit_distance import within_edit_distance
from landfall.llm.jobs import repeated_lines
from landfall.llm.lines import remove_repeated_lines
from tests.llm.texts import documents, id_order, random_text, stored_rows, split_words
from tests.support.compare import assert_same_rows


def is_within(a, b, edits):
    if edits < abs(len(a) - len(b)):
        return False
    pos = next((pos for pos, (x, y) in enumerate(zip(a, b)) if x != y), None)
    return pos is None or any(
        is_within(a[pos + i :], b[pos + j :], edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def apply_random_edits(rng, line, edits, alphabet="abé世"):
    for _ in range(edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos] + rng.choice(["", *alphabet]) + line[pos + rng.randint(0, 1) :]
        )
    return line


def brute_force(rows, max_edits=2, chars_per_edit=16):
    seen, results = {}, {}
    for doc_id, text in sorted(set(rows), key=lambda row: id_order(row[0])):
        lines = (text or "").split("\n")
        retained_lines = []
        near_duplicates = []
        for line_index, line in enumerate(lines):
            if not split_words(line):
                retained_lines.append(line)
            elif line not in seen:
                edit_limits = (
                    min(max_edits, min(len(line), len(prev)) // chars_per_edit)
                    for prev in seen
                )
                match = next(
                    (
                        seen[prev]
                        for prev, edits in zip(seen, edit_limits)
                        if is_within(line, prev, edits)
                    ),
                    None,
                )
                seen[line] = doc_id, line_index
                if match:
                    near_duplicates.append((line_index, *match))
                else:
                    retained_lines.append(line)
        results[doc_id, text] = (
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
            near_duplicates,
        )
    return [results[row] for row in rows]


def test_banded_edit_distance_matches_reference():
    rng = random.Random(1)
    left = [random_text(seed, rng.randint(0, 12), "ab") for seed in range(3000)]
    right = [apply_random_edits(rng, line, rng.randint(0, 7)) for line in left]
    edits = np.array([rng.randint(0, 4) for _ in left])
    indices = np.arange(len(left))
    actual = within_edit_distance(
        *to_code_points(pa.array(left + right)), indices, indices + len(left), edits
    )
    assert list(actual) == list(map(is_within, left, right, edits))
    assert 0.3 < actual.mean() < 0.7


def test_keeps_first_occurrence_and_requires_exact_match_for_short_lines(spark):
    notice = "Copyright {} by the Invented Widget Company"
    rows = [
        (1, f"Yes.\n{notice.format(2019)}\n\nYes."),
        (2, f"Yet.\n\n{notice.format(2020)}\n{notice.format(1845)}"),
    ]
    assert sorted(remove_repeated_lines(documents(spark, rows)).collect()) == [
        (1, f"Yes.\n{notice.format(2019)}\n", 4, 1, []),
        (2, f"Yet.\n\n{notice.format(1845)}", 4, 1, [(2, 1, 1)]),
    ]


@pytest.mark.parametrize(
    "max_edits, chars_per_edit, max_list",
    [(2, 16, 2048), (2, 16, 6), (4, 5, 25), (0, 9, 9)],
)
def test_splitting_posting_lists_preserves_all_matches(
    spark, max_edits, chars_per_edit, max_list
):
    rng = random.Random(max_list)
    originals = [
        ("a shared start " * (seed % 3) + random_text(seed, 20))[: 12 + seed]
        for seed in range(45)
    ]
    lines = [
        apply_random_edits(rng, rng.choice(originals), rng.randint(0, 5))
        for _ in range(600)
    ]
    rows = [(doc_id, "\n".join(lines[doc_id::100])) for doc_id in range(100)]
    actual_df = remove_repeated_lines(
        documents(spark, rows), max_edits, chars_per_edit, max_list
    )
    assert_same_rows(actual_df, brute_force(rows, max_edits, chars_per_edit))


@pytest.mark.parametrize(
    "template",
    ["{} is the code of this 😀 page", "Thanks for order {}, which ships today"],
)
def test_templated_lines_are_indexed_by_variable_part(spark, list_sizes, template):
    rng = random.Random(3)
    codes = ["".join(rng.choices("0123456789abcdé世", k=12)) for _ in range(300)]
    codes += [
        apply_random_edits(rng, rng.choice(codes), rng.randint(1, 3))
        for _ in range(150)
    ]
    rows = list(enumerate(map(template.format, codes)))
    assert_same_rows(
        remove_repeated_lines(documents(spark, rows), max_list=32), brute_force(rows)
    )
    assert max(list_sizes) <= 32


def test_overlapping_common_prefix_and_suffix_are_trimmed_once(spark):
    infixes = [
        "",
        "a",
        "aa",
        "aaa",
        "aaaaaa",
        "b",
        "ab",
        "ba",
        "bab",
        "bbbb",
        "abbbba",
        "bbbbbbb",
    ]
    rows = [
        (doc_id, "a" * 18 + infix + "a" * 18)
        for doc_id, infix in enumerate(reversed(infixes))
    ]
    assert_same_rows(
        remove_repeated_lines(documents(spark, rows), max_list=8), brute_force(rows)
    )


def test_invalid_utf8_bytes_are_treated_as_replacement_characters(spark):
    # Synthetic lines containing invalid UTF-8.
    raw_rows = [
        (1, b"a line with a \xff in the middle"),
        (2, b"a line with a \xff in the muddle"),
    ]
    docs_df = spark.createDataFrame(raw_rows, "doc_id bigint, raw binary").selectExpr(
        "doc_id", "string(raw) AS text"
    )
    expected = brute_force(
        [(doc_id, raw.decode(errors="replace")) for doc_id, raw in raw_rows]
    )
    assert_same_rows(remove_repeated_lines(docs_df), expected)


def test_handles_edge_case_rows(odd_docs, odd_rows):
    assert_same_rows(remove_repeated_lines(odd_docs), brute_force(odd_rows))


def test_job_matches_brute_force(spark, small_dir):
    expected = brute_force(stored_rows(small_dir, "documents", "doc_id", "text"))
    assert_same_rows(repeated_lines(spark, small_dir), expected)
