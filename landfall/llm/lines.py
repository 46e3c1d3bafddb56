"""Exact and near-duplicate line removal using a segment-partition similarity join.

If a line is split into ``edits + 1`` segments, any ``edits`` edits leave at least one intact and close to its
original offset. Lines are indexed by segment within length buckets, and probe the index with their substrings at
those offsets. Text is fetched and verified only for lines that share a posting list.

Templated lines skew the posting lists of the template's fixed words. An oversized list is re-indexed on the text
that differs between its lines, after stripping the shared segment and the common prefix and suffix.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    map_from_entries,
    posexplode_outer,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from landfall.llm import batches as B
from landfall.llm.corpus import WHITESPACE_PATTERN, ROW_KEY, row_key, valid_text
from landfall.llm.edit_distance import MAX_EDITS, bigram_parities, within_edit_distance
from landfall.llm.postings import (
    Refinement,
    deal_tiles,
    filter_shared_lists,
    split_oversized_lists,
)
from landfall.runtime.scratch import (
    IndexedRows,
    Materializer,
    addressed,
    materialize,
    workspace,
)

_VERIFY_BYTES_PER_BATCH = 2**22
_VERIFY_PAIRS_PER_BATCH = 2**15
_MAX_REFINEMENTS = 3
_BLANK_LINE_PATTERN = rf"\A{WHITESPACE_PATTERN}*\z"


def _build_probes(edits: int) -> Column:
    """Return the (segment, shift) pairs to probe. Some intact segment ``i`` has at most ``i`` edits before it and
    ``edits - i`` after it, so the first half of the segments is offset from the line start and the rest from its end.
    """
    max_shifts = (min(segment, edits - segment) for segment in range(edits + 1))
    probes = (
        (segment, shift)
        for segment, max_shift in enumerate(max_shifts)
        for shift in range(-max_shift, max_shift + 1)
    )
    return array(
        *(
            expr(f"struct({segment} AS segment, {shift} AS shift)")
            for segment, shift in probes
        )
    )


def _assign_length_buckets(
    lines: DataFrame, max_edits: int, chars_per_edit: int
) -> DataFrame:
    """Index each line in its length bucket, and add probe-only rows for lower buckets within ``max_edits``."""
    bucket = floor(col("length") / chars_per_edit).cast("int")
    min_bucket = greatest(
        floor((col("length") - max_edits) / chars_per_edit).cast("int"), lit(1)
    )
    bucketed = lines.filter(col("length") >= chars_per_edit).withColumn(
        "key", explode(sequence(min_bucket, bucket))
    )
    return bucketed.withColumns(
        {
            "indexed": col("key") == bucket,
            "edits": least("key", lit(max_edits)),
            "shortest": col("key") * chars_per_edit,
            "rest": col("line"),
            "rest_length": col("length"),
        }
    )


def _build_segment_postings(entries: DataFrame, max_edits: int) -> DataFrame:
    """Emit a posting for each segment and shift of ``rest``, removing that substring from ``rest``.

    Lines that share an intact segment stay within the same edit distance once it is removed, so this can be reapplied
    to split an oversized list. ``shortest`` is a lower bound on the length of any indexed ``rest`` in the list.
    """
    probes = array(*map(_build_probes, range(max_edits + 1)))[col("edits")]
    width = "CAST(shortest DIV (edits + 1) AS int)"
    start = f"1 + shift + IF(2 * segment <= edits, segment * {width}, rest_length - (edits + 1 - segment) * {width})"
    postings = entries.select("*", inline(probes)).withColumns(
        {
            "key": expr(f"xxhash64(key, segment, substring(rest, {start}, {width}))"),
            "indexed": expr("indexed AND shift = 0"),
            "rest": expr(f"overlay(rest, '', {start}, {width})"),
            "rest_length": expr(f"rest_length - {width}"),
            "shortest": expr(f"shortest - {width}"),
        }
    )
    return postings.drop("segment", "shift")


def _common_prefix_length(text: str) -> Column:
    """Return the length of a group's longest common prefix, which is that of its minimum and maximum values."""
    char_matches = (
        f"zip_with(split(min({text}), ''), split(max({text}), ''), (a, b) -> a <=> b)"
    )
    return least(
        expr(f"int(array_position(array_append({char_matches}, false), false)) - 1"),
        F.min(length("rest")),
    )


def _strip_common_affixes(postings: DataFrame, keep: Materializer) -> DataFrame:
    """Strip each list's common prefix and suffix from ``rest``. Edit distances within the list are unchanged."""
    affixes = postings.groupBy("key").agg(
        _common_prefix_length("rest").alias("head"),
        _common_prefix_length("reverse(rest)").alias("tail"),
        F.min(length("rest")).alias("room"),
        F.min(when(col("indexed"), length("rest"))).alias("shortest"),
    )
    trims = affixes.selectExpr(
        "key", "head", "least(head + tail, room) AS cut", "shortest - cut AS shortest"
    )
    joined = (
        postings.drop("shortest")
        .join(keep(trims), "key")
        .withColumn("rest_length", expr("length(rest) - cut"))
    )
    return joined.withColumn(
        "rest", expr("substring(rest, head + 1, rest_length)")
    ).drop("head", "cut")


def _filter_candidate_lists(postings: DataFrame, keep: Materializer) -> DataFrame:
    """Keep lists with multiple postings, at least one of them indexed, and add their ``size``."""
    return filter_shared_lists(postings, keep, having="bool_or(indexed)")


def _find_first_matches(rows: pa.RecordBatch) -> np.ndarray:
    """Map each row to the first similar row in its tile, or to itself. Rows must be sorted by ``tile`` and ``place``."""
    code_points, offsets = B.to_code_points(rows["line"])
    lengths = np.diff(offsets)
    parities = bigram_parities(code_points, offsets)
    tiles, side, edits, member = (
        rows[name].to_numpy() for name in ("tile", "side", "edits", "member")
    )
    indexed = rows["indexed"].to_numpy(zero_copy_only=False)
    first_match = np.arange(len(rows))
    later = np.arange(len(rows))
    earlier = np.searchsorted(tiles, tiles)
    while len(later):
        candidates, n_pairs = [], 0
        while len(later) and n_pairs < _VERIFY_PAIRS_PER_BATCH:
            active = earlier < first_match[later]
            earlier, later = earlier[active], later[active]
            passes_filter = (
                np.bitwise_count(parities[earlier] ^ parities[later])
                <= 4 * edits[later]
            )
            candidates.append(np.stack([earlier[passes_filter], later[passes_filter]]))
            n_pairs += candidates[-1].shape[1]
            earlier += 1
        a, b = np.concatenate(candidates, axis=1)
        eligible = (
            (indexed[a] | indexed[b])
            & ((side[a] != side[b]) | (side[a] == 2))
            & (member[a] != member[b])
        )
        eligible &= (edits[a] == edits[b]) & (
            np.abs(lengths[a] - lengths[b]) <= edits[b]
        )
        a, b = a[eligible], b[eligible]
        similar = within_edit_distance(code_points, offsets, a, b, edits[b])
        np.minimum.at(first_match, b[similar], a[similar])
    return first_match


def _verify_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in B.rebatch_by_key(batches, "tile", _VERIFY_BYTES_PER_BATCH):
        first_match = _find_first_matches(rows)
        matched = np.flatnonzero(first_match < np.arange(len(rows)))
        yield pa.record_batch(
            {
                "member": rows["member"].take(matched),
                "place": rows["place"].take(first_match[matched]),
            }
        )


def _build_posting_lists(
    lines: IndexedRows,
    max_edits: int,
    chars_per_edit: int,
    max_list: int,
    keep: Materializer,
) -> DataFrame:
    """Build postings, including line text, such that any two similar lines share at least one list."""

    def build_postings(df: DataFrame) -> DataFrame:
        members = df.withColumnRenamed("address", "member")
        return _build_segment_postings(
            _assign_length_buckets(members, max_edits, chars_per_edit), max_edits
        )

    def refine(oversized: DataFrame) -> DataFrame:
        return _filter_candidate_lists(
            _build_segment_postings(_strip_common_affixes(oversized, keep), max_edits),
            keep,
        )

    candidates = _filter_candidate_lists(
        build_postings(lines.rows).select("key", "member", "indexed"), keep
    )
    sizes = candidates.groupBy("member").agg(
        map_from_entries(collect_set(struct("key", "size"))).alias("sizes")
    )
    fetched = lines.fetch(keep(sizes).withColumnRenamed("member", "address"))
    sized = build_postings(fetched).withColumn("size", try_element_at("sizes", "key"))
    postings = split_oversized_lists(
        sized.filter("size > 1").drop("sizes"),
        [Refinement(refine, max_list)] * _MAX_REFINEMENTS,
        keep,
    )
    return postings.select("key", "size", "member", "indexed", "edits", "place", "line")


def _find_earliest_similar_lines(postings: DataFrame, max_list: int) -> DataFrame:
    """Return the ``address`` of each distinct line with an earlier near-duplicate, and the earliest match's position."""
    matches = deal_tiles(postings, max_list, "place").mapInArrow(
        _verify_candidates, postings.select("member", "place").schema
    )
    return matches.groupBy(col("member").alias("address")).agg(
        F.min("place").alias("similar")
    )


def _find_first_occurrences(texts: DataFrame) -> DataFrame:
    """Return each distinct non-blank line with its ``length`` and the position (``place``) of its first occurrence."""
    lines = texts.select(
        "doc_id",
        *ROW_KEY,
        posexplode_outer(split("text", "\n")).alias("number", "line"),
    )
    position = struct(isnull("doc_id").alias("no_id"), *ROW_KEY, "number")
    distinct = (
        lines.filter(~col("line").rlike(_BLANK_LINE_PATTERN))
        .groupBy("line")
        .agg(F.min(position).alias("place"))
    )
    return distinct.withColumn("length", length("line"))


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 2, chars_per_edit: int = 16, max_list: int = 2048
) -> DataFrame:
    """Remove exact and near-duplicates of earlier lines, ordered by document id and line number.

    Near-duplicates differ by at most one edit per ``chars_per_edit`` characters of the shorter line, capped at
    ``max_edits``, so very short lines must match exactly. Lines are compared against the input: an earlier line counts
    even if it is also removed. Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_lines``,
    ``n_removed`` and ``near_copies``. The latter lists each first occurrence removed as a near-duplicate: its
    zero-based ``line`` number, and the ``like_doc_id`` and ``like_line`` of its earliest match. ``max_list`` affects
    performance only.

    Lines are split on line feeds and may be any length. Blank lines are kept, and null text is one empty line. Null
    ids sort last, and different texts with the same id are ordered by hash. Rows with the same id and text count as one
    document and get the same result. Invalid UTF-8 becomes U+FFFD, other columns are ignored, and empty input yields
    empty output.
    """
    if not 0 <= max_edits <= MAX_EDITS or chars_per_edit < 2:
        raise ValueError(
            f"Lines can differ by 0 to {MAX_EDITS} edits, with at least 2 characters for each"
        )
    texts = docs.select("doc_id", *row_key(), valid_text().alias("text"))
    with workspace(docs.sparkSession) as keep, addressed(
        _find_first_occurrences(texts)
    ) as lines:
        similar = _find_earliest_similar_lines(
            _build_posting_lists(lines, max_edits, chars_per_edit, max_list, keep),
            max_list,
        )
        near_duplicate_sql = """named_struct('line', number, 'like_doc_id', IF(similar.no_id, NULL, similar.id_key),
            'like_line', similar.number)"""
        dedup_results = materialize(
            lines.rows.select("address", "place.*")
            .join(similar, "address", "left")
            .repartition(*ROW_KEY)
            .groupBy(ROW_KEY)
            .agg(
                expr(
                    "collect_list(number) FILTER (WHERE similar IS NULL) AS originals"
                ),
                expr(
                    f"sort_array(collect_list({near_duplicate_sql}) FILTER (WHERE similar IS NOT NULL)) AS near_copies"
                ),
            )
        )

    blanks = array_compact(
        transform(
            "lines", lambda line, number: when(line.rlike(_BLANK_LINE_PATTERN), number)
        )
    )
    return (
        texts.join(dedup_results, ROW_KEY, "left")
        .withColumn("lines", split("text", "\n"))
        .withColumn(
            "staying", sort_array(concat(coalesce("originals", array()), blanks))
        )
        .selectExpr(
            "doc_id",
            r"concat_ws('\n', transform(staying, number -> lines[number])) AS text",
            "CAST(size(lines) AS bigint) AS n_lines",
            "CAST(size(lines) - size(staying) AS bigint) AS n_removed",
            "coalesce(near_copies, array()) AS near_copies",
        )
    )
