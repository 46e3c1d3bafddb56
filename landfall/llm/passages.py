"""Exact substring deduplication using a suffix sort truncated at the passage length.

Suffixes that share their first ``window`` bytes are exactly the duplicate windows. The leading sort key is a
window's anchor (see ``suffixes``) rather than its first bytes, which reduces the shuffle from one row per corpus
byte to one per seventy. The remaining keys are the bytes themselves, so hash collisions cannot cause false
matches. Each stage outputs the windows it has proven unique, and all remaining windows are duplicates. A passage
with a billion copies is therefore only counted, never joined back to its occurrences.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    inline,
    length,
    lit,
    sort_array,
    struct,
)

from landfall.llm.corpus import ROW_KEY, row_key, text_bytes
from landfall.llm.suffixes import MAX_CHUNK_LENGTH, anchor_runs, unique_windows
from landfall.runtime.scratch import Materializer, materialize, workspace

_RUN_SCHEMA = "id_key bigint, text_key bigint, anchor bigint, start int"
_EMPTY_RANGES_SQL = "CAST(array() AS array<struct<start: int, stop: int>>)"
_UNBOUNDED_LENGTH = str(2**31 - 1)


def _complement_ranges(ranges: str, end: str) -> Column:
    """Return the complement of ``ranges`` between 0 and ``end``. Both starts and stops must be in ascending order."""
    return expr(f"""filter(
            zip_with(concat(array(0), {ranges}.stop), concat({ranges}.start, array({end})),
                (start, stop) -> named_struct('start', start, 'stop', stop)),
            gap -> gap.start < gap.stop)""")


def _merge_ranges_by_document(ranges: DataFrame, output_col: str) -> DataFrame:
    """Collect each document's ranges into a sorted array, merging adjacent ranges."""
    sorted_ranges = sort_array(collect_list(struct("start", "stop")))
    doc_ranges = (
        ranges.repartition(*ROW_KEY).groupBy(ROW_KEY).agg(sorted_ranges.alias("ranges"))
    )
    gaps = doc_ranges.select(
        *ROW_KEY, _complement_ranges("ranges", _UNBOUNDED_LENGTH).alias("gaps")
    )
    return gaps.select(
        *ROW_KEY, _complement_ranges("gaps", _UNBOUNDED_LENGTH).alias(output_col)
    )


def _bind_text_bytes(expression: str) -> Column:
    """Bind the ``bytes`` column to ``whole`` in ``expression``, as each direct reference would copy the full text."""
    return expr(f"transform(array(bytes), whole -> {expression})[0]")


def _extract_candidate_chunks(texts: DataFrame, window: int) -> DataFrame:
    """Extract overlapping chunks of bounded length that cover all windows outside the ``alone`` ranges."""
    length_sql = f"least(gap.stop - start, {MAX_CHUNK_LENGTH}) + {window - 1}"
    chunk_sql = f"named_struct('start', start, 'bytes', substring(whole, start + 1, {length_sql}))"
    gap_chunks_sql = f"transform(sequence(gap.start, gap.stop - 1, {MAX_CHUNK_LENGTH}), start -> {chunk_sql})"
    candidates = texts.withColumn(
        "gaps", _complement_ranges("alone", f"length(bytes) - {window - 1}")
    )
    return candidates.select(
        *ROW_KEY,
        inline(_bind_text_bytes(f"flatten(transform(gaps, gap -> {gap_chunks_sql}))")),
    )


def _find_singleton_runs(chunks: DataFrame, window: int, gram: int) -> DataFrame:
    """Return the runs whose anchor occurs only once. Their windows are unique, so their text need not be shuffled."""
    extract_runs = partial(anchor_runs, window=window, gram=gram, with_bytes=False)
    runs = chunks.mapInArrow(extract_runs, f"{_RUN_SCHEMA}, stop int, sightings bigint")
    position_aggs = (F.min(name).alias(name) for name in (*ROW_KEY, "start", "stop"))
    return (
        runs.groupBy("anchor")
        .agg(F.sum("sightings").alias("sightings"), *position_aggs)
        .filter("sightings = 1")
    )


def _deduplicate_runs(chunks: DataFrame, window: int, gram: int) -> DataFrame:
    """Return one row per distinct run, summing the ``copies`` of its source chunks.

    The position columns are only meaningful for runs with a single copy.
    """
    extract_runs = partial(anchor_runs, window=window, gram=gram, with_bytes=True)
    runs = chunks.select(*ROW_KEY, "start", "bytes", "copies").mapInArrow(
        extract_runs, f"{_RUN_SCHEMA}, copies long, bytes binary"
    )
    position_aggs = (F.min(name).alias(name) for name in (*ROW_KEY, "start"))
    return runs.groupBy("anchor", "bytes").agg(
        F.sum("copies").alias("copies"), *position_aggs
    )


def _bucket_runs(
    chunks: DataFrame, window: int, gram: int, max_bucket: int, keep: Materializer
) -> DataFrame:
    """Group distinct runs by anchor into buckets of at most ``max_bucket`` runs.

    Oversized buckets are split using the anchors of longer n-grams. Once ``gram`` equals ``window``, the windows
    in a bucket are identical, so few distinct runs remain in it.
    """
    finished = []
    runs = keep(
        _deduplicate_runs(
            chunks.withColumn("copies", lit(1).cast("bigint")), window, gram
        )
    )
    while gram < window:
        oversized = keep(
            runs.groupBy("anchor").count().filter(col("count") > max_bucket)
        )
        if oversized.isEmpty():
            break
        finished.append(runs.join(oversized, "anchor", "left_anti"))
        gram = window - (window - gram) // 4
        runs = keep(
            _deduplicate_runs(runs.join(oversized, "anchor", "left_semi"), window, gram)
        )
    return reduce(DataFrame.unionByName, finished, runs)


def _join_ranges(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    ranges_col = ranges.columns[-1]
    return texts.join(ranges, ROW_KEY, "left").withColumn(
        ranges_col, coalesce(ranges_col, expr(_EMPTY_RANGES_SQL))
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 200, max_bucket: int = 4096
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that occurs more than once in the corpus.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` ranges (zero-based ``start``,
    exclusive ``stop``) and the ``kept`` bytes, which may split a character at a range boundary. Occurrences may
    overlap or be in the same document, but never span documents. All are removed, so no tie-breaking is needed.

    Null text is treated as empty, and texts shorter than ``window`` are unchanged. Long texts are split into
    overlapping chunks, so no window is missed. Duplicate rows count as copies of each other; null or duplicate ids
    have no effect. Other columns are ignored, and empty input yields empty output. ``max_bucket`` bounds memory use
    without affecting results.
    """
    if not 2 <= window <= MAX_CHUNK_LENGTH:
        raise ValueError(f"A window has 2 to {MAX_CHUNK_LENGTH} bytes, not {window}")
    gram = max(1, window * 8 // 25)
    texts = docs.select("doc_id", *row_key(), text_bytes().alias("bytes"))
    all_chunks = _extract_candidate_chunks(
        texts.withColumn("alone", expr(_EMPTY_RANGES_SQL)), window
    )
    texts = _join_ranges(
        texts,
        materialize(
            _merge_ranges_by_document(
                _find_singleton_runs(all_chunks, window, gram), "alone"
            )
        ),
    )

    with workspace(docs.sparkSession) as keep:
        runs = _bucket_runs(
            _extract_candidate_chunks(texts, window), window, gram, max_bucket, keep
        )
        unique_ranges = (
            runs.repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(
                partial(unique_windows, window=window),
                "id_key bigint, text_key bigint, start int, stop int",
            )
        )
        texts = _join_ranges(
            texts, materialize(_merge_ranges_by_document(unique_ranges, "untied"))
        )

    covered_sql = f"transform(repeated, run -> named_struct('start', run.start, 'stop', run.stop + {window - 1}))"
    retained_sql = "transform(free, gap -> CAST(substring(whole, gap.start + 1, gap.stop - gap.start) AS string))"
    return (
        texts.withColumn("once", sort_array(concat("alone", "untied")))
        .withColumn(
            "repeated", _complement_ranges("once", f"length(bytes) - {window - 1}")
        )
        .withColumn("covered", expr(covered_sql))
        .withColumn("free", _complement_ranges("covered", "length(bytes)"))
        .select(
            "doc_id",
            length("bytes").cast("bigint").alias("n_bytes"),
            _complement_ranges("free", "length(bytes)").alias("removed"),
            concat_ws("", _bind_text_bytes(retained_sql)).cast("binary").alias("kept"),
        )
    )
