"""Fuzzy string matching by edit distance, without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    length,
    levenshtein,
    sequence,
    substr,
)


def _split_segments(texts: DataFrame, num_segments: int, slack: int) -> DataFrame:
    """Split each string into ``num_segments`` segments, varying its assumed length and offsets by up to ``slack``."""
    start = expr(f"length * part DIV {num_segments}")
    end = expr(f"length * (part + 1) DIV {num_segments}")
    return (
        texts.withColumn(
            "length", explode(sequence(length("text") - slack, length("text") + slack))
        )
        .withColumn("part", expr(f"explode(sequence(0, {num_segments - 1}))"))
        .withColumn("offset", explode(sequence(start - slack, start + slack)))
        .filter("length >= 0 AND offset >= 0")
        .select(
            "block",
            "text",
            "length",
            "part",
            substr("text", col("offset") + 1, end - start).alias("piece"),
        )
    )


def fuzzy_match_texts(left: DataFrame, right: DataFrame, max_edits: int) -> DataFrame:
    """Fuzzy-join two ``block, text`` tables within each block, returning ``block, text, match, edits``.

    If a string is split into ``max_edits + 1`` segments, at least one is unchanged by the edits and shifts by at most
    ``max_edits`` positions. Comparing only strings that share such a segment therefore finds every match.
    """
    probes = _split_segments(left.distinct(), max_edits + 1, slack=max_edits)
    index = _split_segments(right.distinct(), max_edits + 1, slack=0).withColumnRenamed(
        "text", "match"
    )
    return (
        probes.join(index, ["block", "length", "part", "piece"])
        .select(
            "block",
            "text",
            "match",
            levenshtein("text", "match", max_edits).alias("edits"),
        )
        .filter("edits >= 0")
        .distinct()
    )
