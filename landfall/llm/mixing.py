"""Weighted source interleaving with Pfair scheduling, using only Spark SQL functions.

The mixture is a sequence of slots, each holding one block of documents. Zero-based block ``j`` of a source with
weight ``w`` is released at slot ``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``. Each slot is assigned the
released block with the earliest deadline, so after any ``t`` slots the source's block count differs from ``w * t`` by
less than one. Sorting by deadline alone would let a high-weight source run further ahead.

Weights are integer shares, so the schedule repeats with a period equal to their sum. Only one period is computed
sequentially; each document's slot is then derived from its rank within its source.

Shares are allocated to *tracks*, and most sources have a dedicated track. Sources too small for a full share each get
one *lane* of a shared track, which serves its lanes round-robin. The release-to-deadline interval of a track's turn
lies within that of the lane's block, so the same bound holds for these sources.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from landfall.runtime.scratch import materialize

MAX_PERIOD = 2**14
"""Maximum sum of explicit weights. Bounds the size of the broadcast schedule."""

# Small sources share a track if their quotas are within this ratio, which keeps the track count low for any number of sources.
_SHARE_TOLERANCE_RATIO = 1.02

_SCHEDULE_COLUMNS = (
    "position",
    "slot",
    "block",
    "release",
    "deadline",
    "weight",
    "selected",
)


def _stream(source: Column) -> Column:
    """Return a non-null join key for a source."""
    return coalesce(concat(lit("="), source.cast("string")), lit(""))


def _schedule_period(shares: DataFrame) -> DataFrame:
    """Schedule one period earliest-deadline-first, returning ``track, turn, phase``. Ties are broken by track name."""
    next_track_sql = """array_min(transform(sources, (source, i) -> IF(
        state.turns[i] * period DIV source.share <= now,
        named_struct('deadline', ((state.turns[i] + 1) * period + source.share - 1) DIV source.share, 'i', i),
        NULL))).i"""
    next_state_sql = """named_struct(
        'turns', transform(state.turns, (turns, i) -> turns + IF(i = chosen, 1, 0)),
        'picks', array_append(state.picks, chosen))"""
    schedule_sql = f"""aggregate(
        sequence(0L, period - 1),
        named_struct('turns', transform(sources, source -> 0L), 'picks', CAST(array() AS array<int>)),
        (state, now) -> transform(array({next_track_sql}), chosen -> {next_state_sql})[0]).picks"""
    aggregated = shares.selectExpr(
        "sort_array(collect_list(struct(track, share))) AS sources",
        "sum(share) AS period",
    )
    slots = aggregated.selectExpr(
        "sources", f"posexplode({schedule_sql}) AS (phase, chosen)"
    )
    turn = row_number().over(Window.partitionBy("track").orderBy("phase")) - 1
    return slots.selectExpr("sources[chosen].track AS track", "phase").withColumn(
        "turn", turn
    )


def _shares_from_weights(
    sizes: DataFrame, weights: Mapping[str | None, int]
) -> tuple[DataFrame, str]:
    """Return one track per source, and a SQL predicate selecting the slots before any source is exhausted."""
    period = sum(weights.values())
    if not 0 < period <= MAX_PERIOD or any(
        not isinstance(share, int) or share < 0 for share in weights.values()
    ):
        raise ValueError(
            f"Weights are whole numbers, none negative, with a sum from 1 to {MAX_PERIOD}"
        )
    entries = (
        struct(_stream(lit(source)), lit(share).cast("bigint"))
        for source, share in weights.items()
    )
    shares = (
        sizes.sparkSession.range(1)
        .select(inline(array(*entries)))
        .toDF("stream", "share")
        .filter("share > 0")
    )
    first_missing_release = expr(f"min(nvl(ceil(blocks), 0) * {period} DIV share)")
    n_slots = shares.join(sizes, "stream", "left").agg(first_missing_release).first()[0]
    return (
        shares.selectExpr("*", "stream AS track", "1L AS lanes", "0L AS lane"),
        f"slot < {n_slots}",
    )


def _shares_from_temperature(
    sizes: DataFrame, temperature: float
) -> tuple[DataFrame, str]:
    """Return one lane per source, and a SQL predicate selecting the blocks within its quota.

    The quota equals the source size up to the median, and is temperature-scaled above it. Shares are rounded up so
    that every quota fits into the same number of periods.
    """
    n_sources, median = sizes.agg(count("*"), F.median("blocks")).first()
    blocks, quota = col("blocks"), col("quota")
    scaled_blocks = F.pow(greatest(blocks / median, lit(1)), 1 / temperature) * median
    quotas = sizes.select("stream", ceil(least(blocks, scaled_blocks)).alias("quota"))
    resolution = min(max(2048, 16 * n_sources), MAX_PERIOD // 2)
    n_periods = quotas.agg(ceil(F.sum(quota) / resolution)).first()[0] or 1
    track = when(quota >= n_periods, col("stream")).otherwise(
        floor(log(_SHARE_TOLERANCE_RATIO, quota)).cast("string")
    )
    members = _add_range_bucket(
        quotas.withColumns({"track": track, "draw": xxhash64("stream")})
    )
    tracks = (
        members.groupBy("track")
        .agg(count("*").alias("members"), F.max(quota).alias("longest"))
        .withColumn(
            "share", expr(f"(members * longest + {n_periods - 1}) DIV {n_periods}")
        )
        .withColumn("lanes", expr(f"share * {n_periods} DIV longest"))
    )
    ranked = _rank_within_groups(
        members,
        members.groupBy("track", "range").count().join(broadcast(tracks), "track"),
        "track",
    )
    lane = expr("rank * lanes DIV members").alias("lane")
    return (
        ranked.select("stream", "share", "track", "lanes", lane, quota),
        "block < quota",
    )


def _break_ties(df: DataFrame) -> DataFrame:
    """Salt duplicate ``draw`` values so that a heavily repeated id does not skew the ranking onto one task.

    The salt depends on input position, which is nondeterministic, so the salted rows are materialized before use.
    """
    duplicate_keys = materialize(
        df.groupBy("draw").count().filter("count > 1").select("draw")
    )
    if duplicate_keys.isEmpty():
        return df
    salted_key = xxhash64("draw", monotonically_increasing_id())
    salted = materialize(
        df.join(duplicate_keys, "draw", "left_semi").withColumn("draw", salted_key)
    )
    return df.join(duplicate_keys, "draw", "left_anti").unionByName(salted)


def _add_range_bucket(df: DataFrame) -> DataFrame:
    range_bits = min(
        16,
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 2,
    )
    return df.withColumn("range", shiftright("draw", 64 - range_bits))


def _rank_within_groups(df: DataFrame, counts: DataFrame, group_col: str) -> DataFrame:
    """Add a zero-based ``rank`` by ``draw`` within each ``group_col`` group, ranking range buckets in parallel.

    ``counts`` has one row per group and range bucket; its other columns are passed through.
    """
    bucket_offset = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("range")
    ) - col("count")
    local_rank = (
        row_number().over(Window.partitionBy(group_col, "range").orderBy("draw")) - 1
    )
    with_offsets = df.join(
        counts.withColumn("before", bucket_offset), [group_col, "range"]
    )
    return with_offsets.withColumn("rank", col("before") + local_rank)


def _build_schedule(
    docs: DataFrame,
    weights: Mapping[str | None, int] | None,
    block_size: int,
    temperature: float,
    seed: int,
) -> DataFrame:
    keyed = docs.select(
        struct("*").alias("row"),
        _stream(col("source")).alias("stream"),
        xxhash64(lit(seed), "doc_id").alias("draw"),
    )
    bucketed = _add_range_bucket(_break_ties(keyed))
    counts = materialize(bucketed.groupBy("stream", "range").count())
    sizes = counts.groupBy("stream").agg((F.sum("count") / block_size).alias("blocks"))
    lanes, predicate = (
        _shares_from_temperature(sizes, temperature)
        if weights is None
        else _shares_from_weights(sizes, weights)
    )
    lanes = materialize(lanes)
    shares = lanes.filter("lane = 0").select("track", "share")
    period = shares.agg(F.sum("share")).first()[0] or 1

    return (
        _rank_within_groups(bucketed, counts.join(lanes, "stream", "left"), "stream")
        .withColumn("block", expr(f"rank DIV {block_size:d}"))
        .withColumn("turn", expr("(block * lanes + lane) % share"))
        .join(
            broadcast(materialize(_schedule_period(shares))), ["track", "turn"], "left"
        )
        .withColumn(
            "slot", expr(f"(block * lanes + lane) DIV share * {period} + phase")
        )
        .selectExpr(
            "*",
            f"slot * {block_size:d} + rank % {block_size:d} AS position",
            f"block * lanes * {period} DIV share AS release",
            f"((block + 1) * lanes * {period} + share - 1) DIV share AS deadline",
            f"nvl(share / (lanes * {period}), 0) AS weight",
            f"nvl({predicate}, false) AS selected",
        )
    )


def schedule_sources(
    docs: DataFrame,
    weights: Mapping[str | None, int] | None = None,
    block_size: int = 1,
    temperature: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Assign each row a position in a mixture interleaved by ``source``, in blocks of ``block_size`` documents.

    ``weights`` are integer shares, such as ``{"web": 7, "books": 3}``; the mixture then ends as soon as any source is
    exhausted. If omitted, sources up to the median size are selected in full, and larger ones up to a quota that grows
    with the ``temperature``-th root of their size relative to the median. Weights are then the quotas rounded up to
    whole shares or lanes, by less than a factor of two. Each source, however small, follows its own weight until it
    reaches its quota and leaves its later slots empty, so slots and positions may have gaps. No document is repeated.

    Returns all rows and columns, and adds or replaces: ``position`` and ``slot`` in the mixture; the source's
    ``block`` with its ``release`` and ``deadline``; the source's ``weight``; and ``selected``, which is false for rows
    past the end of the mixture or over quota. A source missing from ``weights`` has weight 0 and no slots.

    Text is not inspected. Null is treated as a regular source. Documents are shuffled by ``seed`` and id; rows with
    duplicate or null ids are also shuffled by input position, and each gets a unique position.
    Empty input yields empty output.
    """
    input_docs = docs.drop(*_SCHEDULE_COLUMNS)
    return _build_schedule(input_docs, weights, block_size, temperature, seed).select(
        "row.*", *_SCHEDULE_COLUMNS
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, int] | None = None,
    block_size: int = 1,
    temperature: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Return the rows selected by ``schedule_sources``, in mixture order and with their columns unchanged."""
    scheduled = _build_schedule(docs, weights, block_size, temperature, seed)
    return scheduled.filter("selected").orderBy("position").select("row.*")
