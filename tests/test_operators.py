import math
import random
import statistics

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    desc,
    expr,
    grouping_id,
    sort_array,
)

from landfall.operators import identity, keys, sketches
from landfall.operators.cubes import cube_with_distinct
from landfall.operators.fuzzy import fuzzy_match_texts
from landfall.operators.graph import resolve_chain_ends, connected_components
from landfall.operators.histograms import median, add_cumulative_counts
from landfall.operators.identity import (
    assign_ordered_ids,
    assign_ids,
    assign_ids_to_scan,
)
from landfall.operators.intervals import join_as_of, range_join_points
from landfall.operators.nearest import join_nearest
from landfall.operators.profile import ranked_value_counts, occurrence_histogram
from landfall.operators.raking import rake
from landfall.operators.skew import preaggregate_skewed_keys
from landfall.warehouse.constraints import get_valid_rows, get_rejected_rows
from landfall.warehouse.spec import Field, TableSpec, text
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.settings import session_settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def chance():
    return random.Random(3)


def test_rows_are_valid_or_rejected_with_all_violations(spark):
    spec = TableSpec(
        "t", (text("word", 2, required=True), Field("code", "int", written_as="[0-9]+"))
    )
    rows = [("07", "\U0001f6ebé"), (None, ""), ("7\n", "abc"), ("1", None)]
    df = spark.createDataFrame(rows, "code string, word string")
    assert_same_rows(get_valid_rows(df, spec), [("\U0001f6ebé", 7), ("", None)])
    expected_rejected = [
        ("7\n", "abc", "code:format,word:length"),
        ("1", None, "word:required"),
    ]
    assert_same_rows(get_rejected_rows(df, spec), expected_rejected)


def test_scan_ids_are_consecutive_regardless_of_file_splits_or_join_strategy(
    spark, tmp_path, monkeypatch
):
    spark.range(30_000, numPartitions=3).toDF("n").write.option(
        "parquet.block.size", 8192
    ).parquet(str(tmp_path / "t"))
    scan_df = spark.read.parquet(str(tmp_path / "t"))
    rows_with_ids = assign_ids_to_scan(scan_df, first=2**32).collect()
    assert sorted(row.id for row in rows_with_ids) == list(range(2**32, 2**32 + 30_000))

    monkeypatch.setattr(identity, "_MAX_BROADCAST_BYTES", 1)
    settings = {
        "spark.sql.files.maxPartitionBytes": "10000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        assert_same_rows(assign_ids_to_scan(scan_df, first=2**32), rows_with_ids)


@pytest.mark.parametrize("rows", [0, 1, 500])
def test_assign_ids_handles_any_row_count(spark, rows):
    result_df = assign_ids(spark.range(1000).toDF("n").filter(col("n") < rows), first=0)
    assert_same_rows(result_df.select("id"), [(row_id,) for row_id in range(rows)])


def test_assign_ordered_ids_spreads_hot_key_across_tasks(spark):
    df = spark.range(40_000, numPartitions=16).selectExpr(
        "IF(hash(id) > -1e9, 5000, id) AS key"
    )
    with session_settings(spark, NO_COALESCE_CONF):
        result_df = assign_ordered_ids(df, [desc("key")])
    descending_keys = sorted((key for (key,) in df.collect()), reverse=True)
    assert result_df.orderBy("id").collect() == list(
        enumerate(descending_keys, start=1)
    )
    assert (
        max(pq.read_metadata(path).num_rows for path in result_df.inputFiles()) < 10_000
    )


def test_value_counts_and_occurrence_histogram_exclude_nulls(spark):
    df = spark.createDataFrame(
        [(value,) for value in ("c", "a", "b", "a", None)], "x string"
    )
    assert_same_rows(
        ranked_value_counts(df, ["x"]),
        [("x", "a", 2, 1), ("x", "b", 1, 2), ("x", "c", 1, 3)],
    )
    assert_same_rows(occurrence_histogram(df, "x", "values"), [(1, 2), (2, 1)])


def test_repeated_keys_distinguishes_same_value_in_adjacent_columns(spark):
    df = spark.createDataFrame(
        [(1, "x", None), (1, None, "x"), (1, None, "x"), (2, "x", None)],
        ["k", "a", "b"],
    )
    assert keys.repeated_keys(df, ["k"]).collect() == [(1, 3, 2)]


def test_sketches_merge_across_multiple_split_groups(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_SPLITS_PER_MERGE", 2)
    df = spark.range(90_000, numPartitions=9).selectExpr(
        "IF(hash(id) > 2e9, NULL, id) AS n", "'' AS text"
    )
    null_count = df.filter("n IS NULL").count()
    non_null_count = 90_000 - null_count
    assert sorted(sketches.estimate_column_cardinalities(df).collect()) == [
        ("n", non_null_count, pytest.approx(non_null_count, rel=0.03)),
        ("text", 90_000, 1),
    ]
    frequent_combinations = sketches.find_frequent_combinations(
        df, ["n", "text"], min_share=0.02
    ).collect()
    assert frequent_combinations == [(None, "", pytest.approx(null_count, abs=180))]


def test_medians_from_counts_are_exact(spark, chance):
    groups = {size: [chance.randrange(6) for _ in range(size)] for size in range(1, 30)}
    df = spark.createDataFrame(
        [(key, value) for key, values in groups.items() for value in values],
        "k int, v int",
    )
    medians_df = (
        add_cumulative_counts(df.groupBy("k", "v").count(), ["k"], "v")
        .groupBy("k")
        .agg(median("v"))
    )
    assert_same_rows(
        medians_df, [(key, statistics.median(values)) for key, values in groups.items()]
    )


def test_cube_with_distinct_matches_builtin_cube(spark, chance):
    rows = [
        (*chance.choices([None, 1, 2], k=3), chance.choice([None, 0, *range(200)]))
        for _ in range(400)
    ]
    df = spark.createDataFrame(
        rows + [(*row[:3], 0) for row in rows[:200]], "a int, b int, c int, v int"
    )
    expected = (
        df.cube("a", "b", "c")
        .agg(grouping_id(), F.count("*"), count_distinct("v"))
        .collect()
    )
    assert_same_rows(
        cube_with_distinct(df, ["a", "b", "c"], "v"),
        [(row[3], *row[:3], *row[4:]) for row in expected],
    )


@pytest.mark.parametrize("crowded", [[], [None], [0], [None, 0]])
def test_cube_with_distinct_is_exact_with_skew_and_duplicates(spark, chance, crowded):
    values = [
        value for value in range(1, 200) for _ in range(value % 12)
    ] + crowded * 500
    rows = [
        (*chance.choices([None, 1, 2], k=2), chance.choice([None, "", "x", "X"]), value)
        for value in values
    ]
    df = spark.createDataFrame(rows + rows[::9], "a int, b int, c string, v int")
    expected = (
        df.cube("a", "b", "c")
        .agg(grouping_id(), F.count("*"), count_distinct("v"))
        .collect()
    )
    assert_same_rows(
        cube_with_distinct(df, ["a", "b", "c"], "v"),
        [(row[3], *row[:3], *row[4:]) for row in expected],
    )


@pytest.mark.parametrize("key", [-1, None])
def test_preaggregates_duplicates_only_for_skewed_keys(spark, key):
    rare_key_rows = [(number, "") for number in range(4000)] * 2
    df = spark.createDataFrame(
        rare_key_rows + [(key, None), (key, "")] * 1000, "k int, v string"
    )
    aggregated = preaggregate_skewed_keys(df, "k").collect()
    assert_same_rows(
        [row for row in aggregated if row.k == key],
        [(key, None, 1000), (key, "", 1000)],
    )
    assert_same_rows(
        [(row.k, row.v) for row in aggregated for _ in range(row.copies)], df
    )
    assert len(aggregated) > 0.95 * len(rare_key_rows)
    assert preaggregate_skewed_keys(df.filter("v = 'absent'"), "k").collect() == []


def test_as_of_join_treats_effective_time_as_inclusive(spark):
    versions_df = spark.createDataFrame(
        [("a", 5, "old"), ("a", 9, None), (None, 1, "x")],
        "k string, since int, v string",
    )
    df = spark.createDataFrame(
        [("a", ts) for ts in (None, 4, 5, 8, 9)] + [("b", 7), (None, 7)],
        "k string, at int",
    )
    expected = [("a", 5, 5, "old"), ("a", 8, 5, "old"), ("a", 9, 9, None)]
    expected += [
        (key, ts, None, None)
        for key, ts in (("a", None), ("a", 4), ("b", 7), (None, 7))
    ]
    assert_same_rows(join_as_of(df, versions_df, "k", "at", "since"), expected)


def test_range_join_is_exact_for_any_interval_length(spark, chance):
    numbers = [
        -(2**31),
        2**31 - 1,
        *range(-20, 21),
        *(chance.randrange(-(10**6), 10**6) for _ in range(20)),
    ]
    intervals = [
        (-(2**31), 2**31 - 1),
        *(tuple(chance.choices(numbers, k=2)) for _ in range(400)),
    ]
    points_df = spark.createDataFrame([(number,) for number in numbers], "p int")
    joined_df = range_join_points(
        spark.createDataFrame(intervals, "a int, b int"), "a", "b", points_df, "p"
    )
    assert_same_rows(
        joined_df, [(a, b, p) for a, b in intervals for p in numbers if a <= p <= b]
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_fuzzy_match_finds_all_pairs_within_edit_distance(spark, chance, max_edits):
    left, right = (
        {
            (
                chance.choice("xy"),
                "".join(chance.choices("aé\U0001f6eb", k=chance.randrange(9))),
            )
            for _ in range(150)
        }
        for _ in range(2)
    )
    distances = [
        (block, a, b, plain.edit_distance(a, b))
        for block, a in left
        for other, b in right
        if block == other
    ]
    dfs = (
        spark.createDataFrame(list(texts), "block string, text string")
        for texts in (left, right)
    )
    assert_same_rows(
        fuzzy_match_texts(*dfs, max_edits),
        [row for row in distances if row[3] <= max_edits],
    )


def test_join_nearest_handles_poles_antimeridian_and_long_distances(spark, chance):
    def generate_points(count, south, north, west, east):
        return [
            (chance.uniform(south, north), chance.uniform(west, east))
            for _ in range(count)
        ]

    def haversine_km(a, b):
        (lat_a, lon_a), (lat_b, lon_b) = (
            map(math.radians, position) for position in (a, b)
        )
        lon_term = (
            math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
        )
        return (
            2
            * 6371
            * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
        )

    places = (
        generate_points(500, 40, 41, -75, -74)
        + generate_points(30, 85, 90, -180, 180)
        + generate_points(30, -5, 5, 179, 180)
    )
    points = (
        generate_points(200, -90, 90, -180, 180)
        + generate_points(100, 40, 41, -75, -74)
        + [(0.0, -180.0), (90.0, 0.0)] * 2
    )
    places_df = spark.createDataFrame(
        [(*place, n) for n, place in enumerate(places)], ["latitude", "longitude", "n"]
    )
    joined_df = join_nearest(
        spark.createDataFrame(points, ["latitude", "longitude"]), places_df, "n"
    )
    nearest = [
        min((haversine_km(point, place), n) for n, place in enumerate(places))
        for point in points
    ]
    assert_same_rows(
        joined_df,
        [(*point, n, distance) for point, (distance, n) in zip(points, nearest)],
    )


@pytest.mark.parametrize(
    "settings",
    [{}, {**NO_COALESCE_CONF, "spark.sql.execution.arrow.maxRecordsPerBatch": "2"}],
    ids=["few tasks", "linked edges rarely meet"],
)
def test_connected_components_on_chain_star_and_random_graphs(spark, chance, settings):
    edges = (
        [(node, node + 1) for node in range(1500)]
        + [(-1, -node) for node in range(2, 1500)]
        + [(7000, 7000)]
    )
    edges += [
        (chance.randrange(2000, 4000), chance.randrange(2000, 4000))
        for _ in range(1000)
    ]
    edges += [(2**63 - 1, -(2**63))]
    with session_settings(spark, settings):
        components_df = connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        )
    actual = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    )
    assert sorted(members for _, members in actual) == sorted(
        map(sorted, plain.components(edges))
    )


def test_resolves_long_chains_and_returns_null_for_cycles(spark):
    edges = [(node, node + 1) for node in range(300)] + [
        (-1, -2),
        (-2, -3),
        (-3, -4),
        (-4, -3),
        (-5, -5),
    ]
    expected = [
        (node, 300, 300 - node) if node >= 0 else (node, None, None)
        for node, _ in edges
    ]
    assert_same_rows(
        resolve_chain_ends(spark.createDataFrame(edges, "node int, successor int")),
        expected,
    )


def test_raking_converges_on_both_margins(spark):
    cells = [
        (row, column, 1 + row * column, 10 * row, 15)
        for row in (1, 2)
        for column in (1, 2)
    ]
    df = spark.createDataFrame(cells, "r int, c int, n int, r_total int, c_total int")
    raked_df = rake(df, "n", {"r": "r_total", "c": "c_total"}, sweeps=12)
    assert_same_rows(
        raked_df.groupBy("r").agg(expr("sum(n * weight)")), [(1, 10.0), (2, 20.0)]
    )
    assert_same_rows(
        raked_df.groupBy("c").agg(expr("sum(n * weight)")), [(1, 15.0), (2, 15.0)]
    )
