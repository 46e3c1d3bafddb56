import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from landfall.cleaning.arrivals import read_cleaned_arrivals, cast_to_staging_schema
from landfall.cleaning.lookups import state_labels
from landfall.models import city_types, forecast, imputation
from landfall.models.backoff import BackoffModel, Context, middle_value, most_frequent
from landfall.sources.tables import read_source
from landfall.warehouse.model import POPULATION
from tests.support.compare import assert_same_rows, query_reference_sql


@pytest.fixture(params=["small_dir", "medium_dir", "large_dir"])
def realistic_dir(request):
    return request.getfixturevalue(request.param)


def test_backoff_model_uses_most_specific_context_with_enough_support(spark):
    train_rows = (
        [("a", 1, 10)] * 3
        + [("a", 2, 20)] * 2
        + [("a", 3, 20)] * 2
        + [(None, 1, 30)] * 8
        + [("b", 1, 40)]
    )
    contexts = [Context(("x", "y"), min_rows=3), Context(("x",), min_rows=2)]
    model = BackoffModel.fit(
        spark.createDataFrame(train_rows, "x string, y int, z int"),
        "z",
        contexts,
        most_frequent,
    )
    test_df = spark.createDataFrame(
        [("a", 1), ("a", 9), (None, 9), ("b", 1), ("new", None)], "x string, y int"
    )
    expected = [
        ("a", 1, 10),
        ("a", 9, 20),
        (None, 9, 30),
        ("b", 1, 30),
        ("new", None, 30),
    ]
    assert_same_rows(model.predict(test_df, "z"), expected)


def test_backoff_model_predicts_null_without_training_data(spark):
    df = spark.createDataFrame([("a", 1)], "x string, z int")
    model = BackoffModel.fit(df.where("false"), "z", [Context(("x",), 1)], middle_value)
    assert model.predict(df, "guess").collect() == [("a", 1, None)]


def test_stay_length_model_outperforms_median_baseline(spark, realistic_dir):
    query = "SELECT median(depdate::BIGINT - arrdate) FROM defined WHERE depdate >= arrdate AND i94yr < 2016"
    ((median,),) = query_reference_sql(realistic_dir, "cleaned_arrivals", query)
    predictions = imputation.predict_stay_length(spark, realistic_dir).toPandas()
    assert predictions.predicted_days.between(0, math.inf, inclusive="left").all()
    actual = np.log1p(predictions.stay_days)
    assert (actual - np.log1p(predictions.predicted_days)).abs().mean() < 0.8 * (
        actual - np.log1p(median)
    ).abs().mean()


def test_predictions_have_no_target_leakage(spark, small_dir):
    is_training_year = col("i94yr") < 2016
    records_df = cast_to_staging_schema(read_source(spark, small_dir, "arrivals"))
    states_df = state_labels(spark, small_dir)
    masked_df = records_df.withColumn("i94addr", when(is_training_year, col("i94addr")))
    assert_same_rows(
        *(
            imputation.impute_states(df, states_df, 2016).drop("i94addr")
            for df in (records_df, masked_df)
        )
    )

    arrivals_df = read_cleaned_arrivals(spark, small_dir)
    exit_columns = ("depdate", "entdepd", "matflag", "dtadfile")
    masked_df = arrivals_df.withColumns(
        {name: when(is_training_year, col(name)) for name in exit_columns}
    )
    assert_same_rows(
        *(
            imputation.impute_stay_lengths(df, 2016).drop("stay_days", *exit_columns)
            for df in (arrivals_df, masked_df)
        )
    )

    masked_df = arrivals_df.where("arrdate < 20792")
    assert_same_rows(
        *(
            forecast.forecast_arrivals_by_port(df, 20792).drop("arrivals")
            for df in (arrivals_df, masked_df)
        )
    )


@pytest.mark.parametrize(
    "job",
    [
        imputation.predict_missing_state,
        imputation.predict_stay_length,
        forecast.forecast_port_arrivals,
        city_types.cluster_cities,
    ],
)
def test_models_handle_boundary_values_and_empty_input(
    spark, awkward_dir, empty_dir, job
):
    predictions = [row[-1] for row in job(spark, awkward_dir).collect()]
    assert predictions
    assert all(isinstance(value, str) or 0 <= value < math.inf for value in predictions)
    assert job(spark, empty_dir).count() == 0


def test_forecast_outperforms_four_week_baselines(spark, realistic_dir):
    actual = Counter(
        {
            (port, day): count
            for port, day, count in query_reference_sql(realistic_dir, "port_days")
        }
    )
    history = {key: count for key, count in actual.items() if key[1] < 20792}
    ports = {port for port, _ in history}
    recent_mean = {
        port: sum(actual[port, 20792 - lag] for lag in range(1, 29)) / 28
        for port in ports
    }
    rows = forecast.forecast_port_arrivals(spark, realistic_dir).collect()
    expected = [
        (port, day, actual[port, day])
        for port in recent_mean
        for day in range(20792, 20820)
    ]
    assert_same_rows([row[:3] for row in rows], expected)

    squared_error = sum((row.arrivals - row.forecast) ** 2 for row in rows)
    assert squared_error <= 0.8 * sum(
        (observed - actual[port, day - 28]) ** 2 for port, day, observed in expected
    )
    if sum(history.values()) >= 100_000:
        assert squared_error < sum(
            (observed - recent_mean[port]) ** 2 for port, _, observed in expected
        )


def test_forecast_handles_long_gap_in_history(spark, medium_dir):
    arrivals_df = read_cleaned_arrivals(spark, medium_dir).where(
        ~col("arrdate").between(20792 - 56, 20791)
    )
    rows = forecast.forecast_arrivals_by_port(arrivals_df, 20792).collect()
    assert sum((row.arrivals - row.forecast) ** 2 for row in rows) <= 0.8 * sum(
        row.arrivals**2 for row in rows
    )


def test_national_forecast_captures_weekly_seasonality_and_holidays():
    week = np.array([8000.0, 9000, 10000, 11000, 12000, 10000, 10000])
    history = np.tile(week, 60)
    days_ago = np.arange(420, 0, -1)
    assert forecast.forecast_national_arrivals(days_ago, history, 14) == pytest.approx(
        np.tile(week, 2)
    )
    assert forecast.forecast_national_arrivals(
        days_ago + 7000, history, 14
    ) == pytest.approx(np.tile(week, 2))
    history[-364 + 2] *= 2
    assert forecast.forecast_national_arrivals(days_ago, history, 7)[
        2
    ] == pytest.approx(20000, rel=0.02)
    history[:-21] = 0
    assert forecast.forecast_national_arrivals(days_ago, history, 7) == pytest.approx(
        week
    )


def test_raking_weights_match_reference_implementation(spark, any_source_dir):
    query = "SELECT i94res, i94port, count(i94addr), count(*) FROM defined GROUP BY ALL"
    cells = query_reference_sql(any_source_dir, "typed_records", query)
    cleaned_counts = {cell[:2]: cell[2] for cell in cells if cell[2]}
    weights = dict.fromkeys(cleaned_counts, 1.0)
    for margin in [0, 1] * 10:
        targets, totals = Counter(), Counter()
        for cell in cells:
            targets[cell[margin]] += cell[3]
            totals[cell[margin]] += cell[2] * weights.get(cell[:2], 0)
        weights = {
            key: weight * targets[key[margin]] / totals[key[margin]]
            for key, weight in weights.items()
        }
    expected = [(*key, cleaned_counts[key], weight) for key, weight in weights.items()]
    assert_same_rows(
        imputation.reweight_cleaned_arrivals(spark, any_source_dir), expected
    )


def test_clustering_has_low_inertia_and_assigns_cities_to_nearest_centroid(
    spark, realistic_dir
):
    result_df = city_types.cluster_cities(spark, realistic_dir)
    query = """SELECT statecode, city, medianage, averagehouseholdsize,
        foreignborn / totalpopulation, numberofveterans / totalpopulation
        FROM defined WHERE least(medianage, totalpopulation, numberofveterans, foreignborn, averagehouseholdsize) > 0"""
    assert_same_rows(
        result_df.drop("cluster"),
        query_reference_sql(realistic_dir, "population_dimension", query),
    )

    cities = result_df.toPandas()
    features = cities.iloc[:, 2:6]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(cities.cluster).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == cities.cluster).mean() > 0.99
    assert squared_distances.min(axis=1).sum() < 0.5 * scaled_features.size


@pytest.mark.parametrize("positions, copies", [(1, 1), (1, 6), (2, 1), (3, 50)])
def test_fewer_than_k_distinct_points_yields_one_cluster_per_point(
    spark, positions, copies
):
    cities = [
        ("NA", "Dover", "North", 33.8, 1, 2, 3, 1, 1, 2.6 + offset)
        for offset in range(positions)
    ]
    invalid_cities = [
        (*cities[0][:-1], household_size)
        for household_size in (0.0, math.inf, math.nan)
    ]
    population_df = spark.createDataFrame(
        cities * copies + invalid_cities, POPULATION.supplied_columns
    )
    cluster_sizes_df = city_types.city_types(population_df).groupBy("cluster").count()
    assert_same_rows(
        cluster_sizes_df, [(cluster, copies) for cluster in range(positions)]
    )
