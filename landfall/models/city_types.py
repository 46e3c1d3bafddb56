"""Demographic clustering of cities with k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, struct

from landfall.cleaning.tables import loadable_rows
from landfall.functions.values import is_finite
from landfall.runtime.scratch import materialize
from landfall.runtime.session import run_in_parallel
from landfall.warehouse.model import POPULATION

_DEMOGRAPHIC_COLUMNS = (
    "medianage",
    "totalpopulation",
    "numberofveterans",
    "foreignborn",
    "averagehouseholdsize",
)
_FEATURE_COLUMNS = (
    "medianage",
    "averagehouseholdsize",
    "foreign_share",
    "veteran_share",
)


def _filter_complete_cities(population: DataFrame) -> DataFrame:
    """Return features for cities whose metrics are all positive and finite. The dimension stores missing ones as 0."""
    for name in _DEMOGRAPHIC_COLUMNS:
        population = population.filter((col(name) > 0) & is_finite(name))
    return population.selectExpr(
        "statecode",
        "city",
        "medianage",
        "averagehouseholdsize",
        "foreignborn / totalpopulation AS foreign_share",
        "numberofveterans / totalpopulation AS veteran_share",
    )


def _standardise(name: str, mean: float, stddev: float) -> Column:
    return (col(name) - mean) / stddev if 0 < stddev < float("inf") else lit(0.0)


def city_types(
    population: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Assign a ``cluster`` to each city with complete demographic data.

    The features (median age, household size, foreign-born share and veteran share) are standardised to carry equal
    weight. K-means can converge to a poor local optimum, so the lowest-cost model of ``num_runs`` runs is used.
    """
    cities = materialize(_filter_complete_cities(population))
    stats = cities.agg(
        *(struct(avg(name), stddev_pop(name)).alias(name) for name in _FEATURE_COLUMNS)
    ).first()
    if not any(stddev for _, stddev in stats):
        return cities.withColumn("cluster", lit(0))
    features = array_to_vector(
        array(*(_standardise(name, *stats[name]) for name in _FEATURE_COLUMNS))
    )
    train = cities.withColumn("features", features)
    # The default solver fails when initialisation finds fewer than k distinct points.
    kmeans = partial(
        KMeans, k=num_clusters, maxIter=100, solver="row", predictionCol="cluster"
    )
    models = run_in_parallel(
        cities.sparkSession,
        *(partial(kmeans(seed=seed).fit, train) for seed in range(num_runs))
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(train)
        .drop("features")
    )


def cluster_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group the cities in the population dimension into four clusters."""
    return city_types(loadable_rows(spark, source_dir, POPULATION))
