"""Imputation of destination states and stay lengths, and reweighting for records with no address."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from landfall.cleaning.arrivals import (
    has_address,
    read_cleaned_arrivals,
    stay_days,
    cast_to_staging_schema,
)
from landfall.cleaning.lookups import state_labels
from landfall.models.backoff import BackoffModel, Context, middle_value, most_frequent
from landfall.operators.lookup import attach_label
from landfall.operators.raking import rake
from landfall.sources.tables import read_source
from landfall.warehouse.model import OTHER_STATE, RECORD_KEY

# Most visitors stay in the state of their port of entry; for the rest, country of residence predicts the state.
STATE_CONTEXTS = (
    Context(("i94port", "i94res"), min_rows=30),
    Context(("i94port",), min_rows=1),
    Context(("i94res",), min_rows=20),
)

# Use only features known on arrival. Admission class is the most predictive, then transport mode and origin.
STAY_CONTEXTS = (
    Context(("visatype", "i94mode", "i94res"), min_rows=15),
    Context(("visatype", "i94mode"), min_rows=5),
    Context(("visatype",), min_rows=3),
    Context(("i94visa",), min_rows=3),
)


def _is_training_row(target_col: str, before_year: int) -> Column:
    return expr(f"({target_col} IS NOT NULL AND i94yr < {before_year:d}) IS TRUE")


def impute_states(
    records: DataFrame, states: DataFrame, train_before: int
) -> DataFrame:
    """Train on records with a valid state before year ``train_before``; return the rest with ``predicted_state``."""
    records = attach_label(
        records, "i94addr", states.filter(col("code") != OTHER_STATE), "known_state"
    )
    is_training = _is_training_row("known_state", train_before)
    model = BackoffModel.fit(
        records.filter(is_training), "i94addr", STATE_CONTEXTS, most_frequent
    )
    return model.predict(
        records.filter(~is_training).drop("known_state"), "predicted_state"
    )


def impute_stay_lengths(arrivals: DataFrame, train_before: int) -> DataFrame:
    """Train on completed stays before year ``train_before``; return the other arrivals with ``predicted_days``."""
    arrivals = arrivals.withColumn("stay_days", stay_days())
    is_training = _is_training_row("stay_days", train_before)
    model = BackoffModel.fit(
        arrivals.filter(is_training), "stay_days", STAY_CONTEXTS, middle_value
    )
    return model.predict(arrivals.filter(~is_training), "predicted_days")


def compute_address_weights(records: DataFrame, sweeps: int = 10) -> DataFrame:
    """Compute raking weights that scale records with an address to the country and port totals of all records."""
    targets = {"i94res": "country_rows", "i94port": "port_rows"}
    cells = (
        records.groupBy(*targets)
        .agg(count("*").alias("all_rows"), count_if(has_address()).alias("kept_rows"))
        .withColumns(
            {
                total: F.sum("all_rows").over(Window.partitionBy(margin))
                for margin, total in targets.items()
            }
        )
        .filter("kept_rows > 0")
    )
    return rake(cells, "kept_rows", targets, sweeps).select(
        *targets, "kept_rows", "weight"
    )


def predict_missing_state(
    spark: SparkSession, source_dir: str, train_before: int = 2016
) -> DataFrame:
    """Return the predicted state and the reported address, if any, for each record outside the training set."""
    records = cast_to_staging_schema(read_source(spark, source_dir, "arrivals"))
    predictions = impute_states(records, state_labels(spark, source_dir), train_before)
    return predictions.select(*RECORD_KEY, "i94addr", "predicted_state")


def predict_stay_length(
    spark: SparkSession, source_dir: str, train_before: int = 2016
) -> DataFrame:
    """Return the predicted length and the actual length, if known, for each stay outside the training set."""
    predictions = impute_stay_lengths(
        read_cleaned_arrivals(spark, source_dir), train_before
    )
    return predictions.select(*RECORD_KEY, "stay_days", "predicted_days")


def reweight_cleaned_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute weights that correct the selection bias from dropping arrivals without an address."""
    return compute_address_weights(
        cast_to_staging_schema(read_source(spark, source_dir, "arrivals"))
    )
