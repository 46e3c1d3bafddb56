"""Plausibility checks for arrivals that satisfy all constraints but are inconsistent or anomalous."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    inline,
    lit,
    month,
    sequence,
    sqrt,
    struct,
    when,
    year,
)

from landfall.cleaning.arrivals import arrival_date, filed_date, read_cleaned_arrivals
from landfall.functions.values import all_not_null
from landfall.operators.histograms import add_cumulative_counts
from landfall.reports.ports import port_days
from landfall.runtime.scratch import materialize
from landfall.warehouse.model import MONTH_COLUMNS


def _inconsistency_conditions() -> dict[str, Column]:
    """Return a predicate per rule: true for an inconsistent row, null if a required input is missing."""
    arrival_day = arrival_date()
    month_mismatch = (year(arrival_day) != col("i94yr")) | (
        month(arrival_day) != col("i94mon")
    )
    return {
        "departure_order": col("depdate") < col("arrdate"),
        "age_birth_year": F.abs(
            col("i94yr").cast("bigint") - col("biryear") - col("i94bir")
        )
        > 1,
        "reporting_month": when(all_not_null(*MONTH_COLUMNS), month_mismatch),
        "match_flag": col("matflag").isNull() != col("depdate").isNull(),
    }


def contradiction_counts(arrivals: DataFrame) -> DataFrame:
    """Count tested and failed rows for each cross-column consistency rule."""
    counts = (
        struct(
            lit(rule).alias("rule"),
            count(violation).alias("tested_rows"),
            count_if(violation).alias("failed_rows"),
        )
        for rule, violation in _inconsistency_conditions().items()
    )
    return arrivals.select(inline(array(*counts)))


def volume_scores(
    arrivals: DataFrame, lookback_weeks: int = 4, threshold: float = 4.0
) -> DataFrame:
    """Compute Poisson z-scores of daily port volume against the same-weekday mean of the prior ``lookback_weeks``.

    A day is scored only if the overall feed has rows for it and for all its baseline days, so a feed outage
    does not flag every port. Each count is exploded to the later days that use it as a baseline, which also
    generates rows for days on which a port reported no arrivals.
    """
    daily_counts = materialize(port_days(arrivals))
    weeks_ahead = explode(sequence(lit(0), lit(lookback_weeks)))
    target_day = (col("arrdate").cast("bigint") + 7 * col("ahead")).alias("day")
    observed_days = (
        daily_counts.select("arrdate").distinct().withColumn("ahead", weeks_ahead)
    )
    eligible_days = (
        observed_days.groupBy(target_day)
        .count()
        .filter(col("count") == lookback_weeks + 1)
    )
    z_score = (col("arrivals") - col("expected")) / sqrt("expected")
    return (
        daily_counts.withColumn("ahead", weeks_ahead)
        .groupBy("i94port", target_day)
        .agg(
            expr("sum(IF(ahead = 0, arrivals, 0))").alias("arrivals"),
            (expr("sum(IF(ahead > 0, arrivals, 0))") / lookback_weeks).alias(
                "expected"
            ),
        )
        .filter("expected > 0")
        .join(eligible_days, "day", "left_semi")
        .select(
            "i94port",
            col("day").cast("int").alias("arrdate"),
            "arrivals",
            "expected",
            z_score.alias("score"),
        )
        .withColumn("unusual", F.abs("score") > threshold)
    )


def delay_distribution(arrivals: DataFrame) -> DataFrame:
    """Count filings by transport mode and days since arrival, with the cumulative share filed by each delay."""
    delay_counts = arrivals.groupBy(
        "i94mode", datediff(filed_date(), arrival_date()).alias("delay_days")
    ).count()
    cumulative_counts = add_cumulative_counts(
        delay_counts.withColumn("known", col("delay_days").isNotNull()),
        ["i94mode", "known"],
        "delay_days",
    )
    return cumulative_counts.selectExpr(
        "i94mode",
        "delay_days",
        "count AS filings",
        "IF(known, reached / total, NULL) AS cumulative_share",
    )


def check_field_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count departures before arrival, age/birth year mismatches, out-of-month dates and inconsistent match flags."""
    return contradiction_counts(read_cleaned_arrivals(spark, source_dir))


def port_volume_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag the days on which a port reported far fewer or far more arrivals than usual."""
    return volume_scores(read_cleaned_arrivals(spark, source_dir))


def filing_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the filing delay distribution, showing how long an arrival date's data takes to become complete."""
    return delay_distribution(read_cleaned_arrivals(spark, source_dir))
