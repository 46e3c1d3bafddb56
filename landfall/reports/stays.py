"""Reports on length of stay, overstays and daily visitor counts by state."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lead, when

from landfall.cleaning.arrivals import (
    admitted_until,
    departure_date,
    read_cleaned_arrivals,
    stay_days,
)
from landfall.operators.histograms import median, quantile, add_cumulative_counts
from landfall.operators.intervals import range_join_points
from landfall.operators.stacking import union_and_sum
from landfall.runtime.scratch import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _stay_histogram(arrivals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    stays = arrivals.select(*group_cols, stay_days().alias("days")).filter(
        "days IS NOT NULL"
    )
    return add_cumulative_counts(
        stays.groupBy(*group_cols, "days").count(), group_cols, "days"
    )


def stay_summary(arrivals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count completed stays per group and compute their mean, exact median and maximum length."""
    return (
        _stay_histogram(arrivals, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("stays"),
            expr("sum(double(days) * count) / sum(count)").alias("mean_days"),
            median("days").alias("median_days"),
            F.max("days").alias("longest_days"),
        )
    )


def compute_stay_quantiles(
    arrivals: DataFrame,
    group_cols: Sequence[str],
    fractions: Mapping[str, float] = QUANTILES,
) -> DataFrame:
    """Compute length-of-stay quantiles per group.

    Stay lengths are whole days, so a histogram is as compact as a quantile sketch and gives exact results.
    """
    quantiles = (
        quantile("days", fraction).alias(name) for name, fraction in fractions.items()
    )
    return (
        _stay_histogram(arrivals, group_cols)
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("stays"), *quantiles)
    )


def late_departures(arrivals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the overstay rate and mean days overstayed per group. A missing departure is not an overstay."""
    return (
        arrivals.filter(admitted_until().isNotNull())
        .withColumn("days_late", datediff(departure_date(), admitted_until()))
        .groupBy(*group_cols)
        .agg(
            expr("count(days_late) AS departed"),
            expr("count_if(days_late IS NULL) AS no_departure"),
            expr("count_if(days_late > 0) AS late_departures"),
            expr("avg(int(days_late > 0)) AS late_rate"),
            expr("avg(IF(days_late > 0, days_late, NULL)) AS mean_days_late"),
        )
    )


def compute_daily_presence(arrivals: DataFrame) -> DataFrame:
    """Count the visitors present in each state for every day with at least one arrival in the dataset.

    To avoid exploding stays into one row per day, each stay becomes an arrival event and a departure event. A running
    sum gives the visitor count between consecutive events, and only those intervals are range-joined to the days.
    """
    events = expr(
        """inline(array(
            (arrdate AS day, 1 AS seen, int(depdate >= arrdate) AS arrived, 0 AS departed),
            (IF(depdate >= arrdate, depdate, NULL) AS day, 0 AS seen, 0 AS arrived, 1 AS departed)))"""
    )
    daily_changes = materialize(
        union_and_sum(
            ["i94addr", "day"],
            arrivals.select("i94addr", events).filter("day IS NOT NULL"),
        )
    )
    report_days = (
        daily_changes.filter("seen > 0")
        .select(col("day").alias("day_number"))
        .distinct()
    )

    window = Window.partitionBy("i94addr").orderBy("day")
    intervals = (
        daily_changes.filter("arrived > 0 OR departed > 0")
        .withColumn("overnight", F.sum(col("arrived") - col("departed")).over(window))
        .withColumn(
            "until",
            when(col("overnight") > 0, lead("day").over(window) - 1).otherwise(
                col("day")
            ),
        )
    )
    return range_join_points(
        intervals, "day", "until", report_days, "day_number"
    ).selectExpr(
        "i94addr",
        "day_number",
        "overnight + IF(day_number = day, departed, 0) AS present",
        "IF(day_number = day, arrived, 0) AS arrived",
        "IF(day_number = day, departed, 0) AS departed",
    )


def stay_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize length of stay by destination state and visa category."""
    return stay_summary(
        read_cleaned_arrivals(spark, source_dir), ["i94addr", "i94visa"]
    )


def approx_stay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the p50, p90 and p99 length of stay by country of residence."""
    return compute_stay_quantiles(read_cleaned_arrivals(spark, source_dir), ["i94res"])


def overstay_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report late departures by year and class of admission."""
    return late_departures(
        read_cleaned_arrivals(spark, source_dir), ["i94yr", "visatype"]
    )


def visitors_present_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count visitors present, arrivals and departures by state and day."""
    return compute_daily_presence(read_cleaned_arrivals(spark, source_dir))
