"""Streaming aggregations that republish their running totals after every micro-batch.

Filings can arrive months late and must still be counted, so these streams have no watermark. State grows with the
date range rather than the row count: one entry per code per day or week.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, explode, expr, floor

from landfall.cleaning.arrivals import cleaned, has_address, cast_to_staging_schema
from landfall.functions.values import all_not_null
from landfall.sources.tables import read_source
from landfall.streaming.inbox import Inbox, replay
from landfall.warehouse.constraints import is_rejected
from landfall.warehouse.model import AIR, LAND, SEA, STAGING
from landfall.warehouse.versions import SummaryTable

# SAS date 3 is Monday, 4 January 1960.
_MONDAY_EPOCH_DAY = 3


def _publish_running_totals(inbox: Inbox, counts: DataFrame) -> DataFrame:
    """Overwrite the summary table with full totals on each micro-batch, so retries after a restart are idempotent."""
    table = SummaryTable(inbox.spark, inbox.output("summary"))
    inbox.drain(
        counts.writeStream.outputMode("complete").foreachBatch(
            lambda totals, _: table.replace(totals)
        )
    )
    return table.read()


def count_by_day_and_mode(inbox: Inbox) -> DataFrame:
    """Maintain arrival counts per day and visa category, broken down by transport mode."""
    modes = {"air": AIR, "sea": SEA, "land": LAND}
    mode_counts = (
        count_if(col("i94mode") == mode).alias(name) for name, mode in modes.items()
    )
    counts = (
        cleaned(inbox.read("arrivals"))
        .filter(all_not_null("start_time"))
        .groupBy("start_time", "i94visa")
        .agg(count("*").alias("arrivals"), *mode_counts)
    )
    return _publish_running_totals(
        inbox, counts.withColumn("other_mode", expr("arrivals - air - sea - land"))
    )


def count_by_port_and_window(inbox: Inbox, weeks: int = 4) -> DataFrame:
    """Maintain arrival counts per port over sliding windows of ``weeks`` weeks, starting every Monday."""
    week_start = (
        floor((col("arrdate").cast("bigint") - _MONDAY_EPOCH_DAY) / 7) * 7
        + _MONDAY_EPOCH_DAY
    )
    counts = (
        cleaned(inbox.read("arrivals"))
        .filter(all_not_null("i94port", "arrdate"))
        .select(
            "i94port",
            explode(array(*(week_start - 7 * week for week in range(weeks)))).alias(
                "window_start"
            ),
        )
        .groupBy("i94port", "window_start")
        .agg(count("*").alias("arrivals"))
    )
    return _publish_running_totals(inbox, counts)


def count_losses_by_filing_date(inbox: Inbox) -> DataFrame:
    """Maintain counts of the records a load would drop, reject and accept, per filing date."""
    counts = (
        cast_to_staging_schema(inbox.read("arrivals"))
        .groupBy("dtadfile")
        .agg(
            count("*").alias("source_rows"),
            count_if(~has_address()).alias("dropped_rows"),
            count_if(has_address() & is_rejected(STAGING)).alias("rejected_rows"),
        )
        .withColumn("valid_rows", expr("source_rows - dropped_rows - rejected_rows"))
    )
    return _publish_running_totals(
        inbox, counts.withColumn("passed", col("valid_rows") > 0)
    )


def stream_daily_dashboard(
    spark: SparkSession, source_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Stream the landed arrivals into daily counts by visa category and transport mode."""
    arrivals = read_source(spark, source_dir, "arrivals")
    return replay(
        arrivals.select("i94addr", "arrdate", "i94visa", "i94mode"),
        count_by_day_and_mode,
        job_dir,
    )


def stream_port_windows(
    spark: SparkSession, source_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Stream the landed arrivals into sliding four-week counts per port."""
    arrivals = read_source(spark, source_dir, "arrivals")
    return replay(
        arrivals.select("i94addr", "arrdate", "i94port"),
        count_by_port_and_window,
        job_dir,
    )


def stream_quality_monitor(
    spark: SparkSession, source_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Stream the landed arrivals into counts of dropped, rejected and valid records per filing date."""
    return replay(
        read_source(spark, source_dir, "arrivals"), count_losses_by_filing_date, job_dir
    )
