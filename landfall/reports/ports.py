"""Reports on traffic at ports of entry."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, regexp_extract, when

from landfall.cleaning.arrivals import read_cleaned_arrivals
from landfall.cleaning.lookups import port_labels
from landfall.functions.values import all_not_null
from landfall.operators.graph import resolve_chain_ends

# The two label formats that identify a closed port's successor.
_SUCCESSOR_PATTERNS = (r"\ACollapsed \(([^)]+)\)", r"\ACollapsed into ([^,]+),")


def port_days(arrivals: DataFrame) -> DataFrame:
    """Count arrivals per port and day as ``i94port, arrdate, arrivals``, omitting days with no arrivals."""
    valid_arrivals = arrivals.filter(all_not_null("i94port", "arrdate"))
    return valid_arrivals.groupBy("i94port", "arrdate").agg(
        count("*").alias("arrivals")
    )


def compute_port_trends(arrivals: DataFrame) -> DataFrame:
    """Return ``port_days`` with a 7-day rolling average (missing days count as zero) and a running total."""
    port_window = Window.partitionBy("i94port").orderBy(col("arrdate").cast("bigint"))
    return port_days(arrivals).withColumns(
        {
            "week_average": F.sum("arrivals").over(port_window.rangeBetween(-6, 0)) / 7,
            "running_total": F.sum("arrivals").over(port_window),
        }
    )


def roll_up_to_successor_ports(arrivals: DataFrame, ports: DataFrame) -> DataFrame:
    """Resolve each port in the lookup to its final active successor, with per-port and rolled-up arrival counts."""
    successor = concat(
        *(regexp_extract("label", pattern, 1) for pattern in _SUCCESSOR_PATTERNS)
    )
    edges = ports.select(
        col("code").alias("node"), successor.alias("successor")
    ).filter("successor <> ''")
    port_counts = arrivals.groupBy(col("i94port").alias("code")).count()
    final_arrivals = F.sum("arrivals").over(Window.partitionBy("final_code"))
    return (
        ports.join(resolve_chain_ends(edges), col("code") == col("node"), "left")
        .join(port_counts, "code", "left")
        .selectExpr(
            "code AS port_code",
            "IF(node IS NULL, code, end) AS final_code",
            "IF(node IS NULL, 0, int(hops)) AS hops",
            "coalesce(count, 0) AS arrivals",
        )
        .withColumn(
            "final_arrivals", when(col("final_code").isNotNull(), final_arrivals)
        )
    )


def daily_port_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report daily arrival trends for each port."""
    return compute_port_trends(read_cleaned_arrivals(spark, source_dir))


def resolve_collapsed_ports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up the traffic of closed ports to their current port codes."""
    return roll_up_to_successor_ports(
        read_cleaned_arrivals(spark, source_dir), port_labels(spark, source_dir)
    )
