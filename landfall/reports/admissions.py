"""Reports that use admission numbers to count distinct travellers rather than filings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    when,
)

from landfall.cleaning.arrivals import (
    has_admission_number,
    read_cleaned_arrivals,
    typed_column,
)
from landfall.functions.values import all_not_null
from landfall.operators.cubes import cube_with_distinct
from landfall.operators.graph import connected_components
from landfall.operators.sketches import HLL_BITS
from landfall.operators.skew import preaggregate_skewed_keys
from landfall.runtime.scratch import materialize, scratch_path
from landfall.sources.tables import read_source
from landfall.warehouse.model import MONTH_COLUMNS
from landfall.warehouse.versions import SummaryTable

CUBE_COLUMNS = ("i94yr", "i94addr", "i94visa", "i94mode")


def compute_cube_totals(arrivals: DataFrame) -> DataFrame:
    """Count arrivals and exact distinct admissions for all sixteen grouping sets of the cube."""
    normalized = arrivals.withColumn(
        "admnum", when(has_admission_number(), col("admnum"))
    )
    totals = cube_with_distinct(normalized, CUBE_COLUMNS, "admnum")
    return totals.withColumnsRenamed(
        {"row_count": "arrivals", "distinct_values": "admissions"}
    )


def build_admission_sketches(arrivals: DataFrame) -> DataFrame:
    """Return the ``arrivals`` count and a HyperLogLog ``sketch`` of admission numbers per state and month."""
    return (
        arrivals.filter(has_admission_number() & all_not_null(*MONTH_COLUMNS))
        .groupBy("i94addr", *MONTH_COLUMNS)
        .agg(
            count("*").alias("arrivals"),
            hll_sketch_agg("admnum", HLL_BITS).alias("sketch"),
        )
    )


def estimate_distinct_admissions(sketches: DataFrame) -> DataFrame:
    """Merge the monthly sketches into estimates by state and month, state and year, state, and overall."""
    return sketches.rollup("i94addr", *MONTH_COLUMNS).agg(
        F.sum("arrivals").alias("arrivals"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("admissions"),
    )


def find_reused_admissions(arrivals: DataFrame) -> DataFrame:
    """Find admission numbers used on multiple days, with their visit count, date range, longest gap and port count.

    Totals use window functions over sorted rows. Admission numbers can be nearly unique, so a groupBy with a
    distinct count would make each task hold four hash tables with about one entry per row, in addition to its sort.
    """
    entries = arrivals.filter(has_admission_number() & all_not_null("arrdate")).select(
        "admnum", "arrdate", "i94port"
    )
    admission_window = Window.partitionBy("admnum")
    date_window = admission_window.orderBy("arrdate")
    port_window = admission_window.orderBy(asc_nulls_first("i94port"))
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Only the first row per admission number has a null gap, so that row is kept to report the totals.
    gap = col("arrdate").cast("bigint") - lag("arrdate").over(date_window)
    # Null ports sort first, so they match the null returned by lag and are not counted.
    is_new_port = ~col("i94port").eqNullSafe(lag("i94port").over(port_window))
    totals = {
        "visits": count_if(col("gap") > 0).over(admission_window) + 1,
        "first_arrdate": F.min("arrdate").over(admission_window),
        "last_arrdate": F.max("arrdate").over(admission_window),
        "longest_gap_days": F.max("gap").over(admission_window),
        "ports": count_if("new_port").over(admission_window),
    }
    # Duplicate filings do not affect the totals, so only skewed keys are deduplicated. The remaining duplicates
    # go through the sorts, so double the session's shuffle partitions to accommodate them.
    num_partitions = 2 * int(
        arrivals.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        preaggregate_skewed_keys(entries, "admnum")
        .repartition(num_partitions, "admnum")
        .withColumns(
            {
                "gap": gap,
                "reused": F.min("arrdate").over(full_window)
                < F.max("arrdate").over(full_window),
            }
        )
        .filter("reused")
        .withColumn("new_port", is_new_port)
        .withColumns(totals)
        .filter("gap IS NULL")
        .select("admnum", *totals)
    )


def assign_traveller_groups(raw: DataFrame) -> DataFrame:
    """Group admission numbers into connected components, linked by shared file numbers.

    Each admission number is linked only to the smallest one in its file rather than pairwise, so the edge count
    stays linear instead of quadratic when millions share a file number.
    """
    admissions = raw.select(typed_column("admnum"), "insnum").filter(
        has_admission_number()
    )
    with_file_number = admissions.filter("insnum <> ''")
    file_ranges = with_file_number.groupBy("insnum").agg(
        F.min("admnum").alias("smallest"), F.max("admnum").alias("largest")
    )
    shared_files = materialize(file_ranges.filter("smallest < largest").drop("largest"))
    edges = (
        with_file_number.join(shared_files, "insnum")
        .filter("admnum > smallest")
        .selectExpr("smallest AS a", "admnum AS b")
    )

    components = connected_components(edges.distinct())
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    group_assignments = components.join(
        materialize(groups), "component"
    ).withColumnRenamed("node", "admnum")
    return (
        admissions.select("admnum")
        .distinct()
        .join(group_assignments, "admnum", "left")
        .selectExpr(
            "admnum",
            "coalesce(group_id, admnum) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def arrivals_cube(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a cube of totals by year, state, visa and mode, so dashboards need not scan the fact table."""
    table = SummaryTable(spark, output_dir or scratch_path(spark, "cube"))
    table.replace(compute_cube_totals(read_cleaned_arrivals(spark, source_dir)))
    return table.read()


def approx_distinct_admissions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a sketch per state and month, then use them to estimate distinct admissions at every rollup level."""
    table = SummaryTable(spark, output_dir or scratch_path(spark, "sketches"))
    table.replace(build_admission_sketches(read_cleaned_arrivals(spark, source_dir)))
    return estimate_distinct_admissions(table.read())


def repeat_admissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find admission numbers used for entry on more than one day."""
    return find_reused_admissions(read_cleaned_arrivals(spark, source_dir))


def link_repeat_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign every admission number to a traveller to avoid double-counting returning visitors."""
    return assign_traveller_groups(read_source(spark, source_dir, "arrivals"))
