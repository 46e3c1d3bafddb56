"""Reports on visitor origins and demographics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    lower,
    mode,
    month,
    row_number,
    try_add,
    try_divide,
    when,
    year,
)

from landfall.cleaning.arrivals import arrival_date, read_cleaned_arrivals
from landfall.cleaning.lookups import country_labels, port_labels, visa_labels
from landfall.functions.values import all_not_null, map_code_to_label, trim_to_null
from landfall.operators.lookup import attach_label, deduplicate_lookup
from landfall.runtime.files import Folder
from landfall.sources.tables import read_source
from landfall.warehouse.model import MONTH_COLUMNS

# I-94 country codes are assigned by region in blocks of 100: key 1 covers codes 100 to 199.
REGION_BY_CODE_BLOCK = {
    1: "Europe",
    2: "Asia and Middle East",
    3: "Africa",
    4: "Oceania",
    5: "North America, Central America and Caribbean",
    6: "South America",
}
# Name patterns for countries and territories added after the blocks were defined, keyed by their region's block.
_REGION_OVERRIDE_PATTERNS = {
    1: "Faroe|Kosovo|Montenegro|Serbia",
    2: "Gaza|Palestine",
    3: "Indian Ocean|Mayotte|South Sudan",
    4: "Heard",
    5: "Bonaire|Cura[cç]ao|Saint Barth|Sa?int Maa?rt[ei]n|West Indies",
}
OTHER_REGION = "Other countries"
UNKNOWN_REGION = "Unknown"

# Label prefixes that mark non-country codes in the country lookup.
_NON_COUNTRY_PATTERN = (
    r"(?i)\A(retired:|invalid:|unassigned |collapsed |no country code )"
)


def count_monthly_arrivals(
    arrivals: DataFrame, countries: DataFrame, visas: DataFrame
) -> DataFrame:
    """Count arrivals by country of residence, calendar month of arrival and visa category."""
    date_col = arrival_date()
    return (
        arrivals.groupBy(
            "i94res",
            year(date_col).alias("year"),
            month(date_col).alias("month"),
            "i94visa",
        )
        .count()
        .transform(attach_label, "i94res", countries, "country")
        .transform(attach_label, "i94visa", visas, "visa")
        .groupBy("country", "year", "month", "visa")
        .agg(F.sum("count").alias("arrivals"))
    )


def _with_previous_year(
    counts: DataFrame, period_cols: tuple[str, ...], origin_col: str
) -> DataFrame:
    """Compute ``arrivals``, ``share`` of the period and ``previous_arrivals`` from counts by period and origin.

    Each count is duplicated into the next ``i94yr`` to avoid a self-join.
    ``previous_arrivals`` is null only if the same period of the previous year has no rows at all.
    """
    period_window = Window.partitionBy(*period_cols)
    has_previous_year = count("before").over(period_window) > 0
    return (
        counts.withColumn("later", explode(lit([0, 1])))
        .withColumn("i94yr", try_add("i94yr", "later"))
        .filter("later = 0 OR i94yr IS NOT NULL")
        .groupBy(*period_cols, origin_col)
        .agg(
            expr("sum(count) FILTER (WHERE later = 0)").alias("arrivals"),
            expr("sum(count) FILTER (WHERE later = 1)").alias("before"),
        )
        .select(
            *period_cols,
            origin_col,
            "arrivals",
            (col("arrivals") / F.sum("arrivals").over(period_window)).alias("share"),
            when(has_previous_year, coalesce("before", lit(0))).alias(
                "previous_arrivals"
            ),
        )
        .filter("arrivals IS NOT NULL")
    )


def get_top_countries(
    arrivals: DataFrame, countries: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return each year's ``top_n`` countries of residence, with their share and previous-year arrivals."""
    counts = (
        arrivals.filter(all_not_null("i94yr", "i94res"))
        .groupBy("i94yr", "i94res")
        .count()
    )
    rank_window = Window.partitionBy("i94yr").orderBy(desc("arrivals"), "i94res")
    return (
        _with_previous_year(counts, ("i94yr",), "i94res")
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .transform(attach_label, "i94res", countries, "country")
        .select(
            "i94yr",
            "position",
            "i94res",
            "country",
            "arrivals",
            "share",
            "previous_arrivals",
        )
    )


def derive_regions_from_codes(
    countries: DataFrame, blocks: Mapping[int, str] = REGION_BY_CODE_BLOCK
) -> DataFrame:
    """Build a ``code, label`` lookup that maps each valid country code to the region of its code block."""
    name_block = coalesce(
        *(
            when(col("label").rlike(f"(?iu){pattern}"), block)
            for block, pattern in _REGION_OVERRIDE_PATTERNS.items()
        )
    )
    code_block = expr("int(code DIV 100)")
    region = coalesce(
        map_code_to_label(code_block, blocks),
        map_code_to_label(name_block, blocks),
        lit(OTHER_REGION),
    )
    return countries.filter(~col("label").rlike(_NON_COUNTRY_PATTERN)).select(
        "code", region.alias("label")
    )


def clean_region_lookup(raw_regions: DataFrame) -> DataFrame:
    """Clean a ``country_code, region`` table into a ``code, label`` lookup.

    Blank regions are dropped. Whitespace and case variants are normalized to the most frequent spelling, and a
    code with multiple regions keeps the first in code point order.
    """
    regions = raw_regions.select(
        col("country_code").alias("code"), trim_to_null("region").alias("region")
    ).dropna()
    canonical_label = mode("region", deterministic=True).over(
        Window.partitionBy(lower("region"))
    )
    return deduplicate_lookup(regions.select("code", canonical_label.alias("label")))


def count_arrivals_by_region(arrivals: DataFrame, regions: DataFrame) -> DataFrame:
    """Count arrivals by reporting month and region of residence, with share and year-over-year change.

    ``regions`` is any ``code, label`` lookup. Unmatched codes count as unknown, so no arrivals are dropped.
    """
    counts = attach_label(
        arrivals.groupBy(*MONTH_COLUMNS, "i94res").count(), "i94res", regions, "region"
    )
    yoy_counts = _with_previous_year(
        counts.fillna(UNKNOWN_REGION, ["region"]), MONTH_COLUMNS, "region"
    )
    return yoy_counts.withColumn(
        "change", try_divide("arrivals", "previous_arrivals") - 1
    )


def get_top_ports(arrivals: DataFrame, ports: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each country's ``top_n`` ports of entry, with their cumulative share of its arrivals."""
    country_window = Window.partitionBy("i94res")
    rank_window = country_window.orderBy(desc("arrivals"), "i94port")
    return (
        arrivals.filter(all_not_null("i94res", "i94port"))
        .groupBy("i94res", "i94port")
        .agg(count("*").alias("arrivals"))
        .withColumn("position", row_number().over(rank_window))
        .withColumn(
            "cumulative_share",
            F.sum("arrivals").over(rank_window)
            / F.sum("arrivals").over(country_window),
        )
        .filter(col("position") <= top_n)
        .transform(attach_label, "i94port", ports, "port_label")
        .select(
            "i94res",
            "position",
            "i94port",
            "port_label",
            "arrivals",
            "cumulative_share",
        )
    )


def count_visitors_by_age(arrivals: DataFrame) -> DataFrame:
    """Count visitors by country, visa category, ten-year age group and sex. Ages of 120 or more count as unknown."""
    age_group = expr(
        "IF(i94bir BETWEEN 0 AND 119, int(i94bir DIV 10) * 10, NULL) AS age_from"
    )
    return (
        arrivals.groupBy("i94res", "i94visa", age_group)
        .agg(
            count("*").alias("arrivals"),
            count_if(col("gender") == "F").alias("female"),
            count_if(col("gender") == "M").alias("male"),
        )
        .withColumn("other", expr("arrivals - female - male"))
        .withColumn(
            "share",
            col("arrivals")
            / F.sum("arrivals").over(Window.partitionBy("i94res", "i94visa")),
        )
    )


def arrivals_by_country_month_visa(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse's main report: arrival counts by country, month and visa category."""
    arrivals = read_cleaned_arrivals(spark, source_dir)
    return count_monthly_arrivals(
        arrivals, country_labels(spark, source_dir), visa_labels(spark, source_dir)
    )


def top_origin_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank each year's top 20 countries of residence by arrivals."""
    return get_top_countries(
        read_cleaned_arrivals(spark, source_dir), country_labels(spark, source_dir)
    )


def arrivals_by_world_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly arrivals by world region of residence.

    Uses the ``country_regions`` source table if it exists, and falls back to the I-94 country code blocks.
    """
    if Folder(spark, source_dir).has("country_regions.parquet"):
        regions = clean_region_lookup(read_source(spark, source_dir, "country_regions"))
    else:
        regions = derive_regions_from_codes(country_labels(spark, source_dir))
    return count_arrivals_by_region(read_cleaned_arrivals(spark, source_dir), regions)


def main_ports_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the top five ports of entry for each country of residence."""
    return get_top_ports(
        read_cleaned_arrivals(spark, source_dir), port_labels(spark, source_dir)
    )


def age_group_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the age and sex distribution of visitors by country and visa category."""
    return count_visitors_by_age(read_cleaned_arrivals(spark, source_dir))
