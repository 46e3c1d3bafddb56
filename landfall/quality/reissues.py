"""Diff a reissued month against the stored data before overwriting it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, collect_set, expr, sort_array, struct

from landfall.cleaning.arrivals import cleaned
from landfall.functions.values import quoted
from landfall.plans.deliveries import load_history_and_land
from landfall.runtime.scratch import materialize
from landfall.sources.sas import SasLanding, get_latest_records
from landfall.warehouse.constraints import get_valid_rows
from landfall.warehouse.model import FACT, MONTH_COLUMNS, RECORD_KEY
from landfall.warehouse.partitions import partition_folder, list_partition_folders
from landfall.warehouse.store import Warehouse, WarehouseTarget, open_warehouse


def diff_records(
    stored: DataFrame, delivered: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return one row per key whose rows differ between two tables. The diff is null-safe and counts duplicates.

    The output has ``change`` (``added``, ``removed`` or ``changed``), ``stored_rows`` and ``delivered_rows``. For a
    changed record, ``changed_columns`` lists the columns whose sets of values differ. Every step is an aggregation,
    so the rows of a skewed key are never collected in one task.
    """
    value_columns = [name for name in stored.columns if name not in key_columns]
    combined = stored.selectExpr("*", "1L AS _stored", "0L AS _delivered").unionByName(
        delivered.selectExpr("*", "0L AS _stored", "1L AS _delivered")
    )
    count_exprs = [F.sum(name).alias(name) for name in ("_stored", "_delivered")]
    versions = materialize(
        combined.groupBy(struct(*key_columns).alias("_key"), *value_columns).agg(
            *count_exprs
        )
    )
    has_diff = expr("bool_or(_stored <> _delivered) AS _differs")
    diff_keys = materialize(
        versions.groupBy("_key").agg(has_diff, *count_exprs).filter("_differs")
    )

    changed_versions = versions.join(
        diff_keys.filter("_stored > 0 AND _delivered > 0"), "_key", "left_semi"
    )
    string_columns = (col(quoted(name)).cast("string") for name in value_columns)
    unpivoted = changed_versions.select(
        "_key", "_stored", "_delivered", *string_columns
    ).unpivot(["_key", "_stored", "_delivered"], None, "_column", "_value")
    unmatched_values = (
        unpivoted.groupBy("_key", "_column", "_value")
        .agg(*count_exprs)
        .filter("_stored = 0 OR _delivered = 0")
    )
    changed_columns = unmatched_values.groupBy("_key").agg(
        array_join(sort_array(collect_set("_column")), ",").alias("_names")
    )
    return diff_keys.join(changed_columns, "_key", "left").selectExpr(
        "_key.*",
        "CASE WHEN _stored = 0 THEN 'added' WHEN _delivered = 0 THEN 'removed' ELSE 'changed' END AS change",
        "_stored AS stored_rows",
        "_delivered AS delivered_rows",
        "IF(_stored > 0 AND _delivered > 0, nvl(_names, ''), NULL) AS changed_columns",
    )


def compare_delivery(warehouse: Warehouse, landing: SasLanding) -> DataFrame:
    """Run ``diff_records`` on the months present in both the fact table and a delivery. Other months are not read."""
    stored = warehouse.read(FACT).select(FACT.supplied_columns)
    delivered = get_valid_rows(cleaned(get_latest_records(landing)), FACT)
    stored = stored.filter(
        partition_folder(MONTH_COLUMNS).isin(
            list_partition_folders(delivered, MONTH_COLUMNS)
        )
    )
    delivered = delivered.filter(
        partition_folder(MONTH_COLUMNS).isin(
            list_partition_folders(stored, MONTH_COLUMNS)
        )
    )
    return diff_records(stored, delivered, RECORD_KEY)


def compare_reissued_months(
    spark: SparkSession, source_dir: str, target: WarehouseTarget = None
) -> DataFrame:
    """Load the fact table from the landed arrivals and list the records that the delivered SAS files would change."""
    warehouse = open_warehouse(spark, target)
    return compare_delivery(warehouse, load_history_and_land(warehouse, source_dir))
