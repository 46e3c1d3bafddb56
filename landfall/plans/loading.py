"""Shared table load logic: validate rows, quarantine invalid ones, assign IDs to the rest and write them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from landfall.operators.identity import assign_ordered_ids
from landfall.runtime.session import run_in_parallel
from landfall.warehouse.constraints import get_valid_rows, get_rejected_rows
from landfall.warehouse.spec import ID, TableSpec
from landfall.warehouse.store import Warehouse

# Default batch name for a load's rejected rows.
FULL_LOAD = "full"


def next_id(warehouse: Warehouse, spec: TableSpec) -> int:
    """Return the ID after the highest stored or reserved ID.

    IDs are unique, so the row count gives a lower bound. Parquet footers hold each file's row count and
    min/max ID, so IDs from older loads are not scanned.
    """
    existing_df = warehouse.read(spec)
    row_count = existing_df.count()
    lower_bound = max(spec.first_id + row_count, warehouse.first_unreserved_id(spec))
    if not row_count:
        return lower_bound
    return (
        existing_df.filter(col(ID) >= lower_bound)
        .agg(coalesce(F.max(ID) + 1, lit(lower_bound)))
        .first()[0]
    )


def load_table(
    warehouse: Warehouse,
    spec: TableSpec,
    rows: DataFrame,
    batch: str = FULL_LOAD,
    *,
    append: bool = False
) -> None:
    """Overwrite or append to a table with the rows that meet its constraints, and quarantine the rest.

    For tables with a surrogate key, IDs follow the sort order of the supplied columns, so they are deterministic.
    """

    def write_valid_rows() -> None:
        valid_df = get_valid_rows(rows, spec)
        if spec.first_id is not None:
            first_id = next_id(warehouse, spec) if append else spec.first_id
            valid_df = assign_ordered_ids(valid_df, spec.supplied_columns, first_id)
        if append:
            warehouse.append(spec, valid_df)
        else:
            warehouse.replace(spec, valid_df)

    run_in_parallel(
        warehouse.spark,
        write_valid_rows,
        lambda: warehouse.set_aside(spec, batch, get_rejected_rows(rows, spec)),
    )
