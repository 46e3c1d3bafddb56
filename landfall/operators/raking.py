"""Iterative proportional fitting: weights that make a table's margins match known totals."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from landfall.runtime.scratch import materialize

_SWEEPS_PER_PLAN = 10


def rake(
    cells: DataFrame, count_col: str, targets: Mapping[str, str], sweeps: int
) -> DataFrame:
    """Add a raking ``weight`` to a contingency table with one row per cell and a positive ``count_col``.

    ``targets`` maps each margin column to the column holding its target total. Each sweep scales the margins in
    that order, so the last one matches exactly. Windows run over aggregated cells, never source rows.
    """
    factors = [
        col(target)
        / F.sum(col(count_col) * col("weight")).over(Window.partitionBy(margin))
        for margin, target in targets.items()
    ]
    cells = cells.withColumn("weight", lit(1.0))
    for sweep in range(sweeps):
        if sweep and sweep % _SWEEPS_PER_PLAN == 0:
            cells = materialize(cells)
        for factor in factors:
            cells = cells.withColumn("weight", col("weight") * factor)
    return cells
