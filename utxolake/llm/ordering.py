"""Gapless positions of rows in a global order, without a task that sees them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from utxolake.sinks.tables import stored

#: ``monotonically_increasing_id`` holds the row's number within its partition in this many low bits.
ROW_BITS = 33


def with_row_number(rows: DataFrame, name: str = "row") -> DataFrame:
    """``rows`` with a different integer in each; it holds once the result is stored."""
    return rows.withColumn(name, F.monotonically_increasing_id())


def numbered(rows: DataFrame, order: list[str], path: str, group: str | None = None, name: str = "position") -> DataFrame:
    """``rows`` with their position, from 0, in ascending ``order`` within each ``group``.

    All groups are range-partitioned together, so a large group spreads over as
    many tasks as it needs.  What the tasks exchange to agree on positions is
    one row per partition and group in it.  ``rows`` should be a stored table,
    as it is read twice, and ``path`` is a new folder.
    """
    keys = [group, *order] if group else order
    placed = with_row_number(rows.repartitionByRange(*keys).sortWithinPartitions(*keys), name)
    placed = stored(placed, f"{path}/placed").withColumn("_part", F.shiftright(name, ROW_BITS))
    label = F.col(group) if group else F.lit(0)
    runs = placed.groupBy(F.col("_part").alias("_run_part"), label.alias("_run_group")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(name).alias("first")
    )
    before = Window.partitionBy("_run_group").orderBy("_run_part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.col("first") - F.coalesce(F.sum("rows").over(before), F.lit(0))
    shifts = stored(runs.select("_run_part", "_run_group", shift.alias("_shift")), f"{path}/shifts")
    same = (F.col("_part") == F.col("_run_part")) & label.eqNullSafe(F.col("_run_group"))
    return placed.join(shifts, same).withColumn(name, F.col(name) - F.col("_shift")).select(*rows.columns, name)
