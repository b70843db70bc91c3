"""Bounded training samples of labelled rows."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_STEPS = 1 << 30


def labelled_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """At most ``per_label`` rows of each value of ``label``: those whose hashed ``key`` is smallest.

    The choice does not depend on the order or the partitioning of the rows.
    One pass counts the labels, a second one takes slightly more rows than
    wanted of each, and only these are put in order.  ``label`` takes a moderate
    number of values (languages, grades).
    """
    counts = rows.filter(F.col(label).isNotNull()).groupBy(label).count().collect()
    if not counts:
        return rows.limit(0)
    limits = {value: int(min(1.0, 1.1 * per_label / count) * _STEPS) for value, count in counts}
    limit = F.try_element_at(F.create_map(*map(F.lit, chain(*limits.items()))), F.col(label))
    ticket = F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(_STEPS))
    taken = rows.filter(ticket < limit).select(
        F.struct("*").alias("row"), F.col(label).alias("label"), F.struct(ticket, F.xxhash64(*rows.columns)).alias("place")
    )
    first = F.row_number().over(Window.partitionBy("label").orderBy("place")) <= per_label
    return taken.withColumn("first", first).filter("first").select("row.*")
