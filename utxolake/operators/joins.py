"""Joins on order: values to the intervals that hold them, times to the latest event before them.

**Range join** as an equi-join on value buckets.

Assigning rows to inclusive ``[lo, hi]`` intervals (sampling windows, eras)
is written as an equi-join on ``floor(value / bucket)``: each interval is
expanded to the buckets it touches, each row carries its own bucket, and the
interval condition is checked after the join.  Spark then chooses the join
strategy from measured sizes - a broadcast when the interval side is small
(Spark's own size threshold, re-checked at run time by adaptive execution),
a shuffle join on the bucket otherwise - so no nested-loop or cross join is
ever planned, whatever the interval table grows to.

**Latest before**: times and events are put in order day by day, each day on
its own.  A time without an earlier event on its day takes the last event of the
days before, which is found among one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET = 1024


def range_join(rows: DataFrame, ranges: DataFrame, value: str, lo: str, hi: str,
               how: str = "inner", bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Rows joined to every interval of ``ranges`` with ``lo <= value <= hi``.

    ``how`` is ``inner`` or ``left`` (rows without an interval kept with nulls).
    Intervals with a null or reversed bound match nothing.
    """
    expanded = ranges.filter(F.col(lo) <= F.col(hi)).withColumn(
        "_bucket",
        F.explode(F.sequence(F.floor(F.col(lo) / bucket), F.floor(F.col(hi) / bucket))),
    )
    keyed = rows.withColumn("_bucket", F.floor(F.col(value) / bucket))
    cond = (
        (keyed["_bucket"] == expanded["_bucket"])
        & (keyed[value] >= expanded[lo])
        & (keyed[value] <= expanded[hi])
    )
    joined = keyed.join(expanded, cond, how)
    return joined.drop(keyed["_bucket"]).drop(expanded["_bucket"])


def latest_before(times: DataFrame, events: DataFrame, time: str = "ts", event: str = "event_ts", day_seconds: int = 86_400) -> DataFrame:
    """(time, event): each distinct ``time`` with the latest event strictly before it; none without one.

    Both tables have a timestamp column ``time``.
    """
    marks = times.select(time, F.lit(0).alias("is_event")).unionByName(events.select(time, F.lit(1).alias("is_event")))
    marks = marks.filter(F.col(time).isNotNull()).distinct().withColumn("day", F.floor(F.unix_seconds(time) / day_seconds))
    at = F.when(F.col("is_event") == 1, F.col(time))
    # at equal times, the event comes last: it isn't before the time
    so_far = Window.partitionBy("day").orderBy(time, "is_event")
    same_day = marks.withColumn("same_day", F.last(at, ignorenulls=True).over(so_far)).filter("is_event = 0")
    days = marks.groupBy("day").agg(F.max(at).alias("last"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("day", F.last("last", ignorenulls=True).over(before).alias("earlier"))
    found = same_day.join(days, "day").select(time, F.coalesce("same_day", "earlier").alias(event))
    return found.filter(F.col(event).isNotNull())
