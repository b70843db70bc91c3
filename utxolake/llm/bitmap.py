"""A filter of bounded size that tells which rows surely aren't in a set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from utxolake.sinks.tables import stored

#: Bits of the filter, in words of 64: a million rows at most, which every task can hold.  With many more members than
#: bits it lets every row pass, and nothing else changes.
BITS = 1 << 26


def marked_members(rows: DataFrame, value: Column, members: DataFrame, path: str, name: str = "listed", bits: int = BITS) -> DataFrame:
    """``rows`` with a flag ``name``: false if the hash ``value`` surely isn't in the column ``hash`` of ``members``.

    ``path`` is a new folder for the filter.
    """

    def bit(hashed: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(hashed, F.lit(64)).cast("int"))

    def word(hashed: Column) -> Column:
        return F.shiftright(F.pmod(hashed, F.lit(bits)), 6)

    words = members.groupBy(word(F.col("hash")).alias("_word")).agg(F.bit_or(bit(F.col("hash"))).alias("_bits"))
    found = rows.join(F.broadcast(stored(words, path)), word(value) == F.col("_word"), "left")
    listed = F.coalesce(F.col("_bits").bitwiseAND(bit(value)) != 0, F.lit(False))
    return found.withColumn(name, listed).drop("_word", "_bits")
