"""Exact money arithmetic.

Amounts arrive as ``decimal(16,8)`` coin values.  They are turned into
satoshi ``bigint`` before any comparison or sum, so equality and totals are
exact (the largest possible supply, 21e14 satoshi, fits a long).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Satoshi per coin.
SATOSHI_PER_COIN = 100_000_000


def to_sat(value: Column) -> Column:
    """Coin amount (decimal) to satoshi (bigint); exact, truncating any sub-satoshi part."""
    return (value.cast("decimal(38,8)") * F.lit(SATOSHI_PER_COIN)).cast("bigint")


def to_sat_expr(value_sql: str) -> str:
    """SQL text form of :func:`to_sat`, for use inside higher-order lambdas."""
    return f"CAST(CAST({value_sql} AS DECIMAL(38,8)) * {SATOSHI_PER_COIN} AS BIGINT)"
