"""Delimited-text export of result tables.

Report tables are written with ``;``, predictions and summaries with ``,``;
every file starts with a header.  Doubles are rounded to two decimals in the
written text only.  Columns requested but absent from the table are skipped.
Output stays partitioned (one file per task, each with its header), so large
tables are never funnelled through one task; readers take the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SEP = ";"
TABLE_SEP = ","


def present_columns(df: DataFrame, wanted: list[str] | None) -> list[str]:
    """``wanted`` columns that exist in ``df`` (all columns when ``wanted`` is None)."""
    if wanted is None:
        return list(df.columns)
    return [c for c in wanted if c in df.columns]


def rounded_for_text(df: DataFrame, digits: int = 2) -> DataFrame:
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.round(F.col(field.name), digits).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_delimited(df: DataFrame, path: str, sep: str = REPORT_SEP,
                    columns: list[str] | None = None) -> list[str]:
    """Write ``df`` as header-first delimited text; returns the written columns."""
    cols = present_columns(df, columns)
    rounded_for_text(df.select(*cols)).write.mode("overwrite").option("header", True).option(
        "sep", sep
    ).csv(path)
    return cols


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = REPORT_SEP) -> DataFrame:
    """Read a folder written by :func:`write_delimited` back with a known schema."""
    return spark.read.schema(schema).option("header", True).option("sep", sep).csv(path)
