"""Strict parsing of texts that have to be one JSON object."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BROKEN = T.StructType([T.StructField("_corrupt_record", T.StringType())])


def whole_object(text: Column, schema: T.DataType) -> Column:
    """``text`` read as ``schema``; null unless it is one JSON object with nothing after it.

    The parser ignores what follows a complete value, so the text is read twice
    inside a wrapper: as the only item of a list and as the value of a field.
    Only a comma could go on in both, and it would give the list a second item.
    """
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), {"mode": "PERMISSIVE"})
    field = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), _BROKEN, {"mode": "PERMISSIVE"})
    return F.when((F.size(items) == 1) & field["_corrupt_record"].isNull(), F.get(items, F.lit(0)))
