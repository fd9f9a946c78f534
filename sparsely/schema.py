"""Schemas shared by every reader, operator and writer.

A sparse matrix is a bag of coordinate entries ``(i, j, v)``: row index,
column index and value. Inputs, partial products and results all use this
one entry schema, so a result can feed the next product directly.
"""

from __future__ import annotations

from pyspark.sql import types as T

ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("i", T.LongType()),
        T.StructField("j", T.LongType()),
        T.StructField("v", T.DoubleType()),
    ]
)
ENTRY_DDL = "i bigint, j bigint, v double"

# One line of a coordinate text file, with the file it came from.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Typed entries that remember their source line, as the load job writes them.
SOURCED_ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("i", T.LongType()),
        T.StructField("j", T.LongType()),
        T.StructField("v", T.DoubleType()),
    ]
)
