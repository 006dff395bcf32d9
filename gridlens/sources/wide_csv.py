"""Read the wide country-year statistics export (delimited text, header row).

The header names the columns; each is typed by its name, not by inference:
``country`` and ``iso_code`` text, ``year`` integer, every other known
metric double. A field that does not parse becomes null; a column missing
from the file is missing from the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT_COLUMNS = {"country", "iso_code"}
INTEGER_COLUMNS = {"year"}


def _typed(name: str) -> Column:
    c = F.col(f"`{name}`")
    if name in TEXT_COLUMNS:
        return F.when(c != "", c).alias(name)
    if name in INTEGER_COLUMNS:
        return c.try_cast("int").alias(name)
    return c.try_cast("double").alias(name)


def header_columns(spark: SparkSession, path: str, sep: str = ",") -> list[str]:
    """Column names from the header line; reads only the first line."""
    return spark.read.option("header", True).option("sep", sep).csv(path).columns


def scan_wide_csv(spark: SparkSession, path: str, sep: str = ",", keep_order: bool = False) -> DataFrame:
    """The export as typed columns, one row per data line, repeats kept.

    The file is read with a declared all-text schema built from its header
    (no inference pass over the data), then each column is cast by name.
    With ``keep_order`` a ``file_order`` column records the position of each
    line (file, split offset, line within the split).
    """
    names = header_columns(spark, path, sep)
    declared = T.StructType([T.StructField(n, T.StringType()) for n in names])
    raw = (spark.read.schema(declared).option("header", True).option("sep", sep)
           .option("mode", "PERMISSIVE").csv(path))
    cols = [_typed(n) for n in names]
    if keep_order:
        order = F.struct(F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.file_block_start").alias("block"),
                         F.monotonically_increasing_id().alias("line"))
        cols.append(order.alias("file_order"))
    return raw.select(*cols)
