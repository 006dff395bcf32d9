"""As-of join: for every instant asked, the last value known at or before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A part of a series: 30 days.
PART = 30 * 86_400_000_000


def last_known(asked: DataFrame, known: DataFrame, by: Sequence[str], time: str = "timestamp", part: int = PART) -> DataFrame:
    """``asked`` (``by``, ``time`` and any others) with ``known``: the row of ``known``
    (``by``, ``time``, values) of the same series with the latest ``time`` that is not
    after its own, as a struct; null if there is none. A series has one row
    per instant at most. Null instants find nothing, and null keys equal each other.

    A series is cut into parts of ``part`` microseconds, so none has to fit into one
    task. What was known at the end of each part is carried on through a table with
    one row per series and part.
    """
    value = F.struct(time, *[c for c in known.columns if c not in {*by, time}])
    number = F.floor(F.unix_micros(time) / part)
    rows = asked.select(*by, time, F.struct(*asked.columns).alias("row"), F.lit(None).cast(known.select(value.alias("v")).schema["v"].dataType).alias("known"))
    rows = rows.union(known.where(F.col(time).isNotNull()).select(*by, time, F.lit(None).alias("row"), value.alias("known")))
    rows = rows.withColumn("part", number)
    keys = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"k{i}") for i, c in enumerate(by)]
    keys += [F.col(c).isNull().alias(f"n{i}") for i, c in enumerate(by)]
    names = [f"{a}{i}" for a in "kn" for i in range(len(by))]
    rows = rows.select("*", *keys)
    # At equal instants what is known comes first.
    upto = Window.partitionBy(*names, "part").orderBy(time, F.col("known").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    ends = rows.where("known is not null").groupBy(*names, "part").agg(F.max("known").alias("end"))
    starts = rows.select(*names, "part").distinct().join(ends, [*names, "part"], "left").withColumn(
        "carried", F.last("end", ignorenulls=True).over(Window.partitionBy(*names).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
    within = rows.withColumn("within", F.last("known", ignorenulls=True).over(upto)).where("row is not null")
    found = within.join(starts.select(*names, "part", "carried"), [*names, "part"], "left")
    return found.select("row.*", F.when(F.col(f"row.{time}").isNotNull(), F.coalesce("within", "carried")).alias("known"))
