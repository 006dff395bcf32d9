"""The long observation table: conforming landed rows, first-wins
de-duplication, and the summaries and selections read from the store.

An observation is identified by (timestamp, country_code, metric, source);
a null source is a value of its own, equal to other null sources. When a key
arrives more than once, the row that arrived first is the one kept: later
rows never replace it, even with a revised value.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.scalar import nan_to_null
from gridlens.sources.tables import OBSERVATION_COLUMNS

KEY = ["timestamp", "country_code", "metric", "source"]
REQUIRED = ["timestamp", "country_code", "metric"]
# Arrival order of landed observation batches.
ARRIVAL = ["loaded_at", "batch_id", "line_no"]


def conform_observations(df: DataFrame) -> DataFrame:
    """Coerce landed rows to the store schema.

    Rows lacking timestamp, country_code or metric are dropped (see
    :func:`quarantine_observations` for the rows set aside). NaN values become
    null and a missing quality flag means ``ok``. Text is kept exactly as
    landed: no trimming or case folding.
    """
    cond = F.lit(True)
    for c in REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return (df.filter(cond)
            .withColumns({"value": nan_to_null("value"),
                          "quality_flag": F.coalesce(F.col("quality_flag"), F.lit("ok"))}))


def quarantine_observations(df: DataFrame) -> DataFrame:
    """Landed rows that cannot enter the store, unchanged, with the reason."""
    reason = (F.when(F.col("timestamp").isNull(), F.lit("missing_timestamp"))
              .when(F.col("country_code").isNull(), F.lit("missing_country_code"))
              .when(F.col("metric").isNull(), F.lit("missing_metric")))
    return df.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, for every key, the row that is smallest in ``order``.

    Window partitions treat nulls in the key as equal. The ``row_number = 1``
    filter plans as a window group limit in two steps: each map task first
    keeps its own earliest row per key, and only those cross the shuffle, so
    a key replayed millions of times costs one row per task on the wire, not
    millions in one reducer. Columns the caller does not use are pruned
    below the window, and filters on key columns pass through it to the
    scan.
    """
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return df.withColumn("_first", F.row_number().over(w)).filter(F.col("_first") == 1).drop("_first")


def stored_observations(conformed: DataFrame, order: Sequence[str] = ARRIVAL) -> DataFrame:
    """The store's content after appending ``conformed`` in arrival order."""
    return first_per_key(conformed, KEY, order)


def store_stats(stored: DataFrame) -> DataFrame:
    """Row count, first and last timestamp and number of countries; one row."""
    return stored.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.count_distinct("country_code").alias("n_countries"),
    )


def rows_by_country(stored: DataFrame) -> DataFrame:
    return stored.groupBy("country_code").agg(F.count(F.lit(1)).alias("n_rows"))


def metric_counts(stored: DataFrame) -> DataFrame:
    return stored.groupBy("metric").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("country_code").alias("n_countries"),
    )


def load_counts_by_source(conformed: DataFrame, stored: DataFrame) -> DataFrame:
    """Per source: conformed rows attempted and rows that entered the store."""
    attempted = conformed.groupBy("source").agg(F.count(F.lit(1)).alias("attempted_rows"))
    inserted = stored.groupBy("source").agg(F.count(F.lit(1)).alias("inserted_rows"))
    joined = attempted.join(inserted, attempted["source"].eqNullSafe(inserted["source"]), "left")
    return joined.select(
        attempted["source"],
        F.col("attempted_rows"),
        F.coalesce(F.col("inserted_rows"), F.lit(0)).alias("inserted_rows"),
        (F.col("attempted_rows") - F.coalesce(F.col("inserted_rows"), F.lit(0))).alias("ignored_rows"),
    )


def revised_value_conflicts(conformed: DataFrame, order: Sequence[str] = ARRIVAL) -> DataFrame:
    """Keys that arrived again with another value than the one kept.

    A null value counts as a value distinct from every number. One grouped
    pass: the kept value is the first in arrival order, the last value the
    latest arrival.
    """
    arrival = F.struct(*[F.col(c) for c in order])
    n_values = F.count_distinct("value") + F.max(F.col("value").isNull().cast("int"))
    return (conformed.groupBy(*KEY)
            .agg(F.min_by("value", arrival).alias("kept_value"),
                 F.max_by("value", arrival).alias("last_value"),
                 F.count(F.lit(1)).alias("n_rows"),
                 n_values.alias("n_values"))
            .filter(F.col("n_values") >= 2)
            .withColumn("n_values", F.col("n_values").cast("bigint")))


def approx_store_stats(conformed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact conformed row count plus HyperLogLog estimates of distinct keys,
    countries and (country, metric, source) series, in one pass and without
    a shuffle of the rows. Keys are hashed null-safely (a null hashes as
    itself), so null sources collapse as they do in the store.
    """
    key_hash = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000null")) for c in KEY])
    series_hash = F.xxhash64(*[F.coalesce(F.col(c), F.lit("\u0000null")) for c in ["country_code", "metric", "source"]])
    return conformed.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.approx_count_distinct(key_hash, rsd).alias("approx_keys"),
        F.approx_count_distinct("country_code", rsd).alias("approx_countries"),
        F.approx_count_distinct(series_hash, rsd).alias("approx_series"),
    )


def _as_instant(v: str | datetime | None) -> Column | None:
    if v is None:
        return None
    if isinstance(v, datetime):
        return F.lit(v).cast("timestamp")
    return F.to_timestamp(F.lit(v))


def select_observations(stored: DataFrame, country_codes: Sequence[str] | None = None,
                        metrics: Sequence[str] | None = None,
                        start: str | datetime | None = None,
                        end: str | datetime | None = None) -> DataFrame:
    """Stored rows matching every given filter.

    An empty or missing list means no filter on that column; a missing
    bound means unbounded. Bounds are typed instants and both inclusive.
    The filters sit on plain columns, so they reach the Parquet scan.
    """
    df = stored
    if country_codes:
        df = df.filter(F.col("country_code").isin(list(country_codes)))
    if metrics:
        df = df.filter(F.col("metric").isin(list(metrics)))
    lo, hi = _as_instant(start), _as_instant(end)
    if lo is not None:
        df = df.filter(F.col("timestamp") >= lo)
    if hi is not None:
        df = df.filter(F.col("timestamp") <= hi)
    return df


def query_observations(stored: DataFrame, country_codes: Sequence[str] | None = None,
                       metrics: Sequence[str] | None = None,
                       start: str | datetime | None = None, end: str | datetime | None = None,
                       order: Sequence[str] = ARRIVAL) -> DataFrame:
    """:func:`select_observations`, ordered by time, then arrival."""
    sel = select_observations(stored, country_codes, metrics, start, end)
    return sel.orderBy("timestamp", *order)


def nth_newest_instant(observations: DataFrame, n: int, country_codes: Sequence[str] | None = None,
                       metrics: Sequence[str] | None = None) -> str | None:
    """The ``n``-th newest distinct timestamp of a selection (the oldest, if there are
    fewer; null without rows). Older rows are never among its newest ``n``, so what is
    costly per row can be left to rows from this instant on."""
    instants = select_observations(observations, country_codes, metrics).select("timestamp").distinct()
    return instants.orderBy(F.col("timestamp").desc()).limit(n).agg(F.min("timestamp").cast("string")).first()[0]


def recent_observations(stored: DataFrame, n: int = 20, country_codes: Sequence[str] | None = None,
                        metrics: Sequence[str] | None = None,
                        start: str | datetime | None = None, end: str | datetime | None = None,
                        order: Sequence[str] = ARRIVAL) -> DataFrame:
    """The newest ``n`` rows of a selection; ties on time go to the later
    arrival. Planned as a per-task top-n followed by a merge
    (``TakeOrderedAndProject``), never a full sort."""
    sel = select_observations(stored, country_codes, metrics, start, end)
    return sel.orderBy(F.col("timestamp").desc(), *[F.col(c).desc() for c in order]).limit(n)
