"""Outages of station feeds, found while observation batches land.

A feed is out where two successive readings lie far apart. Readings may come up to
``max_delay`` after their instant, so a gap can still close; what comes later than that is
late, and only counts as a sign that the data was delayed, not lost.

Two streams read the landing folder. One keeps, per feed, the runs of readings
without a gap. A gap that no reading in time can reach any more is written for
good and forgotten, so the state never spans more than ``max_delay``. Gaps that may still
close are written with the version of the feed's state, and each new version replaces
the one before. The other stream writes the late readings to their own table.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridlens.functions.scalar import nan_to_null
from gridlens.operators.asof import last_known
from gridlens.session import use_utc
from gridlens.sources.tables import ENERGY_OBSERVATIONS
from gridlens.streaming.jobs import _start, _stream

FEED = ["country_code", "source", "metric"]
HOUR = 3_600_000_000
LEAST_GAP = 3 * HOUR
MAX_DELAY = timedelta(days=60)
GAPS = "country_code string, source string, metric string, version bigint, settled boolean, last_seen bigint, back_at bigint"


def feed_readings(observations: DataFrame, max_delay: timedelta = MAX_DELAY) -> DataFrame:
    """(country_code, source, metric, timestamp, loaded_at, late) of station feeds."""
    rows = observations.where(F.col("metric").isin("generation_mw", "demand_mw") & F.col("source").startswith("scada/")
                              & F.col("country_code").isNotNull() & F.col("timestamp").isNotNull() & nan_to_null("value").isNotNull())
    late = F.unix_micros("loaded_at") - F.unix_micros("timestamp") > max_delay // timedelta(microseconds=1)
    return rows.select(*FEED, "timestamp", "loaded_at", late.alias("late"))


def joined_runs(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge runs that lie no more than :data:`LEAST_GAP` apart."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    first = np.concatenate([[True], start[1:] - reach[:-1] > LEAST_GAP])
    return start[first], reach[np.concatenate([first[1:], [True]])]


def _watch(max_delay: int):
    def update(feed: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        start, end, loaded, version = state.get if state.exists else ([], [], 0, 0)
        start, end = np.array(start, np.int64), np.array(end, np.int64)
        for rows in batches:
            at = rows["at"].unique()
            start, end = joined_runs(np.concatenate([start, at]), np.concatenate([end, at]))
            loaded = max(loaded, int(rows["loaded"].max()))
        # Whatever comes in time from now on lies behind this instant.
        settled = int((start <= loaded - max_delay).sum())
        done = np.arange(1, len(start)) < settled
        gaps = pd.DataFrame({"settled": done, "last_seen": end[:-1], "back_at": start[1:]})
        if done.all():  # tells readers that no gap of an earlier version is open any more
            gaps = pd.concat([gaps, pd.DataFrame({"settled": [False], "last_seen": [0], "back_at": [0]})])
        kept = slice(max(0, settled - 1), None)
        state.update((start[kept].tolist(), end[kept].tolist(), loaded, version + 1))
        yield gaps.assign(country_code=feed[0], source=feed[1], metric=feed[2], version=version + 1)[
            [*FEED, "version", "settled", "last_seen", "back_at"]]

    return update


def start_feed_outages(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str, max_delay: timedelta = MAX_DELAY,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> list[StreamingQuery]:
    """Start both streams over batches that land in order of ``loaded_at``. Their progress
    lies in ``checkpoint``; the file sinks commit each micro-batch once, also after a stop."""
    use_utc(spark)
    rows = feed_readings(_stream(spark, ENERGY_OBSERVATIONS, landing_dir, max_files_per_trigger), max_delay)
    in_time = rows.where("not late").select(*FEED, F.unix_micros("timestamp").alias("at"), F.unix_micros("loaded_at").alias("loaded"))
    gaps = in_time.groupBy(*FEED).applyInPandasWithState(
        _watch(max_delay // timedelta(microseconds=1)), GAPS, "start array<bigint>, end array<bigint>, loaded bigint, version bigint", "append", GroupStateTimeout.NoTimeout)
    return [_start(gaps, f"{checkpoint}/gaps", None, available_now, sink_path=f"{out_dir}/gaps"),
            _start(rows.where("late").drop("late"), f"{checkpoint}/late", None, available_now, sink_path=f"{out_dir}/late")]


def read_feed_outages(spark: SparkSession, out_dir: str) -> DataFrame:
    """(country_code, source, metric, last_seen, back_at, hours, n_late): the outages known by
    now. ``n_late`` counts instants inside for which a reading came late; with 0, no data came."""
    gaps = spark.read.schema(GAPS).parquet(f"{out_dir}/gaps")
    newest = gaps.groupBy(*FEED).agg(F.max("version").alias("newest"))
    known = gaps.join(newest, FEED).where("last_seen < back_at and (settled or version = newest)").select(
        *FEED, F.timestamp_micros("last_seen").alias("timestamp"), F.timestamp_micros("back_at").alias("back_at"),
        ((F.col("back_at") - F.col("last_seen")) / HOUR).alias("hours"))
    late = spark.read.schema("country_code string, source string, metric string, timestamp timestamp").parquet(f"{out_dir}/late").distinct()
    inside = last_known(late, known, FEED).where("known.timestamp < timestamp and timestamp < known.back_at")
    counts = inside.groupBy(*FEED, F.col("known.timestamp").alias("timestamp")).agg(F.count("*").alias("n_late"))
    return known.join(counts, [*FEED, "timestamp"], "left").select(
        *FEED, F.col("timestamp").alias("last_seen"), "back_at", "hours", F.coalesce("n_late", F.lit(0)).alias("n_late"))
