"""Structured Streaming jobs over landing folders.

Upstream loaders drop Parquet files into a landing folder; each job reads it
as a file stream with a declared schema and keeps its progress in a
checkpoint folder, so a stopped job resumes where it left off.

* Observation and load-curve feeds append first-wins into the observation
  store from ``foreachBatch``. The store itself is the de-duplication
  state: each micro-batch keeps its first arrival per key and anti-joins the
  store, so a replayed micro-batch (after a failure between the write and
  the checkpoint commit) inserts nothing twice. No watermark is used: a key
  stays with its first row however late a repeat arrives.
* Store statistics count distinct keys per country with Spark's stateful
  de-duplication and aggregation (state kept in the checkpoint).
* Grid risk scoring keeps, per grid, the latest maintenance day and the
  current low-generation run in ``applyInPandasWithState``; the scorecard
  itself runs as ordinary column expressions after it.
* Anomaly alerts score each reading with a saved isolation forest and
  append anomalies idempotently.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridlens.functions.bands import recommended_action, risk_level, scorecard_points
from gridlens.operators import isolation_forest as iforest
from gridlens.operators.grid import LOW_GENERATION_MW
from gridlens.operators.observations import ARRIVAL, KEY, conform_observations, quarantine_observations
from gridlens.operators.store import ObservationStore, path_exists
from gridlens.session import use_utc
from gridlens.sources import payloads as pl
from gridlens.sources.tables import (
    ENERGY_OBSERVATIONS, GRID_READINGS, LOAD_PAYLOADS, OBSERVATION_COLUMNS,
)

#: Settings of queries whose state grows with the data.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Counting rows of the state would cost a look-up for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _stream(spark: SparkSession, schema: T.StructType, landing_dir: str,
            max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _start(df: DataFrame, checkpoint: str, fn=None, available_now: bool = True, output_mode: str = "append",
           sink_path: str | None = None) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    if fn is not None:
        return writer.foreachBatch(fn).start()
    return writer.format("parquet").start(sink_path)


# ---------------------------------------------------------------- observations

def start_observation_feed(spark: SparkSession, landing_dir: str, store_path: str, checkpoint: str,
                           quarantine_path: str, max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """First-wins ingestion of landed observation batches into the store
    (partitioned by metric, keeping batch identity); rows missing a required
    field go to the quarantine table, one folder per micro-batch."""
    use_utc(spark)
    stream = _stream(spark, ENERGY_OBSERVATIONS, landing_dir, max_files_per_trigger)
    store = ObservationStore(spark, store_path, [f.name for f in ENERGY_OBSERVATIONS.fields])

    def per_batch(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()  # read by the quarantine and by each step of the append
        quarantine_observations(batch).write.mode("overwrite").parquet(f"{quarantine_path}/epoch={epoch}")
        store.append(conform_observations(batch), ARRIVAL)
        batch.unpersist()

    return _start(stream, checkpoint, per_batch, available_now)


def start_store_stats(spark: SparkSession, landing_dir: str, counts_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Stored rows per country, updated as batches land: a key counts once,
    however often it is replayed. The whole (small) count table is rewritten
    after each micro-batch.

    The keys seen so far are kept in RocksDB on the executors' disks, since they
    outgrow any heap."""
    use_utc(spark)
    stream = conform_observations(_stream(spark, ENERGY_OBSERVATIONS, landing_dir, max_files_per_trigger))
    counts = stream.select(*KEY).dropDuplicates(KEY).groupBy("country_code").agg(F.count(F.lit(1)).alias("n_rows"))

    def per_batch(batch: DataFrame, epoch: int) -> None:
        # A shuffle, so that the state is updated by all tasks and not by the writing one.
        batch.repartition(1).write.mode("overwrite").parquet(counts_path)

    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    for name, value in STATE_ON_DISK.items():
        spark.conf.set(name, value)
    try:  # a query keeps the settings it was started with
        return _start(counts, checkpoint, per_batch, available_now, output_mode="complete")
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


# ---------------------------------------------------------------- load curves

def start_load_curve_ingest(spark: SparkSession, landing_dir: str, store_path: str, checkpoint: str,
                            report_path: str, max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Landed load-curve responses into demand observations, first-wins in
    payload order; per micro-batch, payload parse health (including the
    count of malformed records) is written beside."""
    use_utc(spark)
    from gridlens.plans.ingest import STORE_COLUMNS, load_curve_rows

    stream = _stream(spark, LOAD_PAYLOADS, landing_dir, max_files_per_trigger)
    store = ObservationStore(spark, store_path, STORE_COLUMNS)

    def per_batch(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            pl.load_payload_health(batch).write.mode("overwrite").parquet(f"{report_path}/epoch={epoch}")
            rows = conform_observations(load_curve_rows(batch)).persist(StorageLevel.MEMORY_AND_DISK)
            store.append(rows, ["arrival"])
            rows.unpersist()
        finally:
            batch.unpersist()

    return _start(stream, checkpoint, per_batch, available_now)


def read_observation_store(spark: SparkSession, store_path: str, with_arrival: bool = False) -> DataFrame:
    df = spark.read.parquet(store_path)
    return df if with_arrival else df.select(*OBSERVATION_COLUMNS)


# ---------------------------------------------------------------- grid risk

GRID_STATE = T.StructType([
    T.StructField("last_date", T.DateType()),
    T.StructField("last_maintenance", T.DateType()),
    T.StructField("run_end", T.DateType()),
    T.StructField("run_length", T.IntegerType()),
])

TEMPORAL_OUT = T.StructType([
    T.StructField("grid_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("generation_mw", T.DoubleType()),
    T.StructField("load_mw", T.DoubleType()),
    T.StructField("voltage_variance", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("days_since_maintenance", T.IntegerType()),
    T.StructField("consecutive_low_gen", T.IntegerType()),
])


def _advance_grid(low_mw: float):
    """Per-grid state update: rows of one grid in a micro-batch, in date
    order; days already seen (repeats) are skipped."""

    def update(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            last_date, last_maint, run_end, run_len = state.get
        else:
            last_date, last_maint, run_end, run_len = None, None, None, 0
        frames = [p for p in pdfs if len(p)]
        if not frames:
            return
        pdf = pd.concat(frames).drop_duplicates("date").sort_values("date")
        out = []
        for row in pdf.itertuples(index=False):
            d = row.date
            if last_date is not None and d <= last_date:
                continue
            m = row.maintenance
            if m is not None and not pd.isna(m) and bool(m):
                last_maint = d
            gen = row.generation_mw
            low = gen is not None and not pd.isna(gen) and gen < low_mw
            if low:
                run_len = run_len + 1 if (run_end is not None and d - run_end == timedelta(days=1)) else 1
                run_end = d
            else:
                run_len, run_end = 0, None
            dsm = (d - last_maint).days if last_maint is not None else None
            out.append((row.grid_id, d, row.generation_mw, row.load_mw, row.voltage_variance, row.temperature,
                        dsm, run_len if low else 0))
            last_date = d
        state.update((last_date, last_maint, run_end, int(run_len)))
        if out:
            yield pd.DataFrame(out, columns=[f.name for f in TEMPORAL_OUT.fields]).astype(
                {"days_since_maintenance": "Int32", "consecutive_low_gen": "int32"})

    return update


def score_temporal_rows(rows: DataFrame) -> DataFrame:
    """Scorecard risk level and action from per-grid temporal rows."""
    month = F.month("date")
    pts = scorecard_points(F.col("load_mw") - F.col("generation_mw"), "days_since_maintenance",
                           "voltage_variance", "generation_mw", month.between(6, 11).cast("int"), "temperature")
    score = pts.cast("double")
    return rows.select("grid_id", "date", score.alias("risk_score"),
                       risk_level(score).alias("risk_level"), recommended_action(score).alias("recommended_action"))


def start_grid_risk_scoring(spark: SparkSession, landing_dir: str, out_path: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, low_mw: float = LOW_GENERATION_MW,
                            available_now: bool = True) -> StreamingQuery:
    """Scorecard risk for grid days as readings land (in date order). The
    per-grid state lives in the checkpoint; the Parquet file sink commits
    each micro-batch exactly once."""
    use_utc(spark)
    stream = _stream(spark, GRID_READINGS, landing_dir, max_files_per_trigger)
    temporal = stream.groupBy("grid_id").applyInPandasWithState(
        _advance_grid(low_mw), TEMPORAL_OUT, GRID_STATE, "append", GroupStateTimeout.NoTimeout)
    return _start(score_temporal_rows(temporal), checkpoint, None, available_now, sink_path=out_path)


# ---------------------------------------------------------------- anomalies

def start_anomaly_alerts(spark: SparkSession, landing_dir: str, forest_path: str, alerts_path: str,
                         checkpoint: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Anomaly flags for landed grid readings under a saved forest; each
    (grid_id, date) is appended at most once."""
    use_utc(spark)
    forest = iforest.IsolationForest.load(spark, forest_path)
    stream = _stream(spark, GRID_READINGS, landing_dir, max_files_per_trigger)
    keys = ["grid_id", "date"]

    def per_batch(batch: DataFrame, epoch: int) -> None:
        rows = (batch.dropDuplicates(keys)
                .withColumn("generation_gap", F.col("load_mw") - F.col("generation_mw")))
        found = iforest.detect_anomalies(forest, rows, keys).select(
            *keys, *iforest.GRID_ANOMALY_FEATURES, "anomaly_score", "is_anomaly")
        if path_exists(spark, alerts_path):
            span = batch.agg(F.min("date"), F.max("date")).first()
            existing = spark.read.parquet(alerts_path).select(*keys).filter(F.col("date").between(*map(F.lit, span)))
            found = found.join(existing, keys, "left_anti")
        found.write.mode("append").parquet(alerts_path)

    return _start(stream, checkpoint, per_batch, available_now)

