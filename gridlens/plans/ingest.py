"""Ingestion jobs: landed responses and files into the observation store.

Each source is flattened (see :mod:`gridlens.sources.payloads`), conformed,
and appended first-wins in the order its records arrived: the request time,
then the payload id, then the record's position in the body. The store keeps
an ``arrival`` column with that order, so later reports can break ties on it.

The ``*_job`` functions take explicit store and report folders. The
two-argument functions (session, landed-table folder) run the same job into
a fresh folder under the shared work root and return the stored rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import indicators as ind
from gridlens.operators.observations import (
    ARRIVAL, conform_observations, first_per_key, quarantine_observations, store_stats,
)
from gridlens.operators import reshape as rs
from gridlens.operators.store import ObservationStore, write_report, write_rows
from gridlens.session import new_work_dir, use_utc
from gridlens.sources import payloads as pl
from gridlens.sources.tables import OBSERVATION_COLUMNS, read_table
from gridlens.sources.wide_csv import scan_wide_csv

STORE_COLUMNS = OBSERVATION_COLUMNS + ["arrival"]


@dataclass
class JobResult:
    """Where a job wrote its outputs, and what it counted."""

    store_path: str
    report_dir: str
    counts: dict = field(default_factory=dict)


def arrival(stage: int | None = None, file: Column | None = None, at: Column | None = None,
            ident: Column | None = None, pos: Column | None = None, sub: Column | None = None) -> Column:
    """Arrival order shared by every source: stage of the load, file, request
    or landing time, payload or batch id, position, sub-position."""
    def typed(c, t):
        return (c if c is not None else F.lit(None)).cast(t)
    return F.struct(typed(F.lit(stage) if stage is not None else None, "int").alias("stage"),
                    typed(file, "string").alias("file"),
                    typed(at, "timestamp").alias("at"),
                    typed(ident, "bigint").alias("id"),
                    typed(pos, "bigint").alias("pos"),
                    typed(sub, "bigint").alias("sub"))


def _landing_rows(df: DataFrame, arr: Column, batch: Column) -> DataFrame:
    return df.select(*OBSERVATION_COLUMNS, arr.alias("arrival"), batch.alias("batch"))


# ------------------------------------------------------------- source rows

def load_curve_rows(payloads: DataFrame, stage: int | None = None) -> DataFrame:
    rows = pl.normalize_load_curve(pl.flatten_load_curve(payloads, keep_order=True))
    return _landing_rows(rows, arrival(stage, None, F.col("requested_at"), F.col("payload_id"),
                                       F.col("entry_pos"), F.col("value_pos")),
                         F.col("payload_id").cast("string"))


def indicator_rows(payloads: DataFrame, stage: int | None = None) -> DataFrame:
    rows = pl.indicator_bundle(pl.flatten_indicator(payloads, keep_order=True))
    return _landing_rows(rows, arrival(stage, None, F.col("requested_at"), F.col("payload_id"), F.col("rec_pos")),
                         F.col("payload_id").cast("string"))


def commodity_rows(payloads: DataFrame, stage: int | None = None) -> DataFrame:
    rows = pl.commodity_bundle(payloads, keep_order=True)
    return _landing_rows(rows, arrival(stage, None, F.col("requested_at"), F.col("payload_id"), F.col("rec_pos")),
                         F.col("payload_id").cast("string"))


def annual_rows(wide: DataFrame, stage: int | None = None) -> DataFrame:
    """Default countries of a wide annual table with a ``file_order`` column."""
    rows = rs.unpivot_observations(rs.select_countries(wide))
    fo = F.col("file_order")
    return _landing_rows(rows, arrival(stage, fo["file"], None, fo["block"], fo["line"]), F.lit("owid"))


def batch_rows(landed: DataFrame, stage: int | None = None) -> DataFrame:
    return _landing_rows(landed, arrival(stage, None, F.col("loaded_at"), F.col("batch_id"), F.col("line_no")),
                         F.col("batch_id").cast("string"))


def parquet_file_order(df: DataFrame) -> DataFrame:
    """Attach the position of each row in its Parquet file."""
    return df.withColumn("file_order", F.struct(F.col("_metadata.file_path").alias("file"),
                                                F.lit(0).cast("bigint").alias("block"),
                                                F.col("_metadata.row_index").alias("line")))


# ------------------------------------------------------------- append step

def _append(spark: SparkSession, rows: DataFrame, store_path: str, report_dir: str) -> JobResult:
    """Conform, quarantine, append first-wins by arrival, and report.

    The landing rows are read three times (quarantine, de-duplication,
    attempted counts); they are kept (memory, spilling to disk) for the
    length of the append so that response bodies are parsed once. Lineage
    is kept, so a lost executor's share is recomputed from the sources.
    """
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quarantine = quarantine_observations(rows)
        write_rows(quarantine.drop("arrival"), f"{report_dir}/quarantine")
        store = ObservationStore(spark, store_path, STORE_COLUMNS)
        result = store.append(conform_observations(rows), ["arrival"], batch_col="batch")
        write_rows(result.per_batch, f"{report_dir}/append_counts")
    finally:
        rows.unpersist()
    return JobResult(store_path, report_dir, {"attempted": result.attempted, "inserted": result.inserted})


def _dirs(spark: SparkSession, purpose: str, store_path: str | None, report_dir: str | None) -> tuple[str, str]:
    root = new_work_dir(spark, purpose) if store_path is None or report_dir is None else None
    return (store_path or f"{root}/store", report_dir or f"{root}/reports")


def _stored(spark: SparkSession, res: JobResult) -> DataFrame:
    return ObservationStore(spark, res.store_path, STORE_COLUMNS).read().select(*OBSERVATION_COLUMNS)


# ------------------------------------------------------------- jobs

def ingest_load_curves_job(spark: SparkSession, base_dir: str, store_path: str | None = None,
                           report_dir: str | None = None) -> JobResult:
    """Landed load-curve responses to national demand observations.

    Also writes per-payload parse health (parsed, records, malformed records).
    """
    use_utc(spark)
    store_path, report_dir = _dirs(spark, "load-curves", store_path, report_dir)
    payloads = read_table(spark, base_dir, "load_payloads")
    write_rows(pl.load_payload_health(payloads), f"{report_dir}/payload_health")
    return _append(spark, load_curve_rows(payloads), store_path, report_dir)


def ingest_world_indicators_job(spark: SparkSession, base_dir: str, store_path: str | None = None,
                                report_dir: str | None = None) -> JobResult:
    """Landed indicator responses to annual per-country observations.

    Error and empty responses give no rows; their count is written to the
    payload health report.
    """
    use_utc(spark)
    store_path, report_dir = _dirs(spark, "indicators", store_path, report_dir)
    payloads = read_table(spark, base_dir, "indicator_payloads")
    write_rows(pl.indicator_payload_health(payloads), f"{report_dir}/payload_health")
    return _append(spark, indicator_rows(payloads), store_path, report_dir)


def ingest_commodity_feeds_job(spark: SparkSession, base_dir: str, store_path: str | None = None,
                               report_dir: str | None = None) -> JobResult:
    """Landed commodity responses to price and production observations."""
    use_utc(spark)
    store_path, report_dir = _dirs(spark, "commodities", store_path, report_dir)
    payloads = read_table(spark, base_dir, "commodity_payloads")
    write_rows(pl.commodity_payload_health(payloads), f"{report_dir}/payload_health")
    return _append(spark, commodity_rows(payloads), store_path, report_dir)


def ingest_annual_statistics_job(spark: SparkSession, csv_path: str, store_path: str | None = None,
                                 report_dir: str | None = None) -> JobResult:
    """Wide annual statistics file (text with a header) to long annual
    observations of the default countries, first-wins in file row order."""
    use_utc(spark)
    store_path, report_dir = _dirs(spark, "annual", store_path, report_dir)
    wide = scan_wide_csv(spark, csv_path, keep_order=True)
    return _append(spark, annual_rows(wide), store_path, report_dir)


def append_batches_job(spark: SparkSession, base_dir: str, store_path: str | None = None,
                       report_dir: str | None = None) -> JobResult:
    """Landed observation batches into a store that keeps their identity
    (batch_id, line_no, loaded_at), first-wins in arrival order."""
    use_utc(spark)
    store_path, report_dir = _dirs(spark, "batches", store_path, report_dir)
    landed = read_table(spark, base_dir, "energy_observations")
    write_rows(quarantine_observations(landed), f"{report_dir}/quarantine")
    cols = landed.columns
    store = ObservationStore(spark, store_path, cols)
    result = store.append(conform_observations(landed), ARRIVAL, batch_col="batch_id")
    write_rows(result.per_batch, f"{report_dir}/append_counts")
    return JobResult(store_path, report_dir, {"attempted": result.attempted, "inserted": result.inserted})


def backfill_estimated_generation_job(spark: SparkSession, store_path: str, report_dir: str,
                                      country_code: str = "NGA", country_name: str = "Nigeria",
                                      first_year: int = 2018, last_year: int = 2023) -> JobResult:
    """Append baseline generation estimates for unmeasured months to an
    existing store, first-wins; running it twice inserts nothing the second
    time because the first run stored every estimated key."""
    use_utc(spark)
    store = ObservationStore(spark, store_path, STORE_COLUMNS)
    current = store.read()
    estimates = ind.estimate_missing_months(current, country_code, country_name, first_year, last_year)
    rows = estimates.withColumn("arrival", arrival(9, None, None, None, None, None)).withColumn("batch", F.lit("estimates"))
    result = store.append(rows, ["arrival"], batch_col="batch")
    write_report(result.per_batch, f"{report_dir}/backfill_counts")
    return JobResult(store_path, report_dir, {"attempted": result.attempted, "inserted": result.inserted})


def load_energy_store_job(spark: SparkSession, base_dir: str, store_path: str | None = None,
                          report_dir: str | None = None) -> JobResult:
    """Full load of every source into one first-wins store, then a summary.

    Arrival order: annual statistics of the default countries (file order),
    indicator, load-curve and commodity responses (each in payload order),
    then the landed observation batches; baseline estimates for unmeasured
    Nigerian months come last, against the loaded result. All sources are
    unioned and de-duplicated in one shuffle. Writes the store, the
    quarantined rows, attempted and inserted rows per source and the
    ``store_stats`` summary.
    """
    use_utc(spark)
    store_path, report_dir = _dirs(spark, "energy-store", store_path, report_dir)
    wide = parquet_file_order(read_table(spark, base_dir, "country_years"))
    parts = [
        annual_rows(wide, 0),
        indicator_rows(read_table(spark, base_dir, "indicator_payloads"), 1),
        load_curve_rows(read_table(spark, base_dir, "load_payloads"), 2),
        commodity_rows(read_table(spark, base_dir, "commodity_payloads"), 3),
        batch_rows(read_table(spark, base_dir, "energy_observations"), 4),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows = rows.withColumn("batch", F.coalesce(F.col("source"), F.lit("")))
    res = _append(spark, rows, store_path, report_dir)
    store = ObservationStore(spark, store_path, STORE_COLUMNS)
    estimates = ind.estimate_missing_months(store.read())
    est_rows = (estimates.withColumn("arrival", arrival(5))
                .withColumn("batch", F.lit("nerc_estimated")))
    est = store.append(conform_observations(est_rows), ["arrival"], batch_col="batch")
    write_report(est.per_batch, f"{report_dir}/estimate_counts")
    write_report(store_stats(store.read()), f"{report_dir}/store_stats")
    res.counts.update({"estimates_inserted": est.inserted})
    return res


def oil_grid_correlation_report_job(spark: SparkSession, base_dir: str, report_dir: str | None = None,
                                    min_points: int = 5) -> DataFrame:
    """Brent price against each producer's output, from landed commodity
    responses; the first record per (timestamp, country, metric) in payload
    order is used. Writes the report table and returns it."""
    use_utc(spark)
    report_dir = report_dir or new_work_dir(spark, "oil-grid-correlation")
    rows = pl.commodity_bundle(read_table(spark, base_dir, "commodity_payloads"), keep_order=True)
    rows = rows.withColumn("arrival", F.struct("requested_at", "payload_id", "rec_pos"))
    firsts = first_per_key(rows, ["timestamp", "country_code", "metric"], ["arrival"])
    report = ind.series_correlation(ind.align_series(firsts), min_points)
    write_report(report, f"{report_dir}/oil_grid_correlation")
    return spark.read.parquet(f"{report_dir}/oil_grid_correlation")


# ------------------------------------------------------ two-argument jobs

def ingest_load_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored(spark, ingest_load_curves_job(spark, base_dir))


def ingest_world_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored(spark, ingest_world_indicators_job(spark, base_dir))


def ingest_commodity_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored(spark, ingest_commodity_feeds_job(spark, base_dir))


def load_energy_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored(spark, load_energy_store_job(spark, base_dir))


def store_and_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the store, then write Nigeria's demand volatility and the
    per-capita ranking beside it; return the access-gap table."""
    res = load_energy_store_job(spark, base_dir)
    stored = ObservationStore(spark, res.store_path, STORE_COLUMNS).read()
    write_report(ind.demand_volatility(stored.filter(F.col("country_code") == "NGA")),
                 f"{res.report_dir}/demand_volatility_nga")
    write_report(ind.per_capita_ranking(stored, ["arrival"]), f"{res.report_dir}/per_capita_ranking")
    return ind.access_gap(stored, ["arrival"])


def append_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    res = append_batches_job(spark, base_dir)
    landed_cols = read_table(spark, base_dir, "energy_observations").columns
    return ObservationStore(spark, res.store_path, landed_cols).read()


def backfill_estimated_generation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the landed batches, append the baseline estimates for unmeasured
    months, and return Nigeria's estimated generation for 2018-2023. The
    attempted and inserted counts are written beside the store."""
    use_utc(spark)
    store_path, report_dir = _dirs(spark, "backfill", None, None)
    _append(spark, batch_rows(read_table(spark, base_dir, "energy_observations")), store_path, report_dir)
    res = backfill_estimated_generation_job(spark, store_path, report_dir)
    return _stored(spark, res).filter(
        (F.col("country_code") == "NGA") & (F.col("metric") == "generation_mw") & (F.col("source") == "nerc_estimated")
        & F.year("timestamp").between(2018, 2023)).orderBy("timestamp")


def quarantine_invalid_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the landed rows that cannot enter the store, with the reason, to a
    table of their own and return it."""
    use_utc(spark)
    path = f"{new_work_dir(spark, 'quarantine')}/rows"
    write_rows(quarantine_observations(read_table(spark, base_dir, "energy_observations")), path)
    return spark.read.parquet(path)


def oil_grid_correlation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return oil_grid_correlation_report_job(spark, base_dir)


# ------------------------------------------------------ flatteners as reports

def flatten_load_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return pl.flatten_load_curve(read_table(spark, base_dir, "load_payloads"))


def normalize_load_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return pl.normalize_load_curve(pl.flatten_load_curve(read_table(spark, base_dir, "load_payloads")))


def flatten_indicator(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return pl.flatten_indicator(read_table(spark, base_dir, "indicator_payloads"))


def indicator_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return pl.indicator_bundle(pl.flatten_indicator(read_table(spark, base_dir, "indicator_payloads")))


def enrich_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return pl.producer_code_map(read_table(spark, base_dir, "commodity_payloads"))


def ingest_oil_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return pl.ingest_oil_prices(read_table(spark, base_dir, "commodity_payloads"))


def ingest_gas_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return pl.ingest_gas_prices(read_table(spark, base_dir, "commodity_payloads"))


def ingest_oil_production(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return pl.ingest_oil_production(read_table(spark, base_dir, "commodity_payloads"))


def commodity_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return pl.commodity_bundle(read_table(spark, base_dir, "commodity_payloads"))


def select_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    return rs.select_countries(read_table(spark, base_dir, "country_years"))


def unpivot_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return rs.unpivot_observations(read_table(spark, base_dir, "country_years"))

