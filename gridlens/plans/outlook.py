"""Jobs that look ahead and back over grid readings: forecasts, fuel prices, drift,
reliability, seasons and shifts. Each takes a session and the folder of landed tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import calibration, drift, forecasting, reliability, seasonality
from gridlens.operators import outage_model as om
from gridlens.operators.asof import last_known
from gridlens.operators.evaluation import stratified_split
from gridlens.operators.indicators import population_without_access as people_without_access
from gridlens.operators.observations import ARRIVAL
from gridlens.operators.store import write_report, write_rows
from gridlens.plans import grid_jobs
from gridlens.plans.observation_reports import stored
from gridlens.session import new_work_dir, stable_work_dir, use_utc
from gridlens.sources.tables import read_table

#: Readings from this day on test or are compared with what came before.
NEW_SINCE = date(2023, 1, 1)
#: Output name and metric of each world price.
PRICES = {"brent": "oil_price_epcbrent", "gas": "gas_price_henry_hub"}


def _written(df: DataFrame, path: str) -> DataFrame:
    write_rows(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def forecast_grid_generation_job(spark: SparkSession, base_dir: str, out_dir: str, since: date = NEW_SINCE) -> None:
    """Learn from readings before ``since``. Writes the model, forecasts of all later
    readings and of the days ahead of each grid, and the errors per horizon."""
    use_utc(spark)
    days = forecasting.days_to_forecast(grid_jobs.readings(spark, base_dir))
    history = _written(forecasting.with_history(days), f"{out_dir}/history")
    write_report(forecasting.fit(history, since), f"{out_dir}/model")
    wanted = history.where(F.col("is_future") | (F.col("date") >= F.lit(since)))
    found = forecasting.forecast(wanted, spark.read.parquet(f"{out_dir}/model"))
    key = ["grid_id", "date", "horizon_days"]
    write_rows(found.where("is_future").select(*key, "forecast_mw"), f"{out_dir}/ahead")
    tested = found.where("not is_future")
    write_rows(tested.select(*key, "forecast_mw", F.col("value").alias("actual_mw")), f"{out_dir}/tested")
    write_report(forecasting.forecast_errors(tested), f"{out_dir}/errors")


def forecast_grid_generation(spark: SparkSession, base_dir: str) -> DataFrame:
    out_dir = new_work_dir(spark, "generation-forecast")
    forecast_grid_generation_job(spark, base_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/tested")


def price_grid_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Give each grid day the world prices last known by its start; write and return them.

    Prices are looked up once per calendar day, not once per grid."""
    readings = grid_jobs.readings(spark, base_dir)
    known = stored(spark, base_dir).where((F.col("country_code") == "GLOBAL") & F.col("metric").isin(*PRICES.values()) & F.col("value").isNotNull())
    known = known.groupBy("metric", "timestamp").agg(F.max_by("value", F.struct(*ARRIVAL)).alias("value"))
    metrics = F.explode(F.array(*map(F.lit, PRICES.values()))).alias("metric")
    days = readings.select("date").distinct().select("date", F.col("date").cast("timestamp").alias("timestamp"), metrics)
    found = last_known(days, known, ["metric"])
    of = lambda metric, field: F.max(F.when(F.col("metric") == metric, F.col(f"known.{field}")))
    prices = found.groupBy("date").agg(*[c for name, m in PRICES.items() for c in (
        of(m, "value").alias(f"{name}_price"), of(m, "timestamp").alias(f"{name}_time"))])
    priced = readings.select("grid_id", "date", "oil_price").join(prices, "date", "left")
    return _written(priced.select("grid_id", "date", "oil_price", "brent_price", "brent_time", "gas_price", "gas_time"),
                    f"{new_work_dir(spark, 'priced-grid-days')}/rows")


def monitor_reading_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the monthly sketches and the report on measures that have drifted."""
    out_dir = new_work_dir(spark, "reading-drift")
    sketches = _written(drift.monthly_sketches(grid_jobs.training_set(spark, base_dir)), f"{out_dir}/sketches")
    report = drift.reading_drift(sketches, NEW_SINCE)
    write_report(report, f"{out_dir}/report")
    return spark.read.schema(report.schema).parquet(f"{out_dir}/report")


def maintenance_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    return reliability.maintenance_survival(grid_jobs.readings(spark, base_dir), read_table(spark, base_dir, "grids"))


def widespread_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    return reliability.widespread_outages(grid_jobs.readings(spark, base_dir), read_table(spark, base_dir, "grids"))


def grid_capacity_need(spark: SparkSession, base_dir: str) -> DataFrame:
    return reliability.capacity_need(grid_jobs.readings(spark, base_dir), read_table(spark, base_dir, "grids"))


def publish_grid_status(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    """Write the status table of all grids. It replaces the one before as a whole: a new
    folder is filled first, and the name that readers follow then changes."""
    status = reliability.grid_status(grid_jobs.training_set(spark, base_dir), grid_jobs.readings(spark, base_dir),
                                     read_table(spark, base_dir, "grids"), as_of)
    version = f"{new_work_dir(spark, 'grid-status')}/rows"
    rows = _written(status, version)
    write_report(spark.createDataFrame([(version,)], "path string"), f"{stable_work_dir(spark, 'grid-status-current', base_dir)}")
    return rows


def seasonal_generation_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonality.seasonal_trend(grid_jobs.readings(spark, base_dir))


def generation_level_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonality.level_shifts(seasonal_generation_trend(spark, base_dir))


def calibrate_outage_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calibrate the saved outage model on half of its test rows. Writes the calibration,
    the rows with both probabilities, and the reliability of both on the other half;
    fails if no model is saved."""
    out_dir = new_work_dir(spark, "outage-calibration")
    key, label = grid_jobs.KEY, "outage_24h"
    labelled = grid_jobs.training_set(spark, base_dir).where(F.col(label).isNotNull() & om.complete())
    tested = stratified_split(labelled, label, key, 0.2, 42).where("split = 'test'").drop("split")
    scored = om.predict_probability(grid_jobs.load_outage_model(spark, base_dir), tested).select(*key, label, "probability")
    scored = _written(calibration.split_halves(scored, label, key), f"{out_dir}/scores")
    model = calibration.fit_calibration(scored.where("part = 'fit'"), "probability", label)
    model.write().overwrite().save(f"{out_dir}/model")
    calibrated = _written(calibration.calibrate(scored, model, "probability"), f"{out_dir}/calibrated")
    table = calibration.reliability_table(calibrated.where("part = 'check'"), ["probability", "calibrated"], label)
    write_report(table, f"{out_dir}/reliability")
    return calibrated.select(*key, label, "part", "probability", "calibrated")


def population_without_access(spark: SparkSession, base_dir: str) -> DataFrame:
    return people_without_access(read_table(spark, base_dir, "country_years"))
