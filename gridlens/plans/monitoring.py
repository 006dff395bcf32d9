"""Jobs that watch over the landed feeds and publish figures for dashboards.
Each takes a session and the folder of landed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import grid
from gridlens.operators import indicators as ind
from gridlens.operators import monitoring as mon
from gridlens.operators.store import ObservationStore, write_rows
from gridlens.plans import grid_jobs
from gridlens.plans.ingest import STORE_COLUMNS, load_energy_store_job
from gridlens.plans.observation_reports import conformed, stored
from gridlens.session import new_work_dir, use_utc
from gridlens.sources import payloads as pl
from gridlens.sources.tables import read_table

PRICE_KEY = ["metric", "frequency", "timestamp"]
PRICE_COLUMNS = [*PRICE_KEY, "value", "unit", "payload_id"]


def _written(df: DataFrame, purpose: str) -> DataFrame:
    path = f"{new_work_dir(df.sparkSession, purpose)}/rows"
    write_rows(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def observation_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the periods of every observed value as a table and return it."""
    return _written(mon.observation_history(conformed(spark, base_dir)), "observation-history")


def generation_drop_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return mon.generation_drops(stored(spark, base_dir))


def load_curve_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    flat = pl.flatten_load_curve(read_table(spark, base_dir, "load_payloads"))
    return mon.load_curve_gaps(pl.normalize_load_curve(flat))


def reconcile_annual_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    return mon.reconcile_annual_sources(stored(spark, base_dir))


def monthly_generation_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return mon.monthly_generation_mix(stored(spark, base_dir), read_table(spark, base_dir, "country_years"))


def country_grid_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every grid day, write the yearly risk of countries and regions as
    a table and return it."""
    scored = grid.rule_risk(grid_jobs.training_set(spark, base_dir)).withColumn("risk_score", F.col("rule_points").cast("double"))
    days = grid.risk_bands(scored).select("grid_id", "date", "rule_points", "risk_level")
    outages = grid_jobs.readings(spark, base_dir).select("grid_id", "date", "outage")
    return _written(mon.area_risk(days.join(outages, ["grid_id", "date"]), read_table(spark, base_dir, "grids")), "area-risk")


def ingest_prices_by_frequency_job(spark: SparkSession, base_dir: str, store_path: str, frequency: str | None = None) -> int:
    """Append landed oil and gas prices to a price table in which monthly,
    weekly and daily prices stay apart; the first record wins. Returns the
    number of new rows: none if the same responses are loaded again."""
    use_utc(spark)
    payloads = read_table(spark, base_dir, "commodity_payloads")
    if frequency is not None:
        payloads = payloads.filter(F.col("frequency") == frequency)
    prices = pl.ingest_oil_prices(payloads, keep_order=True).unionByName(pl.ingest_gas_prices(payloads, keep_order=True))
    rows = prices.join(payloads.select("payload_id", "frequency"), "payload_id")
    store = ObservationStore(spark, store_path, [*PRICE_COLUMNS, "country_code"])
    return store.append(rows, ["requested_at", "payload_id", "rec_pos"], key=PRICE_KEY).inserted


def ingest_prices_by_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'prices')}/store"
    ingest_prices_by_frequency_job(spark, base_dir, path)
    return ObservationStore(spark, path, PRICE_COLUMNS).read()


def dashboard_figures(stored: DataFrame, order: list[str]) -> dict[str, DataFrame]:
    """The plotted figures of each dashboard chart, in one common layout."""
    def figures(chart: str, rows: DataFrame, series: dict[str, str]) -> DataFrame:
        def given(name: str, kind: str = "string"):
            return (F.col(name) if name in rows.columns else F.lit(None)).cast(kind).alias(name)

        plotted = F.explode(F.array(*[F.struct(F.lit(s).alias("series"), F.col(c).cast("double").alias("value")) for s, c in series.items()]))
        return rows.select("*", plotted.alias("plotted")).select(
            F.lit(chart).alias("chart"), "plotted.series", given("country_code"), given("country_name"), given("timestamp", "timestamp"),
            given("source"), "plotted.value", given("risk_tier")).filter(F.col("value").isNotNull())

    generation = ind.generation_series(stored, "NGA").withColumn("country_code", F.lit("NGA"))
    return {
        "access_gap": figures("access_gap", ind.access_gap(stored, order), {"access_pct": "value"}),
        "generation": figures("generation", generation, {"generation_mw": "value"}),
        "energy_mix": figures("energy_mix", ind.energy_mix_top(stored, 15, order), {"renewables_pct": "value", "fossil_pct": "fossil_pct"}),
        "per_capita_gap": figures("per_capita_gap", ind.access_vs_consumption(stored, order=order),
                                  {"access_pct": "access_pct", "per_capita_kwh": "per_capita_kwh"}),
    }


def export_dashboard_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the store, write one table of figures per chart, and return them all."""
    res = load_energy_store_job(spark, base_dir)
    charts = dashboard_figures(ObservationStore(spark, res.store_path, STORE_COLUMNS).read(), ["arrival"])
    tables = []
    for name, rows in charts.items():
        write_rows(rows, f"{res.report_dir}/charts/{name}")
        tables.append(spark.read.schema(rows.schema).parquet(f"{res.report_dir}/charts/{name}"))
    return reduce(DataFrame.unionByName, tables)
