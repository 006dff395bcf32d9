"""How reliably grids run: survival after maintenance, days on which many fail
together, missing capacity, and the current state of every grid."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.scalar import finite
from gridlens.operators.grid import risk_bands, rule_risk

UNKNOWN = "UNK"


def _grid_column(readings: DataFrame, grids: DataFrame, column: str) -> DataFrame:
    """``readings`` with a column of ``grids``, null for grids not listed."""
    return readings.join(grids.select("grid_id", column), "grid_id", "left")


def maintenance_survival(readings: DataFrame, grids: DataFrame) -> DataFrame:
    """(region, day, n_open, n_outages, survival): the share of grids still without an
    outage so many days after maintenance (Kaplan-Meier).

    A spell starts with each day of maintenance. It ends with its first outage; a
    missing day, an unknown outage or new maintenance ends it unseen. As each
    reading belongs to its grid's latest spell only, one pass over the
    days of a grid finds them all.
    """
    past = Window.partitionBy("grid_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    kept = F.coalesce("maintenance", F.lit(False))
    days = readings.select("grid_id", "date", "outage", kept.alias("kept")).withColumn("start", F.max(F.when(F.col("kept"), F.col("date"))).over(past))
    days = days.where("start is not null and not kept").withColumn("day", F.datediff("date", "start"))
    spell = Window.partitionBy("grid_id", "start").orderBy("date")
    unbroken = (F.row_number().over(spell) == F.col("day")) & (F.count("outage").over(spell) == F.col("day"))
    earlier = F.coalesce(F.max((F.col("outage") == 1).cast("int")).over(spell.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_days = days.select("grid_id", "day", "outage", unbroken.alias("unbroken"), earlier.alias("failed")).where("unbroken and failed = 0")
    placed = _grid_column(open_days, grids, "region")
    table = placed.groupBy(F.coalesce("region", F.lit(UNKNOWN)).alias("region"), "day").agg(
        F.count("*").alias("n_open"), F.count_if(F.col("outage") == 1).alias("n_outages"))
    # One row per region and day since maintenance: a few thousand per region at most.
    upto = Window.partitionBy("region").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return table.withColumn("survival", F.product(1 - F.col("n_outages") / F.col("n_open")).over(upto))


def widespread_outages(readings: DataFrame, grids: DataFrame) -> DataFrame:
    """Days on which more than half of a country's grids are out, at least two of
    them known, with the number to be expected from each grid's own share of days out."""
    out = (F.col("outage") == 1).cast("int")
    known = readings.where("outage is not null").select("grid_id", "date", out.alias("out"))
    usual = F.avg("out").over(Window.partitionBy("grid_id"))
    placed = _grid_column(known.withColumn("usual", usual), grids, "country_code").where("country_code is not null")
    days = placed.groupBy("country_code", "date").agg(F.count("*").alias("n_grids"), F.sum("out").alias("n_out"), F.sum("usual").alias("expected_out"))
    return days.where("n_grids >= 2 and 2 * n_out > n_grids").select(
        "country_code", "date", "n_grids", "n_out", (100 * F.col("n_out") / F.col("n_grids")).alias("share_pct"), "expected_out")


def capacity_need(readings: DataFrame, grids: DataFrame, coverage_pct: float = 95) -> DataFrame:
    """Per grid: energy not supplied, and the extra capacity that would have met the load
    on ``coverage_pct`` percent of its days."""
    days = readings.select("grid_id", finite("generation_mw").alias("g"), finite("load_mw").alias("l")).where("g is not null and l is not null")
    days = days.select("grid_id", F.greatest(F.lit(0.0), F.col("l") - F.col("g")).alias("short"))
    per_grid = days.groupBy("grid_id").agg(
        F.count("*").alias("n_days"), (100 * F.count_if(F.col("short") > 0) / F.count("*")).alias("short_days_pct"),
        (24 * F.sum("short")).alias("unserved_mwh"),
        F.expr(f"percentile_disc({coverage_pct / 100}) within group (order by short)").alias("extra_mw"))
    return _grid_column(per_grid, grids, "country_code").select(
        "grid_id", F.coalesce("country_code", F.lit(UNKNOWN)).alias("country_code"), "n_days", "short_days_pct", "unserved_mwh", "extra_mw")


def grid_status(training_set: DataFrame, readings: DataFrame, grids: DataFrame, as_of: date | None = None) -> DataFrame:
    """The state of every grid on ``as_of`` (by default the latest day with a reading):
    its latest risk and action, maintenance, outages and days of silence. Later
    readings are ignored."""
    day = F.lit(as_of) if as_of else F.col("latest")
    latest = readings.agg(F.max("date").alias("latest"))
    features = rule_risk(training_set).select("grid_id", "date", F.col("rule_points").cast("double").alias("risk_score"), "days_since_maintenance")
    scored = risk_bands(features).join(readings.select("grid_id", "date", "outage"), ["grid_id", "date"])
    known = scored.crossJoin(F.broadcast(latest)).withColumn("as_of", day).where("date <= as_of")  # one row for all
    out = F.col("outage") == 1
    state = known.groupBy("grid_id").agg(
        F.max("date").alias("last_date"), F.datediff(F.max("as_of"), F.max("date")).alias("days_silent"),
        F.max_by(F.struct("risk_score", "risk_level", "recommended_action", "days_since_maintenance"), "date").alias("now"),
        F.max(F.when(out, F.col("date"))).alias("last_outage"),
        F.count_if(out & (F.datediff("as_of", "date") < 30)).cast("int").alias("outage_days_30"))
    return grids.join(state, "grid_id", "full").select(
        "grid_id", "grid_name", "country_code", "region", "last_date", "days_silent", "now.*", "last_outage",
        F.coalesce("outage_days_30", F.lit(0)).alias("outage_days_30"))
