"""Reports that watch over the feeds: what changed, what is missing, where
sources disagree, and which areas are at risk."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.operators.observations import ARRIVAL, KEY
from gridlens.operators.reshape import unpivot_observations

DAY = 86_400_000_000
HALF_HOUR = 1_800_000_000
#: Measure, metric of the source 'worldbank', metric of the source 'owid'.
ANNUAL_PAIRS = [
    ("access", "access_pct", "access_to_electricity"),
    ("per_capita", "per_capita_kwh", "per_capita_electricity"),
    ("renewables", "renewables_pct", "electricity_share_renewables"),
]
MIX = ["fossil", "solar", "wind", "hydro"]


def observation_history(conformed: DataFrame, order: Sequence[str] = ARRIVAL) -> DataFrame:
    """Every value that an observation has had, with the time from which and
    until which it applied (null: until now).

    An arrival that repeats the value before it, as replayed rows do, opens no
    new period.
    """
    arrivals = Window.partitionBy(*KEY).orderBy(*order)
    changed = (F.row_number().over(arrivals) == 1) | ~F.lag("value").over(arrivals).eqNullSafe(F.col("value"))
    periods = conformed.withColumn("changed", changed).filter("changed")
    return periods.select(*KEY, "value", F.col("loaded_at").alias("valid_from"),
                          F.lead("loaded_at").over(arrivals).alias("valid_to"), "batch_id", "line_no")


def generation_drops(stored: DataFrame, share: float = 0.5) -> DataFrame:
    """Readings below ``share`` of the mean of the same feed over the 24 hours
    before them.

    Each reading also goes to the following day's group, so that a feed is
    split by day and no task has to sort all of it.
    """
    at = F.unix_micros("timestamp")
    day = F.floor(at / DAY)
    readings = stored.filter((F.col("metric") == "generation_mw") & F.col("source").isNotNull() & F.col("value").isNotNull())
    spread = readings.select("country_code", "source", "timestamp", "value", at.alias("at"), day.alias("day"),
                             F.explode(F.array(day, day + 1)).alias("group"))
    before = Window.partitionBy("country_code", "source", "group").orderBy("at").rangeBetween(-DAY, -1)
    own = spread.withColumn("baseline_mw", F.avg("value").over(before)).filter(F.col("group") == F.col("day"))
    drops = own.filter((F.col("baseline_mw") > 0) & (F.col("value") < share * F.col("baseline_mw")))
    return drops.select("country_code", "source", "timestamp", "value", "baseline_mw",
                        (100 * (1 - F.col("value") / F.col("baseline_mw"))).alias("drop_pct"))


def load_curve_gaps(demand: DataFrame) -> DataFrame:
    """Spans of half hours without a value, between the first and the last one.

    The window runs over distinct half hours: 17,568 rows a year at most,
    however many responses there are.
    """
    at = F.unix_micros("timestamp")
    covered = demand.filter(F.col("value").isNotNull() & (at % HALF_HOUR == 0)).select(at.alias("at")).distinct()
    following = covered.withColumn("next", F.lead("at").over(Window.orderBy("at")))
    return following.filter(F.col("next") - F.col("at") > HALF_HOUR).select(
        F.timestamp_micros(F.col("at") + HALF_HOUR).alias("gap_start"),
        F.timestamp_micros(F.col("next") - HALF_HOUR).alias("gap_end"),
        (F.floor((F.col("next") - F.col("at")) / HALF_HOUR) - 1).alias("n_missing"))


def reconcile_annual_sources(stored: DataFrame) -> DataFrame:
    """The two annual sources side by side per measure, country and year."""
    def is_from(source: str, metric: str):
        return (F.col("source") == source) & (F.col("metric") == metric)

    measure = F.coalesce(*[F.when(is_from("worldbank", w) | is_from("owid", o), m) for m, w, o in ANNUAL_PAIRS])
    rows = stored.withColumn("measure", measure).filter(F.col("measure").isNotNull() & F.col("value").isNotNull())
    pairs = rows.groupBy("measure", "country_code", "timestamp").agg(*[
        F.max(F.when(F.col("source") == s, F.col("value"))).alias(f"{s}_value") for s in ("worldbank", "owid")])
    base, difference = F.col("worldbank_value"), F.col("owid_value") - F.col("worldbank_value")
    return pairs.withColumns({"difference": difference, "difference_pct": F.when(base != 0, 100 * difference / base)})


def monthly_generation_mix(stored: DataFrame, annual: DataFrame) -> DataFrame:
    """Monthly generation per country from station feeds, split by the latest
    complete annual mix up to that year."""
    feeds = stored.filter((F.col("metric") == "generation_mw") & F.col("source").startswith("scada/") & F.col("value").isNotNull())
    monthly = (feeds.groupBy("country_code", F.trunc("timestamp", "month").alias("month"), "source").agg(F.avg("value").alias("mw"))
               .groupBy("country_code", "month").agg(F.sum("mw").alias("generation_mw")))
    parts = unpivot_observations(annual).filter(F.col("metric").isin([f"{m}_electricity" for m in MIX]) & ~F.isnan("value"))
    total = sum((F.col(m) for m in MIX[1:]), F.col(MIX[0]))
    mixes = (parts.groupBy(F.col("country_code").alias("code"), F.year("timestamp").alias("mix_year"))
             .agg(*[F.max(F.when(F.col("metric") == f"{m}_electricity", F.col("value"))).alias(m) for m in MIX])
             .withColumn("total", total).filter("total > 0"))
    # A month meets one row per year of its country, then keeps the latest.
    known = monthly.join(mixes, (F.col("country_code") == F.col("code")) & (F.col("mix_year") <= F.year("month")), "left")
    latest = known.groupBy("country_code", "month", "generation_mw").agg(
        F.max_by(F.struct("mix_year", *MIX, "total"), "mix_year").alias("mix"))
    return latest.select(
        "country_code", "month", "generation_mw", "mix.mix_year",
        *[(F.col("generation_mw") * F.col(f"mix.{m}") / F.col("mix.total")).alias(f"{m}_mw") for m in MIX],
        (100 * (F.col("mix.solar") + F.col("mix.wind") + F.col("mix.hydro")) / F.col("mix.total")).alias("renewables_pct"))


def area_risk(scored: DataFrame, grids: DataFrame) -> DataFrame:
    """Outage risk per country and region and year, from scored grid days
    (grid_id, date, rule_points, risk_level, outage)."""
    places = grids.select(F.col("grid_id").alias("id"), "country_code", "region")
    located = scored.join(places, F.col("grid_id") == F.col("id"), "left")
    areas = F.explode(F.array(*[
        F.struct(F.lit(level).alias("level"), F.coalesce(F.col(c), F.lit("UNK")).alias("area"))
        for level, c in (("country", "country_code"), ("region", "region"))]))
    # Grids first: counting distinct grids then needs no second copy of the days.
    per_grid = located.select("*", areas.alias("a")).groupBy("a.level", "a.area", F.year("date").alias("year"), "grid_id").agg(
        F.count("*").alias("days"), F.sum("rule_points").alias("points"),
        F.count_if(F.col("risk_level").isin("high", "critical")).alias("high"),
        F.sum("outage").alias("outages"), F.count("outage").alias("known"))
    return per_grid.groupBy("level", "area", "year").agg(
        F.count("*").alias("n_grids"), F.sum("days").alias("n_days"),
        (F.sum("points") / F.sum("days")).alias("mean_risk"),
        (100 * F.sum("high") / F.sum("days")).alias("high_risk_pct"),
        F.try_divide(F.sum("outages"), F.sum("known")).alias("outage_rate"))
