"""Per-country indicators computed from stored observations.

Every indicator is one grouped aggregate over the store: a partial aggregate
per task, one shuffle on the country, a final aggregate. A country holding a
large share of the rows costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.bands import (
    NIGERIA_AVAILABLE_MW, NIGERIA_INSTALLED_MW, access_tier, correlation_reading, transition_label,
)
from gridlens.functions.scalar import nan_to_null, round_half_even, safe_ratio, utc_month_start
from gridlens.operators.observations import ARRIVAL

LATEST_COLUMNS = ["country_name", "region", "value", "unit", "source", "quality_flag"]


def _latest_non_null(c: str, ordering: Column, when: Column | None = None) -> Column:
    """Value of ``c`` from the latest row where it is not null (and ``when`` holds)."""
    cond = F.col(c).isNotNull() if when is None else (F.col(c).isNotNull() & when)
    return F.max_by(F.col(c), F.when(cond, ordering))


def _ordering(order: Sequence[str]) -> Column:
    return F.struct(F.col("timestamp"), *[F.col(c) for c in order])


def latest_by(stored: DataFrame, keys: Sequence[str], order: Sequence[str] = ARRIVAL) -> DataFrame:
    """Per group, the latest non-null value of each column.

    "Latest" is the greatest (timestamp, arrival order). Each column is
    resolved on its own, so columns may come from different rows; a column
    null in every row stays null. ``timestamp`` is the greatest timestamp.
    """
    ordering = _ordering(order)
    cols = [c for c in LATEST_COLUMNS if c not in keys]
    aggs = [F.max("timestamp").alias("timestamp")] + [_latest_non_null(c, ordering).alias(c) for c in cols]
    return stored.groupBy(*keys).agg(*aggs)


def latest_per_country(stored: DataFrame, metric: str = "access_pct",
                       order: Sequence[str] = ARRIVAL) -> DataFrame:
    """For one metric, the latest non-null value of each column per country."""
    out = latest_by(stored.filter(F.col("metric") == metric), ["country_code"], order)
    return out.select("country_code", "timestamp", *LATEST_COLUMNS)


def latest_all_metrics(stored: DataFrame, order: Sequence[str] = ARRIVAL) -> DataFrame:
    """:func:`latest_per_country` for every metric at once, in one pass."""
    out = latest_by(stored, ["country_code", "metric"], order)
    return out.select("country_code", "metric", "timestamp", *[c for c in LATEST_COLUMNS])


def access_gap(stored: DataFrame, order: Sequence[str] = ARRIVAL) -> DataFrame:
    """Latest electricity access per country, the share without access and a
    risk tier; ascending by access, nulls last."""
    latest = latest_per_country(stored, "access_pct", order)
    return (latest.select(
                "country_code", "country_name", "value",
                (F.lit(100.0) - F.col("value")).alias("no_access_pct"),
                access_tier("value").alias("risk_tier"))
            .orderBy(F.col("value").asc_nulls_last(), "country_code"))


def lowest_access(stored: DataFrame, k: int = 3, order: Sequence[str] = ARRIVAL) -> DataFrame:
    """The ``k`` countries with the lowest latest access, with their tier."""
    gap = access_gap(stored, order)
    return (gap.orderBy(F.col("value").asc_nulls_last(), "country_code").limit(k)
            .select("country_code", "country_name", "value", "risk_tier"))


def transition_score(stored: DataFrame, order: Sequence[str] = ARRIVAL) -> DataFrame:
    """Latest renewable share per country with its transition label,
    descending by share."""
    latest = latest_per_country(stored, "renewables_pct", order)
    return (latest.select("country_code", "country_name", "value",
                          transition_label("value").alias("transition_score"))
            .orderBy(F.col("value").desc_nulls_last(), "country_code"))


def per_capita_ranking(stored: DataFrame, order: Sequence[str] = ARRIVAL) -> DataFrame:
    """Countries by latest electricity use per person, highest first."""
    latest = latest_per_country(stored, "per_capita_kwh", order)
    return (latest.select("country_code", "country_name", "value", "region")
            .orderBy(F.col("value").desc_nulls_last(), "country_code"))


def energy_mix_top(stored: DataFrame, k: int = 15, order: Sequence[str] = ARRIVAL) -> DataFrame:
    """The ``k`` countries with the highest latest renewable share, with the
    fossil complement."""
    latest = latest_per_country(stored, "renewables_pct", order).filter(F.col("value").isNotNull())
    return (latest.orderBy(F.col("value").desc(), "country_code").limit(k)
            .select("country_code", "country_name", "value",
                    (F.lit(100.0) - F.col("value")).alias("fossil_pct")))


def access_vs_consumption(stored: DataFrame, high_access: float = 85.0, high_kwh: float = 1000.0,
                          order: Sequence[str] = ARRIVAL) -> DataFrame:
    """Latest per-capita use beside latest access, one row per country with
    both, flagged against the two guide lines.

    Both sides come from one grouped pass over the two metrics (no join):
    per country, the latest non-null value of each metric is picked by a
    conditional ``max_by``.
    """
    ordering = _ordering(order)
    is_pc = F.col("metric") == "per_capita_kwh"
    is_acc = F.col("metric") == "access_pct"
    per_country = (stored.filter(F.col("metric").isin("per_capita_kwh", "access_pct"))
                   .groupBy("country_code")
                   .agg(_latest_non_null("country_name", ordering, is_pc).alias("country_name"),
                        _latest_non_null("value", ordering, is_pc).alias("per_capita_kwh"),
                        _latest_non_null("value", ordering, is_acc).alias("access_pct")))
    return (per_country.filter(F.col("per_capita_kwh").isNotNull() & F.col("access_pct").isNotNull())
            .select("country_code", "country_name", "per_capita_kwh", "access_pct",
                    (F.col("access_pct") >= high_access).alias("high_access"),
                    (F.col("per_capita_kwh") >= high_kwh).alias("high_consumption")))


VOLATILITY_METRICS = ("generation_mw", "demand_mw")


def _volatility_columns(v: Column, n: Column) -> list[Column]:
    mean = F.avg(v)
    std = F.stddev_samp(v)
    return [
        round_half_even(mean, 1).alias("mean_mw"),
        round_half_even(std, 1).alias("std_mw"),
        round_half_even(F.max(v) - F.min(v), 1).alias("max_swing_mw"),
        round_half_even(safe_ratio(F.lit(100.0) * std, mean), 2).alias("cv_pct"),
        n.alias("n_observations"),
    ]


def demand_volatility(stored: DataFrame, min_points: int = 3,
                      metrics: Sequence[str] = VOLATILITY_METRICS) -> DataFrame:
    """Per country, spread of the pooled non-null generation and demand
    readings; countries with fewer than ``min_points`` values get no row."""
    pooled = stored.filter(F.col("metric").isin(list(metrics)) & F.col("value").isNotNull())
    v = F.col("value")
    out = pooled.groupBy("country_code").agg(*_volatility_columns(v, F.count(v)))
    return out.filter(F.col("n_observations") >= min_points)


def country_scorecard(stored: DataFrame, order: Sequence[str] = ARRIVAL, min_points: int = 3) -> DataFrame:
    """One row per country: access tier, transition label, per-capita use and
    demand volatility.

    The four indicators come from a single grouped pass over the store with
    conditional aggregates, instead of four aggregates and three outer
    joins: one shuffle in total. A country appears when any of the four
    parts would list it.
    """
    ordering = _ordering(order)
    m = F.col("metric")
    vol = m.isin(*VOLATILITY_METRICS) & F.col("value").isNotNull()
    vol_v = F.when(vol, F.col("value"))
    mean, std = F.avg(vol_v), F.stddev_samp(vol_v)
    agg = stored.groupBy("country_code").agg(
        _latest_non_null("country_name", ordering).alias("country_name"),
        F.max((m == "access_pct").cast("int")).alias("_has_access"),
        F.max((m == "renewables_pct").cast("int")).alias("_has_renew"),
        F.max((m == "per_capita_kwh").cast("int")).alias("_has_pc"),
        _latest_non_null("value", ordering, m == "access_pct").alias("access_pct"),
        _latest_non_null("value", ordering, m == "renewables_pct").alias("renewables_pct"),
        _latest_non_null("value", ordering, m == "per_capita_kwh").alias("per_capita_kwh"),
        F.count(vol_v).alias("_n_vol"),
        round_half_even(safe_ratio(F.lit(100.0) * std, mean), 2).alias("_cv"),
    )
    has_vol = F.col("_n_vol") >= min_points
    keep = (F.col("_has_access") == 1) | (F.col("_has_renew") == 1) | (F.col("_has_pc") == 1) | has_vol
    return agg.filter(keep).select(
        "country_code", "country_name", "access_pct",
        access_tier("access_pct").alias("risk_tier"),
        "renewables_pct",
        transition_label("renewables_pct").alias("transition_score"),
        "per_capita_kwh",
        F.when(has_vol, F.col("_cv")).alias("cv_pct"),
    )


def align_series(stored: DataFrame, x_metric: str = "oil_price_epcbrent", x_country: str = "GLOBAL",
                 y_metric: str = "oil_production_kbd") -> DataFrame:
    """Pair each row of one global series with each country's rows of another
    at exactly the same timestamp; repeated timestamps multiply.

    An equi-join on the timestamp. Adaptive execution broadcasts the price
    side when its measured size is under the broadcast threshold and falls
    back to a sort-merge join otherwise.
    """
    x = (stored.filter((F.col("metric") == x_metric) & (F.col("country_code") == x_country))
         .select("timestamp", F.col("value").alias("oil_price"), F.col("source").alias("price_source")))
    y = (stored.filter(F.col("metric") == y_metric)
         .select("country_code", "timestamp", F.col("value").alias("production"),
                 F.col("source").alias("production_source")))
    return (y.join(x, "timestamp", "inner")
            .select("country_code", "timestamp", "oil_price", "production", "price_source", "production_source"))


def series_correlation(aligned: DataFrame, min_points: int = 5) -> DataFrame:
    """Per country, Pearson r between price and production over aligned rows
    with both values, with a reading of its strength; at least
    ``min_points`` rows."""
    pairs = aligned.filter(F.col("oil_price").isNotNull() & F.col("production").isNotNull())
    x, y = F.col("oil_price"), F.col("production")
    r = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
    out = pairs.groupBy("country_code").agg(
        r.alias("_r"), F.count(F.lit(1)).alias("n_points"), F.avg(x).alias("_mx"), F.avg(y).alias("_my"))
    return out.filter(F.col("n_points") >= min_points).select(
        "country_code",
        round_half_even("_r", 3).alias("correlation"),
        correlation_reading("_r").alias("interpretation"),
        "n_points",
        round_half_even("_mx", 2).alias("mean_oil_price"),
        round_half_even("_my", 1).alias("mean_production"),
    )


# ---------------------------------------------------------------- generation

def generation_series(stored: DataFrame, country_code: str = "NGA", metric: str = "generation_mw",
                      installed_mw: float = NIGERIA_INSTALLED_MW,
                      available_mw: float = NIGERIA_AVAILABLE_MW) -> DataFrame:
    """One country's generation readings in time order, with the installed
    and available capacity as constant columns."""
    rows = stored.filter((F.col("country_code") == country_code) & (F.col("metric") == metric))
    return (rows.select("timestamp", "value", "source", "quality_flag",
                        F.lit(float(installed_mw)).alias("installed_mw"),
                        F.lit(float(available_mw)).alias("available_mw"))
            .orderBy("timestamp", "source"))


def wet_season_bands(series: DataFrame, country_code: str = "NGA") -> DataFrame:
    """1 June to 30 November of every calendar year present in a series."""
    years = series.select(F.year("timestamp").alias("year")).distinct()
    return years.select(
        F.lit(country_code).alias("country_code"), "year",
        F.make_date("year", F.lit(6), F.lit(1)).alias("band_start"),
        F.make_date("year", F.lit(11), F.lit(30)).alias("band_end"))


def generation_chart_data(series: DataFrame, installed_mw: float = NIGERIA_INSTALLED_MW,
                          available_mw: float = NIGERIA_AVAILABLE_MW) -> DataFrame:
    """Monthly mean generation with the wet-season flag and capacity lines.

    A month lies inside its year's 1 June - 30 November band exactly when it
    is June to November, so the flag needs no join with the bands.
    """
    rows = series.filter(F.col("value").isNotNull())
    month_start = utc_month_start(F.year("timestamp"), F.month("timestamp"))
    monthly = rows.groupBy(month_start.alias("month_start")).agg(
        round_half_even(F.avg("value"), 1).alias("mean_mw"),
        F.count(F.lit(1)).alias("n_readings"),
        F.max((F.col("quality_flag") == "estimated").cast("int")).alias("_est"))
    return monthly.select(
        "month_start", "mean_mw", "n_readings",
        (F.col("_est") == 1).alias("has_estimate"),
        F.month("month_start").between(6, 11).alias("in_wet_season"),
        F.lit(float(installed_mw)).alias("installed_mw"),
        F.lit(float(available_mw)).alias("available_mw"),
    ).orderBy("month_start")


def estimate_missing_months(stored: DataFrame, country_code: str = "NGA", country_name: str = "Nigeria",
                            first_year: int = 2018, last_year: int = 2023, metric: str = "generation_mw",
                            floor_mw: float = 1500.0, wet_base_mw: float = 4200.0,
                            dry_base_mw: float = 3600.0, yearly_growth_mw: float = 80.0) -> DataFrame:
    """Baseline estimates for the months of a period with no measured value.

    A month is measured when a stored row of the country and metric with a
    non-null value, not flagged ``estimated``, falls in it. Each other month
    gets ``max(floor, base + growth * (year - first_year))`` where the base
    is the wet-season (June-November) or dry-season figure.
    """
    measured = (stored.filter((F.col("country_code") == country_code) & (F.col("metric") == metric)
                              & F.col("value").isNotNull()
                              & (F.coalesce(F.col("quality_flag"), F.lit("ok")) != "estimated")
                              & (F.year("timestamp").between(first_year, last_year)))
                .select(utc_month_start(F.year("timestamp"), F.month("timestamp")).alias("timestamp"))
                .distinct())
    spark = stored.sparkSession
    months = spark.range(first_year * 12, (last_year + 1) * 12).select(
        (F.col("id") / 12).cast("int").alias("_y"), (F.col("id") % 12 + 1).cast("int").alias("_m"))
    months = months.select("_y", "_m", utc_month_start("_y", "_m").alias("timestamp"))
    # Both sides hold at most 12 rows per year of the period.
    missing = months.join(F.broadcast(measured), "timestamp", "left_anti")
    base = F.when(F.col("_m").between(6, 11), F.lit(wet_base_mw)).otherwise(F.lit(dry_base_mw))
    value = F.greatest(F.lit(floor_mw), base + F.lit(yearly_growth_mw) * (F.col("_y") - first_year))
    return missing.select(
        "timestamp",
        F.lit(country_code).alias("country_code"),
        F.lit(country_name).alias("country_name"),
        F.lit("africa").alias("region"),
        F.lit(metric).alias("metric"),
        value.cast("double").alias("value"),
        F.lit("MW").alias("unit"),
        F.lit("nerc_estimated").alias("source"),
        F.lit("estimated").alias("quality_flag"),
    ).orderBy("timestamp")


def price_regime_shifts(stored: DataFrame, share: float = 0.05) -> DataFrame:
    """Months in which the 12-month rolling mean of a world price moved by more
    than ``share``: (metric, month, rolling_mean, previous_mean, change).

    A rolling mean needs a price in each of its 12 months. The windows run over
    monthly means, a few hundred rows per price series.
    """
    world = stored.filter((F.col("country_code") == "GLOBAL") & F.col("metric").rlike("^(oil|gas)_price_") & F.col("value").isNotNull())
    monthly = world.groupBy("metric", F.trunc("timestamp", "month").alias("month")).agg(F.avg("value").alias("price"))
    number = F.year("month") * 12 + F.month("month")
    year = Window.partitionBy("metric").orderBy(number).rangeBetween(-11, 0)
    before = Window.partitionBy("metric").orderBy(number).rangeBetween(-1, -1)
    rolling = monthly.withColumn("rolling_mean", F.when(F.count("price").over(year) == 12, F.avg("price").over(year)))
    moved = rolling.withColumn("previous_mean", F.max("rolling_mean").over(before)).filter("previous_mean > 0 and rolling_mean is not null")
    change = F.col("rolling_mean") / F.col("previous_mean") - 1
    return moved.select("metric", "month", "rolling_mean", "previous_mean", change.alias("change")).filter(
        (F.col("change") > share) | (F.col("change") < -share))


def population_without_access(country_years: DataFrame) -> DataFrame:
    """People without electricity per country and year, and each country's share of all.

    A missing figure is that of the latest earlier year. Aggregates of several countries
    have no code and are left out; repeated rows count once, with their largest values.
    """
    highest = lambda c: F.max(nan_to_null(c)).alias(c)
    years = country_years.where(F.col("iso_code").isNotNull()).groupBy("iso_code", "year").agg(highest("access_to_electricity"), highest("population"))
    upto = Window.partitionBy("iso_code").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    latest = lambda c: F.last(c, ignorenulls=True).over(upto)
    known = years.select("iso_code", "year", latest("access_to_electricity").alias("access_pct"), latest("population").alias("population"))
    people = known.where("access_pct is not null and population is not null").withColumn("access_pct", F.least("access_pct", F.lit(100.0)))
    people = people.withColumn("people_without_access", F.col("population") * (100 - F.col("access_pct")) / 100)
    total = F.sum("people_without_access").over(Window.partitionBy("year"))
    return people.withColumn("share_pct", safe_ratio(100 * F.col("people_without_access"), total))
