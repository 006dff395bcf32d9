"""Jobs over the landed observation batches: each takes a session and the
folder holding the landed tables and returns the report as a DataFrame.

The stored observations are derived from the landed batches by conforming
them and keeping the first arrival per key; Catalyst pushes each report's
metric and country filters below that de-duplication and into the Parquet
scan, because they touch key columns only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import indicators as ind
from gridlens.operators import observations as obs
from gridlens.session import use_utc
from gridlens.sources.tables import OBSERVATION_COLUMNS, read_table


def landed(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "energy_observations")


def conformed(spark: SparkSession, base_dir: str) -> DataFrame:
    return obs.conform_observations(landed(spark, base_dir))


def stored(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored observations, with the arrival columns kept for ordering."""
    return obs.stored_observations(conformed(spark, base_dir))


def conform_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return conformed(spark, base_dir)


def store_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return obs.store_stats(stored(spark, base_dir))


def rows_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return obs.rows_by_country(stored(spark, base_dir))


def metric_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return obs.metric_counts(stored(spark, base_dir))


def load_counts_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    c = conformed(spark, base_dir)
    return obs.load_counts_by_source(c, obs.stored_observations(c))


def revised_value_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return obs.revised_value_conflicts(conformed(spark, base_dir))


def approx_store_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return obs.approx_store_stats(conformed(spark, base_dir))


def query_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nigerian and Gabonese generation and demand in the first quarter of 2024."""
    sel = obs.query_observations(stored(spark, base_dir), ["NGA", "GAB"], ["generation_mw", "demand_mw"],
                                 "2024-01-01T00:00:00Z", "2024-03-31T00:00:00Z")
    return sel.select(*OBSERVATION_COLUMNS)


def recent_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 newest Nigerian observations."""
    since = obs.nth_newest_instant(conformed(spark, base_dir), 20, ["NGA"])
    sel = obs.recent_observations(stored(spark, base_dir), 20, ["NGA"], start=since)
    return sel.select(*OBSERVATION_COLUMNS, "batch_id", "line_no")


def latest_per_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return ind.latest_per_country(stored(spark, base_dir), "access_pct")


def latest_all_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return ind.latest_all_metrics(stored(spark, base_dir))


def access_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return ind.access_gap(stored(spark, base_dir))


def lowest_access(spark: SparkSession, base_dir: str) -> DataFrame:
    return ind.lowest_access(stored(spark, base_dir), 3)


def transition_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return ind.transition_score(stored(spark, base_dir))


def per_capita_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return ind.per_capita_ranking(stored(spark, base_dir))


def energy_mix_top(spark: SparkSession, base_dir: str) -> DataFrame:
    return ind.energy_mix_top(stored(spark, base_dir), 15)


def access_vs_consumption(spark: SparkSession, base_dir: str) -> DataFrame:
    return ind.access_vs_consumption(stored(spark, base_dir))


def demand_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    return ind.demand_volatility(stored(spark, base_dir))


def country_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    return ind.country_scorecard(stored(spark, base_dir))


def align_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return ind.align_series(stored(spark, base_dir))


def series_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return ind.series_correlation(ind.align_series(stored(spark, base_dir)))


def generation_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return ind.generation_series(stored(spark, base_dir), "NGA")


def wet_season_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return ind.wet_season_bands(ind.generation_series(stored(spark, base_dir), "NGA"), "NGA")


def generation_chart_data(spark: SparkSession, base_dir: str) -> DataFrame:
    return ind.generation_chart_data(ind.generation_series(stored(spark, base_dir), "NGA"))


def estimate_missing_months(spark: SparkSession, base_dir: str) -> DataFrame:
    return ind.estimate_missing_months(stored(spark, base_dir))


def price_regime_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """When did the level of a commodity price change?"""
    return ind.price_regime_shifts(stored(spark, base_dir))
