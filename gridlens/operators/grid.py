"""Daily grid readings: calendar and gap features, the three temporal
features computed with windows, the additive outage scorecard and outage
rates.

All per-grid temporal features share one window specification
(partition by grid, order by day), so they cost a single shuffle and a
single sort. A grid holds at most one row per calendar day, so the largest
window partition is bounded by the number of days covered, whatever the
total data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.bands import recommended_action, risk_level, scorecard_points
from gridlens.functions.scalar import round_half_even

LOW_GENERATION_MW = 2000.0
#: Readings that one task sorts at a time, about.
READINGS_PER_TASK = 500_000

FEATURE_COLUMNS = [
    "generation_mw", "load_mw", "generation_gap", "month", "day_of_week", "is_wet_season",
    "days_since_maintenance", "voltage_variance", "temperature", "oil_price", "consecutive_low_gen",
]

TRAINING_SET_COLUMNS = [
    "grid_id", "date", "generation_mw", "load_mw", "generation_gap", "hour", "month", "day_of_week",
    "is_wet_season", "days_since_maintenance", "voltage_variance", "temperature", "oil_price",
    "consecutive_low_gen", "outage_24h",
]


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per (grid_id, date). Repeated rows are identical copies, so
    keeping any one is exact.

    The rows are hash-partitioned by grid first: that one shuffle serves
    both the de-duplication (grouping by grid and date is satisfied by a
    partitioning on grid alone) and every per-grid window after it, which
    would otherwise shuffle a second time. The number of partitions follows the
    number of rows, so a task needs the same memory however long the table is.
    """
    parts = max(readings.sparkSession.sparkContext.defaultParallelism, readings.count() // READINGS_PER_TASK + 1)
    return readings.repartition(parts, "grid_id").dropDuplicates(["grid_id", "date"])


def _by_grid() -> Window:
    return Window.partitionBy("grid_id").orderBy("date")


def grid_features(readings: DataFrame) -> DataFrame:
    """Gap between load and generation and calendar fields (row-local)."""
    month = F.month("date")
    return readings.select(
        "grid_id", "date", "generation_mw", "load_mw",
        (F.col("load_mw") - F.col("generation_mw")).alias("generation_gap"),
        F.lit(0).alias("hour"),
        month.alias("month"),
        F.weekday("date").alias("day_of_week"),
        month.between(6, 11).cast("int").alias("is_wet_season"),
    )


def with_temporal_features(readings: DataFrame, low_mw: float = LOW_GENERATION_MW) -> DataFrame:
    """Add days_since_maintenance, consecutive_low_gen and outage_24h.

    * days since the latest maintenance on or before the day (null before
      the first; a null flag counts as no maintenance);
    * length of the current run of consecutive calendar days below
      ``low_mw``, every day present and low (0 when the day is not low; a
      missing day ends a run);
    * the outage of the next calendar day, null when that day is absent.
    """
    w = _by_grid()
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    low = F.coalesce(F.col("generation_mw") < F.lit(low_mw), F.lit(False))
    prev_date = F.lag("date").over(w)
    prev_low = F.lag(low).over(w)
    starts_run = low & (prev_date.isNull() | (F.datediff("date", prev_date) != 1) | ~F.coalesce(prev_low, F.lit(False)))
    next_date = F.lead("date").over(w)
    staged = readings.withColumns({
        "_low": low,
        "_run_start": F.when(starts_run, F.col("date")),
        "_last_maint": F.max(F.when(F.coalesce(F.col("maintenance"), F.lit(False)), F.col("date"))).over(upto),
        "outage_24h": F.when(F.datediff(next_date, F.col("date")) == 1, F.lead("outage").over(w)).cast("int"),
    })
    staged = staged.withColumn("_cur_start", F.max("_run_start").over(upto))
    return staged.withColumns({
        "days_since_maintenance": F.datediff("date", "_last_maint").cast("int"),
        "consecutive_low_gen": F.when(F.col("_low"), F.datediff("date", "_cur_start") + 1).otherwise(0).cast("int"),
    }).drop("_low", "_run_start", "_last_maint", "_cur_start")


def build_grid_training_set(readings: DataFrame, low_mw: float = LOW_GENERATION_MW) -> DataFrame:
    """The daily per-grid feature table with the next-day outage label.

    Nulls stay null and unlabelled rows are kept.
    """
    base = distinct_readings(readings)
    month = F.month("date")
    feats = with_temporal_features(base, low_mw).select(
        "grid_id", "date", "generation_mw", "load_mw",
        (F.col("load_mw") - F.col("generation_mw")).alias("generation_gap"),
        F.lit(0).alias("hour"),
        month.alias("month"),
        F.weekday("date").alias("day_of_week"),
        month.between(6, 11).cast("int").alias("is_wet_season"),
        "days_since_maintenance", "voltage_variance", "temperature", "oil_price",
        "consecutive_low_gen", "outage_24h")
    return feats.select(*TRAINING_SET_COLUMNS)


def rule_risk(features: DataFrame) -> DataFrame:
    """Scorecard points and the probability they stand for (points / 100)."""
    points = scorecard_points("generation_gap", "days_since_maintenance", "voltage_variance",
                              "generation_mw", "is_wet_season", "temperature")
    return features.withColumn("rule_points", points).withColumn(
        "rule_probability", F.col("rule_points") / F.lit(100.0))


def risk_bands(scored: DataFrame, score_col: str = "risk_score") -> DataFrame:
    """Add the risk level and recommended action of a 0-100 score column."""
    return scored.withColumns({"risk_level": risk_level(score_col),
                               "recommended_action": recommended_action(score_col)})


def outage_rate(training_set: DataFrame) -> DataFrame:
    """Per grid: rows, labelled rows and mean next-day outage label."""
    label = F.col("outage_24h")
    return training_set.groupBy("grid_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(label).alias("n_labelled"),
        round_half_even(F.avg(label), 3).alias("outage_rate"))


def outage_rate_by_band(training_set: DataFrame) -> DataFrame:
    """Observed next-day outage rate per scorecard risk level."""
    labelled = training_set.filter(F.col("outage_24h").isNotNull())
    scored = risk_bands(rule_risk(labelled).withColumn("risk_score", F.col("rule_points").cast("double")))
    return scored.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("n_rows"),
        round_half_even(F.avg("outage_24h"), 3).alias("outage_rate"))


def scenario_scores(scenarios: DataFrame) -> DataFrame:
    """Scorecard points and risk level of each named what-if scenario, on
    its own columns (the gap as given, not recomputed)."""
    pts = rule_risk(scenarios)
    return pts.select("scenario_name", "rule_points", risk_level(F.col("rule_points").cast("double")).alias("risk_level"))


def outage_streaks(readings: DataFrame) -> DataFrame:
    """Runs of consecutive outage days per grid: (grid_id, start_date,
    end_date, n_days). A missing day or any other reading ends a run."""
    day = Window.partitionBy("grid_id").orderBy("date")
    # Within a run, the date moves in step with the row number.
    run = F.date_sub("date", F.row_number().over(day)).alias("run")
    days = readings.filter(F.col("outage") == 1).select("grid_id", "date", run)
    return days.groupBy("grid_id", "run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).cast("int").alias("n_days")).drop("run")
