"""Declared schemas of the landed tables and a reader that applies them.

Every job reads its inputs with these schemas instead of trusting whatever a
file carries, so a column that drifts in type fails loudly at the scan and
column pruning works from the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OBSERVATION_COLUMNS = [
    "timestamp", "country_code", "country_name", "region", "metric",
    "value", "unit", "source", "quality_flag",
]

ENERGY_OBSERVATIONS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("quality_flag", T.StringType()),
])

# Metric columns of the wide annual statistics, in file order.
ANNUAL_METRIC_COLUMNS = [
    "electricity_demand", "electricity_generation", "access_to_electricity",
    "per_capita_electricity", "fossil_electricity", "solar_electricity",
    "wind_electricity", "hydro_electricity", "electricity_share_renewables",
]

COUNTRY_YEARS = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("iso_code", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in ANNUAL_METRIC_COLUMNS]
    + [T.StructField("population", T.DoubleType()), T.StructField("gdp", T.DoubleType())]
)

LOAD_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("body", T.StringType()),
])

INDICATOR_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("indicator", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

COMMODITY_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("route", T.StringType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

GRID_READINGS = T.StructType([
    T.StructField("grid_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("generation_mw", T.DoubleType()),
    T.StructField("load_mw", T.DoubleType()),
    T.StructField("voltage_variance", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("oil_price", T.DoubleType()),
    T.StructField("maintenance", T.BooleanType()),
    T.StructField("outage", T.IntegerType()),
])

SCENARIOS = T.StructType([
    T.StructField("scenario_name", T.StringType()),
    T.StructField("generation_mw", T.DoubleType()),
    T.StructField("load_mw", T.DoubleType()),
    T.StructField("generation_gap", T.DoubleType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("is_wet_season", T.IntegerType()),
    T.StructField("days_since_maintenance", T.IntegerType()),
    T.StructField("voltage_variance", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("oil_price", T.DoubleType()),
    T.StructField("consecutive_low_gen", T.IntegerType()),
])

SCHEMAS = {
    "energy_observations": ENERGY_OBSERVATIONS,
    "country_years": COUNTRY_YEARS,
    "load_payloads": LOAD_PAYLOADS,
    "indicator_payloads": INDICATOR_PAYLOADS,
    "commodity_payloads": COMMODITY_PAYLOADS,
    "grid_readings": GRID_READINGS,
    "grids": "grid_id bigint, grid_name string, country_code string, region string",
    "scenarios": SCENARIOS,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a landed table: one Parquet dataset per table name."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
