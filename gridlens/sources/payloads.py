"""Flatten landed API responses (one JSON document per row) into rows.

Bodies are parsed once into Spark's VARIANT type with ``try_parse_json``: a
null, truncated or otherwise invalid body becomes null and yields no rows.
Record fields are then read one by one with ``try_variant_get``, so a field of
the wrong type nulls only that field and a malformed record is dropped alone,
never its whole response. Everything stays JVM-side and row-local: no
shuffle, no Python worker.

Every flattener keeps the payload's request time, id and the record's
position in the body, the order in which records arrived.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Producer codes of the commodity service mapped to (ISO-3 code, country name).
PRODUCER_CODES = [
    ("NG", "NGA", "Nigeria"),
    ("GA", "GAB", "Gabon"),
    ("AO", "AGO", "Angola"),
    ("LY", "LBY", "Libya"),
    ("DZ", "DZA", "Algeria"),
    ("GQ", "GNQ", "Equatorial Guinea"),
    ("CG", "COG", "Congo"),
]
UNKNOWN_PRODUCER = ("UNK", "Unknown")

# Development-indicator codes mapped to (metric, unit).
INDICATOR_CODES = [
    ("EG.USE.ELEC.KH.PC", "per_capita_kwh", "kWh"),
    ("EG.ELC.ACCS.ZS", "access_pct", "pct"),
    ("EG.ELC.RNEW.ZS", "renewables_pct", "pct"),
]

OIL_PRICE_ROUTE = "petroleum/pri/spt/data"
GAS_PRICE_ROUTE = "natural-gas/pri/fut/data"
PRODUCTION_ROUTE = "international/data"

OBSERVATION_OUT = ["payload_id", "timestamp", "country_code", "country_name", "region", "metric",
                   "value", "unit", "source", "quality_flag"]


def _get(v: Column | str, path: str, dtype: str) -> Column:
    v = F.col(v) if isinstance(v, str) else v
    return F.try_variant_get(v, path, dtype)


def _number(v: str, path: str) -> Column:
    """A JSON number or numeric text as double; true, "NaN" or "1d" are none."""
    text = _get(v, path, "string")
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast("double"))


def parsed_body(body: str = "body") -> Column:
    """The body as VARIANT, null when it is not valid JSON."""
    return F.try_parse_json(F.col(body))


def _utc_instant(text: Column) -> Column:
    """ISO-8601 text with an offset as an instant; null when unparseable."""
    return F.try_to_timestamp(text)


def _period_instant(period: Column) -> Column:
    """'YYYY-MM' as the first of that month, 'YYYY-MM-DD' as that day,
    00:00 UTC; any other text null."""
    month = period.rlike(r"^\d{4}-\d{2}$")
    day = period.rlike(r"^\d{4}-\d{2}-\d{2}$")
    return (F.when(month, F.try_to_timestamp(F.concat(period, F.lit("-01T00:00:00Z"))))
            .when(day, F.try_to_timestamp(F.concat(period, F.lit("T00:00:00Z")))))


# ---------------------------------------------------------------- load curves

def flatten_load_curve(payloads: DataFrame, keep_order: bool = False) -> DataFrame:
    """One row per half-hour reading of every consumption entry.

    ``timestamp`` is the reading's start as a UTC instant (records whose start
    is missing or unparseable are dropped alone); ``value`` is a JSON number
    or numeric string, else null with the row kept; ``type`` defaults to
    ``D``. With ``keep_order`` the request time and body positions are kept.
    """
    entries = payloads.select(
        "payload_id", "requested_at",
        F.posexplode(_get(parsed_body(), "$.consumption", "array<variant>")).alias("entry_pos", "entry"))
    readings = entries.select(
        "payload_id", "requested_at", "entry_pos",
        F.coalesce(_get("entry", "$.type", "string"), F.lit("D")).alias("type"),
        F.posexplode(_get("entry", "$.values", "array<variant>")).alias("value_pos", "rec"))
    out = readings.select(
        "payload_id", "requested_at", "entry_pos", "value_pos",
        _utc_instant(_get("rec", "$.start_date", "string")).alias("timestamp"),
        _number("rec", "$.value").alias("value"),
        "type",
    ).filter(F.col("timestamp").isNotNull())
    cols = ["payload_id", "timestamp", "value", "type"]
    if keep_order:
        cols += ["requested_at", "entry_pos", "value_pos"]
    return out.select(*cols)


def normalize_load_curve(flat: DataFrame, country_code: str = "FR", country_name: str = "France",
                         region: str = "europe") -> DataFrame:
    """Flattened load-curve rows as national demand observations; the series
    type is dropped. Any extra ordering columns are carried along."""
    extra = [c for c in flat.columns if c not in ("payload_id", "timestamp", "value", "type")]
    return flat.select(
        "payload_id", "timestamp",
        F.lit(country_code).alias("country_code"), F.lit(country_name).alias("country_name"),
        F.lit(region).alias("region"), F.lit("demand_mw").alias("metric"), "value",
        F.lit("MW").alias("unit"), F.lit("rte").alias("source"), F.lit("ok").alias("quality_flag"),
        *extra)


def load_payload_health(payloads: DataFrame) -> DataFrame:
    """Per payload: whether the body parsed, how many reading records it has
    and how many were dropped for an unusable start time."""
    v = parsed_body()
    entries = payloads.select("payload_id", v.isNotNull().alias("parsed"),
                              F.explode_outer(_get(v, "$.consumption", "array<variant>")).alias("entry"))
    recs = entries.select("payload_id", "parsed",
                          F.explode_outer(_get("entry", "$.values", "array<variant>")).alias("rec"))
    ts = _utc_instant(_get("rec", "$.start_date", "string"))
    return recs.groupBy("payload_id").agg(
        F.max(F.col("parsed").cast("int")).cast("boolean").alias("parsed"),
        F.count("rec").alias("records"),
        F.sum((F.col("rec").isNotNull() & ts.isNull()).cast("int")).alias("malformed_records"))


# ------------------------------------------------------ development indicators

def flatten_indicator(payloads: DataFrame, countries: Sequence[str] | None = None,
                      start_year: int = 2000, end_year: int = 2023, keep_order: bool = False) -> DataFrame:
    """Country-year values from ``[meta, records]`` responses.

    Records need a non-null numeric value and a four-digit year inside the
    inclusive range (and a listed country code, when ``countries`` is
    given); others are dropped alone. The indicator comes from the request
    row, not from the record.
    """
    recs = payloads.select(
        "payload_id", "requested_at", "indicator",
        F.posexplode(_get(parsed_body(), "$[1]", "array<variant>")).alias("rec_pos", "rec"))
    date = _get("rec", "$.date", "string")
    out = recs.select(
        "payload_id", "requested_at", "rec_pos",
        _get("rec", "$.countryiso3code", "string").alias("country_code"),
        _get("rec", "$.country.value", "string").alias("country_name"),
        F.when(date.rlike(r"^\d{4}$"), date.cast("int")).alias("year"),
        _number("rec", "$.value").alias("value"),
        "indicator")
    cond = F.col("value").isNotNull() & F.col("year").between(start_year, end_year)
    if countries:
        cond = cond & F.col("country_code").isin(list(countries))
    cols = ["payload_id", "country_code", "country_name", "year", "value", "indicator"]
    if keep_order:
        cols += ["requested_at", "rec_pos"]
    return out.filter(cond).select(*cols)


def indicator_codes(spark: SparkSession) -> DataFrame:
    schema = T.StructType([T.StructField("indicator", T.StringType()), T.StructField("metric", T.StringType()),
                           T.StructField("unit", T.StringType())])
    return spark.createDataFrame(INDICATOR_CODES, schema)


def indicator_bundle(flat: DataFrame, region: str = "africa") -> DataFrame:
    """Tag indicator rows with metric and unit and turn them into annual
    observations; unknown indicator codes are dropped. The code table is a
    fixed three-row lookup, broadcast to every task."""
    codes = F.broadcast(indicator_codes(flat.sparkSession))
    extra = [c for c in flat.columns if c in ("requested_at", "rec_pos")]
    tagged = flat.join(codes, "indicator", "inner")
    return tagged.select(
        "payload_id",
        F.make_timestamp(F.col("year"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")).alias("timestamp"),
        "country_code", "country_name", F.lit(region).alias("region"), "metric", "value", "unit",
        F.lit("worldbank").alias("source"), F.lit("ok").alias("quality_flag"), *extra)


# ---------------------------------------------------------------- commodities

def commodity_records(payloads: DataFrame, route: str) -> DataFrame:
    """Records of ``response.data`` for one route, with their body position,
    a usable value (a number or numeric string, zeros kept) and a usable
    period; records lacking either are dropped alone."""
    recs = payloads.filter(F.col("route") == route).select(
        "payload_id", "requested_at",
        F.posexplode(_get(parsed_body(), "$.response.data", "array<variant>")).alias("rec_pos", "rec"))
    return recs.select(
        "payload_id", "requested_at", "rec_pos",
        _period_instant(_get("rec", "$.period", "string")).alias("timestamp"),
        _number("rec", "$.value").alias("value"),
        _get("rec", "$.product", "string").alias("product"),
        _get("rec", "$.series", "string").alias("series"),
        _get("rec", "$.countryRegionId", "string").alias("producer_code"),
        _get("rec", "$.productId", "string").alias("product_id"),
    ).filter(F.col("timestamp").isNotNull() & F.col("value").isNotNull())


def _observations(df: DataFrame, keep_order: bool, **consts: Column) -> DataFrame:
    cols = [consts[c].alias(c) if c in consts else F.col(c) for c in OBSERVATION_OUT]
    if keep_order:
        cols += [F.col("requested_at"), F.col("rec_pos")]
    return df.select(*cols)


def ingest_oil_prices(payloads: DataFrame, keep_order: bool = False, frequency: str | None = None) -> DataFrame:
    """Crude-oil spot prices as global observations, metric
    ``oil_price_<product>`` (``crude`` when the product is missing).
    ``frequency`` (monthly, weekly, daily) keeps only those responses: a
    monthly mean and the price of the month's first day share a key."""
    if frequency is not None:
        payloads = payloads.filter(F.col("frequency") == frequency)
    recs = commodity_records(payloads, OIL_PRICE_ROUTE)
    return _observations(
        recs, keep_order,
        country_code=F.lit("GLOBAL"), country_name=F.lit("Global"), region=F.lit("global"),
        metric=F.concat(F.lit("oil_price_"), F.lower(F.coalesce(F.col("product"), F.lit("crude")))),
        unit=F.lit("USD_per_barrel"), source=F.lit("eia"), quality_flag=F.lit("ok"))


def ingest_gas_prices(payloads: DataFrame, series: str = "RNGC1", keep_order: bool = False) -> DataFrame:
    """Front-month Henry Hub futures as global observations; records of other
    series are dropped, records without a series kept."""
    recs = commodity_records(payloads, GAS_PRICE_ROUTE)
    recs = recs.filter(F.col("series").isNull() | (F.col("series") == series))
    return _observations(
        recs, keep_order,
        country_code=F.lit("GLOBAL"), country_name=F.lit("Global"), region=F.lit("global"),
        metric=F.lit("gas_price_henry_hub"), unit=F.lit("USD_per_mmbtu"),
        source=F.lit("eia"), quality_flag=F.lit("ok"))


def producer_codes(spark: SparkSession) -> DataFrame:
    schema = T.StructType([T.StructField("producer_code", T.StringType()), T.StructField("iso3", T.StringType()),
                           T.StructField("producer_name", T.StringType())])
    return spark.createDataFrame(PRODUCER_CODES, schema)


def enrich_codes(df: DataFrame, code_col: str = "producer_code") -> DataFrame:
    """Add ``iso3`` and ``country_name`` for a producer-code column; unmapped
    and missing codes become ('UNK', 'Unknown'). The code table is a fixed
    seven-row lookup, broadcast to every task."""
    codes = F.broadcast(producer_codes(df.sparkSession)).withColumnRenamed("producer_code", "_code")
    joined = df.join(codes, df[code_col] == codes["_code"], "left")
    return joined.drop("_code").withColumns({
        "iso3": F.coalesce(F.col("iso3"), F.lit(UNKNOWN_PRODUCER[0])),
        "country_name": F.coalesce(F.col("producer_name"), F.lit(UNKNOWN_PRODUCER[1])),
    }).drop("producer_name")


def producer_code_map(payloads: DataFrame) -> DataFrame:
    """Every distinct producer code of production records in parsable
    bodies (a missing code forms one row), with its ISO-3 code and name."""
    recs = payloads.filter(F.col("route") == PRODUCTION_ROUTE).select(
        F.explode(_get(parsed_body(), "$.response.data", "array<variant>")).alias("rec"))
    codes = recs.select(_get("rec", "$.countryRegionId", "string").alias("producer_code")).distinct()
    return enrich_codes(codes).select("producer_code", "iso3", "country_name")


def ingest_oil_production(payloads: DataFrame, product_id: str = "53", keep_order: bool = False) -> DataFrame:
    """Crude production per producer as monthly observations, named through
    the producer code table."""
    recs = commodity_records(payloads, PRODUCTION_ROUTE)
    recs = recs.filter(F.col("product_id").isNull() | (F.col("product_id") == product_id))
    named = enrich_codes(recs)
    return _observations(
        named, keep_order,
        country_code=F.col("iso3"), region=F.lit("africa"), metric=F.lit("oil_production_kbd"),
        unit=F.lit("thousand_barrels_per_day"), source=F.lit("eia"), quality_flag=F.lit("ok"))


def commodity_bundle(payloads: DataFrame, keep_order: bool = False) -> DataFrame:
    """Oil prices, gas prices and oil production together, duplicates kept."""
    return (ingest_oil_prices(payloads, keep_order)
            .unionByName(ingest_gas_prices(payloads, keep_order=keep_order))
            .unionByName(ingest_oil_production(payloads, keep_order=keep_order)))


def commodity_payload_health(payloads: DataFrame) -> DataFrame:
    """Per payload: parsed or not, an error object or not, and record counts."""
    v = parsed_body()
    data = _get(v, "$.response.data", "array<variant>")
    return payloads.select(
        "payload_id", "route",
        v.isNotNull().alias("parsed"),
        _get(v, "$.error", "string").isNotNull().alias("is_error"),
        F.coalesce(F.size(data), F.lit(0)).alias("records"))


def indicator_payload_health(payloads: DataFrame) -> DataFrame:
    v = parsed_body()
    recs = _get(v, "$[1]", "array<variant>")
    return payloads.select(
        "payload_id", "indicator",
        v.isNotNull().alias("parsed"),
        _get(v, "$[0].message", "variant").isNotNull().alias("is_error"),
        F.coalesce(F.size(recs), F.lit(0)).alias("records"))
