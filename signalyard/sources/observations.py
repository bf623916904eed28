"""Observation-API payloads into keyed macro rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from signalyard.functions.columns import latest_per_key, parsed_once, plain_decimal, strict_date

OBSERVATION_BODY = StructType([StructField("observations", ArrayType(StructType([
    StructField("date", StringType()), StructField("value", StringType())])))])

# Vendor series id -> our variable name; other ids keep their own name.
SERIES_VARIABLES = {
    "GDPC1": "GDP_REAL",
    "HOUST": "HOUSING_STARTS",
    "UMCSENT": "CONSUMER_SENTIMENT",
    "T10YIE": "INFLATION_EXPECTATIONS_10Y",
    "DGS10": "TREASURY_10Y",
}


def with_parsed_body(payloads: DataFrame) -> DataFrame:
    """Adds ``__obs`` (the observations array, NULL when the body is not a
    JSON object with one) and ``usable`` (status 200 and an array)."""
    parsed = F.from_json(F.col("body"), OBSERVATION_BODY, {"mode": "PERMISSIVE"})
    return (parsed_once(payloads, parsed["observations"], "__obs", *payloads.columns)
            .withColumn("usable", (F.col("http_status") == 200) & F.col("__obs").isNotNull()))


def observations_parse(payloads: DataFrame,
                       variables: Mapping[str, str] = SERIES_VARIABLES,
                       start=None) -> DataFrame:
    """One row per valid observation of every usable payload, before keying.

    A valid element has a real ``yyyy-MM-dd`` date and a plain decimal value
    ('.', 'n/a', text and NaN are dropped). Rows carry the fetch time,
    payload id and position so later fetches and later elements can win.
    """
    mapping = F.create_map(*[x for k, v in variables.items() for x in (F.lit(k), F.lit(v))])
    rows = (with_parsed_body(payloads).where("usable")
            .select("series_id", "requested_at", "payload_id",
                    F.posexplode("__obs").alias("pos", "o")))
    date = strict_date(F.col("o.date"))
    value = F.col("o.value")
    out = rows.where(date.isNotNull() & value.isNotNull() & plain_decimal(value)).select(
        F.coalesce(mapping[F.col("series_id")], F.col("series_id")).alias("variable"),
        "series_id", F.lit("country/USA").alias("geo_id"), date.alias("date"),
        value.cast("double").alias("value"), F.lit("fred").alias("source"),
        "requested_at", "payload_id", "pos")
    if start is not None:
        out = out.where(F.col("date") >= F.lit(start))
    return out


def unusable_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads that cannot be parsed: a non-200 status or no observations."""
    return with_parsed_body(payloads).where(~F.col("usable")).drop("__obs", "usable")
