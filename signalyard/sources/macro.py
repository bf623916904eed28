"""Conforming macro series from differently shaped sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.columns import latest_per_key

# The conformed national series; the last two may be absent from a source.
CONFORMED_VARIABLES = ("FED_FUNDS_RATE", "CPI_ALL_ITEMS", "10Y_TREASURY", "UNEMPLOYMENT_RATE")


def macro_conform(sources: Sequence[DataFrame],
                  variables: Sequence[str] = CONFORMED_VARIABLES,
                  geo: str = "country/USA") -> DataFrame:
    """Union the conformed series of every source (each with variable,
    geo_id, date, value, source, ingested_at and optionally effective_end)
    into one long table: current rows of ``geo``, full history, NULL values
    kept, one row per (variable, geo_id, date) with the latest ingest winning
    (ties by the greater value, NULL lowest). A missing variable is no error.
    """
    cols = ["variable", "geo_id", "date", "value", "source", "ingested_at"]
    parts = []
    for src in sources:
        rows = src
        if "effective_end" in src.columns:
            rows = rows.where(F.col("effective_end").isNull())
        parts.append(rows.where(F.col("variable").isin(list(variables))
                                & (F.col("geo_id") == geo)).select(*cols))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return latest_per_key(union, ["variable", "geo_id", "date"], ["ingested_at", "value"]).select(*cols)
