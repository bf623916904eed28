"""Vendor quote frames: wide-to-long normalisation, date matching and
source fallback."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.columns import latest_per_key

# Vendor field name -> quote column.
WIDE_FIELDS = {"Open": "open_price", "High": "high_price", "Low": "low_price",
               "Close": "close_price", "Volume": "volume"}


def quotes_normalize(wide: DataFrame, query_id: str,
                     tickers: Sequence[str] | None = None) -> DataFrame:
    """One OHLCV row per source, ticker and date from wide vendor rows:
    ``source``, ``date`` and ``values``, a map from (field, ticker) to value.

    NaN or a missing field gives NULL, volume is truncated to an integer and
    the lineage id is stamped. ``tickers`` limits the result to these; one that
    a row has no values for is skipped.
    """
    cells = wide.select("source", F.col("date").cast("date").alias("date"),
                        F.explode("values").alias("name", "value")).select(
        "source", "date", "name.field", "name.ticker", "value")
    if tickers is not None:
        cells = cells.where(F.col("ticker").isin(list(tickers)))
    columns = []
    for field, name in WIDE_FIELDS.items():
        v = F.max(F.when((F.col("field") == field) & ~F.isnan("value"), F.col("value")))
        columns.append((v.cast("long") if name == "volume" else v).alias(name))
    return (cells.groupBy("date", "ticker", "source").agg(*columns)
                 .select("date", "ticker", *WIDE_FIELDS.values(), "source",
                         F.lit(query_id).alias("query_id")))


def dedupe_quotes(quotes: DataFrame) -> DataFrame:
    """Landed quotes reduced to the last write per (ticker, date, source):
    latest ingested_at, then greatest query_id, then greatest close."""
    clean = quotes.where(F.col("ticker").isNotNull() & F.col("date").isNotNull()
                         & F.col("source").isNotNull())
    return latest_per_key(clean, ["ticker", "date", "source"],
                          ["ingested_at", "query_id", "close_price"])


def quotes_for_date(quotes: DataFrame, targets: DataFrame, look_back: int = 1,
                    look_ahead: int = 3) -> DataFrame:
    """For each (ticker, date) target: the quote dated on it, else the
    latest quote dated in [date - look_back, date + look_ahead).

    An as-of match written as a bounded equi-join: each target expands to
    its few candidate dates, joins quotes on (ticker, date), and keeps the
    best candidate with a partial aggregate. ``look_ahead=0`` never takes a
    later day's quote (safe for backtests).
    """
    cands = targets.select(
        "ticker", F.col("date").alias("target"),
        F.explode(F.sequence(F.date_sub("date", look_back),
                             F.date_add("date", max(look_ahead - 1, 0)))).alias("date"))
    if look_ahead <= 0:
        cands = cands.where(F.col("date") <= F.col("target"))
    j = cands.join(quotes, ["ticker", "date"], "inner")
    rank = F.struct((F.col("date") == F.col("target")).alias("exact"), F.col("date"))
    best = j.groupBy("ticker", "target").agg(
        F.max_by(F.struct(F.col("date").alias("quote_date"), "close_price", "volume"), rank)
         .alias("__q"))
    return best.select("ticker", F.col("target").alias("date"), "__q.quote_date",
                       "__q.close_price", "__q.volume")


def weekday_targets(tickers: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every weekday in [start, end] for every ticker of ``tickers``, made by
    expanding each ticker's own date sequence (no join)."""
    days = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date")
    return (tickers.select("ticker").distinct().select("ticker", days)
                   .where(F.dayofweek("date").between(2, 6)))


# Default source priorities: lower is preferred.
SOURCE_PRIORITIES = {"yfinance": 1, "alpha_vantage": 2}


def source_fallback(quotes: DataFrame,
                    priorities: Mapping[str, int] = SOURCE_PRIORITIES) -> DataFrame:
    """Per date, only the rows of the best-priority source that delivered a
    close that day, with its priority; unknown sources are ignored.

    The per-date choice is a partial aggregate; the date table it yields is
    bounded by the calendar, so it is broadcast back to the rows.
    """
    prio_map = F.create_map(*[x for k, v in priorities.items() for x in (F.lit(k), F.lit(v))])
    rows = dedupe_quotes(quotes).withColumn("priority", prio_map[F.col("source")]).where(
        F.col("priority").isNotNull())
    chosen = (rows.where(F.col("close_price").isNotNull())
                  .groupBy("date").agg(F.min("priority").alias("__best")))
    return (rows.join(F.broadcast(chosen), "date", "inner")
                .where(F.col("priority") == F.col("__best"))
                .select("ticker", "date", "source", F.col("priority").cast("int").alias("priority"),
                        "close_price", "volume"))
