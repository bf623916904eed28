"""Sorted reads, top-k lists and latest-per-key lookups for all keys at once.

Every ordering carries a unique tie-break so results never depend on the
input order or the partition count. Per-key "latest n" lookups use a
row-number filter, which Spark turns into a group limit applied before the
shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.columns import latest_per_key, ranked_limit, top_n_per_key

FEED_OUT = ("rank", "date", "signal_type", "entity", "magnitude", "salience_score")


def top_signals(feed: DataFrame, n: int = 5) -> DataFrame:
    """Newest signals first, then the most salient."""
    order = [F.col("date").desc(), F.abs("salience_score").desc(), F.col("signal_type"),
             F.col("entity"), F.col("summary")]
    return ranked_limit(feed, order, n).select(*FEED_OUT)


def recent_signals(feed: DataFrame, as_of: dt.date, n: int = 20) -> DataFrame:
    """The most salient signals of the run date and the day before."""
    rows = feed.where((F.col("date") >= F.date_sub(F.lit(as_of), 1))
                      & (F.col("date") <= F.lit(as_of)))
    order = [F.abs("salience_score").desc(), F.col("date").desc(), F.col("signal_type"),
             F.col("entity"), F.col("summary")]
    return ranked_limit(rows, order, n)


def price_history(panel: DataFrame, n: int = 30) -> DataFrame:
    """The latest ``n`` non-NULL closes per ticker."""
    rows = panel.where(F.col("close_price").isNotNull()).select("ticker", "date", "close_price")
    return top_n_per_key(rows, ["ticker"], [F.col("date").desc()], n)


def anomaly_history(scores: DataFrame, n: int = 30, only_flagged: bool = False) -> DataFrame:
    """The latest ``n`` scored rows per ticker in percent units."""
    rows = top_n_per_key(scores, ["ticker"], [F.col("date").desc()], n)
    if only_flagged:
        rows = rows.where(F.col("is_anomaly"))
    return rows.select("ticker", "date",
                       (F.col("daily_return") * 100).alias("return_pct"),
                       (F.col("volatility_20d") * 100).alias("volatility_pct"),
                       "z_score", "is_anomaly")


# Rows of history shown per staged series.
HISTORY_LENGTHS = {
    "fed_funds": 365, "cpi": 24, "gdp": 40, "housing": 60, "sentiment": 60,
    "breakeven": 250, "treasury_10y": 250,
}


def macro_history(staged: DataFrame, lengths: Mapping[str, int] = HISTORY_LENGTHS) -> DataFrame:
    """The latest rows with a level of each series, per-series lengths."""
    limit = F.create_map(*[x for k, v in lengths.items() for x in (F.lit(k), F.lit(v))])
    w = Window.partitionBy("series").orderBy(F.col("date").desc())
    rows = staged.where(F.col("value").isNotNull() & F.col("series").isin(list(lengths)))
    return (rows.withColumn("__rn", F.row_number().over(w))
                .where(F.col("__rn") <= limit[F.col("series")])
                .select("series", "date", "value"))


def latest_price_change(panel: DataFrame) -> DataFrame:
    """Last close per ticker and its percent change from the one before;
    tickers with fewer than two closes are absent."""
    rows = panel.where(F.col("close_price").isNotNull()).select("ticker", "date", "close_price")
    w = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    last2 = rows.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= 2)
    prev = F.lead("close_price").over(w)
    out = (last2.withColumn("prev_close", prev)
                .where((F.col("__rn") == 1) & F.col("prev_close").isNotNull()))
    change = F.try_divide(F.col("close_price") - F.col("prev_close"),
                          F.nullif(F.col("prev_close"), F.lit(0.0))) * 100
    return out.select("ticker", "date", "close_price", "prev_close", change.alias("change_pct"))


def top_movers(changes: DataFrame, k: int = 3) -> DataFrame:
    """Best and worst ``k`` tickers by latest change; lists may overlap."""
    rows = changes.where(F.col("change_pct").isNotNull())
    best = ranked_limit(rows, [F.col("change_pct").desc(), F.col("ticker")], k)
    worst = ranked_limit(rows, [F.col("change_pct").asc(), F.col("ticker")], k)
    cols = ["list", "rank", "ticker", "change_pct"]
    return (best.withColumn("list", F.lit("best")).select(*cols)
                .unionByName(worst.withColumn("list", F.lit("worst")).select(*cols)))


def top_volatility(vol: DataFrame, n: int = 5) -> DataFrame:
    """Most recent, most volatile ticker-days."""
    rows = vol.where(F.col("volatility_20d").isNotNull())
    order = [F.col("date").desc(), F.col("volatility_20d").desc(), F.col("ticker")]
    return ranked_limit(rows, order, n).select("rank", "ticker", "date", "volatility_20d")


def latest_cross_section(scores: DataFrame) -> DataFrame:
    """All tickers on the global latest scored date, return and z in percent
    units rounded to 4. The latest date is a one-row aggregate, broadcast."""
    last = scores.agg(F.max("date").alias("date"))
    rows = scores.join(F.broadcast(last), "date", "inner")
    return rows.select("ticker", "date",
                       F.round(F.col("daily_return") * 100, 4).alias("return_pct"),
                       F.round("z_score", 4).alias("z_score"))


def latest_levels(points: DataFrame, geo: str = "country/USA") -> DataFrame:
    """Latest current national row per variable; absent when its value is NULL."""
    rows = points.where(F.col("effective_end").isNull() & (F.col("geo_id") == geo)).select(
        "variable", "date", "value", "ingested_at")
    best = latest_per_key(rows, ["variable"], ["date", "ingested_at", "value"])
    return best.where(F.col("value").isNotNull()).select("variable", "date", "value")


def ticker_snapshot(indicators: DataFrame) -> DataFrame:
    """Indicator values on each ticker's latest panel row."""
    last = F.max("date").over(Window.partitionBy("ticker"))
    return (indicators.withColumn("__last", last)
                      .where(F.col("date") == F.col("__last"))
                      .select("ticker", "date", "rsi_14", "rsi_state", "sma_50", "sma_200",
                              "crossover_event", "drawdown_pct", "drawdown_state"))


def recent_runs(run_log: DataFrame, n: int = 30) -> DataFrame:
    """Newest task runs with their duration in whole seconds."""
    start = F.date_trunc("second", F.col("started_at"))
    end = F.date_trunc("second", F.col("completed_at"))
    duration = F.when(F.col("completed_at").isNotNull(),
                      (F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp")))
                      / 1_000_000).cast("long")
    order = [F.col("started_at").desc(), F.col("run_id"), F.col("task_id")]
    return (ranked_limit(run_log, order, n)
            .select("rank", "run_id", "task_id", "status", "started_at",
                    duration.alias("duration_s")))


def latest_close(panel: DataFrame, tickers: DataFrame, default: float = 100.0) -> DataFrame:
    """Latest non-NULL close per ticker of ``tickers``, else ``default``."""
    closes = latest_per_key(
        panel.where(F.col("close_price").isNotNull()).select("ticker", "date", "close_price"),
        ["ticker"], ["date"])
    return (tickers.select("ticker").distinct()
                   .join(closes, "ticker", "left")
                   .select("ticker", F.col("date").alias("close_date"),
                           F.coalesce("close_price", F.lit(default)).alias("latest_close")))


def macro_events(rate_changes: DataFrame, sentiment: DataFrame,
                 rate_rows: int = 365, sentiment_rows: int = 60) -> DataFrame:
    """Within the recent history of each series: non-zero policy-rate moves
    in basis points and sharp sentiment moves."""
    recent_rates = top_n_per_key(rate_changes.withColumn("__k", F.lit(1)), ["__k"],
                                 [F.col("date").desc()], rate_rows)
    rates = (recent_rates.where(F.col("rate_change").isNotNull() & (F.col("rate_change") != 0))
                         .select(F.lit("rate").alias("kind"), "date",
                                 (F.col("rate_change") * 10000).alias("value")))
    recent_sent = top_n_per_key(sentiment.withColumn("__k", F.lit(1)), ["__k"],
                                [F.col("date").desc()], sentiment_rows)
    sent = (recent_sent.where(F.col("sentiment_event").isNotNull())
                       .select(F.col("sentiment_event").alias("kind"), "date",
                               F.col("mom_change").alias("value")))
    return rates.unionByName(sent)


def recent_rows(df: DataFrame, n: int, order_col: str = "date") -> DataFrame:
    """The latest ``n`` rows of a single series by ``order_col``."""
    return ranked_limit(df, [F.col(order_col).desc()], n, "__rn").drop("__rn")
