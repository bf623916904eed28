"""The nightly job: stage, derive, union, check, select alerts.

Each mart is written once under the run folder and read back, so the feed,
the quality checks and the alert selection reuse it instead of recomputing
the windows, and a lost executor only repeats the stage it was running.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators import alerts as K
from signalyard.operators import lookups as T
from signalyard.operators import prices as P
from signalyard.operators import upsert as W
from signalyard.plans import macro
from signalyard.plans.common import AS_OF, NOW
from signalyard.plans.feed import SignalBuild
from signalyard.plans.quality import gate
from signalyard.session import scratch_path


def daily_signal_build(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                       now: dt.datetime = NOW) -> DataFrame:
    """Run the nightly build and return the alert selection of the run date
    (rank, date, signal_type, entity, magnitude, salience_score, summary,
    gate_open). The digest and the outbox are written only when the quality
    gate is open."""
    run = scratch_path(spark, "daily")
    b = SignalBuild(spark, data_dir, as_of)
    # Marts written once; the builder's cached frames are replaced by them.
    b.write_prices(run)
    b.scores = W.write_table(b.scores, f"{run}/anomaly_scores", ("ticker", "date"))
    b.staged = W.write_table(b.staged, f"{run}/macro_series", ("series", "date"))
    b.feed = W.write_table(b.feed, f"{run}/signal_feed", ("date",))
    W.publish_views({"signal_feed": b.feed, "price_indicators": b.indicators,
                     "anomaly_scores": b.scores, "macro_series": b.staged})
    report = W.write_table(gate(b), f"{run}/quality_report")
    # One boolean reaches the driver: whether every check passed.
    gate_open = bool(report.agg(F.coalesce(F.min(F.col("gate_open").cast("int")),
                                           F.lit(1))).first()[0])
    recent = T.recent_signals(b.feed, as_of)
    if gate_open:
        runs = spark.createDataFrame([(as_of,)], "run_date date")
        digest = K.signal_digest(K.recent_signals_by_run(b.feed, runs))
        outbox = K.alert_outbox(digest.select("title", "body", "run_date"), created_at=now)
        outbox.write.mode("append").parquet(f"{run}/outbox")
    return recent.select("rank", "date", "signal_type", "entity", "magnitude",
                         "salience_score", "summary", F.lit(gate_open).alias("gate_open"))


def relations(b: SignalBuild) -> dict[str, DataFrame]:
    """The staged and derived relations that readers query by name."""
    returns = P.daily_returns(b.closes)
    staged = {name: b.series(name).drop("series") for name in (
        "fed_funds", "cpi", "treasury_10y", "gdp", "housing", "sentiment", "breakeven")}
    ind = b.indicators
    return {
        **staged,
        "vendor_ohlcv_pivot": b.panel,
        "daily_returns": returns,
        "rolling_volatility": P.rolling_volatility(returns),
        "anomaly_scores": b.scores,
        "rsi_14": ind.select("ticker", "date", "close_price", "rsi_14", "rsi_state"),
        "ma_crossover": ind.select("ticker", "date", "close_price", "sma_50", "sma_200",
                                   "crossover_event"),
        "drawdown": ind.select("ticker", "date", "close_price", "high_52w", "drawdown_pct",
                               "drawdown_state"),
        "sector_rotation": b.rotation,
        "fed_rate_changes": b.rate_changes.drop("series"),
        "cpi_changes": b.cpi_changes.drop("series"),
        "gdp_changes": b.gdp_changes.drop("series"),
        "sentiment_changes": b.sentiment_changes.drop("series"),
        "yield_curve": b.curve,
        "yield_curve_flips": b.flips,
        "current_version_series": macro.current_version_series(b.spark, b.data_dir),
        "unemployment_series": macro.unemployment_series(b.spark, b.data_dir),
        "latest_narratives": b.narratives,
        "signal_feed": b.feed,
    }


def publish_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make all relations readable by name in SQL and list them with their
    number of rows and newest date."""
    run = scratch_path(spark, "relations")
    b = SignalBuild(spark, data_dir)
    b.write_prices(run)
    b.staged = W.write_table(b.staged, f"{run}/macro_series", ("series", "date"))
    b.feed = W.write_table(b.feed, f"{run}/signal_feed", ("date",))
    published = relations(b)
    W.publish_views(published)
    return reduce(DataFrame.unionByName, [
        rows.agg(F.lit(name).alias("relation"), F.count(F.lit(1)).alias("row_count"),
                 F.max("date" if "date" in rows.columns else "filing_date").alias("latest_date"))
        for name, rows in published.items()])
