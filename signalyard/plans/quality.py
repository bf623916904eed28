"""Data-quality reports over a data folder and the alert gate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from signalyard.operators import feed as G
from signalyard.operators import quality as Q
from signalyard.operators import upsert as W
from signalyard.plans.common import NOW
from signalyard.plans.feed import SignalBuild
from signalyard.session import scratch_path


def not_null_report(b: SignalBuild) -> DataFrame:
    return Q.check_not_null({
        "daily_quotes": (b.table("daily_quotes"), ("ticker", "date", "source")),
        "signal_feed": (b.feed, ("date", "signal_type", "entity", "summary")),
    })


def unique_report(b: SignalBuild) -> DataFrame:
    return Q.check_unique({
        "daily_quotes": (b.table("daily_quotes"), ("ticker", "date", "source")),
        "vendor_ohlcv_pivot": (b.panel, ("ticker", "date")),
        "filings": (b.table("filings"), ("cik", "accession_number")),
        "filing_chunks": (b.table("filing_chunks"), ("accession_number", "section", "chunk_ix")),
    })


def accepted_report(b: SignalBuild) -> DataFrame:
    ind = b.indicators
    return Q.check_accepted_values([
        ("rsi_14.rsi_state", ind, "rsi_state", ("OVERBOUGHT", "OVERSOLD", "NEUTRAL"), False),
        ("ma_crossover.crossover_event", ind, "crossover_event",
         ("GOLDEN_CROSS", "DEATH_CROSS"), True),
        ("drawdown.drawdown_state", ind, "drawdown_state", ("BEAR", "CORRECTION"), True),
        ("signal_feed.signal_type", b.feed, "signal_type", G.SIGNAL_TYPES, False),
    ])


def range_report(b: SignalBuild) -> DataFrame:
    return Q.check_range([
        ("rsi_in_range", b.indicators, "rsi_14", 0.0, 100.0),
        ("salience_non_negative", b.feed, "salience_score", 0.0, None),
    ])


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of required quote and feed columns."""
    return not_null_report(SignalBuild(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated keys in raw and staged tables."""
    return unique_report(SignalBuild(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """States, events and signal types outside their lists."""
    return accepted_report(SignalBuild(spark, data_dir))


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSI outside [0, 100] and negative salience."""
    return range_report(SignalBuild(spark, data_dir))


def check_freshness(spark: SparkSession, data_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """Age of the newest ingested price and macro rows."""
    b = SignalBuild(spark, data_dir)
    return Q.check_freshness({
        "daily_quotes": (b.table("daily_quotes"), 48, 168),
        "macro_points": (b.table("macro_points"), 168, 720),
    }, now)


def gate(b: SignalBuild) -> DataFrame:
    return Q.quality_gate(not_null_report(b), unique_report(b), accepted_report(b),
                          range_report(b))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report across all checks; any failure closes the alert gate.

    The price panel, its indicators and the feed are written once and the
    checks read them back, instead of each check recomputing the windows."""
    b = SignalBuild(spark, data_dir)
    run = scratch_path(spark, "quality")
    b.write_prices(run)
    b.feed = W.write_table(b.feed, f"{run}/signal_feed", ("date",))
    return gate(b)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views) for the checks that
# read raw tables only.
# ---------------------------------------------------------------------------

CHECK_UNIQUE_SQL = """
SELECT 'daily_quotes' AS relation,
       concat_ws('|', coalesce(ticker, ''), coalesce(CAST(date AS VARCHAR), ''),
                 coalesce(source, '')) AS key_value,
       count(*) AS occurrences
FROM daily_quotes GROUP BY ticker, date, source HAVING count(*) > 1
UNION ALL
SELECT 'filings', concat_ws('|', coalesce(cik, ''), coalesce(accession_number, '')), count(*)
FROM filings GROUP BY cik, accession_number HAVING count(*) > 1
UNION ALL
SELECT 'filing_chunks', concat_ws('|', coalesce(accession_number, ''), coalesce(section, ''),
                                  coalesce(CAST(chunk_ix AS VARCHAR), '')), count(*)
FROM filing_chunks GROUP BY accession_number, section, chunk_ix HAVING count(*) > 1
"""

CHECK_FRESHNESS_SQL = """
WITH n AS (SELECT 'daily_quotes' AS relation, max(ingested_at) AS newest, 48 AS warn, 168 AS err
           FROM daily_quotes
           UNION ALL
           SELECT 'macro_points', max(ingested_at), 168, 720 FROM macro_points),
a AS (SELECT relation, newest, warn, err,
             CAST(floor((epoch_us(TIMESTAMP '2026-11-21 00:00:00') - epoch_us(newest))
                        / 3600000000) AS BIGINT) AS age_hours FROM n)
SELECT relation, newest, age_hours,
       CASE WHEN age_hours >= err THEN 'error' WHEN age_hours >= warn THEN 'warn'
            ELSE 'pass' END AS state
FROM a
"""
