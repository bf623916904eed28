"""Sorted reads, latest-per-key lookups and report metrics of a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.columns import top_n_per_key
from signalyard.operators import feed as G
from signalyard.operators import lookups as T
from signalyard.operators import metrics as A
from signalyard.operators import prices as P
from signalyard.operators import upsert as W
from signalyard.operators.staging import ohlcv_pivot
from signalyard.plans.common import AS_OF
from signalyard.plans.feed import SignalBuild
from signalyard.plans.ingest import RUN_LOG_FOLD_SQL
from signalyard.plans.macro import (FED_RATE_CHANGES_SQL, GDP_CHANGES_SQL, LATEST_LEVELS_SQL,
                                    SENTIMENT_CHANGES_SQL, STAGE_MACRO_SERIES_SQL,
                                    YIELD_CURVE_SQL)
from signalyard.plans.prices import (ANOMALY_SCORES_SQL, DAILY_RETURNS_SQL, DRAWDOWN_SQL,
                                     MA_CROSSOVER_SQL, OHLCV_PANEL_SQL, ROLLING_VOLATILITY_SQL,
                                     RSI_14_SQL, VOLUME_BASELINE_SQL)
from signalyard.sources.tables import read_table


def top_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five newest, most salient signals."""
    return T.top_signals(SignalBuild(spark, data_dir).feed)


def recent_signals(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Up to twenty most salient signals of the run date and the day before."""
    return T.recent_signals(SignalBuild(spark, data_dir, as_of).feed, as_of).select(*T.FEED_OUT)


def price_history(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """Latest n closes per ticker."""
    return T.price_history(SignalBuild(spark, data_dir).closes, n)


def anomaly_history(spark: SparkSession, data_dir: str, n: int = 30,
                    only_flagged: bool = False) -> DataFrame:
    """Latest n scored rows per ticker in percent units."""
    return T.anomaly_history(SignalBuild(spark, data_dir).scores, n, only_flagged)


def macro_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest rows of each staged macro series."""
    return T.macro_history(SignalBuild(spark, data_dir).staged)


def latest_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last close per ticker and its change from the one before."""
    return T.latest_price_change(SignalBuild(spark, data_dir).closes)


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three best and three worst tickers by latest change."""
    return T.top_movers(T.latest_price_change(SignalBuild(spark, data_dir).closes))


def top_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most recent, most volatile ticker-days."""
    b = SignalBuild(spark, data_dir)
    return T.top_volatility(P.rolling_volatility(P.daily_returns(b.closes)))


def latest_cross_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ticker on the global latest scored date."""
    return T.latest_cross_section(SignalBuild(spark, data_dir).scores)


def latest_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest national observation per macro variable."""
    return T.latest_levels(read_table(spark, data_dir, "macro_points"))


def latest_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest filing summary per ticker and form."""
    return SignalBuild(spark, data_dir).narratives.select(
        "ticker", "form_type", "accession_number", "filing_date", "management_tone",
        "revenue_narrative", "guidance_narrative", "risk_narrative")


def ticker_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators on each ticker's latest panel row."""
    return T.ticker_snapshot(SignalBuild(spark, data_dir).indicators)


def recent_runs(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """Newest task runs with durations."""
    return T.recent_runs(W.run_log_fold(read_table(spark, data_dir, "run_events")), n)


def macro_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent policy-rate moves and sharp sentiment moves."""
    b = SignalBuild(spark, data_dir)
    return T.macro_events(b.rate_changes, b.sentiment_changes)


def latest_close(spark: SparkSession, data_dir: str, default: float = 100.0) -> DataFrame:
    """Latest close per listed ticker, else a default seed price."""
    return T.latest_close(ohlcv_pivot(read_table(spark, data_dir, "vendor_prices"), only="close_price"),
                          read_table(spark, data_dir, "ticker_master"), default)


# -- metrics ----------------------------------------------------------------

def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-date share up, median return and dispersion across tickers."""
    return A.market_breadth(P.daily_returns(SignalBuild(spark, data_dir).closes)).select(
        "date", "metric_id", "value", "interpretation")


def macro_spread_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real-yield proxy and sentiment level from the latest readings."""
    return A.macro_spread_metrics(T.latest_levels(read_table(spark, data_dir, "macro_points")))


def liquidity_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watchlist volume ratios with an activity reading."""
    return A.liquidity_metrics(P.volume_baseline(ohlcv_pivot(read_table(spark, data_dir, "vendor_prices"), only="volume")))


def term_structure_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-year yield over the policy rate (percent) on common dates."""
    pts = read_table(spark, data_dir, "macro_points")
    return A.term_structure_metrics(A.national_series(pts, "TREASURY_10Y"),
                                    A.national_series(pts, "EFFR_PCT", 100.0))


def signal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline counts of the feed."""
    return A.signal_stats(SignalBuild(spark, data_dir).feed)


def signal_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price-signal counts per ticker."""
    b = SignalBuild(spark, data_dir)
    price_feed = G.signal_feed([G.signal_stock_anomaly(b.scores),
                                G.price_indicator_signals(b.indicators)])
    return A.signal_heatmap(price_feed)


def tone_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest narratives per management tone."""
    return A.tone_breakdown(SignalBuild(spark, data_dir).narratives)


def period_return(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """Percent change over each ticker's latest n closes."""
    return A.period_return(T.price_history(SignalBuild(spark, data_dir).closes, n))


def anomaly_activity(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """Anomalies in each ticker's latest n scored rows."""
    recent = top_n_per_key(SignalBuild(spark, data_dir).scores, ["ticker"],
                           [F.col("date").desc()], n)
    return A.anomaly_activity(recent)


def inversion_summary(spark: SparkSession, data_dir: str, n: int = 40) -> DataFrame:
    """Inverted periods among the latest 40 curve rows."""
    return A.inversion_summary(T.recent_rows(SignalBuild(spark, data_dir).curve, n))


def contraction_summary(spark: SparkSession, data_dir: str, n: int = 40) -> DataFrame:
    """GDP contractions in the latest 40 quarters."""
    return A.contraction_summary(T.recent_rows(SignalBuild(spark, data_dir).gdp_changes, n))


def run_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run totals by status."""
    return A.run_status_summary(W.run_log_fold(read_table(spark, data_dir, "run_events")))


def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest date and row count per raw table, and latest date with a close."""
    panel = ohlcv_pivot(read_table(spark, data_dir, "vendor_prices"))
    return A.table_freshness({
        "daily_quotes": (read_table(spark, data_dir, "daily_quotes"), "date"),
        "vendor_prices": (read_table(spark, data_dir, "vendor_prices"), "date"),
        "macro_points": (read_table(spark, data_dir, "macro_points"), "date"),
        "filings": (read_table(spark, data_dir, "filings"), "filing_date"),
        "vendor_close": (panel.where(F.col("close_price").isNotNull()), "date"),
    })


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views) for the jobs above.
# ---------------------------------------------------------------------------

def _half_up(expr: str, places: int) -> str:
    """Half-away-from-zero rounding on the number's shortest decimal text."""
    return f"round(({expr})::VARCHAR::DECIMAL(38, 18), {places})::DOUBLE"


PRICE_HISTORY_SQL = f"""
WITH p AS (SELECT ticker, date, close_price,
                  row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn
           FROM ({OHLCV_PANEL_SQL}) WHERE close_price IS NOT NULL)
SELECT ticker, date, close_price FROM p WHERE rn <= 30
"""

LATEST_PRICE_CHANGE_SQL = f"""
WITH p AS (SELECT ticker, date, close_price,
                  lead(close_price) OVER (PARTITION BY ticker ORDER BY date DESC) AS prev_close,
                  row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn
           FROM ({OHLCV_PANEL_SQL}) WHERE close_price IS NOT NULL)
SELECT ticker, date, close_price, prev_close,
       (close_price - prev_close) / nullif(prev_close, 0) * 100 AS change_pct
FROM p WHERE rn = 1 AND prev_close IS NOT NULL
"""

TOP_MOVERS_SQL = f"""
WITH c AS (SELECT * FROM ({LATEST_PRICE_CHANGE_SQL}) WHERE change_pct IS NOT NULL),
b AS (SELECT 'best' AS list, row_number() OVER (ORDER BY change_pct DESC, ticker) AS rank,
             ticker, change_pct FROM c),
w AS (SELECT 'worst' AS list, row_number() OVER (ORDER BY change_pct ASC, ticker) AS rank,
             ticker, change_pct FROM c)
SELECT * FROM b WHERE rank <= 3 UNION ALL SELECT * FROM w WHERE rank <= 3
"""

TOP_VOLATILITY_SQL = f"""
WITH v AS (SELECT ticker, date, volatility_20d,
                  row_number() OVER (ORDER BY date DESC, volatility_20d DESC, ticker) AS rank
           FROM ({ROLLING_VOLATILITY_SQL}) WHERE volatility_20d IS NOT NULL)
SELECT rank, ticker, date, volatility_20d FROM v WHERE rank <= 5
"""

LATEST_CROSS_SECTION_SQL = f"""
WITH s AS ({ANOMALY_SCORES_SQL})
SELECT ticker, date, {_half_up('daily_return * 100', 4)} AS return_pct,
       {_half_up('z_score', 4)} AS z_score
FROM s WHERE date = (SELECT max(date) FROM s)
"""

ANOMALY_HISTORY_SQL = f"""
WITH s AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn
           FROM ({ANOMALY_SCORES_SQL}))
SELECT ticker, date, daily_return * 100 AS return_pct, volatility_20d * 100 AS volatility_pct,
       z_score, is_anomaly
FROM s WHERE rn <= 30
"""

ANOMALY_ACTIVITY_SQL = f"""
WITH s AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn
           FROM ({ANOMALY_SCORES_SQL})),
c AS (SELECT ticker, count(*) FILTER (WHERE is_anomaly) AS anomalies FROM s WHERE rn <= 30
      GROUP BY ticker)
SELECT ticker, anomalies,
       CASE WHEN anomalies > 3 THEN 'high activity' WHEN anomalies > 0 THEN 'some'
            ELSE 'quiet' END AS activity
FROM c
"""

PERIOD_RETURN_SQL = f"""
WITH h AS ({PRICE_HISTORY_SQL}),
a AS (SELECT ticker, min(date) AS first_date, max(date) AS last_date,
             arg_min(close_price, date) AS first, arg_max(close_price, date) AS last
      FROM h GROUP BY ticker)
SELECT ticker, first_date, last_date, (last - first) / nullif(first, 0) * 100 AS period_return_pct
FROM a
"""

LATEST_CLOSE_SQL = f"""
WITH p AS (SELECT ticker, date, close_price,
                  row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn
           FROM ({OHLCV_PANEL_SQL}) WHERE close_price IS NOT NULL)
SELECT t.ticker, p.date AS close_date, coalesce(p.close_price, 100.0) AS latest_close
FROM (SELECT DISTINCT ticker FROM ticker_master) t LEFT JOIN p ON p.ticker = t.ticker AND p.rn = 1
"""

INVERSION_SUMMARY_SQL = f"""
WITH c AS (SELECT * FROM ({YIELD_CURVE_SQL}) ORDER BY date DESC LIMIT 40)
SELECT count(*) FILTER (WHERE is_inverted) AS inverted_periods, count(*) AS periods FROM c
"""

RECENT_RUNS_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (ORDER BY started_at DESC, run_id, task_id) AS rank
           FROM ({RUN_LOG_FOLD_SQL}))
SELECT rank, run_id, task_id, status, started_at,
       CAST(epoch(date_trunc('second', completed_at)) - epoch(date_trunc('second', started_at))
            AS BIGINT) AS duration_s
FROM r WHERE rank <= 30
"""

RUN_STATUS_SUMMARY_SQL = f"""
WITH r AS ({RUN_LOG_FOLD_SQL})
SELECT status, count(*) AS runs FROM r GROUP BY status
UNION ALL SELECT 'total', count(*) FROM r
UNION ALL SELECT 'completed', count(*) FILTER (WHERE status = 'success') FROM r
UNION ALL SELECT 'failed', count(*) FILTER (WHERE status = 'failed') FROM r
"""

TABLE_FRESHNESS_SQL = f"""
SELECT 'daily_quotes' AS table_name, max(date) AS latest_date, count(*) AS row_count FROM daily_quotes
UNION ALL SELECT 'vendor_prices', max(date), count(*) FROM vendor_prices
UNION ALL SELECT 'macro_points', max(date), count(*) FROM macro_points
UNION ALL SELECT 'filings', max(filing_date), count(*) FROM filings
UNION ALL SELECT 'vendor_close', max(date), count(*) FROM ({OHLCV_PANEL_SQL}) WHERE close_price IS NOT NULL
"""

MACRO_HISTORY_SQL = f"""
WITH s AS (SELECT *, row_number() OVER (PARTITION BY series ORDER BY date DESC) AS rn
           FROM ({STAGE_MACRO_SERIES_SQL}) WHERE value IS NOT NULL)
SELECT series, date, value FROM s
WHERE rn <= CASE series WHEN 'fed_funds' THEN 365 WHEN 'cpi' THEN 24 WHEN 'gdp' THEN 40
                        WHEN 'housing' THEN 60 WHEN 'sentiment' THEN 60 WHEN 'breakeven' THEN 250
                        WHEN 'treasury_10y' THEN 250 END
"""

MACRO_EVENTS_SQL = f"""
WITH r AS (SELECT * FROM ({FED_RATE_CHANGES_SQL}) ORDER BY date DESC LIMIT 365),
s AS (SELECT * FROM ({SENTIMENT_CHANGES_SQL}) ORDER BY date DESC LIMIT 60)
SELECT 'rate' AS kind, date, rate_change * 10000 AS value FROM r
WHERE rate_change IS NOT NULL AND rate_change <> 0
UNION ALL
SELECT sentiment_event, date, mom_change FROM s WHERE sentiment_event IS NOT NULL
"""

TICKER_SNAPSHOT_SQL = f"""
WITH r AS ({RSI_14_SQL}), m AS ({MA_CROSSOVER_SQL}), d AS ({DRAWDOWN_SQL}),
last AS (SELECT ticker, max(date) AS date FROM r GROUP BY ticker)
SELECT last.ticker, last.date, r.rsi_14, r.rsi_state, m.sma_50, m.sma_200, m.crossover_event,
       d.drawdown_pct, d.drawdown_state
FROM last JOIN r USING (ticker, date) JOIN m USING (ticker, date) JOIN d USING (ticker, date)
"""

CONTRACTION_SUMMARY_SQL = f"""
WITH g AS (SELECT * FROM ({GDP_CHANGES_SQL}) ORDER BY date DESC LIMIT 40)
SELECT count(*) FILTER (WHERE is_contraction) AS contractions,
       count(*) FILTER (WHERE is_contraction) >= 2 AS warning
FROM g
"""

LIQUIDITY_METRICS_SQL = f"""
WITH r AS (SELECT least(greatest(volume / avg20, 0.5), 5.0) AS ratio
           FROM ({VOLUME_BASELINE_SQL}) WHERE avg20 > 0 AND volume IS NOT NULL),
a AS (SELECT count(*) AS n, avg(ratio) AS avg, max(ratio) AS mx, min(ratio) AS mn FROM r),
i AS (SELECT *, CASE WHEN avg > 1.2 THEN 'elevated' WHEN avg < 0.8 THEN 'light'
                     ELSE 'normal' END AS interpretation FROM a WHERE n > 0)
SELECT 'watchlist_avg_volume_ratio' AS metric_id, {_half_up('avg', 2)} AS value, interpretation FROM i
UNION ALL SELECT 'watchlist_max_volume_ratio', {_half_up('mx', 2)}, interpretation FROM i
UNION ALL SELECT 'watchlist_min_volume_ratio', {_half_up('mn', 2)}, interpretation FROM i
"""

# Without the free-text interpretation column.
MARKET_BREADTH_VALUES_SQL = f"""
WITH r AS (SELECT date, daily_return * 100 AS r FROM ({DAILY_RETURNS_SQL})
           WHERE daily_return IS NOT NULL),
a AS (SELECT date, count(*) AS n, count(*) FILTER (WHERE r > 0) AS up, median(r) AS med,
             max(r) - min(r) AS disp FROM r GROUP BY date)
SELECT date, 'breadth_up' AS metric_id, {_half_up('up / n', 4)} AS value FROM a
UNION ALL SELECT date, 'median_return', {_half_up('med', 2)} FROM a
UNION ALL SELECT date, 'dispersion', {_half_up('disp', 2)} FROM a
"""

_NATIONAL_SQL = """
SELECT date, value * {scale} AS value FROM (
  SELECT date, value, row_number() OVER (PARTITION BY date
                                         ORDER BY ingested_at DESC, value DESC) AS rn
  FROM macro_points
  WHERE variable = '{variable}' AND geo_id = 'country/USA' AND effective_end IS NULL
    AND value IS NOT NULL)
WHERE rn = 1
"""

# Without the free-text label column.
TERM_STRUCTURE_VALUES_SQL = f"""
WITH j AS (SELECT l.date, l.value - s.value AS spread
           FROM ({_NATIONAL_SQL.format(variable='TREASURY_10Y', scale=1.0)}) l
           JOIN ({_NATIONAL_SQL.format(variable='EFFR_PCT', scale=100.0)}) s USING (date)),
a AS (SELECT count(*) AS n, {_half_up('arg_max(spread, date)', 2)} AS last,
             count(*) FILTER (WHERE spread < 0) AS inv FROM j)
SELECT 'term_spread_10y_3m' AS metric_id, last AS value,
       CASE WHEN last < 0 THEN 'inverted' WHEN last < 0.25 THEN 'flat' ELSE 'positive' END
         AS interpretation
FROM a WHERE n > 0
UNION ALL SELECT 'term_curve_inversion_days', inv, 'count' FROM a WHERE n > 0
"""

# Without the free-text label column.
MACRO_SPREAD_VALUES_SQL = f"""
WITH l AS ({LATEST_LEVELS_SQL}),
v AS (SELECT max(value) FILTER (WHERE variable = 'TREASURY_10Y') AS t10,
             max(value) FILTER (WHERE variable = 'INFLATION_EXPECTATIONS_10Y') AS be,
             max(value) FILTER (WHERE variable = 'CONSUMER_SENTIMENT') AS sent FROM l),
m AS (SELECT {_half_up('t10 - be', 2)} AS ry, {_half_up('sent', 2)} AS s FROM v)
SELECT 'real_yield_proxy' AS metric_id, ry AS value,
       CASE WHEN ry > 1 THEN 'tight' WHEN ry < 0 THEN 'loose' ELSE 'neutral' END AS interpretation
FROM m WHERE ry IS NOT NULL
UNION ALL
SELECT 'consumer_sentiment_level', s,
       CASE WHEN s >= 90 THEN 'firm' WHEN s >= 70 THEN 'mixed' ELSE 'weak' END
FROM m WHERE s IS NOT NULL
"""
