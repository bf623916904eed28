"""Price-panel jobs: each reads the long vendor price table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalyard.operators import prices as P
from signalyard.operators.staging import ohlcv_pivot
from signalyard.sources.tables import read_table


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The OHLCV panel of every ticker in ``vendor_prices``."""
    return ohlcv_pivot(read_table(spark, data_dir, "vendor_prices"))


def closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel's closes alone."""
    return ohlcv_pivot(read_table(spark, data_dir, "vendor_prices"), only="close_price")


def vendor_ohlcv_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One OHLCV row per ticker and date."""
    return panel(spark, data_dir).select(
        "ticker", "date", "close_price", "open_price", "high_price", "low_price", "volume")


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close-to-close returns per ticker."""
    return P.daily_returns(closes(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 20-row return mean and sample deviation, current row excluded."""
    return P.rolling_volatility(P.daily_returns(closes(spark, data_dir)))


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of daily returns and the anomaly flag."""
    return P.anomaly_scores(P.rolling_volatility(P.daily_returns(closes(spark, data_dir))))


def rsi_14(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-row RSI and its state."""
    return P.rsi(panel(spark, data_dir))


def ma_crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    """50/200-row moving averages and their crosses."""
    return P.ma_crossover(panel(spark, data_dir))


def drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drawdown from the 252-row high with correction and bear states."""
    return P.drawdown(panel(spark, data_dir))


def sector_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sector ranking by mean 20-row member return."""
    return P.sector_rotation(panel(spark, data_dir),
                             read_table(spark, data_dir, "ticker_master"))


def price_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSI, moving averages and crosses, drawdown and the 20-row return of
    every ticker and date from one window pass."""
    return P.price_indicators(panel(spark, data_dir)).select(
        "ticker", "date", "close_price", "rsi_14", "rsi_state", "sma_50", "sma_200",
        "crossover_event", "high_52w", "drawdown_pct", "drawdown_state", "ret_n")


def volume_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest volume per ticker and its 20-row mean."""
    return P.volume_baseline(panel(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views) stating what the jobs
# above return; the test suite compares each job with it.
# ---------------------------------------------------------------------------

OHLCV_PANEL_SQL = """
SELECT ticker, date,
  max(CASE WHEN variable = 'post-market_close_adjusted' THEN value END) AS close_price,
  max(CASE WHEN variable = 'pre-market_open_adjusted' THEN value END) AS open_price,
  max(CASE WHEN variable = 'all-day_high_adjusted' THEN value END) AS high_price,
  max(CASE WHEN variable = 'all-day_low_adjusted' THEN value END) AS low_price,
  max(CASE WHEN variable = 'nasdaq_volume' THEN value END) AS volume
FROM vendor_prices
WHERE variable IN ('post-market_close_adjusted', 'pre-market_open_adjusted',
                   'all-day_high_adjusted', 'all-day_low_adjusted', 'nasdaq_volume')
GROUP BY ticker, date
"""

DAILY_RETURNS_SQL = f"""
WITH panel AS ({OHLCV_PANEL_SQL}),
p AS (SELECT ticker, date, close_price,
             lag(close_price) OVER (PARTITION BY ticker ORDER BY date) AS prev_close
      FROM panel WHERE close_price IS NOT NULL)
SELECT ticker, date, close_price, prev_close,
       (close_price - prev_close) / nullif(prev_close, 0) AS daily_return
FROM p
"""

ROLLING_VOLATILITY_SQL = f"""
WITH r AS ({DAILY_RETURNS_SQL})
SELECT ticker, date, close_price, daily_return,
  avg(daily_return) OVER w AS avg_return_20d,
  stddev_samp(daily_return) OVER w AS volatility_20d
FROM r
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
"""

ANOMALY_SCORES_SQL = f"""
WITH v AS ({ROLLING_VOLATILITY_SQL}),
z AS (SELECT *, CASE WHEN volatility_20d = 0 THEN 0.0
                     ELSE (daily_return - avg_return_20d) / volatility_20d END AS z_score
      FROM v WHERE volatility_20d IS NOT NULL)
SELECT *, coalesce(abs(z_score) > 2.0, false) AS is_anomaly FROM z
"""

RSI_14_SQL = f"""
WITH panel AS ({OHLCV_PANEL_SQL}),
d AS (SELECT ticker, date, close_price,
             close_price - lag(close_price) OVER (PARTITION BY ticker ORDER BY date) AS delta
      FROM panel),
g AS (SELECT ticker, date, close_price,
             CASE WHEN delta > 0 THEN delta ELSE 0 END AS gain,
             CASE WHEN delta < 0 THEN -delta ELSE 0 END AS loss FROM d),
a AS (SELECT ticker, date, close_price,
             sum(gain) OVER w / 14.0 AS g, sum(loss) OVER w / 14.0 AS l, count(*) OVER w AS n
      FROM g WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
r AS (SELECT *, CASE WHEN n < 14 THEN NULL WHEN l = 0 THEN 100.0
                     ELSE 100.0 - 100.0 / (1.0 + g / l) END AS rsi_14 FROM a)
SELECT ticker, date, close_price, rsi_14,
  CASE WHEN n < 14 THEN 'NEUTRAL' WHEN l = 0 THEN 'OVERBOUGHT' WHEN rsi_14 > 70 THEN 'OVERBOUGHT'
       WHEN rsi_14 < 30 THEN 'OVERSOLD' ELSE 'NEUTRAL' END AS rsi_state
FROM r
"""

MA_CROSSOVER_SQL = f"""
WITH panel AS ({OHLCV_PANEL_SQL}),
m AS (SELECT ticker, date, close_price,
        avg(close_price) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS sma_50,
        avg(close_price) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS sma_200,
        row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn
      FROM panel),
d AS (SELECT *, sma_50 - sma_200 AS d,
             lag(sma_50 - sma_200) OVER (PARTITION BY ticker ORDER BY date) AS prev_d FROM m)
SELECT ticker, date, close_price, sma_50, sma_200,
  CASE WHEN rn < 200 THEN NULL
       WHEN prev_d <= 0 AND d > 0 THEN 'GOLDEN_CROSS'
       WHEN prev_d >= 0 AND d < 0 THEN 'DEATH_CROSS' END AS crossover_event
FROM d
"""

DRAWDOWN_SQL = f"""
WITH panel AS ({OHLCV_PANEL_SQL}),
h AS (SELECT ticker, date, close_price,
        max(close_price) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) AS high_52w
      FROM panel),
p AS (SELECT *, (close_price - high_52w) / nullif(high_52w, 0) AS drawdown_pct FROM h)
SELECT *, CASE WHEN drawdown_pct <= -0.20 THEN 'BEAR'
               WHEN drawdown_pct <= -0.10 THEN 'CORRECTION' END AS drawdown_state
FROM p
"""

SECTOR_ROTATION_SQL = f"""
WITH panel AS ({OHLCV_PANEL_SQL}),
r AS (SELECT ticker, date,
        (close_price - lag(close_price, 20) OVER w) / nullif(lag(close_price, 20) OVER w, 0) AS ret_20
      FROM panel WINDOW w AS (PARTITION BY ticker ORDER BY date)),
s AS (SELECT r.date, t.sector, avg(r.ret_20) AS avg_20d_return
      FROM r JOIN ticker_master t ON r.ticker = t.ticker
      WHERE t.sector IS NOT NULL AND t.sector <> 'Index'
      GROUP BY r.date, t.sector)
SELECT date, sector, avg_20d_return,
       dense_rank() OVER (PARTITION BY date ORDER BY avg_20d_return DESC) AS sector_rank
FROM s WHERE avg_20d_return IS NOT NULL
"""

VOLUME_BASELINE_SQL = f"""
WITH panel AS ({OHLCV_PANEL_SQL}),
v AS (SELECT ticker, date, volume,
        avg(volume) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS avg20,
        row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn
      FROM panel WHERE volume IS NOT NULL)
SELECT ticker, date, volume, avg20 FROM v WHERE rn = 1
"""
