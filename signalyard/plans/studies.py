"""Studies of the price signals of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard.operators import prices as P
from signalyard.operators import studies as T
from signalyard.plans import prices
from signalyard.plans.feed import SignalBuild
from signalyard.sources.tables import read_table


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean return and hit rate 1, 5 and 20 rows after each kind of price
    signal, beside those of all ticker-days."""
    b = SignalBuild(spark, data_dir)
    return T.signal_backtest(P.daily_returns(b.closes), b.scores, b.indicators)


def explained_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price anomalies with the filings that may explain them."""
    moves = P.rolling_volatility(P.daily_returns(prices.closes(spark, data_dir)))
    started = F.lag("date").over(Window.partitionBy("ticker").orderBy("date"))
    return T.explained_anomalies(P.anomaly_scores(moves.withColumn("prev_date", started)),
                                 read_table(spark, data_dir, "filings"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views) for the jobs above.
# ---------------------------------------------------------------------------

SIGNAL_BACKTEST_SQL = f"""
WITH r AS ({prices.DAILY_RETURNS_SQL}),
f AS (SELECT ticker, date, h.horizon,
             CASE h.horizon WHEN 1 THEN lead(close_price, 1) OVER w
                            WHEN 5 THEN lead(close_price, 5) OVER w
                            ELSE lead(close_price, 20) OVER w END / nullif(close_price, 0) - 1 AS ret
      FROM r, (VALUES (1), (5), (20)) h(horizon)
      WINDOW w AS (PARTITION BY ticker, h.horizon ORDER BY date)),
s AS (SELECT 'BASELINE' AS signal_type, 'ALL' AS state, ticker, date FROM r
      UNION ALL
      SELECT 'STOCK_ANOMALY', CASE WHEN daily_return > 0 THEN 'UP' ELSE 'DOWN' END, ticker, date
      FROM ({prices.ANOMALY_SCORES_SQL}) WHERE is_anomaly
      UNION ALL
      SELECT 'RSI_EXTREME', rsi_state, ticker, date
      FROM ({prices.RSI_14_SQL}) WHERE rsi_state IN ('OVERBOUGHT', 'OVERSOLD')
      UNION ALL
      SELECT 'MA_CROSSOVER', crossover_event, ticker, date
      FROM ({prices.MA_CROSSOVER_SQL}) WHERE crossover_event IS NOT NULL
      UNION ALL
      SELECT 'DRAWDOWN', drawdown_state, ticker, date
      FROM ({prices.DRAWDOWN_SQL}) WHERE drawdown_state IS NOT NULL)
SELECT signal_type, state, horizon, count(*) AS signals, avg(ret) AS mean_return,
       avg(CAST(ret > 0 AS INT)) AS hit_rate
FROM s JOIN f ON s.ticker = f.ticker AND s.date = f.date
WHERE ret IS NOT NULL
GROUP BY signal_type, state, horizon
"""

EXPLAINED_ANOMALIES_SQL = f"""
WITH r AS (SELECT ticker, date, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS prev_date
           FROM ({prices.DAILY_RETURNS_SQL})),
a AS (SELECT s.ticker, s.date, s.daily_return, r.prev_date
      FROM ({prices.ANOMALY_SCORES_SQL}) s JOIN r ON s.ticker = r.ticker AND s.date = r.date
      WHERE s.is_anomaly),
f AS (SELECT DISTINCT upper(ticker) AS ticker, filing_date, cik, accession_number FROM filings),
j AS (SELECT a.*, f.filing_date, f.accession_number,
             row_number() OVER (PARTITION BY a.ticker, a.date
                                ORDER BY f.filing_date DESC, f.accession_number DESC) AS rn,
             count(f.filing_date) OVER (PARTITION BY a.ticker, a.date) AS n
      FROM a LEFT JOIN f ON f.ticker = upper(a.ticker)
                        AND f.filing_date BETWEEN a.prev_date AND a.date)
SELECT ticker, date, daily_return, n AS filings_in_span, n > 0 AS explained, accession_number
FROM j WHERE rn = 1
"""
