"""The signal feed and its per-type branches, built from a data folder.

:class:`SignalBuild` stages each input once and derives every indicator from
shared DataFrames, so identical scans and exchanges are planned once and
reused across the eleven branches of the feed.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from signalyard.operators import documents as D
from signalyard.operators import feed as G
from signalyard.operators import macro as M
from signalyard.operators import prices as P
from signalyard.operators import staging as S
from signalyard.operators import upsert as W
from signalyard.plans import macro as macro_jobs
from signalyard.plans import prices as price_jobs
from signalyard.plans.common import AS_OF
from signalyard.sources.tables import read_table


class SignalBuild:
    """Lazily derived indicator frames of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF):
        self.spark, self.data_dir, self.as_of = spark, data_dir, as_of

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def panel(self) -> DataFrame:
        return S.ohlcv_pivot(self.table("vendor_prices"))

    @cached_property
    def closes(self) -> DataFrame:
        """Closes alone, for jobs that read no other price."""
        return S.ohlcv_pivot(self.table("vendor_prices"), only="close_price")

    def write_prices(self, folder: str) -> None:
        """Write the price panel and its indicators once. All that is derived
        from prices afterwards reads them back."""
        self.panel = W.write_table(self.panel, f"{folder}/price_panel", ("ticker", "date"))
        self.closes = self.panel.select("ticker", "date", "close_price")
        self.indicators = W.write_table(self.indicators, f"{folder}/price_indicators",
                                        ("ticker", "date"))

    @cached_property
    def scores(self) -> DataFrame:
        return P.anomaly_scores(P.rolling_volatility(P.daily_returns(self.closes)))

    @cached_property
    def indicators(self) -> DataFrame:
        return P.price_indicators(self.panel)

    @cached_property
    def rotation(self) -> DataFrame:
        return P.sector_ranking(self.indicators.select("ticker", "date", "ret_n"),
                                self.table("ticker_master"))

    @cached_property
    def staged(self) -> DataFrame:
        return S.stage_macro_series(self.table("macro_points"), self.as_of)

    def series(self, name: str) -> DataFrame:
        return S.series_frame(self.staged, name)

    @cached_property
    def rate_changes(self) -> DataFrame:
        return M.fed_rate_changes(self.series("fed_funds"))

    @cached_property
    def cpi_changes(self) -> DataFrame:
        return M.cpi_changes(self.series("cpi"))

    @cached_property
    def gdp_changes(self) -> DataFrame:
        return M.gdp_changes(self.series("gdp"))

    @cached_property
    def sentiment_changes(self) -> DataFrame:
        return M.sentiment_changes(self.series("sentiment"))

    @cached_property
    def curve(self) -> DataFrame:
        return M.yield_curve(self.series("treasury_10y").drop("series"),
                             self.series("fed_funds").drop("series"))

    @cached_property
    def flips(self) -> DataFrame:
        return M.yield_curve_flips(self.curve)

    @cached_property
    def summaries(self) -> DataFrame:
        return D.summary_rows(self.table("summary_responses"), self.table("filings"))

    @cached_property
    def narratives(self) -> DataFrame:
        return D.latest_narratives(self.summaries)

    # -- feed branches -----------------------------------------------------

    def branches(self) -> dict[str, DataFrame]:
        ind = self.indicators
        return {
            "STOCK_ANOMALY": G.signal_stock_anomaly(self.scores),
            "FED_RATE_CHANGE": G.signal_fed_rate(self.rate_changes),
            "CPI_CHANGE": G.signal_cpi(self.cpi_changes),
            "SEC_FILING": G.signal_filing(self.narratives),
            "RSI_EXTREME": G.signal_rsi(ind),
            "MA_CROSSOVER": G.signal_crossover(ind),
            "DRAWDOWN": G.signal_drawdown(ind),
            "SECTOR_ROTATION": G.signal_sector(self.rotation),
            "YIELD_CURVE": G.signal_yield_curve(self.flips),
            "GDP_CONTRACTION": G.signal_gdp(self.gdp_changes),
            "SENTIMENT_SHIFT": G.signal_sentiment(self.sentiment_changes),
        }

    @cached_property
    def feed(self) -> DataFrame:
        """All eleven types; the three indicator types come from one pass."""
        return G.signal_feed([
            G.signal_stock_anomaly(self.scores),
            G.signal_fed_rate(self.rate_changes),
            G.signal_cpi(self.cpi_changes),
            G.signal_filing(self.narratives),
            G.price_indicator_signals(self.indicators),
            G.signal_sector(self.rotation),
            G.signal_yield_curve(self.flips),
            G.signal_gdp(self.gdp_changes),
            G.signal_sentiment(self.sentiment_changes),
        ])


def _branch(name: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return SignalBuild(spark, data_dir).branches()[name]
    return run


def signal_stock_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows for flagged daily price anomalies."""
    return G.signal_stock_anomaly(SignalBuild(spark, data_dir).scores)


def signal_fed_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows for policy-rate moves above one basis point."""
    return G.signal_fed_rate(SignalBuild(spark, data_dir).rate_changes)


def signal_cpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows for monthly CPI moves above 0.3%."""
    return G.signal_cpi(SignalBuild(spark, data_dir).cpi_changes)


def signal_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows for the newest narrative per ticker and form."""
    return G.signal_filing(SignalBuild(spark, data_dir).narratives)


def signal_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows for overbought and oversold readings."""
    return G.signal_rsi(P.rsi(SignalBuild(spark, data_dir).panel))


def signal_crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows for golden and death crosses."""
    return G.signal_crossover(P.ma_crossover(SignalBuild(spark, data_dir).panel))


def signal_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows for correction and bear days."""
    return G.signal_drawdown(P.drawdown(SignalBuild(spark, data_dir).panel))


def signal_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows for leading and lagging sectors."""
    b = SignalBuild(spark, data_dir)
    return G.signal_sector(P.sector_rotation(b.panel, b.table("ticker_master")))


def signal_yield_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows for inversion starts and ends."""
    return G.signal_yield_curve(SignalBuild(spark, data_dir).flips)


def signal_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows for GDP contractions."""
    return G.signal_gdp(SignalBuild(spark, data_dir).gdp_changes)


def signal_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows for sharp sentiment moves."""
    return G.signal_sentiment(SignalBuild(spark, data_dir).sentiment_changes)


def signal_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven signal types in one feed, published as the view
    ``signal_feed`` for parameterised SQL reads."""
    feed = SignalBuild(spark, data_dir).feed
    feed.createOrReplaceTempView("signal_feed")
    return feed


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views) for the feed rows of
# the price and macro signal types. Summary wording is free text and is not
# stated, so these give the other five feed columns.
# ---------------------------------------------------------------------------

def _round_sql(expr: str, places: int) -> str:
    return f"round({expr}, {places})"


PRICE_SIGNAL_ROWS_SQL = f"""
SELECT date, 'STOCK_ANOMALY' AS signal_type, ticker AS entity,
       {_round_sql('daily_return * 100', 2)} AS magnitude,
       {_round_sql('abs(z_score)', 2)} AS salience_score
FROM ({price_jobs.ANOMALY_SCORES_SQL}) WHERE is_anomaly
UNION ALL
SELECT date, 'RSI_EXTREME', ticker, {_round_sql('rsi_14', 2)}, {_round_sql('abs(rsi_14 - 50)', 2)}
FROM ({price_jobs.RSI_14_SQL}) WHERE rsi_state IN ('OVERBOUGHT', 'OVERSOLD')
UNION ALL
SELECT date, 'MA_CROSSOVER', ticker, {_round_sql('sma_50 - sma_200', 2)},
       CASE WHEN crossover_event = 'DEATH_CROSS' THEN 3.5 ELSE 3.0 END
FROM ({price_jobs.MA_CROSSOVER_SQL}) WHERE crossover_event IS NOT NULL
UNION ALL
SELECT date, 'DRAWDOWN', ticker, {_round_sql('drawdown_pct * 100', 2)},
       {_round_sql('abs(drawdown_pct) * 10', 2)}
FROM ({price_jobs.DRAWDOWN_SQL}) WHERE drawdown_state IS NOT NULL
"""

MACRO_SIGNAL_ROWS_SQL = f"""
SELECT date, 'FED_RATE_CHANGE' AS signal_type, 'FED_FUNDS' AS entity,
       {_round_sql('rate_change * 10000', 1)} AS magnitude,
       abs(rate_change) * 10000 AS salience_score
FROM ({macro_jobs.FED_RATE_CHANGES_SQL}) WHERE abs(rate_change) > 0.0001
UNION ALL
SELECT date, 'CPI_CHANGE', 'CPI_ALL_ITEMS', {_round_sql('cpi_mom_change * 100', 3)},
       abs(cpi_mom_change) * 1000
FROM ({macro_jobs.CPI_CHANGES_SQL}) WHERE abs(cpi_mom_change) > 0.003
UNION ALL
SELECT date, 'SECTOR_ROTATION', sector, {_round_sql('avg_20d_return * 100', 2)},
       abs({_round_sql('avg_20d_return * 100', 2)})
FROM (SELECT *, max(sector_rank) OVER (PARTITION BY date) AS worst
      FROM ({price_jobs.SECTOR_ROTATION_SQL}))
WHERE sector_rank = 1 OR sector_rank = worst
UNION ALL
SELECT date, 'YIELD_CURVE', 'TREASURY_SPREAD', {_round_sql('curve_spread * 100', 2)},
       CASE WHEN flip_event = 'INVERSION_START' THEN 4.0 ELSE 3.0 END
FROM ({macro_jobs.YIELD_CURVE_FLIPS_SQL})
UNION ALL
SELECT date, 'GDP_CONTRACTION', 'GDP_REAL', qoq_growth_pct, {_round_sql('abs(qoq_growth_pct)', 2)}
FROM ({macro_jobs.GDP_CHANGES_SQL}) WHERE is_contraction
UNION ALL
SELECT date, 'SENTIMENT_SHIFT', 'UMICH_SENTIMENT', mom_change, {_round_sql('abs(mom_change)', 1)}
FROM ({macro_jobs.SENTIMENT_CHANGES_SQL}) WHERE sentiment_event IS NOT NULL
"""

SIGNAL_HEATMAP_SQL = f"""
SELECT entity,
       count(*) FILTER (WHERE signal_type = 'STOCK_ANOMALY') AS stock_anomaly,
       count(*) FILTER (WHERE signal_type = 'RSI_EXTREME') AS rsi_extreme,
       count(*) FILTER (WHERE signal_type = 'MA_CROSSOVER') AS ma_crossover,
       count(*) FILTER (WHERE signal_type = 'DRAWDOWN') AS drawdown
FROM ({PRICE_SIGNAL_ROWS_SQL})
GROUP BY entity
"""
