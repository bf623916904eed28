"""Technical indicators over a daily price panel, for every ticker at once.

All windows are partitioned by ticker and ordered by date, so chained
indicators share one exchange and one sort. Frames count rows, not calendar
days: a missing trading day is simply not a row. A ticker's daily history is
bounded by the calendar, so per-ticker partitions stay small however many
tickers the panel holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = "ticker"


def _w(key: str = KEY) -> Window:
    return Window.partitionBy(key).orderBy("date")


def daily_returns(panel: DataFrame) -> DataFrame:
    """Close-to-close return; rows with a NULL close are dropped first.

    Returns ticker, date, close_price, prev_close, daily_return. The return
    is NULL on a ticker's first row and when the previous close is 0.
    """
    w = _w()
    prev = F.lag("close_price").over(w)
    return (panel.where(F.col("close_price").isNotNull())
                 .select("ticker", "date", "close_price")
                 .withColumn("prev_close", prev)
                 .withColumn("daily_return",
                             F.try_divide(F.col("close_price") - F.col("prev_close"),
                                          F.nullif(F.col("prev_close"), F.lit(0.0)))))


def rolling_volatility(returns: DataFrame, n: int = 20) -> DataFrame:
    """Mean and sample deviation of the previous ``n`` returns, excluding the
    current row; partial frames count."""
    frame = _w().rowsBetween(-n, -1)
    return returns.select(
        "ticker", "date", "close_price", "daily_return",
        F.avg("daily_return").over(frame).alias("avg_return_20d"),
        F.stddev_samp("daily_return").over(frame).alias("volatility_20d"))


def anomaly_scores(vol: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Z-score of each return against its trailing statistics.

    Rows without a volatility are dropped. z is 0 for a zero volatility, else NULL
    for a NULL return; ``is_anomaly`` is abs(z) > threshold and never NULL.
    """
    ret, avg, sd = F.col("daily_return"), F.col("avg_return_20d"), F.col("volatility_20d")
    z = F.when(sd == 0, F.lit(0.0)).otherwise((ret - avg) / sd)
    return (vol.where(sd.isNotNull())
               .withColumn("z_score", z)
               .withColumn("is_anomaly",
                           F.coalesce(F.abs(F.col("z_score")) > threshold, F.lit(False))))


def _rsi_cols(n: int = 14) -> list:
    w = _w()
    frame = w.rowsBetween(-(n - 1), 0)
    delta = F.col("close_price") - F.lag("close_price").over(w)
    gain = F.when(delta > 0, delta).otherwise(F.lit(0.0))
    loss = F.when(delta < 0, -delta).otherwise(F.lit(0.0))
    return [gain.alias("__gain"), loss.alias("__loss"), frame]


def rsi(panel: DataFrame, n: int = 14) -> DataFrame:
    """Relative strength index with simple means over the current and
    ``n - 1`` previous rows; a NULL delta counts as no move.

    Fewer than ``n`` rows: NULL and NEUTRAL. No loss in the frame: 100 and
    OVERBOUGHT. Otherwise > 70 OVERBOUGHT, < 30 OVERSOLD, else NEUTRAL.
    """
    gain, loss, frame = _rsi_cols(n)
    staged = panel.select("ticker", "date", "close_price", gain, loss)
    g = F.sum("__gain").over(frame) / n
    l_ = F.sum("__loss").over(frame) / n
    cnt = F.count(F.lit(1)).over(frame)
    staged = staged.select("ticker", "date", "close_price",
                           g.alias("__g"), l_.alias("__l"), cnt.alias("__n"))
    return staged.select("ticker", "date", "close_price", *_rsi_finish(n))


def _rsi_finish(n: int) -> list:
    g, l_, cnt = F.col("__g"), F.col("__l"), F.col("__n")
    value = (F.when(cnt < n, F.lit(None).cast("double"))
              .when(l_ == 0, F.lit(100.0))
              .otherwise(100.0 - 100.0 / (1.0 + g / l_)))
    state = (F.when(cnt < n, F.lit("NEUTRAL"))
              .when(l_ == 0, F.lit("OVERBOUGHT"))
              .when(value > 70, F.lit("OVERBOUGHT"))
              .when(value < 30, F.lit("OVERSOLD"))
              .otherwise(F.lit("NEUTRAL")))
    return [value.alias("rsi_14"), state.alias("rsi_state")]


def ma_crossover(panel: DataFrame, fast: int = 50, slow: int = 200) -> DataFrame:
    """Fast and slow simple moving averages of closes and their crosses.

    Partial frames give partial means; no event is reported before a
    ticker's ``slow``-th row.
    """
    w = _w()
    staged = panel.select(
        "ticker", "date", "close_price",
        F.avg("close_price").over(w.rowsBetween(-(fast - 1), 0)).alias("sma_50"),
        F.avg("close_price").over(w.rowsBetween(-(slow - 1), 0)).alias("sma_200"),
        F.row_number().over(w).alias("__rn"))
    return staged.select("ticker", "date", "close_price", "sma_50", "sma_200",
                         _cross_event(w, slow).alias("crossover_event"))


def _cross_event(w: Window, slow: int):
    d = F.col("sma_50") - F.col("sma_200")
    prev_d = F.lag(d).over(w)
    return (F.when(F.col("__rn") < slow, F.lit(None).cast("string"))
             .when((prev_d <= 0) & (d > 0), F.lit("GOLDEN_CROSS"))
             .when((prev_d >= 0) & (d < 0), F.lit("DEATH_CROSS")))


def _drawdown_finish() -> list:
    close, high = F.col("close_price"), F.col("high_52w")
    pct = F.try_divide(close - high, F.nullif(high, F.lit(0.0)))
    state = (F.when(F.col("drawdown_pct") <= -0.20, F.lit("BEAR"))
              .when(F.col("drawdown_pct") <= -0.10, F.lit("CORRECTION")))
    return [pct.alias("drawdown_pct"), state]


def drawdown(panel: DataFrame, n: int = 252) -> DataFrame:
    """Drawdown from the rolling high of the current and ``n - 1`` previous
    closes: <= -20% BEAR, <= -10% CORRECTION, else NULL."""
    frame = _w().rowsBetween(-(n - 1), 0)
    staged = panel.select("ticker", "date", "close_price",
                          F.max("close_price").over(frame).alias("high_52w"))
    pct, state = _drawdown_finish()
    return (staged.withColumn("drawdown_pct", pct)
                  .withColumn("drawdown_state", state))


def price_indicators(panel: DataFrame, rsi_n: int = 14, fast: int = 50,
                     slow: int = 200, high_n: int = 252, ret_n: int = 20) -> DataFrame:
    """RSI, moving averages with crosses, drawdown and the ``ret_n``-row
    return for sector ranking, in one pass.

    One exchange and one sort by (ticker, date) feed every indicator, which
    is what the feed, the snapshot and the quality checks all read.
    """
    w = _w()
    gain, loss, rsi_frame = _rsi_cols(rsi_n)
    staged = panel.select("ticker", "date", "close_price", gain, loss)
    staged = staged.select(
        "ticker", "date", "close_price",
        (F.sum("__gain").over(rsi_frame) / rsi_n).alias("__g"),
        (F.sum("__loss").over(rsi_frame) / rsi_n).alias("__l"),
        F.count(F.lit(1)).over(rsi_frame).alias("__n"),
        F.avg("close_price").over(w.rowsBetween(-(fast - 1), 0)).alias("sma_50"),
        F.avg("close_price").over(w.rowsBetween(-(slow - 1), 0)).alias("sma_200"),
        F.max("close_price").over(w.rowsBetween(-(high_n - 1), 0)).alias("high_52w"),
        _ret_n(ret_n).alias("ret_n"),
        F.row_number().over(w).alias("__rn"))
    pct, state = _drawdown_finish()
    return (staged.select("ticker", "date", "close_price", *_rsi_finish(rsi_n),
                          "sma_50", "sma_200",
                          _cross_event(w, slow).alias("crossover_event"),
                          "high_52w", "ret_n")
                  .withColumn("drawdown_pct", pct)
                  .withColumn("drawdown_state", state))


def sector_rotation(panel: DataFrame, sectors: DataFrame, n: int = 20) -> DataFrame:
    """Daily sector ranking by the unweighted mean ``n``-row return of member
    tickers; ``Index`` members and tickers without a sector are excluded.

    The per-ticker return comes from the shared (ticker, date) window; the
    sector dimension joins after it, and only one row per (date, sector)
    reaches the ranking window, whose partitions hold one date each.
    """
    rets = panel.select("ticker", "date", _ret_n(n).alias("ret_n"))
    return sector_ranking(rets, sectors)


def _ret_n(n: int):
    prior = F.lag("close_price", n).over(_w())
    return F.try_divide(F.col("close_price") - prior, F.nullif(prior, F.lit(0.0)))


def sector_ranking(rets: DataFrame, sectors: DataFrame) -> DataFrame:
    """Rank sectors per date by the mean of their members' ``ret_n``."""
    members = sectors.where(F.col("sector").isNotNull()
                            & (F.col("sector") != "Index")).select("ticker", "sector")
    by_sector = (rets.join(members, "ticker", "inner")
                     .groupBy("date", "sector")
                     .agg(F.avg("ret_n").alias("avg_20d_return"))
                     .where(F.col("avg_20d_return").isNotNull()))
    rank = F.dense_rank().over(Window.partitionBy("date")
                               .orderBy(F.col("avg_20d_return").desc()))
    return by_sector.withColumn("sector_rank", rank.cast("int"))


def volume_baseline(panel: DataFrame, n: int = 20) -> DataFrame:
    """Each ticker's latest non-NULL volume and the mean of it and the
    previous ``n - 1`` such rows."""
    w = _w()
    rows = panel.where(F.col("volume").isNotNull()).select(
        "ticker", "date", "volume",
        F.avg("volume").over(w.rowsBetween(-(n - 1), 0)).alias("avg20"),
        F.max("date").over(Window.partitionBy(KEY)).alias("__last"))
    return rows.where(F.col("date") == F.col("__last")).drop("__last")
