"""What price signals were worth and what explains them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HORIZONS = (1, 5, 20)


def signal_backtest(returns: DataFrame, scores: DataFrame, indicators: DataFrame,
                    horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Returns that followed each kind of price signal.

    ``returns``, ``scores`` and ``indicators`` each hold one row per ticker and
    date. The return over a horizon runs from a row's close to the close so
    many rows later; rows without one don't count. BASELINE is every row of
    ``returns``. Returns signal_type, state, horizon, signals, mean_return and
    hit_rate (the share of returns above 0)."""
    ahead = Window.partitionBy("ticker").orderBy("date")
    followed = returns.select("ticker", "date", F.array(*[
        F.struct(F.lit(h).alias("horizon"),
                 (F.try_divide(F.lead("close_price", h).over(ahead),
                               F.nullif("close_price", F.lit(0.0))) - 1).alias("ret"))
        for h in horizons]).alias("ahead"))
    moves = scores.where("is_anomaly").select(
        "ticker", "date", F.when(F.col("daily_return") > 0, "UP").otherwise("DOWN").alias("move"))
    days = (followed.join(moves, ["ticker", "date"], "left")
            .join(indicators.select("ticker", "date", "rsi_state", "crossover_event",
                                    "drawdown_state"), ["ticker", "date"], "left"))
    states = {
        "BASELINE": F.lit("ALL"),
        "STOCK_ANOMALY": F.col("move"),
        "RSI_EXTREME": F.when(F.col("rsi_state") != "NEUTRAL", F.col("rsi_state")),
        "MA_CROSSOVER": F.col("crossover_event"),
        "DRAWDOWN": F.col("drawdown_state"),
    }
    signals = F.filter(F.array(*[F.struct(F.lit(kind).alias("signal_type"), state.alias("state"))
                                 for kind, state in states.items()]),
                       lambda s: s["state"].isNotNull())
    rows = days.select(F.inline(signals), "ahead").select(
        "signal_type", "state", F.inline("ahead")).where("ret IS NOT NULL")
    return rows.groupBy("signal_type", "state", "horizon").agg(
        F.count(F.lit(1)).alias("signals"), F.avg("ret").alias("mean_return"),
        F.avg((F.col("ret") > 0).cast("int")).alias("hit_rate"))


def explained_anomalies(scores: DataFrame, filings: DataFrame) -> DataFrame:
    """Anomalies with the filings that their company made while the return ran.

    ``scores`` needs prev_date, the date that each return starts from. Spans
    are unfolded into days, so that they meet filings by equality and not by
    range. Tickers match in any case."""
    spans = scores.where("is_anomaly").select(
        "ticker", "date", "daily_return",
        F.explode(F.sequence("prev_date", "date")).alias("filing_date"),
        F.upper("ticker").alias("company"))
    made = (filings.select(F.upper("ticker").alias("company"), "filing_date", "cik",
                           "accession_number").distinct()
            .groupBy("company", "filing_date")
            .agg(F.count(F.lit(1)).alias("n"), F.max("accession_number").alias("accession_number")))
    found = spans.join(made, ["company", "filing_date"], "left").groupBy("ticker", "date").agg(
        F.first("daily_return").alias("daily_return"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("filings_in_span"),
        F.max(F.when(F.col("n").isNotNull(), F.struct("filing_date", "accession_number")))
        .alias("newest"))
    return found.select("ticker", "date", "daily_return", "filings_in_span",
                        (F.col("filings_in_span") > 0).alias("explained"),
                        F.col("newest.accession_number").alias("accession_number"))
