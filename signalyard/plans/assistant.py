"""Assistant and notification jobs: question routing, context, prompts,
briefings, digests and signal details."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard.functions.columns import fmt_num, fmt_signed, ranked_limit, top_n_per_key
from signalyard.operators import alerts as K
from signalyard.operators import chat as C
from signalyard.operators import feed as G
from signalyard.operators import lookups as T
from signalyard.operators import prices as P
from signalyard.plans.common import AS_OF
from signalyard.plans.feed import SignalBuild

# Staged series shown as one fact line per topic: topic, what it is, scale,
# unit, and whether its change is told in percent of the value before.
SERIES_FACTS = {
    "fed_funds": ("rates", "policy rate", 100.0, " percent", False),
    "cpi": ("cpi", "consumer price index", 1.0, "", True),
    "gdp": ("gdp", "real output in billions", 1.0, "", True),
    "housing": ("housing", "housing starts in thousands", 1.0, "", True),
    "sentiment": ("sentiment", "consumer sentiment", 1.0, "", False),
    "breakeven": ("breakeven", "expected inflation over ten years", 100.0, " percent", False),
}


def topic_facts(b: SignalBuild) -> DataFrame:
    """Fact lines per topic (kind 'topic', tag, ord, line); each topic has a
    handful of lines, so the table is small and broadcast to questions. Levels
    come with their change from the observation before."""
    known = b.staged.where(F.col("value").isNotNull() & F.col("series").isin(list(SERIES_FACTS)))
    before = F.lag("value").over(Window.partitionBy("series").orderBy("date"))
    latest = top_n_per_key(known.withColumn("before", before), ["series"], [F.col("date").desc()], 1)

    def fact(position: int) -> Column:
        return F.create_map(*[F.lit(x) for k, spec in SERIES_FACTS.items()
                              for x in (k, spec[position])])[F.col("series")]

    level, last = F.col("value") * fact(2), F.col("before") * fact(2)
    change = F.when(fact(4), F.try_divide(level - last, last) * 100).otherwise(level - last)
    series = latest.select(
        fact(0).alias("tag"), F.lit(0).alias("ord"),
        F.concat(F.lit("["), fact(0), F.lit("] "), fact(1), F.lit(" stood at "), fmt_num(level, 2),
                 fact(3), F.lit(" on "), F.date_format("date", "d MMMM yyyy"), F.lit(", change "),
                 fmt_signed(change, 2), F.when(fact(4), F.lit(" percent")).otherwise(F.lit(" points"))
                 ).alias("line"))
    order = [F.col("date").desc(), F.abs("salience_score").desc(), F.col("signal_type"),
             F.col("entity"), F.col("summary")]
    top = ranked_limit(b.feed, order, 5)
    signals = top.select(F.lit("signals").alias("tag"), F.col("rank").alias("ord"),
                         F.concat(F.lit("- "), F.date_format("date", "yyyy-MM-dd"), F.lit(": "),
                                  F.col("summary")).alias("line"))
    vol = T.top_volatility(P.rolling_volatility(P.daily_returns(b.closes)), 5).select(
        F.lit("volatility").alias("tag"), F.col("rank").alias("ord"),
        F.concat(F.col("ticker"), F.lit(" 20-day volatility "),
                 fmt_num(F.col("volatility_20d") * 100, 2), F.lit("% on "),
                 F.date_format("date", "yyyy-MM-dd")).alias("line"))
    curve = T.recent_rows(b.curve, 1).select(
        F.lit("curve").alias("tag"), F.lit(0).alias("ord"),
        F.concat(F.lit("Yield curve on "), F.date_format("date", "yyyy-MM-dd"),
                 F.lit(": 10-year "), fmt_num(F.col("treasury_10y") * 100, 2),
                 F.lit("%, policy rate "), fmt_num(F.col("fed_funds_rate") * 100, 2),
                 F.lit("%, spread "), fmt_signed(F.col("curve_spread") * 100, 2), F.lit(" points"),
                 F.when(F.col("is_inverted"), F.lit(" (INVERTED)")).otherwise(F.lit("")))
         .alias("line"))
    return (series.unionByName(signals).unionByName(vol).unionByName(curve)
                  .withColumn("kind", F.lit("topic")))


def _routes(b: SignalBuild) -> DataFrame:
    return C.route_questions(b.table("chat_turns"), b.table("ticker_master"))


def _contexts(b: SignalBuild) -> DataFrame:
    facts = C.ticker_facts(T.latest_price_change(b.closes), b.narratives,
                           b.table("ticker_master")).unionByName(topic_facts(b))
    return C.question_context(_routes(b), facts)


def route_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers and topics mentioned by each user question."""
    return _routes(SignalBuild(spark, data_dir))


def _build(spark: SparkSession, data_dir: str, feed: str | None) -> SignalBuild:
    b = SignalBuild(spark, data_dir)
    if feed is not None:
        b.feed = spark.read.parquet(feed)
    return b


def question_context(spark: SparkSession, data_dir: str, feed: str | None = None) -> DataFrame:
    """Per question, the fact lines of its tickers and topics. The newest signals
    come from the table written at ``feed``; only without one is the feed computed."""
    return _contexts(_build(spark, data_dir, feed))


def chat_prompts(spark: SparkSession, data_dir: str, level: str = "intermediate",
                 feed: str | None = None) -> DataFrame:
    """Prompts with preamble, recent history and the question; ``feed`` as in
    :func:`question_context`."""
    b = _build(spark, data_dir, feed)
    return C.chat_prompts(b.table("chat_turns"), _contexts(b), level)


def price_macro_feed(b: SignalBuild, sectors: bool = False) -> DataFrame:
    """The feed without filing signals (prices and macro only), with sector
    rotation when the sector dimension is at hand."""
    branches = [
        G.signal_stock_anomaly(b.scores), G.signal_fed_rate(b.rate_changes),
        G.signal_cpi(b.cpi_changes), G.price_indicator_signals(b.indicators),
        G.signal_yield_curve(b.flips), G.signal_gdp(b.gdp_changes),
        G.signal_sentiment(b.sentiment_changes),
    ]
    if sectors:
        branches.append(G.signal_sector(b.rotation))
    return G.signal_feed(branches)


def signal_briefings(spark: SparkSession, data_dir: str) -> DataFrame:
    """News and story briefing prompts from the top signals."""
    return C.signal_briefings(price_macro_feed(SignalBuild(spark, data_dir)))


def signal_digest(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Fixed-width digest of the run date's recent signals."""
    b = SignalBuild(spark, data_dir, as_of)
    runs = spark.createDataFrame([(as_of,)], "run_date date")
    recent = K.recent_signals_by_run(price_macro_feed(b), runs)
    return K.signal_digest(recent)


def _details(df: DataFrame, signal_type: str, entity, labels: dict) -> DataFrame:
    values = F.create_map(*[x for name, c in labels.items() for x in (F.lit(name), F.col(c))])
    return df.select(F.col("date").cast("date").alias("date"),
                     F.lit(signal_type).alias("signal_type"),
                     entity.cast("string").alias("entity"), values.alias("details"))


def signal_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each feed signal, the labelled indicator values behind it, looked
    up by type, date and (for ticker and sector signals) entity."""
    b = SignalBuild(spark, data_dir)
    ind = b.indicators
    tk = F.col("ticker")
    details = [
        _details(b.scores.where("is_anomaly"), "STOCK_ANOMALY", tk,
                 {"close": "close_price", "daily_return": "daily_return",
                  "avg_return_20d": "avg_return_20d", "volatility_20d": "volatility_20d",
                  "z_score": "z_score"}),
        _details(ind.where(F.col("rsi_state").isin("OVERBOUGHT", "OVERSOLD")), "RSI_EXTREME", tk,
                 {"close": "close_price", "rsi_14": "rsi_14"}),
        _details(ind.where(F.col("crossover_event").isNotNull()), "MA_CROSSOVER", tk,
                 {"close": "close_price", "sma_50": "sma_50", "sma_200": "sma_200"}),
        _details(ind.where(F.col("drawdown_state").isNotNull()), "DRAWDOWN", tk,
                 {"close": "close_price", "high_52w": "high_52w", "drawdown_pct": "drawdown_pct"}),
        _details(b.rotation.withColumn("sector_rank", F.col("sector_rank").cast("double")),
                 "SECTOR_ROTATION", F.col("sector"),
                 {"avg_20d_return": "avg_20d_return", "sector_rank": "sector_rank"}),
        _details(b.rate_changes, "FED_RATE_CHANGE", F.lit("FED_FUNDS"),
                 {"rate": "rate", "prev_rate": "prev_rate", "rate_change": "rate_change"}),
        _details(b.cpi_changes, "CPI_CHANGE", F.lit("CPI_ALL_ITEMS"),
                 {"cpi_index": "cpi_index", "prev_cpi": "prev_cpi",
                  "cpi_mom_change": "cpi_mom_change"}),
        _details(b.flips, "YIELD_CURVE", F.lit("TREASURY_SPREAD"),
                 {"curve_spread": "curve_spread"}),
        _details(b.gdp_changes, "GDP_CONTRACTION", F.lit("GDP_REAL"),
                 {"gdp": "gdp", "prev_gdp": "prev_gdp", "qoq_growth_pct": "qoq_growth_pct"}),
        _details(b.sentiment_changes, "SENTIMENT_SHIFT", F.lit("UMICH_SENTIMENT"),
                 {"sentiment": "sentiment", "prev_sentiment": "prev_sentiment",
                  "mom_change": "mom_change"}),
    ]
    union = details[0]
    for d in details[1:]:
        union = union.unionByName(d)
    feed = price_macro_feed(b, sectors=True)
    return feed.join(union, ["date", "signal_type", "entity"], "left")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views) for question routing.
# ---------------------------------------------------------------------------

ROUTE_QUESTIONS_SQL = """
WITH q AS (SELECT conv_id, turn, lower(text) AS q FROM chat_turns WHERE role = 'user'),
k AS (SELECT DISTINCT ticker, key FROM (
        SELECT ticker, lower(ticker) AS key FROM ticker_master
        UNION ALL
        SELECT ticker, lower(regexp_split_to_array(trim(company_name), '\\s+')[1]) FROM ticker_master)
      WHERE key IS NOT NULL AND key <> ''),
w(tag, kw) AS (VALUES ('signals', 'signal'), ('rates', 'rate'), ('rates', 'fed'),
                      ('volatility', 'volatil'), ('cpi', 'cpi'), ('cpi', 'inflation'),
                      ('gdp', 'gdp'), ('housing', 'housing'), ('sentiment', 'sentiment'),
                      ('breakeven', 'breakeven'), ('curve', 'curve'), ('curve', 'yield'))
SELECT DISTINCT conv_id, turn, 'ticker' AS kind, ticker AS tag FROM q JOIN k ON contains(q, key)
UNION
SELECT DISTINCT conv_id, turn, 'topic', tag FROM q JOIN w ON contains(q, kw)
"""
