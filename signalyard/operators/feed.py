"""The signal feed: every indicator event in one six-column table.

Each ``signal_*`` operator turns one indicator frame into feed rows
``(date, signal_type, entity, magnitude, salience_score, summary)``;
:func:`signal_feed` is their bag union. Summaries are one plain sentence.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.columns import fmt_num, fmt_signed

FEED_COLUMNS = ("date", "signal_type", "entity", "magnitude", "salience_score", "summary")

SIGNAL_TYPES = (
    "STOCK_ANOMALY", "FED_RATE_CHANGE", "CPI_CHANGE", "SEC_FILING", "RSI_EXTREME",
    "MA_CROSSOVER", "DRAWDOWN", "SECTOR_ROTATION", "YIELD_CURVE", "GDP_CONTRACTION",
    "SENTIMENT_SHIFT",
)

# Price-signal types counted per ticker on the heatmap.
PRICE_SIGNAL_TYPES = ("STOCK_ANOMALY", "RSI_EXTREME", "MA_CROSSOVER", "DRAWDOWN")


def _feed(df: DataFrame, signal_type: str, entity: Column, magnitude: Column,
          salience: Column, summary: Column) -> DataFrame:
    return df.select(
        F.col("date").cast("date").alias("date"),
        F.lit(signal_type).alias("signal_type"),
        entity.cast("string").alias("entity"),
        magnitude.cast("double").alias("magnitude"),
        salience.cast("double").alias("salience_score"),
        summary.alias("summary"))


def signal_stock_anomaly(scores: DataFrame) -> DataFrame:
    """Flagged daily price anomalies."""
    move = F.col("daily_return") * 100
    rows = scores.where(F.col("is_anomaly"))
    summary = F.concat(F.col("ticker"), F.lit(" moved "), fmt_signed(move, 2),
                       F.lit("% in a day, a z-score of "), fmt_num("z_score", 2), F.lit("."))
    return _feed(rows, "STOCK_ANOMALY", F.col("ticker"), F.round(move, 2),
                 F.round(F.abs("z_score"), 2), summary)


def signal_fed_rate(changes: DataFrame) -> DataFrame:
    """Policy-rate changes larger than one basis point."""
    bps = F.col("rate_change") * 10000
    rows = changes.where(F.abs("rate_change") > 0.0001)
    summary = F.concat(F.lit("The policy rate moved "), fmt_signed(bps, 1),
                       F.lit(" bps to "), fmt_num(F.col("rate") * 100, 2), F.lit("%."))
    return _feed(rows, "FED_RATE_CHANGE", F.lit("FED_FUNDS"), F.round(bps, 1),
                 F.abs("rate_change") * 10000, summary)


def signal_cpi(changes: DataFrame) -> DataFrame:
    """Monthly CPI moves above 0.3 percent."""
    rows = changes.where(F.abs("cpi_mom_change") > 0.003)
    pct = F.col("cpi_mom_change") * 100
    summary = F.concat(F.lit("CPI changed "), fmt_signed(pct, 3),
                       F.lit("% month over month to an index of "),
                       fmt_num("cpi_index", 2), F.lit("."))
    return _feed(rows, "CPI_CHANGE", F.lit("CPI_ALL_ITEMS"), F.round(pct, 3),
                 F.abs("cpi_mom_change") * 1000, summary)


# Salience by upper-cased management tone; anything else scores 0.5.
TONE_SALIENCE = {"NEGATIVE": 2.5, "CAUTIOUS": 1.5, "POSITIVE": 1.0}


def signal_filing(narratives: DataFrame) -> DataFrame:
    """The newest narrative per ticker and form, scored by tone."""
    rows = narratives.where(F.col("filing_date").isNotNull())
    tone = F.upper(F.col("management_tone"))
    salience = F.lit(0.5)
    for name, score in reversed(list(TONE_SALIENCE.items())):
        salience = F.when(tone == name, F.lit(score)).otherwise(salience)
    summary = F.concat(F.col("ticker"), F.lit(" filed a "), F.coalesce("form_type", F.lit("?")),
                       F.lit(" with a "), F.coalesce(F.col("management_tone"), F.lit("unknown")),
                       F.lit(" management tone."))
    return _feed(rows.withColumnRenamed("filing_date", "date"), "SEC_FILING",
                 F.col("ticker"), F.lit(None), salience, summary)


def _rsi_parts() -> tuple:
    cond = F.col("rsi_state").isin("OVERBOUGHT", "OVERSOLD")
    summary = F.concat(F.col("ticker"), F.lit(" RSI is "), fmt_num("rsi_14", 1),
                       F.lit(", "), F.lower("rsi_state"), F.lit("."))
    return (cond, "RSI_EXTREME", F.col("ticker"), F.round("rsi_14", 2),
            F.round(F.abs(F.col("rsi_14") - 50), 2), summary)


def _crossover_parts() -> tuple:
    cond = F.col("crossover_event").isNotNull()
    summary = F.concat(F.col("ticker"), F.lit(" "), F.col("crossover_event"),
                       F.lit(": 50-day average "), fmt_num("sma_50", 2),
                       F.lit(" vs 200-day "), fmt_num("sma_200", 2), F.lit("."))
    salience = F.when(F.col("crossover_event") == "DEATH_CROSS", F.lit(3.5)).otherwise(F.lit(3.0))
    return (cond, "MA_CROSSOVER", F.col("ticker"),
            F.round(F.col("sma_50") - F.col("sma_200"), 2), salience, summary)


def _drawdown_parts() -> tuple:
    cond = F.col("drawdown_state").isNotNull()
    pct = F.col("drawdown_pct") * 100
    summary = F.concat(F.col("ticker"), F.lit(" is "), fmt_signed(pct, 1),
                       F.lit("% from its 52-week high ("), F.col("drawdown_state"), F.lit(")."))
    return (cond, "DRAWDOWN", F.col("ticker"), F.round(pct, 2),
            F.round(F.abs("drawdown_pct") * 10, 2), summary)


def _branch(df: DataFrame, parts: tuple) -> DataFrame:
    cond, *rest = parts
    return _feed(df.where(cond), *rest)


def signal_rsi(rsi: DataFrame) -> DataFrame:
    """Overbought or oversold RSI readings."""
    return _branch(rsi, _rsi_parts())


def signal_crossover(ma: DataFrame) -> DataFrame:
    """Golden and death crosses of the moving averages."""
    return _branch(ma, _crossover_parts())


def signal_drawdown(dd: DataFrame) -> DataFrame:
    """Every day a ticker is in correction or bear territory."""
    return _branch(dd, _drawdown_parts())


def price_indicator_signals(indicators: DataFrame) -> DataFrame:
    """RSI, crossover and drawdown feed rows from one indicator pass.

    Each panel row carries up to three candidate signals; they are packed in
    an array and exploded, so the window work is done once instead of once
    per signal type.
    """
    candidates = []
    for cond, signal_type, entity, magnitude, salience, summary in (
            _rsi_parts(), _crossover_parts(), _drawdown_parts()):
        candidates.append(F.when(cond, F.struct(
            F.col("date").cast("date").alias("date"),
            F.lit(signal_type).alias("signal_type"),
            entity.cast("string").alias("entity"),
            magnitude.cast("double").alias("magnitude"),
            salience.cast("double").alias("salience_score"),
            summary.alias("summary"))))
    packed = F.filter(F.array(*candidates), lambda x: x.isNotNull())
    return (indicators.select(packed.alias("__s"))
                      .where(F.size("__s") > 0)
                      .select(F.inline("__s")))


def signal_sector(rotation: DataFrame) -> DataFrame:
    """Leading (rank 1) and lagging (the day's worst rank) sectors.

    The worst rank comes from a window max per date rather than a self-join;
    a date with a single rank yields its rows once.
    """
    worst = F.max("sector_rank").over(Window.partitionBy("date"))
    rows = (rotation.withColumn("__worst", worst)
                    .where((F.col("sector_rank") == 1) | (F.col("sector_rank") == F.col("__worst"))))
    mag = F.round(F.col("avg_20d_return") * 100, 2)
    role = F.when(F.col("sector_rank") == 1, F.lit("leading")).otherwise(F.lit("lagging"))
    summary = F.concat(F.col("sector"), F.lit(" is "), role, F.lit(" with a 20-day return of "),
                       fmt_signed(F.col("avg_20d_return") * 100, 2), F.lit("%."))
    return _feed(rows, "SECTOR_ROTATION", F.col("sector"), mag, F.abs(mag), summary)


def signal_yield_curve(flips: DataFrame) -> DataFrame:
    """Yield-curve inversion starts and ends."""
    start = F.col("flip_event") == "INVERSION_START"
    summary = F.concat(
        F.when(start, F.lit("The yield curve inverted")).otherwise(
            F.lit("The yield curve stopped being inverted")),
        F.lit("; the 10-year spread over the policy rate is "),
        fmt_signed(F.col("curve_spread") * 100, 2), F.lit(" percentage points."))
    return _feed(flips, "YIELD_CURVE", F.lit("TREASURY_SPREAD"),
                 F.round(F.col("curve_spread") * 100, 2),
                 F.when(start, F.lit(4.0)).otherwise(F.lit(3.0)), summary)


def signal_gdp(gdp: DataFrame) -> DataFrame:
    """Quarters of real GDP contraction."""
    rows = gdp.where(F.col("is_contraction"))
    summary = F.concat(F.lit("Real GDP contracted "), fmt_signed("qoq_growth_pct", 2),
                       F.lit("% quarter over quarter to "), fmt_num("gdp", 0), F.lit("."))
    return _feed(rows, "GDP_CONTRACTION", F.lit("GDP_REAL"), F.col("qoq_growth_pct"),
                 F.round(F.abs("qoq_growth_pct"), 2), summary)


def signal_sentiment(sent: DataFrame) -> DataFrame:
    """Sharp moves in consumer sentiment."""
    rows = sent.where(F.col("sentiment_event").isNotNull())
    direction = F.when(F.col("sentiment_event") == "SHARP_DROP", F.lit("dropped")).otherwise(
        F.lit("rose"))
    summary = F.concat(F.lit("Consumer sentiment "), direction, F.lit(" "),
                       fmt_signed("mom_change", 1), F.lit(" points to "),
                       fmt_num("sentiment", 1), F.lit("."))
    return _feed(rows, "SENTIMENT_SHIFT", F.lit("UMICH_SENTIMENT"), F.col("mom_change"),
                 F.round(F.abs("mom_change"), 1), summary)


def signal_feed(branches: Iterable[DataFrame]) -> DataFrame:
    """Bag union of signal branches (no de-duplication)."""
    branches = list(branches)
    out = branches[0].select(*FEED_COLUMNS)
    for b in branches[1:]:
        out = out.unionByName(b.select(*FEED_COLUMNS))
    return out
