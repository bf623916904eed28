"""Staging: raw long tables into typed, filtered series and price panels."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.columns import latest_per_key

# Vendor variable name -> panel column, in the order the panel lists them.
OHLCV_VARIABLES = {
    "post-market_close_adjusted": "close_price",
    "pre-market_open_adjusted": "open_price",
    "all-day_high_adjusted": "high_price",
    "all-day_low_adjusted": "low_price",
    "nasdaq_volume": "volume",
}

# Vendor rows per task. Windows, sorts and the pivot of one task are in memory together.
TASK_ROWS = 500_000

US = "country/USA"

# The staged national series: (name, variable, divisor, look-back years,
# keep NULL values, geo filter). A look-back of None means full history.
MACRO_SERIES = (
    ("fed_funds", "EFFR_PCT", 1.0, None, True, US),
    ("cpi", "CPI:_All_items,_Seasonally_adjusted,_Monthly", 1.0, None, True, US),
    ("treasury_10y", "TREASURY_10Y", 100.0, 10, False, None),
    ("gdp", "GDP_REAL", 1.0, 10, False, None),
    ("housing", "HOUSING_STARTS", 1.0, 5, False, None),
    ("sentiment", "CONSUMER_SENTIMENT", 1.0, 5, False, None),
    ("breakeven", "INFLATION_EXPECTATIONS_10Y", 100.0, 5, False, None),
)


def by_ticker(rows: DataFrame, total: int) -> DataFrame:
    """``rows`` partitioned by ticker, in more partitions the more rows the table has
    in ``total``, so that the memory of a task doesn't grow with the table."""
    tasks = total // TASK_ROWS
    if tasks < 2:
        return rows.repartition("ticker")
    return rows.repartition(max(tasks, rows.sparkSession.sparkContext.defaultParallelism), "ticker")


def ohlcv_pivot(long_prices: DataFrame, tickers: Iterable[str] | DataFrame | None = None,
                only: str | None = None) -> DataFrame:
    """One OHLCV row per (ticker, date) from the long vendor price table.

    Each column is the largest non-NULL value of its variable for the key,
    NULL when there is none. An optional watchlist (a list or a one-column
    DataFrame of tickers) restricts the panel; the filter is pushed to the
    scan. The long rows are partitioned by ticker once: the pivot and every
    per-ticker window over the panel (returns, volatility, RSI, averages,
    drawdown) reuse that partitioning, so the whole indicator plan shuffles
    once. A ticker's daily rows are bounded by the calendar; counting the rows of
    a stored table, which sets the number of partitions, reads no column.

    ``only`` names one column for jobs that need no other: the panel then has
    that column alone and the dates on which it has a value, and only these
    rows leave the scan.
    """
    wanted = {v: name for v, name in OHLCV_VARIABLES.items() if only in (None, name)}
    rows = long_prices.where(F.col("variable").isin(list(wanted)))
    if only is not None:
        rows = rows.where(F.col("value").isNotNull())
    if isinstance(tickers, DataFrame):
        rows = rows.join(tickers.select("ticker").distinct(), "ticker", "left_semi")
    elif tickers is not None:
        rows = rows.where(F.col("ticker").isin(list(tickers)))
    aggs = [F.max(F.when(F.col("variable") == v, F.col("value"))).alias(name)
            for v, name in wanted.items()]
    return by_ticker(rows, long_prices.count()).groupBy("ticker", "date").agg(*aggs)


def _years_back(as_of: dt.date, years: int) -> F.Column:
    return F.add_months(F.lit(as_of), -12 * years)


def stage_macro_series(rows: DataFrame, as_of: dt.date,
                       series: Sequence[tuple] = MACRO_SERIES) -> DataFrame:
    """All staged national series in one long frame (series, date, value).

    Current vintages only; each series has its value divisor, NULL rule,
    geography and look-back window ``[as_of - years, as_of]``. One scan gives
    every series: a row is matched with the series that it belongs to. A
    repeated (series, date) keeps the latest ingested row, ties by the greater
    value. The rows are partitioned by series once: the de-duplication and
    every per-series window downstream reuse that partitioning. National
    series are few and bounded by the calendar.
    """
    def member(name, variable, divisor, years, keep_nulls, geo) -> F.Column:
        cond = F.col("variable") == variable
        if geo is not None:
            cond &= F.col("geo_id") == geo
        if not keep_nulls:
            cond &= F.col("value").isNotNull()
        if years is not None:
            cond &= (F.col("date") >= _years_back(as_of, years)) & (F.col("date") <= F.lit(as_of))
        return F.when(cond, F.struct(F.lit(name).alias("series"),
                                     (F.col("value") / F.lit(divisor)).alias("value")))

    current = rows.where(F.col("variable").isin([s[1] for s in series])
                         & F.col("effective_end").isNull())
    staged = current.select("date", "ingested_at", F.inline(F.filter(
        F.array(*[member(*s) for s in series]), lambda s: s.isNotNull())))
    best = latest_per_key(staged.repartition("series"), ["series", "date"],
                          ["ingested_at", "value"])
    return best.select("series", "date", "value")


def series_frame(staged: DataFrame, name: str, value_name: str = "value") -> DataFrame:
    """One series of :func:`stage_macro_series`, keyed by ``series``."""
    return (staged.where(F.col("series") == name)
                  .select("series", "date", F.col("value").alias(value_name)))


def current_version_series(rows: DataFrame, variable: str, as_of: dt.date,
                           years: int = 10) -> DataFrame:
    """Current vintage (NULL effective end) of a point-in-time series over the
    last ``years`` years, one row per (geo_id, date), latest ingest wins."""
    cur = rows.where(
        (F.col("variable") == variable) & F.col("effective_end").isNull()
        & (F.col("date") >= _years_back(as_of, years)) & (F.col("date") <= F.lit(as_of)))
    best = latest_per_key(cur.select("geo_id", "date", "value", "ingested_at"),
                          ["geo_id", "date"], ["ingested_at", "value"])
    return best.select("geo_id", "date", "value")


def unemployment_series(rows: DataFrame, region: str | None = None) -> DataFrame:
    """Seasonally adjusted unemployment-rate series chosen by title.

    Titles containing 'unemployment rate' but not 'not seasonally', every
    geography; ``region`` optionally keeps titles naming that region.
    """
    title = F.lower(F.col("series_title"))
    cond = (F.col("effective_end").isNull() & title.contains("unemployment rate")
            & ~title.contains("not seasonally"))
    if region is not None:
        cond &= title.contains(region.lower())
    cur = rows.where(cond).select("geo_id", "variable", "date", "value",
                                  "series_title", "ingested_at")
    best = latest_per_key(cur, ["geo_id", "variable", "date"],
                          ["ingested_at", "value"])
    return best.select("geo_id", "variable", "date", "value", "series_title")


def catalog_search(rows: DataFrame, term: str) -> DataFrame:
    """Distinct (variable, series_title) whose title contains ``term``,
    ignoring case."""
    return (rows.where(F.lower(F.col("series_title")).contains(term.lower()))
                .select("variable", "series_title").distinct())


def current_geographies(places: DataFrame, level: str = "State",
                        names: Iterable[str] | None = None) -> DataFrame:
    """Distinct current (geo_id, geo_name) of the places at one level,
    optionally only those with a name in ``names``."""
    rows = places.where(F.col("effective_end").isNull() & (F.col("level") == level))
    if names is not None:
        rows = rows.where(F.col("geo_name").isin(list(names)))
    return rows.select("geo_id", "geo_name").distinct()


# Report form types whose text is kept for reading.
REPORT_FORMS = ("10-K", "10-Q", "8-K", "10-K_A", "10-Q_A")


def filing_text_filter(reports: DataFrame, text_col: str = "value",
                       form_col: str = "form_type",
                       forms: Sequence[str] = REPORT_FORMS,
                       min_chars: int = 200) -> DataFrame:
    """Report text of the listed form types strictly longer than ``min_chars``."""
    return reports.where(F.col(form_col).isin(list(forms))
                         & (F.length(F.col(text_col)) > min_chars))
