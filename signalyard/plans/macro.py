"""Macro jobs: each reads the long macro table of a data folder."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.columns import latest_per_key
from signalyard.operators import lookups as T
from signalyard.operators import macro as M
from signalyard.operators import staging as S
from signalyard.plans.common import AS_OF
from signalyard.sources.tables import read_table


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "macro_points")


def stage_macro_series(spark: SparkSession, data_dir: str,
                       as_of: dt.date = AS_OF) -> DataFrame:
    """The seven staged national series in one long frame."""
    return S.stage_macro_series(_points(spark, data_dir), as_of)


def _series(spark, data_dir, name, as_of=AS_OF) -> DataFrame:
    return S.series_frame(stage_macro_series(spark, data_dir, as_of), name)


def fed_rate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy-rate change from its previous observation."""
    return M.fed_rate_changes(_series(spark, data_dir, "fed_funds")).drop("series")


def cpi_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month CPI change."""
    return M.cpi_changes(_series(spark, data_dir, "cpi")).drop("series")


def gdp_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly real GDP growth and contraction flag."""
    return M.gdp_changes(_series(spark, data_dir, "gdp")).drop("series")


def sentiment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sentiment change and sharp moves."""
    return M.sentiment_changes(_series(spark, data_dir, "sentiment")).drop("series")


def yield_curve_from(staged: DataFrame) -> DataFrame:
    return M.yield_curve(S.series_frame(staged, "treasury_10y").drop("series"),
                         S.series_frame(staged, "fed_funds").drop("series"))


def yield_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-year yield over the policy rate on common dates."""
    return yield_curve_from(stage_macro_series(spark, data_dir))


def macro_topic_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest level of each macro topic, with its change and whether it is
    a warning (a contraction, an inverted curve) where the topic has them."""
    staged = stage_macro_series(spark, data_dir)

    def facts(topic: str, rows: DataFrame, level: str, change: str | None = None,
              warning: str | None = None) -> DataFrame:
        return rows.select(
            F.lit(topic).alias("topic"), "date", F.col(level).cast("double").alias("level"),
            (F.col(change) if change else F.lit(None)).cast("double").alias("change"),
            (F.col(warning) if warning else F.lit(None)).cast("boolean").alias("warning"))

    plain = {"rates": "fed_funds", "housing": "housing", "breakeven": "breakeven"}
    topics = [facts(topic, S.series_frame(staged, name).where("value IS NOT NULL"), "value")
              for topic, name in plain.items()]
    topics += [
        facts("cpi", M.cpi_changes(S.series_frame(staged, "cpi")).where(
            "cpi_mom_change IS NOT NULL"), "cpi_index", "cpi_mom_change"),
        facts("gdp", M.gdp_changes(S.series_frame(staged, "gdp")), "gdp", "qoq_growth_pct",
              "is_contraction"),
        facts("sentiment", M.sentiment_changes(S.series_frame(staged, "sentiment")), "sentiment",
              "mom_change"),
        facts("curve", yield_curve_from(staged), "curve_spread", None, "is_inverted"),
    ]
    return latest_per_key(reduce(DataFrame.unionByName, topics), ["topic"], ["date"])


def yield_curve_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inversion starts and ends."""
    return M.yield_curve_flips(yield_curve(spark, data_dir))


# Point-in-time series read at its current vintage.
VINTAGED_SERIES = "Z1_FL073161113.Q"


def current_version_series(spark: SparkSession, data_dir: str,
                           variable: str = VINTAGED_SERIES,
                           as_of: dt.date = AS_OF) -> DataFrame:
    """Current vintage of a point-in-time series over ten years."""
    return S.current_version_series(_points(spark, data_dir), variable, as_of)


def unemployment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonally adjusted unemployment-rate series, every geography."""
    return S.unemployment_series(_points(spark, data_dir))


def catalog_search(spark: SparkSession, data_dir: str, term: str = "unemployment") -> DataFrame:
    """Series whose title contains a term, ignoring case."""
    return S.catalog_search(_points(spark, data_dir), term)


def regional_unemployment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly change of every unemployment series, keyed by geography."""
    rows = S.unemployment_series(_points(spark, data_dir)).drop("series_title")
    return M.series_changes(rows, ["geo_id", "variable"]).select(
        "geo_id", "variable", "date", "value", "prev_value", "change")


def latest_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest national observation per variable; absent when it is NULL."""
    return T.latest_levels(_points(spark, data_dir))


def current_geographies(spark: SparkSession, data_dir: str, level: str = "State",
                        names: list[str] | None = None) -> DataFrame:
    """Current ids and names of the places at one level."""
    return S.current_geographies(read_table(spark, data_dir, "geographies"), level, names)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views) stating what the jobs
# above return for the default run date; the test suite compares with it.
# ---------------------------------------------------------------------------

STAGE_MACRO_SERIES_SQL = """
WITH cur AS (SELECT * FROM macro_points WHERE effective_end IS NULL),
s AS (
  SELECT 'fed_funds' AS series, date, value, ingested_at FROM cur
   WHERE variable = 'EFFR_PCT' AND geo_id = 'country/USA'
  UNION ALL
  SELECT 'cpi', date, value, ingested_at FROM cur
   WHERE variable = 'CPI:_All_items,_Seasonally_adjusted,_Monthly' AND geo_id = 'country/USA'
  UNION ALL
  SELECT 'treasury_10y', date, value / 100, ingested_at FROM cur
   WHERE variable = 'TREASURY_10Y' AND value IS NOT NULL
     AND date BETWEEN DATE '2016-11-20' AND DATE '2026-11-20'
  UNION ALL
  SELECT 'gdp', date, value, ingested_at FROM cur
   WHERE variable = 'GDP_REAL' AND value IS NOT NULL
     AND date BETWEEN DATE '2016-11-20' AND DATE '2026-11-20'
  UNION ALL
  SELECT 'housing', date, value, ingested_at FROM cur
   WHERE variable = 'HOUSING_STARTS' AND value IS NOT NULL
     AND date BETWEEN DATE '2021-11-20' AND DATE '2026-11-20'
  UNION ALL
  SELECT 'sentiment', date, value, ingested_at FROM cur
   WHERE variable = 'CONSUMER_SENTIMENT' AND value IS NOT NULL
     AND date BETWEEN DATE '2021-11-20' AND DATE '2026-11-20'
  UNION ALL
  SELECT 'breakeven', date, value / 100, ingested_at FROM cur
   WHERE variable = 'INFLATION_EXPECTATIONS_10Y' AND value IS NOT NULL
     AND date BETWEEN DATE '2021-11-20' AND DATE '2026-11-20'),
r AS (SELECT *, row_number() OVER (PARTITION BY series, date
                                   ORDER BY ingested_at DESC, value DESC NULLS LAST) AS rn FROM s)
SELECT series, date, value FROM r WHERE rn = 1
"""

FED_RATE_CHANGES_SQL = f"""
WITH s AS (SELECT date, value AS rate FROM ({STAGE_MACRO_SERIES_SQL})
           WHERE series = 'fed_funds' AND value IS NOT NULL)
SELECT date, rate, lag(rate) OVER (ORDER BY date) AS prev_rate,
       rate - lag(rate) OVER (ORDER BY date) AS rate_change
FROM s
"""

CPI_CHANGES_SQL = f"""
WITH s AS (SELECT date, value AS cpi_index FROM ({STAGE_MACRO_SERIES_SQL})
           WHERE series = 'cpi' AND value IS NOT NULL),
l AS (SELECT *, lag(cpi_index) OVER (ORDER BY date) AS prev_cpi FROM s)
SELECT date, cpi_index, prev_cpi, (cpi_index - prev_cpi) / nullif(prev_cpi, 0) AS cpi_mom_change
FROM l
"""

YIELD_CURVE_SQL = f"""
WITH s AS ({STAGE_MACRO_SERIES_SQL}),
t AS (SELECT date, value AS treasury_10y FROM s WHERE series = 'treasury_10y'),
f AS (SELECT date, value AS fed_funds_rate FROM s WHERE series = 'fed_funds')
SELECT t.date, treasury_10y, fed_funds_rate, treasury_10y - fed_funds_rate AS curve_spread,
       coalesce(treasury_10y - fed_funds_rate < 0, false) AS is_inverted
FROM t JOIN f ON t.date = f.date
"""

YIELD_CURVE_FLIPS_SQL = f"""
WITH c AS ({YIELD_CURVE_SQL}),
l AS (SELECT date, curve_spread, is_inverted,
             lag(is_inverted) OVER (ORDER BY date) AS prev_inverted FROM c)
SELECT date, curve_spread, is_inverted, prev_inverted,
       CASE WHEN is_inverted THEN 'INVERSION_START' ELSE 'INVERSION_END' END AS flip_event
FROM l WHERE prev_inverted IS NOT NULL AND prev_inverted <> is_inverted
"""

CURRENT_VERSION_SERIES_SQL = """
WITH r AS (SELECT geo_id, date, value,
                  row_number() OVER (PARTITION BY geo_id, date
                                     ORDER BY ingested_at DESC, value DESC NULLS LAST) AS rn
           FROM macro_points
           WHERE variable = 'Z1_FL073161113.Q' AND effective_end IS NULL
             AND date BETWEEN DATE '2016-11-20' AND DATE '2026-11-20')
SELECT geo_id, date, value FROM r WHERE rn = 1
"""

UNEMPLOYMENT_SERIES_SQL = """
WITH r AS (SELECT geo_id, variable, date, value, series_title,
                  row_number() OVER (PARTITION BY geo_id, variable, date
                                     ORDER BY ingested_at DESC, value DESC NULLS LAST) AS rn
           FROM macro_points
           WHERE effective_end IS NULL
             AND lower(series_title) LIKE '%unemployment rate%'
             AND lower(series_title) NOT LIKE '%not seasonally%')
SELECT geo_id, variable, date, value, series_title FROM r WHERE rn = 1
"""

CATALOG_SEARCH_SQL = """
SELECT DISTINCT variable, series_title FROM macro_points
WHERE lower(series_title) LIKE '%unemployment%'
"""

REGIONAL_UNEMPLOYMENT_CHANGES_SQL = f"""
WITH u AS (SELECT * FROM ({UNEMPLOYMENT_SERIES_SQL}) WHERE value IS NOT NULL),
l AS (SELECT geo_id, variable, date, value,
             lag(value) OVER (PARTITION BY geo_id, variable ORDER BY date) AS prev_value FROM u)
SELECT geo_id, variable, date, value, prev_value, value - prev_value AS change FROM l
"""

LATEST_LEVELS_SQL = """
WITH r AS (SELECT variable, date, value,
                  row_number() OVER (PARTITION BY variable
                                     ORDER BY date DESC, ingested_at DESC, value DESC NULLS LAST) AS rn
           FROM macro_points WHERE effective_end IS NULL AND geo_id = 'country/USA')
SELECT variable, date, value FROM r WHERE rn = 1 AND value IS NOT NULL
"""

GDP_CHANGES_SQL = f"""
WITH s AS (SELECT date, value AS gdp FROM ({STAGE_MACRO_SERIES_SQL}) WHERE series = 'gdp'),
l AS (SELECT *, lag(gdp) OVER (ORDER BY date) AS prev_gdp FROM s)
SELECT date, gdp, prev_gdp,
  round((gdp - prev_gdp) / nullif(prev_gdp, 0) * 100, 2) AS qoq_growth_pct,
  coalesce(gdp < prev_gdp, false) AS is_contraction
FROM l
"""

SENTIMENT_CHANGES_SQL = f"""
WITH s AS (SELECT date, value AS sentiment FROM ({STAGE_MACRO_SERIES_SQL})
           WHERE series = 'sentiment'),
l AS (SELECT *, lag(sentiment) OVER (ORDER BY date) AS prev_sentiment FROM s)
SELECT date, sentiment, prev_sentiment,
  round(sentiment - prev_sentiment, 1) AS mom_change,
  CASE WHEN sentiment - prev_sentiment <= -5 THEN 'SHARP_DROP'
       WHEN sentiment - prev_sentiment >= 5 THEN 'SHARP_RISE' END AS sentiment_event
FROM l
"""

MACRO_TOPIC_FACTS_SQL = f"""
WITH s AS ({STAGE_MACRO_SERIES_SQL}),
t AS (SELECT CASE series WHEN 'fed_funds' THEN 'rates' ELSE series END AS topic, date,
             value AS level, NULL AS change, NULL AS warning
      FROM s WHERE series IN ('fed_funds', 'housing', 'breakeven') AND value IS NOT NULL
      UNION ALL
      SELECT 'cpi', date, cpi_index, cpi_mom_change, NULL FROM ({CPI_CHANGES_SQL})
      WHERE cpi_mom_change IS NOT NULL
      UNION ALL
      SELECT 'gdp', date, gdp, qoq_growth_pct, is_contraction FROM ({GDP_CHANGES_SQL})
      UNION ALL
      SELECT 'sentiment', date, sentiment, mom_change, NULL FROM ({SENTIMENT_CHANGES_SQL})
      UNION ALL
      SELECT 'curve', date, curve_spread, NULL, is_inverted FROM ({YIELD_CURVE_SQL})),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY date DESC) AS rn FROM t)
SELECT topic, date, level, change, warning FROM r WHERE rn = 1
"""
