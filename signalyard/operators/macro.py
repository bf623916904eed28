"""Macro signals: changes, growth, events and the yield curve.

Each operator takes a long frame keyed by a series key (``keys``) plus
``date`` and orders within each series, so many countries, regions or
series run in parallel in one plan instead of one unpartitioned window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _w(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("date") if keys else Window.orderBy("date")


def _prev(value: str, keys: Sequence[str]) -> Column:
    return F.lag(value).over(_w(keys))


def fed_rate_changes(series: DataFrame, keys: Sequence[str] = ("series",),
                     value: str = "value") -> DataFrame:
    """Change of the policy rate from its previous non-NULL observation."""
    rows = series.where(F.col(value).isNotNull()).select(
        *keys, "date", F.col(value).alias("rate"))
    return (rows.withColumn("prev_rate", _prev("rate", keys))
                .withColumn("rate_change", F.col("rate") - F.col("prev_rate")))


def cpi_changes(series: DataFrame, keys: Sequence[str] = ("series",),
                value: str = "value") -> DataFrame:
    """Fractional month-over-month change of an index, NULL after a zero."""
    rows = series.where(F.col(value).isNotNull()).select(
        *keys, "date", F.col(value).alias("cpi_index"))
    return (rows.withColumn("prev_cpi", _prev("cpi_index", keys))
                .withColumn("cpi_mom_change",
                            F.try_divide(F.col("cpi_index") - F.col("prev_cpi"),
                                         F.nullif(F.col("prev_cpi"), F.lit(0.0)))))


def gdp_changes(series: DataFrame, keys: Sequence[str] = ("series",),
                value: str = "value") -> DataFrame:
    """Quarter-over-quarter growth in percent (rounded to 2) and a
    contraction flag on the unrounded levels, false on the first row."""
    rows = series.select(*keys, "date", F.col(value).alias("gdp"))
    growth = F.try_divide(F.col("gdp") - F.col("prev_gdp"),
                          F.nullif(F.col("prev_gdp"), F.lit(0.0))) * 100.0
    return (rows.withColumn("prev_gdp", _prev("gdp", keys))
                .withColumn("qoq_growth_pct", F.round(growth, 2))
                .withColumn("is_contraction",
                            F.coalesce(F.col("gdp") < F.col("prev_gdp"), F.lit(False))))


def sentiment_changes(series: DataFrame, points: float = 5.0,
                      keys: Sequence[str] = ("series",), value: str = "value") -> DataFrame:
    """Monthly change (rounded to 1) and sharp moves of ``points`` or more,
    judged on the unrounded difference."""
    rows = series.select(*keys, "date", F.col(value).alias("sentiment"))
    diff = F.col("sentiment") - F.col("prev_sentiment")
    event = (F.when(diff <= -points, F.lit("SHARP_DROP"))
              .when(diff >= points, F.lit("SHARP_RISE")))
    return (rows.withColumn("prev_sentiment", _prev("sentiment", keys))
                .withColumn("mom_change", F.round(diff, 1))
                .withColumn("sentiment_event", event))


def yield_curve(long_rate: DataFrame, policy_rate: DataFrame,
                keys: Sequence[str] = ()) -> DataFrame:
    """Spread of the long yield over the policy rate on common dates.

    Both inputs carry (keys..., date, value); the join is an inner equi-join
    on (keys..., date). NULL values are kept, so the spread may be NULL; a
    NULL spread is not inverted.
    """
    lr = long_rate.select(*keys, "date", F.col("value").alias("treasury_10y"))
    pr = policy_rate.select(*keys, "date", F.col("value").alias("fed_funds_rate"))
    curve = lr.join(pr, [*keys, "date"], "inner")
    spread = F.col("treasury_10y") - F.col("fed_funds_rate")
    return (curve.withColumn("curve_spread", spread)
                 .withColumn("is_inverted",
                             F.coalesce(F.col("curve_spread") < 0, F.lit(False))))


def yield_curve_flips(curve: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Only the dates where the inversion flag changes; never the first."""
    prev = _prev("is_inverted", keys)
    flips = (curve.withColumn("prev_inverted", prev)
                  .where(F.col("prev_inverted").isNotNull()
                         & (F.col("prev_inverted") != F.col("is_inverted"))))
    event = F.when(F.col("is_inverted"), F.lit("INVERSION_START")).otherwise(
        F.lit("INVERSION_END"))
    return flips.select(*keys, "date", "curve_spread", "is_inverted",
                        "prev_inverted", event.alias("flip_event"))


def series_changes(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Change from the previous non-NULL value of every series at once."""
    rows = series.where(F.col("value").isNotNull())
    return (rows.withColumn("prev_value", _prev("value", keys))
                .withColumn("change", F.col("value") - F.col("prev_value")))
