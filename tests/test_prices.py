"""Price indicators on small hand-built panels with edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from signalyard.operators import prices as P
from signalyard.operators import staging

D0 = dt.date(2024, 1, 1)


def panel(spark, closes, ticker="AAA"):
    rows = [(ticker, D0 + dt.timedelta(days=i), c, None, None, None, None)
            for i, c in enumerate(closes)]
    return spark.createDataFrame(
        rows, "ticker string, date date, close_price double, open_price double, "
              "high_price double, low_price double, volume double")


def by_date(df, col):
    return [r[col] for r in df.orderBy("date").collect()]


def test_returns_skip_null_closes_and_zero_previous(spark):
    out = P.daily_returns(panel(spark, [10.0, None, 0.0, 5.0, 6.0]))
    assert by_date(out, "prev_close") == [None, 10.0, 0.0, 5.0]
    rets = by_date(out, "daily_return")
    assert rets[0] is None and rets[1] == pytest.approx(-1.0) and rets[2] is None
    assert rets[3] == pytest.approx(0.2)


def test_volatility_excludes_current_row_and_needs_two_returns(spark):
    vol = P.rolling_volatility(P.daily_returns(panel(spark, [1.0, 2.0, 3.0, 6.0])))
    assert by_date(vol, "volatility_20d")[:3] == [None, None, None]
    avg = by_date(vol, "avg_return_20d")
    assert avg[2] == pytest.approx(1.0) and avg[3] == pytest.approx(0.75)


def test_flat_returns_score_zero_not_anomalous(spark):
    scores = P.anomaly_scores(P.rolling_volatility(P.daily_returns(
        panel(spark, [2.0 ** i for i in range(8)]))))
    assert set(by_date(scores, "z_score")) == {0.0}
    assert not any(by_date(scores, "is_anomaly"))


def test_missing_return_after_flat_prices_scores_zero(spark):
    rows = [("AAA", dt.date(2024, 1, d + 1), 5.0, None if d == 9 else 0.0) for d in range(10)]
    returns = spark.createDataFrame(rows, "ticker string, date date, close_price double, daily_return double")
    last = P.anomaly_scores(P.rolling_volatility(returns)).orderBy("date").collect()[-1]
    assert last["daily_return"] is None and last["z_score"] == 0.0 and not last["is_anomaly"]


def test_rsi_warm_up_and_flat_series(spark):
    out = P.rsi(panel(spark, [5.0] * 15))
    vals, states = by_date(out, "rsi_14"), by_date(out, "rsi_state")
    assert vals[:13] == [None] * 13 and states[:13] == ["NEUTRAL"] * 13
    assert vals[13:] == [100.0, 100.0] and states[13:] == ["OVERBOUGHT", "OVERBOUGHT"]


def test_rsi_oversold_and_in_range(spark):
    out = P.rsi(panel(spark, [100.0 - i for i in range(20)] + [100.0, 50.0]))
    vals = [v for v in by_date(out, "rsi_14") if v is not None]
    assert all(0 <= v <= 100 for v in vals)
    assert by_date(out, "rsi_state")[15] == "OVERSOLD"


def test_crossover_waits_for_row_200(spark):
    # Falling for 180 rows then rising: the fast mean crosses the slow one.
    closes = [300.0 - i for i in range(180)] + [120.0 + 3 * i for i in range(120)]
    out = P.ma_crossover(panel(spark, closes)).orderBy("date").collect()
    events = [(i, r["crossover_event"]) for i, r in enumerate(out) if r["crossover_event"]]
    assert events and all(i >= 199 for i, _ in events)
    assert events[0][1] == "GOLDEN_CROSS"


def test_drawdown_thresholds_are_inclusive(spark):
    out = P.drawdown(panel(spark, [100.0, 90.0, 80.0, 95.0, 0.0]))
    assert by_date(out, "drawdown_state") == [None, "CORRECTION", "BEAR", None, "BEAR"]


def test_drawdown_peak_leaves_the_frame(spark):
    out = P.drawdown(panel(spark, [100.0, 50.0, 50.0]), n=2)
    assert by_date(out, "high_52w") == [100.0, 100.0, 50.0]


def test_sector_rotation_ties_share_a_rank_and_index_is_excluded(spark):
    rows = [(t, D0 + dt.timedelta(days=i), c, None, None, None, None)
            for t, mult in (("A", 1.0), ("B", 1.0), ("C", 2.0), ("X", 3.0))
            for i, c in enumerate([10.0 * mult] * 20 + [11.0 * mult])]
    pnl = spark.createDataFrame(rows, "ticker string, date date, close_price double, "
                                      "open_price double, high_price double, low_price double, "
                                      "volume double")
    sectors = spark.createDataFrame([("A", "S1"), ("B", "S2"), ("C", "S3"), ("X", "Index")],
                                    "ticker string, sector string")
    out = P.sector_rotation(pnl, sectors, n=20).collect()
    assert {r["sector"] for r in out} == {"S1", "S2", "S3"}
    assert {r["sector_rank"] for r in out} == {1}


def test_results_ignore_partitioning(spark):
    closes = [100.0 + ((i * 37) % 11) - 5 for i in range(300)]
    base = panel(spark, closes, "T1").unionByName(panel(spark, closes[::-1], "T2"))
    a = P.price_indicators(base).orderBy("ticker", "date").collect()
    b = P.price_indicators(base.repartition(7).sortWithinPartitions("close_price")) \
        .orderBy("ticker", "date").collect()
    assert a == b


def test_one_pass_indicators_equal_the_separate_jobs(spark, sf001):
    from signalyard.plans import prices as plans
    one = plans.price_indicators(spark, sf001)
    sep = (plans.rsi_14(spark, sf001)
           .join(plans.ma_crossover(spark, sf001).drop("close_price"), ["ticker", "date"])
           .join(plans.drawdown(spark, sf001).drop("close_price"), ["ticker", "date"]))
    cols = ["ticker", "date", "close_price", "rsi_14", "rsi_state", "sma_50", "sma_200",
            "crossover_event", "high_52w", "drawdown_pct", "drawdown_state"]
    assert one.select(*cols).exceptAll(sep.select(*cols)).count() == 0
    assert one.count() == sep.count()


def test_price_panel_has_more_partitions_for_larger_tables(spark, monkeypatch):
    rows = spark.createDataFrame(
        [(f"T{i}", dt.date(2026, 1, 1 + d), "post-market_close_adjusted", float(i + d))
         for i in range(40) for d in range(10)],
        "ticker string, date date, variable string, value double")
    want = sorted(staging.ohlcv_pivot(rows, only="close_price").collect())
    monkeypatch.setattr(staging, "TASK_ROWS", 4)
    split = staging.ohlcv_pivot(rows, only="close_price")
    assert split.rdd.getNumPartitions() == 100
    assert sorted(split.collect()) == want and len(want) == 400
