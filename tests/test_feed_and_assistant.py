"""Feed laws over the test tables, routing, metrics and the quality gate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from signalyard.operators import chat as C
from signalyard.operators import feed as G
from signalyard.plans import feed, quality
from signalyard.sources.tables import read_table


def test_feed_laws(spark, sf001):
    f = feed.signal_feed(spark, sf001)
    stats = f.agg(
        F.count_if(F.col("date").isNull() | F.col("signal_type").isNull()
                   | F.col("entity").isNull() | F.col("summary").isNull()).alias("nulls"),
        F.count_if(F.col("salience_score") < 0).alias("negative"),
        F.count_if(~F.col("signal_type").isin(list(G.SIGNAL_TYPES))).alias("unknown"),
        F.countDistinct("signal_type").alias("types")).first()
    assert stats["nulls"] == 0 and stats["negative"] == 0 and stats["unknown"] == 0
    assert stats["types"] == 11
    # The feed is published for parameterised SQL reads.
    n = spark.sql("SELECT count(*) FROM signal_feed WHERE date >= :d",
                  args={"d": dt.date(2026, 1, 1)}).first()[0]
    assert n > 0


def test_one_pass_indicator_signals_equal_the_branches(spark, sf001):
    b = feed.SignalBuild(spark, sf001)
    one = G.price_indicator_signals(b.indicators)
    three = G.signal_feed([G.signal_rsi(b.indicators), G.signal_crossover(b.indicators),
                           G.signal_drawdown(b.indicators)])
    assert one.exceptAll(three).count() == 0 and three.exceptAll(one).count() == 0


def test_signal_sector_lone_rank_once(spark):
    rows = [(dt.date(2026, 1, 1), "S1", 0.1, 1), (dt.date(2026, 1, 2), "S1", 0.2, 1),
            (dt.date(2026, 1, 2), "S2", 0.2, 1), (dt.date(2026, 1, 2), "S3", -0.1, 2)]
    rot = spark.createDataFrame(rows, "date date, sector string, avg_20d_return double, "
                                      "sector_rank int")
    out = G.signal_sector(rot).collect()
    assert len(out) == 4
    assert {r["entity"] for r in out if "lagging" in r["summary"]} == {"S3"}


def test_route_questions_by_symbol_name_and_topic(spark):
    # Made-up chat turns for the test.
    turns = spark.createDataFrame([
        (1, 1, "user", "How is MAPRA doing vs the Fed rate?  "),
        (1, 2, "assistant", "bdzk signal"),
        (2, 1, "user", "any yield curve inversion, or cpi?"),
        (3, 1, "user", "nothing to see"),
    ], "conv_id bigint, turn int, role string, text string")
    master = spark.createDataFrame([("BDZK", "Mapra Ne Group"), ("IX", "Ixy Fund")],
                                   "ticker string, company_name string")
    got = {(r["conv_id"], r["kind"], r["tag"]) for r in C.route_questions(turns, master).collect()}
    assert (1, "ticker", "BDZK") in got and (1, "topic", "rates") in got
    assert {(2, "topic", "curve"), (2, "topic", "cpi")} <= got
    assert not any(c == 3 for c, _, _ in got)
    # 'ix' appears nowhere in the first question.
    assert (1, "ticker", "IX") not in got


def test_quality_gate_finds_repeated_keys(spark, sf001):
    gate = quality.quality_gate(spark, sf001)
    rows = gate.collect()
    assert any(r["check_id"].startswith("daily_quotes.") and r["failed"] for r in rows)
    assert {r["gate_open"] for r in rows} == {False}
