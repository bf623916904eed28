"""What readers get from the feed: contexts, briefings, digests and details."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from signalyard.operators import chat as C
from signalyard.plans import assistant

DAY = dt.date(2025, 3, 10)


@pytest.fixture(scope="module")
def feed(spark):
    """A made-up feed: nine signals over three days, most salient last."""
    rows = [(DAY - dt.timedelta(days=i % 3), "CPI_CHANGE", f"e{i}", float(i), -1.5 * i, f"summary {i}")
            for i in range(9)]
    return spark.createDataFrame(rows, "date date, signal_type string, entity string, "
                                       "salience_score double, magnitude double, summary string")


def test_context_has_every_fact_of_a_question_in_order(spark):
    routes = spark.createDataFrame(
        [(1, 1, "topic", "gdp"), (1, 1, "ticker", "BB"), (1, 1, "ticker", "AA"), (1, 3, "topic", "none"),
         (2, 1, "topic", "gdp")], "conv_id long, turn int, kind string, tag string")
    facts = spark.createDataFrame(
        [("topic", "gdp", 0, "output"), ("ticker", "AA", 1, "AA filing"), ("ticker", "AA", 0, "AA price"),
         ("ticker", "BB", 0, "BB price"), ("topic", "AA", 0, "another kind")],
        "kind string, tag string, ord int, line string")
    got = sorted(map(tuple, C.question_context(routes, facts).collect()))
    assert got == [(1, 1, "AA price\nAA filing\nBB price\noutput", 4), (2, 1, "output", 1)]


def test_briefings_take_the_newest_then_most_salient(feed):
    got = {r["kind"]: r for r in C.signal_briefings(feed).collect()}
    order = [6, 3, 0, 7, 4, 1]
    for kind, (n, instruction) in C.BRIEFINGS.items():
        bullets = [f"- {DAY - dt.timedelta(days=i % 3)}: summary {i}" for i in order[:n]]
        assert got[kind]["signals"] == n
        assert got[kind]["prompt"] == instruction + "\n\n" + "\n".join(bullets)
    assert C.signal_briefings(feed.where("false")).collect() == []


def test_context_reads_a_written_feed(spark, sf0001, feed, tmp_path):
    feed.write.parquet(str(tmp_path / "feed"))
    rows = assistant.question_context(spark, sf0001, feed=str(tmp_path / "feed"))
    asked = assistant.route_questions(spark, sf0001).where("tag = 'signals'").select("conv_id", "turn")
    contexts = [r["context"] for r in rows.join(asked, ["conv_id", "turn"]).collect()]
    newest = "\n".join(f"- {DAY - dt.timedelta(days=i % 3)}: summary {i}" for i in [6, 3, 0, 7, 4])
    assert contexts and all(newest in c for c in contexts)


def test_every_signal_has_its_details(spark, sf0001):
    rows = assistant.signal_details(spark, sf0001).select("signal_type", "details").cache()
    assert rows.count() and rows.where(F.col("details").isNull()).count() == 0
    shown = {r["signal_type"]: set(r["details"]) for r in rows.dropDuplicates(["signal_type"]).collect()}
    assert {"close", "z_score", "daily_return"} <= shown["STOCK_ANOMALY"]
    assert shown["FED_RATE_CHANGE"] == {"rate", "prev_rate", "rate_change"}
