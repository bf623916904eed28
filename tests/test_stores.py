"""Jobs that keep tables between runs: incremental loads, published
relations, price bars and the alert log."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile

from pyspark.sql import functions as F

from signalyard.operators import upsert as W
from signalyard.plans import daily, feed, ingest, macro, prices
from signalyard.sources.tables import read_table


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_two_loads_lead_to_the_table_of_one(spark, sf001):
    store = tempfile.mkdtemp(prefix="store-")
    report = {(r["store"], r["load"]): r for r in ingest.store_refresh(spark, sf001, store=store).collect()}
    whole = {"prices": ingest.quote_ingest_upsert(spark, sf001),
             "macro": ingest.macro_conform(spark, sf001),
             "observations": ingest.fred_observation_ingest(spark, sf001)}
    assert len(report) == 6
    for name, table in whole.items():
        first, second = report[name, 1], report[name, 2]
        assert first["keys_replaced"] == 0 and first["keys_added"] == first["row_count"] > 0
        assert first["keys_added"] + second["keys_added"] == second["row_count"] == table.count()
        assert rows(W.stored_months(spark, f"{store}/{name}", table.schema)) == rows(table)
    again = ingest.store_refresh(spark, sf001, store=store)
    assert again.agg(F.sum("keys_added")).first()[0] == 0
    for name, table in whole.items():
        assert rows(W.stored_months(spark, f"{store}/{name}", table.schema)) == rows(table)


def test_a_load_touches_only_its_months(spark):
    path = f"{tempfile.mkdtemp(prefix='store-')}/prices"
    columns = ("ticker string, date date, source string, open_price double, high_price double, low_price "
               "double, close_price double, volume long, query_id string, ingested_at timestamp_ntz")
    quote = lambda month, day, close, at: ("A", dt.date(2026, month, day), "s", None, None, None, close, 1, "q",
                                           dt.datetime(2026, 12, at))
    load = lambda *quotes: W.merge_months(path, spark.createDataFrame(list(quotes), columns), W.upsert_prices,
                                          W.PRICE_KEYS)
    files = lambda month: set(glob.glob(f"{path}/month=2026-{month:02d}/*/*.parquet"))
    load(quote(1, 5, 1.0, 1), quote(2, 5, 2.0, 1), quote(3, 5, 3.0, 1))
    before = {m: files(m) for m in (1, 2, 3)}
    got = load(quote(2, 5, 9.0, 2), quote(2, 6, 4.0, 2))
    assert files(1) == before[1] and files(3) == before[3] and files(2) > before[2]
    assert sorted(r["close_price"] for r in got.collect()) == [1.0, 3.0, 4.0, 9.0]
    after = files(2)
    assert load(quote(2, 5, 9.0, 2), quote(1, 5, 1.0, 1)).count() == 4
    assert files(2) == after and files(1) == before[1]


def test_relations_can_be_read_by_name(spark, sf001):
    listed = {r["relation"]: r for r in daily.publish_relations(spark, sf001).collect()}
    assert len(listed) == 25
    for name, job in {"rsi_14": prices.rsi_14, "daily_returns": prices.daily_returns,
                      "sector_rotation": prices.sector_rotation, "signal_feed": feed.signal_feed,
                      "gdp_changes": macro.gdp_changes, "yield_curve": macro.yield_curve}.items():
        want = job(spark, sf001)
        newest = want.agg(F.count(F.lit(1)), F.max("date")).first()
        assert (listed[name]["row_count"], listed[name]["latest_date"]) == tuple(newest)
        assert sorted(spark.table(name).columns) == sorted(want.columns)
    since = dt.date(2026, 11, 1)
    assert spark.sql("SELECT * FROM daily_returns WHERE date >= :since", args={"since": since}).count()


def alerts_by_loop(anomalies: list[tuple]) -> list[tuple]:
    sent: list[list] = []
    for ticker, at, price, severity in sorted(anomalies):
        if sent and sent[-1][0] == ticker and at - sent[-1][1] < dt.timedelta(hours=24):
            sent[-1][4] += 1
        else:
            sent.append([ticker, at, price, severity, 0])
    return sorted(map(tuple, sent), key=str)
