"""Keyed writes: last write wins, NULL overwrites, replay changes nothing."""

from __future__ import annotations

import datetime as dt

from signalyard.operators import upsert as W
from signalyard.plans import ingest

T1 = dt.datetime(2026, 1, 1, 10)
T2 = dt.datetime(2026, 1, 2, 10)
SCHEMA = ("ticker string, date date, source string, open_price double, high_price double, "
          "low_price double, close_price double, volume bigint, query_id string, "
          "ingested_at timestamp_ntz")
D = dt.date(2026, 1, 1)


def test_latest_write_wins_and_null_overwrites(spark):
    rows = [("A", D, "y", 1.0, 1.0, 1.0, 10.0, 5, "q1", T1),
            ("A", D, "y", 1.0, 1.0, 1.0, None, None, "q2", T2),
            ("A", D, "y", 1.0, 1.0, 1.0, 10.0, 5, "q1", T1),
            (None, D, "y", 1.0, 1.0, 1.0, 3.0, 1, "q3", T2),
            ("a", D, "y", 2.0, 2.0, 2.0, 20.0, 7, "q1", T1)]
    quotes = spark.createDataFrame(rows, SCHEMA)
    out = {r["ticker"]: r for r in W.upsert_prices(W.empty_like(spark, quotes), quotes).collect()}
    assert set(out) == {"A", "a"}
    assert out["A"]["close_price"] is None and out["A"]["volume"] is None
    assert out["A"]["query_id"] == "q2"


def test_quote_ingest_replay_is_idempotent(spark, sf001):
    table = ingest.quote_ingest_upsert(spark, sf001)
    quotes = spark.read.parquet(f"{sf001}/daily_quotes.parquet").select(*table.columns)
    again = W.upsert_prices(table, quotes)
    both = W.upsert_prices(W.empty_like(spark, quotes), table.unionByName(quotes))
    base = sorted(map(tuple, table.collect()), key=str)
    assert sorted(map(tuple, again.collect()), key=str) == base
    assert sorted(map(tuple, both.collect()), key=str) == base


def test_filing_upsert_keeps_lineage_columns(spark):
    schema = "cik string, accession_number string, company_name string, query_id string, " \
             "text_ingested_at timestamp_ntz, ingested_at timestamp_ntz"
    target = spark.createDataFrame([("1", "a", "Old", "q0", T1, T1), ("1", "b", "B", "q0", None, T1)],
                                   schema)
    updates = spark.createDataFrame([("1", "a", "NEW", None, None, T2), ("2", "c", "C", "q9", None, T2)],
                                    schema)
    out = {r["accession_number"]: r for r in W.upsert_filings(target, updates).collect()}
    assert out["a"]["company_name"] == "NEW" and out["a"]["query_id"] == "q0"
    assert out["a"]["text_ingested_at"] == T1
    assert out["b"]["company_name"] == "B" and out["c"]["query_id"] == "q9"


def test_run_log_fold_first_and_last_event(spark):
    schema = ("event_id bigint, run_id string, dag_id string, task_id string, status string, "
              "tickers array<string>, row_count bigint, error_msg string, event_at timestamp_ntz")
    rows = [(1, "r", "d", "t", "running", None, 0, None, T1),
            (2, "r", "d", "t", "failed", None, 3, "x" * 900, T2),
            (2, "r", "d", "t", "failed", None, 3, "x" * 900, T2),
            (3, "r", "d", "u", "running", None, 0, None, T1)]
    out = {r["task_id"]: r for r in W.run_log_fold(spark.createDataFrame(rows, schema)).collect()}
    assert out["t"]["status"] == "failed" and len(out["t"]["error_msg"]) == 500
    assert out["t"]["started_at"] == T1 and out["t"]["completed_at"] == T2
    assert out["u"]["completed_at"] is None
