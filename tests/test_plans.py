"""Physical-plan properties that keep the jobs scalable: no fact table
funnels through one partition, Python runs only where it must, the price
panel shuffles once, filters and columns reach the scan, and topic payloads
are parsed once."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from signalyard.plans import feed, ingest, prices


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapGroupsInPandasWithState")


def test_feed_runs_no_python(spark, sf001):
    plan = plan_of(feed.signal_feed(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_price_chain_shuffles_once_with_pruned_scan(spark, sf001):
    plan = plan_of(prices.anomaly_scores(spark, sf001))
    assert len(re.findall(r"Exchange hashpartitioning\(ticker", plan)) == 1
    assert plan.count("Exchange") == 1
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "EqualTo(variable,post-market_close_adjusted)" in scan and "IsNotNull(value)" in scan
    assert "ReadSchema: struct<ticker:string,date:date,variable:string,value:double>" in scan


def test_topic_payload_is_parsed_once(spark, sf001):
    plan = plan_of(ingest.decode_ticks(spark, sf001))
    assert plan.count("from_json(") == 1
