"""Sections, prompts, contexts and stored tables keep everything they are given."""

from __future__ import annotations

import json
import tempfile

import pytest

from signalyard.operators import chat as C
from signalyard.operators import feed as G
from signalyard.operators import staging as S
from signalyard.plans import ingest, macro, prices
from signalyard.sources import filings as SF
from signalyard.sources.tables import read_table

# Made-up filing text.
LONG = "Demand may weaken. " * 6000 + "The last risk is rain."
FILING = f"""Annual report
Item 1A. Risk Factors 12
Item 7. Management\u2019s Discussion 30
ITEM\u00a01. BUSINESS
We make umbrellas. See Item 8 for details.
Item 1A. Risk Factors
{LONG}
Item 7. Management\u2019s Discussion and Analysis
Sales grew, as Item 1A explains.
Item 8. Statements
None."""


def test_narratives_come_whole_with_the_price(spark):
    changes = spark.createDataFrame([("T", "2026-11-20", 12.5, -1.25)],
                                    "ticker string, date string, close_price double, change_pct double")
    told = spark.createDataFrame(
        [("T", "10-K", None, "a1", "calm", "sales", "outlook", LONG)],
        "ticker string, form_type string, filing_date date, accession_number string, "
        "management_tone string, revenue_narrative string, guidance_narrative string, "
        "risk_narrative string")
    names = spark.createDataFrame([("T", "Tent Co")], "ticker string, company_name string")
    price, filing = (r["line"] for r in C.ticker_facts(
        changes.withColumn("date", changes["date"].cast("date")), told, names).orderBy("ord").collect())
    assert "Tent Co" in price and "12.50" in price and "-1.25" in price
    assert filing.endswith("The last risk is rain.") and "calm" in filing and "outlook" in filing


def test_curve_summary_states_the_spread(spark):
    flips = spark.createDataFrame([("2026-01-05", "INVERSION_START", -0.0025)],
                                  "date string, flip_event string, curve_spread double")
    row = G.signal_yield_curve(flips.withColumn("date", flips["date"].cast("date"))).first()
    assert "-0.25 percentage points" in row["summary"] and row["magnitude"] == -0.25


def test_second_runs_find_nothing_new(spark, sf001):
    store = tempfile.mkdtemp(prefix="store-")
    first = ingest.filing_summary_ingest(spark, sf001, store=store).count()
    assert first > 0 and ingest.filing_summary_ingest(spark, sf001, store=store).count() == first
    raw = spark.read.parquet(f"{store}/summary_responses")
    assert raw.count() == raw.select("response_id").distinct().count()
    for job in (ingest.quote_ingest_upsert, ingest.macro_conform, ingest.filing_metadata_ingest):
        once = sorted(map(str, job(spark, sf001, store=store).collect()))
        assert once and sorted(map(str, job(spark, sf001, store=store).collect())) == once


def test_submission_lists(spark):
    """Made-up lists with short arrays, an odd form, an empty accession and a
    failed fetch."""
    body = json.dumps({"name": "Tent Co", "filings": {"recent": {
        "form": ["10-k", "8-K", "10-Q", "10-Q"], "accessionNumber": ["1-26-1", "1-26-2", "", "1-26-4"],
        "filingDate": ["2026-13-01", "2026-01-01"], "reportDate": [], "primaryDocument": ["a.htm"]}}})
    rows = [("0000000012", "T", 200, body), ("0000000012", "T", 200, "<html>"),
            ("0000000012", "T", 503, body), ("0000000012", "T", 200, '{"name": "x"}')]
    payloads = spark.createDataFrame(rows, "cik string, ticker string, http_status int, body string")
    got = [(r["accession_number"], r["form_type"], r["filing_date"], r["primary_doc_url"]) for r in
           SF.filings_parse(SF.usable_submissions(payloads), archive="u/").collect()]
    assert got == [("1-26-1", "10-k", None, "u/12/1261/a.htm"), ("1-26-4", "10-Q", None, "u/12/1264/")]


def test_current_places(spark, sf001):
    got = macro.current_geographies(spark, sf001).collect()
    table = spark.read.parquet(f"{sf001}/geographies.parquet").collect()
    assert sorted(map(tuple, got)) == sorted({(r["geo_id"], r["geo_name"]) for r in table
                                              if r["effective_end"] is None and r["level"] == "State"})


@pytest.mark.parametrize("job", [prices.daily_returns, prices.anomaly_scores])
def test_close_jobs_read_closes_only(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert len(scan) == 1 and "post-market_close_adjusted" in scan[0] and "nasdaq_volume" not in scan[0]


def test_macro_series_come_from_one_scan(spark, sf001):
    table = spark.read.parquet(f"{sf001}/macro_points.parquet")
    import datetime as dt
    plan = S.stage_macro_series(table, dt.date(2026, 11, 20))._jdf.queryExecution().executedPlan()
    assert plan.toString().count("FileScan") == 1
