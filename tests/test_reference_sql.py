"""Each job equals its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from signalyard.operators import feed as G
from signalyard.plans import assistant, documents, feed, ingest, lookups, macro, prices, quality
from signalyard.plans import studies
from signalyard.plans.feed import SignalBuild
from tests.helpers import assert_same_rows, duck

CASES = [
    (prices.vendor_ohlcv_pivot, prices.OHLCV_PANEL_SQL),
    (prices.daily_returns, prices.DAILY_RETURNS_SQL),
    (prices.rolling_volatility, prices.ROLLING_VOLATILITY_SQL),
    (prices.anomaly_scores, prices.ANOMALY_SCORES_SQL),
    (prices.rsi_14, prices.RSI_14_SQL),
    (prices.ma_crossover, prices.MA_CROSSOVER_SQL),
    (prices.drawdown, prices.DRAWDOWN_SQL),
    (prices.sector_rotation, prices.SECTOR_ROTATION_SQL),
    (prices.volume_baseline, prices.VOLUME_BASELINE_SQL),
    (macro.stage_macro_series, macro.STAGE_MACRO_SERIES_SQL),
    (macro.fed_rate_changes, macro.FED_RATE_CHANGES_SQL),
    (macro.cpi_changes, macro.CPI_CHANGES_SQL),
    (macro.yield_curve, macro.YIELD_CURVE_SQL),
    (macro.yield_curve_flips, macro.YIELD_CURVE_FLIPS_SQL),
    (macro.current_version_series, macro.CURRENT_VERSION_SERIES_SQL),
    (macro.unemployment_series, macro.UNEMPLOYMENT_SERIES_SQL),
    (macro.catalog_search, macro.CATALOG_SEARCH_SQL),
    (macro.regional_unemployment_changes, macro.REGIONAL_UNEMPLOYMENT_CHANGES_SQL),
    (macro.latest_levels, macro.LATEST_LEVELS_SQL),
    (macro.gdp_changes, macro.GDP_CHANGES_SQL),
    (macro.sentiment_changes, macro.SENTIMENT_CHANGES_SQL),
    (lookups.signal_heatmap, feed.SIGNAL_HEATMAP_SQL),
    (lookups.macro_history, lookups.MACRO_HISTORY_SQL),
    (lookups.macro_events, lookups.MACRO_EVENTS_SQL),
    (lookups.ticker_snapshot, lookups.TICKER_SNAPSHOT_SQL),
    (lookups.contraction_summary, lookups.CONTRACTION_SUMMARY_SQL),
    (lookups.liquidity_metrics, lookups.LIQUIDITY_METRICS_SQL),
    (assistant.route_questions, assistant.ROUTE_QUESTIONS_SQL),
    (quality.check_unique, quality.CHECK_UNIQUE_SQL),
    (quality.check_freshness, quality.CHECK_FRESHNESS_SQL),
    (documents.chunk_sections, documents.CHUNK_SECTIONS_SQL),
    (ingest.quarantine_errors, ingest.QUARANTINE_ERRORS_SQL),
    (lookups.price_history, lookups.PRICE_HISTORY_SQL),
    (lookups.latest_price_change, lookups.LATEST_PRICE_CHANGE_SQL),
    (lookups.top_movers, lookups.TOP_MOVERS_SQL),
    (lookups.top_volatility, lookups.TOP_VOLATILITY_SQL),
    (lookups.latest_cross_section, lookups.LATEST_CROSS_SECTION_SQL),
    (lookups.anomaly_history, lookups.ANOMALY_HISTORY_SQL),
    (lookups.anomaly_activity, lookups.ANOMALY_ACTIVITY_SQL),
    (lookups.period_return, lookups.PERIOD_RETURN_SQL),
    (lookups.latest_close, lookups.LATEST_CLOSE_SQL),
    (lookups.inversion_summary, lookups.INVERSION_SUMMARY_SQL),
    (lookups.recent_runs, lookups.RECENT_RUNS_SQL),
    (lookups.run_status_summary, lookups.RUN_STATUS_SUMMARY_SQL),
    (lookups.table_freshness, lookups.TABLE_FRESHNESS_SQL),
    (ingest.quote_ingest_upsert, ingest.QUOTE_INGEST_UPSERT_SQL),
    (ingest.macro_conform, ingest.MACRO_CONFORM_SQL),
    (ingest.run_log_fold, ingest.RUN_LOG_FOLD_SQL),
    (ingest.mark_text_ingested, ingest.MARK_TEXT_INGESTED_SQL),
    (ingest.upsert_filings, ingest.UPSERT_FILINGS_SQL),
    (ingest.upsert_sectors, ingest.UPSERT_SECTORS_SQL),
    (ingest.issuer_lookup, ingest.ISSUER_LOOKUP_SQL),
    (ingest.source_fallback, ingest.SOURCE_FALLBACK_SQL),
    (ingest.quotes_for_date, ingest.QUOTES_FOR_DATE_SQL),
    (ingest.fred_observation_ingest, ingest.FRED_OBSERVATION_INGEST_SQL),
    (documents.section_chunk_counts, documents.SECTION_CHUNK_COUNTS_SQL),
    (documents.reassemble_sections, documents.REASSEMBLE_SECTIONS_SQL),
    (documents.pending_text, documents.PENDING_TEXT_SQL),
    (documents.pending_summaries, documents.PENDING_SUMMARIES_SQL),
    (macro.macro_topic_facts, macro.MACRO_TOPIC_FACTS_SQL),
    (studies.signal_backtest, studies.SIGNAL_BACKTEST_SQL),
    (studies.explained_anomalies, studies.EXPLAINED_ANOMALIES_SQL),
    (ingest.retry_queue, ingest.RETRY_QUEUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    n = assert_same_rows(job(spark, sf001), duck(sf001), sql)
    assert n > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same_rows(job(spark, odd), duck(odd), sql)


FEED_NUMBERS = ["date", "signal_type", "entity", "magnitude", "salience_score"]


def _price_rows(b: SignalBuild):
    return G.signal_feed([G.signal_stock_anomaly(b.scores),
                          G.price_indicator_signals(b.indicators)]).select(*FEED_NUMBERS)


def _macro_rows(b: SignalBuild):
    branches = b.branches()
    return G.signal_feed([branches[t] for t in (
        "FED_RATE_CHANGE", "CPI_CHANGE", "SECTOR_ROTATION", "YIELD_CURVE", "GDP_CONTRACTION",
        "SENTIMENT_SHIFT")]).select(*FEED_NUMBERS)


@pytest.mark.parametrize("rows,sql", [(_price_rows, feed.PRICE_SIGNAL_ROWS_SQL),
                                      (_macro_rows, feed.MACRO_SIGNAL_ROWS_SQL)],
                         ids=["price_signals", "macro_signals"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_rows_match_reference_sql_but_the_summary(spark, data_root, rows, sql, folder):
    path = f"{data_root}/{folder}"
    assert assert_same_rows(rows(SignalBuild(spark, path)), duck(path), sql) > 0


# Metric jobs whose label or interpretation is free text: the other columns.
VALUE_CASES = [
    (lookups.market_breadth, lookups.MARKET_BREADTH_VALUES_SQL, ["date", "metric_id", "value"]),
    (lookups.term_structure_metrics, lookups.TERM_STRUCTURE_VALUES_SQL,
     ["metric_id", "value", "interpretation"]),
    (lookups.macro_spread_metrics, lookups.MACRO_SPREAD_VALUES_SQL,
     ["metric_id", "value", "interpretation"]),
]


@pytest.mark.parametrize("job,sql,cols", VALUE_CASES, ids=[c[0].__name__ for c in VALUE_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_metric_values_match_reference_sql(spark, data_root, job, sql, cols, folder):
    path = f"{data_root}/{folder}"
    assert assert_same_rows(job(spark, path).select(*cols), duck(path), sql) > 0
