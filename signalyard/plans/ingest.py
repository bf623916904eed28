"""Ingest jobs: land raw inputs into keyed tables under the checkpoint folder.

Each job reads raw tables of a data folder, merges them into its stored table
and returns the table's new version read back. ``store`` names the folder of
the stored tables, so that runs build on each other; without it a job starts
from an empty table in a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.columns import latest_per_key
from signalyard.operators import documents as D
from signalyard.operators import retries as R
from signalyard.operators import upsert as W
from signalyard.plans.common import NOW
from signalyard.session import scratch_path
from signalyard.sources import filings as SF
from signalyard.sources import macro as SM
from signalyard.sources import observations as SO
from signalyard.sources import quotes as SQ
from signalyard.sources import ticks as SK
from signalyard.sources.tables import read_table

PRICE_COLUMNS = ("ticker", "date", "source", "open_price", "high_price", "low_price",
                 "close_price", "volume", "query_id", "ingested_at")


def table_in(spark: SparkSession, store: str | None, name: str) -> str:
    return f"{store.rstrip('/')}/{name}" if store else scratch_path(spark, name)


def quote_ingest_upsert(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Fold every landed quote into the keyed prices table (last write per
    (ticker, date, source) wins) and write it."""
    quotes = read_table(spark, data_dir, "daily_quotes").select(*PRICE_COLUMNS)
    return W.merge_months(table_in(spark, store, "prices"), quotes, W.upsert_prices, W.PRICE_KEYS)


def fred_observation_ingest(spark: SparkSession, data_dir: str,
                            store: str | None = None) -> DataFrame:
    """Parse observation payloads, quarantine unusable fetches, and upsert
    the keyed observation rows."""
    payloads = read_table(spark, data_dir, "obs_payloads")
    errors = W.quarantine_rows(SO.unusable_payloads(payloads), "series_id", "fetch_observations",
                               "http_status", "body", "requested_at")
    W.append_errors(errors, table_in(spark, store, "ingest_errors"))
    table = W.merge_months(table_in(spark, store, "observations"), SO.observations_parse(payloads),
                         W.upsert_observations, W.MACRO_KEYS)
    return table.select("variable", "series_id", "geo_id", "date", "value", "source")


def macro_conform(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The four conformed national series, upserted into the raw macro table."""
    rows = SM.macro_conform([read_table(spark, data_dir, "macro_points")])
    return W.merge_months(table_in(spark, store, "raw_macro"), rows, W.upsert_macro,
                        W.MACRO_KEYS)


def run_log_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold task events into the run log and write it keyed (run, task)."""
    log = W.run_log_fold(read_table(spark, data_dir, "run_events"))
    return W.write_table(log, scratch_path(spark, "run_log"), ("run_id", "task_id"))


def quarantine_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed page and observation fetches appended to the error table."""
    errors = W.page_failures(read_table(spark, data_dir, "filing_pages")).unionByName(
        W.payload_failures(read_table(spark, data_dir, "obs_payloads")))
    path = scratch_path(spark, "ingest_errors")
    W.append_errors(errors, path)
    return spark.read.parquet(path)


def mark_text_ingested(spark: SparkSession, data_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """Stamp filings that have stored chunks."""
    out = W.mark_text_ingested(read_table(spark, data_dir, "filings"),
                               read_table(spark, data_dir, "filing_chunks"), now)
    return out.select("cik", "accession_number", "text_ingested_at")


# Filings refreshed by the stand-in metadata update.
REFRESH_FROM = dt.date(2026, 1, 1)


def upsert_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh recent filing metadata while keeping lineage and text stamps."""
    filings = read_table(spark, data_dir, "filings")
    updates = (filings.where(F.col("filing_date") >= F.lit(REFRESH_FROM))
                      .withColumn("company_name", F.upper("company_name"))
                      .withColumn("text_ingested_at", F.lit(None).cast("timestamp_ntz"))
                      .withColumn("query_id", F.lit(None).cast("string")))
    return W.upsert_filings(filings, updates).select(
        "cik", "accession_number", "company_name", "query_id", "text_ingested_at")


def upsert_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ticker-to-sector dimension into an empty table."""
    seed = read_table(spark, data_dir, "ticker_master").select("ticker", "sector")
    return W.upsert_sectors(spark.createDataFrame([], seed.schema), seed)


def filings_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filing rows of all usable submission lists."""
    return SF.filings_parse(SF.usable_submissions(read_table(spark, data_dir, "submission_payloads")))


def filing_metadata_ingest(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge the filings of all fetched submission lists into the filings table.

    The latest list wins per filing and refreshes its metadata; when its text
    was stored stays known. Failed fetches go to the error table."""
    payloads = read_table(spark, data_dir, "submission_payloads")
    usable = SF.usable_submissions(payloads)
    failed = payloads.join(usable.select("payload_id"), "payload_id", "left_anti")
    W.append_errors(W.quarantine_rows(failed, "cik", "fetch_submissions", "http_status", "body",
                                      "requested_at"), table_in(spark, store, "ingest_errors"))
    parsed = SF.filings_parse(usable, keep=("requested_at", "payload_id"))
    columns = [c for c in parsed.columns if c not in ("requested_at", "payload_id", "pos")]
    newest = latest_per_key(parsed, ["cik", "accession_number"], ["requested_at", "payload_id", "pos"])
    rows = newest.select(*columns, F.lit(None).cast("timestamp_ntz").alias("text_ingested_at"))
    key = ("cik", "accession_number")
    known = read_table(spark, data_dir, "filings").select(*rows.columns)

    def merge(stored: DataFrame, updates: DataFrame) -> DataFrame:
        base = W.upsert(known, stored, key, keep_from_target=("text_ingested_at",))
        return W.upsert(base, updates, key, keep_from_target=("text_ingested_at",))

    table = W.merge_into(table_in(spark, store, "filings"), rows, merge, key)
    return table.select(*key, "ticker", "company_name", "form_type", "filing_date", "report_date",
                        "primary_doc_url", "text_ingested_at")


def source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, quotes of the best-priority source that delivered."""
    return SQ.source_fallback(read_table(spark, data_dir, "daily_quotes"))


# Target window of the as-of quote match.
TARGETS_FROM = dt.date(2025, 11, 24)
TARGETS_TO = dt.date(2026, 11, 20)


def quotes_for_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's quote for every weekday target, falling back to a
    nearby fetched day."""
    quotes = read_table(spark, data_dir, "daily_quotes")
    primary = SQ.dedupe_quotes(quotes.where(F.col("source") == "yfinance"))
    targets = SQ.weekday_targets(quotes, TARGETS_FROM, TARGETS_TO)
    return SQ.quotes_for_date(primary, targets)


def issuer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filing tickers mapped to ten-digit issuer ids."""
    return SF.issuer_lookup(read_table(spark, data_dir, "filings"),
                            read_table(spark, data_dir, "ticker_master"))


def decode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick rows of the price topic."""
    return SK.decode_ticks(read_table(spark, data_dir, "tick_messages")).drop("payload")


def encode_quote_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed JSON messages for the stored quotes."""
    quotes = read_table(spark, data_dir, "daily_quotes").select(*PRICE_COLUMNS)
    return SK.encode_quote_messages(W.upsert_prices(W.empty_like(spark, quotes), quotes))


# -- filings text and summaries ------------------------------------------------

def filing_text_ingest(spark: SparkSession, data_dir: str, now: dt.datetime = NOW,
                       size: int = 6000, store: str | None = None) -> DataFrame:
    """Fetched pages -> cleaned text -> sections -> chunks; chunks upserted
    into the chunk table and the filings stamped. Failed fetches are
    quarantined and the rest continue. Returns the new chunk table."""
    pages = read_table(spark, data_dir, "filing_pages")
    W.append_errors(W.page_failures(pages), table_in(spark, store, "ingest_errors"))
    sections = D.extract_sections(D.html_to_text(newest_pages(pages)))
    chunks = D.chunk_sections(sections, size).withColumn(
        "ingested_at", F.lit(now).cast("timestamp_ntz"))
    # Written first: pages are parsed once for the table and the stamps.
    fresh = W.write_table(chunks, scratch_path(spark, "new_chunks"))
    kept = read_table(spark, data_dir, "filing_chunks")
    table = W.merge_into(table_in(spark, store, "filing_chunks"), fresh,
                         lambda stored, new: W.upsert_chunks(W.upsert_chunks(kept, stored), new),
                         ("accession_number", "section", "chunk_ix"))
    stamped = W.mark_text_ingested(read_table(spark, data_dir, "filings"), fresh, now)
    W.write_table(stamped, table_in(spark, store, "stamped_filings"), ("cik", "accession_number"))
    return table


def newest_pages(pages: DataFrame) -> DataFrame:
    """The newest successful fetch of each filing's page. It is chosen by time
    alone, so that only one page's text per filing is read on."""
    good = pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())
    best = good.groupBy("accession_number").agg(F.max_by(
        F.struct("url", "html"), F.struct("fetched_at", F.xxhash64("html"))).alias("p"))
    return best.select("accession_number", "p.url", "p.html")


def _summaries(spark: SparkSession, data_dir: str, store: str, fresh: DataFrame) -> DataFrame:
    """Keep raw responses, then parse and merge those of the filings they are for."""
    path = f"{store}/summary_responses"
    fresh.write.mode("append").parquet(path)
    raw = spark.read.schema(fresh.schema).parquet(path)
    return W.merge_into(f"{store}/summaries", D.summary_rows(raw, read_table(spark, data_dir, "filings")),
                        W.upsert_summaries, ("accession_number",))


def _kept_responses(spark: SparkSession, store: str, like: DataFrame) -> DataFrame:
    try:
        return spark.read.schema(like.schema).parquet(f"{store}/summary_responses")
    except AnalysisException:
        return W.empty_like(spark, like)


def filing_summary_ingest(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Store the raw model responses that are new, parse them and merge one
    row per filing into the summaries table. A second run finds nothing new."""
    store = store or scratch_path(spark, "summary_store")
    responses = read_table(spark, data_dir, "summary_responses")
    known = _kept_responses(spark, store, responses)
    return _summaries(spark, data_dir, store, responses.join(
        known.select("response_id"), "response_id", "left_anti").select(*responses.columns))


def summarize_filings(spark: SparkSession, data_dir: str, complete: D.Completion | None = None,
                      model: str = "extractive-v1", now: dt.datetime = NOW,
                      store: str | None = None) -> DataFrame:
    """Incremental batch inference: every filing with text and no summary
    gets one completion of its prompt. Responses are stored before they are
    parsed, failed completions go to the error table and are asked again in
    the next run. Returns the summaries of this run's filings."""
    store = store or scratch_path(spark, "summary_store")
    filings = read_table(spark, data_dir, "filings")
    responses = read_table(spark, data_dir, "summary_responses")
    known = responses.unionByName(_kept_responses(spark, store, responses))
    pending = D.pending_summaries(filings, known, limit=None).select("accession_number")
    chunks = read_table(spark, data_dir, "filing_chunks").join(pending, "accession_number",
                                                               "left_semi")
    prompts = D.summary_prompts(D.reassemble_sections(chunks), filings)
    answers = W.write_table(D.complete_prompts(prompts, complete or D.extractive_completion, model,
                                               now), scratch_path(spark, "completions"))
    failed = answers.where("error_msg is not null").withColumn("status", F.lit(None).cast("int"))
    W.append_errors(W.quarantine_rows(failed, "accession_number", "complete", "status",
                                      "response_text", "responded_at", F.col("error_msg")),
                    f"{store}/ingest_errors")
    fresh = answers.where("error_msg is null").select(*responses.columns)
    table = _summaries(spark, data_dir, store, fresh)
    return table.join(fresh.select("accession_number"), "accession_number", "left_semi")


# -- retries and incremental loads ---------------------------------------------

def retry_queue(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Every fetch or model completion whose newest attempt failed. Empty
    completions are also appended to the error table, as failed fetches are
    when they are ingested."""
    observations = SO.with_parsed_body(read_table(spark, data_dir, "obs_payloads")).drop("__obs")
    lists = read_table(spark, data_dir, "submission_payloads")
    pages = read_table(spark, data_dir, "filing_pages")
    answers = read_table(spark, data_dir, "summary_responses")
    empty = ~F.coalesce("response_text", F.lit("")).rlike(r"\S")
    failed = answers.where(empty).withColumn("status", F.lit(None).cast("int"))
    W.append_errors(W.quarantine_rows(failed, "accession_number", "complete", "status",
                                      "response_text", "responded_at", F.lit("empty response")),
                    table_in(spark, store, "ingest_errors"))
    tried = [
        R.attempts(observations, "observations", "series_id", "requested_at", ~F.col("usable")),
        R.attempts(lists, "submissions", "cik", "requested_at", ~SF.is_usable()),
        R.attempts(pages, "text", "accession_number", "fetched_at",
                   (F.col("http_status") != 200) | F.col("html").isNull()),
        R.attempts(answers, "summary", "accession_number", "responded_at", empty),
    ]
    return R.retry_queue(reduce(DataFrame.unionByName, tried))


# When the second of the two loads begins.
SPLIT = dt.datetime(2026, 6, 4)


def store_refresh(spark: SparkSession, data_dir: str, split: dt.datetime = SPLIT,
                  store: str | None = None) -> DataFrame:
    """Load quotes, macro series and observations into their stored tables in
    two increments, rows that landed before ``split`` and the rest, and report
    per load how many keys it added and replaced."""
    store = store or scratch_path(spark, "store")
    inputs = {
        "prices": ("daily_quotes", "ingested_at", lambda q: q.select(*PRICE_COLUMNS),
                   W.upsert_prices, W.PRICE_KEYS),
        "macro": ("macro_points", "ingested_at", lambda m: SM.macro_conform([m]),
                  W.upsert_macro, W.MACRO_KEYS),
        "observations": ("obs_payloads", "requested_at", SO.observations_parse,
                         W.upsert_observations, W.MACRO_KEYS),
    }
    reports = []
    for name, (source, landed, conform, merge, keys) in inputs.items():
        rows = read_table(spark, data_dir, source)
        first = F.coalesce(F.col(landed) < F.lit(split).cast("timestamp_ntz"), F.lit(False))
        for load, part in enumerate((rows.where(first), rows.where(~first)), start=1):
            updates = conform(part)
            fresh = W.write_table(merge(W.empty_like(spark, updates), updates),
                                  scratch_path(spark, name))
            before = W.write_table(W.stored_months(spark, f"{store}/{name}", fresh.schema).select(*keys),
                                   scratch_path(spark, "keys"))
            W.merge_months(f"{store}/{name}", fresh, merge, keys)
            reports.append(W.load_report(before, fresh, keys).select(
                F.lit(name).alias("store"), F.lit(load).alias("load"), "*"))
    return reduce(DataFrame.unionByName, reports)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views) for the jobs above.
# ---------------------------------------------------------------------------

QUOTE_INGEST_UPSERT_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY ticker, date, source
                ORDER BY ingested_at DESC, query_id DESC NULLS LAST, close_price DESC NULLS LAST,
                         open_price DESC NULLS LAST, high_price DESC NULLS LAST,
                         low_price DESC NULLS LAST, volume DESC NULLS LAST) AS rn
           FROM daily_quotes WHERE ticker IS NOT NULL AND date IS NOT NULL AND source IS NOT NULL)
SELECT ticker, date, source, open_price, high_price, low_price, close_price, volume, query_id,
       ingested_at
FROM r WHERE rn = 1
"""

QUARANTINE_ERRORS_SQL = """
SELECT accession_number AS record_key, 'fetch_text' AS stage, 'HTTP ' || http_status AS error_msg,
       http_status, substring(html, 1, 1000) AS raw_snippet, fetched_at AS occurred_at
FROM filing_pages WHERE http_status IS DISTINCT FROM 200 OR html IS NULL
UNION ALL
SELECT series_id, 'fetch_observations', 'HTTP ' || http_status, http_status,
       substring(body, 1, 1000), requested_at
FROM obs_payloads WHERE http_status IS DISTINCT FROM 200
"""

MACRO_CONFORM_SQL = """
WITH r AS (SELECT variable, geo_id, date, value, source, ingested_at,
                  row_number() OVER (PARTITION BY variable, geo_id, date
                                     ORDER BY ingested_at DESC, value DESC NULLS LAST,
                                              source DESC NULLS LAST) AS rn
           FROM macro_points
           WHERE effective_end IS NULL AND geo_id = 'country/USA'
             AND variable IN ('FED_FUNDS_RATE', 'CPI_ALL_ITEMS', '10Y_TREASURY', 'UNEMPLOYMENT_RATE'))
SELECT variable, geo_id, date, value, source, ingested_at FROM r WHERE rn = 1
"""

RUN_LOG_FOLD_SQL = """
WITH e AS (SELECT *,
             row_number() OVER (PARTITION BY run_id, task_id ORDER BY event_at, event_id) AS f,
             row_number() OVER (PARTITION BY run_id, task_id ORDER BY event_at DESC, event_id DESC) AS l
           FROM run_events),
first AS (SELECT run_id, task_id, dag_id, event_at AS started_at FROM e WHERE f = 1),
last AS (SELECT run_id, task_id, status, row_count, left(error_msg, 500) AS error_msg,
                CASE WHEN status <> 'running' THEN event_at END AS completed_at FROM e WHERE l = 1)
SELECT first.run_id, first.task_id, dag_id, status, row_count, error_msg, started_at, completed_at
FROM first JOIN last ON first.run_id = last.run_id AND first.task_id = last.task_id
"""

MARK_TEXT_INGESTED_SQL = """
SELECT f.cik, f.accession_number,
       CASE WHEN f.text_ingested_at IS NULL
             AND EXISTS (SELECT 1 FROM filing_chunks c WHERE c.accession_number = f.accession_number)
            THEN TIMESTAMP '2026-11-21 00:00:00' ELSE f.text_ingested_at END AS text_ingested_at
FROM filings f
"""

UPSERT_FILINGS_SQL = """
SELECT cik, accession_number,
       CASE WHEN filing_date >= DATE '2026-01-01' THEN upper(company_name) ELSE company_name END
         AS company_name,
       query_id, text_ingested_at
FROM filings
"""

UPSERT_SECTORS_SQL = """
SELECT ticker, max(sector) AS sector FROM ticker_master GROUP BY ticker
"""

ISSUER_LOOKUP_SQL = """
SELECT DISTINCT upper(f.ticker) AS ticker, t.cik
FROM filings f JOIN ticker_master t ON upper(f.ticker) = t.ticker
WHERE t.cik IS NOT NULL
"""

SOURCE_FALLBACK_SQL = f"""
WITH q AS (SELECT *, CASE source WHEN 'yfinance' THEN 1 WHEN 'alpha_vantage' THEN 2 END AS priority
           FROM ({QUOTE_INGEST_UPSERT_SQL})),
q2 AS (SELECT * FROM q WHERE priority IS NOT NULL),
best AS (SELECT date, min(priority) AS p FROM q2 WHERE close_price IS NOT NULL GROUP BY date)
SELECT ticker, q2.date, source, priority, close_price, volume
FROM q2 JOIN best ON q2.date = best.date AND q2.priority = best.p
"""

QUOTES_FOR_DATE_SQL = f"""
WITH q AS (SELECT ticker, date, close_price, volume FROM ({QUOTE_INGEST_UPSERT_SQL})
           WHERE source = 'yfinance'),
t AS (SELECT ticker, d::DATE AS target
      FROM (SELECT DISTINCT ticker FROM daily_quotes),
           generate_series(DATE '2025-11-24', DATE '2026-11-20', INTERVAL 1 DAY) g(d)
      WHERE dayofweek(d) BETWEEN 1 AND 5),
c AS (SELECT t.ticker, t.target, q.date AS quote_date, q.close_price, q.volume,
             row_number() OVER (PARTITION BY t.ticker, t.target
                                ORDER BY (q.date = t.target) DESC, q.date DESC) AS rn
      FROM t JOIN q ON q.ticker = t.ticker
                   AND q.date >= t.target - INTERVAL 1 DAY AND q.date < t.target + INTERVAL 3 DAY)
SELECT ticker, target AS date, quote_date, close_price, volume FROM c WHERE rn = 1
"""

FRED_OBSERVATION_INGEST_SQL = """
WITH p AS (SELECT payload_id, series_id, requested_at, body FROM obs_payloads
           WHERE http_status = 200 AND json_valid(body)
             AND json_type(body, '$.observations') = 'ARRAY'),
o AS (SELECT p.*, u.ord AS pos, u.o FROM p,
             unnest(json_extract(body, '$.observations[*]')) WITH ORDINALITY AS u(o, ord)),
v AS (SELECT series_id, requested_at, payload_id, pos,
             json_extract_string(o, '$.date') AS ds, json_extract_string(o, '$.value') AS vs FROM o),
k AS (SELECT coalesce(CASE series_id WHEN 'GDPC1' THEN 'GDP_REAL' WHEN 'HOUST' THEN 'HOUSING_STARTS'
                        WHEN 'UMCSENT' THEN 'CONSUMER_SENTIMENT'
                        WHEN 'T10YIE' THEN 'INFLATION_EXPECTATIONS_10Y'
                        WHEN 'DGS10' THEN 'TREASURY_10Y' END, series_id) AS variable,
             series_id, 'country/USA' AS geo_id, try_strptime(ds, '%Y-%m-%d')::DATE AS date,
             vs::DOUBLE AS value, 'fred' AS source, requested_at, payload_id, pos
      FROM v
      WHERE regexp_full_match(ds, '\\d{4}-\\d{2}-\\d{2}')
        AND regexp_full_match(vs, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)')),
r AS (SELECT *, row_number() OVER (PARTITION BY variable, geo_id, date
                                   ORDER BY requested_at DESC, payload_id DESC, pos DESC) AS rn
      FROM k WHERE date IS NOT NULL)
SELECT variable, series_id, geo_id, date, value, source FROM r WHERE rn = 1
"""

RETRY_QUEUE_SQL = r"""
WITH o AS (SELECT DISTINCT * FROM obs_payloads), l AS (SELECT DISTINCT * FROM submission_payloads),
p AS (SELECT DISTINCT * FROM filing_pages), r AS (SELECT DISTINCT * FROM summary_responses),
a AS (SELECT 'observations' AS stage, series_id AS record_key, requested_at AS tried_at,
             http_status = 200 AND json_valid(body)
             AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END, '$.observations')
                          = 'ARRAY', false) AS ok
      FROM o
      UNION ALL
      SELECT 'submissions', cik, requested_at,
             http_status = 200 AND json_valid(body)
             AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false)
      FROM l
      UNION ALL
      SELECT 'text', accession_number, fetched_at, http_status = 200 AND html IS NOT NULL FROM p
      UNION ALL
      SELECT 'summary', accession_number, responded_at,
             regexp_matches(coalesce(response_text, ''), '\S') FROM r),
d AS (SELECT stage, record_key, max(tried_at) FILTER (WHERE ok) AS done FROM a GROUP BY ALL)
SELECT a.stage, a.record_key, count(*) AS failures, max(tried_at) AS last_failed_at
FROM a JOIN d ON a.stage = d.stage AND a.record_key = d.record_key
WHERE NOT ok AND (done IS NULL OR tried_at > done)
GROUP BY a.stage, a.record_key
"""
