"""Explicit schemas of the raw tables and of the messages on the price topic.

Nothing is inferred: every reader passes one of these, so a change in the
landed files fails loudly instead of silently changing a column type.
"""

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType, TimestampType,
)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TICK_MESSAGES = _s(
    ("msg_id", LongType()), ("topic", StringType()),
    ("kafka_partition", IntegerType()), ("msg_key", StringType()),
    ("payload", StringType()), ("published_at", TimestampType()),
)

VENDOR_PRICES = _s(
    ("ticker", StringType()), ("date", DateType()),
    ("variable", StringType()), ("value", DoubleType()),
)

DAILY_QUOTES = _s(
    ("ticker", StringType()), ("date", DateType()),
    ("open_price", DoubleType()), ("high_price", DoubleType()),
    ("low_price", DoubleType()), ("close_price", DoubleType()),
    ("volume", LongType()), ("source", StringType()),
    ("query_id", StringType()), ("ingested_at", TimestampNTZType()),
)

TICKER_MASTER = _s(
    ("ticker", StringType()), ("company_name", StringType()),
    ("sector", StringType()), ("cik", StringType()), ("listed_on", DateType()),
)

MACRO_POINTS = _s(
    ("variable", StringType()), ("geo_id", StringType()), ("date", DateType()),
    ("value", DoubleType()), ("series_id", StringType()),
    ("series_title", StringType()), ("source", StringType()),
    ("ingested_at", TimestampNTZType()), ("effective_end", TimestampNTZType()),
)

OBS_PAYLOADS = _s(
    ("payload_id", LongType()), ("series_id", StringType()),
    ("requested_at", TimestampNTZType()), ("http_status", IntegerType()),
    ("body", StringType()),
)

FILINGS = _s(
    ("cik", StringType()), ("ticker", StringType()),
    ("company_name", StringType()), ("accession_number", StringType()),
    ("form_type", StringType()), ("filing_date", DateType()),
    ("report_date", DateType()), ("primary_doc_url", StringType()),
    ("text_ingested_at", TimestampNTZType()), ("query_id", StringType()),
    ("ingested_at", TimestampNTZType()),
)

FILING_PAGES = _s(
    ("accession_number", StringType()), ("url", StringType()),
    ("fetched_at", TimestampNTZType()), ("http_status", IntegerType()),
    ("html", StringType()),
)

FILING_CHUNKS = _s(
    ("accession_number", StringType()), ("section", StringType()),
    ("chunk_ix", IntegerType()), ("content", StringType()),
    ("char_count", IntegerType()), ("ingested_at", TimestampNTZType()),
)

SUMMARY_RESPONSES = _s(
    ("response_id", LongType()), ("accession_number", StringType()),
    ("model", StringType()), ("response_text", StringType()),
    ("responded_at", TimestampNTZType()),
)

RUN_EVENTS = _s(
    ("event_id", LongType()), ("run_id", StringType()), ("dag_id", StringType()),
    ("task_id", StringType()), ("status", StringType()),
    ("tickers", ArrayType(StringType())), ("row_count", LongType()),
    ("error_msg", StringType()), ("event_at", TimestampNTZType()),
)

CHAT_TURNS = _s(
    ("conv_id", LongType()), ("turn", IntegerType()), ("role", StringType()),
    ("text", StringType()), ("sent_at", TimestampNTZType()),
)

SUBMISSION_PAYLOADS = _s(
    ("payload_id", LongType()), ("cik", StringType()), ("ticker", StringType()),
    ("requested_at", TimestampNTZType()), ("http_status", IntegerType()), ("body", StringType()),
)

GEOGRAPHIES = _s(
    ("geo_id", StringType()), ("geo_name", StringType()), ("level", StringType()),
    ("related_geo_id", StringType()), ("effective_start", TimestampNTZType()),
    ("effective_end", TimestampNTZType()),
)

RAW_TABLES = {
    "submission_payloads": SUBMISSION_PAYLOADS,
    "geographies": GEOGRAPHIES,
    "tick_messages": TICK_MESSAGES,
    "vendor_prices": VENDOR_PRICES,
    "daily_quotes": DAILY_QUOTES,
    "ticker_master": TICKER_MASTER,
    "macro_points": MACRO_POINTS,
    "obs_payloads": OBS_PAYLOADS,
    "filings": FILINGS,
    "filing_pages": FILING_PAGES,
    "filing_chunks": FILING_CHUNKS,
    "summary_responses": SUMMARY_RESPONSES,
    "run_events": RUN_EVENTS,
    "chat_turns": CHAT_TURNS,
}

# Message bodies on the shared price topic. Ticks and quotes share the topic
# with incompatible fields, so each gets its own schema. Numbers are read as
# strings first and checked, because a lenient cast would accept "1d".
TICK_PAYLOAD = _s(
    ("ticker", StringType()), ("price", StringType()),
    ("prev_price", StringType()), ("change_pct", StringType()),
    ("timestamp", StringType()), ("source", StringType()),
    ("round", StringType()),
)

QUOTE_PAYLOAD = _s(
    ("ticker", StringType()), ("date", StringType()),
    ("open", StringType()), ("high", StringType()), ("low", StringType()),
    ("close", StringType()), ("volume", StringType()),
    ("source", StringType()), ("query_id", StringType()),
)

SIGNAL_FEED = _s(
    ("date", DateType()), ("signal_type", StringType()),
    ("entity", StringType()), ("magnitude", DoubleType()),
    ("salience_score", DoubleType()), ("summary", StringType()),
)

METRIC_ROW = _s(
    ("metric_id", StringType()), ("label", StringType()),
    ("value", DoubleType()), ("interpretation", StringType()),
)

TICK_ANOMALY = _s(
    ("ticker", StringType()), ("price", DoubleType()),
    ("z_score", DoubleType()), ("mean", DoubleType()),
    ("severity", StringType()), ("tick_ts", TimestampType()),
    ("source", StringType()),
)

BOOLEAN = BooleanType()
