"""Filing-text jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators import documents as D
from signalyard.plans.ingest import newest_pages
from signalyard.sources.tables import read_table


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return newest_pages(read_table(spark, data_dir, "filing_pages"))


def pending_text(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Filings with a URL and no text yet, newest first."""
    return D.pending_text(read_table(spark, data_dir, "filings"), limit).select(
        "rank", "cik", "accession_number", "ticker", "form_type", "filing_date",
        "primary_doc_url")


def html_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain text of each fetched filing page."""
    return D.html_to_text(_pages(spark, data_dir)).select(
        "accession_number", "url", "text", F.length("text").alias("chars"))


def extract_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business, risk and management-discussion sections of each page."""
    texts = D.html_to_text(_pages(spark, data_dir)).select("accession_number", "text")
    return D.extract_sections(texts).select(
        "accession_number", "section", "body", F.length("body").alias("chars"))


def reassemble_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored chunks joined back into section bodies."""
    return D.reassemble_sections(read_table(spark, data_dir, "filing_chunks"))


def chunk_sections(spark: SparkSession, data_dir: str, size: int = 6000) -> DataFrame:
    """Section bodies cut into fixed-width chunks."""
    return D.chunk_sections(D.reassemble_sections(read_table(spark, data_dir, "filing_chunks")),
                            size)


def section_chunk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored chunks per filing and section."""
    return D.section_chunk_counts(read_table(spark, data_dir, "filing_chunks"))


def pending_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings with stored text and no summary yet, newest first (all)."""
    rows = D.pending_summaries(read_table(spark, data_dir, "filings"),
                               read_table(spark, data_dir, "summary_responses"), limit=None)
    return rows.select("accession_number", "ticker", "form_type", "filing_date")


def summary_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summarisation prompt per filing from its best section."""
    sections = D.reassemble_sections(read_table(spark, data_dir, "filing_chunks"))
    return D.summary_prompts(sections, read_table(spark, data_dir, "filings"))


def parse_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored response parsed into its five fields."""
    return D.parse_summaries(read_table(spark, data_dir, "summary_responses"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views) for the jobs above.
# ---------------------------------------------------------------------------

SECTION_CHUNK_COUNTS_SQL = """
SELECT accession_number, section, count(*) AS chunks FROM filing_chunks
GROUP BY accession_number, section
"""

REASSEMBLE_SECTIONS_SQL = """
SELECT accession_number, section,
       string_agg(coalesce(content, ''), chr(10) ORDER BY chunk_ix) AS body, count(*) AS chunks
FROM filing_chunks GROUP BY accession_number, section
"""

PENDING_TEXT_SQL = """
WITH r AS (SELECT *, row_number() OVER (ORDER BY filing_date DESC NULLS LAST,
                                               accession_number ASC) AS rank
           FROM filings WHERE primary_doc_url IS NOT NULL AND text_ingested_at IS NULL)
SELECT rank, cik, accession_number, ticker, form_type, filing_date, primary_doc_url
FROM r WHERE rank <= 20
"""

PENDING_SUMMARIES_SQL = """
SELECT accession_number, ticker, form_type, filing_date FROM filings f
WHERE text_ingested_at IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM summary_responses s WHERE s.accession_number = f.accession_number)
"""

CHUNK_SECTIONS_SQL = f"""
WITH s AS ({REASSEMBLE_SECTIONS_SQL}),
c AS (SELECT accession_number, section, body, unnest(range(0, ceil(length(body) / 6000)::BIGINT)) AS ix
      FROM s WHERE body IS NOT NULL AND length(body) > 0)
SELECT accession_number, section, CAST(ix AS INTEGER) AS chunk_ix,
       substring(body, ix * 6000 + 1, 6000) AS content,
       CAST(length(substring(body, ix * 6000 + 1, 6000)) AS INTEGER) AS char_count
FROM c
"""
