"""Company submission payloads and issuer ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from signalyard.functions.columns import strict_date

_ARR = ArrayType(StringType())
SUBMISSIONS_BODY = StructType([
    StructField("name", StringType()),
    StructField("filings", StructType([StructField("recent", StructType([
        StructField("form", _ARR), StructField("accessionNumber", _ARR),
        StructField("filingDate", _ARR), StructField("reportDate", _ARR),
        StructField("primaryDocument", _ARR)]))])),
])

# Folder of the fetched documents: <cik without zeros>/<accession without
# hyphens>/<document> below it.
ARCHIVE = "https://filings.example.org/Archives/edgar/data/"
FORMS = ("10-K", "10-Q")


def is_usable() -> Column:
    """Whether a fetched submission list is a JSON object."""
    return ((F.col("http_status") == 200) & F.col("body").rlike(r"^\s*\{")
            & F.expr("try_parse_json(body)").isNotNull())


def usable_submissions(payloads: DataFrame) -> DataFrame:
    """The submission lists that can be read."""
    return payloads.where(is_usable())


def filings_parse(payloads: DataFrame, forms: Sequence[str] = FORMS, archive: str = ARCHIVE,
                  keep: Sequence[str] = ()) -> DataFrame:
    """Filing rows from submission payloads (cik, ticker, body), with the
    payload's columns in ``keep`` and the position ``pos`` in its list if any.

    The parallel arrays are walked by position of ``form``; forms match
    case-insensitively, empty accessions are skipped, a short array gives ''
    (document) or NULL (dates), and bad dates give NULL.
    """
    recent = F.from_json(F.col("body"), SUBMISSIONS_BODY)
    rows = payloads.select(*keep, "cik", "ticker", recent.alias("__p")).select(
        *keep, "cik", "ticker", F.col("__p.name").alias("company_name"),
        F.col("__p.filings.recent").alias("__r"))
    exploded = rows.select(*keep, "cik", "ticker", "company_name", "__r",
                           F.posexplode(F.col("__r.form")).alias("__i", "form_type"))

    def at(field: str):
        return F.get(F.col(f"__r.{field}"), F.col("__i"))

    acc = F.coalesce(at("accessionNumber"), F.lit(""))
    doc = F.coalesce(at("primaryDocument"), F.lit(""))
    url = F.concat(F.lit(archive),
                   F.col("cik").cast("long").cast("string"), F.lit("/"),
                   F.regexp_replace(acc, "-", ""), F.lit("/"), doc)
    wanted = F.upper(F.col("form_type")).isin([f.upper() for f in forms])
    return (exploded.where(wanted & (acc != ""))
                    .select(*keep, *([F.col("__i").alias("pos")] if keep else []),
                            "cik", "ticker", "company_name", acc.alias("accession_number"),
                            "form_type", strict_date(at("filingDate")).alias("filing_date"),
                            strict_date(at("reportDate")).alias("report_date"),
                            url.alias("primary_doc_url")))


def issuer_lookup(tickers: DataFrame, issuers: DataFrame) -> DataFrame:
    """Upper-cased tickers to their ten-digit issuer id (kept as text);
    unmapped tickers drop out."""
    wanted = tickers.select(F.upper("ticker").alias("ticker")).distinct()
    ids = issuers.where(F.col("cik").isNotNull()).select("ticker", "cik")
    return wanted.join(ids, "ticker", "inner")
