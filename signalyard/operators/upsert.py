"""Keyed writes: set-based upserts, run-log folding and error quarantine.

:func:`upsert` gives MERGE semantics on plain files: updates are reduced to
one row per key by an explicit order, then each key takes the update's
columns, or the target's where the caller keeps them. A NULL in an update
overwrites (no coalescing). It is written as one grouped aggregation over
the union of target and updates, so both sides shuffle once on the key and
combine map-side; no join is needed. Replaying a batch gives the same table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str],
           order: Sequence[str] = (), keep_from_target: Sequence[str] = (),
           compete: bool = False) -> DataFrame:
    """Merge ``updates`` into ``target`` by ``keys``.

    - ``order``: column names ranking update rows of one key; the greatest
      wins (NULL lowest, then the row's own values break ties).
    - ``keep_from_target``: columns a matched key keeps from the target.
    - ``compete``: target rows rank with the updates by ``order`` instead of
      always losing to them (last write wins by an order column).
    """
    types = {f.name: f.dataType for f in target.schema.fields}
    types.update({f.name: f.dataType for f in updates.schema.fields if f.name not in types})
    cols = [c for c in target.columns if c not in keys]

    def field(df: DataFrame, c: str) -> Column:
        return F.col(c) if c in df.columns else F.lit(None).cast(types[c])

    def pack(df: DataFrame) -> Column:
        return F.struct(*[field(df, o).alias(f"__o{i}") for i, o in enumerate(order)],
                        *[field(df, c).alias(c) for c in cols])

    t = target.select(*keys, pack(target).alias("__r"), F.lit(False).alias("__is_u"))
    u = updates.select(*keys, pack(updates).alias("__r"), F.lit(True).alias("__is_u"))
    from_t = F.max(F.when(~F.col("__is_u"), F.col("__r"))).alias("__t")
    if compete:
        winner = F.max("__r").alias("__w")
    else:
        winner = F.max(F.when(F.col("__is_u"), F.col("__r"))).alias("__w")
    best = t.unionByName(u).groupBy(*keys).agg(winner, from_t)
    out = []
    for c in cols:
        if c in keep_from_target:
            out.append(F.when(F.col("__t").isNotNull(), F.col(f"__t.{c}"))
                        .otherwise(F.col(f"__w.{c}")).alias(c))
        else:
            out.append(F.when(F.col("__w").isNotNull(), F.col(f"__w.{c}"))
                        .otherwise(F.col(f"__t.{c}")).alias(c))
    return best.select(*keys, *out)


def empty_like(spark: SparkSession, df: DataFrame) -> DataFrame:
    """An empty frame with ``df``'s schema (a new target table)."""
    return spark.createDataFrame([], df.schema)


# -- configured upserts -----------------------------------------------------

PRICE_KEYS = ("ticker", "date", "source")
PRICE_ORDER = ("ingested_at", "query_id", "close_price")
MACRO_KEYS = ("variable", "geo_id", "date")


def upsert_prices(target: DataFrame, quotes: DataFrame) -> DataFrame:
    """Prices keyed (ticker, date, source); a key keeps its latest write by
    ingested_at, then query_id, then close (NULL lowest). Rows missing a key
    part are dropped."""
    clean = quotes.where(F.col("ticker").isNotNull() & F.col("date").isNotNull()
                         & F.col("source").isNotNull())
    return upsert(target, clean, PRICE_KEYS, PRICE_ORDER, compete=True)


def upsert_macro(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Macro rows keyed (variable, geo_id, date); latest ingest wins."""
    return upsert(target, rows, MACRO_KEYS, ("ingested_at", "value"),
                  compete=True)


def upsert_observations(target: DataFrame, rows: DataFrame,
                        order: Sequence[str] = ("requested_at", "payload_id", "pos")) -> DataFrame:
    """Observation rows keyed (variable, geo_id, date); later fetches win."""
    return upsert(target, rows, MACRO_KEYS, order, compete=True)


FILING_KEEP = ("query_id", "text_ingested_at")


def upsert_filings(target: DataFrame, filings: DataFrame) -> DataFrame:
    """Filings keyed (cik, accession_number); a match refreshes metadata but
    keeps the target's query_id and text stamp."""
    return upsert(target, filings, ("cik", "accession_number"), ("ingested_at",),
                  keep_from_target=FILING_KEEP)


def upsert_chunks(target: DataFrame, chunks: DataFrame) -> DataFrame:
    """Chunks keyed (accession, section, chunk_ix). A filing that comes again
    brings all of its text, so what is stored of it goes in the same write."""
    return target.join(chunks.select("accession_number").distinct(), "accession_number",
                       "left_anti").select(*target.columns).unionByName(chunks)


def upsert_summaries(target: DataFrame, summaries: DataFrame) -> DataFrame:
    """Summaries keyed by accession number; a new summary replaces the old."""
    return upsert(target, summaries, ("accession_number",))


def upsert_sectors(target: DataFrame, seed: DataFrame) -> DataFrame:
    """Overwrite-in-place sector dimension; a repeated ticker in the seed
    keeps the greatest sector."""
    return upsert(target, seed.select("ticker", "sector"), ("ticker",), ("sector",))


def mark_text_ingested(filings: DataFrame, chunks: DataFrame, now: dt.datetime) -> DataFrame:
    """Stamp filings with at least one stored chunk and no stamp yet."""
    have = chunks.select("accession_number").distinct().withColumn("__has", F.lit(True))
    j = filings.join(have, "accession_number", "left")
    stamp = F.when(F.col("__has") & F.col("text_ingested_at").isNull(),
                   F.lit(now).cast("timestamp_ntz")).otherwise(F.col("text_ingested_at"))
    return j.withColumn("text_ingested_at", stamp).select(*filings.columns)


def run_log_fold(events: DataFrame, error_chars: int = 500) -> DataFrame:
    """One row per (run_id, task_id): dag and start from the first event,
    status, row count, error (cut to ``error_chars``) and completion from the
    last; a still-running task has no completion time."""
    first = F.min(F.struct("event_at", "event_id", "dag_id")).alias("f")
    last = F.max(F.struct("event_at", "event_id", "status", "row_count", "error_msg")).alias("l")
    g = events.groupBy("run_id", "task_id").agg(first, last)
    return g.select(
        "run_id", "task_id", F.col("f.dag_id").alias("dag_id"),
        F.col("l.status").alias("status"), F.col("l.row_count").alias("row_count"),
        F.substring(F.col("l.error_msg"), 1, error_chars).alias("error_msg"),
        F.col("f.event_at").alias("started_at"),
        F.when(F.col("l.status") != "running", F.col("l.event_at")).alias("completed_at"))


ERROR_COLUMNS = ("record_key", "stage", "error_msg", "http_status", "raw_snippet", "occurred_at")


def quarantine_rows(failures: DataFrame, key: str, stage: str, status: str, body: str,
                    at: str, message: Column | None = None, snippet_chars: int = 1000,
                    message_chars: int = 2000) -> DataFrame:
    """Failed fetches as error rows with a truncated message and snippet."""
    msg = message if message is not None else F.concat(F.lit("HTTP "), F.col(status).cast("string"))
    return failures.select(
        F.col(key).cast("string").alias("record_key"), F.lit(stage).alias("stage"),
        F.substring(msg, 1, message_chars).alias("error_msg"),
        F.col(status).cast("int").alias("http_status"),
        F.substring(F.col(body), 1, snippet_chars).alias("raw_snippet"),
        F.col(at).cast("timestamp_ntz").alias("occurred_at"))


def page_failures(pages: DataFrame) -> DataFrame:
    """Fetched filing pages that failed: a non-200 status or no HTML."""
    bad = pages.where((F.col("http_status") != 200) | F.col("http_status").isNull()
                      | F.col("html").isNull())
    return quarantine_rows(bad, "accession_number", "fetch_text", "http_status", "html",
                           "fetched_at")


def payload_failures(payloads: DataFrame) -> DataFrame:
    """Observation fetches with a non-200 status."""
    bad = payloads.where((F.col("http_status") != 200) | F.col("http_status").isNull())
    return quarantine_rows(bad, "series_id", "fetch_observations", "http_status", "body",
                           "requested_at")


def append_errors(errors: DataFrame, path: str) -> None:
    """Append error rows to the append-only error table at ``path``."""
    errors.select(*ERROR_COLUMNS).write.mode("append").parquet(path)


def write_table(df: DataFrame, path: str, keys: Sequence[str] = ()) -> DataFrame:
    """Write a keyed table (sorted by key within files for pruning) and read
    it back, which also cuts the lineage of what produced it."""
    out = df.sortWithinPartitions(*keys) if keys else df
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_table(spark: SparkSession, path: str, schema: StructType) -> tuple[DataFrame, int]:
    """The newest version of the table at ``path`` and its number; an empty
    table and 0 before the first write."""
    columns = StructType([*schema.fields, StructField("version", IntegerType())])
    try:
        versions = spark.read.schema(columns).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema), 0
    newest = versions.agg(F.max("version")).first()[0] or 0
    return versions.where(F.col("version") == newest).drop("version"), newest


def merge_into(path: str, updates: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame],
               keys: Sequence[str]) -> DataFrame:
    """Merge ``updates`` into the stored table at ``path`` with ``merge``
    (stored, updates) and return the new version. The old version stays for
    readers that still use it."""
    current, version = stored_table(updates.sparkSession, path, updates.schema)
    return write_table(merge(current, updates), f"{path}/version={version + 1}", keys)


def month_of() -> Column:
    return F.date_format("date", "yyyy-MM")


def stored_months(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table of dated rows at ``path``: the newest version of every month; an
    empty table before the first write."""
    columns = StructType([*schema.fields, StructField("month", StringType()),
                          StructField("version", IntegerType())])
    try:
        versions = spark.read.schema(columns).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    newest = versions.groupBy("month").agg(F.max("version").alias("version"))
    return versions.join(newest, ["month", "version"]).select(*schema.names)


def merge_months(path: str, updates: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame],
                 keys: Sequence[str]) -> DataFrame:
    """Merge dated ``updates`` into the stored table at ``path`` with ``merge``
    (stored, updates) and return the table.

    Only months in which the updates bring a row that isn't stored yet get a new
    version, so a load of one day leaves the files of all other months as they are,
    and a repeated load writes nothing. There are at most as many months as the
    calendar has, whatever the number of rows."""
    spark = updates.sparkSession
    before = stored_months(spark, path, updates.schema)
    news = merge(empty_like(spark, updates), updates).subtract(before)
    months = [r["month"] for r in news.select(month_of().alias("month")).distinct().collect()]
    if months:
        touched = month_of().isin(months)
        try:
            version = spark.read.parquet(path).agg(F.max("version")).first()[0]
        except AnalysisException:
            version = 0
        (merge(before.where(touched), updates.where(touched))
         .withColumn("month", month_of()).withColumn("version", F.lit(version + 1))
         .hint("rebalance", "month").sortWithinPartitions("month", *keys)
         .write.mode("append").partitionBy("month", "version").parquet(path))
    return stored_months(spark, path, updates.schema)


def load_report(before: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What a load of ``updates`` (one row per key) does to a table: the keys
    added, the keys replaced and the number of rows afterwards, as one row."""
    seen = before.select(*keys, F.lit(True).alias("old"), F.lit(False).alias("new")).unionByName(
        updates.select(*keys, F.lit(False).alias("old"), F.lit(True).alias("new")))
    known = seen.groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    return known.agg(F.count_if(~F.col("old")).alias("keys_added"),
                     F.count_if(F.col("old") & F.col("new")).alias("keys_replaced"),
                     F.count(F.lit(1)).alias("row_count"))


def publish_views(relations: Mapping[str, DataFrame]) -> None:
    """Expose relations by name for parameterised SQL
    (``spark.sql("... WHERE date >= :d", args={"d": ...})``)."""
    for name, df in relations.items():
        df.createOrReplaceTempView(name)
