"""Which fetches and model completions the next run should repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attempts(rows: DataFrame, stage: str, key: str, at: str, failed: Column) -> DataFrame:
    """One row (stage, record_key, at, failed) per attempt; identical rows are
    one attempt. Their texts are compared by hash, so none is shuffled."""
    content = F.xxhash64(*rows.columns, *[F.col(c).isNull() for c in rows.columns])
    return rows.select(
        F.lit(stage).alias("stage"), F.col(key).cast("string").alias("record_key"),
        F.col(at).alias("at"), F.coalesce(failed, F.lit(True)).alias("failed"),
        content.alias("content")).distinct().drop("content")


def retry_queue(tried: DataFrame) -> DataFrame:
    """Records whose newest attempt failed, with the number of failures since
    their last success and the time of the latest. Of attempts at the same time
    a success counts as the later one."""
    done = tried.where("NOT failed").groupBy("stage", "record_key").agg(F.max("at").alias("done"))
    since = (tried.where("failed").join(done, ["stage", "record_key"], "left")
             .where("done IS NULL OR at > done"))
    return since.groupBy("stage", "record_key").agg(
        F.count(F.lit(1)).alias("failures"), F.max("at").alias("last_failed_at"))
