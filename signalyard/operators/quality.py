"""Data-quality checks that return violating rows or counts.

Each check is one aggregation pass over its relation; :func:`quality_gate`
unions their outcomes so a single boolean decides whether alerts go out.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(relations: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """NULL counts of required columns, one pass per relation:
    ``{relation: (frame, columns)}`` -> relation, column_name, nulls, passed."""
    parts = []
    for rel, (df, cols) in relations.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls"))
                         for c in cols])
        parts.append(counts.select(F.lit(rel).alias("relation"), F.inline(rows)))
    return _union(parts).withColumn("passed", F.col("nulls") == 0)


def check_unique(relations: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Key values occurring more than once: relation, key_value (parts
    joined by '|', NULL as empty), occurrences."""
    parts = []
    for rel, (df, keys) in relations.items():
        key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
        dup = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
                 .where(F.col("occurrences") > 1))
        parts.append(dup.select(F.lit(rel).alias("relation"), key.alias("key_value"),
                                "occurrences"))
    return _union(parts)


def _per_relation(checks: Sequence[tuple], counter) -> DataFrame:
    """One aggregation pass per distinct relation, whatever the number of
    checks on it; the counts come back as (check_name, violations) rows."""
    groups: dict[int, tuple[DataFrame, list]] = {}
    for name, df, *spec in checks:
        groups.setdefault(id(df), (df, []))[1].append((name, counter(*spec)))
    parts = []
    for df, named in groups.values():
        counts = df.agg(*[expr.alias(f"__c{i}") for i, (_, expr) in enumerate(named)])
        rows = F.array(*[F.struct(F.lit(name).alias("check_name"),
                                  F.col(f"__c{i}").alias("violations"))
                         for i, (name, _) in enumerate(named)])
        parts.append(counts.select(F.inline(rows)))
    return _union(parts)


def check_accepted_values(checks: Sequence[tuple[str, DataFrame, str, Sequence[str], bool]]) -> DataFrame:
    """``[(check_name, frame, column, values, allow_null)]`` -> check_name,
    violations; checks on the same frame share one pass."""
    def counter(col, values, allow_null):
        c = F.col(col)
        bad = ~c.isin(list(values))
        return F.count_if((c.isNotNull() & bad) if allow_null else (c.isNull() | bad))
    return _per_relation(checks, counter)


def check_range(checks: Sequence[tuple[str, DataFrame, str, float | None, float | None]]) -> DataFrame:
    """``[(check_name, frame, column, lo, hi)]``: rows outside [lo, hi];
    NULL values never count. Checks on the same frame share one pass."""
    def counter(col, lo, hi):
        c = F.col(col)
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (c < lo)
        if hi is not None:
            bad = bad | (c > hi)
        return F.count_if(c.isNotNull() & bad)
    return _per_relation(checks, counter)


def check_freshness(relations: Mapping[str, tuple[DataFrame, float, float]],
                    now: dt.datetime, column: str = "ingested_at") -> DataFrame:
    """Age of the newest row against warn and error limits in hours:
    ``{relation: (frame, warn_hours, error_hours)}``."""
    parts = []
    for rel, (df, warn, error) in relations.items():
        newest = df.agg(F.max(column).alias("newest"))
        age = F.floor((F.unix_micros(F.lit(now).cast("timestamp"))
                       - F.unix_micros(F.col("newest").cast("timestamp"))) / 3_600_000_000)
        state = (F.when(F.col("age_hours") >= error, F.lit("error"))
                  .when(F.col("age_hours") >= warn, F.lit("warn")).otherwise(F.lit("pass")))
        parts.append(newest.select(F.lit(rel).alias("relation"), "newest",
                                   age.cast("long").alias("age_hours"))
                           .withColumn("state", state))
    return _union(parts)


def quality_gate(not_null: DataFrame, unique: DataFrame, accepted: DataFrame,
                 ranges: DataFrame) -> DataFrame:
    """One row per check with its outcome; ``gate_open`` is true on every
    row only when no check failed."""
    rows = _union([
        not_null.select(F.concat_ws(".", "relation", "column_name").alias("check_id"),
                        (~F.col("passed")).alias("failed")),
        unique.select(F.concat_ws(".", "relation", "key_value").alias("check_id"),
                      F.lit(True).alias("failed")),
        accepted.select(F.col("check_name").alias("check_id"),
                        (F.col("violations") > 0).alias("failed")),
        ranges.select(F.col("check_name").alias("check_id"),
                      (F.col("violations") > 0).alias("failed")),
    ])
    # The verdict is a one-row aggregate, broadcast back to every check row;
    # the check rows themselves stay distributed.
    verdict = rows.agg(F.count_if(F.col("failed")).alias("__failed")).withColumn("__k", F.lit(1))
    return (rows.withColumn("__k", F.lit(1))
                .join(F.broadcast(verdict), "__k")
                .select("check_id", "failed", (F.col("__failed") == 0).alias("gate_open")))
