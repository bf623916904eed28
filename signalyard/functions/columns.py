"""Reusable column expressions and small DataFrame idioms.

Everything here compiles to built-in Spark expressions, so it stays inside
whole-stage code generation; nothing calls back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col_of(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_per_key(df: DataFrame, keys: Sequence[str],
                   order: Sequence[ColumnOrName]) -> DataFrame:
    """Keep one row per key: the greatest by ``order`` (NULL lowest), then by
    the row's own values, so the choice never depends on input order.

    Written as ``max(struct(...))`` grouped by the key, which Spark combines
    map-side before the shuffle, unlike a ranking window that ships every row.
    """
    rest = [c for c in df.columns if c not in keys]
    order_cols = [col_of(c) for c in order]
    packed = F.struct(
        *[c.alias(f"__o{i}") for i, c in enumerate(order_cols)],
        *[F.col(c).alias(c) for c in rest],
    )
    best = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in rest])


def top_n_per_key(df: DataFrame, keys: Sequence[str],
                  order: Sequence[Column], n: int,
                  rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows per key by ``order`` (ties must be broken by the
    caller). Spark plans this with a per-partition group limit before the
    shuffle, so only ``n`` rows per key and partition move."""
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_col or "__rn"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return out if rank_col else out.drop(name)


def ranked_limit(df: DataFrame, order: Sequence[Column], n: int,
                 rank_col: str = "rank") -> DataFrame:
    """Global top ``n`` numbered 1..n. Each partition keeps its own top ``n``
    first, so the final single-task step sees at most ``n`` rows per
    partition whatever the input size."""
    w = Window.orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= n))


def fmt_num(c: ColumnOrName, places: int) -> Column:
    """A rounded number as plain decimal text for summaries; ``n/a`` for NULL."""
    c = col_of(c)
    return F.coalesce(F.format_string(f"%.{places}f", F.round(c, places)),
                      F.lit("n/a"))


def fmt_signed(c: ColumnOrName, places: int) -> Column:
    """As :func:`fmt_num` with an explicit sign."""
    c = col_of(c)
    return F.coalesce(F.format_string(f"%+.{places}f", F.round(c, places)),
                      F.lit("n/a"))


def plain_decimal(pattern_col: ColumnOrName) -> Column:
    """True when a string is a plain decimal number: optional sign, digits,
    optional fraction. Lenient casts would also accept '1d' or 'NaN'."""
    return col_of(pattern_col).rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")


def strict_date(c: ColumnOrName) -> Column:
    """A ``yyyy-MM-dd`` string as a date; NULL for any other shape or an
    impossible calendar date."""
    c = col_of(c)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def parsed_once(df: DataFrame, parsed: Column, name: str, *keep: str) -> DataFrame:
    """``keep`` columns plus ``parsed`` (for example a JSON parse) as column
    ``name``, evaluated once per row.

    The value comes out of a generator of exactly one row, so filters on its
    fields stay above it. Behind a plain projection the optimizer would push
    such filters below the projection and inline one copy of the parse per
    field reference, outside generated code."""
    return df.select(*keep, F.inline(F.array(F.struct(parsed.alias(name)))))
