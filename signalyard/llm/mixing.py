"""Mix sources to target weights by fitting a budget of words exactly.

Every source gets a target in words. What whole repeats of the source leave
over is a subset-sum problem: documents are counted by length, a proportional
share of each length is taken, and a bounded knapsack over the lengths fills
the rest. Which documents of a length are taken is a seeded choice.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalyard.session import scratch_path

WORDS = r"[^\x20\x09-\x0D]+"
MOST_REPEATS = 3
PARTS = 256     # documents of one source and length are ranked in so many parts


def share_out(sizes: list[int], weights: list[float]) -> list[float]:
    """Targets that share the total size by weight. None exceeds MOST_REPEATS
    times its source; what is over goes to the others by weight."""
    targets = [0.0] * len(sizes)
    open_, left = [i for i, s in enumerate(sizes) if s], float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > MOST_REPEATS * sizes[i]]
        for i in full or open_:
            targets[i] = float(MOST_REPEATS * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


def fit_budget(counts: dict[int, int], budget: int) -> dict[int, int]:
    """How many documents of each length to take, so that their lengths add up
    to ``budget`` or as little less as possible.

    A proportional share of each length covers all but a remainder of some of
    the longest documents; a knapsack over what is left of each length settles
    that remainder exactly."""
    counts = {n: c for n, c in counts.items() if n > 0}
    total = sum(n * c for n, c in counts.items())
    if budget >= total:
        return counts
    lengths = sorted(counts, reverse=True)
    spare = 4 * lengths[0]
    taken = {n: c * max(0, budget - spare) // total for n, c in counts.items()}
    left = budget - sum(n * c for n, c in taken.items())
    for n in lengths:
        if left > spare and taken[n] < counts[n]:
            more = min(counts[n] - taken[n], (left - spare + n - 1) // n)
            taken[n] += more
            left -= more * n
    # Bit s of ``reached`` tells whether documents of the lengths so far can
    # add up to s. Counts go in by powers of two.
    whole, reached, steps = (1 << (left + 1)) - 1, 1, []
    for n in lengths:
        free, lot = min(counts[n] - taken[n], left // n), 1
        while free and not reached >> left & 1:
            lot = min(lot, free)
            steps.append((n, lot, reached))
            reached |= reached << (n * lot) & whole
            free -= lot
            lot *= 2
    spot = reached.bit_length() - 1
    for n, lot, before in reversed(steps):
        if not before >> spot & 1:
            taken[n] += lot
            spot -= n * lot
    return taken


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), seed: int = 1) -> DataFrame:
    """How often each document goes into a mix of the same size as the corpus.

    ``docs`` needs doc_id (unique, not null), text and source; other columns
    are ignored. A document's size is its number of words (NULL text: 0).
    Sources in code-point order, NULL last, weigh ``weights``, repeating.
    Returns doc_id, size, source_size, target (of its source, in words),
    repeats (0 to MOST_REPEATS) and taken (size * repeats). Documents without
    words are not taken. Equal inputs give equal mixes. Sources are assumed to
    be few enough to list on the driver, one row each."""
    spark = docs.sparkSession
    path = scratch_path(spark, "sizes")
    docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0))
                .cast("long").alias("size")).write.parquet(path)
    sized = spark.read.schema("doc_id long, source string, size long").parquet(path)
    sources = sorted(((r["source"], r["total"]) for r in
                      sized.groupBy("source").agg(F.sum("size").alias("total")).collect()),
                     key=lambda r: (r[0] is None, r[0] or ""))
    targets = share_out([t for _, t in sources],
                        [float(weights[i % len(weights)]) for i in range(len(sources))])
    plan = spark.createDataFrame(
        [(i, name, total, target) for i, ((name, total), target) in enumerate(zip(sources, targets))],
        "number int, name string, source_size long, target double")
    part = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(PARTS)).alias("part")
    planned = (sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name")))
               .select("doc_id", "size", "number", "source_size", "target", part))
    lengths = planned.groupBy("number", "size", "source_size", "target").agg(
        F.count(F.lit(1)).alias("n"))

    def fitted(rows: pd.DataFrame) -> pd.DataFrame:
        whole, budget = divmod(round(rows["target"].iloc[0]), max(1, rows["source_size"].iloc[0]))
        extra = fit_budget(dict(zip(rows["size"].tolist(), rows["n"].tolist())), int(budget))
        return pd.DataFrame({"number": rows["number"], "size": rows["size"], "whole": int(whole),
                             "extra": [extra.get(s, 0) for s in rows["size"].tolist()]})

    choice = lengths.groupBy("number").applyInPandas(
        fitted, "number int, size long, whole int, extra long")
    # Rank within small parts and add what the parts before hold, so that no
    # task ranks all documents of a frequent length.
    before = Window.partitionBy("number", "size").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    parts = (planned.groupBy("number", "size", "part").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
             .join(choice, ["number", "size"]).drop("n"))
    order = Window.partitionBy("number", "size", "part").orderBy(
        F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id")
    repeats = F.when(F.col("size") == 0, 0).otherwise(
        F.col("whole") + (F.col("before") + F.row_number().over(order) <= F.col("extra")).cast("int"))
    return (planned.join(parts, ["number", "size", "part"])
            .select("doc_id", "size", "source_size", "target", repeats.alias("repeats"))
            .withColumn("taken", F.col("size") * F.col("repeats")))
