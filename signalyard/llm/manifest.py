"""A Merkle manifest of a table: one digest that vouches for every row.

Rows are the leaves of one tree per language, and the trees' roots are the leaves
of the tree above them. The manifest stores each inner node as a record from its
digest to those of its children. A proof for a row follows these records from the
root down, by the digits of the row's rank, and collects the children that it
passes by. With them anybody can recompute the root from the row alone.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.session import scratch_path

FANOUT = 8
SMALL = 2_000       # nodes that every task may hold; with its path a node takes a few KB
MOST_HEIGHTS = 21   # 8 to that power is 2 to the 63rd
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATHS = "tree string, path array<struct<left: string, right: string>>"


class Manifest(NamedTuple):
    """``leaves``: the rows with their tree and rank. ``records``: by height, the
    inner nodes' ``digest`` and those of their ``children``. ``tops``: each tree with
    the ``digest`` of its root and its ``height``. ``nodes``: their number by height."""
    leaves: DataFrame
    records: list[DataFrame]
    tops: DataFrame
    nodes: list[int]


def record_digest(*fields: Column) -> Column:
    """SHA-256 of fields of any kind. Each is written with its length in bytes, so no
    two lists of values are written alike; NULL is ``-``."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
        for t in texts]), 256)


def stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ranked(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``rank``, the place in their ``tree`` by ``order``, and the tree's
    ``width``. A tree may fill many tasks: rows are sorted by ranges, and a range's
    places start after what earlier ranges hold of the tree."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stored(rows.repartitionByRange(tasks, "tree", *order)
                    .sortWithinPartitions("tree", *order)
                    .withColumn("place", F.monotonically_increasing_id()), "ranked")
    placed = placed.withColumn("range", F.shiftright("place", 33))
    every = Window.partitionBy("tree")
    ranges = (placed.groupBy("tree", "range").agg(F.min("place").alias("first"),
                                                  F.count(F.lit(1)).alias("size"))
              .select("tree", "range", "first", F.sum("size").over(every).alias("width"),
                      (F.sum("size").over(every.orderBy("range")) - F.col("size")).alias("before")))
    return (placed.join(ranges, ["tree", "range"])
            .withColumn("rank", F.col("place") - F.col("first") + F.col("before"))
            .drop("range", "place", "first", "before"))


def build_manifest(rows: DataFrame, *order: str) -> Manifest:
    """The manifest of ``rows``, which have ``tree`` (not null), ``digest`` and the
    columns that order the leaves of a tree. Every 8 neighbours become the digest of
    their digests, height by height, until each tree has one node."""
    leaves = stored(ranked(rows, *order), "leaves")
    sizes = leaves.groupBy("tree").agg(F.max("width").alias("width"))
    nodes = [n or 0 for n in sizes.agg(*[
        F.sum(F.expr(f"(width - 1) div {FANOUT ** h} + 1")) for h in range(MOST_HEIGHTS)]).first()]
    heights = nodes.index(nodes[-1])
    level = leaves.select("tree", "rank", "width", "digest")
    records, tops = [], level.where("width = 1").withColumn("height", F.lit(0))
    for height in range(1, heights + 1):
        level = stored(
            level.where("width > 1")
            .groupBy("tree", F.expr(f"rank div {FANOUT}").alias("rank"), "width")
            .agg(F.sort_array(F.collect_list(F.struct(F.col("rank").alias("at"), "digest"))).alias("run"))
            .select("tree", "rank", F.expr(f"(width - 1) div {FANOUT} + 1").alias("width"),
                    F.sha2(F.array_join("run.digest", ""), 256).alias("digest"),
                    F.col("run.digest").alias("children")), "manifest")
        # Equal nodes have equal children and need one record.
        records.append(level.select("digest", "children").dropDuplicates(["digest"]))
        tops = tops.unionByName(level.where("width = 1").drop("children")
                                .withColumn("height", F.lit(height)))
    return Manifest(leaves, records, stored(tops.select("tree", "digest", "height"), "tops"), nodes)


def prove(manifest: Manifest, paths: DataFrame, asked: DataFrame | None = None) -> DataFrame:
    """Leaves with their ``path``: for each inner node from the root down, the digests on
    both sides of the child that leads to the leaf.

    ``paths`` has the path that leads to each tree's root, ``asked`` the leaves to prove
    (rows of the manifest's leaves; without it all of them). Leaves below the same node
    share the way there, so each node is opened once, not once for each leaf."""
    def held(df: DataFrame, nodes: int) -> DataFrame:
        return F.broadcast(df) if nodes <= SMALL else df

    leaves = (manifest.leaves if asked is None else asked).drop("digest")
    tops = manifest.tops.join(paths, "tree").withColumn("node", F.lit(0).cast("long"))
    digit = F.col("digit")
    step = F.struct(F.array_join(F.slice("children", F.lit(1), digit), "").alias("left"),
                    F.array_join(F.slice("children", digit + 2, F.lit(FANOUT)), "").alias("right"))
    found = leaves.join(tops.where("height = 0").drop("height", "node"), "tree")
    here = None
    for height in range(len(manifest.records), 0, -1):
        start = tops.where(F.col("height") == height).drop("height")
        here = start if here is None else here.unionByName(start)
        opened = (held(here, manifest.nodes[height]).join(manifest.records[height - 1], "digest")
                  .drop("digest"))
        if height == 1:
            below = (leaves.withColumn("node", F.expr(f"rank div {FANOUT}"))
                     .withColumn("digit", (F.col("rank") % FANOUT).cast("int"))
                     .join(held(opened, manifest.nodes[1]), ["tree", "node"]))
            return found.unionByName(
                below.withColumn("digest", F.get("children", digit))
                .withColumn("path", F.concat("path", F.array(step))).drop("node", "digit", "children"))
        here = (opened.select("*", F.posexplode("children").alias("digit", "digest"))
                .select("tree", (F.col("node") * FANOUT + digit).alias("node"), "digest",
                        F.concat("path", F.array(step)).alias("path")))
        if asked is not None:
            ways = leaves.select("tree", F.expr(f"rank div {FANOUT ** (height - 1)}").alias("node"))
            here = here.join(ways.distinct(), ["tree", "node"], "left_semi")
    return found


def proof(path: Column) -> Column:
    """The digests that a proof consists of, from the leaf up, as one text."""
    return F.array_join(F.transform(F.reverse(path), lambda s: F.concat(s.left, s.right)), "")


def folded(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf and the digests beside its path."""
    return F.aggregate(F.reverse(path), digest,
                       lambda d, s: F.sha2(F.concat(s.left, d, s.right), 256))


def verify_texts(docs: DataFrame) -> DataFrame:
    """Check texts as received against the manifest of the documents as listed.

    ``docs`` needs the columns of FIELDS as listed and ``received``, the text that
    arrived; any may be NULL and other columns are ignored. Leaves are ordered by
    doc_id in one tree per lang, and the trees by lang, NULL first. Rows with the same
    doc_id are leaves of their own, ordered by digest. Returns per row doc_id, ``leaf``
    (its listed digest), ``subroot`` (of its lang), ``root``, ``proof`` (the digests
    beside its path, from the leaf up), ``folded_root`` (what the received text and the
    proof give) and ``verified`` (whether that is the root)."""
    listed = [F.col(c) for c in FIELDS]
    received = [F.col("received") if c == "text" else F.col(c) for c in FIELDS]
    tree = F.when(F.col("lang").isNull(), "-").otherwise(F.concat(F.lit("="), "lang"))
    rows = stored(docs.select("doc_id", tree.alias("tree"), record_digest(*listed).alias("digest"),
                              record_digest(*received).alias("found")), "digests")
    trees = build_manifest(rows.withColumn("leaf", F.col("digest")), "doc_id", "digest")
    above = build_manifest(trees.tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"),
                                             "digest"), "name")
    top = above.tops.first()
    root = F.lit(top and top["digest"]).cast("string")
    nothing = docs.sparkSession.createDataFrame([("", [])], PATHS)
    subroots = stored(prove(above, nothing).select(
        F.col("name").alias("tree"), "path", F.col("digest").alias("subroot")), "subroots")
    return (prove(trees, subroots.drop("subroot")).join(subroots.drop("path"), "tree")
            .withColumn("folded_root", folded(F.col("found"), F.col("path")))
            .select("doc_id", "leaf", "subroot", root.alias("root"), proof(F.col("path")).alias("proof"),
                    "folded_root", (F.col("folded_root") == root).alias("verified")))
