"""Exact duplicates through an extendible-hash index on shared files.

A directory maps the leading bits of a text's hash to a bucket. It starts with
one slot and doubles while a bucket holds more than its capacity, so buckets
cover key ranges of similar size. Each bucket has one owner task, which chains
the different texts of equal hashes, compares their bytes and writes the
bucket's file.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.arrays import dealt_by, per_batch
from signalyard.session import scratch_path

MAX_DEPTH = 14
ENTRY = "bucket int, key long, text_sha256 string, keep_id long, group_size long"


def build_directory(sizes: dict[int, int], capacity: int, max_depth: int = MAX_DEPTH) -> list[int]:
    """The bucket of every slot.

    ``sizes`` has the bytes under each ``max_depth``-bit prefix. An overfull
    bucket is split by its next bit; if it already uses all bits of the
    directory, the directory doubles first. A bucket that one prefix fills
    stays overfull: its owner reads it in key order, a chain at a time."""
    depth, slots, buckets = 0, [0], [(0, 0)]          # bucket: (its bits, their value)
    weight = lambda bits, value: sum(
        size for prefix, size in sizes.items() if prefix >> (max_depth - bits) == value)
    todo = [0]
    while todo:
        number = todo.pop()
        bits, value = buckets[number]
        if bits == max_depth or weight(bits, value) <= capacity:
            continue
        if bits == depth:
            slots = [b for b in slots for _ in range(2)]
            depth += 1
        buckets[number] = (bits + 1, 2 * value)
        buckets.append((bits + 1, 2 * value + 1))
        width = 1 << (depth - bits - 1)
        first = (2 * value + 1) * width
        slots[first:first + width] = [len(buckets) - 1] * width
        todo += [number, len(buckets) - 1]
    return slots


def combine_copies(batch: pa.RecordBatch) -> pa.RecordBatch:
    """One row per different text of the batch, so that a text with very many
    copies reaches its owner once per batch only."""
    merged = pa.Table.from_batches([batch]).group_by(["slot", "key", "text"]).aggregate(
        [("doc_id", "max"), ("doc_id", "count")])
    return pa.RecordBatch.from_arrays(
        [merged.column(c).combine_chunks() for c in
         ("slot", "key", "text", "doc_id_max", "doc_id_count")],
        names=["slot", "key", "text", "keep_id", "group_size"])


def chain_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the rows of equal texts. Rows come in key order; the chain holds
    the different texts that share the present key."""
    def entries(chain: list[list]) -> list[tuple]:
        return [(bucket, key, hashlib.sha256(text.encode()).hexdigest(), keep, size)
                for bucket, key, text, keep, size in chain]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        names = ["bucket", "key", "text_sha256", "keep_id", "group_size"]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 5, kinds)], names=names)

    chain: list[list] = []
    for batch in batches:
        done = []
        for row in zip(*(batch.column(c) for c in ("bucket", "key", "text", "keep_id",
                                                   "group_size"))):
            bucket, key, text, keep, size = (x.as_py() for x in row)
            if chain and chain[0][1] != key:
                done += entries(chain)
                chain = []
            for link in chain:
                if link[2] == text:
                    link[3] = max(link[3], keep)
                    link[4] += size
                    break
            else:
                chain.append([bucket, key, text, keep, size])
        yield packed(done)
    yield packed(entries(chain))


def build_index(docs: DataFrame, capacity: int = 32 << 20) -> DataFrame:
    """Write and return the index of all different texts: one file per bucket
    in the shared folder, with (bucket, key, text_sha256, keep_id, group_size).

    ``capacity`` is the bytes of text a bucket should hold at most."""
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("key")).withColumn(
        "slot", F.shiftrightunsigned("key", 64 - MAX_DEPTH).cast("int"))
    # At most 2**MAX_DEPTH rows reach the driver, whatever the input.
    sizes = {r["slot"]: r["size"] for r in
             keyed.groupBy("slot").agg(F.sum(F.octet_length("text") + 64).alias("size")).collect()}
    slots = build_directory(sizes, capacity)
    shift = MAX_DEPTH - (len(slots).bit_length() - 1)
    directory = spark.createDataFrame(list(enumerate(slots)), "entry int, bucket int")
    combined = per_batch(keyed.select("slot", "key", "text", "doc_id"), combine_copies,
                         "slot int, key long, text string, keep_id long, group_size long")
    owned = (combined.withColumn("entry", F.shiftright("slot", shift))
             .join(F.broadcast(directory), "entry")
             .select("bucket", "key", "text", "keep_id", "group_size"))
    path = scratch_path(spark, "exact-index")
    (dealt_by(owned, "bucket", "key").mapInArrow(chain_buckets, ENTRY)
     .write.partitionBy("bucket").parquet(path))
    return spark.read.schema(ENTRY).parquet(path)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` the group of equal texts that it belongs to.

    ``docs`` needs doc_id (unique, not null) and text; other columns are
    ignored. Texts are equal when all bytes are; NULL counts as empty. Returns
    doc_id, keep_id (the group's largest doc_id), group_size, kept and
    text_sha256."""
    index = build_index(docs).drop("bucket")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(text).alias("key"),
                       F.sha2(text.cast("binary"), 256).alias("text_sha256"))
    return rows.join(index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        "text_sha256")
