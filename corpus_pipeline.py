"""From raw documents to piece ids for training, one written table per stage.

Each stage is a function of (spark, docs, data_dir). It works on all documents
that the stage before it kept, and returns documents with the same columns; the
last one returns piece ids. ``run`` applies all stages to a folder of tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.exact import exact_duplicates
from signalyard.llm.jobs import read
from signalyard.llm.mixing import mix_sources
from signalyard.llm.near_copies import near_duplicates
from signalyard.llm.pieces import encode_and_decode
from signalyard.llm.toxicity import score_toxicity
from signalyard.session import scratch_path


def kept(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    return docs.join(verdicts.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the classifier calls toxic."""
    return kept(docs, score_toxicity(docs, read(spark, data_dir, "labels")).where("predicted = 0"))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return kept(docs, exact_duplicates(docs).where("kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return kept(docs, near_duplicates(docs).where("kept"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents until the sources weigh 1, 2, 3, repeating. A document
    that the mix takes several times comes back as so many rows."""
    turns = mix_sources(docs).select(
        "doc_id", F.explode(F.array_repeat(F.lit(0), F.col("repeats"))).alias("turn"))
    return docs.join(turns, "doc_id").select(*[docs[c] for c in docs.columns])


def as_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts with the vocabulary in TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_and_decode(docs, model)


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("source mix", mixed_sources),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
