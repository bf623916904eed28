"""Ready-made corpus jobs of (spark, data_dir) -> DataFrame.

Texts come back as digests, so results stay small enough to compare between
runs; the operators themselves return the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm import (alignment, contamination, exact, extraction, languages, mixing,
                            near_copies, phrases, pieces, suffixes, toxicity, vectors)
from signalyard.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once every string of 200 bytes that
    occurs more than once is cut."""
    out = suffixes.remove_repeated_strings(read(spark, data_dir, "documents"), length=200)
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once every sequence of 35 words that
    occurs more than once is cut."""
    out = phrases.remove_repeated_passages(read(spark, data_dir, "documents"), length=35)
    return out.select("doc_id", "n_words", "n_removed",
                      F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of each document."""
    return near_copies.near_duplicates(read(spark, data_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of each document."""
    return exact.exact_duplicates(read(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with equal labels and a cosine of 0.93
    or more."""
    return vectors.near_vectors(read(spark, data_dir, "embeddings"), cosine=0.93)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document."""
    return languages.identify_languages(read(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's piece ids and of the text they decode to.
    The vocabulary is ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    out = pieces.encode_and_decode(read(spark, data_dir, "documents"), model)
    return out.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return extraction.extract_main_text(read(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix in which the sources
    weigh 1, 2, 3, repeating."""
    out = mixing.mix_sources(read(spark, data_dir, "documents"), weights=(1, 2, 3))
    return out.select("doc_id", "size", "source_size", "target", "taken")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is."""
    return toxicity.score_toxicity(read(spark, data_dir, "documents"),
                                   read(spark, data_dir, "labels"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document. The files are
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f)
             for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    out = alignment.align_tokenizers(read(spark, data_dir, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return out.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                      digest.alias("groups_sha256"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats phrases of benchmark items, and of which."""
    out = contamination.find_contamination(read(spark, data_dir, "documents"),
                                           read(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return out.select("doc_id", "n_words", hit.alias("n_hit"),
                      F.size("items").cast("long").alias("n_items"),
                      F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                      (F.size("spans") > 0).alias("contaminated"))
