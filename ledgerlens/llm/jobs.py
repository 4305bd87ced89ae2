"""Training-data jobs over the tables of a folder: ``job(spark, folder)`` returns one row per item.

Rows carry ids, sizes and checksums in place of texts and files, so that two
runs or two systems can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (jaccard_join, licences, metric_search, mixture, near_vectors, packing, personal_data,
                            repeated_passages, token_files, toxicity, vectors, web_archives)
from ledgerlens.session import materialize

#: The tokenizer file of the jobs, in the folder that TOKENIZER_DIR names.
TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the pattern matches, and all spans."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    counts = [personal_data.count_of(F.col("spans"), i).alias(f"n_{k}") for i, k in enumerate(personal_data.KINDS)]
    every = F.array_sort(F.concat("spans", "terms"))
    return found.select("doc_id", *counts, F.sha2(personal_data.describe(F.col("spans")), 256).alias("base_sha256"),
                        personal_data.describe(every).alias("spans"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles, named by the smallest id."""
    return jaccard_join.similar_documents(_table(spark, folder, "documents"), width=3, threshold=0.9, rows=6).select(
        "doc_id", "n_shingles", "component_id")


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others, on components in steps of 1/256."""
    steps = materialize(vectors.usable(_table(spark, folder, "embeddings")).withColumn(
        "embedding", F.transform("embedding", lambda x: F.floor(x * 256).cast("double"))), "vectors")
    return metric_search.largest_products(steps, steps.filter("vec_id % 50 = 0")).withColumn(
        "score", F.round("score").cast("long"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probabilities of being good text and of being toxic, and whether it is rejected."""
    docs = _table(spark, folder, "documents")
    rated = docs.select("doc_id", rate_toxicity(docs, _table(spark, folder, "labels")).alias("rated"))
    return rated.select("doc_id", F.col("rated.quality").alias("quality_probability"),
                        F.col("rated.toxic").alias("toxic_probability"), (F.col("rated.toxic") >= 0.5).alias("toxic"))


def rate_toxicity(docs: DataFrame, labels: DataFrame) -> F.Column:
    """Probabilities of ``quality`` and then ``toxic`` for the texts of ``docs``, by a chain fitted to ``labels``."""
    return toxicity.category_probabilities(F.col("text"), toxicity.fit_chain(docs, labels, ("quality", "toxic")))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names, with the places of their names."""
    return licences.find_licences(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest found by cosine of every fiftieth vector among all others."""
    stored = materialize(vectors.usable(_table(spark, folder, "embeddings")), "vectors")
    return near_vectors.nearest_neighbours(stored, stored.filter("vec_id % 50 = 0"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's pieces and their places in training sequences of 2,048 tokens."""
    return pack_texts(_table(spark, folder, "documents"))


def pack_texts(docs: DataFrame) -> DataFrame:
    """``pack_tokens`` with the CRC-32 of each piece's ids in their place."""
    return pack_tokens(docs).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                                    "sequence_id", "offset")


def pack_tokens(docs: DataFrame) -> DataFrame:
    """Tokenise ``docs`` and place every piece, with its token ids, in sequences of 2,048 tokens."""
    pieces = materialize(packing.token_pieces(docs, _tokenizer(), narrow=True), "pieces")
    return packing.pack(pieces).withColumn("ids", packing.widen("ids", "length"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as Arrow files of 2,048-token sequences, and report each document from them."""
    manifest = token_files.write_token_files(_table(spark, folder, "documents"), _tokenizer())
    return token_files.read_documents(manifest)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to seekable WARC bundles, equal payloads once, and report each record read back from them."""
    index = web_archives.write_archives(web_archives.mark_revisits(_table(spark, folder, "pages")))
    return web_archives.read_archives(index).drop("payload")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes, by source weights 3, 1, 2."""
    docs = _table(spark, folder, "documents")
    sizes = materialize(docs.select("doc_id", "source", mixture.word_count().alias("size")), "sizes")
    return mixture.mix_sources(sizes).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the strings of 200 bytes that occur more than once: sizes and a digest of what is left."""
    cut = repeated_passages.remove_repeats(_table(spark, folder, "documents"), width=200)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
