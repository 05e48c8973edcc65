"""Prepare a document corpus for training: filter, deduplicate, mix and tokenize.

Each stage takes the documents that the one before it kept, ``(spark, docs, tables_dir)``,
and all but the last return rows with the columns of the ``documents`` table.

A document is known by its ``doc_id``.  Rows without one are left out by the first stage.  Rows
that share one are parts of a document: from the second stage on they are kept, dropped and
repeated together, also if their texts are equal.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmap.llm.byte_pairs import RANK_FILE, coded_digests, read_ranks
from shelfmap.llm.exact_duplicates import exact_duplicates
from shelfmap.llm.mixing import mix_sources
from shelfmap.llm.near_duplicates import near_duplicates
from shelfmap.llm.quality_rules import quality_rules
from shelfmap.session import work_path
from shelfmap.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject, and the boilerplate lines of the others."""
    own = {name: f"own_{i}" for i, name in enumerate(docs.columns)}  # extra columns may be named like a measure
    others = tuple(own[name] for name in docs.columns if name not in ("doc_id", "text"))
    measured = quality_rules(docs.toDF(*own.values()), own["doc_id"], own["text"], own["source"], other_cols=others)
    whole = measured.select(F.inline(F.array(F.struct(*measured.columns))))  # else the filter computes all measures once more
    kept = whole.where("kept and doc_id is not null").withColumn(own["n_chars"], F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*(F.col(name if name in ("doc_id", "text") else own[name]).alias(name) for name in docs.columns))


def different_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return docs.join(exact_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def dissimilar_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their target weights."""
    copies = mix_sources(docs).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    copies = copies.select(F.col("doc_id").alias("_doc_id"), F.col("copies").cast("int").alias("_copies"))
    repeated = F.array_repeat(F.struct(*docs.columns), F.col("_copies"))
    return docs.join(copies, F.col("doc_id") == F.col("_doc_id")).select(F.inline(repeated))


def encoded_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode every document of the mix, with a digest of its ids and of the text they decode to."""
    return coded_digests(docs, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)))


STAGES = [
    ("quality rules", good_documents),
    ("exact duplicates", different_documents),
    ("near-duplicates", dissimilar_documents),
    ("source mix", mixed_documents),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder and read again."""
    docs, folder = read_table(spark, tables_dir, "documents"), work_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
