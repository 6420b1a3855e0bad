"""From a table of documents to training sequences, stage by stage.

``run(spark, data_dir)`` takes ``<data_dir>/documents.parquet`` through all
``STAGES``.  Each stage's rows are written to the session's shared storage and
read back as the next one's documents, so a lost executor never costs more
than the stage at hand.  Every stage but the last returns the columns of
``documents``.  Rows without a ``doc_id`` go in the first stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import language, mixing, near_duplicates, packing, repeats
from ledgerlake.llm.queries import number_of_words
from ledgerlake.session import run_folder
from ledgerlake.sources.tables import read_table


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without text in any language: null texts and those without a letter."""
    found = language.identify_languages(docs, language.fit_languages(docs))
    return docs.where("doc_id is not null").where(~found["lang_pred"].eqNullSafe("und"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the least ``doc_id`` of each group of near copies."""
    first = near_duplicates.near_duplicates(docs).where("component_id = doc_id").select(F.col("doc_id").alias("_first_id"))
    return docs.join(first, F.col("doc_id") == F.col("_first_id"), "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes passages that an earlier document holds, and documents that nothing is left of."""
    return repeats.remove_spans(docs, repeats.find_repeats(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes each document as often as its source's target asks: not at all, once or twice."""
    copies = mixing.mix_sources(docs, number_of_words()).groupBy(F.col("doc_id").alias("_mixed_id")).agg(F.max("copies").alias("_copies"))
    taken = docs.join(copies.where("_copies > 0"), F.col("doc_id") == F.col("_mixed_id"))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens or a smaller power of two."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language ID", keep_identified),
    ("near duplicates", keep_one_of_each_group),
    ("substring dedup", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last stage's rows."""
    folder, docs = run_folder(spark, "corpus"), read_table(spark, data_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
