"""Drops lines that many documents share, such as menus, notices and licence lines.

A line is known by its key: blanks at both ends removed, ASCII letters in lower
case.  Keys are hashed and counted once per document; a line whose key is
common goes from every document, and the other lines are joined in their order.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import let
from ledgerlake.session import ensure_checkpoint_dir

_BLANKS = " \t\n\x0b\x0c\r"
# Common lines that may be sent to every task: those found most often.
_MOST_COMMON = 100_000


def _keys(text: Column, min_chars: int) -> Column:
    """A 64-bit hash of each line's key by position; null for keys under ``min_chars``."""
    lines = F.split(F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase), "\n")
    return F.transform(F.transform(lines, lambda line: F.btrim(line, F.lit(_BLANKS))),
                       lambda key: F.when(F.char_length(key) >= min_chars, F.xxhash64(key)))


def common_keys(documents: DataFrame, min_documents: int, min_chars: int) -> DataFrame:
    """``key`` and ``found`` (number of documents) of each line in ``min_documents`` or more."""
    each = documents.select(F.explode(F.array_distinct(_keys(F.col("text"), min_chars))).alias("key"))
    return each.where("key is not null").groupBy("key").agg(F.count("*").alias("found")).where(F.col("found") >= min_documents)


def drop_common_lines(documents: DataFrame, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """Each document's ``doc_id``, ``text`` without common lines, ``n_lines`` before and ``n_dropped``.

    Lines end at line feeds.  A null or empty text is one empty line, and comes
    back empty.  Every row counts as a document of its own, also one that
    repeats another or has no ``doc_id``.  Lines with a key of fewer than
    ``min_chars`` characters always stay.

    A line that a large part of all documents holds would put them all in one
    task of a join.  The lines found most often, whose number is bounded, are
    therefore sent to every task; only the others meet by key.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    common = common_keys(documents, min_documents, min_chars).checkpoint()
    total = common.agg(F.sum("found")).first()[0] or 0
    # No more than _MOST_COMMON lines can each have this share of all finds.
    often = F.col("found") * _MOST_COMMON >= total
    most = common.where(often).select("key", F.lit(True).alias("is_most"))
    rest = common.where(~often).select(F.col("key").alias("rest_key"), F.lit(True).alias("is_rest"))

    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    lines = texts.select("doc_id", "text_key", F.posexplode(_keys(F.col("text"), min_chars)).alias("position", "key"))
    lines = lines.where("key is not null").join(F.broadcast(most), "key", "left")
    # A line that is already found common is dealt anywhere instead of by its key.
    lines = lines.withColumn("key", F.when(F.col("is_most"), F.xxhash64("doc_id", "position")).otherwise(F.col("key")))
    dropped = lines.join(rest, F.col("key") == F.col("rest_key"), "left").where("is_most or is_rest").groupBy(
        F.col("doc_id").alias("dropped_id"), F.col("text_key").alias("dropped_key")).agg(
        F.collect_set("position").alias("dropped"))

    joined = texts.join(dropped, F.col("doc_id").eqNullSafe(F.col("dropped_id")) & (F.col("text_key") == F.col("dropped_key")), "left")
    text = F.coalesce("text", F.lit(""))
    kept = let(F.split(text, "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped")), lambda k: F.get(lines, k)), "\n"))
    return joined.select("doc_id", F.when(F.col("dropped").isNull(), text).otherwise(kept).alias("text"),
                         F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
                         F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
