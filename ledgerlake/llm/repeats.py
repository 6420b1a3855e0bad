"""Removes passages that a corpus has seen before.

A word is repeated if it stands in a run of ``min_words`` words that occurred
earlier in the same order, wherever a line or sentence begins.  Hashing every
run of a corpus would move more than its text, so runs are sifted first: of
each, the least hash among the shorter runs inside it is counted over the
corpus.  Equal runs have the same least hash, so a run whose least hash is
unique can't be repeated.  The others are compared as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.near_duplicates import _mixed, _powers

# Bytes of text for each bit of the sieve, and its most bits.  A fuller sieve
# lets more runs through to the comparison; it never holds back a repeated one.
_BYTES_A_BIT, _MOST_BITS = 16, 1 << 30
_ROWS = 500_000


_BASE = 0x9E3779B97F4A7C15
_up = _down = np.ones(0, np.uint64)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Rising powers of the base, and those of its inverse."""
    global _up, _down
    if len(_up) < n:
        _up, _down = _powers(_BASE, 2 * n), _powers(pow(_BASE, -1, 1 << 64), 2 * n)
    return _up[:n], _down


def _words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word in lower case, and where the words start."""
    lower = text.replace("\u0130", "i").lower()  # the only letter that lower() makes longer
    codes = np.frombuffer(f" {lower} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = (codes != 32) & (codes - np.uint32(9) > 4)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, length = edges[::2], edges[1::2] - edges[::2]
    if not len(start):
        return np.zeros(0, np.uint64), start
    up, down = _tables(len(codes))
    letters = codes * up
    letters *= inside
    # Each sum is taken back to the text's start, so that a word's place doesn't matter.
    return _mixed(np.add.reduceat(letters, start + 1) * down[start] + length.astype(np.uint64)), start


def _runs(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` words."""
    n = len(words) - width + 1
    return _mixed(sum(words[j:j + n] * weight for j, weight in enumerate(_powers(0xD6E8FEB86659FD93, width))))


def _least(words: np.ndarray, min_words: int) -> np.ndarray:
    """For each run of ``min_words`` words, the least hash of the shorter runs inside it."""
    short = max(1, min_words * 2 // 5)
    least, done, width = _runs(words, short), 1, min_words - short + 1
    while done < width:
        step = min(done, width - done)
        least, done = np.minimum(least[:-step], least[step:]), done + step
    return least


def _least_hashes(min_words: int) -> Callable:
    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for text in batch["text"]:
                words = _words(text)[0]
                if len(words) < min_words:
                    continue
                least = _least(words, min_words)
                # Neighbours mostly share one hash.  It counts once for them all, but twice
                # where it lasts so long that it must stand in two places.
                at = np.flatnonzero(np.diff(least, prepend=~least[:1]))
                found.append(least[at].repeat(1 + (np.diff(at, append=len(least)) > min_words)))
            yield pd.DataFrame({"least": np.concatenate(found).view(np.int64)})
    return hashes


def _sieve(texts: DataFrame, min_words: int) -> np.ndarray:
    """A bitmap of the least hashes that occur more than once."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(_MOST_BITS, 1 << max(15, (size // _BYTES_A_BIT).bit_length()))
    slot = F.col("least").bitwiseAND(F.lit(bits - 1)) + 1
    parts = (texts.select("text").mapInPandas(_least_hashes(min_words), "least long")
             .groupBy("least").count().where("count > 1")
             .select(F.bitmap_bucket_number(slot).alias("part"), F.bitmap_bit_position(slot).alias("bit"))
             .repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")))
    sieve = np.zeros((bits >> 15, 1 << 12), np.uint8)
    for row in parts.collect():
        sieve[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return sieve.ravel()


def _likely_runs(shared, min_words: int) -> Callable:
    names = ("doc_id", "place", "start", "end", "digest", "again")

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sieve = shared.value
        for batch in batches:
            found, size = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words, start = _words(text)
                if len(words) < min_words:
                    continue
                slot = _least(words, min_words) & np.uint64(8 * len(sieve) - 1)
                place = np.flatnonzero(sieve[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)
                if not len(place):
                    continue
                digest = _runs(words, min_words)[place]
                _, first, which = np.unique(digest, return_index=True, return_inverse=True)
                # With the white space behind each word, and all before the first.
                edge = np.append(start, len(text))
                edge[0] = 0
                found.append((np.full(len(place), doc_id), place, edge[place], edge[place + min_words],
                              digest.view(np.int64), place - place[first[which]] >= min_words))
                size += len(place)
                if size > _ROWS:
                    yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*found)))))
                    found, size = [], 0
            if found:
                yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*found)))))
    return runs


def find_repeats(documents: DataFrame, min_words: int = 25) -> DataFrame:
    """``doc_id, start, end, n_words, first_doc_id``: the spans to remove.

    Documents rank by ``doc_id``.  A span is a longest stretch of words that
    each stand in a run of ``min_words`` words that an earlier document holds,
    or the same document before the run begins.  Words are compared in lower
    case, white space isn't.  Characters ``start`` to ``end`` (excluded) refer
    to the original text and take in the white space after the last word.
    ``first_doc_id`` is the least document that holds one of the runs.  Null
    and short texts have no runs, rows without a ``doc_id`` are left out, and
    rows that repeat one count as one document.
    """
    texts = documents.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    shared = documents.sparkSession.sparkContext.broadcast(_sieve(texts, min_words))
    runs = texts.mapInPandas(_likely_runs(shared, min_words), "doc_id long, place int, start int, end int, digest long, again boolean")
    first = runs.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"))
    later = runs.join(first, "digest").where("first_doc_id < doc_id or again")
    order = Window.partitionBy("doc_id").orderBy("place")
    apart = F.coalesce(F.col("place") - F.lag("place").over(order) > min_words, F.lit(False))
    return (later.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(order))
            .groupBy("doc_id", "span")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 (F.max("place") - F.min("place") + min_words).cast("long").alias("n_words"),
                 F.min("first_doc_id").alias("first_doc_id"))
            .select("doc_id", "start", "end", "n_words", "first_doc_id"))


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """The documents without their spans; all columns stay, ``n_chars`` follows the text.

    Documents that nothing is left of are dropped.
    """
    cuts = spans.groupBy(F.col("doc_id").alias("_cut_id")).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_cuts"))
    # What stands before each span, then what stands after the last.
    before = F.transform("_cuts", lambda c, i: F.substring(
        F.col("text"), F.coalesce(F.get("_cuts", i - 1)["end"], F.lit(0)) + 1,
        c["start"] - F.coalesce(F.get("_cuts", i - 1)["end"], F.lit(0))))
    after = F.substring(F.col("text"), F.element_at("_cuts", -1)["end"] + 1, F.length("text"))
    joined = documents.join(cuts, F.col("doc_id") == F.col("_cut_id"), "left")
    left = F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(F.concat(F.array_join(before, ""), after))
    out = joined.withColumn("text", left).where("_cuts is null or length(trim(text)) > 0")
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.when(F.col("_cuts").isNull(), F.col("n_chars"))
                             .otherwise(F.length("text").cast(documents.schema["n_chars"].dataType)))
    return out.select(*documents.columns)
