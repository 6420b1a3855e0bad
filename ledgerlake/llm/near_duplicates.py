"""Joins documents whose sets of word shingles are alike, and groups them.

Documents with equal sets are joined first; from then on one stands for all.
Two sets with a Jaccard similarity of 0.8 share one of their 12 least shingle
hashes but for a chance of 0.2 ** 12, so documents meet in a bucket for each of
those.  Within a bucket, a tree over the documents holds in each node the
OR-combined token bitmaps and the range of set sizes below it.  Pairs of nodes
that can't overlap enough are dropped as a whole; what is left is counted
exactly.  A bucket gives the links that connect its groups, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import ensure_checkpoint_dir

SHINGLE, LEAST = 5, 12
# Likeness as a fraction, so that the comparison is exact.
ALIKE, OF = 80, 100
_BITS = 512
_LEAF = 16
# Shingles that one task takes from a bucket; larger buckets are cut into blocks that all meet.
_BLOCK = 3_000_000


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of five words, ASCII letters in lower case.

    Fewer words give one hash of them all; none give an empty array.
    """
    data = np.frombuffer(b" " + (text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    at = np.flatnonzero(inside)
    if not len(at):
        return np.zeros(0, np.uint64)
    first = np.flatnonzero(~inside[at - 1])
    length = np.diff(first, append=len(at))
    place = np.arange(len(at)) - np.repeat(first, length)
    codes = _mixed(data[at].astype(np.uint64) + np.uint64(1)) * _powers(0x9E3779B97F4A7C15, int(length.max()))[place]
    words = _mixed(np.add.reduceat(codes, first) + length.astype(np.uint64))
    k = min(SHINGLE, len(words))
    weights = _powers(0xD6E8FEB86659FD93, k)
    runs = sum(words[j:len(words) - k + 1 + j] * weights[j] for j in range(k))
    return np.unique(_mixed(runs + np.uint64(k)))


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingles(t) for t in batch["text"]]
        total = lambda salt: np.array([_mixed(s ^ np.uint64(salt)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets], "one": total(1), "two": total(2),
                            "least": [s[:LEAST].view(np.int64) for s in sets]})


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "buckets": batch["buckets"], "tokens": [shingles(t).tobytes() for t in batch["text"]]})


class SignatureTree:
    """Documents of one bucket by size, with bitmaps and ranges for each node."""

    def __init__(self, sets: list[np.ndarray]):
        self.size = np.array([len(s) for s in sets])
        bits = np.zeros((len(sets), _BITS), bool)
        bits[np.repeat(np.arange(len(sets)), self.size), np.concatenate(sets) >> np.uint64(55)] = True
        packed = np.packbits(bits, axis=1).view(np.uint64)
        spare = self.size - np.bitwise_count(packed).sum(1)  # shingles that share a bit with another
        # By level from the documents up: bitmap, least and greatest size, most spare.
        self.levels = [(packed, self.size, self.size, spare)]
        while len(self.levels[-1][0]) > 1:
            cut = np.arange(0, len(self.levels[-1][0]), _LEAF)
            bitmap, low, high, spare = self.levels[-1]
            self.levels.append((np.bitwise_or.reduceat(bitmap, cut), np.minimum.reduceat(low, cut),
                                np.maximum.reduceat(high, cut), np.maximum.reduceat(spare, cut)))

    def _possible(self, a: tuple, b: tuple) -> np.ndarray:
        """Whether a document below ``a`` can be alike enough to one below each of ``b``."""
        common = np.bitwise_count(a[0] & b[0]).sum(-1)
        most = np.minimum(np.minimum(a[2], b[2]), common + np.minimum(a[3], b[3]))
        return (OF + ALIKE) * most >= ALIKE * (a[1] + b[1])

    def partners(self) -> Iterator[tuple[int, np.ndarray]]:
        """Each document with the later ones that it can be alike to."""
        own = self.levels[min(1, len(self.levels) - 1)]
        for k in range(len(own[0])):
            node = tuple(x[k] for x in own)
            found = np.zeros(1, np.int64)
            for level in self.levels[::-1]:
                if level is not self.levels[-1]:
                    found = (found[:, None] * _LEAF + np.arange(_LEAF)).ravel()
                    found = found[found < len(level[0])]
                found = found[self._possible(node, tuple(x[found] for x in level))]
            for a in range(k * _LEAF, min((k + 1) * _LEAF, len(self.size))):
                later = found[found > a]
                yield a, later[self._possible(tuple(x[a] for x in self.levels[0]), tuple(x[later] for x in self.levels[0]))]


def links(ids: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of alike documents that connect the same groups as all such pairs do."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sets = ids[order], [sets[k] for k in order]
    tree, group, out = SignatureTree(sets), np.arange(len(sets)), []
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    end = np.cumsum(tree.size)
    start, marked = end - tree.size, np.zeros(len(token), np.int64)
    for a, others in tree.partners():
        others = others[group[others] != group[a]]
        if not len(others):
            continue
        marked[token[start[a]:end[a]]] = 1
        length = tree.size[others]
        cut = np.cumsum(length) - length
        common = np.add.reduceat(marked[token[np.arange(length.sum()) + np.repeat(start[others] - cut, length)]], cut)
        marked[token[start[a]:end[a]]] = 0
        for b in others[OF * common >= ALIKE * (tree.size[a] + length - common)]:
            if group[a] != group[b]:
                group[group == group[b]] = group[a]
                out.append((int(ids[a]), int(ids[b])))
    return out


def _links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links within each bucket of a partition sorted by bucket."""
    bucket, ids, sets, out = None, [], [], []
    for batch in batches:
        for key, doc_id, tokens in zip(batch["bucket"], batch["doc_id"], batch["tokens"]):
            if key != bucket:
                if len(ids) > 1:
                    out += links(np.array(ids), sets)
                bucket, ids, sets = key, [], []
            ids.append(doc_id)
            sets.append(np.frombuffer(tokens, np.uint64))
        yield pd.DataFrame(out, columns=["a", "b"], dtype=np.int64)
        out = []
    if len(ids) > 1:
        yield pd.DataFrame(links(np.array(ids), sets), columns=["a", "b"], dtype=np.int64)


def connected(edges: DataFrame) -> DataFrame:
    """``node, root`` for each end of ``a, b``: the least node that it is connected with.

    Each round points every node's neighbours to the least of them, first the
    greater neighbours, then the lesser ones, until nothing changes.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    mark = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b").union(low)
        edges = small.distinct().checkpoint()
        now = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == mark:
            break
        mark = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row.

    Two documents are linked if 80 % or more of the shingles that either has
    are in both; ``component_id`` is the least ``doc_id`` that links lead to.
    Null texts and texts without words have no shingles and no links; rows without a
    ``doc_id`` are left out.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = texts.mapInPandas(_sketches, "doc_id long, n_shingles long, one long, two long, least array<long>").checkpoint()
    same = ["n_shingles", "one", "two"]
    classes = (sketches.where("n_shingles > 0").groupBy(*same)
               .agg(F.min("doc_id").alias("class_id"), F.first("least").alias("least")).checkpoint())
    # Buckets with the same documents are one; those with a single document have no pairs.
    members = classes.select("class_id", "n_shingles", F.explode("least").alias("token"))
    met = (members.groupBy("token").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("weight"),
                                        F.bit_xor(F.xxhash64("class_id")).alias("who"))
           .where("n > 1").groupBy("n", "weight", "who").agg(F.min("token").alias("token"))
           .select("token", F.ceil(F.col("weight") / _BLOCK).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int")
    placed = (members.join(met, "token").withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("class_id", F.struct("token", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")).alias("bucket")))
    by_document = placed.groupBy("class_id").agg(F.collect_list(F.xxhash64("bucket")).alias("buckets"))
    sets = (texts.join(by_document, F.col("doc_id") == F.col("class_id")).select("doc_id", "text", "buckets").mapInPandas(
        _sets, "doc_id long, buckets array<long>, tokens binary"))
    dealt = sets.select("doc_id", "tokens", F.explode("buckets").alias("bucket")).repartition("bucket").sortWithinPartitions("bucket")
    groups = connected(dealt.mapInPandas(_links, "a long, b long"))
    roots = (classes.join(groups, F.col("class_id") == F.col("node"), "left")
             .select(*[F.col(c).alias(f"_{c}") for c in same], F.coalesce("root", "class_id").alias("root")))
    of_class = [F.col(c) == F.col(f"_{c}") for c in same]
    return sketches.join(roots, of_class, "left").select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
