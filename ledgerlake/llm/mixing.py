"""Mixes sources to target weights by balanced sampling.

A source's target says how often each of its words is taken on average.  Whole
repeats are given to every document; what is left is a probability of one more
copy.  The cube method turns these probabilities into choices: three documents
at a time move along the direction that changes neither their number nor their
words, until one of them reaches 0 or 1.  It runs in blocks; the few documents
that a block leaves open are gathered and go on together, and the last few are
settled by the choice that comes nearest to the target.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import ensure_checkpoint_dir

_LEFT_OPEN = 12


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, limit: float) -> DataFrame:
    """``source, n_documents, source_size, target`` from rows of ``source`` and ``size``.

    Sources in code point order, null last, take ``weights`` in turn and share
    ``share`` times all words by them.  No target exceeds ``limit`` times its
    source's size; the excess goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.count("*").alias("n_documents"), F.sum("size").alias("source_size"))
    every = Window.partitionBy(F.lit(0))  # one row per source, no documents
    turn = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn % len(weights)).cast("double"))
    most, total = limit * F.col("source_size"), share * F.sum("source_size").over(every)
    # Sources fill up in this order as the common level rises.
    filling = every.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    rest = F.sum("weight").over(every) - F.sum("weight").over(filling)
    full = F.sum(most).over(filling) + most / F.col("weight") * rest <= total
    marked = weighed.withColumn("full", full).withColumn("total", total)
    held = F.sum(F.when(F.col("full"), most).otherwise(0.0)).over(every)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(every)
    level = F.try_divide(F.col("total") - held, open_weight)
    return marked.select("source", "n_documents", "source_size",
                         F.when(F.col("full"), most).otherwise(F.least(most, F.col("weight") * level)).alias("target"))


def fly(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator, left_open: int = _LEFT_OPEN) -> np.ndarray:
    """Moves chances to 0 or 1, keeping their sum and the expected size, until ``left_open`` are left."""
    chance = chance.copy()
    waiting = np.flatnonzero((chance > 0) & (chance < 1))[::-1].tolist()
    active = [waiting.pop() for _ in range(min(3, len(waiting)))]
    draws = iter(rng.random(2 * len(chance) + 4))
    while len(active) == 3 and len(active) + len(waiting) > left_open:
        p, (a, b, c) = [chance[k] for k in active], [size[k] for k in active]
        way = (b - c, c - a, a - b) if a != b or b != c else (1, -1, 0)
        up = min((1 - x) / w if w > 0 else -x / w for x, w in zip(p, way) if w)
        down = min(x / w if w > 0 else (x - 1) / w for x, w in zip(p, way) if w)
        step = up if next(draws) * (up + down) < down else -down
        for k, x, w in zip(tuple(active), p, way):
            x += step * w
            if x < 1e-9 or x > 1 - 1e-9:
                x = round(x)
                active.remove(k)
            chance[k] = x
        while len(active) < 3 and waiting:
            active.append(waiting.pop())
    return chance


def land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Settles the last open chances by the choice whose size comes nearest to the expected one."""
    chance, left = chance.copy(), np.flatnonzero((chance > 0) & (chance < 1))
    choices = np.arange(1 << len(left))[:, None] >> np.arange(len(left)) & 1
    chance[left] = choices[np.abs(choices @ size[left] - chance[left] @ size[left]).argmin()]
    return chance


def _settle(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values(["draw", "doc_id", "size"], kind="stable")
    rng = np.random.default_rng(abs(int(block["draw"].iloc[0])))
    size = block["size"].to_numpy(float)
    chance = fly(block["chance"].to_numpy(), size, rng)
    return block.assign(chance=land(chance, size) if block["blocks"].iloc[0] == 1 else chance)


def mix_sources(documents: DataFrame, size: Column, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                limit: float = 2.0, block: int = 20_000) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies``: how often each document is taken.

    Targets are those of ``source_targets``.  A document is taken whole, at
    most ``limit`` rounded up times.  Every row counts, also one that repeats
    a ``doc_id``.  Rows without a ``doc_id`` are left out.  Reruns over the same rows
    agree.
    """
    sizes = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "source", size.cast("long").alias("size"))
    ensure_checkpoint_dir(documents.sparkSession)
    sizes = sizes.checkpoint()
    targets = source_targets(sizes, weights, share, limit).checkpoint()
    most = targets.agg(F.max("n_documents")).first()[0] or 0
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rows = (sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "source", "size", "source_size", "target", "n_documents", F.floor(rate).alias("whole"),
                    (rate - F.floor(rate)).alias("chance"), F.xxhash64("doc_id", F.lit("mix")).alias("draw")))
    settled, left = [], rows
    while True:
        # So many blocks that each holds about ``block`` of the source's open rows.
        blocks = F.ceil(F.col("n_documents") / block)
        cut = left.withColumn("blocks", blocks).withColumn("part", F.pmod("draw", "blocks"))
        done = cut.groupBy("source", "part").applyInPandas(_settle, cut.schema).drop("blocks", "part").checkpoint()
        if most <= block:
            settled.append(done)
            break
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled.append(done.where(~is_open))
        most = math.ceil(most / block) * _LEFT_OPEN
        left = done.where(is_open).withColumn("n_documents", F.ceil(F.col("n_documents") / block) * _LEFT_OPEN)
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out.select("doc_id", "source", "size", "source_size", "target",
                      (F.col("whole") + F.round("chance")).cast("long").alias("copies"))
