"""Finds stretches of text in which the same words come round again and again.

A run is a stretch of words that repeats with a smallest period, at least
``TIMES`` times over, and can't be made longer on either side.  Each text gets a
grammar: Re-Pair gives a name to the most frequent pair of neighbours, time
after time, until no pair is found twice; what is left is paired as it stands.
A run then lies across the middle of the smallest part that holds it whole.
Equal parts have one name, so their middle is looked at once, and what is found
there is carried over to all places of that name.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST, TIMES = 6, 4
# Words that are taken at a time; a longer text is taken by itself.
_STEP = 400_000
_PRIME, _BASE = (1 << 31) - 1, 1_103_515_245


def _name_pairs(symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The grammar's parts: rows of name, start, middle and end, with a row for each place.

    ``symbols`` are the words of several texts as numbers that no two texts
    share, ``owner`` the text of each.  In one pass a pair is named if it is
    more frequent than those that it overlaps, so passes are few.
    """
    start, parts, names = np.arange(len(symbols) + 1), [], len(symbols)
    live = np.ones(len(symbols), bool)  # pairs that could be repeated, by their first symbol

    def join(first: np.ndarray, name: np.ndarray) -> None:
        nonlocal symbols, start, live
        parts.append(np.stack([name, start[first], start[first + 1], start[first + 2]]))
        symbols[first], keep = name, np.ones(len(start), bool)
        keep[first + 1] = False
        symbols, live, start = symbols[keep[:-1]], live[keep[:-1]], start[keep]

    symbols = symbols.copy()
    while True:
        at = np.flatnonzero(live[:-1])
        _, pair, found = np.unique(symbols[at] << 32 | symbols[at + 1], return_inverse=True, return_counts=True)
        # Equally frequent pairs rank in random order, as an order along the text would let one win at a time.
        tie = np.random.default_rng(0).permutation(len(found))[pair]
        found = found[pair]
        rank = np.zeros(len(symbols) + 1, np.int64)
        rank[at] = np.where(found > 1, found * (len(at) + 1) + tie + 1, 0)
        at, pair = at[found > 1], pair[found > 1]
        if not len(at):
            break
        # Neighbours of equal rank are a symbol in a row; every other pair of them is taken.
        change = np.diff(rank, prepend=-1) != 0
        since = at - np.maximum.accumulate(np.where(change, np.arange(len(rank)), 0))[at]
        taken = (since % 2 == 0) & (~change[at] | (rank[at] > rank[at - 1])) & (rank[at] >= rank[at + 1])
        first = at[taken]
        live = rank[:-1] > 0
        live[first] = live[np.maximum(first - 1, 0)] = True
        join(first, names + pair[taken])
        names += int(pair.max()) + 1
    while True:
        text = owner[start[:-1]]
        place = np.arange(len(text))
        place -= np.maximum.accumulate(np.where(np.diff(text, prepend=-1) != 0, place, 0))
        first = np.flatnonzero((place[:-1] % 2 == 0) & (text[1:] == text[:-1]))
        if not len(first):
            break
        join(first, names + np.arange(len(first)))
        names += len(first)
    parts = np.concatenate(parts, 1) if parts else np.zeros((4, 0), np.int64)
    return parts[:, parts[3] - parts[1] >= LEAST]


def _agree(words: np.ndarray, period: int, at: int, stop: int, step: int) -> int:
    """Where words first differ from those ``period`` later, going from ``at`` towards ``stop``."""
    width = 32
    while at != stop:
        until = min(at + width, stop) if step > 0 else max(at - width, stop)
        low, high = (at, until) if step > 0 else (until + 1, at + 1)
        differ = np.flatnonzero(words[low:high] != words[low + period:high + period])
        if len(differ):
            return low + int(differ[0 if step > 0 else -1])
        at, width = until, 4 * width
    return stop


def _runs_after(words: np.ndarray, low: np.ndarray, middle: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Runs over each middle with two periods or more behind it: rows of part, start, end and period."""
    n = len(words)
    places = np.sort(words * n + np.arange(n))
    word, place = np.divmod(places, n)
    following = np.full(n, 2 * n)
    following[place[:-1]] = np.where(word[1:] == word[:-1], place[1:], 2 * n)
    # Sums of powers tell stretches that differ apart; equal ones are compared word by word.
    power = np.ones(n + 1, np.int64)
    done = 1
    while done <= n:
        more = min(done, n + 1 - done)
        power[done:done + more] = power[:more] * (power[done - 1] * _BASE % _PRIME) % _PRIME
        done += more
    sums = np.concatenate([[0], np.cumsum((words * 48_271 + 11) % _PRIME * power[:-1] % _PRIME)])

    out, part, longest = [], np.arange(len(low)), (high - low) // TIMES
    at = following[middle]
    while len(part):
        # A period is the way to a later place of the middle's first word.
        period = at - middle[part]
        fits = (period <= longest[part]) & (middle[part] + 2 * period <= high[part])
        part, at, period = part[fits], at[fits], period[fits]
        b = middle[part]
        once, again = sums[b + period] - sums[b], sums[b + 2 * period] - sums[b + period]
        at = following[at]
        for k in np.flatnonzero(once % _PRIME * power[period] % _PRIME == again % _PRIME):
            p, q, here = part[k], int(period[k]), int(b[k])
            end = _agree(words, q, here, int(high[p]) - q, 1)
            if end < here + q:
                continue
            start = _agree(words, q, here - 1, int(low[p]) - 1, -1) + 1
            if end + q - start >= max(LEAST, TIMES * q):
                out.append((p, start, end + q, q))
            # Shorter ways than this can only be multiples of the period.
            later = np.searchsorted(places, words[here] * n + max(end, here + q) + 1)
            at[k] = place[later] if later < n and word[later] == words[here] else 2 * n
    return np.array(out, np.int64).reshape(-1, 4).T


def find_runs(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """All runs of several texts, in order of start and period: rows of start, end and period."""
    n = len(words)
    parts = _name_pairs(words, owner)
    _, first, name = np.unique(parts[0], return_index=True, return_inverse=True)
    low, middle, high = parts[1:, first]
    after = _runs_after(words, low, middle, high)
    # Runs with two periods before the middle are found from behind.
    before = _runs_after(np.ascontiguousarray(words[::-1]), n - high, n - middle, n - low)
    part, start, end, period = np.concatenate([after, [before[0], n - before[2], n - before[1], before[3]]], 1)
    if not len(part):
        return np.zeros((3, 0), np.int64)
    # From the first place of each name to all of them.
    order = np.argsort(part, kind="stable")
    held = np.bincount(part, minlength=len(low))
    place = np.repeat(np.arange(len(name)), held[name])
    nth = np.arange(len(place)) - np.repeat(np.cumsum(held[name]) - held[name], held[name])
    run = order[(np.cumsum(held) - held)[name[place]] + nth]
    moved = parts[1, place] - low[name[place]]
    start, end, period = start[run] + moved, end[run] + moved, period[run]
    # Of a run that was cut off at a part's edge, a larger part holds the whole.
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = end + period * (n + 1)
    whole = np.diff(np.maximum.accumulate(reach), prepend=-1) > 0
    start, end, period = start[whole], end[whole], period[whole]
    order = np.lexsort((period, start))
    return np.stack([start[order], end[order], period[order]])


def _look_through(texts: list[list[bytes]]) -> list[tuple[list[dict], str, int]]:
    lengths, numbers, ids = np.array([len(t) for t in texts]), count(), []
    for text in texts:
        seen = defaultdict(numbers.__next__)
        ids.append(np.fromiter(map(seen.__getitem__, text), np.int64, len(text)))
    start, end, period = find_runs(np.concatenate(ids), np.repeat(np.arange(len(texts)), lengths))
    begin = np.cumsum(lengths) - lengths
    cut = np.searchsorted(start, [*begin, lengths.sum()])
    out = []
    for text, b, low, high in zip(texts, begin, cut[:-1], cut[1:]):
        runs, repeated = [], np.zeros(len(text) + 1, np.int64)
        for s, e, q in zip(start[low:high] - b, end[low:high] - b, period[low:high]):
            runs.append({"start": int(s), "length": int(e - s), "period": int(q)})
            repeated[s + q] += 1
            repeated[e] -= 1
        kept = compress(text, np.cumsum(repeated[:-1]) == 0) if runs else text
        out.append((runs, b" ".join(kept).decode("utf-8", "surrogatepass"), len(text)))
    return out


def _steps(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        rows, group, size = [], [], 0
        for k, text in enumerate(part["text"], 1):
            group.append((text or "").encode("utf-8", "surrogatepass").split())
            size += len(group[-1])
            if size > _STEP or k == len(part):
                rows += _look_through(group)
                group, size = [], 0
        found = pd.DataFrame(rows, columns=["runs", "collapsed", "n_words"])
        yield pd.concat([part[["doc_id"]].reset_index(drop=True), found], axis=1)


def word_runs(documents: DataFrame) -> DataFrame:
    """For each row its ``doc_id``, ``runs``, ``collapsed`` and ``n_words``.

    ``runs`` lists start (number of the first word, from 0), length and period
    in words, by start, then period.  ``collapsed`` is the text's words with one
    blank between them, less those that a run holds after its first period.  A
    text that is null or without a word has no runs and an empty ``collapsed``.
    Repeated rows are looked at one by one.
    """
    # As text, so that an id stays whole beside one that is null.
    rows = documents.select(F.col("doc_id").cast("string"), "text")
    found = rows.mapInPandas(_steps, "doc_id string, runs array<struct<start: long, length: long, period: long>>, "
                                     "collapsed string, n_words long")
    return found.withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))
