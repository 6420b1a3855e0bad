"""Runs of repeated words against trying every period."""

import random

from ledgerlake.llm import word_runs

SCHEMA = "doc_id long, text string, runs string, n_words int"


def _all_runs(words):
    """(start, length, period) of each run, by comparing words for every period."""
    found = set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start:end + period]
            if len(run) >= max(6, 4 * period) and not any(run[k:] == run[:-k] for k in range(1, period)):
                found.add((start, len(run), period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def _collapsed(words, runs):
    repeated = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in repeated)


def _made_up(rng):
    words = [rng.choice("abcdefghijklmnopqrst"[:rng.choice([1, 2, 3, 20])]) for _ in range(rng.choice([0, 1, 6, 30, 60]))]
    for _ in range(rng.randrange(4)):
        part = [rng.choice("abcdxyz") for _ in range(rng.randrange(1, 12))]
        at = rng.randrange(len(words) + 1)
        words[at:at] = (part * 12)[:rng.randrange(1, 60)]
    return words * rng.choice([1, 1, 1, 2, 4])


def _found(df):
    return {r["doc_id"]: ([tuple(run) for run in r["runs"]], r["collapsed"], r["n_words"]) for r in df.collect()}


def test_runs_match_every_period(spark):
    rng = random.Random(7)
    texts = {k: _made_up(rng) for k in range(200)}
    docs = spark.createDataFrame([(k, " \n".join(t), "r", 1) for k, t in texts.items()], SCHEMA)
    runs = {k: _all_runs(t) for k, t in texts.items()}
    want = {k: (runs[k], _collapsed(t, runs[k]), len(t)) for k, t in texts.items()}
    assert _found(word_runs.word_runs(docs)) == want
    assert sum(len(r) > 1 for r in runs.values()) > 20


def test_odd_texts(spark):
    large = 2**60 + 1
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "É é \x1c x"), (None, "a a a a a a"), (large, "a a a a a"), (large, "a a a a a")]
    got = sorted((tuple(r) for r in word_runs.word_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert got == sorted([(1, [], "", 0), (2, [], "", 0), (3, [], "", 0), (4, [], "É é \x1c x", 3), (None, [(0, 6, 1)], "a", 6),
                          (large, [], "a a a a a", 5), (large, [], "a a a a a", 5)], key=str)
    assert word_runs.word_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_very_long_texts(spark):
    part = [str(k) for k in range(997)]
    texts = ["same " * 500_000, " ".join(part * 500), " ".join(map(str, range(500_000)))]
    got = _found(word_runs.word_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[k][0] for k in range(3)] == [[(0, 500_000, 1)], [(0, 498_500, 997)], []]
    assert got[0][1] == "same" and got[1][1] == " ".join(part)
