"""Scores texts for toxicity with a small recurrent network.

A gated recurrent network reads windows of words in both directions; attention
over its states gives each window one vector and one score.  A word enters by
its letters, and by what they and the word itself say in labelled texts: log odds
of letter triples and of the word.  Windows overlap, all of them are scored, and
a text scores as its worst window.  Everything is numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.language import word_triples

WINDOW, STRIDE, HIDDEN, LETTERS = 64, 48, 6, 16
INPUTS = 4 + LETTERS
_FOLDS = 5
_STEPS = 150  # of learning at least, however few texts there are
_TRIPLES = 1 << 18
_AT_ONCE = 1024  # windows in one pass of the network


def _word_keys(triples: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit key of each word from its letter triples."""
    place = np.arange(len(triples)) - np.repeat(first, np.diff(first, append=len(triples)))
    spread = (triples + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    turn = (place % 61).astype(np.uint64)
    return np.add.reduceat((spread << turn | spread >> np.uint64(64) - np.maximum(turn, np.uint64(1))) * (spread | np.uint64(1)), first)


def _log_odds(toxic: np.ndarray, clean: np.ndarray, n: np.ndarray) -> np.ndarray:
    """How much likelier toxic texts hold something than clean ones; near 0 for what few texts hold."""
    share = n / n.sum()
    return np.log((toxic + 4 * share[1]) / (clean + 4 * share[0]) * share[0] / share[1]).astype(np.float32)


@dataclass
class Text:
    """A text's words: letter triples of all of them, where each word's begin, and a key of each word."""

    triples: np.ndarray
    first: np.ndarray
    keys: np.ndarray

    @staticmethod
    def read(text: str) -> "Text":
        triples, first, _, _ = word_triples(text)
        return Text(triples, first, _word_keys(triples, first) if len(first) else np.zeros(0, np.uint64))


@dataclass
class Evidence:
    """Log odds of words and letter triples, from the number of texts with each."""

    keys: np.ndarray
    odds: np.ndarray
    triple_odds: np.ndarray

    @staticmethod
    def fit(texts: list[Text], toxic: np.ndarray) -> "Evidence":
        triple_counts, words = np.zeros((2, _TRIPLES)), ([np.zeros(1, np.uint64)], [np.zeros(1, np.uint64)])
        for text, label in zip(texts, toxic):
            triple_counts[label, np.unique(text.triples)] += 1
            words[label].append(np.unique(text.keys))
        n, words = np.bincount(toxic, minlength=2), [np.concatenate(w) for w in words]
        keys, inverse = np.unique(np.concatenate(words), return_inverse=True)
        clean, bad = (np.bincount(part, minlength=len(keys)) for part in np.split(inverse, [len(words[0])]))
        often = (clean + bad >= 4) | (keys == 0)
        return Evidence(keys[often], _log_odds(bad, clean, n)[often], _log_odds(triple_counts[1], triple_counts[0], n))

    def inputs(self, text: Text) -> np.ndarray:
        """Words x inputs: what the word, its likeliest triple and all its triples say, a constant, and its letters."""
        n, length = len(text.first), np.diff(text.first, append=len(text.triples))
        if not n:
            return np.zeros((0, INPUTS), np.float32)
        at = np.minimum(np.searchsorted(self.keys, text.keys), len(self.keys) - 1)
        says = self.triple_odds[text.triples]
        # Triples dealt into a few classes spell the word well enough to tell it from most others.
        letters = np.bincount(np.repeat(np.arange(n) * LETTERS, length) + text.triples % LETTERS, minlength=n * LETTERS)
        return np.column_stack([np.where(self.keys[at] == text.keys, self.odds[at], 0), np.maximum.reduceat(says, text.first),
                                np.add.reduceat(says, text.first) / length, np.ones(n),
                                letters.reshape(n, LETTERS) / np.sqrt(length)[:, None]]).astype(np.float32)


def windows(inputs: np.ndarray) -> np.ndarray:
    """Overlapping windows of a text's words, the last one padded with zeros."""
    n = max(1, -(-max(len(inputs) - WINDOW, 0) // STRIDE) + 1)
    padded = np.zeros(((n - 1) * STRIDE + WINDOW, INPUTS), np.float32)
    padded[:len(inputs)] = inputs
    return padded[np.arange(n)[:, None] * STRIDE + np.arange(WINDOW)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class GatedNetwork:
    """Both reading directions are the first axis of all recurrent arrays."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(0, 0.3, shape)).astype(np.float32)
        self.weights = {"x": draw(2, INPUTS, 3 * HIDDEN), "h": draw(2, HIDDEN, 3 * HIDDEN), "attend": draw(2 * HIDDEN),
                        "out": draw(2 * HIDDEN), "bias": np.zeros(1, np.float32)}

    def _read(self, x: np.ndarray) -> tuple[np.ndarray, list]:
        """States (words, windows, both directions' units), and what ``gradient`` needs."""
        w, steps = self.weights, []
        both = np.stack([x, x[:, ::-1]]).transpose(2, 0, 1, 3)  # words, directions, windows, inputs
        h, states = np.zeros((2, len(x), HIDDEN), np.float32), []
        for now in both:
            given, held = now @ w["x"], h @ w["h"]
            gates = _sigmoid(given[..., :2 * HIDDEN] + held[..., :2 * HIDDEN])
            keep, use = gates[..., :HIDDEN], gates[..., HIDDEN:]
            new = np.tanh(given[..., 2 * HIDDEN:] + use * held[..., 2 * HIDDEN:])
            steps.append((now, h, keep, use, new, held[..., 2 * HIDDEN:]))
            h = new + keep * (h - new)
            states.append(h)
        states = np.stack(states)
        return np.concatenate([states[:, 0], states[::-1, 1]], -1), steps

    def _pool(self, states: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        score = states @ self.weights["attend"] - 1e4 * (x[..., 3].T == 0)
        share = np.exp(score - score.max(0))
        share /= share.sum(0)
        pooled = (share[..., None] * states).sum(0)
        return share, pooled, _sigmoid(pooled @ self.weights["out"] + self.weights["bias"])

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self._pool(self._read(x)[0], x)[2]

    def gradient(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy, by going back through all words."""
        w = self.weights
        states, steps = self._read(x)
        share, pooled, p = self._pool(states, x)
        error = (p - y)[:, None] / len(y)
        d_pooled = error * w["out"]
        d_score = share * ((states - pooled) * d_pooled).sum(-1)
        d_states = share[..., None] * d_pooled + d_score[..., None] * w["attend"]
        out = {"out": (error * pooled).sum(0), "bias": error.sum(0), "attend": (d_score[..., None] * states).sum((0, 1)),
               "x": np.zeros_like(w["x"]), "h": np.zeros_like(w["h"])}
        by_step = np.stack([d_states[..., :HIDDEN], d_states[::-1, :, HIDDEN:]], 1)
        d_h = np.zeros_like(by_step[0])
        for (now, h, keep, use, new, held), d in zip(steps[::-1], by_step[::-1]):
            d_h = d_h + d
            d_new = d_h * (1 - keep) * (1 - new * new)
            d_keep, d_use = d_h * (h - new) * keep * (1 - keep), d_new * held * use * (1 - use)
            d_given = np.concatenate([d_keep, d_use, d_new], -1)
            d_held = np.concatenate([d_keep, d_use, d_new * use], -1)
            out["x"] += now.transpose(0, 2, 1) @ d_given
            out["h"] += h.transpose(0, 2, 1) @ d_held
            d_h = d_h * keep + d_held @ w["h"].transpose(0, 2, 1)
        return out

    def fit(self, x: np.ndarray, y: np.ndarray, rounds: int, rate: float = 0.01, batch: int = 256) -> None:
        rng, step = np.random.default_rng(1), 0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(rounds):
            order = rng.permutation(len(y))
            for k in range(0, len(y), batch):
                part, step = order[k:k + batch], step + 1
                for name, g in self.gradient(x[part], y[part]).items():
                    mean[name] += 0.1 * (g - mean[name])
                    square[name] += 0.001 * (g * g - square[name])
                    size = np.sqrt(square[name] / (1 - 0.999 ** step)) + 1e-8
                    self.weights[name] -= (rate * mean[name] / (1 - 0.9 ** step) / size).astype(np.float32)


@dataclass
class ToxicityModel:
    evidence: Evidence | None
    network: GatedNetwork

    @staticmethod
    def fit(texts: list[str], toxic: list[int], rounds: int = 12) -> "ToxicityModel":
        """A toxic text teaches by the window with the most evidence, a clean one also by another.

        The network learns from evidence that other texts gave, as it will meet
        it in new ones.  Without texts of both labels nothing is learned.
        """
        label, read, x, y = np.array(toxic, np.int64), [Text.read(t) for t in texts], [], []
        if len(set(toxic)) < 2:
            return ToxicityModel(None, GatedNetwork())
        fold = np.zeros(len(label), np.int64)
        for t in (0, 1):  # each fold gets its part of either label
            fold[label == t] = np.random.default_rng(t).permutation((label == t).sum()) % _FOLDS
        for f in range(_FOLDS):
            others = np.flatnonzero(fold != f)
            if len(set(label[others])) < 2:
                continue
            evidence = Evidence.fit([read[k] for k in others], label[others])
            for k in np.flatnonzero(fold == f):
                each = windows(evidence.inputs(read[k]))
                worst = int(each[..., 0].max(1).argmax())
                for w in {worst} if label[k] else {worst, int(k) % len(each)}:
                    x.append(each[w])
                    y.append(label[k])
        network = GatedNetwork()
        if x:
            network.fit(np.stack(x), np.array(y, np.float32), max(rounds, -(-_STEPS * 256 // len(x))))
        return ToxicityModel(Evidence.fit(read, label), network)

    def score(self, texts: list[str]) -> np.ndarray:
        """0 to 1 for each text; 0 for one without a word, and for all if nothing was learned."""
        out, held, owner = np.zeros(len(texts)), [], []
        if self.evidence is None:
            return out

        def settle() -> None:
            x, of = np.concatenate(held), np.concatenate(owner)
            for k in range(0, len(x), _AT_ONCE):
                np.maximum.at(out, of[k:k + _AT_ONCE], self.network.predict(x[k:k + _AT_ONCE]))
            held.clear()
            owner.clear()

        for k, text in enumerate(texts):
            inputs = self.evidence.inputs(Text.read(text))
            if len(inputs):
                held.append(windows(inputs))
                owner.append(np.full(len(held[-1]), k))
                if sum(map(len, held[-1:])) >= _AT_ONCE or len(held) % 256 == 0:
                    settle()
        if held:
            settle()
        return out


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_label: int = 2000, characters: int = 100_000) -> ToxicityModel:
    """Learns from about ``per_label`` whole texts of each value of ``toxic`` (0 or 1) in ``labels``.

    The sample is drawn from the labels by a hash of ``doc_id``, so reruns
    agree; only the texts drawn are then fetched.  It bounds what reaches the
    driver, together with ``characters``: longer texts teach nothing, as a part
    of one may not be what its label means.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").distinct()
    counts = dict(labels.groupBy("toxic").count().collect())
    share = F.when(F.col("toxic") == 1, per_label / counts.get(1, 1)).otherwise(per_label / counts.get(0, 1))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    # Some thousand ids, so they go to the texts.
    rows = documents.select("doc_id", "text").where(F.length("text") <= characters).join(F.broadcast(drawn), "doc_id").toPandas()
    rows = rows.sort_values(["doc_id", "text"])
    return ToxicityModel.fit(rows["text"].tolist(), rows["toxic"].astype(int).tolist())


def toxicity_score(documents: DataFrame, model: ToxicityModel, text: str | Column = "text") -> Column:
    """A column for ``documents``: the score of each whole text; null texts score 0."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score([t or "" for t in texts]))

    return score(text)
