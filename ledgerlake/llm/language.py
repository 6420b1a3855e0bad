"""Labels spans of texts with their language.

Each word gets a score per language from its letter triples.  The word's
script rules out languages that were never seen in it.  The best path through
all words, with a price on each change of language, labels the spans; it is
found for many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# First code points of script ranges, and the script of each range.
_SCRIPTS = [(0x0, "latin"), (0x370, "greek"), (0x400, "cyrillic"), (0x530, "armenian"), (0x590, "hebrew"),
            (0x600, "arabic"), (0x900, "indic"), (0xE00, "thai"), (0x10A0, "georgian"), (0x1100, "hangul"),
            (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"),
            (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "latin"),
            (0xFB50, "arabic"), (0xFE00, "other"), (0xFF00, "latin"), (0xFF66, "kana"), (0x10000, "other"),
            (0x20000, "han"), (0x30000, "other")]
_NAMES = sorted({name for _, name in _SCRIPTS})
_STARTS = np.array([start for start, _ in _SCRIPTS])
_SCRIPT_OF_RANGE = np.array([_NAMES.index(name) for _, name in _SCRIPTS])

_TRIPLES = 1 << 18
_NEVER = np.float32(-50)  # score of a language that the word's script rules out
_BLOCK = 64
_STEP = 1 << 19  # characters scored at a time

_letters = np.zeros(0, bool)


def _is_letter(codes: np.ndarray) -> np.ndarray:
    global _letters
    if not len(_letters):
        _letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return _letters[codes]


def word_triples(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For the text's words (runs of letters): the triple at each letter, where
    each word's letters begin among them, each word's first place in the text,
    and its script."""
    codes = np.frombuffer(f" {text} ".replace("\u0130", "i").lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    letter = _is_letter(codes)
    codes = np.where(letter, codes, 0)
    at = np.flatnonzero(letter)
    triples = (codes[at - 1] * 0x9E3779B1 + codes[at] * 0x85EBCA6B + codes[at + 1] * 0xC2B2AE35) >> 7 & _TRIPLES - 1
    first = np.flatnonzero(~letter[at - 1])
    script = _SCRIPT_OF_RANGE[np.searchsorted(_STARTS, codes[at[first]], side="right") - 1]
    return triples, first, at[first], script


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    triple_scores: np.ndarray  # triples x languages, log likelihoods less their mean
    allowed: np.ndarray  # scripts x languages

    @staticmethod
    def fit(texts: list[str], languages: list[str]) -> "LanguageModel":
        names = sorted(set(languages))
        counts = np.zeros((len(names), _TRIPLES))
        scripts = np.zeros((len(_NAMES), len(names)))
        for text, language in zip(texts, languages):
            k = names.index(language)
            triples, _, _, script = word_triples(text)
            counts[k] += np.bincount(triples, minlength=_TRIPLES)
            scripts[:, k] += np.bincount(script, minlength=len(_NAMES))
        # Triples are smoothed towards their share in all languages together.
        common = counts.sum(0) + 0.01
        common /= common.sum()
        likely = np.log((counts + 50 * common) / (counts.sum(1, keepdims=True) + 50))
        scores = (likely - likely.mean(0)).T.astype(np.float32) if names else np.zeros((_TRIPLES, 0), np.float32)
        return LanguageModel(names, scores, scripts > 0.01 * scripts.sum(0))

    def word_scores(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words x languages, with each word's number of letters and place."""
        triples, first, place, script = word_triples(text)
        if not len(first):
            return np.zeros((0, len(self.languages)), np.float32), first, place
        scores = np.add.reduceat(self.triple_scores[triples], first, axis=0)
        allowed = self.allowed[script]
        scores[~allowed & allowed.any(1, keepdims=True)] += _NEVER
        return scores, np.diff(first, append=len(triples)), place


def _best_scores(scores: np.ndarray, lengths: np.ndarray, price: np.float32) -> np.ndarray:
    """Score of the best labelling up to each word that ends in each language.

    ``scores`` holds the words of several texts, each padded to whole blocks;
    ``lengths`` are their numbers of blocks.  What a block does to any scores
    before it is a table of languages by languages; those tables are made for
    all blocks at once, then chained text by text.
    """
    n = scores.shape[1]
    # Languages first and blocks last, so that each step runs along all blocks.
    blocks = np.ascontiguousarray(scores.reshape(-1, _BLOCK, n).transpose(1, 2, 0))
    table = np.where(np.eye(n, dtype=bool), np.float32(0), np.float32(-1e9))[..., None].repeat(blocks.shape[2], 2)
    for words in blocks:
        table = np.maximum(table, table.max(1, keepdims=True) - price) + words
    order = np.argsort(-lengths, kind="stable")
    begin = (np.cumsum(lengths) - lengths)[order]
    before = np.zeros((n, blocks.shape[2]), np.float32)
    for k in range(1, lengths.max(initial=0)):
        now = begin[:np.searchsorted(-lengths[order], -k, side="left")] + k
        chained = (before[:, None, now - 1] + table[:, :, now - 1]).max(0)
        before[:, now] = chained - chained.max(0)
    out = np.empty_like(blocks)
    for t, words in enumerate(blocks):
        before = np.maximum(before, before.max(0) - price) + words
        out[t] = before
    return out.transpose(2, 0, 1).reshape(-1, n)


def label_words(scores: list[np.ndarray], price: float) -> list[np.ndarray]:
    """The language of each word on the best path through each text."""
    if not scores or not scores[0].shape[1]:
        return [np.zeros(len(s), np.int64) for s in scores]
    lengths = np.array([-(-len(s) // _BLOCK) for s in scores])
    flat = np.zeros((lengths.sum() * _BLOCK, scores[0].shape[1]), np.float32)
    begin = (np.cumsum(lengths) - lengths) * _BLOCK
    for b, s in zip(begin, scores):
        flat[b:b + len(s)] = s
    price = np.float32(price)
    # The best path through a word: the best before it and the best after it.
    through = _best_scores(flat, lengths, price) + _best_scores(flat[::-1], lengths[::-1], price)[::-1] - flat
    labels = through.argmax(1)
    return [labels[b:b + len(s)] for b, s in zip(begin, scores)]


def _groups(texts: pd.Series) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size > _STEP:
            yield group
            group, size = [], 0
    yield group


def fit_languages(labelled: DataFrame, per_language: int = 1000, characters: int = 100_000) -> LanguageModel:
    """Learns from about ``per_language`` whole texts of each value of ``lang``.

    The sample is drawn by a hash of the text, so reruns agree.  It bounds what
    reaches the driver, together with ``characters``: longer texts, and rows
    without a text or language, are left out.
    """
    labelled = labelled.where("text is not null and lang is not null").where(F.length("text") <= characters).select("lang", "text")
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return LanguageModel.fit([], [])
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)])[F.col("lang")]
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003
    rows = labelled.where(drawn).distinct().toPandas()
    return LanguageModel.fit(rows["text"].tolist(), rows["lang"].tolist())


def identify_languages(documents: DataFrame, model: LanguageModel, switch_price: float = 12.0,
                       text: str | Column = "text") -> Column:
    """A column for ``documents``: struct of ``lang_pred``, ``score`` and ``spans``.

    ``spans`` lists start, end (characters, end excluded) and language of each
    stretch.  ``lang_pred`` has the most letters, the first in order on a tie,
    and ``score`` is its share of them.  A text that is null or has no letter
    is ``und``, with score 0 and no spans.  If the model has learned no
    language, ``lang_pred`` is null for a text with letters.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>")
    def identify(texts: pd.Series) -> pd.DataFrame:
        model, rows = shared.value, []
        for group in _groups(texts):
            scored = [model.word_scores(t) for t in group]
            for t, (_, letters, place), labels in zip(group, scored, label_words([s for s, _, _ in scored], switch_price)):
                if not len(labels) or not model.languages:
                    rows.append((None if len(labels) else "und", 0.0, []))
                    continue
                total = np.bincount(labels, letters, len(model.languages))
                cut = np.flatnonzero(np.diff(labels, prepend=-1))
                start = place[cut] - 1
                start[0] = 0
                spans = [{"start": int(a), "end": int(b), "lang": model.languages[k]}
                         for a, b, k in zip(start, [*start[1:], len(t)], labels[cut])]
                rows.append((model.languages[int(total.argmax())], float(total.max() / total.sum()), spans))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "spans"])

    return identify(text)
