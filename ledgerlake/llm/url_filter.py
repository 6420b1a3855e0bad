"""Judges URLs by wildcard rules, all matched at once by one automaton.

Rules are globs over a canonical URL.  Their characters are laid side by side
in the bits of a few 64-bit words; one shift, one AND with the mask of the
current character and one OR for the wildcards advance every rule by one
character, for a whole batch of URLs together.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stands between host and path in a canonical URL; escaped everywhere else.
_END_OF_HOST = "\x01"


@dataclass(frozen=True)
class SiteRule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.host}{_END_OF_HOST}{self.path}*"


class GlobAutomaton:
    """Shift-And over several words: which of many globs fit each text.

    ``*`` fits any run of characters, ``?`` one character; a glob must fit
    the whole text.  Texts are ASCII.
    """

    def __init__(self, globs: Sequence[str]):
        symbols: list[str | None] = []  # None: the start state of a glob
        loops, self._last = [], []
        for glob in globs:
            symbols.append(None)
            for c in glob:
                if c == "*":
                    loops.append(len(symbols) - 1)
                else:
                    symbols.append(c)
            self._last.append(len(symbols) - 1)
        self._words = len(symbols) // 64 + 1
        self._start = self._mask([i for i, c in enumerate(symbols) if c is None])
        self._loops = self._mask(loops)
        self._fits = np.stack([self._mask([i for i, c in enumerate(symbols) if c is not None and (c == "?" or ord(c) == code)])
                               for code in range(128)])

    def _mask(self, bits: list[int]) -> np.ndarray:
        words = [0] * self._words
        for b in bits:
            words[b // 64] |= 1 << b % 64
        return np.array(words, np.uint64)

    def match(self, texts: Sequence[str]) -> np.ndarray:
        """Boolean array, one row per text and one column per glob."""
        length = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-length, kind="stable")  # those still running come first
        codes = np.frombuffer("".join(texts).encode("ascii"), np.uint8)
        begin = (np.cumsum(length) - length)[order]
        running = np.searchsorted(-length[order], -np.arange(length.max(initial=0)), side="left")
        state = np.tile(self._start, (len(texts), 1))
        one, top = np.uint64(1), np.uint64(63)
        for at, n in enumerate(running):
            now = state[:n]
            moved = now << one
            moved[:, 1:] |= now[:, :-1] >> top
            state[:n] = moved & self._fits[codes[begin[:n] + at]] | now & self._loops
        out = np.empty((len(texts), len(self._last)), bool)
        for k, bit in enumerate(self._last):
            out[order, k] = state[:, bit // 64] >> np.uint64(bit % 64) & one
        return out


def canonical(host: str, path: str) -> str:
    """``.host``, the end-of-host mark and the path, in printable ASCII."""
    return f".{_plain(host)}{_END_OF_HOST}{_plain(path)}"


def _plain(text: str) -> str:
    return text if text.isascii() and text.isprintable() else quote(text, safe="%/:?#[]@!$&'()*+,;=~ ")


def judge_urls(pages: DataFrame, site_rules: Sequence[SiteRule], blocked: Sequence[str]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each page.

    The longest site rule that fits decides.  Without one, the page is blocked
    if one of the ``blocked`` globs fits, else allowed.  A glob is for the whole
    host, or with a ``/`` for the host and the whole path.  A URL that is
    null or has no ``://`` has an empty host and path, and is allowed.
    """
    rules = sorted(site_rules, key=lambda r: -len(r.name))
    pairs = [g.partition("/") for g in blocked]
    automaton = GlobAutomaton([r.glob for r in rules] + [
        f".{host}{_END_OF_HOST}{slash}{path if slash else '*'}" for host, slash, path in pairs])

    @F.pandas_udf("rule string, verdict string")
    def judge(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        fits = automaton.match([canonical(h, p) for h, p in zip(host, path)])
        names, verdicts = [], []
        for row in fits:
            k = int(row.argmax()) if row.any() else -1
            site = 0 <= k < len(rules)
            names.append(rules[k].name if site else None)
            verdicts.append(rules[k].verdict if site else "block" if k >= 0 else "allow")
        return pd.DataFrame({"rule": names, "verdict": verdicts})

    after = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    parts = pages.select("page_id", F.coalesce(after, F.lit("")).alias("rest")).select(
        "page_id",
        F.translate(F.regexp_extract("rest", r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"),
        F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"))
    return parts.withColumn("_judged", judge("host", "path")).select(
        "page_id", "host", "path", "_judged.rule", "_judged.verdict")
