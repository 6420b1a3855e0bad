"""Packs tokenised documents into training sequences without padding.

Each document's ids are cut into pieces whose lengths are powers of two: as
many full-length pieces as fit, then one piece for each set bit of what is
left.  A piece is a sequence of its own, so no sequence crosses documents and
none is padded; sequences of one length form a bucket from which batches are
drawn.  The cut needs only the document itself: nothing is shuffled.
"""

from __future__ import annotations

import json
import re
import sys
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the byte-level tokenizer splits a text before it merges bytes.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Where these occur, words may also end elsewhere than before a single space or line feed.
_OTHER_SPACE = re.compile(r"[^\S \n]")
_RUNS = ("  ", " \n", "\n ", "\n\n")
_REMEMBERED = 300_000


def _byte_of_character() -> dict[str, int]:
    """How a tokenizer file writes bytes: printable ones as themselves, the others from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class _Codes(dict):
    """Ids of words as bytes, found on first use; words not met for long go."""

    def __init__(self, encode: Callable[[str], bytes], before: str):
        super().__init__()
        self._encode, self._before, self._older = encode, before, {}

    def __missing__(self, word: str) -> bytes:
        code = self._older.get(word)
        if code is None:
            code = self._encode(self._before + word)
        if len(self) >= _REMEMBERED:
            self._older = dict(self)
            self.clear()
        self[word] = code
        return code


class TextEncoder:
    """Encodes texts with the byte-pair vocabulary of a tokenizer file.

    The ids equal those of the file's own tokenizer.  Its added tokens are
    found inside texts too and have an id of their own.  Words are always
    split before a space, so each word is encoded once and then remembered.
    """

    def __init__(self, tokenizer_json: str):
        import tiktoken
        described = json.loads(tokenizer_json)
        added = described["added_tokens"]
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("added tokens that depend on the text around them are not supported")
        special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in added}
        self._special = special
        # In brackets, so that split() also returns the tokens.
        self._added = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        byte = _byte_of_character()
        ranks = {bytes(byte[c] for c in t): k for t, k in described["model"]["vocab"].items() if t not in special}
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._first, self._inner = _Codes(self._whole, ""), _Codes(self._whole, " ")

    def _whole(self, text: str) -> bytes:
        codes = array("I", self._encoding.encode_ordinary(text))
        if sys.byteorder == "big":
            codes.byteswap()
        return codes.tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        if self._added and self._added.search(text):
            parts = self._added.split(text)
            return b"".join(self._special[p] if k % 2 else self._ordinary(p) for k, p in enumerate(parts) if p)
        return self._ordinary(text)

    def _ordinary(self, text: str) -> bytes:
        if text.strip() != text or any(run in text for run in _RUNS) or _OTHER_SPACE.search(text):
            return self._whole(text)
        first, inner = self._first, self._inner.__getitem__
        lines = []
        for line in text.split("\n"):
            start, _, rest = line.partition(" ")
            lines.append(first[start] + b"".join(map(inner, rest.split(" "))) if rest else first[start])
        return first["\n"].join(lines)


def piece_lengths(n: int, longest: int) -> list[int]:
    """``n`` as full pieces of ``longest`` ids, then falling powers of two."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(longest.bit_length(), -1, -1) if rest >> b & 1]


_encoders: dict[int, TextEncoder] = {}


def _packer(tokenizer_json, end_id: int, longest: int) -> Callable:
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = hash(tokenizer_json.value)
        if key not in _encoders:  # once per Python worker
            _encoders[key] = TextEncoder(tokenizer_json.value)
        encoder, end = _encoders[key], np.array([end_id], "<u4").tobytes()
        def by_length(rows: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(sorted(rows, key=lambda r: r[2]), columns=["doc_id", "start", "length", "doc_tokens", "ids"])

        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text) + end
                at = 0
                for n in piece_lengths(len(ids) // 4, longest):
                    rows.append((doc_id, at, n, len(ids) // 4, ids[4 * at:4 * (at + n)]))
                    at += n
                size += len(ids)
                if size > 1 << 24:
                    yield by_length(rows)
                    rows, size = [], 0
            yield by_length(rows)
    return pack


def pack_documents(documents: DataFrame, tokenizer_file: str, sequence_length: int = 2048,
                   end_id: int = 1) -> DataFrame:
    """One row per sequence: ``doc_id, start, length, doc_tokens, ids,
    sequence_id, offset``.

    Sequences of equal length follow each other, some megabytes at a time, so
    that a reader gets full batches of one length without sorting.  ``ids``
    holds little-endian unsigned 32-bit ids.  Each document ends with
    ``end_id``; a null or empty text has that id alone.  Repeated rows are
    packed once each; rows without a ``doc_id`` are left out.  ``sequence_length`` must be a power of two.
    """
    if sequence_length < 1 or sequence_length & (sequence_length - 1):
        raise ValueError("sequence_length must be a power of two")
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = documents.sparkSession.sparkContext.broadcast(f.read())
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    pieces = texts.mapInPandas(_packer(shared, end_id, sequence_length),
                               "doc_id long, start long, length long, doc_tokens long, ids binary")
    return pieces.select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
