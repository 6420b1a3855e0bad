"""Fingerprints of texts by winnowing.

Every run of ``k`` words is hashed.  Of each ``window`` of neighbouring hashes
the least is kept, the rightmost on a tie, with its position.  Two texts that
share a passage of ``k + window - 1`` words therefore share a fingerprint
entry, and the positions say where it stands in each.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.llm.words import hash_runs, let, over_runs, split_words

# An entry is one number: the hash's upper bits, then how far its position is from the greatest.
_POSITION_BITS = 24
_LAST = (1 << _POSITION_BITS) - 1


def winnow(text: Column, k: int = 5, window: int = 8) -> Column:
    """The text's entries in order of position, as numbers that ``entries`` unpacks.

    A text with fewer than ``k`` words has one entry, the hash of all its
    words; a null text or one without words has none.
    """
    def runs(words: Column) -> Column:
        whole = F.array(F.xxhash64(words))
        return F.when(F.size(words) == 0, F.array().cast("array<long>")).when(
            F.size(words) < k, whole).otherwise(hash_runs(words, k))

    def least(placed: Column) -> Column:
        return F.when(F.size(placed) < window, F.slice(F.sort_array(placed), 1, 1)).otherwise(
            over_runs(placed, window, lambda a, b: F.least(a, b)))

    placed = F.transform(let(split_words(F.coalesce(text, F.lit(""))), runs), lambda h, i: h.bitwiseAND(
        F.lit(~_LAST)).bitwiseOR(F.greatest(F.lit(_LAST) - i, F.lit(0)).cast("long")))
    return F.array_distinct(let(placed, least))


def entries(winnowed: Column) -> Column:
    """Array of ``hash`` and ``position`` (number of words before the run)."""
    return F.transform(winnowed, lambda e: F.struct(
        F.shiftright(e, _POSITION_BITS).alias("hash"),
        (F.lit(_LAST) - e.bitwiseAND(F.lit(_LAST))).cast("int").alias("position")))


def as_text(winnowed: Column) -> Column:
    """The entries in hexadecimal, equal for equal texts."""
    return F.array_join(F.transform(winnowed, F.hex), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of hashes that two winnowed texts have in common, 0 to 1; 1 if neither has any."""
    def hashes(winnowed: Column) -> Column:
        return F.array_distinct(F.transform(winnowed, lambda e: F.shiftright(e, _POSITION_BITS)))

    def share(pair: Column) -> Column:
        common = F.size(F.array_intersect(pair["a"], pair["b"]))
        return F.coalesce(F.try_divide(common, F.size(pair["a"]) + F.size(pair["b"]) - common), F.lit(1.0))
    return let(F.struct(hashes(a).alias("a"), hashes(b).alias("b")), share)
