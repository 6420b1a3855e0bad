"""Words of texts, shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a longest run of characters other than ASCII white space.
WORD_RE = re.compile(r"[^\x20\x09-\x0D]+")
_BETWEEN_WORDS = r"[\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """The words of a text, in order."""
    return F.array_remove(F.split(text, _BETWEEN_WORDS), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def over_runs(values: Column, width: int, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` over each run of ``width`` neighbours of an array.

    Widths double from pass to pass and the last two halves may overlap, so
    ``combine`` must be one that this doesn't matter to: a minimum or a hash.
    An array shorter than ``width`` gives an empty one.
    """
    def wider(values: Column, step: int) -> Column:
        return let(values, lambda v: F.transform(v, lambda x, i: combine(x, F.get(v, i + step))))

    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = wider(values, step), done + step
    # The last places stand for runs that the array's end cuts short.
    return let(values, lambda v: F.slice(v, F.lit(1), F.greatest(F.size(v) - (width - 1), F.lit(0))))


def hash_runs(words: Column, width: int) -> Column:
    """A 64-bit hash of each run of ``width`` words."""
    return over_runs(F.transform(words, lambda w: F.xxhash64(w)), width, lambda a, b: F.xxhash64(a, b))
