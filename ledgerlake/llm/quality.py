"""Judges documents by a table of thresholds on ratios of their text.

Everything is one projection of built-in functions: no shuffle, no Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import hash_runs, let, split_words

_SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = ["a", "and", "for", "in", "is", "of", "that", "the", "to", "with",
              "das", "der", "die", "ist", "mit", "und", "von", "zu",
              "de", "des", "et", "la", "le", "les", "que", "un", "el", "en", "las", "los", "y"]

# Ratio, least and greatest value of a document that is kept.
THRESHOLDS = {
    "word_length": (2.0, 12.0),
    "symbols_per_word": (None, 0.3),
    "stop_word_share": (0.02, None),
    "repeated_line_share": (None, 0.5),
}


def _characters_outside(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, "")).cast("long")


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that the text holds twice or more."""
    def covered(hashes: Column) -> Column:
        # Equal windows are neighbours once sorted by hash, then place.
        def repeated(ordered: Column) -> Column:
            return F.sort_array(F.transform(F.filter(ordered, lambda w, i: (
                (F.get(ordered, i - 1)["hash"] == w["hash"]) | (F.get(ordered, i + 1)["hash"] == w["hash"]))),
                lambda w: w["place"]))

        def total(places: Column) -> Column:
            # A window adds the words up to the next repeated window, three at most.
            return F.aggregate(F.transform(places, lambda p, i: F.least(
                F.coalesce(F.get(places, i + 1), p + 3) - p, F.lit(3))), F.lit(0), lambda a, b: a + b)

        windows = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(F.sort_array(windows), lambda ordered: let(repeated(ordered), total)))

    return let(hash_runs(words, 3), covered).cast("long")


def judge_quality(documents: DataFrame, thresholds: dict = THRESHOLDS) -> DataFrame:
    """``doc_id``, counts, ratios, ``base_failed`` and ``kept`` for each row.

    A document fails the base rules with fewer than 50 words, or if more than
    half of its words lie in repeated three-word windows.  It is kept if it
    passes them and every ratio lies within its thresholds.  The stop words
    are those of four languages in Latin script; a text mostly in another
    script needs none.  A null text counts as empty and fails.
    """
    text = F.coalesce("text", F.lit(""))
    words = split_words(text)
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, _SPACES, "")) > 0)
    stop = set(STOP_WORDS) | {w.capitalize() for w in STOP_WORDS}

    def counted(w: Column) -> Column:
        return F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words"),
                        F.size(F.filter(w, lambda x: x.isin(*sorted(stop)))).cast("long").alias("n_stop_words"))

    counts = documents.select(
        "doc_id", let(words, counted).alias("of_words"),
        _characters_outside(text, _SPACES).alias("word_chars"),
        (F.length(text) - _characters_outside(text, SYMBOLS)).alias("n_symbols"),
        # Letters of most other scripts take two bytes or more.
        (2 * F.octet_length(text) > 3 * F.length(text)).alias("other_script"),
        let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                       (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
             ).alias("of_lines"))
    measured = counts.select("doc_id", "of_words.n_words", "word_chars", "n_symbols", "of_lines.n_dup_lines",
                             "of_words.n_repeat_words", "of_words.n_stop_words", "of_lines.n_lines", "other_script")
    ratios = {
        "word_length": F.try_divide("word_chars", "n_words"),
        "symbols_per_word": F.try_divide("n_symbols", "n_words"),
        "stop_word_share": F.try_divide("n_stop_words", "n_words"),
        "repeated_line_share": F.try_divide("n_dup_lines", "n_lines"),
    }
    unlisted = {"stop_word_share": F.col("other_script")}
    rules = [F.coalesce(ratios[name] >= low, F.lit(False)) | unlisted.get(name, F.lit(False))
             for name, (low, _) in thresholds.items() if low is not None]
    rules += [F.coalesce(ratios[name] <= high, F.lit(False)) for name, (_, high) in thresholds.items() if high is not None]
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & reduce(Column.__and__, rules, F.lit(True))).alias("kept"),
        *[F.coalesce(r, F.lit(0.0)).alias(name) for name, r in ratios.items()])
