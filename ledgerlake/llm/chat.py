"""Formats conversations as training windows of bounded length.

A conversation is cut into spans of whole turns, each as long as the tokens
allow.  Each span becomes a window: the system turn, a limited stretch of the
turns just before the span, then the span itself.  Only the span's own
assistant texts count for the loss, so each is a target exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.words import split_words

START, END = "<|im_start|>", "<|im_end|>"
# Tokens that a turn's marks and role take.
_MARKS = 4


def escape(text: Column) -> Column:
    """The text without ``<|``: a backslash more between ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _span_starts(turns: DataFrame, tokens: int, history: int) -> DataFrame:
    """``_conv, _place``: the turns that begin a new span, the first turn aside.

    Spans after the first leave room for the system turn and the history.
    """
    sizes = turns.groupBy(F.col("conv_id").alias("_conv")).agg(
        F.sort_array(F.collect_list(F.struct("place", "n"))).alias("sizes"), F.max("fixed").alias("fixed"))
    starts = F.aggregate(
        "sizes", F.struct(F.lit(tokens).alias("room"), F.array().cast("array<int>").alias("starts")),
        lambda a, t: F.when((t["n"] <= a["room"]) | (t["place"] == 1), F.struct((a["room"] - t["n"]).alias("room"), a["starts"].alias("starts")))
        .otherwise(F.struct((tokens - history - F.col("fixed") - t["n"]).alias("room"), F.array_append(a["starts"], t["place"]).alias("starts"))))
    return sizes.select("_conv", F.explode(starts["starts"]).alias("_place"))


def format_windows(conversations: DataFrame, tokens: int = 512, history: int = 128) -> DataFrame:
    """``conv_id, window, text, n_repeated, loss`` with one row per window.

    A turn takes as many tokens as it has words, and a few for its marks.
    Turns are ordered by ``turn``, ties by role and text; repeated rows stay.
    A null role or text is empty; a line feed in a role becomes a blank.  A
    turn is never cut, so a window exceeds ``tokens`` where a single turn is too
    long for it together with the system turn.
    ``n_repeated`` counts the leading turns that earlier windows hold, and
    ``loss`` lists start and end (excluded) of the targets in ``text``.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "said")
    turns = conversations.select(
        "conv_id", "turn", F.translate(F.coalesce("role", F.lit("")), "\n", " ").alias("role"),
        F.coalesce("text", F.lit("")).alias("said")).select("*", (F.size(split_words(F.col("said"))) + _MARKS).alias("n"))
    placed = turns.withColumn("place", F.row_number().over(order))
    system = (F.col("role") == "system") & (F.col("place") == 1)
    ended = (placed.withColumn("end", F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("fixed", F.max(F.when(system, F.col("n")).otherwise(0)).over(Window.partitionBy("conv_id"))))
    opens = _span_starts(placed.withColumn("fixed", F.when(system, F.col("n")).otherwise(0)), tokens, history)
    ended = (ended.join(opens, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("place") == F.col("_place")), "left")
             .withColumn("span", F.count("_place").over(Window.partitionBy("conv_id").orderBy("place"))))
    # The next span that holds a turn, and where this one ends.
    later = Window.partitionBy("conv_id").orderBy("span").rangeBetween(1, Window.unboundedFollowing)
    same = Window.partitionBy("conv_id", "span")
    following = Window.partitionBy("conv_id").orderBy("span").rangeBetween(1, 1)
    spans = (ended.withColumn("next", F.min("span").over(later)).withColumn("span_end", F.max("end").over(same))
             .withColumn("room", F.least(F.lit(history), tokens - F.col("fixed") - F.sum("n").over(following))))
    nearby = F.col("next").isNotNull() & (F.col("span_end") - F.col("end") + F.col("n") <= F.col("room"))
    repeated = spans.where(~system & nearby).select("conv_id", F.col("next").alias("window"), F.lit(True).alias("again"), "place", "role", "said")
    first = spans.where(system).select("conv_id", F.col("span").alias("first_span"), "place", "role", "said")
    opening = (spans.select("conv_id", F.col("span").alias("window")).distinct().join(first, "conv_id")
               .where("window > first_span").select("conv_id", "window", F.lit(True).alias("again"), "place", "role", "said"))
    own = spans.select("conv_id", F.col("span").alias("window"), F.lit(False).alias("again"), "place", "role", "said")
    held = own.unionByName(repeated).unionByName(opening).groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(F.struct("place", "again", "role", "said"))).alias("turns"))
    head = lambda t: F.concat(F.lit(START), escape(t["role"]), F.lit("\n"))
    shown = held.withColumn("shown", F.transform("turns", lambda t: F.struct(
        F.concat(head(t), escape(t["said"]), F.lit(END + "\n")).alias("text"),
        F.length(head(t)).alias("before"), F.length(escape(t["said"])).alias("length"),
        ((t["role"] == "assistant") & ~t["again"]).alias("target"))))
    loss = F.aggregate("shown", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
                       lambda a, t: F.struct(
                           (a["at"] + F.length(t["text"])).alias("at"),
                           F.when(t["target"], F.array_append(a["spans"], F.struct(
                               (a["at"] + t["before"]).alias("start"), (a["at"] + t["before"] + t["length"]).alias("end"))))
                           .otherwise(a["spans"]).alias("spans")))
    return shown.select("conv_id", "window", F.array_join(F.transform("shown", lambda t: t["text"]), "").alias("text"),
                        F.size(F.filter("turns", lambda t: t["again"])).alias("n_repeated"), loss["spans"].alias("loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Reads conversations back from their windows: ``conv_id, turns, targets, formatted_chars``.

    ``turns`` holds role and text of every turn once, ``targets`` all text
    that counts for the loss, each in order.
    """
    parts = F.slice(F.split("text", r"<\|im_start\|>"), F.col("n_repeated") + 2, F.length("text"))
    turns = F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(p, "\n", 1)).alias("role"),
        unescape(F.substring(p, F.instr(p, "\n") + 1, F.length(p) - F.instr(p, "\n") - len(END) - 1)).alias("text")))
    targets = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"])))
    whole = windows.select("conv_id", F.length("text").alias("n"), F.struct("window", turns.alias("turns"), targets.alias("targets")).alias("part"))
    joined = whole.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"), F.sum("n").alias("formatted_chars"))
    return joined.select("conv_id", F.flatten("parts.turns").alias("turns"), F.flatten("parts.targets").alias("targets"), "formatted_chars")
