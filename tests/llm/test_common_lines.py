"""Common lines against plain Python over small rows made up here."""

import collections

from ledgerlake.llm import common_lines

SCHEMA = "doc_id long, text string, n_lines string, dropped int, key string"
BLANKS = " \t\n\x0b\x0c\r"


def _key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANKS))


def _expected(texts, least, min_chars=1):
    lines = [(t or "").split("\n") for t in texts]
    found = collections.Counter(k for ls in lines for k in {_key(line) for line in ls})
    kept = [[line for line in ls if len(_key(line)) < min_chars or found[_key(line)] < least] for ls in lines]
    return sorted(("\n".join(k), len(ls), len(ls) - len(k)) for k, ls in zip(kept, lines))


# Made-up texts: shared lines in other letter cases and with other blanks, empty lines, repeats within a text.
TEXTS = [f"Page {k}\n  Read MORE \r\n\nÉtat{'é' if k % 2 else 'É'}\nend\u0085" for k in range(12)]
TEXTS += ["read more\nread more\nread more", "READ more\t", "", None, "\n\n", "x", "only\nhere", "état ", "a\n\nb\n", "read  more"]


def _rows(df):
    return sorted((r["text"], r["n_lines"], r["n_dropped"]) for r in df.collect())


def test_lines_in_many_documents_go(spark):
    docs = spark.createDataFrame([(k, t, "n", 5, "k") for k, t in enumerate(TEXTS)], SCHEMA)
    for least in (2, 6, 13, 99):
        assert _rows(common_lines.drop_common_lines(docs, least)) == _expected(TEXTS, least)
    assert _rows(common_lines.drop_common_lines(docs, 2, min_chars=5)) == _expected(TEXTS, 2, 5)


def test_lines_that_are_not_sent_to_every_task(spark, monkeypatch):
    # With room for two lines at most, the others are joined by key.
    monkeypatch.setattr(common_lines, "_MOST_COMMON", 2)
    docs = spark.createDataFrame([(k, t, "n", 5, "k") for k, t in enumerate(TEXTS)], SCHEMA)
    assert _rows(common_lines.drop_common_lines(docs, 2)) == _expected(TEXTS, 2)


def test_repeated_rows_and_missing_ids(spark):
    texts = ["a\nb", "a\nb", "a\nc", "d", "d"]
    docs = spark.createDataFrame([(1, "a\nb"), (1, "a\nb"), (None, "a\nc"), (None, "d"), (1, "d")], "doc_id long, text string")
    got = common_lines.drop_common_lines(docs, 3)
    assert _rows(got) == _expected(texts, 3)
    assert sorted((r["doc_id"] or 0, r["text"]) for r in got.collect()) == [(0, "c"), (0, "d"), (1, "b"), (1, "b"), (1, "d")]


def test_empty_table(spark):
    assert common_lines.drop_common_lines(spark.createDataFrame([], SCHEMA)).count() == 0
