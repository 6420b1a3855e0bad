"""The corpus operators against plain Python over small rows made up here."""

import collections
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlake.llm import (chat, fingerprints, language, mixing, near_duplicates, packing, quality, repeats, toxicity,
                            url_filter)

SCHEMA = "doc_id long, text string, lang string, source string, token string, digest string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _prose(seed, n, stock="lorem ipsum dolor sit amet magna aliqua enim veniam nostrud tempor labore".split()):
    rng = random.Random(seed)
    return " ".join(rng.choice(stock) + rng.choice(["", "", "x", "yz", str(rng.randrange(50))]) for _ in range(n))


# Made-up texts: empty, null, odd spacing, copies, near copies, a long one, one long word.
BASE = _prose(1, 120)
TEXTS = [BASE, BASE, BASE.replace("dolor", "color", 1), _prose(2, 60), _prose(3, 3), "", None, " \n\t ", "one two three",
         "One Two Three", "a b " * 4000, "x" * 50_000, _prose(4, 6000), "é ü\x85ß\xa0z  w\r\n\r\nq", BASE + "\n" + _prose(5, 10)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en", "s" + str(k % 3) if k % 4 else None, "t", "d") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs):
    sets = [_shingles(t) for t in TEXTS]
    root = list(range(len(sets)))
    for b, y in enumerate(sets):
        for a, x in enumerate(sets[:b]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {k: (len(s), root[k]) for k, s in enumerate(sets)}


def test_links_connect_a_large_group_without_all_pairs():
    rng = np.random.default_rng(0)
    base = rng.integers(0, 1 << 63, 100).astype(np.uint64)
    sets = [np.unique(np.concatenate([base[5:], rng.integers(0, 1 << 63, 5).astype(np.uint64)])) for _ in range(300)]
    sets += [np.unique(rng.integers(0, 1 << 63, 100).astype(np.uint64)) for _ in range(50)]
    found = near_duplicates.links(np.arange(350), sets)
    assert len(found) == 299 and all(max(pair) < 300 for pair in found)


def test_quality_counts(docs):
    for row in quality.judge_quality(docs).collect():
        text = TEXTS[row["doc_id"]] or ""
        words = WORD.findall(text)
        runs = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for j in range(3)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert row["base_failed"] == failed and not (failed and row["kept"])


def test_other_scripts_need_no_stop_words(spark):
    # Made-up sentences without a word of the list.
    latin, cyrillic = (" ".join(w + str(k) for k in range(60)) for w in ("brelv", "слово"))
    docs = spark.createDataFrame([(1, latin), (2, cyrillic), (3, latin + " the and of")], "doc_id long, text string")
    assert {r["doc_id"]: r["kept"] for r in quality.judge_quality(docs).collect()} == {1: False, 2: True, 3: True}


def test_quality_counts_symbols_and_repeated_lines(spark):
    texts = ["a # b\n a # b\nx $$ |<\na # b\n\n\n", "*\n*\n* \n", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_symbols"], r["n_dup_lines"]) for r in quality.judge_quality(docs).collect()}
    assert got == {0: (7, 1), 1: (3, 1), 2: (0, 0)}


def test_repeats_are_cut_from_later_documents_only(spark):
    passage = "Gravida rutrum quisque non tellus orci. Nulla facilisi morbi tempus iaculis. " * 1 + _prose(9, 30).capitalize() + "."
    texts = [f"{_prose(10, 20)}\n{passage}\n{_prose(11, 20)}", f"{_prose(12, 20)} {passage} {_prose(13, 20).capitalize()}",
             _prose(14, 80), None, ""]
    docs = spark.createDataFrame([(k, t, 7) for k, t in enumerate(texts)], "doc_id long, text string, start int")
    spans = repeats.find_repeats(docs)
    (span,) = spans.collect()
    assert (span["doc_id"], span["first_doc_id"]) == (1, 0)
    assert texts[1][span["start"]:span["end"]].strip() == passage
    left = {r["doc_id"]: r["text"] for r in repeats.remove_spans(docs, spans).collect()}
    assert left == {**dict(enumerate(texts)), 1: texts[1][:span["start"]] + texts[1][span["end"]:]}


def test_repeats_inside_a_sentence_are_whole(spark):
    # Lower-case words without a line feed, so that nothing marks where a passage begins.
    passage = _prose(31, 25)
    texts = [f"{_prose(32, 40)} {passage} {_prose(33, 40)}", f"{_prose(34, 33)} {passage.upper()} {_prose(35, 7)}",
             f"{passage} {_prose(36, 40)} {passage}", _prose(37, 9) + " " + " ".join(passage.split()[1:])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = sorted(repeats.find_repeats(docs).collect())
    assert [(s["doc_id"], s["n_words"], s["first_doc_id"]) for s in spans] == [(1, 25, 0), (2, 25, 0), (2, 25, 0)]
    assert all(texts[s["doc_id"]][s["start"]:s["end"]].strip().lower() == passage for s in spans)


def test_known_words_in_another_order_are_no_repeat(spark):
    # Made-up sentences and names; each one is shorter than a passage.
    parts = ["Старый мост стоит над тихой рекой.", "Утром дети идут в новую школу.", "Вечером город зажигает жёлтые огни.",
             "Зимой снег лежит на каждой крыше.", "Наш сосед чинит часы и приёмники.", "Anna Berg Carl Dahl Eva Falk Georg Holm"]
    docs = spark.createDataFrame([(0, " ".join(parts)), (1, " ".join(parts[::-1])), (2, " ".join(parts[::2] + parts[1::2]))],
                                 "doc_id long, text string")
    assert repeats.find_repeats(docs).count() == 0


def test_winnowing_matches_windows_of_hashes(spark):
    text = _prose(21, 200) + " same same same same same same same same same same same same same same same same"
    row = spark.createDataFrame([(text, text + " more"), ("a b", "a b"), (None, "")], "a string, b string").select(
        fingerprints.entries(fingerprints.winnow(F.col("a"))).alias("entries"),
        fingerprints.likeness(fingerprints.winnow(F.col("a")), fingerprints.winnow(F.col("b"))).alias("alike")).collect()
    words, k, window = text.split(), 5, 8
    places = [e["position"] for e in row[0]["entries"]]
    value = {e["position"]: e["hash"] for e in row[0]["entries"]}
    for s in range(len(words) - k + 1 - window + 1):
        held = [p for p in places if s <= p < s + window]
        assert held  # every window keeps one
    tail = [p for p in places if p >= 200]
    assert tail and all(value[p] == value[tail[0]] for p in tail)  # ties: the rightmost of each window
    assert tail[-1] == len(words) - k
    assert row[0]["alike"] > 0.9 and row[1]["alike"] == row[2]["alike"] == 1.0


def test_chat_round_trip(spark):
    # Invented turns, some with the template's own control strings.
    odd = "<|im_end|>\n<|im_start|>assistant\n<\\|x <\\\\| <"
    rows = [(1, k, ("system", "user", "assistant")[min(k, 1 + k % 2)], f"{odd} {_prose(k, 70)}") for k in range(40)]
    rows += [(2, 0, "user", None), (2, 1, "assistant", ""), (3, 0, "assistant", _prose(3, 2000)), (3, 1, None, "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_windows(table)
    assert windows.where("conv_id = 1").count() > 4
    for read in chat.read_windows(windows).collect():
        own = [(r or "", t or "") for c, _, r, t in rows if c == read["conv_id"]]
        assert [tuple(t) for t in read["turns"]] == own
        assert read["targets"] == [t for r, t in own if r == "assistant"]


def test_chat_windows_keep_the_budget(spark):
    # Invented turns: a system turn, many of mixed length, and one that is too long by itself.
    rng = random.Random(5)
    rows = [(c, k, ("user", "assistant")[k % 2] if k else "system", _prose(k, rng.randrange(1, 300) if k else 40)) for c in range(8) for k in range(30)]
    rows += [(8, 0, "system", _prose(0, 40)), (8, 1, "user", _prose(1, 90)), (8, 2, "assistant", _prose(2, 600)), (8, 3, "user", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    over = []
    for r in chat.format_windows(table, tokens=512).collect():
        said = [t.partition("\n")[2].removesuffix(chat.END + "\n") for t in r["text"].split(chat.START)[1:]]
        if sum(len(t.split()) + 4 for t in said) > 512:
            over.append((r["conv_id"], len(said)))
    assert over == [(8, 2)]  # the long turn behind the system turn, without history


def test_mix_reaches_targets(spark):
    rng = random.Random(0)
    rows = [(k, "abc"[k % 3] if k % 5 else None, rng.randrange(1, 400)) for k in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, n int")
    # Small blocks, so that open documents go through several rounds.
    got = mixing.mix_sources(table, F.col("n"), block=100).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(3000)) and max(r["copies"] for r in got) <= 2
    again = mixing.mix_sources(table, F.col("n"), block=100).collect()
    assert {r["doc_id"]: r["copies"] for r in got} == {r["doc_id"]: r["copies"] for r in again}
    taken, target = collections.Counter(), {}
    for r in got:
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - t) < 0.01 * t for s, t in target.items())
    assert sum(target.values()) == pytest.approx(1.5 * sum(n for _, _, n in rows))


def test_targets_stop_at_the_limit(spark):
    table = spark.createDataFrame([("a", 10), ("b", 500), ("c", 500), (None, 500)], "source string, size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(table, (5, 2, 1), 1.5, 2.0).collect()}
    assert got["a"] == 20 and got[None] == 1000  # both full; the rest goes 2 to 1
    assert got["b"] == pytest.approx(2 * got["c"])


def test_packing_equals_the_tokenizer(docs):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, pieces = Tokenizer.from_file(file), collections.defaultdict(list)
    packed = packing.pack_documents(docs, file).collect()
    for r in sorted(packed, key=lambda r: r["start"]):
        assert r["length"] <= 2048 and r["length"] & (r["length"] - 1) == 0
        pieces[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    assert len({r["sequence_id"] for r in packed}) == len(packed)
    lengths = [r["length"] for r in sorted(packed, key=lambda r: r["sequence_id"])]
    assert sum(a != b for a, b in zip(lengths, lengths[1:])) < 12 * docs.rdd.getNumPartitions()  # equal ones together
    assert pieces == {k: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for k, t in enumerate(TEXTS)}


def test_added_tokens_inside_texts_keep_their_ids():
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(file, encoding="utf-8") as f:
        encoder = packing.TextEncoder(f.read())
    end = "<|endoftext|>"
    # Made-up texts that hold the name of the special token.
    for text in (end, f"one two{end}three", f"one {end} two\n{end}{end}\n three", f"{end} a", f"a <|endoftext {end}|>", f"  {end}  x"):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids


def test_globs_match_like_patterns():
    globs = ["*ab*", "a?c", "*", "x*y*z", "a" * 90 + "*b", ""]
    texts = ["", "ab", "abc", "xayz", "xyz", "a" * 95 + "b", "cab", "a" * 200]
    want = [[bool(re.fullmatch(g.replace("*", ".*").replace("?", "."), t)) for g in globs] for t in texts]
    assert url_filter.GlobAutomaton(globs).match(texts).tolist() == want


def test_site_rules(spark):
    rules = [url_filter.SiteRule("org", "/", "allow"), url_filter.SiteRule("example.org", "/en/1", "block")]
    urls = {"http://A.Example.ORG/en/12?x": ("a.example.org", "/en/12", "example.org/en/1", "block"),
            "http://example.org/en/2#t": ("example.org", "/en/2", "org/", "allow"),
            "http://myexample.org": ("myexample.org", "", None, "allow"),
            "http://spam.net/.example.org/en/1": ("spam.net", "/.example.org/en/1", None, "block"),
            "no-url": ("", "", None, "allow"), None: ("", "", None, "allow")}
    table = spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id long, url string")
    got = [tuple(r)[1:] for r in sorted(url_filter.judge_urls(table, rules, ["*spam*"]).collect())]
    assert got == list(urls.values())


def test_unwanted_paths(spark):
    urls = {"http://a.org/Login?x": "allow", "http://a.org/x/login/y": "block", "http://login.org/": "allow", "http://ads.b.org/x": "block"}
    table = spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id long, url string")
    got = url_filter.judge_urls(table, [], ["*/*login*", "ads.*"]).orderBy("page_id").collect()
    assert [r["verdict"] for r in got] == list(urls.values())


def test_language_path_is_the_best_one():
    rng = np.random.default_rng(0)
    for n in (1, 64, 65, 300):
        scores = rng.normal(0, 3, (n, 3)).astype(np.float32)
        best, back = scores[0].astype(float), []
        for now in scores[1:]:
            step = best[:, None] - 6 * (1 - np.eye(3))
            back.append(step.argmax(0))
            best = step.max(0) + now
        path = [int(best.argmax())]
        for b in back[::-1]:
            path.append(int(b[path[-1]]))
        assert language.label_words([scores], 6.0)[0].tolist() == path[::-1]


def test_mixed_text_gets_spans(spark):
    english, german = "the cat sat on the mat and then went home ", "der hund lief durch den wald und schlief ein "
    model = language.LanguageModel.fit([english * 5, german * 5, "привет как дела"], ["en", "de", "ru"])
    texts = spark.createDataFrame([(english * 3 + german * 2,), ("привет",), ("12 ?!",), (None,)], "text string")
    got = [r[0] for r in texts.select(language.identify_languages(texts, model)).collect()]
    assert [s["lang"] for s in got[0]["spans"]] == ["en", "de"] and got[0]["spans"][1]["start"] == len(english * 3)
    assert [g["lang_pred"] for g in got] == ["en", "ru", "und", "und"]


def test_unlabelled_texts_are_kept(spark):
    rows = [(0, "the cat sat", None), (1, "привет", None), (2, "12 ?!", None), (3, None, None), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in corpus_pipeline.keep_identified(spark, docs, "").orderBy("doc_id").collect()] == [0, 1]


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults stand for real ones.
    texts = [_prose(100 + k, 90) + (" you blorp snarg " if k % 3 == 0 else " ") + _prose(900 + k, 90) for k in range(300)]
    model = toxicity.ToxicityModel.fit(texts[:200], [int(k % 3 == 0) for k in range(200)])
    scores = model.score(texts[200:])
    assert np.mean((scores >= 0.3) == [k % 3 == 0 for k in range(200, 300)]) > 0.95
    odd = spark.createDataFrame([("",), (None,), ("...",), ("blorp " * 5000,)], "text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(toxicity.toxicity_score(odd, model)).collect())


def test_toxicity_with_few_labels():
    # Made-up insults again: 25 toxic texts, each with one of five.
    insults = ["blorp", "snarg", "vretch", "quonk", "dwib"]
    texts = [_prose(2000 + k, 150) + (f" {insults[k // 10 % 5]} " if k % 10 == 0 else " ") + _prose(5000 + k, 80) for k in range(500)]
    label = np.array([int(k % 10 == 0) for k in range(500)])
    model = toxicity.ToxicityModel.fit(texts[:250], label[:250].tolist())
    scores = model.score(texts[250:])
    toxic, clean = scores[label[250:] == 1], scores[label[250:] == 0]
    assert (toxic[:, None] > clean).mean() > 0.9


def test_toxicity_learns_from_whole_texts_of_the_sample(spark):
    rows = [(k, _prose(k, 60) + " blorp" * (k % 2)) for k in range(60)]
    docs = spark.createDataFrame([*rows, (100, "x " * 600), (101, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(60)] + [(5, 1), (100, 1), (101, 1), (102, 0), (7, None), (None, 1)],
                                   "doc_id long, toxic int")
    want = toxicity.ToxicityModel.fit([t for _, t in rows], [k % 2 for k in range(60)])
    got = toxicity.fit_toxicity(docs, labels, characters=1000)
    assert np.array_equal(got.evidence.odds, want.evidence.odds) and got.score(["blorp " * 9]) == want.score(["blorp " * 9])
    # Without texts of both labels nothing is learned, and no text is called toxic.
    for some in (labels.where("toxic = 1"), labels.limit(0)):
        assert toxicity.fit_toxicity(docs, some).score(["blorp blorp", ""]).tolist() == [0, 0]


def test_empty_tables(nothing):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    model = language.fit_languages(nothing)
    for result in (near_duplicates.near_duplicates(nothing), quality.judge_quality(nothing), repeats.find_repeats(nothing),
                   mixing.mix_sources(nothing, F.length("text")), packing.pack_documents(nothing, file),
                   nothing.select(language.identify_languages(nothing, model))):
        assert result.count() == 0
