import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from biorecords.llm import ngram_model, pieces
from biorecords.llm.decontaminate import benchmark_overlap
from biorecords.llm.language import codewords, identify_language, learn_languages

SCHEMA = "doc_id long, text string, lang string, n int, ids int"


def frame(spark, texts, lang=lambda i: "en"):
    return spark.createDataFrame([(i, t, lang(i), 1, 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)


# Made-up syllables for languages that do not exist, in three scripts.
SYLLABLES = {"aa": "ka to mi ra", "bb": "ßen öl ung sch", "cc": "да не ли ко", "dd": "ka ño que mi"}


def sentence(rng, lang):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randrange(1, 5))) for _ in range(rng.randrange(3, 30)))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    langs = [rng.choice("abcd") * 2 for _ in range(600)]
    texts = [sentence(rng, x) for x in langs]
    df = frame(spark, texts, lambda i: None if i % 50 == 0 else langs[i])
    model = learn_languages(df.where("doc_id < 300"))
    out = df.select("doc_id", identify_language(df, model).alias("l")).where("doc_id >= 300").select("doc_id", "l.*").collect()
    assert sum(r.lang == langs[r.doc_id] for r in out) >= 0.97 * len(out) and all(0 <= r.score <= 1 for r in out)
    odd = frame(spark, [None, "", " 12 % ", "ß", "a", "ka" * 300_000])
    got = {r.doc_id: r.l for r in odd.select("doc_id", identify_language(odd, model).alias("l")).collect()}
    assert [got[i].lang for i in range(3)] == ["und"] * 3 and got[0].score == 0 and got[5].lang == "aa"
    nothing = learn_languages(df.limit(0))
    assert {r.l.lang for r in df.select(identify_language(df, nothing).alias("l")).collect()} == {"und"}


def test_equal_languages_are_ambiguous(spark):
    df = frame(spark, ["ka to mi", "ka to mi"], lambda i: "ab"[i])
    out = df.select(identify_language(df, learn_languages(df)).alias("l")).select("l.*").collect()
    assert all(r.score == 0 and r.ambiguous for r in out)


@pytest.mark.parametrize("n", [2, 3, 7, 30])
def test_codewords_lie_apart(n):
    codes = codewords(n)
    apart = [(codes[i] != codes[j]).sum() for i in range(n) for j in range(i)]
    assert min(apart) >= codes.shape[1] // 4 and np.abs(codes.sum(axis=0)).max() < n


def plain_overlap(text, items, window):
    w = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    hit, names = set(), set()
    for name, t in items:
        q = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (t or "").encode()))
        n = min(len(q), window)
        grams = {tuple(q[i : i + n]) for i in range(len(q) - n + 1)} if n else set()
        for i in range(len(w) - n + 1) if n else ():
            if tuple(w[i : i + n]) in grams:
                hit.update(range(i, i + n))
                names.add(name)
    return len(w), len(hit), sorted(x for x in names if x is not None)


@pytest.mark.parametrize("window,block", [(13, 1 << 24), (4, 200)])
def test_overlap_equals_plain_search(spark, monkeypatch, window, block):
    monkeypatch.setattr("biorecords.llm.decontaminate.BLOCK_BYTES", block)
    rng = random.Random(window)
    word = lambda: rng.choice(["The", "the", "of", "é", "x1", "Ünd", *"abcdefgh"])
    items = [(f"q{i}", " ".join(word() for _ in range(rng.randrange(0, 40)))) for i in range(25)]
    items += [("none", None), (None, "an item that has no name but is long enough to be found in some text"), ("twice", items[3][1]), ("short", "zz-top")]
    texts = [None, "", "zz top!", "...", items[-3][1], "an item that has no name but is long enough to be found in some text"]
    for _ in range(150):
        parts = [" ".join(word() for _ in range(rng.randrange(0, 30)))]
        source = (rng.choice(items)[1] or "").split()
        a = rng.randrange(len(source) + 1)
        parts.append(", ".join(source[a : a + rng.randrange(40)]))
        texts.append("\n".join(parts))
    df = frame(spark, texts)
    bench = spark.createDataFrame(items, "item_id string, text string")
    out = df.select("doc_id", benchmark_overlap(df, bench, window).alias("o")).select("doc_id", "o.*").collect()
    for r in out:
        assert (r.n_words, r.n_hit, r["items"]) == plain_overlap(texts[r.doc_id], items, window), texts[r.doc_id]
        assert (r.longest_match > 0) == (r.n_hit > 0) and r.longest_match <= r.n_hit
    empty = df.select(benchmark_overlap(df, bench.limit(0), window).alias("o")).agg(F.sum("o.n_hit")).first()[0]
    assert empty == 0


def odd_texts(rng):
    texts = [None, "", " ", "  a  b ", "\n", "a\n\n b\n", "▁ kept?", "日本語 текст 🙂🙂 \u0001", "<s> </s> <0x41>", "word" * 3000, "the the of and"]
    return texts + ["".join(rng.choice("abc theé\n 0🙂") for _ in range(rng.randrange(80))) for _ in range(200)]


def test_pieces_round_trip_and_table_equals_fold(spark):
    texts, model = odd_texts(random.Random(5)), pieces.read_pieces()
    df = frame(spark, texts)
    encoder = pieces.fit_encoder(df, model)
    out = df.select("doc_id", "text", pieces.encode(spark, encoder).alias("ids")).select("*", pieces.decode(spark, model).alias("back")).collect()
    for r in out:
        if r.text is None:
            assert r.ids is None and r.back is None
            continue
        assert r.back == r.text
        want = [i for w in re.findall(r"\n| [^ \n]*|[^ \n]+", " " + r.text if r.text else "") for i in pieces.cheapest(w, model)]
        assert r.ids == want
    words = spark.createDataFrame([(w,) for w in [" the", " Straße", "\n", " 🙂x", " aaaaaaaaaaaaaaaaaaaaaaaa"]], "word string")
    for r in pieces.encode_words(words, model).collect():
        assert r.ids == pieces.cheapest(r.word, model)
    nothing = pieces.fit_encoder(df.limit(0), model)
    assert df.select(pieces.encode(spark, nothing).alias("ids")).where("ids IS NOT NULL").count() == len(texts) - 1


def tokens(text):
    return [w.lower() for w in (text or "").encode().split()] + [b"</s>"]


def counted(texts):
    """Counts of all runs of one to three tokens."""
    lists = [tokens(t) for t in texts]
    return Counter(tuple(t[i : i + k]) for t in lists for k in (1, 2, 3) for i in range(len(t) - k + 1))


def probability(counts, state, word):
    """The probability of a word behind a state, from the counts of all runs."""
    if not state:
        single = [n for g, n in counts.items() if len(g) == 1]
        return (counts[word,] + 0.5) / (sum(single) + 0.5 * (len(single) + 1))
    strength = ngram_model.STRENGTH
    return (counts[*state, word] + strength * probability(counts, state[1:], word)) / (counts[state] + strength)


def logs(counts, text):
    t = tokens(text)
    return [math.log10(probability(counts, tuple(t[max(0, i - 2) : i]), w)) for i, w in enumerate(t)]


@pytest.mark.parametrize("block,stretch", [(12_000_000, 1 << 16), (3000, 7)])
def test_scores_equal_plain_counts(spark, monkeypatch, block, stretch):
    monkeypatch.setattr(ngram_model, "BLOCK_BYTES", block)
    monkeypatch.setattr(ngram_model, "STRETCH", stretch)
    rng = random.Random(7)
    follow = {w: rng.sample("abcdefghijklmnop", 3) for w in "abcdefghijklmnop"}
    texts = [None, "", "  ", "never seen words", "a b " * 3000, "É é\u00a0x"] + ["a copy of a text"] * 20
    for _ in range(300):
        w = [rng.choice("abcdefghijklmnop")]
        for _ in range(rng.randrange(1, 40)):
            w.append(rng.choice(follow[w[-1]]))
        texts.append(" ".join(w).upper() if rng.random() < 0.5 else "\t".join(w))
    df = frame(spark, texts)
    counts = counted(x for i, x in enumerate(texts) if i % 3)
    single = {g[0]: n for g, n in counts.items() if len(g) == 1}
    total, distinct = sum(single.values()), len(single)
    out = ngram_model.score(df, F.col("doc_id") % 3 > 0).collect()
    assert sorted(r.key for r in out) == list(range(len(texts)))
    gain = 0.0
    for r in out:
        t = tokens(texts[r.key])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(x in single for x in t), total)
        assert r.base_score == pytest.approx(sum(math.log10((single.get(x, 0) + 0.5) / (total + 0.5 * (distinct + 1))) for x in t))
        assert r.score == pytest.approx(sum(logs(counts, texts[r.key])))
        gain += (r.score - r.base_score) * (r.key % 3 == 0)
    assert gain > 500


def test_probabilities_behind_a_state_sum_to_one(spark):
    texts = ["a b a c a b", "b a b c", "c a b a", "a b c a b a"] * 3
    histories = ["", "a", "b", "a b", "b a", "c a", "c c"]
    words = ["a", "b", "c", "unseen"]
    asked = [(f"{h} {w}", True) for h in histories for w in words] + [(h, False) for h in histories]
    rows = spark.createDataFrame([(t, t, True) for t in texts] + [(t, t, False) for t, _ in asked], "doc_id string, text string, known boolean")
    out = {r.key.key: r.score for r in ngram_model.score(rows, F.col("known"), F.struct(F.col("doc_id").alias("key"), "known")).collect() if not r.key.known}
    counts = counted(texts)
    for h in histories:
        before = sum(logs(counts, h)[:-1])
        # The end that closes each longer text is taken off again.
        behind = [out[f"{h} {w}"] - logs(counts, f"{h} {w}")[-1] - before for w in words] + [out[h] - before]
        assert sum(10**x for x in behind) == pytest.approx(1)


def test_scores_without_rows_or_learned_texts(spark):
    df = frame(spark, ["some words", None])
    assert ngram_model.score(df.limit(0), F.lit(True)).count() == 0
    for r in ngram_model.score(df, F.lit(None).cast("boolean")).collect():
        assert r.n_known == r.train_tokens == 0 and r.score == r.base_score == 0


def test_round_trip_is_verified(spark):
    texts = ["", None, "two  words\nand a line", "日本 \x00 é", "x" * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = pieces.read_pieces()
    encoder = pieces.fit_encoder(docs, model)
    out = docs.select("doc_id", pieces.encode_and_verify(spark, encoder).alias("e"), pieces.encode(spark, encoder).alias("ids")).orderBy("doc_id").collect()
    assert all(r.e.exact and r.e.ids == r.ids for r in out)
    encoder.model.texts[out[2].ids[0]] = b"?"  # a model that spells one piece wrongly
    wrong = docs.select("doc_id", pieces.encode_and_verify(spark, encoder).alias("e")).where("NOT e.exact").collect()
    assert 2 in [r.doc_id for r in wrong] and not {0, 1} & {r.doc_id for r in wrong}


def test_long_lines_without_spaces(spark):
    rng = random.Random(9)
    texts = ["".join(rng.choice("abcdeé日") for _ in range(n)) for n in (49, 3000, 20_000)] * 2
    model = pieces.read_pieces()
    encoder = pieces.fit_encoder(spark.createDataFrame([(t,) for t in texts], "text string"), model)
    ids = encoder.encode(pa.array(texts))
    assert pieces.Decoder(model).decode(ids).to_pylist() == texts and not encoder.remembered
