import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from biorecords.llm.personal_data import find_personal_data
from biorecords.llm.quality import quality_verdicts
from biorecords.llm.sharding import shard_documents

SCHEMA = "doc_id long, text string, lang string, source string, spans int, n_words string"


def split(text):
    return [w.decode() for w in (text or "").encode().split()]


def measured(text):
    w = split(text)
    lines = [x for x in (text or "").split("\n") if split(x)]
    grams = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
    seen = Counter(grams)
    covered = {k for i, g in enumerate(grams) if seen[g] > 1 for k in range(i, i + 5)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_counts_and_limits(spark):
    rng = random.Random(1)
    texts = [None, "", " \t\x0b ", "é ü\n\n é ü", "a b c d e", "a b c d e a b c d e", "one # $ %", "x y\nx y\n x y\nx y"]
    texts += [" ".join(rng.choice("abcdefg") for _ in range(rng.randrange(1, 60))) for _ in range(60)]
    texts += [" ".join(f"w{rng.randrange(999)}" for _ in range(40)) for _ in range(60)]
    texts += [" ".join(f"w{rng.randrange(999)}%%%" for _ in range(40)) for _ in range(9)]
    rows = [(i, t, rng.choice(["en", None]), rng.choice(["s", None]), 1, "x") for i, t in enumerate(texts)]
    out = {r.key: r for r in quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(out) == len(rows)
    for i, t in enumerate(texts):
        r, m = out[i], measured(t)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == m, t
        assert r.base_failed == (m[0] < 10 or 100 * m[4] > 20 * m[0])
        if not r.base_failed:
            assert r.kept == ("%" not in t)
            assert ("symbols_per_word" in r.failed_rules) == ("%" in t)
    assert quality_verdicts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shards_are_even_gapless_and_mixed(spark):
    rng = random.Random(2)
    rows = [(i, f"text {i % 90}", "en", "hot" if i % 3 else rng.choice(["a", "b", None]), 1, "x") for i in range(1003)]
    rows += [(5, None, "en", "a", 1, "x")] * 3
    df = spark.createDataFrame(rows, SCHEMA)
    out = shard_documents(df, shards=7, seed=3).collect()
    assert len(out) == len(rows)
    sizes = Counter(r.shard for r in out)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for s in range(7):
        assert sorted(r.slot for r in out if r.shard == s) == list(range(sizes[s]))
    for source, n in Counter(r.source for r in out).items():
        share = [sum(r.source == source for r in out if r.shard == s) for s in range(7)]
        assert max(share) - min(share) <= 2, (source, n, share)
    texts = {i: t or "" for i, t, *_ in rows if i != 5}
    assert all(r.text_crc32 == zlib.crc32(texts[r.doc_id].encode()) and r.size == len(texts[r.doc_id]) + 16 for r in out if r.doc_id != 5)
    assert shard_documents(df.limit(3), shards=7).count() == 3
    assert shard_documents(df.limit(0), shards=7).count() == 0


# The plain statement of each pattern and its check.
PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: luhn(re.sub("[ -]", "", v))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= sum(c.isdigit() for c in v) <= 15),
}


def luhn(d):
    return 13 <= len(d) <= 19 and sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0


def plain_spans(text):
    return [(k, m.start(), m.end()) for k, (p, ok) in PLAIN.items() for m in re.finditer(p, text or "") if ok(m[0])]


def test_personal_data_equals_plain_patterns(spark):
    # All numbers and addresses below are made up for the test.
    rng = random.Random(3)
    parts = ["4111 1111 1111 1111", "4111-1111-1111-1112", "4111  1111", "a.b@c.de", "_x@y-z.q.r@s.t", "a@b", "@b.c", "1.2.3.4", "1.2.3.4.5.6.7.8",
             "999.1.1.1", "007.08.255.0", "+1 (555) 010-9999", "+12", "+1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6", "é", "日本", " ", "\n", "-", ".", "12", "a", "5500005555555559"]
    texts = [None, "", "no data here", "1 " * 9000, "a." * 9000 + "@x", "x@" + "a." * 9000 + "b", "7" * 20000, "+" + "1 " * 3000]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 12))) for _ in range(400)]
    df = spark.createDataFrame([(i, t, "en", "s", 1, "x") for i, t in enumerate(texts)], SCHEMA).repartition(4)
    for r in find_personal_data(df).collect():
        assert [(s.kind, s.start, s.stop) for s in r.spans if s.kind in PLAIN] == plain_spans(texts[r.doc_id]), texts[r.doc_id]


def test_accounts_and_context(spark):
    # Published sample account number, and a copy with a wrong digit.
    df = spark.createDataFrame([(1, "bank: GB82 WEST 1234 5698 7654 32."), (2, "GB82 WEST 1234 5698 7654 33"), (3, "mail me: a@b.cd"), (4, "a@b.cd")], "doc_id long, text string")
    out = {r.doc_id: r.spans for r in find_personal_data(df).collect()}
    assert [(s.kind, s.start, s.stop, s.score) for s in out[1]] == [("iban", 6, 33, 1.0)]
    assert out[2] == [] and out[3][0].score > out[4][0].score


def test_accounts_inside_sentences(spark):
    # Published sample account numbers in made-up sentences.
    german, british, belgian = "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "BE68 5390 0754 7034"
    texts = {
        "DE89370400440532013000 Please pay": ["DE89370400440532013000"],
        f"{german} BIC COBADEFFXXX": [german],
        f"é {german} I said, {british} 250 EUR": [german, british],
        f"{british} {belgian} {german} 12": [british, belgian, german],
        f"form BE12 {german} A": [german],
        f"{german}1 {british}X X{british} DE89 3704": [],
    }
    df = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("doc_id", F.col("text"))
    for r in find_personal_data(df).collect():
        assert [r.doc_id[s.start : s.stop] for s in r.spans if s.kind == "iban"] == texts[r.doc_id], r.doc_id
