import hashlib
import random

import pytest
from pyspark.sql import functions as F

from biorecords.llm.lines import remove_repeated_lines
from biorecords.llm.substrings import remove_repeated_passages

SCHEMA = "doc_id long, text string, n_words string, seed int"


def split(text):
    return [w.decode() for w in (text or "").encode().split()]


def cut_passages(rows, window):
    """Every window of every document, compared with every other."""
    first = {}
    for i, text in rows:
        w = split(text)
        for s in range(len(w) - window + 1) if i is not None else ():
            key = tuple(w[s : s + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, text in rows:
        w = split(text)
        gone = set()
        for s in range(len(w) - window + 1) if i is not None else ():
            if first[tuple(w[s : s + window])] < i:
                gone.update(range(s, s + window))
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=str)


def made_texts(rng):
    """Made-up texts that share passages of many lengths, with near copies and repeated words."""
    passage = [[rng.choice("abcdefghij") + str(rng.randrange(40)) for _ in range(n)] for n in (9, 12, 30, 80)]
    rows = [(1000, None), (1001, ""), (1002, " \t\n"), (None, " ".join(passage[3])), (None, None), (1003, "x " * 60), (1004, "x " * 45)]
    for i in range(120):
        words = []
        for _ in range(rng.randrange(1, 5)):
            words += [rng.choice("klmno") + str(rng.randrange(50)) for _ in range(rng.randrange(0, 15))]
            p = list(rng.choice(passage))
            if rng.random() < 0.3:
                p[rng.randrange(len(p))] = "edit"
            words += p[rng.randrange(3) :]
        rows.append((i, rng.choice([" ", "  ", "\n"]).join(words)))
    return rows + rows[7:12] + [(5, "another text of a repeated id " + " ".join(passage[2]))]


@pytest.mark.parametrize("window,seed", [(10, 3), (10, 10), (25, 4)])
def test_passages_equal_comparison_of_all_windows(spark, window, seed):
    rows = made_texts(random.Random(window + seed))
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(7)
    got = [(r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(df, window, seed).collect()]
    assert sorted(got, key=str) == cut_passages(rows, window)


def test_repeats_are_maximal_runs(spark):
    shared = " ".join(f"w{i}" for i in range(70))
    df = spark.createDataFrame([(1, "a b " + shared + " c"), (2, "d " + shared + " e f")], "doc_id long, text string")
    r = {r.doc_id: r for r in remove_repeated_passages(df).collect()}
    assert r[1].repeats == [] and r[1].n_removed == 0
    assert [(x.start, x.stop) for x in r[2].repeats] == [(1, 71)] and r[2].kept_text == "d e f"


def test_passages_of_an_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def cut_lines(rows, window):
    first = {}
    lines = [[x for x in (t or "").split("\n") if x] for _, t in rows]
    for (i, _), ls in zip(rows, lines):
        for s in range(len(ls) - window + 1) if i is not None else ():
            key = tuple(ls[s : s + window])
            first[key] = min(first.get(key, (i, s)), (i, s))
    out = []
    for (i, text), ls in zip(rows, lines):
        gone = set()
        for s in range(len(ls) - window + 1) if i is not None else ():
            if first[tuple(ls[s : s + window])] < (i, s):
                gone.update(range(s, s + window))
        kept, at = [], 0
        for x in text.split("\n") if text is not None else ():
            if not x or at not in gone:
                kept.append(x)
            at += bool(x)
        out.append((i, len(ls), len(gone), None if text is None else "\n".join(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("window", [2, 3])
def test_lines_equal_comparison_of_all_runs(spark, window):
    rng = random.Random(window)
    rows = [(i, "\n".join(rng.choice(["", "a", "b", "c", "d d", "e", "f", "g", f"own {i}"]) for _ in range(rng.randrange(0, 14)))) for i in range(150)]
    rows += [(None, "a\nb\nc"), (900, None), (901, "a\na\na\na\na"), (902, "\n\n")]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(5)
    out = remove_repeated_lines(df, window)
    got = [(r.row.doc_id, r.n_lines, r.n_removed, r.kept_text) for r in out.collect()]
    assert sorted(got, key=str) == cut_lines(rows, window)
    assert out.select("row.*").columns == df.columns


def test_single_lines_go_when_long_or_common(spark):
    long, short, common = "a notice of nine words that stands between others", "Thank you.", "Read more"
    texts = [f"own {i}\n{long}\n\nnext {i}\n{short}\nlast {i}" for i in range(3)]
    texts += [f"{long}\n{short}\n{common}\n{long}", None] + [f"top {i}\n{common}\nend {i}" for i in range(250)]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, f"{long}\nx", "x", 1)], SCHEMA).repartition(5)
    out = {r.row.doc_id: r for r in remove_repeated_lines(df).collect()}
    assert out[0].kept_text == texts[0] and out[None].kept_text == f"{long}\nx" and out[4].kept_text is None
    assert all(out[i].kept_text == f"own {i}\n\nnext {i}\n{short}\nlast {i}" for i in (1, 2))
    assert out[3].kept_text == f"{short}\n{common}" and out[3].n_removed == 2
    assert all(out[i + 5].kept_text == f"top {i}\nend {i}" for i in range(250))


def test_kept_text_hash_matches_words(spark):
    df = spark.createDataFrame([(1, " Aé  b\tc ")], "doc_id long, text string")
    got = remove_repeated_passages(df).select(F.sha2("kept_text", 256).alias("h")).first().h
    assert got == hashlib.sha256("Aé b c".encode()).hexdigest()
