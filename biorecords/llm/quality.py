"""Quality rules whose limits follow the documents of the same language and source."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biorecords.llm.storage import stored

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
# Words in a window that counts as repeated when it is found twice.
REPEAT_WORDS = 5

# Texts outside the base rules fail whatever their language and source.
LEAST_WORDS, MOST_REPEATED_PERCENT = 10, 20

# For each judged measure the distance above the median that is always allowed. A group whose better half
# spreads wider than that allows SPREADS times the distance from its lowest tenth to its median.
ALLOWANCE = {"symbols_per_word": 0.1, "chars_per_word": 5.0, "dup_line_share": 0.5}
SPREADS = 8

def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _covered(starts: Column) -> Column:
    """Words inside windows that begin at the given places, in ascending order."""
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda s, p: F.struct(
            (s["words"] + p + REPEAT_WORDS - F.greatest(p, s["end"])).alias("words"), (p + REPEAT_WORDS).alias("end")
        ),
        lambda s: s["words"],
    )


def _repeated(grams: Column) -> Column:
    """Places of the values that occur more than once."""
    return _let(
        F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i")))),
        lambda o: F.array_sort(
            F.transform(
                F.filter(
                    o,
                    lambda x, i: (x["g"] == F.get(o, i - 1)["g"]) | F.coalesce(x["g"] == F.get(o, i + 1)["g"], F.lit(False)),
                ),
                lambda x: x["i"],
            )
        ),
    )


def text_measures(text: Column) -> dict[str, Column]:
    """Counts over a whole text, each a long; all are 0 for a null text.

    `n_words` and `word_chars` (code points) cover runs without ASCII white space, `n_dup_lines` lines with a
    word that equal an earlier one, and `n_repeat_words` words in 5-word windows found twice or more.
    """
    text = F.coalesce(text, F.lit(""))
    found = F.array_remove(F.split(text, "[ \\t\\n\\x0B\\f\\r]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, SPACES, "") != "")

    def repeat_words(w: Column) -> Column:
        grams = F.transform(
            F.sequence(F.lit(0), F.size(w) - REPEAT_WORDS), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(REPEAT_WORDS)])
        )
        return F.when(F.size(w) <= REPEAT_WORDS, F.lit(0)).otherwise(
            _let(grams, lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), F.lit(0)).otherwise(_covered(_repeated(g))))
        )

    return {
        "words": _let(found, lambda w: F.struct(F.size(w).alias("n"), repeat_words(w).alias("repeated"))),
        "word_chars": F.length(F.translate(text, SPACES, "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_dup_lines": _let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))),
    }


def _judged() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "chars_per_word": F.col("word_chars") / words,
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }


def quality_verdicts(docs: DataFrame, key: str | Column = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """One row for each row of `docs`: `key`, the counts of a text, `base_failed`, `kept` and `failed_rules`.

    The base rules reject texts of fewer than 10 words and texts in which more than a fifth of the words is
    repeated. The others compare symbols per word, characters per word and the share of duplicate lines with an
    upper limit for the language and source, which comes from mergeable quantile sketches over all documents
    of that group that the base rules pass. Nulls form a group of their own. `key` may be any column, also a
    struct of several, and comes back as column `key`. Repeated rows each count and each have a row.
    """
    measures = text_measures(F.col("text"))
    docs = docs.select((F.col(key) if isinstance(key, str) else key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(source).alias("source"))
    docs = docs.select("key", "lang", "source", *[c.alias(name) for name, c in measures.items()])
    counts = {
        "n_words": "words.n", "word_chars": "word_chars", "n_symbols": "n_symbols", "n_lines": "n_dup_lines.n",
        "n_dup_lines": "n_dup_lines.dup", "n_repeat_words": "words.repeated",
    }
    docs = stored(docs.select("key", "lang", "source", *[F.col(c).cast("long").alias(n) for n, c in counts.items()]), "quality")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    docs = docs.withColumn("base_failed", failed).withColumns(_judged())

    sketches = docs.where("NOT base_failed").groupBy("lang", "source").agg(*[F.kll_sketch_agg_double(m).alias(m) for m in ALLOWANCE])

    def limit(m: str) -> Column:
        low, middle = (F.kll_sketch_get_quantile_double(m, F.lit(q)) for q in (0.1, 0.5))
        return middle + F.greatest(F.lit(ALLOWANCE[m]), SPREADS * (middle - low))

    # Stored, so that the planner knows how small they are and leaves the documents where they are.
    limits = stored(sketches.select(F.col("lang").alias("l"), F.col("source").alias("s"), *[limit(m).alias(f"{m}_limit") for m in ALLOWANCE]), "quality-limits")
    same = F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s"))
    broken = F.filter(
        F.array(*[F.when(F.col(m) > F.col(f"{m}_limit"), F.lit(m)) for m in ALLOWANCE]), lambda x: x.isNotNull()
    )
    judged = docs.join(limits, same, "left").withColumn("failed_rules", broken)
    kept = ~F.col("base_failed") & (F.size("failed_rules") == 0)
    return judged.select("key", *counts, "base_failed", kept.alias("kept"), "failed_rules")
