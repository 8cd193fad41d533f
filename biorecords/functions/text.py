"""Column expressions shared by all interpreters.

Everything here builds Catalyst expressions, so the work stays in the JVM and
inside whole-stage code generation; nothing runs row by row in Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters treated as white space when trimming published values: the ASCII
# controls and space, NEL, no-break space, the Unicode space separators, the
# line and paragraph separators and the ideographic space. Visible ASCII characters are ruled out first, in one comparison.
WS_CLASS = "[[^!-~]&&[\\s\\x1c-\\x1f\\u0085\\u00a0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]]"

# Integers and reals as published text; a value must match before it is cast.
INT_PATTERN = "^[+-]?[0-9]+$"
REAL_PATTERN = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The characters of WS_CLASS.
_WS = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def col_or_null(name: str, columns) -> Column:
    """The named column, or a NULL string when the input lacks it."""
    return F.col(f"`{name}`") if name in columns else F.lit(None).cast("string")


def extension_terms(df: DataFrame, name: str) -> Callable[[Column, str], Column]:
    """Reads a term of a row nested in column `name`; a term that the extension lacks is NULL."""
    present = df.schema[name].dataType.elementType.names
    return lambda row, term: row[term] if term in present else F.lit(None).cast("string")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once however often `use` refers to it.

    Catalyst copies the expression behind a column into each place that refers to
    it when it moves filters and grouping keys; a lambda's variable stays whole.
    """
    return F.get(F.transform(F.array(value), use), 0)


def strip(c: Column) -> Column:
    """Remove surrounding white space, including no-break and other Unicode spaces."""
    return F.btrim(c, F.lit(_WS))


def clean(c: Column) -> Column:
    """Strip surrounding white space; an empty result becomes NULL."""
    s = strip(c)
    return F.when(s != "", s)


def norm(c: Column) -> Column:
    """`clean`, lower-cased, with every character outside a-z and 0-9 removed."""
    return F.regexp_replace(F.lower(clean(c)), "[^a-z0-9]", "")


def is_blank(c: Column) -> Column:
    """True when the value is NULL or only white space."""
    return c.isNull() | (strip(c) == "")


def parse_int(c: Column) -> Column:
    """A cleaned value as a 32-bit integer, NULL when not an integer or overflowing."""
    s = clean(c)
    return F.when(s.rlike(INT_PATTERN), s.try_cast("int"))


def parse_real(c: Column) -> Column:
    """A cleaned value as a finite double, NULL when it is not a plain real."""
    return once(strip(c), real_of)


def real_of(s: Column) -> Column:
    """Already-cleaned text as a finite double, NULL when it is not a plain real."""
    d = s.try_cast("double")
    return F.when(s.rlike(REAL_PATTERN) & (F.abs(d) < float("inf")), d)


def issue_if(cond: Column, code: str) -> Column:
    """A one-element issue array when `cond` holds, else an empty array."""
    return F.when(cond, F.array(F.lit(code))).otherwise(F.array().cast("array<string>"))


def issues_of(*parts: Column) -> Column:
    """Concatenate issue arrays into a sorted, distinct, never-NULL array."""
    return F.sort_array(F.array_distinct(F.concat(*parts)))


def snake_upper(name: str) -> str:
    """`basisOfRecord` -> `BASIS_OF_RECORD`, for issue codes named after terms."""
    out = []
    for ch in name:
        if ch.isupper() and out:
            out.append("_")
        out.append(ch.upper())
    return "".join(out)
