"""Date parsing for published Darwin Core date text, as Column expressions.

Accepted forms are `YYYY`, `YYYY-MM`, `YYYY-MM-DD`, an ISO date-time (its written
calendar date is kept, with no time-zone shift) and `start/end` built from those.
Anything else, an impossible day or a reversed range is unusable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from biorecords.functions.text import once

# One date part: year, optional month, optional day, optional time of day with zone.
_PART = (
    "([0-9]{4})(?:-([0-9]{2})(?:-([0-9]{2})"
    "(?:T(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\\.[0-9]+)?)?"
    "(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?)?)?"
)
_PART_RE = f"^{_PART}$"

SPAN_TYPE = "struct<start:date,end:date,precision:string,present:boolean,valid:boolean>"


def _part_start(p: Column) -> Column:
    """First day of one date part, NULL when unusable."""
    size = F.length(p)
    # A part that matches has its month and day at fixed places.
    day = F.when(size < 7, F.concat(F.substring(p, 1, 4), F.lit("-01-01"))).when(size < 10, F.concat(F.substring(p, 1, 7), F.lit("-01")))
    return F.when(p.rlike(_PART_RE), day.otherwise(F.substring(p, 1, 10)).try_cast("date"))


def _part_end(p: Column, start: Column) -> Column:
    """Last day of one date part that begins on `start`."""
    size = F.length(p)
    return F.when(size < 7, F.date_add(F.add_months(start, 12), -1)).when(size < 10, F.last_day(start)).otherwise(start)


def parse_span(s: Column) -> Column:
    """Parse cleaned date text into `struct<start, end, precision, present, valid>`.

    `present` is false for NULL input. `valid` is true
    when the text is one of the accepted forms, names real days, and (for a
    range) does not run backwards. A range has precision RANGE.
    Each step is computed once per value, also inside a lambda, where Catalyst shares nothing; none is for a missing value.
    """

    def ends(t: Column) -> Column:
        is_range = t.contains("/")
        # More than one slash leaves a part that is no date.
        return F.struct(
            t.alias("text"),
            F.when(is_range, F.substring_index(t, "/", 1)).otherwise(t).alias("first"),
            F.when(is_range, F.substr(t, F.instr(t, "/") + 1)).alias("last"),
        )

    def days(p: Column) -> Column:
        first = _part_start(p["first"])
        return once(first, lambda start: F.struct(
            p["text"].alias("text"), p["first"].alias("first"), p["last"].isNotNull().alias("is_range"), start.alias("start"),
            F.when(p["last"].isNull(), _part_end(p["first"], start))
            .when(start.isNotNull(), once(_part_start(p["last"]), lambda last: _part_end(p["last"], last))).alias("end"),
        ))

    def span(d: Column) -> Column:
        valid = F.coalesce(d["start"] <= d["end"], F.lit(False))
        size = F.length(d["first"])
        precision = F.when(d["is_range"], F.lit("RANGE")).when(size < 7, F.lit("YEAR")).when(size < 10, F.lit("MONTH")).otherwise(F.lit("DAY"))
        return F.struct(
            F.when(valid, d["start"]).alias("start"),
            F.when(valid, d["end"]).alias("end"),
            F.when(valid, precision).alias("precision"),
            d["text"].isNotNull().alias("present"),
            valid.alias("valid"),
        )

    no_day, no = F.lit(None).cast("date"), F.lit(False)
    missing = F.struct(
        no_day.alias("start"), no_day.alias("end"), F.lit(None).cast("string").alias("precision"), no.alias("present"), no.alias("valid")
    )
    return once(s, lambda t: F.when(t.isNull(), missing).otherwise(once(ends(t), lambda p: once(days(p), span))))


def with_span(df, source: Column, name: str):
    """Add `name` as the parsed span of `source`."""
    return df.withColumn(name, parse_span(source))


def first_day(s: Column) -> Column:
    """First day covered by cleaned date text, NULL when absent or unusable."""
    return parse_span(s)["start"]
