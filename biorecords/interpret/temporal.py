"""Temporal aspect: event date spans with precision, identification and modified dates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biorecords.functions.dates import with_span
from biorecords.functions.text import INT_PATTERN, clean, col_or_null, issue_if, issues_of

EARLIEST_LIKELY = _dt.date(1600, 1, 1)


def _as_date(as_of) -> _dt.date:
    if isinstance(as_of, _dt.datetime):
        return as_of.date()
    if isinstance(as_of, _dt.date):
        return as_of
    return _dt.date.fromisoformat(str(as_of))


def _int_part(c: Column) -> Column:
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def _column_span(y_raw: Column, m_raw: Column, d_raw: Column) -> Column:
    """Span from separate year, month and day columns.

    The longest leading run of present parts is used; a non-integer or
    impossible part in that run makes the whole span unusable.
    """
    y, m, d = _int_part(y_raw), _int_part(m_raw), _int_part(d_raw)
    use_m = y_raw.isNotNull() & m_raw.isNotNull()
    use_d = use_m & d_raw.isNotNull()
    y_ok = y.between(1, 9999)
    m_ok = m.between(1, 12)
    month_start = F.when(y_ok & m_ok, F.make_date(y, m, F.lit(1)))
    day = F.when(d.between(1, F.dayofmonth(F.last_day(month_start))), F.date_add(month_start, d - 1))
    year_start = F.when(y_ok, F.make_date(y, F.lit(1), F.lit(1)))
    year_end = F.when(y_ok, F.make_date(y, F.lit(12), F.lit(31)))
    valid = (
        y_raw.isNotNull()
        & y_ok
        & (~use_m | m_ok)
        & (~use_d | day.isNotNull())
    )
    valid = F.coalesce(valid, F.lit(False))
    start = F.when(use_d, day).when(use_m, month_start).otherwise(year_start)
    end = F.when(use_d, day).when(use_m, F.last_day(month_start)).otherwise(year_end)
    precision = F.when(use_d, F.lit("DAY")).when(use_m, F.lit("MONTH")).otherwise(F.lit("YEAR"))
    return F.struct(
        F.when(valid, start).alias("start"),
        F.when(valid, end).alias("end"),
        F.when(valid, precision).alias("precision"),
        y_raw.isNotNull().alias("present"),
        valid.alias("valid"),
    )


def temporal_struct(df: DataFrame, as_of) -> DataFrame:
    """Add `temporal` to `df`; staged in two projections so each parse is built once."""
    cols = df.columns
    as_of_d = _as_date(as_of)
    staged = df.withColumns(
        {
            "_t_ev": clean(col_or_null("eventDate", cols)),
            "_t_y": clean(col_or_null("year", cols)),
            "_t_m": clean(col_or_null("month", cols)),
            "_t_d": clean(col_or_null("day", cols)),
            "_t_di": clean(col_or_null("dateIdentified", cols)),
            "_t_mo": clean(col_or_null("modified", cols)),
        }
    )
    staged = staged.withColumn("_cv", _column_span(F.col("_t_y"), F.col("_t_m"), F.col("_t_d")))
    for src, out in (("_t_ev", "_ev"), ("_t_di", "_di"), ("_t_mo", "_mo")):
        staged = with_span(staged, F.col(src), out)
    staged = staged.drop("_t_ev", "_t_y", "_t_m", "_t_d", "_t_di", "_t_mo")
    ev, cv = F.col("_ev"), F.col("_cv")
    use_ev = ev["valid"]
    use_cv = ~use_ev & cv["valid"]
    staged = staged.withColumns(
        {
            "_start": F.when(use_ev, ev["start"]).when(use_cv, cv["start"]),
            "_end": F.when(use_ev, ev["end"]).when(use_cv, cv["end"]),
            "_prec": F.when(use_ev, ev["precision"]).when(use_cv, cv["precision"]),
            "_invalid": (ev["present"] & ~ev["valid"]) | (~ev["valid"] & cv["present"] & ~cv["valid"]),
            "_mismatch": use_ev & cv["valid"] & ((ev["end"] < cv["start"]) | (cv["end"] < ev["start"])),
        }
    )
    start = F.col("_start")
    unlikely = (start < F.lit(EARLIEST_LIKELY)) | (start > F.lit(as_of_d))
    staged = staged.withColumn("_unlikely", F.coalesce(unlikely, F.lit(False)))
    keep = start.isNotNull() & ~F.col("_unlikely")
    staged = staged.withColumns({"_s": F.when(keep, start), "_e": F.when(keep, F.col("_end"))})
    s_, e_ = F.col("_s"), F.col("_e")
    staged = staged.withColumns(
        {
            "_ys": F.year(s_), "_ye": F.year(e_), "_ms": F.month(s_), "_me": F.month(e_),
            "_ds": F.dayofmonth(s_), "_de": F.dayofmonth(e_),
        }
    )
    same_year = F.col("_ys") == F.col("_ye")
    same_month = same_year & (F.col("_ms") == F.col("_me"))
    same_day = same_month & (F.col("_ds") == F.col("_de"))
    di, mo = F.col("_di"), F.col("_mo")
    temporal = F.struct(
        s_.alias("eventStart"),
        e_.alias("eventEnd"),
        F.when(s_.isNotNull(), F.col("_prec")).alias("precision"),
        F.when(same_year, F.col("_ys")).alias("year"),
        F.when(same_month, F.col("_ms")).alias("month"),
        F.when(same_day, F.col("_ds")).alias("day"),
        di["start"].alias("dateIdentified"),
        mo["start"].alias("modified"),
        issues_of(
            issue_if(F.col("_invalid"), "DATE_INVALID"),
            issue_if(F.col("_mismatch"), "DATE_MISMATCH"),
            issue_if(F.col("_unlikely"), "DATE_UNLIKELY"),
            issue_if(di["present"] & ~di["valid"], "DATE_IDENTIFIED_INVALID"),
            issue_if(mo["present"] & ~mo["valid"], "MODIFIED_INVALID"),
        ).alias("issues"),
    )
    helper = ["_ev", "_cv", "_di", "_mo", "_start", "_end", "_prec", "_invalid", "_mismatch", "_unlikely",
              "_s", "_e", "_ys", "_ye", "_ms", "_me", "_ds", "_de"]
    return staged.withColumn("temporal", temporal).drop(*helper)


def interpret_temporal(df: DataFrame, as_of) -> DataFrame:
    """Add a `temporal` struct column.

    `eventDate` gives `eventStart`/`eventEnd` (first and last day covered) and a
    precision of YEAR, MONTH, DAY or RANGE; when it is missing or unusable the
    `year`/`month`/`day` columns are used instead. Output year, month and day
    hold only the leading parts on which both ends agree. Issues:
    DATE_INVALID, DATE_MISMATCH (both usable but disjoint; eventDate wins),
    DATE_UNLIKELY (start before 1600 or after `as_of`; event fields nulled),
    DATE_IDENTIFIED_INVALID and MODIFIED_INVALID.
    """
    return temporal_struct(df, as_of)
