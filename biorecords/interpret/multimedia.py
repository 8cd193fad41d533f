"""Multimedia aspect: media links from the extension and the core term, cleaned and typed.

Works on the record's nested `ext_multimedia` array with higher-order functions,
so no extra shuffle or explode is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biorecords.functions.text import clean, col_or_null, extension_terms, issue_if, issues_of, once, strip

# Media types derived from a file suffix, case ignored.
SUFFIX_FORMATS = {
    "jpg": "image/jpeg",
    "jpeg": "image/jpeg",
    "png": "image/png",
    "mp3": "audio/mpeg",
    "wav": "audio/wav",
    "mp4": "video/mp4",
}

# Media type prefixes and the Darwin Core type each one gives.
TYPE_BY_PREFIX = (("image/", "StillImage"), ("audio/", "Sound"), ("video/", "MovingImage"))

# http, https or ftp (any case), then a non-empty host after optional user info.
_VALID_URL = "^(?i)(https?|ftp)://([^/?#@]*@)?[^/?#@:]+"
_PATH = "^[^:/?#]+://[^/?#]*([^?#]*)"
# Separators of several links in the associatedMedia term.
_MEDIA_SPLIT = "[|;]"


def _suffix_map() -> Column:
    items = []
    for k, v in SUFFIX_FORMATS.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def _format(identifier: Column, stated: Column) -> Column:
    path = F.regexp_extract(identifier, _PATH, 1)
    url_suffix = F.regexp_extract(path, "\\.([^./]+)$", 1)
    bare = F.regexp_replace(stated, "^\\.", "")
    suffix = F.when(stated.isNotNull(), bare).otherwise(url_suffix)
    return F.when(stated.contains("/"), F.lower(stated)).otherwise(_suffix_map()[F.lower(suffix)])


def _type(fmt: Column) -> Column:
    out = F.lit(None).cast("string")
    for prefix, name in reversed(TYPE_BY_PREFIX):
        out = F.when(fmt.startswith(prefix), F.lit(name)).otherwise(out)
    return out


def _candidate(identifier: Column, fmt: Column, title: Column, license_: Column) -> Column:
    return F.struct(
        identifier.alias("identifier"), fmt.alias("format"), title.alias("title"), license_.alias("license")
    )


def _typed(c: Column) -> Column:
    """A candidate with its format and type."""
    return once(_format(c["identifier"], c["format"]), lambda fmt: F.struct(
        c["identifier"].alias("identifier"),
        _type(fmt).alias("type"),
        fmt.alias("format"),
        c["title"].alias("title"),
        c["license"].alias("license"),
    ))


def _aspect(candidates: Column, ordered: Column) -> Column:
    """The aspect from all candidates and the sorted valid ones."""
    # Keep the least item per identifier: after sorting, drop any item whose
    # predecessor has the same identifier.
    items = F.filter(ordered, lambda x, i: (i == 0) | (F.get(ordered, i - 1)["identifier"] != x["identifier"]))
    invalid = F.size(candidates) > F.size(ordered)
    return F.struct(items.alias("items"), issues_of(issue_if(invalid, "MEDIA_URI_INVALID")).alias("issues"))


def with_multimedia(df: DataFrame, name: str = "multimedia") -> DataFrame:
    """Add the multimedia aspect struct.

    The candidates and the sorted items are each computed once per record, also when a filter on the items is moved below this
    step, so the work follows the number of links.
    """
    columns = df.columns
    if "ext_multimedia" in columns:
        term = extension_terms(df, "ext_multimedia")
        ext = F.transform(
            F.col("ext_multimedia"),
            lambda r: _candidate(*[clean(term(r, t)) for t in ("identifier", "format", "title", "license")]),
        )
    else:
        ext = F.array().cast("array<struct<identifier:string,format:string,title:string,license:string>>")
    core_links = F.transform(
        F.split(F.coalesce(col_or_null("associatedMedia", columns), F.lit("")), _MEDIA_SPLIT),
        lambda p: _candidate(
            F.when(strip(p) != "", strip(p)),
            F.lit(None).cast("string"),
            F.lit(None).cast("string"),
            F.lit(None).cast("string"),
        ),
    )
    # Empty pieces of the core term are no links; an extension row without a link is an invalid one.
    candidates = F.concat(ext, F.filter(core_links, lambda c: c["identifier"].isNotNull()))

    def aspect(found: Column) -> Column:
        valid = F.filter(found, lambda c: c["identifier"].rlike(_VALID_URL))
        return once(F.sort_array(F.transform(valid, _typed)), lambda ordered: _aspect(found, ordered))

    return df.withColumn(name, once(candidates, aspect))


def interpret_multimedia(df: DataFrame) -> DataFrame:
    """Add a `multimedia` struct column of valid, typed, de-duplicated media items.

    Candidates are the nested extension rows plus the `|`/`;`-separated pieces of
    `associatedMedia`. Only http, https and ftp URLs with a host are kept; each
    other candidate adds MEDIA_URI_INVALID. The format is the stated MIME type,
    else derived from a stated bare suffix or the URL path suffix.
    """
    return with_multimedia(df)
