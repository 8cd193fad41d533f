"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby adjust the score."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOCAL = r"[A-Za-z0-9._%+-]"
# A number up to 255, without its leading zeros.
_BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"

# Countries by the length of their account numbers, without spaces.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{c.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, c in _IBAN_COUNTRIES.items())


@dataclass(frozen=True)
class Kind:
    """`pattern` finds candidates; `marker` is a cheap pattern that any text with a candidate matches.

    Repetitions are possessive and start only where a run starts, so long runs take linear time and no stack.
    With `head`, a match is only the first `head` characters of a candidate, and group 1 is all of it: so one
    that fails its check doesn't hide another that starts inside it.
    """

    name: str
    marker: str
    pattern: str
    score: float
    context: str
    head: int | None = None


KINDS = [
    Kind("email", "@", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, r"mail|contact|write"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, r"\bip\b|address|server|host|login"),
    # Fewer than 13 digits are never a card, so shorter runs aren't proposed at all.
    Kind("card", r"[0-9][\x20-]?[0-9][\x20-]?[0-9]", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,}+", 0.8, r"card|visa|credit|pay"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, r"phone|call|tel|mobile|fax"),
    Kind("iban", r"[A-Z]{2}[0-9]{2}", rf"(?<![A-Za-z0-9])(?=({_IBAN})(?![A-Za-z0-9]))[A-Z]{{2}}[0-9]{{2}}", 0.9, r"iban|bank|account|transfer", head=4),
]
BASE_KINDS = ["email", "ip", "card", "phone"]
# Code points before and after a span that may hold its context words, and what one adds to the score.
CONTEXT_CHARS, CONTEXT_BONUS = 40, 0.1


def _luhn(digits: Column) -> Column:
    """Whether 13 to 19 digits pass the Luhn check."""
    value = lambda i: F.substring(digits, -i, F.lit(1)).cast("int")
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)), F.lit(0),
        lambda s, i: s + F.when(i % 2 == 1, value(i)).otherwise(2 * value(i) - F.when(value(i) > 4, 9).otherwise(0)),
    )
    return F.length(digits).between(13, 19) & (total % 10 == 0)


def _mod97(value: Column) -> Column:
    """Whether an account number passes the mod-97 check; letters count from A = 10."""
    turned = F.concat(F.substring(value, 5, 99), F.substring(value, 1, 4))
    code = lambda c: F.when(c <= "9", F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    rest = F.aggregate(
        F.sequence(F.lit(1), F.length(turned)), F.lit(0),
        lambda s, i: (s * F.when(code(F.substring(turned, i, F.lit(1))) > 9, 100).otherwise(10) + code(F.substring(turned, i, F.lit(1)))) % 97,
    )
    return rest == 1


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return _luhn(F.translate(value, " -", ""))
    if kind == "phone":
        return F.length(F.translate(value, "+ ().-", "")).between(9, 15)
    if kind == "iban":
        return _mod97(F.translate(value, " ", ""))
    return F.lit(True)


_SPANS = "array<struct<kind:string,start:int,stop:int,score:double>>"


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind. A candidate starts behind all text and matches before it."""
    found = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(1 if kind.head else 0)).alias("value"), F.split(text, kind.pattern).alias("before")
    )

    def step(s: Column, x: Column) -> Column:
        start, size = s["at"] + F.length(x["before"]), F.length(x["value"])
        good = x["value"].isNotNull() & _valid(kind.name, x["value"])
        if kind.head:
            good = (start >= s["free"]) & good
        span = F.struct(x["value"].alias("value"), start.alias("start"), (start + size).alias("stop"))
        return F.struct(
            (start + (F.lit(kind.head) if kind.head else F.coalesce(size, F.lit(0)))).alias("at"),
            (F.when(good, start + size).otherwise(s["free"]) if kind.head else s["free"]).alias("free"),
            F.when(good, F.concat(s["out"], F.array(span))).otherwise(s["out"]).alias("out"),
        )

    none = F.array().cast("array<struct<value:string,start:int,stop:int>>")
    placed = F.aggregate(found, F.struct(F.lit(0).alias("at"), F.lit(0).alias("free"), none.alias("out")), step, lambda s: s["out"])

    def scored(x: Column) -> Column:
        begin = F.greatest(x["start"] - CONTEXT_CHARS, F.lit(0))
        near = F.concat_ws(
            " ", F.substring(text, begin + 1, x["start"] - begin), F.substring(text, x["stop"] + 1, F.lit(CONTEXT_CHARS))
        )
        bonus = F.when(near.rlike(f"(?i){kind.context}"), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), x["start"].alias("start"), x["stop"].alias("stop"), F.round(kind.score + bonus, 2).alias("score"))

    return F.when(text.rlike(kind.marker), F.transform(placed, scored)).otherwise(F.array().cast(_SPANS))


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`(doc_id, spans)` for each row of `docs`: `spans` is an array of `(kind, start, stop, score)`.

    Positions count code points, `stop` exclusive. Spans are ordered by kind as in KINDS, then by start; those of
    one kind never overlap. Null and empty texts have none. Other columns of `docs` are ignored.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(doc_id).alias("doc_id"), F.concat(*[_spans(body, k) for k in KINDS]).alias("spans"))
