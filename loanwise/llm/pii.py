"""Personal data in text, found and masked with Spark's own functions.

Regular expressions propose spans of each kind. A check confirms them: octets
up to 255, the Luhn sum of card numbers, the mod-97 sum of bank accounts, the
digit count of phone numbers. Words near a span then raise its score, and spans
that stay below ``LEAST_SCORE`` are dropped: a long run of letters and digits
is an access token only where a word such as "token" or "secret" stands near it.

The expressions use possessive quantifiers and start only where a run of
characters starts, so that long runs without a match take linear time. They
match the same spans as their plain forms.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int,score:double>"
#: Characters before and after a span in which context words count.
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20


@dataclass(frozen=True)
class Kind:
    """``score`` holds for a confirmed span alone; a context word adds ``CONTEXT_BONUS``."""

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str


CONTEXT_BONUS = 0.15
LEAST_SCORE = 0.5

OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _card(match: Column) -> Column:
    number = F.translate(match, " -", "")
    return F.length(number).between(16, 19) & F.call_function("luhn_check", number)


def _mod_97(match: Column) -> Column:
    """An account number is valid if it leaves 1, its first four characters moved last and letters read as 10 to 35."""
    number = F.translate(match, " ", "")
    moved = F.concat(F.substring(number, 5, 40), F.substring(number, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


KINDS = (
    Kind("email",
         r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.85, "mail|contact|write|reach"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: m.rlike(rf"^{OCTET}\.{OCTET}\.{OCTET}\.{OCTET}$"), 0.6, r"\bip\b|address|host|server|login"),
    Kind("card", "[0-9](?:[ -]?+[0-9])++", _card, 0.8, "card|visa|credit|debit|pay|amex"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]",
         lambda m: F.length(_digits(m)).between(8, 15), 0.7, r"phone|call|mobile|\btel|fax|contact"),
    Kind("iban", "(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         _mod_97, 0.85, "iban|account|bank|transfer"),
    Kind("token", "(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
         lambda m: m.rlike("[0-9]") & m.rlike("[A-Za-z]"), 0.4, "token|secret|passw|credential|bearer|api.?key"),
)


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _pieces(text: Column, kind: Kind) -> Column:
    """The matches of a kind and the stretches of text around them, one more than matches."""
    return F.struct(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("matches"),
                    F.split(text, kind.pattern, -1).alias("gaps"))


def _around(pieces: Column) -> Column:
    """Each match with the stretches of text before and after it."""
    matches, gaps = pieces["matches"], pieces["gaps"]
    n = F.size(matches)
    return F.arrays_zip(matches.alias("match"), F.slice(gaps, F.lit(1), n).alias("before"),
                        F.slice(gaps, F.lit(2), n).alias("after"))


def _has_context(x: Column, kind: Kind) -> Column:
    near = F.concat_ws(" ", F.right(x["before"], F.lit(CONTEXT_BEFORE)), F.left(x["after"], F.lit(CONTEXT_AFTER)))
    return F.lower(near).rlike(kind.context)


def _counts(x: Column, kind: Kind) -> Column:
    """Whether a match is confirmed and its score, with the bonus for context, reaches ``LEAST_SCORE``."""
    confirmed = kind.confirmed(x["match"])
    return confirmed if kind.score >= LEAST_SCORE else confirmed & _has_context(x, kind)


def _spans_of(text: Column, kind: Kind) -> Column:
    empty = F.array().cast(f"array<{SPAN}>")

    def span(pieces: Column) -> Column:
        def step(state: Column, x: Column) -> Column:
            start = state["at"] + F.length(x["before"])
            end = start + F.length(x["match"])
            score = F.when(_has_context(x, kind), kind.score + CONTEXT_BONUS).otherwise(kind.score)
            own = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score"))
            found = F.when(_counts(x, kind), F.concat(state["found"], F.array(own))).otherwise(state["found"])
            return F.struct(end.alias("at"), found.alias("found"))

        return F.aggregate(_around(pieces), F.struct(F.lit(0).alias("at"), empty.alias("found")), step, lambda s: s["found"])

    return F.when(text.rlike(kind.pattern), _bound(_pieces(text, kind), span)).otherwise(empty)


def pii_spans(text: Column) -> Column:
    """All spans that count, ordered by kind as in ``KINDS`` and then by start.

    Offsets count code points and ``end`` is exclusive. Spans of one kind do
    not overlap; those of different kinds may. A null or empty text has none.
    """
    whole = F.coalesce(text, F.lit(""))
    return F.concat(*(_spans_of(whole, kind) for kind in KINDS))


def _mask(text: Column, kind: Kind) -> Column:
    def rejoined(pieces: Column) -> Column:
        label = F.lit(f"[{kind.name.upper()}]")
        masks = F.transform(_around(pieces), lambda x: F.when(_counts(x, kind), label).otherwise(x["match"]))
        return F.array_join(
            F.zip_with(pieces["gaps"], masks, lambda gap, mask: F.concat(gap, F.coalesce(mask, F.lit("")))), "")

    return F.when(text.rlike(kind.pattern), _bound(_pieces(text, kind), rejoined)).otherwise(text)


def mask_pii(documents: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns, with each span in ``text`` that counts replaced by its kind, as in ``[EMAIL]``.

    Kinds are masked one after the other, so overlapping spans leave no part
    of either behind that still forms a match. A null text stays null.
    """
    for kind in KINDS:
        documents = documents.withColumn(text, _mask(F.col(text), kind))
    return documents


def find_pii(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the key and ``spans``, an array that is empty where nothing is found.

    Repeated rows each give a row. Columns other than the key and the text are
    ignored, whatever their names.
    """
    return documents.select(F.col(key), pii_spans(F.col(text)).alias("spans"))

