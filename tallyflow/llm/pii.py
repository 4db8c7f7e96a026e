"""Personal data in whole text columns, found and hidden with SQL functions only.

Regular expressions propose spans; checks confirm them (card numbers by the Luhn sum, IBANs
by their remainder modulo 97, addresses by their number range, phones by their digit count);
words near a span raise its score.  Spans are given by kind, start and end in code points.

Positions come from cutting a text at all matches of an expression: the lengths of the
pieces and of the matches add up to where each match starts, in one pass over the text.
The expressions match possessively and start only where a run of their characters starts,
so a long run of digits or letters is read once, not once per character.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.columns import let

SPAN = "struct<kind:string,start:int,end:int,score:double>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _parts_in_range(match: Column) -> Column:
    """Every number of a dotted address is at most 255."""
    number = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return match.rlike(rf"^{number}\.{number}\.{number}\.{number}$")


def _luhn(match: Column) -> Column:
    """13 to 19 digits whose Luhn sum ends in 0."""
    def valid(digits: Column) -> Column:
        def worth(c: Column, i: Column) -> Column:
            n = F.ascii(c) - 48
            twice = n * 2 - F.when(n > 4, 9).otherwise(0)
            return F.when((F.length(digits) - i) % 2 == 0, twice).otherwise(n)

        total = F.aggregate(F.transform(F.split(digits, ""), worth), F.lit(0), lambda a, n: a + n)
        return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(F.lit(False))

    return let(_digits(match), valid)


def _phone_digits(match: Column) -> Column:
    return F.length(_digits(match)).between(9, 15)


def _mod_97(match: Column) -> Column:
    """An account number whose rearranged digits leave 1 modulo 97."""
    compact = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(compact, F.lit(5)), F.substr(compact, F.lit(1), F.lit(4)))

    def fold(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise(
            (rest * 100 + code - 55) % 97)

    return F.when(F.length(compact).between(15, 34),
                  F.aggregate(F.split(turned, ""), F.lit(0), fold) == 1).otherwise(F.lit(False))


class Kind(NamedTuple):
    """How spans of one kind are proposed, confirmed and scored."""

    name: str
    pattern: str
    needs: str  #: a text without any of these characters has no such span
    confirmed: Callable[[Column], Column]
    score: float
    context: str  #: words that raise the score when they stand near


#: Base kinds, in the order in which spans are listed.  Their confirmed spans always count.
BASE_KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "@", lambda m: F.lit(True), 0.9, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         ".", _parts_in_range, 0.6, r"\bip\b|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9]){12,}+",
         "0123456789", _luhn, 0.7, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         "+", _phone_digits, 0.7, "phone|call|tel|mobile|fax"),
)
#: Kinds beyond the base; a span counts when its score reaches MIN_SCORE.
MORE_KINDS = (
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[A-Z0-9]{1,3})?+(?![A-Za-z0-9])",
         "0123456789", _mod_97, 0.8, "iban|account|bank|konto|compte|cuenta"),
    Kind("us_ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
         "-", lambda m: F.lit(True), 0.3, "ssn|social security"),
)
MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3


def _spans_of(kind: Kind, text: Column) -> Column:
    """Confirmed spans of one kind, in order of their start."""
    pieces = F.split(text, kind.pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))

    def located(pieces: Column, matches: Column) -> Column:
        empty = F.array().cast(f"array<{SPAN}>")
        start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

        def step(acc: Column, i: Column) -> Column:
            match, before = F.get(matches, i), F.get(pieces, i)
            begin = acc["at"] + F.length(before)
            near = F.lower(F.concat_ws(" ", F.right(before, F.lit(CONTEXT_CHARS)),
                                       F.left(F.get(pieces, i + 1), F.lit(CONTEXT_CHARS))))
            score = F.lit(kind.score) + F.when(near.rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
            span = F.struct(F.lit(kind.name).alias("kind"), begin.alias("start"),
                            (begin + F.length(match)).alias("end"),
                            F.least(score, F.lit(1.0)).alias("score"))
            return F.struct((begin + F.length(match)).alias("at"), F.concat(
                acc["spans"], F.when(kind.confirmed(match), F.array(span)).otherwise(empty)).alias("spans"))

        def joined(block: Column) -> Column:
            return F.aggregate(block, start, step, lambda acc: acc["spans"])

        return joined(F.sequence(F.lit(0), F.size(matches) - 1))

    found = let(matches, lambda m: F.when(F.size(m) > 0, let(pieces, lambda p: located(p, m))))
    possible = F.lit(False)
    for c in kind.needs:
        possible = possible | F.contains(text, F.lit(c))
    return F.coalesce(F.when(possible, found), F.array().cast(f"array<{SPAN}>"))


def find_spans(text: Column) -> Column:
    """All personal data of a text as an array of ``(kind, start, end, score)``, listed by
    kind and then by start.  Null and empty texts have none."""
    more = [F.filter(_spans_of(k, text), lambda s: s["score"] >= MIN_SCORE) for k in MORE_KINDS]
    return F.concat(*(_spans_of(k, text) for k in BASE_KINDS), *more)


def hide_spans(text: Column) -> Column:
    """The text with every span of personal data replaced by its kind in angle brackets.

    Spans that overlap are hidden together under the kind that starts first.  They are those
    that ``find_spans`` gives for the whole text, so words on neighbouring lines count.
    """
    def cut(spans: Column) -> Column:
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

        def step(acc: Column, s: Column) -> Column:
            fresh = F.concat(acc["out"], F.array(
                F.substr(text, acc["at"] + 1, s["start"] - acc["at"]),
                F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">"))))
            return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                            F.when(s["start"] >= acc["at"], fresh).otherwise(acc["out"]).alias("out"))

        return F.aggregate(ordered, start, step, lambda acc: F.concat(
            F.array_join(acc["out"], ""), F.substr(text, acc["at"] + 1)))

    return F.when(text.rlike(r"[@+]|[0-9][\x20.-]?[0-9]"), let(
        find_spans(text), lambda s: F.when(F.size(s) > 0, cut(s)).otherwise(text))).otherwise(text)


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data hidden in ``text``, and ``n_chars`` (if there) to match."""
    hidden = docs.withColumn("text", hide_spans(F.col("text")))
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else hidden


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): counts of the base kinds, a digest of the
    base spans, and all spans.  Null texts count as empty; other columns are ignored."""
    base = F.array(*(F.lit(k.name) for k in BASE_KINDS))
    found = docs.select("doc_id", find_spans(F.coalesce("text", F.lit(""))).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint")

    return found.select(
        "doc_id", *(count(k.name).alias(f"n_{k.name}") for k in BASE_KINDS),
        F.sha2(_listed(F.filter("found", lambda s: F.array_contains(base, s["kind"])))
               .cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of all documents."""
    return personal_data_report(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
