"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts the score.

Everything is a DataFrame expression. Cards must pass the Luhn check and bank account numbers
(IBAN) the mod-97 check. Each span starts from the trust in its kind and gains when a word
that usually introduces such data stands shortly before it; a national number is too common a
shape to be believed without one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .spans import span_summary

CONTEXT_CHARS = 40
CONTEXT_GAIN = 0.3
THRESHOLD = 0.5


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The Luhn check over up to 20 digits."""
    # Zeros in front change nothing and fix which digits are doubled.
    padded = F.lpad(digits, 20, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")
    places = F.sequence(F.lit(1), F.lit(20))
    total = F.aggregate(places, F.lit(0), lambda sum_, i: sum_ + F.when(
        i % 2 == 0, F.substring(padded, i, F.lit(1))).otherwise(F.substring(doubled, i, F.lit(1))).cast("int"))
    return total % 10 == 0


def passes_mod97(account: Column) -> Column:
    """The IBAN check: country and check digits moved to the end, letters as 10 to 35, remainder 1."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))
    value = F.lit(0)

    def add(rest: Column, char: Column) -> Column:
        letter = F.ascii(char) - 55
        return F.when(char.rlike("[A-Z]"), (rest * 100 + letter) % 97).otherwise((rest * 10 + char.cast("int")) % 97)

    return F.aggregate(F.split(moved, ""), value, lambda rest, c: F.when(c == "", rest).otherwise(add(rest, c))) == 1


@dataclass(frozen=True)
class Kind:
    name: str
    #: Text that must occur in a document before the pattern is tried; empty for none.
    hint: str
    pattern: str
    valid: Callable[[Column], Column]
    trust: float
    context: str


_LOCAL = "[A-Za-z0-9._%+-]"
_BYTE = "0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: Lookbehinds keep a run of characters from being tried again from each of its own characters.
KINDS = [
    Kind("email", "@", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.9, "mail|contact|write|courriel|correo"),
    Kind("ip", ".", r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"), 0.6, "ip|address|host|server|login"),
    Kind("card", "", r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
         lambda m: passes_luhn(_digits(m)), 0.7, "card|visa|credit|payment|karte|carte|tarjeta"),
    Kind("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]",
         lambda m: F.length(_digits(m)).between(9, 15), 0.7, "phone|call|tel|mobile|fax"),
    # Written together, or in groups of four.
    Kind("iban", "", r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}+(?: [A-Z0-9]{1,3})?)\b",
         lambda m: passes_mod97(F.replace(m, F.lit(" "), F.lit(""))), 0.9, "iban|account|bank|konto"),
    Kind("national", "-", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"), 0.3, "ssn|social security|national id"),
]
PATTERN_KINDS = ["email", "ip", "card", "phone"]


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _spans(text: Column, matches: Column, kind: Kind, order: int) -> Column:
    """(start, rank, end, kind, score) of the matches that are valid and believed."""
    # What lies between matches gives their places: split and extract walk over the same matches.
    between = F.split(text, kind.pattern, -1)
    steps = F.zip_with(matches, F.slice(between, 1, F.size(matches)),
                       lambda m, b: F.struct(m.alias("m"), F.length(b).alias("gap"),
                                             F.lower(F.right(b, F.lit(CONTEXT_CHARS))).alias("near")))
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,score:double>>")
    def step(done: Column, s: Column) -> Column:
        start = done["upto"] + s["gap"]
        end = start + F.length(s["m"])
        score = F.lit(kind.trust) + F.when(s["near"].rlike(rf"\b(?:{kind.context})"), CONTEXT_GAIN).otherwise(0.0)
        span = F.struct(start.alias("start"), F.lit(order).alias("rank"), end.alias("end"),
                        F.lit(kind.name).alias("kind"), F.least(score, F.lit(1.0)).alias("score"))
        good = F.coalesce(kind.valid(s["m"]), F.lit(False)) & (score >= THRESHOLD)
        return F.struct(end.alias("upto"),
                        F.when(good, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    # Matches go through in about as many blocks as a block has matches: one growing array would be copied at each.
    block = F.ceil(F.sqrt(F.size(matches))).cast("int")

    def begins(blocks: Column) -> Column:
        lengths = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda n, s: n + s["gap"] + F.length(s["m"])))
        return F.aggregate(lengths, F.array(F.lit(0)), lambda upto, n: F.concat(upto, F.array(F.element_at(upto, -1) + n)))

    def found(blocks: Column) -> Column:
        return F.flatten(F.zip_with(blocks, F.slice(begins(blocks), 1, F.size(blocks)), lambda b, begin: F.aggregate(
            b, F.struct(begin.alias("upto"), empty.alias("spans")), step, lambda d: d["spans"])))

    return _once(steps, lambda steps: _once(
        F.transform(F.sequence(F.lit(1), F.size(steps), block), lambda first: F.slice(steps, first, block)), found))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): personal data in each whole text.

    ``spans`` is an array of (start, rank, end, kind, score) in code points, by start and then in the
    order of KINDS; null and empty texts have none. Spans of different kinds may overlap. Repeated
    rows keep a row each; other columns are ignored.
    """
    found = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    for kind in KINDS:
        matches = F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(0))
        if kind.hint:
            matches = F.when(F.contains(F.col("text"), F.lit(kind.hint)), matches)
        found = found.withColumn(f"m_{kind.name}", matches)
    lists = [F.when(F.size(f"m_{k.name}") > 0, _spans(F.col("text"), F.col(f"m_{k.name}"), k, i))
             .otherwise(F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,score:double>>"))
             for i, k in enumerate(KINDS)]
    return found.select("doc_id", F.array_sort(F.concat(*lists)).alias("spans"))


def documents_with_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: addresses, cards and phone numbers found, and where all personal data stand."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", *span_summary(PATTERN_KINDS))
