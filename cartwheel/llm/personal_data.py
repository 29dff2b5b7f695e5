"""Find personal data in texts with built-in SQL functions only.

Patterns propose spans, checksums (Luhn for cards, mod 97 for bank accounts) confirm them, and
words shortly before a span raise its score. E-mail addresses, IP addresses, long card numbers and
international phone numbers are certain enough by pattern and checksum alone; the weaker kinds
need their checksum or a context word to reach the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.frames import let, read_table

THRESHOLD = 0.6  # least score of a reported span
CONTEXT_CHARS = 40  # how far before a span context words count
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


@dataclass(frozen=True)
class Kind:
    """One sort of personal data.

    ``pattern`` has possessive repeats and starts only where a run of its characters starts, so a
    long run is read once. ``sign`` is a character every match contains; texts without it are skipped.
    """

    name: str
    pattern: str
    score: float
    sign: str = ""
    context: str = ""
    check: str = ""


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, "@"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+", 0.7, ".", check="ip"),
    Kind("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])", 0.7, check="luhn"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, "+", check="phone"),
    Kind("short_card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,14}+(?![\x20-]?[0-9])", 0.4,
         context=r"\b(?:card|visa|amex|karte|tarjeta|carte)\b", check="luhn"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}+|(?:\x20[A-Z0-9]{4}){2,7}+(?:\x20[A-Z0-9]{1,3})?+)"
                 r"(?![A-Za-z0-9])", 0.7, check="mod97"),
    Kind("local_phone", r"(?<![0-9(])(?<!\+[0-9]{1,3}[\x20.-]?)\(?[0-9]{3}\)?[\x20.-]\x20?[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
         0.4, context=r"\b(?:phone|tel|call|mobile|fax|telefon|teléfono|téléphone)\b"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def weigh(digit: Column, place: Column) -> Column:
        value = digit.cast("int") * (place % 2 + 1)
        return value - F.when(value > 9, 9).otherwise(0)

    values = F.transform(F.split(F.reverse(digits), ""), weigh)
    return F.aggregate(values, F.lit(0), lambda total, value: total + F.coalesce(value, F.lit(0))) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether a bank account number of capitals and digits leaves 1 modulo 97 once its first four characters are moved last."""
    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).when(code >= 48, (rest * 10 + code - 48) % 97).otherwise(rest)

    turned = F.concat(F.substr(account, F.lit(5)), F.substring(account, 1, 4))
    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1


def _confirmed(check: str, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if check == "ip":
        part = "0*+(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])?"
        return hit.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if check == "luhn":
        return luhn_valid(digits)
    if check == "phone":
        return F.char_length(digits).between(8, 15)
    if check == "mod97":
        return mod97_valid(F.regexp_replace(hit, " ", ""))
    return F.lit(True)


def _spans(text: Column, kind: Kind) -> Column:
    """Reported spans of one kind in text order; matches that fail the check are dropped, not tried again."""
    nothing = F.array().cast(SPANS)

    def last_chars(part: Column) -> Column:
        return F.substring(part, -CONTEXT_CHARS, CONTEXT_CHARS)

    def walk(parts: Column) -> Column:
        def step(done: Column, hit: Column, gap: Column) -> Column:
            start = done["at"] + F.char_length(gap)
            end = start + F.char_length(hit)
            score, before = F.lit(kind.score), done["before"]
            if kind.context:
                near = last_chars(F.concat(before, last_chars(gap)))
                score = score + F.when(F.lower(near).rlike(kind.context), 0.3).otherwise(0.0)
                before = last_chars(F.concat(near, hit))
            span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score"))
            good = _confirmed(kind.check, hit) & (score >= THRESHOLD)
            return F.struct(end.alias("at"), before.alias("before"),
                            F.when(good, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

        pairs = F.arrays_zip(parts["hits"].alias("hit"), F.slice(parts["gaps"], F.lit(1), F.size(parts["hits"])).alias("gap"))
        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), nothing.alias("spans"))
        return F.aggregate(pairs, start, lambda done, pair: step(done, pair["hit"], pair["gap"]))["spans"]

    hits = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    found = let(F.struct(hits.alias("hits"), F.split(text, kind.pattern, -1).alias("gaps")), walk)
    likely = text.rlike(kind.pattern) if not kind.sign else text.contains(kind.sign) & text.rlike(kind.pattern)
    return F.when(likely, found).otherwise(nothing)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans``: (kind, start, end, score) of personal data, by kind in the order of ``KINDS``, then by start.

    Positions count code points, ends are exclusive. Null and empty texts have no spans; spans of
    different kinds may overlap. An input column called spans is replaced.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn("spans", F.concat(*[_spans(value, kind) for kind in KINDS]))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of the spans certain by pattern."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(of_kinds(*BASE_KINDS)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
