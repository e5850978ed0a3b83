"""Find personal data in texts with built-in Spark functions only.

Regular expressions propose spans, checksums and ranges confirm them (Luhn for
card numbers, mod 97 for IBANs), and telling words just before a span raise
its score.

A text is split at the matches of a pattern; adding up the lengths of what
lies between and of the matches gives every match its place in code points.
The patterns are written so that no match is tried twice at one place: long
texts and long runs of digits take time in proportion to their length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.common import ascii_lower

#: Kinds in the order in which spans with the same start are listed: a text
#: that the pattern needs, the pattern, and telling words before a span.
KINDS = {
    "email": (
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "mail|contact|write",
    ),
    "ip": (r"[0-9]\.[0-9]", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"\bip\b|address|host|server"),
    "card": ("[0-9]{2}|[0-9][ -][0-9]", "[0-9](?:[ -]?[0-9])++", "card|visa|credit|debit|payment"),
    "phone": (r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", r"phone|call|\btel|mobile|fax"),
    "iban": (
        "[A-Z]{2}[0-9]{2}",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        "iban|account|bank|transfer",
    ),
}

#: Score of a confirmed span, and what a telling word in the last CONTEXT characters adds.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9}
TOLD, CONTEXT = 0.1, 40

_BYTE_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(?:\.|$)){4}$"


def luhn(digits: Column) -> Column:
    """Whether the Luhn sum of a string of digits is right."""
    size = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, size - i, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), size - 1), F.lit(0), add) % 10 == 0


def mod97(iban: Column) -> Column:
    """Whether an IBAN without spaces has the right check digits."""
    moved = F.concat(F.substring(iban, F.lit(5), F.length(iban)), F.substring(iban, 1, 4))

    def carry(rest: Column, c: Column) -> Column:
        value = F.when(c >= "A", F.ascii(c) - 55).otherwise(F.ascii(c) - 48)
        return (rest * F.when(c >= "A", 100).otherwise(10) + value) % 97

    return F.aggregate(F.split(moved, "(?<=.)(?=.)"), F.lit(0), carry) == 1


def _confirmed(kind: Column, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    plain = F.replace(match, F.lit(" "), F.lit(""))
    return (
        F.when(kind == "ip", match.rlike(_BYTE_PARTS))
        .when(kind == "card", F.when(F.length(digits).between(12, 19), luhn(digits)).otherwise(False))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .when(kind == "iban", F.when(F.length(plain).between(15, 34), mod97(plain)).otherwise(False))
        .otherwise(True)
    )


def _proposed(kind: str) -> Column:
    """Matches of one kind, each with the length and the end of what lies before it."""
    needs, pattern, _ = KINDS[kind]
    text = F.col("text")
    gaps = F.transform(
        F.split(text, pattern, -1), lambda g: F.struct(F.length(g).alias("gap"), F.right(g, F.lit(CONTEXT)).alias("before"))
    )
    found = F.arrays_zip(gaps.alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    return F.struct(F.lit(kind).alias("kind"), F.when(text.rlike(needs), found).alias("found"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data of every text of ``docs`` (doc_id, text).

    One row per document, with unique ids: ``spans``, an array of kind, start,
    end (code points, end exclusive) and score, in order of start, then kind.
    NULL and empty texts have none.  Spans of one kind don't overlap.
    """
    proposed = (
        docs.where("text is not null").select("doc_id", F.explode(F.array(*map(_proposed, KINDS))).alias("k"))
        .select("doc_id", "k.kind", F.posexplode("k.found").alias("nth", "m"))
        .select("doc_id", "kind", "nth", "m.gaps.gap", "m.gaps.before", "m.match").where("match is not null")
    )
    so_far = Window.partitionBy("doc_id", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    size = F.length("match")
    told = F.lit(False)
    for kind, (_, _, hints) in KINDS.items():
        told = F.when(F.col("kind") == kind, ascii_lower(F.col("before")).rlike(hints)).otherwise(told)
    base = F.element_at(F.create_map(*[F.lit(x) for kv in SCORES.items() for x in kv]), F.col("kind"))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = (
        proposed.withColumn("end", F.sum(F.col("gap") + size).over(so_far).cast("int"))
        .where(_confirmed(F.col("kind"), F.col("match")))
        .select(
            "doc_id",
            F.struct(
                (F.col("end") - size).alias("start"), order.alias("order"), "kind", "end",
                (base + F.when(told, TOLD).otherwise(0.0)).alias("score"),
            ).alias("span"),
        )
        .groupBy("doc_id").agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )
    kept = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["score"].alias("score")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    return docs.select("doc_id").join(spans, "doc_id", "left").select("doc_id", F.coalesce(kept, none).alias("spans"))
