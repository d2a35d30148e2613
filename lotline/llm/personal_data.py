"""Personal data in texts, found with SQL functions only.

Patterns propose spans, checksums and value ranges confirm them, and words just before a
span adjust its score. Positions count code points; ends are exclusive.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.fields import evaluate_once
from lotline.llm.storage import whole_texts

# Possessive quantifiers, and starts only where a run begins or the last match ended, find
# the same matches as the plain patterns in time linear in the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}

# A cheap test that a text can hold a match at all.
HINTS = {
    "email": "@",
    "ip": r"[0-9]\.[0-9]",
    "card": r"[0-9][\x20-]?[0-9]",
    "phone": r"\+[0-9]",
    "iban": r"[A-Z]{2}[0-9]{2}",
    "national_id": r"-[0-9]{2}-",
}

# Kinds whose confirmed spans count whatever their score.
BASE_KINDS = ("email", "ip", "card", "phone")

# Score of a confirmed span of each kind, and words before it that raise the score.
SCORES = {"email": 0.8, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.7, "national_id": 0.3}
CONTEXT = {
    "email": r"mail|contact|write to",
    "ip": r"\bip\b|address|host|server",
    "card": r"card|visa|master|credit|debit|karte|carte|tarjeta",
    "phone": r"phone|call|tel|fax|mobile|handy",
    "iban": r"iban|account|bank|konto|compte|cuenta",
    "national_id": r"ssn|social security|national id|tax",
}
# Matches whose places are worked out together.
BLOCK = 64

CONTEXT_CHARS = 40
CONTEXT_GAIN = 0.3
LEAST_SCORE = 0.5


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""
    n = F.length(digits)

    def value(i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return F.when((n - i) % 2 == 1, doubled).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(1), n), F.lit(0), lambda acc, i: acc + value(i))
    return total % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an account number in the international form has remainder 1 modulo 97."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, F.lit(1), F.lit(4)))

    def step(acc: Column, i: Column) -> Column:
        code = F.ascii(F.substring(turned, i, F.lit(1)))
        return F.when(code >= 65, (acc * 100 + code - 55) % 97).otherwise((acc * 10 + code - 48) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), step) == 1


def _confirmed(kind: str, item: Column) -> Column:
    span = item["span"]
    n_digits = F.length(_digits(span))
    return {
        "email": F.lit(True),
        "ip": span.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"),
        "card": F.when(n_digits.between(14, 19), luhn_valid(_digits(span))).otherwise(False),
        "phone": n_digits.between(10, 15),
        "iban": mod97_valid(span),
        "national_id": ~span.rlike("^(?:000|666|9)|-00-|-0000$"),
    }[kind]


def _no_spans() -> Column:
    return F.expr("CAST(array() AS array<struct<kind string, start bigint, end bigint, span string>>)")


def _span_blocks(kind: str, text: Column) -> Column:
    """Leftmost matches of a kind that do not overlap, ``BLOCK`` at a time.

    Each block has ``at``, the characters it covers, and ``spans``, whose places count from its
    beginning. So no list grows with the text, and the time stays in proportion to it.
    """
    pattern = PATTERNS[kind]
    between, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def step(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.length(pair["between"])
        end = start + F.length(pair["span"])
        item = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["span"].alias("span"))
        return F.struct(
            F.coalesce(end, start).alias("at"),
            F.when(end.isNull(), acc["spans"]).otherwise(F.concat(acc["spans"], F.array(item))).alias("spans"),
        )

    begin = F.struct(F.lit(0).cast("long").alias("at"), _no_spans().alias("spans"))
    cut = F.transform(F.array(F.arrays_zip(between.alias("between"), matches.alias("span"))), lambda pairs: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / BLOCK).cast("int")),
        lambda i: F.aggregate(F.slice(pairs, i * BLOCK + 1, F.lit(BLOCK)), begin, step),
    ))
    return F.when(text.rlike(HINTS[kind]), F.get(cut, F.lit(0)))


def _placed(blocks: Column) -> Column:
    """The spans of all blocks in a row, ``kind, start, end, span``, with their places in the text."""
    offsets = F.aggregate(blocks, F.array(F.lit(0).cast("long")), lambda acc, b: F.concat(acc, F.array(F.element_at(acc, -1) + b["at"])))

    def shifted(block: Column, offset: Column) -> Column:
        move = lambda s: F.struct(s["kind"].alias("kind"), (s["start"] + offset).alias("start"), (s["end"] + offset).alias("end"), s["span"].alias("span"))
        return F.transform(block["spans"], move)

    return F.coalesce(F.flatten(F.zip_with(blocks, F.slice(offsets, F.lit(1), F.size(blocks)), shifted)), _no_spans())


def _score(text: Column, span: Column) -> Column:
    begin = F.greatest(F.lit(1), span["start"] - CONTEXT_CHARS + 1).cast("int")
    before = F.lower(F.substring(text, begin, (span["start"] - begin + 1).cast("int")))
    score = F.lit(0.0)
    for kind, own in SCORES.items():
        gain = F.when(before.rlike(CONTEXT[kind]), CONTEXT_GAIN).otherwise(0.0)
        score = F.when(span["kind"] == kind, F.least(F.lit(1.0), F.lit(own) + gain)).otherwise(score)
    return score


def personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, the personal data in each text.

    ``spans`` is an array of ``start, rank, kind, end, span, score``, ordered by start and
    then by the order of ``PATTERNS``. Kinds may overlap each other; within a kind the
    leftmost match wins, and a match that its check refuses is dropped. Account numbers and
    national numbers are kept from a score of ``LEAST_SCORE``, the other kinds always. A
    NULL or empty text has no spans. One row per row.
    """
    texts = whole_texts(documents)
    blocks = evaluate_once(texts, ["doc_id", "text", *(_span_blocks(kind, F.col("text")).alias(kind) for kind in PATTERNS)])
    proposed = evaluate_once(blocks, ["doc_id", "text", *(_placed(F.col(kind)).alias(kind) for kind in PATTERNS)])
    checked = [F.filter(kind, partial(_confirmed, kind)) for kind in PATTERNS]
    ranks = {kind: i for i, kind in enumerate(PATTERNS)}

    def scored(s: Column) -> Column:
        rank = F.lit(0)
        for kind, i in ranks.items():
            rank = F.when(s["kind"] == kind, i).otherwise(rank)
        return F.struct(s["start"].alias("start"), rank.alias("rank"), s["kind"].alias("kind"), s["end"].alias("end"), s["span"].alias("span"), _score(F.col("text"), s).alias("score"))

    spans = F.array_sort(F.transform(F.concat(*checked), scored))
    kept = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS) | (s["score"] >= LEAST_SCORE))
    return evaluate_once(proposed, ["doc_id", kept.alias("spans")])


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
