"""Personal data in text: where it stands, of which kind, how likely.

Patterns propose spans, checks on their digits confirm them (the Luhn sum of
card numbers, the remainder modulo 97 of account numbers), and words near a
span raise or lower its score. E-mail addresses, IP addresses, card numbers
and international phone numbers need no context. Account numbers need their
checksum; national ids and phone numbers without a country code look like
other numbers, so they count only beside a word that names them.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlake.llm.tables import on_columns, read

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "local_phone")
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"

# Every kind but e-mail lies in a run of digits and these separators, so a
# text is searched once for such runs and the patterns look only inside them.
NUMBERS = re.compile(r"[0-9][\x20().0-9-]*+")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}")
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
LOCAL_PHONE = re.compile(r"(?<![0-9])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])")
NOT_DIGIT = re.compile(r"[^0-9]+")

NEAR = 40  # characters on either side that count as context
START_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.8, "iban": 0.9, "national_id": 0.4, "local_phone": 0.4}
LEAST_SCORE = 0.6  # for kinds outside BASE_KINDS
SUPPORT = {
    "email": re.compile(r"\b(?:e-?mail|contact|write)\b", re.I),
    "ip": re.compile(r"\b(?:ip|address|host|server|client)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|credit|debit)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|call|mobile|fax)\b", re.I),
    "iban": re.compile(r"\b(?:iban|account|bank)\b", re.I),
    "national_id": re.compile(r"\b(?:ssn|social security|national id|taxpayer)\b", re.I),
    "local_phone": re.compile(r"\b(?:phone|tel|call|mobile|fax)\b", re.I),
}
DOUBT = re.compile(r"\b(?:version|release|isbn|order|invoice|example)\b", re.I)


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def mod97(number: str) -> bool:
    moved = number[4:] + number[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def emails(text: str) -> Iterator[tuple[str, int, int]]:
    done = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < m.start():
            done = m.end()
            yield "email", start, done


def ibans(text: str, at: int) -> Iterator[tuple[str, int, int]]:
    """An account number whose two check digits begin at position at."""
    if at >= 2 and text[at - 2 : at].isascii() and not text[at - 3 : at - 2].isalnum() and (m := IBAN.match(text, at - 2)):
        for end in range(m.end(), at + 12, -1):
            number = text[at - 2 : end].replace(" ", "")
            if text[end - 1] != " " and not text[end : end + 1].isalnum() and len(number) >= 15 and mod97(number):
                yield "iban", at - 2, end
                return


def numbers(text: str) -> Iterator[tuple[str, int, int]]:
    for run in NUMBERS.finditer(text):
        start, end = run.span()
        if end - start > 6:
            for m in IP.finditer(text, start, end):
                if all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in m[0].split(".")):
                    yield "ip", *m.span()
            for m in CARD.finditer(text, start, end):
                if 14 <= len(digits := NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
                    yield "card", *m.span()
            if text[start - 1 : start] == "+":
                number = run[0].rstrip(" ().-")
                if 10 <= len(NOT_DIGIT.sub("", number)) <= 15:
                    yield "phone", start - 1, start + len(number)
            for m in NATIONAL_ID.finditer(text, start, end):
                yield "national_id", *m.span()
            for m in LOCAL_PHONE.finditer(text, start, end):
                yield "local_phone", *m.span()
        yield from ibans(text, start)


def spans(text: str | None) -> list[dict]:
    """All personal data of a text by start, then by kind in KINDS' order."""
    found: list[dict] = []
    taken: list[tuple[int, int]] = []
    for kind, start, end in sorted([*emails(text or ""), *numbers(text or "")], key=lambda s: KINDS.index(s[0])):
        near = f"{text[max(0, start - NEAR) : start]} {text[end : end + NEAR]}"
        score = START_SCORE[kind] + 0.3 * bool(SUPPORT[kind].search(near)) - 0.3 * bool(DOUBT.search(near))
        if kind not in BASE_KINDS and (score < LEAST_SCORE or any(a < end and start < b for a, b in taken)):
            continue
        taken.append((start, end))
        found.append({"kind": kind, "start": start, "end": end, "score": min(1.0, max(0.0, score))})
    return sorted(found, key=lambda s: (s["start"], KINDS.index(s["kind"])))


@on_columns(SPANS)
def find_spans(texts: pd.Series) -> pd.Series:
    """Personal data of each text, in code points with exclusive ends; a null
    or empty text has none."""
    return texts.map(spans, na_action=None)


@on_columns("string")
def masked(texts: pd.Series) -> pd.Series:
    """Each text with its personal data replaced by its kind, as `[EMAIL]`.
    Overlapping spans become one, named for the first. Null stays null."""

    def mask(text: str | None) -> str | None:
        if text is None:
            return None
        parts, done = [], 0
        for s in spans(text):
            if s["start"] >= done:
                parts += [text[done : s["start"]], f"[{s['kind'].upper()}]"]
            done = max(done, s["end"])
        return "".join(parts) + text[done:]

    return texts.map(mask, na_action=None)


def of_kind(found: Column, *kinds: str) -> Column:
    return F.filter(found, lambda s: s.kind.isin(*kinds))


def joined(found: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: a count for each base kind, a digest
    of the base spans, and all spans with those that need context."""
    docs = read(spark, data_dir, "documents").select("doc_id", find_spans("text").alias("found"))
    base = of_kind(F.col("found"), *BASE_KINDS)
    counts = [F.size(of_kind(F.col("found"), kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return docs.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
