"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_breadth.llm.words import for_each_text

#: Base kinds, in the order in which spans are listed. The method adds the other kinds.
BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("iban", "national_id")
#: A span of an added kind is reported from this score on.
LEAST_SCORE = 0.5
#: Characters on either side in which context words count.
CONTEXT = 60

# A local part is only tried where its run of characters begins (or right after a match), so long runs are read once.
_EMAIL_PART = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_EMAIL, _EMAIL_NEXT = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL_PART), re.compile(_EMAIL_PART)
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN_HEAD = re.compile(r"\b[A-Z]{2}[0-9]{2}")
_NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_NOT_DIGITS = re.compile(r"[^0-9]+")

#: Characters of an account number, by the countries that use this length.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
#: What follows country and check digits: groups of four and a rest, with or without spaces.
_IBAN_REST = {
    country: re.compile(rf"(?: ?[A-Z0-9]{{4}}){{{size // 4 - 1}}}" + (rf" ?[A-Z0-9]{{{size % 4}}}" if size % 4 else "") + r"\b")
    for size, countries in _IBAN_COUNTRIES.items() for country in countries.split()
}

#: Words near a span that make it more or less likely to be what it looks like.
_FOR = {
    "iban": re.compile(r"(?i)\b(?:iban|bank|account|konto|compte|cuenta|transfer)\b"),
    "national_id": re.compile(r"(?i)\b(?:ssn|social security|national id|identity)\b"),
}
_AGAINST = re.compile(r"(?i)\b(?:example|sample|test|dummy|order|part|serial|isbn|version)\b")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """The check of international account numbers: country and check digits go last, letters become 10 to 35."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at = 0
    while found := _EMAIL_NEXT.match(text, at) or _EMAIL.search(text, at) if at else _EMAIL.search(text):
        yield found.span()
        at = found.end()


def base_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each base kind that pass its check, by kind and start. Offsets count code points."""
    found = []
    if "@" in text:
        found += [Span("email", *span, 1.0) for span in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append(Span("ip", *match.span(), 1.0))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = _NOT_DIGITS.sub("", match[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(Span("card", *match.span(), 1.0))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 8 <= len(_NOT_DIGITS.sub("", match[0])) <= 15:
                found.append(Span("phone", *match.span(), 1.0))
    return found


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers of their country's length that pass their check."""
    done = 0
    for head in _IBAN_HEAD.finditer(text):
        rest = _IBAN_REST.get(head[0][:2])
        if head.start() >= done and rest and (found := rest.match(text, head.end())):
            if passes_mod_97((head[0] + found[0]).replace(" ", "")):
                done = found.end()
                yield head.start(), done


def added_spans(text: str) -> list[Span]:
    """Account numbers confirmed by their check digits, and national ids that nearby words support."""
    found = []
    for kind, places, score in (("iban", _accounts(text), 0.8), ("national_id", (m.span() for m in _NATIONAL_ID.finditer(text)), 0.3)):
        for start, end in places:
            near = text[max(0, start - CONTEXT) : start] + " " + text[end : end + CONTEXT]
            total = score + 0.3 * bool(_FOR[kind].search(near)) - 0.2 * bool(_AGAINST.search(near))
            if total >= LEAST_SCORE:
                found.append(Span(kind, start, end, round(total, 2)))
    return found


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def personal_data(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: id, a count per base kind, base_sha256, spans and scores.

    spans lists ``kind:start:end`` (code points, end exclusive) by kind, then start; scores has a number for each.
    base_sha256 is the SHA-256 of that list for the base kinds alone, so that runs can be compared without the spans.

    Null and empty texts have no spans. Repeated rows and rows without an id are searched each for itself; other columns are
    ignored. Each pattern reads a text once, whatever its length.
    """
    key = docs.select(F.col(id).alias("key")).schema["key"].dataType.simpleString()

    def searched(doc, body: bytes | None) -> Iterator[tuple]:
        whole = (body or b"").decode("utf-8", "replace")
        base = base_spans(whole)
        spans = base + added_spans(whole)
        counts = [sum(s.kind == kind for s in base) for kind in BASE_KINDS]
        yield doc, *counts, hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(spans), [s.score for s in spans]

    schema = f"key {key}, {', '.join(f'n_{kind} long' for kind in BASE_KINDS)}, base_sha256 string, spans string, scores array<double>"
    return for_each_text(docs.select(F.col(id).alias("key"), F.col(text).alias("text")), ["key"], "text", schema, searched).withColumnRenamed("key", id)
