"""Personal data and credentials in texts: patterns propose spans, checksums and nearby words decide.

Positions are code points, the end exclusive.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrow import add_computed

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "local_phone", "secret")
#: Spans that score less are not reported.
LEAST_SCORE = 0.6
#: How far before a span its context words may stand, in characters.
CONTEXT_CHARS = 40
CONTEXT = {
    "iban": re.compile(r"(?i)\b(iban|account|konto|cuenta|compte|bank|banque|banco)\b"),
    "local_phone": re.compile(r"(?i)\b(phone|tel|call|mobile|fax|telefon|handy|llamar|teléfono|téléphone)\b"),
    "secret": re.compile(r"(?i)(token|passw|secret|api.?key|access.?key|credential|auth)"),
}
#: Characters of an account number (IBAN) in each country, without spaces.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC",
    33: "RU"}.items() for country in countries.split()}
SPAN_SCHEMA = "array<struct<kind string, start int, end int, score double>>"

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?0[0-9]{1,4}\)?[\x20./-]?[0-9][0-9\x20./-]{4,12}[0-9](?![0-9])")
_ASSIGNED = re.compile(r"[=:]\s{0,3}[\"']?([A-Za-z0-9/+_.-]{12,}=*)")
_ACCESS_KEY = re.compile(r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])")


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_valid(text: str) -> bool:
    text = text.replace(" ", "")
    return 15 <= len(text) <= 34 and int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Valid account numbers. A word that follows one may look like more of it, so the length used in its country is tried first."""
    at = 0
    while m := _IBAN.search(text, at):
        start, end = m.span()
        length = IBAN_LENGTHS.get(m[0][:2], 0)
        own = length and re.compile(rf"(?:\x20?[A-Z0-9]){{{length}}}(?![A-Za-z0-9])").match(text, start)
        if own and iban_valid(own[0]):
            end = own.end()
        elif not iban_valid(m[0]):
            at = start + 1  # a later word of the match may begin another
            continue
        yield start, end
        at = end


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of a local part, ``@`` and a domain with a dot, found from each ``@`` in linear time."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at - _LOCAL.match(text[end:at][::-1]).end()
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        else:
            end = max(end, at + 1)
        at = text.find("@", end)


def _base(text: str) -> Iterator[tuple[str, int, int, float]]:
    for start, end in _emails(text):
        yield "email", start, end, 0.9
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split("."))):
            yield "ip", *m.span(), 0.8
    for m in _CARD.finditer(text):
        if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            yield "card", *m.span(), 0.9
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_digits(m[0])) <= 15:
                yield "phone", *m.span(), 0.8


def _proposed(text: str) -> Iterator[tuple[str, int, int, float]]:
    for start, end in _ibans(text):
        yield "iban", start, end, 0.7
    for m in _LOCAL_PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 12:
            yield "local_phone", *m.span(), 0.3
    if "AKIA" in text:
        for m in _ACCESS_KEY.finditer(text):
            yield "secret", *m.span(), 0.9
    for m in _ASSIGNED.finditer(text):
        if any(c.isdigit() for c in m[1]):
            yield "secret", *m.span(1), 0.3


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, score)`` in the order of ``KINDS``, then of position. NULL has no span.

    The base kinds need no context. Others gain from a context word shortly before them, and give
    way to base spans that they overlap.
    """
    if not text:
        return []
    spans = list(_base(text))
    taken: list[tuple[int, int]] = []  # apart from each other, in order
    for start, end in sorted(s[1:3] for s in spans):
        if taken and start < taken[-1][1]:
            taken[-1] = taken[-1][0], max(end, taken[-1][1])
        else:
            taken.append((start, end))
    for kind, start, end, score in _proposed(text):
        score += 0.4 * bool(CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), start))
        place = bisect_left(taken, (end,))  # behind all that starts before the end
        if score >= LEAST_SCORE and not (place and taken[place - 1][1] > start):
            spans.append((kind, start, end, min(score, 1.0)))
            taken.insert(place, (start, end))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def redact(text: str | None) -> str | None:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one, named for the first."""
    parts, end = [], 0
    for kind, start, stop, _ in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= end:
            parts += [text[end:start], f"[{kind.upper()}]"]
        end = max(end, stop)
    return "".join([*parts, text[end:]]) if parts else text


def personal_data_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, found``: the spans of each row of ``docs(doc_id, text)``, an empty array where there are none."""
    names = ("kind", "start", "end", "score")
    return add_computed(docs.select("doc_id", "text"), ["text"], f"found {SPAN_SCHEMA}",
                        lambda texts: [[[dict(zip(names, s)) for s in find_spans(t)] for t in texts]])


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced in ``text``; ``n_chars``, if there is one, follows the new text."""
    result = add_computed(docs, ["text"], "text string", lambda texts: [[redact(t) for t in texts]])
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        result = result.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.coalesce(length, "n_chars")))
    return result.select(*docs.columns)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each base kind for every document, a digest of the base spans, and all spans as text."""
    def joined(spans: list[tuple]) -> str:
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end, _ in spans)

    def report(texts: list[str | None]) -> list[list]:
        found = [find_spans(t) for t in texts]
        base = [[s for s in spans if s[0] in BASE_KINDS] for spans in found]
        counts = [[sum(s[0] == kind for s in spans) for spans in base] for kind in BASE_KINDS]
        return [*counts, [hashlib.sha256(joined(s).encode()).hexdigest() for s in base], [joined(s) for s in found]]

    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return add_computed(docs, ["text"], "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string", report)
