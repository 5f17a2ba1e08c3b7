"""Personal data in texts: patterns propose spans, checksums confirm them, context words score them.

E-mail addresses, IP addresses, payment cards (Luhn) and international phone numbers are
always reported once their check passes. Bank accounts (mod 97), national phone numbers
and social security numbers are reported when their score, raised by a valid checksum and
by telling words nearby, reaches MIN_SCORE.
"""

from __future__ import annotations

import hashlib
import re
from itertools import islice, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.texts import text_function

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "local_phone", "ssn")
MIN_SCORE = 0.6
CONTEXT_CHARS = 40
# Words that make a number nearby likelier to be what the kind says, in the corpus languages.
CONTEXT = {
    "email": re.compile(r"e-?mail|contact|correo|courriel", re.I),
    "ip": re.compile(r"\bip\b|address|server|host", re.I),
    "card": re.compile(r"card|credit|visa|tarjeta|carte|karte", re.I),
    "phone": re.compile(r"phone|\btel|call|mobile|m[oó]vil|anruf", re.I),
    "iban": re.compile(r"iban|account|bank|cuenta|compte|konto", re.I),
    "local_phone": re.compile(r"phone|\btel\b|\btel[eé]|call me|mobile|m[oó]vil|anruf", re.I),
    "ssn": re.compile(r"\bssn\b|social security", re.I),
}
# Score of a confirmed span before its context is looked at; context adds CONTEXT_GAIN.
PRIOR = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.7, "local_phone": 0.3, "ssn": 0.4}
CONTEXT_GAIN = 0.3

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is only tried from its first digit: later starts would give the same answer.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
# The registered number of characters of each country's accounts.
_IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
        23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "FR GR IT MC MR SM",
        28: "AL AZ BY CY DO GT HU LB PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC",
    }.items()
    for country in countries.split()
}
_LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?[0-9]{2,4}\)?[ .-][0-9]{3}[ .-][0-9]{3,4}(?![0-9.-])")
_SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_ANY_DIGIT = re.compile(r"[0-9]")


class Span(NamedTuple):
    start: int
    end: int
    kind: str
    score: float


def luhn(digits: str) -> bool:
    """The check digit of payment cards: every second digit from the right counts double."""
    odd, even = digits[::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def mod97(account: str) -> bool:
    """The check of international bank account numbers: letters count from 10, remainder 1."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _emails(text: str):
    """From each @, the name before it and the domain after it; never rereads a stretch."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        name = len(before) - len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if name else None
        if domain:
            yield at - name, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _valid_accounts(text: str, start: int, end: int, registered: bool):
    """The longest valid reading from each start, of the country's registered length if asked for."""
    while m := _IBAN.search(text, start, end):
        found, start = m.group(), m.start() + 1
        while len(account := found.replace(" ", "")) >= 15:
            if (not registered or len(account) == _IBAN_LENGTHS.get(account[:2])) and mod97(account):
                start = m.start() + len(found)
                yield m.start(), start
                break
            found = found[:-1].rstrip(" ")


def _bank_accounts(text: str):
    """Accounts of registered length, then any other valid reading between them: words and accounts
    beside a number may look like part of it."""
    at = 0
    for start, end in [*_valid_accounts(text, 0, len(text), True), (len(text), len(text))]:
        yield from _valid_accounts(text, at, start, False)
        if start < end:
            yield start, end
        at = end


def _confirmed(text: str):
    for start, end in _emails(text):
        yield start, end, "email"
    if not _ANY_DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split(".")):
            yield *m.span(), "ip"
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := _digits(m.group())) <= 19 and luhn(d):
            yield *m.span(), "card"
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m.group())) <= 15:
            yield *m.span(), "phone"
    for start, end in _bank_accounts(text):
        yield start, end, "iban"
    for kind, pattern in (("local_phone", _LOCAL_PHONE), ("ssn", _SSN)):
        for m in pattern.finditer(text):
            yield *m.span(), kind


def find_personal_data(text: str) -> list[Span]:
    """All reported spans by start, then kind; code points, end exclusive.

    A span of the kinds outside BASE_KINDS is left out where it overlaps one of those.
    """
    spans: list[Span] = []
    for start, end, kind in _confirmed(text):
        around = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
        score = PRIOR[kind] + CONTEXT_GAIN * bool(CONTEXT[kind].search(around))
        spans.append(Span(start, end, kind, min(1.0, score)))
    spans.sort(key=lambda s: (s.start, KINDS.index(s.kind)))
    base, out, last = [s for s in spans if s.kind in BASE_KINDS], [], 0
    for s in spans:
        if s.kind not in BASE_KINDS:
            while last < len(base) and base[last].end <= s.start:
                last += 1
            near = takewhile(lambda b: b.start < s.end, islice(base, last, None))
            if s.score < MIN_SCORE or any(s.start < b.end for b in near):
                continue
        out.append(s)
    return out


def mask(text: str) -> str:
    """The text with every reported span replaced by its kind in brackets."""
    parts, at = [], 0
    for s in find_personal_data(text):
        if s.start >= at:
            parts += [text[at : s.start], f"[{s.kind.upper()}]"]
        at = max(at, s.end)
    return "".join([*parts, text[at:]])


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def _report(texts: list[bytes]) -> list:
    found = [find_personal_data(text.decode("utf-8", "replace")) for text in texts]
    counts = [[sum(s.kind == kind for s in spans) for spans in found] for kind in BASE_KINDS]
    base = [_listed([s for s in spans if s.kind in BASE_KINDS]) for spans in found]
    return [
        *counts,
        [hashlib.sha256(b.encode()).hexdigest() for b in base],
        list(map(_listed, found)),
        [max((s.score for s in spans), default=0.0) for spans in found],
    ]


report = text_function(
    "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, top_score double", _report
)
_mask = text_function("text string", lambda texts: [[mask(t.decode("utf-8", "replace")) for t in texts]])


def masked(text: Column | str) -> Column:
    """The column function form of mask(); a null text stays null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.isNotNull(), _mask(text)["text"])


def report_personal_data(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, counts per kind, a digest of the base spans, all spans.

    Spans read `kind:start:end`, joined by commas. Repeated rows give repeated results; a
    null or empty text has no spans. Other columns are ignored.
    """
    return documents.select("doc_id", report("text").alias("r")).select("doc_id", "r.*")
