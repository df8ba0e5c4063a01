"""Finds personal data: patterns propose spans, checksums confirm them, nearby words adjust their score.

Emails, IP addresses, card and phone numbers are defined by their pattern and
validator alone. Account numbers (IBAN) need a right checksum. Phone numbers in national style
and social security numbers look like other numbers, so they count only
where a word near them says what they are. Secrets, such as access tokens and
passwords, are long values assigned to such a name. Spans count code points, and a span
that overlaps one of the first four kinds is left out. Null and empty texts hold none,
repeated rows are searched each for itself, and columns other than doc_id and text are
ignored. The search takes time in proportion to the length of a text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: An email is a run of these characters, an @ and a domain.
EMAIL_NAME = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")
SOCIAL = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
SECRET = re.compile(r"(?i)\b(?:token|secret|password|passwd|api[_-]?key)\b[\"']?[ ]?[:=][ ]?[\"']?([A-Za-z0-9+/_-]{16,}+)")

KINDS = ("email", "ip", "card", "phone", "iban", "local_phone", "social_security", "secret")
#: Words that raise a span's score when they stand within this many characters of it.
REACH = 40
CONTEXT = {
    "email": re.compile(r"(?i)\b(e-?mail|contact|write)\b"),
    "ip": re.compile(r"(?i)\b(ip|host|server|address)\b"),
    "card": re.compile(r"(?i)\b(card|visa|mastercard|credit|payment)\b"),
    "phone": re.compile(r"(?i)\b(phone|call|tel|mobile|fax)\b"),
    "iban": re.compile(r"(?i)\b(iban|bank|account|transfer)\b"),
    "local_phone": re.compile(r"(?i)\b(phone|call|tel|mobile|fax)\b"),
    "social_security": re.compile(r"(?i)\b(ssn|social security)\b"),
    "secret": re.compile(r"(?i)\b(access|authorization|bearer|login)\b"),
}
BASE_SCORE = {
    "email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "local_phone": 0.3, "social_security": 0.3, "secret": 0.7,
}
CONTEXT_SCORE = 0.2
MIN_SCORE = 0.5

_DIGIT = re.compile("[0-9]")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod97(code: str) -> bool:
    """Whether an account number has the right check digits: moved to the end, with letters as numbers, it is 1 modulo 97."""
    code = code.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _card(text: str) -> bool:
    digits = _digits(text)
    return 14 <= len(digits) <= 19 and luhn(digits)


def _ip(text: str) -> bool:
    parts = [p.lstrip("0") or "0" for p in text.split(".")]
    return all(len(p) <= 3 and int(p) <= 255 for p in parts)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of each email, found from its @ so that long runs of letters are read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(EMAIL_NAME))
        domain = DOMAIN.match(text, at + 1)
        done = at + 1
        if start < at and domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", done)


def find_spans(text: str | None) -> list[tuple[int, int, int, float]]:
    """(start, kind number, end, score) of all personal data in ``text``, in order."""
    text = text or ""
    found: list[tuple[int, int, int]] = []

    def look(kind: str, pattern: re.Pattern, valid=lambda match: True) -> None:
        number = KINDS.index(kind)
        found.extend((m.start(), number, m.end()) for m in pattern.finditer(text) if valid(m[0]))

    found.extend((start, 0, end) for start, end in _emails(text))
    if _DIGIT.search(text):
        look("ip", IP, _ip)
        look("card", CARD, _card)
        if "+" in text:
            look("phone", PHONE, lambda m: 10 <= len(_digits(m)) <= 15)
    base, covered = len(found), bytearray(len(text))
    for start, _, end in found:
        covered[start:end] = b"\1" * (end - start)
    if _DIGIT.search(text):
        look("iban", IBAN, mod97)
        look("local_phone", LOCAL_PHONE)
        look("social_security", SOCIAL)
    found.extend((m.start(1), KINDS.index("secret"), m.end(1)) for m in SECRET.finditer(text))
    found = found[:base] + [x for x in found[base:] if covered.find(1, x[0], x[2]) < 0]
    spans = []
    for start, kind, end in sorted(found):
        name = KINDS[kind]
        near = text[max(0, start - REACH) : start] + " " + text[end : end + REACH]
        score = BASE_SCORE[name] + (CONTEXT_SCORE if CONTEXT[name].search(near) else 0)
        if kind < 4 or score >= MIN_SCORE:
            spans.append((start, kind, end, round(score, 2)))
    return spans


def _written(spans: list[tuple[int, int, int, float]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, _ in spans)


def find_private_data(docs: DataFrame) -> DataFrame:
    """Counts per kind, a checksum of the first four kinds' spans, all spans and their scores, for every row of ``docs``."""

    def search(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            rows = []
            for text in texts:
                spans = find_spans(text)
                base = [s for s in spans if s[1] < 4]
                counts = [sum(s[1] == kind for s in base) for kind in range(4)]
                digest = hashlib.sha256(_written(base).encode()).hexdigest()
                rows.append((*counts, digest, _written(spans), ",".join(str(s[3]) for s in spans)))
            yield pd.DataFrame(rows, columns=names)

    names = ["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "scores"]
    kinds = ", ".join(f"{n} {'long' if n.startswith('n_') else 'string'}" for n in names)
    return docs.select("doc_id", F.pandas_udf(search, kinds)(F.col("text")).alias("found")).select("doc_id", "found.*")
