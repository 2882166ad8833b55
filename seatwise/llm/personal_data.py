"""Find personal data in texts: patterns propose, checksums confirm, context words adjust the score.

Positions are in characters (code points), ends exclusive. Every pattern is written so that it
reads a text once, however long its runs of digits or letters are.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.session import ship_package

#: Kinds that are reported wherever their pattern and checksum hold.
CERTAIN_KINDS = ("email", "ip", "card", "phone")
#: Kinds that need more: a checksum over an international account number, or context for the others.
KINDS = (*CERTAIN_KINDS, "iban", "national_id")

#: Score of a confirmed span by kind, and what a context word nearby adds.
START_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.9, "phone": 0.7, "iban": 0.95, "national_id": 0.3}
CONTEXT_GAIN = 0.3
#: Spans of the kinds that are not certain are reported from this score on.
LEAST_SCORE = 0.5
#: Characters before a span in which context words count, and the words by kind.
CONTEXT_WIDTH = 40
CONTEXT = {
    "email": "mail contact write",
    "ip": "ip address host server login",
    "card": "card visa mastercard credit payment",
    "phone": "phone call tel mobile fax",
    "iban": "iban account bank transfer",
    "national_id": "ssn social security insurance national",
}
_CONTEXT = {kind: re.compile(r"\b(?:" + "|".join(words.split()) + r")\b", re.I)
            for kind, words in CONTEXT.items()}

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9]){13,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Characters of an international bank account number, by its country code.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "BY": 28,
    "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18,
    "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22,
    "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20,
    "LU": 20, "LV": 21, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MR": 27, "MT": 31, "MU": 30, "NL": 18, "NO": 15,
    "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SC": 31, "SE": 24, "SI": 19,
    "SK": 24, "SM": 27, "ST": 25, "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20}
_IBAN = re.compile(r"(?<![A-Za-z0-9])(?:" + "|".join(
    f"{country}[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for country, length in IBAN_LENGTHS.items())
    + r")(?![A-Za-z0-9])")
_NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")


def luhn(digits: str) -> bool:
    """Whether payment card digits have the right check digit."""
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international bank account number has the right check digits."""
    turned = account[4:] + account[:4]
    return int("".join(str(int(sign, 36)) for sign in turned)) % 97 == 1


def _digits(text: str) -> str:
    return "".join(sign for sign in text if "0" <= sign <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each address by its ``@``: the local part reaches back over allowed characters."""
    done = at = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        at += 1
        if found:
            done = at = found.end()
            yield start, done


def _candidates(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    for found in _IP.finditer(text):
        parts = [part.lstrip("0") for part in found[0].split(".")]
        if all(len(part) <= 3 and int(part or "0") <= 255 for part in parts):
            yield "ip", *found.span()
    for found in _CARD.finditer(text):
        if len(digits := _digits(found[0])) <= 19 and luhn(digits):
            yield "card", *found.span()
    for found in _PHONE.finditer(text):
        if 10 <= len(_digits(found[0])) <= 15:
            yield "phone", *found.span()
    for found in _IBAN.finditer(text):
        if mod97(found[0].replace(" ", "")):
            yield "iban", *found.span()
    for found in _NATIONAL_ID.finditer(text):
        yield "national_id", *found.span()


def spans(text: str) -> list[tuple[str, int, int, float]]:
    """Kind, start, end and score of all personal data in a text, by start, then kind."""
    out = []
    for kind, start, end in _candidates(text):
        near = _CONTEXT[kind].search(text, max(0, start - CONTEXT_WIDTH), start)
        score = min(1.0, START_SCORE[kind] + CONTEXT_GAIN * (near is not None))
        if kind in CERTAIN_KINDS or score >= LEAST_SCORE:
            out.append((kind, start, end, score))
    return sorted(out, key=lambda span: (span[1], KINDS.index(span[0])))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end, score) of every document's whole text.

    Takes ``doc_id`` and ``text``. A null or empty text has no spans, and so has an empty list.
    Repeated rows are answered one by one; other columns are ignored.
    """
    ship_package(documents.sparkSession)

    def find(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({
                "doc_id": frame["doc_id"],
                "spans": [[dict(zip(("kind", "start", "end", "score"), span, strict=True))
                           for span in spans(text)] if text else [] for text in frame["text"]]})

    return (documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        find, "doc_id long, spans array<struct<kind string, start long, end long, score double>>"))


def personal_data_digest(documents: DataFrame) -> DataFrame:
    """Per document, the number of certain spans by kind, a digest of them and all spans as text."""
    found = find_personal_data(documents)
    certain = F.filter("spans", lambda span: span["kind"].isin(*CERTAIN_KINDS))

    def joined(column):
        return F.array_join(F.transform(column, lambda span: F.concat_ws(
            ":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ",")

    counts = [F.expr(f"cast(size(filter(spans, span -> span.kind = '{kind}')) as long) n_{kind}")
              for kind in CERTAIN_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(certain), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
