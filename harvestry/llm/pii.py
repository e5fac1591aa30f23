"""Personal data in texts, found from anchors.

One pass of an Aho-Corasick automaton over a text finds its anchors: at-signs,
plus signs, digits, address schemes and words that announce an identifier. A
parser for each kind of anchor then reads outwards from it, settles where the
value starts and ends, and checks it. Text without anchors costs that pass only.

Kinds, in the order in which spans with one start are listed: email, ip
(IPv4), card (payment cards with a valid check digit), phone (international
numbers), address (web addresses with a user's name in them) and account (the
value after a word such as "token" and a separator; numbers of accounts,
passports and the like also without one, and IBANs as they are printed).
"""

from __future__ import annotations

import re
import string
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.llm.rows import field

KINDS = ("email", "ip", "card", "phone", "address", "account")
EMAIL, IP, CARD, PHONE, ADDRESS, ACCOUNT = range(len(KINDS))
IDENTIFIER_CUES = ("token", "api_key", "apikey", "password", "passwd", "secret", "account", "iban", "passport", "ssn")

LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
SCHEME = frozenset(string.ascii_letters + string.digits + "+.-")
DIGITS = frozenset(string.digits)
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP_PARTS = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE_DIGITS = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
USER_AND_HOST = re.compile(r"[^\s/@\"'<>]+@[A-Za-z0-9.-]+[^\s\"'<>]*")
ACCOUNT_VALUE = re.compile(r"(?: ?(?:number|no\.?|id))?\s{0,2}[:=#]\s{0,2}[\"']?([A-Za-z0-9][A-Za-z0-9_-]{5,})", re.IGNORECASE)
# Numbers in groups after a separator or a word such as "number", and unbroken ones right after the cue.
GROUPED_NUMBER = re.compile(r"(?: ?(?:number|no\.?|id)\s{0,2}[:=#]?|\s{0,2}[:=#])\s{0,2}[\"']?([0-9](?:[ -]?[0-9]){5,})(?![A-Za-z0-9])", re.IGNORECASE)
PLAIN_NUMBER = re.compile(r"\s{1,2}([0-9](?:-?[0-9]){5,})(?![A-Za-z0-9])")
PASSPORT_NUMBER = re.compile(r"(?: ?(?:number|no\.?|id))?\s{1,2}([A-Za-z]{1,2}[0-9]{6,9})(?![A-Za-z0-9])", re.IGNORECASE)
IBAN = re.compile(r"(?: ?(?:number|no\.?))?[\s:=#\"']{0,5}([A-Z]{2}[0-9]{2}(?:[ \xa0-]?[A-Z0-9]){11,30})", re.IGNORECASE | re.ASCII)
NUMBERS = {"account": (GROUPED_NUMBER, PLAIN_NUMBER), "ssn": (GROUPED_NUMBER, PLAIN_NUMBER),
           "passport": (GROUPED_NUMBER, PLAIN_NUMBER, PASSPORT_NUMBER)}

SPANS = "array<struct<start: int, kind: string, end: int>>"


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in string.digits:
        found.add_word(digit, ("digit", 1))
    for sign in ("@", "+", "://"):
        found.add_word(sign, (sign, len(sign)))
    for cue in IDENTIFIER_CUES:
        for form in {cue, cue.upper(), cue.capitalize()}:
            found.add_word(form, (cue, len(form)))
    found.make_automaton()
    return found


def check_digit_fits(digits: str) -> bool:
    """Luhn's check over a card number."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_at(text: str, at: int) -> tuple[int, int] | None:
    """Start and end of the IBAN after a cue that ends at ``at``.

    Groups are read as far as they may belong to it. It ends with the last
    group up to which length and check digits (modulo 97) are right.
    """
    if not (m := IBAN.match(text, at)):
        return None
    start = m.start(1)
    for end in range(m.end(1), start + 14, -1):
        if text[end - 1].isalnum() and not text[end:end + 1].isalnum():
            plain = "".join(c for c in text[start:end] if c.isalnum())
            if len(plain) >= 15 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
                return start, end
    return None


def identifier_at(text: str, at: int, cue: str) -> tuple[int, int] | None:
    """Start and end of the value that a cue ending at ``at`` announces: the longest that one of its forms allows."""
    if cue == "iban" and (found := iban_at(text, at)):
        return found
    forms = (ACCOUNT_VALUE, *NUMBERS.get(cue, ()))
    return max((m.span(1) for form in forms if (m := form.match(text, at))), key=lambda s: s[1], default=None)


def spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of each value in ``text``, in code points, end exclusive.

    Spans of one kind never overlap; a candidate that fails its check is
    passed over as a whole.
    """
    found = []
    free = [0] * len(KINDS)  # where the next candidate of a kind may start

    def keep(kind: int, start: int, end: int, good: bool = True) -> None:
        free[kind] = end
        if good:
            found.append((start, kind, end))

    for last, (anchor, length) in anchors().iter(text):
        at = last + 1 - length
        if anchor == "digit":
            if at and text[at - 1] in DIGITS:
                continue
            if at >= free[IP] and (m := IP_PARTS.match(text, at)):
                keep(IP, at, m.end(), all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m.groups()))
            if at >= free[CARD] and (m := CARD_DIGITS.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                keep(CARD, at, m.end(), 12 <= len(digits) <= 19 and check_digit_fits(digits))
        elif anchor == "@":
            start = at
            while start > free[EMAIL] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                keep(EMAIL, start, m.end())
        elif anchor == "+":
            if at >= free[PHONE] and (m := PHONE_DIGITS.match(text, at)):
                keep(PHONE, at, m.end(), 9 <= sum(c in DIGITS for c in m[0]) <= 15)
        elif anchor == "://":
            start = at
            while start > free[ADDRESS] and text[start - 1] in SCHEME:
                start -= 1
            if start < at and (m := USER_AND_HOST.match(text, last + 1)):
                keep(ADDRESS, start, m.end())
        elif at >= free[ACCOUNT] and not (at and text[at - 1].isalpha()) and (value := identifier_at(text, last + 1, anchor)):
            keep(ACCOUNT, *value, any(c in DIGITS for c in text[slice(*value)]))
    return sorted(found)


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` plus ``spans``: start, kind and end of each value, in text order.

    Null and empty texts have no spans (an empty array). Rows are neither
    merged nor moved; an input column named ``spans`` is replaced.
    """

    @F.pandas_udf(SPANS)
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": a, "kind": KINDS[k], "end": b} for a, k, b in spans(t)] if t else [] for t in texts],
                         dtype=object)

    return documents.withColumn("spans", of(field(text)))


def redact(text: str) -> str:
    """``text`` with each value replaced by its kind in angle brackets; overlapping values become one."""
    parts, done = [], 0
    for start, kind, end in spans(text):
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind].upper()}>"]
        done = max(done, end)
    return "".join(parts) + text[done:] if parts else text


def redact_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with the values in ``text`` replaced; null texts stay null."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([redact(t) if t else t for t in texts], dtype=object)

    return documents.withColumn(text, of(field(text)))
