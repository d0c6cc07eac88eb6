"""Private numbers, dates and addresses replaced by pseudonyms of the same format.

Candidates are found by pattern and validated (check digits, ranges, real dates). A valid value is
then permuted among the values of its format by a keyed Feistel network, walking on along its cycle
until the result is valid too. The same value gets the same pseudonym in every document, so records
stay linked, and two values never share one. Only a holder of the key can tell which value it was.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re
import secrets
from collections.abc import Callable
from functools import lru_cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
_DIGITS = "0123456789"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def permute(value: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed permutation of 0 ... size - 1, by a Feistel network over two halves of about equal size."""
    a = isqrt(size - 1) + 1 if size > 1 else 1
    b = -(-size // a)
    while True:
        left, right = divmod(value, b)
        for k in range(ROUNDS):
            salt = f"{tweak}|{size}|{k}|{left if k % 2 else right}".encode()
            mix = int.from_bytes(hashlib.blake2b(salt, key=key, digest_size=32).digest())
            if k % 2:
                right = (right + mix) % b
            else:
                left = (left + mix) % a
        value = left * b + right
        if value < size:
            return value


def permute_text(text: str, key: bytes, tweak: str) -> str:
    """Digits become digits and letters letters of the same case; other characters stay."""
    sets = [_DIGITS if c in _DIGITS else _LOWER if c in _LOWER else _LOWER.upper() if c in _LOWER.upper() else c for c in text]
    size = value = 0
    size = 1
    for c, own in zip(text, sets):
        value, size = value * len(own) + own.index(c), size * len(own)
    value = permute(value, size, key, tweak)
    out = []
    for own in reversed(sets):
        value, at = divmod(value, len(own))
        out.append(own[at])
    return "".join(reversed(out))


def luhn(text: str) -> bool:
    digits = [int(c) for c in text if c in _DIGITS][::-1]
    return sum(digits[::2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) % 10


def _iban(text: str) -> bool:
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _address(text: str) -> bool:
    parts = text.split(".")
    return all(int(p) < 256 and str(int(p)) == p for p in parts)


def _social(text: str) -> bool:
    area, group, serial = text.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


def _date(text: str) -> bool:
    try:
        return _day(text) is not None
    except ValueError:
        return False


def _day(text: str) -> int:
    """Day number of yyyy-mm-dd, dd/mm/yyyy, dd.mm.yyyy, or mm/dd/yyyy where that is the only reading."""
    y, m, d = text.split("-") if "-" in text else reversed(re.split("[/.]", text))
    if _month_first(text):
        m, d = d, m
    return dt.date(int(y), int(m), int(d)).toordinal()


def _month_first(text: str) -> bool:
    return text[2] == "/" and text[3:5] > "12"


_FIRST, _LAST = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()


def _other_date(text: str, key: bytes) -> str:
    form = "%Y-%m-%d" if "-" in text else "%d.%m.%Y" if "." in text else "%m/%d/%Y" if _month_first(text) else "%d/%m/%Y"
    day = _day(text) - _FIRST
    while True:
        day = permute(day, _LAST - _FIRST + 1, key, "date")
        found = dt.date.fromordinal(_FIRST + day).strftime(form)
        # With the month first, only days after the 12th cannot be read as another date.
        if _month_first(found) == _month_first(text):
            return found


# The country code of an international number, which stays as it is.
_COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})[ .-]?", re.ASCII)
# One more digit of a number, after at most two separators.
_NEXT = r"(?:[ ./()-]{0,2}\d)"
# Forms that no count, year or page range has: a country code with the digits it asks for, a leading 0, or
# an area code with an exchange and four digits.
_PHONE = "|".join((
    rf"\+[17]{_NEXT}{{10}}",
    rf"\+3[34]{_NEXT}{{9}}",
    rf"\+44{_NEXT}{{10,11}}",
    rf"\+(?!3[34]|44)[2-9]{_NEXT}{{7,13}}",
    r"0[1-9](?:[ .-]\d\d){4}",
    r"[6-9]\d\d(?:[ .-]\d\d){3}",
    r"0[1-9]\d{1,3}[ /-]\d{5,8}",
    r"\(?0\d{1,4}\)?[ -]\d{3,4}[ -]\d{3,4}",
    r"\([2-9]\d\d\) ?[2-9]\d\d[ .-]\d{4}",
    *(rf"[2-9]\d\d{mark}[2-9]\d\d{mark}\d{{4}}" for mark in (" ", r"\.", "-")),
))
# Other grouped digits are a phone number only where the text says so just before.
_CALLED = re.compile(
    r"\b(?:tel|phone|telephone|telefon|téléphone|teléfono|mobile|móvil|handy|fax|call|cell)\b[^\d\n]{0,12}$", re.IGNORECASE)
_GROUPED = r"\d{2,4}(?:[ .-]\d{3,4}){2}"


# Kind, pattern (its group "keep" stays as it is) and the test that a value of the kind passes.
KINDS: tuple[tuple[str, str, Callable[[str], bool]], ...] = (
    ("email", r"[A-Za-z0-9][\w.+-]*(?P<keep_email>@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})", lambda t: True),
    ("iban", r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", _iban),
    ("card", r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])", luhn),
    ("social", r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])", _social),
    ("date", r"(?<![\w/-])(?:(?:19|20)\d\d-\d\d-\d\d|\d\d/\d\d/(?:19|20)\d\d|(?<!\.)\d\d\.\d\d\.(?:19|20)\d\d(?!\.\d))(?![\w/-])", _date),
    ("address", r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w)", _address),
    ("phone", rf"(?<![\w.+])(?:{_PHONE})(?![\w-]|[.,]\d)", lambda t: True),
    ("grouped", rf"(?<![\w.+]){_GROUPED}(?![\w-]|[.,]\d)", lambda t: True),
)
_PATTERN = re.compile("|".join(f"(?P<{name}>{pattern})" for name, pattern, _ in KINDS), re.ASCII)
_VALID = {name: valid for name, _, valid in KINDS}
_HINT = re.compile(r"[0-9]|@")


@lru_cache(maxsize=100_000)
def pseudonym(kind: str, value: str, key: bytes) -> str:
    """The pseudonym of a valid value, in its format; a value that fails its test stays as it is."""
    if not _VALID[kind](value):
        return value
    if kind == "date":
        return _other_date(value, key)
    end = value.index("@") if kind == "email" else len(value)
    start = {"phone": len(m[0]) if (m := _COUNTRY.match(value)) else 0, "iban": 2}.get(kind, 0)
    body = value[start:end]
    while True:
        body = permute_text(body, key, kind)
        if _VALID[kind](found := value[:start] + body + value[end:]):
            return found


def replace_private(text: str, key: bytes) -> tuple[str, int]:
    """The text with pseudonyms, and how many values were replaced."""
    if not _HINT.search(text):
        return text, 0
    count = 0

    def other(match: re.Match) -> str:
        nonlocal count
        kind = match.lastgroup if match.lastgroup in _VALID else "email"
        if kind == "grouped":
            if not _CALLED.search(text, max(0, match.start() - 30), match.start()):
                return match[0]
            kind = "phone"
        found = pseudonym(kind, match[0], key)
        count += found != match[0]
        return found

    return _PATTERN.sub(other, text), count


def secret_key() -> bytes:
    """The key of ``PSEUDONYM_KEY``, or a new one that nobody knows.

    Pseudonyms link the documents of one run either way; set the variable to link several runs.
    """
    return os.environ.get("PSEUDONYM_KEY", "").encode() or secrets.token_bytes(32)


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """``document`` (all columns of ``docs``), ``safe_text`` and ``n_values`` replaced in it.

    Covers e-mail addresses (their local part), phone numbers (with a country or area code, or named as
    such), payment cards, IBANs, social security numbers, IP addresses and dates from 1900 to 2099 in
    digits; counts, years and page ranges stay. A null text stays null with 0 values, an empty one
    empty. Repeated rows get the same pseudonyms, and an empty table gives an empty result. Texts are
    read whole, one at a time. An empty ``key`` is an error, as anybody could then reverse the pseudonyms.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")

    @F.arrow_udf("struct<safe_text:string,n_values:long>")
    def replaced(texts: pa.Array) -> pa.Array:
        pairs = [(None, 0) if t is None else replace_private(t, key) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([p[0] for p in pairs], pa.string()), pa.array([p[1] for p in pairs], pa.int64())],
            names=["safe_text", "n_values"])

    return docs.select(F.struct("*").alias("document")).withColumn("x", replaced("document.text")).select("document", "x.*")
