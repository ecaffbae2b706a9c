"""Personal data replaced by pseudonyms of the same format.

Every validated value is a number in the range of its kind: a day in two
centuries, an address among all IPv4 addresses, the digits of a card. A keyed
Feistel network permutes that range, and the result is written in the format
that was found. Equal values get equal pseudonyms in all documents, different
values different ones, and whoever holds the key can turn them back.
The one exception is a card number in a row with other numbers: where its
pseudonym would make the row ambiguous, it gets another one.
"""

from __future__ import annotations

import datetime
import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import islice
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 10
#: Only for trials: pseudonyms protect nobody unless the key is secret.
TRIAL_KEY = b"trial key"

FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
ALL_DAYS = datetime.date(2100, 1, 1).toordinal() - FIRST_DAY

EMAIL = re.compile(r"(?<![\w.+-])([\w.+-]{1,64})(@[\w-]+(?:\.[\w-]+)+)")
ADDRESS = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])"
DAY = r"(?:[0-9]{4}-[0-9][0-9]-[0-9][0-9]|[0-9][0-9]\.[0-9][0-9]\.[0-9]{4}|[0-9][0-9]/[0-9][0-9]/[0-9]{4})(?![0-9])"
PERSON = r"[0-9]{3}-[0-9][0-9]-[0-9]{4}(?![0-9])"
SECRET = r"(?=[0-9A-Fa-f]*[0-9])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?!\w)"
PHONE = r"[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"
#: Ten digits in a row are taken for a phone number if area and exchange can exist.
PLAIN = r"[2-9][0-9]{2}[2-9][0-9]{6}(?![0-9])"
#: Cards are sought last, in rows of digit groups that end before anything of another format.
NUMBERS = re.compile(
    r"(?<![\w.])(?:"
    rf"(?P<address>{ADDRESS})|(?P<day>{DAY})|(?P<person>{PERSON})|(?P<secret>{SECRET})"
    rf"|(?P<phone>(?:\+[0-9]{{1,3}}[ .-]?)?(?:\([0-9]{{3}}\)[ ]?[0-9]{{3}}[ .-][0-9]{{4}}(?![0-9])|{PHONE}))|(?P<plain>{PLAIN})"
    rf"|(?P<card>(?=[0-9](?:[ -]?[0-9]){{12}})[0-9]+(?:[ -](?!{ADDRESS}|{DAY}|{PERSON}|{SECRET}|{PHONE}|{PLAIN})[0-9]+)*)"
    r")|(?<!\w)(?P<abroad>\+[0-9]{1,3}[ .-]?(?:(?:\([0-9]{3}\)[ ]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|[0-9]{10}))(?![0-9])"
    r"|(?<!\w)(?P<local>\([0-9]{3}\)[ ]?[0-9]{3}[ .-][0-9]{4})(?![0-9])"
)
#: Digits of a card, and the groups in which cards are written; other groups count only at the start of a row.
CARD_DIGITS = range(13, 20)
CARD_GROUPS = {(4, 4, 4, 4), (4, 4, 4, 4, 3), (4, 6, 5), (4, 6, 4), (6, 13), *((n,) for n in CARD_DIGITS)}
DAY_FORMATS = {"-": "%Y-%m-%d", ".": "%d.%m.%Y", "/": "%m/%d/%Y"}


def permute(value: int, size: int, kind: str, key: bytes, back: bool = False) -> int:
    """The place of ``value`` in a keyed permutation of range(size), or the value at that place."""
    half = isqrt(size - 1) + 1 if size > 1 else 1
    width = half.bit_length() // 8 + 9
    turns = range(ROUNDS - 1, -1, -1) if back else range(ROUNDS)
    place = f"{kind} {size:x}"  # hexadecimal, as decimal digits of long numbers take too long
    while True:
        left, right = divmod(value, half)
        for turn in turns:
            side = left if turn % 2 else right
            stream = blake2b(f"{place} {turn} {side:x}".encode(), key=key[:64]).digest()
            if width > len(stream):
                stream = b"".join(blake2b(stream + block.to_bytes(8, "big"), key=key[:64]).digest() for block in range(width // 64 + 1))
            moved = int.from_bytes(stream[:width], "big") * (-1 if back else 1)
            if turn % 2:
                right = (right + moved) % half
            else:
                left = (left + moved) % half
        value = left * half + right
        if value < size:  # else walk on along the cycle, which comes back into the range
            return value


def _fill(pattern: str, digits: str) -> str:
    """``pattern`` with its digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in pattern)


def _checksum(digits: str) -> int:
    """Luhn sum of a number, 0 if its last digit is right."""
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10


def _next_card(groups: list[str], at: int) -> tuple[int, int] | None:
    """The first range of digit groups from ``at`` on that is a card number, the longest if several start there."""
    for start in range(at, len(groups)):
        ends, size = [], 0
        for end in range(start + 1, len(groups) + 1):
            size += len(groups[end - 1])
            if size >= CARD_DIGITS.stop or len(groups[end - 1]) == 10:  # ten digits may be a phone number
                break
            if size in CARD_DIGITS:
                ends.append(end)
        for end in reversed(ends):
            usual = tuple(map(len, groups[start:end])) in CARD_GROUPS
            if (usual or start == 0 and end == ends[-1]) and not _checksum("".join(groups[start:end])):
                return start, end
    return None


def _issued(person: str) -> bool:
    """Whether a social security number can exist."""
    return person[:3] not in ("000", "666") and person[0] != "9"


class Pseudonyms:
    """Replaces the personal data in texts; ``back`` restores it."""

    def __init__(self, key: bytes, back: bool = False):
        self.key, self.back = key, back

    def number(self, value: int, size: int, kind: str) -> int:
        return permute(value, size, kind, self.key, self.back)

    def digits(self, text: str, kind: str) -> str:
        return str(self.number(int(text), 10 ** len(text), kind)).zfill(len(text))

    def email(self, match: re.Match) -> str:
        """Letters stay letters of their case and digits digits; the domain stays."""
        name, value, size = match[1], 0, 1
        ranges = [("0", 10) if c in "0123456789" else ("a", 26) if "a" <= c <= "z" else ("A", 26) if "A" <= c <= "Z" else None for c in name]
        for c, r in zip(name, ranges):
            if r:
                value, size = value * r[1] + ord(c) - ord(r[0]), size * r[1]
        value, out = self.number(value, size, "email"), []
        for c, r in zip(reversed(name), reversed(ranges)):
            if r:
                value, place = divmod(value, r[1])
                c = chr(ord(r[0]) + place)
            out.append(c)
        return "".join(reversed(out)) + match[2]

    def cards(self, text: str) -> str:
        """Replace the card numbers in a row of digit groups.

        With new digits, other groups of the row could pass for a card, and the
        row could not be turned back. Such a pseudonym is replaced once more.
        """
        groups = re.split("[ -]", text)
        found: list[tuple[int, int]] = []
        while card := _next_card(groups, found[-1][1] if found else 0):
            found.append(card)
        for k in range(len(found))[:: -1 if self.back else 1]:
            start, end = found[k]
            while True:
                body = self.digits("".join(groups[start:end])[:-1], "card")
                new = iter(body + str(-_checksum(body + "0") % 10))
                groups[start:end] = ["".join(islice(new, len(group))) for group in groups[start:end]]
                # No card reaches over a whole other one into a third, so two are enough to look at.
                at = found[k - 2][1] if k > 1 else 0
                for card in found[max(0, k - 1) : k + 1]:
                    if _next_card(groups, at) != card:
                        break
                    at = card[1]
                else:
                    break
        return _fill(text, "".join(groups)) if found else text

    def found(self, match: re.Match) -> str:
        kind, text = match.lastgroup, match[0]
        if kind == "address":
            parts = [int(p) for p in text.split(".")]
            if max(parts) > 255 or any(p != str(int(p)) for p in text.split(".")):
                return text
            value = self.number(int.from_bytes(bytes(parts), "big"), 1 << 32, kind)
            return ".".join(map(str, value.to_bytes(4, "big")))
        if kind == "day":
            form = DAY_FORMATS[text[4] if text[4] == "-" else text[2]]
            try:
                day = datetime.datetime.strptime(text, form).toordinal() - FIRST_DAY
            except ValueError:
                return text
            return datetime.date.fromordinal(FIRST_DAY + self.number(day, ALL_DAYS, kind)).strftime(form) if 0 <= day < ALL_DAYS else text
        if kind == "secret":
            value = self.number(int(text, 16), 16 ** len(text), kind)
            return format(value, "X" if text.upper() == text else "x").zfill(len(text))
        if kind == "card":
            return self.cards(text)
        digits = re.sub(r"\D", "", text)
        if kind == "person":
            if not _issued(digits):
                return text
            digits = self.digits(digits, kind)
            while not _issued(digits):  # it could not be turned back
                digits = self.digits(digits, kind)
            return _fill(text, digits)
        if kind == "plain":
            while True:
                digits = self.digits(digits, kind)
                if re.fullmatch(PLAIN, digits):
                    return digits
        own = self.digits(digits[-10:], "phone")  # the country code stays
        return _fill(text, digits[:-10] + own)

    def replace(self, text: str) -> str:
        if "@" in text:
            text = EMAIL.sub(self.email, text)
        return NUMBERS.sub(self.found, text)


def pseudonymise(df: DataFrame, key: bytes, text: str = "text", back: bool = False) -> DataFrame:
    """``df`` with the personal data in column ``text`` replaced, or restored with ``back``.

    Found are e-mail addresses, IPv4 addresses, dates from 1900 to 2099, card
    numbers with a right check digit, US social security and phone numbers, and
    hexadecimal secrets of 32 digits or more. Numbers that fail the check of their
    kind stay. Null and empty texts, rows and other columns stay as they are.
    """
    names, place = df.columns, df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Pseudonyms(key, back)
        for batch in batches:
            texts = [value if value is None else own.replace(value) for value in batch.column(place).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if i == place else c for i, c in enumerate(batch.columns)], names)

    return df.mapInArrow(run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema))


def private_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with pseudonyms in place of personal data; ``changed`` tells whether it held any."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", F.col("text").alias("original"), "text")
    return pseudonymise(docs, TRIAL_KEY).select("doc_id", "text", (~F.col("text").eqNullSafe(F.col("original"))).alias("changed"))
