"""Personal data in texts, replaced by pseudonyms of the same format.

Card numbers (with a right check digit), telephone numbers with a country code or written as
in North America, IPv4 addresses, calendar dates from 1900 to 2099, social security numbers,
international bank account numbers (with right check digits) and the names in e-mail addresses
are found, and each is exchanged for another valid value of its kind: as many digits in the
same places, a right check digit, a date that exists.  Numbers that fail the check are
left alone.  Values may stand side by side: a card number is looked for in all groups of
digits that follow each other, and a telephone number ends where another value begins.

A Feistel network with a secret key puts all values of a format in an order; the
pseudonym is the next value in that order.  So no value keeps itself, no two values
share a pseudonym, and equal values stay linked in all texts that used the same key.

Null and empty texts stay as they are, as do repeated and null ids; other columns are
ignored.
"""

from __future__ import annotations

import re
import secrets
from collections import Counter
from datetime import date
from hashlib import blake2b
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrow_batches import bounded_slices
from strata.sources.tables import read_table

KINDS = ("card", "phone", "address", "date", "email", "social", "account")
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

OCTET = r"(?:[01]?\d?\d|2[0-4]\d|25[0-5])"
MONTH, DAY = r"(?:0[1-9]|1[0-2])", r"(?:0[1-9]|[12]\d|3[01])"
#: A space or hyphen inside a number: no other value begins after it.
GAP = rf"""[ -](?!(?:{OCTET}(?:\.{OCTET}){{3}}(?!\.\d)|(?:19|20)\d\d-{MONTH}-{DAY}
    |{DAY}[.]{MONTH}[.](?:19|20)\d\d|(?:{DAY}/{MONTH}|{MONTH}/{DAY})/(?:19|20)\d\d
    |\d\d\d-\d\d-\d{{4}}(?!-)|[2-9]\d\d[-.][2-9]\d\d[-.]\d{{4}}(?!-))(?:(?!\w)|(?=T\d\d:))|[\w.+-]{{1,64}}@)"""
#: Starts with a plain set of characters, over which the search for the next number is fast.
#: ``cards`` are groups of digits, some of which may be card numbers; none begins with minutes.
NUMBER = re.compile(rf"""[+\d](?<!\w[+\d])(?<!\d:\d)(?:
    (?P<social>(?:(?<=[1-578])|(?<=0)(?!00)|(?<=6)(?!66))\d\d-(?!00)\d\d-(?!0000)\d{{4}}(?![\w-]))
    |(?<=[2-9])(?P<local>\d\d(?:\)[ ]?|[-.])[2-9]\d\d[-.]\d{{4}}(?![\w-]))
    |(?<=\+)(?P<phone>\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)[ .-]?)?\d{{2,4}}(?:(?:[.]|{GAP})?\d{{2,4}}){{1,4}})
    |(?<=\d)(?:(?P<address>\d{{0,2}}(?:\.\d{{1,3}}){{3}}(?!\.\d))
        |(?P<date>\d{{3}}-\d\d-\d\d|\d[.]\d\d[.]\d{{4}}|\d/\d\d/\d{{4}})
        |(?P<cards>(?:(?:{GAP})?\d){{12,}}))
    )(?:(?!\w)|(?<=-\d\d)(?=T\d\d:\d\d))""", re.X)
GROUP = re.compile(r"\d+")
CARD_DIGITS = range(13, 20)
DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
#: First digits and lengths that card issuers use; such a reading goes before others.
ISSUED = re.compile(r"4\d{12}(?:\d{3})?|(?:5[1-5]|2[2-7]|35|6\d)\d{14}|3[47]\d{13}|3[0689]\d{12}")
#: Digits of a telephone number with its country code, if a card number follows.
PHONE_DIGITS = range(7, 16)
#: An international bank account number: country, check digits, account.
ACCOUNT = re.compile(r"(?<!\w)[A-Z]{2}\d\d(?:[ ]?[A-Z\d]{4}){2,7}(?:[ ]?[A-Z\d]{1,3})?(?!\w)")
#: Letters of an e-mail name that are exchanged together.
NAME_LETTERS = 64
EMAIL = re.compile(r"(?<![\w.+-])([\w.+-]+)@(?=[\w-]+(?:\.[\w-]+)+)")


class Permutation:
    """A keyed order of the numbers below any size; ``next`` steps through it."""

    ROUNDS = 8

    def __init__(self, key: bytes):
        self.key = key

    def _rounds(self, value: int, half: int, kind: str, order) -> int:
        left, right = value >> half, value & ((1 << half) - 1)
        for n in order:
            size = (half + 7) // 8  # at most 64 bytes, what the hash gives
            text = f"{kind}:{half}:{n}:".encode() + right.to_bytes(size)
            mixed = int.from_bytes(blake2b(text, key=self.key, digest_size=size).digest()) & ((1 << half) - 1)
            left, right = right, left ^ mixed
        return right << half | left  # halves change places, so the rounds undone in reverse give the value back

    def _walk(self, value: int, size: int, kind: str, order) -> int:
        half = max((size - 1).bit_length() + 1, 2) // 2
        while (value := self._rounds(value, half, kind, order)) >= size:
            pass
        return value

    def next(self, value: int, size: int, kind: str) -> int:
        place = self._walk(value, size, kind, range(self.ROUNDS))
        return self._walk((place + 1) % size, size, kind, range(self.ROUNDS - 1, -1, -1))


def check_digit(digits: str) -> int:
    """The digit that completes a card number (Luhn)."""
    doubled = [int(d) * (2 - n % 2) for n, d in enumerate(reversed(digits))]
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def card_readings(text: str) -> list[tuple[bool, int, int]]:
    """All card numbers that groups of digits in ``text`` make together: whether an issuer
    uses such numbers, begin and end.  They may overlap."""
    groups = [m.span() for m in GROUP.finditer(text)]
    digits = "".join(str(int(c)) for c in text if c.isdecimal())
    # Luhn sums up to each digit, with the digits at even or at odd places doubled.
    sums = [[0, *accumulate(DOUBLED[int(d)] if n % 2 == odd else int(d) for n, d in enumerate(digits))] for odd in (0, 1)]
    ends = [0, *accumulate(end - start for start, end in groups)]
    found = []
    for n, (start, _) in enumerate(groups):
        first = ends[n]
        for m in range(n + 1, len(ends)):
            last = ends[m]
            if last - first >= CARD_DIGITS.stop:
                break
            if last - first >= CARD_DIGITS.start and (sums[last % 2][last] - sums[last % 2][first]) % 10 == 0:
                found.append((bool(ISSUED.fullmatch(digits, first, last)), start, groups[m - 1][1]))
    return found


def card_places(text: str) -> list[tuple[int, int]]:
    """Begin and end of the card numbers in ``text``, none of which overlap."""
    taken: list[tuple[int, int]] = []
    used = bytearray(len(text))
    for _, start, end in sorted(card_readings(text), key=lambda one: (not one[0], one[1], -one[2])):
        if not any(used[start:end]):
            used[start:end] = b"\1" * (end - start)
            taken.append((start, end))
    return sorted(taken)


def phone_end(text: str, start: int, end: int) -> int:
    """Where a telephone number ends that was found from ``start`` to ``end``: before a card number, if one begins inside."""
    digits, ends = 0, []
    for group in GROUP.finditer(text, start, end):
        if digits in PHONE_DIGITS and text[group.start() - 1] in " -":
            following = NUMBER.match(text, group.start())
            if following and following.lastgroup == "cards":
                ends += [(issued, group.start() - 1) for issued, begin, _ in card_readings(following[0]) if begin == 0]
        digits += len(group[0])
    return max(ends)[1] if ends else end


def filled(pattern: str, digits: str) -> str:
    """``pattern`` with its digits replaced, one by one."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in pattern)


def valid_social(digits: str) -> bool:
    """Whether a social security number can have been issued."""
    return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"


def valid_local(digits: str) -> bool:
    """Whether area and exchange of a North American telephone number begin as they must."""
    return digits[0] in "23456789" and digits[3] in "23456789"


def account_remainder(account: str) -> int:
    """1 for right check digits: the number modulo 97, country and check last, letters as 10 to 35."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


class Pseudonymiser:
    def __init__(self, key: bytes):
        self.order = Permutation(key)

    def number(self, kind: str, found: str) -> str | None:
        """Another value in the format of ``found``, or None if it isn't a valid one."""
        digits = "".join(str(int(c)) for c in found if c.isdigit())
        if kind == "card":
            if check_digit(digits[:-1]) != int(digits[-1]):
                return None
            size = len(digits) - 1
            new = f"{self.order.next(int(digits[:-1]), 10**size, kind):0{size}}"
            return filled(found, new + str(check_digit(new)))
        if kind == "phone":
            code = len(re.match(r"\+(\d{1,3}?)(?=[ .(-]|\d{7})", found + "0000000")[1])
            size = len(digits) - code
            return filled(found, digits[:code] + f"{self.order.next(int(digits[code:]), 10**size, kind):0{size}}")
        if kind in ("social", "local"):
            valid, new = valid_social if kind == "social" else valid_local, digits
            while not valid(new := f"{self.order.next(int(new), 10**len(digits), kind):0{len(digits)}}"):
                pass
            return filled(found, new)
        if kind == "address":
            parts = [int(part) for part in found.split(".")]
            if max(parts) > 255:
                return None
            return ".".join(map(str, self.order.next(int.from_bytes(parts), 1 << 32, kind).to_bytes(4)))
        return self.date(found)

    def date(self, found: str) -> str | None:
        """Between slashes the month comes first, unless that number is above 12: such dates
        change places among themselves, so that the new ones are read the same way."""
        separator = re.search(r"\D", found)[0]
        year, month, day = map(int, found.split("-") if separator == "-" else reversed(found.split(separator)))
        month_first = separator == "/" and day <= 12
        if month_first:
            month, day = day, month
        try:
            new = date(year, month, day)
        except ValueError:
            return None
        if not FIRST_DAY <= new.toordinal() <= LAST_DAY:
            return None
        while True:
            new = date.fromordinal(FIRST_DAY + self.order.next(new.toordinal() - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "date"))
            if separator != "/" or month_first or new.day > 12:
                break
        if separator == "-":
            return new.isoformat()
        return new.strftime("%m/%d/%Y" if month_first else f"%d{separator}%m{separator}%Y")

    def account(self, found: str) -> str | None:
        """Another account of the same country in the same format, or None if the check digits are wrong."""
        plain = found.replace(" ", "")
        if len(plain) < 15 or account_remainder(plain) != 1:
            return None
        own = self.characters(plain[4:].lower(), f"account{plain[:2]}").upper()
        new = iter(f"{plain[:2]}{98 - account_remainder(plain[:2] + '00' + own):02}{own}")
        return "".join(c if c == " " else next(new) for c in found)

    def name(self, found: str) -> str:
        """Letters for letters and digits for digits; capitals don't tell addresses apart.

        A long name is exchanged in parts, each depending on those before it."""
        found, before, new = found.lower(), blake2b(), []
        for start in range(0, len(found), NAME_LETTERS):
            part = found[start : start + NAME_LETTERS]
            new.append(self.characters(part, f"email{len(found)}:{before.hexdigest() if start else ''}"))
            before.update(part.encode(errors="surrogatepass"))
        return "".join(new)

    def characters(self, found: str, kind: str) -> str:
        value, size = 0, 1
        for c in found:
            base = 10 if c.isdigit() else 26 if c.isalpha() else 1
            own = int(c) if base == 10 and c.isdecimal() else ord(c) - 97 if "a" <= c <= "z" else ord(c) % base
            value, size = value * base + own, size * base
        if size == 1:
            return found
        value, new = self.order.next(value, size, f"{kind}:{len(found)}"), []
        for c in reversed(found):
            base = 10 if c.isdigit() else 26 if c.isalpha() else 1
            value, own = divmod(value, base)
            new.append(c if base == 1 else str(own) if base == 10 else chr(97 + own))
        return "".join(reversed(new))

    def replace(self, text: str) -> tuple[str, Counter]:
        seen: Counter = Counter()

        def name(match: re.Match) -> str:
            seen["email"] += 1
            return self.name(match[1]) + "@"

        parts, done = [], 0
        for match in ACCOUNT.finditer(text):
            ends = [match.end(), *(match.start() + n for n, c in enumerate(match[0]) if c == " ")]
            for end in sorted(ends, reverse=True):  # a group of the next value may follow
                if new := self.account(text[match.start() : end]):
                    seen["account"] += 1
                    parts += [self.numbers(text[done : match.start()], seen), new]
                    done = end
                    break
        text = "".join([*parts, self.numbers(text[done:], seen)])
        return (EMAIL.sub(name, text) if "@" in text else text), seen

    def numbers(self, text: str, seen: Counter) -> str:
        """``text`` with all numbers and dates replaced, and counted in ``seen``."""
        parts, done = [], 0
        while match := NUMBER.search(text, done):
            kind, (start, end) = match.lastgroup, match.span()
            places = [(start, end)]
            if kind == "cards":
                kind, places = "card", [(start + a, start + b) for a, b in card_places(match[0])]
            elif kind == "phone":
                places = [(start, end := phone_end(text, start, end))]
            for a, b in places:
                new = self.number(kind, text[a:b])
                if new is not None:
                    seen["phone" if kind == "local" else kind] += 1
                    parts += [text[done:a], new]
                    done = b
            parts.append(text[done:end])
            done = end
        return "".join(parts) + text[done:]


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """``doc_id``, ``text`` with pseudonyms, and how many values of each kind were replaced."""

    def run(batches):
        own = Pseudonymiser(key)
        for part in bounded_slices(batches, "text"):
            done = [(None, Counter()) if t is None else own.replace(t) for t in part.column("text").to_pylist()]
            counts = [pa.array([seen[kind] for _, seen in done], pa.int64()) for kind in KINDS]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([t for t, _ in done], pa.string()), *counts],
                                             ["doc_id", "text", *(f"n_{kind}" for kind in KINDS)])

    schema = "doc_id long, text string, " + ", ".join(f"n_{kind} long" for kind in KINDS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def private_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with pseudonyms for personal data, under a new key that nobody keeps."""
    return pseudonymise(read_table(spark, sf_dir, "documents"), secrets.token_bytes(32))
