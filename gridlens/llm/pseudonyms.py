"""Format-preserving pseudonyms for personal data in texts.

Card numbers, bank accounts, phone numbers, social security numbers, network
addresses, dates, e-mail addresses and credentials are found by pattern and
validated (check digits, calendar, ranges). Each value is then permuted within
its own format by a keyed Feistel network: a valid card number becomes another
valid card number, a date another date of the same century. The permutation
depends on the key and the kind only, so equal values stay equal across
documents, different ones stay different, and nobody can reverse it without
the key.

Not found are names and postal addresses, dates with month names or two-digit
years, IPv6 addresses, and phone numbers without a country code that are
written without an area code or as one row of digits, like any other figure.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Callable, Iterable
from datetime import date
from functools import cache, lru_cache
from hashlib import blake2b
from math import prod

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8
PIECE = 128


def permute(value: int, left: int, right: int, key: bytes, kind: str) -> int:
    """Keyed permutation of 0 .. left*right-1: an alternating Feistel network
    on the two parts of ``value``, with addition modulo each part's size."""
    a, b = divmod(value, right)
    for turn in range(ROUNDS):
        for half in (0, 1):
            seen = b if half == 0 else a
            mask = int.from_bytes(blake2b(f"{kind}:{left}:{right}:{turn}:{half}:{seen}".encode(), key=key).digest())
            if half == 0:
                a = (a + mask) % left
            else:
                b = (b + mask) % right
    return a * right + b


CLASSES = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
HEX = ("0123456789", "abcdef", "ABCDEF")


def permute_text(value: str, key: bytes, kind: str, classes: tuple[str, ...] = CLASSES) -> str:
    """Permute digits among digits and letters among letters of the same case;
    other characters stay where they are. Long values are permuted in pieces."""
    if len(value) > PIECE:
        return "".join(permute_text(value[at:at + PIECE], key, f"{kind} {at}", classes) for at in range(0, len(value), PIECE))
    spots = [(i, c) for i, ch in enumerate(value) for c in classes if ch in c]
    if not spots:
        return value
    sizes = [len(c) for _, c in spots]
    n = 0
    for (i, c), size in zip(spots, sizes):
        n = n * size + c.index(value[i])
    half = (len(sizes) + 1) // 2
    n = permute(n, prod(sizes[:half]), prod(sizes[half:]), key, kind)
    out = list(value)
    for (i, c), size in zip(reversed(spots), reversed(sizes)):
        n, digit = divmod(n, size)
        out[i] = c[digit]
    return "".join(out)


def _luhn(digits: str) -> int:
    """The check digit that belongs behind ``digits``."""
    total = sum(sum(divmod(2 * int(d), 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return -total % 10


def _filled(shape: str, digits: str) -> str:
    """``shape`` with its digits and letters replaced in turn."""
    new = iter(digits)
    return "".join(next(new) if c.isalnum() else c for c in shape)


def _card(value: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", value)
    if not 13 <= len(digits) <= 19 or _luhn(digits[:-1]) != int(digits[-1]):
        return None
    body = permute_text(digits[:-1], key, "card")
    return _filled(value, f"{body}{_luhn(body)}")


def _shorter(run: str) -> list[tuple[int, int]]:
    """The run and its beginnings up to a gap, the longest first: what follows
    a value can look like its next group."""
    return [(0, m.end()) for m in re.finditer(r"[A-Za-z0-9]+", run)][::-1]


def _card_parts(run: str) -> list[tuple[int, int]]:
    """Where a run of digit groups can hold card numbers, the likeliest first.

    Other numbers can stand before and behind a card number. Part of a run
    counts only if it is one group or starts like the number of an issuer, so
    that rows of years and other figures stay as they are.
    """
    groups = [m.span() for m in re.finditer(r"\d+", run)]
    found = []
    for i, (a, _) in enumerate(groups):
        size = 0
        for j in range(i, len(groups)):
            size += groups[j][1] - groups[j][0]
            if size > 19:
                break
            b = groups[j][1]
            whole = b - a == len(run)
            if size >= 13 and (whole or i == j or re.match(r"[3-6]|2[2-7]", run[a:b])):
                found.append(((16, 15, 14, 13, 19, 18, 17).index(size), a, b))
    return [(a, b) for _, a, b in sorted(found)]


def _account_check(country: str, body: str) -> int:
    return 98 - int("".join(str(int(c, 36)) for c in f"{body}{country}00")) % 97


def _account(value: str, key: bytes) -> str | None:
    plain = re.sub("[ -]", "", value)
    country, check, body = plain[:2], plain[2:4], plain[4:]
    if not 11 <= len(body) <= 30 or _account_check(country, body) != int(check):
        return None
    body = permute_text(body, key, f"account {country}")
    return _filled(value, f"{country}{_account_check(country, body):02d}{body}")


def _phone(value: str, key: bytes) -> str | None:
    if not 8 <= sum(c.isdigit() for c in value) <= 15:
        return None
    country = re.match(r"\+\d{1,3}(?=\D)|\+|1(?=\D)|\(?0*", value)[0]
    digits = re.sub(r"\D", "", value[len(country):])
    # Without a leading zero it is a North American number, with or without +1.
    plan = "+1" if country in ("", "(", "1") else country.strip("(")
    return country + _filled(value[len(country):], permute_text(digits, key, f"phone {plan}"))


def _social(value: str, key: bytes) -> str | None:
    valid = lambda v: v[:3] not in ("000", "666") and v[0] != "9" and v[4:6] != "00" and v[7:] != "0000"
    if not valid(value):
        return None
    while True:  # walk the permutation's cycle to the next valid number
        value = permute_text(value, key, "social")
        if valid(value):
            return value


def _address(value: str, key: bytes) -> str | None:
    parts = [int(p) for p in value.split(".")]
    if max(parts) > 255:
        return None
    n = permute(int.from_bytes(bytes(parts)), 1 << 16, 1 << 16, key, "address")
    return ".".join(map(str, n.to_bytes(4)))


def _date(value: str, key: bytes) -> str | None:
    numbers, shape = [int(x) for x in re.findall(r"\d+", value)], re.split(r"\d+", value)
    for order in ((0, 1, 2),) if numbers[0] > 31 else ((2, 1, 0), (2, 0, 1)):
        year, month, day = (numbers[i] for i in order)
        try:
            given = date(year, month, day)
        except ValueError:
            continue
        first = date(max(1, year // 100 * 100), 1, 1).toordinal()
        last = date(year // 100 * 100 + 99, 12, 31).toordinal()
        day = permute(given.toordinal() - first, 192, 192, key, f"date {first}")
        while day > last - first:  # 192 * 192 is a little more than a century's days
            day = permute(day, 192, 192, key, f"date {first}")
        new = date.fromordinal(first + day)
        if new == given:
            return None
        parts = dict(zip(order, (f"{new.year:04d}", f"{new.month:02d}", f"{new.day:02d}")))
        return "".join(s + parts.get(i, "") for i, s in enumerate(shape))
    return None


def _email(value: str, key: bytes) -> str:
    name, dot, top = value.rpartition(".")
    return permute_text(name, key, "e-mail") + dot + top


def _credential(value: str, key: bytes) -> str:
    secret = re.search(r"[A-Za-z0-9/+_-]+$", value)[0]
    fixed = "AKIA" if secret.startswith("AKIA") else ""
    classes = HEX if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", secret) else CLASSES
    new = permute_text(secret[len(fixed):], key, "credential", classes)
    return value[:len(value) - len(secret)] + fixed + new


#: Characters of an address before its @.
MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

#: Kind, what a text must hold for the search to be worthwhile, pattern, and
#: the permutation, which returns None for what turns out not to be valid.
#: What a pattern finds is one value unless PARTS names its kind. The group
#: ``run`` of a pattern is looked at from each place where it can begin.
KINDS: tuple[tuple[str, str, str, Callable[[str, bytes], str | None]], ...] = (
    ("credential", "", r"\bAKIA[0-9A-Z]{16}\b|(?i:\b\w*(?:password|passwd|secret|token|api_?key)\s*[=:]\s*[\"']?)[A-Za-z0-9/+_-]{8,}",
     _credential),
    ("email", "@", r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", _email),
    ("account", "0-9", r"\b(?=(?P<run>[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?:[ -][A-Z0-9]{4}){2,7}(?:[ -][A-Z0-9]{1,3})?)\b))",
     _account),
    ("phone", "+", r"(?=(?P<run>\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)|\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){1,4}(?!\d)))",
     _phone),
    # Phone numbers whose groups no card number has come before cards, others last.
    ("grouped phone", "0-9", r"(?:(?<![\w.+/-])(?=\d)|(?=\())(?:"
     r"(?:1[ .-])?(?:\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}|\d{3}(?P<gap>[.-])\d{3}(?P=gap)\d{4}|[2-9]\d\d[ ./-][2-9]\d\d[ .-]\d{4})"
     r"|0[1-9](?:[ .-]\d\d){4}(?![ .-]\d\d(?!\d)))(?![\w-])", _phone),
    ("card", "0-9", r"(?<![\w.-])\d+(?:[ -]\d+)*(?![\w-])", _card),
    ("social", "0-9", r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])", _social),
    ("address", "0-9", r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w)", _address),
    ("date", "0-9", r"(?<![\w./-])(?:\d{4}([./-])\d{1,2}\1\d{1,2}|\d{1,2}([./-])\d{1,2}\2\d{4})(?:(?![\w/-])|(?=[Tt]\d))", _date),
    ("national phone", "0-9", r"(?:(?<![\w.+/-])(?=\d)|(?=\())(?=(?P<run>(?:"
     r"00[1-9]\d{0,2}[ .-]\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){1,4}"
     r"|0[1-9][ -]\d{4}[ -]?\d{4}"
     r"|(?:\(0[1-9]\d{0,3}\)|0[1-9]\d{1,3})(?: ?[/-] ?| )[1-9]\d{2,7}(?:[ -]\d{2,5}){0,2})(?![\w-])))", _phone),
)

#: Where in a match values can lie, in the order in which they are tried.
PARTS: dict[str, Callable[[str], Iterable[tuple[int, int]]]] = {
    "account": _shorter, "phone": _shorter, "card": _card_parts, "national phone": _shorter}


def _mailbox(text: str, at: int, least: int) -> int:
    """Where the address whose @ stands at ``at`` begins, not before ``least``. Reading
    backwards takes no longer than the name is, whatever else the text holds."""
    start = at
    while start > least and text[start - 1] in MAILBOX:
        start -= 1
    while start < at and not text[start].isalnum():
        start += 1
    return start


def _free(taken: list[tuple[int, int, str]], start: int, end: int) -> bool:
    """Whether no value of ``taken``, which is sorted, overlaps start to end."""
    before = bisect_left(taken, (end,))
    return before == 0 or taken[before - 1][1] <= start


@cache
def replacer(key: bytes) -> Callable[[str], tuple[str, int]]:
    """A function from a text to its pseudonymised form and the number of
    values; one for each Python worker."""
    patterns = [(kind, hint, re.compile(p, re.ASCII), lru_cache(1 << 16)(f)) for kind, hint, p, f in KINDS]
    digit = re.compile("[0-9]")

    def replace(text: str) -> tuple[str, int]:
        """Values are found kind by kind; what one kind has replaced, no later kind touches."""
        taken: list[tuple[int, int, str]] = []
        digits = digit.search(text) is not None
        if not digits and "@" not in text and "=" not in text and ":" not in text:
            return text, 0
        for kind, hint, pattern, change in patterns:
            if hint == "0-9" and not digits or hint in ("@", "+") and hint not in text:
                continue
            own: list[tuple[int, int, str]] = []
            past = 0
            for m in pattern.finditer(text):
                first, found = m.start(), m["run"] if "run" in pattern.groupindex else m[0]
                if kind == "email":
                    first = _mailbox(text, first, past)
                    if first == m.start():
                        continue
                    found, past = text[first:m.end()], m.end()
                for start, end in PARTS[kind](found) if kind in PARTS else ((0, len(found)),):
                    start, end = first + start, first + end
                    if not _free(taken, start, end) or not _free(own, start, end):
                        continue
                    new = change(text[start:end], key)
                    if new is not None:
                        insort(own, (start, end, new))
            taken = sorted(taken + own)
        out, at = [], 0
        for a, b, new in taken:
            out += text[at:a], new
            at = b
        return "".join([*out, text[at:]]), len(taken)

    return replace


def pseudonymise(text: Column, key: str) -> Column:
    """struct(text, n_values): the text with every personal value replaced.

    Whole texts of any length are searched. A null text stays null with 0
    values; a text without personal values is returned unchanged.
    """
    secret = blake2b(key.encode()).digest()
    kind = pa.struct([("text", pa.string()), ("n_values", pa.int64())])

    @F.arrow_udf("text string, n_values bigint")
    def replaced(texts: pa.Array) -> pa.Array:
        replace = replacer(secret)
        found = [(None, 0) if (t := x.as_py()) is None else replace(t) for x in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.int64())],
            fields=list(kind))

    return replaced(text)
