"""Patterns, validation and format-preserving replacement for each kind of PII.

A format's `rewrite` uses rank-encipher-unrank: it ranks a value among all valid values of the same
shape, permutes the rank, and formats the value at the new rank. It returns None for invalid values.
"""

import math
import re
import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

# Maps (rank, domain size) to another rank in the same domain.
Permute = Callable[[int, int], int]

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
MONTHS = (
    "January February March April May June July August September October November December"
).split()
# Valid area, group and serial numbers of a US social security number.
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
_OCTETS_BY_LENGTH = (range(10), range(10, 100), range(100, 256))


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one `kind` of PII. Formats of the same kind share a permutation."""

    kind: str
    pattern: re.Pattern
    rewrite: Callable[[re.Match, Permute], str | None]


def _permute_choices(
    values: Sequence, domains: Sequence[Sequence], permute: Permute
) -> list:
    """Encode `values` as a mixed-radix integer over `domains`, permute it and decode the result."""
    rank = 0
    for value, domain in zip(values, domains):
        rank = rank * len(domain) + domain.index(value)
    rank = permute(rank, math.prod(map(len, domains)))
    result = []
    for domain in reversed(domains):
        rank, index = divmod(rank, len(domain))
        result.append(domain[index])
    return result[::-1]


def _alphabet(character: str) -> list[str]:
    """Return the characters in the same Unicode category and 128-code-point block, e.g. a to z."""
    block_start = ord(character) // 128 * 128
    category = unicodedata.category(character)
    return [
        c
        for c in map(chr, range(block_start, block_start + 128))
        if unicodedata.category(c) == category
    ]


def _permute_characters(text: str, permute: Permute) -> str:
    """Permute the alphanumeric characters of `text` as one value, keeping each in its alphabet."""
    characters = [character for character in text if character.isalnum()]
    alphabets = {character: _alphabet(character) for character in set(characters)}
    replacements = iter(
        _permute_choices(characters, [alphabets[c] for c in characters], permute)
    )
    return "".join(
        next(replacements) if character.isalnum() else character for character in text
    )


def luhn_residue(text: str) -> int:
    """Return the Luhn sum of the digits in `text` modulo 10, which is 0 for a valid card number."""
    digits = [int(character) for character in reversed(text) if character.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


def iban_residue(text: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if it is valid."""
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4] if c != " ")) % 97


def _permute_email(found: re.Match, permute: Permute) -> str:
    address, _, tld = found[0].rpartition(".")
    return f"{_permute_characters(address, permute)}.{tld}"


def _permute_card_digits(found: re.Match, permute: Permute) -> str:
    """Permute a card number, preserving its first digit (the card network) and Luhn residue."""
    payload = found[0][0] + _permute_characters(found[0][1:-1], permute)
    return f"{payload}{(luhn_residue(found[0]) - luhn_residue(payload + '0')) % 10}"


def _permute_card(found: re.Match, permute: Permute) -> str | None:
    return _permute_card_digits(found, permute) if luhn_residue(found[0]) == 0 else None


def _permute_iban(found: re.Match, permute: Permute) -> str | None:
    if iban_residue(found[0]) != 1:
        return None
    country = found[0][:2]
    account = _permute_characters(found[0][4:], permute)
    return f"{country}{98 - iban_residue(f'{country}00{account}'):02d}{account}"


def _permute_phone(found: re.Match, permute: Permute) -> str:
    return (found["country"] or "") + _permute_characters(found["number"], permute)


def _permute_ipv4(found: re.Match, permute: Permute) -> str | None:
    parts = found[0].split(".")
    octets = [int(part) for part in parts]
    if max(octets) > 255:
        return None
    new_octets = _permute_choices(
        octets, [_OCTETS_BY_LENGTH[len(str(o)) - 1] for o in octets], permute
    )
    return ".".join(
        str(octet).zfill(len(part)) for octet, part in zip(new_octets, parts)
    )


def _permute_ssn(found: re.Match, permute: Permute) -> str | None:
    parts = [int(part) for part in found[0].split("-")]
    if not all(part in allowed for part, allowed in zip(parts, _SSN_PARTS)):
        return None
    return "{:03d}-{:02d}-{:04d}".format(*_permute_choices(parts, _SSN_PARTS, permute))


def _permute_date(found: re.Match, permute: Permute, min_day: int = 1) -> str | None:
    """Permute the day offset from `FIRST_DAY`, so a date's pseudonym is independent of format."""
    has_month_name = found["month"] in MONTHS
    month = MONTHS.index(found["month"]) + 1 if has_month_name else int(found["month"])
    try:
        date_value = date(int(found["year"]), month, int(found["day"]))
    except ValueError:
        return None
    if not FIRST_DAY <= date_value <= LAST_DAY or date_value.day < min_day:
        return None
    n_days = (LAST_DAY - FIRST_DAY).days + 1
    while True:
        date_value = FIRST_DAY + timedelta(
            permute((date_value - FIRST_DAY).days, n_days)
        )
        if date_value.day >= min_day:
            break

    width = 1 if has_month_name else min(len(found["day"]), len(found["month"]))
    fields = {
        "year": str(date_value.year),
        "month": (
            MONTHS[date_value.month - 1]
            if has_month_name
            else str(date_value.month).zfill(width)
        ),
        "day": str(date_value.day).zfill(width),
    }
    ordered_fields = (fields[name] for name in sorted(fields, key=found.start))
    return re.sub(r"\w+", lambda _: next(ordered_fields), found[0])


def _permute_day_first_date(found: re.Match, permute: Permute) -> str | None:
    """Permute a DD/MM/YYYY date, keeping the day above 12 so it cannot be parsed as MM/DD/YYYY."""
    return _permute_date(found, permute, min_day=13)


def _numeric_format(kind: str, pattern: str, rewrite: Callable) -> PiiFormat:
    """Build a format whose pattern does not match inside a longer number."""
    return PiiFormat(
        kind, re.compile(rf"(?<!\d)(?<!\d\.)(?:{pattern})(?!\.?\d)", re.ASCII), rewrite
    )


_YEAR = r"(?P<year>\d{4})"
_DAY = r"(?P<day>\d\d?)"
_MONTH = r"(?P<month>\d\d?)"
_MONTH_NAME = f"(?P<month>{'|'.join(MONTHS)})"
_CARD_PATTERN = r"\b(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})\b"
_EMAIL_PATTERN = r"(?<!\w)\w[\w.%+-]{0,253}+@(?:[\w-]{1,63}+\.){1,8}[^\W\d_]{2,63}"

# If several formats match at the same position, the first one that passes validation is used.
FORMATS = (
    PiiFormat("email", re.compile(_EMAIL_PATTERN), _permute_email),
    _numeric_format(
        "iban",
        r"\b[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b",
        _permute_iban,
    ),
    # Fallback: after a full final group, the pattern above also consumes a word such as "BIC".
    _numeric_format(
        "iban", r"\b[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}\b", _permute_iban
    ),
    _numeric_format("ipv4", r"\d{1,3}(?:\.\d{1,3}){3}", _permute_ipv4),
    _numeric_format("ssn", r"\d{3}-\d\d-\d{4}", _permute_ssn),
    _numeric_format("date", f"{_YEAR}[-/]{_MONTH}[-/]{_DAY}", _permute_date),
    _numeric_format("date", f"{_DAY}[.-]{_MONTH}[.-]{_YEAR}", _permute_date),
    _numeric_format("date", f"{_MONTH}/{_DAY}/{_YEAR}", _permute_date),
    _numeric_format("date", f"{_DAY}/{_MONTH}/{_YEAR}", _permute_day_first_date),
    _numeric_format("date", f"{_DAY} {_MONTH_NAME} {_YEAR}", _permute_date),
    _numeric_format("date", f"{_MONTH_NAME} {_DAY},? {_YEAR}", _permute_date),
    _numeric_format(
        "phone",
        r"(?P<country>\+1[ .-]?)?(?P<number>(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})",
        _permute_phone,
    ),
    _numeric_format(
        "phone",
        r"(?P<country>\+(?:\d{1,3}\b|\d))(?P<number>(?:[ ()-]{0,2}\d){7,14})",
        _permute_phone,
    ),
    _numeric_format("card", _CARD_PATTERN, _permute_card),
    _numeric_format("long_number", _CARD_PATTERN, _permute_card_digits),
)
