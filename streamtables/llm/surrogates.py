"""Generate surrogate values for PII that preserve its type, gender, script and format."""

import calendar
import datetime
import hashlib
import hmac
import ipaddress
import random
import re
import string
import unicodedata

from streamtables.llm.entities import (
    GIVEN_NAMES,
    STREET_WORDS,
    iban_remainder,
    luhn_remainder,
)

_NAME_POOLS = [names.lower().split() for names in GIVEN_NAMES.values()]
# Maps each known given name, lowercased, to all names of the same script and gender.
POOL_BY_NAME = {name: pool for pool in _NAME_POOLS for name in pool}
# Interchangeable letters: the vowels and consonants of the Latin, Cyrillic and Greek alphabets.
_LETTER_CLASSES = (
    "aeiou bcdfghjklmnprstvwz аеиоуя бвгдзклмнпрстфх αεηιου βγδκλμνπρτφχ".split()
)
# Gendered surname suffixes, followed by the suffixes used to generate female or male given names.
_SURNAME_SUFFIXES = """ova ov eva ev ska ski dóttir sson a o
    ова ов ева ев ина ин ская ский а я ος ου ης ας α η""".split()
_GIVEN_NAME_SUFFIXES = {
    ("LATIN", "female"): "ina",
    ("LATIN", "male"): "us",
    ("CYRILLIC", "female"): "ина",
    ("CYRILLIC", "male"): "ий",
    ("GREEK", "female"): "ία",
    ("GREEK", "male"): "ος",
}
_WORD_OR_NUMBER = re.compile(r"[^\W\d_]+|\d+")
_ADDRESS_PART = re.compile(rf"(?P<kind>{STREET_WORDS})|(?P<first_digit>\b[0-9])|.")
_DAY_OR_MONTH = re.compile(r"\b[0-9]{1,2}\b")
_NUMBER_KINDS = ("card", "device", "iban", "national_id", "phone")
# After this many collisions a format is considered exhausted, and each retry adds one character.
_FORMAT_PRESERVING_ATTEMPTS = 6
_DOCUMENTATION_NETWORK = ipaddress.IPv6Network("2001:db8::/32")


def propose_surrogate(
    key: bytes, kind: str, value: str, role: str, attempt: int
) -> str:
    """Generate a candidate surrogate for an entity value. It is unpredictable without `key`."""
    rng = _make_keyed_rng(key, kind, value, str(attempt))
    extra_chars = max(0, attempt - _FORMAT_PRESERVING_ATTEMPTS + 1)
    match kind:
        case "name":
            return _generate_name(key, value, role, rng, extra_chars)
        case "email":
            return _generate_email(
                key,
                value.replace("@", "0" * extra_chars + "@"),
                rng,
                by_name=not attempt,
            )
        case "card":
            body = value[0] + _randomize_characters(
                value[1:-1] + "0" * extra_chars, rng
            )
            return body + str(-luhn_remainder(f"{body}0") % 10)
        case "iban":
            account = _randomize_characters(value[4:] + "0" * extra_chars, rng)
            return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02}{account}"
        case "address":
            return _generate_address(value + value[-1] * extra_chars, rng)
        case "birth_date":
            return _generate_birth_date(key, datetime.date.fromisoformat(value))
        case "phone" | "national_id":
            return rng.choice("2345678") + _randomize_characters(
                "0" * extra_chars + value[1:], rng
            )
        case "ipv4" if not extra_chars:
            widths = [3 if attempt else len(octet) for octet in value.split(".")]
            return ".".join(
                str(rng.randrange(10 ** (n - 1), min(10**n, 255))) for n in widths
            )
        case "ipv4" | "ipv6":
            return str(_DOCUMENTATION_NETWORK[rng.getrandbits(96)])
    if set(value) <= set(string.hexdigits):
        digits = "".join(rng.choices("0123456789abcdef", k=len(value) + extra_chars))
        return digits.upper() if value.isupper() else digits
    return _randomize_characters(value + "0" * extra_chars, rng)


def render(kind: str, original: str, surrogate: str) -> str:
    """Format a surrogate to match the separators or capitalization of the original mention."""
    if kind in _NUMBER_KINDS:
        surrogate_chars = list(surrogate.upper() if original.isupper() else surrogate)
        output_chars = list(original)
        for i in reversed(range(len(output_chars))):
            if output_chars[i].isalnum() and surrogate_chars:
                output_chars[i] = surrogate_chars.pop()
        return "".join(surrogate_chars + output_chars)
    if kind == "secret":
        return surrogate
    if kind == "birth_date":
        original_parts = sorted(map(int, _DAY_OR_MONTH.findall(original)))
        replacements = dict(
            zip(original_parts, map(int, _DAY_OR_MONTH.findall(surrogate)))
        )
        return _DAY_OR_MONTH.sub(
            lambda m: str(replacements[int(m[0])]).zfill(len(m[0])), original
        )
    if original.isupper():
        return surrogate.upper()
    if kind == "name":
        return surrogate.title()
    template = original.ljust(len(surrogate))
    return "".join(
        new.upper() if old.isupper() else new for old, new in zip(template, surrogate)
    )


def _generate_email(key: bytes, address: str, rng: random.Random, by_name: bool) -> str:
    """Generate a surrogate email address. A given domain always maps to the same surrogate.

    If `by_name` is set, words in the local part get the same surrogates as they would as names.
    """

    def replace_part(part: re.Match) -> str:
        if by_name and part[0].isalpha():
            return propose_surrogate(key, "name", part[0], "family", attempt=0)
        return _randomize_characters(part[0], rng)

    local_part, domain = address.split("@")
    host, tld = domain.rsplit(".", 1)
    host = _randomize_characters(host, _make_keyed_rng(key, "domain", domain))
    return f"{_WORD_OR_NUMBER.sub(replace_part, local_part)}@{host}.{tld}"


def _generate_address(address: str, rng: random.Random) -> str:
    """Generate a surrogate address, preserving street types such as "rue de la" or "straße".

    The house number never starts with 0.
    """

    def replace_part(part: re.Match) -> str:
        if part["first_digit"]:
            return rng.choice("123456789")
        return part["kind"] or _randomize_characters(part[0], rng)

    return _ADDRESS_PART.sub(replace_part, address)


def _generate_birth_date(key: bytes, date: datetime.date) -> str:
    """Return another date in the same year that is valid in the same day/month orderings."""

    def classify_date(month: int, day: int) -> tuple[bool, bool]:
        return day > 12, day == month

    candidates = [
        datetime.date(date.year, month, day).isoformat()
        for month in range(1, 13)
        for day in range(month, calendar.monthrange(date.year, month)[1] + 1)
        if classify_date(month, day) == classify_date(date.month, date.day)
    ]
    return _next_in_keyed_order(key, date.isoformat(), candidates)


def _next_in_keyed_order(key: bytes, value: str, pool: list[str]) -> str:
    """Map a value to its cyclic neighbour in the HMAC-sorted pool, so no two values collide."""
    sorted_pool = sorted(
        pool, key=lambda item: hmac.digest(key, item.encode(), hashlib.sha256)
    )
    return sorted_pool[sorted_pool.index(value) - 1]


def _generate_name(
    key: bytes, value: str, role: str, rng: random.Random, extra_chars: int
) -> str:
    """Replace a known name with another from its pool, or generate one if the name is unknown."""
    if pool := POOL_BY_NAME.get(value):
        return _next_in_keyed_order(key, value, pool)
    stem = value[:4]
    suffix = _GIVEN_NAME_SUFFIXES.get((_unicode_script(value[0]), role))
    if not suffix:
        suffix = next((s for s in _SURNAME_SUFFIXES if value[2:].endswith(s)), "")
        stem = value.removesuffix(suffix)
    while (
        name := _randomize_characters(stem + (stem * extra_chars)[:extra_chars], rng)
        + suffix
    ) in POOL_BY_NAME:
        continue
    return name


def _randomize_characters(template: str, rng: random.Random) -> str:
    """Replace digits with random digits, and letters with similar ones of the same script and case."""
    return "".join(rng.choice(_similar_characters(char)) for char in template)


def _similar_characters(char: str) -> str:
    if char in string.digits:
        return string.digits
    if not char.isalnum():
        return char
    base = unicodedata.normalize("NFD", char.lower())[0]
    for letters in _LETTER_CLASSES:
        if base in letters or (base in "qxy" and "z" in letters):
            return letters.upper() if char.isupper() else letters
    nearby_chars = map(chr, range(ord(char) & ~0x7F, (ord(char) | 0x7F) + 1))
    return "".join(
        other
        for other in nearby_chars
        if _script_and_category(other) == _script_and_category(char)
    )


def _script_and_category(char: str) -> tuple[str, str]:
    return _unicode_script(char), unicodedata.category(char)


def _unicode_script(char: str) -> str:
    return unicodedata.name(char, "").partition(" ")[0]


def _make_keyed_rng(key: bytes, *seed_parts: str) -> random.Random:
    return random.Random(
        hmac.digest(key, "\0".join(seed_parts).encode(), hashlib.sha256)
    )
