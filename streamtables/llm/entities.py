"""Detect PII in text: contact details, account numbers, birth dates, secrets and names."""

import bisect
import datetime
import ipaddress
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from streamtables.llm.arrays import to_python_strings

# Given names by script and gender. Names that are also common words are excluded.
GIVEN_NAMES = {
    (
        "LATIN",
        "female",
    ): """Alice Amanda Angela Anna Barbara Brigitte Camille Carmen Catherine
        Charlotte Claudia Deborah Elena Elizabeth Emily Emma Fatima Francesca Helga Ingrid Isabel
        Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucia Margaret Maria Marie Mary Michelle
        Monika Nathalie Olivia Patricia Priya Rebecca Sabine Sarah Sofia Sophie Susan Ursula""",
    (
        "LATIN",
        "male",
    ): """Ahmed Alejandro Andrew Anthony Antonio Brian Carlos Charles Christopher
        Daniel David Diego Dieter Edward Francisco George Giovanni Hans Jacques James Javier John
        Joseph Juan Jürgen Kevin Klaus Luis Manuel Matthew Michael Miguel Mohammed Nicolas Paul
        Peter Philippe Pierre Rajesh Richard Robert Stefan Steven Thomas William Wolfgang""",
    (
        "CYRILLIC",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "CYRILLIC",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Павел Сергей",
    ("GREEK", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Ιωάννα Μαρία",
    ("GREEK", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
}
# Honorifics, keyed by the gender they imply.
_TITLES = {
    "female": "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Srta Госпожа Κυρία",
    "male": "Mr Sir Herr Monsieur Señor Sr Господин Κύριος",
    "unknown": "Dr Prof",
}
# Self-introductions and form field labels that precede a name.
_NAME_INTRO_PATTERN = (
    "(?i:my name is|mein name ist|ich heiße|je m['’]appelle|me llamo|mi nombre es|меня зовут"
    "|(?:(?:full|first|last|given|family) name|surname|vorname|nachname|prénom|apellidos?):)"
)
# Words that indicate a role-based email address rather than a personal one.
_ROLE_MAILBOX_WORDS = frozenset(
    "admin contact customer desk help info news office press sales service support team".split()
)
_GENDER_OF_TITLE = {
    title: gender for gender, titles in _TITLES.items() for title in titles.split()
}
_ANY_TITLE = "|".join(_GENDER_OF_TITLE)
_ANY_GIVEN_NAME = "|".join(" ".join(GIVEN_NAMES.values()).split())
_NAME_WORD = r"(?:\p{Lu}['’])?(?:\p{Lu}[\p{Ll}\pM]++)++(?:-\p{Lu}[\p{Ll}\pM]++)?"
# Family name particles. These are not replaced.
_PARTICLE = "(?:van(?: de[nr]?)?|von(?: der)?|de(?: la| l[ao]s)?|del|d[aiu]|dos)"
_FULL_NAME = regex.compile(
    rf"\b(?:(?P<title>{_ANY_TITLE})\.?(?: (?:Dr|Prof)\b\.?)*+"
    rf"(?: (?P<part>{_ANY_GIVEN_NAME})(?= {_PARTICLE} ))?|(?P<part>{_ANY_GIVEN_NAME})"
    rf"|{_NAME_INTRO_PATTERN}(?! (?:{_ANY_TITLE})\b)(?: (?P<part>{_NAME_WORD}))?)"
    rf"(?: \p{{Lu}}\.)*+(?: {_PARTICLE})?(?: (?P<part>{_NAME_WORD})){{1,2}}\b"
)
_NAME_PAIR = regex.compile(rf"\b({_NAME_WORD})(?=(?: \p{{Lu}}\.)? ({_NAME_WORD})\b)")
_LETTERS = regex.compile(r"\pL+")
_CAPITALISED = regex.compile(rf"\b(?:{_NAME_WORD}|\p{{Lu}}{{2,}})\b")
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_SECRET_WORD = r"(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)"
_KEY_PREFIX = r"AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abps]-|[sp]k_live_|sk-"
# Street types: after the name (English), joined to it (German) or before it (French, Spanish).
_STREET_TYPE = r"(?:Street|Road|Avenue|Lane|Drive|Boulevard|St|Rd|Ave|Blvd)\b"
_STREET_SUFFIX = r"(?i:straße|strasse|str\.|gasse|allee)"
_STREET_PREFIX = (
    r"\b(?i:rue|avenue|boulevard|impasse|allée|quai|calle|avenida|paseo|plaza) "
    r"(?:(?:de|del|des|du|la|las|los) |[dl]['’]){0,2}"
)
_HOUSE_NUMBER = "[1-9][0-9]{0,2}[a-z]?"
STREET_WORDS = rf"(?:er )?{_STREET_SUFFIX} |{_STREET_PREFIX}"
# Phrases that precede a date of birth.
_BIRTH_DATE_PREFIX = (
    r"\b(?i:born(?: on)?|date of birth|birth ?date|dob|geboren am|geburtsdatum|née? le"
    r"|date de naissance|nacid[oa] el|fecha de nacimiento):? "
)


class Mention(NamedTuple):
    """An entity mention at characters `[start, end)`, with `value` normalized across spellings.

    `role` is "family" for a family name, or the gender for a given name.
    """

    start: int
    end: int
    kind: str
    value: str
    role: str = ""


def luhn_remainder(digits: str) -> int:
    """Return the Luhn sum mod 10, which is 0 for a card number with a valid check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 remainder, which is 1 for an IBAN with valid check digits."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _compact(found: str) -> str:
    return "".join(filter(str.isalnum, found))


def _normalize_secret(found: str) -> str | None:
    return found if _compact(found) else None


def _normalize_mac_address(found: str) -> str | None:
    """Normalize a MAC. Reject hyphenated decimal pairs as likely timestamps or lottery numbers."""
    digits = _compact(found).lower()
    return None if digits.isdigit() and "-" in found else digits


def _normalize_card_number(found: str) -> str | None:
    """Return the digits of a valid card number. Any 16 digits are accepted, to allow for typos."""
    digits = _compact(found)
    is_valid = digits[0] in "3456" and luhn_remainder(digits) == 0
    return digits if is_valid or len(digits) == 16 else None


def _normalize_iban(found: str) -> str | None:
    return _compact(found) if iban_remainder(_compact(found)) == 1 else None


def _normalize_phone(found: str) -> str | None:
    digits = _compact(found).lstrip("0")
    return digits if 7 <= len(digits) <= 12 else None


def _normalize_ipv6(found: str) -> str | None:
    try:
        return str(ipaddress.IPv6Address(found)) if len(_compact(found)) >= 5 else None
    except ValueError:
        return None


def _normalize_birth_date(found: str) -> str | None:
    """Normalize to ISO format. Day/month order is ambiguous, so use the smaller as the month."""
    month, day, year = sorted(map(int, regex.findall("[0-9]+", found)))
    try:
        return datetime.date(year, month, day).isoformat()
    except ValueError:
        return None


class _Detector(NamedTuple):
    """A PII rule: `hint` is a cheap Arrow prefilter; `pattern` captures the entity as group 1."""

    kind: str
    hint: str
    pattern: str
    value_of: Callable[[str], str | None]


# Earlier detectors take precedence when matches overlap.
_DETECTORS = (
    _Detector(
        "secret",
        "PRIVATE KEY-----",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+((?:\s*+[A-Za-z0-9+/=]++)++)",
        _normalize_secret,
    ),
    _Detector(
        "secret",
        "://[^ /]*:[^ /]*@",
        r"://[^\s/:@]{0,64}+:([^\s/@\pC]{1,256}+)@",
        _normalize_secret,
    ),
    _Detector(
        "email",
        "@",
        r"(?<![\w+-])(\w[\w.+-]{0,63}+@(?:[^\W_][\w-]{0,62}+\.){1,8}\pL{2,24})(?![^\W_])",
        str.lower,
    ),
    _Detector(
        "secret", _KEY_PREFIX, rf"\b(?:{_KEY_PREFIX})((?![a-z-]+\b)[\w-]{{16,}})", str
    ),
    _Detector(
        "secret",
        _SECRET_WORD,
        rf"""{_SECRET_WORD}["']?[ \t]*[:=][ \t]*"""
        r"""(?|["']([^\s"'\pC]{6,})["']|((?=[^\s"',;]{0,99}\d)[^\s"',;\pC]{5,}[\w=]))""",
        _normalize_secret,
    ),
    # A JWT header only identifies the algorithm, so it is excluded from the capture group.
    _Detector(
        "secret",
        "eyJ|Bearer ",
        r"(?<![\w-])(?|(?:Bearer )?eyJ[\w-]++\.eyJ([\w-]++\.[\w-]++)"
        r"|Bearer ((?=[\w.~+/-]{0,99}\d)[\w.~+/-]{15,}\w))",
        _normalize_secret,
    ),
    _Detector(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        _normalize_iban,
    ),
    _Detector(
        "card",
        "[0-9]{4}[ -]?[0-9]{4}",
        r"(?<![\w+]|\d\.)([0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\2[0-9]{4}\2[0-9]{4}"
        r"|[0-9]{4}([ -])[0-9]{6}\3[0-9]{5})(?!\w|\.\d)",
        _normalize_card_number,
    ),
    _Detector(
        "ipv4",
        r"[0-9]\.[0-9]+\.[0-9]",
        rf"(?<!\w|\d\.)((?:{_OCTET}\.){{3}}{_OCTET})(?!\w|\.\d)",
        str,
    ),
    _Detector(
        "device",
        "[0-9a-fA-F]{2}([:-][0-9a-fA-F]{2}){5}",
        r"(?<!\w|\w[:-])([0-9a-fA-F]{2}([:-])(?:[0-9a-fA-F]{2}\2){4}[0-9a-fA-F]{2})(?![:-]?\w)",
        _normalize_mac_address,
    ),
    _Detector(
        "ipv6",
        ":[0-9a-fA-F]*:",
        r"(?<![\w:])((?=[a-fA-F:]{0,39}\d)(?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{1,4})(?![\w:])",
        _normalize_ipv6,
    ),
    _Detector(
        "national_id",
        "[0-9]-[0-9]{2}-",
        r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])",
        _compact,
    ),
    _Detector(
        "birth_date",
        "[0-9][./-][0-9]{1,2}[./-][0-9]{2}",
        rf"{_BIRTH_DATE_PREFIX}([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|(?:[0-9]{{1,2}}[./-]){{2}}[0-9]{{4}})\b",
        _normalize_birth_date,
    ),
    # The country code and trunk prefix 0 are not PII, so they are excluded from the capture group.
    _Detector(
        "phone",
        r"[0-9]{3}[ .-][0-9]{4}",
        r"(?<![\w.+]|\d{2}-)((?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})(?!\w|[.-]\d)",
        _normalize_phone,
    ),
    _Detector(
        "phone",
        r"\+[0-9]",
        r"(?<![\w+])\+(?:[0-9]{1,3}[ .-]|[17]|[0-9]{2})(?:\(0\) ?)?"
        r"((?:\([0-9]{1,4}\) ?)?[0-9](?:[ .-]?[0-9]){4,11})(?!\w|[.-]\d)",
        _normalize_phone,
    ),
    _Detector(
        "phone",
        r"[0-9]{2}[ /-][0-9]{4}",
        r"(?<![\w.-])(?|0([1-9][0-9]{1,3}[ /-][0-9]{4}(?: ?[0-9]{2,4}))"
        r"|([2-9][0-9]{2}-[0-9]{4})(?<!0-..00))(?!\w|[.-]\d)",
        _normalize_phone,
    ),
    _Detector(
        "phone",
        "0[1-9]([ .][0-9]{2}){4}",
        r"(?<![\w.-]|\d )0([1-9]([ .])(?:[0-9]{2}\2){3}[0-9]{2})(?!\w|[ .-]\d)",
        _normalize_phone,
    ),
    _Detector(
        "address",
        rf"[0-9] \p{{Lu}}.* {_STREET_TYPE}",
        rf"\b([0-9]{{1,5}}(?: {_NAME_WORD}){{1,2}}) {_STREET_TYPE}",
        str.lower,
    ),
    _Detector(
        "address",
        rf"{_STREET_SUFFIX} [0-9]",
        rf"\b((?:(?:\p{{Lu}}\p{{Ll}}{{1,30}}+-){{1,4}}|\p{{Lu}}\p{{Ll}}{{4,30}}er (?=\p{{Lu}})"
        rf"(?<!Dieser )|\p{{Lu}}\p{{Ll}}{{2,30}}?){_STREET_SUFFIX} {_HOUSE_NUMBER})\b",
        str.lower,
    ),
    _Detector(
        "address",
        rf"{_STREET_PREFIX}\p{{Lu}}",
        rf"\b({_HOUSE_NUMBER},? {_STREET_PREFIX}{_NAME_WORD}(?: {_NAME_WORD})?"
        rf"|{_STREET_PREFIX}{_NAME_WORD}(?: {_NAME_WORD})?,? {_HOUSE_NUMBER})\b",
        str.lower,
    ),
)
_NAME_HINT = rf"(?:(?:{_ANY_TITLE})\.?|{_ANY_GIVEN_NAME}|{_NAME_INTRO_PATTERN})(?: {_PARTICLE})? \p{{Lu}}|@"


def find_mentions(texts: pa.Array) -> list[list[Mention]]:
    """Return sorted, non-overlapping mentions for each text. A null text yields an empty list."""
    mentions: list[list[Mention]] = [[] for _ in range(len(texts))]
    for kind, hint, pattern, normalize in _DETECTORS:
        iter_matches = regex.compile(pattern).finditer
        for row, text in _prefilter_texts(texts, hint):
            for match in iter_matches(text):
                if value := normalize(match[1]):
                    _insert_if_no_overlap(
                        mentions[row], Mention(*match.span(1), kind, value)
                    )
    for row, text in _prefilter_texts(texts, _NAME_HINT):
        emails = [mention.value for mention in mentions[row] if mention.kind == "email"]
        for mention in _find_name_mentions(text, emails):
            _insert_if_no_overlap(mentions[row], mention)
    return mentions


def _prefilter_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    indices = np.flatnonzero(pc.match_substring_regex(texts, pattern).fill_null(False))
    return zip(
        indices.tolist(),
        to_python_strings(texts.take(indices), errors="surrogateescape"),
    )


def _find_name_mentions(text: str, emails: list[str]) -> Iterator[Mention]:
    """Yield names identified by a title, an introduction, a known given name or a matching email.

    Once a name is identified, its parts are matched throughout the text.
    """
    roles = {}
    for match in _FULL_NAME.finditer(text):
        *given, family = (part.lower() for part in match.captures("part"))
        roles |= dict.fromkeys(given, _GENDER_OF_TITLE.get(match["title"], "unknown"))
        roles.setdefault(family, "family")
    for given, family in _find_names_matching_emails(text, emails):
        roles.setdefault(given, "unknown")
        roles.setdefault(family, "family")
    for match in _CAPITALISED.finditer(text) if roles else ():
        if role := roles.get(match[0].lower()):
            yield Mention(*match.span(), "name", match[0].lower(), role)


def _find_names_matching_emails(
    text: str, emails: list[str]
) -> Iterator[tuple[str, str]]:
    """Find capitalized word pairs that match an email, such as ann.lee@, lee_ann@ or alee7@."""
    local_parts = {
        "".join(_LETTERS.findall(email.partition("@")[0])) for email in emails
    }
    for match in _NAME_PAIR.finditer(text) if local_parts else ():
        names = match[1].lower(), match[2].lower()
        given, family = map(_compact, names)
        candidates = given + family, family + given, given[0] + family
        if _ROLE_MAILBOX_WORDS.isdisjoint(names) and not local_parts.isdisjoint(
            candidates
        ):
            yield names


def _insert_if_no_overlap(mentions: list[Mention], candidate: Mention) -> None:
    index = bisect.bisect_left(mentions, candidate)
    neighbours = mentions[max(index - 1, 0) : index + 1]
    if all(
        other.end <= candidate.start or candidate.end <= other.start
        for other in neighbours
    ):
        mentions.insert(index, candidate)
