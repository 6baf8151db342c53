"""Detect personally identifiable information (PII) and secrets in text."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from stockcurves.llm.persons import PERSON_PREFILTER, Names, any_of, find_names

# Street types, grouped by position in the address, and particles that link them to the street name.
STREETS_AFTER_NAME = "Ave Avenue Blvd Boulevard Lane Rd Road St Street Terrace".split()
STREETS_AFTER_NUMBER = "allée avenue boulevard chemin impasse quai rue".split()
STREETS_BEFORE_NAME = "Avenida Calle Paseo Plaza проспект улица".split()
STREET_ENDINGS = "allee gasse platz str. strasse straße weg".split()
STREET_PARTICLES = "de del des du la las le los".split()

# Labels that precede a phone number. A labelled number matches without a country code.
PHONE_LABELS = (
    "fax mobile phone tel telefon telephone teléfono téléphone тел телефон".split()
)

# Country calling codes: 1, 7, the two-digit codes, otherwise three digits. The set is prefix-free.
_COUNTRY_CODE = (
    r"\+(?>[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})"
    r"[ .-]?(?:\(0\) ?)?"
)
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_HEX_GROUP = r"[0-9a-fA-F]{1,4}"
_KEY_PREFIXES = r"AIza|AKIA|ASIA|gh[opsu]_|github_pat_|glpat-|xox[abp]-|[sr]k_live_|sk-"
_DATE = r"(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}[./][0-9]{2}[./][0-9]{4})"
_HOUSE = "[1-9][0-9]{0,3}[A-Za-z]?"
_STREET_NAME = r"[A-ZÀ-ÞА-Я][^\W\d_]{1,30}(?:[ -][A-ZÀ-ÞА-Я][^\W\d_]{1,30}){0,2}"
_STREET_NAME_WITH_PARTICLES = f"(?:{any_of(STREET_PARTICLES)} ){{0,2}}{_STREET_NAME}"

# Each capture group is the span to replace. Earlier patterns take precedence when matches overlap.
_PATTERNS = [
    (kind, re.compile(pattern))
    for kind, pattern in [
        ("secret", r"://[^\s:/@]{0,64}:([^\s/@]{1,256})@"),
        (
            "email",
            r"(?<![\w.%+-])([\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24})\b",
        ),
        ("secret", r"(?<![\w-])eyJ([\w-]{8,}\.[\w-]{8,}\.[\w-]{8,})"),
        ("secret", rf"\b(?:{_KEY_PREFIXES})([A-Za-z0-9_-]{{16,}})"),
        ("secret", r"\bBearer ([A-Za-z0-9._~+/-]{19,}[A-Za-z0-9])"),
        (
            "secret",
            r"(?i:password|passwd|secret|token|api[_-]?key)[\"']? ?[=:] ?[\"']?"
            r"(?=[^\s\"']{0,64}[0-9]|[^\s\"']{16})([^\s\"']{5,}[^\s\"'.,;)])",
        ),
        ("iban", r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"),
        ("card", r"(?<![\w+])(?<![0-9]\.)([2-6][0-9]{12,18})\b"),
        (
            "card",
            r"\b([2-6][0-9]{3}(?:(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5}))\b",
        ),
        ("ipv4", rf"(?<!\w)(?<![0-9]\.)({_OCTET}(?:\.{_OCTET}){{3}})(?!\w|\.[0-9])"),
        ("ipv6", rf"(?<![\w:])((?:{_HEX_GROUP}:){{7}}{_HEX_GROUP})(?![\w:])"),
        (
            "ipv6",
            rf"(?<![\w:])(?=2\w{{3}}:)((?:{_HEX_GROUP}:){{1,6}}(?::{_HEX_GROUP})+)\b",
        ),
        ("mac", r"(?<![\w:-])((?:[0-9a-fA-F]{2}[:-]){5}[0-9a-fA-F]{2})(?![\w:-])"),
        ("national_id", r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])"),
        (
            "phone",
            r"(?<!\w)((?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4})(?!\w|-[0-9])",
        ),
        (
            "phone",
            rf"(?<![\w+])(?!\+[0-9]+\.[0-9]++(?!\.[0-9])){_COUNTRY_CODE}"
            r"((?:\([0-9]{1,4}\)|[0-9])(?:[ .-]?[0-9]){6,11})\b",
        ),
        (
            "phone",
            rf"\b(?i:{any_of(PHONE_LABELS)})\.?:? (?!{_DATE}(?![./-]?[0-9]))"
            r"(\(?[0-9]{2,5}\)?(?:[ ./-]?[0-9]){5,10})\b",
        ),
        (
            "address",
            rf"\b({_HOUSE} {_STREET_NAME} {any_of(STREETS_AFTER_NAME)}"
            rf"|{_HOUSE},? {any_of(STREETS_AFTER_NUMBER)} {_STREET_NAME_WITH_PARTICLES}"
            rf"|{any_of(STREETS_BEFORE_NAME)} {_STREET_NAME_WITH_PARTICLES},? {_HOUSE}"
            rf"|[A-ZÄÖÜ][a-zäöüß]{{2,30}}{any_of(STREET_ENDINGS)} {_HOUSE})\b(?![.:-][0-9])",
        ),
    ]
]

_PRIVATE_KEY = re.compile(
    r"PRIVATE KEY-----\s*+([A-Za-z0-9+/]{16,}+=*+(?:\s++[A-Za-z0-9+/=]++)*+)\s*+-----END"
)

# Cheap prefilters: any text that matches the patterns above also passes these.
_PATTERN_PREFILTER = re.compile(rf"[0-9@=:]|{_KEY_PREFIXES}|eyJ|Bearer ")
ENTITY_PREFILTER = f"{_PATTERN_PREFILTER.pattern}|{PERSON_PREFILTER}|PRIVATE KEY"


class Mention(NamedTuple):
    """An entity mention spanning code points ``start`` to ``end`` (exclusive).

    Mentions of the same entity share ``kind`` and ``value``.
    """

    start: int
    end: int
    kind: str
    value: str


def find_mentions(text: str, names: Names | None = None) -> list[Mention]:
    """Return non-overlapping mentions in text order. ``names`` defaults to ``find_names(text)``."""
    names = names or find_names(text)
    name_spans = [
        (start, end, names.kinds[text[start:end].lower()]) for start, end in names.spans
    ]
    covered, mentions = bytearray(len(text)), []
    for start, end, kind in [*_find_pattern_spans(text), *name_spans]:
        value = canonicalize(kind, text[start:end])
        if _is_valid(kind, value) and covered.find(1, start, end) < 0:
            covered[start:end] = b"\1" * (end - start)
            mentions.append(Mention(start, end, kind, value))
    return sorted(mentions)


def canonicalize(kind: str, raw_value: str) -> str:
    """Return an entity's canonical form, independent of formatting.

    The trunk prefix is stripped from phone numbers because it is only used for domestic calls.
    """
    if kind in ("card", "iban", "national_id", "phone"):
        return "".join(filter(str.isalnum, raw_value)).removeprefix(
            "0" if kind == "phone" else ""
        )
    if kind == "mac":
        return raw_value.lower().replace("-", ":")
    return raw_value if kind == "secret" else raw_value.lower()


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a card number with a valid check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for an IBAN with valid check digits."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _is_valid(kind: str, value: str) -> bool:
    if kind == "card":
        return luhn_remainder(value) == 0
    if kind == "secret":
        return any(map(str.isalnum, value))
    return kind != "iban" or iban_remainder(value) == 1


def _find_pattern_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield ``(start, end, kind)`` for each regex match.

    Only private keys can span lines. Other patterns run only on lines that pass the prefilter.
    """
    for match in _PRIVATE_KEY.finditer(text):
        yield *match.span(1), "secret"
    line_end = 0
    while hit := _PATTERN_PREFILTER.search(text, line_end):
        line_start = text.rfind("\n", 0, hit.start()) + 1
        line_end = text.find("\n", hit.start())
        line_end = len(text) if line_end < 0 else line_end
        for kind, pattern in _PATTERNS:
            for match in pattern.finditer(text, line_start, line_end):
                yield *match.span(1), kind
