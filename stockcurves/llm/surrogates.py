"""Generate synthetic surrogates for PII entities from a secret key.

A surrogate is determined by the key, the entity and the attempt number, so all tasks produce the
same value without coordination. Later attempts produce longer values, so that even a format with
few possible values always has an unused one.
"""

import hashlib
import hmac
import re
import unicodedata
from collections.abc import Sequence
from itertools import zip_longest
from typing import NamedTuple

from stockcurves.llm.entities import (
    STREET_ENDINGS,
    STREET_PARTICLES,
    STREETS_AFTER_NAME,
    STREETS_AFTER_NUMBER,
    STREETS_BEFORE_NAME,
    iban_remainder,
    luhn_remainder,
)
from stockcurves.llm.persons import CHINESE_FAMILY_NAMES, NAME_KINDS, any_of

ATTEMPTS_PER_LENGTH = 4

_DIGITS, _HEX_LETTERS = "0123456789", "abcdef"

# A ``functools.cache`` function could not be unpickled on executors that lack this package.
_SIMILAR_LETTERS: dict[str, Sequence[str]] = {}

_STREET_WORDS = (
    STREETS_AFTER_NAME + STREETS_AFTER_NUMBER + STREETS_BEFORE_NAME + STREET_PARTICLES
)
_ADDRESS_PART = re.compile(
    rf"\b(?:(?P<house>[0-9]+)|(?!{any_of(_STREET_WORDS)}\b)\w+?(?={any_of(STREET_ENDINGS)} |\b))",
    re.IGNORECASE,
)


class Script(NamedTuple):
    """A writing system's letters for building syllables and suffixes for each kind of name."""

    consonants: str
    vowels: str
    female_name: str
    male_name: str
    given_name: str
    family_name: str
    female_family_name: str


SCRIPTS = {
    "LATIN": Script(
        consonants="bcdfghjklmnprstvz",
        vowels="aeiou",
        female_name="na lia ra tte",
        male_name="ro mund rik nus",
        given_name="n sey ley",
        family_name="son ner ton rez",
        female_family_name="",
    ),
    "CYRILLIC": Script(
        consonants="бвгдзклмнпрст",
        vowels="аеиоу",
        female_name="на лия мила",
        male_name="мир слав н",
        given_name="ли ни",
        family_name="ров лев нин ский",
        female_family_name="рова лева нина ская",
    ),
    "GREEK": Script(
        consonants="βγδθκλμνπρστ",
        vowels="αεηιο",
        female_name="νία ρίνα λένη",
        male_name="νος λης ρας",
        given_name="λι νι",
        family_name="δάκης πουλος",
        female_family_name="δάκη πούλου",
    ),
    "ARABIC": Script(
        consonants="بتجحدرزسفقكلمن",
        vowels="اوي",
        female_name="نة رة مى",
        male_name="د ر م",
        given_name="ن س",
        family_name="ني ري وي",
        female_family_name="",
    ),
}

# Characters that are common in each kind of Chinese name.
CHINESE_CHARACTERS = {
    "female_name": "芳娜敏静丽艳娟霞玲婷",
    "male_name": "伟强磊军勇杰涛超刚峰",
    "given_name": "华平文宁晨安嘉雨",
    "family_name": CHINESE_FAMILY_NAMES,
}

# Feminine family name suffixes, for the scripts that have them.
_FEMALE_FAMILY_ENDINGS = ("а", "я", "α", "ά", "η", "ή", "ου", "ού")


class _KeyedRandom:
    """A deterministic pseudorandom generator whose output is unpredictable without the key."""

    def __init__(self, key: bytes, *seed_parts: object):
        self._state = hmac.digest(
            key, "\0".join(map(str, seed_parts)).encode(), "sha256"
        )

    def pick(self, options: Sequence):
        self._state = hashlib.sha256(self._state).digest()
        return options[int.from_bytes(self._state[:8]) % len(options)]


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """Generate a surrogate for the canonical ``value`` that is canonical and valid for ``kind``.

    Preserves a name's script and gender, a card's first digit, an IBAN's country and an address's
    street type. Emails keep their top-level domain, and those that share a domain still share one.
    """
    rng = _KeyedRandom(key, kind, value, attempt)
    extra_length = attempt // ATTEMPTS_PER_LENGTH
    if kind in NAME_KINDS:
        return _generate_name(rng, kind, value, extra_length)
    if kind == "address":
        return _generate_address(rng, value, extra_length)
    if kind == "ipv4":
        widths = [0 if extra_length else len(octet) for octet in value.split(".")]
        octet_ranges = [range(1, 255), range(1, 10), range(10, 100), range(100, 224)]
        return ".".join(str(rng.pick(octet_ranges[width])) for width in widths)
    if kind == "ipv6":
        return value[0] + _randomize_characters(rng, value[1:])
    if kind == "email":
        user, domain = value.split("@")
        site, tld = domain.rsplit(".", 1)
        site = _randomize_characters(_KeyedRandom(key, "domain", domain), site)
        return f"{_randomize_characters(rng, user + '0' * extra_length)}@{site}.{tld}"
    value += "0" * extra_length
    if kind == "card":
        payload = value[0] + _randomize_characters(rng, value[1:-1])
        return payload + str(-luhn_remainder(payload + "0") % 10)
    if kind == "iban":
        country = value[:2]
        account = _randomize_characters(rng, value[4:])
        return f"{country}{98 - iban_remainder(f'{country}00{account}'):02d}{account}"
    if kind in ("phone", "national_id"):
        return (
            "0" if value[0] == "0" else rng.pick("2345678")
        ) + _randomize_characters(rng, value[1:])
    return _randomize_characters(rng, value)


def match_format(original: str, kind: str, stand_in: str) -> str:
    """Format a canonical surrogate to match the case and separators of the original mention."""
    if kind in NAME_KINDS:
        if original.islower():
            return stand_in
        return stand_in.upper() if original.isupper() else stand_in.title()
    if kind in ("ipv4", "secret"):
        return stand_in
    if kind == "mac":
        return _match_case(original, stand_in.replace(":", original[2]))
    if kind in ("address", "email", "ipv6"):
        return " ".join(map(_match_case, original.split(" "), stand_in.split(" ")))
    has_trunk_prefix = kind == "phone" and original.lstrip("(").startswith("0")
    new_chars = iter("0" * has_trunk_prefix + stand_in)
    return "".join(
        [*(next(new_chars) if old.isalnum() else old for old in original), *new_chars]
    )


def _match_case(original: str, stand_in: str) -> str:
    pairs = zip_longest(original, stand_in, fillvalue="")
    return "".join(new.upper() if old.isupper() else new for old, new in pairs)


def _generate_address(rng: _KeyedRandom, value: str, extra_length: int) -> str:
    def replace(match: re.Match) -> str:
        if match["house"]:
            return rng.pick(_DIGITS[1:]) + _randomize_characters(
                rng, match[0][1:] + "0" * extra_length
            )
        return "".join(rng.pick(_cached_similar_letters(letter)) for letter in match[0])

    return _ADDRESS_PART.sub(replace, value)


def _generate_name(rng: _KeyedRandom, kind: str, value: str, extra_length: int) -> str:
    if unicodedata.name(value[0], "").startswith("CJK"):
        return "".join(
            rng.pick(CHINESE_CHARACTERS[kind]) for _ in range(len(value) + extra_length)
        )
    if not (script := _detect_script(value[0])):
        return _randomize_characters(rng, value + value[-1] * extra_length)
    suffixes = getattr(script, kind)
    if kind == "family_name" and value.endswith(_FEMALE_FAMILY_ENDINGS):
        suffixes = script.female_family_name or suffixes

    def generate_part() -> str:
        letters = [script.consonants, script.vowels] * (2 + extra_length)
        return "".join(map(rng.pick, [*letters, suffixes.split()]))

    return "-".join(generate_part() for _ in value.split("-"))


def _randomize_characters(rng: _KeyedRandom, text: str) -> str:
    """Randomize each digit and letter, preserving script and case. Hex input stays valid hex."""
    is_hex = all(letter in _HEX_LETTERS for letter in filter(str.isalpha, text.lower()))

    def replace(old: str) -> str:
        if not old.isalnum():
            return old
        if old in _DIGITS:
            return rng.pick(_DIGITS)
        new = rng.pick(
            _HEX_LETTERS if is_hex and old.isalpha() else _cached_similar_letters(old)
        )
        return new.upper() if old.isupper() else new

    return "".join(map(replace, text))


def _cached_similar_letters(letter: str) -> Sequence[str]:
    if letter not in _SIMILAR_LETTERS:
        _SIMILAR_LETTERS[letter] = _find_similar_letters(letter)
    return _SIMILAR_LETTERS[letter]


def _find_similar_letters(letter: str) -> Sequence[str]:
    """Return the vowels or consonants of the letter's script, keeping its accent where possible."""
    if script := _detect_script(letter):
        base, *accents = unicodedata.normalize("NFD", letter.lower())
        unaccented = script.vowels if base in script.vowels else script.consonants
        accented = (
            unicodedata.normalize("NFC", "".join([char, *accents]))
            for char in unaccented
        )
        return [char for char in accented if len(char) == 1] or unaccented
    nearby_chars = map(chr, range(ord(letter) & ~0x3F, (ord(letter) | 0x3F) + 1))
    category = unicodedata.category(letter)
    return [char for char in nearby_chars if unicodedata.category(char) == category]


def _detect_script(letter: str) -> Script | None:
    return SCRIPTS.get(unicodedata.name(letter, "").partition(" ")[0])
