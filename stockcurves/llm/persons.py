"""Rule-based detection of person names in text.

A name is detected from a *cue*: a title, an introductory phrase or a common given name. Known
persons need no cue and are matched case-insensitively, with given and family names in either order.
"""

import re
from collections.abc import Iterable
from typing import NamedTuple

import regex

NAME_KINDS = ("female_name", "male_name", "given_name", "family_name")

# Common given names in Latin, Cyrillic and Greek script that are not also ordinary words.
FEMALE_NAMES = """
    Alice Amanda Amy Angela Anna Barbara Camille Carmen Catherine Christine Claire Claudia Deborah
    Elena Elizabeth Emily Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura
    Linda Lisa Lucía Margaret Maria María Marie Mary Melissa Michelle Monika Nancy Nathalie Nicole
    Olivia Patricia Priya Rachel Rebecca Sabine Sandra Sarah Sofia Sophie Stephanie Susan Ursula
    Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна
    Ελένη Κατερίνα Μαρία Σοφία
""".split()
MALE_NAMES = """
    Ahmed Alejandro Alexander Andreas Andrew Anthony Antonio Benjamin Brian Carlos Charles
    Christopher Daniel David Donald Edward Eric François George Hans Jacques James Jason Javier Jean
    Jeffrey John Jonathan José Joseph Joshua Juan Jürgen Kenneth Kevin Klaus Luis Manuel Matthew
    Michael Miguel Mohammed Nicolas Pablo Patrick Paul Pedro Peter Pierre Richard Robert Samuel
    Stefan Stephen Steven Thomas Timothy William
    Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей
    Γιάννης Γιώργος Δημήτρης Νίκος
""".split()

# The most common Chinese family names.
CHINESE_FAMILY_NAMES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林罗郑梁谢宋唐许韩邓冯曹彭"

# Titles, grouped by the gender they indicate. Chinese titles follow the name.
FEMALE_TITLES = "Frau Madame Miss Mme Mrs Ms Señora Sra госпожа κυρία".split()
MALE_TITLES = "Herr Monsieur Mr Señor Sr господин κύριος".split()
NEUTRAL_TITLES = "Dr Mx Prof".split()
ARABIC_TITLES = {
    "السيدة": "female_name",
    "الدكتورة": "female_name",
    "السيد": "male_name",
    "الدكتور": "male_name",
}
CHINESE_TITLES = {"女士": "female_name", "小姐": "female_name", "先生": "male_name"}

# Phrases that precede a person's full name.
INTRODUCTIONS = [
    "my name is",
    "full name:",
    "signed by",
    "written by",
    "regards,",
    "sincerely,",
    "mein Name ist",
    "ich heiße",
    "je m'appelle",
    "me llamo",
    "mi nombre es",
    "меня зовут",
]
ARABIC_INTRODUCTION = "اسمي"
CHINESE_INTRODUCTIONS = ["我叫", "姓名："]

# Words that must not be mistaken for a family name in the "Family, Given" pattern.
GREETINGS = "Bye Dear Goodbye Hello Hey Hi No Now Oh Okay Please So Sorry Thanks Well Yes".split()

# Words that may link a given name to a family name.
PARTICLES = "bin da de del der di la van von".split()


class Person(NamedTuple):
    """A person's first given name and family name, both lowercased."""

    given: str
    family: str


class Names(NamedTuple):
    """The full names found in a text, the kind of each lowercased name part, and their spans."""

    persons: set[Person]
    kinds: dict[str, str]
    spans: list[tuple[int, int]]


def any_of(words: Iterable[str]) -> str:
    """Build a regex alternation that matches any of ``words`` literally."""
    return f"(?:{'|'.join(map(re.escape, words))})"


_GENDER_BY_WORD = {
    **dict.fromkeys(map(str.lower, FEMALE_NAMES + FEMALE_TITLES), "female_name"),
    **dict.fromkeys(map(str.lower, MALE_NAMES + MALE_TITLES), "male_name"),
    **ARABIC_TITLES,
    **CHINESE_TITLES,
}
_TITLE = any_of(FEMALE_TITLES + MALE_TITLES + NEUTRAL_TITLES)
_UPPERCASE_TITLE = r"(?:MRS?\.?|[DM][RS]\.)"
_COMMON_GIVEN_NAME = any_of(FEMALE_NAMES + MALE_NAMES)
_INTRODUCTION = rf"(?i:{'|'.join(INTRODUCTIONS)})\s"
_PARTICLES = f"(?:{any_of(PARTICLES)} ){{0,2}}"
_NAME = rf"(?!{_TITLE}\b)(?:\p{{Lu}}['’])?(?:\p{{Lu}}\p{{Ll}}+-?){{1,3}}(?<!-)\b"
_UPPERCASE_NAME = r"(?:\p{Lu}['’])?\p{Lu}{3,}(?:-\p{Lu}{2,})?\b"
_ARABIC_CUE = any_of([*ARABIC_TITLES, ARABIC_INTRODUCTION])
_ARABIC_NAME = r"(?:(?=\p{Arabic})\p{L}){3,}\b"
_CHINESE_NAME = rf"(?P<family>[{CHINESE_FAMILY_NAMES}])(?P<given>\p{{Han}}{{1,2}})"

_CUED_NAME_PATTERNS = [
    regex.compile(pattern)
    for pattern in [
        rf"\b(?:(?:(?P<title>{_TITLE})\.? ){{1,3}}(?:(?P<given>{_NAME}) ){{0,2}}"
        rf"|{_INTRODUCTION}(?:(?P<given>{_NAME}) ){{1,2}}"
        rf"|(?:(?P<given>{_COMMON_GIVEN_NAME})[ -]){{1,2}})(?:\p{{Lu}}\. )?{_PARTICLES}(?P<family>{_NAME})",
        rf"\b(?:(?P<title>{_UPPERCASE_TITLE}|{_TITLE}\.?) (?:(?P<given>{_UPPERCASE_NAME}) )?"
        rf"|(?P<given>{_COMMON_GIVEN_NAME.upper()}) )(?:\p{{Lu}}\. )?(?P<family>{_UPPERCASE_NAME})",
        rf"\b(?<!\p{{Lu}}\p{{Ll}}+ )(?!{any_of(GREETINGS)},|{_COMMON_GIVEN_NAME},)(?P<family>{_NAME}), "
        rf"(?P<given>{_COMMON_GIVEN_NAME})\b(?! ?\p{{L}}\p{{L}}|['’])",
        rf"\b(?P<title>{_ARABIC_CUE}) (?P<given>{_ARABIC_NAME})(?: (?P<family>{_ARABIC_NAME}))?",
        rf"{_CHINESE_NAME}?(?P<title>{any_of(CHINESE_TITLES)})"
        rf"|{any_of(CHINESE_INTRODUCTIONS)}{_CHINESE_NAME}",
    ]
]
_CAPITALISED = regex.compile(
    r"\b(?:\p{Lu}['’])?\p{Lu}\p{L}+(?:-\p{Lu}\p{L}+)*|\b" + _ARABIC_NAME
)
_HAN_CHARACTER = regex.compile(r"\p{Han}")

# A cheap prefilter that matches every text containing a cued name.
PERSON_PREFILTER = "|".join(
    [
        rf"(?:(?:{_TITLE}|{_COMMON_GIVEN_NAME})\.?[ -]{_PARTICLES}|{_INTRODUCTION})\p{{Lu}}",
        f"(?:{_UPPERCASE_TITLE}|{_COMMON_GIVEN_NAME.upper()}) ",
        f", {_COMMON_GIVEN_NAME}",
        *ARABIC_TITLES,
        ARABIC_INTRODUCTION,
        *CHINESE_TITLES,
        *CHINESE_INTRODUCTIONS,
    ]
)


def find_names(
    text: str, known: Iterable[Person] = (), match_cues: bool = True
) -> Names:
    """Find cued names, names of ``known`` persons, and all other mentions of their parts.

    As an optimisation, ``match_cues`` can be false for text that fails ``PERSON_PREFILTER``.
    """
    patterns = [
        *(_CUED_NAME_PATTERNS if match_cues else []),
        *map(_spellings, sorted(known)),
    ]
    names = Names(set(), {}, [])
    for match in (match for pattern in patterns for match in pattern.finditer(text)):
        parts = {
            group: [name.lower() for name in captures]
            for group, captures in match.capturesdict().items()
        }
        title_kinds = (
            _GENDER_BY_WORD.get(title.rstrip(".")) for title in parts.get("title", [])
        )
        default_kind = next(filter(None, title_kinds), "given_name")
        for name in parts["given"]:
            if names.kinds.get(name, "given_name") == "given_name":
                names.kinds[name] = _GENDER_BY_WORD.get(name, default_kind)
        for name in parts["family"]:
            names.kinds.setdefault(name, "family_name")
            names.persons.update(Person(given, name) for given in parts["given"][:1])
        names.spans.extend(match.spans("given") + match.spans("family"))
    if names.kinds:
        words = _CAPITALISED.finditer(text)
        names.spans.extend(
            word.span() for word in words if word[0].lower() in names.kinds
        )
    return names


def _spellings(person: Person) -> "regex.Pattern":
    """Compile a regex that matches variants of a person's full name.

    Both name orders are treated alike, because a title may also precede the family name.
    """
    given, family = (
        f"(?P<{part}>{re.escape(name)})" for part, name in person._asdict().items()
    )
    if _HAN_CHARACTER.match(person.family):
        return regex.compile(f"{family} ?{given}")
    separator = (
        rf"(?:,\s+|\s+(?:\p{{L}}\.?\s+|(?-i:(?P<given>{_NAME}))\s+)??{_PARTICLES})"
    )
    return regex.compile(
        rf"(?i)\b(?:{given}{separator}{family}|{family}{separator}{given})\b"
    )
