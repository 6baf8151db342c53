"""Tests for PII detection, surrogates and collisions. All names, numbers and secrets are synthetic."""

import random
import re
import subprocess
import sys
from collections import Counter
from string import ascii_lowercase

import pyarrow.compute as pc
import pytest
import regex
from pyspark import cloudpickle

from stockcurves.llm import documents as shared
from stockcurves.llm.entities import ENTITY_PREFILTER, find_mentions
from stockcurves.llm.persons import NAME_KINDS, Person, find_names
from stockcurves.llm.pii import replace_pii
from stockcurves.llm.queries import surrogate_texts
from stockcurves.llm.surrogates import SCRIPTS, surrogate, match_format
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_tuples,
    generate_text,
    with_conflicting_columns,
)

KEY = b"a key for the tests"

FORMATTED = [
    ("email", "to ", "Jo.Doe+7@Mail.example.com"),
    ("email", "<", "иван@пример.рф"),
    ("phone", "+1 ", "(202) 555-0143"),
    ("phone", "", "202.555.0143"),
    ("phone", "+44 ", "20 7946 0958"),
    ("phone", "+1", "2025550143"),
    ("phone", "Tel.: ", "030 23125678"),
    ("phone", "téléphone ", "01.99.00.12.34"),
    ("card", "", "4111111111111111"),
    ("card", "no. ", "5500-0000-0000-0004"),
    ("iban", "", "DE89 3704 0044 0532 0130 00"),
    ("ipv4", "at ", "192.0.2.17"),
    ("ipv6", "", "2001:db8::8a2e:370:7334"),
    ("mac", "", "00:00:5E:00:53:AF"),
    ("mac", "device ", "00-00-5e-00-53-0c"),
    ("national_id", "", "078-05-1120"),
    ("secret", "AKIA", "MADEUP0KEY1234567"),
    ("secret", 'token = "', "0123456789abcdef0123"),
    ("secret", "Password: ", "hunter2!x"),
    ("secret", "Bearer ", "madeUp.ForTheTests-onlyAbcdef"),
    ("secret", "eyJ", "tYWRlIHVw.Zm9yIHRoZQ.dGVzdHM_b25seQ"),
    ("secret", "glpat-", "madeUpForTheTestsOnly"),
    ("address", "lives at ", "221B Old Quarry Street"),
    ("address", "in der ", "Lindenstraße 12a"),
    ("address", "", "Birkenstr. 7"),
    ("address", "au ", "14, rue de la Fontaine-Bleue"),
    ("address", "en ", "Calle del Álamo, 305"),
    ("address", "", "улица Садовая, 18"),
]


def shape(text: str) -> str:
    char_classes = {r"\p{Ll}": "a", r"\p{Lu}": "A", r"\d": "9"}
    for pattern, placeholder in char_classes.items():
        text = regex.sub(pattern, placeholder, text)
    return text


def run_pii_replacement(spark, texts) -> list:
    docs_df = make_documents_df(spark, enumerate(texts))
    return sorted(replace_pii(docs_df, KEY, "spans").collect())


@pytest.mark.parametrize(("kind", "before", "entity"), FORMATTED)
def test_surrogate_is_valid_and_preserves_entity_format(kind, before, entity):
    (mention,) = find_mentions(f"{before}{entity}.")
    assert mention[:3] == (len(before), len(before + entity), kind)
    assert regex.search(ENTITY_PREFILTER, before + entity)
    replacement = match_format(entity, kind, surrogate(KEY, kind, mention.value))
    assert (
        replacement != entity
        and shape(replacement) == shape(entity)
        and replacement.isascii() == entity.isascii()
    )
    assert [detected[:3] for detected in find_mentions(f"{before}{replacement}.")] == [
        mention[:3]
    ]
    assert surrogate(b"another key", kind, mention.value) != surrogate(
        KEY, kind, mention.value
    )


@pytest.mark.parametrize(
    "text",
    [
        "Version 2.0. of 1.2.3.4.5 on 2025-03-10 at 12:30:45, or 999.1.1.1",
        "order 4111111111111112 and pi 3.4111111111111111 and DE00 3704 0044 0532 0130 00",
        "The password: please ask. Maria went home. @handle std::bad token=****************",
        "a" * 200_000 + "@" + "1" * 200_000,
        "3 ways down the Road, 12 rue des, on Main Street, Marktplatz 12:30, Umweg 2.5 km",
        "the bearer of news, Hotel 12345678, phone 2025-03-10, http://example.com:8080/a",
    ],
    ids=[
        "numbers",
        "wrong check digits",
        "words",
        "long runs",
        "no house",
        "no credential",
    ],
)
def test_no_false_positives_on_text_resembling_pii(text):
    assert find_mentions(text) == []


@pytest.mark.parametrize(
    ("before", "secret", "after"),
    [
        ("postgres://admin:", "made!up", "@db.example.com/shop"),
        ("redis://:", "madeup", "@localhost"),
        (
            "-----BEGIN RSA PRIVATE KEY-----\n",
            "madeUpForTheTests+/\nonly",
            "\n-----END RSA",
        ),
    ],
)
def test_delimited_secret_is_fully_replaced(before, secret, after):
    (mention,) = find_mentions(before + secret + after)
    assert mention == (len(before), len(before + secret), "secret", secret)
    assert regex.search(ENTITY_PREFILTER, before + secret + after)
    assert shape(surrogate(KEY, "secret", secret)) == shape(secret)


def test_surrogate_given_name_does_not_collide_with_real_family_name(spark):
    first_candidate = surrogate(KEY, "female_name", "maria").title()
    texts = [
        row.text
        for row in run_pii_replacement(
            spark, ["Maria Keller", f"Mr. {first_candidate}"]
        )
    ]
    assert first_candidate not in " ".join(texts).split()


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    latin, cyrillic, greek, other_doc = (
        re.findall(r"\w+", row.text)
        for row in run_pii_replacement(
            spark,
            [
                "Maria Keller met John Keller. Ms. Keller, Maria, KELLER, Mr. Zoltan Varga",
                "Ольга Иванова и Иван Петров",
                "Νίκος Παπαδάκης",
                "Dr. Maria Keller",
            ],
        )
    )

    def is_name_with_suffix(name: str, suffixes: str) -> bool:
        return name.istitle() and name.endswith(tuple(suffixes.split()))

    maria, keller, _, john = latin[:4]
    assert latin[4:10] == [keller, "Ms", keller, maria, keller.upper(), "Mr"]
    assert other_doc == ["Dr", maria, keller]
    assert not {"Maria", "John", "Keller", "Zoltan", "Varga"} & set(latin)
    assert is_name_with_suffix(maria, SCRIPTS["LATIN"].female_name)
    assert all(
        is_name_with_suffix(name, SCRIPTS["LATIN"].male_name)
        for name in (john, latin[10])
    )
    kinds = ["female_name", "female_family_name", "male_name", "family_name"]
    for name, kind in zip(cyrillic[:2] + cyrillic[3:], kinds, strict=True):
        assert is_name_with_suffix(name, getattr(SCRIPTS["CYRILLIC"], kind))
    assert regex.fullmatch(r"\p{Greek}+", "".join(greek)) and "Νίκος" not in greek


def test_replaces_all_occurrences_of_introduced_names_and_addresses(spark):
    letter, signature, other_doc = (
        row.text
        for row in run_pii_replacement(
            spark,
            [
                "My name is Tovik van Brask, of 9 Elm Road. Ask for Tovik.",
                "Kind regards,\nTovik van Brask",
                "Not 9 Elm Lane but 9 Elm Road.",
            ],
        )
    )
    match = re.fullmatch(
        r"My name is ((\w+) van \w+), of (\d \w+ Road)\. Ask for \2\.", letter
    )
    assert signature == f"Kind regards,\n{match[1]}" and other_doc.endswith(
        f"Lane but {match[3]}."
    )
    assert not re.search("Tovik|Brask|Elm", letter + signature + other_doc)


@pytest.mark.parametrize(
    ("text", "names", "script"),
    [
        (
            "by Christopher Nolan.",
            {"Christopher": "male_name", "Nolan": "family_name"},
            "Latin",
        ),
        ("TO JOHN SMITH", {"JOHN": "male_name", "SMITH": "family_name"}, "Latin"),
        ("MRS. TOVIK BRASK", {"TOVIK": "female_name", "BRASK": "family_name"}, "Latin"),
        ("Smith, John (1999)", {"Smith": "family_name", "John": "male_name"}, "Latin"),
        ("请问王小明先生在吗", {"王": "family_name", "小明": "male_name"}, "Han"),
        (
            "قالت السيدة ليلى حداد.",
            {"ليلى": "female_name", "حداد": "family_name"},
            "Arabic",
        ),
        ("Thanks, John. Yesterday, Mary left. Peter, Paul.", {}, ""),
    ],
)
def test_detects_names_in_uppercase_reversed_order_and_caseless_scripts(
    text, names, script
):
    mentions = find_mentions(text)
    assert {text[start:end]: kind for start, end, kind, _ in mentions} == names
    assert not names or pc.match_substring_regex(text, ENTITY_PREFILTER).as_py()
    for start, end, kind, value in mentions:
        replacement = match_format(text[start:end], kind, surrogate(KEY, kind, value))
        assert regex.fullmatch(rf"\p{{{script}}}+", replacement)
        assert replacement.isupper() == text[start:end].isupper()


def test_person_gets_same_surrogate_across_documents(spark):
    name_formats = [
        "Ms. {0} {1}",
        "Dr. {0} {1}",
        "{0} {1} left, said {1}",
        "see {1}, {0}",
        "{0} Q. {1}",
    ]
    phones = [
        "+33 1 23 45 67 89",
        "+33123456789",
        "+33 (0)1.23.45.67.89",
        "Tel. 01 23 45 67 89",
    ]
    texts = [fmt.format("Jordan", "Smith") for fmt in name_formats]
    texts += ["JORDAN SMITH", "jordan smith", "The river Jordan", *phones]
    replaced_texts = [row.text for row in run_pii_replacement(spark, texts)]
    _, given, family = replaced_texts[0].split()
    full_name = f"{given} {family}"
    assert (
        given.endswith(tuple(SCRIPTS["LATIN"].female_name.split()))
        and family != "Smith"
    )
    assert replaced_texts[:5] == [fmt.format(given, family) for fmt in name_formats]
    assert replaced_texts[5:8] == [
        full_name.upper(),
        full_name.lower(),
        "The river Jordan",
    ]
    assert list(map(shape, replaced_texts[8:])) == list(map(shape, phones))
    assert all(
        text.startswith("+33") for text in replaced_texts[8:11]
    ) and replaced_texts[11].startswith("Tel. 0")
    (national_number,) = {re.sub(r"\D", "", text)[-9:] for text in replaced_texts[8:]}
    assert national_number != "123456789"


def reference_pii_replacement(
    texts: list[str], known_persons: set[Person]
) -> list[str]:
    """Replace PII by searching every text for every person and assigning surrogates sequentially."""
    persons = known_persons.union(*(find_names(text).persons for text in texts))
    mentions_per_doc = [
        find_mentions(text, find_names(text, persons)) for text in texts
    ]
    doc_counts = Counter(
        entity
        for mentions in mentions_per_doc
        for entity in {mention[2:] for mention in mentions}
    )

    def resolve_entity(kind: str, value: str) -> tuple[str, str]:
        n_female, n_male, n_given, n_family = (
            doc_counts[name_kind, value] for name_kind in NAME_KINDS
        )
        if kind in NAME_KINDS:
            kind = "given_name" if n_female == n_male else NAME_KINDS[n_male > n_female]
            kind = "family_name" if n_family > n_female + n_male + n_given else kind
        return value, kind

    used_values = {value for _, value in doc_counts}
    surrogate_map = {}
    for attempt in range(20):
        for value, kind in sorted(
            {resolve_entity(*entity) for entity in doc_counts} - surrogate_map.keys()
        ):
            if (candidate := surrogate(KEY, kind, value, attempt)) not in used_values:
                used_values.add(surrogate_map.setdefault((value, kind), candidate))
    results = []
    for text, mentions in zip(texts, mentions_per_doc):
        for start, end, *entity in reversed(mentions):
            replacement = match_format(
                text[start:end], entity[0], surrogate_map[resolve_entity(*entity)]
            )
            text = text[:start] + replacement + text[end:]
        results.append(text)
    return results


def test_out_of_dictionary_name_replacement_matches_sequential_reference(spark):
    rng = random.Random(0)
    names = ["".join(rng.choices(ascii_lowercase, k=7)).title() for _ in range(120)]
    persons = [*zip(names[::2], names[1::2]), ("Anne-Liese", "O'Brask")]
    cue_formats = [
        "Mr. {} {}",
        "Dr. {} {}",
        "Frau {} {}",
        "my name is {} {}",
        "Mr. {1} {0}",
    ]
    plain_formats = [
        "{} {}",
        "{1}, {0}",
        "{} K. {}",
        "{} van {}",
        "{0} {1} or just {0}, at 1.2.3.4",
    ]
    known_persons, snippets = persons[:10], [
        rng.choice(cue_formats).format(*person) for person in persons[10:]
    ]
    snippets += [fmt.format(*person) for person in persons for fmt in plain_formats]
    snippets += [" ".join(person).upper() for person in persons] + [
        "我叫李雷。",
        "这是李雷的书",
    ]
    texts = [
        f"{generate_text(n, 9)} {snippet} {generate_text(-n, 9)}"
        for n, snippet in enumerate(snippets)
    ]

    known_df = spark.createDataFrame(
        [*known_persons, (None, "x"), ("", " ")], "given string, family string"
    )
    result_df = replace_pii(
        make_documents_df(spark, enumerate(texts)), KEY, known_persons=known_df
    )
    replaced_texts = [row.text for row in sorted(result_df.collect())]
    assert replaced_texts == reference_pii_replacement(
        texts, {Person(*map(str.lower, person)) for person in known_persons}
    )
    assert not re.search(
        "|".join([*names, "Liese", "Brask", "李雷"]),
        " ".join(replaced_texts),
        re.IGNORECASE,
    )


def test_entity_gets_same_surrogate_across_formats(spark):
    texts = [
        "(202) 555-0143 ann@example.com",
        "+12025550143 ANN@example.com",
        "x bob@example.com",
    ]
    first, second, third = (
        row.text.rsplit(" ", 1) for row in run_pii_replacement(spark, texts)
    )
    assert "+1" + re.sub(r"\D", "", first[0]) == second[0]
    assert first[1] == second[1].lower() != third[1]
    assert first[1].split("@")[1] == third[1].split("@")[1] != "example.com"


@pytest.mark.parametrize("broadcast_bytes", [-1, shared.BROADCAST_BYTES])
def test_surrogates_in_small_value_space_are_unique_and_avoid_real_values(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(shared, "BROADCAST_BYTES", broadcast_bytes)
    originals = [
        f"{a}.{b}.{c}.1"
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 7)
    ]
    originals += [f"{letter}@example.com" for letter in ascii_lowercase]
    assert len({surrogate(KEY, "ipv4", value) for value in originals[:486]}) < 486
    replaced_texts = [
        row.text
        for row in run_pii_replacement(
            spark, originals + originals + originals[:1] * 500
        )
    ]
    replacements = replaced_texts[: len(originals)]
    assert replaced_texts == replacements + replacements + replacements[:1] * 500
    assert len(set(replacements)) == len(originals) and not set(replacements) & set(
        originals
    )


def test_preserves_edge_case_rows_and_scans_full_text(spark):
    email = "jo@example.com"
    replacement = surrogate(KEY, "email", email)
    pii_rows = [(None, f"😀 {email}"), (-7, f"{LONG_TEXT} {email}")] * 2
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS + pii_rows)
    )
    result_df = replace_pii(docs_df, KEY, "spans")
    rows = result_df.collect()
    assert result_df.columns == [*docs_df.columns, "spans"]
    assert sorted_tuples(row[:2] for row in rows) == sorted_tuples(
        EDGE_CASE_ROWS
        + [(doc_id, text.replace(email, replacement)) for doc_id, text in pii_rows]
    )
    assert [row.text[span.start : span.end] for row in rows for span in row.spans] == [
        replacement
    ] * 4
    assert replace_pii(make_documents_df(spark, []), KEY).collect() == []


def test_pickled_surrogate_function_runs_without_package_installed(tmp_path):
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer)(b'key', 'secret', 'made up'))"
    command = [sys.executable, "-I", "-c", script]
    pickled_func = cloudpickle.dumps(surrogate)
    stdout = subprocess.check_output(command, input=pickled_func, cwd=tmp_path)
    assert stdout.decode().strip() == surrogate(b"key", "secret", "made up")


def test_query_modifies_exactly_the_documents_with_pii(spark, small_dir):
    original_texts = dict(
        row[:2]
        for row in spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    )
    result_rows = surrogate_texts(spark, small_dir).collect()
    pii_pattern = re.compile(r"\S+@\S+|555-\d{4}|\d+(?:\.\d+){3}|password=\S+")
    original_pii = {
        value for text in original_texts.values() for value in pii_pattern.findall(text)
    }
    assert original_pii and not original_pii & {
        value for row in result_rows for value in pii_pattern.findall(row.text)
    }
    assert all(
        (row.text != original_texts[row.doc_id]) == (row.n_replaced > 0)
        for row in result_rows
    )
    assert len(result_rows) == len(original_texts)
