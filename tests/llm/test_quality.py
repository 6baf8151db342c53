"""Test the quality ledger against hand-computed values and SQL, and ablations against reruns."""

import random
import re
from dataclasses import replace

import duckdb
import pytest

from stockcurves.llm import quality
from stockcurves.llm.definitions import QUALITY_VERDICTS
from stockcurves.llm.quality import STANDARD_POLICY, STRICT_POLICY, Policy, Rule
from stockcurves.llm.queries import quality_rule_ablations, quality_verdicts
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_tuples,
    generate_text,
    with_conflicting_columns,
)

CLEAN_TEXT = generate_text(0, 240).replace(" ", "x ")

# Synthetic texts, keyed by the rules they are expected to fail.
QUALITY_CASES = {
    (): CLEAN_TEXT,
    ("too_short",): "only these words",
    ("repeated_phrases",): "again " * 60,
    ("many_symbols",): CLEAN_TEXT.replace(" ", "# "),
    ("repeated_lines",): CLEAN_TEXT.replace("\n", "\nshare\n"),
    ("few_letters",): CLEAN_TEXT + "".join(f" {number}." for number in range(70)),
    ("shouting",): CLEAN_TEXT.upper(),
    ("broken_characters",): CLEAN_TEXT.replace("a", "\ufffd"),
    ("many_exclamations",): CLEAN_TEXT.replace(" ", "! "),
    ("bullet_list", "trailing_ellipses"): CLEAN_TEXT.replace("\n", "…\n• "),
    ("many_digits", "overlong_word"): f"{CLEAN_TEXT} {'7' * 400}",
}


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("quality") / "ledger")
    quality.build_quality_ledger(
        make_documents_df(spark, enumerate(QUALITY_CASES.values()))
    ).write.parquet(path)
    return spark.read.parquet(path)


def test_metrics_match_hand_computed_values(spark):
    text = "a b c\n \nd <é>\xa0x\na b c\na b c \n\nz z z z"
    (row,) = quality.build_quality_ledger(
        make_documents_df(spark, [(1, text)])
    ).collect()
    assert row[1:7] == (15, 19, 2, 1, 13, 5)


def reference_metrics(text: str) -> tuple:
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    trigrams = [words[start : start + 3] for start in range(len(words) - 2)]
    repeated_starts = [
        start for start, trigram in enumerate(trigrams) if trigrams.count(trigram) > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len({start + offset for start in repeated_starts for offset in range(3)}),
    )


def test_metrics_bitmasks_and_verdicts_match_reference(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "bé ",
        "CC ",
        "#",
        "7",
        "!",
        "\n",
        "\t",
        "\xa0",
        "- ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(300)]
    texts += QUALITY_CASES.values()
    verdicts_df = quality.apply_policy(
        quality.build_quality_ledger(make_documents_df(spark, enumerate(texts)))
    )
    for row in verdicts_df.collect():
        failed_rules = [
            rule for rule in quality.RULES if eval(rule.fails_if, row.asDict())
        ]
        warnings = [
            rule for rule in failed_rules if rule.name in STANDARD_POLICY.warnings
        ]
        assert row[1:6] == reference_metrics(texts[row.doc_id])
        assert row.failures == sum(1 << rule.bit for rule in failed_rules)
        assert row.kept == (failed_rules == warnings and len(warnings) <= 1)


def test_persisted_ledger_retains_rules_and_supports_multiple_policies(ledger):
    verdicts = sorted(quality.apply_policy(ledger).collect())
    assert [tuple(row.failed_rules) for row in verdicts] == list(QUALITY_CASES)
    assert [row.doc_id for row in verdicts if row.kept] == [0, 4, 8]
    strict_rows = quality.apply_policy(ledger, STRICT_POLICY).filter("kept").collect()
    assert [(row.doc_id, row.policy) for row in strict_rows] == [(0, "strict-1")]


def test_new_rules_require_reevaluation_but_not_source_text(ledger):
    policy = Policy("tiny-1", fatal=("tiny",))
    with pytest.raises(ValueError, match="did not evaluate tiny"):
        quality.apply_policy(ledger, policy)
    reevaluated_df = quality.evaluate_rules(ledger, [Rule(62, "tiny", "n_words < 5")])
    (row,) = quality.apply_policy(reevaluated_df, policy).filter("NOT kept").collect()
    assert (row.doc_id, row.failures) == (1, 2**62)
    with pytest.raises(ValueError, match="of its own"):
        quality.evaluate_rules(
            ledger, [Rule(1, "one", "true"), Rule(1, "other", "true")]
        )


def test_ablations_match_rerunning_policy_without_each_rule(ledger):
    def get_kept_word_counts(policy):
        return [
            row.n_words
            for row in quality.apply_policy(ledger, policy).collect()
            if row.kept
        ]

    baseline = get_kept_word_counts(STANDARD_POLICY)
    for row in quality.rule_ablations(ledger, [STANDARD_POLICY]).collect():
        fatal, warnings = (
            tuple(set(names) - {row.rule})
            for names in (STANDARD_POLICY.fatal, STANDARD_POLICY.warnings)
        )
        ablated = get_kept_word_counts(
            replace(STANDARD_POLICY, fatal=fatal, warnings=warnings)
        )
        failure_count = sum(row.rule in rules for rules in QUALITY_CASES)
        assert row[2:] == (
            failure_count,
            len(baseline),
            len(ablated) - len(baseline),
            sum(ablated) - sum(baseline),
        )


def test_every_edge_case_row_gets_a_ledger_entry(spark):
    ledger = quality.build_quality_ledger(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    )
    rows = quality.apply_policy(ledger).collect()
    assert sorted_tuples(row[:1] for row in rows) == sorted_tuples(
        row[:1] for row in EDGE_CASE_ROWS
    )
    for row in rows:
        if row.doc_id in (-1, -2, -3):
            assert not any(row[name] for name in quality.MEASURES)
            assert (row.failed_rules, row.kept) == (["too_short"], False)


def test_empty_input_returns_empty_ledger(spark):
    ledger = quality.build_quality_ledger(make_documents_df(spark, []))
    assert (
        quality.apply_policy(ledger).collect()
        == quality.rule_ablations(ledger).collect()
        == []
    )


def test_queries_match_sql_definition(spark, small_dir, tmp_path):
    sample = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    texts = [*QUALITY_CASES.values(), *(row[1] for row in EDGE_CASE_ROWS + sample)]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").to_view(
            "documents"
        )
        expected = connection.sql(QUALITY_VERDICTS).to_arrow_table()
    assert_same_rows(quality_verdicts(spark, str(tmp_path)).toArrow(), expected)
    ablations_df = quality_rule_ablations(spark, str(tmp_path)).filter(
        "policy = 'standard-1'"
    )
    kept_count = sum(expected["kept"].to_pylist())
    assert {row.kept_documents for row in ablations_df.collect()} == {kept_count}
