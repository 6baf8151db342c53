"""Rule-based quality filtering: compute text metrics once and reuse them across policies.

The ledger table stores each document's metrics and a bitmask of its failed rules. Policies and
ablations are bitwise operations on that mask and never rescan the text.

Words are split on ASCII whitespace and lines on line feeds. A null or empty text has all-zero
metrics and fails only the minimum length rule. Every row gets a ledger entry, even with a null or
duplicate id, and empty input produces an empty ledger. Other columns are ignored.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    col,
    expr,
    inline,
    lit,
    struct,
    when,
)

from stockcurves.errors import require_columns
from stockcurves.llm.batches import slice_batches
from stockcurves.llm.documents import select_texts

MEASURES = {
    "n_words": "Words",
    "word_chars": "Code points in words",
    "n_symbols": "Characters out of #*$%&|<>",
    "n_dup_lines": "Lines with a word that equal an earlier line",
    "n_repeat_words": "Words in three-word windows that occur more than once",
    "n_lines": "Lines with a word",
    "n_bullet_lines": "Lines that begin with a bullet",
    "n_ellipsis_lines": "Lines that end with an ellipsis",
    "n_letterless_words": "Words without a letter",
    "n_upper_words": "Words whose letters are all capitals",
    "n_digits": "Digits 0 to 9",
    "n_exclamations": "Exclamation marks",
    "n_broken_chars": "Control and replacement characters",
    "longest_word": "Code points in the longest word",
}

_SYMBOLS, _DIGITS = b"#*$%&|<>", b"0123456789"
_CONTROL_BYTES = bytes([*range(0x09), *range(0x0E, 0x20), 0x7F])
_BULLETS = (b"- ", b"* ", "•".encode())
_ELLIPSES = (b"...", "…".encode())
_LETTER = re.compile(r"[^\W\d_]")


@dataclass(frozen=True)
class Rule:
    """A SQL failure predicate on the metrics. The ledger stores its result in ``bit`` (0 to 62)."""

    bit: int
    name: str
    fails_if: str


@dataclass(frozen=True)
class Policy:
    """Keeps documents that fail no ``fatal`` rule and at most ``max_warnings`` of ``warnings``."""

    version: str
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    max_warnings: int = 0


RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "many_symbols", "10 * n_symbols > n_words"),
    Rule(3, "repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
    Rule(4, "few_letters", "5 * n_letterless_words > n_words"),
    Rule(5, "shouting", "2 * n_upper_words > n_words"),
    Rule(6, "broken_characters", "100 * n_broken_chars > word_chars"),
    Rule(7, "short_words", "word_chars < 3 * n_words"),
    Rule(8, "long_words", "word_chars > 10 * n_words"),
    Rule(9, "many_digits", "5 * n_digits > word_chars"),
    Rule(10, "many_exclamations", "10 * n_exclamations > n_words"),
    Rule(11, "bullet_list", "10 * n_bullet_lines > 9 * n_lines"),
    Rule(12, "trailing_ellipses", "10 * n_ellipsis_lines > 3 * n_lines"),
    Rule(13, "overlong_word", "longest_word > 200"),
    Rule(14, "too_long", "n_words > 100000"),
)

BASE_POLICY = Policy("base-1", fatal=("too_short", "repeated_phrases"))
STANDARD_POLICY = Policy(
    "standard-1",
    fatal=(
        *BASE_POLICY.fatal,
        "many_symbols",
        "few_letters",
        "shouting",
        "broken_characters",
    ),
    warnings=(
        "repeated_lines",
        "short_words",
        "long_words",
        "many_digits",
        "many_exclamations",
        "bullet_list",
        "trailing_ellipses",
        "overlong_word",
        "too_long",
    ),
    max_warnings=1,
)
STRICT_POLICY = Policy(
    "strict-1", fatal=STANDARD_POLICY.fatal + STANDARD_POLICY.warnings
)


def build_quality_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's ``doc_id``, its ``MEASURES`` and a ``failures`` bitmask of failed rules.

    The rule-to-bit mapping is stored in the column metadata of ``failures``, which Parquet
    preserves, so a saved ledger stays readable when the rules change.
    """
    schema = ", ".join(f"{name} long" for name in ["doc_id", *MEASURES])
    return evaluate_rules(
        select_texts(docs).mapInArrow(_measure_batches, schema), rules
    )


def evaluate_rules(ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Compute ``failures`` from the stored metrics, for example to try different thresholds."""
    bits = {rule.name: rule.bit for rule in rules}
    if len(set(bits.values()) & set(range(63))) < len(rules):
        raise ValueError(
            "each rule needs a name of its own, and a bit of its own from 0 to 62"
        )
    rule_masks = (expr(f"if({rule.fails_if}, {1 << rule.bit}L, 0L)") for rule in rules)
    failures = reduce(Column.bitwiseOR, rule_masks, lit(0).cast("long"))
    return ledger.withColumn("failures", failures).withMetadata(
        "failures", {"bits": bits}
    )


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add the ``policy`` version, a ``kept`` flag and the names of all ``failed_rules``."""
    names = (
        when(_failure_bits(ledger, [name]) != 0, name)
        for name in _get_rule_bits(ledger)
    )
    return ledger.withColumns(
        {
            "policy": lit(policy.version),
            "kept": passes_policy(ledger, policy),
            "failed_rules": array_compact(array(*names).cast("array<string>")),
        }
    )


def passes_policy(
    ledger: DataFrame, policy: Policy, without: str | None = None
) -> Column:
    """Return a predicate for rows that pass ``policy``, ignoring the rule ``without`` if given."""
    fatal = _failure_bits(ledger, [name for name in policy.fatal if name != without])
    warnings = _failure_bits(
        ledger, [name for name in policy.warnings if name != without]
    )
    return (fatal == 0) & (bit_count(warnings) <= policy.max_warnings)


def rule_ablations(
    ledger: DataFrame,
    policies: Sequence[Policy] = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY),
) -> DataFrame:
    """Report the effect of disabling each rule under each policy.

    Returns the rule's ``failing_documents``, the policy's ``kept_documents``, and the additional
    ``regained_documents`` and ``regained_words`` that the policy would keep without the rule. The
    ledger is pre-aggregated to one row per distinct bitmask.
    """
    cases = (
        struct(
            lit(policy.version).alias("policy"),
            lit(name).alias("rule"),
            (_failure_bits(ledger, [name]) != 0).alias("fails"),
            passes_policy(ledger, policy).alias("kept"),
            (
                passes_policy(ledger, policy, without=name)
                & ~passes_policy(ledger, policy)
            ).alias("regained"),
        )
        for policy in policies
        for name in policy.fatal + policy.warnings
    )
    return (
        ledger.groupBy("failures")
        .agg(F.count("*").alias("documents"), F.sum("n_words").alias("words"))
        .select("documents", "words", inline(array(*cases)))
        .groupBy("policy", "rule")
        .agg(
            expr("sum(if(fails, documents, 0)) AS failing_documents"),
            expr("sum(if(kept, documents, 0)) AS kept_documents"),
            expr("sum(if(regained, documents, 0)) AS regained_documents"),
            expr("sum(if(regained, words, 0)) AS regained_words"),
        )
    )


def _get_rule_bits(ledger: DataFrame) -> dict[str, int]:
    bits = (
        require_columns(ledger, ["failures"], "ledger")
        .schema[0]
        .metadata.get("bits", {})
    )
    return dict(sorted(bits.items(), key=lambda entry: entry[1]))


def _failure_bits(ledger: DataFrame, rule_names: Sequence[str]) -> Column:
    """Return ``failures`` masked to the given rules."""
    bits = _get_rule_bits(ledger)
    if unknown := sorted(set(rule_names) - bits.keys()):
        raise ValueError(f"the ledger did not evaluate {', '.join(unknown)}")
    return col("failures").bitwiseAND(sum(1 << bits[name] for name in set(rule_names)))


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, max_bytes=4 << 20):
        rows = [
            _measure_text(text)
            for text in batch["text"].cast(pa.large_binary()).to_pylist()
        ]
        columns = {name: [row[name] for row in rows] for name in MEASURES}
        yield pa.record_batch({"doc_id": batch["doc_id"], **columns})


def _measure_text(text: bytes) -> dict[str, int]:
    """Compute the quality metrics for one text.

    Takes bytes to split on ASCII whitespace only; ``str.split`` splits on any Unicode whitespace.
    """
    normalised = b" ".join(text.split()).decode()
    words = normalised.split(" ") if normalised else []
    lines = [line for line in text.split(b"\n") if line.strip()]

    def count(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    non_alpha_words = filterfalse(str.isalpha, words)
    return {
        "n_words": len(words),
        "word_chars": len(normalised) - normalised.count(" "),
        "n_symbols": count(_SYMBOLS),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": len(lines),
        "n_bullet_lines": sum(line.lstrip().startswith(_BULLETS) for line in lines),
        "n_ellipsis_lines": sum(line.rstrip().endswith(_ELLIPSES) for line in lines),
        "n_letterless_words": len(list(filterfalse(_LETTER.search, non_alpha_words))),
        "n_upper_words": sum(map(str.isupper, words)),
        "n_digits": count(_DIGITS),
        "n_exclamations": text.count(b"!"),
        "n_broken_chars": count(_CONTROL_BYTES)
        + normalised.count("\N{REPLACEMENT CHARACTER}"),
        "longest_word": max(map(len, words), default=0),
    }


def _count_repeated_words(words: list[str]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, trigrams), np.int64) > 1
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(3))))
