"""Builders for test documents. All words and edge-case rows are synthetic."""

import itertools
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = ["ba", "ko", "mi", "su", "te", "ra", "lo", "ne", "vi", "du", "zé", "hü"]
VOCABULARY = [
    "".join(parts)
    for count in (1, 2, 3)
    for parts in itertools.product(_SYLLABLES, repeat=count)
]
_ZIPF_CUM_WEIGHTS = list(
    itertools.accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1))
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    """attempt bucket count doc_key failures fingerprint grade index item_id kind
    n_tokens order part position record scores severity site task toxic value""".split()
)


def generate_text(seed: object, num_words: int = 120) -> str:
    """Generate text with Zipf-distributed word frequencies, twelve words per line."""
    words = random.Random(str(seed)).choices(
        VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words
    )
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


LONG_TEXT = generate_text("long", 150_000)

EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-4, "Wort"),
    (-5, "Ünï\xa0cöde\u2028 漢字 かな 😀\x00 ΣΟΦΟΣ  twice  <|endoftext|> "),
    (-6, LONG_TEXT),
    (None, generate_text("no id")),
    (None, generate_text("no id either")),
    (None, None),
    (-7, generate_text("repeated row")),
    (-7, generate_text("repeated row")),
    (-8, generate_text("one id")),
    (-8, generate_text("two texts")),
    (2**63 - 1, generate_text("greatest id")),
    (-(2**63), generate_text("least id")),
]


def sorted_tuples(rows) -> list[tuple]:
    """Return the rows as tuples, sorted by a null-safe key."""
    return sorted(map(tuple, rows), key=repr)
