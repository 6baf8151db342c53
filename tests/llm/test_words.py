"""Test word hashing, batch slicing and the Bloom filter."""

import numpy as np
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from stockcurves.llm.batches import runs
from stockcurves.llm.hash_filter import build_bloom_filter, probe_bloom_filter
from stockcurves.llm.words import WordHasher

HASHER = WordHasher()


@settings(deadline=None, database=None)
@given(st.lists(st.text("abAB1éÉЖж漢字 ,—’\n\x00😀", max_size=30), max_size=6))
def test_words_and_offsets_match_regex_reference(texts):
    words = HASHER.split(texts)
    expected_words = []
    for index, text in enumerate(texts):
        matches = list(regex.finditer(r"\p{Han}|[^\W\p{Han}]+", text))
        word_range = words.of_text(index)
        assert list(zip(words.starts[word_range], words.ends[word_range])) == [
            match.span() for match in matches
        ]
        expected_words += [match[0].lower() for match in matches]
    assert (
        len(set(zip(expected_words, words.hashes)))
        == len(set(expected_words))
        == len(set(words.hashes))
    )


def test_ngrams_respect_text_boundaries_and_stems_are_prefixes():
    words = HASHER.split(["walked a b", "c", "", "Walking a b c"], with_stems=True)
    bigrams, positions = words.ngrams(2)
    assert positions.tolist() == [0, 1, 4, 5, 6]
    assert bigrams[1] == bigrams[3] and len(set(bigrams)) == 4
    assert words.stems[0] == words.stems[4] and words.hashes[0] != words.hashes[4]
    assert not len(HASHER.split(["a"]).ngrams(3)[0])


def test_runs_respect_size_limit_without_splitting_items():
    assert list(runs(np.array([3, 3, 9, 0, 1, 5]), 6)) == [(0, 2), (2, 3), (3, 6)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(200_000).selectExpr("id", "xxhash64(id) AS hash")
    bloom_filter = build_bloom_filter(hashes_df.filter("id < 3000"), "hash")
    hit_indices = probe_bloom_filter(
        bloom_filter, hashes_df.toArrow()["hash"].to_numpy().view(np.uint64)
    )
    assert hit_indices[:3000].tolist() == list(range(3000)) and len(hit_indices) < 3020
