"""Detect benchmark items in training documents, including edited or paraphrased copies.

Uses seed-and-extend: rare word n-grams join passages to items, and Smith-Waterman alignment scores
the pairs that share seeds on nearby diagonals. Case, punctuation and whitespace are ignored.

Two kinds of n-gram are treated as *boilerplate* and never used as seeds: those shared by many items
(e.g. instructions), and those far more frequent in the corpus than the surrounding n-grams in their
item (e.g. proverbs). The frequency threshold is relative because all n-grams of a widely copied
item are frequent, and they must remain seeds. Words covered only by boilerplate n-grams are not
evidence of contamination.

Null and empty texts never match, and nothing is contaminated if either table is empty. Items with
the same words are deduplicated, keeping the smallest id. Items too short to search are logged and
listed by :func:`find_skipped_items`. Long items are searched in full, using memory linear in their
length. Each document row is evaluated on its own full text, even if its id is null or duplicated.
Other columns are ignored, or passed through when documents are returned.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    least,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from stockcurves.errors import require_columns
from stockcurves.llm.alignment import (
    MATCH,
    Alignment,
    score_upper_bound,
    align_smith_waterman,
)
from stockcurves.llm.batches import slice_batches
from stockcurves.llm.documents import (
    KEY_BYTES,
    broadcast_if_small,
    join_on_key,
    select_keyed_texts,
    text_or_empty,
)
from stockcurves.llm.hash_filter import build_bloom_filter, probe_bloom_filter
from stockcurves.llm.words import WordHasher, ngram_hashes
from stockcurves.operators.balance import skew_join
from stockcurves.workspace import checkpointed, materialize

Batches = Iterator[pa.RecordBatch]

_DOC_KEY = "doc_key struct<doc_id long, text_hash long>"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for seed selection and match detection.

    A seed is an n-gram of ``seed_words`` words, or the whole item if it is shorter. Items need at
    least ``min_item_words`` words, since an item like "yes" would flag much of any corpus. A
    passage is aligned with an item if they share ``min_seeds`` seeds (or all of the item's seeds,
    if it has fewer) on diagonals at most ``band`` words apart.

    An n-gram is boilerplate if more than ``max_items`` items share it, unless it is among the least
    shared in its item. It is also boilerplate if its document frequency exceeds both
    ``rare_documents`` and ``contrast`` times the median over a window of ``surroundings`` words in
    its item.

    A passage is a copy if it reaches ``min_similarity`` of the verbatim score, on all words as well
    as on non-boilerplate words, and scores the equivalent of ``min_words`` matching words, so
    shorter items must appear in full. It is an excerpt, which also counts as a match, if it scores
    the equivalent of ``sure_words`` non-boilerplate words.
    """

    seed_words: int = 3
    min_seeds: int = 2
    min_similarity: float = 0.5
    min_words: int = 8
    sure_words: int = 13
    min_item_words: int = 3
    band: int = 16
    max_items: int = 5
    rare_documents: int = 20
    contrast: float = 2.0
    surroundings: int = 51

    def copy_score(self, n_words: int) -> float:
        """Return the minimum score for a copy of an item with ``n_words`` words."""
        return MATCH * max(self.min_similarity * n_words, min(self.min_words, n_words))

    def least_score(self, n_words: int) -> float:
        """Return the minimum score for a copy or excerpt of an item with ``n_words`` words."""
        return min(self.copy_score(n_words), MATCH * self.sure_words)


def find_contaminated_passages(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return the highest-scoring passage for each matching document-item pair.

    The output has ``doc_id``, ``item_id``, the alignment ``score``, ``similarity`` (1 for a
    verbatim copy) and the code point offsets ``start`` and ``end`` (exclusive). Ties go to the
    earliest passage.
    """
    matches = _find_matches(docs, benchmark, rules)
    return matches.select(
        "doc_key.doc_id", "item_id", "score", "similarity", "start", "end"
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per document with its ``contaminated`` flag, item count and best match.

    Similarity ties go to the smallest item id. The best-match columns are null for clean documents.
    """
    best_match = F.min(
        struct(-col("similarity"), "item_id", "similarity", "start", "end")
    )
    doc_matches = checkpointed(
        _find_matches(docs, benchmark, rules)
        .groupBy("doc_key")
        .agg(count("*").alias("n_items"), best_match.alias("closest"))
    )
    doc_matches = broadcast_if_small(doc_matches, 2 * KEY_BYTES)
    return skew_join(select_keyed_texts(docs), doc_matches, ["doc_key"], "left").select(
        "doc_key.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        *(f"closest.{name}" for name in ["item_id", "similarity", "start", "end"]),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return the documents that match no benchmark item, preserving all columns."""
    contaminated = checkpointed(
        _find_matches(docs, benchmark, rules).select("doc_key").distinct()
    )
    return join_on_key(docs, contaminated, "anti")


def find_candidate_pairs(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return the ``doc_id`` and ``item_id`` of each alignment candidate, for tuning the rules."""
    items = _build_item_seeds(select_keyed_texts(docs), benchmark, rules)
    pairs = _find_seeded_pairs(select_keyed_texts(docs), items, rules)
    return skew_join(pairs, items, ["item_key"]).select("doc_key.doc_id", "item_id")


def find_skipped_items(
    benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return the ``item_id`` and ``n_words`` of each item that is too short to search."""
    word_counts = _tokenize_items(benchmark, rules).select(
        "item_id", F.size("words").alias("n_words")
    )
    return word_counts.filter(col("n_words") < max(rules.min_item_words, 1))


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> DataFrame:
    """Find the best alignment for each matching document-item pair.

    Documents are joined only to their candidate word ranges, and each extracted passage is then
    joined only to its own item.
    """
    texts = select_keyed_texts(docs)
    items = _build_item_seeds(texts, benchmark, rules)
    candidates = checkpointed(
        _find_seeded_pairs(texts, items, rules)
        .groupBy("doc_key")
        .agg(
            collect_list(struct("item_key", "n_words", "diagonals")).alias("items"),
            F.sum(KEY_BYTES + 8 * F.size("diagonals")).alias("bytes"),
        )
    )
    candidates = broadcast_if_small(candidates, col("bytes"))
    passages = skew_join(texts, candidates, ["doc_key"]).mapInArrow(
        _extract_passages,
        f"{_DOC_KEY}, item_key long, passage array<long>, starts array<long>, ends array<long>",
    )
    aligned = skew_join(materialize(passages), items, ["item_key"]).mapInArrow(
        partial(_align, rules),
        f"{_DOC_KEY}, item_key long, item_id long, score long, similarity double, start long, "
        "end long",
    )
    best = F.min(struct(-col("score"), "start", "end", "score", "similarity")).alias(
        "best"
    )
    return (
        aligned.groupBy("doc_key", "item_key", "item_id")
        .agg(best)
        .select("*", "best.*")
    )


def _tokenize_items(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    items = require_columns(benchmark, ["item_id", "text"], "benchmark")
    return items.select(
        col("item_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(
        partial(_hash_items, rules.seed_words),
        "item_id long, words array<long>, grams array<long>",
    )


def _build_item_seeds(
    texts: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return each distinct item with its ``words``, ``grams`` and per-n-gram ``is_seed`` mask.

    Document frequencies are computed only for n-grams that pass the shared-item filter.
    """
    items = checkpointed(
        _tokenize_items(benchmark, rules)
        .groupBy("words", "grams")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item_key", xxhash64("words"))
    )
    is_short = F.size("words") < max(rules.min_item_words, 1)
    if n_short := items.filter(is_short).count():
        _log.warning(
            "%d distinct items are too short to be searched; see unsearched_items",
            n_short,
        )
    items = items.filter(~is_short)

    ngrams = items.selectExpr("item_key", "explode(array_distinct(grams)) AS gram")
    min_item_count = "min(count) OVER (PARTITION BY item_key)"
    candidate_ngrams = checkpointed(
        skew_join(ngrams, ngrams.groupBy("gram").count(), ["gram"])
        .withColumn("most", expr(f"greatest({min_item_count}, {rules.max_items})"))
        .filter("count <= most")
        .select("item_key", "gram")
    )
    hits = _find_ngram_hits(
        texts, candidate_ngrams, _get_ngram_sizes(items, rules), once_per_text=True
    )
    doc_freqs = (
        skew_join(candidate_ngrams, hits.groupBy("gram").count(), ["gram"], "left")
        .fillna({"count": 0})
        .groupBy("item_key")
        .agg(expr("sort_array(collect_list(struct(gram, count))) AS counts"))
    )
    return checkpointed(
        items.join(doc_freqs, "item_key").mapInArrow(
            partial(_choose_seeds, rules),
            "item_key long, words array<long>, grams array<long>, item_id long, "
            "is_seed array<boolean>",
        )
    )


def _find_seeded_pairs(
    texts: DataFrame, items: DataFrame, rules: MatchRules
) -> DataFrame:
    """Find document-item pairs with enough seed hits on nearby diagonals.

    A diagonal is the word position where the item would start in the document. A seed repeated
    within an item uses only its first offset, so repeats do not fan out the join.
    """
    seeds = checkpointed(
        items.selectExpr(
            "item_key", "size(words) AS n_words", "is_seed", "posexplode(grams)"
        )
        .filter("is_seed[pos]")
        .groupBy("item_key", "n_words", col("col").alias("gram"))
        .agg(F.min("pos").alias("offset"))
        .withColumn("needed", expr("int(count(*) OVER (PARTITION BY item_key))"))
        .withColumn("needed", least("needed", lit(rules.min_seeds)))
    )
    hits = _find_ngram_hits(
        texts, seeds, _get_ngram_sizes(items, rules), once_per_text=False
    )
    within_band = (
        f"(diagonal, i) -> get(diagonals, i + needed - 1) - diagonal <= {rules.band}"
    )
    return (
        skew_join(hits, broadcast_if_small(seeds, KEY_BYTES), ["gram"])
        .groupBy("doc_key", "item_key", "n_words", "needed")
        .agg(expr("collect_set(struct(position - offset AS diagonal, offset)) AS hits"))
        .filter("size(array_distinct(hits.offset)) >= needed")
        .withColumn("diagonals", sort_array("hits.diagonal"))
        .withColumn(
            "diagonals", expr(f"array_distinct(filter(diagonals, {within_band}))")
        )
        .filter("size(diagonals) > 0")
    )


def _get_ngram_sizes(items: DataFrame, rules: MatchRules) -> list[int]:
    if rules.min_item_words >= rules.seed_words:
        return [rules.seed_words]
    sizes = items.select(least(F.size("words"), lit(rules.seed_words))).distinct()
    return [size for (size,) in sizes.collect()]


def _find_ngram_hits(
    texts: DataFrame, ngrams: DataFrame, sizes: list[int], once_per_text: bool
) -> DataFrame:
    """Find occurrences of the materialized ``ngrams``, with some Bloom filter false positives."""
    bloom_filter = texts.sparkSession.sparkContext.broadcast(
        build_bloom_filter(ngrams, "gram")
    )
    search = partial(_search_ngrams, bloom_filter, sizes, once_per_text)
    return texts.mapInArrow(search, f"{_DOC_KEY}, gram long, position long")


def _hash_items(seed_words: int, batches: Batches) -> Batches:
    hasher = WordHasher()
    for batch in slice_batches(batches):
        tokens = hasher.split(batch["text"].to_pylist())
        words = [tokens.hashes[tokens.of_text(row)] for row in range(len(batch))]
        ngrams = [
            ngram_hashes(hashes, min(seed_words, len(hashes))) for hashes in words
        ]
        yield pa.record_batch(
            {
                "item_id": batch["item_id"],
                "words": _to_list_array(words),
                "grams": _to_list_array(ngrams),
            }
        )


def _search_ngrams(
    wanted: Broadcast, sizes: list[int], once_per_text: bool, batches: Batches
) -> Batches:
    hasher = WordHasher()
    for batch in slice_batches(batches):
        words = hasher.split(batch["text"].to_pylist())
        for ngrams, positions in map(words.ngrams, sizes):
            hit_indices = probe_bloom_filter(wanted.value, ngrams)
            ngrams = ngrams[hit_indices].view(np.int64)
            positions = positions[hit_indices]
            rows = words.text_index[positions]
            if once_per_text:
                (rows, ngrams), first_indices = np.unique(
                    [rows, ngrams], axis=1, return_index=True
                )
                positions = positions[first_indices]
            yield pa.record_batch(
                [batch["doc_key"].take(rows), ngrams, positions - words.first[rows]],
                ["doc_key", "gram", "position"],
            )


def _choose_seeds(rules: MatchRules, batches: Batches) -> Batches:
    """Select seeds by comparing each n-gram's document frequency with a local baseline.

    Each word takes the frequency of its most frequent n-gram, and the baseline is the rolling
    median of those frequencies. The median tracks any peak wider than half its window, so a widely
    copied passage keeps its seeds even in a long item, while a short common phrase is an outlier.
    """
    for batch in batches:
        seed_masks = []
        for words, ngrams, ngram_counts in zip(
            batch["words"], batch["grams"], batch["counts"]
        ):
            ngrams, ngram_size = ngrams.values.to_numpy(), len(words) - len(ngrams) + 1
            candidates, doc_freqs = (
                column.to_numpy() for column in ngram_counts.values.flatten()
            )
            indices = np.searchsorted(candidates, ngrams).clip(max=len(candidates) - 1)
            is_candidate = candidates[indices] == ngrams
            doc_freqs = doc_freqs[indices[is_candidate]]

            word_freqs = sliding_window_view(
                np.pad(doc_freqs, ngram_size - 1), ngram_size
            ).max(axis=1)
            window_size = min(rules.surroundings, len(word_freqs))
            medians = np.median(sliding_window_view(word_freqs, window_size), axis=1)
            baselines = medians.take(
                np.arange(len(doc_freqs)) + ngram_size // 2 - window_size // 2,
                mode="clip",
            )
            thresholds = np.maximum(rules.rare_documents, rules.contrast * baselines)
            is_seed = is_candidate.copy()
            is_seed[is_candidate] = doc_freqs <= thresholds
            seed_masks.append(is_seed)
        is_seed = pa.array(seed_masks, pa.list_(pa.bool_()))
        yield batch.drop_columns("counts").append_column("is_seed", is_seed)


def _extract_passages(batches: Batches) -> Batches:
    """Extract the passage around each seed cluster, padded by one item length on each side."""
    hasher = WordHasher()
    for batch in slice_batches(batches):
        words = hasher.split(batch["text"].to_pylist())
        passages = []
        for row, items in enumerate(batch["items"].to_pylist()):
            doc_start, doc_end = words.first[row : row + 2]
            for item in items:
                starts = doc_start + np.array(item["diagonals"])
                n_words = item["n_words"]
                for cluster in np.split(
                    starts, np.flatnonzero(np.diff(starts) > 3 * n_words) + 1
                ):
                    span = slice(
                        max(doc_start, cluster[0] - n_words),
                        min(doc_end, cluster[-1] + 2 * n_words),
                    )
                    passages.append((row, item["item_key"], span))
        rows, item_keys, spans = map(list, zip(*passages))
        columns = {"passage": words.hashes, "starts": words.starts, "ends": words.ends}
        yield pa.record_batch(
            {"doc_key": batch["doc_key"].take(rows), "item_key": item_keys}
            | {
                name: _to_list_array([values[span] for span in spans])
                for name, values in columns.items()
            }
        )


def _align(rules: MatchRules, batches: Batches) -> Batches:
    for batch in batches:
        matches = []
        for row in range(len(batch)):
            item, is_seed, passage, starts, ends = (
                batch[name][row].values.to_numpy(zero_copy_only=False)
                for name in ["words", "is_seed", "passage", "starts", "ends"]
            )
            if match := _find_match(passage, item, is_seed, rules):
                similarity = match.score / MATCH / len(item)
                matches.append(
                    (
                        row,
                        match.score,
                        similarity,
                        starts[match.start],
                        ends[match.end - 1],
                    )
                )
        if matches:
            rows, *metrics = map(list, zip(*matches))
            keys = batch.select(["doc_key", "item_key", "item_id"]).take(rows)
            names = [*keys.schema.names, "score", "similarity", "start", "end"]
            yield pa.record_batch([*keys.columns, *metrics], names)


def _find_match(
    passage: np.ndarray, item: np.ndarray, is_seed: np.ndarray, rules: MatchRules
) -> Alignment | None:
    """Return the best alignment if it qualifies as a copy or an excerpt, otherwise None."""
    if score_upper_bound(item, passage) < rules.least_score(len(item)):
        return None
    is_seed_word = np.convolve(is_seed, np.ones(len(item) - len(is_seed) + 1)) > 0
    alignment = align_smith_waterman(item, passage)
    masked_alignment = (
        alignment
        if is_seed_word.all()
        else align_smith_waterman(item, passage, counts=is_seed_word)
    )
    is_copy = alignment.score >= rules.copy_score(len(item))
    is_copy &= (
        masked_alignment.score >= MATCH * rules.min_similarity * is_seed_word.sum()
    )
    return (
        alignment
        if is_copy or masked_alignment.score >= MATCH * rules.sure_words
        else None
    )


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([values.view(np.int64) for values in arrays], pa.list_(pa.int64()))
