"""Near-duplicate detection with SimHash and covering locality-sensitive hashing (Pagh, 2016).

Two documents match if their 64-bit fingerprints are within Hamming distance ``radius``. The hash
table masks guarantee that every such pair collides at least once, so there are no false negatives.

Null text is treated as empty. Text without words has fingerprint zero, which matches like any
other. Rows with null or duplicate ids are included, and empty input gives empty output. Other
columns are ignored, or passed through by functions that return documents.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    posexplode,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from stockcurves.llm.batches import runs, slice_batches
from stockcurves.llm.documents import (
    KEY_BYTES,
    broadcast_if_small,
    deduplicate_kept_docs,
    select_keyed_texts,
)
from stockcurves.operators.balance import skew_join, spread
from stockcurves.operators.shared_curves import connected_components
from stockcurves.workspace import checkpointed

Batches = Iterator[pa.RecordBatch]

HASH_SEED = 42
MAX_RADIUS = 8
_CHUNK_SIZE = 1 << 15


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as the strict bitwise majority of the word shingles' XXH64 hashes.

    Only A to Z are lowercased, and words are split only on ASCII whitespace. Repeated shingles
    count each time. A text shorter than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _CHUNK_SIZE):
        bits = np.unpackbits(hashes[start : start + _CHUNK_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def covering_masks(radius: int) -> list[int]:
    """Return signed 64-bit masks such that any ``radius`` bits are all excluded by at least one.

    Each bit is assigned a binary vector of length ``radius + 1``. Each non-zero vector ``v`` defines
    a mask of the bits whose vector has an odd dot product with ``v``. The vectors of ``radius`` bits
    cannot span the space, so some ``v`` is orthogonal to them all. A mask keeps about 32 bits.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must lie between 0 and {MAX_RADIUS}")
    num_tables = 2 ** (radius + 1) - 1
    vectors = [bit * 37 % num_tables + 1 for bit in range(64)]
    masks = (
        sum(
            ((vector & table).bit_count() & 1) << bit
            for bit, vector in enumerate(vectors)
        )
        for table in range(1, num_tables + 1)
    )
    return [mask - (mask >> 63 << 64) for mask in masks]


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, signed ``fingerprint`` and ``component_id``.

    ``component_id`` is the minimum id in the row's connected component, or null if all are null.
    """
    return _assign_duplicate_groups(docs, shingle_words, radius).select(
        "doc_key.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the minimum id."""
    groups = _assign_duplicate_groups(docs, shingle_words, radius)
    return deduplicate_kept_docs(
        docs, groups.selectExpr("doc_key", "doc_key = keeper AS kept")
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int, block_size: int = 1024
) -> DataFrame:
    """Build (``high``, ``low``) edges connecting distinct fingerprints as all matching pairs would.

    Buckets with more than ``block_size`` fingerprints are split into blocks that tasks search in
    bounded memory. This connects most of a large near-duplicate cluster. Remaining components are
    then compared across blocks, so the result is exact. Tasks emit spanning forests, not all pairs.
    """
    entries = (
        spread(fingerprints.withColumn("lot", xxhash64("fingerprint")), ["lot"])
        .select(
            "fingerprint",
            posexplode(lit(covering_masks(radius))).alias("number", "mask"),
        )
        .selectExpr("fingerprint", "xxhash64(number, fingerprint & mask) AS bucket")
    )
    candidate_buckets = checkpointed(
        entries.groupBy("bucket")
        .count()
        .filter("count > 1")
        .select("bucket", ceil(col("count") / block_size).alias("blocks"))
    )
    blocks = skew_join(
        entries, broadcast_if_small(candidate_buckets, KEY_BYTES), ["bucket"]
    ).withColumn("tile", expr("pmod(xxhash64(bucket, fingerprint), blocks)"))
    edges = _find_edges_in_tiles(blocks, radius)
    skewed_buckets = candidate_buckets.filter("blocks > 1").select("bucket")
    if skewed_buckets.isEmpty():
        return edges
    components = connected_components(edges)
    skewed_buckets = broadcast_if_small(skewed_buckets, KEY_BYTES)
    skewed_entries = checkpointed(
        _with_roots(skew_join(entries, skewed_buckets, ["bucket"]), components)
    )
    tiles = spread(
        assign_comparison_tiles(skewed_entries, block_size), ["bucket", "tile"]
    )
    return components.union(_find_edges_in_tiles(tiles, radius))


def assign_comparison_tiles(entries: DataFrame, block_size: int) -> DataFrame:
    """Replicate each ``fingerprint`` into tiles covering the comparisons left in its ``bucket``.

    Fingerprints with the same ``root`` are already connected. A bucket's largest component gets its
    own blocks, which are compared only with those of the remaining fingerprints. A ``tile`` holds
    two blocks.
    """
    block_counts = (
        entries.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            expr("max(struct(count, root)).root AS main_root"),
            expr(f"ceil(max(count) / {block_size}) AS main_blocks"),
            expr(f"ceil((sum(count) - max(count)) / {block_size}) AS stray_blocks"),
        )
        .filter("stray_blocks > 0")
    )
    return (
        skew_join(entries, block_counts, ["bucket"])
        .selectExpr(
            "bucket",
            "fingerprint",
            "root != main_root AS is_stray",
            "xxhash64(fingerprint) AS lot",
            "if(is_stray, pmod(lot, stray_blocks), stray_blocks + pmod(lot, main_blocks)) AS block",
            "stray_blocks + if(is_stray, main_blocks, 0) AS partners",
        )
        .withColumn("other", explode(expr("sequence(0L, partners - 1)")))
        .filter("other != block")
        .selectExpr(
            "bucket",
            "fingerprint",
            "(least(block, other) << 32) + greatest(block, other) AS tile",
        )
    )


def _find_edges_in_tiles(tiles: DataFrame, radius: int) -> DataFrame:
    return (
        tiles.groupBy("bucket", "tile")
        .agg(collect_list("fingerprint").alias("members"))
        .select("members")
        .mapInArrow(partial(_find_spanning_edges, radius), "high long, low long")
    )


def _with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``root``, the minimum fingerprint in each row's connected component."""
    roots = components.selectExpr("high AS fingerprint", "low AS root")
    joined_df = skew_join(df, roots, ["fingerprint"], "left")
    return joined_df.withColumn("root", coalesce("root", "fingerprint"))


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's ``doc_key``, ``fingerprint`` and ``keeper``, its group's canonical key.

    Fingerprints are deduplicated before the search, so exact copies are searched only once.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    doc_fingerprints = checkpointed(
        select_keyed_texts(docs).mapInArrow(
            partial(_fingerprint_batches, shingle_words),
            "doc_key struct<doc_id long, text_hash long>, fingerprint long",
        )
    )
    edges = build_fingerprint_edges(
        doc_fingerprints.select("fingerprint").distinct(), radius
    )
    doc_roots = _with_roots(doc_fingerprints, connected_components(edges))
    min_key = F.min(struct(col("doc_key.doc_id").isNull(), "doc_key"))
    canonical_keys = doc_roots.groupBy("root").agg(min_key["doc_key"].alias("keeper"))
    return skew_join(doc_roots, canonical_keys, ["root"])


def _fingerprint_batches(shingle_words: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches, max_bytes=4 << 20):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        fingerprints = pa.array(
            [compute_simhash(text, shingle_words) for text in texts], pa.int64()
        )
        yield pa.record_batch(
            [batch["doc_key"], fingerprints], ["doc_key", "fingerprint"]
        )


def _find_spanning_edges(radius: int, batches: Batches) -> Batches:
    """Compare pairs within many tiles at once and link each fingerprint to its component's minimum."""
    for batch in batches:
        tiles = batch["members"]
        sizes = tiles.value_lengths().to_numpy()
        for start, stop in runs(sizes, _CHUNK_SIZE):
            members = tiles[start:stop].flatten().to_numpy()
            tile_ends = np.repeat(np.cumsum(sizes[start:stop]), sizes[start:stop])
            fingerprints, nodes = np.unique(members, return_inverse=True)
            roots = np.arange(len(fingerprints))
            left = np.arange(len(members))
            for offset in range(1, sizes[start:stop].max()):
                left = left[left + offset < tile_ends[left]]
                differing_bits = (members[left] ^ members[left + offset]).view(
                    np.uint64
                )
                matches = left[np.bitwise_count(differing_bits) <= radius]
                roots = _union_components(
                    roots, nodes[matches], nodes[matches + offset]
                )
            is_non_root = roots != np.arange(len(fingerprints))
            yield pa.record_batch(
                [fingerprints[is_non_root], fingerprints[roots[is_non_root]]],
                ["high", "low"],
            )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union ``left`` and ``right`` pairwise and return the minimum node in each node's component."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
