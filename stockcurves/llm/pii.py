"""Replace PII and secrets with realistic surrogates, consistently across a corpus.

All mentions of an entity map to the same surrogate, regardless of format or location. Distinct
entities get distinct surrogates, and no surrogate collides with a corpus entity of any kind.

Persons are resolved across the whole corpus. A person detected in any text is replaced in every
text that contains the full name, including partial mentions in those texts. A majority vote across
texts decides whether a name is a family name, and its gender. Ties resolve to a given name and to
an unspecified gender.

Tasks derive surrogates from the key independently. Spark only has to check the distinct entities
for collisions and join corpus-level results back to each document. This writes the original values
to checkpoints, so secure the shared working directory as you would the input.

Null texts stay null, and texts without entities are unchanged. All rows are kept, even with null or
duplicate ids, and empty input produces empty output. Other columns are passed through.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_first,
    coalesce,
    collect_set,
    isnotnull,
    lit,
    lower,
    octet_length,
    row_number,
    struct,
    trim,
    when,
)

from stockcurves.errors import require_columns
from stockcurves.llm.batches import slice_batches
from stockcurves.llm.documents import (
    KEY_BYTES,
    broadcast_if_small,
    doc_key,
    select_keyed_texts,
    temp_column_name,
    text_or_empty,
)
from stockcurves.llm.entities import ENTITY_PREFILTER, Mention, find_mentions
from stockcurves.llm.hash_filter import build_bloom_filter, probe_bloom_filter
from stockcurves.llm.persons import (
    NAME_KINDS,
    PERSON_PREFILTER,
    Names,
    Person,
    find_names,
)
from stockcurves.llm.surrogates import surrogate, match_format
from stockcurves.llm.words import WordHasher
from stockcurves.operators.balance import skew_join
from stockcurves.workspace import checkpointed

Batches = Iterator[pa.RecordBatch]

MAX_ATTEMPTS = 64

_DOC_KEY = "doc_key struct<doc_id long, text_hash long>"
_ENTITY_SCHEMA = f"{_DOC_KEY}, kind string, value string, given string, family string"
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_REWRITTEN_SCHEMA = (
    "text string, spans array<struct<kind string, start long, end long>>"
)
_SEARCH_BYTES = 8 << 20

# Words per name part in a person's lookup key, and the maximum window of words they may span.
_KEY_WORDS, _NAME_REACH = 2, 7


def replace_pii(
    docs: DataFrame,
    key: bytes,
    spans_column: str | None = None,
    known_persons: DataFrame | None = None,
) -> DataFrame:
    """Return the documents with PII and secrets in ``text`` replaced by surrogates.

    ``spans_column`` adds or replaces a column with each surrogate's ``kind`` and its code point
    offsets ``[start, end)`` in the new text. ``known_persons``, such as a customer list, provides
    the ``given`` and ``family`` names of persons to replace even without a cue in any text.
    Keep ``key`` secret: anyone who has it can verify a guess at an original value.
    """
    if not key:
        raise ValueError("surrogates need a key")
    detections = _find_entities_and_persons(select_keyed_texts(docs), known_persons)
    mentions = detections.filter("kind IS NOT NULL").select("doc_key", "kind", "value")
    kinds = checkpointed(resolve_entity_kinds(mentions))
    assignments = assign_surrogates(kinds.selectExpr("settled AS kind", "value"), key)
    resolved = kinds.join(
        assignments.withColumnRenamed("kind", "settled"), ["settled", "value"]
    )

    key_col, context_col, size_col, result_col = (temp_column_name() for _ in range(4))
    doc_context = checkpointed(
        skew_join(
            mentions,
            resolved.filter("attempt > 0 OR settled != kind"),
            ["kind", "value"],
        )
        .unionByName(detections.filter("kind IS NULL"), allowMissingColumns=True)
        .groupBy(F.col("doc_key").alias(key_col))
        .agg(
            struct(
                _collect_struct_set("kind", "value", "settled", "attempt").alias(
                    "amendments"
                ),
                _collect_struct_set("given", "family").alias("persons"),
            ).alias(context_col),
            F.sum(2 * KEY_BYTES + coalesce(octet_length("value"), lit(0))).alias(
                size_col
            ),
        )
    )
    rewritten = docs.join(
        broadcast_if_small(doc_context, F.col(size_col)),
        doc_key() == F.col(key_col),
        "left",
    ).withColumn(result_col, _rewrite_text(key, F.col(context_col)))
    columns = {"text": coalesce(F.col(result_col)["text"], F.col("text"))}
    if spans_column:
        columns[spans_column] = F.col(result_col)["spans"]
    return rewritten.withColumns(columns).drop(
        key_col, context_col, size_col, result_col
    )


def resolve_entity_kinds(mentions: DataFrame) -> DataFrame:
    """Return each distinct ``kind`` and ``value`` with its majority-vote kind in ``settled``."""
    female, male, given, family = (
        F.sum(when(F.col("kind") == kind, F.col("count")).otherwise(0)).over(
            Window.partitionBy("value")
        )
        for kind in NAME_KINDS
    )
    resolved_kind = (
        when(~F.col("kind").isin(*NAME_KINDS), F.col("kind"))
        .when(family > female + male + given, "family_name")
        .when(female > male, "female_name")
        .when(male > female, "male_name")
        .otherwise("given_name")
    )
    votes = mentions.groupBy("kind", "value").count()
    return votes.select("kind", "value", resolved_kind.alias("settled"))


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct ``kind`` and ``value`` a unique ``surrogate``, recording ``attempt``.

    A candidate is rejected if it collides with a real value or an assigned surrogate, even of
    another kind, since one person's given name can be another's family name. When candidates
    collide with each other, the entity with the smallest value wins. Rejected entities are retried.
    """

    @arrow_udf("string")
    def generate_candidates(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        rows = zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())
        return pa.array([surrogate(key, *row) for row in rows], pa.string())

    pending = entities.select("kind", "value").distinct()
    assigned = []
    originals = pending.withColumnRenamed("value", "surrogate")
    collision_window = Window.partitionBy("surrogate").orderBy(
        asc_nulls_first("value"), "kind"
    )
    for attempt in range(MAX_ATTEMPTS):
        used = reduce(
            DataFrame.union,
            (df.select(originals.columns) for df in assigned),
            originals,
        )
        candidates = checkpointed(
            pending.select("kind", "value", lit(attempt).alias("attempt"))
            .withColumn("surrogate", generate_candidates("kind", "value", "attempt"))
            .unionByName(used, allowMissingColumns=True)
            .withColumn("stands", row_number().over(collision_window) == 1)
            .filter("value IS NOT NULL")
        )
        assigned.append(candidates.filter("stands").drop("stands"))
        pending = candidates.filter("NOT stands")
        if not pending.count():
            return reduce(DataFrame.union, assigned)
    raise ValueError(
        f"some entities found no free surrogate in {MAX_ATTEMPTS} attempts"
    )


def _collect_struct_set(*fields: str) -> Column:
    return collect_set(when(isnotnull(fields[0]), struct(*fields)))


def _find_entities_and_persons(
    texts: DataFrame, known_persons: DataFrame | None
) -> DataFrame:
    """Return one row per document and entity (``kind``, ``value``), and per document and person.

    The full list of persons is never sent to the tasks. A Bloom filter of name hashes selects
    candidate texts, a join attaches the matching persons, and only those texts are rescanned.
    """
    first_pass = checkpointed(texts.mapInArrow(_detect_entities, _ENTITY_SCHEMA))
    persons = first_pass.select(*Person._fields)
    if known_persons is not None:
        known = require_columns(known_persons, Person._fields, "known persons")
        persons = persons.union(
            known.select(*(lower(trim(part)) for part in Person._fields))
        )
    persons = checkpointed(persons.filter("given != '' AND family != ''").distinct())
    if persons.isEmpty():
        return first_pass

    hashed_schema = "given string, family string, key long, words array<long>"
    persons = checkpointed(persons.mapInArrow(_hash_persons, hashed_schema))
    bloom_filter = build_bloom_filter(
        persons.selectExpr("explode(array_append(words, key)) AS hash"), "hash"
    )
    find_keys = partial(
        _find_name_keys, texts.sparkSession.sparkContext.broadcast(bloom_filter)
    )
    candidates = checkpointed(
        skew_join(
            texts.mapInArrow(find_keys, f"{_DOC_KEY}, key long"), persons, ["key"]
        )
        .groupBy("doc_key")
        .agg(_collect_struct_set(*Person._fields).alias("persons"))
    )
    candidates = broadcast_if_small(candidates, KEY_BYTES * (1 + F.size("persons")))
    second_pass = skew_join(texts, candidates, ["doc_key"]).mapInArrow(
        _detect_entities, _ENTITY_SCHEMA
    )
    return checkpointed(
        skew_join(first_pass, candidates, ["doc_key"], "anti").unionByName(second_pass)
    )


def _hash_persons(batches: Batches) -> Batches:
    """Add each person's word hashes and their sum, a join key that is independent of name order."""
    hasher = WordHasher()
    for batch in batches:
        parts = [hasher.split(batch[part].to_pylist()) for part in Person._fields]
        word_hashes = [
            np.concatenate(
                [part.hashes[part.of_text(row)][:_KEY_WORDS] for part in parts]
            )
            for row in range(len(batch))
        ]
        word_hashes = [hashes.view(np.int64) for hashes in word_hashes]
        keys = pa.array([hashes.sum() for hashes in word_hashes], pa.int64())
        hash_lists = pa.array(word_hashes, pa.list_(pa.int64()))
        yield batch.append_column("key", keys).append_column("words", hash_lists)


def _find_name_keys(wanted: Broadcast, batches: Batches) -> Batches:
    """Yield candidate person keys built from nearby words that pass the Bloom filter ``wanted``."""
    hasher = WordHasher()
    offsets = range(1, 2 * _KEY_WORDS + 1)
    patterns = [
        [0, *rest] for size in offsets[:-1] for rest in combinations(offsets, size)
    ]
    for batch in slice_batches(batches):
        words = hasher.split(batch["text"].to_pylist())
        word_hits = probe_bloom_filter(wanted.value, words.hashes)
        matches = set()
        for pattern in patterns:
            positions = word_hits[
                np.arange(len(word_hits) - pattern[-1])[:, None] + pattern
            ]
            positions = positions[positions[:, -1] - positions[:, 0] < _NAME_REACH]
            keys = words.hashes[positions].sum(axis=1)
            hits = probe_bloom_filter(wanted.value, keys)
            matches.update(
                zip(words.text_index[positions[hits, 0]], keys[hits].view(np.int64))
            )
        if matches:
            rows, keys = map(list, zip(*matches))
            yield pa.record_batch({"doc_key": batch["doc_key"].take(rows), "key": keys})


def _find_names_by_row(
    texts: pa.Array, persons: pa.Array
) -> Iterator[tuple[int, str, Names]]:
    """Yield the row index, text and detected names of each text that may contain an entity.

    A vectorised prefilter rejects most texts, which avoids converting them to Python strings.
    """
    is_candidate = pc.or_(
        pc.match_substring_regex(texts, ENTITY_PREFILTER), persons.is_valid()
    )
    rows = pc.indices_nonzero(is_candidate)
    cue_mask = pc.match_substring_regex(texts.take(rows), PERSON_PREFILTER)
    for row, has_cue in zip(rows.to_pylist(), cue_mask.to_pylist()):
        text = texts[row].as_py()
        known = (Person(**entry) for entry in persons[row].as_py() or [])
        yield row, text, find_names(text, known, has_cue)


def _detect_entities(batches: Batches) -> Batches:
    for batch in slice_batches(batches, max_bytes=_SEARCH_BYTES):
        known = (
            batch["persons"]
            if "persons" in batch.schema.names
            else pa.nulls(len(batch))
        )
        detections = set()
        for row, text, names in _find_names_by_row(batch["text"], known):
            detections.update(
                (row, *mention[2:], None, None)
                for mention in find_mentions(text, names)
            )
            detections.update((row, None, None, *person) for person in names.persons)
        if detections:
            rows, *columns = map(list, zip(*detections))
            yield pa.record_batch(
                [
                    batch["doc_key"].take(rows),
                    *(pa.array(col, pa.string()) for col in columns),
                ],
                ["doc_key", "kind", "value", *Person._fields],
            )


def _rewrite_text(key: bytes, context: Column) -> Column:
    """Return a struct of the rewritten text (null if unchanged) and the spans of its surrogates."""

    @arrow_udf(_REWRITTEN_SCHEMA)
    def rewrite(
        inputs: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        batches = (
            pa.record_batch(list(cols), ["text", "persons", "amendments"])
            for cols in inputs
        )
        for batch in slice_batches(batches, max_bytes=_SEARCH_BYTES):
            texts = [None] * len(batch)
            spans = [[]] * len(batch)
            for row, text, names in _find_names_by_row(batch["text"], batch["persons"]):
                if mentions := find_mentions(text, names):
                    overrides = batch["amendments"][row].as_py() or []
                    texts[row], spans[row] = _replace_mentions(
                        key, text, mentions, overrides
                    )
            yield pa.StructArray.from_arrays(
                [pa.array(texts, pa.string()), pa.array(spans, _SPANS_TYPE)],
                ["text", "spans"],
            )

    return rewrite(text_or_empty(), context["persons"], context["amendments"])


def _replace_mentions(
    key: bytes, text: str, mentions: list[Mention], overrides: list[dict]
) -> tuple[str, list[dict]]:
    resolved = {
        (row["kind"], row["value"]): (row["settled"], row["attempt"])
        for row in overrides
    }
    parts, spans, cursor, shift = [], [], 0, 0
    for start, end, kind, value in mentions:
        kind, attempt = resolved.get((kind, value), (kind, 0))
        replacement = match_format(
            text[start:end], kind, surrogate(key, kind, value, attempt)
        )
        parts += [text[cursor:start], replacement]
        spans.append(
            {
                "kind": kind,
                "start": start + shift,
                "end": start + shift + len(replacement),
            }
        )
        cursor = end
        shift = shift + len(replacement) - (end - start)
    return "".join([*parts, text[cursor:]]), spans
