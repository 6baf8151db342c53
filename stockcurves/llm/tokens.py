"""Encode text as token IDs using a Hugging Face ``tokenizers`` vocabulary file."""

import os
import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from stockcurves.llm.batches import (
    SLICE_BYTES,
    strings_to_buffers,
    sizes_to_offsets,
    release_memory,
    runs,
    slice_batches,
    buffers_to_strings,
)
from stockcurves.llm.documents import select_texts

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Per-task memory limits: the text encoded per batch and the size of the word cache.
ENCODE_BYTES = 4 << 20
MEMO_BYTES = 24 << 20

# In UTF-8, whitespace starts with a byte <= 0x20 or with one of these lead bytes.
_SPACE = 0x20
_WHITE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)
_BEGINS_WORD = bytes(
    byte > _SPACE and byte not in _WHITE_SPACE_LEADS for byte in range(256)
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_ACCENT_LEAD = 0xC3
_ENDS_ACCENTED_LETTER = np.array([chr(0x40 + byte).isalpha() for byte in range(256)])
_PLAIN_WORD = r"\A ?[A-Za-zÀ-ÖØ-öø-žА-я]+\z"

# Byte-level BPE maps printable bytes to themselves and the rest to code points from 256 up.
_IS_NON_PRINTABLE = np.array(
    [byte == _SPACE or not chr(byte).isprintable() for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_NON_PRINTABLE, 255 + _IS_NON_PRINTABLE.cumsum(), range(256)
).astype("<u2")


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a vocabulary file to the executors, defaulting to the one in ``TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "name a tokenizer file, or set TOKENIZER_DIR to a folder of them"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class Encoder:
    """Encodes full texts, matching the tokenizer's output with ``add_special_tokens=False``.

    A special token string in a text is encoded as that token's ID, or as ordinary text if
    ``escape_special`` is set.
    """

    def __init__(self, vocabulary: str, escape_special: bool = False):
        # A task has one core, and each extra thread would retain its own memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = escape_special
        added_tokens = (
            [] if escape_special else tokenizer.get_added_tokens_decoder().values()
        )
        self._special = "|".join(re.escape(token.content) for token in added_tokens)
        self._model = tokenizer.model
        token_to_id = tokenizer.get_vocab()
        self.largest_id = max(token_to_id.values())
        self._pieces = pa.array([], pa.large_string())
        self._piece_ids = pa.array([], pa.large_list(pa.uint32()))
        self._token_bytes = None
        if _is_plain_byte_bpe(tokenizer):
            # Words are deduplicated before reaching the model, so its cache would only waste memory.
            self._model._resize_cache(0)
            self._token_bytes = np.zeros(self.largest_id + 1, np.int32)
            self._token_bytes[list(token_to_id.values())] = [
                len(token) for token in token_to_id
            ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null ``texts`` and return a flat token ID array with per-text offsets."""
        texts = texts.cast(pa.large_string())
        if self._token_bytes is None:
            return self._encode_each(texts)
        if not self._special:
            return self._encode_words(texts)
        # A special token splits the text, which changes how the surrounding whitespace is grouped.
        has_special = pc.match_substring_regex(texts, self._special).to_numpy(
            zero_copy_only=False
        )
        if not has_special.any():
            return self._encode_words(texts)
        encoded = _encode_by_mask(
            has_special, self._encode_each, self._encode_words, texts
        )
        return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_chunks, counts = [np.empty(0, np.uint32)], []
        for start, stop in runs(np.diff(strings_to_buffers(texts)[1]), SLICE_BYTES):
            encoded = self._tokenizer.encode_batch_fast(
                texts[start:stop].to_pylist(), add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encoded]
            counts.extend(map(len, ids))
            id_chunks.append(np.fromiter(chain.from_iterable(ids), np.uint32))
        return np.concatenate(id_chunks), sizes_to_offsets(counts)

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the same IDs as ``_encode_each``, but tokenize each distinct word only once.

        Byte-level BPE always starts a token at a space not followed by whitespace, and around
        punctuation that ends a word, so splitting at those boundaries does not change the IDs.
        """
        data, text_offsets = strings_to_buffers(texts)
        is_boundary = _word_starts(data, text_offsets)
        is_boundary[text_offsets] = is_boundary[_punctuation_boundaries(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces, inverse = _deduplicate_pieces(data, boundaries)

        batch_indices = pc.index_in(self._pieces, pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        is_new = cache_indices < 0
        cache_indices = np.where(
            is_new, len(self._pieces) + np.cumsum(is_new) - 1, cache_indices
        )
        new_pieces = pieces.filter(is_new)
        is_plain = pc.match_substring_regex(new_pieces, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        new_ids = _encode_by_mask(
            is_plain, self._encode_plain_words, self._encode_pieces, new_pieces
        )
        piece_ids = pa.concat_arrays([self._piece_ids, new_ids])
        if self._pieces.nbytes + new_pieces.nbytes + piece_ids.nbytes <= MEMO_BYTES:
            self._pieces, self._piece_ids = (
                pa.concat_arrays([self._pieces, new_pieces]),
                piece_ids,
            )

        ids, id_offsets = _gather_lists(piece_ids, cache_indices.take(inverse))
        return ids, id_offsets[np.searchsorted(boundaries, text_offsets)]

    def _encode_plain_words(
        self, words: pa.Array, together: int = 16
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words directly with the BPE model, skipping pre-tokenization, the main overhead.

        Up to ``together`` words are concatenated per call. This gives the same IDs unless a token
        spans two words, in which case the words are re-encoded one at a time.
        """
        data, offsets = strings_to_buffers(words)
        is_chunk_start = ~_word_starts(data, offsets)[offsets]
        is_chunk_start[:: 1 if self._model.ignore_merges else together] = True
        mapped_text = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        chunks = (
            mapped_text[start:end]
            for start, end in pairwise(offsets[is_chunk_start].tolist())
        )
        tokens = chain.from_iterable(map(self._model.tokenize, chunks))
        ids = np.fromiter(map(attrgetter("id"), tokens), np.uint32)
        token_offsets = sizes_to_offsets(self._token_bytes[ids])
        id_offsets = np.searchsorted(token_offsets, offsets)
        if together > 1 and (token_offsets[id_offsets] != offsets).any():
            return self._encode_plain_words(words, together=1)
        return ids, id_offsets

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated pieces, then recover per-piece offsets from token byte lengths."""
        data, offsets = strings_to_buffers(pieces)
        is_chunk_start = ~_word_starts(data, offsets)[offsets]
        is_chunk_start[::512] = True
        ids, _ = self._encode_each(buffers_to_strings(data, offsets[is_chunk_start]))
        return ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)


def token_counts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` per row, including one end token. Null text counts as empty."""
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    return select_texts(docs).mapInArrow(
        partial(_count_tokens, vocabulary), "doc_id long, n_tokens long"
    )


def encode_slices(
    vocabulary: Broadcast,
    batches: Iterator[pa.RecordBatch],
    escape_special: bool = False,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield slices of ``batches`` with their token IDs and offsets. Runs inside a Spark task."""
    encoder = None
    for batch in slice_batches(batches, max_bytes=ENCODE_BYTES):
        encoder = encoder or Encoder(vocabulary.value, escape_special)
        release_memory()
        yield batch, *encoder.encode(batch["text"])
    del encoder
    release_memory()


def _count_tokens(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, _, offsets in encode_slices(vocabulary, batches):
        yield pa.record_batch(
            [batch["doc_id"], np.diff(offsets) + 1], ["doc_id", "n_tokens"]
        )


def _is_plain_byte_bpe(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is lossless byte-level BPE with the standard split regex."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(token.special and " " not in token.content for token in added_tokens)
        and all(
            model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
    )


def _encode_by_mask(
    mask: np.ndarray,
    encode_if_true: Callable,
    encode_if_false: Callable,
    texts: pa.Array,
) -> pa.LargeListArray:
    """Encode each text with the function selected by ``mask``, preserving input order."""
    encoded = encode_if_false(texts.filter(~mask)), encode_if_true(texts.filter(mask))
    id_lists = pa.concat_arrays(
        [pa.LargeListArray.from_arrays(offsets, ids) for ids, offsets in encoded]
    )
    return id_lists.take(np.argsort(np.argsort(mask, kind="stable"), kind="stable"))


def _deduplicate_pieces(
    data: np.ndarray, boundaries: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split ``data`` at ``boundaries`` and return the distinct pieces and their inverse indices.

    Most pieces can be packed into an int64 along with their length, which makes lookups much faster.
    """
    pieces = buffers_to_strings(data, boundaries)
    sizes = np.diff(boundaries)
    short_idx = np.flatnonzero(sizes < 8)
    long_idx = np.flatnonzero(sizes >= 8)
    int64_view = np.ndarray(
        len(data), "<i8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    keys = (
        int64_view[boundaries[short_idx]] << (64 - 8 * sizes[short_idx])
        | sizes[short_idx]
    )
    short_dict = pa.array(keys).dictionary_encode()
    long_dict = pieces.take(long_idx).dictionary_encode()

    inverse = np.empty(len(sizes), int)
    unique_idx = np.empty(len(short_dict.dictionary), int)
    inverse[short_idx], inverse[long_idx] = (
        short_dict.indices,
        long_dict.indices.to_numpy() + len(unique_idx),
    )
    unique_idx[short_dict.indices.to_numpy()] = short_idx
    return pa.concat_arrays([pieces.take(unique_idx), long_dict.dictionary]), inverse


def _gather_lists(
    lists: pa.LargeListArray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Gather lists into flat values and offsets. Uses NumPy because Arrow is slow on short lists."""
    offsets = lists.offsets.to_numpy().astype(np.int32)
    sizes = np.diff(offsets).take(indices)
    output_offsets = sizes_to_offsets(sizes)
    value_indices = np.repeat(
        offsets.take(indices) - output_offsets[:-1].astype(np.int32), sizes
    )
    value_indices += np.arange(len(value_indices), dtype=np.int32)
    return lists.values.to_numpy().take(value_indices), output_offsets


def _punctuation_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of punctuation (``!`` to ``/``) that follows a letter.

    If the punctuation ends a line and the next line starts with a letter, that letter's offset is
    included too. Apostrophes are excluded because they may start a contraction such as ``'s``.
    """
    punct_idx = np.flatnonzero((data[2:] > _SPACE) & (data[2:] <= ord("/"))) + 2
    is_accented = (data[punct_idx - 2] == _ACCENT_LEAD) & _ENDS_ACCENTED_LETTER[
        data[punct_idx - 1]
    ]
    punct_idx = punct_idx[
        (_IS_LETTER[data[punct_idx - 1]] | is_accented) & (data[punct_idx] != ord("'"))
    ]
    line_starts = punct_idx[punct_idx + 2 < len(data)] + 2
    is_line_start = (data[line_starts - 1] == ord("\n")) & _IS_LETTER[data[line_starts]]
    return np.concatenate([punct_idx, line_starts[is_line_start]])


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking spaces before a word in the same string."""
    begins_word = np.append(
        np.frombuffer(data.tobytes().translate(_BEGINS_WORD), bool), False
    )
    begins_word[offsets] = False
    return np.append((data == _SPACE) & begins_word[1:], False)
