"""Vectorised tokenization of text batches into 64-bit word hashes.

A word is a sequence of letters, marks and digits, normalized for case and width. In scripts that
are written without spaces, each character is a word.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np

from stockcurves.llm.batches import sizes_to_offsets

_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA", "THAI", "LAO", "KHMER", "MYANMAR")
_SEPARATOR = 0
_STANDS_ALONE = 1 << 21
_UNSEEN = 1 << 22
_HASH_BASE = 0x9E3779B97F4A7C15
STEM_LETTERS = 4


@dataclass
class Words:
    """The words of a batch of texts as flat arrays. Text ``i`` spans ``first[i]:first[i + 1]``.

    ``starts`` and ``ends`` are code point offsets within the text identified by ``text_index``.
    """

    hashes: np.ndarray
    text_index: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    stems: np.ndarray | None

    def of_text(self, index: int) -> slice:
        return slice(self.first[index], self.first[index + 1])

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and starting word index of each n-gram that lies within a single text."""
        ngrams = ngram_hashes(self.hashes, n)
        count = len(ngrams)
        indices = np.flatnonzero(
            self.text_index[:count] == self.text_index[n - 1 : n - 1 + count]
        )
        return ngrams[indices], indices


class WordHasher:
    """Tokenizes and hashes text using cached lookup tables. Create one instance per task."""

    def __init__(self):
        self._codes = np.full(0x110000, _UNSEEN, np.uint32)
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def split(self, texts: list[str], with_stems: bool = False) -> Words:
        """Hash each word, and optionally its prefix stem, using one polynomial rolling hash."""
        codes = self._codes_of("\n".join(["", *texts, ""]))
        in_word = codes != _SEPARATOR
        is_joinable = in_word & (codes < _STANDS_ALONE)
        breaks = ~(is_joinable[:-1] & is_joinable[1:])
        starts = np.flatnonzero(in_word[1:] & breaks)
        ends = np.flatnonzero(in_word[:-1] & breaks)

        self._extend_powers(len(codes))
        sums = self._powers[: len(codes)] * codes
        np.cumsum(sums, out=sums)
        base = sums[starts]
        scale = self._inverse_powers[starts]
        hashes = _mix_bits((sums[ends] - base) * scale)
        stems = None
        if with_stems:
            stems = _mix_bits(
                ~((sums[np.minimum(ends, starts + STEM_LETTERS)] - base) * scale)
            )

        text_offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        word_offsets = np.searchsorted(starts, text_offsets)
        text_index = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
        offset = text_offsets[text_index]
        return Words(
            hashes, text_index, word_offsets, starts - offset, ends - offset, stems
        )

    def _codes_of(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        codes = self._codes.take(code_points)
        if codes.max() == _UNSEEN:
            for code_point in np.unique(code_points[codes == _UNSEEN]):
                self._codes[code_point] = _encode_character(chr(code_point))
            codes = self._codes.take(code_points)
        return codes

    def _extend_powers(self, length: int) -> None:
        if length > len(self._powers):
            length += length // 4
            self._powers = np.cumprod(np.full(length, _HASH_BASE, np.uint64))
            self._inverse_powers = np.cumprod(
                np.full(length, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
            )


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of ``n`` consecutive words."""
    count = max(len(hashes) - n + 1, 0)
    ngrams = hashes[:count].copy()
    for shift in range(1, n):
        ngrams *= np.uint64(_HASH_BASE)
        ngrams += hashes[shift : shift + count]
    return ngrams


def _encode_character(character: str) -> int:
    if unicodedata.category(character)[0] not in "LMN":
        return _SEPARATOR
    normalized = unicodedata.normalize("NFKC", character).casefold()
    code = ord(normalized if len(normalized) == 1 else character.lower()[0])
    is_unspaced = unicodedata.name(character, "").startswith(_UNSPACED_SCRIPTS)
    return code | _STANDS_ALONE if is_unspaced else code


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash finalizer that diffuses each input bit across the whole value."""
    values ^= values >> np.uint64(32)
    values *= np.uint64(_HASH_BASE)
    values ^= values >> np.uint64(29)
    return values
