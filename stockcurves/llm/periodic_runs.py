"""Detect and collapse consecutively repeated word sequences.

Words are split on ASCII whitespace and compared exactly. A *run* is a maximal repetition: a span of
words that cannot be extended without breaking its smallest period. Runs of every period are found,
including overlapping and nested ones. Each text is searched in full, and no shuffle is needed.

A null text is treated as empty and has no runs. Rows are processed independently, even with null or
duplicate ids, and empty input produces empty output. Other columns are ignored.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockcurves.llm.batches import (
    strings_to_buffers,
    sizes_to_offsets,
    slice_batches,
    buffers_to_strings,
)
from stockcurves.llm.documents import select_texts
from stockcurves.llm.lyndon import Runs, find_runs

Batches = Iterator[pa.RecordBatch]

# Maximum bytes searched at once, unless a single text is longer. Uses about 150 bytes per word.
SEARCH_BYTES = 2 << 20

_RUN_SCHEMA = "struct<start long, length long, period long>"
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def periodic_runs(
    docs: DataFrame, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``runs``, ``strongest`` and ``collapsed`` text.

    A run has at least ``min_words`` words and ``min_repeats`` full periods. Its ``start``,
    ``length`` and ``period`` are measured in words, and runs are sorted by start, then period.
    ``strongest`` is the first run with the highest length-to-period ratio, or null if none exist.

    The collapsed text keeps only the first period of each run. Dropped words are removed along with
    their leading whitespace, and all other characters are preserved.
    """
    if min_repeats < 2:
        raise ValueError("a run repeats its period at least twice")
    return select_texts(docs).mapInArrow(
        partial(_search_runs, min_repeats, min_words),
        f"doc_id long, n_words long, runs array<{_RUN_SCHEMA}>, strongest {_RUN_SCHEMA}, collapsed string",
    )


def _search_runs(min_repeats: int, min_words: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches, max_bytes=SEARCH_BYTES):
        data, offsets = strings_to_buffers(batch["text"].cast(pa.large_string()))
        word_starts, word_ends = _word_spans(data, offsets)
        word_offsets = np.searchsorted(word_starts, offsets)
        runs = find_runs(
            _encode_words(data, word_starts, word_ends),
            word_offsets,
            min_repeats,
            min_words,
        )

        run_offsets = np.searchsorted(runs.starts, word_offsets)
        relative_starts = runs.starts - np.repeat(
            word_offsets[:-1], np.diff(run_offsets)
        )
        run_structs = pa.StructArray.from_arrays(
            [relative_starts, runs.lengths, runs.periods], ["start", "length", "period"]
        )
        drop_bounds = (
            word_ends[runs.starts + count - 1] for count in [runs.periods, runs.lengths]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(word_offsets),
                "runs": pa.ListArray.from_arrays(
                    run_offsets.astype(np.int32), run_structs
                ),
                "strongest": run_structs.take(
                    _strongest_run_indices(runs, run_offsets)
                ),
                "collapsed": _remove_spans(data, offsets, *drop_bounds).cast(
                    pa.string()
                ),
            }
        )


def _word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) byte offsets of each word."""
    is_in_word = _IS_WORD_BYTE[data]
    is_break = np.ones(len(data) + 1, bool)
    is_break[1:-1] = is_in_word[1:] != is_in_word[:-1]
    is_break[offsets] = True
    return (
        np.flatnonzero(is_in_word & is_break[:-1]),
        np.flatnonzero(is_in_word & is_break[1:]) + 1,
    )


def _encode_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Dictionary-encode the words, assigning one integer id to each distinct word."""
    words = buffers_to_strings(
        data[_IS_WORD_BYTE[data]], sizes_to_offsets(ends - starts)
    )
    return words.dictionary_encode().indices.to_numpy()


def _strongest_run_indices(runs: Runs, run_offsets: np.ndarray) -> pa.Array:
    """Return the index of each text's strongest run, comparing exponents as exact fractions."""
    lengths = runs.lengths.tolist()
    periods = runs.periods.tolist()
    strongest = [None] * (len(run_offsets) - 1)
    for row in np.flatnonzero(np.diff(run_offsets)):
        best = run_offsets[row]
        for run in range(best + 1, run_offsets[row + 1]):
            if lengths[run] * periods[best] > lengths[best] * periods[run]:
                best = run
        strongest[row] = best
    return pa.array(strongest, pa.int64())


def _remove_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove the byte spans ``[start, end)`` from the texts. Spans may overlap."""
    order = np.argsort(starts)
    ends = np.maximum.accumulate(ends[order])
    starts = np.maximum(starts[order], np.append(0, ends[:-1]))
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    dropped_before = sizes_to_offsets(ends - starts)[
        np.searchsorted(ends, offsets, side="right")
    ]
    return buffers_to_strings(data[keep_mask], offsets - dropped_before)
