"""Test token IDs against the reference tokenizer, and token store round trips."""

import json
import os
import zlib
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from stockcurves.llm import tokens
from stockcurves.llm.queries import stored_token_ids
from stockcurves.llm.token_store import (
    CorruptStoreError,
    read_index,
    read_token_store,
    write_token_store,
)
from stockcurves.llm.tokens import DEFAULT_VOCABULARY, Encoder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_tuples,
    generate_text,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2003",
    "\u3000",
    "'s",
    "'",
    "a",
]
TEXT_FRAGMENTS += ["the", "Ünï", "12", "…", "?!", "漢", "😀", "\x00", "<|endoftext|>"]
TEXT_FRAGMENTS += [".", ",", "end.\n", "Next", "да", "×", "é", "-"]


def read_vocabulary(name: str = DEFAULT_VOCABULARY) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def make_reference_encoder(
    name: str = DEFAULT_VOCABULARY, escape_special: bool = False
):
    tokenizer = Tokenizer.from_str(read_vocabulary(name))
    if escape_special:
        tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(
    scope="module",
    params=[
        (DEFAULT_VOCABULARY, False),
        (DEFAULT_VOCABULARY, True),
        ("word_bpe_49k.json", False),
    ],
)
def encoders(request):
    name, escape_special = request.param
    return Encoder(read_vocabulary(name), escape_special), make_reference_encoder(
        name, escape_special
    )


def test_special_token_encodes_to_single_id_unless_escaped():
    texts = pa.array(["a <|endoftext|> b"])
    assert [
        len(Encoder(read_vocabulary(), escape).encode(texts)[0])
        for escape in (False, True)
    ] == [4, 9]


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join), max_size=6
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, encode = encoders
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        *map(encode, texts)
    ]


def test_full_cache_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 0)
    encoder, encode = encoders
    for text in [generate_text(1, 3000), generate_text(2, 3000)]:
        assert encoder.encode(pa.array([text]))[0].tolist() == encode(text)


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_documents_round_trip_in_doc_id_order(spark, tmp_path, end_id):
    path = str(tmp_path / "a store")
    encode = make_reference_encoder()
    write_token_store(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS)),
        path,
        end_id,
        files=3,
    )
    stored = sorted(read_token_store(spark, path).collect(), key=lambda row: row.start)
    expected = [(doc_id, [*encode(text), end_id]) for doc_id, text in EDGE_CASE_ROWS]
    assert sorted_tuples((row.doc_id, row.ids) for row in stored) == sorted_tuples(
        expected
    )
    doc_ids = [row.doc_id for row in stored]
    assert doc_ids[:3] == [None] * 3 and doc_ids[3:] == sorted(doc_ids[3:])
    assert [row.start for row in stored] == [
        0,
        *accumulate(len(row.ids) for row in stored[:-1]),
    ]


def test_point_lookup_reads_one_small_frame_and_requires_dictionary(spark, tmp_path):
    path = tmp_path / "store"
    encode = make_reference_encoder()
    write_token_store(
        make_documents_df(spark, [(i, generate_text(i, 25)) for i in range(2000)]),
        str(path),
        2,
    )
    (entry,) = read_index(spark, str(path)).filter("doc_id = 77").collect()
    file = path / "frames" / entry.file
    frame = file.read_bytes()[entry.offset : entry.offset + entry.size]
    zstd_dict = zstandard.ZstdCompressionDict((path / "dictionary.zdict").read_bytes())
    decompressed = zstandard.ZstdDecompressor(zstd_dict).decompress(frame)
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        *encode(generate_text(77, 25)),
        2,
    ]
    assert zstd_dict.dict_id() and len(frame) < 0.8 * len(
        zstandard.compress(decompressed)
    )

    selected_rows = read_token_store(
        spark, str(path), "doc_id IN (5, 6, 77, 1999)"
    ).collect()
    assert {row.doc_id: row.ids[:-1] for row in selected_rows} == {
        doc_id: encode(generate_text(doc_id, 25)) for doc_id in (5, 6, 77, 1999)
    }

    file.write_bytes(b"other" + file.read_bytes()[5:])
    with pytest.raises(PythonException, match="this store's dictionary"):
        read_token_store(spark, str(path), "doc_id = 77").collect()
    (path / "dictionary.zdict").write_bytes(b"another dictionary")
    with pytest.raises(CorruptStoreError):
        read_token_store(spark, str(path))


def test_skewed_doc_id_is_split_across_files(spark, tmp_path):
    rows = [(i if i % 3 else None, generate_text(i, 9)) for i in range(1200)]
    write_token_store(make_documents_df(spark, rows), f"{tmp_path}/store", 2, files=12)
    index = read_index(spark, f"{tmp_path}/store").orderBy("part", "offset").collect()
    assert max(Counter(entry.file for entry in index).values()) < 250
    assert [entry.doc_id for entry in index] == [None] * 400 + [
        row[0] for row in rows if row[0]
    ]


def test_empty_store_is_valid_and_cannot_be_overwritten(spark, tmp_path):
    path = tmp_path / "store"
    write_token_store(make_documents_df(spark, []), str(path), 2)
    assert read_token_store(spark, str(path)).collect() == []
    assert not any(json.loads((path / "manifest.json").read_text())["tokens_by_part"])
    with pytest.raises(FileExistsError):
        write_token_store(make_documents_df(spark, []), str(path), 2)


def test_query_checksums_match_reference_encoding(spark, small_dir):
    encode = make_reference_encoder()
    expected = []
    start = 0
    for doc in sorted(spark.read.parquet(f"{small_dir}/documents.parquet").collect()):
        ids = np.array([*encode(doc.text), 2], "<u4")
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert (
        sorted(row[:4] for row in stored_token_ids(spark, small_dir).collect())
        == expected
    )
