"""Binary token ID store with per-document compression and a shared zstd dictionary.

Short documents compress poorly on their own. A zstd dictionary trained on token ID arrays makes
per-document compression effective, so a document can be fetched with a single small read. A store
is a directory containing:

``dictionary.zdict``
    The shared compression dictionary.
``frames/part-*.bin``
    A header (magic bytes, bytes per token ID, dictionary SHA-256), then one zstd frame per document.
    Frames hold little-endian unsigned token IDs and are sorted by ``doc_id`` within and across files.
``index/``
    A Parquet table with one row per document: its file and the ``offset`` and ``size`` of its frame.
``manifest.json``
    The dictionary hash and the token count per file. Written last, as the commit marker.

Each task attempt writes a uniquely named file and the index references only successful attempts, so
a lost executor can leave an orphaned file but cannot corrupt the store.
"""

import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, octet_length, percentile_approx

from stockcurves.llm.batches import sizes_to_offsets, runs
from stockcurves.llm.documents import (
    bounded_sample,
    get_shuffle_partitions,
    select_texts,
)
from stockcurves.llm.tokens import Encoder, encode_slices, broadcast_vocabulary
from stockcurves.sources.folders import Folder

Batches = Iterator[pa.RecordBatch]

MAGIC = b"TOKZSTD1"
INDEX_SCHEMA = "doc_id long, part int, file string, offset long, size long, position long, n_tokens long"

# Longer documents are excluded from dictionary training because they benefit little from it.
SHORT_DOCUMENT_BYTES = 8192
_READ_BYTES = 2 << 20
_MIN_FILE_ROWS = 256
_MIN_ID = -(2**63)


class CorruptStoreError(ValueError):
    """Raised when a dictionary or frame file does not match the store's metadata."""


@dataclass(frozen=True)
class FrameCodec:
    """The compression dictionary and token ID width used to write and read a store's frames."""

    dictionary: bytes
    id_bytes: int

    @property
    def id_type(self) -> str:
        return f"<u{self.id_bytes}"

    @property
    def digest(self) -> bytes:
        return hashlib.sha256(self.dictionary).digest()

    @property
    def header(self) -> bytes:
        return MAGIC + bytes([self.id_bytes]) + self.digest

    def compressor(self, level: int) -> zstandard.ZstdCompressor:
        compression_dict = zstandard.ZstdCompressionDict(self.dictionary)
        compression_dict.precompute_compress(level)
        return zstandard.ZstdCompressor(
            level, compression_dict, write_checksum=True, write_dict_id=False
        )

    def decompressor(self) -> zstandard.ZstdDecompressor:
        return zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )


def write_token_store(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    files: int | None = None,
    dictionary_documents: int = 2000,
    dictionary_bytes: int = 1 << 16,
    level: int = 3,
    escape_special: bool = False,
) -> None:
    """Tokenize each text without truncation, append ``end_id`` and write a new store at ``path``.

    The dictionary is trained on at most ``dictionary_documents`` short documents. Only compressed
    frames are shuffled, into at most ``files`` files (by default, up to one per shuffle partition).
    With ``escape_special``, special token strings in a text are encoded as ordinary text.

    A null or empty text is stored as just ``end_id``. No rows are dropped: null document IDs sort
    first, and duplicate IDs are ordered by content. Other columns are ignored. Empty input produces
    an empty store. ``path`` must not exist and must be accessible to pyarrow.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    folder = Folder(spark, path)
    if folder.exists():
        raise FileExistsError(f"{path} exists already")
    row_count = texts.count()
    files = files or min(get_shuffle_partitions(docs), 1 + row_count // _MIN_FILE_ROWS)
    vocabulary = broadcast_vocabulary(spark, tokenizer_path)
    percentiles = [part / files for part in range(1, files + 1)]
    doc_id_col = coalesce("doc_id", lit(_MIN_ID))
    (upper_bounds,) = texts.agg(
        percentile_approx(doc_id_col, percentiles, max(1000, 10 * files))
    ).first()

    short_texts = texts.filter(octet_length("text") <= SHORT_DOCUMENT_BYTES)
    sample = (
        bounded_sample(short_texts, dictionary_documents, row_count)
        .toArrow()["text"]
        .combine_chunks()
    )
    encoder = Encoder(vocabulary.value, escape_special)
    codec = _train_codec(encoder, sample, end_id, dictionary_bytes)
    (folder / "frames").create()
    _write_file(f"{folder.uri}/dictionary.zdict", codec.dictionary)

    bounds = np.array((upper_bounds or [])[:-1], np.int64)
    (
        texts.mapInArrow(
            partial(
                _compress, vocabulary, escape_special, end_id, codec, level, bounds
            ),
            "part int, doc_id long, n_tokens long, frame binary",
        )
        .repartitionById(files, "part")
        .sortWithinPartitions("part", "doc_id", "frame")
        .mapInArrow(partial(_write_frames, folder.uri, codec.header), INDEX_SCHEMA)
        .write.parquet(f"{folder.path}/index")
    )
    tokens_by_part = dict(
        read_index(spark, path).groupBy("part").sum("n_tokens").collect()
    )
    manifest = {
        "dictionary_sha256": codec.digest.hex(),
        "vocabulary_sha256": hashlib.sha256(vocabulary.value.encode()).hexdigest(),
        "id_bytes": codec.id_bytes,
        "end_id": end_id,
        "tokens_by_part": [tokens_by_part.get(part, 0) for part in range(files)],
    }
    _write_file(f"{folder.uri}/manifest.json", json.dumps(manifest).encode())


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the store's index. ``position`` is a document's token offset within its file."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")


def read_token_store(
    spark: SparkSession,
    path: str,
    where: Column | str | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (global token offset), ``stored_bytes`` and ``ids``.

    ``where`` filters the index, so only matching frames are read. ``ids`` is an array or, if
    ``packed``, a binary column of little-endian unsigned 32-bit integers. A mismatched dictionary
    or a corrupt frame raises an error.
    """
    uri = Folder(spark, path).uri
    manifest = json.loads(_read_file(f"{uri}/manifest.json"))
    codec = FrameCodec(_read_file(f"{uri}/dictionary.zdict"), manifest["id_bytes"])
    if codec.digest.hex() != manifest["dictionary_sha256"]:
        raise CorruptStoreError(
            f"the dictionary in {path} is not the one that was written"
        )
    index = read_index(spark, path)
    tokens_by_part = manifest["tokens_by_part"]
    ids_type = "binary" if packed else "array<int>"
    return (
        (index if where is None else index.filter(where))
        .repartitionById(len(tokens_by_part), "part")
        .sortWithinPartitions("part", "offset")
        .mapInArrow(
            partial(_read_frames, uri, codec, sizes_to_offsets(tokens_by_part), packed),
            f"doc_id long, start long, stored_bytes long, ids {ids_type}",
        )
    )


def _train_codec(
    encoder: Encoder, sample: pa.Array, end_id: int, dictionary_bytes: int
) -> FrameCodec:
    id_bytes = 2 if max(encoder.largest_id, end_id) < 1 << 16 else 4
    payloads = list(_serialize_ids(*encoder.encode(sample), end_id, f"<u{id_bytes}"))
    try:
        dictionary = zstandard.train_dictionary(
            dictionary_bytes, payloads, k=256, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data. Any bytes are a valid dictionary, so fall back to the raw sample.
        dictionary = b"".join([bytes(8), *payloads])[:dictionary_bytes]
    return FrameCodec(dictionary, id_bytes)


def _serialize_ids(
    ids: np.ndarray, offsets: np.ndarray, end_id: int, id_type: str
) -> Iterator[bytes]:
    ids, end_bytes = ids.astype(id_type), np.array([end_id], id_type).tobytes()
    return (
        ids[start:stop].tobytes() + end_bytes
        for start, stop in pairwise(offsets.tolist())
    )


def _compress(
    vocabulary: Broadcast,
    escape_special: bool,
    end_id: int,
    codec: FrameCodec,
    level: int,
    bounds: np.ndarray,
    batches: Batches,
) -> Batches:
    compressor = codec.compressor(level)
    for batch, ids, offsets in encode_slices(vocabulary, batches, escape_special):
        token_counts, frames = [], []
        for payload in _serialize_ids(ids, offsets, end_id, codec.id_type):
            token_counts.append(len(payload) // codec.id_bytes)
            frames.append(compressor.compress(payload))
        partition_ids = _parts(
            bounds, batch["doc_id"].fill_null(_MIN_ID).to_numpy(), frames
        )
        yield pa.record_batch(
            [partition_ids, batch["doc_id"], token_counts, frames],
            ["part", "doc_id", "n_tokens", "frame"],
        )


def _parts(bounds: np.ndarray, doc_ids: np.ndarray, frames: list[bytes]) -> np.ndarray:
    """Assign rows to range partitions. IDs that span several partitions are salted by content hash."""
    first_part = np.searchsorted(bounds, doc_ids)
    last_part = np.searchsorted(bounds, doc_ids, side="right")
    content_hashes = np.fromiter(map(zlib.crc32, frames), np.int64)
    return (first_part + content_hashes % (last_part - first_part + 1)).astype(np.int32)


def _write_frames(uri: str, header: bytes, batches: Batches) -> Batches:
    """Write each partition's sorted frames to a file and yield their index rows."""
    for part, part_batches in groupby(batches, lambda batch: batch["part"][0].as_py()):
        file_name = f"part-{part:06d}-{uuid.uuid4().hex}.bin"
        fs, path = _resolve_uri(f"{uri}/frames/{file_name}")
        with fs.open_output_stream(path) as output:
            output.write(header)
            tokens_written = 0
            for batch in part_batches:
                sizes = pc.binary_length(batch["frame"]).to_numpy().astype(np.int64)
                offsets = output.tell() + sizes_to_offsets(sizes)
                positions = tokens_written + sizes_to_offsets(
                    batch["n_tokens"].to_numpy()
                )
                tokens_written = positions[-1]
                output.write(b"".join(batch["frame"].to_pylist()))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "part": batch["part"],
                        "file": pa.repeat(file_name, len(batch)),
                        "offset": offsets[:-1],
                        "size": sizes,
                        "position": positions[:-1],
                        "n_tokens": batch["n_tokens"],
                    }
                )


def _read_frames(
    uri: str, codec: FrameCodec, part_starts: np.ndarray, packed: bool, batches: Batches
) -> Batches:
    decompressor = codec.decompressor()
    for batch in batches:
        fs, path = _resolve_uri(f"{uri}/frames/{batch['file'][0].as_py()}")
        with fs.open_input_file(path) as input_file:
            if input_file.read(len(codec.header)) != codec.header:
                raise CorruptStoreError(
                    f"{path} was not written with this store's dictionary"
                )
            for start, stop in runs(
                batch["n_tokens"].to_numpy(), _READ_BYTES // codec.id_bytes
            ):
                rows = batch.slice(start, stop - start)
                frames = _fetch_frames(
                    input_file, rows["offset"].to_numpy(), rows["size"].to_numpy()
                )
                id_arrays = [
                    np.frombuffer(decompressor.decompress(frame), codec.id_type).astype(
                        "<i4"
                    )
                    for frame in frames
                ]
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "start": part_starts[rows["part"].to_numpy()]
                        + rows["position"].to_numpy(),
                        "stored_bytes": rows["size"],
                        "ids": (
                            [ids.tobytes() for ids in id_arrays]
                            if packed
                            else id_arrays
                        ),
                    }
                )


def _fetch_frames(
    input_file: pa.NativeFile, offsets: np.ndarray, sizes: np.ndarray
) -> Iterator[bytes]:
    """Yield the frames at ``offsets``, coalescing contiguous frames into a single read."""
    range_starts = np.flatnonzero(offsets[1:] != (offsets + sizes)[:-1]) + 1
    for range_start, range_end in pairwise([0, *range_starts, len(offsets)]):
        frame_offsets = sizes_to_offsets(sizes[range_start:range_end]).tolist()
        buffer = input_file.read_at(frame_offsets[-1], int(offsets[range_start]))
        yield from (buffer[start:stop] for start, stop in pairwise(frame_offsets))


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _write_file(uri: str, content: bytes) -> None:
    fs, path = _resolve_uri(uri)
    with fs.open_output_stream(path) as output:
        output.write(content)


def _read_file(uri: str) -> bytes:
    fs, path = _resolve_uri(uri)
    with fs.open_input_stream(path) as input_file:
        return input_file.read()
