"""Binary files of token ids with near-minimal document boundaries.

A file holds a run of documents in ascending doc_id order:

    magic "TOKIDS1\\0" | id bytes (2 or 4) | documents | bytes of ids | bytes of boundaries,
    each number an unsigned 64-bit integer
    ids of all documents, end to end, little-endian
    Elias-Fano code of each document's end among the ids
    doc_ids, signed 64-bit; then a byte for each that is 1 if the doc_id is null

Files are written and read through ``pyarrow.fs``, so they can lie in any store
that it reaches and that all executors share.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martwise.llm.elias_fano import Offsets, encode
from martwise.llm.pieces import PieceEncoder, tokenizer_file
from martwise.llm.storage import stored
from martwise.session import scratch_dir

MAGIC = b"TOKIDS1\0"
HEADER = struct.Struct("<8sQQQQ")
FILE_BYTES = 32_000_000  # ids of a file, about
END_ID = 0


def store(path: str):
    """File system and path in it, for a URI or a plain path."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


@cache
def worker_encoder(tokenizer: str) -> PieceEncoder:
    """One encoder for each Python worker, which keeps its known pieces from task to task."""
    return PieceEncoder(tokenizer)


def write_file(path: str, doc_ids: list, ids: list[np.ndarray], id_bytes: int) -> None:
    ends = np.cumsum([len(x) for x in ids])
    boundaries = encode(ends)
    files, name = store(path)
    files.create_dir(name.rpartition("/")[0], recursive=True)
    with files.open_output_stream(name) as out:
        out.write(HEADER.pack(MAGIC, id_bytes, len(doc_ids), int(ends[-1]) * id_bytes, len(boundaries)))
        for x in ids:
            out.write(x.tobytes())
        out.write(boundaries)
        out.write(np.array([d or 0 for d in doc_ids], "<i8").tobytes())
        out.write(bytes(d is None for d in doc_ids))


def read_file(path: str) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Per document of a file: doc_id, start among the file's ids, ids."""
    files, name = store(path)
    with files.open_input_file(name) as f:
        magic, id_bytes, n, size, coded = HEADER.unpack(f.read(HEADER.size))
        if magic != MAGIC:
            raise ValueError(f"{path} is no file of token ids")
        ids = np.frombuffer(f.read(size), f"<u{id_bytes}")
        ends = Offsets(f.read(coded)).all().tolist()
        doc_ids, null = np.frombuffer(f.read(8 * n), "<i8").tolist(), f.read(n)
    for doc_id, missing, start, end in zip(doc_ids, null, [0, *ends], ends):
        yield None if missing else doc_id, start, ids[start:end]


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID,
                      file_bytes: int = FILE_BYTES) -> DataFrame:
    """Encode every text into files under ``folder``; returns their manifest.

    ``end_id`` follows each document, so a null or empty text has one id. Null
    doc_ids come first; documents with equal ids stay apart, in any order. The
    manifest has path, n_documents, n_ids and first_id, the ids in all files
    before. A repeated task writes files under new names, and the manifest
    names only those of the attempt that counted.
    """

    def write(batches):
        encoder = worker_encoder(tokenizer)
        id_bytes = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4
        end = np.array([end_id], f"<u{id_bytes}")
        part, number, doc_ids, ids, size = TaskContext.get().partitionId(), 0, [], [], 0

        def close():
            path = f"{folder}/{part:06d}-{number:06d}-{uuid.uuid4().hex[:8]}.ids"
            write_file(path, doc_ids, ids, id_bytes)
            return pd.DataFrame({"part": [part], "number": [number], "path": [path], "n_documents": [len(ids)],
                                 "n_ids": [size // id_bytes]})

        for batch in batches:
            found = encoder.ids(batch.column("text").to_pylist())
            for doc_id, raw in zip(batch.column("doc_id").to_pylist(), found):
                doc_ids.append(doc_id)
                ids.append(np.append(np.frombuffer(raw, "<u4").astype(end.dtype), end))
                size += ids[-1].nbytes
                if size >= file_bytes:
                    yield close()
                    number, doc_ids, ids, size = number + 1, [], [], 0
        if ids:
            yield close()

    def write_arrow(batches):
        import pyarrow as pa

        for frame in write(batches):
            yield pa.RecordBatch.from_pandas(frame, preserve_index=False)

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    written = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        write_arrow, "part long, number long, path string, n_documents long, n_ids long")
    # One row a file: few enough for one window over all of them.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return stored(written, "manifest").select(
        "path", "n_documents", "n_ids", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first_id"))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Per document of the files: doc_id, start (ids before it in all files), n_tokens, ids_crc32.

    The checksum is over the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches):
        for frame in batches:
            for path, first in zip(frame["path"], frame["first_id"]):
                rows = [(d, first + s, len(x), zlib.crc32(x.astype("<u4").tobytes())) for d, s, x in read_file(path)]
                out = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])
                yield out.astype({"doc_id": "Int64"})

    files = manifest.select("path", "first_id").repartition(max(1, manifest.count()), "path")
    return files.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark, folder: str) -> DataFrame:
    """All documents written as token files and read back."""
    manifest = write_token_files(spark.read.parquet(f"{folder}/documents.parquet"),
                                 scratch_dir(spark, "tokens"), tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(manifest)
