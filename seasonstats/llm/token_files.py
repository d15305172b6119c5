"""Token ids of a corpus in compressed files from which single documents can be read.

A file is a row of independent Zstandard frames, followed by a seek table in a
skippable frame, so that any Zstandard program can decompress it whole. The
table lists each frame's compressed size, size and checksum (the CRC-32 of its
contents), and the file's last bytes tell how long the table is.

A frame holds whole documents: their number, then for each its id, whether it
has one and its number of tokens, then all tokens as unsigned 16-bit integers.
All numbers are little-endian.

Files are written by the tasks themselves, each attempt under a name of its
own, and only files of tasks that succeeded enter the catalog. A lost executor
or a repeated task leaves at most a file that nothing refers to.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from seasonstats.llm.documents import read_table
from seasonstats.llm.tokens import ENCODED_AT_ONCE, encoder, slices, tokenizer_file
from seasonstats.session import materialize, new_location

END_ID = 1
FRAME_TOKENS = 1 << 20
_SKIPPABLE, _END = 0x184D2A5E, 0x8F92EAB1
_ENTRY = struct.Struct("<III")

CATALOG = "path string, frame int, first_id long, last_id long, start long, n_docs long, n_tokens long"


def frame_bytes(doc_ids: list[int | None], ids: list[bytes]) -> bytes:
    head = np.array([len(ids)], dtype="<i8")
    names = np.array([0 if pd.isna(x) else x for x in doc_ids], dtype="<i8")
    named = np.array([0 if pd.isna(x) else 1 for x in doc_ids], dtype="<i8")
    sizes = np.array([len(x) // 2 for x in ids], dtype="<i8")
    return b"".join([head.tobytes(), names.tobytes(), named.tobytes(), sizes.tobytes(), *ids])


def frame_documents(data: bytes) -> tuple[list[int | None], list[np.ndarray]]:
    n = int(np.frombuffer(data, "<i8", 1)[0])
    names, named, sizes = np.frombuffer(data, "<i8", 3 * n, 8).reshape(3, n)
    ids = np.frombuffer(data, "<u2", offset=8 + 24 * n)
    return ([int(x) if y else None for x, y in zip(names, named)],
            np.split(ids, np.cumsum(sizes)[:-1]) if n else [])


def seek_table(frames: list[tuple[int, int, int]]) -> bytes:
    """The closing skippable frame for ``(compressed size, size, checksum)`` of each frame."""
    body = b"".join(_ENTRY.pack(*x) for x in frames) + struct.pack("<IBI", len(frames), 0x80, _END)
    return struct.pack("<II", _SKIPPABLE, len(body)) + body


def read_frames(path: str, wanted: list[int]) -> Iterator[bytes]:
    """Decompress the frames ``wanted`` of a file and nothing else; a wrong checksum is an error."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as f:
        size = f.size()
        count, _, magic = struct.unpack("<IBI", f.read_at(9, size - 9))
        if magic != _END:
            raise ValueError(f"{path} has no seek table")
        table = [*_ENTRY.iter_unpack(f.read_at(_ENTRY.size * count, size - 9 - _ENTRY.size * count))]
        starts = np.cumsum([0] + [x[0] for x in table])
        for k in wanted:
            packed, full, crc = table[k]
            data = zstandard.ZstdDecompressor().decompress(f.read_at(packed, int(starts[k])), max_output_size=full)
            if zlib.crc32(data) != crc:
                raise ValueError(f"frame {k} of {path} is damaged")
            yield data


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encode all documents, write them in ascending ``doc_id`` order, and return the catalog.

    The catalog has one row per frame: its file and number, first and last
    ``doc_id``, the tokens before it in the whole corpus, and its documents and
    tokens. Null ids come first; a null text is empty and holds ``end_id`` only.
    """
    end = np.array([end_id], dtype="<u2").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer, spaces_matter=False).encode
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        name = f"{uuid.uuid4().hex}.tokens.zst"
        out, frames, rows, start = None, [], [], 0
        doc_ids: list = []
        ids: list[bytes] = []
        compress = zstandard.ZstdCompressor(level=3, write_content_size=True).compress

        def flush() -> None:
            nonlocal start
            data = frame_bytes(doc_ids, ids)
            packed = compress(data)
            out.write(packed)
            frames.append((len(packed), len(data), zlib.crc32(data)))
            tokens = sum(map(len, ids)) // 2
            rows.append((f"{folder}/{name}", len(rows), doc_ids[0], doc_ids[-1], start, len(ids), tokens))
            start += tokens
            doc_ids.clear()
            ids.clear()

        for batch in batches:
            out = out or store.open_output_stream(f"{base}/{name}", compression=None)
            texts, names = batch["text"].tolist(), batch["doc_id"].tolist()
            for a, b in slices(texts, ENCODED_AT_ONCE):
                doc_ids += names[a:b]
                ids += [x + end for x in encode(texts[a:b])]
                if sum(map(len, ids)) >= 2 * FRAME_TOKENS:
                    flush()
        if ids:
            flush()
        if out:
            out.write(seek_table(frames))
            out.close()
            table = pd.DataFrame(rows, columns=[c.split()[0] for c in CATALOG.split(", ")])
            yield table.astype({"first_id": "Int64", "last_id": "Int64"})

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    frames = materialize(ordered.mapInPandas(run, CATALOG), "token_catalog")
    # One row per file: their running total is small whatever the corpus holds.
    files = frames.groupBy("path").agg(F.min("first_id").alias("_first"), F.sum("n_tokens").alias("_tokens"))
    before = Window.orderBy(F.col("_first").asc_nulls_first(), "path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("path", F.coalesce(F.sum("_tokens").over(before), F.lit(0)).alias("_before"))
    return frames.join(offsets, "path").withColumn("start", F.col("start") + F.col("_before")).select(
        *[c.split()[0] for c in CATALOG.split(", ")])


def read_token_files(catalog: DataFrame) -> DataFrame:
    """The documents of the catalog's frames: ``doc_id, start, n_tokens, ids`` (unsigned 32-bit).

    Filter the catalog by ``first_id`` and ``last_id`` to read only the frames
    that can hold given documents. Each file is read by one task.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, rows in batch.groupby("path"):
                rows = rows.sort_values("frame")
                for start, data in zip(rows["start"], read_frames(path, rows["frame"].tolist()), strict=True):
                    doc_ids, ids = frame_documents(data)
                    sizes = np.array([len(x) for x in ids], dtype=np.int64)
                    yield pd.DataFrame({
                        "doc_id": pd.array(doc_ids, dtype="Int64"), "start": start + np.cumsum(sizes) - sizes,
                        "n_tokens": sizes, "ids": [x.astype("<u4").tobytes() for x in ids]})

    files = catalog.select("path").distinct().count()
    return catalog.repartitionByRange(max(files, 1), "path").mapInPandas(
        run, "doc_id long, start long, n_tokens long, ids binary")


def run_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents, read the files back, and describe each document.

    Returns ``doc_id, start`` (tokens of all documents before it), ``n_tokens``
    and ``ids_crc32``.
    """
    catalog = write_token_files(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"),
                                new_location(spark, "token_files"))
    return read_token_files(catalog).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
