"""Packing token ids into training sequences of balanced attention cost.

A sequence costs its length plus the squared lengths of its pieces, since
tokens attend within their own document. Documents are packed in blocks of a
few million tokens, as they are read: nothing is shuffled, and a block fits in
a worker's memory. In a block,

1. documents longer than a sequence fill whole sequences first;
2. what remains is taken in descending length, each to the sequence of lowest
   cost that still has room for all of it;
3. the few that fit nowhere are cut to fill the gaps.

So every sequence of a block is full except possibly the last gaps, which hold
less than one sequence together.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonstats.llm.documents import read_table
from seasonstats.llm.tokens import ENCODED_AT_ONCE, encoder, slices, tokenizer_file

LENGTH = 2048
END_ID = 1
BLOCK_TOKENS = 4_000_000
#: Tokens of attention within a document that cost as much as one token's other work.
ATTENTION_SPAN = 1024


def pack(lengths: np.ndarray, length: int = LENGTH) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` for documents of given token counts.

    Each token lies in exactly one piece, pieces of a sequence follow each
    other without gaps, and only ``ceil(total / length)`` sequences are used.
    """
    pieces = []
    sequence = 0
    for doc in np.flatnonzero(lengths >= length).tolist():
        for start in range(0, int(lengths[doc]) - length + 1, length):
            pieces.append((doc, start, length, sequence, 0))
            sequence += 1
    rest = lengths % length
    room = np.full(-(-int(rest.sum()) // length), length, dtype=np.int64)
    cost = np.zeros(len(room))

    def place(doc: int, start: int, size: int, at: int) -> None:
        pieces.append((doc, start, size, sequence + at, length - int(room[at])))
        room[at] -= size
        cost[at] += size + size * size / ATTENTION_SPAN

    uncut = []
    for doc in np.argsort(-rest, kind="stable").tolist():
        size = int(rest[doc])
        if size:
            at = int(np.argmin(np.where(room >= size, cost, np.inf)))
            if room[at] >= size:
                place(doc, int(lengths[doc]) - size, size, at)
            else:
                uncut.append((doc, size))
    gaps = iter(np.argsort(-room, kind="stable").tolist())
    at = next(gaps, 0)
    for doc, size in uncut:
        while size:
            if not room[at]:
                at = next(gaps)
                continue
            part = min(size, int(room[at]))
            place(doc, int(lengths[doc]) - size, part, at)
            size -= part
    return pieces


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = END_ID, length: int = LENGTH,
                   with_ids: bool = True) -> DataFrame:
    """Encode and pack every document; one row per piece.

    Columns: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset``, and ``ids`` (little-endian unsigned 32-bit) if asked for. A null
    text is empty and becomes the end id alone; rows are packed one by one, so
    repeated or null ``doc_id`` values need no care. ``sequence_id`` is unique
    over the whole result, though not without gaps.
    """
    columns = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, " \
              "sequence_id long, offset long" + ", ids binary" * with_ids
    end = np.array([end_id], dtype="<u2").tobytes()

    def block(doc_ids: list, ids: list[np.ndarray], first: int) -> pd.DataFrame:
        lengths = np.array([len(x) for x in ids], dtype=np.int64)
        rows = []
        for doc, start, size, sequence, offset in pack(lengths, length):
            data = ids[doc][start:start + size].astype("<u4").tobytes()
            rows.append((doc_ids[doc], start, size, zlib.crc32(data), lengths[doc], first + sequence, offset)
                        + (data,) * with_ids)
        out = pd.DataFrame(rows, columns=[c.split()[0] for c in columns.split(", ")])
        out["doc_id"] = out["doc_id"].astype("Int64")
        return out

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer, spaces_matter=True).encode
        first = TaskContext.get().partitionId() << 36
        doc_ids, ids, held = [], [], 0
        for batch in batches:
            texts, names = batch["text"].tolist(), batch["doc_id"].tolist()
            for a, b in slices(texts, ENCODED_AT_ONCE):
                new = [np.frombuffer(x + end, dtype="<u2") for x in encode(texts[a:b])]
                doc_ids += names[a:b]
                ids += new
                held += sum(map(len, new))
                if held >= BLOCK_TOKENS:
                    yield block(doc_ids, ids, first)
                    first += held
                    doc_ids, ids, held = [], [], 0
        if ids:
            yield block(doc_ids, ids, first)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(run, columns)


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 2,048 tokens, without their ids."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                          with_ids=False)
