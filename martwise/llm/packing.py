"""Packing of documents into training sequences of several lengths.

Windows come in tiers: the context size and its halves down to the smallest.
A document first fills whole windows of the largest tier; what remains goes to
the tier of the smallest window that holds it. Each tier is packed from its own
remainders, longest first, and the gap that a remainder leaves is filled with
the best fitting remainders of shorter tiers, the last of them cut to fit. All
windows are thus full, and no sequence needs padding.

Sequences of one length are dealt into step groups of equal numbers of tokens.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwise.llm.frames import map_frames
from martwise.llm.pieces import PieceEncoder, tokenizer_file

CONTEXT = 2048
SMALLEST = 256
END_ID = 1
STEP_TOKENS = 32_768
BUFFER_DOCUMENTS = 4_096  # remainders that wait together for a place

Piece = tuple[int, int, int]  # document number, start, length


class Packer:
    """Packs documents, given by number and length, into full windows.

    ``sequences`` yields (window length, pieces) as soon as enough remainders
    wait; ``finish`` places the last ones, in windows down to one token.
    """

    def __init__(self, context: int = CONTEXT, smallest: int = SMALLEST):
        if smallest < 1 or context & (context - 1) or smallest & (smallest - 1) or smallest > context:
            raise ValueError("window lengths must be powers of two")
        self.context, self.smallest = context, smallest
        self.waiting: list[tuple[int, int, int]] = []  # (length, document, start), ascending

    def add(self, document: int, length: int) -> Iterator[tuple[int, list[Piece]]]:
        whole = length - length % self.context
        for start in range(0, whole, self.context):
            yield self.context, [(document, start, self.context)]
        if length > whole:
            insort(self.waiting, (length - whole, document, whole))

    def _fill(self, window: int, pieces: list[Piece]) -> list[Piece]:
        """Close a window's gap: best fits first, then a cut from the shortest remainder that is too long."""
        gap = window - sum(p[2] for p in pieces)
        while gap:
            at = bisect_right(self.waiting, (gap, float("inf"), 0))
            if at and (self.waiting[at - 1][0] == gap or self.waiting[at - 1][0] * 2 > gap or at == len(self.waiting)):
                length, document, start = self.waiting.pop(at - 1)
            else:
                length, document, start = self.waiting.pop(at)
                insort(self.waiting, (length - gap, document, start + gap))
                length = gap
            pieces.append((document, start, length))
            gap -= length
        return pieces

    def pack(self, keep: int = 0) -> Iterator[tuple[int, list[Piece]]]:
        """Fill windows until the remainders that wait hold less than one context, or ``keep`` are left."""
        left = sum(w[0] for w in self.waiting)
        while left >= self.context and len(self.waiting) > keep:
            length, document, start = self.waiting.pop()
            window = max(self.smallest, 1 << (length - 1).bit_length())
            yield window, self._fill(window, [(document, start, length)])
            left -= window

    def finish(self) -> Iterator[tuple[int, list[Piece]]]:
        yield from self.pack()
        while left := sum(w[0] for w in self.waiting):
            window = 1 << (left.bit_length() - 1)
            yield window, self._fill(window, [])


SCHEMA = ("start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
          "sequence_length long, step_group long")


def packed(documents: DataFrame, tokenizer: str, context: int = CONTEXT, smallest: int = SMALLEST,
           step_tokens: int = STEP_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pack every text of ``documents``; one row for each piece of a document.

    ``tokenizer`` is the path of a tokenizers file, present on every executor.
    ``end_id`` follows each document, so a null or empty text has one token.
    Each input partition is packed by itself, with nothing shuffled. Returned
    per piece: doc_id, start (ids of the document before it), length,
    ids_crc32, doc_tokens, its place: sequence_id, offset, sequence_length,
    step_group, and its ids as little-endian unsigned 32-bit integers. A
    sequence is the ids of its pieces in order of offset. Rows with equal or
    null doc_ids are packed as documents of their own.
    """
    end = end_id.to_bytes(4, "little")

    def pack_partition(batches):
        encoder, packer = PieceEncoder(tokenizer), Packer(context, smallest)
        base = TaskContext.get().partitionId() << 32
        held: dict[int, list] = {}  # document number: its doc_id, ids and ids still to be placed
        made: dict[int, int] = {}
        number = sequence = 0
        groups: dict[tuple[int, int], int] = {}

        def rows(sequences):
            nonlocal sequence
            for window, pieces in sequences:
                nth = made[window] = made.get(window, -1) + 1
                turn = (window, nth * window // max(step_tokens, window))
                group = groups.setdefault(turn, len(groups))
                offset = 0
                for document, start, length in pieces:
                    doc = held[document]
                    yield (doc[0], start, length, bytes(memoryview(doc[1])[4 * start:4 * (start + length)]),
                           len(doc[1]) // 4, base + sequence, offset, window, base + group)
                    offset += length
                    doc[2] -= length
                    if not doc[2]:
                        del held[document]
                sequence += 1

        names = ["doc_id", *(field.split()[0] for field in SCHEMA.split(", "))]
        for frame in batches:
            out = []
            for doc_id, ids in zip(frame["doc_id"].tolist(), encoder.ids(frame["text"])):
                ids += end
                held[number] = [doc_id, ids, len(ids) // 4]
                out += rows(packer.add(number, len(ids) // 4))
                number += 1
                if len(packer.waiting) >= 2 * BUFFER_DOCUMENTS:
                    out += rows(packer.pack(BUFFER_DOCUMENTS))
            yield pd.DataFrame(out, columns=names)
        yield pd.DataFrame(list(rows(packer.finish())), columns=names)

    kind = documents.schema["doc_id"].dataType.simpleString()
    pieces = map_frames(documents.select("doc_id", "text"), pack_partition, f"doc_id {kind}, {SCHEMA}")
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
                         "sequence_length", "step_group", "ids")


def packed_documents(spark, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packed(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("word_bpe_49k.json")).drop("ids")
