"""Encoding with a SentencePiece byte-pair model in time linear in the text.

Every prefix of a text has exactly one encoding, so it is enough to keep the
last token of each prefix. An automaton lists the pieces that end at a place;
the right one is the only piece that is compatible with the last token before
it: merging the text of both again yields these two. The ids are then read
from the end backwards.

Most words recur. Texts are cut into words where no piece of the model could
span the cut, and the ids of each word are remembered.
"""

from __future__ import annotations

import re
from array import array
from functools import cache
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwise.llm.pieces import text_slices, tokenizer_file

SPACE = "▁"  # what a model writes for a space
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
# Ways to cut a text into words, the finest first; each cuts between two characters whatever surrounds them.
WORDS = [re.compile(pattern, re.DOTALL) for pattern in (
    f"{SPACE}*(?:[{LETTERS}]+|[^{SPACE}{LETTERS}]+)|{SPACE}+", f"{SPACE}*[^{SPACE}]+|{SPACE}+", ".+")]
NORMAL, USER_DEFINED, UNUSED, BYTE = 1, 4, 5, 6  # kinds of pieces in a model file
REMEMBERED = 1_000_000
SLICE_CHARS = 6_000_000


class PrefixEncoder:
    """Gives the same ids as the model's own encoder, without begin and end ids.

    Models need byte pieces for characters they lack, and no pieces that a user
    defined or set aside; others are refused. At most about ``remembered``
    words, and as many pairs, stay in memory; more only cost time.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.model = SentencePieceProcessor(model_file=path)
        pieces = sentencepiece_model_pb2.ModelProto.FromString(self.model.serialized_model_proto()).pieces
        kinds = {p.type for p in pieces}
        if BYTE not in kinds or kinds & {USER_DEFINED, UNUSED}:
            raise ValueError(f"{path}: only byte-pair models with byte pieces and without special ones")
        self.pieces = [p.piece for p in pieces]
        self.scores = {p.piece: p.score for p in pieces if p.type == NORMAL}
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # With each piece: its length, and which pieces may stand before it as far as known.
        self.automaton = ahocorasick.Automaton()
        for number, p in enumerate(pieces):
            if p.type == NORMAL:
                self.automaton.add_word(p.piece, (number, len(p.piece), {}))
        self.automaton.make_automaton()
        # Merges never cross a cut that lies in no piece.
        self.cut = next(w for w in WORDS if all(w.fullmatch(p) and len(w.findall(p)) == 1 for p in self.scores))
        self.splits = not any(SPACE in p.lstrip(SPACE) for p in self.scores)
        self.remembered = remembered
        self.words: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}  # the same for what follows one space
        self.steps = cache(self._steps)

    def _steps(self, number: int, side: int) -> list[tuple[float, str]] | None:
        """How merging builds a piece out of characters: the score of each next
        merge with what stands at the piece's end (side -1) or start (0) before
        it. None if merging its text yields other pieces."""
        piece = self.pieces[number]
        parts, steps = list(piece), []
        while len(parts) > 1:
            joined = [(self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not joined:
                return None
            score, i = max(joined)  # the best piece, the leftmost among equals
            steps.append((score, parts[side]))
            parts[-i:2 - i] = [parts[-i] + parts[1 - i]]
        return [*steps, (-inf, piece)]

    def _compatible(self, before: int | None, piece: int) -> bool:
        """Whether merging the text of two pieces yields just these two: no merge
        across their border may come up before both are complete."""
        right = self.steps(piece, 0)
        if right is None or before is None:
            return right is not None
        left = self.steps(before, -1)
        i = j = 0
        while True:
            (next_left, a), (next_right, b) = left[i], right[j]
            across = self.scores.get(a + b)
            if across is not None and across > next_left and across >= next_right:
                return False
            if next_left == next_right == -inf:
                return True
            if next_left >= next_right:
                i += 1
            else:
                j += 1

    def _word_ids(self, word: str) -> bytes:
        last = [None] * (len(word) + 1)  # of each prefix; also none after a character without a piece
        for end, (piece, length, before) in self.automaton.iter(word):
            end += 1
            if last[end] is None:
                previous = last[end - length]
                fits = before.get(previous)
                if fits is None:
                    fits = before[previous] = self._compatible(previous, piece)
                if fits:
                    last[end] = piece
        ids, end = array("i"), len(word)
        while end:
            piece = last[end]
            if piece is None:
                end -= 1
                ids.extend([self.bytes[b] for b in reversed(word[end].encode())])
            else:
                ids.append(piece)
                end -= len(self.pieces[piece])
        ids.reverse()
        return ids.tobytes()

    def _remembered_ids(self, text: str) -> bytes:
        out = []
        for word in self.cut.findall(text):
            ids = self.words.get(word)
            if ids is None:
                if len(self.words) >= self.remembered:
                    self.words.clear()
                ids = self.words[word] = self._word_ids(word)
            out.append(ids)
        return b"".join(out)

    def ids(self, texts: list[str]) -> list[bytes]:
        """Per text, its ids as consecutive 32-bit integers."""
        texts = self.model.normalize(texts)
        out = [b""] * len(texts)
        # Mostly one space stands before each word. Then every different word is looked up once for all texts.
        plain = [i for i, t in enumerate(texts) if self.splits and t[:1] == SPACE != t[-1] and SPACE * 2 not in t]
        for i in set(range(len(texts))).difference(plain):
            out[i] = self._remembered_ids(texts[i])
        if plain:
            words = pc.split_pattern(pa.array([texts[i][1:] for i in plain], pa.large_string()), SPACE)
            coded = words.flatten().dictionary_encode()
            if len(self.spaced) >= self.remembered:
                self.spaced.clear()
            known, found = self.spaced, []
            for word in coded.dictionary.to_pylist():
                ids = known.get(word)
                if ids is None:
                    ids = known[word] = self._remembered_ids(SPACE + word)
                found.append(ids)
            sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
            codes = coded.indices.to_numpy()
            ends = np.cumsum(sizes[codes])
            places = np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[codes] - ends + sizes[codes], sizes[codes])
            raw = np.frombuffer(b"".join(found), np.int32)[places].tobytes()
            last = (4 * ends[words.offsets.to_numpy()[1:] - 1]).tolist()
            for i, start, end in zip(plain, [0, *last], last):
                out[i] = raw[start:end]
        return out


@cache
def encoder(path: str) -> PrefixEncoder:
    """One encoder for each Python worker, which serves many tasks."""
    return PrefixEncoder(path)


def encoded(documents: DataFrame, model: str) -> DataFrame:
    """Each row's doc_id, the ids of its whole text, and the text decoded from them.

    ``model`` is a path that every executor reaches. A null text counts as
    empty, which has no ids. Rows are independent: repeated and null doc_ids
    stay, and other columns are not read.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def encode(batches):
        known = encoder(model)
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column("text").to_pylist(), SLICE_CHARS):
                ids = known.ids(texts)
                values = pa.py_buffer(b"".join(ids))
                ends = pa.array([0, *map(len, ids)], pa.int64()).to_numpy().cumsum() // 4
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                 pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, values]))
                decoded = [known.model.decode(x) for x in lists.to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(done, len(texts)), lists,
                                                  pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])
                done += len(texts)

    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>, decoded string")


def piece_encoded_documents(spark, folder: str) -> DataFrame:
    """Number and hash of every document's ids, and hash of the text they decode to."""
    rows = encoded(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("piece_bpe_32k.model"))
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
