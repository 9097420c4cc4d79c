"""Encoding of whole texts with a ``tokenizers`` file, faster than text by text.

A byte-pair encoder works inside pre-tokens, and the pre-tokenizers used here
never join what stands before a space to the space and the visible character
after it. A text cut at those spaces therefore encodes to the same ids piece by
piece, and most pieces have been seen before, so their ids are looked up.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CUT = re.compile(r" (?=\S)")
SPACED = re.compile(r" \s")
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
MARKS = r"[!-&(-/:-@\[-`{-~]*"  # ASCII punctuation but the apostrophe
# A word with marks after it, alone or before a line break and another one.
WORD = re.compile(rf"([{LETTERS}]+)({MARKS})(?:\n([{LETTERS}]+)({MARKS}))?")
REMEMBERED_PIECES = 800_000
SLICE_CHARS = 2_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_slices(texts: Sequence[str | None], chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``chars`` characters; null becomes empty."""
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= chars:
            yield held
            held, size = [], 0
    if held:
        yield held


class PieceEncoder:
    """Gives the ids, or the character spans, of the tokens of each whole text.

    At most about ``remembered`` pieces stay in memory; beyond that the store
    starts anew, which costs time and changes no result. Strings of special
    tokens in a text are ordinary text. A null or empty text has no tokens.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED_PIECES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.model._resize_cache(0)  # the pieces are remembered here
        self.remembered = remembered
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        # What the model is given for a letter, and for the space before a word.
        self.letters = {ord(c): self._prepared(c) for c in map(chr, range(256)) if WORD.fullmatch(c)}
        self.space = self._prepared(" a").removesuffix(self._prepared("a"))
        self.line_break = self._ids(["\n"])[0]

    def _prepared(self, text: str) -> str:
        normalizer = self.tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _word_ids(self, word: str, marks: str, space: str) -> bytes:
        """Ids of letters and the marks after them; plain words go straight to the model."""
        ids = self.words.get(space + word)
        if ids is None:
            found = self.tokenizer.model.tokenize(space + word.translate(self.letters))
            ids = self.words[space + word] = array("I", [t.id for t in found]).tobytes()
        if marks:
            after = self.words.get(marks)
            if after is None:
                after = self.words[marks] = self._ids([marks])[0]
            return ids + after
        return ids

    def _spaced_ids(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece with a space before it."""
        if len(self.words) > self.remembered:
            self.words.clear()
        out, other = [], []
        for piece in pieces:
            plain = WORD.fullmatch(piece)
            if not plain:
                other.append(len(out))
                out.append(b"")
                continue
            word, marks, following, more = plain.groups()
            ids = self._word_ids(word, marks, self.space)
            out.append(ids + self.line_break + self._word_ids(following, more, "") if following else ids)
        for i, ids in zip(other, self._ids([" " + pieces[i] for i in other])):
            out[i] = ids
        return out

    def _spaced_spans(self, pieces: list[str]) -> list[bytes]:
        return self._spans([" " + piece for piece in pieces])

    def _spans(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        return [np.array(x.offsets, "<i4").tobytes() for x in found]

    def _tokens(self, cut: pa.ListArray, opening, spaced, kind: str) -> tuple[np.ndarray, ...]:
        """What the pieces of a list of texts encode to, end to end.

        Returned: the tokens' values, the piece of each token, and each text's end among the tokens.
        """
        pieces = cut.flatten().dictionary_encode()
        distinct, codes = pieces.dictionary.to_pylist(), pieces.indices.to_numpy().astype(np.int64)
        firsts = cut.offsets.to_numpy()[:-1] - cut.offsets[0].as_py()
        new = [p for p in distinct if p not in self.known]
        if len(self.known) + len(new) > self.remembered:
            self.known.clear()
            new = distinct
        self.known.update(zip(new, spaced(new)))
        values = [*map(self.known.__getitem__, distinct), *opening([distinct[c] for c in codes[firsts]])]
        codes[firsts] = len(distinct) + np.arange(len(firsts))  # no space stands before a text's first piece
        data = np.frombuffer(b"".join(values), kind)
        sizes = np.fromiter(map(len, values), np.int64, len(values)) // data.dtype.itemsize
        starts, counts = (np.cumsum(sizes) - sizes)[codes], sizes[codes]
        ends = np.cumsum(counts)
        piece = np.repeat(np.arange(len(codes)), counts)
        return data[(starts - ends + counts)[piece] + np.arange(len(piece))], piece, ends[np.append(firsts[1:], len(codes)) - 1]

    def _cut(self, texts: list[str]) -> Iterator[tuple[list[int], pa.ListArray]]:
        """Texts as lists of pieces, those with longer runs of white space apart; with their numbers."""
        odd = [i for i, t in enumerate(texts) if t.endswith(" ") or SPACED.search(t)]
        plain = sorted(set(range(len(texts))) - set(odd))
        if plain:
            yield plain, pc.split_pattern(pa.array([texts[i] for i in plain], pa.string()), " ")
        if odd:
            yield odd, pa.array([CUT.split(texts[i]) for i in odd], pa.list_(pa.string()))

    def ids(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        """Per text, its ids as consecutive little-endian unsigned 32-bit integers."""
        for part in text_slices(texts):
            out = [b""] * len(part)
            for numbers, cut in self._cut(part):
                ids, _, ends = self._tokens(cut, self._ids, self._spaced_ids, "<u4")
                raw = ids.tobytes()
                for i, start, end in zip(numbers, [0, *ends.tolist()], ends.tolist()):
                    out[i] = raw[4 * start:4 * end]
            yield from out

    def spans(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """Per text, an array with a row (start, end) of character positions for each token."""
        for part in text_slices(texts):
            out = [np.zeros((0, 2), np.int64)] * len(part)
            for numbers, cut in self._cut(part):
                spans, piece, ends = self._tokens(cut, self._spans, self._spaced_spans, "<i4,<i4")
                lengths = pc.utf8_length(cut.flatten()).to_numpy().astype(np.int64) + 1
                firsts = cut.offsets.to_numpy()[:-1] - cut.offsets[0].as_py()
                before = np.cumsum(lengths) - lengths  # characters before each piece, its own text's only:
                before -= np.repeat(before[firsts], np.diff(np.append(firsts, len(lengths)))) + 1
                before[firsts] += 1  # other pieces are encoded with the space before them
                pairs = spans.view("<i4").reshape(-1, 2) + before[piece][:, None]
                for i, start, end in zip(numbers, [0, *ends.tolist()], ends.tolist()):
                    out[i] = pairs[start:end]
            yield from out
