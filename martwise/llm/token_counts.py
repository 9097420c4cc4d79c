"""Token counts of the sections of documents.

A document is encoded once and as a whole, since its parts alone would encode
to other tokens at their edges. Each token's character span is then joined to
the section it lies in. A token over a boundary counts for the section that
holds most of its characters, the earlier one if there are several.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from martwise.llm.frames import map_frames
from martwise.llm.pieces import PieceEncoder, tokenizer_file


def line_ends(text: str) -> np.ndarray:
    """End of each line, its line break included; an empty text is one empty line."""
    ends = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), "<u4") == 10) + 1
    return ends if len(ends) and ends[-1] == len(text) else np.append(ends, len(text))


def section_tokens(spans: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Tokens of each section. ``spans`` has a row (start, end) for each token; sections follow one another."""
    first = np.searchsorted(ends, spans[:, 0], side="right")
    last = np.searchsorted(ends, np.maximum(spans[:, 1] - 1, spans[:, 0]), side="right")
    section = np.minimum(first, len(ends) - 1)
    for token in np.flatnonzero(last > first):
        start, end = spans[token]
        edges = np.clip(np.concatenate([[start], ends[first[token]:last[token]], [end]]), start, end)
        section[token] = first[token] + int(np.argmax(np.diff(edges)))
    return np.bincount(section, minlength=len(ends))


def token_counts(documents: DataFrame, tokenizer: str, ends_of: Callable[[str], np.ndarray] = line_ends) -> DataFrame:
    """A row for each section of each document: doc_id, section (from 0), start, length, n_tokens.

    ``ends_of`` gives the ends of a text's sections, ascending, the last at the
    text's end. A section's n_tokens may be 0; over a document they add up to
    its tokens. A null text is an empty one. Rows with equal or null doc_ids
    are counted apart.
    """

    def count(batches):
        encoder = PieceEncoder(tokenizer)
        for frame in batches:
            texts = [t or "" for t in frame["text"]]
            ends = [np.asarray(ends_of(t), np.int64) for t in texts]
            counts = [section_tokens(s, e) for s, e in zip(encoder.spans(texts), ends)]
            sizes = [len(e) for e in ends]
            starts = np.concatenate([np.append(0, e[:-1]) for e in ends] or [np.zeros(0, np.int64)])
            yield pd.DataFrame({
                "doc_id": frame["doc_id"].repeat(sizes).reset_index(drop=True),
                "section": np.concatenate([np.arange(n) for n in sizes] or [np.zeros(0, np.int64)]), "start": starts,
                "length": np.concatenate([*ends, np.zeros(0, np.int64)]) - starts,
                "n_tokens": np.concatenate([*counts, np.zeros(0, np.int64)])})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_frames(
        documents.select("doc_id", "text"), count, f"doc_id {kind}, section int, start long, length long, n_tokens long")


def line_token_counts(spark, folder: str) -> DataFrame:
    """Tokens of every line of every document."""
    return token_counts(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"))
