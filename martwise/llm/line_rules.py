"""Quality rules on lines that many documents of a host share.

Lines are normalised and hashed, and per host the different texts that hold a
line are counted. Lines above the host's limit are navigation, notices and the
like: they are taken out, and a document that loses most of its words, or is
left with too few, is rejected. Rules on a document's own text come first.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwise.llm.frames import map_frames
from martwise.llm.storage import stored

LINE_SHARE = 0.01       # a line in at most this share of a host's texts stays,
LINE_TEXTS = 3          # and so does one in at most so many, which may repeat by chance
LEAST_WORDS = 10
LOST_SHARE = 0.5        # a document that loses more of its words is depleted
REPEATED_PERCENT = 20   # most words in repeated windows
WINDOW = 5
SENT_LINES = 200_000    # shared lines that every task may hold; more are joined to the texts

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
DIGITS = re.compile(rb"[0-9]+")
MIXER = np.uint64(0x9E3779B97F4A7C15)


def key(content: bytes) -> int:
    """A 64-bit hash that every worker gives alike."""
    import xxhash

    return xxhash.xxh64_intdigest(content) - (1 << 63)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words which the text holds more than once."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for i in range(window):
        runs = (runs ^ (runs >> np.uint64(29))) * MIXER + hashes[i:i + n]
    order = np.argsort(runs)
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    found = np.zeros(n + window, np.int64)
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    found[starts] += 1
    found[starts + window] -= 1
    return int((np.cumsum(found) > 0).sum())


def line_key(line: bytes) -> int:
    """The same for lines that differ only in case, white space and numbers."""
    return key(DIGITS.sub(b"0", b" ".join(line.lower().split())))


def without_lines(text: str, gone: set[int]) -> str:
    """``text`` without the lines whose keys are in ``gone``; blank lines stay."""
    return b"\n".join(x for x in text.encode().split(b"\n") if not x.strip() or line_key(x) not in gone).decode()


def measure(text: str | None) -> tuple[int, ...]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    text = text or ""
    raw = text.encode()
    words = raw.split()  # at ASCII white space
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (len(words), len(text) - len(raw) + len(raw.translate(None, SPACE)), len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def shared_lines(texts: DataFrame, line_texts: int = LINE_TEXTS, line_share: float = LINE_SHARE) -> tuple[DataFrame, DataFrame]:
    """host and key of the lines to take out, and host, content and line of all different texts.

    ``texts`` has the columns host, content (a hash of the text) and text.
    """

    def keyed(batches):
        for frame in batches:
            lines = [list({line_key(x) for x in (t or "").encode().split(b"\n") if x.strip()}) for t in frame["text"]]
            yield pd.DataFrame({"host": frame["host"], "content": frame["content"], "lines": lines})

    texts = stored(map_frames(texts, keyed, "host string, content long, lines array<long>")
                   .groupBy("host", "content").agg(F.any_value("lines").alias("lines")), "lines")
    limits = texts.groupBy("host").agg(F.greatest(F.lit(line_texts), F.count("*") * line_share).alias("limit"))
    lines = texts.select("host", "content", F.explode("lines").alias("line"))
    shared = (lines.groupBy("host", "line").count().where(F.col("count") > line_texts)
              .join(limits, "host").where("count > limit").select("host", "line"))
    return stored(shared, "shared"), lines


def judged(documents: DataFrame, host: str = "source", line_texts: int = LINE_TEXTS, line_share: float = LINE_SHARE,
           sent_lines: int = SENT_LINES) -> DataFrame:
    """Every row's text without its shared lines, with measures and verdict.

    Returned: doc_id, text, the five measures of the text as it was, base_failed,
    n_shared_words (words taken out), kept. ``host`` names the column of the site
    a document comes from; null is a host of its own. A null or empty text has no
    words and fails. Copies of a text count once for its lines, and each row is
    judged by itself, whatever its doc_id. Up to ``sent_lines`` shared lines go to
    every task, so that no text is shuffled; more are joined to their texts.
    """

    def cleaned(batches):
        for frame in batches:
            if known is None:
                gone = [set() if g is None else set(g.tolist()) for g in frame["gone"]]
            else:
                gone = [known.value.get(h, set()) for h in frame["host"]]
            out = pd.DataFrame([measure(t) for t in frame["text"]], columns=MEASURES)
            texts = [without_lines(t, g) if t and g else t for t, g in zip(frame["text"], gone)]
            left = [len(t.encode().split()) if t and g else n for n, t, g in zip(out["n_words"], texts, gone)]
            yield out.assign(doc_id=frame["doc_id"], text=texts, n_shared_words=out["n_words"] - left)

    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", "text", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                             F.xxhash64("text").alias("content"))
    shared, lines = shared_lines(texts.select("host", "content", "text"), line_texts, line_share)
    known = None
    if shared.count() <= sent_lines:
        by_host = {}
        for name, line in shared.collect():
            by_host.setdefault(name, set()).add(line)
        known = documents.sparkSession.sparkContext.broadcast(by_host)
        texts = texts.select("doc_id", "text", "host")
    else:
        gone = stored(lines.join(shared, ["host", "line"]).groupBy("host", "content").agg(F.collect_list("line").alias("gone")), "gone")
        texts = texts.join(gone, ["host", "content"], "left").select("doc_id", "text", "gone")
    rows = map_frames(texts, cleaned, f"doc_id {kind}, text string, n_shared_words long, " + ", ".join(f"{m} long" for m in MEASURES))

    n, lost = F.col("n_words"), F.col("n_shared_words")
    failed = (n < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * n)
    depleted = (lost > LOST_SHARE * n) | ((lost > 0) & (n - lost < LEAST_WORDS))
    return rows.select("doc_id", "text", *MEASURES, failed.alias("base_failed"), "n_shared_words", (~failed & ~depleted).alias("kept"))


def document_line_rules(spark, folder: str) -> DataFrame:
    """Verdict of the quality rules on every document; hosts are the documents' sources."""
    return judged(spark.read.parquet(f"{folder}/documents.parquet")).drop("text")
