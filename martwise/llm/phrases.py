"""Phrases whose words stand together far more often than apart.

Every word starts one window of four words, padded at a piece's end. Only these
longest windows are counted; a ROLLUP then sums them over successively shorter
prefixes, which gives the occurrences of all phrases and words at once, since a
phrase occurs wherever a window begins with it.

Most windows are rare, and so are their prefixes. They are dealt by range, so
that windows with equal prefixes lie side by side, and each is cut back to its
longest prefix that may be frequent before the ROLLUP.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwise.llm.pieces import text_slices
from martwise.llm.storage import stored

WORDS = 4
LEAST = 30           # occurrences of a phrase
CONTAINED = 80       # percent of a phrase's occurrences that lie in one longer phrase
TOP = 2000
SHARES = 64          # parts of a lang that are ranked apart at first
SLICE_CHARS = 5_000_000

# Capital letters become small ones, tabs spaces, and what ends a piece a line break.
BYTES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)


def local_windows(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The different windows of some texts, as four words with spaces between, and their counts."""
    text = b"\n".join(t.encode() for t in texts).translate(BYTES).replace(b"\n", b" \n ")
    words = pc.split_pattern(pa.array([text + b" \n " * WORDS], pa.large_binary()), b" ").flatten()
    words = words.filter(pc.not_equal(words, b"")).dictionary_encode()
    known, codes = words.dictionary, words.indices.to_numpy().astype(np.int64)
    end = known.index(b"\n").as_py()
    lead = [codes[i:len(codes) - WORDS + 1 + i] for i in range(WORDS)]
    for i in range(1, WORDS):   # nothing follows the end of a piece
        lead[i] = np.where(lead[i - 1] == end, end, lead[i])
    lead = [c[lead[0] != end] for c in lead]
    halves = [pd.factorize(a << 32 | b) for a, b in (lead[:2], lead[2:])]
    pairs, counts = np.unique(halves[0][0] << 32 | halves[1][0], return_counts=True)
    found = [halves[0][1][pairs >> 32], halves[1][1][pairs & 0xFFFFFFFF]]
    known = pa.array([None if i == end else w for i, w in enumerate(known.to_pylist())], pa.binary()).fill_null(b"")
    columns = [known.take(pa.array(c)) for half in found for c in (half >> 32, half & 0xFFFFFFFF)]
    return pc.binary_join_element_wise(*columns, b" ").cast(pa.string()), counts


def windows(documents: DataFrame) -> DataFrame:
    """lang, window and n, counted in parts: a window may come several times."""

    def count(batches):
        for batch in batches:
            langs, texts = batch.column("lang").to_pylist(), batch.column("text").to_pylist()
            of = {}
            for lang, text in zip(langs, texts):
                of.setdefault(lang, []).append(text)
            for lang, texts in of.items():
                for part in text_slices(texts, SLICE_CHARS):
                    found, counts = local_windows(part)
                    yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang), len(found)), found, pa.array(counts, pa.int64())],
                                                     ["lang", "window", "n"])

    return documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        count, "lang string, window string, n long")


def without_rare_ends(found: DataFrame, least: int) -> DataFrame:
    """Windows as columns w1 to w4, without the words that only rare phrases have.

    Equal prefixes lie side by side. A prefix that touches the edge of a batch
    may go on in the next one and is kept; the sums stay exact either way.
    """

    def cut(batches):
        for batch in batches:
            words = pc.split_pattern(batch.column("window"), " ").flatten().dictionary_encode()
            codes = words.indices.to_numpy().reshape(-1, WORDS).astype(np.int64)
            n, lang = batch.column("n").to_numpy(), batch.column("lang").dictionary_encode()
            before = lang.indices.to_numpy()
            changed = np.append(True, before[1:] != before[:-1])
            kept = np.zeros(len(n), np.int64)
            for i in range(WORDS):
                changed[1:] |= codes[1:, i] != codes[:-1, i]
                sums = np.add.reduceat(n, np.flatnonzero(changed))
                sums[[0, -1]] = least
                kept += (sums >= least)[np.cumsum(changed) - 1]
            known = pa.concat_arrays([words.dictionary, pa.array([""], words.dictionary.type)])
            codes[np.arange(WORDS) >= kept[:, None]] = len(known) - 1
            frame = pd.DataFrame(codes).assign(lang=before, n=n).groupby(["lang", *range(WORDS)], sort=False)["n"].sum().reset_index()
            yield pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array(frame["lang"])), *[known.take(pa.array(frame[i])) for i in range(WORDS)],
                 pa.array(frame["n"])], ["lang", *[f"w{i + 1}" for i in range(WORDS)], "n"])

    dealt = found.repartitionByRange("lang", "window").sortWithinPartitions("lang", "window")
    return dealt.mapInArrow(cut, "lang string, " + ", ".join(f"w{i + 1} string" for i in range(WORDS)) + ", n long")


def phrase_counts(documents: DataFrame, least: int = LEAST) -> DataFrame:
    """lang, size, phrase and f for words and phrases with ``least`` occurrences;
    size 0 has the number of all words of a lang."""
    columns = [f"w{i + 1}" for i in range(WORDS)]
    sums = without_rare_ends(windows(documents), least).rollup("lang", *columns).agg(
        F.sum("n").alias("f"), F.grouping_id().alias("missing"))
    size = WORDS - F.bit_count("missing")
    phrase = F.array_join(F.array_compact(F.array(*columns)), " ")
    whole = F.element_at(F.array(F.lit("-"), *columns), (size + 1).cast("int")) != ""   # its last word is no padding
    return (sums.where(F.col("lang").isNotNull() & (size >= 0)).where(whole & ((size == 0) | (F.col("f") >= least)))
            .select("lang", size.cast("int").alias("size"), phrase.alias("phrase"), "f"))


def collocations(documents: DataFrame, least: int = LEAST, contained: int = CONTAINED, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to four words in each lang, by score.

    ``documents`` has lang (null: und) and text (null: empty). A phrase is cut in two
    where this gives the lowest score, 2,000,000 times its occurrences a by those
    of both parts, l + r, rounded down; the first such cut counts. Phrases with
    ``contained`` percent of their occurrences in one longer phrase are left
    out. Returned: lang, rank, phrase, a, l, r, n (all words of the lang),
    score. Equal scores rank by a, then by phrase. Repeated rows count each time.
    """
    counts = stored(phrase_counts(documents, least), "phrases")
    words = F.split("phrase", " ")
    candidates = counts.where("size > 1").select("lang", "phrase", "size", words.alias("words"), F.col("f").alias("a"))

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("first"),
        part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("rest"))
    parts = counts.where("size > 0")
    cuts = (cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
            .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"]))
    score = F.expr("CAST(2000000 AS DECIMAL(10,0)) * CAST(a AS DECIMAL(20,0)) DIV (CAST(l AS DECIMAL(20,0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.col("size") - length + 1), lambda start: F.array_join(F.slice("words", start, length), " "))))
    inner = candidates.where("size > 2").select("lang", F.explode(spans).alias("phrase"), "a").groupBy("lang", "phrase").agg(
        F.max("a").alias("longer"))
    exact = [F.col(c).cast("decimal(20,0)") for c in ("longer", "a")]
    held = F.col("longer").isNotNull() & (100 * exact[0] >= contained * exact[1])
    kept = scored.join(inner, ["lang", "phrase"], "left").where(~held).select("lang", "phrase", "a", "best.*")
    # The best of each share come first, so that the last ranking sees few phrases however many a lang has.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    kept = kept.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES)))
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return (kept.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark, folder: str) -> DataFrame:
    """The leading phrases of each language in all documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
