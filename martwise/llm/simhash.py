"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints of 64 bits that differ in at most three bits differ in at most
three of their eight bytes, so they share at least five bytes by position. An
inverted index from positional bytes to fingerprints finds such pairs: a pair's
shared bytes are tallied, pairs below five are dropped, the rest are compared.

A list for a single position and byte value would hold 1/256 of all
fingerprints. The lists are therefore kept for four positions at a time. Any
three positions lie inside one of the 14 blocks of the Steiner system S(3,4,8),
whose complement is a block too, so every pair wanted meets in some list.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwise.llm.components import components
from martwise.llm.frames import map_frames
from martwise.llm.pieces import text_slices
from martwise.llm.storage import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
LIST_PART = 1024  # fingerprints of a long list that are compared with as many others in one step


def position_sets() -> list[tuple[int, ...]]:
    """The 4-subsets of the positions 0 to 7 whose members cancel out under exclusive or."""
    return [s for s in combinations(range(8), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is 1 if more than half of the shingles' hashes have it.

    Words are runs of anything but ASCII white space, A-Z in lower case.
    Repeated shingles count each time; a text of fewer words is one shingle;
    without words the fingerprint is 0.
    """
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    n = max(1, len(tokens) - words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, SEED) for s in shingles), "<u8", n)
    counts = np.zeros(64, np.int64)
    for start in range(0, n, 50_000):
        bits = np.unpackbits(hashes[start:start + 50_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and its fingerprint as a signed long; a null text counts as empty."""

    def measure(batches):
        for frame in batches:
            found = [fingerprint(t, words) for part in text_slices(frame["text"]) for t in part]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "fingerprint": np.array(found, np.uint64).view(np.int64)})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_frames(documents.select("doc_id", "text"), measure, f"doc_id {kind}, fingerprint long")


def list_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that hold a list's near fingerprints together: each to the smallest of its group."""
    by_byte = prints.view(np.uint8).reshape(-1, 8)
    shared = np.zeros((len(prints), len(prints)), np.uint8)
    for position in range(8):
        shared += by_byte[:, None, position] == by_byte[None, :, position]
    left, right = np.nonzero(np.triu(shared >= 8 - max_bits, 1))
    near = np.bitwise_count(prints[left] ^ prints[right]) <= max_bits
    left, right = left[near], right[near]
    group = np.arange(len(prints))
    while True:
        low = np.minimum(group[left], group[right])
        following = group.copy()
        np.minimum.at(following, left, low)
        np.minimum.at(following, right, low)
        following = following[following]
        if (following == group).all():
            break
        group = following
    member = np.flatnonzero(group != np.arange(len(prints)))
    return prints[member], prints[group[member]]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints at ``max_bits`` or fewer differing bits.

    Not every such pair is returned, but enough of them that the same
    fingerprints are connected; a group of n costs fewer than n rows per list.
    Long lists are compared part by part, each pair of parts in a row of its own.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the index guarantees a meeting for at most 3 differing bits")
    masks = [sum(0xFF << 8 * p for p in s) for s in position_sets()]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("positions"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes"))
                     for i, m in enumerate(signed)])
    postings = prints.select("fingerprint", F.explode(keys).alias("key"))
    sizes = (postings.groupBy("key").count().where("count > 1")
             .withColumn("parts", F.ceil(F.col("count") / LIST_PART).cast("int")).drop("count"))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    lists = (postings.join(sizes, "key").withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .groupBy("key", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"))
             .agg(F.collect_list("fingerprint").alias("prints")).where(F.size("prints") > 1).select("prints"))

    def compare(batches):
        for frame in batches:
            found = [list_links(np.sort(np.asarray(p, np.int64)).view(np.uint64), max_bits) for p in frame["prints"]]
            a, b = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.uint64)]) for i in (0, 1))
            yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return lists.mapInPandas(compare, "a long, b long")


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint and component_id of every row of ``documents``.

    Documents link when their fingerprints differ in ``max_bits`` bits or
    fewer; component_id is the smallest doc_id reachable over links. Empty and
    null texts share fingerprint 0. A null doc_id is never the smallest unless
    its component has no other.
    """
    prints = stored(fingerprints(documents, words), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    joined = components(near_links(classes.select("fingerprint"), max_bits))
    roots = (classes.join(joined, classes.fingerprint == joined.node, "left")
             .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")))
    lowest = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    owners = roots.join(lowest, "root").select("fingerprint", "component_id")
    return prints.join(owners, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_groups(spark, folder: str) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each near-duplicate group: that of the smallest doc_id.

    A row that stands several times, with equal doc_id and text, stays once. Different
    texts under one doc_id stay or go together: they go only if all are copies.
    Rows without a doc_id can't be told apart and all stay.
    """
    by_id = near_duplicates(documents).where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("_id")).agg(
        F.min(F.col("doc_id") != F.col("component_id")).alias("copy"), F.count(F.lit(1)).alias("rows"))
    special = stored(by_id.where("copy OR rows > 1"), "copies")
    repeated = special.where("NOT copy")
    single = documents.join(special, documents.doc_id == special["_id"], "left_anti")
    # Only rows of repeated ids are compared by their texts.
    return single.unionByName(documents.join(repeated, documents.doc_id == repeated["_id"], "left_semi")
                              .dropDuplicates(["doc_id", "text"]))
