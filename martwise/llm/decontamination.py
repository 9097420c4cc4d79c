"""Benchmark items inside training documents.

A short item in a long document has a Jaccard similarity near zero, so the
search asks for containment: which share of the item's word shingles does the
document hold? Items are partitioned by size, a partition holding those of up
to twice the shingles of the one before. Its largest item can lack
``missing = floor((1 - containment) * size)`` shingles and still match, so of the
``missing + 1`` smallest shingle hashes of any item in it, the item's MinHash
sketch, at least one is in every document that contains the item. Documents that
meet a sketch are then compared with the item's whole shingle set.

Items of fewer words than a shingle are one shingle of their own length, and
documents are searched for runs of that length too.

All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwise.llm.storage import stored

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def tokens(text: Column) -> Column:
    """A text's words: letters and digits count, case doesn't."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), "")


def shingles(text: Column, widths: list[int]) -> Column:
    """Hashes of a text's runs of as many words as ``widths`` say."""
    def runs(w: Column, width: int) -> Column:
        return F.when(F.size(w) < width, F.array().cast("array<bigint>")).otherwise(
            F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(w) - (width - 1))),
                        lambda i: F.xxhash64(*[F.try_element_at(w, i + k) for k in range(width)])))

    # A one-element array carries the words through the next step, so that they are split once.
    return F.element_at(F.transform(F.array(tokens(text)), lambda w: F.concat(*[runs(w, n) for n in widths])), 1)


def item_shingles(items: DataFrame, widths: list[int], containment: float = CONTAINMENT) -> DataFrame:
    """item_id, shingle, wanted (shingles that make a match), n_shingles and whether the sketch holds it.

    An item's shingles have the largest of ``widths`` that its words fill."""
    hashes = F.coalesce(*[F.when(F.size(tokens(F.col("text"))) >= n, shingles(F.col("text"), [n]))
                          for n in sorted(widths, reverse=True)])
    sets = (items.select("item_id", F.explode(F.array_distinct(hashes)).alias("shingle"))
            .groupBy("item_id").agg(F.sort_array(F.collect_set("shingle")).alias("all")))
    n = F.size("all")
    largest = F.pow(F.lit(2), F.ceil(F.log2(n)))   # size of the partition's largest items
    return (sets.select("item_id", F.ceil(n * F.lit(containment) - F.lit(1e-9)).cast("int").alias("wanted"),
                        n.alias("n_shingles"), F.floor(largest * F.lit(1 - containment) + F.lit(1e-9)).alias("missing"),
                        F.posexplode("all").alias("rank", "shingle"))
            .withColumn("in_sketch", F.col("rank") <= F.col("missing")).drop("rank", "missing"))


def contaminated(documents: DataFrame, items: DataFrame, containment: float = CONTAINMENT,
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """Pairs doc_id, item_id where the document holds at least ``containment`` of the item's shingles.

    Also returned: n_shingles of the item and n_found of them. Items without
    words match nothing; rows with a null doc_id or item_id are left out; rows
    that share an item_id are one item, rows that share a doc_id one document.
    An item of fewer than ``words`` words is found wherever these words follow one another.
    """
    items = items.where("item_id IS NOT NULL")
    lengths = items.select(F.least(F.size(tokens(F.col("text"))), F.lit(words)).alias("n")).where("n > 0").distinct()
    widths = sorted({words, *[r["n"] for r in lengths.collect()]})   # 1 to ``words`` at most
    known = item_shingles(items, widths, containment)
    texts = documents.select(F.col("doc_id"), F.col("text")).where("doc_id IS NOT NULL")
    sketch = known.where("in_sketch").select("item_id", "shingle")
    candidates = stored(texts.select("doc_id", F.explode(shingles(F.col("text"), widths)).alias("shingle"))
                        .join(sketch, "shingle").select("doc_id", "item_id").distinct(), "candidates")
    doubtful = candidates.select("doc_id").distinct()
    found = (texts.join(doubtful, "doc_id", "left_semi")
             .select("doc_id", F.explode(shingles(F.col("text"), widths)).alias("shingle"))
             .join(known.select("item_id", "shingle", "wanted", "n_shingles"), "shingle").distinct()
             .groupBy("doc_id", "item_id", "wanted", "n_shingles").agg(F.count("*").alias("n_found")))
    return (found.where("n_found >= wanted").join(candidates, ["doc_id", "item_id"], "left_semi")
            .select("doc_id", "item_id", "n_shingles", "n_found"))


def benchmark_leaks(spark, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the shingles found."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"),
                        spark.read.parquet(f"{folder}/benchmark.parquet"))


def drop_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``documents`` without those that contain an item; rows without a doc_id stay."""
    leaks = contaminated(documents, items).select(F.col("doc_id").alias("_leak_id")).distinct()
    return documents.join(leaks, documents.doc_id == leaks["_leak_id"], "left_anti")
