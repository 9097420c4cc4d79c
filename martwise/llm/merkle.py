"""Merkle trees over the rows of a table, with a proof for every row.

Each group of rows (a language, say) has a tree of its own, and the trees'
roots are joined into one. Every eight consecutive nodes become one node above.

Rows are cut into blocks of 512 leaves. A first pass reduces each block to its
root, and so on upwards. Once the nodes outside a block are known, leaves and
outer nodes meet again by block, where the local levels, the proof and the
root that the proof leads to are worked out together. No task sees more than
one block's digests at a time, however large a group is.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwise.llm.storage import stored

FAN = 8
BLOCK_LEVELS = 3
BLOCK = FAN ** BLOCK_LEVELS
NODES = "tree string, pos long, n long, digest string"
PATH = "befores array<string>, afters array<string>"  # per level, the siblings before and after a node


def hashed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def local_levels(digests: list[str], n: int) -> list[list[str]]:
    """Nodes of a block level by level, up to the block's top or that of a tree of ``n`` nodes."""
    levels = [digests]
    while n > 1 and len(levels) <= BLOCK_LEVELS:
        below, n = levels[-1], -(-n // FAN)
        levels.append([hashed("".join(below[i:i + FAN])) for i in range(0, len(below), FAN)])
    return levels


def siblings(levels: list[list[str]]) -> list[tuple[list[str], list[str]]]:
    """For each node of the lowest level, its siblings before and after at every level below the top."""
    around = []
    for nodes in levels[:-1]:
        runs = [(nodes[i - i % FAN:i], nodes[i + 1:i - i % FAN + FAN]) for i in range(len(nodes))]
        around.append([("".join(a), "".join(b)) for a, b in runs])
    return [([level[i // FAN ** k][0] for k, level in enumerate(around)],
             [level[i // FAN ** k][1] for k, level in enumerate(around)]) for i in range(len(levels[0]))]


def folded(digest: str, befores: list[str], afters: list[str]) -> str:
    """The root that a leaf and its siblings lead to."""
    return reduce(lambda node, around: hashed(around[0] + node + around[1]), zip(befores, afters), digest)


def placed(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` (with a column tree) with ``pos``, a row's place in its tree by
    ``order``, and ``n``, the rows of the tree; no tree passes through one task."""
    number = F.monotonically_increasing_id()  # partition above, row in it below
    rows = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumn("part", F.shiftright(number, 33)).withColumn("row", number.bitwiseAND((1 << 33) - 1)), "placed")
    runs = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("tree", "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                       F.sum("rows").over(tree).alias("n"))
    return rows.join(runs, ["tree", "part"]).withColumn("pos", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def block() -> Column:
    return F.floor(F.col("pos") / BLOCK).alias("block")


def block_roots(nodes: DataFrame) -> DataFrame:
    """The nodes that stand ``BLOCK_LEVELS`` levels higher; a tree's top stays."""

    def top(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        n = int(frame["n"].iloc[0])
        root = local_levels(frame.sort_values("pos")["digest"].tolist(), n)[-1][0]
        return pd.DataFrame({"tree": [key[0]], "pos": [key[1]], "n": [-(-n // BLOCK)], "digest": [root]})

    return nodes.select("tree", "pos", "n", "digest").groupBy("tree", block()).applyInPandas(top, NODES)


def paths(nodes: DataFrame, outer: DataFrame) -> DataFrame:
    """The nodes with all siblings up to the root; ``outer`` has those of their blocks' roots."""

    def join(key: tuple, frame: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("pos", ignore_index=True)
        around = siblings(local_levels(frame["digest"].tolist(), int(frame["n"].iloc[0])))
        befores, afters = list(above["befores"].iloc[0]), list(above["afters"].iloc[0])
        return frame[["tree", "pos", "digest"]].assign(
            subroot=above["subroot"].iloc[0], befores=[b + befores for b, _ in around], afters=[a + afters for _, a in around])

    nodes = nodes.select("tree", "pos", "n", "digest")
    return nodes.groupBy("tree", block()).cogroup(outer.groupBy("tree", "pos")).applyInPandas(
        join, f"tree string, pos long, digest string, subroot string, {PATH}")


def upwards(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, their blocks' roots, those of blocks of such, up to one node a tree."""
    levels, most = [leaves], leaves.agg(F.max("n")).first()[0] or 0
    while most > 1:
        levels.append(stored(block_roots(levels[-1]), "nodes"))
        most = -(-most // BLOCK)
    return levels


def proven(leaves: DataFrame, *order: str, proofs: bool = True) -> DataFrame:
    """Each leaf's place in the dataset's tree, with its proof and what a claim leads to.

    ``leaves`` has tree (string; trees are joined in its byte order), digest, claim (a digest
    to be held against the proof, null for the leaf's own) and columns of ``order``,
    which decides the leaves' order; rows equal in it follow by digest. Returned:
    those of order, leaf, subroot, root, proof_sha256 (hash of all siblings, from below),
    folded_root, verified, and unless ``proofs`` is off befores and afters,
    the siblings by level. A tree of one leaf is its root. No leaves, no rows.
    """
    leaves = stored(placed(leaves.select("tree", "digest", "claim", *order), *order, "digest"), "leaves")
    levels = upwards(leaves)
    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("member"), "digest")
    tops = upwards(stored(placed(subroots, "member"), "subroots"))
    root = tops[-1].first()
    if root is None:
        root = {"digest": ""}
    outer = tops[-1].select("tree", "pos", F.lit("").alias("subroot"), F.array().cast("array<string>").alias("befores"),
                            F.array().cast("array<string>").alias("afters"))
    for nodes in reversed(tops[:-1]):
        outer = paths(nodes, outer)
    outer = stored(tops[0].select("pos", "member", "digest").join(outer.select("pos", "befores", "afters"), "pos")
                   .select(F.col("member").alias("tree"), F.lit(0).cast("long").alias("pos"), F.col("digest").alias("subroot"),
                           "befores", "afters"), "outer")
    for nodes in reversed(levels[1:-1]):
        outer = stored(paths(nodes, outer).drop("digest"), "outer")

    top = root["digest"]

    def finish(key: tuple, frame: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("pos", ignore_index=True)
        around = siblings(local_levels(frame["digest"].tolist(), int(frame["n"].iloc[0])))
        befores, afters = list(above["befores"].iloc[0]), list(above["afters"].iloc[0])
        around = [(b + befores, a + afters) for b, a in around]
        claims = frame["claim"].where(frame["claim"].notna(), frame["digest"])
        out = frame[[*order, "digest"]].rename(columns={"digest": "leaf"}).assign(
            subroot=above["subroot"].iloc[0], root=top,
            proof_sha256=[hashed("".join(x + y for x, y in zip(b, a))) for b, a in around],
            folded_root=[folded(c, b, a) for c, (b, a) in zip(claims, around)])
        out["verified"] = out["folded_root"] == top
        return out.assign(befores=[b for b, _ in around], afters=[a for _, a in around]) if proofs else out

    # As text, a long beside a null stays exact in pandas.
    texts = leaves.withColumns({c: F.col(c).cast("string") for c in order})
    schema = (", ".join(f"`{c}` string" for c in order) + ", leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
              + (f", {PATH}" if proofs else ""))
    found = texts.groupBy("tree", block()).cogroup(outer.groupBy("tree", "pos")).applyInPandas(finish, schema)
    return found.withColumns({c: F.col(c).cast(leaves.schema[c].dataType) for c in order})


def row_digest(*values: Column) -> Column:
    """Hash of a row's values, each with its length in bytes, so that no two rows read alike; null is a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def document_manifest(spark, folder: str) -> DataFrame:
    """Manifest of all documents by language, which also shows that a proof finds changed texts.

    In a third of the documents, chosen by checksum of doc_id, the claimed text
    has its capital letters A-Z lower-cased. Such a claim fails unless the text had none.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = documents.select(
        "doc_id", F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),  # null comes first
        row_digest(*others, F.col("text")).alias("digest"),
        F.when(changed, row_digest(*others, F.translate("text", capitals, capitals.lower()))).alias("claim"))
    return proven(leaves, "doc_id", proofs=False)
