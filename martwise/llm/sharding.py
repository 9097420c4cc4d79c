"""Uniform shuffling of a table into shards of exact sizes.

How many rows each input partition sends to each shard is drawn first, as a
matrix from the multivariate hypergeometric distribution, so that shard sizes
are met exactly. Each partition deals its rows out in a random order by its row
of the matrix, the rows are exchanged, and every shard is put in random order
again. Any arrangement of the rows is equally likely.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martwise.llm.frames import unused
from martwise.llm.storage import stored

BLOCK_ROWS = 200_000  # rows of a shard that are put in order together, about
PLACE_BITS = 33  # of a row's id from monotonically_increasing_id; the partition stands above them


def communication_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard; shard totals differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(rows)
    room = np.full(shards, total // shards) + (np.arange(shards) < total % shards)
    matrix = np.zeros((len(rows), shards), np.int64)
    for i, n in enumerate(rows):
        matrix[i] = rng.multivariate_hypergeometric(room, n, method="marginals")
        room = room - matrix[i]
    return matrix


def shuffled_shards(table: DataFrame, shards: int = 16, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``table`` with the columns ``shard`` and ``slot``, the row's place in it from 0 without gaps.

    Any columns, nulls and repeated rows are allowed; columns that are called
    shard or slot are replaced. The table is stored first, so that counting and
    dealing see the same partitions, also after executors are lost or with another
    number of cores.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    columns = table.drop("shard", "slot").columns
    place, draw, block, nth, first = unused([*columns, "shard", "slot"], "place", "draw", "block", "nth", "first")
    # A row's partition and its number there are stored with it. However the files are
    # read later, by more or fewer cores, each row keeps its place in the deal.
    table = stored(table.drop("shard", "slot").withColumn(place, F.monotonically_increasing_id()), "unsharded")
    counted = table.groupBy(F.shiftright(place, PLACE_BITS).alias(block)).count().collect()  # a row per partition
    counts = dict(sorted((r[0], r[1]) for r in counted))
    plan = dict(zip(counts, communication_matrix(list(counts.values()), shards, seed)))

    def deal(batches):
        import pyarrow as pa

        dealt, to = None, None
        for batch in batches:
            places = batch.column(place).to_numpy()
            parts = places >> PLACE_BITS
            target = np.empty(len(places), np.int32)
            for part in np.unique(parts).tolist():
                if part != dealt:
                    rng = np.random.default_rng([seed, part])
                    dealt, to = part, rng.permutation(np.repeat(np.arange(shards, dtype=np.int32), plan[part]))
                here = parts == part
                target[here] = to[places[here] & ((1 << PLACE_BITS) - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(target)], names=[*batch.schema.names, "shard"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema)
    dealt = table.mapInArrow(deal, f"{kinds}, shard int").withColumn(
        draw, F.shiftrightunsigned(F.xxhash64(F.lit(seed), place), 2))
    blocks = max(1, -(-sum(counts.values()) // (shards * block_rows)))
    dealt = dealt.withColumn(block, F.floor(F.col(draw) / F.lit((1 << 62) / blocks)).cast("int"))
    sizes = dealt.groupBy("shard", block).count()
    before = Window.partitionBy("shard").orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("shard", block, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(first))
    order = Window.partitionBy("shard", block).orderBy(draw, place)
    return (dealt.withColumn(nth, F.row_number().over(order)).join(firsts, ["shard", block])
            .select(*columns, "shard", (F.col(first) + F.col(nth) - 1).alias("slot")))


def document_shards(spark, folder: str) -> DataFrame:
    """All documents in 16 shuffled shards whose row counts differ by one at most.

    Whole documents are shuffled; size and checksum are those of the texts in the shards.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    return shuffled_shards(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))
