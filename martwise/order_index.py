"""An index of each order's first line, so that a load needn't read all of history.

Orders whose ids are near each other share a block, a folder of its own. A load
reads only the blocks that its orders fall in: one or two for new orders,
whose ids follow each other, however many orders came before.

The index consists of parts, each for a run of loads. A new part takes in the
newer parts that are no larger than itself, so there are few parts at any time
and an order is written again only as often as the number of orders doubles.
Older parts stay for loads that run again: these see only what came before them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwise import markers
from martwise.operators.dedup import LINE_ORDER, first_per_key

BLOCK_BITS = 18     # ids that agree but for these lowest bits share a block
BLOCKS = 2048       # further blocks share the folders of the first ones
SCHEMA = "order_id bigint, file_name string, row_idx bigint, block int"


@dataclass(frozen=True)
class Part:
    """First lines of the orders in the loads after ``after``, up to ``up_to``."""

    after: int
    up_to: int
    rows: int      # at most
    name: str


def block(order_id: str) -> Column:
    return F.pmod(F.shiftright(order_id, BLOCK_BITS), F.lit(BLOCKS)).cast("int")


def parts(spark: SparkSession, folder: str, before: int | None = None) -> list[Part]:
    """The fewest parts that hold all indexed loads once, newest first; with
    ``before`` only those of earlier loads."""
    known = []
    for marker in markers.names(spark, f"{folder}/parts"):
        *numbers, name = marker.split("-")
        known.append(Part(*map(int, numbers), name))
    known = [p for p in known if before is None or p.up_to < before]
    chain, at = [], max((p.up_to for p in known), default=0)
    while at:
        chain.append(min((p for p in known if p.up_to == at), key=lambda p: (p.after, p.name)))
        at = chain[-1].after
    return chain


def _read(spark: SparkSession, folder: str, part: Part) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(f"{folder}/{part.name}")


def add(spark: SparkSession, folder: str, lines: DataFrame, up_to: int, rows: int) -> None:
    """Index the lines (order_id, file_name, row_idx; about ``rows`` of them) of the
    loads since the newest part, up to load ``up_to``."""
    chain = parts(spark, folder)
    after = chain[0].up_to if chain else 0
    lines = lines.select("order_id", *LINE_ORDER)
    for part in chain:
        if part.rows > rows:
            break
        lines = lines.unionByName(_read(spark, folder, part).drop("block"))
        rows, after = rows + part.rows, part.after
    name = uuid.uuid4().hex
    first = first_per_key(lines, ["order_id"], LINE_ORDER, []).withColumn("block", block("order_id"))
    (first.hint("rebalance", "block").sortWithinPartitions("block", "order_id")
     .write.partitionBy("block").parquet(f"{folder}/{name}"))
    markers.create(spark, f"{folder}/parts/{after}-{up_to}-{rows}-{name}")   # readers see the part from here on


def near(spark: SparkSession, folder: str, chain: list[Part], orders: DataFrame, touched: list | None = None) -> DataFrame:
    """Indexed lines in the blocks of ``orders`` (order_id), those of all these orders
    among them; an order may have a line in each part. ``touched`` holds these
    blocks, each with its orders' lowest and highest id, if they are known."""
    if touched is None:
        # At most one row for each block comes to the driver, whatever the number of orders.
        touched = (orders.where(F.col("order_id").isNotNull()).groupBy(block("order_id").alias("block"))
                   .agg(F.min("order_id"), F.max("order_id")).collect())
    if not touched:
        return spark.createDataFrame([], SCHEMA).drop("block")
    low, high = min(r[1] for r in touched), max(r[2] for r in touched)
    wanted = F.col("block").isin([r[0] for r in touched]) & F.col("order_id").between(low, high)
    found = [_read(spark, folder, part).where(wanted).drop("block") for part in chain]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out
