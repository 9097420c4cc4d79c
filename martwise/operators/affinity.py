"""Co-occurrence counting: how often items appear together in one basket.

The pairs of a basket grow with the square of its size, so a basket of many items
is spread: each of its rows goes to one of ``_cells`` cells, and the items that it
is paired with are copied to all of them. A basket under ``cell_items`` has one cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_ITEMS = 1000


def _with_cells(rows: DataFrame, basket: list[str], cell_items: int) -> DataFrame:
    """``rows`` with the number of cells of their basket."""
    large = (rows.groupBy(*basket).agg(F.ceil(F.count(F.lit(1)) / cell_items).cast("int").alias("_large"))
             .where(F.col("_large") > 1))
    return rows.join(large, basket, "left").withColumn("_cells", F.coalesce("_large", F.lit(1))).drop("_large")


def _paired(sets: DataFrame, partners: DataFrame, basket: list[str], by: list[str]) -> DataFrame:
    """Each row of ``sets`` with every row of ``partners`` in its basket; both have
    ``_cells``. The columns ``by`` choose a set's cell."""
    placed = sets.withColumn("_cell", F.pmod(F.xxhash64(*by), F.col("_cells")).cast("int"))
    copies = partners.withColumn("_cell", F.explode(F.sequence(F.lit(0), F.col("_cells") - 1))).drop("_cells")
    return placed.join(copies, [*basket, "_cell"]).drop("_cell")


def ordered_pair_counts(df: DataFrame, basket: str, item: str, cell_items: int = CELL_ITEMS) -> DataFrame:
    """Every ordered pair (item_1, item_2) of rows sharing a basket, self-pairs
    included, with the number of such row pairs. Equal rows are counted before
    they are paired."""
    counted = _with_cells(df.groupBy(F.col(basket).alias("_b"), F.col(item).alias("item")).agg(
        F.count(F.lit(1)).alias("n")), ["_b"], cell_items)
    a = counted.withColumnsRenamed({"item": "item_1", "n": "_n1"})
    b = counted.withColumnsRenamed({"item": "item_2", "n": "_n2"})
    return (_paired(a, b, ["_b"], ["item_1"]).groupBy("item_1", "item_2")
            .agg(F.sum(F.col("_n1") * F.col("_n2")).alias("together")))


def basket_items(df: DataFrame, basket: list[str], item: str) -> DataFrame:
    """Distinct (basket, item) rows: an item bought twice in a basket counts once."""
    return df.select(*basket, item).where(F.col(item).isNotNull()).distinct()


def frequent_itemset_counts(items: DataFrame, basket: list[str], item: str, size: int,
                            min_baskets: int, cell_items: int = CELL_ITEMS) -> DataFrame:
    """Counts of item sets of ``size`` (2 or 3) held by at least ``min_baskets``
    baskets, with items written in ascending text order as item_1 < item_2 (< item_3).

    A set can reach ``min_baskets`` only if each of its items does, so items below
    the bound are dropped before any pair is formed, and likewise pairs below it
    before any triple is (a-priori pruning); the result is exact for every set at
    or above the bound.
    """
    freq = (items.groupBy(item).agg(F.count(F.lit(1)).alias("_n"))
                 .where(F.col("_n") >= min_baskets).select(item))
    kept = _with_cells(items.join(freq, item, "left_semi"), basket, cell_items)
    first = kept.select(*basket, "_cells", F.col(item).alias("item_1"))
    second = kept.select(*basket, "_cells", F.col(item).alias("item_2"))
    pairs = _paired(first, second, basket, ["item_1"]).where(F.col("item_1") < F.col("item_2")).drop("_cells")
    common = _held_by(pairs, ["item_1", "item_2"], min_baskets)
    if size == 2:
        return common
    pairs = pairs.join(common, ["item_1", "item_2"], "left_semi")
    # A triple joins two pairs with the same first item; its other two must be a common pair as well.
    by_first = [*basket, "item_1"]
    pairs = _with_cells(pairs, by_first, cell_items)
    triples = (_paired(pairs, pairs.withColumnRenamed("item_2", "item_3"), by_first, ["item_2"])
               .where(F.col("item_2") < F.col("item_3"))
               .join(common.select(F.col("item_1").alias("item_2"), F.col("item_2").alias("item_3")),
                     ["item_2", "item_3"], "left_semi"))
    return _held_by(triples, ["item_1", "item_2", "item_3"], min_baskets)


def _held_by(sets: DataFrame, items: list[str], min_baskets: int) -> DataFrame:
    """Item sets with the number of baskets that hold them, ``min_baskets`` at least."""
    return (sets.groupBy(*items).agg(F.count(F.lit(1)).alias("baskets"))
                .where(F.col("baskets") >= min_baskets))
