"""Enrichment joins of a large, possibly skewed table to a dimension.

A dimension has at most one row per key. The large side may concentrate a big
share of its rows on a few keys (one product in a tenth of all sales, say).

Strategy:
* The dimension's rows are counted first (dimension-sized work). Under
  ``broadcast_rows`` it is broadcast: a proven bound, and a broadcast join
  never shuffles the large side, so its skew does not matter.
* Larger dimensions take a shuffled join in which hot keys are split explicitly. Keys of the large side
  with at least ``hot_rows`` rows are found with one partial aggregation, or with a
  sketch that several joins share (``HotKeys``); the
  hot-key list is at most ``rows / hot_rows`` long, so broadcasting it is
  bounded. A hot key's rows are spread over ``ceil(count / hot_rows)`` salt
  buckets by a hash of their own columns (deterministic, so a recomputed task
  after an executor loss sends every row to the same bucket again), and the
  key's single dimension row is copied once per bucket. Cold keys keep salt 0.
* AQE's skew-join splitting stays enabled as a second line of defence.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_ROWS_CONF = "martwise.join.hotKeyRows"
BROADCAST_ROWS_CONF = "martwise.join.broadcastRows"
DEFAULT_HOT_ROWS = 2_000_000
DEFAULT_BROADCAST_ROWS = 250_000
MAX_SALTS = 4096


def _hot_rows(df: DataFrame, hot_rows: int | None) -> int:
    if hot_rows is not None:
        return hot_rows
    return int(df.sparkSession.conf.get(HOT_ROWS_CONF, str(DEFAULT_HOT_ROWS)))


class HotKeys:
    """Row counts of the most frequent keys in several columns of ``rows``, found for
    all of them in one pass, once a join first needs them.

    A sketch of frequent items keeps a bounded number of keys per column, so the
    pass shuffles and returns no more than that. Counts are estimates: they decide
    only how a key's rows are spread, never which rows match. Every key that holds
    a thousandth of the rows is among those found."""

    KEYS = 1000
    TRACKED = 10_000

    def __init__(self, rows: DataFrame, *columns: str):
        self.rows, self.columns = rows, columns

    @cached_property
    def _found(self):
        return self.rows.agg(*[F.expr(f"approx_top_k(`{c}`, {self.KEYS}, {self.TRACKED})").alias(c)
                               for c in self.columns]).first()

    def counts(self, column: str) -> DataFrame:
        """``column`` and ``count`` of its most frequent keys; null is none."""
        kind = self.rows.schema[column].dataType.simpleString()
        found = [(r["item"], r["count"]) for r in self._found[column] or [] if r["item"] is not None]
        return self.rows.sparkSession.createDataFrame(found, f"`{column}` {kind}, count long")


def join_dimension(facts: DataFrame, dim: DataFrame, key: str, how: str = "left",
                   hot_rows: int | None = None, salt_by: Sequence[str] | None = None,
                   broadcast_rows: int | None = None, dim_rows: int | None = None,
                   hot_keys: HotKeys | None = None) -> DataFrame:
    """Join ``facts`` to ``dim`` on the column ``key`` present in both.

    ``dim`` should hold few rows per key (a dimension holds one). ``how`` is
    'left' or 'inner'. Rows of ``facts`` with a NULL key never match.
    ``salt_by`` names the columns that spread a hot key's rows (default: all
    columns of ``facts``). ``dim_rows``, when already known, spares counting
    the dimension again. ``hot_keys`` lets several joins share one search for hot keys.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"unsupported join type {how!r}")
    conf = facts.sparkSession.conf
    limit = broadcast_rows if broadcast_rows is not None else int(
        conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))
    rows = dim_rows if dim_rows is not None else (dim.count() if limit > 0 else None)
    if limit > 0 and rows <= limit:
        return facts.join(F.broadcast(dim), key, how)
    return salted_join(facts, dim, key, how, hot_rows, salt_by, hot_keys)


def salted_join(facts: DataFrame, dim: DataFrame, key: str, how: str = "left",
                hot_rows: int | None = None, salt_by: Sequence[str] | None = None,
                hot_keys: HotKeys | None = None) -> DataFrame:
    """Shuffled join with hot keys of ``facts`` spread over several tasks."""
    threshold = _hot_rows(facts, hot_rows)
    spread = list(salt_by) if salt_by else facts.columns

    counts = hot_keys.counts(key) if hot_keys else facts.where(F.col(key).isNotNull()).groupBy(key).count()
    hot = (counts.where(F.col("count") >= threshold)
                .select(key, F.least(F.ceil(F.col("count") / threshold),
                                     F.lit(MAX_SALTS)).cast("int").alias("_salts")))
    # Bounded: at most (rows of facts / threshold) keys can reach the threshold.
    hot = F.broadcast(hot)

    salted_facts = (facts.join(hot, key, "left")
                    .withColumn("_salt", F.when(
                        F.col("_salts").isNotNull(),
                        F.pmod(F.xxhash64(*spread), F.col("_salts"))).otherwise(F.lit(0)).cast("int"))
                    .drop("_salts"))
    salted_dim = (dim.join(hot, key, "left")
                  .withColumn("_salt", F.explode(F.when(
                      F.col("_salts").isNotNull(),
                      F.sequence(F.lit(0), F.col("_salts") - 1)).otherwise(F.array(F.lit(0)))))
                  .drop("_salts"))
    return salted_facts.join(salted_dim, [key, "_salt"], how).drop("_salt")
