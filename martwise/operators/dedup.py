"""First-row-per-key selection that survives skew.

"First" always means first in an explicit order (for source lines: file name,
then line index), never the order rows happen to arrive in a task.

The selection is a ``min`` over a struct whose leading fields are the ordering
columns. ``min`` is an ordinary aggregate, so Spark combines rows map-side
before the shuffle: a key holding a third of all rows is reduced to one row per
map task instead of being shipped whole to a single reducer, which a
``row_number()`` window would do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_ORDER = ("file_name", "row_idx")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  values: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row that is smallest in
    ``order`` (ascending, ordering columns must identify a row within a key).
    Output columns: keys, order columns, values."""
    fields = list(order) + [v for v in values if v not in order]
    best = F.min(F.struct(*[F.col(c) for c in fields])).alias("_first")
    return (df.groupBy(*keys).agg(best)
              .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in fields]))


def distinct_lines(df: DataFrame, line: Sequence[str] = LINE_ORDER) -> DataFrame:
    """One row per source line. Rows equal on the line identity are exact copies
    delivered twice, so keeping any one of them is exact."""
    return df.dropDuplicates(list(line))
