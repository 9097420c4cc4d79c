"""Pandas functions over partitions that keep integers whole beside nulls."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_frames(df: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """Like ``mapInPandas``, but a long column with nulls stays exact instead of turning into floats."""
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        frames = (b.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get) for b in batches)
        for frame in function(frames):
            yield pa.RecordBatch.from_pandas(frame, schema=target, preserve_index=False)

    return df.mapInArrow(run, schema)


def unused(columns: list[str], *names: str) -> list[str]:
    """``names``, each lengthened until no column of ``columns`` is called that, in any case."""
    taken = {c.lower() for c in columns}
    out = []
    for name in names:
        while name in taken:
            name += "_"
        out.append(name)
    return out
