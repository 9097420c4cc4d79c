"""Tables that cut lineage, in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martwise.session import scratch_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under ``spark.checkpoint.dir`` and return the written table.

    Later steps read the table instead of computing it again, and a lost
    executor takes nothing of it along. The folder stays until the caller's
    clean-up of the checkpoint folder, since results may still read it.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
