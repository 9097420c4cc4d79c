"""Copying warehouse tables to and from a relational database with Spark's JDBC source.

Reads are split into parallel range queries on a numeric key, so no single
task pulls a whole table; writes go out in batches from every partition.
The database's JDBC driver must be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, url: str, table: str, key: str, partitions: int,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel range queries on ``key``.
    The key's bounds are fetched first with one small aggregate query."""
    props = dict(properties or {})
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                              properties=props).first())
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=partitions, properties=props)


def write_table(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 10000,
                partitions: int | None = None, properties: dict[str, str] | None = None) -> None:
    """Write ``df`` to ``table``; each partition inserts in batches of ``batch_size``
    rows in one transaction. ``partitions`` caps concurrent connections."""
    out = df.coalesce(partitions) if partitions else df
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    out.write.jdbc(url, table, mode=mode, properties=props)


def export_warehouse(fact: DataFrame, url: str, table: str = "transaction_fact",
                     properties: dict[str, str] | None = None) -> None:
    """Copy the fact table out, years in turn, so a failed year can be re-sent alone."""
    years = [r["year"] for r in fact.select("year").distinct().orderBy("year").collect()]
    for year in years:
        write_table(fact.where(F.col("year") == year), url, table, properties=properties)
