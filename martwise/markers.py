"""Small marker files that exactly one writer can create.

They go through Hadoop's file systems, as Spark's own tables do, so they can
lie in any storage that the session reaches. Stores that create files
exclusively (HDFS, for one) let one of several simultaneous writers win.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _file(spark: SparkSession, path: str):
    context = spark.sparkContext
    file = context._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(context._jsc.hadoopConfiguration()), file


def create(spark: SparkSession, path: str, text: str = "") -> bool:
    """Create the file with its folders; False if it exists, which leaves it as it is."""
    files, file = _file(spark, path)
    try:
        out = files.create(file, False)
    except Py4JJavaError:
        if files.exists(file):
            return False
        raise
    out.write(bytearray(text.encode()))
    out.close()
    return True


def read(spark: SparkSession, path: str) -> str:
    """The file's text; empty if its writer stopped before it wrote any."""
    files, file = _file(spark, path)
    size = files.getFileStatus(file).getLen()
    content = files.open(file)
    text = bytes(content.readNBytes(size)).decode()
    content.close()
    return text


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files in a folder; none if it doesn't exist."""
    files, file = _file(spark, folder)
    return [f.getPath().getName() for f in files.listStatus(file)] if files.exists(file) else []


def count(spark: SparkSession, folder: str) -> int:
    """How many files and folders a folder holds; none if it doesn't exist."""
    files, file = _file(spark, folder)
    return len(files.listStatus(file)) if files.exists(file) else 0
