"""Typed readers for the three raw inputs.

Raw deliveries land as one table per input (``customer_master``,
``product_master``, ``purchase_feed``) in Parquet, one row per source CSV line,
or as the producers' headed CSV files. Both are read with explicit schemas;
nothing is inferred. The ``*_lines`` functions type the dirty cells without
failing: a cell that does not parse becomes NULL and the raw text is kept
beside it for reject reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwise import schemas
from martwise.functions.keys import master_product_key, stream_product_key
from martwise.functions.parsing import digits_to_int, iso_date, zero_one_flag
from martwise.operators.dedup import distinct_lines

RAW_SCHEMAS = {
    "customer_master": schemas.CUSTOMER_MASTER,
    "product_master": schemas.PRODUCT_MASTER,
    "purchase_feed": schemas.PURCHASE_FEED,
}


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw input table (``<source_dir>/<name>.parquet``) with its explicit schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_raw_stream(spark: SparkSession, path: str, name: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing folder of raw Parquet files of one input as a stream,
    with the same explicit schema as the batch reader."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
            .option("enforceSchema", True).csv(path)
            .withColumn("file_name", F.col("_metadata.file_path"))
            .withColumn("_arrived", F.col("_metadata.file_modification_time")))


def read_customer_master_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headed customer master CSV files -> the raw customer_master layout.
    All cells are read as text and typed with try-casts, so no line is lost."""
    df = _csv(spark, path, schemas.CUSTOMER_CSV)
    return df.select(
        "file_name", "row_idx",
        F.col("Customer_ID").try_cast("bigint").alias("customer_id"),
        F.col("Gender").alias("gender"), F.col("Age").alias("age"),
        F.col("Occupation").try_cast("int").alias("occupation"),
        F.col("City_Category").alias("city_category"),
        F.col("Stay_In_Current_City_Years").alias("stay_in_current_city_years"),
        F.col("Marital_Status").try_cast("int").alias("marital_status"),
        F.col("_arrived").alias("received_at"))


def read_product_master_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headed product master CSV files -> the raw product_master layout."""
    df = _csv(spark, path, schemas.PRODUCT_CSV)
    return df.select(
        "file_name", "row_idx",
        F.col("Product_ID").alias("product_id"),
        F.col("Product_Category").alias("product_category"),
        F.col("price$").try_cast(schemas.PRICE).alias("price"),
        F.col("storeID").try_cast("bigint").alias("store_id"),
        F.col("supplierID").try_cast("bigint").alias("supplier_id"),
        F.col("storeName").alias("store_name"),
        F.col("supplierName").alias("supplier_name"),
        F.col("_arrived").alias("received_at"))


def read_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headed transaction CSV files -> the raw purchase_feed layout; a line's
    landing time is its file's arrival time."""
    df = _csv(spark, path, schemas.TRANSACTION_CSV)
    return df.select(
        "file_name", "row_idx",
        F.col("orderID").try_cast("bigint").alias("order_id"),
        F.col("Customer_ID").try_cast("bigint").alias("customer_id"),
        F.col("Product_ID").alias("product_id"),
        F.col("quantity"), F.col("date").alias("order_date"),
        F.col("_arrived").alias("landed_at"))


def customer_lines(raw: DataFrame, distinct: bool = True) -> DataFrame:
    """Typed customer master lines: stay becomes an int only when it is plain
    digits, marital status a boolean only for 0/1. Text cells are kept as they
    are (no trimming or recasing). ``stay_raw`` and ``marital_raw`` keep the
    original cells."""
    df = distinct_lines(raw) if distinct else raw
    return df.select(
        "file_name", "row_idx", "customer_id", "gender", "age", "occupation", "city_category",
        digits_to_int("stay_in_current_city_years").alias("stay_in_current_city_years"),
        zero_one_flag("marital_status").alias("marital_status"),
        "received_at",
        F.col("stay_in_current_city_years").alias("stay_raw"),
        F.col("marital_status").alias("marital_raw"))


def product_lines(raw: DataFrame, distinct: bool = True) -> DataFrame:
    """Product master lines with ``product_key`` derived by the master rule."""
    df = distinct_lines(raw) if distinct else raw
    return df.select(
        "file_name", "row_idx", "product_id",
        master_product_key("product_id").alias("product_key"),
        "product_category", "price", "store_id", "supplier_id", "store_name", "supplier_name",
        "received_at")


def feed_lines(raw: DataFrame, distinct: bool = True, also: tuple = ()) -> DataFrame:
    """Typed feed lines: product key by the stream rule, quantity only when
    plain digits fitting an int, order day only for exact ISO days. The raw
    cells are kept as ``product_raw``, ``quantity_raw`` and ``order_date_raw``,
    the columns ``also`` as they are."""
    df = distinct_lines(raw) if distinct else raw
    return df.select(
        "file_name", "row_idx", "order_id", "customer_id",
        stream_product_key("product_id").alias("product_key"),
        digits_to_int("quantity").alias("quantity"),
        iso_date("order_date").alias("order_date"),
        "landed_at",
        F.col("product_id").alias("product_raw"),
        F.col("quantity").alias("quantity_raw"),
        F.col("order_date").alias("order_date_raw"), *also)
