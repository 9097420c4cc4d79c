"""Product key translation: how raw product codes map to warehouse product ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwise.functions.keys import master_product_key, stream_product_key
from martwise.operators.dedup import LINE_ORDER, distinct_lines
from martwise.plans.dimensions import DIMENSION_CTES_SQL, MASTER_KEY_SQL
from martwise.plans.fact import FACT_CTES_SQL, STREAM_KEY_SQL


def _codes(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("product_id").alias("raw_code")).where(F.col("raw_code").isNotNull()).distinct()


def master_product_keys(raw_products: DataFrame) -> DataFrame:
    """Every distinct raw code of the product master with its key by the master rule."""
    return _codes(raw_products).select("raw_code", master_product_key("raw_code").alias("product_key"))


def stream_product_keys(raw_feed: DataFrame) -> DataFrame:
    """Every distinct raw code of the feed with its key by the stream rule."""
    return _codes(raw_feed).select("raw_code", stream_product_key("raw_code").alias("product_key"))


def product_key_rule_conflicts(raw_products: DataFrame, raw_feed: DataFrame) -> DataFrame:
    """Raw codes (from either table) on which the two key rules disagree; a NULL
    against a value counts as a disagreement."""
    codes = (raw_products.select(F.col("product_id").alias("raw_code"), F.lit(True).alias("m"), F.lit(False).alias("f"))
             .unionByName(raw_feed.select(F.col("product_id").alias("raw_code"), F.lit(False).alias("m"),
                                          F.lit(True).alias("f")))
             .where(F.col("raw_code").isNotNull())
             .groupBy("raw_code").agg(F.max("m").alias("in_master"), F.max("f").alias("in_feed")))
    keyed = codes.select("raw_code", master_product_key("raw_code").alias("master_key"),
                         stream_product_key("raw_code").alias("stream_key"), "in_master", "in_feed")
    return keyed.where(~F.col("master_key").eqNullSafe(F.col("stream_key")))


def master_key_collisions(raw_products: DataFrame) -> DataFrame:
    """Product keys reached by two or more distinct raw codes in the master file,
    each code with its line count, first line, and whether it is the code of the
    key's first line (the one the dimension keeps)."""
    lines = (distinct_lines(raw_products)
             .select(*LINE_ORDER, F.col("product_id").alias("raw_code"),
                     master_product_key("product_id").alias("product_key"))
             .where(F.col("product_key").isNotNull()))
    per_code = (lines.groupBy("product_key", "raw_code")
                .agg(F.count(F.lit(1)).alias("lines"), F.min(F.struct(*LINE_ORDER)).alias("_first")))
    per_key = (per_code.groupBy("product_key")
               .agg(F.count(F.lit(1)).alias("_codes"),
                    F.min(F.struct(F.col("_first"), F.col("raw_code"))).alias("_winner"))
               .where(F.col("_codes") >= 2))
    return (per_code.join(per_key, "product_key")
            .select("product_key", "raw_code", "lines",
                    F.col("_first.file_name").alias("first_file"), F.col("_first.row_idx").alias("first_row"),
                    (F.col("raw_code") == F.col("_winner.raw_code")).alias("wins")))


def product_key_lookup(raw_feed: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Key transformation table: each raw feed code whose stream-rule key is a
    product of the dimension, with the warehouse id, category and price."""
    codes = stream_product_keys(raw_feed).where(F.col("product_key").isNotNull())
    dim = product_dim.select(F.col("id").alias("warehouse_id"), "product_category", "price")
    return (codes.join(dim, codes["product_key"].cast("string") == dim["warehouse_id"])
            .select("raw_code", "warehouse_id", "product_category", "price"))


# --- Reference SQL (DuckDB dialect) ------------------------------------------------

MASTER_PRODUCT_KEY_SQL = f"""SELECT DISTINCT product_id AS raw_code, {MASTER_KEY_SQL.format(c='product_id')} AS product_key
FROM product_master WHERE product_id IS NOT NULL"""

STREAM_PRODUCT_KEY_SQL = f"""SELECT DISTINCT product_id AS raw_code, {STREAM_KEY_SQL.format(c='product_id')} AS product_key
FROM purchase_feed WHERE product_id IS NOT NULL"""

PRODUCT_KEY_RULE_CONFLICTS_SQL = f"""WITH codes AS (
  SELECT raw_code, bool_or(m) AS in_master, bool_or(f) AS in_feed FROM (
    SELECT product_id AS raw_code, TRUE AS m, FALSE AS f FROM product_master
    UNION ALL SELECT product_id, FALSE, TRUE FROM purchase_feed) WHERE raw_code IS NOT NULL GROUP BY raw_code)
SELECT * FROM (
  SELECT raw_code, {MASTER_KEY_SQL.format(c='raw_code')} AS master_key,
         {STREAM_KEY_SQL.format(c='raw_code')} AS stream_key, in_master, in_feed FROM codes)
WHERE master_key IS DISTINCT FROM stream_key"""

MASTER_KEY_COLLISIONS_SQL = f"""WITH {DIMENSION_CTES_SQL},
lines AS (SELECT DISTINCT file_name, row_idx, product_id AS raw_code, product_key FROM product_lines
          WHERE product_key IS NOT NULL),
per_code AS (SELECT product_key, raw_code, count(*) AS lines,
                    arg_min(file_name, (file_name, row_idx)) AS first_file,
                    arg_min(row_idx, (file_name, row_idx)) AS first_row FROM lines GROUP BY 1, 2),
winner AS (SELECT product_key, arg_min(raw_code, (file_name, row_idx)) AS code FROM lines GROUP BY 1),
several AS (SELECT product_key FROM per_code GROUP BY 1 HAVING count(*) >= 2)
SELECT p.product_key, p.raw_code, p.lines, p.first_file, p.first_row, p.raw_code = w.code AS wins
FROM per_code p JOIN several USING (product_key) JOIN winner w USING (product_key)"""

PRODUCT_KEY_LOOKUP_SQL = f"""WITH {FACT_CTES_SQL}
SELECT c.raw_code, d.id AS warehouse_id, d.product_category, d.price FROM (
  SELECT DISTINCT product_id AS raw_code, {STREAM_KEY_SQL.format(c='product_id')} AS product_key
  FROM purchase_feed WHERE product_id IS NOT NULL) c
JOIN dim_product d ON d.id = CAST(c.product_key AS VARCHAR)"""
