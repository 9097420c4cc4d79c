"""Customer, product, store and supplier dimensions from the master deliveries.

Every dimension keeps, per key, the first acceptable line in delivery order
(file name, then line index). Later deliveries that re-send a key with other
values do not change the dimension; ``plans.history`` keeps those versions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwise.operators.dedup import LINE_ORDER, distinct_lines, first_per_key
from martwise.sources.tables import customer_lines, product_lines

# Domains the warehouse's customer columns accept.
GENDERS = ("M", "F", "O", "U")
CITY_CATEGORIES = ("A", "B", "C")
MARITAL_CODES = (0, 1)
# Column widths of the warehouse tables, in characters.
MAX_AGE_LEN = 30
MAX_CATEGORY_LEN = 100
MAX_NAME_LEN = 255

CUSTOMER_ATTRS = ["gender", "age", "occupation", "city_category",
                  "stay_in_current_city_years", "marital_status"]
PRODUCT_ATTRS = ["product_category", "price", "store_id", "supplier_id"]


# --- customers ---------------------------------------------------------------

def customer_reject_reason() -> Column:
    """First broken rule of a typed customer line, NULL for a good line.
    Rules compare raw text exactly; a NULL attribute passes every rule."""
    return (F.when(F.col("customer_id").isNull(), F.lit("missing_key"))
            .when(F.col("gender").isNotNull() & ~F.col("gender").isin(*GENDERS), F.lit("bad_gender"))
            .when(F.col("age").isNotNull() & (F.length("age") > MAX_AGE_LEN), F.lit("bad_age"))
            .when(F.col("city_category").isNotNull() & ~F.col("city_category").isin(*CITY_CATEGORIES),
                  F.lit("bad_city"))
            .when(F.col("stay_raw").isNotNull() & F.col("stay_in_current_city_years").isNull(),
                  F.lit("bad_stay"))
            .when(F.col("marital_raw").isNotNull() & ~F.col("marital_raw").isin(*MARITAL_CODES),
                  F.lit("bad_marital")))


def validate_customer_master(raw: DataFrame) -> DataFrame:
    """Every distinct customer master line that breaks a rule, with the first rule."""
    lines = customer_lines(raw).withColumn("reason", customer_reject_reason())
    return lines.where(F.col("reason").isNotNull()).select("file_name", "row_idx", "customer_id", "reason")


def accepted_customer_lines(raw: DataFrame) -> DataFrame:
    """Typed customer lines that pass validation (exact copies not removed;
    callers that pick one line per key do not need that)."""
    return customer_lines(raw, distinct=False).where(customer_reject_reason().isNull())


def customer_winners(raw: DataFrame) -> DataFrame:
    """Per customer, its first accepted line (with file, line and arrival time)."""
    return first_per_key(accepted_customer_lines(raw), ["customer_id"], LINE_ORDER,
                         CUSTOMER_ATTRS + ["received_at"])


def dim_customer(raw: DataFrame) -> DataFrame:
    """One row per customer from its first accepted line, attributes as typed."""
    return _as_customers(customer_winners(raw))


def _as_customers(winners: DataFrame) -> DataFrame:
    return winners.select(F.col("customer_id").alias("id"), *CUSTOMER_ATTRS)


# --- products, stores, suppliers ----------------------------------------------

def product_reject_reason() -> Column:
    """First broken rule of a product master line, NULL for a good line.
    Lengths count characters. NULL names, categories and prices pass."""
    return (F.when(F.col("product_key").isNull(), F.lit("bad_key"))
            .when(F.length("product_category") > MAX_CATEGORY_LEN, F.lit("bad_category"))
            .when(F.col("store_id").isNull(), F.lit("missing_store"))
            .when(F.length("store_name") > MAX_NAME_LEN, F.lit("long_store_name"))
            .when(F.col("supplier_id").isNull(), F.lit("missing_supplier"))
            .when(F.length("supplier_name") > MAX_NAME_LEN, F.lit("long_supplier_name")))


def validate_product_master(raw: DataFrame) -> DataFrame:
    """Every distinct product master line that breaks a rule, with the first rule."""
    lines = product_lines(raw).withColumn("reason", product_reject_reason())
    return lines.where(F.col("reason").isNotNull()).select("file_name", "row_idx", "product_id", "reason")


def master_rejects(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every distinct master line that a dimension refuses: dimension,
    file_name, row_idx, source_key (as text) and reason. A product line may be
    refused by the product, store and supplier dimensions alike."""
    def refused(lines: DataFrame, dimension: str, key: str) -> DataFrame:
        return lines.where(F.col("reason").isNotNull()).select(
            F.lit(dimension).alias("dimension"), "file_name", "row_idx",
            F.col(key).cast("string").alias("source_key"), "reason")

    lines = distinct_lines(products)
    out = refused(validate_customer_master(customers), "customer", "customer_id").unionByName(refused(
        validate_product_master(products).where(F.col("reason").isin("bad_key", "bad_category")), "product", "product_id"))
    for name in ("store", "supplier"):
        reason = (F.when(F.col(f"{name}_id").isNull(), F.lit(f"missing_{name}"))
                  .when(F.length(f"{name}_name") > MAX_NAME_LEN, F.lit(f"long_{name}_name")))
        out = out.unionByName(refused(lines.withColumn("reason", reason), name, f"{name}_id"))
    return out


def _product_accepted() -> Column:
    return F.col("product_key").isNotNull() & (
        F.col("product_category").isNull() | (F.length("product_category") <= MAX_CATEGORY_LEN))


def accepted_product_lines(raw: DataFrame) -> DataFrame:
    """Typed product lines that the dimension accepts; exact copies stay."""
    return product_lines(raw, distinct=False).where(_product_accepted())


def product_winners(raw: DataFrame) -> DataFrame:
    """Per product key, its first accepted line (several raw codes may share a key)."""
    return first_per_key(accepted_product_lines(raw), ["product_key"], LINE_ORDER,
                         ["product_id"] + PRODUCT_ATTRS + ["received_at"])


def dim_product(raw: DataFrame) -> DataFrame:
    """One row per product key; id is the key as decimal text."""
    return _as_products(product_winners(raw))


def _as_products(winners: DataFrame) -> DataFrame:
    return winners.select(F.col("product_key").cast("string").alias("id"),
                          "product_category", "price", "supplier_id", "store_id")


def _named_winners(raw: DataFrame, key: str, name: str) -> DataFrame:
    lines = raw.where(F.col(key).isNotNull() &
                      (F.col(name).isNull() | (F.length(name) <= MAX_NAME_LEN)))
    return first_per_key(lines, [key], LINE_ORDER, [name, "received_at"])


def dim_store(raw: DataFrame) -> DataFrame:
    """One row per store id with the first name seen, spelled as written."""
    return _as_stores(_named_winners(raw, "store_id", "store_name"))


def _as_stores(winners: DataFrame) -> DataFrame:
    return winners.select(F.col("store_id").alias("id"), "store_name")


def dim_supplier(raw: DataFrame) -> DataFrame:
    """One row per supplier id with the first name seen, spelled as written."""
    return _as_suppliers(_named_winners(raw, "supplier_id", "supplier_name"))


def _as_suppliers(winners: DataFrame) -> DataFrame:
    return winners.select(F.col("supplier_id").alias("id"), F.col("supplier_name").alias("supp_name"))


FEW_CUSTOMERS = 25_000   # sent whole to the tasks, even for a small batch


@dataclass
class Dimensions:
    """The four dimensions, built lazily from the two master inputs.
    ``rows`` holds measured row counts once known (see ``cached``), ``as_of`` the
    newest load whose rows they hold if they come from a warehouse."""

    customer: DataFrame
    product: DataFrame
    store: DataFrame
    supplier: DataFrame
    rows: dict | None = None
    as_of: int | None = None
    outlets: DataFrame | None = None   # products with their store and supplier, if they are kept joined

    @classmethod
    def from_masters(cls, customers: DataFrame, products: DataFrame) -> "Dimensions":
        return cls(dim_customer(customers), dim_product(products),
                   dim_store(products), dim_supplier(products))

    def cached(self) -> "Dimensions":
        """The same dimensions kept in executor memory (spilling to disk), for
        jobs that match many batches against unchanged dimensions. Lost blocks
        are rebuilt from their lineage."""
        from pyspark import StorageLevel
        kept = Dimensions(*[d.persist(StorageLevel.MEMORY_AND_DISK) for _, d in self.items()], as_of=self.as_of)
        kept.rows = {name: d.count() for name, d in kept.items()}
        return kept

    def of(self, lines: DataFrame) -> "Dimensions":
        """These dimensions for a small batch of feed lines. Of many customers only those
        that the lines (``customer_id``) name are kept, so that matching them sends few."""
        if self.rows and self.rows["customer"] <= FEW_CUSTOMERS:
            return self
        named = self.customer.join(F.broadcast(lines.select(F.col("customer_id").alias("id"))), "id", "left_semi")
        return replace(self, customer=named, rows=(self.rows or {}) | {"customer": 0})   # few enough to broadcast

    def items(self):
        return [("customer", self.customer), ("product", self.product),
                ("store", self.store), ("supplier", self.supplier)]


def stamp_validity(dim: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Type-2 validity columns for a fresh load: valid from the load time,
    open-ended, current."""
    start = F.lit(loaded_at).cast("timestamp") if loaded_at else F.current_timestamp()
    return dim.withColumns({"valid_from": start,
                            "valid_to": F.lit(None).cast("timestamp"),
                            "is_current": F.lit(True)})


# --- spelling conflicts ---------------------------------------------------------

def _name_conflicts(raw: DataFrame, dim: DataFrame, key: str, name: str, dim_name: str) -> DataFrame:
    pairs = (distinct_lines(raw).where(F.col(key).isNotNull() & F.col(name).isNotNull())
             .groupBy(key, name).agg(F.count(F.lit(1)).alias("lines")))
    several = pairs.groupBy(key).agg(F.count(F.lit(1)).alias("_names")).where(F.col("_names") >= 2)
    kept = dim.select(F.col("id").alias(key), F.col(dim_name).alias("_kept"))
    return (pairs.join(several.select(key), key, "left_semi")
                 .join(kept, key, "left")
                 .select(key, name, "lines",
                         F.coalesce(F.col(name) == F.col("_kept"), F.lit(False)).alias("kept")))


def store_name_conflicts(raw: DataFrame) -> DataFrame:
    """Stores spelled more than one way, each spelling with its line count and
    whether the dimension keeps it."""
    return _name_conflicts(raw, dim_store(raw), "store_id", "store_name", "store_name")


def supplier_name_conflicts(raw: DataFrame) -> DataFrame:
    """Suppliers spelled more than one way, as ``store_name_conflicts``."""
    return _name_conflicts(raw, dim_supplier(raw), "supplier_id", "supplier_name", "supp_name")


# --- load status and incremental loads --------------------------------------------

def _key_status(name: str, source: DataFrame, loaded: DataFrame) -> DataFrame:
    s = source.select("id", F.lit(1).alias("_s"))
    t = loaded.select("id", F.lit(1).alias("_t"))
    both = s.join(t, "id", "full")
    return both.agg(
        F.count("_s").alias("source_rows"),
        F.count("_t").alias("loaded_rows"),
        F.count(F.when(F.col("_s").isNotNull() & F.col("_t").isNull(), 1)).alias("missing_keys"),
    ).select(F.lit(name).alias("dimension"), "source_rows", "loaded_rows", "missing_keys")


def dimension_load_status(customers: DataFrame, products: DataFrame,
                          loaded_customers: DataFrame, loaded_products: DataFrame) -> DataFrame:
    """Per dimension: rows the master files would load, rows already loaded,
    source keys missing from the load, and whether the load is complete.
    ``loaded_*`` are the master rows the warehouse was loaded from."""
    source = Dimensions.from_masters(customers, products)
    loaded = Dimensions.from_masters(loaded_customers, loaded_products)
    parts = [_key_status(name, src, dict(loaded.items())[name]) for name, src in source.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("already_loaded", (F.col("missing_keys") == 0) &
                          (F.col("source_rows") == F.col("loaded_rows")) & (F.col("loaded_rows") > 0))


def arrived(customers: DataFrame, products: DataFrame, when: Column) -> Dimensions:
    """The dimension rows whose winning line arrived ``when`` (a condition on
    ``received_at``) says: for one delivery day, what its files add."""
    return Dimensions(_as_customers(customer_winners(customers).where(when)),
                      _as_products(product_winners(products).where(when)),
                      _as_stores(_named_winners(products, "store_id", "store_name").where(when)),
                      _as_suppliers(_named_winners(products, "supplier_id", "supplier_name").where(when)))


def customer_key_page(customers_dim: DataFrame, start: int = 1000001, n: int = 500) -> DataFrame:
    """Range read: the ``n`` smallest customer ids at or after ``start``."""
    return customers_dim.where(F.col("id") >= start).orderBy("id").limit(n)


# --- Reference SQL (DuckDB dialect) ------------------------------------------------
# Independent statements of the same rules over the raw tables, used by the tests
# to check the DataFrame plans. Each is a complete query over views named
# customer_master, product_master and purchase_feed.

MASTER_KEY_SQL = ("CASE WHEN regexp_full_match(regexp_replace(trim(regexp_replace({c}, '^P+', '')), '42$', ''), '[0-9]+') "
                  "THEN TRY_CAST(regexp_replace(trim(regexp_replace({c}, '^P+', '')), '42$', '') AS BIGINT) END")

DIMENSION_CTES_SQL = f"""
customer_lines AS (
  SELECT file_name, row_idx, customer_id, gender, age, occupation, city_category,
         CASE WHEN regexp_full_match(stay_in_current_city_years, '[0-9]+')
              THEN TRY_CAST(stay_in_current_city_years AS INTEGER) END AS stay_in_current_city_years,
         stay_in_current_city_years AS stay_raw,
         CASE WHEN marital_status = 1 THEN TRUE WHEN marital_status = 0 THEN FALSE END AS marital_status,
         marital_status AS marital_raw, received_at
  FROM customer_master),
customer_checked AS (
  SELECT *, CASE
      WHEN customer_id IS NULL THEN 'missing_key'
      WHEN gender IS NOT NULL AND gender NOT IN ('M', 'F', 'O', 'U') THEN 'bad_gender'
      WHEN age IS NOT NULL AND length(age) > 30 THEN 'bad_age'
      WHEN city_category IS NOT NULL AND city_category NOT IN ('A', 'B', 'C') THEN 'bad_city'
      WHEN stay_raw IS NOT NULL AND stay_in_current_city_years IS NULL THEN 'bad_stay'
      WHEN marital_raw IS NOT NULL AND marital_raw NOT IN (0, 1) THEN 'bad_marital' END AS reason
  FROM customer_lines),
customer_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY file_name, row_idx) AS rn
    FROM customer_checked WHERE reason IS NULL) WHERE rn = 1),
dim_customer AS (
  SELECT customer_id AS id, gender, age, occupation, city_category, stay_in_current_city_years,
         marital_status FROM customer_first),
product_lines AS (
  SELECT *, {MASTER_KEY_SQL.format(c='product_id')} AS product_key FROM product_master),
product_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_key ORDER BY file_name, row_idx) AS rn
    FROM product_lines
    WHERE product_key IS NOT NULL AND (product_category IS NULL OR length(product_category) <= 100))
  WHERE rn = 1),
dim_product AS (
  SELECT CAST(product_key AS VARCHAR) AS id, product_category, price, supplier_id, store_id
  FROM product_first),
store_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY file_name, row_idx) AS rn
    FROM product_master
    WHERE store_id IS NOT NULL AND (store_name IS NULL OR length(store_name) <= 255)) WHERE rn = 1),
dim_store AS (SELECT store_id AS id, store_name FROM store_first),
supplier_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY supplier_id ORDER BY file_name, row_idx) AS rn
    FROM product_master
    WHERE supplier_id IS NOT NULL AND (supplier_name IS NULL OR length(supplier_name) <= 255))
  WHERE rn = 1),
dim_supplier AS (SELECT supplier_id AS id, supplier_name AS supp_name FROM supplier_first)
"""

DIM_CUSTOMER_SQL = f"WITH {DIMENSION_CTES_SQL} SELECT * FROM dim_customer"
DIM_PRODUCT_SQL = f"WITH {DIMENSION_CTES_SQL} SELECT * FROM dim_product"
DIM_STORE_SQL = f"WITH {DIMENSION_CTES_SQL} SELECT * FROM dim_store"
DIM_SUPPLIER_SQL = f"WITH {DIMENSION_CTES_SQL} SELECT * FROM dim_supplier"

_DISTINCT_PRODUCT_LINES = "(SELECT DISTINCT * FROM product_master)"

READ_CUSTOMER_MASTER_SQL = f"""WITH {DIMENSION_CTES_SQL}
SELECT DISTINCT file_name, row_idx, customer_id, gender, age, occupation, city_category,
       stay_in_current_city_years, marital_status, received_at FROM customer_lines"""

READ_PRODUCT_MASTER_SQL = f"""WITH {DIMENSION_CTES_SQL}
SELECT DISTINCT file_name, row_idx, product_id, product_key, product_category, price, store_id, supplier_id,
       store_name, supplier_name, received_at FROM product_lines"""

VALIDATE_CUSTOMER_MASTER_SQL = f"""WITH {DIMENSION_CTES_SQL}
SELECT DISTINCT file_name, row_idx, customer_id, reason FROM customer_checked WHERE reason IS NOT NULL"""

VALIDATE_PRODUCT_MASTER_SQL = f"""WITH {DIMENSION_CTES_SQL}
SELECT * FROM (
  SELECT DISTINCT file_name, row_idx, product_id, CASE
      WHEN product_key IS NULL THEN 'bad_key'
      WHEN length(product_category) > 100 THEN 'bad_category'
      WHEN store_id IS NULL THEN 'missing_store'
      WHEN length(store_name) > 255 THEN 'long_store_name'
      WHEN supplier_id IS NULL THEN 'missing_supplier'
      WHEN length(supplier_name) > 255 THEN 'long_supplier_name' END AS reason
  FROM product_lines) WHERE reason IS NOT NULL"""


def _name_conflicts_sql(key: str, name: str, dim: str, dim_name: str) -> str:
    return f"""WITH {DIMENSION_CTES_SQL},
pairs AS (SELECT {key}, {name}, count(*) AS lines FROM {_DISTINCT_PRODUCT_LINES}
          WHERE {key} IS NOT NULL AND {name} IS NOT NULL GROUP BY {key}, {name}),
several AS (SELECT {key} FROM pairs GROUP BY {key} HAVING count(*) >= 2)
SELECT p.{key}, p.{name}, p.lines, coalesce(p.{name} = d.{dim_name}, FALSE) AS kept
FROM pairs p JOIN several USING ({key}) LEFT JOIN {dim} d ON d.id = p.{key}"""


STORE_NAME_CONFLICTS_SQL = _name_conflicts_sql("store_id", "store_name", "dim_store", "store_name")
SUPPLIER_NAME_CONFLICTS_SQL = _name_conflicts_sql("supplier_id", "supplier_name", "dim_supplier", "supp_name")

CUSTOMER_KEY_PAGE_SQL = f"""WITH {DIMENSION_CTES_SQL}
SELECT * FROM dim_customer WHERE id >= 1000001 ORDER BY id LIMIT 500"""

INCREMENTAL_CUSTOMER_LOAD_SQL = f"""WITH {DIMENSION_CTES_SQL}
SELECT customer_id AS id, gender, age, occupation, city_category, stay_in_current_city_years, marital_status
FROM customer_first WHERE CAST(received_at AS DATE) = DATE '2019-06-01'"""

INCREMENTAL_PRODUCT_LOAD_SQL = f"""WITH {DIMENSION_CTES_SQL}
SELECT CAST(product_key AS VARCHAR) AS id, product_category, price, supplier_id, store_id
FROM product_first WHERE CAST(received_at AS DATE) = DATE '2019-06-01'"""

LOAD_MASTER_DATA_SQL = f"""WITH {DIMENSION_CTES_SQL},
product_distinct AS (SELECT DISTINCT * FROM product_master)
SELECT 'customer' AS dimension, (SELECT count(*) FROM dim_customer) AS rows_written,
       (SELECT count(*) FROM (SELECT DISTINCT file_name, row_idx FROM customer_checked
                              WHERE reason IS NOT NULL)) AS rejected_lines
UNION ALL SELECT 'product', (SELECT count(*) FROM dim_product),
       (SELECT count(*) FROM (SELECT DISTINCT file_name, row_idx FROM product_lines
                              WHERE product_key IS NULL OR length(product_category) > 100))
UNION ALL SELECT 'store', (SELECT count(*) FROM dim_store),
       (SELECT count(*) FROM product_distinct WHERE store_id IS NULL OR length(store_name) > 255)
UNION ALL SELECT 'supplier', (SELECT count(*) FROM dim_supplier),
       (SELECT count(*) FROM product_distinct WHERE supplier_id IS NULL OR length(supplier_name) > 255)"""

_DIMENSION_CTE_NAMES = ("customer_lines", "customer_checked", "customer_first", "dim_customer", "product_lines",
                        "product_first", "dim_product", "store_first", "dim_store", "supplier_first", "dim_supplier")


def dimension_ctes_sql(customers: str = "customer_master", products: str = "product_master",
                       prefix: str = "") -> str:
    """The dimension CTEs over other master sources, with prefixed names."""
    import re
    text = DIMENSION_CTES_SQL
    for name in _DIMENSION_CTE_NAMES:
        text = re.sub(rf"\b{name}\b", prefix + name, text)
    text = re.sub(r"\bFROM customer_master\b", f"FROM {customers}", text)
    return re.sub(r"\bFROM product_master\b", f"FROM {products}", text)


def _received_before(table: str, cutoff: str) -> str:
    return f"(SELECT * FROM {table} WHERE received_at < TIMESTAMPTZ '{cutoff} 00:00:00+00')"


DIMENSION_LOAD_STATUS_SQL = f"""WITH {DIMENSION_CTES_SQL}, {dimension_ctes_sql(
    _received_before("customer_master", "2016-01-01"), _received_before("product_master", "2016-01-01"), "early_")}
SELECT dimension, source_rows, loaded_rows, missing_keys,
       missing_keys = 0 AND source_rows = loaded_rows AND loaded_rows > 0 AS already_loaded
FROM (""" + "\nUNION ALL\n".join(
    f"""SELECT '{d}' AS dimension, (SELECT count(*) FROM dim_{d}) AS source_rows,
       (SELECT count(*) FROM early_dim_{d}) AS loaded_rows,
       (SELECT count(*) FROM dim_{d} s WHERE NOT EXISTS (SELECT 1 FROM early_dim_{d} e WHERE e.id = s.id))
         AS missing_keys""" for d in ("customer", "product", "store", "supplier")) + ")"
