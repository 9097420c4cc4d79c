"""From the transaction feed to the 22-column fact table.

Stages, in order:
1. type every feed line (``sources.feed_lines``);
2. reject lines whose cells do not parse, with the first reason;
3. keep one line per order id: the first valid line in (file name, line index)
   order wins, later ones are duplicates;
4. match each winner to its customer and to its product, whose store and
   supplier must exist too; a winner missing any of them is pending;
5. project the 22 fact columns, calendar included.

Store and supplier belong to the product, so they are joined to the product
dimension first (dimension-sized work) and the facts meet only two joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwise.functions.calendar import calendar_columns, utc_month
from martwise.operators.dedup import LINE_ORDER, distinct_lines, first_per_key
from martwise.operators.joins import HotKeys, join_dimension
from martwise.plans.dimensions import DIMENSION_CTES_SQL, Dimensions, dimension_ctes_sql
from martwise.schemas import FACT_COLUMNS
from martwise.sources.tables import feed_lines

WINNER_VALUES = ["customer_id", "product_key", "quantity", "order_date", "landed_at"]


def feed_reject_reason() -> Column:
    """First reason a typed feed line cannot become a fact, NULL for a valid line."""
    return (F.when(F.col("order_id").isNull(), F.lit("missing_order"))
            .when(F.col("customer_id").isNull(), F.lit("missing_customer"))
            .when(F.col("product_key").isNull(), F.lit("bad_product"))
            .when(F.col("quantity").isNull(), F.lit("bad_quantity"))
            .when(F.col("order_date").isNull(), F.lit("bad_date")))


def classified_lines(raw_feed: DataFrame) -> DataFrame:
    """Distinct feed lines with ``reason`` (NULL when valid)."""
    return feed_lines(raw_feed).withColumn("reason", feed_reject_reason())


def feed_rejects(raw_feed: DataFrame) -> DataFrame:
    """Every feed line that cannot become a fact, with its raw cells and first reason.
    Copies of a line share its reason, so only the few bad lines are compared with each other."""
    bad = feed_lines(raw_feed, distinct=False).withColumn("reason", feed_reject_reason()).where(F.col("reason").isNotNull())
    return (distinct_lines(bad)
            .select("file_name", "row_idx", "order_id", F.col("product_raw").alias("product_id"),
                    F.col("quantity_raw").alias("quantity"), F.col("order_date_raw").alias("order_date"),
                    "reason"))


def valid_lines(raw_feed: DataFrame) -> DataFrame:
    """Typed valid feed lines (exact copies are not removed here; the winner
    selection is insensitive to them)."""
    return feed_lines(raw_feed, distinct=False).where(feed_reject_reason().isNull())


def order_winners(valid: DataFrame) -> DataFrame:
    """One row per order id: its first valid line in (file name, line index) order."""
    return first_per_key(valid, ["order_id"], LINE_ORDER, WINNER_VALUES)


def product_outlets(dims: Dimensions) -> DataFrame:
    """Products with their store and supplier names, and flags telling whether
    the store and the supplier exist. Dimension-sized work."""
    store = dims.store.select(F.col("id").alias("store_id"), "store_name",
                              F.lit(True).alias("_has_store"))
    supplier = dims.supplier.select(F.col("id").alias("supplier_id"), "supp_name",
                                    F.lit(True).alias("_has_supplier"))
    return (dims.product.withColumnRenamed("id", "product_id")
            .join(store, "store_id", "left")
            .join(supplier, "supplier_id", "left")
            .withColumn("_has_product", F.lit(True)))


def match_dimensions(winners: DataFrame, dims: Dimensions) -> DataFrame:
    """Winners with every dimension column and ``missing``: the first dimension
    a winner cannot find ('customer', 'product', 'store', 'supplier'), NULL when
    it becomes a fact."""
    customer = (dims.customer.withColumnRenamed("id", "customer_id")
                .withColumn("_has_customer", F.lit(True)))
    keyed = winners.withColumn("product_id", F.col("product_key").cast("string"))
    spread = ["order_id"]
    rows = dims.rows or {}
    hot = HotKeys(keyed, "customer_id", "product_id")
    matched = join_dimension(keyed, customer, "customer_id", "left", salt_by=spread,
                             dim_rows=rows.get("customer"), hot_keys=hot)
    outlets = product_outlets(dims) if dims.outlets is None else dims.outlets
    matched = join_dimension(matched, outlets, "product_id", "left", salt_by=spread,
                             dim_rows=rows.get("product"), hot_keys=hot)
    missing = (F.when(F.col("_has_customer").isNull(), F.lit("customer"))
               .when(F.col("_has_product").isNull(), F.lit("product"))
               .when(F.col("_has_store").isNull(), F.lit("store"))
               .when(F.col("_has_supplier").isNull(), F.lit("supplier")))
    return matched.withColumn("missing", missing)


def fact_rows(matched: DataFrame) -> DataFrame:
    """The 22 fact columns of matched winners."""
    cal = calendar_columns("order_date")
    return (matched.where(F.col("missing").isNull())
            .select(F.col("order_id").alias("id"), "customer_id", "product_id", "store_id",
                    "supplier_id", F.col("order_date").alias("date"), "quantity",
                    "gender", "age", "occupation", "city_category", "stay_in_current_city_years",
                    "marital_status", "product_category", "price",
                    *[cal[c].alias(c) for c in ("day", "month", "quarter", "year", "is_weekend")],
                    "supp_name", "store_name")
            .select(*FACT_COLUMNS))


def pending_rows(matched: DataFrame) -> DataFrame:
    """Winners waiting for dimension data, with the first dimension missing."""
    return (matched.where(F.col("missing").isNotNull())
            .select(F.col("order_id").alias("id"), "file_name", "row_idx", "customer_id",
                    "product_id", "missing"))


def transaction_fact(raw_feed: DataFrame, dims: Dimensions) -> DataFrame:
    """The fact table as a lazy plan over the raw feed and the dimensions."""
    return fact_rows(match_dimensions(order_winners(valid_lines(raw_feed)), dims))


def pending_facts(raw_feed: DataFrame, dims: Dimensions) -> DataFrame:
    """Winners that cannot be matched yet, with the first missing dimension."""
    return pending_rows(match_dimensions(order_winners(valid_lines(raw_feed)), dims))


# --- accounting ---------------------------------------------------------------------

def ingest_reconciliation(raw_feed: DataFrame, dims: Dimensions) -> DataFrame:
    """One row accounting for every feed row: copies, rejects, duplicates,
    pending winners and facts. lines = rejected + duplicates + pending + facts
    and feed_rows = lines + copies."""
    # Tag the three populations and count them in one aggregate (no joins).
    feed = raw_feed.select(F.lit("feed").alias("_part"), F.lit(False).alias("_flag"))
    lines = classified_lines(raw_feed).select(F.lit("line").alias("_part"),
                                              F.col("reason").isNotNull().alias("_flag"))
    winners = match_dimensions(order_winners(valid_lines(raw_feed)), dims).select(
        F.lit("winner").alias("_part"), F.col("missing").isNotNull().alias("_flag"))
    part = F.col("_part")
    counts = feed.unionByName(lines).unionByName(winners).agg(
        F.count(F.when(part == "feed", 1)).alias("feed_rows"),
        F.count(F.when(part == "line", 1)).alias("lines"),
        F.count(F.when((part == "line") & F.col("_flag"), 1)).alias("rejected"),
        F.count(F.when(part == "winner", 1)).alias("winners"),
        F.count(F.when((part == "winner") & F.col("_flag"), 1)).alias("pending"))
    valid = F.col("lines") - F.col("rejected")
    return counts.select(
        F.col("feed_rows").cast("bigint"),
        (F.col("feed_rows") - F.col("lines")).cast("bigint").alias("copies"),
        F.col("lines").cast("bigint"),
        F.col("rejected").cast("bigint"),
        (valid - F.col("winners")).cast("bigint").alias("duplicates"),
        F.col("pending").cast("bigint"),
        (F.col("winners") - F.col("pending")).cast("bigint").alias("facts"))


def ingest_stage_counts(raw_feed: DataFrame, dims: Dimensions) -> DataFrame:
    """Per landing month (UTC, YYYY-MM): lines read, valid lines, winners, and
    winners surviving the customer, product, store and supplier matches."""
    month = utc_month("landed_at")
    lines = (classified_lines(raw_feed).groupBy(month.alias("landing_month"))
             .agg(F.count(F.lit(1)).alias("lines_read"),
                  F.count(F.when(F.col("reason").isNull(), 1)).alias("valid")))
    matched = match_dimensions(order_winners(valid_lines(raw_feed)), dims)
    stages = (matched.groupBy(month.alias("landing_month"))
              .agg(F.count(F.lit(1)).alias("winners"),
                   F.count(F.when(F.col("_has_customer"), 1)).alias("with_customer"),
                   F.count(F.when(F.col("_has_customer") & F.col("_has_product"), 1)).alias("with_product"),
                   F.count(F.when(F.col("_has_customer") & F.col("_has_product") & F.col("_has_store"), 1))
                    .alias("with_store"),
                   F.count(F.when(F.col("missing").isNull(), 1)).alias("with_supplier")))
    counts = ["winners", "with_customer", "with_product", "with_store", "with_supplier"]
    return (lines.join(stages, "landing_month", "left")
            .select("landing_month", "lines_read", "valid",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]))


def orphan_keys(raw_feed: DataFrame, dims: Dimensions) -> DataFrame:
    """Foreign keys used by winners with no dimension row, and how many winners
    use each: unknown customers and products, and the store and supplier ids
    (or NULL ids) of matched products that have no dimension row."""
    matched = match_dimensions(order_winners(valid_lines(raw_feed)), dims)

    def orphan(kind: str, cond: Column, key: Column) -> Column:
        return F.when(cond, F.struct(F.lit(kind).alias("kind"), key.alias("key")))

    def text(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit("null"))

    found = F.col("_has_product").isNotNull()
    refs = F.array_compact(F.array(
        orphan("customer", F.col("_has_customer").isNull(), F.col("customer_id").cast("string")),
        orphan("product", ~found, F.col("product_id")),
        orphan("store", found & F.col("_has_store").isNull(), text("store_id")),
        orphan("supplier", found & F.col("_has_supplier").isNull(), text("supplier_id"))))
    return (matched.select(F.explode(refs).alias("o"))
            .groupBy(F.col("o.kind").alias("kind"), F.col("o.key").alias("key"))
            .agg(F.count(F.lit(1)).alias("winners")))


def duplicate_orders(raw_feed: DataFrame) -> DataFrame:
    """Orders whose id arrives on two or more distinct valid lines: how many,
    which line wins, and whether all lines carry the same content."""
    valid = feed_lines(raw_feed).where(feed_reject_reason().isNull())
    content = F.struct("customer_id", "product_key", "quantity", "order_date")
    return (valid.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.min(F.struct(*LINE_ORDER)).alias("_w"),
                 (F.min(content) == F.max(content)).alias("same_content"))
            .where(F.col("lines") >= 2)
            .select("order_id", "lines", F.col("_w.file_name").alias("winner_file"),
                    F.col("_w.row_idx").alias("winner_row"), "same_content"))


def feed_calendar(raw_feed: DataFrame) -> DataFrame:
    """Calendar attributes of every valid order day present in the feed."""
    days = feed_lines(raw_feed, distinct=False).select(F.col("order_date").alias("date")) \
        .where(F.col("date").isNotNull()).distinct()
    cal = calendar_columns("date")
    return days.select("date", *[cal[c].alias(c) for c in ("day", "month", "quarter", "year", "is_weekend")])


def fact_period_slice(fact: DataFrame, year: int = 2020, first_month: int = 5, last_month: int = 11,
                      weekend: bool | None = None) -> DataFrame:
    """Fact rows of one year and month range, optionally weekends or weekdays
    only. On a fact table partitioned by year the year filter prunes partitions."""
    cond = (F.col("year") == year) & F.col("month").between(first_month, last_month)
    if weekend is not None:
        cond = cond & (F.col("is_weekend") == F.lit(weekend))
    return fact.where(cond).select(*FACT_COLUMNS)


# --- Reference SQL (DuckDB dialect) ------------------------------------------------
# The same rules stated as SQL over the raw tables, used by the tests.

STREAM_KEY_SQL = ("CASE WHEN regexp_full_match(CASE WHEN length(substr({c}, 2)) > 2 AND ends_with(substr({c}, 2), '42') "
                  "THEN left(substr({c}, 2), length(substr({c}, 2)) - 2) ELSE substr({c}, 2) END, '[0-9]+') "
                  "THEN TRY_CAST(CASE WHEN length(substr({c}, 2)) > 2 AND ends_with(substr({c}, 2), '42') "
                  "THEN left(substr({c}, 2), length(substr({c}, 2)) - 2) ELSE substr({c}, 2) END AS BIGINT) END")

FACT_CTES_SQL = DIMENSION_CTES_SQL + f""",
feed_typed AS (
  SELECT DISTINCT file_name, row_idx, order_id, customer_id,
         {STREAM_KEY_SQL.format(c='product_id')} AS product_key,
         CASE WHEN regexp_full_match(quantity, '[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END AS quantity,
         CASE WHEN regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST(order_date AS DATE) END AS order_date,
         landed_at, product_id AS product_raw, quantity AS quantity_raw, order_date AS order_date_raw
  FROM purchase_feed),
feed_checked AS (
  SELECT *, CASE
      WHEN order_id IS NULL THEN 'missing_order'
      WHEN customer_id IS NULL THEN 'missing_customer'
      WHEN product_key IS NULL THEN 'bad_product'
      WHEN quantity IS NULL THEN 'bad_quantity'
      WHEN order_date IS NULL THEN 'bad_date' END AS reason
  FROM feed_typed),
winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY file_name, row_idx) AS rn
    FROM feed_checked WHERE reason IS NULL) WHERE rn = 1),
matched AS (
  SELECT w.*, CAST(w.product_key AS VARCHAR) AS product_id,
         c.id AS c_id, c.gender, c.age, c.occupation, c.city_category, c.stay_in_current_city_years,
         c.marital_status, p.id AS p_id, p.product_category, p.price, p.store_id, p.supplier_id,
         s.id AS s_id, s.store_name, su.id AS su_id, su.supp_name,
         CASE WHEN c.id IS NULL THEN 'customer' WHEN p.id IS NULL THEN 'product'
              WHEN s.id IS NULL THEN 'store' WHEN su.id IS NULL THEN 'supplier' END AS missing
  FROM winners w
  LEFT JOIN dim_customer c ON c.id = w.customer_id
  LEFT JOIN dim_product p ON p.id = CAST(w.product_key AS VARCHAR)
  LEFT JOIN dim_store s ON s.id = p.store_id
  LEFT JOIN dim_supplier su ON su.id = p.supplier_id),
fact AS (
  SELECT order_id AS id, customer_id, product_id, store_id, supplier_id, order_date AS date, quantity,
         gender, age, occupation, city_category, stay_in_current_city_years, marital_status,
         product_category, price,
         CAST(day(order_date) AS INTEGER) AS day, CAST(month(order_date) AS INTEGER) AS month,
         CAST(quarter(order_date) AS INTEGER) AS quarter, CAST(year(order_date) AS INTEGER) AS year,
         dayofweek(order_date) IN (0, 6) AS is_weekend, supp_name, store_name
  FROM matched WHERE missing IS NULL)
"""

TRANSACTION_FACT_SQL = f"WITH {FACT_CTES_SQL} SELECT * FROM fact"

PENDING_FACTS_SQL = f"""WITH {FACT_CTES_SQL}
SELECT order_id AS id, file_name, row_idx, customer_id, product_id, missing
FROM matched WHERE missing IS NOT NULL"""

FEED_REJECTS_SQL = f"""WITH {FACT_CTES_SQL}
SELECT file_name, row_idx, order_id, product_raw AS product_id, quantity_raw AS quantity,
       order_date_raw AS order_date, reason
FROM feed_checked WHERE reason IS NOT NULL"""

READ_TRANSACTION_FEED_SQL = f"""WITH {FACT_CTES_SQL}
SELECT file_name, row_idx, order_id, customer_id, product_key, quantity, order_date, landed_at FROM feed_typed"""

FEED_CALENDAR_SQL = f"""WITH {FACT_CTES_SQL}
SELECT DISTINCT order_date AS date, CAST(day(order_date) AS INTEGER) AS day, CAST(month(order_date) AS INTEGER) AS month,
       CAST(quarter(order_date) AS INTEGER) AS quarter, CAST(year(order_date) AS INTEGER) AS year,
       dayofweek(order_date) IN (0, 6) AS is_weekend
FROM feed_typed WHERE order_date IS NOT NULL"""

DUPLICATE_ORDERS_SQL = f"""WITH {FACT_CTES_SQL}
SELECT order_id, count(*) AS lines,
       arg_min(file_name, (file_name, row_idx)) AS winner_file,
       arg_min(row_idx, (file_name, row_idx)) AS winner_row,
       count(DISTINCT (customer_id, product_key, quantity, order_date)) = 1 AS same_content
FROM feed_checked WHERE reason IS NULL GROUP BY order_id HAVING count(*) >= 2"""

INGEST_RECONCILIATION_SQL = f"""WITH {FACT_CTES_SQL}
SELECT (SELECT count(*) FROM purchase_feed) AS feed_rows,
       (SELECT count(*) FROM purchase_feed) - (SELECT count(*) FROM feed_checked) AS copies,
       (SELECT count(*) FROM feed_checked) AS lines,
       (SELECT count(*) FROM feed_checked WHERE reason IS NOT NULL) AS rejected,
       (SELECT count(*) FROM feed_checked WHERE reason IS NULL) - (SELECT count(*) FROM winners) AS duplicates,
       (SELECT count(*) FROM matched WHERE missing IS NOT NULL) AS pending,
       (SELECT count(*) FROM fact) AS facts"""

INGEST_STAGE_COUNTS_SQL = f"""WITH {FACT_CTES_SQL},
l AS (SELECT strftime(landed_at, '%Y-%m') AS landing_month, count(*) AS lines_read,
             count(*) FILTER (WHERE reason IS NULL) AS valid FROM feed_checked GROUP BY 1),
w AS (SELECT strftime(landed_at, '%Y-%m') AS landing_month, count(*) AS winners,
             count(*) FILTER (WHERE c_id IS NOT NULL) AS with_customer,
             count(*) FILTER (WHERE c_id IS NOT NULL AND p_id IS NOT NULL) AS with_product,
             count(*) FILTER (WHERE c_id IS NOT NULL AND p_id IS NOT NULL AND s_id IS NOT NULL) AS with_store,
             count(*) FILTER (WHERE missing IS NULL) AS with_supplier FROM matched GROUP BY 1)
SELECT l.landing_month, l.lines_read, l.valid, coalesce(w.winners, 0) AS winners,
       coalesce(w.with_customer, 0) AS with_customer, coalesce(w.with_product, 0) AS with_product,
       coalesce(w.with_store, 0) AS with_store, coalesce(w.with_supplier, 0) AS with_supplier
FROM l LEFT JOIN w USING (landing_month)"""

ORPHAN_KEYS_SQL = f"""WITH {FACT_CTES_SQL}
SELECT kind, key, count(*) AS winners FROM (
  SELECT 'customer' AS kind, CAST(customer_id AS VARCHAR) AS key FROM matched WHERE c_id IS NULL
  UNION ALL SELECT 'product', product_id FROM matched WHERE p_id IS NULL
  UNION ALL SELECT 'store', coalesce(CAST(store_id AS VARCHAR), 'null') FROM matched
            WHERE p_id IS NOT NULL AND s_id IS NULL
  UNION ALL SELECT 'supplier', coalesce(CAST(supplier_id AS VARCHAR), 'null') FROM matched
            WHERE p_id IS NOT NULL AND su_id IS NULL)
GROUP BY kind, key"""

FACT_PERIOD_SLICE_SQL = f"""WITH {FACT_CTES_SQL}
SELECT * FROM fact WHERE year = 2020 AND month BETWEEN 5 AND 11"""

_FEED_CTE_NAMES = ("feed_typed", "feed_checked", "winners", "matched", "fact")


def feed_ctes_sql(feed: str = "purchase_feed", dims_prefix: str = "", prefix: str = "") -> str:
    """The feed CTEs (without the dimension CTEs) over another feed source,
    matched to the dimensions named with ``dims_prefix``, with prefixed names."""
    import re
    text = FACT_CTES_SQL[len(DIMENSION_CTES_SQL) + 1:]
    for name in _FEED_CTE_NAMES:
        text = re.sub(rf"\b{name}\b", prefix + name, text)
    for name in ("dim_customer", "dim_product", "dim_store", "dim_supplier"):
        text = re.sub(rf"\b{name}\b", dims_prefix + name, text)
    return re.sub(r"\bFROM purchase_feed\b", f"FROM {feed}", text)


RETRY_PENDING_FACTS_SQL = (
    "WITH " + DIMENSION_CTES_SQL + ", " + dimension_ctes_sql(
        "(SELECT * FROM customer_master WHERE received_at < TIMESTAMPTZ '2018-01-01 00:00:00+00')",
        "(SELECT * FROM product_master WHERE received_at < TIMESTAMPTZ '2018-01-01 00:00:00+00')", "early_")
    + ", " + feed_ctes_sql("(SELECT * FROM purchase_feed WHERE landed_at < TIMESTAMPTZ '2018-01-01 00:00:00+00')",
                           "early_", "early_").lstrip("\n")
    + """
SELECT w.order_id AS id, w.customer_id, CAST(w.product_key AS VARCHAR) AS product_id, p.store_id, p.supplier_id,
       w.order_date AS date, w.quantity, c.gender, c.age, c.occupation, c.city_category,
       c.stay_in_current_city_years, c.marital_status, p.product_category, p.price,
       CAST(day(w.order_date) AS INTEGER) AS day, CAST(month(w.order_date) AS INTEGER) AS month,
       CAST(quarter(w.order_date) AS INTEGER) AS quarter, CAST(year(w.order_date) AS INTEGER) AS year,
       dayofweek(w.order_date) IN (0, 6) AS is_weekend, su.supp_name, s.store_name
FROM early_matched w
JOIN dim_customer c ON c.id = w.customer_id
JOIN dim_product p ON p.id = CAST(w.product_key AS VARCHAR)
JOIN dim_store s ON s.id = p.store_id
JOIN dim_supplier su ON su.id = p.supplier_id
WHERE w.missing IS NOT NULL""")

FACT_AS_PUBLISHED_SQL = f"""
WITH customer_master AS (SELECT * FROM main.customer_master WHERE received_at < TIMESTAMPTZ '2020-01-01 00:00:00+00'),
     product_master AS (SELECT * FROM main.product_master WHERE received_at < TIMESTAMPTZ '2020-01-01 00:00:00+00'),
     purchase_feed AS (SELECT * FROM main.purchase_feed WHERE landed_at < TIMESTAMPTZ '2020-01-01 00:00:00+00')
SELECT * FROM ({TRANSACTION_FACT_SQL.strip().rstrip(';')})
"""
