"""Baskets, cohorts, late revenue and approximate aggregates over the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwise.functions.calendar import utc_date
from martwise.operators.affinity import basket_items, frequent_itemset_counts
from martwise.operators.ranking import top_n
from martwise.plans.dimensions import Dimensions
from martwise.plans.fact import FACT_CTES_SQL, match_dimensions, order_winners, valid_lines
from martwise.plans.reports import revenue
from martwise.session import checkpoint_root

BASKET = ["customer_id", "date"]


def basket_affinity(fact: DataFrame, size: int, n: int = 5) -> DataFrame:
    """The n product sets of ``size`` (2 or 3) held by the most baskets, a basket
    being one customer's purchases on one day; ties broken by the products as text.

    Exact without enumerating every set: sets are counted only among products
    held by at least ``t`` baskets, which finds every set with at least ``t``
    baskets. When that yields n or more sets, the top n are among them; otherwise
    ``t`` is lowered (down to 1, where every set is counted). The driver only
    sees a handful of counts.
    """
    checkpoint_root(fact.sparkSession)
    # The threshold search reads the baskets several times: cut their lineage
    # once into the shared checkpoint folder instead of rebuilding the fact.
    items = basket_items(fact, BASKET, "product_id").checkpoint(eager=True)
    # Most baskets are too small to hold any set of this size.
    wide = items.groupBy(*BASKET).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= size)
    items = items.join(wide, BASKET, "left_semi").checkpoint(eager=True)
    best_items = (items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
                  .orderBy(F.col("n").desc()).limit(n).collect())
    threshold = best_items[-1]["n"] if len(best_items) == n else 1
    while True:
        # Stored, so that counting the sets and ranking them form the pairs once.
        sets = frequent_itemset_counts(items, BASKET, "product_id", size, threshold).checkpoint(eager=True)
        if threshold <= 1 or sets.count() >= n:
            break
        threshold = max(1, threshold // 4)
    cols = [f"item_{k}" for k in range(1, size + 1)]
    result = top_n(sets, "baskets", cols, n).select(
        *[F.col(c).alias(f"product_{k}") for k, c in enumerate(cols, start=1)],
        F.col("baskets").cast("bigint"))
    return result


def basket_pair_affinity(fact: DataFrame, n: int = 5) -> DataFrame:
    """The n product pairs bought together in the most baskets."""
    return basket_affinity(fact, 2, n)


def basket_triple_affinity(fact: DataFrame, n: int = 5) -> DataFrame:
    """The n product triples bought together in the most baskets."""
    return basket_affinity(fact, 3, n)


def approx_distinct_customers_by_store_quarter(fact: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct customers per (store, year, quarter), plus the exact
    number of facts.

    Uses HyperLogLog sketches (Apache DataSketches, 2^lg_config_k buckets): small
    sets are kept as exact lists of hashed keys, so a group of a few customers is
    not miscounted by two of them sharing a bucket, and large sets have a relative
    standard error of about 1.04 / sqrt(2^lg_config_k) (0.4% at the default).
    Sketches merge map-side, so no customer list is ever shuffled whole.
    """
    return (fact.groupBy("store_id", "year", "quarter")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k))
                 .cast("double").alias("customers_estimate"),
                 F.count(F.lit(1)).alias("facts")))


def approx_median_daily_revenue(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per product, the number of days with sales and an approximate median of
    its daily revenue (rank error at most days / accuracy)."""
    daily = (fact.groupBy("product_id", "date").agg(F.sum(revenue()).alias("daily_revenue"))
             .where(F.col("daily_revenue").isNotNull()))
    return daily.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.percentile_approx("daily_revenue", 0.5, accuracy).alias("median_estimate"))


def _month_number(day) -> Column:
    """Months since year 0, so that differences are whole calendar months."""
    return F.year(day) * 12 + F.month(day) - 1


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Per month of first order and months since: how many of the cohort's
    customers bought, their share of the cohort, and what they spent.

    Facts are reduced to one row per customer and month before anything is
    compared, so a customer with very many orders stays small."""
    active = (fact.groupBy("customer_id", _month_number("date").alias("_month"))
              .agg(F.sum(revenue()).alias("_revenue")))
    first = F.min("_month").over(Window.partitionBy("customer_id"))
    months = (active.withColumn("_cohort", first)
              .groupBy("_cohort", (F.col("_month") - F.col("_cohort")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("customers"), F.sum("_revenue").alias("_revenue")))
    # Everyone buys in the month that makes them part of the cohort.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("_cohort"))
    year, month = F.floor(F.col("_cohort") / 12), F.col("_cohort") % 12 + 1
    return months.withColumn("cohort_size", size).select(
        F.format_string("%04d-%02d", year, month).alias("cohort"), "months_since", "cohort_size", "customers",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
        F.coalesce("_revenue", F.lit(0)).cast("decimal(31,2)").alias("revenue"))


def late_revenue_by_month(raw_feed: DataFrame, dims: Dimensions) -> DataFrame:
    """Per order month and months between ordering and landing: orders, revenue
    and the month's revenue landed by then. Shows when a month can be closed."""
    orders = match_dimensions(order_winners(valid_lines(raw_feed)), dims).where(F.col("missing").isNull())
    late = _month_number(utc_date("landed_at")) - _month_number("order_date")
    landed = (orders.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"),
                             late.alias("months_late"))
              .agg(F.count(F.lit(1)).alias("orders"),
                   F.coalesce(F.sum(revenue()), F.lit(0)).cast("decimal(31,2)").alias("revenue")))
    so_far = Window.partitionBy("year", "month").orderBy("months_late")
    return landed.withColumn("revenue_to_date", F.sum("revenue").over(so_far).cast("decimal(31,2)"))


# --- Reference SQL (DuckDB dialect): brute force over every basket ------------------

BASKET_PAIR_AFFINITY_SQL = f"""WITH {FACT_CTES_SQL},
items AS (SELECT DISTINCT customer_id, date, product_id FROM fact)
SELECT a.product_id AS product_1, b.product_id AS product_2, count(*) AS baskets
FROM items a JOIN items b ON a.customer_id = b.customer_id AND a.date = b.date AND a.product_id < b.product_id
GROUP BY 1, 2 ORDER BY baskets DESC, product_1, product_2 LIMIT 5"""

BASKET_TRIPLE_AFFINITY_SQL = f"""WITH {FACT_CTES_SQL},
items AS (SELECT DISTINCT customer_id, date, product_id FROM fact)
SELECT a.product_id AS product_1, b.product_id AS product_2, c.product_id AS product_3, count(*) AS baskets
FROM items a
JOIN items b ON a.customer_id = b.customer_id AND a.date = b.date AND a.product_id < b.product_id
JOIN items c ON b.customer_id = c.customer_id AND b.date = c.date AND b.product_id < c.product_id
GROUP BY 1, 2, 3 ORDER BY baskets DESC, product_1, product_2, product_3 LIMIT 5"""

DAILY_PRODUCT_REVENUE_SQL = f"""WITH {FACT_CTES_SQL}
SELECT product_id, date, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(price * quantity) AS DECIMAL(31,2)) AS daily_revenue
FROM fact GROUP BY product_id, date"""

CUSTOMER_COHORT_RETENTION_SQL = f"""WITH {FACT_CTES_SQL},
cohorts AS (SELECT customer_id, date_trunc('month', min(date)) AS cohort FROM fact GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort,
       CAST(date_diff('month', cohort, date_trunc('month', date)) AS INTEGER) AS months_since,
       cohort_size, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) / cohort_size AS retention,
       CAST(coalesce(sum(price * quantity), 0) AS DECIMAL(31,2)) AS revenue
FROM fact JOIN cohorts USING (customer_id) JOIN sizes USING (cohort) GROUP BY cohort, 2, cohort_size"""

LATE_REVENUE_BY_MONTH_SQL = f"""WITH {FACT_CTES_SQL},
landed AS (SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
                  CAST(date_diff('month', date_trunc('month', order_date),
                                 date_trunc('month', timezone('UTC', landed_at))) AS INTEGER) AS months_late,
                  count(*) AS orders, CAST(coalesce(sum(price * quantity), 0) AS DECIMAL(31,2)) AS revenue
           FROM matched WHERE missing IS NULL GROUP BY 1, 2, 3)
SELECT a.*, (SELECT sum(b.revenue) FROM landed b
             WHERE b.year = a.year AND b.month = a.month AND b.months_late <= a.months_late) AS revenue_to_date
FROM landed a"""
