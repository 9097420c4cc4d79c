"""Approximate aggregates stay within their stated error, group by group."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from martwise import jobs
from martwise.plans import analytics, reports


def test_distinct_customers_within_five_percent(spark, sf001):
    fact = jobs.fact_from_sources(spark, sf001).cache()
    est = {(r["store_id"], r["year"], r["quarter"]): (r["customers_estimate"], r["facts"])
           for r in analytics.approx_distinct_customers_by_store_quarter(fact).collect()}
    exact = {(r["store_id"], r["year"], r["quarter"]): (r["n"], r["facts"]) for r in
             fact.groupBy("store_id", "year", "quarter")
             .agg(F.countDistinct("customer_id").alias("n"), F.count(F.lit(1)).alias("facts")).collect()}
    assert est.keys() == exact.keys()
    for k, (n, facts) in exact.items():
        assert est[k][1] == facts
        assert abs(est[k][0] - n) <= 0.05 * n, (k, est[k][0], n)


def test_median_within_rank_error(spark, sf001):
    fact = jobs.fact_from_sources(spark, sf001).cache()
    daily = defaultdict(list)
    for r in reports.daily_product_revenue(fact).where(F.col("daily_revenue").isNotNull()).collect():
        daily[r["product_id"]].append(r["daily_revenue"])
    got = {r["product_id"]: (r["days"], r["median_estimate"])
           for r in analytics.approx_median_daily_revenue(fact).collect()}
    assert got.keys() == daily.keys()
    for product, values in daily.items():
        values.sort()
        k = len(values)
        days, estimate = got[product]
        assert days == k
        target = math.ceil(k / 2)
        slack = max(1, 0.01 * k)
        positions = [i + 1 for i, v in enumerate(values) if v == estimate]
        assert positions and min(abs(p - target) for p in positions) <= slack, (product, estimate)
