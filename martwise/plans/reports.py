"""Sales reports over the fact table.

Every report takes the fact DataFrame first and returns a DataFrame; year
filters come first so that, on the stored fact table (partitioned by year),
only the year's files are read. Revenue is ``price * quantity``; the fact
stores the price copied at load time, so no dimension join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwise.functions.calendar import quarter_label, season
from martwise.functions.ratios import percent_change, rounded_percent_change
from martwise.operators.ranking import flag_spikes, top_n, top_n_with_ties, with_previous_period
from martwise.plans.fact import FACT_CTES_SQL

STORE_QUARTERLY_SALES_VIEW = "STORE_QUARTERLY_SALES"


def revenue() -> Column:
    """Revenue of one fact row."""
    return F.col("price") * F.col("quantity")


def _year(fact: DataFrame, year: int) -> DataFrame:
    return fact.where(F.col("year") == year)


def price_rollup(fact: DataFrame) -> DataFrame:
    """Sum of unit prices by (month, year), per month across years, and in total."""
    return fact.rollup("month", "year").agg(F.sum("price").alias("sum_price")) \
        .select("sum_price", "month", "year")


def _top_cells(fact: DataFrame, year: int, n: int, weekend: bool) -> DataFrame:
    cells = (_year(fact, year).where(F.col("is_weekend") == F.lit(weekend))
             .groupBy("product_id", "month").agg(F.sum(revenue()).alias("revenue")))
    return top_n(cells, "revenue", ["product_id", "month"], n)


def top_products_by_weekend(fact: DataFrame, year: int = 2020, n: int = 5) -> DataFrame:
    """The n best (product, month) cells by revenue of a year on weekdays, and
    the n best on weekends; ties broken by product id (text), then month."""
    parts = [_top_cells(fact, year, n, w).select(
        "product_id", "revenue", F.lit(w).alias("is_weekend"), "month",
        F.lit(year).cast("int").alias("year")) for w in (False, True)]
    return parts[0].unionByName(parts[1])


def top_products_by_day_type(fact: DataFrame, year: int = 2020, n: int = 5) -> DataFrame:
    """The weekend and weekday top-n (product, month) cells of a year, labelled
    'Weekend' and 'Weekday', weekend list first."""
    parts = [_top_cells(fact, year, n, w).select(
        "product_id", "month", "revenue", F.lit(label).alias("day_type"))
        for w, label in ((True, "Weekend"), (False, "Weekday"))]
    return parts[0].unionByName(parts[1])


def demographic_rollup(fact: DataFrame) -> DataFrame:
    """Revenue by city category, gender and age band with subtotals along that order."""
    return fact.rollup("city_category", "gender", "age").agg(F.sum(revenue()).alias("purchase_amount"))


def category_occupation_units(fact: DataFrame) -> DataFrame:
    """Units sold by product category and occupation, with per-category subtotals."""
    return (fact.rollup("product_category", "occupation")
            .agg(F.sum("quantity").cast("bigint").alias("total_sales")))


def quarterly_demographics(fact: DataFrame) -> DataFrame:
    """Revenue by quarter (all years pooled), gender and age band, with subtotals."""
    return fact.rollup("quarter", "gender", "age").agg(F.sum(revenue()).alias("total_purchase"))


def category_occupation_revenue(fact: DataFrame) -> DataFrame:
    """Revenue by product category and occupation, with per-category subtotals."""
    return fact.rollup("product_category", "occupation").agg(F.sum(revenue()).alias("total_sales"))


def city_marital_monthly(fact: DataFrame, year: int = 2020, first_month: int = 5,
                         last_month: int = 11) -> DataFrame:
    """Revenue of a month range by city category, marital status and month,
    subtotalled along year > city > marital status > month."""
    period = _year(fact, year).where(F.col("month").between(first_month, last_month))
    return (period.rollup("year", "city_category", "marital_status", "month")
            .agg(F.sum(revenue()).alias("purchase_amount"))
            .select("year", "month", "city_category", "marital_status", "purchase_amount"))


def avg_purchase_by_stay(fact: DataFrame) -> DataFrame:
    """Mean revenue per fact row by years in the current city and gender."""
    r = revenue()
    return (fact.groupBy("stay_in_current_city_years", "gender")
            .agg((F.sum(r).cast("double") / F.count(r)).alias("avg_purchase_amount")))


def top_cities_per_category(fact: DataFrame, n: int = 5) -> DataFrame:
    """Per product category, the city categories among its n best by revenue (ties kept)."""
    groups = (fact.groupBy("product_category", "city_category")
              .agg(F.sum(revenue()).alias("purchase_amount")))
    return (top_n_with_ties(groups, ["product_category"], "purchase_amount", n)
            .orderBy(F.col("product_category").asc(), F.col("purchase_amount").desc()))


def top_occupations_per_category(fact: DataFrame, n: int = 5) -> DataFrame:
    """Per product category, the occupations among its n best by revenue (ties kept)."""
    groups = (fact.groupBy("product_category", "occupation")
              .agg(F.sum(revenue()).alias("total_sales")))
    return top_n_with_ties(groups, ["product_category"], "total_sales", n)


def top_products_per_month(fact: DataFrame, year: int = 2020, n: int = 5) -> DataFrame:
    """Per month of a year, the products ranked in the n best by revenue (ties kept), with rank."""
    groups = _year(fact, year).groupBy("month", "product_id").agg(F.sum(revenue()).alias("revenue"))
    return (top_n_with_ties(groups, ["month"], "revenue", n, rank_col="rank")
            .select("month", "product_id", "revenue", F.col("rank").cast("int")))


def category_monthly_growth(fact: DataFrame, year: int = 2020) -> DataFrame:
    """Month-over-month revenue growth percent per category within a year (unrounded)."""
    monthly = (_year(fact, year).groupBy("product_category", "month")
               .agg(F.sum(revenue()).alias("current_revenue")))
    with_prev = with_previous_period(monthly, ["product_category"], "month", "current_revenue",
                                     "previous_revenue")
    return (with_prev.select(
        "product_category", F.col("month").alias("current_month"), "current_revenue",
        "previous_revenue",
        percent_change(F.col("current_revenue"), F.col("previous_revenue")).alias("growth_percent"))
        .orderBy("product_category", "current_month"))


def weekend_sales_by_age(fact: DataFrame, year: int = 2020) -> DataFrame:
    """Revenue of a year by age band, weekends against weekdays."""
    return (_year(fact, year).groupBy("age", "is_weekend")
            .agg(F.sum(revenue()).alias("total_sales")).orderBy("age", "is_weekend"))


def store_quarterly_growth(fact: DataFrame, year: int = 2017) -> DataFrame:
    """Quarter-over-quarter revenue growth percent per store, rounded once to 2 places."""
    quarterly = (_year(fact, year).groupBy("store_id", "quarter")
                 .agg(F.sum(revenue()).alias("current_revenue")))
    with_prev = with_previous_period(quarterly, ["store_id"], "quarter", "current_revenue",
                                     "previous_revenue")
    return (with_prev.select(
        "store_id", F.col("quarter").alias("current_quarter"), "current_revenue", "previous_revenue",
        rounded_percent_change(F.col("current_revenue"), F.col("previous_revenue")).alias("growth_percent"))
        .orderBy("store_id", "current_quarter"))


def supplier_contribution(fact: DataFrame) -> DataFrame:
    """Revenue of each product under each supplier within each store, all years."""
    return (fact.groupBy("store_id", "supplier_id", "product_id")
            .agg(F.sum(revenue()).alias("total_sales"))
            .orderBy(F.col("store_id"), F.col("supplier_id"), F.col("total_sales").desc()))


def seasonal_sales(fact: DataFrame, year: int = 2020) -> DataFrame:
    """Revenue per product per season of a year, with product subtotals and a total."""
    return (_year(fact, year).withColumn("season", season("month"))
            .rollup("product_id", "season").agg(F.sum(revenue()).alias("total_sales"))
            .orderBy(F.col("product_id").asc_nulls_first(), F.col("season").asc_nulls_first()))


def revenue_volatility(fact: DataFrame, year: int = 2020) -> DataFrame:
    """Signed month-over-month revenue change percent per (store, supplier), 2 places."""
    monthly = (_year(fact, year).groupBy("store_id", "supplier_id", "month")
               .agg(F.sum(revenue()).alias("current_revenue")))
    with_prev = with_previous_period(monthly, ["store_id", "supplier_id"], "month", "current_revenue",
                                     "previous_revenue")
    return (with_prev.select(
        "store_id", "supplier_id", F.col("month").alias("current_month"), "current_revenue",
        "previous_revenue",
        rounded_percent_change(F.col("current_revenue"), F.col("previous_revenue")).alias("volatility"))
        .orderBy("store_id", "supplier_id", "current_month"))


def product_affinity(fact: DataFrame, n: int = 5) -> DataFrame:
    """The n most frequent ordered product pairs among fact rows sharing an id.

    The fact's id is unique, so the only pairs are (p, p) and a pair's count is
    the product's row count: the self-join on id reduces to one aggregation."""
    counts = fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("times_bought_together"))
    pairs = counts.select(F.col("product_id").alias("product_1"), F.col("product_id").alias("product_2"),
                          "times_bought_together")
    return top_n(pairs, "times_bought_together", ["product_1", "product_2"], n)


def yearly_revenue_rollup(fact: DataFrame, year: int = 2020) -> DataFrame:
    """Revenue of a year by store, supplier and product, with supplier, store and
    grand totals; store and supplier subtotals after their details, product
    subtotals before them."""
    return (_year(fact, year).rollup("store_id", "supplier_id", "product_id")
            .agg(F.sum(revenue()).alias("yearly_revenue"))
            .orderBy(F.col("store_id").asc_nulls_last(), F.col("supplier_id").asc_nulls_last(),
                     F.col("product_id").asc_nulls_first()))


def half_year_sales(fact: DataFrame, year: int = 2020) -> DataFrame:
    """Per product: revenue and units in each half of a year and in the whole year."""
    first = F.col("month") <= 6
    r = revenue()
    zero_rev = F.lit(0).cast("decimal(21,2)")
    return (_year(fact, year).groupBy("product_id").agg(
        F.sum(F.when(first, r).otherwise(zero_rev)).alias("revenue_h1"),
        F.sum(F.when(first, F.col("quantity")).otherwise(0)).cast("bigint").alias("quantity_h1"),
        F.sum(F.when(~first, r).otherwise(zero_rev)).alias("revenue_h2"),
        F.sum(F.when(~first, F.col("quantity")).otherwise(0)).cast("bigint").alias("quantity_h2"),
        F.sum(r).alias("yearly_revenue"),
        F.sum("quantity").cast("bigint").alias("yearly_quantity"))
        .orderBy(F.col("yearly_revenue").desc()))


def daily_product_revenue(fact: DataFrame) -> DataFrame:
    """Revenue, orders and units per (product, day)."""
    return fact.groupBy("product_id", "date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(revenue()).alias("daily_revenue"))


def daily_revenue_spikes(fact: DataFrame, factor: float = 2.0) -> DataFrame:
    """Every product-day labelled 'Potential Spike' when its revenue is strictly
    above ``factor`` times the product's mean daily revenue, else 'Normal'."""
    daily = fact.groupBy("product_id", "date").agg(F.sum(revenue()).alias("daily_revenue"))
    return (flag_spikes(daily, ["product_id"], "daily_revenue", factor, "avg_revenue", "status")
            .select("product_id", "date", "daily_revenue", "avg_revenue", "status")
            .orderBy("product_id", "date"))


def store_quarterly_sales(fact: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Revenue by store and quarter label (all years pooled), published as the
    view STORE_QUARTERLY_SALES and read back sorted by store and quarter."""
    spark = spark or fact.sparkSession
    view = (fact.withColumn("q", quarter_label("month"))
            .groupBy("store_id", "q").agg(F.sum(revenue()).alias("quarterly_sales")))
    view.createOrReplaceTempView(STORE_QUARTERLY_SALES_VIEW)
    return spark.table(STORE_QUARTERLY_SALES_VIEW).orderBy("store_id", "q")


# Reports run by the report suite, with their default parameters.
REPORT_SUITE = {
    "price_rollup": price_rollup,
    "top_products_by_weekend": top_products_by_weekend,
    "demographic_rollup": demographic_rollup,
    "category_occupation_units": category_occupation_units,
    "quarterly_demographics": quarterly_demographics,
    "category_occupation_revenue": category_occupation_revenue,
    "city_marital_monthly": city_marital_monthly,
    "avg_purchase_by_stay": avg_purchase_by_stay,
    "top_cities_per_category": top_cities_per_category,
    "category_monthly_growth": category_monthly_growth,
    "weekend_sales_by_age": weekend_sales_by_age,
    "top_products_by_day_type": top_products_by_day_type,
    "store_quarterly_growth": store_quarterly_growth,
    "supplier_contribution": supplier_contribution,
    "seasonal_sales": seasonal_sales,
    "revenue_volatility": revenue_volatility,
    "product_affinity": product_affinity,
    "yearly_revenue_rollup": yearly_revenue_rollup,
    "half_year_sales": half_year_sales,
    "daily_revenue_spikes": daily_revenue_spikes,
    "store_quarterly_sales": store_quarterly_sales,
}


def publish_reports(fact: DataFrame, folder: str) -> DataFrame:
    """Run every report of ``REPORT_SUITE`` with its defaults, write each to
    ``folder/<report>`` as Parquet, and return (report, rows) read back from
    what was written."""
    spark = fact.sparkSession
    counts = []
    for name, report in REPORT_SUITE.items():
        path = f"{folder.rstrip('/')}/{name}"
        report(fact).write.mode("overwrite").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "report string, rows bigint")


# --- Reference SQL (DuckDB dialect) ------------------------------------------------
# Each report restated over the raw tables, used by the tests. Window logic is
# written as joins and correlated subqueries so it checks the window rewrites.


_REV = "price * quantity"
_WITH = f"WITH {FACT_CTES_SQL}"


def _rounded_pct_sql(cur: str, prev: str) -> str:
    n = f"CAST(({cur} - {prev}) * 100 AS HUGEINT)"
    d = f"CAST({prev} * 100 AS HUGEINT)"
    return (f"CASE WHEN {prev} IS NOT NULL AND {prev} <> 0 AND {cur} IS NOT NULL THEN "
            f"sign({n}) * sign({d}) * ((2 * abs({n}) * 10000 + abs({d})) // (2 * abs({d}))) / 100.0 END")


PRICE_ROLLUP_SQL = f"""{_WITH}
SELECT CAST(sum(price) AS DECIMAL(20,2)) AS sum_price, month, year FROM fact
GROUP BY ROLLUP (month, year) HAVING count(*) > 0"""

DEMOGRAPHIC_ROLLUP_SQL = f"""{_WITH}
SELECT city_category, gender, age, CAST(sum({_REV}) AS DECIMAL(31,2)) AS purchase_amount FROM fact
GROUP BY ROLLUP (city_category, gender, age) HAVING count(*) > 0"""

CATEGORY_OCCUPATION_UNITS_SQL = f"""{_WITH}
SELECT product_category, occupation, CAST(sum(quantity) AS BIGINT) AS total_sales FROM fact
GROUP BY ROLLUP (product_category, occupation) HAVING count(*) > 0"""

QUARTERLY_DEMOGRAPHICS_SQL = f"""{_WITH}
SELECT quarter, gender, age, CAST(sum({_REV}) AS DECIMAL(31,2)) AS total_purchase FROM fact
GROUP BY ROLLUP (quarter, gender, age) HAVING count(*) > 0"""

CATEGORY_OCCUPATION_REVENUE_SQL = f"""{_WITH}
SELECT product_category, occupation, CAST(sum({_REV}) AS DECIMAL(31,2)) AS total_sales FROM fact
GROUP BY ROLLUP (product_category, occupation) HAVING count(*) > 0"""

CITY_MARITAL_MONTHLY_SQL = f"""{_WITH}
SELECT year, month, city_category, marital_status, CAST(sum({_REV}) AS DECIMAL(31,2)) AS purchase_amount
FROM fact WHERE year = 2020 AND month BETWEEN 5 AND 11
GROUP BY ROLLUP (year, city_category, marital_status, month) HAVING count(*) > 0"""

AVG_PURCHASE_BY_STAY_SQL = f"""{_WITH}
SELECT stay_in_current_city_years, gender,
       CASE WHEN count({_REV}) > 0 THEN CAST(sum({_REV}) AS DOUBLE) / count({_REV}) END AS avg_purchase_amount
FROM fact GROUP BY stay_in_current_city_years, gender"""

WEEKEND_SALES_BY_AGE_SQL = f"""{_WITH}
SELECT age, is_weekend, CAST(sum({_REV}) AS DECIMAL(31,2)) AS total_sales FROM fact
WHERE year = 2020 GROUP BY age, is_weekend"""

SUPPLIER_CONTRIBUTION_SQL = f"""{_WITH}
SELECT store_id, supplier_id, product_id, CAST(sum({_REV}) AS DECIMAL(31,2)) AS total_sales FROM fact
GROUP BY store_id, supplier_id, product_id"""

YEARLY_REVENUE_ROLLUP_SQL = f"""{_WITH}
SELECT store_id, supplier_id, product_id, CAST(sum({_REV}) AS DECIMAL(31,2)) AS yearly_revenue FROM fact
WHERE year = 2020 GROUP BY ROLLUP (store_id, supplier_id, product_id) HAVING count(*) > 0"""

HALF_YEAR_SALES_SQL = f"""{_WITH}
SELECT product_id,
       CAST(sum(CASE WHEN month <= 6 THEN {_REV} ELSE 0 END) AS DECIMAL(31,2)) AS revenue_h1,
       CAST(sum(CASE WHEN month <= 6 THEN quantity ELSE 0 END) AS BIGINT) AS quantity_h1,
       CAST(sum(CASE WHEN month > 6 THEN {_REV} ELSE 0 END) AS DECIMAL(31,2)) AS revenue_h2,
       CAST(sum(CASE WHEN month > 6 THEN quantity ELSE 0 END) AS BIGINT) AS quantity_h2,
       CAST(sum({_REV}) AS DECIMAL(31,2)) AS yearly_revenue,
       CAST(sum(quantity) AS BIGINT) AS yearly_quantity
FROM fact WHERE year = 2020 GROUP BY product_id"""

DAILY_REVENUE_SPIKES_SQL = f"""{_WITH},
daily AS (SELECT product_id, date, CAST(sum({_REV}) AS DECIMAL(31,2)) AS daily_revenue
          FROM fact GROUP BY product_id, date),
stats AS (SELECT product_id, sum(daily_revenue) AS total, count(daily_revenue) AS days
          FROM daily GROUP BY product_id)
SELECT d.product_id, d.date, d.daily_revenue,
       CASE WHEN s.days > 0 THEN CAST(s.total AS DOUBLE) / s.days END AS avg_revenue,
       CASE WHEN s.days > 0 AND d.daily_revenue * s.days > 2 * s.total THEN 'Potential Spike'
            ELSE 'Normal' END AS status
FROM daily d JOIN stats s ON s.product_id = d.product_id"""

STORE_QUARTERLY_SALES_SQL = f"""{_WITH}
SELECT store_id, 'Q' || CAST((month - 1) // 3 + 1 AS VARCHAR) AS q,
       CAST(sum({_REV}) AS DECIMAL(31,2)) AS quarterly_sales
FROM fact GROUP BY store_id, q"""

CATEGORY_MONTHLY_GROWTH_SQL = f"""{_WITH},
m AS (SELECT product_category, month, CAST(sum({_REV}) AS DECIMAL(31,2)) AS rev
      FROM fact WHERE year = 2020 GROUP BY product_category, month)
SELECT a.product_category, a.month AS current_month, a.rev AS current_revenue, b.rev AS previous_revenue,
       CASE WHEN b.rev IS NOT NULL AND b.rev <> 0 AND a.rev IS NOT NULL
            THEN CAST(a.rev - b.rev AS DOUBLE) / CAST(b.rev AS DOUBLE) * 100 END AS growth_percent
FROM m a LEFT JOIN m b ON b.product_category = a.product_category AND b.month = a.month - 1"""

STORE_QUARTERLY_GROWTH_SQL = f"""{_WITH},
m AS (SELECT store_id, quarter, CAST(sum({_REV}) AS DECIMAL(31,2)) AS rev
      FROM fact WHERE year = 2017 GROUP BY store_id, quarter)
SELECT a.store_id, a.quarter AS current_quarter, a.rev AS current_revenue, b.rev AS previous_revenue,
       {_rounded_pct_sql("a.rev", "b.rev")} AS growth_percent
FROM m a LEFT JOIN m b ON b.store_id = a.store_id AND b.quarter = a.quarter - 1"""

REVENUE_VOLATILITY_SQL = f"""{_WITH},
m AS (SELECT store_id, supplier_id, month, CAST(sum({_REV}) AS DECIMAL(31,2)) AS rev
      FROM fact WHERE year = 2020 GROUP BY store_id, supplier_id, month)
SELECT a.store_id, a.supplier_id, a.month AS current_month, a.rev AS current_revenue,
       b.rev AS previous_revenue, {_rounded_pct_sql("a.rev", "b.rev")} AS volatility
FROM m a LEFT JOIN m b
  ON b.store_id = a.store_id AND b.supplier_id = a.supplier_id AND b.month = a.month - 1"""

SEASONAL_SALES_SQL = f"""{_WITH}
SELECT product_id,
       CASE WHEN month BETWEEN 3 AND 5 THEN 'Spring' WHEN month BETWEEN 6 AND 8 THEN 'Summer'
            WHEN month BETWEEN 9 AND 11 THEN 'Fall' ELSE 'Winter' END AS season,
       CAST(sum({_REV}) AS DECIMAL(31,2)) AS total_sales
FROM fact WHERE year = 2020 GROUP BY ROLLUP (product_id, season) HAVING count(*) > 0"""


def _ties_sql(group_cols: str, value: str, part: str, n: int = 5, where: str = "") -> str:
    return f"""{_WITH},
g AS (SELECT {group_cols}, CAST(sum({_REV}) AS DECIMAL(31,2)) AS {value} FROM fact {where}
      GROUP BY {group_cols})
SELECT * FROM g a
WHERE a.{part} IS NULL OR a.{value} IS NULL
   OR (SELECT count(*) FROM g b WHERE b.{part} = a.{part} AND b.{value} > a.{value}) < {n}"""


TOP_CITIES_PER_CATEGORY_SQL = _ties_sql("product_category, city_category", "purchase_amount",
                                        "product_category")
TOP_OCCUPATIONS_PER_CATEGORY_SQL = _ties_sql("product_category, occupation", "total_sales", "product_category")

TOP_PRODUCTS_PER_MONTH_SQL = f"""{_WITH},
g AS (SELECT month, product_id, CAST(sum({_REV}) AS DECIMAL(31,2)) AS revenue FROM fact
      WHERE year = 2020 GROUP BY month, product_id),
r AS (SELECT a.*, CASE WHEN a.revenue IS NOT NULL THEN CAST(1 + (SELECT count(*) FROM g b
        WHERE b.month = a.month AND b.revenue > a.revenue) AS INTEGER) END AS rank FROM g a)
SELECT * FROM r WHERE rank IS NULL OR rank <= 5"""


def _top_cells_sql(weekend: str, label_cols: str) -> str:
    return f"""(SELECT {label_cols} FROM (
      SELECT product_id, month, CAST(sum({_REV}) AS DECIMAL(31,2)) AS revenue FROM fact
      WHERE year = 2020 AND is_weekend = {weekend} GROUP BY product_id, month)
    ORDER BY revenue DESC NULLS LAST, product_id, month LIMIT 5)"""


TOP_PRODUCTS_BY_WEEKEND_SQL = f"""{_WITH}
{_top_cells_sql("FALSE", "product_id, revenue, FALSE AS is_weekend, month, 2020 AS year")}
UNION ALL
{_top_cells_sql("TRUE", "product_id, revenue, TRUE AS is_weekend, month, 2020 AS year")}"""

TOP_PRODUCTS_BY_DAY_TYPE_SQL = f"""{_WITH}
{_top_cells_sql("TRUE", "product_id, month, revenue, 'Weekend' AS day_type")}
UNION ALL
{_top_cells_sql("FALSE", "product_id, month, revenue, 'Weekday' AS day_type")}"""

PRODUCT_AFFINITY_SQL = f"""{_WITH}
SELECT a.product_id AS product_1, b.product_id AS product_2, count(*) AS times_bought_together
FROM fact a JOIN fact b ON a.id = b.id
GROUP BY a.product_id, b.product_id ORDER BY times_bought_together DESC, product_1, product_2 LIMIT 5"""

# Row counts of every report of the suite, each counted from its own statement.
PUBLISH_REPORT_SUITE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, (SELECT count(*) FROM ({sql})) AS rows"
    for name, sql in [
        ("price_rollup", PRICE_ROLLUP_SQL), ("top_products_by_weekend", TOP_PRODUCTS_BY_WEEKEND_SQL),
        ("demographic_rollup", DEMOGRAPHIC_ROLLUP_SQL), ("category_occupation_units", CATEGORY_OCCUPATION_UNITS_SQL),
        ("quarterly_demographics", QUARTERLY_DEMOGRAPHICS_SQL),
        ("category_occupation_revenue", CATEGORY_OCCUPATION_REVENUE_SQL),
        ("city_marital_monthly", CITY_MARITAL_MONTHLY_SQL), ("avg_purchase_by_stay", AVG_PURCHASE_BY_STAY_SQL),
        ("top_cities_per_category", TOP_CITIES_PER_CATEGORY_SQL),
        ("category_monthly_growth", CATEGORY_MONTHLY_GROWTH_SQL), ("weekend_sales_by_age", WEEKEND_SALES_BY_AGE_SQL),
        ("top_products_by_day_type", TOP_PRODUCTS_BY_DAY_TYPE_SQL),
        ("store_quarterly_growth", STORE_QUARTERLY_GROWTH_SQL), ("supplier_contribution", SUPPLIER_CONTRIBUTION_SQL),
        ("seasonal_sales", SEASONAL_SALES_SQL), ("revenue_volatility", REVENUE_VOLATILITY_SQL),
        ("product_affinity", PRODUCT_AFFINITY_SQL), ("yearly_revenue_rollup", YEARLY_REVENUE_ROLLUP_SQL),
        ("half_year_sales", HALF_YEAR_SALES_SQL), ("daily_revenue_spikes", DAILY_REVENUE_SPIKES_SQL),
        ("store_quarterly_sales", STORE_QUARTERLY_SALES_SQL),
    ])
