"""Runnable jobs: each takes a session and the folder holding the raw inputs
(``customer_master``, ``product_master`` and ``purchase_feed`` as Parquet) and
returns the job's result as a DataFrame.

Report jobs build the fact table as a lazy plan from the raw inputs; on a
running warehouse the same report functions run on the stored fact table
(``warehouse.read_fact``), where year filters prune partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwise import warehouse as wh
from martwise.functions.calendar import utc_date
from martwise.plans import analytics, dimensions, fact, history, keys, reports
from martwise.plans.dimensions import Dimensions
from martwise.schemas import FACT, FACT_COLUMNS, PURCHASE_FEED
from martwise.session import scratch_dir
from martwise.sources.tables import customer_lines, feed_lines, product_lines, read_raw

DEFAULT_DELIVERY_DAY = dt.date(2019, 6, 1)


def _raw(spark: SparkSession, source_dir: str):
    return (read_raw(spark, source_dir, "customer_master"),
            read_raw(spark, source_dir, "product_master"),
            read_raw(spark, source_dir, "purchase_feed"))


def _dims(spark: SparkSession, source_dir: str) -> Dimensions:
    return Dimensions.from_masters(read_raw(spark, source_dir, "customer_master"),
                                   read_raw(spark, source_dir, "product_master"))


def fact_from_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 22-column fact table as a lazy plan over the raw inputs."""
    customers, products, feed = _raw(spark, source_dir)
    return fact.transaction_fact(feed, Dimensions.from_masters(customers, products))


# --- readers and key rules -------------------------------------------------------

def read_customer_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, distinct customer master lines."""
    return customer_lines(read_raw(spark, source_dir, "customer_master")).drop("stay_raw", "marital_raw")


def read_product_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, distinct product master lines with their master-rule key."""
    return product_lines(read_raw(spark, source_dir, "product_master"))


def read_transaction_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, distinct feed lines: stream-rule key, quantity and order day."""
    return feed_lines(read_raw(spark, source_dir, "purchase_feed")).drop(
        "product_raw", "quantity_raw", "order_date_raw")


def master_product_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return keys.master_product_keys(read_raw(spark, source_dir, "product_master"))


def stream_product_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return keys.stream_product_keys(read_raw(spark, source_dir, "purchase_feed"))


def product_key_rule_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return keys.product_key_rule_conflicts(read_raw(spark, source_dir, "product_master"),
                                           read_raw(spark, source_dir, "purchase_feed"))


def master_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return keys.master_key_collisions(read_raw(spark, source_dir, "product_master"))


def product_key_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    products = read_raw(spark, source_dir, "product_master")
    return keys.product_key_lookup(read_raw(spark, source_dir, "purchase_feed"), dimensions.dim_product(products))


# --- dimensions and master-data quality ---------------------------------------------

def _written_dimension(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Write one dimension into a fresh warehouse, stamped with validity; read it back."""
    warehouse = scratch_dir(spark, "warehouse")
    wh.load_dimensions(spark, warehouse, {name: rows}, source="all deliveries")
    return wh.read_dimension(spark, warehouse, name).select(*rows.columns)


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored customer dimension."""
    return _written_dimension(spark, "customer", dimensions.dim_customer(read_raw(spark, source_dir, "customer_master")))


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored product dimension."""
    return _written_dimension(spark, "product", dimensions.dim_product(read_raw(spark, source_dir, "product_master")))


def dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored store dimension."""
    return _written_dimension(spark, "store", dimensions.dim_store(read_raw(spark, source_dir, "product_master")))


def dim_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored supplier dimension."""
    return _written_dimension(spark, "supplier", dimensions.dim_supplier(read_raw(spark, source_dir, "product_master")))


def validate_customer_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the customer master lines; the rejects table that keeps the bad ones."""
    bad = dimensions.validate_customer_master(read_raw(spark, source_dir, "customer_master"))
    return wh.store_rejects(spark, scratch_dir(spark, "warehouse"), "customer_line_rejects", bad, "master", "customer check")


def validate_product_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the product master lines; the rejects table that keeps the bad ones."""
    bad = dimensions.validate_product_master(read_raw(spark, source_dir, "product_master"))
    return wh.store_rejects(spark, scratch_dir(spark, "warehouse"), "product_line_rejects", bad, "master", "product check")


def store_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.store_name_conflicts(read_raw(spark, source_dir, "product_master"))


def supplier_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.supplier_name_conflicts(read_raw(spark, source_dir, "product_master"))


def customer_key_page(spark: SparkSession, source_dir: str, start: int = 1000001, n: int = 500) -> DataFrame:
    return dimensions.customer_key_page(dim_customer(spark, source_dir), start, n)


def dimension_load_status(spark: SparkSession, source_dir: str,
                          cutoff: dt.datetime = dt.datetime(2016, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Compares a warehouse loaded from the deliveries received before ``cutoff``
    (UTC) with what all deliveries would load."""
    customers = read_raw(spark, source_dir, "customer_master")
    products = read_raw(spark, source_dir, "product_master")
    before = F.col("received_at") < F.lit(cutoff).cast("timestamp")
    return dimensions.dimension_load_status(customers, products, customers.where(before), products.where(before))


def _delivery_rows(spark: SparkSession, source_dir: str, names: tuple[str, ...], day: dt.date) -> DataFrame:
    """Load dimensions from what arrived before ``day``, then the delivery of
    ``day``; the rows that the delivery appended to the first of ``names``."""
    warehouse = scratch_dir(spark, "warehouse")
    masters = read_raw(spark, source_dir, "customer_master"), read_raw(spark, source_dir, "product_master")
    received = utc_date("received_at")
    for source, when in (("earlier", received < day), (str(day), received == day)):
        rows = dict(dimensions.arrived(*masters, when).items())
        load = wh.load_dimensions(spark, warehouse, {n: rows[n] for n in names}, source)
    return wh.read_dimension(spark, warehouse, names[0], load).select(*rows[names[0]].columns)


def incremental_customer_load(spark: SparkSession, source_dir: str,
                              day: dt.date = DEFAULT_DELIVERY_DAY) -> DataFrame:
    """Customers that the delivery of ``day`` appends to the loaded dimension."""
    return _delivery_rows(spark, source_dir, ("customer",), day)


def incremental_product_load(spark: SparkSession, source_dir: str,
                             day: dt.date = DEFAULT_DELIVERY_DAY) -> DataFrame:
    """Products that the delivery of ``day`` appends; its new stores and suppliers are loaded too."""
    return _delivery_rows(spark, source_dir, ("product", "store", "supplier"), day)


def _merged_history(spark: SparkSession, table: str, lines: DataFrame, key: str, attrs: list[str],
                    id_type: str | None = None) -> DataFrame:
    """Merge all deliveries but the newest into a stored history, then the newest,
    which closes the versions that it replaces; read the table back."""
    warehouse = scratch_dir(spark, "warehouse")
    newest = lines.agg(F.max("file_name")).first()[0]
    for source, part in (("earlier", F.col("file_name") < newest), ("newest", F.col("file_name") == newest)):
        wh.merge_history(spark, warehouse, table, lines.where(part), key, attrs, id_type=id_type, source=source)
    return wh.read_history(spark, warehouse, table).select(
        "id", "version", *attrs, "valid_from", "valid_to", "is_current")


def customer_scd2_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored type-2 history of customers."""
    lines = dimensions.accepted_customer_lines(read_raw(spark, source_dir, "customer_master"))
    return _merged_history(spark, "customer_history", lines, "customer_id", dimensions.CUSTOMER_ATTRS)


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored type-2 history of products: category, price, store and supplier."""
    lines = dimensions.accepted_product_lines(read_raw(spark, source_dir, "product_master"))
    return _merged_history(spark, "product_history", lines, "product_key", dimensions.PRODUCT_ATTRS, "string")


def fact_asof_customer_version(spark: SparkSession, source_dir: str) -> DataFrame:
    customers = read_raw(spark, source_dir, "customer_master")
    return history.fact_asof_customer_version(fact_from_sources(spark, source_dir),
                                              history.customer_scd2_history(customers))


def customer_history_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge each customer delivery in turn into a stored type-2 table and return the table."""
    warehouse = scratch_dir(spark, "warehouse")
    lines = dimensions.accepted_customer_lines(read_raw(spark, source_dir, "customer_master"))
    wh.merge_deliveries(spark, warehouse, "customer_history", lines, "customer_id", dimensions.CUSTOMER_ATTRS)
    return wh.read_history(spark, warehouse, "customer_history").select(
        "id", "version", *dimensions.CUSTOMER_ATTRS, "valid_from", "valid_to", "is_current")


def build_type2_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the fact table with the attributes in force on each order's day; read it back."""
    customers, products, feed = _raw(spark, source_dir)
    dims = Dimensions.from_masters(customers, products)
    rows = history.type2_fact(fact.transaction_fact(feed, dims), history.customer_scd2_history(customers),
                              history.product_price_history(products), dims)
    table = f"{scratch_dir(spark, 'warehouse')}/type2_fact"
    rows.write.partitionBy("year").parquet(table)
    return spark.read.schema(FACT).parquet(table).select(*FACT_COLUMNS)


# --- feed quality and accounting ---------------------------------------------------------

def feed_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the feed lines; the rejects table that keeps those that cannot become facts."""
    bad = fact.feed_rejects(read_raw(spark, source_dir, "purchase_feed"))
    return wh.store_rejects(spark, scratch_dir(spark, "warehouse"), "rejects", bad, "feed", "feed check")


def duplicate_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact.duplicate_orders(read_raw(spark, source_dir, "purchase_feed"))


def feed_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact.feed_calendar(read_raw(spark, source_dir, "purchase_feed"))


def pending_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse; its stored orders that wait for dimension data."""
    return wh.read_pending(spark, built_warehouse(spark, source_dir)).select(
        "id", "file_name", "row_idx", "customer_id", F.col("product_key").cast("string").alias("product_id"), "missing")


def orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact.orphan_keys(read_raw(spark, source_dir, "purchase_feed"), _dims(spark, source_dir))


def ingest_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact.ingest_reconciliation(read_raw(spark, source_dir, "purchase_feed"), _dims(spark, source_dir))


def ingest_stage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact.ingest_stage_counts(read_raw(spark, source_dir, "purchase_feed"), _dims(spark, source_dir))


# --- reports ----------------------------------------------------------------------------

def price_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.price_rollup(fact_from_sources(spark, source_dir))


def top_products_by_weekend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_products_by_weekend(fact_from_sources(spark, source_dir))


def demographic_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.demographic_rollup(fact_from_sources(spark, source_dir))


def category_occupation_units(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_occupation_units(fact_from_sources(spark, source_dir))


def quarterly_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.quarterly_demographics(fact_from_sources(spark, source_dir))


def category_occupation_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_occupation_revenue(fact_from_sources(spark, source_dir))


def city_marital_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.city_marital_monthly(fact_from_sources(spark, source_dir))


def avg_purchase_by_stay(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.avg_purchase_by_stay(fact_from_sources(spark, source_dir))


def top_cities_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_cities_per_category(fact_from_sources(spark, source_dir))


def top_occupations_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_occupations_per_category(fact_from_sources(spark, source_dir))


def top_products_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_products_per_month(fact_from_sources(spark, source_dir))


def category_monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_monthly_growth(fact_from_sources(spark, source_dir))


def weekend_sales_by_age(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekend_sales_by_age(fact_from_sources(spark, source_dir))


def top_products_by_day_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_products_by_day_type(fact_from_sources(spark, source_dir))


def store_quarterly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.store_quarterly_growth(fact_from_sources(spark, source_dir))


def supplier_contribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.supplier_contribution(fact_from_sources(spark, source_dir))


def seasonal_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.seasonal_sales(fact_from_sources(spark, source_dir))


def revenue_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_volatility(fact_from_sources(spark, source_dir))


def product_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_affinity(fact_from_sources(spark, source_dir))


def yearly_revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.yearly_revenue_rollup(fact_from_sources(spark, source_dir))


def half_year_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.half_year_sales(fact_from_sources(spark, source_dir))


def daily_revenue_spikes(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_revenue_spikes(fact_from_sources(spark, source_dir))


def store_quarterly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.store_quarterly_sales(fact_from_sources(spark, source_dir))


def basket_pair_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.basket_pair_affinity(fact_from_sources(spark, source_dir))


def basket_triple_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.basket_triple_affinity(fact_from_sources(spark, source_dir))


def approx_distinct_customers_by_store_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_distinct_customers_by_store_quarter(fact_from_sources(spark, source_dir))


def approx_median_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_median_daily_revenue(fact_from_sources(spark, source_dir))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_cohort_retention(fact_from_sources(spark, source_dir))


def late_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.late_revenue_by_month(read_raw(spark, source_dir, "purchase_feed"), _dims(spark, source_dir))


# --- warehouse jobs ---------------------------------------------------------------------
# These write a warehouse into a fresh folder under the cluster's shared
# checkpoint root (spark.checkpoint.dir) and return what the job produced.


MASTER_LOAD = 1
BACKFILL_LOAD = 2


def built_warehouse(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> str:
    """Load the master data and backfill the whole feed into a warehouse; returns its folder."""
    warehouse = warehouse or scratch_dir(spark, "warehouse")
    customers, products, feed = _raw(spark, source_dir)
    wh.load_master_data(spark, warehouse, customers, products, MASTER_LOAD)
    wh.load_feed(spark, warehouse, feed, wh.read_dimensions(spark, warehouse), BACKFILL_LOAD, kind="backfill")
    return warehouse


def build_transaction_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch backfill: master data, then the whole feed as one load; the fact
    table (partitioned by year) read back, with pending and rejects written beside it."""
    return wh.read_fact(spark, built_warehouse(spark, source_dir))


def load_master_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the four dimensions into an empty warehouse; rows written and
    rejected source lines per dimension."""
    customers, products, _ = _raw(spark, source_dir)
    return wh.load_master_data(spark, scratch_dir(spark, "warehouse"), customers, products, MASTER_LOAD)


def master_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the master files and return the stored lines that a dimension refused."""
    warehouse = scratch_dir(spark, "warehouse")
    customers, products, _ = _raw(spark, source_dir)
    wh.load_master_data(spark, warehouse, customers, products, MASTER_LOAD)
    return wh.read_master_rejects(spark, warehouse)


def replay_safe_fact_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the feed in daily landing batches (UTC day of landing), each a load of
    its own that runs twice as a replay would, and return the fact table afterwards."""
    warehouse = scratch_dir(spark, "warehouse")
    customers, products, feed = _raw(spark, source_dir)
    wh.load_master_data(spark, warehouse, customers, products, MASTER_LOAD)
    for _ in range(2):
        wh.load_feed_batches(spark, warehouse, feed, utc_date("landed_at"), kind="daily")
    return wh.read_fact(spark, warehouse)


def retry_pending_facts(spark: SparkSession, source_dir: str,
                        cutoff: dt.datetime = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Warehouse loaded with everything received before ``cutoff``; then the
    later master deliveries arrive and a retry load (no new feed lines)
    releases the waiting transactions they complete. Returns the released facts."""
    warehouse = scratch_dir(spark, "warehouse")
    customers, products, feed = _raw(spark, source_dir)
    c = F.lit(cutoff).cast("timestamp")
    wh.load_master_data(spark, warehouse, customers.where(F.col("received_at") < c),
                        products.where(F.col("received_at") < c), 1)
    wh.load_feed(spark, warehouse, feed.where(F.col("landed_at") < c), wh.read_dimensions(spark, warehouse), 2)
    wh.load_master_data(spark, warehouse, customers, products, 3)
    no_lines = spark.createDataFrame([], PURCHASE_FEED)
    wh.load_feed(spark, warehouse, no_lines, wh.read_dimensions(spark, warehouse), 4, kind="retry")
    return wh.read_fact(spark, warehouse, load_id=4)


def fact_period_slice(spark: SparkSession, source_dir: str, year: int = 2020, first_month: int = 5,
                      last_month: int = 11, weekend: bool | None = None) -> DataFrame:
    """One year's month range of the stored fact table (only that year's partition is read)."""
    stored = wh.read_fact(spark, built_warehouse(spark, source_dir))
    return fact.fact_period_slice(stored, year, first_month, last_month, weekend)


def publish_report_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse, run the twenty-one reports with default parameters
    over the stored fact table, write each to its own folder, and list the row
    count of each written report."""
    warehouse = built_warehouse(spark, source_dir)
    return reports.publish_reports(wh.read_fact(spark, warehouse), f"{warehouse}/reports")


def fact_compaction(spark: SparkSession, source_dir: str,
                    cutoff: dt.datetime = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Load the feed month by month (UTC month of landing), compact the facts of
    the months before ``cutoff`` and return the fact table."""
    warehouse = scratch_dir(spark, "warehouse")
    customers, products, feed = _raw(spark, source_dir)
    wh.load_master_data(spark, warehouse, customers, products, MASTER_LOAD)
    month = F.date_format(utc_date("landed_at"), "yyyy-MM")
    loads = wh.load_feed_batches(spark, warehouse, feed, month, kind="monthly")
    old = loads.where(F.col("batch") < f"{cutoff:%Y-%m}").agg(F.max("load_id")).first()[0]
    if old is not None:
        wh.compact_facts(spark, warehouse, old)
    return wh.read_fact(spark, warehouse)


def fact_as_published(spark: SparkSession, source_dir: str,
                      moment: dt.datetime = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Load what had arrived by ``moment``, then everything since, and read the
    fact table as it stood in between, to reproduce a report of that day."""
    warehouse = scratch_dir(spark, "warehouse")
    customers, products, feed = _raw(spark, source_dir)
    arrived = F.lit(moment).cast("timestamp")
    wh.load_master_data(spark, warehouse, customers.where(F.col("received_at") < arrived),
                        products.where(F.col("received_at") < arrived))
    wh.load_feed(spark, warehouse, feed.where(F.col("landed_at") < arrived))
    published = wh.logged_loads(spark, warehouse).agg(F.max("load_id")).first()[0]
    wh.load_master_data(spark, warehouse, customers, products)
    wh.load_feed(spark, warehouse, feed.where(F.col("landed_at") >= arrived))
    return wh.read_fact(spark, warehouse, as_of=published)


def warehouse_rebuild(spark: SparkSession, source_dir: str,
                      cutoff: dt.datetime = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Reset a warehouse that holds only what arrived from ``cutoff`` on, load it
    anew from everything, and return the fact table that its location now shows."""
    location = scratch_dir(spark, "warehouse")
    customers, products, feed = _raw(spark, source_dir)
    since = F.lit(cutoff).cast("timestamp")
    old = wh.open_warehouse(spark, location)
    wh.load_master_data(spark, old, customers.where(F.col("received_at") >= since), products.where(F.col("received_at") >= since))
    wh.load_feed(spark, old, feed.where(F.col("landed_at") >= since))
    built_warehouse(spark, source_dir, wh.reset_warehouse(spark, location))
    return wh.read_fact(spark, wh.open_warehouse(spark, location))


def publish_sql_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a warehouse and list what a session that knows only its location
    finds there by name: columns and rows of each table and view."""
    location = scratch_dir(spark, "warehouse")
    built_warehouse(spark, source_dir, wh.open_warehouse(spark, location))
    later = spark.newSession()
    found = [(name, len(later.table(name).columns), later.table(name).count()) for name in wh.attach_sql(later, location)]
    return spark.createDataFrame(found, "name string, column_count bigint, row_count bigint")


def warehouse_entry_run(spark: SparkSession, source_dir: str, landing_dir: str, warehouse: str,
                        checkpoint_dir: str) -> DataFrame:
    """The application's entry point: create the warehouse if absent (never
    erasing it), load the master data (keys already loaded are not written
    again), then ingest every feed file in ``landing_dir`` with the
    checkpointed stream until none is left. Running it again, or after a stop
    at any moment, resumes from the checkpoint and leaves the same fact table."""
    from martwise.streaming.ingest import stream_ingest
    wh.create_warehouse(spark, warehouse)
    customers, products, _ = _raw(spark, source_dir)
    wh.load_master_data(spark, warehouse, customers, products, MASTER_LOAD)
    stream_ingest(spark, landing_dir, warehouse, checkpoint_dir).awaitTermination()
    return wh.read_fact(spark, warehouse)
