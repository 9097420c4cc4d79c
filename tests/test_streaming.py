"""Structured Streaming ingest over landing files made from the test fixtures."""

import os
import tempfile

from pyspark.sql import functions as F

from martwise import warehouse as wh
from martwise.plans import dimensions
from martwise.plans import fact as fact_plans
from martwise.plans.dimensions import Dimensions
from tests import fixtures
from tests.compare import same_rows


def _land_in_order(feed, folder, names):
    for i, name in enumerate(names):
        part = os.path.join(folder, f"batch-{i:03d}")
        feed.where(F.col("file_name") == name).coalesce(1).write.parquet(part)
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                target = os.path.join(folder, f"part-{i:03d}.parquet")
                os.rename(os.path.join(part, f), target)
                os.utime(target, (1_600_000_000 + i,) * 2)


def _land(feed, folder):
    """One landing file per source file, landed in file order."""
    names = sorted(r[0] for r in feed.select("file_name").distinct().collect())
    _land_in_order(feed, folder, names)
    return len(names)


def test_load_history_sees_the_loads_of_other_jobs(spark):
    w = os.path.join(tempfile.mkdtemp(prefix="run-stream-", dir="/tmp"), "warehouse")
    wh.load_master_data(spark, w, fixtures.customers(spark), fixtures.products(spark), 1)
    history = wh.LoadHistory(w)
    assert [r.load_id for r in history.look(spark).loads] == [1]
    wh.load_feed(spark, w, fixtures.feed(spark), load_id=2)
    assert [r.load_id for r in history.look(spark).loads] == [1, 2]
    assert history.finished == 2


def test_small_batch_is_matched_with_the_customers_it_names(spark, monkeypatch):
    monkeypatch.setattr(dimensions, "FEW_CUSTOMERS", 0)
    c, p, f = fixtures.customers(spark), fixtures.products(spark), fixtures.feed(spark)
    w = os.path.join(tempfile.mkdtemp(prefix="run-stream-", dir="/tmp"), "warehouse")
    wh.load_master_data(spark, w, c, p, 1)
    lines = wh.typed_lines(f)
    dims = wh.read_dimensions(spark, w)
    one = lines.where("customer_id IS NOT NULL").limit(1).persist()
    named = {r["customer_id"] for r in one.collect()}
    assert {r["id"] for r in dims.of(one).customer.collect()} <= named

    rows, seen = wh.SmallBatch.seen_in(lines, "landed_at")
    assert rows == f.count()
    wh.load_lines(spark, w, lines, dims, kind="stream", source="test:0", history=wh.LoadHistory(w), small=seen)
    expected = fact_plans.transaction_fact(f, Dimensions.from_masters(c, p)).collect()
    assert expected and same_rows(wh.read_fact(spark, w).collect(), expected)[0]
