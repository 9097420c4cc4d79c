"""Loads of several jobs on one warehouse: none takes another's id, and what a
load saw stays fixed when it runs again."""

import os
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from martwise import warehouse as wh
from tests import fixtures

FILES = ["feed/2020-01-07/t.csv", "feed/2020-03-03/t.csv", "feed/2020-05-06/t.csv"]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_replay_sees_the_dimensions_of_its_first_run(spark):
    p, f = fixtures.products(spark), fixtures.feed(spark)
    w = tempfile.mkdtemp(prefix="run-ids-", dir="/tmp")
    wh.load_master_data(spark, w, fixtures.customers(spark, late=False), p)
    first = wh.load_feed(spark, w, f, source="whole")
    before = _rows(wh.read_fact(spark, w))
    wh.load_master_data(spark, w, fixtures.customers(spark), p)   # customer 103 of order 7 arrives
    wh.load_feed(spark, w, f.limit(0), kind="retry", source="1")
    state = _rows(wh.read_fact(spark, w)), _rows(wh.read_pending(spark, w))
    assert len(state[0]) == len(before) + 1
    assert wh.load_feed(spark, w, f, source="whole") == first      # with today's master data it would add order 7 again
    wh.load_feed(spark, w, f.limit(0), kind="retry", source="1")
    assert (_rows(wh.read_fact(spark, w)), _rows(wh.read_pending(spark, w))) == state
    assert _rows(wh.read_fact(spark, w, as_of=2)) == before        # as it stood before the customer came


def test_held_and_outrun_loads_are_refused(spark):
    f = fixtures.feed(spark)
    w = tempfile.mkdtemp(prefix="run-ids-", dir="/tmp")
    slow = wh.begin_load(spark, w, "feed", "slow")
    with pytest.raises(ValueError, match="another job"):
        wh.load_feed(spark, w, f, load_id=slow.load_id, kind="other")
    wh.load_master_data(spark, w, fixtures.customers(spark), fixtures.products(spark))
    with pytest.raises(RuntimeError, match="meanwhile"):
        wh._log_load(spark, w, slow)
    again = wh.begin_load(spark, w, "feed", "slow")
    assert not again.finished and again.load_id > 2               # its first attempt stays unread under the old id
    with pytest.raises(ValueError, match="precede"):
        wh.begin_load(spark, w, "feed", load_id=1)


OTHER_APPLICATION = """
import sys
from martwise import warehouse as wh
from martwise.session import build_session
spark = build_session("local[2]", shuffle_partitions=2)
for name in wh.attach_sql(spark, sys.argv[1]):
    print("found", name, len(spark.table(name).columns), spark.table(name).count())
"""


def test_another_application_finds_the_tables_of_the_last_reset(spark):
    c, p, f = fixtures.customers(spark), fixtures.products(spark), fixtures.feed(spark)
    location = tempfile.mkdtemp(prefix="run-location-", dir="/tmp")
    old = wh.open_warehouse(spark, location)
    wh.load_master_data(spark, old, c, p)
    assert wh.open_warehouse(spark, location) == old
    new = wh.reset_warehouse(spark, location)
    assert wh.open_warehouse(spark, location) == new != old
    assert wh.load_log(spark, new).isEmpty() and wh.read_dimension(spark, new, "customer").isEmpty()
    wh.load_master_data(spark, new, c, p)
    wh.load_feed_batches(spark, new, f, F.col("file_name"))
    found = subprocess.run([sys.executable, "-c", OTHER_APPLICATION, location], capture_output=True, text=True, timeout=300)
    lines = [x.split()[1:] for x in found.stdout.splitlines() if x.startswith("found")]
    assert lines == [["customer", "10", "3"], ["product", "8", "3"], ["store", "5", "2"], ["supplier", "5", "2"],
                     ["transaction_fact", "22", "7"], ["store_quarterly_sales", "3", "5"]], found.stderr[-2000:]
