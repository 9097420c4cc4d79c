"""Loads that look up earlier winners in blocks of order ids. All rows are made up."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from martwise import order_index, schemas
from martwise import warehouse as wh
from martwise.session import scratch_dir
from tests import fixtures


def lines(spark, rows):
    return spark.createDataFrame(rows, "order_id long, file_name string, row_idx long")


def test_only_the_blocks_of_the_orders_are_read(spark, capsys):
    folder = scratch_dir(spark, "order-index")
    width = 1 << order_index.BLOCK_BITS
    history = spark.range(0, 40 * width, 997).select(F.col("id").alias("order_id"), F.lit("a").alias("file_name"), F.col("id").alias("row_idx"))
    order_index.add(spark, folder, history, 1, history.count())
    wanted = [20 * width + 5 - (20 * width + 5) % 997 + 997 * k for k in range(50)] + [-3]
    found = order_index.near(spark, folder, order_index.parts(spark, folder), lines(spark, [(i, "b", 0) for i in wanted]))
    ids = {r["order_id"] for r in found.collect()}
    assert set(wanted[:-1]) <= ids and len(ids) < 22 * width // 997
    near = order_index.near(spark, folder, order_index.parts(spark, folder), lines(spark, [(i, "b", 0) for i in wanted[:-1]]))
    assert near.count() == 50
    near.explain("formatted")   # other blocks' folders are never opened
    filters = re.search("PartitionFilters: (.*)", capsys.readouterr().out)
    assert filters and re.search(r"block#\d+ IN \(19,20\)", filters[1])
    assert order_index.near(spark, folder, order_index.parts(spark, folder), lines(spark, [(None, "b", 0)])).isEmpty()


def test_parts_hold_every_load_once(spark):
    folder, rng = scratch_dir(spark, "order-index"), random.Random(3)
    ids = [-5, 0, 7, 1 << 18, (1 << 18) * 2048 + 7, (1 << 62) + 1]   # some share a folder
    expected, per_load, most = {}, {}, 0
    for load in range(1, 10):
        rows = [(rng.choice(ids), rng.choice("abc"), rng.randrange(9)) for _ in range(4)]
        order_index.add(spark, folder, lines(spark, rows), load, len(rows))
        for order, *line in rows:
            expected[order] = min(expected.get(order, line), line)
        per_load[load] = dict(expected)
        most = max(most, len(order_index.parts(spark, folder)))
    assert most <= 4
    for before in (2, 7, 10):   # a load that runs again sees what came before it
        chain = order_index.parts(spark, folder, before)
        assert chain[0].up_to == before - 1 and chain[-1].after == 0
        assert all(newer.after == older.up_to for newer, older in zip(chain, chain[1:]))
        found = {}
        for r in order_index.near(spark, folder, chain, lines(spark, [(i, "z", 0) for i in ids])).collect():
            line = [r["file_name"], r["row_idx"]]
            found[r["order_id"]] = min(found.get(r["order_id"], line), line)
        assert found == per_load[before - 1]


def test_loads_are_the_same_with_an_index(spark):
    c, p, f = fixtures.customers(spark), fixtures.products(spark), fixtures.feed(spark)
    days = sorted((r[0] for r in f.select("landed_at").distinct().collect()), reverse=True)   # later lines first
    states = []
    for indexed in (False, True):
        w = scratch_dir(spark, "warehouse")
        wh.load_master_data(spark, w, c, p)
        assert not wh.index_winners(spark, w)
        for day in [*days, days[0]]:
            wh.load_feed(spark, w, f.where(F.col("landed_at") == day), source=f"{day}")
            if indexed:
                wh.index_winners(spark, w)
        if indexed:
            assert not wh.index_winners(spark, w)
        again = wh.load_feed(spark, w, f, source="all lines again")
        assert again["new_winners"] == again["facts"] == 0
        states.append([sorted(map(tuple, read(spark, w).collect()), key=repr)
                       for read in (wh.read_fact, wh.read_winners, wh.read_pending, wh.read_rejects)])
    assert states[0] == states[1] and states[0][0]
