"""Warehouse loads: replays, second runs, superseding, pending release."""

import contextlib
import datetime as dt
import io
import tempfile

from pyspark.sql import functions as F

from martwise import schemas
from martwise import warehouse as wh
from martwise.plans import fact as fact_plans
from martwise.plans import reports
from martwise.plans.dimensions import CUSTOMER_ATTRS, Dimensions, accepted_customer_lines
from tests import fixtures


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _fresh():
    return tempfile.mkdtemp(prefix="run-wh-", dir="/tmp")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_backfill_replay_and_second_run(spark):
    w = _fresh()
    c, p, f = fixtures.customers(spark), fixtures.products(spark), fixtures.feed(spark)
    written = {r["dimension"]: r["rows_written"] for r in wh.load_master_data(spark, w, c, p, 1).collect()}
    # P000009 reaches key 9 like P00000942 (first line wins); the 60-character code has no key.
    assert written == {"customer": 3, "product": 3, "store": 2, "supplier": 2}
    again = {r["dimension"]: r["rows_written"] for r in wh.load_master_data(spark, w, c, p, 2).collect()}
    assert again == {"customer": 0, "product": 0, "store": 0, "supplier": 0}
    dims = wh.read_dimensions(spark, w)
    first = wh.load_feed(spark, w, f, dims, 3)
    expected = _rows(fact_plans.transaction_fact(f, Dimensions.from_masters(c, p)))
    assert _rows(wh.read_fact(spark, w)) == expected
    assert first["facts"] == len(expected) == 7      # orders 1-7; 10 waits for its product
    wh.load_feed(spark, w, f, dims, 3)           # replay of the same load
    assert _rows(wh.read_fact(spark, w)) == expected
    second = wh.load_feed(spark, w, f, dims, 4)  # the same lines again as a new load
    assert second["new_winners"] == 0 and second["facts"] == 0
    assert _rows(wh.read_fact(spark, w)) == expected
    assert {r["id"] for r in wh.read_pending(spark, w).collect()} == {10}
    assert {r["reason"] for r in wh.read_rejects(spark, w).collect()} == {"bad_quantity", "bad_date"}


def test_joins_with_a_table_not_written_yet_are_left_out(spark):
    w = _fresh()
    wh.load_master_data(spark, w, fixtures.customers(spark), fixtures.products(spark), 1)
    f = fixtures.feed(spark)
    earlier = wh.read_winners(spark, w)
    assert earlier.count() == 0
    new = f.join(earlier.select("order_id"), "order_id", "left_anti")
    assert "Join" not in _plan(new) and "Exchange" not in _plan(new)
    assert new.count() == f.count()


def test_late_customer_releases_pending(spark):
    w = _fresh()
    c_early, p, f = fixtures.customers(spark, late=False), fixtures.products(spark), fixtures.feed(spark)
    wh.load_master_data(spark, w, c_early, p, 1)
    wh.load_feed(spark, w, f, wh.read_dimensions(spark, w), 2)
    assert 7 in {r["id"] for r in wh.read_pending(spark, w).collect()}
    wh.load_master_data(spark, w, fixtures.customers(spark), p, 3)   # customer 103 arrives
    no_lines = spark.createDataFrame([], schemas.PURCHASE_FEED)
    released = wh.load_feed(spark, w, no_lines, wh.read_dimensions(spark, w), 4, kind="retry")
    assert released["facts"] == 1
    assert [r["id"] for r in wh.read_fact(spark, w, load_id=4).collect()] == [7]
    assert {r["id"] for r in wh.read_pending(spark, w).collect()} == {10}


def test_earlier_line_arriving_later_supersedes(spark):
    w = _fresh()
    c, p, f = fixtures.customers(spark), fixtures.products(spark), fixtures.feed(spark)
    wh.load_master_data(spark, w, c, p, 1)
    dims = wh.read_dimensions(spark, w)
    late_first = f.where(F.col("file_name") < "feed/2020-03-03")
    rest = f.where(F.col("file_name") >= "feed/2020-03-03")
    # Lines of a later file arrive first; order 2's real winner comes afterwards.
    wh.load_feed(spark, w, rest, dims, 2)
    assert {r["id"]: r["quantity"] for r in wh.read_fact(spark, w).collect()}[2] == 9
    wh.load_feed(spark, w, late_first, dims, 3)
    got = _rows(wh.read_fact(spark, w))
    assert got == _rows(fact_plans.transaction_fact(f, Dimensions.from_masters(c, p)))


def test_batch_run_equals_sequential_loads(spark):
    c, p, f = fixtures.customers(spark), fixtures.products(spark), fixtures.feed(spark)
    day = F.datediff(F.to_date("landed_at"), F.lit(dt.date(1970, 1, 1)))
    seq = _fresh()
    wh.load_master_data(spark, seq, c, p, 1)
    dims = wh.read_dimensions(spark, seq)
    days = sorted(r[0] for r in f.select(day).distinct().collect())
    for i, d in enumerate(days):
        for _ in range(2):
            wh.load_feed(spark, seq, f.where(day == d), dims, 10 + i)
    run = _fresh()
    wh.load_master_data(spark, run, c, p, 1)
    for _ in range(2):
        wh.load_feed_batches(spark, run, f, day, kind="daily")
    assert _rows(wh.read_fact(spark, run)) == _rows(wh.read_fact(spark, seq))
    assert _rows(wh.read_pending(spark, run).drop("missing")) == _rows(wh.read_pending(spark, seq).drop("missing"))


def test_batches_replay_without_losing_or_doubling(spark):
    """Facts, winners, superseded lines, pending and rejects survive a replay in
    both overwrite modes, and the same lines add nothing as a new load."""
    c, p, f = fixtures.customers(spark), fixtures.products(spark), fixtures.feed(spark)
    day = F.datediff(F.to_date("landed_at"), F.lit(dt.date(1970, 1, 1)))
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")

    def state(w):
        return [_rows(read(spark, w)) for read in (wh.read_fact, wh.read_winners, wh.read_pending, wh.read_rejects)]

    try:
        for setting in ("static", "dynamic"):
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", setting)
            w = _fresh()
            wh.load_master_data(spark, w, c, p, 1)
            wh.load_feed_batches(spark, w, f, day, kind="daily")
            before, facts = state(w), _rows(wh.read_fact(spark, w))
            assert facts
            wh.load_feed_batches(spark, w, f, day, kind="daily")
            assert state(w) == before
            one = f.where(day == f.select(day).first()[0])   # a single day again, alone
            wh.load_feed(spark, w, one, kind="daily", source=str(one.select(day).first()[0]))
            assert state(w) == before
            wh.load_feed_batches(spark, w, f, day, kind="again")
            assert _rows(wh.read_fact(spark, w)) == facts
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)


def test_master_load_runs_again_without_writing(spark):
    w = _fresh()
    c, p = fixtures.customers(spark), fixtures.products(spark)
    first = wh.load_master_data(spark, w, c, p, 1, dt.datetime(2020, 1, 1)).collect()
    stamped, refused = _rows(wh.read_dimension(spark, w, "customer")), _rows(wh.read_master_rejects(spark, w))
    for load in (1, 2):
        again = wh.load_master_data(spark, w, c, p, load, dt.datetime(2021, 1, 1)).collect()
        assert [r["rows_written"] for r in again] == [0, 0, 0, 0]
        assert [r["rejected_lines"] for r in again] == [r["rejected_lines"] for r in first]
        assert _rows(wh.read_dimension(spark, w, "customer")) == stamped
        assert _rows(wh.read_master_rejects(spark, w)) == refused
    assert len(refused) == sum(r["rejected_lines"] for r in first)


def test_fact_plan_has_no_python_or_cartesian_nodes(spark):
    c, p, f = fixtures.customers(spark), fixtures.products(spark), fixtures.feed(spark)
    plan = _plan(fact_plans.transaction_fact(f, Dimensions.from_masters(c, p)))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_year_filter_prunes_fact_partitions(spark):
    w = _fresh()
    c, p, f = fixtures.customers(spark), fixtures.products(spark), fixtures.feed(spark)
    wh.load_master_data(spark, w, c, p, 1)
    wh.load_feed(spark, w, f, wh.read_dimensions(spark, w), 2)
    sliced = fact_plans.fact_period_slice(wh.read_fact(spark, w), 2020, 1, 12)
    plan = _plan(sliced)
    assert "PartitionFilters: [isnotnull(year" in plan and "(year" in plan
    assert {r["year"] for r in sliced.collect()} == {2020}


def test_views_and_logged_stage_counts(spark):
    w = _fresh()
    c, p, f = fixtures.customers(spark), fixtures.products(spark), fixtures.feed(spark)
    wh.load_master_data(spark, w, c, p, 1)
    wh.load_feed(spark, w, f, wh.read_dimensions(spark, w), 2)
    wh.register_views(spark, w, prefix="t_")
    assert spark.sql("SELECT count(*) FROM t_fact WHERE year = 2020").first()[0] == 5
    logged = spark.sql("SELECT facts, pending, rejected FROM t_load_log WHERE load_id = 2").first()
    assert (logged["facts"], logged["pending"], logged["rejected"]) == (7, 1, 2)


def test_deliveries_merge_once_each(spark):
    lines = accepted_customer_lines(fixtures.customers(spark))
    w = tempfile.mkdtemp(prefix="run-history-", dir="/tmp")
    args = (spark, w, "customer_history", lines, "customer_id", CUSTOMER_ATTRS)
    assert wh.merge_deliveries(*args) == 2
    stored = sorted(wh.read_history(spark, w, "customer_history").drop("load_id").collect(), key=str)
    assert wh.merge_deliveries(*args) == 0
    assert sorted(wh.read_history(spark, w, "customer_history").drop("load_id").collect(), key=str) == stored
    assert {r["id"]: r["is_current"] for r in stored} == {101: True, 102: True, 103: True}


def test_deliveries_merge_in_one_pass_as_one_after_another(spark):
    def line(day, row, customer, age):   # made up for the test
        return (f"customers/{day}/c.csv", row, customer, "F", age, 4, "A", "1", 0, dt.datetime.fromisoformat(f"{day}T06:00"))

    first = [line("2015-01-01", 0, 1, "18-25"), line("2015-01-01", 1, 2, None), line("2015-02-01", 0, 1, "26-35")]
    rest = [line("2015-03-01", 0, 1, "26-35"), line("2015-03-01", 1, 2, None), line("2015-04-01", 0, 1, "18-25"),
            line("2015-04-01", 1, 1, "55+"), line("2015-05-01", 0, 2, "55+"), line("2015-05-01", 1, 3, "55+")]
    one_pass, one_by_one = _fresh(), _fresh()
    columns = ["id", "version", *CUSTOMER_ATTRS, "valid_from", "valid_to", "is_current"]
    for rows in (first, rest):
        lines = accepted_customer_lines(spark.createDataFrame(rows, schemas.CUSTOMER_MASTER))
        wh.merge_deliveries(spark, one_pass, "customer_history", lines, "customer_id", CUSTOMER_ATTRS)
        for name in sorted({r[0] for r in rows}):
            wh.merge_history(spark, one_by_one, "customer_history", lines.where(F.col("file_name") == name),
                             "customer_id", CUSTOMER_ATTRS)
    for before in range(2, 7):   # after every delivery, not only the last
        got, want = (wh.read_history(spark, w, "customer_history", before).select(columns) for w in (one_pass, one_by_one))
        assert _rows(got) == _rows(want)
    # Deliveries that come together share their work: one set of files for each call.
    assert wh.load_log(spark, one_pass).agg(F.count_distinct("pass_id")).first()[0] == 2


def test_only_bad_lines_are_compared_for_copies(spark):
    bad = fact_plans.feed_rejects(fixtures.feed(spark).union(fixtures.feed(spark)))
    assert sorted(r["order_id"] for r in bad.collect()) == [8, 9]
    plan = bad._jdf.queryExecution().optimizedPlan().toString()   # inputs are printed last
    assert plan.index("Aggregate") < plan.rindex("Filter")


def test_facts_are_read_without_a_shuffle(spark):
    c, p, f = fixtures.customers(spark), fixtures.products(spark), fixtures.feed(spark)
    w = _fresh()
    wh.load_master_data(spark, w, c, p)
    for batch in ("feed/2020-03-03/t.csv", "feed/2020-01-07/t.csv"):   # order 2 is superseded
        wh.load_feed(spark, w, f.where(F.col("file_name") == batch))
    stored = wh.read_fact(spark, w)
    assert sorted(r["id"] for r in stored.collect()) == [1, 2, 3, 4, 5, 6, 7]
    with_limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")   # as with tables too large to send
    try:
        plan = wh.read_fact(spark, w)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", with_limit)
    assert "BroadcastHashJoin [id" in plan


def test_published_views_show_later_loads_to_other_sessions(spark):
    c, p, f = fixtures.customers(spark), fixtures.products(spark), fixtures.feed(spark)
    w = tempfile.mkdtemp(prefix="run-published-", dir="/tmp")
    wh.load_master_data(spark, w, c, p, 1)
    dims = wh.read_dimensions(spark, w)
    wh.load_feed(spark, w, f.where(F.col("file_name") > "feed/2020-02"), dims, 2)
    names = wh.publish_sql(spark, w, "published_test")
    assert wh.publish_sql(spark, w, "published_test") == names
    wh.load_feed(spark, w, f, dims, 3)   # supersedes order 2 of the load before
    later = spark.newSession()
    got = later.table("published_test.transaction_fact")
    assert got.columns == schemas.FACT_COLUMNS
    assert sorted(got.collect(), key=str) == sorted(wh.read_fact(spark, w).collect(), key=str)
    want = reports.store_quarterly_sales(wh.read_fact(spark, w)).collect()
    assert sorted(later.table("published_test.store_quarterly_sales").collect(), key=str) == sorted(want, key=str)
    spark.sql("DROP DATABASE published_test CASCADE")


def test_compaction_and_replays_change_no_fact(spark):
    c, p, f = fixtures.customers(spark), fixtures.products(spark), fixtures.feed(spark)
    w = tempfile.mkdtemp(prefix="run-compaction-", dir="/tmp")
    wh.load_master_data(spark, w, c, p, 1)
    dims = wh.read_dimensions(spark, w)
    files = sorted((r[0] for r in f.select("file_name").distinct().collect()), reverse=True)
    expected = sorted(fact_plans.transaction_fact(f, Dimensions.from_masters(c, p)).collect(), key=str)

    def load(n):   # later files land first, so order 2 is superseded by the last load
        wh.load_feed(spark, w, f.where(F.col("file_name") == files[n]), dims, n + 2)

    for n in range(3):
        load(n)
    for up_to, worked in ((3, True), (3, False), (4, True), (3, False)):
        assert wh.compact_facts(spark, w, up_to) is worked
        assert sorted(wh.read_fact(spark, w).collect(), key=str) == expected
        load(up_to - 2)
        assert sorted(wh.read_fact(spark, w).collect(), key=str) == expected


def test_delivery_appends_new_keys_once(spark):
    w = _fresh()
    early = Dimensions.from_masters(fixtures.customers(spark, late=False), fixtures.products(spark))
    wh.load_dimensions(spark, w, dict(early.items()), "first", dt.datetime(2020, 1, 1))
    loaded = _rows(wh.read_dimension(spark, w, "customer"))
    changed = fixtures.customers(spark).withColumn("age", F.lit("55+"))   # sends known customers with another age
    later = Dimensions.from_masters(changed, fixtures.products(spark))
    for _ in range(2):
        load = wh.load_dimensions(spark, w, dict(later.items()), "second", dt.datetime(2020, 2, 1))
        assert [r["id"] for r in wh.read_dimension(spark, w, "customer", load).collect()] == [103]
        assert wh.read_dimension(spark, w, "store", load).isEmpty()
        stored = wh.read_dimension(spark, w, "customer").collect()
        assert sorted((tuple(r) for r in stored if r["id"] != 103), key=repr) == loaded
        assert all(r["is_current"] and r["valid_to"] is None and r["valid_from"] for r in stored)
    assert wh.logged_loads(spark, w).count() == 2


def test_rejected_lines_are_stored_once(spark):
    w = _fresh()
    bad = fact_plans.feed_rejects(fixtures.feed(spark))
    wanted = _rows(bad)
    assert _rows(wh.store_rejects(spark, w, "rejects", bad.limit(1), "feed", "part")) != wanted
    for source in ("whole", "whole", "again"):
        assert _rows(wh.store_rejects(spark, w, "rejects", bad, "feed", source)) == wanted
    assert _rows(wh.read_rejects(spark, w)) == wanted


def test_facts_do_not_depend_on_how_dimensions_are_joined(spark):
    c, p, f = fixtures.customers(spark), fixtures.products(spark), fixtures.feed(spark)
    expected = _rows(fact_plans.transaction_fact(f, Dimensions.from_masters(c, p)))
    settings = {"martwise.join.broadcastRows": "0", "martwise.join.hotKeyRows": "2"}
    try:   # as with dimensions too large to broadcast
        for key, value in settings.items():
            spark.conf.set(key, value)
        assert _rows(fact_plans.transaction_fact(f, Dimensions.from_masters(c, p))) == expected
    finally:
        for key in settings:
            spark.conf.unset(key)
