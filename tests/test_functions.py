"""Column functions checked on small rows built here, including odd ones."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwise.functions import (
    calendar_columns, digits_to_int, iso_date, master_product_key, quarter_label,
    season, stream_product_key, zero_one_flag,
)


def _map(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return dict(df.select("v", fn(F.col("v")).alias("out")).collect())


def test_master_rule_examples(spark):
    got = _map(spark, ["P0000012342", "P00000123", "PP0000012342", "p0000012342", " P0000012342 ", "P42",
                       "P00069042", "P000690", "P00004242", "P0012345", "PP1242", "X1242", "", None,
                       "P 12342", "P12342 "], master_product_key)
    assert got["P0000012342"] == 123 and got["P00000123"] == 123 and got["PP0000012342"] == 123
    assert got["p0000012342"] is None and got[" P0000012342 "] is None and got["P42"] is None
    assert got["P00069042"] == 690 and got["P000690"] == 690 and got["P00004242"] == 42
    assert got["P0012345"] == 12345 and got["PP1242"] == 12 and got["X1242"] is None
    assert got[""] is None and got[None] is None
    # trimming happens after the P's are stripped
    assert got["P 12342"] == 123 and got["P12342 "] == 123


def test_stream_rule_examples(spark):
    got = _map(spark, ["P0000012342", "p0000012342", "P00000123", "P42", " P0000012342", "P0000012342 ",
                       "UNKNOWN", "", "N/A", "X1242", "PP1242", "P142", "P4242", None], stream_product_key)
    assert got["P0000012342"] == 123 and got["p0000012342"] == 123 and got["P00000123"] == 123
    assert got["P42"] == 42 and got[" P0000012342"] is None and got["P0000012342 "] is None
    assert got["UNKNOWN"] is None and got[""] is None and got["N/A"] is None
    assert got["X1242"] == 12 and got["PP1242"] is None and got["P142"] == 1 and got["P4242"] == 42
    assert got[None] is None


@settings(max_examples=30, deadline=None)
@given(st.text(alphabet="0123456789P42 x", max_size=12))
def test_stream_rule_ignores_first_character(spark, code):
    got = _map(spark, ["A" + code, "P" + code], stream_product_key)
    assert got["A" + code] == got["P" + code]


def test_cell_parsers(spark):
    q = _map(spark, ["1", "0", "007", " 2", "2.0", "-1", "1e1", "", "x", "99999999999", None], digits_to_int)
    assert q == {"1": 1, "0": 0, "007": 7, " 2": None, "2.0": None, "-1": None, "1e1": None, "": None,
                 "x": None, "99999999999": None, None: None}
    d = _map(spark, ["2020-02-29", "2019-02-29", "2018-13-02", "17/03/2020", "2020/06/05", "2020-1-05",
                     " 2020-01-05", "2020-01-05\n", None], iso_date)
    assert d["2020-02-29"] == dt.date(2020, 2, 29)
    assert all(v is None for k, v in d.items() if k != "2020-02-29")
    m = _map(spark, [0, 1, 2, -1, None], zero_one_flag, "int")
    assert m == {0: False, 1: True, 2: None, -1: None, None: None}


def test_calendar(spark):
    days = [dt.date(2020, 1, 4), dt.date(2020, 1, 5), dt.date(2020, 1, 6), dt.date(2021, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    cal = calendar_columns("d")
    rows = df.select("d", *[cal[c].alias(c) for c in cal], season(F.month("d")).alias("s"),
                     quarter_label(F.month("d")).alias("q")).collect()
    got = {r["d"]: r for r in rows}
    assert got[dt.date(2020, 1, 4)]["is_weekend"] and got[dt.date(2020, 1, 5)]["is_weekend"]
    assert not got[dt.date(2020, 1, 6)]["is_weekend"]
    last = got[dt.date(2021, 12, 31)]
    assert (last["day"], last["month"], last["quarter"], last["year"], last["s"], last["q"]) == \
        (31, 12, 4, 2021, "Winter", "Q4")


def _exact(cur: Decimal, prev: Decimal) -> float:
    value = (cur - prev) / prev * 100
    return float(abs(value).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP).copy_sign(value))
