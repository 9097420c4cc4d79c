"""Small raw inputs built for the tests (all values are made up), with the
dirt the warehouse must handle: duplicates, late master data, bad cells."""

import datetime as dt
from decimal import Decimal

from martwise import schemas

T0 = dt.datetime(2015, 1, 1, 6)
T1 = dt.datetime(2015, 2, 1, 6)


def customers(spark, late=True):
    rows = [
        ("customers/2015-01-01/c.csv", 0, 101, "F", "18-25", 4, "A", "1", 0, T0),
        ("customers/2015-01-01/c.csv", 1, 102, "M", "26-35", 7, "B", "3", 1, T0),
        ("customers/2015-01-01/c.csv", 2, 101, "M", "55+", 9, "C", "2", 1, T0),   # later line, ignored
        ("customers/2015-01-01/c.csv", 3, 104, "Female", "18-25", 1, "A", "1", 0, T0),  # bad gender
        ("customers/2015-01-01/c.csv", 4, 105, "F", "18-25", 1, "A", "4+", 0, T0),   # bad stay
        ("customers/2015-01-01/c.csv", 1, 102, "M", "26-35", 7, "B", "3", 1, T0),   # exact copy
    ]
    if late:
        rows.append(("customers/2015-02-01/c.csv", 0, 103, "U", None, 2, "C", "0", 0, T1))
    return spark.createDataFrame(rows, schemas.CUSTOMER_MASTER)


def products(spark):
    rows = [
        ("products/2015-01-01/p.csv", 0, "P00000942", "Grocery", Decimal("10.00"), 1, 7, "North", "Acme", T0),
        ("products/2015-01-01/p.csv", 1, "P00001042", "Grocery", Decimal("2.50"), 1, 8, "North Annex",
         "O'Neil Foods", T0),
        ("products/2015-01-01/p.csv", 2, "P00004242", "Toys", Decimal("20.00"), 2, 7, "South", "Acme", T0),
        ("products/2015-01-01/p.csv", 3, "P000009", "Toys", Decimal("99.00"), 2, 7, "South", "Acme", T0),
        ("products/2015-01-01/p.csv", 4, "x" * 60, "Toys", Decimal("1.00"), 2, 7, "South", "Acme", T0),
    ]
    return spark.createDataFrame(rows, schemas.PRODUCT_MASTER)


def feed(spark):
    L0, L1, L2 = dt.datetime(2020, 1, 7), dt.datetime(2020, 3, 3), dt.datetime(2020, 5, 6)
    rows = [
        ("feed/2020-01-07/t.csv", 0, 1, 101, "P00000942", "1", "2020-01-06", L0),
        ("feed/2020-01-07/t.csv", 1, 2, 102, "P00000942", "2", "2020-02-29", L0),
        ("feed/2020-01-07/t.csv", 2, 3, 101, "P00000942", "12", "2020-04-01", L0),
        ("feed/2020-01-07/t.csv", 3, 4, 102, "P00001042", "4", "2020-07-05", L0),
        ("feed/2020-03-03/t.csv", 0, 5, 101, "P00004242", "1", "2017-03-31", L1),
        ("feed/2020-03-03/t.csv", 1, 6, 102, "P00004242", "3", "2017-04-01", L1),
        ("feed/2020-03-03/t.csv", 2, 2, 101, "P00004242", "9", "2020-03-02", L1),   # duplicate order id
        ("feed/2020-03-03/t.csv", 3, 7, 103, "P00000942", "1", "2020-05-04", L1),   # customer arrives late
        ("feed/2020-05-06/t.csv", 0, 8, 101, "P00000942", "x", "2020-05-05", L2),   # bad quantity
        ("feed/2020-05-06/t.csv", 1, 9, 101, "P00000942", "1", "2019-02-29", L2),   # impossible day
        ("feed/2020-05-06/t.csv", 2, 10, 101, "P99999942", "1", "2020-05-05", L2),  # unknown product
        ("feed/2020-05-06/t.csv", 2, 10, 101, "P99999942", "1", "2020-05-05", L2),  # exact copy
    ]
    return spark.createDataFrame(rows, schemas.PURCHASE_FEED)
