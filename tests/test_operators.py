"""Operators against brute-force versions on rows built here."""

import itertools
import random
from collections import Counter, defaultdict

from martwise.operators import affinity
from martwise.operators.affinity import basket_items, frequent_itemset_counts
from martwise.operators.dedup import first_per_key
from martwise.operators.joins import HotKeys, join_dimension


def test_first_per_key_takes_first_line(spark):
    rows = [("k1", "f2", 0, "late"), ("k1", "f1", 5, "first"), ("k1", "f1", 7, "second"),
            ("k2", "f3", 1, "only"), ("k2", "f3", 1, "only"), (None, "f0", 0, "null key")]
    df = spark.createDataFrame(rows, "k string, file_name string, row_idx long, v string")
    got = {r["k"]: r["v"] for r in first_per_key(df, ["k"], ["file_name", "row_idx"], ["v"]).collect()}
    assert got == {"k1": "first", "k2": "only", None: "null key"}


def test_salted_join_equals_plain_join(spark):
    rnd = random.Random(3)
    facts = [(i, rnd.choice([1] * 50 + [2, 3, 4, None, 99])) for i in range(400)]
    dims = [(1, "one"), (2, "two"), (3, "three"), (4, "four")]
    f = spark.createDataFrame(facts, "id int, k int")
    d = spark.createDataFrame(dims, "k int, name string")
    hot = HotKeys(f, "id", "k")
    for how in ("left", "inner"):
        salted = join_dimension(f, d, "k", how, hot_rows=20, broadcast_rows=0, salt_by=["id"]).collect()
        plain = f.join(d, "k", how).collect()
        assert sorted(map(tuple, salted), key=repr) == sorted(map(tuple, plain), key=repr)
        shared = join_dimension(f, d, "k", how, hot_rows=20, broadcast_rows=0, salt_by=["id"], hot_keys=hot).collect()
        assert sorted(map(tuple, shared), key=repr) == sorted(map(tuple, plain), key=repr)
    assert {r["k"]: r["count"] for r in hot.counts("k").collect()} == Counter(k for _, k in facts if k is not None)
    assert HotKeys(f.limit(0), "k").counts("k").isEmpty()


def test_itemsets_match_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for basket in range(60):
        for _ in range(rnd.randint(1, 6)):
            rows.append((basket % 7, basket, rnd.choice("abcdefg")))
    df = spark.createDataFrame(rows, "c int, d int, p string")
    items = basket_items(df, ["c", "d"], "p")
    baskets = defaultdict(set)
    for c, d, p in rows:
        baskets[(c, d)].add(p)
    for size in (2, 3):
        brute = Counter(s for b in baskets.values() for s in itertools.combinations(sorted(b), size))
        for t in (1, 3):
            for cell_items in (2, 1000):   # baskets spread over several cells, and in one
                found = frequent_itemset_counts(items, ["c", "d"], "p", size, t, cell_items)
                assert {tuple(r[:size]): r["baskets"] for r in found.collect()} == {k: v for k, v in brute.items() if v >= t}



def test_triples_are_formed_from_common_pairs_only(spark, monkeypatch):
    # Every item is in two baskets, but only a, b and c are in two baskets together.
    wide = [(1, f"x{n}") for n in range(40)] + [(n + 10, f"x{n}") for n in range(40)]
    items = spark.createDataFrame(wide + [(b, p) for b in (2, 3) for p in "abc"], "basket int, p string")
    formed, held_by = {}, affinity._held_by

    def counted(sets, names, min_baskets):
        formed[len(names)] = sets.count()
        return held_by(sets, names, min_baskets)

    monkeypatch.setattr(affinity, "_held_by", counted)
    assert [tuple(r) for r in frequent_itemset_counts(items, ["basket"], "p", 3, 2).collect()] == [("a", "b", "c", 2)]
    assert formed[3] == 2   # not the 9,880 triples of the wide basket


def test_ordered_pair_counts_match_brute_force(spark):
    from martwise.operators.affinity import ordered_pair_counts
    rows = [(1, "a"), (1, "b"), (1, "a"), (2, "b"), (3, "c"), (3, "c"), (None, "d")]
    df = spark.createDataFrame(rows, "basket int, item string")
    want = Counter((a, b) for k1, a in rows for k2, b in rows if k1 is not None and k1 == k2)
    for cell_items in (1, 1000):
        found = ordered_pair_counts(df, "basket", "item", cell_items).collect()
        assert {(r["item_1"], r["item_2"]): r["together"] for r in found} == dict(want)
