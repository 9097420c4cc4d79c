"""Dataset manifests against a tree built in one piece."""

import zlib
from hashlib import sha256

from martwise.llm.merkle import document_manifest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, tree string, digest long"


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row[0], row[3], row[2], row[4], text]
    return hashed(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def root_and_proofs(nodes):
    """Root, and per node the siblings' text and a function from a claim to the root it leads to."""
    paths = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 8)
        for i, members in enumerate(below):
            start = i - i % 8
            for m in members:
                paths[m].append(("".join(nodes[start:i]), "".join(nodes[i + 1:start + 8])))
        nodes = [hashed(*nodes[i:i + 8]) for i in runs]
        below = [sum(below[i:i + 8], []) for i in runs]
    return nodes[0], paths


def expected(rows):
    by_lang = {}
    for row in rows:
        by_lang.setdefault(row[2], []).append(row)
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        members = sorted(by_lang[lang], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[1])))
        trees[lang] = (members, *root_and_proofs([leaf(r, r[1]) for r in members]))
    root, upper = root_and_proofs([trees[lang][1] for lang in langs])
    out = []
    for lang, above in zip(langs, upper):
        members, subroot, paths = trees[lang]
        for row, path in zip(members, paths):
            text = row[1]
            if text is not None and row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            node = leaf(row, text)
            for before, after in path + above:
                node = hashed(before, node, after)
            proof = hashed(*[a + b for a, b in path + above])
            out.append((row[0], leaf(row, row[1]), subroot, root, proof, node, node == root))
    return out


def check(spark, tmp_path, rows):
    """``rows`` hold two more columns, named like the operator's own."""
    spark.createDataFrame([(*r, "x", 1) for r in rows], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    got = document_manifest(spark, str(tmp_path))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected(rows), key=str)


def test_manifest_equals_one_tree(spark, tmp_path):
    rows = [(i * 7, f"Text {i}", "en", f"s{i % 3}", i) for i in range(1100)]
    rows += [(2 ** 60 + i, "Ä É\nx" * i, "de", None, None) for i in range(9)]
    rows += [(None, None, None, None, None), (None, "A", None, "", 1), (5, "", "", "s", 0), (5, "", "", "s", 0),
             (5, "other", "", "s", 0), (6, "B" * 300_000, "é", "s", 300_000)]
    check(spark, tmp_path, rows)


def test_manifest_of_one_and_of_no_document(spark, tmp_path):
    check(spark, tmp_path / "one", [(3, "Only", "en", "s", 4)])
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert document_manifest(spark, f"{tmp_path}/none").collect() == []
