"""Phrases against counts of every phrase one by one."""

import random
import re
from collections import Counter, defaultdict

from martwise.llm.phrases import collocations

PARTS = ["The", "of", "river", "Mill", "old mill", "New  York", "new york city", "a\tb", "ÉTÉ", "x\x00", "\x1f", ".", ", ", "!\n", " \r", "?"]


def expected(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i:i + size])] += 1
    out = []
    for lang, of in counts.items():
        candidates = {p: a for p, a in of.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in candidates.items():
            cuts = [(2_000_000 * a // (of[p[:k]] + of[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            inside = any(100 * b >= 80 * a for q, b in candidates.items() if len(q) > len(p)
                         and any(q[i:i + len(p)] == p for i in range(len(q))))
            if not inside:
                ranked.append((-score, -a, " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def found(spark, rows, least, top):
    documents = spark.createDataFrame([(*r, "w") for r in rows], "lang string, text string, window string").repartition(3)
    return sorted(map(tuple, collocations(documents, least=least, top=top).collect()))


def test_phrases_equal_plain_counts(spark):
    deal = random.Random(3)
    rows = [(deal.choice(["en", "en", "de", None]), " ".join(deal.choices(PARTS, k=deal.randrange(60)))) for _ in range(300)]
    rows += [("en", None), ("en", ""), ("en", "\n\n"), ("fr", "one word"), (None, "same text here " * 400), *[("en", "four words stand here")] * 9]
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    try:
        for size in (before, "7"):   # small batches cut through runs of equal prefixes
            spark.conf.set(batch, size)
            for least, top in ((5, 40), (1, 10_000)):
                assert found(spark, rows, least, top) == expected(rows, least, top)
    finally:
        spark.conf.set(batch, before)


def test_no_documents_no_phrases(spark):
    assert found(spark, [], 1, 5) == [] == found(spark, [("en", None)], 1, 5)
