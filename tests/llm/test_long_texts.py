"""Passages that repeat within and across texts longer than a slice. All texts are made up."""

import numpy as np

from martwise.llm import repeats


def test_windows_of_long_texts_lie_in_one_slice():
    batch = repeats.Batch.__new__(repeats.Batch)
    batch.texts = [b"ab" * 20, bytes(range(250)) * 3, b"", b"x" * 49, b"y" * 151, b"z" * 150]
    windows = []
    for first, before, data, ends in batch.slices(50, size=100):
        for text, (a, b) in enumerate(zip([0, *ends[:-1]], ends), first):
            assert data[a:b].tobytes() == batch.texts[text][before:before + b - a]
            windows += [(text, before + p) for p in range(b - a - 49)]
    assert sorted(windows) == [(i, p) for i, t in enumerate(batch.texts) for p in range(len(t) - 49)]


def test_long_texts_match_brute_force(spark):
    rng = np.random.default_rng(7)
    noise = lambda n: "".join(map(chr, rng.integers(97, 123, n)))
    long, part = noise(3 * repeats.SLICE_BYTES // 2), noise(300)
    edge = repeats.SLICE_BYTES
    texts = {1: part, 2: long[:edge - 20] + part + long[edge:], 3: long[edge - 100:edge + 400], 4: part[:49] + "-" + part[49:], 5: long}
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        raw = text.encode()
        own = [raw[p:p + 50] for p in range(len(raw) - 49)]
        gone = np.zeros(len(raw), bool)
        for p, window in enumerate(own):
            if window in seen:
                gone[p:p + 50] = True
        seen.update(own)
        expected[i] = (np.frombuffer(raw, np.uint8)[~gone].tobytes(), len(raw), int(gone.sum()), int((np.diff(np.r_[0, gone]) == 1).sum()))
    found = repeats.without_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r[0]: (bytes(r[1]), *r[2:]) for r in found.collect()} == expected
