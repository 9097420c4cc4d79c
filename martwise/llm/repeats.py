"""Removal of passages that an earlier document already has.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller doc_id. Strings are found by the longest-previous-factor
array: suffixes are put in lexical order, and the longest match of a suffix in
an earlier document is with the nearest suffix before or after it in that order
whose document is smaller.

One suffix array over a corpus fits no machine, so suffixes are grouped by
content they share. Of the 24-byte strings in each window of ``length`` bytes the
one of the smallest hash is its anchor, so equal windows have equal anchors.

1. Batches of documents send the hashes of their anchors to buckets, which
   answer which of them other batches have too. Most text ends here.
2. For the shared anchors, batches send the bytes around them. Equal
   surroundings are decided at once, within the batch first; what is left is
   cut into windows and decided by the longest-previous-factor array.
3. The spans found return to their batches, which take them out of the texts.

Rows carry packed arrays, so shuffles move bytes instead of millions of rows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH = 50
GRAM = 24                  # bytes of an anchor
BATCH_BYTES = 2_000_000    # text of a batch, about
BUCKET_BYTES = 4_000_000   # text whose anchors one bucket compares, about
SLICE_BYTES = 500_000

A, B = np.uint64(0xD6E8FEB86659FD93), np.uint64(0x9E3779B97F4A7C15)
SPAN = np.dtype([("row", "<i4"), ("first", "<i4"), ("last", "<i4")])  # window starts, both included


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a ^ (a >> np.uint64(31))) * A) ^ (b * B + (b >> np.uint64(29)))


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of every string of ``size`` bytes, built from strings of half the length."""
    powers, total, width = None, 0, 1
    block = data.astype(np.uint64) + np.uint64(1)
    while True:
        if size & width:
            n = len(data) - total - width + 1
            powers = block[:n] if powers is None else _mix(powers[:n], block[total:total + n])
            total += width
        if total == size:
            return (powers ^ (powers >> np.uint64(32))) * B
        block = _mix(block[:len(block) - width], block[width:])
        width *= 2


def anchors(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all windows of texts laid end to end.

    Per anchor: its hash, its place, and the first and last start of its windows.
    """
    starts = np.append(0, ends[:-1])
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none.view(np.uint64), none, none, none
    hashes = gram_hashes(data, GRAM)
    place = np.arange(len(hashes), dtype=np.uint64)
    low = (hashes & ~np.uint64((1 << 24) - 1)) | place & np.uint64((1 << 24) - 1)
    reach, width = length - GRAM + 1, 1
    while width * 2 <= reach:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:len(low) - (reach - width)], low[reach - width:])
    window = np.arange(len(low))
    at = window + ((low.astype(np.int64) - window) & ((1 << 24) - 1))
    inside = np.zeros(len(low) + 1, np.int8)  # windows that lie in one text
    fits = ends - starts >= length
    np.add.at(inside, starts[fits], 1)
    np.add.at(inside, ends[fits] - length + 1, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    change = np.flatnonzero(np.diff(np.where(inside, at, -1), prepend=-2, append=-2))
    first, last = change[:-1], change[1:] - 1
    first, last = first[inside[first]], last[inside[first]]
    return hashes[at[first]], at[first], first, last


class Batch:
    """The texts of a batch in an order that depends on the rows alone, and their anchors."""

    def __init__(self, table: pa.Table):
        ids, texts = table.column("doc_id").to_pylist(), table.column("text").to_pylist()
        texts = [(t or "").encode() for t in texts]
        order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0, texts[i]))
        self.ids, self.texts = [ids[i] for i in order], [texts[i] for i in order]
        self.ranks = np.array([np.iinfo(np.int64).max if i is None else i for i in self.ids], np.int64)

    def slices(self, length: int, size: int = SLICE_BYTES):
        """Number of the first text, its bytes before the slice, the texts' bytes end to end, and their ends.

        A longer text is cut so that each of its windows lies in one slice.
        """
        first = 0
        while first < len(self.texts):
            if len(self.texts[first]) > size + length:
                for before in range(0, len(self.texts[first]) - length + 1, size):
                    part = self.texts[first][before:before + size + length - 1]
                    yield first, before, np.frombuffer(part, np.uint8), np.array([len(part)])
                first += 1
                continue
            last, held = first, 0
            while last < len(self.texts) and (not held or held + len(self.texts[last]) <= size):
                held += len(self.texts[last])
                last += 1
            part = self.texts[first:last]
            yield first, 0, np.frombuffer(b"".join(part), np.uint8), np.cumsum([len(t) for t in part])
            first = last

    def anchors(self, length: int) -> list[tuple]:
        """Each slice with its anchors, if it has any."""
        found = [(*part, anchors(*part[2:], length)) for part in self.slices(length)]
        return [f for f in found if len(f[-1][0])]


def ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of each range, ``count`` of them, end to end."""
    return np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())


def equal_groups(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that brings equal rows (of bytes) together, and where in it a new row begins."""
    words = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    words[:, :rows.shape[1]] = rows
    words, hashes = words.view("<u8"), np.zeros(len(rows), np.uint64)
    for column in words.T:
        hashes = _mix(hashes, column)
    order = np.argsort(hashes, kind="stable")
    new = np.ones(len(rows), bool)
    new[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (words[order[1:]] != words[order[:-1]]).any(axis=1)
    return order, new


def has_earlier_copy(rows: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Whether an equal row belongs to a document of a smaller rank."""
    out = np.zeros(len(rows), bool)
    if len(rows):
        order, new = equal_groups(rows)
        least = np.minimum.reduceat(ranks[order], np.flatnonzero(new))
        out[order] = ranks[order] > least[np.cumsum(new) - 1]
    return out


def previous_factors(suffixes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Length of each suffix's longest match with a suffix of a smaller rank.

    ``suffixes`` is a matrix of bytes, cut at the length that matters.
    """
    n, length = suffixes.shape
    order = np.argsort(np.ascontiguousarray(suffixes).view(f"S{length}").ravel(), kind="stable")
    text, rank = suffixes[order], ranks[order]
    longest = np.zeros(n, np.int64)
    for step in (-1, 1):  # nearest smaller rank before, then after
        near = np.arange(n) + step
        near[near == n] = -1
        while len(far := np.flatnonzero((near >= 0) & (rank[near] >= rank))):
            near[far] = near[near[far]]
        known = np.flatnonzero(near >= 0)
        differs = text[known] != text[near[known]]
        match = np.where(differs.any(axis=1), differs.argmax(axis=1), length)
        longest[known] = np.maximum(longest[known], match)
    out = np.empty(n, np.int64)
    out[order] = longest
    return out


def decide(rows: np.ndarray, ranks: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows around anchors that an earlier document has: row number, first and last start in the row."""
    reach = length - GRAM
    low, high = rows[:, -2].astype(np.int64), rows[:, -1].astype(np.int64)
    copied = has_earlier_copy(rows, ranks)
    out = [(np.flatnonzero(copied), low[copied], high[copied])]
    left = np.flatnonzero(~copied)
    if len(left):
        order, new = equal_groups(rows[left][:, reach:reach + GRAM])
        left, group, starts = left[order], np.cumsum(new) - 1, np.flatnonzero(new)
        # Only anchors that documents of different ranks still have can hold a match.
        mixed = np.minimum.reduceat(ranks[left], starts) != np.maximum.reduceat(ranks[left], starts)
        left = left[mixed[group]]
    for start in range(reach + 1):  # equal windows hold their anchor at the same place
        part = left[(low[left] <= start) & (start <= high[left])]
        if len(part):
            found = part[previous_factors(rows[part, start:start + length], ranks[part]) >= length]
            out.append((found, np.full(len(found), start), np.full(len(found), start)))
    return tuple(np.concatenate(x) for x in zip(*out))


def without_repeats(documents: DataFrame, length: int = LENGTH, batch_bytes: int = BATCH_BYTES,
                    bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Take out every passage of ``length`` bytes or more that an earlier document has.

    Returned per row: doc_id, kept (the bytes that remain), n_bytes, n_removed,
    n_spans (runs removed). A null text is empty. A null doc_id comes after all
    others; rows with equal doc_ids, nulls among them, take nothing from each other.
    """
    if not GRAM < length <= 200:
        raise ValueError(f"length must be from {GRAM + 1} to 200 bytes")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_batches, n_buckets = size // batch_bytes + 1, size // bucket_bytes + 1
    reach, width = length - GRAM, 2 * length - GRAM + 2
    batch = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_batches)).cast("int")
    texts = documents.select(batch.alias("batch"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    spread = lambda hashes: ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(np.int64)

    # As many leading bytes of a hash as tell most anchors apart; equal ones only cost a comparison later.
    sent_bytes = min(8, (int(size).bit_length() + 15) // 8)
    drop = np.uint64(64 - 8 * sent_bytes)

    def own_hashes(found: list[tuple]) -> np.ndarray:
        """The anchors' hashes in ascending order, repeats included."""
        return np.sort(np.concatenate([*[a[0] >> drop << drop for *_, a in found], np.zeros(0, np.uint64)]))

    def packed(hashes: np.ndarray) -> bytes:
        return hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :sent_bytes].tobytes()

    def unpacked(raw: bytes) -> np.ndarray:
        out = np.zeros((len(raw) // sent_bytes, 8), np.uint8)
        out[:, :sent_bytes] = np.frombuffer(raw, np.uint8).reshape(-1, sent_bytes)
        return out.view(">u8").ravel().astype(np.uint64)

    def cuts(hashes):
        """The parts of ascending hashes that go to each bucket."""
        edges = np.searchsorted(spread(hashes), np.arange(n_buckets + 1))
        return [(i, a, b) for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if a < b]

    def send_anchors(key, table):
        hashes = np.unique(own_hashes(Batch(table).anchors(length)))
        rows = [(i, key[0].as_py(), packed(hashes[a:b])) for i, a, b in cuts(hashes)]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else ([],) * 3, (pa.int32(), pa.int32(), pa.binary()))],
                        names=["bucket", "batch", "hashes"])

    def answer_anchors(table):
        lists = [unpacked(h) for h in table.column("hashes").to_pylist()]
        every = np.sort(np.concatenate(lists))
        shared = np.unique(every[1:][every[1:] == every[:-1]])
        bits = [np.packbits(np.isin(h, shared, assume_unique=True)).tobytes() for h in lists]
        return pa.table({"batch": table.column("batch"), "bucket": table.column("bucket"), "shared": pa.array(bits, pa.binary())})

    def send_surroundings(key, table, answers):
        held, batch_no = Batch(table), key[0].as_py()
        found = held.anchors(length)
        every = own_hashes(found)
        hashes, counts = np.unique(every, return_counts=True)
        bits = dict(zip(answers.column("bucket").to_pylist(), answers.column("shared").to_pylist()))
        shared = np.zeros(len(hashes), bool)
        for i, a, b in cuts(hashes):
            shared[a:b] = np.unpackbits(np.frombuffer(bits[i], np.uint8), count=b - a)
        shared |= counts > 1  # an anchor that this batch has more than once
        wanted = hashes[shared]
        parts = []
        for first, before, data, ends, (h, at, low, high) in found:
            h = h >> drop << drop
            use = np.isin(h, wanted)
            h, at, low, high = h[use], at[use], low[use], high[use]
            text = np.searchsorted(ends, at, side="right")
            rows = np.zeros((len(h), width), np.uint8)
            padded = np.concatenate([np.zeros(reach, np.uint8), data, np.zeros(length, np.uint8)])
            column = np.arange(width - 2)
            rows[:, :-2] = np.lib.stride_tricks.sliding_window_view(padded, width - 2)[at]
            rows[:, -2], rows[:, -1] = low - at + reach, high - at + reach
            rows[:, :-2][(column < rows[:, -2:-1]) | (column >= rows[:, -1:].astype(int) + length)] = 0
            start = before + at - reach - np.append(0, ends)[text]  # of the row, in its text
            parts.append((h, rows, first + text, start))
        if not parts:
            return pa.table([pa.array([], t) for t in SENT.values()], names=list(SENT))
        h, rows, text, start = (np.concatenate(x) for x in zip(*parts))
        copied = has_earlier_copy(rows, held.ranks[text])
        spans = np.zeros(copied.sum(), SPAN)
        spans["row"], spans["first"], spans["last"] = text[copied], (start + rows[:, -2])[copied], (start + rows[:, -1])[copied]
        out = [(batch_no % n_buckets, batch_no, spans.tobytes(), b"", b"", b"", b"", b"")]
        # Surroundings that a text repeats are sent once, with all their places.
        left = np.flatnonzero(~copied)
        order, new = equal_groups(np.hstack([rows[left], text[left].astype("<u4")[:, None].view(np.uint8)]))
        left, heads = left[order], np.flatnonzero(new)
        sizes = np.diff(np.append(heads, len(left)))
        by_hash = np.argsort(h[left[heads]], kind="stable")
        for i, a, b in cuts(h[left[heads]][by_hash]):
            part = by_hash[a:b]
            x = left[heads[part]]
            places = start[left[ranges(heads[part], sizes[part])]]
            out.append((i, batch_no, b"", pa.compress(rows[x].tobytes(), "zstd", asbytes=True), held.ranks[text[x]].tobytes(), text[x].astype("<i4").tobytes(),
                        sizes[part].astype("<i4").tobytes(), places.astype("<i4").tobytes()))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), SENT.values())], names=list(SENT))

    def find_matches(table):
        col = {c: table.column(c).to_pylist() for c in table.column_names}
        join = lambda c, kind: np.frombuffer(b"".join(col[c]), kind)
        around = [pa.decompress(a, len(k) // 8 * width, "zstd", asbytes=True) for a, k in zip(col["around"], col["ranks"]) if a]
        rows = np.frombuffer(b"".join(around), np.uint8).reshape(-1, width)
        del around, col["around"]
        ranks, text, sizes, start = join("ranks", "<i8"), join("texts", "<i4"), join("places", "<i4"), join("starts", "<i4")
        owner = np.repeat(col["batch"], [len(x) // 8 for x in col["ranks"]])
        found, first, last = decide(rows, ranks, length)
        start = start[ranges((np.cumsum(sizes) - sizes)[found], sizes[found])]
        found, first, last = (np.repeat(x, sizes[found]) for x in (found, first, last))
        spans = np.zeros(len(found), SPAN)
        spans["row"], spans["first"], spans["last"] = text[found], start + first, start + last
        order = np.argsort(owner[found], kind="stable")
        batches, edges = np.unique(owner[found][order], return_index=True)
        parts = [p.tobytes() for p in np.split(spans[order], edges[1:])] if len(batches) else []
        known = [(b, s) for b, s in zip(col["batch"], col["spans"]) if s]
        return pa.table({"batch": pa.array([*batches.tolist(), *[b for b, _ in known]], pa.int32()),
                         "spans": pa.array([*parts, *[s for _, s in known]], pa.binary())})

    def take_out(table, answers):
        held = Batch(table)
        spans = np.frombuffer(b"".join(answers.column("spans").to_pylist()), SPAN)
        spans = spans[np.argsort(spans["row"], kind="stable")]
        edges = np.searchsorted(spans["row"], np.arange(len(held.texts) + 1))
        out = []
        for i, raw in enumerate(held.texts):
            own, kept, runs = spans[edges[i]:edges[i + 1]], raw, 0
            if len(own):
                own = own[np.argsort(own["first"], kind="stable")]
                end = np.maximum.accumulate(own["last"] + length)
                new = np.flatnonzero(own["first"][1:] > end[:-1]) + 1   # spans that touch no earlier one
                gaps = zip([0, *end[new - 1].tolist(), int(end[-1])], [int(own["first"][0]), *own["first"][new].tolist(), len(raw)])
                runs, kept = len(new) + 1, b"".join(raw[a:b] for a, b in gaps)
            out.append((held.ids[i], kept, len(raw), len(raw) - len(kept), runs))
        kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out) if out else ([],) * 5, kinds)],
                        names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    asked = texts.groupBy("batch").applyInArrow(send_anchors, "bucket int, batch int, hashes binary")
    answered = asked.groupBy("bucket").applyInArrow(answer_anchors, "batch int, bucket int, shared binary")
    sent = (texts.groupBy("batch").cogroup(answered.groupBy("batch")).applyInArrow(
        send_surroundings, "bucket int, batch int, spans binary, around binary, ranks binary, texts binary, places binary, starts binary"))
    found = sent.groupBy("bucket").applyInArrow(find_matches, "batch int, spans binary")
    return (texts.groupBy("batch").cogroup(found.groupBy("batch")).applyInArrow(
        take_out, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"))


SENT = {"bucket": pa.int32(), "batch": pa.int32(), "spans": pa.binary(), "around": pa.binary(), "ranks": pa.binary(),
        "texts": pa.binary(), "places": pa.binary(), "starts": pa.binary()}


def documents_without_repeats(spark, folder: str) -> DataFrame:
    """Bytes removed from every document, and a checksum of those that remain."""
    found = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
