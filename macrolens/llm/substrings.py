"""Remove long byte strings that occur more than once, with a run-length index.

Only repetitive text goes into the index.  Every window of a text picks the position with
the smallest hash inside it as its anchor, and with it the text before or behind, whichever
is longer in the window.  Equal windows pick equal anchors and sides, so windows whose
anchor occurs with that side once in the corpus are unique, even if the anchor is in a common
phrase.  The others, joined to stretches, meet in one bucket for each anchor and side.  There a Burrows-Wheeler transform is built and cut into
runs of equal characters.  A match that cannot be longer to the left begins at the end of
a run, so common prefixes are measured at run ends alone; streaming through the text, the
match at a position is the one before it less a character, or a longer one sampled there.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolens.llm.exchange import VALUES, among, in_blocks, ordered, range_hashes, received, repeated_hashes, slices
from macrolens.session import read_table

GRAM = 24
#: Bytes that are compared at once: seven of nine bits, where 0 stands for the end of a text.
CHUNK = 7
STRETCHES = "bucket int, block int, sizes binary, many binary, text binary"


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorting order of ``keys``; for each place in it, where its run of equal keys starts; and whether that run is longer than one."""
    order = np.argsort(keys)
    new = np.append(True, keys[order[1:]] != keys[order[:-1]])
    return order, np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0)), ~(new & np.append(new[1:], True))


def matching_statistics(texts: list[bytes], least: int) -> np.ndarray:
    """For each position of the joined ``texts``, the length of the longest string from there, within
    its text, that also starts elsewhere.  Lengths below ``least`` may come out as less."""
    raw = np.frombuffer(b"".join(texts), np.uint8)
    if not len(raw):
        return np.zeros(0, np.int64)
    n, place = len(raw), np.arange(len(raw))
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    left = np.repeat(np.cumsum(sizes), sizes) - place
    shown = np.concatenate([raw.astype(np.int64) + 1, np.zeros(CHUNK, np.int64)])
    chunks = np.zeros(n, np.int64)
    for k in range(CHUNK):
        chunks = (chunks << 9) | np.where(left > k, shown[k:k + n], 0)
    # Suffixes are sorted by their first bytes; those that are still equal are sorted on by the
    # rank of what follows, which doubles the number of bytes compared.
    order, start, tied = _grouped(chunks)
    ranks = np.empty(n, np.int64)
    ranks[order] = start
    tied, reach = order[tied], CHUNK
    near = ranks.copy() if reach <= least else np.zeros(n, np.int64)  # equal where a match may be long enough
    while reach < sizes.max() and len(tied):
        behind = np.where(left[tied] > reach, ranks[np.minimum(tied + reach, n - 1)] + 1, 0)
        by, start, still = _grouped(ranks[tied] * (n + 1) + behind)
        tied = tied[by]
        old = ranks[tied]
        first = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), np.arange(len(old)), 0))
        order[old + np.arange(len(old)) - first] = tied
        ranks[tied] = old + start - first
        tied = tied[still]
        reach *= 2
        near = ranks.copy() if reach <= least else near

    before = np.where(np.append(0, left[:-1]) == 1, -1 - place, np.append(0, raw[:-1]))
    before[:1] = -1
    a, b = order[:-1], order[1:]
    ends = (before[a] != before[b]) & (near[a] == near[b])
    a, b = a[ends], b[ends]
    common = np.zeros(len(a), np.int64)
    going = np.arange(len(a))
    chunks = np.append(chunks, np.zeros(1, np.int64))
    at = 0
    while len(going):
        x, y = chunks[np.minimum(a[going] + at, n)], chunks[np.minimum(b[going] + at, n)]
        apart = x ^ y
        # A difference in the k-th of seven bytes leaves the ones before it equal.
        same = np.where(apart == 0, CHUNK, CHUNK - 1 - np.log2(np.maximum(apart, 1).astype(np.float64)).astype(np.int64) // 9)
        common[going] += same
        at += CHUNK
        going = going[(apart == 0) & (np.minimum(left[a[going]], left[b[going]]) > at)]
    common = np.minimum(common, np.minimum(left[a], left[b]))
    sampled = np.zeros(n, np.int64)
    np.maximum.at(sampled, a, common)
    np.maximum.at(sampled, b, common)
    return np.maximum(np.maximum.accumulate(place + sampled) - place, 0)


class Windows:
    """The windows of ``length`` bytes of some texts, joined to stretches that share an anchor and a side of it."""

    def __init__(self, texts: list[bytes], length: int):
        self.joined = b"\0".join(texts)
        raw = np.frombuffer(self.joined, np.uint8)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.firsts = np.cumsum(sizes + 1) - sizes - 1
        counts = np.maximum(sizes - length + 1, 0)
        starts = np.repeat(self.firsts - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))
        if not len(starts):
            self.low = self.high = np.zeros(0, np.int64)
            self.hashes = np.zeros(0, np.uint64)
            return
        grams = range_hashes(VALUES[raw], slice(0, len(raw) - GRAM + 1), slice(GRAM, None))
        keys = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        # The least key of every span: the least of the end of one block and the start of the next.
        span = length - GRAM + 1
        rows = np.full(-(-len(keys) // span) * span, np.uint64((1 << 64) - 1))
        rows[:len(keys)] = keys
        rows = rows.reshape(-1, span)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        anchor = (np.minimum(behind[starts], ahead[starts + span - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        # A window has at least this many bytes before its anchor or behind it.
        side = (length - GRAM) // 2
        before = anchor - starts >= side
        new = np.append(0, np.flatnonzero((np.diff(anchor) != 0) | (np.diff(starts) != 1) | (before[1:] != before[:-1])) + 1)
        self.low, self.high = starts[new], starts[np.append(new[1:], len(starts)) - 1] + 1
        anchor, before = anchor[new], before[new]
        self.hashes = range_hashes(VALUES[raw], anchor - side * before, anchor + GRAM + side * ~before)


class Stretches:
    """The distinct stretches of a block whose anchors are repeated, numbered within their buckets."""

    def __init__(self, texts: list[bytes], length: int, known: np.ndarray, buckets: int):
        self.numbers: dict[bytes, int] = {}
        self.to: list[int] = []
        self.times: list[int] = []
        self.parts = []
        for a, b in slices(texts):
            windows = Windows(texts[a:b], length)
            hit = among(windows.hashes, known)
            which = []
            for low, high, to in zip(windows.low[hit].tolist(), windows.high[hit].tolist(), (windows.hashes[hit] % np.uint64(buckets)).tolist()):
                content = windows.joined[low:high + length - 1]
                k = self.numbers.setdefault(content, len(self.to))
                if k == len(self.to):
                    self.to.append(to)
                    self.times.append(0)
                self.times[k] += 1
                which.append(k)
            self.parts.append((a, b, windows.firsts, windows.low[hit], windows.high[hit], which, len(windows.joined)))
        self.by_bucket: dict[int, list[int]] = {}
        for k, to in enumerate(self.to):
            self.by_bucket.setdefault(to, []).append(k)


def remove_repeats(documents: DataFrame, length: int = 200) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of each document, and the kept bytes as ``kept``.

    A byte of the UTF-8 text goes if it lies in a string of ``length`` bytes that also starts
    anywhere else, in another document or the same one.  Null and empty texts have no bytes.
    """
    if length <= GRAM:
        raise ValueError(f"length must be above {GRAM}")

    def gather(key, table: pa.Table, repeated: pa.Table) -> pa.Table:
        found = Stretches(ordered(table)[1], length, received(repeated), buckets)
        listed, rows = list(found.numbers), []
        for to, which in found.by_bucket.items():
            rows.append((to, key[0].as_py(), np.array([len(listed[k]) for k in which], np.uint32).tobytes(),
                         np.array([found.times[k] > 1 for k in which], np.uint8).tobytes(), b"".join(listed[k] for k in which)))
        kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        return pa.table([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 5, kinds)], names=[c.split()[0] for c in STRETCHES.split(", ")])

    def index(table: pa.Table) -> pa.Table:
        numbers: dict[bytes, int] = {}
        times, asked = [], []
        for sizes, many, text in zip(*(table[c].to_pylist() for c in ("sizes", "many", "text"))):
            which, at = [], 0
            for size, more in zip(np.frombuffer(sizes, np.uint32).tolist(), many):
                k = numbers.setdefault(text[at:at + size], len(times))
                if k == len(times):
                    times.append(0)
                times[k] += 1 + more
                which.append(k)
                at += size
            asked.append(which)
        texts = list(numbers)
        matches, ends = matching_statistics(texts, length), np.cumsum([0, *map(len, texts)]).tolist()
        # A stretch that occurs twice as a whole consists of repeated windows.
        marks = [matches[a:b - length + 1] >= length if n == 1 else np.ones(b - a - length + 1, bool) for a, b, n in zip(ends, ends[1:], times)]
        back = [np.packbits(np.concatenate([marks[k] for k in which])).tobytes() for which in asked]
        return pa.table({"block": table["block"], "bucket": table["bucket"], "data": pa.array(back, pa.binary())})

    def cut(key, table: pa.Table, repeated: pa.Table, answers: pa.Table) -> pa.Table:
        ids, texts = ordered(table)
        found = Stretches(texts, length, received(repeated), buckets)
        listed, marks = list(found.numbers), [None] * len(found.to)
        for to, data in zip(answers["bucket"].to_pylist(), answers["data"].to_pylist()):
            bits, at = np.unpackbits(np.frombuffer(data, np.uint8)).view(bool), 0
            for k in found.by_bucket[to]:
                marks[k] = bits[at:(at := at + len(listed[k]) - length + 1)]
        rows = []
        for a, b, firsts, low, high, which, size in found.parts:
            gone = np.zeros(size + 1, np.int32)
            for start, k in zip(low.tolist(), which):
                hits = np.flatnonzero(marks[k]) + start
                gone[hits] += 1
                gone[hits + length] -= 1
            gone = np.cumsum(gone) > 0
            for k, first in zip(range(a, b), firsts.tolist()):
                text, mark = texts[k], gone[first:first + len(texts[k])]
                removed = int(mark.sum())
                kept = np.frombuffer(text, np.uint8)[~mark].tobytes() if removed else text
                spans = int(mark[:1].sum() + (mark[1:] & ~mark[:-1]).sum())
                rows.append((ids[k], len(text), removed, spans, hashlib.sha256(kept).hexdigest(), kept))
        return pa.table([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 6, [pa.int64()] * 4 + [pa.string(), pa.binary()])],
                        names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    def finish(key, table: pa.Table, both: pa.Table) -> pa.Table:
        answers = both.filter(both["answer"])
        return cut(key, table, both.filter(pc.invert(both["answer"])), answers)

    blocks, buckets = in_blocks(documents)
    buckets *= 8
    repeated = repeated_hashes(blocks, buckets, lambda texts: Windows(texts, length).hashes)
    stretches = blocks.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(gather, STRETCHES)
    answers = stretches.groupBy("bucket").applyInArrow(index, "block int, bucket int, data binary")
    both = repeated.withColumn("answer", F.lit(False)).unionByName(answers.withColumn("answer", F.lit(True)))
    return blocks.groupBy("block").cogroup(both.groupBy("block")).applyInArrow(
        finish, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes of every document that lie in repeated strings of 200 bytes."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).drop("kept")
