"""Remove passages of words that already occur earlier in the corpus.

A difference cover is a set of residues modulo a period such that any two positions reach
a pair of them by the same small step.  So it is enough to hash short windows at cover
positions: two equal long windows share an aligned anchor, wherever they begin.  Windows
around anchors that occur more than once are then extended to full length and compared by
64-bit hashes of their words.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from macrolens.llm.exchange import (MESSAGE, VALUES, among, in_blocks, messages, ordered, range_hashes, received, repeated_hashes, slices)
from macrolens.session import read_table

#: {0, 1, 3, 9} covers all differences modulo 13: any two positions meet within 12 steps.
PERIOD, COVER = 13, (0, 1, 3, 9)
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True


class Words:
    """The words of some texts: a hash for each, and where its text begins and ends."""

    def __init__(self, texts: list[bytes]):
        raw = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
        space = SPACE[raw]
        starts, ends = np.flatnonzero(space[:-1] & ~space[1:]) + 1, np.flatnonzero(~space[:-1] & space[1:]) + 1
        self.hashes = range_hashes(VALUES[raw], starts, ends)
        borders = np.cumsum([1, *(len(t) + 1 for t in texts)])
        self.firsts = np.searchsorted(starts, borders)
        self.counts = np.diff(self.firsts)
        text = np.repeat(np.arange(len(texts)), self.counts)
        self.place = np.arange(len(starts)) - self.firsts[text]
        self.left = self.counts[text] - self.place
        self.text = text

    def windows(self, size: int, at: np.ndarray) -> np.ndarray:
        """Hashes of the ``size`` words from each position of ``at``."""
        return range_hashes(self.hashes, at, at + size)


def mark_repeats(documents: DataFrame, window: int = 20) -> DataFrame:
    """doc_id, n_words, n_removed and kept_sha256 of each document, and the kept words as ``kept`` (binary).

    A word goes if it lies in a run of ``window`` words that also starts earlier: in a document
    with a smaller id, or before in the same one.  Documents that share an id come in the order
    of their texts.  Null and empty texts have no words.
    """
    short = window - PERIOD + 1
    if short < 2:
        raise ValueError(f"window must be above {PERIOD}")
    cover = np.isin(np.arange(PERIOD), COVER)

    def anchors(words: Words) -> np.ndarray:
        return np.flatnonzero(cover[words.place % PERIOD] & (words.left >= short))

    def anchor_hashes(texts: list[bytes]) -> np.ndarray:
        words = Words(texts)
        return words.windows(short, anchors(words))

    def extend(key, table: pa.Table, repeated: pa.Table) -> pa.Table:
        ids, texts = ordered(table)
        known, hashes, owners = received(repeated), [], []
        for a, b in slices(texts):
            words = Words(texts[a:b])
            at = anchors(words)
            at = at[among(words.windows(short, at), known)]
            # A window holds the anchor if it starts at most window - short words before it.
            near = np.zeros(len(words.place) + 1, np.int32)
            np.add.at(near, at - np.minimum(window - short, words.place[at]), 1)
            np.add.at(near, at + 1, -1)
            full = np.flatnonzero((np.cumsum(near[:-1]) > 0) & (words.left >= window))
            hashes.append(words.windows(window, full))
            owners.append(words.text[full] + a)
        if not hashes:
            return messages(0, np.zeros(0, np.uint64), buckets)
        found, first = np.unique(np.concatenate(hashes), return_index=True)
        owner = np.array([-(1 << 63) if i is None else i for i in ids], np.int64)[np.concatenate(owners)[first]]
        return messages(key[0].as_py(), found, buckets, owner)

    def earlier(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(d, np.uint64).reshape(2, -1) for d in table["data"].to_pylist()]
        every, owner = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]).view(np.int64)
        order = np.lexsort((owner, every))
        again = np.zeros(len(every), bool)
        again[order[1:]] = every[order[1:]] == every[order[:-1]]
        cuts = np.cumsum([p.shape[1] for p in parts])[:-1]
        back = [p[0][m].tobytes() for p, m in zip(parts, np.split(again, cuts))]
        return pa.table({"bucket": table["bucket"], "block": table["block"], "data": pa.array(back, pa.binary())})

    def cut(key, table: pa.Table, repeated: pa.Table) -> pa.Table:
        ids, texts = ordered(table)
        known, rows = received(repeated), []
        parts = [(a, b, Words(texts[a:b])) for a, b in slices(texts)]
        full = [np.flatnonzero(w.left >= window) for _, _, w in parts]
        hashes = np.concatenate([np.zeros(0, np.uint64), *(w.windows(window, f) for (_, _, w), f in zip(parts, full))])
        order = np.argsort(hashes, kind="stable")
        again = among(hashes, known)
        again[order[1:]] |= hashes[order[1:]] == hashes[order[:-1]]
        done = 0
        for (a, b, words), at in zip(parts, full):
            gone = np.zeros(len(words.place) + 1, np.int32)
            at = at[again[done:(done := done + len(at))]]
            gone[at] += 1
            gone[at + window] -= 1
            gone = np.cumsum(gone[:-1]) > 0
            for k in range(b - a):
                listed, mark = texts[a + k].split(), gone[words.firsts[k]:words.firsts[k + 1]]
                kept = b" ".join(listed if not mark.any() else [w for w, m in zip(listed, mark.tolist()) if not m])
                rows.append((ids[a + k], len(listed), int(mark.sum()), hashlib.sha256(kept).hexdigest(), kept))
        return pa.table([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 5, [pa.int64()] * 3 + [pa.string(), pa.binary()])],
                        names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    blocks, buckets = in_blocks(documents)
    of_block = blocks.groupBy("block")
    repeated = repeated_hashes(blocks, buckets, anchor_hashes)
    found = of_block.cogroup(repeated.groupBy("block")).applyInArrow(extend, MESSAGE)
    later = found.groupBy("bucket").applyInArrow(earlier, MESSAGE)
    return blocks.groupBy("block").cogroup(later.groupBy("block")).applyInArrow(
        cut, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept binary")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that repeat an earlier run of twenty words."""
    return mark_repeats(read_table(spark, sf_dir, "documents")).drop("kept")
