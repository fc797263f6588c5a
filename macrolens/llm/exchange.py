"""Compare hashes of positions across a whole corpus without a row for each.

Documents are dealt into blocks of a few megabytes.  Each block sends the distinct hashes
it holds to buckets as packed arrays; a bucket sees all blocks' hashes of its range and
answers each block.  A hash that occurs in very many documents is sent once per block.
The blocks' texts are shuffled once and read again for every pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
BUCKET_BYTES = 16 << 20
MESSAGE = "bucket int, block int, data binary"

#: Random odd numbers for polynomial hashes modulo 2**64, and a value for each byte.
_random = np.random.default_rng(20)
BASE = int(_random.integers(1 << 62) * 4 + 3)
VALUES = _random.integers(1 << 63, size=256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


class Powers:
    """Powers of ``BASE`` and of its inverse, as many as were asked for so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << n.bit_length()
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
                steps = np.full(size, base & (1 << 64) - 1, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up[:n], cls.down[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """``x`` (unsigned 64-bit) with every bit spread over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """A hash of values[a:b] for each a, b of ``starts`` and ``ends``; equal content hashes equally."""
    up, down = Powers.of(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], dtype=np.uint64, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def in_blocks(documents: DataFrame) -> tuple[DataFrame, int]:
    """doc_id, text and block of each document, and the number of buckets for the corpus."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text",
                            F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block")), 1 + size // BUCKET_BYTES


def ordered(table: pa.Table) -> tuple[np.ndarray, list[bytes]]:
    """Ids and texts (as UTF-8) of a block, in the order that every pass uses."""
    table = table.select(["doc_id", "text"]).sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return table["doc_id"].to_pylist(), [t.encode() if t else b"" for t in table["text"].to_pylist()]


def slices(texts: list[bytes], most_bytes: int = 1 << 20):
    """Ranges of texts of about ``most_bytes`` together; a longer text stands alone."""
    sizes = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts))) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
    return [(a, b) for a, b in zip(cuts, cuts[1:]) if a < b]


def messages(block: int, hashes: np.ndarray, buckets: int, extra: np.ndarray | None = None) -> pa.Table:
    """Rows that bring each of ``hashes`` to its bucket, with a value of ``extra`` behind all hashes."""
    to = (hashes % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(to, kind="stable")
    cuts = np.searchsorted(to[order], np.arange(buckets + 1)).tolist()
    rows = [(k, order[a:b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
    data = [hashes[o].tobytes() + (extra[o].tobytes() if extra is not None else b"") for _, o in rows]
    return pa.table({"bucket": pa.array([k for k, _ in rows], pa.int32()), "block": pa.array([block] * len(rows), pa.int32()),
                     "data": pa.array(data, pa.binary())})


def received(table: pa.Table) -> np.ndarray:
    """All hashes that came back to a block, sorted."""
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(d, np.uint64) for d in table["data"].to_pylist())]))


def among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each hash is one of ``known``, which is sorted."""
    if not len(known):
        return np.zeros(len(hashes), bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def repeated_hashes(blocks: DataFrame, buckets: int, hashes_of) -> DataFrame:
    """Messages that tell each block which of its hashes occur more than once in the corpus.

    ``hashes_of`` gives the hashes of a list of texts.  They have 64 bits, and equal hashes
    count as equal contents unless the caller compares those afterwards.
    """
    def send(table: pa.Table) -> pa.Table:
        _, texts = ordered(table)
        found = np.concatenate([np.zeros(0, np.uint64), *(hashes_of(texts[a:b]) for a, b in slices(texts))])
        found, times = np.unique(found, return_counts=True)
        return messages(table["block"][0].as_py(), found, buckets, (times > 1).astype(np.uint8))

    def answer(table: pa.Table) -> pa.Table:
        parts = [(np.frombuffer(d, np.uint64, len(d) // 9), np.frombuffer(d, np.uint8, len(d) // 9, len(d) // 9 * 8)) for d in table["data"].to_pylist()]
        every = np.concatenate([h for h, _ in parts] + [h[m > 0] for h, m in parts])
        every.sort()
        twice = np.unique(every[1:][every[1:] == every[:-1]])
        back = [h[among(h, twice)].tobytes() for h, _ in parts]
        return pa.table({"bucket": table["bucket"], "block": table["block"], "data": pa.array(back, pa.binary())})

    return blocks.groupBy("block").applyInArrow(send, MESSAGE).groupBy("bucket").applyInArrow(answer, MESSAGE)
