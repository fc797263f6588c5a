"""Pack documents into training sequences of bounded length with almost no padding.

Documents are cut into whole sequences and one remainder each.  The remainders are
dealt into random groups of bounded size, and each group is packed by itself: longest
piece first, into the first sequence with room, which a tournament tree over the free
room of all sequences finds in a logarithmic number of steps.  What room is left is
then filled by cutting the pieces of the emptiest sequences, and the last sequence of a
group is cut into powers of two, lengths that need no padding.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolens.llm.tokens import encoder, sliced
from macrolens.session import read_table

PIECE = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
         "sequence_id bigint, offset bigint, ids binary")


def first_fit_decreasing(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Items of each bin: every item, longest first, goes to the first bin with room for it."""
    leaves = 1 << max(0, (len(lengths) - 1).bit_length())
    room = [size] * (2 * leaves)  # an inner node holds the most room of any bin below it
    bins: list[list[int]] = []
    for item in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            node += room[node] < need
        if node - leaves == len(bins):
            bins.append([])
        bins[node - leaves].append(item)
        room[node] -= need
        while node > 1:
            node //= 2
            best = max(room[2 * node], room[2 * node + 1])
            if room[node] == best:
                break
            room[node] = best
    return bins


def fill_gaps(lengths: np.ndarray, bins: list[list[int]], size: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (item, from, to) without gaps, from bins that may have some.

    The emptiest bins are taken apart to fill the others; the last partly filled
    sequence becomes several whose lengths are powers of two.
    """
    full = [[(i, 0, int(lengths[i])) for i in items] for items in bins]
    used = [sum(b - a for _, a, b in x) for x in full]
    order = sorted(range(len(full)), key=lambda k: -used[k])
    lo, hi = 0, len(order) - 1
    while lo < hi:
        keep, give = order[lo], order[hi]
        gap = size - used[keep]
        if not gap:
            lo += 1
        elif not used[give]:
            hi -= 1
        else:
            item, a, b = full[give].pop()
            take = min(gap, b - a)
            full[keep].append((item, a, a + take))
            if a + take < b:
                full[give].append((item, a + take, b))
            used[keep], used[give] = used[keep] + take, used[give] - take
    out = [x for k, x in enumerate(full) if used[k] == size]
    for x in (x for k, x in enumerate(full) if 0 < used[k] < size):
        left = sum(b - a for _, a, b in x)
        while left:
            part, want = [], 1 << (left.bit_length() - 1)
            left -= want
            while want:
                item, a, b = x.pop()
                take = min(want, b - a)
                part.append((item, a, a + take))
                if a + take < b:
                    x.append((item, a + take, b))
                want -= take
            out.append(part)
    return out


def pack_documents(documents: DataFrame, tokenizer: str, size: int = 2048, group_docs: int = 8192, group_bytes: int = 64 << 20,
                   end_id: int = 1, byte_level: bool = False, seed: int = 0) -> DataFrame:
    """Pack the texts of ``documents`` (doc_id, text) into sequences of at most ``size`` ids.

    Returns a row for each piece: doc_id, start (ids of its document before it), length,
    ids_crc32, doc_tokens, sequence_id, offset (place in the sequence) and ids (little-endian
    unsigned 32-bit).  A null or empty text is one end id.  An empty table gives no row;
    rows that share an id are packed as documents of their own.  A group gets about
    ``group_docs`` documents or ``group_bytes`` of text, whichever is less, whatever the
    number and length of the documents.
    """
    def cut(batches):
        codec = encoder(tokenizer, byte_level, 16)
        for batch in batches:
            for part in sliced(batch, "text"):
                counts, ids = codec.encode(part["text"])
                ends = np.cumsum(counts + 1)
                every = np.full(int(ends[-1]), end_id, "<u2")
                every[np.delete(np.arange(len(every)), ends - 1)] = ids
                pieces = -(-(counts + 1) // size)
                doc = np.repeat(np.arange(len(counts)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
                length = np.minimum(size, (counts + 1)[doc] - start)
                at = (ends - counts - 1)[doc] + start
                raw = memoryview(np.ascontiguousarray(every)).cast("B")
                data = [bytes(raw[2 * a:2 * (a + n)]) for a, n in zip(at.tolist(), length.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(doc)), pa.array(start), pa.array(length), pa.array((counts + 1)[doc]),
                     pa.array(data, pa.binary())], names=["doc_id", "start", "length", "doc_tokens", "data"])

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("data", "ascending")])
        lengths = table["length"].to_numpy()
        group = table["pack_group"][0].as_py()
        docs, starts, totals, data = (table[c].to_pylist() for c in ("doc_id", "start", "doc_tokens", "data"))
        whole = np.flatnonzero(lengths == size)
        rest = np.flatnonzero(lengths < size)
        sequences = [[(int(i), 0, size)] for i in whole]
        packed = fill_gaps(lengths[rest], first_fit_decreasing(lengths[rest], size), size) if len(rest) else []
        sequences += [[(int(rest[i]), a, b) for i, a, b in x] for x in packed]
        rows = []
        for k, sequence in enumerate(sequences):
            offset = 0
            for i, a, b in sequence:
                ids = np.frombuffer(data[i], "<u2")[a:b].astype("<u4").tobytes()
                rows.append((docs[i], starts[i] + a, b - a, zlib.crc32(ids), totals[i], (group << 32) + k, offset, ids))
                offset += b - a
        names = [c.split()[0] for c in PIECE.split(", ")]
        kinds = [pa.int64()] * 7 + [pa.binary()]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    docs = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    total = docs.agg(F.count("*").alias("docs"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    groups = max(1, -(-total.docs // group_docs), -(-total.bytes // group_bytes))
    pieces = docs.mapInArrow(cut, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, data binary")
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "start", F.crc32("data"), F.lit(seed)), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInArrow(pack, PIECE)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 ids and describe each piece."""
    return pack_table(read_table(spark, sf_dir, "documents")).drop("ids")


def pack_table(documents: DataFrame) -> DataFrame:
    """The pieces of ``documents`` with their ids."""
    return pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
