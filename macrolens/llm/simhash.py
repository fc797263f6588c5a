"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint is cut into five segments that form a ring.  If two fingerprints differ in
at most d bits, then from some segment on every chain of l consecutive segments differs
in at most l * d / 5 bits.  With d = 4 that segment is equal in both, and the next one
differs in one bit at most: these two pick the candidates, longer chains thin them out,
and only then all 64 bits are compared.  Documents with equal fingerprints are one node.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolens.llm.graph import components, join_roots
from macrolens.llm.identity import keyed, row_key
from macrolens.session import materialize, read_table

SEGMENTS = (13, 13, 13, 13, 12)
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
MOST_PAIRS = 1 << 21


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle, len(words)) - 1:].tolist()
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in zip(first, last)), "<u8", len(last))
    counts = sum(np.unpackbits(hashes[k:k + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
                 for k in range(0, len(hashes), 65_536))
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id and fingerprint (as a signed bigint) of each document."""
    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))
    return documents.select("doc_id", of("text").alias("fingerprint"))


def linked(prints: np.ndarray, segment: int, distance: int) -> np.ndarray:
    """For each fingerprint the position of a companion it is linked to through candidates of one segment.

    Positions refer to ``prints``.  All pairs that agree in ``segment`` and pass every chain
    from there are compared; what returns is a tree for each group that they connect.
    """
    ring = [*SEGMENTS[segment:], *SEGMENTS[:segment]]
    turn = np.uint64(sum(SEGMENTS[:segment]))
    turned = prints if not segment else (prints << turn) | (prints >> (np.uint64(64) - turn))
    order = np.argsort(turned, kind="stable")
    turned = turned[order]
    reach = np.cumsum(ring)
    budgets = [(np.uint64(64 - reach[k]), (k + 1) * distance // len(ring)) for k in range(len(ring))]
    keys = turned >> budgets[1][0]
    parent, here = np.arange(len(prints)), np.arange(len(prints))
    free = budgets[1][1]
    for bit in [None, *range(ring[1])] if free else [None]:
        if bit is None:  # the second segments are equal too: each row with those behind it
            rows, low, high = here, here + 1, np.searchsorted(keys, keys, "right")
        else:
            rows = np.flatnonzero((keys >> np.uint64(bit)) & np.uint64(1) == 0)
            other = keys[rows] | np.uint64(1 << bit)
            low, high = np.searchsorted(keys, other, "left"), np.searchsorted(keys, other, "right")
        some = high > low
        rows, low, high = rows[some], low[some], high[some]
        sizes = high - low
        while len(rows):
            take = max(1, int(np.searchsorted(np.cumsum(sizes), MOST_PAIRS, "right")))
            n = np.minimum(sizes[:take], MOST_PAIRS)
            a = np.repeat(rows[:take], n)
            b = np.repeat(low[:take] - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
            low[:take] += n
            sizes[:take] -= n
            rest = slice(take if not sizes[take - 1] else take - 1, None)
            rows, low, sizes = rows[rest], low[rest], sizes[rest]
            apart = turned[a] ^ turned[b]
            near = np.ones(len(a), bool)
            for shift, most in budgets[1:]:
                a, b, apart = a[near], b[near], apart[near]
                near = np.bitwise_count(apart >> shift) <= most
            parent = join_roots(parent, a[near], b[near])
    out = np.empty(len(prints), np.int64)
    out[order] = order[parent]
    return out


def links(nodes: DataFrame, distance: int = 4, part_size: int = 100_000) -> DataFrame:
    """Edges (a, b) that connect all nodes whose fingerprints differ in at most ``distance`` bits.

    ``nodes`` has a row for each distinct fingerprint: node, fingerprint.  Fingerprints that
    agree in the first bits of a segment are compared together, about ``part_size`` at a time;
    a part that is much larger is cut into blocks, and each pair of blocks is a task.
    """
    if not 0 <= distance < len(SEGMENTS):
        raise ValueError(f"distance must be below {len(SEGMENTS)}, so that one segment is equal")
    fine = min(min(SEGMENTS), max(0, (nodes.count() // part_size)).bit_length())
    starts = np.cumsum((0, *SEGMENTS)).tolist()
    part = lambda k: F.lit(k << 12) + (F.shiftrightunsigned(F.shiftleft("fingerprint", starts[k]), 64 - fine) if fine else F.lit(0)).cast("int")
    dealt = nodes.withColumn("part", F.explode(F.array(*(part(k) for k in range(len(SEGMENTS))))))
    # At most 5 * 2**12 parts, so their counts are small at any size of the corpus.
    blocks = dealt.groupBy("part").agg(F.ceil(F.count("*") / (4 * part_size)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    units = (dealt.join(F.broadcast(blocks), "part").withColumns({"own": own, "other": other})
             .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}))

    def link(table: pa.Table) -> pa.Table:
        ids, prints = table["node"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
        to = linked(prints, table["part"][0].as_py() >> 12, distance)
        moved = to != np.arange(len(to))
        return pa.table({"a": ids[moved], "b": ids[to[moved]]})

    return units.select("part", "low", "high", "node", "fingerprint").groupBy("part", "low", "high").applyInArrow(link, "a bigint, b bigint")


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of each row of ``documents``.

    ``component_id`` is the smallest doc_id that links lead to.  Texts that are null, empty or
    white space have fingerprint 0 and are linked like others.  Rows that share an id are
    linked; a row without id links nothing, and its component_id is that of documents with
    the same fingerprint, or null.
    """
    spark = documents.sparkSession
    marked = materialize(fingerprints(documents, shingle), spark, "fingerprints")
    nodes = materialize(marked.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")), spark, "fingerprint-nodes")
    roots = components(links(nodes, distance))
    named = nodes.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    return marked.join(named, "fingerprint", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, also where ids are null or repeated and rows stand twice."""
    key = next(name for k in range(len(documents.columns) + 1) if (name := f"row_key_{k}") not in documents.columns)
    first = near_duplicates(keyed(documents)).where("doc_id = component_id").select(F.col("doc_id").alias(key))
    # Copies of a row have the same key, by which a large join has already dealt the rows.
    return documents.withColumn(key, row_key()).join(first, key, "left_semi").dropDuplicates([key, "doc_id", "text"]).drop(key)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
