"""Mine hard negatives: rows of another label that score nearly as high as a true match.

Scores are exact integer inner products, computed by table look-ups.  For each anchor and
each group of eight dimensions a table holds the sums of all 256 subsets of the anchor's
components.  Candidates are stored as bit planes: one byte says for eight dimensions which
components have a given bit set, so it is the index of their sum.  Adding the looked-up
sums plane by plane, each time doubling what was there, gives the full inner product.

Anchors and candidates are packed into blocks, and every pair of blocks is one unit of
work, so memory does not depend on the number of rows or on how many share a label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrolens.session import materialize

ANCHORS, CANDIDATES = 1 << 12, 1 << 15  # most rows of a block
PLACE_BITS = 15  # the place in a block of candidates, in the low bits of a rank
MOST_TASKS = 1 << 13
LOWEST = np.iinfo(np.int64).min
ANCHOR_BLOCK = "block int, anchor_keys binary, anchor_ids binary, anchor_labels binary, anchors binary, positives binary"
CANDIDATE_BLOCK = "row_keys binary, row_ids binary, row_labels binary, planes binary, n_planes int"


def whole_components(vectors: pa.Array, scale: int) -> np.ndarray:
    """floor(scale * x) of each component as a row of a matrix; rows are filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if np.abs(flat).max(initial=0) >= 1 << 31:
        raise ValueError("scaled components must fit 32 bits")
    out = np.zeros((len(sizes), -(-int(sizes.max(initial=1)) // 8) * 8), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    return out


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Bytes [plane, group of eight dimensions, row]; the last plane holds the signs."""
    n = int(np.abs(vectors).max(initial=0)).bit_length() + 1
    return np.stack([np.packbits((vectors >> k & 1).astype(np.uint8), axis=1).T for k in range(n)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums [group, subset, anchor] of all subsets of eight components each, in the smallest type that holds a plane's total."""
    sums = np.zeros((anchors.shape[1] // 8, 1, len(anchors)), np.int64)
    for k in range(8):  # the first dimension of a group is the highest bit of its byte
        sums = np.stack([sums, sums + anchors.T[k::8, None, :]], axis=2).reshape(len(sums), -1, len(anchors))
    return sums.astype(np.int16 if np.abs(anchors).sum(axis=1).max(initial=0) < 1 << 15 else np.int64)


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products [candidate, anchor] from ``sums`` at the bytes of ``planes``."""
    total = np.zeros((planes.shape[2], sums.shape[2]), np.int64 if sums.itemsize > 2 or len(planes) > 15 else np.int32)
    part, found = np.empty(total.shape, sums.dtype), np.empty(total.shape, sums.dtype)
    for k in range(len(planes) - 1, -1, -1):
        part[:] = 0
        for subsets, bytes_of_group in zip(sums, planes[k]):
            part += np.take(subsets, bytes_of_group, axis=0, out=found, mode="clip")
        total <<= 1
        total += part if k < len(planes) - 1 else -part  # the sign counts negatively
    return total


def best_matches(anchors: dict, rows: dict, most: int) -> Iterator[tuple]:
    """(anchors, rows, scores) of each anchor's ``most`` best rows of its own label, itself left out."""
    place_of = dict(zip(rows["keys"].tolist(), range(len(rows["keys"]))))
    for label in np.intersect1d(anchors["labels"], rows["labels"]):
        mine, places = np.flatnonzero(anchors["labels"] == label), np.flatnonzero(rows["labels"] == label)
        for some in np.array_split(mine, -(-len(mine) // 128)):
            sums = subset_sums(anchors["vectors"][some])
            rank = np.concatenate([scores(sums, rows["planes"][:, :, p]) for p in np.array_split(places, -(-len(places) // 2048))]).astype(np.int64)
            rank = (rank << PLACE_BITS) + ((1 << PLACE_BITS) - 1 - places)[:, None]
            for k, key in enumerate(anchors["keys"][some].tolist()):
                if key in place_of:
                    rank[np.searchsorted(places, place_of[key]), k] = LOWEST
            best = np.partition(rank, -most, axis=0)[-most:] if len(rank) > most else rank
            at, k = np.nonzero(best > LOWEST)
            found = best[at, k]
            yield some[k], (1 << PLACE_BITS) - 1 - (found & (1 << PLACE_BITS) - 1), found >> PLACE_BITS


def near_misses(anchors: dict, rows: dict, most: int, percent: int) -> Iterator[tuple]:
    """(anchors, rows, scores, positives) of the ``most`` best rows of other labels for each positive of an anchor.

    They score between ``percent`` % of the positive's score and that score.
    """
    high = anchors["positives"]
    low = np.where(high >= 0, -(-percent * high // 100), high + 1)  # nothing fits below a negative score
    for start in range(0, len(high), 128):
        some = slice(start, start + 128)
        sums, top = subset_sums(anchors["vectors"][some]), high[some].max(axis=1)
        least = np.where(high[some] >= 0, low[some], np.iinfo(np.int64).max).min(axis=1)
        hits = []
        for at in range(0, len(rows["keys"]), 2048):
            found = scores(sums, rows["planes"][:, :, at:at + 2048])
            place, k = np.nonzero((found >= least) & (found <= top) & (rows["labels"][at:at + 2048, None] != anchors["labels"][some]))
            hits.append(np.stack([k, -found[place, k].astype(np.int64), place + at]))
        k, minus, place = np.concatenate(hits, axis=1)
        order = np.lexsort((place, minus, k))
        k, minus, place = k[order], minus[order], place[order]
        cuts = np.searchsorted(k, np.arange(len(top) + 1))
        for anchor, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a == b:
                continue
            first = a + np.searchsorted(minus[a:b], -high[start + anchor])
            last = np.minimum(a + np.searchsorted(minus[a:b], -low[start + anchor], side="right"), first + most)
            for number, (i, j) in enumerate(zip(first, last)):
                if i < j:
                    yield np.full(j - i, start + anchor), place[i:j], -minus[i:j], np.full(j - i, number)


def unpacked(row: dict) -> tuple[dict, dict]:
    """Anchors and candidates of one pair of blocks as arrays."""
    whole = lambda name: np.frombuffer(row[name], np.int64)
    a = {"keys": whole("anchor_keys"), "ids": whole("anchor_ids"), "labels": whole("anchor_labels")}
    r = {"keys": whole("row_keys"), "ids": whole("row_ids"), "labels": whole("row_labels")}
    vectors = whole("anchors").reshape(len(a["keys"]), -1)
    planes = np.frombuffer(row["planes"], np.uint8).reshape(row["n_planes"], -1, len(r["keys"]))
    groups = min(vectors.shape[1] // 8, planes.shape[1])
    a["vectors"], r["planes"] = vectors[:, :groups * 8], planes[:, :groups]
    a["positives"] = whole("positives").reshape(len(a["keys"]), -1)
    if int(np.abs(a["vectors"]).sum(axis=1).max()) << row["n_planes"] >= 1 << (63 - PLACE_BITS):
        raise ValueError("scores must fit 48 bits")
    return a, r


def candidate_blocks(rows: DataFrame, scale: int) -> DataFrame:
    """``rows`` (row_key, vec_id, label, embedding) in blocks of at most ``CANDIDATES``, each ordered by id."""
    def block(table: pa.Table) -> pa.RecordBatch:
        table = table.sort_by([("vec_id", "ascending"), ("row_key", "ascending")]).combine_chunks()
        planes = bit_planes(whole_components(table["embedding"].chunk(0), scale))
        values = [[table[c].to_numpy().astype(np.int64).tobytes()] for c in ("row_key", "vec_id", "label")] + [[planes.tobytes()]]
        return pa.RecordBatch.from_arrays([*(pa.array(v, pa.binary()) for v in values), pa.array([len(planes)], pa.int32())],
                                          names=[c.split()[0] for c in CANDIDATE_BLOCK.split(", ")])

    def pack(batches):
        waiting, n = [], 0
        for batch in batches:
            for at in range(0, len(batch), CANDIDATES):
                part = batch.slice(at, CANDIDATES)
                if n + len(part) > CANDIDATES:
                    yield block(pa.Table.from_batches(waiting))
                    waiting, n = [], 0
                waiting, n = [*waiting, part], n + len(part)
        if n:
            yield block(pa.Table.from_batches(waiting))
    return rows.mapInArrow(pack, CANDIDATE_BLOCK)


def anchor_blocks(anchors: DataFrame, scale: int, positives: int) -> DataFrame:
    """``anchors`` (block, row_key, vec_id, label, embedding, positives) with a row for each block.

    Each anchor has ``positives`` scores; missing ones are -1, which no candidate fits.
    """
    def pack(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        matches = np.full((len(table), positives), -1, np.int64)
        for row, found in zip(matches, table["positives"].to_pylist()):
            row[:len(found)] = found
        vectors = whole_components(table["embedding"].chunk(0), scale)
        values = [table[c].to_numpy().astype(np.int64) for c in ("row_key", "vec_id", "label")] + [vectors, matches]
        return pa.table([table["block"].slice(0, 1), *(pa.array([v.tobytes()], pa.binary()) for v in values)],
                        names=[c.split()[0] for c in ANCHOR_BLOCK.split(", ")])
    return anchors.groupBy("block").applyInArrow(pack, ANCHOR_BLOCK)


def compared(candidates: DataFrame, anchors: DataFrame, blocks: int, compare) -> DataFrame:
    """Results of ``compare`` for every pair of a block of ``candidates`` and one of ``anchors``.

    Returns anchor_key, anchor_id, row_id, score and positive (0 where ``compare`` gives none).
    """
    names = ["anchor_key", "anchor_id", "row_id", "score", "positive"]

    def run(batches):
        for batch in batches:
            for at in range(len(batch)):
                a, r = unpacked(batch.slice(at, 1).to_pylist()[0])
                for k, place, score, *number in compare(a, r):
                    columns = [a["keys"][k], a["ids"][k], r["ids"][place], score, *(number or [np.zeros(len(k), np.int64)])]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    pairs = candidates.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(anchors, "block")
    tasks = min(MOST_TASKS, max(1, candidates.count() * blocks))
    return pairs.repartition(tasks).mapInArrow(run, ", ".join(f"{n} bigint" for n in names))


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """For each anchor and each of its ``positives`` best matches, the ``negatives`` best rows of other labels.

    ``rows`` has vec_id, label (whole numbers) and embedding; ``is_anchor`` selects the
    anchors by these columns.  A score is the inner product of the vectors' components,
    each floor(``scale`` * x).  Ties go to the smaller vec_id.  A negative scores at least
    ``percent`` % of its positive and no more than that.  Returns anchor_id, positive_id,
    rank, negative_id, positive_score and negative_score.

    Rows with a null in any of the three columns or in a vector, and those with a component
    that is not finite, take no part.  Repeated rows count once; rows that share only an id
    are rows of their own.  Shorter vectors count as filled up with zeros.  Vectors whose scores might not fit
    48 bits raise an error.  Without anchors the result is empty.
    """
    spark = rows.sparkSession
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = (rows.select("vec_id", "label", "embedding").where("vec_id is not null and label is not null and embedding is not null")
              .where(finite).distinct().withColumn("row_key", F.xxhash64("vec_id", "label", "embedding")))
    candidates = materialize(candidate_blocks(usable, scale), spark, "candidate-blocks")
    anchors = materialize(usable.where(is_anchor), spark, "anchors")
    blocks = -(-anchors.count() // ANCHORS) or 1
    anchors = anchors.withColumn("block", F.pmod("row_key", F.lit(blocks)).cast("int"))
    best = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("score").desc(), "row_id"))

    plain = anchor_blocks(anchors.withColumn("positives", F.array().cast("array<bigint>")), scale, positives)
    matches = compared(candidates, materialize(plain, spark, "anchor-blocks"), blocks, lambda a, r: best_matches(a, r, positives))
    matches = materialize(matches.withColumn("match", best("anchor_key") - 1).where(F.col("match") < positives)
                          .select("anchor_key", F.col("match").cast("bigint").alias("positive"), F.col("row_id").alias("positive_id"),
                                  F.col("score").alias("positive_score")), spark, "anchor-positives")
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("positive", "positive_score"))), lambda m: m["positive_score"])
    scored = anchors.join(matches.groupBy(F.col("anchor_key").alias("row_key")).agg(in_order.alias("positives")), "row_key")
    misses = compared(candidates, materialize(anchor_blocks(scored, scale, positives), spark, "anchor-blocks"), blocks,
                      lambda a, r: near_misses(a, r, negatives, percent))
    return (misses.withColumn("rank", best("anchor_key", "positive")).where(F.col("rank") <= negatives).join(matches, ["anchor_key", "positive"])
            .select("anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
