"""Count what conversations with equal beginnings have in common.

Every distinct sequence of first turns is a node of a prefix trie.  Distinct conversations
are sorted by their turns and cut into shards, so that each shard is a stretch of the trie
in depth-first order.  A shard is written as balanced parentheses: a node opens, its
children follow, and it closes.  The nesting depth after each parenthesis (the excess),
with its minimum over blocks, blocks of blocks and so on, tells where a node closes.  What
lies between is its subtree: leaves are counted there as pairs ``()``, and members and
savings are differences of running sums.

Only nodes on the first and the last path of a shard can continue in another one.  Those
spines are few; they are merged by a hash of their turns and summed up once more.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolens.session import materialize

SHARD_TURNS = 1 << 20
FAN_OUT = 8  # blocks joined at each level above the excess values
NO_ENDS = hashlib.sha256(b"").hexdigest()
NODE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
        "saved_tokens bigint, ends_sha256 string")
SHARD_NODE = NODE + ", chars bigint, node_key binary, parent_key binary"


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Where the parentheses at ``opens`` close: the next place with less excess than before them."""
    levels = [excess]
    while len(levels[-1]) > FAN_OUT:
        last = levels[-1]
        levels.append(np.minimum.reduceat(last, np.arange(0, len(last), FAN_OUT)))
    start = np.cumsum([0, *map(len, levels)])
    lowest, target, out = np.concatenate(levels), excess[opens] - 1, np.empty_like(opens)
    who, at, level = np.arange(len(opens)), opens + 1, np.zeros(len(opens), np.int64)
    while len(who):
        inside = lowest[start[level] + at] <= target[who]
        done = inside & (level == 0)
        out[who[done]] = at[done]
        down, up = inside & ~done, ~inside & ((at + 1) % FAN_OUT == 0)
        at = np.where(down, at * FAN_OUT, np.where(up, (at + 1) // FAN_OUT, np.where(inside, at, at + 1)))
        level = level - down + up
        who, at, level = who[~done], at[~done], level[~done]
    return out


def range_minima(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of values[first..last], both included, for each pair."""
    out, span = np.empty(len(first), values.dtype), 1
    while True:  # ``values`` holds minima over ``span`` places
        width = last - first + 1
        fits = (width >= span) & (width < 2 * span)
        out[fits] = np.minimum(values[first[fits]], values[last[fits] - span + 1])
        if width.max(initial=0) < 2 * span:
            return out
        values, span = np.minimum(values[:-span], values[span:]), 2 * span


def common_turns(turns: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many first turns each path shares with the one before it; -1 for the first path."""
    shorter = np.minimum(sizes[1:], sizes[:-1])
    pair, offset = np.repeat(np.arange(len(shorter)), shorter), np.arange(shorter.sum()) - np.repeat(np.cumsum(shorter) - shorter, shorter)
    differs = (turns[starts[pair] + offset] != turns[starts[pair + 1] + offset]).any(axis=1)
    common = shorter.copy()
    np.minimum.at(common, pair[differs], offset[differs])
    return np.concatenate([[-1], common])


def prefix_keys(turns: np.ndarray) -> list[bytes]:
    """A key for each beginning of a path, the empty one first."""
    keys = [b""]
    for turn in turns:
        keys.append(hashlib.blake2b(keys[-1] + turn.tobytes(), digest_size=16).digest())
    return keys


def shard_nodes(table: pa.Table) -> pa.Table:
    """All nodes of one shard, given its sorted, distinct paths with their members.

    Spine nodes have a node_key; their counts are those of the shard and leave out spine
    nodes.  All others are final, but children of the spine name their parent by parent_key.
    """
    table = table.combine_chunks()
    path, chars = table["path"].chunk(0), table["chars"].chunk(0).flatten().to_numpy().astype(np.int64)
    turns, sizes = path.flatten().to_numpy().reshape(-1, 2), np.diff(path.offsets.to_numpy()).astype(np.int64) // 2
    starts = np.cumsum(sizes) - sizes
    common = common_turns(turns, starts, sizes)

    opened, closed = sizes - common, np.append(sizes[:-1] - common[1:], sizes[-1] + 1)
    parentheses = np.repeat(np.tile([1, -1], len(sizes)), np.stack([opened, closed], axis=1).ravel())
    excess, opens = np.cumsum(parentheses), np.flatnonzero(parentheses > 0)
    closes = find_close(excess, opens)
    n = len(opens)
    node, depth = np.arange(n), excess[opens] - 1
    end, of_path = node + (closes - opens + 1) // 2, np.repeat(np.arange(len(sizes)), opened)

    def total(amounts: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(amounts)])
        return sums[end] - sums[node]

    by_depth = np.sort(depth * n + node)  # a parent is the last node before its child that is one turn shorter
    parent = np.where(depth > 0, by_depth[np.searchsorted(by_depth, (depth - 1) * n + node) - 1] % n, -1)
    on_first, on_last = node <= sizes[0], end == n
    spine = on_first | on_last
    ends_here, members = np.zeros(n, bool), np.zeros(n, np.int64)
    ends_here[np.cumsum(opened) - 1] = True
    members[ends_here] = table["n_convs"].to_numpy()
    n_convs = total(members)
    characters = np.append(chars, 0)[np.where(depth > 0, starts[of_path] + depth - 1, len(chars))]
    smallest = range_minima(table["conv_id"].to_numpy(), of_path, of_path[end - 1])

    first, last = prefix_keys(turns[:sizes[0]]), prefix_keys(turns[starts[-1]:])
    key_of = {v: (first if on_first[v] else last)[depth[v]] for v in np.flatnonzero(spine).tolist()}
    kinds = {"conv_id": smallest, "depth": depth, "parent_conv_id": pa.array(smallest[parent], mask=depth == 0), "n_convs": n_convs,
             "n_children": np.bincount(parent[(depth > 0) & ~spine], minlength=n), "n_leaves": total((closes == opens + 1) & ~spine),
             "saved_tokens": total(np.where(spine, 0, (n_convs - 1) * characters)),
             "ends_sha256": table["ends_sha256"].take(pa.array(of_path, mask=~ends_here)), "chars": characters,
             "node_key": pa.array(map(key_of.get, node.tolist()), pa.binary()),
             "parent_key": pa.array(map(key_of.get, parent.tolist()), pa.binary())}
    return pa.table(kinds)


def merged_spines(table: pa.Table) -> pa.Table:
    """Final counts of the spine nodes, given the sums over all shards that hold each."""
    keys, parent_keys = table["node_key"].to_pylist(), table["parent_key"].to_pylist()
    place = dict(zip(keys, range(len(keys))))
    parent = np.array([place.get(k, -1) for k in parent_keys])
    value = {c: table[c].to_numpy().copy() for c in ("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "chars")}
    value["n_children"] += np.bincount(parent[parent >= 0], minlength=len(keys))
    own = np.stack([value["n_children"] == 0, (value["n_convs"] - 1) * value["chars"]]).astype(np.int64)
    order = np.argsort(-value["depth"], kind="stable")
    for some in np.split(order, np.flatnonzero(np.diff(value["depth"][order])) + 1):  # deepest first
        some = some[parent[some] >= 0]
        np.add.at(own, (slice(None), parent[some]), own[:, some])
    columns = [value["conv_id"], value["depth"], pa.array(value["conv_id"][parent], mask=parent < 0), value["n_convs"], value["n_children"],
               value["n_leaves"] + own[0], value["saved_tokens"] + own[1], table["ends_sha256"], table["node_key"]]
    return pa.table(columns, names=[c.split()[0] for c in NODE.split(", ")] + ["node_key"])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """conv_id, path (two hashes for each turn, in order) and chars (code points of each text)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    one = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", F.xxhash64(role, text).alias("a"),
                   F.xxhash64(text, role, F.lit(1)).alias("b"), F.length(text).alias("chars"))
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), one.alias("one"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")), allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("one")).alias("turns"))
    return ordered.select("conv_id", F.flatten(F.transform("turns", lambda t: F.array(t["a"], t["b"]))).alias("path"),
                          F.transform("turns", lambda t: t["chars"]).alias("chars"))


def conversations_by_path(paths: DataFrame) -> DataFrame:
    """For each distinct path its smallest conv_id, n_convs and the hash of all its conv_ids.

    Ids are joined to texts of at most 1024 before they move, and hashed as they arrive, so
    even a path that most conversations share needs little memory.
    """
    keys = F.xxhash64("path").alias("a"), F.xxhash64(F.lit(1), "path").alias("b")
    parts = (paths.groupBy(*keys, F.shiftright("conv_id", 10).alias("part"))
             .agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
             .select("a", "b", "part", F.get("ids", F.lit(0)).alias("smallest"), F.size("ids").alias("n"),
                     F.concat_ws(",", F.transform("ids", lambda i: i.cast("string"))).alias("ids"))
             .repartition("a", "b").sortWithinPartitions("a", "b", "part"))

    def digest(batches):
        now, digested = None, None
        for batch in batches:
            done = []
            for a, b, smallest, n, ids in zip(*(batch[c].to_pylist() for c in ("a", "b", "smallest", "n", "ids"))):
                if (a, b) == now:
                    digested.update(b"," + ids.encode())
                    count += n
                    continue
                if now:
                    done.append((least, count, digested.hexdigest()))
                now, least, count, digested = (a, b), smallest, n, hashlib.sha256(ids.encode())
            yield members(done)
        if now:
            yield members([(least, count, digested.hexdigest())])

    def members(rows):
        return pa.RecordBatch.from_pylist([dict(zip(("conv_id", "n_convs", "ends_sha256"), r)) for r in rows],
                                          pa.schema([("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends_sha256", pa.string())]))
    return parts.mapInArrow(digest, "conv_id bigint, n_convs bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """A row for each distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by number, null first; turns of one number go by a hash of what they
    say.  Null roles and texts count as empty, rows without conv_id as no conversation.
    ``conversations`` may name further conv_ids, those without turns.  Returns conv_id (the
    smallest member), depth (turns), parent_conv_id (of the beginning that is one turn
    shorter), n_convs (members), n_children, n_leaves (ends of paths below it, itself
    included), saved_tokens (code points that need no second pass if each distinct beginning
    is computed once) and ends_sha256 (of the ids of conversations that end there).  Without
    conversations there is no row.  Beginnings are compared by 128-bit hashes.  A
    conversation is handled as a whole, with some 40 bytes a turn.
    """
    spark = turns.sparkSession
    paths = materialize(conversation_paths(turns, conversations), spark, "conversation-paths")
    distinct = materialize(paths.join(conversations_by_path(paths), "conv_id"), spark, "distinct-paths")
    shards = 1 + (distinct.agg(F.sum(F.size("chars") + 1)).first()[0] or 0) // shard_turns

    def build(batches):
        batches = [b for b in batches if len(b)]
        if batches:
            yield from shard_nodes(pa.Table.from_batches(batches)).to_batches(1 << 16)

    nodes = materialize(distinct.repartitionByRange(shards, "path").sortWithinPartitions("path").mapInArrow(build, SHARD_NODE), spark, "trie-shards")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    same = [F.max(c).alias(c) for c in ("depth", "chars", "parent_key", "ends_sha256")]
    spines = nodes.where("node_key is not null").groupBy("node_key").agg(F.min("conv_id").alias("conv_id"), *same, *sums)
    spines = materialize(spines.groupBy().applyInArrow(merged_spines, NODE + ", node_key binary"), spark, "trie-spines")
    above = spines.select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("above"))
    others = nodes.where("node_key is null").join(above, "parent_key", "left").withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id"))
    columns = [c.split()[0] for c in NODE.split(", ")]
    return others.select(*columns).unionByName(spines.select(*columns)).fillna(NO_ENDS, "ends_sha256")
