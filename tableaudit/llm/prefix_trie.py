"""Prefix trie of conversations: every shared beginning once, with what caching it would save.

Conversations are sorted by their turns and cut into shards of neighbours. A beginning that
lies on both sides of a cut is a beginning of the cut's path too, so the trie of those few
paths - the skeleton - tells which nodes need more than one shard. Every shard finishes all
its other nodes by itself, in one pass; the parts of skeleton nodes are added up afterwards.

Turns are compared by keys: 128 bits of a hash of role and text, and the length of the text.
A conversation is the string of its turns' keys, so texts are hashed once and never sorted or
gathered.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from tableaudit.functions.session import durable

#: Bytes of a turn's key: 16 of the hash, 4 of the length.
KEY = 20
#: Turns that a shard holds about.
SHARD_TURNS = 1_000_000
MOST_SHARDS = 16_384
#: Conversations sampled for each cut, and turns of them that a cut can tell apart.
SAMPLED, CUT_TURNS = 16, 256
#: Conversation ids that are joined to one piece before the pieces of a node meet.
PIECE_IDS = 4_096

_NODE = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, first_end long, skeleton int, parent_skeleton int")


def turn_key(role: str | Column = "role", text: str | Column = "text") -> Column:
    """Key of a turn as hexadecimal digits; null roles and texts count as empty."""
    role, text = (F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")) for c in (role, text))
    whole = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)
    return F.concat(F.substring(F.sha2(whole, 256), 1, KEY * 2 - 8), F.lpad(F.hex(F.char_length(text)), 8, "0"))


def ordered_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """(conv_id, keys): the keys of each conversation's turns in order.

    Turns without a number come first; turns of equal number stand in the order of role and
    text, and repeated rows are repeated turns. Rows without a conversation id are left out. A
    conversation's keys must fit one task: 40 bytes a turn.
    """
    rows = turns.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    # Texts only part turns of equal number, so they travel once and stay out of the lists.
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    placed = rows.select("conv_id", F.row_number().over(order).alias("at"), turn_key().alias("key"))
    return placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "key"))).alias("k")).select(
        "conv_id", F.col("k.key").alias("keys"))


def _cuts(sample: list[bytes], shards: int) -> list[bytes]:
    """Paths that part sorted conversations into about equal shards, each as short as possible."""
    sample.sort()
    found = []
    for i in range(1, shards):
        at = i * len(sample) // shards
        if at and sample[at - 1] != sample[at]:
            before, path = sample[at - 1], sample[at]
            same = next(k for k in range(0, len(path), KEY) if path[k:k + KEY] != before[k:k + KEY])
            found.append(path[:same + KEY])
    return sorted(set(found))


class _Skeleton:
    """Trie of the cuts. Node 0 is the root; every node's number is above its parent's."""

    def __init__(self, cuts: list[bytes]):
        self.numbers: dict[tuple[int, bytes], int] = {}
        self.parents, self.lengths, self.depths = [-1], [0], [0]
        for path in cuts:
            node = 0
            for k in range(0, len(path), KEY):
                step = node, path[k:k + KEY]
                if step not in self.numbers:
                    self.numbers[step] = len(self.parents)
                    self.parents.append(node)
                    self.lengths.append(int.from_bytes(step[1][-4:], "big"))
                    self.depths.append(self.depths[node] + 1)
                node = self.numbers[step]


class _Node:
    """What is known of a node while its conversations pass by."""

    __slots__ = ("skeleton", "length", "smallest", "n", "children", "leaves", "saved", "first_end", "waiting")

    def __init__(self, skeleton: int, length: int):
        self.skeleton, self.length, self.smallest, self.first_end = skeleton, length, None, None
        self.n = self.children = self.leaves = self.saved = 0
        self.waiting: list[list] = []


def _shard_nodes(paths: Iterable[tuple[bytes, int, int]], skeleton: dict[tuple[int, bytes], int]) -> Iterator[list]:
    """Nodes of sorted conversations (path, number of copies, smallest id), in the columns of _NODE.

    `skeleton` numbers the skeleton nodes by their parent's number and their last key.

    Rows of skeleton nodes hold only what this shard adds to them, without their skeleton
    children. A finished child waits for its parent's smallest id, which the parent's last
    conversation may still change; only nodes that are open at the moment keep such a list.
    """
    open_nodes, before = [], b""

    def close() -> Iterator[list]:
        node, depth = open_nodes.pop(), len(open_nodes)
        for row in node.waiting:
            row[2] = node.smallest
            yield row
        if node.skeleton >= 0:
            yield [node.smallest, depth, None, node.n, node.children, node.leaves, node.saved, node.first_end, node.skeleton, None]
            return
        parent = open_nodes[-1]
        leaves, saved = node.leaves or 1, node.saved + (node.n - 1) * node.length
        row = [node.smallest, depth, None, node.n, node.children, leaves, saved, node.first_end, None, None]
        parent.n += node.n
        parent.children += 1
        parent.leaves += leaves
        parent.saved += saved
        parent.smallest = node.smallest if parent.smallest is None else min(parent.smallest, node.smallest)
        if parent.skeleton >= 0:
            row[9] = parent.skeleton
            yield row
        else:
            parent.waiting.append(row)

    for path, copies, smallest in paths:
        same, most = 0, min(len(path), len(before))
        while same < most and path[same:same + KEY] == before[same:same + KEY]:
            same += KEY
        while len(open_nodes) > same // KEY + 1:
            yield from close()
        if not open_nodes:
            open_nodes.append(_Node(0, 0))
        for k in range(same, len(path), KEY):
            key, above = path[k:k + KEY], open_nodes[-1].skeleton
            open_nodes.append(_Node(skeleton.get((above, key), -1) if above >= 0 else -1, int.from_bytes(key[-4:], "big")))
        end = open_nodes[-1]
        end.n += copies
        end.first_end = smallest
        end.smallest = smallest if end.smallest is None else min(end.smallest, smallest)
        before = path
    while open_nodes:
        yield from close()


def _finish_skeleton(rows: dict[int, dict], skeleton: _Skeleton) -> None:
    """Finish skeleton nodes from what the shards added to them: children first, each into its parent."""
    for number in sorted(rows, reverse=True):
        row, up = rows[number], skeleton.parents[number]
        row["n_leaves"] = row["n_leaves"] or 1
        row["saved_tokens"] += (row["n_convs"] - 1) * skeleton.lengths[number]
        if up >= 0:
            above = rows[up]
            for name in ("n_convs", "n_leaves", "saved_tokens"):
                above[name] += row[name]
            above["n_children"] += 1
            above["conv_id"] = row["conv_id"] if above["conv_id"] is None else min(above["conv_id"], row["conv_id"])
    for number, row in rows.items():
        up = skeleton.parents[number]
        row |= {"depth": skeleton.depths[number], "parent_conv_id": rows[up]["conv_id"] if up >= 0 else None}


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Nodes of the trie over conversations (conv_id, keys), as `ordered_turns` gives them.

    One row per distinct beginning, the empty one included: `conv_id` (the smallest that begins
    so) and `depth` name it, `parent_conv_id` and depth - 1 its parent; `n_convs`, `n_children`,
    `n_leaves` (beginnings below it, or itself, that no longer one continues), `saved_tokens`
    (characters that need no second reading if every beginning below is kept) and `first_end`
    (the smallest conversation that ends there, or null). No conversations give no rows.
    """
    spark = conversations.sparkSession
    paths = durable(conversations.select("conv_id", F.unhex(F.array_join("keys", "")).alias("path"))
                    .groupBy("path").agg(F.count("*").alias("copies"), F.min("conv_id").alias("smallest")))
    turns = paths.agg(F.sum(F.octet_length("path") / KEY + 1)).first()[0] or 0
    shards = int(min(max(turns // SHARD_TURNS, int(spark.conf.get("spark.sql.shuffle.partitions"))), MOST_SHARDS))
    # A path's chance grows with its turns, which are the work of a shard.
    chance = F.lit(SAMPLED * shards / max(turns, 1)) * (F.octet_length("path") / KEY + 1)
    sample = (paths.filter(F.pmod(F.xxhash64("path"), F.lit(1 << 30)) < chance * float(1 << 30))
              .select(F.substring("path", 1, KEY * CUT_TURNS).alias("path")).toArrow().column("path").to_pylist())
    cuts = _cuts(sample, shards)
    skeleton = _Skeleton(cuts)
    held = spark.sparkContext.broadcast((cuts, skeleton.numbers))

    @F.pandas_udf("int")
    def shard(path: pd.Series) -> pd.Series:
        return path.map(lambda p: bisect_right(held.value[0], bytes(p))).astype("int32")

    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = ((bytes(p), c, s) for b in batches for p, c, s in zip(b["path"], b["copies"].tolist(), b["smallest"].tolist()))
        names, block = [c.split()[0] for c in _NODE.split(", ")], []
        frame = lambda: pd.DataFrame(block, columns=names, dtype=object).astype({c: "Int64" for c in names})
        for row in _shard_nodes(rows, held.value[1]):
            block.append(row)
            if len(block) == 20_000:
                yield frame()
                block = []
        if block:
            yield frame()

    found = durable(paths.withColumn("shard", shard("path")).repartitionById(len(cuts) + 1, "shard")
                    .sortWithinPartitions("path").select("path", "copies", "smallest").mapInPandas(nodes, _NODE))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "first_end"]
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    # One row per skeleton node, and the driver made the skeleton, so it can hold them.
    parts = (found.filter("skeleton is not null").groupBy("skeleton")
             .agg(*[F.sum(c).alias(c) for c in sums], F.min("conv_id").alias("conv_id"), F.min("first_end").alias("first_end")).collect())
    rows = {r["skeleton"]: r.asDict() for r in parts}
    _finish_skeleton(rows, skeleton)
    whole = spark.createDataFrame([tuple(r[c] for c in [*columns, "skeleton"]) for r in rows.values()], _NODE.rsplit(", ", 1)[0])
    above = F.broadcast(whole.select(F.col("skeleton").alias("parent_skeleton"), F.col("conv_id").alias("above")))
    local = (found.filter("skeleton is null").join(above, "parent_skeleton", "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")))
    return local.select(*columns).unionByName(whole.select(*columns))


def ending_digests(conversations: DataFrame) -> DataFrame:
    """(first_end, ends_sha256): a digest of all conversations that are equal turn by turn.

    It is the SHA-256 of their ids in rising order, joined by commas; `first_end` is the
    smallest of them. Ids are joined piece by piece in sorted shards, so however many copies a
    conversation has, the last task hashes a few long strings.
    """
    rows = durable(conversations.select(F.unhex(F.sha2(F.array_join("keys", ""), 256)).alias("path"), "conv_id"))
    parts = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            new = (batch["path"] != batch["path"].shift()).to_numpy()
            run = np.arange(len(batch)) - np.maximum.accumulate(np.where(new, np.arange(len(batch)), 0))
            piece = np.cumsum(run % PIECE_IDS == 0)
            ids = batch["conv_id"].astype(str).groupby(piece).agg(",".join)
            yield batch.groupby(piece).first().assign(ids=ids)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = first = state = None
        for batch in batches:
            done = []
            for p, start, ids in zip(batch["path"], batch["conv_id"].tolist(), batch["ids"]):
                if p == path:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((first, state.hexdigest()))
                path, first, state = p, start, sha256(ids.encode())
            yield pd.DataFrame(done, columns=["first_end", "ends_sha256"])
        if state:
            yield pd.DataFrame([(first, state.hexdigest())], columns=["first_end", "ends_sha256"])

    pieces = (rows.repartitionByRange(parts, "path", "conv_id").sortWithinPartitions("path", "conv_id")
              .mapInPandas(join, "path binary, conv_id long, ids string"))
    return (pieces.repartition("path").sortWithinPartitions("path", "conv_id")
            .mapInPandas(digest, "first_end long, ends_sha256 string"))
