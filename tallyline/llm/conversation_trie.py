"""The tree of shared beginnings of conversations.

Serving and training reuse the work on a beginning that many conversations share.
Each distinct sequence of first turns is a node, whose members are the conversations
that begin with it.  The tree is never built: conversations are sorted by their turns,
so the members of a node are neighbours, and the number of turns that each shares with
the one before it (its common prefix) tells where they end.

Conversations are dealt out by range.  Within a range a sparse table holds the least
common prefix of every 1, 2, 4, ... neighbours, and every beginning of every
conversation searches its own leftmost and rightmost member in it, independently of
all others.  A node whose members lie in several ranges is counted in each and added
up; these are at most the beginnings of the ranges' first and last conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.shipping import ship_package
from tallyline.llm.texts import spread
from tallyline.operators.joins import checked_broadcast, materialised

#: Turns of the conversations that one task holds, about 500 bytes each.
TURNS_PER_TASK = 500_000
#: Ids that are joined into one text where a node's conversations end in several ranges.
IDS_PER_ROW = 4096

_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_bytes")
_PART = ("depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
         "saved_bytes bigint, ends_sha256 string, node binary, parent binary, ids string")
_NAMES = [column.split()[0] for column in _PART.split(", ")]
_NO_IDS = hashlib.sha256().hexdigest()


class SparseTable:
    """Least values of all stretches of 1, 2, 4, ... neighbours."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << len(self.levels) - 1 <= len(values):
            last, half = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value from ``first`` to ``last``."""
        level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
        found = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] - (1 << k) + 1])
        return found

    def reach(self, start: np.ndarray, bound: np.ndarray, way: int) -> np.ndarray:
        """The last place up to which all values after ``start`` are ``bound`` or more
        (``way`` 1), or the first from which all values up to ``start`` are (-1)."""
        place = start.copy()
        for k in reversed(range(len(self.levels))):
            block = place + 1 if way > 0 else place - (1 << k) + 1
            inside = (block >= 0) & (block < len(self.levels[k]))
            go = inside & (self.levels[k][np.where(inside, block, 0)] >= bound)
            place += way * (go.astype(np.int64) << k)
        return place


def common_prefixes(codes: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many first turns each conversation shares with the one before it; -1 for the first."""
    found = np.minimum(lengths, np.r_[-1, lengths[:-1]])
    rows = np.flatnonzero(found > 0)
    if len(rows):
        count = found[rows]
        here, above = spread(begins[rows], count), spread(begins[rows - 1], count)
        turn = spread(np.zeros(len(rows), np.int64), count)
        other = np.where((codes[here] != codes[above]).any(1), turn, np.repeat(count, count))
        found[rows] = np.minimum.reduceat(other, np.cumsum(count) - count)
    return found


def _names(codes: np.ndarray) -> np.ndarray:
    """A name of each beginning of a conversation, from none of its turns to all."""
    digest = hashlib.blake2b(digest_size=16)
    names = [digest.digest()]
    for turn in codes:
        digest.update(turn.tobytes())
        names.append(digest.digest())
    return np.array(names, object)


def nodes_of_range(ids: np.ndarray, codes: np.ndarray, sizes: np.ndarray, lengths: np.ndarray,
                   before: int, after: int) -> Iterator[pa.RecordBatch]:
    """Nodes of some neighbouring conversations, and ids of those that end in shared nodes.

    ``before`` and ``after`` say how many turns the first conversation shares with
    the one before it, and the last with the one after it, or -1.
    """
    n, begins = len(ids), np.cumsum(lengths) - lengths
    shared = common_prefixes(codes, begins, lengths)
    table = SparseTable(shared)
    # Every beginning of every conversation looks for its members.
    row, depth = np.repeat(np.arange(n), lengths + 1), spread(np.zeros(n, np.int64), lengths + 1)
    left, right = table.reach(row, depth, -1), table.reach(row, depth, 1)
    of = begins + np.arange(n)  # place of each conversation's empty beginning
    first = np.flatnonzero(left == row)  # a node is kept at its first member
    number = np.cumsum(left == row) - 1
    parent = np.where(depth[first] > 0, first - 1, 0)
    parent = number[of[left[parent]] + depth[parent]]
    row, depth, right = row[first], depth[first], right[first]

    begun, unfinished = (row == 0) & (depth <= before), (right == n - 1) & (depth <= after)
    several = begun | unfinished
    members = right - row + 1
    last_size = np.zeros(len(first), np.int64)
    last_size[depth > 0] = sizes[(begins[row] + depth - 1)[depth > 0]]
    # What lies below a node follows it, up to the last node of its last member.
    stop = np.searchsorted(row, right, "right")
    below = lambda values: np.r_[0, np.cumsum(values)][stop] - np.r_[0, np.cumsum(values)][:-1]
    leaf = ~unfinished & (lengths[right] == depth)
    children = np.bincount(parent[(depth > 0) & ~begun], minlength=len(first))
    # A shared node's own size is taken off once, in the range where it begins.
    saved = below(members * last_size - np.where(begun, 0, last_size))
    conv_id = SparseTable(ids).least(row, right)

    names, last_names = _names(codes[:lengths[0]]), _names(codes[begins[-1]:])
    node = np.full(len(first), None, object)
    node[several & (row == 0)] = names[depth[several & (row == 0)]]
    node[several & (row > 0)] = last_names[depth[several & (row > 0)]]
    ends = np.full(len(first), _NO_IDS, object)
    ends[several] = None
    # Equal conversations are neighbours, and come before those that go on.
    fresh = np.flatnonzero((shared != lengths) | (lengths != np.r_[-1, lengths[:-1]]))
    next_fresh = np.r_[fresh, n][np.searchsorted(fresh, row, "right")]
    rows = []
    for i in np.flatnonzero(lengths[row] == depth):
        ending = ids[row[i]:next_fresh[i]]
        if several[i]:
            rows += [(int(part[0]), node[i], ",".join(map(str, part.tolist())))
                     for part in np.split(ending, range(IDS_PER_ROW, len(ending), IDS_PER_ROW))]
        else:
            ends[i] = hashlib.sha256(",".join(map(str, ending.tolist())).encode()).hexdigest()

    root = depth == 0
    parent_ids = pa.array(conv_id[parent], mask=root | several[parent])
    parents = np.where(root, None, node[parent])
    kinds = [pa.int64()] * 7 + [pa.string(), pa.binary(), pa.binary(), pa.string()]
    values = [depth, conv_id, parent_ids, members, children, below(leaf), saved, ends, node, parents,
              pa.nulls(len(first), pa.string())]
    yield pa.RecordBatch.from_arrays([v if isinstance(v, pa.Array) else pa.array(v, k) for v, k in zip(values, kinds)],
                                     names=_NAMES)
    if rows:
        given = dict(zip(("conv_id", "node", "ids"), zip(*rows)))
        yield pa.RecordBatch.from_arrays([pa.array(given.get(c, [None] * len(rows)), k) for c, k in zip(_NAMES, kinds)],
                                         names=_NAMES)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's ids, which come in order, a part at a time."""
    node, digest = None, None
    for batch in batches:
        done = []
        for name, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if name == node:
                digest.update(b"," + ids.encode())
                continue
            if node is not None:
                done.append((node, digest.hexdigest()))
            node, digest = name, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_pydict({"node": pa.array([d[0] for d in done], pa.binary()),
                                          "digest": pa.array([d[1] for d in done], pa.string())})
    if node is not None:
        yield pa.RecordBatch.from_pydict({"node": [node], "digest": [digest.hexdigest()]})


def _shared_turns(one: Column, other: Column) -> Column:
    """Length of the common beginning of two lists of codes, two codes a turn."""
    differs = F.array_position(F.zip_with(one, other, lambda x, y: x.eqNullSafe(y)), False)
    return F.floor(F.when(differs == 0, F.size(one)).otherwise(differs - 1) / 2)


def sorted_conversations(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id``, ``codes`` (two hashes a turn) and ``sizes`` of every conversation, in
    ranges (``part``) of their order."""
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    turn = F.struct("turn", F.xxhash64(*said).alias("a"), F.xxhash64(F.lit(1), *said).alias("b"),
                    F.octet_length(said[1]).cast("bigint").alias("size"))
    rows = turns.select("conv_id", turn.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    ordered = (rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("bigint").alias("conv_id"))
               .agg(F.sort_array(F.collect_list("said")).alias("said"))
               .select("conv_id", F.flatten(F.transform("said", lambda t: F.array(t["a"], t["b"]))).alias("codes"),
                       F.transform("said", lambda t: t["size"]).alias("sizes")))
    ordered = materialised(ordered)
    total = ordered.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    ranges = max(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // TURNS_PER_TASK))
    return materialised(ordered.repartitionByRange(ranges, "codes", "conv_id").sortWithinPartitions("codes", "conv_id")
                        .withColumn("part", F.spark_partition_id()))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations, one row each.

    ``turns`` has columns ``conv_id`` (an integer), ``turn``, ``role`` and ``text``;
    others are ignored.  Turns are ordered by ``turn``, NULL first, and those with the
    same number by a hash; repeated turns all count.  A NULL role or text equals an
    empty one, and turns without a ``conv_id`` are left out.  ``conversations`` may name
    further ones in its column ``conv_id``: those without turns are members of the root
    only.

    ``depth``: number of turns, 0 for the root, which begins every conversation;
    ``conv_id``: the smallest member; ``parent_conv_id``: that of the node one turn
    shorter, NULL for the root; ``n_convs``: members; ``n_children``: nodes one turn
    longer; ``n_leaves``: nodes without children below it, or itself; ``saved_bytes``:
    bytes of text that need not be processed again at this node and all below it, each
    node's last text once for every member but one; ``ends_sha256``: SHA-256 of the ids,
    in ascending order and joined by commas, of the members that have no further turn.

    An empty table gives no rows, not even a root.  One conversation must fit in a
    task's memory as 24 bytes a turn, however long its texts are.
    """
    spark = turns.sparkSession
    ship_package(spark)
    dealt = sorted_conversations(turns, conversations)
    order = Window.orderBy("part")  # one row for each range
    edges = dealt.groupBy("part").agg(F.min("codes").alias("first"), F.max("codes").alias("last"))
    edges = edges.select("part", _shared_turns(F.lag("last").over(order), F.col("first")).alias("before"),
                         _shared_turns(F.col("last"), F.lead("first").over(order)).alias("after"))
    beside = {r["part"]: tuple(-1 if v is None else int(v) for v in (r["before"], r["after"])) for r in edges.collect()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if batches:
            ids, codes, sizes, part = pa.Table.from_batches(batches).combine_chunks().columns
            codes, sizes = codes.combine_chunks(), sizes.combine_chunks()
            yield from nodes_of_range(
                ids.to_numpy(), codes.flatten().to_numpy().reshape(-1, 2), sizes.flatten().to_numpy(),
                sizes.value_lengths().to_numpy().astype(np.int64), *beside[part[0].as_py()])

    found = materialised(dealt.mapInArrow(run, _PART))
    digests = (found.where("ids is not null").select("node", "ids", "conv_id").repartition("node")
               .sortWithinPartitions("node", "conv_id").select("node", "ids")
               .mapInArrow(_digests, "node binary, digest string"))
    across = (found.where("node is not null and ids is null").groupBy("node", "parent", "depth")
              .agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in _COUNTS])
              .join(digests, "node", "left")
              .withColumn("ends_sha256", F.coalesce("digest", F.lit(_NO_IDS))))
    # At most the beginnings of two conversations for each range.
    across = checked_broadcast(across.drop("digest"))
    columns = ["depth", "conv_id", "parent", *_COUNTS, "ends_sha256"]
    nodes = (found.where("node is null").select(*columns, "parent_conv_id")
             .unionByName(across.select(*columns), allowMissingColumns=True))
    parents = across.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    return (nodes.join(parents, "parent", "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"),
                    *_COUNTS, "ends_sha256"))
