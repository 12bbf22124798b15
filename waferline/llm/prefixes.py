"""Prefix trie of conversations: which openings are shared, and how much text sharing them saves.

A node of the trie is a distinct sequence of first turns. Nodes are found by truncation: start
with the longest conversations, strip their last turn, merge what has become equal with the
conversations that end there, and go on until nothing is left but the root. Each step adds up
the nodes below, so nodes and their totals come out of one pass.

Conversations are sorted into tasks by their turns, and each task peels its own ones. Only nodes
above the first or the last conversation of a task can reach into another task. These are left
open and closed in later steps over ever more tasks together, a few records per task and depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import join_small, materialize

# Bytes that name a node: the start of a SHA-256 digest over all its turns.
NODE_BYTES = 16
ROOT = bytes(NODE_BYTES)
# Node names peeled in one task, and tasks whose open nodes are closed together.
TASK_BYTES = 32_000_000
_TOGETHER = 64
# A null id counts as the largest one.
_LAST_ID = 2**63 - 1

_NODES = (
    "part int, open boolean, first boolean, last boolean, node binary, parent binary, depth int, words bigint, "
    "id bigint, parent_id bigint, n bigint, children bigint, leaves bigint, saved bigint"
)


def nest_turns(
    rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation from one row per turn: its id and ``turns``, an array of role and text.

    Turns are in the order of their numbers, null first; equal numbers are ordered by role and
    text. A null role or text is an empty one. Rows with a null id make up one conversation.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    turn = F.struct(F.col(turn_col).alias("turn"), text(role_col).alias("role"), text(text_col).alias("text"))
    ordered = F.array_sort(F.collect_list(turn))
    return rows.groupBy(id_col).agg(F.transform(ordered, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def conversation_paths(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """The way of each conversation down the trie.

    ``turns_col`` is an array of structs with ``role`` and ``text``; null or empty means no turns.
    Returns ``id``, ``path`` (the names of its nodes from the root on, 16 bytes each) and
    ``words`` (32-bit counts of the words in each node's last text, 0 for the root).
    """
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, words = [], []
            for turns in batch.column(1).to_pylist():
                name, path, counts = ROOT, [ROOT], [0]
                for turn in turns or ():
                    role, text = ((turn and turn[key] or "").encode() for key in ("role", "text"))
                    name = hashlib.sha256(name + len(role).to_bytes(8, "little") + role + text).digest()[:NODE_BYTES]
                    path.append(name)
                    # Without an argument, bytes are split at ASCII white space.
                    counts.append(len(text.split()))
                paths.append(b"".join(path))
                words.append(np.array(counts, "<u4").tobytes())
            yield pa.record_batch({"id": batch.column(0), "path": paths, "words": pa.array(words, pa.binary())})

    given = conversations.select(F.col(id_col).cast("long").alias("id"), F.col(turns_col).alias("turns"))
    return given.mapInArrow(walk, "id bigint, path binary, words binary")


def _peel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of one task's conversations, which are distinct and sorted by path."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    rows = pa.Table.from_batches(batches)
    join = lambda column, kind: np.frombuffer(b"".join(rows.column(column).to_pylist()), kind)
    names, words = join("path", "<u8").reshape(-1, 2), join("words", "<u4").astype(np.int64)
    count, ids = rows.column("n").to_numpy(), rows.column("id").to_numpy()
    depth = np.array([len(p) // NODE_BYTES - 1 for p in rows.column("path").to_pylist()])
    start = np.cumsum(depth + 1) - depth - 1
    by_depth = np.argsort(depth, kind="stable")
    edges = np.searchsorted(depth[by_depth], np.arange(depth.max() + 2))
    part = rows.column("part")[0].as_py()
    name_bytes = lambda at: pa.Array.from_buffers(pa.binary(), len(at), [
        None, pa.py_buffer(np.arange(len(at) + 1, dtype=np.int32) * NODE_BYTES), pa.py_buffer(np.ascontiguousarray(names[at]))
    ])
    below = None
    for d in range(int(depth.max()), -2, -1):
        level = None
        if d >= 0:
            ended = by_depth[edges[d] : edges[d + 1]]
            zero = np.zeros(len(ended), np.int64)
            columns = [ended, count[ended], ids[ended], zero, zero, zero]
            if below is not None:
                # Nodes that are still open report their totals only when they are closed.
                closed = ~(below["first"] | below["last"])
                given = [below["row"], below["n"], below["id"], closed, below["leaves"] * closed, below["saved"] * closed]
                columns = [np.concatenate(pair) for pair in zip(given, columns)]
            order = np.argsort(columns[0], kind="stable")
            row, n, least, children, leaves, saved = (c[order] for c in columns)
            name = names[start[row] + d]
            fresh = np.concatenate([[True], (name[1:] != name[:-1]).any(1)])
            heads = np.flatnonzero(fresh)
            at = start[row[heads]] + d
            total = lambda column: np.add.reduceat(column.astype(np.int64), heads)
            n, children, leaves, saved = total(n), total(children), total(leaves), total(saved)
            reaches = lambda r: (names[at] == names[start[r] + d]).all(1) if depth[r] >= d else np.zeros(len(at), bool)
            level = {"row": row[heads], "n": n, "id": np.minimum.reduceat(least, heads), "first": reaches(0), "last": reaches(-1)}
            closed = ~(level["first"] | level["last"])
            level["children"], level["leaves"] = children, leaves + (closed & (children == 0))
            level["saved"] = saved + closed * (n - 1) * words[at]
        if below is not None:
            at = start[below["row"]] + d + 1
            parent_id, unknown = np.full(len(at), -1), np.ones(len(at), bool)
            if level is not None:
                place = np.empty(len(order), np.int64)
                place[order] = np.cumsum(fresh) - 1
                above = place[: len(at)]
                parent_id, unknown = level["id"][above], (level["first"] | level["last"])[above]
            same = lambda value, kind: pa.array(np.full(len(at), value), kind)
            yield pa.record_batch({
                "part": same(part, pa.int32()), "open": below["first"] | below["last"], "first": below["first"],
                "last": below["last"], "node": name_bytes(at), "parent": name_bytes(np.maximum(at - 1, 0)),
                "depth": same(d + 1, pa.int32()), "words": words[at], "id": below["id"],
                "parent_id": pa.array(parent_id, mask=unknown), "n": below["n"], "children": below["children"],
                "leaves": below["leaves"], "saved": below["saved"],
            })
        below = level


def _close(everything: bool) -> Callable[[pa.Table], pa.Table]:
    """A function that merges the open nodes of neighbouring tasks and closes those that reach no
    further, or all of them."""
    def merged(rows: pa.Table) -> pa.Table:
        records = rows.to_pylist()
        low, high = min(r["part"] for r in records), max(r["part"] for r in records)
        nodes: dict[bytes, dict] = {}
        for r in records:
            r["first"], r["last"] = r["first"] and r["part"] == low, r["last"] and r["part"] == high
            node = nodes.setdefault(r["node"], r)
            if node is not r:
                node["id"] = min(node["id"], r["id"])
                node["first"], node["last"] = node["first"] or r["first"], node["last"] or r["last"]
                for total in ("n", "children", "leaves", "saved"):
                    node[total] += r[total]
        for node in sorted(nodes.values(), key=lambda r: -r["depth"]):
            node["part"] = low // _TOGETHER
            node["open"] = (node["first"] or node["last"]) and not everything
            if not node["open"]:
                node["leaves"] += node["children"] == 0
                node["saved"] += (node["n"] - 1) * node["words"]
                if node["depth"]:
                    above = nodes[node["parent"]]
                    above["children"] += 1
                    above["leaves"] += node["leaves"]
                    above["saved"] += node["saved"]
        return pa.Table.from_pylist(list(nodes.values()), rows.schema)

    return merged


def prefix_trie(paths: DataFrame) -> DataFrame:
    """All nodes of the trie that the paths of ``conversation_paths`` make up.

    Returns one row per node: ``node`` and ``parent`` (names; the root has no parent), ``depth``
    (number of turns), ``id`` and ``parent_id`` (smallest id of a conversation that starts with
    the node's turns; null if all have null ids), ``n_convs`` (such conversations, repeated ids
    counted each time), ``n_children``, ``n_leaves`` (childless nodes at or below it) and
    ``saved_words``: over the node and all below it, the words of its last text times the
    conversations beyond the first, which need not repeat it. No conversations give no nodes.

    Role and text of a node are those of turn ``depth`` of conversation ``id``.
    """
    spark = paths.sparkSession
    ids = F.coalesce("id", F.lit(_LAST_ID))
    distinct = materialize(paths.groupBy("path", "words").agg(F.count("*").alias("n"), F.min(ids).alias("id")))
    size = distinct.agg(F.sum(F.octet_length("path"))).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // TASK_BYTES))
    dealt = distinct.repartitionByRange(tasks, "path").sortWithinPartitions("path")
    step = materialize(dealt.withColumn("part", F.spark_partition_id()).mapInArrow(_peel, _NODES))
    closed, reaching = step.where("not open"), None
    while tasks > 1 or reaching is None:
        tasks = -(-tasks // _TOGETHER)
        group = F.floor(F.col("part") / _TOGETHER).alias("group")
        neighbours = step.where("open").groupBy(group)
        step = materialize(neighbours.applyInArrow(_close(tasks == 1), _NODES))
        done = step.where("not open")
        reaching = done if reaching is None else reaching.unionByName(done)
    nodes = closed.unionByName(reaching)
    # Only children of nodes that reached into several tasks do not know their parent's id yet.
    above = reaching.select(F.col("node").alias("parent"), F.col("id").alias("late_id"))
    known = lambda c: F.nullif(c, F.lit(_LAST_ID))
    below_root = F.col("depth") > 0
    return join_small(nodes, above, "parent", "left").select(
        "node", F.when(below_root, F.col("parent")).alias("parent"), F.col("depth").cast("long").alias("depth"),
        known(F.col("id")).alias("id"), F.when(below_root, known(F.coalesce("parent_id", "late_id"))).alias("parent_id"),
        F.col("n").alias("n_convs"), F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_words"),
    )


def ended_conversations(paths: DataFrame) -> DataFrame:
    """``id`` of each conversation and the ``node`` at which it ends."""
    return paths.select("id", F.substring("path", -NODE_BYTES, NODE_BYTES).alias("node"))


def id_list_digests(ends: DataFrame) -> DataFrame:
    """Per node, ``ids_sha256``: the SHA-256 digest of its ids, ascending and joined by commas.

    Null ids are left out. Ids travel in sorted lists of up to 4096 neighbours, and each list is
    digested as it arrives, so a node at which very many conversations end takes no more memory.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            nodes, digests = [], []
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name == node:
                    state.update(b",")
                else:
                    if state:
                        nodes.append(node)
                        digests.append(state.hexdigest())
                    node, state = name, hashlib.sha256()
                state.update(ids.encode())
            yield pa.record_batch({"node": pa.array(nodes, pa.binary()), "ids_sha256": pa.array(digests, pa.string())})
        if state:
            yield pa.record_batch({"node": pa.array([node], pa.binary()), "ids_sha256": [state.hexdigest()]})

    lists = ends.where("id is not null").groupBy("node", F.shiftright("id", 12).alias("range")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("id")), lambda i: i.cast("string")), ",").alias("ids")
    )
    ordered = lists.repartition("node").sortWithinPartitions("node", "range").select("node", "ids")
    return ordered.mapInArrow(digest, "node binary, ids_sha256 string")
