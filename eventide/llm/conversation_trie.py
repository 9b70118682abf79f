"""A trie of conversations: every distinct sequence of first turns is a node.

The trie is built by truncation, from the deepest level up. At each depth the conversations
that end there join the nodes that survive from the level below; equal ones are grouped, each
group is a node, and without their last turn the nodes move on to the next depth. A node is
complete when it is found, so the numbers of its whole subtree are known in the same pass.

Conversations are sorted by their turns and cut into slices, and every slice is peeled by
itself. Only nodes on the paths of a slice's first and last conversation can have members in
another slice. They stay open and form the rows of a further, far smaller round. A first turn
that most conversations share is thus spread over all slices, and a very long conversation
costs no additional job.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import stage

#: Rows that a task peels at once.
SLICE = 20_000
_PART = "conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved bigint, path array<string>, sizes array<bigint>"
_NODE = "open boolean, node string, parent string, depth bigint, parent_conv_id bigint, " + _PART


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``path`` (a digest per turn), ``sizes`` (code points) and ``node``.

    ``node`` names the node at which the conversation ends.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct("turn", digest.alias("digest"), F.length(text).cast("long").alias("size"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct().withColumn("turn", F.lit(None).cast(rows.schema["turn"].dataType)))
    found = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return found.select("conv_id", F.col("turns.digest").alias("path"), F.col("turns.size").alias("sizes"), node_name(F.col("turns.digest")).alias("node"))


def node_name(path: Column) -> Column:
    return F.md5(F.array_join(path, "").cast("binary"))


@dataclass(slots=True)
class _Node:
    """What is known of a node: the members seen so far and the sums over its finished children."""

    row: int
    names: list[str]
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    finished: list[int] = field(default_factory=list)

    def add(self, conv_id: int | None, n_convs: int, n_children: int, n_leaves: int, saved: int) -> None:
        if self.conv_id is None or (conv_id is not None and conv_id < self.conv_id):
            self.conv_id = conv_id
        self.n_convs += n_convs
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved += saved


def _names(path: list[str]) -> list[str]:
    """Names of all nodes on a path, the root's first."""
    so_far = hashlib.md5(usedforsecurity=False)
    names = [so_far.hexdigest()]
    for turn in path:
        so_far.update(turn.encode())
        names.append(so_far.hexdigest())
    return names


def peel(rows: list[dict], last_round: bool) -> list[dict]:
    """The nodes of a slice of sorted rows, each a conversation or an open node of an earlier round."""
    ended: dict[int, list[int]] = {}
    names = [_names(r["path"]) for r in rows]
    for i, r in enumerate(rows):
        ended.setdefault(len(r["path"]), []).append(i)
    edges = set() if last_round else {*names[0], *names[-1]}
    out: list[dict] = []
    survivors: dict[str, _Node] = {}
    for depth in range(max(ended), -1, -1):
        for i in ended.get(depth, ()):
            r = rows[i]
            node = survivors.setdefault(names[i][depth], _Node(i, names[i]))
            node.add(r["conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved"])
        stripped: dict[str, _Node] = {}
        for name, node in survivors.items():
            r, is_open = rows[node.row], name in edges
            if not is_open:
                node.n_leaves = node.n_leaves or 1
                node.saved += (node.n_convs - 1) * r["sizes"][depth - 1] if depth else 0
            for child in node.finished:
                out[child]["parent_conv_id"] = None if is_open else node.conv_id
            above = node.names[depth - 1] if depth else None
            if depth and not is_open:
                parent = stripped.setdefault(above, _Node(node.row, node.names))
                parent.add(node.conv_id, node.n_convs, 1, node.n_leaves, node.saved)
                parent.finished.append(len(out))
            out.append(
                {
                    "open": is_open, "node": name, "parent": above, "depth": depth, "parent_conv_id": None,
                    "conv_id": node.conv_id, "n_convs": node.n_convs, "n_children": node.n_children, "n_leaves": node.n_leaves, "saved": node.saved,
                    "path": r["path"][:depth] if is_open else None, "sizes": r["sizes"][:depth] if is_open else None,
                }
            )
        survivors = stripped
    return out


def _peeled(last_round: bool, rows_at_once: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            held += batch.to_pylist()
            while len(held) >= rows_at_once and not last_round:
                yield pa.RecordBatch.from_pylist(peel(held[:rows_at_once], False), schema=schema)
                held = held[rows_at_once:]
        if held:
            yield pa.RecordBatch.from_pylist(peel(held, last_round), schema=schema)

    return run


def _node_schema() -> pa.Schema:
    number, text = pa.int64(), pa.string()
    kinds = {"open": pa.bool_(), "node": text, "parent": text, "path": pa.list_(text), "sizes": pa.list_(number)}
    return pa.schema([(c.split()[0], kinds.get(c.split()[0], number)) for c in _NODE.split(", ")])


def nodes(conversations: DataFrame, rows_at_once: int = SLICE) -> DataFrame:
    """All nodes of the trie of ``conversations``, which come from ``paths``.

    Returns ``node``, ``parent`` (names; null for the root's), ``depth``, ``conv_id`` (the
    smallest member), ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves``
    and ``saved`` (the code points that members share, summed over the subtree).
    """
    rows = conversations.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("path").alias("path"), F.first("sizes").alias("sizes"))
    rows = rows.select("conv_id", "n_convs", *(F.lit(0).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved")), "path", "sizes")
    rows, rounds, before, alone = rows.repartitionByRange("path"), [], float("inf"), False
    while True:
        found = stage(rows.sortWithinPartitions("path").mapInArrow(_peeled(alone, rows_at_once, _node_schema()), _NODE), "nodes")
        rounds.append(found.where("not open"))
        rows = found.where("open").select([c.split()[0] for c in _PART.split(", ")])
        left = rows.count()
        if not left:
            break
        # Slices leave a few nodes each, so what is left soon fits one task.
        alone, before = left <= rows_at_once or left > before / 2, left
        rows = rows.coalesce(1) if alone else rows.repartitionByRange("path")
    settled = reduce(DataFrame.unionByName, rounds)
    columns = ["node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"]
    orphan = F.col("parent_conv_id").isNull() & F.col("parent").isNotNull()
    if len(rounds) == 1:
        return settled.select(columns)
    # Children of nodes that were open learn their parent's member from the later rounds.
    ends = reduce(DataFrame.unionByName, rounds[1:]).select(F.col("node").alias("parent"), F.col("conv_id").alias("found"))
    adopted = settled.where(orphan).join(ends, "parent", "left").withColumn("parent_conv_id", F.col("found"))
    return settled.where(~orphan).select(columns).unionByName(adopted.select(columns))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ids as comma-joined pieces, at least one for each node of a batch."""
    for batch in batches:
        pieces: dict[str, list[int]] = {}
        for node, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            pieces.setdefault(node, []).append(conv_id)
        yield pa.RecordBatch.from_pydict(
            {"node": list(pieces), "first": [p[0] for p in pieces.values()], "piece": [",".join(map(str, p)) for p in pieces.values()]},
            schema=pa.schema([("node", pa.string()), ("first", pa.int64()), ("piece", pa.string())]),
        )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's sorted pieces, one piece in memory at a time."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done: list[tuple[str, str]] = []
        for name, piece in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
            if name == node:
                digest.update(b",")
            else:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256()
            digest.update(piece.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], names=["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([x], pa.string()) for x in (node, digest.hexdigest())], names=["node", "ends_sha256"])


def end_digests(conversations: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``, the digest of the sorted ids of all conversations that end there.

    A node at which very many conversations end is spread over several tasks, and only joined
    ids, as few long pieces, meet in one.
    """
    ids = conversations.where("conv_id is not null").select("node", "conv_id")
    pieces = ids.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(_joined_ids, "node string, first bigint, piece string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_digests, "node string, ends_sha256 string")


def prefix_report(turns: DataFrame, conversations: DataFrame | None = None, rows_at_once: int = SLICE) -> DataFrame:
    """The trie of all conversations, one row per node, with the text that sharing it saves.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are taken in the order of
    ``turn``, null first, equal ones in a fixed order. A null role or text counts as empty.
    ``conversations`` may name further ids in ``conv_id``: those without turns are members of
    the root. Rows without a ``conv_id`` form one conversation, whose id is in no digest.
    Without any conversation there is no node. The turns of one conversation, as digests, must
    fit a task.

    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves``, ``saved_tokens`` and ``ends_sha256``.
    """
    all_paths = stage(paths(turns, conversations), "paths")
    found = nodes(all_paths, rows_at_once).join(end_digests(all_paths), "node", "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
