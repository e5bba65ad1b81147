"""A prefix tree of conversations, built as burst tries.

All conversations start in one container. A container with too many different
ones bursts: its prefix becomes an inner node, and what follows moves on to
containers by the next turn. Small containers are sorted, so that one sweep over
their neighbours' common prefixes gives all their nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.common import written

UNIT = 20  # bytes of a turn: half the SHA-256 of role and text, then the size of the text
CONTAINER = 4096  # different conversations swept together
MOST_BURST = 100_000  # containers of one depth that can burst; very large tables get larger containers

SEQUENCE = "units binary, n long, least long, ends string"
NODE = "prefix binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
NO_ENDS = hashlib.sha256().hexdigest()


def _units(turns: DataFrame, members: DataFrame | None, key: str, order: str, role: str, text: str) -> DataFrame:
    """``conv, units`` of every conversation: its turns in order, each as ``UNIT`` bytes in hexadecimal digits."""
    role_, text_ = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    size = F.octet_length(text_)
    name = F.sha2(F.concat(F.octet_length(role_).cast("string"), F.lit(":"), role_, text_), 256)
    unit = F.concat(F.substring(name, 1, 2 * UNIT - 8), F.lpad(F.hex(size), 8, "0"))
    rows = turns.select(F.col(key).cast("long").alias("conv"), F.struct(F.col(order), unit.alias("unit")).alias("turn"))
    if members is not None:
        rows = rows.unionByName(members.select(F.col(key).cast("long").alias("conv")), allowMissingColumns=True)
    spelled = F.array_join(F.transform(F.array_sort(F.collect_list("turn")), lambda t: t["unit"]), "")
    return rows.where("conv IS NOT NULL").groupBy("conv").agg(F.unhex(spelled).alias("units"))


def _names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of equal sequences in sorted rows as one row: the first id, how many, and all ids as text."""
    for batch in batches:
        out = []
        for units, run in groupby(zip(batch.column("units").to_pylist(), batch.column("conv").to_pylist()), lambda r: r[0]):
            ids = [c for _, c in run]
            out.append((units, ids[0], len(ids), ",".join(map(str, ids))))
        if out:
            yield _table(out, ("units", "least", "n", "ids"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each sequence once, with the digest of all its ids, read piece by piece."""
    parts = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("units", "least", "n", "ids"))))
    out: list[tuple] = []
    for units, run in groupby(parts, lambda r: r[0]):
        first, total, digest = None, 0, hashlib.sha256()
        for _, least, n, ids in run:
            digest.update((ids if first is None else "," + ids).encode())
            first, total = least if first is None else first, total + n
        out.append((units, total, first, digest.hexdigest()))
        if len(out) == 10_000:
            yield _table(out, ("units", "n", "least", "ends"))
            out = []
    if out:
        yield _table(out, ("units", "n", "least", "ends"))


def _table(rows: list[tuple], names: tuple[str, ...]) -> pa.RecordBatch:
    kinds = {bytes: pa.binary(), str: pa.string(), int: pa.int64()}
    binary, text = {"units", "prefix"}, {"ids", "ends", "ends_sha256"}
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds[bytes if n in binary else str if n in text else int]) for n, c in zip(names, zip(*rows))], list(names))


def _sequences(conversations: DataFrame) -> DataFrame:
    """Different sequences of turns with the number, smallest id and id digest of their conversations.

    A sequence held by very many conversations is spread over tasks by id and
    put together from long runs of ids, never id by id.
    """
    runs = conversations.repartitionByRange("units", "conv").sortWithinPartitions("units", "conv").mapInArrow(
        _names, "units binary, least long, n long, ids string")
    return runs.repartition("units").sortWithinPartitions("units", "least").mapInArrow(_digests, SEQUENCE)


class _Node:
    """A node whose subtree is still being read."""

    __slots__ = ("above", "bytes", "children", "ends", "least", "leaves", "n", "saved")

    def __init__(self, above: _Node | None, size: int):
        self.above, self.bytes, self.children, self.leaves, self.n, self.saved = above, size, 0, 0, 0, 0
        self.ends, self.least = NO_ENDS, None

    def close(self) -> None:
        """Add what is known of the whole subtree to the node above."""
        self.leaves = self.leaves or 1
        self.saved += (self.n - 1) * self.bytes
        up = self.above
        if up is not None:
            up.children += 1
            up.leaves += self.leaves
            up.n += self.n
            up.saved += self.saved
            up.least = self.least if up.least is None else min(up.least, self.least)


def _swept(rows: Iterator[tuple[bytes, int, int, str]], prefix: bytes, parent: int | None) -> list[tuple]:
    """All nodes of a container from its sequences in sorted order; the first is the container's own."""
    depth = len(prefix) // UNIT
    path = [_Node(None, int.from_bytes(prefix[-4:]))]
    nodes, before = [(depth, path[0])], prefix
    for units, n, least, ends in rows:
        common, most = depth, min(len(units), len(before)) // UNIT
        while common < most and units[common * UNIT:(common + 1) * UNIT] == before[common * UNIT:(common + 1) * UNIT]:
            common += 1
        while len(path) > common - depth + 1:
            path.pop().close()
        for at in range(common, len(units) // UNIT):
            path.append(_Node(path[-1], int.from_bytes(units[(at + 1) * UNIT - 4:(at + 1) * UNIT])))
            nodes.append((at + 1, path[-1]))
        last = path[-1]
        last.n += n
        last.ends = ends
        last.least = least if last.least is None else min(last.least, least)
        before = units
    while path:
        path.pop().close()
    return [(prefix if x.above is None else None, x.least, at, parent if x.above is None else x.above.least, x.n, x.children,
             x.leaves, x.saved, x.ends) for at, x in nodes]


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    columns = ("prefix", "above", "units", "n", "least", "ends")
    rows = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in columns)))
    names = tuple(field.split()[0] for field in NODE.split(", "))
    for (prefix, above), run in groupby(rows, lambda r: r[:2]):
        nodes = _swept((r[2:] for r in run), prefix, above)
        for at in range(0, len(nodes), 20_000):
            yield _table(nodes[at:at + 20_000], names)


def prefix_tree(turns: DataFrame, members: DataFrame | None = None, key: str = "conv_id", order: str = "turn",
                role: str = "role", text: str = "text", container: int = CONTAINER) -> DataFrame:
    """One row per different beginning of conversations, the empty one included.

    Two turns are equal if role and text are; null counts as empty. ``order``
    gives the place of a turn in its conversation, null first. ``members`` names
    conversations that take part even if they have no turns. Rows without a key
    go. A conversation's turns, at 20 bytes each, must fit in a task.

    Columns: ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``
    (null for the root), ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (bytes of last texts that need not be held again, summed
    over the subtree) and ``ends_sha256`` (of the ids of conversations that end
    here). No conversations give no nodes.
    """
    sequences = written(_sequences(written(_units(turns, members, key, order, role, text), "conversations")), "turn-sequences")
    most = max(container, sequences.count() // MOST_BURST)
    waiting = sequences.withColumn("above", F.lit(None).cast("long"))
    settled, inner, depth = [], [], 0
    while True:
        prefix = lambda turns_: F.substring("units", 1, UNIT * turns_)
        here = F.octet_length("units") == UNIT * depth
        burst = written(waiting.groupBy(prefix(depth).alias("prefix")).agg(
            F.count("*").alias("size"), F.min("above").alias("parent_conv_id"), F.min("least").alias("conv_id"), F.sum("n").alias("n_convs"),
            F.count_distinct(F.when(~here, F.substring("units", UNIT * depth + 1, UNIT))).alias("n_children"),
            F.coalesce(F.max(F.when(here, F.col("ends"))), F.lit(NO_ENDS)).alias("ends_sha256")).where(F.col("size") > most), "inner-nodes")
        if burst.isEmpty():
            settled.append(waiting.withColumn("prefix", prefix(depth)))
            break
        split = written(waiting.withColumn("prefix", prefix(depth)).join(  # at most MOST_BURST rows
            F.broadcast(burst.select("prefix", F.col("conv_id").alias("top"))), "prefix", "left"), "containers")
        settled.append(split.where("top IS NULL").drop("top"))
        inner.append(burst.withColumn("depth", F.lit(depth).cast("long")))
        waiting = split.where(F.col("top").isNotNull() & ~here).select("units", "n", "least", "ends", F.col("top").alias("above"))
        depth += 1

    rows = settled[0]
    for more in settled[1:]:
        rows = rows.unionByName(more)
    swept = rows.repartition("prefix").sortWithinPartitions("prefix", "units").mapInArrow(_sweep, NODE)
    if not inner:
        return swept.drop("prefix")
    swept, tops = written(swept, "swept-nodes"), inner[0]
    for more in inner[1:]:
        tops = tops.unionByName(more)
    own = (F.col("n_convs") - 1) * F.coalesce(F.conv(F.hex(F.substring("prefix", -4, 4)), 16, 10).cast("long"), F.lit(0))
    parts = (swept.where("prefix IS NOT NULL").select("prefix", "depth", "n_leaves", "saved_tokens")
             .unionByName(tops.select("prefix", (F.col("depth") + 1).alias("depth"), F.lit(0).cast("long").alias("n_leaves"),
                                      own.alias("saved_tokens"))))
    totals = (parts.withColumn("above", F.explode(F.sequence(F.lit(0).cast("long"), F.col("depth") - 1)))
              .groupBy(_start("prefix", F.col("above")).alias("prefix"))
              .agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
    return tops.join(totals, "prefix").select(*swept.columns).unionByName(swept).drop("prefix")


def _start(column: str, turns: Column) -> Column:
    """The first turns of a prefix."""
    return F.substring(F.col(column), F.lit(1), (turns * UNIT).cast("int"))
