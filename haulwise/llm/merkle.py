"""A Merkle tree over a dataset, with a witness for every row.

Every row is a leaf. The leaves of one tree (say, of one language) stand in
order; every run of eight consecutive nodes becomes one node above, until one
is left, the subroot. The subroots are the leaves of a last tree, whose root
vouches for the whole dataset. A row's witness holds the other nodes of each run
on its way to the root: whoever has the row, its witness and the root can check
the row without the dataset.

Leaves are appended one by one to open subtrees. When a run is full, the
witnesses of all leaves below it grow by its other nodes. That happens in
aligned blocks of 4096 leaves, one block at a time in a task, and the roots of
the blocks are appended to the blocks above them in the same way. What moves
between tasks is one digest for each row; witnesses are made where they are
returned and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulwise.llm.workspace import Workspace

ARITY = 8
# Levels of a tree that are built in one task at a time: blocks of 4096 leaves.
LEVELS = 4


def leaf(values: Iterable[Column]) -> Column:
    """The digest of some columns: each is `-` where null, else its length in bytes, `:` and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded(digest: Column, left: Column, right: Column) -> Column:
    """The root that a leaf's digest leads to with the witness `left`, `right`."""
    return F.aggregate(F.arrays_zip(left.alias("l"), right.alias("r")), digest,
                       lambda node, level: F.sha2(F.concat(level["l"], node, level["r"]), 256))


def witness_digest(left: Column, right: Column) -> Column:
    """One digest of all digests in a witness, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(F.arrays_zip(left.alias("l"), right.alias("r")),
                                           lambda level: F.concat(level["l"], level["r"])), ""), 256)


class OpenSubtrees:
    """Takes leaves one after another and keeps a witness of each: the nodes before and after it in each run."""

    def __init__(self) -> None:
        self.left: list[list[str]] = []
        self.right: list[list[str]] = []
        self.levels: list[list[tuple[str, list[int]]]] = [[]]

    def append(self, digest: str) -> None:
        self.left.append([])
        self.right.append([])
        self._put(0, digest, [len(self.left) - 1])

    def _put(self, level: int, digest: str, below: list[int]) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append((digest, below))
        if len(self.levels[level]) == ARITY:
            self._close(level)

    def _close(self, level: int) -> None:
        """Make one node of the run at `level` and extend the witnesses of all leaves below it."""
        run, self.levels[level] = self.levels[level], []
        digests = [digest for digest, _ in run]
        for place, (_, below) in enumerate(run):
            before, after = "".join(digests[:place]), "".join(digests[place + 1:])
            for row in below:
                self.left[row].append(before)
                self.right[row].append(after)
        self._put(level + 1, sha256("".join(digests).encode()).hexdigest(), [row for _, below in run for row in below])

    def root(self, height: int | None) -> str:
        """Close all open runs up to `height`, or, of a whole tree, until one node is left."""
        level = 0
        while level < len(self.levels):
            last = not any(self.levels[level + 1:])
            if last and (len(self.levels[level]) == 1 if height is None else level == height):
                break
            if self.levels[level]:
                self._close(level)
            level += 1
        return self.levels[level][0][0]


def _appended(table: pa.Table, height: int) -> tuple[pa.Table, OpenSubtrees, str]:
    """The nodes of one block in order, their witnesses, and the block's root."""
    table = table.take(np.argsort(table["place"].to_numpy(), kind="stable"))
    open_subtrees = OpenSubtrees()
    for digest in table["digest"].to_pylist():
        open_subtrees.append(digest)
    return table, open_subtrees, open_subtrees.root(
        None if table["nodes"][0].as_py() <= ARITY**height else height)


def _numbered(rows: DataFrame, order: list[str], work: Workspace) -> DataFrame:
    """Adds `place`, a row's number from 0 in its tree by `order`, and `nodes`, the number of rows in its tree.

    Rows are sorted by ranges, so a tree that holds most rows lies in many tasks. Each task's
    number of rows from each tree gives the numbers that the tasks after it start with.
    """
    spread = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    stored = work.store(spread.withColumn("line", F.monotonically_increasing_id()), "sorted")
    stored = stored.withColumn("part", F.shiftright("line", 33))
    parts = stored.groupBy("tree", "part").agg(F.min("line").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = work.store(parts.select("tree", "part", "first", F.coalesce(before, F.lit(0)).alias("before"),
                                    F.sum("n").over(tree).alias("nodes")), "parts")
    return stored.join(parts, ["tree", "part"]).withColumn(
        "place", F.col("line") - F.col("first") + F.col("before")).drop("line", "part", "first", "before")


def _block(height: int) -> Column:
    return F.floor(F.col("place") / ARITY**height).cast("long").alias("block")


def _levels(nodes: DataFrame, height: int, work: Workspace) -> list[DataFrame]:
    """The nodes, the roots of their blocks, the roots of those blocks, until every tree has one node."""
    def roots(table: pa.Table) -> pa.Table:
        _, _, root = _appended(table, height)
        first = table.slice(0, 1)
        return pa.table({"tree": first["tree"], "place": pa.array([first["place"][0].as_py() // ARITY**height], pa.int64()),
                         "nodes": pa.array([-(-first["nodes"][0].as_py() // ARITY**height)], pa.int64()), "digest": [root]})

    levels = [nodes]
    while len(levels) == 1 or levels[-1].filter("nodes > 1").limit(1).count():
        blocks = levels[-1].select("tree", "place", "nodes", "digest").groupBy("tree", _block(height))
        levels.append(work.store(blocks.applyInArrow(roots, "tree string, place long, nodes long, digest string"),
                                 "roots"))
    return levels


def _extended(names: list[str], height: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that gives the nodes of one block, with columns `names`, their witnesses up to the root."""
    def extended(table: pa.Table, above: pa.Table) -> pa.Table:
        table, block, _ = _appended(table, height)
        above = above.to_pylist()[0]
        out = {n: table[n] for n in names}
        for side, own in (("left", block.left), ("right", block.right)):
            out[side] = pa.array([digests + above[side] for digests in own], pa.list_(pa.string()))
        for name in ("subroot", "root"):
            out[name] = pa.array([above[name]] * len(table), pa.string())
        return pa.table(out)

    return extended


def _witnesses(levels: list[DataFrame], height: int, top: DataFrame) -> DataFrame:
    """Witnesses of the lowest level: those within each block, followed by the witness of the block's root.

    `top` has tree, place, left, right, subroot and root for the one node of each tree.
    """
    for nodes in levels[-2::-1]:
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        above = top.select("tree", F.col("place").alias("block"), "left", "right", "subroot", "root")
        top = nodes.withColumn("block", _block(height)).groupBy("tree", "block").cogroup(
            above.groupBy("tree", "block")).applyInArrow(
            _extended(nodes.columns, height), f"{schema}, left array<string>, right array<string>, subroot string, root string")
    return top


def manifest(docs: DataFrame, fields: list[str], tree: str = "lang", order: str = "doc_id",
             carry: dict[str, Column] | None = None, height: int = LEVELS) -> DataFrame:
    """One row per input row: `order`, leaf, subroot, root, left, right and the columns of `carry`.

    A leaf is the digest of `fields`. Rows with equal `tree` make one tree, in
    the order of `order` (nulls first; rows equal in it by their digests, so
    repeated rows are leaves side by side). A null `tree` is a tree of its own
    and comes first, the others follow in the order of their bytes. `left` and
    `right` hold, for each level up to the root, the joined digests before and
    after the row's own node. `carry` names further columns to compute from the
    input. Other columns of `docs` are ignored; an empty table gives no rows.
    `height` is the number of levels built in one task, and changes no result.
    """
    work = Workspace(docs.sparkSession, "merkle")
    names = list(carry or {})
    leaves = work.store(docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("")).alias("tree"),
        F.col(order).alias("ordered_by"), leaf([F.col(f) for f in fields]).alias("digest"),
        F.struct(F.lit(0).alias("none"), *[c.alias(n) for n, c in (carry or {}).items()]).alias("carried")), "leaves")
    levels = _levels(work.store(_numbered(leaves, ["ordered_by", "digest"], work), "leaves"), height, work)
    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("member"), "digest")
    above = _levels(work.store(_numbered(subroots, ["member"], work), "subroots"), height, work)
    nothing = F.array().cast("array<string>")
    top = above[-1].select("tree", "place", nothing.alias("left"), nothing.alias("right"),
                           F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    trees = work.store(_witnesses(above, height, top), "trees")
    found = _witnesses(levels, height, trees.select(F.col("member").alias("tree"), F.lit(0).cast("long").alias("place"), "left",
                                            "right", F.col("digest").alias("subroot"), "root"))
    return found.select(F.col("ordered_by").alias(order), F.col("digest").alias("leaf"), "subroot", "root", "left", "right",
                        *[F.col("carried")[n].alias(n) for n in names])
