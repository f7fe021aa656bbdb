"""Tree of the openings that conversations share, and what a cache of them would save.

The tree is laid out by halving, as in van Emde Boas trees.  Sequences are cut
at half their greatest depth; what stands before the cut gets a name, equal
openings the same one.  The openings form the upper tree, what follows each
name the lower ones, and all of these are halved again at once.  So the number
of Spark jobs grows with the logarithm of the longest conversation, while every
step joins or adds up rows by (conversation, place): no conversation, turn or
opening, however common or long, has to fit one task.

Totals of subtrees come back the same way: every small tree first knows its own
totals, then those of the lower trees are grafted onto all nodes above the cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.session import materialize

#: So many neighbouring ids at most are put into one text when a list of ids is hashed.
IDS_IN_BLOCK = 10_000


def _digest(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def in_order(turns: DataFrame) -> DataFrame:
    """Number the turns of every conversation: ``conv_id``, ``depth`` from 1, ``name``, ``size``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  A null turn comes first, equal ones follow role and text, and
    repeated rows are turns of their own.  A null role or text counts as an
    empty one; rows without a ``conv_id`` are left out.  ``name`` is equal for
    equal role and text, ``size`` is the text's length in UTF-8 bytes.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # A long conversation may span several partitions; each part is numbered, then moved behind the ones before it.
    rows = rows.repartitionByRange("conv_id", F.asc_nulls_first("turn")) \
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    rows = materialize(rows.select(
        "conv_id", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"),
        _digest(F.length("role").cast("string"), F.lit(":"), "role", "text").alias("name"), F.octet_length("text").cast("long").alias("size")))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(F.min("at").alias("first"), F.count("*").alias("n")) \
        .select("conv_id", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return rows.join(parts, ["conv_id", "part"]).select("conv_id", (F.col("at") + F.col("shift")).alias("depth"), "name", "size")


def paths(steps: DataFrame, conversations: DataFrame, levels: int) -> DataFrame:
    """A name for the first ``depth`` turns of every conversation, for each depth from 0: ``conv_id``, ``depth``, ``path``.

    Conversations have under 2 ** ``levels`` turns.
    """
    blocks = [steps.select("conv_id", (F.col("depth") - 1).alias("i"), "name")]
    for _ in range(1, levels):
        pairs = blocks[-1].groupBy("conv_id", F.shiftright("i", 1).alias("i")).agg(
            F.max(F.when(F.col("i") % 2 == 0, F.col("name"))).alias("left"), F.max(F.when(F.col("i") % 2 == 1, F.col("name"))).alias("right"))
        blocks.append(materialize(pairs.where("left is not null and right is not null").select("conv_id", "i", _digest("left", "right").alias("name"))))
    cut = conversations.select("conv_id", F.lit(0).cast("long").alias("i"), F.unhex(F.sha2(F.lit(""), 256)).alias("path"))
    for block in reversed(blocks):
        # What stands before the upper half's cut keeps its name; before the lower half's cut, the upper half is added.
        upper = cut.select("conv_id", (F.col("i") * 2).alias("i"), "path").join(block, ["conv_id", "i"], "left")
        both = F.array(F.struct("i", "path"), F.when(F.col("name").isNotNull(), F.struct((F.col("i") + 1).alias("i"), _digest("path", "name").alias("path"))))
        cut = upper.select("conv_id", F.explode(F.array_compact(both)).alias("c")).select("conv_id", "c.i", "c.path")
    return cut.withColumnRenamed("i", "depth")


def graft(nodes: DataFrame, passed: DataFrame, values: list[str], levels: int) -> DataFrame:
    """Add up values over the subtree of every node (``conv_id``, ``depth``), itself included.

    ``passed`` has, for each conversation and ``depth``, the node it passes there
    (``node``).
    """
    for level in range(levels):
        half, tree = 1 << level, F.shiftright("depth", level + 1).alias("tree")
        lower = F.col("depth") % (2 * half)
        tops = nodes.where(lower == half).select("conv_id", tree, *values)
        above = passed.where(lower < half).select("conv_id", tree, "node", "depth")
        grafts = above.join(tops, ["conv_id", "tree"]).select(F.col("node").alias("conv_id"), "depth", *values)
        nodes = materialize(nodes.unionByName(grafts).groupBy("conv_id", "depth").agg(*[F.sum(v).alias(v) for v in values]))
    return nodes


def prefix_tree(steps: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The tree of shared openings, and where each conversation ends in it.

    ``steps`` is what ``in_order`` returns.  ``conversations`` names them all by
    ``conv_id`` if some have no turn; these end at the root.

    A node stands for a distinct opening of ``depth`` turns (0 for the root) and
    is named by the smallest ``conv_id`` that begins with it.  First result:
    ``conv_id``, ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``
    (conversations beginning with it), ``n_children``, and over its subtree
    ``n_leaves`` and ``saved`` (the size of turns that need not be processed
    again if each opening is processed once).  Second result: ``conv_id`` and
    ``depth`` of the node where conversation ``member`` ends.  Without
    conversations both are empty.
    """
    steps = materialize(steps)
    conversations = (steps if conversations is None else conversations).select("conv_id").where("conv_id is not null").distinct()
    levels = max(1, int(steps.agg(F.max("depth")).first()[0] or 0).bit_length())
    named = materialize(paths(steps, conversations, levels))
    nodes = named.groupBy("depth", "path").agg(F.min("conv_id").alias("node"), F.count("*").alias("n_convs"))
    nodes = materialize(nodes)
    passed = materialize(named.join(nodes.select("depth", "path", "node"), ["depth", "path"]).select("conv_id", "depth", "node"))

    nodes = nodes.select(F.col("node").alias("conv_id"), "depth", "n_convs")
    parents = passed.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent_conv_id"))
    nodes = nodes.join(parents, ["conv_id", "depth"], "left")
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["conv_id", "depth"], "left").join(steps.select("conv_id", "depth", "size"), ["conv_id", "depth"], "left")
    nodes = materialize(nodes.fillna(0, ["n_children", "size"]))
    own = nodes.select("conv_id", "depth", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    totals = graft(own, passed, ["n_leaves", "saved"], levels)
    last = passed.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("end"))
    return nodes.drop("size").join(totals, ["conv_id", "depth"]), \
        last.select(F.col("end.node").alias("conv_id"), "end.depth", F.col("conv_id").alias("member"))


def member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's members, as decimal numbers in ascending order with commas between: ``conv_id``, ``depth``, ``sha256``.

    The members are joined in blocks of ids first, so the task that hashes a
    node reads few rows one after the other and keeps none.
    """
    blocks = ends.groupBy("conv_id", "depth", F.floor(F.col("member") / IDS_IN_BLOCK).alias("block")) \
        .agg(F.array_join(F.array_sort(F.collect_set("member")).cast("array<string>"), ",").alias("ids"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for conv_id, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ids"))):
                if (conv_id, depth) == node:
                    running.update(b",")
                else:
                    if node:
                        done.append((*node, running.hexdigest()))
                    node, running = (conv_id, depth), hashlib.sha256()
                running.update(ids.encode())
            yield _rows(done)
        if node:
            yield _rows([(*node, running.hexdigest())])

    return blocks.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "block") \
        .select("conv_id", "depth", "ids").mapInArrow(hashed, "conv_id long, depth long, sha256 string")


def _rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], []]
    return pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.string()))], ["conv_id", "depth", "sha256"])
