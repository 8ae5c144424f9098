"""The prefix trie of conversations: which beginnings they share, and what storing each beginning once saves.

The trie is laid out by van Emde Boas recursion. Sequences are cut at half their depth; the prefixes cut off
get names, so that the lower halves fall apart into a forest with one small trie for each name. Upper trie and
forest are cut again in the same way, all of them side by side, down to single turns. Then the totals of the
lower tries are grafted onto the nodes where they were cut, again by halves. A conversation of a million turns
thus takes twenty steps, and the work of a step halves with each cut that it is away from single turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from eventweave.llm.workers import frugal
from eventweave.llm.working import WorkTables

#: Turn numbers are ranked in stretches of this length, so that no conversation has to fit one task.
STRETCH = 4096
#: Ids joined to one text before a group's texts are hashed in order.
IDS_AT_ONCE = 1 << 16
JOINED = pa.schema([("name", pa.binary()), ("first_id", pa.int64()), ("ids", pa.string())])
HASHED = pa.schema([("name", pa.binary()), ("ends_sha256", pa.string())])


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """The turns with their ``position`` from 1 in their conversation, by ``turn`` (NULL first), role and text.

    Columns: ``conv_id``, ``position``, ``role``, ``text``. NULL roles and texts become empty; repeated rows
    are turns of their own.
    """
    turns = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"),
                                 F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-2**62)).alias("stretch"))
    counts = turns.groupBy("conv_id", "stretch").agg(F.count(F.lit(1)).alias("size"))
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("conv_id", "stretch", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("conv_id", "stretch").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return (turns.withColumn("rank", F.row_number().over(inside)).join(before, ["conv_id", "stretch"])
            .select("conv_id", (F.col("before") + F.col("rank")).alias("position"), "role", "text"))


def _digest(*parts: Column) -> Column:
    return F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, 16)


def _prefix_names(turns: DataFrame, work: WorkTables, levels: int) -> DataFrame:
    """A name for the first ``depth`` turns of each conversation, from 0 to all; equal prefixes have equal names."""
    blocks = [turns.where(F.col("position") > 0).select("conv_id", (F.col("position") - 1).alias("block"), "content")]
    for level in range(1, levels):
        half = F.col("block") % 2
        pairs = (blocks[-1].groupBy("conv_id", F.expr("block div 2").alias("block"))
                 .agg(F.max(F.when(half == 0, F.col("content"))).alias("left"),
                      F.max(F.when(half == 1, F.col("content"))).alias("right")))
        blocks.append(work.keep(pairs.where("left is not null and right is not null")
                                .select("conv_id", "block", _digest(F.col("left"), F.col("right")).alias("content")),
                                f"blocks-{level}"))
    names = turns.select("conv_id").distinct().select("conv_id", F.lit(0).cast("long").alias("block"),
                                                      F.lit(bytes(16)).alias("name"))
    for upper in reversed(blocks):
        cut = upper.where("block % 2 = 0").select("conv_id", F.expr("block div 2").alias("block"), "content")
        # The lower half hangs below the prefix that ends at the cut.
        halves = F.array(F.struct((2 * F.col("block")).alias("block"), "name"),
                         F.when(F.col("content").isNotNull(),
                                F.struct((2 * F.col("block") + 1).alias("block"), _digest(F.col("name"), F.col("content")).alias("name"))))
        names = (names.join(cut, ["conv_id", "block"], "left").select("conv_id", F.explode(halves).alias("half"))
                 .where("half is not null").select("conv_id", "half.*"))
    return names.withColumnRenamed("block", "depth")


@frugal
def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of the ids of each name, in order, of bounded length."""
    name, ids, rows = None, [], []

    def close() -> None:
        if ids:
            rows.append((name, ids[0], ",".join(map(str, ids))))

    for batch in batches:
        for key, conv_id in zip(batch["name"].to_pylist(), batch["conv_id"].to_pylist()):
            if key != name or len(ids) >= IDS_AT_ONCE:
                close()
                name, ids = key, []
            ids.append(conv_id)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), JOINED.types)], schema=JOINED) if rows \
            else pa.RecordBatch.from_pylist([], JOINED)
        rows.clear()
    close()
    yield pa.RecordBatch.from_pylist([dict(zip(JOINED.names, r)) for r in rows], JOINED)


@frugal
def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    name, state, rows = None, None, []
    for batch in batches:
        for key, ids in zip(batch["name"].to_pylist(), batch["ids"].to_pylist()):
            if key != name:
                if state:
                    rows.append({"name": name, "ends_sha256": state.hexdigest()})
                name, state = key, hashlib.sha256(ids.encode())
            else:
                state.update(b"," + ids.encode())
        yield pa.RecordBatch.from_pylist(rows, HASHED)
        rows = []
    if state:
        yield pa.RecordBatch.from_pylist([{"name": name, "ends_sha256": state.hexdigest()}], HASHED)


def _grafted_totals(nodes: DataFrame, names: DataFrame, work: WorkTables, levels: int) -> DataFrame:
    """``leaves`` and ``saved`` summed over everything below each node that has something below it.

    Every node has links to its ancestors 1, 2, 4, ... turns further up, as far as its depth can be divided.
    First each node at a multiple of 2^k collects what lies up to 2^k turns below; then, from the longest
    links to the shortest, complete totals are grafted onto the nodes where they were cut off.
    """
    steps = F.expr(f"filter(transform(sequence(0, {levels}), k -> struct(k as level, shiftleft(1L, k) as up)), "
                   "s -> s.up <= depth and depth % s.up = 0)")
    upward = (nodes.where("depth > 0").select("name", "conv_id", "depth", F.inline(steps))
              .select("name", "conv_id", "level", (F.col("depth") - F.col("up")).alias("depth"), F.col("depth").alias("from_depth")))
    links = work.keep(upward.join(names.withColumnRenamed("name", "above"), ["conv_id", "depth"])
                      .select("name", "level", "above", F.col("depth").alias("above_depth")), "links")
    sums = [F.sum(c).alias(c) for c in ("leaves", "saved")]

    def raised(values: DataFrame, level: int) -> DataFrame:
        """The values of nodes, summed at their ancestors 2^level turns further up."""
        return (links.where(F.col("level") == level).join(values, "name")
                .select(F.col("above").alias("name"), F.col("above_depth").alias("depth"), "leaves", "saved"))

    near = [work.keep(raised(nodes.select("name", "leaves", "saved"), 0).groupBy("name", "depth").agg(*sums), "near-0")]
    for level in range(levels):
        aligned = near[-1].where(F.col("depth") % 2 ** (level + 1) == 0)
        near.append(work.keep(aligned.unionByName(raised(near[-1].drop("depth"), level).where(F.col("depth") % 2 ** (level + 1) == 0))
                              .groupBy("name", "depth").agg(*sums), f"near-{level + 1}"))
    whole = near[-1]
    for level in range(levels - 1, -1, -1):
        cut = F.col("depth") % 2 ** (level + 1) != 0
        grafted = (near[level].where(cut).unionByName(raised(whole.drop("depth"), level).where(cut))
                   .groupBy("name", "depth").agg(*sums))
        whole = work.keep(whole.unionByName(grafted), f"whole-{level}")
    return whole.drop("depth")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """The nodes of the trie of all conversations; a node is a distinct sequence of first turns.

    ``turns`` has the columns of :func:`ordered_turns`, with positions from 1 without gaps. A row at position 0
    makes a conversation known that may have no turns; its role and text are ignored. Result: ``conv_id``, the
    smallest conversation that starts with the node's turns; ``depth``; ``parent_conv_id``, that of the node a
    turn shorter (NULL for the root); ``n_convs``, conversations that start so; ``n_children``; ``n_leaves``,
    nodes without children in the subtree; ``saved_tokens``, what the subtree saves when each node's last text is
    kept once, in UTF-8 bytes; ``ends_sha256``, over the ascending ids of the conversations that end here, joined
    by commas. Without conversations there are no nodes.
    """
    work = WorkTables(turns.sparkSession, "prefix-trie")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    short = work.keep(turns.select("conv_id", F.col("position").cast("long").alias("position"),
                                   F.octet_length(text).cast("long").alias("bytes"),
                                   _digest(F.length(role).cast("string"), F.lit(":"), role, text).alias("content")), "turns")
    levels = int(short.agg(F.max("position")).first()[0] or 0).bit_length()
    names = work.keep(_prefix_names(short, work, levels), "names")
    last = short.where("position > 0").select("conv_id", F.col("position").alias("depth"), "bytes")
    nodes = work.keep(names.join(last, ["conv_id", "depth"], "left").groupBy("name", "depth")
                      .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
                           F.coalesce(F.max("bytes"), F.lit(0)).alias("bytes")), "nodes")
    parents = (nodes.select("name", "conv_id", (F.col("depth") - 1).alias("depth"))
               .join(names.withColumnRenamed("name", "parent"), ["conv_id", "depth"]).select("name", "parent"))
    edges = work.keep(parents.join(nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent"), "edges")
    children = edges.groupBy(F.col("parent").alias("name")).agg(F.count(F.lit(1)).alias("n_children"))
    weighed = work.keep(nodes.join(children, "name", "left").join(edges.drop("parent"), "name", "left")
                        .select("name", "depth", "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                                F.col("n_children").isNull().cast("long").alias("leaves"),
                                ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")), "weighed")
    below = _grafted_totals(weighed, names, work, levels).select("name", F.col("leaves").alias("more_leaves"), F.col("saved").alias("more_saved"))
    ends = (names.groupBy("conv_id").agg(F.max_by("name", "depth").alias("name"))
            .repartitionByRange("name", "conv_id").sortWithinPartitions("name", "conv_id"))
    joined = work.keep(ends.select("name", "conv_id").mapInArrow(_join_ids, "name binary, first_id long, ids string"), "ends")
    hashed = (joined.repartition("name").sortWithinPartitions("name", "first_id")
              .mapInArrow(_hash_ids, "name binary, ends_sha256 string"))
    return (weighed.join(below, "name", "left").join(hashed, "name", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                    (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
                    (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
