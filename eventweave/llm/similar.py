"""Classes of similar sets, from band keys to verified links, without listing all pairs.

Sets that share a band key are joined with the smallest of them; the components of these candidate edges
are loose groups. Inside a loose group all sets are compared exactly, in tiles of bounded size, and each
tile gives only the links of a spanning forest. The components of the links are the classes: two sets in
one loose group that are similar enough are always in one class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from eventweave.llm.workers import frugal
from eventweave.llm.working import WorkTables

TILE_ELEMENTS = 2_000_000
_PAIR = pa.schema([("a", pa.int64()), ("b", pa.int64())])
MAX_ROUNDS = 60


@frugal
def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key and node: an edge from each node to the first node of its key."""
    key = leader = None
    for batch in batches:
        keys, nodes = (np.asarray(batch[c]) for c in ("key", "node"))
        if not len(keys):
            continue
        first = np.concatenate(([key is None or keys[0] != key], keys[1:] != keys[:-1]))
        starts = np.flatnonzero(first)
        leaders = np.full(len(keys), leader if leader is not None else nodes[0])
        if len(starts):
            leaders[starts[0]:] = np.repeat(nodes[starts], np.diff(np.append(starts, len(keys))))
        key, leader = keys[-1], leaders[-1]
        edges = leaders != nodes
        yield pa.record_batch([pa.array(nodes[edges]), pa.array(leaders[edges])], schema=_PAIR)


def star_edges(keyed: DataFrame) -> DataFrame:
    """Distinct edges (``a``, ``b``) between each ``node`` and the smallest one with the same ``key``."""
    rows = keyed.select("key", "node").repartition("key").sortWithinPartitions("key", "node")
    return rows.mapInArrow(_stars, "a long, b long").distinct()


def components(edges: DataFrame, work: WorkTables, name: str) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with, for every node of the edges.

    Each round a node takes the smallest label among its neighbours, then its label's label, so that long
    chains need few rounds. Every round is a written table. The edges are computed only once: a second
    run of the same plan may link the same nodes in another way.
    """
    back = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    both = work.keep(edges.select(F.inline(F.array(F.struct("a", "b"), back))), f"{name}-edges")
    labels = work.keep(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                       .select("node", F.least("node", "b").alias("root")), f"{name}-0")
    for turn in range(1, MAX_ROUNDS):
        nearest = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                   .agg(F.min("root").alias("near")))
        parents = labels.select(F.col("node").alias("root"), F.col("root").alias("above"))
        better = (labels.join(nearest, "node").join(parents, "root", "left")
                  .select("node", F.least("root", "near", "above").alias("new"), "root"))
        found = work.keep(better, f"{name}-{turn}")
        work.drop(f"{name}-{turn - 1}")
        labels = found.select("node", F.col("new").alias("root"))
        if found.where("new < root").isEmpty():
            return labels
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")


def similar_links(sets: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """Links that join all sets with a Jaccard similarity of ``threshold`` or more, directly or in chains.

    Sets that similar share one of their rarest elements: of n elements, one of the first
    n - threshold * n + 1. Only such pairs are compared, and none whose sets are already joined.
    """
    sizes = np.array([len(s) for s in sets])
    flat, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(sets)), sizes)
    flat = rank[flat]
    flat = flat[np.lexsort((flat, owner))]
    starts = ends - sizes
    place = np.arange(len(flat)) - starts[owner]
    head = place <= sizes[owner] - np.ceil(threshold * sizes[owner] - 1e-9)
    order = np.argsort(flat[head], kind="stable")
    listed, holders = flat[head][order], owner[head][order]
    n_head = np.bincount(owner[head], minlength=len(sets))
    group, links, marked = np.arange(len(sets)), [], np.zeros(len(counts), bool)
    for one in range(len(sets) - 1):
        rare = flat[starts[one]:starts[one] + n_head[one]]
        low, high = np.searchsorted(listed, rare), np.searchsorted(listed, rare, side="right")
        shared = high - low > 1
        if not shared.any():
            continue
        others = np.unique(np.concatenate([holders[a:b] for a, b in zip(low[shared], high[shared])]))
        others = others[(others > one) & (group[others] != group[one])
                        & (np.minimum(sizes[others], sizes[one]) >= threshold * np.maximum(sizes[others], sizes[one]) - 1e-9)]
        if not len(others):
            continue
        own = flat[starts[one]:ends[one]]
        marked[own] = True
        hits = marked[np.concatenate([flat[starts[o]:ends[o]] for o in others])]
        common = np.add.reduceat(hits, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
        marked[own] = False
        for other in others[common >= threshold * (sizes[others] + sizes[one] - common) - 1e-9]:
            if group[other] != group[one]:
                group[group == group[other]] = group[one]
                links.append((one, int(other)))
    return links


def _compare(threshold: float) -> Callable:
    """Links within each tile, from rows sorted by tile."""
    def links(nodes: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        found = similar_links(sets, threshold) if len(sets) > 1 else []
        return pa.record_batch([pa.array([nodes[a] for a, _ in found], pa.int64()),
                                pa.array([nodes[b] for _, b in found], pa.int64())], schema=_PAIR)

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, nodes, sets = None, [], []
        for batch in batches:
            elements = batch["elements"]
            values, offsets = np.asarray(elements.values), np.asarray(elements.offsets)
            for i, (key, node) in enumerate(zip(batch["tile"].to_pylist(), batch["node"].to_pylist())):
                if key != tile:
                    if len(nodes) > 1:
                        yield links(nodes, sets)
                    tile, nodes, sets = key, [], []
                nodes.append(node)
                sets.append(values[offsets[i]:offsets[i + 1]].copy())
        if len(nodes) > 1:
            yield links(nodes, sets)
    return run


def similar_classes(keyed: DataFrame, elements_of: Callable[[DataFrame], DataFrame], threshold: float,
                    work: WorkTables) -> DataFrame:
    """``node`` and ``class`` (its smallest node) for every node that is similar to another one.

    ``keyed`` has the band keys of each node. ``elements_of`` gets a table of nodes and returns it with
    ``elements``, the distinct elements of each node's set as an array of integers.
    """
    loose = components(star_edges(keyed), work, "loose")
    sets = work.keep(elements_of(loose).select("node", "root", "elements"), "sets")
    blocks = sets.groupBy("root").agg(F.ceil(F.sum(F.size("elements")) / TILE_ELEMENTS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.greatest(F.col("blocks"), F.lit(1)))
    tiled = (sets.join(blocks, "root").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest(F.col("blocks") - 1, F.lit(0)))))
             .select(F.xxhash64("root", F.least("own", F.col("other").cast("long")),
                                F.greatest("own", F.col("other").cast("long"))).alias("tile"), "node", "elements"))
    links = tiled.repartition("tile").sortWithinPartitions("tile", "node").mapInArrow(_compare(threshold), "a long, b long")
    return components(links, work, "classes").withColumnRenamed("root", "class")
