"""Near-duplicate documents by BagMinHash.

A document is a bag of word shingles: a shingle that occurs n times has weight n. Each shingle and weight
level is a Poisson process whose points fall into the registers of a signature; a register keeps the
earliest. Weights share the processes of all levels below them, which are generated in bands of doubling
width, so two bags agree in a register with a probability equal to their weighted Jaccard similarity. Only
the few points that are early enough to matter are ever generated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from eventweave.llm.rolling import Buffer, chunks, mix, shingles, slices, uniform
from eventweave.llm.similar import similar_classes
from eventweave.llm.workers import frugal
from eventweave.llm.working import WorkTables

_SHINGLE_BITS = np.uint64(40)


def bags(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, shingle and weight of each different shingle, sorted by text."""
    found, owner = shingles(Buffer(texts, fold_case=True), words)
    key = np.sort((owner.astype(np.uint64) << _SHINGLE_BITS) | (found >> (np.uint64(64) - _SHINGLE_BITS)))
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.zeros(0, int)
    weight = np.diff(np.append(first, len(key)))
    key = key[first]
    return (key >> _SHINGLE_BITS).astype(np.int64), key & ((np.uint64(1) << _SHINGLE_BITS) - np.uint64(1)), weight


def bag_signatures(owner: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n: int, registers: int) -> np.ndarray:
    """One row of ``registers`` values for each of ``n`` bags; all zero for an empty one.

    A band of levels (1, 2, 3-4, 5-8, ...) is one process of the band's width. Its points carry a level, and
    those above a bag's weight do not count for that bag.
    """
    total = np.bincount(owner, weight, minlength=n)
    earliest = np.full(n * registers, np.iinfo(np.uint64).max, np.uint64)
    # By this time all registers are filled but for one bag in about a thousand, which gets more time.
    horizon = registers * (np.log(registers) + 7) / np.maximum(total, 1)
    begun = np.zeros(n)
    missing = total > 0
    while missing.any():
        low = 0
        while True:
            width = max(1, low)
            chosen = np.flatnonzero((weight > low) & missing[owner])
            if not len(chosen):
                break
            bag, seed, time, turn = owner[chosen], mix(shingle[chosen], low + 1), np.zeros(len(chosen)), 0
            while len(bag):
                turn += 1
                drawn = mix(seed, turn)
                time = time - np.log(uniform(drawn)) / width
                soon = time <= horizon[bag]
                bag, seed, time, drawn, chosen = bag[soon], seed[soon], time[soon], drawn[soon], chosen[soon]
                more = mix(drawn, 1)
                level = low + 1 + ((more >> np.uint64(32)) % np.uint64(width)).astype(np.int64)
                counts = (level <= weight[chosen]) & (time > begun[bag])
                register = bag[counts] * registers + ((more[counts] & np.uint64(0xFFFFFFFF)) % np.uint64(registers)).astype(np.int64)
                # Positive floating-point numbers keep their order when their bits are read as integers.
                np.minimum.at(earliest, register, time[counts].view(np.uint64))
            low = max(1, low * 2)
        open_still = (earliest.reshape(n, registers) == np.iinfo(np.uint64).max).any(axis=1) & missing
        begun, missing = np.where(open_still, horizon, begun), open_still
        horizon = np.where(open_still, horizon * 2, horizon)
    out = earliest.reshape(n, registers)
    out[total == 0] = 0
    return out


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """A key for each band of ``rows`` registers; the band's number is part of it."""
    n, registers = signatures.shape
    keys = np.zeros((n, registers // rows), np.uint64)
    bands = np.arange(registers // rows, dtype=np.uint64)
    for row in range(rows):
        keys = mix(keys ^ signatures[:, row::rows][:, :len(bands)], row + 1)
    return mix(keys + bands, 99).view(np.int64)


def _encoded(column: pa.Array) -> list[bytes]:
    return [(t or "").encode("utf-8", "surrogatepass") for t in column.to_pylist()]


def _sketch(words: int, registers: int, rows: int) -> Callable:
    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, ids = _encoded(batch["text"]), batch["doc_id"]
            for first, last in chunks(texts):
                part = texts[first:last]
                keys = band_keys(bag_signatures(*bags(part, words), len(part), registers), rows)
                same = [hashlib.md5(b" ".join(t.lower().split())).digest() for t in part]
                keys = pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), keys.shape[1])
                yield pa.record_batch([ids[first:last], pa.array(same, pa.binary()), keys.cast(pa.list_(pa.int64()))],
                                      names=["doc_id", "same", "keys"])
    return run


def _elements(words: int) -> Callable:
    """Bags as sets: the n-th occurrence of a shingle is an element of its own."""
    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = _encoded(batch["text"])
            for first, last in chunks(texts):
                owner, shingle, weight = bags(texts[first:last], words)
                number = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
                element = (mix(np.repeat(shingle, weight) + (number.astype(np.uint64) << _SHINGLE_BITS)) >> np.uint64(32))
                ends = np.cumsum(np.bincount(owner, weight, minlength=last - first).astype(np.int64))
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()),
                                                 pa.array(element.astype(np.uint32).view(np.int32)))
                yield pa.record_batch([batch["node"][first:last], batch["root"][first:last], lists],
                                      names=["node", "root", "elements"])
    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8,
                    words: int = 5, bands: int = 30, rows: int = 8) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (the smallest id of its class), ``class_size``, ``kept``.

    Documents are linked when their bags of ``words`` successive words (A-Z in lower case) have a weighted
    Jaccard similarity of ``threshold`` or more; classes are the documents linked directly or in chains. A
    text with fewer words is one shingle. Texts without words, NULL ones too, are copies of each other. With
    30 bands of 8 registers, a pair at 0.8 becomes a candidate with a probability of 0.996, a closer one
    more surely. Ids must not be NULL; rows that repeat an id count as copies.
    """
    work = WorkTables(docs.sparkSession, "near-dedup")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sketches = work.keep(texts.mapInArrow(_sketch(words, bands * rows, rows),
                                          "doc_id long, same binary, keys array<long>"), "sketches")
    firsts = sketches.groupBy("same").agg(F.min("doc_id").alias("node"))
    copies = work.keep(sketches.select("doc_id", "same").join(firsts, "same").select("doc_id", "node"), "copies")
    keyed = (sketches.join(copies.where("doc_id = node").select("doc_id").distinct(), "doc_id", "left_semi")
             .select(F.explode("keys").alias("key"), F.col("doc_id").alias("node")))

    def elements_of(nodes: DataFrame) -> DataFrame:
        members = texts.join(nodes, texts["doc_id"] == nodes["node"]).select("node", "root", "text")
        return members.mapInArrow(_elements(words), "node long, root long, elements array<int>")

    classes = similar_classes(keyed, elements_of, threshold, work)
    members = copies.join(classes, "node", "left").select(
        "doc_id", F.coalesce("class", "node").alias("class_id"))
    sizes = members.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return members.join(sizes, "class_id").select("doc_id", "class_id", "class_size",
                                                  (F.col("doc_id") == F.col("class_id")).alias("kept"))
